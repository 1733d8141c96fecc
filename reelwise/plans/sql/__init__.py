"""Reference queries that define each job's expected output in DuckDB SQL over the input tables.

The queries are written for clarity and share no logic with the Spark code; the tests compare the
two. A query may select from another by its file name, or inline its text with ``{name}``.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    return sorted(
        path.stem for path in files(__name__).iterdir() if path.suffix == ".sql"
    )


def build_statement(name: str) -> str:
    """Build the named query with its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_ctes(query_name: str) -> None:
        sql = _load_sql(query_name)
        for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if source in names() and source not in ctes:
                collect_ctes(source)
        ctes[query_name] = sql

    collect_ctes(name)
    definitions = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql})" for cte, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _load_sql(name: str) -> str:
    sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z]+_[a-z_]+)\}", lambda match: _load_sql(match[1]), sql)
