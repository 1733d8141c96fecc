"""Helpers for building input tables and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelwise.operators.recall import explode_item_lists
from reelwise.plans.sql import build_statement
from reelwise.sources.inputs import INPUT_SCHEMAS, input_path
from reelwise.sources.workspace import Workspace

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(input_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def to_sorted_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, converting timestamps to naive UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order.

    Duplicates count, and floats are compared with a relative tolerance of 1e-9.
    """
    assert actual.schema.names == expected.schema.names
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row}, expected {expected_row}"


def write_input(
    data_dir: str | Path, name: str, rows: list[tuple], part: str | None = None
) -> None:
    """Write an input table as a single Parquet file, or add the file ``part`` to its directory."""
    fields = [field.split() for field in INPUT_SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    path = Path(input_path(str(data_dir), name))
    if part:
        path = path / f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named reference query against the input tables in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(build_statement(name)).to_arrow_table()


def read_exported_lines(ws: Workspace, name: str) -> list[str]:
    [export_dir] = ws.output(name).paths()
    texts = [path.read_bytes().decode() for path in Path(export_dir).glob("part-*")]
    return sorted(line for text in texts for line in text.split("\n")[:-1])


def read_report(ws: Workspace, name: str) -> dict:
    [report_dir] = ws.output(f"reports/{name}").paths()
    return json.loads(Path(report_dir, "report.json").read_text())


def read_added_items(ws: Workspace, family: str) -> list[tuple]:
    """Return the entries that jobs added to a recall store column family, including duplicates."""
    added_df = ws.cells("recall_cells").read().exceptAll(ws.read("recall_cells"))
    return to_sorted_tuples(
        explode_item_lists(added_df, [family]).select("sn", "item_id")
    )


def pairwise_auc(cases: Iterable[tuple[float, int, int]]) -> float:
    """Compute ROC AUC from (score, positives, negatives) tuples by comparing every pair."""
    scores, positives, negatives = np.array(list(cases), dtype=float).T
    concordance = (np.sign(scores[:, None] - scores[None, :]) + 1) / 2
    return positives @ concordance @ negatives / positives.sum() / negatives.sum()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple):
    def contains_floats(value) -> bool:
        return isinstance(
            value[0] if isinstance(value, list) and value else value, float
        )

    # Sort by non-float values first so that rounding errors cannot misalign the compared rows.
    exact_keys = [
        (2,) if contains_floats(v) else (0,) if v is None else (1, v) for v in row
    ]
    return exact_keys, [value for value in row if contains_floats(value)]


def _is_close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return False
