import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import col

from reelwise.llm import queries
from reelwise.llm.exact_dedup import (
    MAX_CHUNK_CHARS,
    content_defined_chunks,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from reelwise.llm.statements import EXACT_DUPLICATE_GROUPS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_df,
    numbered,
    generate_text,
)

COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def run_reference_sql(docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        return Counter(connection.sql(EXACT_DUPLICATE_GROUPS).fetchall())


def chunk_texts(spark, texts, mean_words):
    chunks = content_defined_chunks(col("text"), mean_words)
    return [row[0] for row in make_df(spark, numbered(texts)).select(chunks).collect()]


def test_query_matches_reference_sql_without_python_udfs(
    spark, medium, documents, capsys
):
    result = queries.exact_dedup(spark, medium)
    assert result.columns == COLUMNS
    assert collect_multiset(result, *COLUMNS) == run_reference_sql(
        make_df(spark, documents)
    )
    result.explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_edge_cases_match_reference_sql(spark, rows):
    docs = make_df(spark, rows)
    assert collect_multiset(
        exact_duplicate_groups(docs), *COLUMNS
    ) == run_reference_sql(docs)


def test_chunks_reconstruct_text_and_respect_max_length(spark):
    texts = ["", " ", "a  b ", "漢🙂" * 30_000, generate_text(2, 3000), "same " * 9000]
    for text, chunks in zip(texts, chunk_texts(spark, texts, 16)):
        assert "".join(chunks) == f"{text} "
        assert max(map(len, chunks)) <= MAX_CHUNK_CHARS


def test_insertion_changes_only_adjacent_chunks(spark):
    before, after = chunk_texts(
        spark, [generate_text(2, 3000), f"new words {generate_text(2, 3000)}"], 16
    )
    assert len(before) > 100 and len(set(before) - set(after)) <= 1


def test_grouping_is_sensitive_to_chunk_order_and_count(spark):
    docs = make_df(spark, numbered(["a b", "b a", "a b b", "a b", "a  b", "a b "]))
    assert collect_multiset(
        exact_duplicate_groups(docs, mean_chunk_words=1), *COLUMNS
    ) == run_reference_sql(docs)


def test_hash_collisions_widen_identifiers_or_raise(spark):
    docs = make_df(spark, numbered([f"word{i % 400}" for i in range(600)]))
    assert collect_multiset(
        exact_duplicate_groups(docs, identifier_bytes=[1, 8]), *COLUMNS
    ) == run_reference_sql(docs)
    with pytest.raises(ValueError, match="share an identifier"):
        exact_duplicate_groups(docs, identifier_bytes=[1])


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = make_df(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected_ids = [2, 4, 5, 6, 7, 8, 8, None, -9, 2**62, 10]
    assert collect_multiset(deduped_df, "doc_id", "copies") == Counter(
        (doc_id, "clash") for doc_id in expected_ids
    )
