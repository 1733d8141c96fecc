import re
import zlib
from collections import Counter, defaultdict

from reelwise.llm import queries
from reelwise.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, make_df, numbered
from tests.support import settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def assert_balanced_shards(result, rows, num_shards):
    assignments = result.orderBy("shard", "slot").collect()
    expected_sizes = Counter(
        (doc_id, len((text or "").encode()) + 16) for doc_id, text, _ in rows
    )
    assert Counter((row.doc_id, row.size) for row in assignments) == expected_sizes
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in assignments]
    assert sort_keys == sorted(sort_keys)
    total_bytes = sum(row.size for row in assignments)
    offset = 0
    slots_by_shard = defaultdict(list)
    for row in assignments:
        assert row.shard == (2 * offset + row.size) * num_shards // (2 * total_bytes)
        slots_by_shard[row.shard].append(row.slot)
        offset += row.size
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_query_assigns_forty_balanced_shards_without_python_udfs(
    spark, medium, documents, capsys
):
    with settings(spark, NO_COALESCE_CONF):
        result = queries.balanced_shards(spark, medium)
    assert_balanced_shards(result, documents, 40)
    assert collect_multiset(
        result, "doc_id", "text_crc32", "law", "grown_shard"
    ) == Counter(
        (doc_id, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text, _ in documents
    )
    result.explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|SinglePartition", capsys.readouterr().out
    )


def test_edge_case_rows(spark):
    assert_balanced_shards(
        assign_shards(make_df(spark, EDGE_CASE_ROWS), 40), EDGE_CASE_ROWS, 40
    )


def test_duplicate_rows_are_balanced_across_shards(spark):
    rows = [*numbered(["é" * n for n in range(50)]), *[(7, "same", "web")] * 500]
    with settings(spark, NO_COALESCE_CONF):
        assert_balanced_shards(assign_shards(make_df(spark, rows), 9), rows, 9)


def test_written_shards_preserve_all_rows_and_columns(spark, tmp_path):
    docs = make_df(spark, EDGE_CASE_ROWS[:13])
    write_shards(docs, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert (
        collect_multiset(written_df, "document.*") == collect_multiset(docs, "*")
        and len(collect_multiset(written_df, "shard")) == 3
    )


def test_empty_input(spark):
    assert assign_shards(make_df(spark, []), 40).collect() == []
