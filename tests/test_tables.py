import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, count, lit, raise_error, when

from reelwise.sources.cells import PUTS_PER_COMPACTION, latest_version
from reelwise.sources.inputs import (
    INPUT_SCHEMAS,
    SchemaMismatchError,
    conform_to_schema,
    read_input,
)
from reelwise.sources.keyed import KeyedTable
from reelwise.sources.lease import lease
from reelwise.sources.scratch import checkpoint_folder, materialize
from reelwise.sources.stages import stage
from reelwise.sources.tables import Table
from reelwise.sources.workspace import Workspace
from tests.odd_tables import NEW
from tests.support import to_sorted_tuples


def ids(rows):
    return sorted(row.id for row in rows.collect())


def make_failing_df(spark):
    failing_col = when(col("id") == 3, raise_error("made-up failure")).otherwise(
        col("id")
    )
    return spark.range(4, numPartitions=4).select(failing_col.alias("id"))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "odd, spaced 名" / "numbers"))


def test_replace_does_not_break_existing_readers(spark, table):
    original_df = table.replace(spark.range(2))
    table.replace(spark.range(5, 7))
    assert ids(table.read()) == [5, 6]
    assert ids(original_df) == [0, 1]
    assert ids(spark.read.parquet(*table.obsolete_paths())) == [0, 1]


@pytest.mark.parametrize("write", [Table.replace, Table.append])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table, write):
    table.replace(spark.range(7, 8))
    with pytest.raises(Exception, match="made-up failure"):
        write(table, make_failing_df(spark))
    assert ids(table.read()) == [7]
    assert ids(write(table, spark.range(1))) == [0]


def test_append_with_write_id_is_idempotent_after_compaction(spark, table):
    for batch_id in range(3):
        table.append(spark.range(batch_id, batch_id + 1), f"batch.{batch_id}")
    small_appends = table.current().added
    table.append(spark.range(9, 10), "nightly")
    table.gather(small_appends)
    assert ids(table.append(spark.range(50, 60), "batch.2")) == [2]
    assert (len(table.paths()), ids(table.read())) == (2, [0, 1, 2, 9])


def test_rewrite_preserves_concurrent_appends(spark, table):
    table.append(spark.range(4))

    def filter_with_concurrent_append(rows):
        table.append(spark.range(9, 10))
        return rows.filter("id >= 2")

    table.rewrite(filter_with_concurrent_append)
    assert ids(table.read()) == [2, 3, 9]


def test_only_one_concurrent_rewrite_takes_effect(spark, table):
    table.append(spark.range(4))

    def filter_with_concurrent_replace(rows):
        table.replace(spark.range(8, 10))
        return rows.filter("id >= 2")

    table.rewrite(filter_with_concurrent_replace)
    assert ids(table.read()) == [2, 3]


def test_rewrite_preserves_appends_merged_by_concurrent_rewrite(spark, table):
    table.append(spark.range(2))

    def simulate_concurrent_writes(rows):
        table.append(spark.range(8, 9))
        table.rewrite(lambda df: df)
        table.append(spark.range(9, 10))
        table.gather(table.current().added)
        return rows

    table.rewrite(simulate_concurrent_writes)
    assert ids(table.read()) == [0, 1, 8, 9]


def test_concurrent_steps_build_missing_table_once(spark, odd, tmp_path):
    ws = Workspace(spark, odd, tmp_path)
    numbers_stage = stage("numbers")(lambda _: spark.range(3))
    assert list(map(ids, ws.side_by_side(*[numbers_stage.read] * 3))) == [[0, 1, 2]] * 3
    assert not ws.table("numbers").obsolete_paths()


def test_initial_rows_are_retained_until_first_full_rewrite(spark, tmp_path):
    table = Table(spark, str(tmp_path), initial=spark.range(2))
    table.append(spark.range(2, 3))
    table.append(spark.range(3, 4))
    table.gather(table.current().added)
    assert ids(table.read()) == [0, 1, 2, 3]
    table.rewrite(lambda rows: rows.filter("id > 0"))
    table.append(spark.range(4, 5))
    table.append(spark.range(5, 6))
    table.gather(table.current().added)
    assert ids(table.read()) == [1, 2, 3, 4, 5]


def test_concurrent_appends_do_not_lose_rows(spark, table):
    def append_row(row_id):
        Table(spark, str(table.folder)).append(
            spark.range(row_id, row_id + 1, numPartitions=1)
        )

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(append_row, range(13)))
    assert ids(table.read()) == list(range(13)) and table.current().number == 13


def test_insert_new_does_not_overwrite_existing_rows(spark, table):
    table.insert_new(spark.createDataFrame([(3, "c")], "id bigint, name string"), "id")
    incoming_df = spark.createDataFrame([(3, "x"), (4, "d")], "id bigint, name string")
    assert to_sorted_tuples(table.insert_new(incoming_df, "id")) == [(3, "c"), (4, "d")]


def test_upsert_rewrites_only_changed_buckets(spark, tmp_path):
    def make_df(names_by_key):
        return spark.createDataFrame(
            names_by_key.items(), "row_key string, name string"
        )

    table = KeyedTable(spark, str(tmp_path))
    expected = {str(n): "old" for n in range(100)}
    table.replace(make_df(expected))
    table.upsert(make_df(expected))
    assert table.current().number == 1
    for changes in ({"1": None, "new": "b", "2": "old"}, {"1": "c"}):
        files_before = set(table.read().inputFiles())
        table.upsert(make_df(changes))
        expected |= changes
        assert dict(
            to_sorted_tuples(table.read())
        ) == expected and table.read().count() == len(expected)
        assert (
            1
            <= len(files_before - set(table.read().inputFiles()))
            <= 2
            < len(files_before)
        )
    assert to_sorted_tuples(
        table.look_up(make_df({"1": "", "absent": ""}).drop("name"))
    ) == [("1", "c")]


def test_lease_stays_exclusive_beyond_initial_ttl(table):
    active_holders = []

    def hold_lease(_):
        with lease(table.folder, seconds=1.5):
            active_holders.append(None)
            time.sleep(2)
            return len(active_holders), active_holders.pop()

    with ThreadPoolExecutor(2) as pool:
        assert list(pool.map(hold_lease, range(2))) == [(1, None)] * 2
    assert table.folder.names() == []


def test_lease_of_crashed_job_expires(table):
    expires_at = time.time() + 0.5
    (table.folder / f"{expires_at}_dead.claim").create_text("")
    with lease(table.folder):
        assert time.time() > expires_at


def test_put_writes_only_changes_and_compacts_to_one_version(spark, empty, tmp_path):
    store = Workspace(spark, empty, tmp_path).cells("similar_cells")
    row_counts = []
    for put_index in range(PUTS_PER_COMPACTION):
        cells = [("1", "similar", "2", "same"), ("1", "similar", "3", str(put_index))]
        store.put(spark.createDataFrame(cells, store.read().columns[:4]))
        row_counts.append(store.read().count())
    assert row_counts == [*range(2, PUTS_PER_COMPACTION + 1), 2]
    assert to_sorted_tuples(store.read().drop("written_at")) == cells


def test_put_supersedes_future_dated_version(spark, odd, tmp_path):
    store = Workspace(spark, odd, tmp_path).cells("similar_cells")
    existing_df = store.read().filter("row_key = '1' AND qualifier = '9'")
    store.put(existing_df.drop("written_at").withColumn("cell_value", lit("0.25")))
    versions_df = store.read().filter("row_key = '1' AND qualifier = '9'")
    assert to_sorted_tuples(
        versions_df.agg(count("*"), latest_version()["cell_value"])
    ) == [(2, "0.25")]


def test_writes_with_same_timestamp_create_distinct_versions(spark, odd, tmp_path):
    store = Workspace(spark, odd, tmp_path).cells("recall_cells")
    cell_df = spark.createDataFrame(
        [("new", "history", "item", "1")], store.read().columns[:4]
    )
    store.add_versions(cell_df, NEW)
    store.add_versions(cell_df, NEW)
    keys_df = spark.createDataFrame([("new",), ("new",), ("absent",)], "sn string")
    timestamps = to_sorted_tuples(store.look_up(keys_df).select("written_at"))
    assert len(timestamps) == len(set(timestamps)) == 2


def test_schema_mismatch_error_lists_invalid_columns(spark, tmp_path):
    spark.createDataFrame([(1, "p")], "sn int, province string").write.parquet(
        str(tmp_path / "user_info.parquet")
    )
    with pytest.raises(
        SchemaMismatchError, match="sn is int, expected string; city is missing"
    ):
        read_input(spark, str(tmp_path), "user_info")


def test_narrow_integers_and_timestamp_ntz_are_accepted(spark):
    input_df = spark.sql(
        "SELECT 'p' AS payload, 1 AS msg_offset, 2Y AS shard, TIMESTAMP_NTZ '2024-01-20' AS sent_at"
    )
    expected_df = spark.createDataFrame(
        [(1, 2, NEW, "p")], INPUT_SCHEMAS["watch_messages"]
    )
    conformed_df = conform_to_schema(input_df, "watch_messages")
    assert (conformed_df.dtypes, to_sorted_tuples(conformed_df)) == (
        expected_df.dtypes,
        to_sorted_tuples(expected_df),
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
