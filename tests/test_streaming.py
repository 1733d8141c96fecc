import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelwise.plans import live
from reelwise.plans.recall import content_recall
from reelwise.sources.cells import CellStore
from reelwise.sources.inputs import INPUT_SCHEMAS, input_path
from reelwise.sources.workspace import Workspace
from reelwise.streaming import sinks
from reelwise.streaming.online import OnlineRecall
from reelwise.streaming.runner import (
    LIVE_INTERVAL,
    run_stream,
    run_with_injected_failure,
    start_stream,
)
from reelwise.streaming.sources import (
    kafka_records_to_messages,
    kafka_options,
    message_stream,
)
from tests.odd_tables import MESSAGES, NEW, EDGE_CASE_TABLES
from tests.support import (
    read_added_items,
    assert_same_rows,
    read_report,
    run_reference_sql,
    to_sorted_tuples,
    write_input,
)

CELL_COLUMNS = ["row_key", "col_family", "qualifier", "cell_value"]


def copy_inputs_without_table(
    source_dir: str, target_dir: Path, table_name: str
) -> str:
    shutil.copytree(
        source_dir, target_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
    )
    return str(target_dir)


@pytest.mark.parametrize(
    "job, table",
    [
        (live.watch_event_ingest, "watch_messages"),
        (live.hot_item_counter, "watch_messages"),
        (live.hot_items_hourly, "watch_messages"),
        (live.user_item_scores_stream, "user_action"),
    ],
)
def test_second_run_processes_only_new_files(
    spark, odd, tmp_path, monkeypatch, job, table
):
    monkeypatch.setattr(sinks, "BATCHES_PER_FOLD", 2)
    data_dir = copy_inputs_without_table(odd, tmp_path / "data", table)
    rows = EDGE_CASE_TABLES[table]
    write_input(data_dir, table, rows[0::3], part="first")
    job(spark, data_dir, tmp_path / "out")
    write_input(data_dir, table, rows[1::3], part="second")
    write_input(data_dir, table, rows[2::3], part="third")
    assert_same_rows(
        job(spark, data_dir, tmp_path / "out"), run_reference_sql(odd, job.__name__)
    )


@pytest.mark.parametrize("form", ["file", "catalog"])
def test_counts_all_messages_after_source_table_grows(spark, odd, tmp_path, form):
    folder = data_dir = copy_inputs_without_table(
        odd, tmp_path / "data", "watch_messages"
    )
    write_input(
        folder, "watch_messages", MESSAGES[::2], "first" if form == "catalog" else None
    )
    if form == "catalog":
        data_dir = "catalog:growing"
        spark.sql("CREATE DATABASE growing")
        for name in ("watch_messages", "item_info"):
            spark.catalog.createTable(f"growing.{name}", path=input_path(folder, name))
    live.hot_item_counter(spark, data_dir, tmp_path / "out")
    if form == "catalog":
        write_input(folder, "watch_messages", MESSAGES[1::2], part="second")
    else:
        write_input(folder, "watch_messages", MESSAGES)
    for _ in range(2):
        counts_df = live.hot_item_counter(spark, data_dir, tmp_path / "out")
        assert_same_rows(counts_df, run_reference_sql(odd, "hot_item_counter"))


def test_live_mode_rejects_single_file_source(spark, odd):
    with pytest.raises(ValueError, match="needs a folder"):
        live.hot_item_counter(spark, odd, live=True)


def test_stored_counters_are_updated_after_each_batch(spark, odd, tmp_path):
    ws = Workspace(spark, odd, tmp_path)
    totals = []

    def count_per_shard(batch_df):
        totals.append(
            sum(
                count
                for _, count in to_sorted_tuples(
                    sinks.IncrementalTable(ws, "hot_items").read()
                )
            )
        )
        return batch_df.groupBy("shard").count().toDF("item_id", "hot_count")

    result_df = sinks.stream_into_table(
        ws, "hot_items", message_stream(ws), count_per_shard
    )
    assert 0 == totals[0] < totals[1] < totals[2] < len(MESSAGES)
    expected = sorted(Counter(shard for _, shard, _, _ in MESSAGES).items())
    assert (
        to_sorted_tuples(result_df)
        == to_sorted_tuples(ws.table("hot_items").read())
        == expected
    )


def test_injected_failure_replays_batch_with_same_write_id(spark, odd, tmp_path):
    ws = Workspace(spark, odd, tmp_path)
    deliveries = []

    def record_delivery(batch_df, write_id):
        deliveries.append((write_id, batch_df.count()))

    run_with_injected_failure(ws, "notes", message_stream(ws), record_delivery)
    run_stream(ws, "notes", message_stream(ws), record_delivery)
    assert len(deliveries) == 4 and deliveries[0] == deliveries[1]
    assert sum(dict(deliveries).values()) == len(MESSAGES)
    run_stream(ws, "other-notes", message_stream(ws), record_delivery)
    assert len(dict(deliveries)) == 6


def test_online_recall_recovers_from_mid_batch_failure(
    spark, odd, tmp_path, monkeypatch
):
    def simulate_outage(*_):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CellStore, "add_versions", simulate_outage)
        live.online_recall(spark, odd, tmp_path)
    offers_df = live.online_recall(spark, odd, tmp_path)

    ws = Workspace(spark, odd, tmp_path)
    assert_same_rows(offers_df, run_reference_sql(odd, "online_recall"))
    user_item_pairs = to_sorted_tuples(offers_df.drop("strategy"))
    assert (
        read_added_items(ws, "online")
        == read_added_items(ws, "history")
        == user_item_pairs
    )
    assert_same_rows(
        OnlineRecall(ws).hot_items.read(), run_reference_sql(odd, "hot_item_counter")
    )
    valid_count = len(run_reference_sql(odd, "watch_event_ingest"))
    assert ws.quarantine("online_recall").read().count() == len(MESSAGES) - valid_count


def test_live_stream_picks_up_store_writes_without_restart(spark, odd, tmp_path):
    data_dir = copy_inputs_without_table(odd, tmp_path / "data", "watch_messages")
    ws = Workspace(spark, data_dir, tmp_path / "out")
    write_input(data_dir, "watch_messages", [(0, 0, NEW, "u7,4,90")], part="first")
    recall = OnlineRecall(ws)
    query = start_stream(ws, recall.name, message_stream(ws), recall, LIVE_INTERVAL)
    try:
        query.processAllAvailable()
        similarity_cells = [("4", "similar", "70", "1"), ("4", "similar", "71", "1")]
        ws.cells("similar_cells").put(
            spark.createDataFrame(similarity_cells, CELL_COLUMNS)
        )
        history_df = spark.createDataFrame(
            [("u7", "history", "item", "71")], CELL_COLUMNS
        )
        ws.cells("recall_cells").add_versions(history_df, NEW)
        write_input(data_dir, "watch_messages", [(1, 0, NEW, "u7,4,90")], part="second")
        # The first call may return after a directory listing that started before the file was written.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(recall.offers.read()) == [
        ("u7", 5, "online"),
        ("u7", 70, "online"),
    ]


def test_stream_between_batch_read_and_write_does_not_duplicate_offers(
    spark, small, tmp_path, monkeypatch
):
    def run_stream_before_lease(store):
        monkeypatch.undo()
        live.online_recall(spark, small, tmp_path)
        return store.lease()

    monkeypatch.setattr(CellStore, "lease", run_stream_before_lease)
    content_recall(spark, small, tmp_path)
    ws = Workspace(spark, small, tmp_path)
    online_offers = [
        row[:2] for row in to_sorted_tuples(run_reference_sql(small, "online_recall"))
    ]
    content_offers = set(to_sorted_tuples(run_reference_sql(small, "content_offers")))
    assert (
        content_offers & set(online_offers)
        and read_added_items(ws, "online") == online_offers
    )
    assert read_added_items(ws, "content") == sorted(
        content_offers - set(online_offers)
    )
    assert read_added_items(ws, "history") == sorted(
        content_offers | set(online_offers)
    )


def test_stale_similarity_snapshot_is_released(spark, odd, tmp_path):
    ws = Workspace(spark, odd, tmp_path)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    batch_handler = OnlineRecall(ws)
    snapshot_counts = []
    for batch_id in range(3):
        similarity_cells = [("4", "similar", str(70 + batch_id), "1")]
        ws.cells("similar_cells").put(
            spark.createDataFrame(similarity_cells, CELL_COLUMNS)
        )
        batch_handler(ws.read("watch_messages"), f"stream.{batch_id}")
        snapshot_counts.append(len(list(checkpoint_dir.glob("reelwise-*/*"))))
    assert len(set(snapshot_counts)) == 1


def test_malformed_messages_are_quarantined_with_their_reason(spark, odd, tmp_path):
    events_df = live.watch_event_ingest(spark, odd, tmp_path)
    rejected = to_sorted_tuples(
        Workspace(spark, odd, tmp_path).quarantine("watch_events").read()
    )
    assert events_df.count() + len(rejected) == len(MESSAGES)
    assert {row[3:] for row in rejected} >= {
        (None, "no_payload"),
        ("u1,1", "too_few_fields"),
        (",,", "empty_sn"),
        ("u1, 1,99", "bad_item_id"),
        ("u1,1,60.5", "bad_duration"),
    }


def test_messages_for_unknown_or_invalid_items_are_reported(spark, odd, tmp_path):
    live.qualified_watches(spark, odd, tmp_path)
    ws = Workspace(spark, odd, tmp_path)
    item_lengths = dict(to_sorted_tuples(ws.items().select("item_id", "length_s")))
    reason_counts = Counter(
        "unlisted_item" if item_id not in item_lengths else "bad_length"
        for item_id in run_reference_sql(odd, "watch_event_ingest")[
            "item_id"
        ].to_pylist()
        if (item_lengths.get(item_id) or 0) <= 0
    )
    assert read_report(ws, "qualified_watches") == reason_counts


def test_hot_items_top_reads_stored_counters(spark, odd, empty, tmp_path):
    live.hot_item_counter(spark, odd, tmp_path)
    assert_same_rows(
        live.hot_items_top(spark, empty, tmp_path),
        run_reference_sql(odd, "hot_items_top"),
    )


def test_hot_items_top_uses_most_up_to_date_counter_table(spark, empty, tmp_path):
    ws = Workspace(spark, empty, tmp_path)
    for name, count in [("hot_items", 2), ("online_hot_items", 5)]:
        counts_df = spark.createDataFrame(
            [(1, count)], "item_id bigint, hot_count bigint"
        )
        sinks.IncrementalTable(ws, name).add(counts_df, "stream.0")
    assert to_sorted_tuples(live.hot_items_top(spark, empty, tmp_path)) == [(1, 5, 1)]


def test_kafka_records_are_converted_to_messages(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records_df = spark.createDataFrame([(None, "用户,1,2".encode(), 3, 9, NEW)], schema)
    expected_df = spark.createDataFrame(
        [(9, 3, NEW, "用户,1,2")], INPUT_SCHEMAS["watch_messages"]
    )
    assert kafka_records_to_messages(records_df).dtypes == expected_df.dtypes
    assert_same_rows(kafka_records_to_messages(records_df), expected_df)


def test_kafka_address_requires_servers_and_topic():
    options = kafka_options("one.example:9092,two.example:9092/plays")
    assert options["kafka.bootstrap.servers"] == "one.example:9092,two.example:9092"
    assert options["subscribe"] == "plays"
    with pytest.raises(ValueError):
        kafka_options("one.example:9092")


def test_kafka_address_accepts_options_in_query_string():
    options = kafka_options(
        "one.example:9092/plays?kafka.group.id=a/b&startingOffsets=latest"
    )
    expected = {
        "subscribe": "plays",
        "kafka.group.id": "a/b",
        "startingOffsets": "latest",
    }
    assert options.items() >= expected.items()
