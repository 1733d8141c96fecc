"""Streaming jobs for play events.

By default, each job processes the available data and stops; rerunning with the same ``out_dir``
resumes where it left off. Set ``live`` to keep it running, and set ``kafka`` to a topic name to
read from Kafka instead of files.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from reelwise.functions.times import DEFAULT_AS_OF, truncate_to_hour
from reelwise.operators.groups import top_rows
from reelwise.operators.links import linked_pairs
from reelwise.operators.plays import aggregate_best_scores, count_unmatched
from reelwise.operators.recall import (
    compute_history_growth,
    linked_items,
    prepare_links,
)
from reelwise.plans.recall import publish_content_recommendations
from reelwise.plans.similarity import exact_pairs_stage, publish_similar_pairs
from reelwise.session import run_concurrently
from reelwise.sources.scratch import materialize
from reelwise.sources.workspace import Workspace
from reelwise.streaming.messages import (
    count_plays,
    parse_messages,
    score_qualifying_plays,
)
from reelwise.streaming.online import OnlineRecall
from reelwise.streaming.runner import (
    LIVE_INTERVAL,
    run_stream,
    run_with_injected_failure,
    start_stream,
)
from reelwise.streaming.sinks import IncrementalTable, stream_into_table
from reelwise.streaming.sources import file_stream, message_stream

__all__ = [
    "watch_event_ingest",
    "qualified_watches",
    "hot_item_counter",
    "hot_items_hourly",
    "hot_items_top",
    "user_item_scores_stream",
    "online_recall",
    "online_history_restart",
    "online_recall_live_stores",
    "recall_strategy_chain",
]


def watch_event_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    live: bool = False,
    kafka: str | None = None,
) -> DataFrame:
    """Parse streamed play messages into the `watch_events` table and quarantine malformed ones."""
    ws = Workspace(spark, data_dir, out_dir)
    events = IncrementalTable(ws, "watch_events")
    quarantine = IncrementalTable(ws, "quarantine/watch_events")

    def process_batch(batch: DataFrame, write_id: str) -> None:
        accepted, rejected = parse_messages(batch)
        run_concurrently(
            spark,
            lambda: events.add(accepted, write_id),
            lambda: quarantine.add(rejected, write_id),
        )

    run_stream(ws, "watch_events", message_stream(ws, kafka, live), process_batch, live)
    return events.read()


def qualified_watches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    live: bool = False,
    kafka: str | None = None,
) -> DataFrame:
    """Store streamed plays with a watch ratio above 0.5 and count plays with no matching item."""
    ws = Workspace(spark, data_dir, out_dir)
    events = parse_messages(message_stream(ws, kafka, live)).accepted
    watches = IncrementalTable(ws, "qualified_watches")
    unmatched = IncrementalTable(ws, "unmatched_watches")

    def process_batch(batch: DataFrame, write_id: str) -> None:
        items = ws.items()
        run_concurrently(
            spark,
            lambda: watches.add(score_qualifying_plays(batch, items), write_id),
            lambda: unmatched.add(count_unmatched(batch, items), write_id),
        )

    run_stream(ws, "qualified_watches", events, process_batch, live)
    ws.report("qualified_watches", unmatched.read())
    return watches.read()


def hot_item_counter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    live: bool = False,
    kafka: str | None = None,
) -> DataFrame:
    """Maintain a running count per item of streamed plays with a watch ratio above 0.5."""
    ws = Workspace(spark, data_dir, out_dir)

    def count_by_item(messages: DataFrame) -> DataFrame:
        return count_plays(_get_qualifying_plays(ws, messages), "item_id")

    return stream_into_table(
        ws, "hot_items", message_stream(ws, kafka, live), count_by_item, live
    )


def hot_items_hourly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    live: bool = False,
    kafka: str | None = None,
) -> DataFrame:
    """Count qualifying plays per item and event-time hour (`sent_at`), including late messages."""
    ws = Workspace(spark, data_dir, out_dir)

    def count_by_hour(messages: DataFrame) -> DataFrame:
        plays = _get_qualifying_plays(ws, messages).withColumn(
            "hour_start", truncate_to_hour(col("sent_at"))
        )
        return count_plays(plays, "hour_start", "item_id")

    return stream_into_table(
        ws, "hot_items_hourly", message_stream(ws, kafka, live), count_by_hour, live
    )


def hot_items_top(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, top: int = 100
) -> DataFrame:
    """Return the most popular items from the stored counters, or from all messages if none exist.

    Two streams maintain counters. The table with the higher total play count is more up to date.
    """
    ws = Workspace(spark, data_dir, out_dir)
    tables = (IncrementalTable(ws, name) for name in ("hot_items", "online_hot_items"))
    if counters := [table.read() for table in tables if table.exists()]:
        counts = max(
            counters, key=lambda df: df.agg(F.sum("hot_count")).first()[0] or 0
        )
    else:
        counts = count_plays(
            _get_qualifying_plays(ws, ws.read("watch_messages")), "item_id"
        )
    return top_rows(counts, [desc("hot_count"), "item_id"], top)


def user_item_scores_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    live: bool = False,
) -> DataFrame:
    """Update user-item scores incrementally as action files arrive, without rereading old files."""
    ws = Workspace(spark, data_dir, out_dir)

    def aggregate_scores(actions: DataFrame) -> DataFrame:
        return aggregate_best_scores(actions, ws.items(), as_of)

    actions = file_stream(ws, "user_action", live)
    return stream_into_table(ws, "user_item_scores", actions, aggregate_scores, live)


def online_recall(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    live: bool = False,
    kafka: str | None = None,
) -> DataFrame:
    """Recommend items similar to those watched in the play stream and update hot item counts."""
    ws = Workspace(spark, data_dir, out_dir)
    recall = OnlineRecall(ws)
    run_stream(ws, recall.name, message_stream(ws, kafka, live), recall, live)
    return recall.offers.read()


def online_history_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate an online recall crash to show that no recommendation is lost or duplicated.

    The stream fails after writing its first micro-batch but before committing it, so the batch is
    replayed on restart. The result reports the growth of the recommendation history.
    """
    ws = Workspace(spark, data_dir, out_dir)
    store = ws.cells("recall_cells")
    initial_cells = store.read()
    run_with_injected_failure(
        ws, OnlineRecall.name, message_stream(ws), OnlineRecall(ws)
    )
    run_stream(ws, OnlineRecall.name, message_stream(ws), OnlineRecall(ws))
    return compute_history_growth(initial_cells, store.read())


def online_recall_live_stores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    live: bool = False,
    kafka: str | None = None,
) -> DataFrame:
    """Refresh the similarity store and run content recall concurrently with online recall.

    Neither blocks the other. Each micro-batch uses the latest stored links, and a user-item pair
    is attributed to the first strategy that recommends it. The result contains recommendations
    from both. `needed_fresh_link` flags online recommendations that the initial snapshot of the
    similarity store could not have produced.
    """
    ws = Workspace(spark, data_dir, out_dir)
    recall = OnlineRecall(ws)
    initial_links = prepare_links(
        materialize(linked_pairs(ws.cells("similar_cells").read()))
    )
    query = start_stream(
        ws,
        recall.name,
        message_stream(ws, kafka, live),
        recall,
        LIVE_INTERVAL if live else None,
    )
    try:
        publish_similar_pairs(ws, exact_pairs_stage.store(ws))
        content_recs = publish_content_recommendations(ws, as_of)
        query.awaitTermination()
    finally:
        query.stop()
    flag_col = "needed_fresh_link"
    reachable = linked_items(recall.plays.read(), initial_links).withColumn(
        flag_col, lit(False)
    )
    online_recs = (
        recall.offers.read()
        .join(reachable, ["sn", "item_id"], "left")
        .fillna({flag_col: True})
    )
    return online_recs.union(
        content_recs.select("*", lit("content"), lit(None).cast("boolean"))
    )


def recall_strategy_chain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run content recall, then online recall, sharing a history to deduplicate recommendations."""
    ws = Workspace(spark, data_dir, out_dir)
    content_recs = publish_content_recommendations(ws, as_of).withColumn(
        "strategy", lit("content")
    )
    return content_recs.unionByName(online_recall(spark, data_dir, ws.out_dir))


def _get_qualifying_plays(ws: Workspace, messages: DataFrame) -> DataFrame:
    return score_qualifying_plays(parse_messages(messages).accepted, ws.items())
