"""Candidate recall, recommendation history and their serialization in the recall store."""

import re
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    size,
    split,
    struct,
    when,
    zeroifnull,
)

from reelwise.functions.parsing import evaluate_once, parse_id
from reelwise.functions.times import timestamp_literal
from reelwise.operators.groups import (
    SKEW_THRESHOLD_ROWS,
    JOINED_ROWS_PER_TASK,
    FanOutJoin,
    repartition_for_fan_out,
    collect_sorted_lists,
    collect_sorted_chunks,
)
from reelwise.sources.cells import make_cell_columns
from reelwise.sources.scratch import materialize

# List cell format: <strategy or history> / item = <id>|<id>|...
STRATEGIES = ("als", "content", "online")
HISTORY_FAMILY = "history"
LIST_QUALIFIER = "item"
LIST_SEPARATOR = "|"

RETENTION_DAYS = 30


def prepare_links(links: DataFrame) -> FanOutJoin:
    """Build a reusable fan-out join from ``item_id`` to ``similar_id``."""
    return FanOutJoin(links, "item_id", "similar_id")


def follow_links(watched: DataFrame, links: FanOutJoin) -> DataFrame:
    """Return items similar to each user's watched items, with link count and minimum distance.

    ``watched`` is scanned several times.
    """
    return (
        _expand_links(watched, links)
        .groupBy("sn", col("similar_id").alias("item_id"))
        .agg(count("*").alias("source_count"), F.min("distance").alias("best_distance"))
    )


def linked_items(watched: DataFrame, links: FanOutJoin, few: bool = False) -> DataFrame:
    """Return the user-item pairs of :func:`follow_links` without the link statistics.

    Set ``few`` for small inputs to skip the row count used to size the join.
    """
    joined = links.join(watched) if few else _expand_links(watched, links)
    return joined.select("sn", col("similar_id").alias("item_id")).distinct()


def read_history(cells: DataFrame) -> DataFrame:
    """Return every item ever recommended to each user.

    The history is append-only, so all cell versions are included.
    """
    return (
        explode_item_lists(cells, [HISTORY_FAMILY])
        .groupBy("sn", "item_id")
        .agg(
            F.min("written_at").alias("first_offered_at"),
            F.max("written_at").alias("last_offered_at"),
        )
    )


def exclude_previously_recommended(
    candidates: DataFrame, cells: DataFrame
) -> DataFrame:
    """Anti-join candidates against each user's history. ``cells`` is scanned twice.

    Spark estimates the history's size from its compressed lists and would broadcast all of it.
    To avoid that, count its ids first and derive the number of partitions from the count.
    """
    join_keys = ["sn", "item_id"]
    history_cells = cells.filter(col("col_family") == HISTORY_FAMILY)
    [id_count] = history_cells.agg(
        zeroifnull(F.sum(array_size(_split_list_value())))
    ).first()
    min_partitions = id_count // JOINED_ROWS_PER_TASK
    if not min_partitions:
        return candidates.join(
            explode_item_lists(history_cells, [HISTORY_FAMILY]), join_keys, "left_anti"
        )
    history_items = explode_item_lists(
        repartition_for_fan_out(
            history_cells, "row_key", "cell_value", at_least=min_partitions
        ),
        [HISTORY_FAMILY],
    )
    history_pairs = repartition_for_fan_out(
        history_items.select(*join_keys), *join_keys, at_least=min_partitions
    ).distinct()
    return candidates.join(history_pairs.hint("shuffle_hash"), join_keys, "left_anti")


def drop_expired_lists(
    cells: DataFrame, as_of: datetime, days: int = RETENTION_DAYS
) -> DataFrame:
    """Drop recall lists that are at least ``days`` old, keeping all other cells."""
    is_recent = col("written_at") > timestamp_literal(as_of - timedelta(days=days))
    return cells.filter(is_recent | ~col("col_family").isin(*STRATEGIES))


def pool_candidates(
    cells: DataFrame, as_of: datetime, days: int = RETENTION_DAYS
) -> DataFrame:
    """Return each user's unexpired candidates, with the strategies that recalled them."""
    # Using one flag per strategy instead of collect_set keeps this a fixed-width hash aggregate.
    recalled_by = [
        when(bool_or(col("family") == strategy), strategy)
        for strategy in sorted(STRATEGIES)
    ]
    return (
        explode_item_lists(drop_expired_lists(cells, as_of, days), STRATEGIES)
        .groupBy("sn", "item_id")
        .agg(
            array_compact(array(*recalled_by)).alias("strategies"),
            F.max("written_at").alias("last_recalled_at"),
        )
    )


def collect_user_lists(
    users: DataFrame,
    cells: DataFrame,
    as_of: datetime,
    days: int = RETENTION_DAYS,
    heavy_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Collect the history and each strategy's unexpired items into arrays per ``sn`` in ``users``.

    Arrays are deduplicated, sorted ascending and never truncated. They are empty if no items match.
    """
    families = (HISTORY_FAMILY, *STRATEGIES)
    exploded_items = explode_item_lists(
        drop_expired_lists(cells, as_of, days), families
    )
    entries = exploded_items.select(
        concat_ws(":", "family", "sn").alias("list"), "item_id"
    ).distinct()
    item_lists = collect_sorted_lists(
        materialize(entries), "list", "item_id", heavy_rows
    )
    family, sn = (split("list", ":", 2)[index] for index in (0, 1))
    lists_by_family = map_from_entries(collect_list(struct(family, "members"))).alias(
        "lists"
    )
    user_lists = users.join(
        item_lists.groupBy(sn.alias("sn")).agg(lists_by_family), "sn", "left"
    )
    list_columns = {
        f"{name}_items": coalesce(col("lists")[name], array()) for name in families
    }
    return user_lists.withColumns(list_columns).select("sn", *list_columns)


def find_missing_from_history(cells: DataFrame) -> DataFrame:
    """Return recalled items missing from the history, with their first recall's strategy and time."""
    return (
        exclude_previously_recommended(explode_item_lists(cells, STRATEGIES), cells)
        .groupBy("sn", "item_id")
        .agg(F.min(struct("written_at", "family")).alias("first"))
        .select(
            "sn",
            "item_id",
            col("first.family").alias("strategy"),
            col("first.written_at").alias("offered_at"),
        )
    )


def compute_hit_rates(candidates: DataFrame, watch_events: DataFrame) -> DataFrame:
    """Compute each strategy's hit rate, where a hit is a candidate watched after its last recall."""
    latest_watches = watch_events.groupBy("sn", "item_id").agg(
        F.max("sent_at").alias("watched_at")
    )
    is_hit = col("watched_at") > col("last_recalled_at")
    return (
        candidates.join(latest_watches, ["sn", "item_id"], "left")
        .select(explode("strategies").alias("strategy"), is_hit.alias("is_hit"))
        .groupBy("strategy")
        .agg(count("*").alias("candidates"), count_if("is_hit").alias("hits"))
        .withColumn("hit_rate", col("hits") / col("candidates"))
    )


def compute_history_growth(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count each user's distinct history items before and after, and added entries with duplicates."""
    entries = (
        explode_item_lists(before, [HISTORY_FAMILY])
        .select("sn", "item_id", lit(1).alias("before"), lit(0).alias("after"))
        .union(
            explode_item_lists(after, [HISTORY_FAMILY]).select(
                "sn", "item_id", lit(0), lit(1)
            )
        )
    )
    return (
        entries.groupBy("sn", "item_id")
        .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
        .groupBy("sn")
        .agg(
            count_if(col("before") > 0).alias("stored_items"),
            F.sum(col("after") - col("before")).alias("added_items"),
            count_if(col("after") > 0).alias("total_items"),
        )
    )


def explode_item_lists(cells: DataFrame, families: Sequence[str]) -> DataFrame:
    """Explode all list versions in the given column families into one row per valid item id."""
    return (
        cells.filter(col("col_family").isin(*families))
        .withColumn("piece", explode(_split_list_value()))
        .select(
            col("row_key").alias("sn"),
            evaluate_once(parse_id(col("piece"))).alias("item_id"),
            col("col_family").alias("family"),
            "written_at",
        )
        .filter(col("item_id").isNotNull())
    )


def build_list_cells(
    recommendations: DataFrame,
    families: Sequence[str],
    max_items: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Serialize each user's recommendations as one list cell per column family.

    Oversized lists are split into chunks, identified by ``piece``, that become versions of the cell.
    """
    cell_columns = make_cell_columns(
        col("sn"), col("family"), lit(LIST_QUALIFIER), col("text")
    )
    return (
        collect_sorted_chunks(recommendations, "sn", "item_id", max_items)
        .select("sn", "piece", _serialize_list().alias("text"))
        .withColumn("family", explode(lit(list(families))))
        .select(*cell_columns, "piece")
    )


def collect_recommendation_lists(recommendations: DataFrame) -> DataFrame:
    """Return one row per user with their full serialized recommendation list and its size."""
    return collect_sorted_lists(recommendations, "sn", "item_id").select(
        "sn",
        _serialize_list().alias("item_list"),
        size("members").cast("bigint").alias("item_count"),
    )


def _expand_links(watched: DataFrame, links: FanOutJoin) -> DataFrame:
    """Join watched items to their links in bounded partitions, colocating rows by user and item."""
    return links.join_evenly(
        watched, JOINED_ROWS_PER_TASK, then_by=["sn", "similar_id"]
    )


def _split_list_value() -> Column:
    return split("cell_value", re.escape(LIST_SEPARATOR))


def _serialize_list() -> Column:
    return array_join(col("members").cast("array<string>"), LIST_SEPARATOR)
