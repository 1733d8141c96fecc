"""Interest scores, labeled samples and data quality checks for the play table."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, ln, try_divide, when

from reelwise.functions.times import age_in_days, parse_time, parse_time_or_epoch
from reelwise.operators.groups import find_skewed_keys, skew_join, skew_join_parts

UNKNOWN_USER = "unknown"
# The score of a complete play, before decay.
MAX_SCORE = 10
# A play indicates interest if its watch ratio exceeds this threshold.
INTEREST_RATIO_THRESHOLD = 0.1


def watch_ratio() -> Column:
    return try_divide("duration", "length_s")


def find_skewed_items(plays: DataFrame) -> list[int]:
    """Return items with too many plays for one task, or none for a stream, which can't be counted."""
    return [] if plays.isStreaming else find_skewed_keys(plays, "item_id")


def join_item_length(
    plays: DataFrame, items: DataFrame, skewed_items: Sequence[int] = ()
) -> DataFrame:
    """Add ``length_s``, keeping only plays with a user, a duration and a positive item length."""
    return skew_join(
        _filter_complete_plays(plays), _lengths(items), "item_id", skewed_items
    )


def count_unmatched(plays: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row with counts of plays of uncataloged items and of items with invalid length."""
    item_counts = (
        plays.groupBy("item_id")
        .count()
        .join(_select_catalog_items(items), "item_id", "left")
    )
    return _count_check_failures(item_counts, **_item_checks())


def add_play_age(actions: DataFrame, as_of: datetime) -> DataFrame:
    acted_at = parse_time_or_epoch(col("action_time"))
    return actions.select(
        "sn",
        "item_id",
        "action_time",
        parse_time(col("action_time")).isNotNull().alias("time_valid"),
        acted_at.alias("acted_at"),
        age_in_days(acted_at, as_of).alias("age_days"),
    )


def score_plays(actions: DataFrame, items: DataFrame, as_of: datetime) -> DataFrame:
    """Score each play by its watch ratio, with logarithmic time decay.

    A play longer than its item is treated as an unattended device and scores 0.
    """
    return _compute_scores(
        join_item_length(
            _add_action_timestamp(actions), items, find_skewed_items(actions)
        ),
        as_of,
    )


def aggregate_best_scores(
    actions: DataFrame, items: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the maximum score (floored at 0), latest play time and play count per user and item."""

    def aggregate_scores(plays: DataFrame) -> DataFrame:
        play_scores = _compute_scores(plays, as_of).select(
            "sn",
            "item_id",
            greatest("score", lit(0.0)).alias("score"),
            col("acted_at").alias("last_time"),
            lit(1).alias("plays"),
        )
        return merge_best_scores(play_scores)

    return _aggregate_by_item(_add_action_timestamp(actions), items, aggregate_scores)


def merge_best_scores(partial_scores: DataFrame) -> DataFrame:
    """Merge the results of :func:`aggregate_best_scores` for separate sets of plays."""
    return partial_scores.groupBy("sn", "item_id").agg(
        F.max("score").alias("score"),
        F.max("last_time").alias("last_time"),
        F.sum("plays").alias("plays"),
    )


def label_plays(
    actions: DataFrame, items: DataFrame, skewed_items: Sequence[int] = ()
) -> DataFrame:
    """Add ``length_s`` and ``label``, which is 1 for a play that indicates interest."""
    label = (watch_ratio() > INTEREST_RATIO_THRESHOLD).cast("int")
    return join_item_length(actions, items, skewed_items).select(
        *actions.columns, "length_s", label.alias("label")
    )


def get_partially_watched(actions: DataFrame, items: DataFrame) -> DataFrame:
    """Return each identified user's items with an unfinished play above the interest threshold."""
    is_partial = (col("duration") < col("length_s")) & (
        watch_ratio() > INTEREST_RATIO_THRESHOLD
    )

    def select_partial_pairs(plays: DataFrame) -> DataFrame:
        return plays.filter(is_partial).select("sn", "item_id").distinct()

    return _aggregate_by_item(actions, items, select_partial_pairs).filter(
        col("sn") != UNKNOWN_USER
    )


def audit_plays(actions: DataFrame, items: DataFrame, users: DataFrame) -> DataFrame:
    """Count the plays that fail each data quality check.

    Plays are pre-aggregated before each join to limit skew from high-volume users and items.
    """
    sn = col("sn")
    duration = col("duration")
    length = col("length_s")
    known_users = users.select("sn", lit(True).alias("listed")).distinct()
    user_metrics = _count_check_failures(
        actions.groupBy("sn").count().join(known_users, "sn", "left"),
        null_user=sn.isNull(),
        unknown_user=sn == UNKNOWN_USER,
        unlisted_user=(sn != UNKNOWN_USER) & col("listed").isNull(),
    )
    item_metrics = _count_check_failures(
        actions.groupBy("item_id", "duration")
        .count()
        .join(_select_catalog_items(items), "item_id", "left"),
        **_item_checks(),
        bad_duration=duration.isNull() | (duration < 0),
        over_length=(length > 0) & (duration > length),
    )
    row_metrics = (
        actions.groupBy(*actions.columns)
        .count()
        .agg(
            _sum_or_zero(col("count")).alias("all_rows"),
            _sum_or_zero(col("count") - 1).alias("repeated"),
            _count_where(parse_time(col("action_time")).isNull()).alias("bad_time"),
        )
    )
    row_report, user_report, item_report = (
        metrics.unpivot([], metrics.columns, "check_name", "action_count")
        for metrics in (row_metrics, user_metrics, item_metrics)
    )
    return row_report.union(user_report).union(item_report)


def _filter_complete_plays(plays: DataFrame) -> DataFrame:
    return plays.filter(col("sn").isNotNull() & col("duration").isNotNull())


def _lengths(items: DataFrame) -> DataFrame:
    return items.filter(col("length_s") > 0).select("item_id", "length_s")


def _aggregate_by_item(
    plays: DataFrame, items: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join plays to item lengths and apply ``aggregate_fn`` in the same tasks as the join."""
    play_count = 0 if plays.isStreaming else plays.count()
    joined_parts = skew_join_parts(
        _filter_complete_plays(plays),
        _lengths(items),
        "item_id",
        find_skewed_items(plays),
        play_count,
    )
    return reduce(DataFrame.union, map(aggregate_fn, joined_parts))


def _add_action_timestamp(actions: DataFrame) -> DataFrame:
    return actions.withColumn("acted_at", parse_time_or_epoch(col("action_time")))


def _compute_scores(plays: DataFrame, as_of: datetime) -> DataFrame:
    age_days = greatest(age_in_days(col("acted_at"), as_of), lit(1))
    score = when(col("duration") > col("length_s"), 0.0).otherwise(
        watch_ratio() * MAX_SCORE * col("decay")
    )
    plays_with_decay = plays.withColumn("decay", 1 / (ln(age_days) + 1))
    return plays_with_decay.select(
        "sn", "item_id", "duration", "acted_at", "decay", score.alias("score")
    )


def _select_catalog_items(items: DataFrame) -> DataFrame:
    return items.select("item_id", "length_s", lit(True).alias("listed"))


def _item_checks() -> dict[str, Column]:
    return {
        "unlisted_item": col("listed").isNull(),
        "bad_length": col("listed") & (coalesce("length_s", lit(0)) <= 0),
    }


def _count_check_failures(play_counts: DataFrame, **checks: Column) -> DataFrame:
    return play_counts.agg(
        *(_count_where(condition).alias(name) for name, condition in checks.items())
    )


def _count_where(condition: Column) -> Column:
    return _sum_or_zero(when(condition, col("count")))


def _sum_or_zero(count: Column) -> Column:
    return coalesce(F.sum(count), lit(0))
