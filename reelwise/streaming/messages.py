"""Transformations for live play messages that work on both streaming and batch DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, size, split

from reelwise.functions.parsing import (
    evaluate_all_once,
    evaluate_once,
    first_failure_reason,
    parse_id,
    parse_integer,
)
from reelwise.operators.feeds import ParseResult, split_valid_invalid
from reelwise.operators.plays import MAX_SCORE, watch_ratio, join_item_length

# A live play triggers recall and counts toward hot items if its watch ratio exceeds this threshold.
QUALIFYING_WATCH_RATIO = 0.5

_POSITION_COLUMNS = ["shard", "msg_offset", "sent_at"]


def parse_messages(messages: DataFrame) -> ParseResult:
    """Parse ``sn,item_id,duration`` payloads into typed events. Extra fields are ignored."""
    typed_columns = evaluate_all_once(
        sn=get("fields", 0),
        item_id=parse_id(get("fields", 1)),
        duration=parse_integer(get("fields", 2)),
    )
    failure_reason = first_failure_reason(
        no_payload=col("payload").isNull(),
        too_few_fields=size("fields") < 3,
        empty_sn=col("sn") == "",
        bad_item_id=col("item_id").isNull(),
        bad_duration=col("duration").isNull(),
    )
    parsed_df = messages.withColumn(
        "fields", evaluate_once(split("payload", ","))
    ).select("*", typed_columns)
    event_columns = [*_POSITION_COLUMNS, "sn", "item_id", "duration"]
    return split_valid_invalid(
        parsed_df, failure_reason, event_columns, [*_POSITION_COLUMNS, "payload"]
    )


def score_qualifying_plays(events: DataFrame, items: DataFrame) -> DataFrame:
    """Return the plays above the qualifying watch ratio, with an undecayed, uncapped score."""
    return (
        join_item_length(events, items)
        .filter(watch_ratio() > QUALIFYING_WATCH_RATIO)
        .select(
            *_POSITION_COLUMNS,
            "sn",
            "item_id",
            (watch_ratio() * MAX_SCORE).alias("score")
        )
    )


def count_plays(plays: DataFrame, *group_keys: str) -> DataFrame:
    return plays.groupBy(*group_keys).agg(count("*").alias("hot_count"))


def add_up_hot(counts: DataFrame) -> DataFrame:
    """Sum the partial counts from :func:`count_plays` by key."""
    group_keys = counts.drop("hot_count").columns
    return counts.groupBy(*group_keys).agg(F.sum("hot_count").alias("hot_count"))
