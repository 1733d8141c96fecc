"""Upserts and change detection between source and target DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when


def upsert_by_key(
    target_df: DataFrame, source_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert source rows into the target. A matched row is replaced entirely, even by null values.

    ``origin`` records the outcome for each key: ``inserted``, ``updated`` or ``kept``.
    """
    value_cols = [name for name in source_df.columns if name not in key_cols]
    old_df = target_df.select(*key_cols, struct(*value_cols).alias("old"))
    new_df = source_df.select(*key_cols, struct(*value_cols).alias("new"))
    merge_action = (
        when(col("new").isNull(), "kept")
        .when(col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        old_df.join(new_df, list(key_cols), "full")
        .select(
            *key_cols, coalesce("new", "old").alias("row"), merge_action.alias("origin")
        )
        .select(*key_cols, "row.*", "origin")
    )


def get_changed_rows(
    target_df: DataFrame, source_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is new or whose values differ from the target."""
    return source_df.subtract(
        target_df.join(source_df, list(key_cols), "left_semi").select(
            *source_df.columns
        )
    )
