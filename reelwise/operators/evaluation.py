"""Evaluation metrics for binary classification."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    ln,
    spark_partition_id,
    try_divide,
    when,
    zeroifnull,
)


def predicted_label() -> Column:
    return (col("probability") > 0.5).cast("int").alias("prediction")


def with_label_counts(df: DataFrame) -> DataFrame:
    """Add ``positives`` and ``negatives`` count columns derived from the 0/1 ``label``."""
    return df.withColumns({"positives": col("label"), "negatives": 1 - col("label")})


def area_under_roc(df: DataFrame, score: Column) -> DataFrame:
    """Return one row of ``positives``, ``negatives`` and the exact ``auc``, counting ties as half.

    Label counts are aggregated by score and range-partitioned. Concordant pairs are counted within
    each partition; pairs that span partitions are derived from the per-partition totals.
    """
    totals = [F.sum(name).alias(name) for name in ("positives", "negatives")]

    def negatives_below(window) -> Column:
        return F.sum("negatives").over(window) - col("negatives")

    positives = col("positives").cast("double")
    score_window = Window.partitionBy("range").orderBy("score")
    partition_totals = (
        df.groupBy(score.alias("score"))
        .agg(*totals)
        .repartitionByRange("score")
        .withColumn("range", spark_partition_id())
        .withColumn(
            "ordered",
            positives * (negatives_below(score_window) + col("negatives") / 2),
        )
        .groupBy("range")
        .agg(*totals, F.sum("ordered").alias("ordered"))
    )
    cross_partition_pairs = positives * negatives_below(Window.orderBy("range"))
    return partition_totals.withColumn(
        "ordered", col("ordered") + cross_partition_pairs
    ).agg(
        zeroifnull(F.sum("positives")).alias("positives"),
        zeroifnull(F.sum("negatives")).alias("negatives"),
        try_divide(F.sum("ordered"), F.sum(positives) * F.sum("negatives")).alias(
            "auc"
        ),
    )


def mean_log_loss() -> Column:
    """Return an aggregate expression for the mean log loss over ``label`` and ``probability``."""
    probability = col("probability")
    true_class_prob = when(col("label") == 1, probability).otherwise(1 - probability)
    return avg(coalesce(-ln(true_class_prob), lit(float("inf"))))
