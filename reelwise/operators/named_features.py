"""Logistic regression on samples with a 0/1 ``label`` and a set of feature names.

A model is a table of ``feature`` and ``weight``, so the number of features is unbounded.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    explode_outer,
    lit,
    replace,
    size,
    sort_array,
    substring_index,
    zeroifnull,
)

from reelwise.functions.vectors import sigmoid
from reelwise.operators.groups import SKEW_THRESHOLD_ROWS, build_dense_index
from reelwise.operators.logistic import fit_logistic, fit_on_terms, store_examples
from reelwise.operators.shared_weights import SharedWeightsTrainer
from reelwise.sources.scratch import materialize

# Feature names never contain a colon, so neither marker can collide with a name or part of one.
INTERCEPT = ":intercept"
_ESCAPED_LINE_FEED = ":n"

ITERATIONS = 10
STEP_SIZE = 0.1
WEIGHT_DECAY = 0.01
INITIAL_INTERCEPT = 1.0

# Maximum number of weights (8 bytes each) to broadcast as an array. Larger models are joined.
MAX_BROADCAST_WEIGHTS = 4_000_000
# MLlib sends every weight to every task and back in each iteration, which is cheap up to this limit.
MAX_DENSE_WEIGHTS = 100_000

_EXACT_DECIMAL_TYPE = "decimal(38, 22)"
_Weights = TypeVar("_Weights", Column, np.ndarray, float)


def index_feature_names(samples: DataFrame) -> DataFrame:
    """Assign each feature a dense ``feature_number`` and count the samples that contain it."""
    feature_names = samples.select(explode("features").alias("feature"))
    return build_dense_index(feature_names, "feature", "feature_number", "sample_count")


def fit_by_gradient_descent(
    samples: DataFrame,
    key: str,
    iterations: int = ITERATIONS,
    step_size: float = STEP_SIZE,
    max_broadcast: int = MAX_BROADCAST_WEIGHTS,
) -> DataFrame:
    """Fit by full-batch gradient descent, with inverse square root decay of the step size.

    The intercept is decayed and updated like any weight. ``key`` uniquely identifies a sample.
    Features in only one sample need not be broadcast, so do not count toward ``max_broadcast``.
    """
    feature_index = index_feature_names(samples)
    num_features = feature_index.count()
    feature = explode_outer("features").alias("feature")
    terms = samples.select(col(key).alias("sample"), "label", feature)
    steps = [step_size / math.sqrt(iteration + 1) for iteration in range(iterations)]
    if num_features > max_broadcast and (
        shared_features := _shared_features_if_broadcastable(
            feature_index, max_broadcast
        )
    ):
        trainer = SharedWeightsTrainer(terms, "sample", shared_features)
        update_fns = [partial(_apply_gradient_step, step=step) for step in steps]
        return _with_intercept(*trainer.descend(INITIAL_INTERCEPT, update_fns))
    indexed_samples = materialize(_collect_feature_indices(terms, feature_index))
    sample_count = indexed_samples.count()
    if not sample_count:
        return feature_index.select("feature", lit(0.0).alias("weight"))
    fit_fn = _descend_by_broadcast if num_features <= max_broadcast else _fit_with_joins
    weights, intercept = fit_fn(indexed_samples, sample_count, num_features, steps)
    return _with_intercept(feature_index.join(weights, "feature_number"), intercept)


def fit_to_convergence(
    terms: DataFrame,
    key: str,
    l2_penalty: float,
    max_features_per_sample: int = SKEW_THRESHOLD_ROWS,
    max_dense: int = MAX_DENSE_WEIGHTS,
) -> DataFrame:
    """Fit L2-regularized weights from materialized rows of ``key``, ``label`` and ``feature``.

    Samples are assembled into vectors only if none exceeds ``max_features_per_sample``. Otherwise
    the same loss is minimized on the long-format rows. With over ``max_dense`` features, those in
    only one sample are fitted locally in that sample's partition.
    """
    feature_index = build_dense_index(
        terms, "feature", "feature_number", "sample_count"
    )
    num_features = feature_index.count()
    example_id = col(key).alias("example")
    outcome_cols = [
        col("label").alias("positives"),
        (1 - col("label")).alias("negatives"),
    ]
    samples = terms.groupBy(key, "label").count()
    indexed_terms = terms.join(feature_index, "feature")
    max_feature_count, positive_rate = samples.agg(
        zeroifnull(F.max("count")), avg("label")
    ).first()
    if max_feature_count <= max_features_per_sample:
        if (
            num_features > max_dense
            and l2_penalty > 0
            and 0 < positive_rate < 1
            and (shared_features := _shared_features_if_broadcastable(feature_index))
        ):
            return _with_intercept(
                *SharedWeightsTrainer(terms, key, shared_features).minimise(
                    l2_penalty, positive_rate
                )
            )
        indices = sort_array(collect_list("feature_number")).alias("indices")
        ones = array_repeat(lit(1.0), size("indices")).alias("feature_values")
        examples = (
            indexed_terms.groupBy(key, "label")
            .agg(indices)
            .select("indices", ones, *outcome_cols)
        )
        weights = fit_logistic(
            store_examples(examples, num_features), num_features, l2_penalty
        )
    else:
        weight_key = (col("feature_number") + 1).cast("int").alias("weight_key")
        entries = materialize(
            indexed_terms.select(example_id, weight_key, lit(1.0).alias("value"))
        )
        outcomes = materialize(samples.select(example_id, *outcome_cols))
        weights = fit_on_terms(outcomes, entries, num_features, l2_penalty)
    feature_keys = feature_index.select(
        "feature", (col("feature_number") + 1).alias("weight_key")
    )
    return weights.join(feature_keys, "weight_key", "left").select(
        coalesce("feature", lit(INTERCEPT)).alias("feature"), "weight"
    )


def score_samples(samples: DataFrame, weights: DataFrame) -> DataFrame:
    """Replace ``features`` with a predicted ``probability``. The other columns must form a unique key."""
    terms = samples.withColumn("feature", explode_outer("features")).drop("features")
    return score_terms(terms, weights)


def score_terms(terms: DataFrame, weights: DataFrame) -> DataFrame:
    """Predict one ``probability`` per sample, grouping by every column except ``feature``.

    Features without a weight are ignored. Weights are summed as decimals, so identical feature
    sets get identical probabilities regardless of row order or partitioning.
    """
    intercept_df = weights.filter(col("feature") == INTERCEPT)
    [intercept] = intercept_df.agg(zeroifnull(F.sum("weight"))).first()
    margin = intercept + zeroifnull(F.sum("weight").cast("double"))
    return (
        terms.join(
            weights.withColumn("weight", weights.weight.cast(_EXACT_DECIMAL_TYPE)),
            "feature",
            "left",
        )
        .groupBy(*terms.drop("feature").columns)
        .agg(sigmoid(margin).alias("probability"))
    )


def weights_as_lines(weights: DataFrame) -> DataFrame:
    """Serialize the weights as one ``name<TAB>weight`` line per feature."""
    escaped_name = replace("feature", lit("\n"), lit(_ESCAPED_LINE_FEED))
    return weights.select(concat_ws("\t", escaped_name, col("weight").cast("string")))


def weights_from_lines(lines: DataFrame) -> DataFrame:
    escaped_name = substring_index("value", "\t", 1)
    return lines.select(
        replace(escaped_name, lit(_ESCAPED_LINE_FEED), lit("\n")).alias("feature"),
        substring_index("value", "\t", -1).cast("double").alias("weight"),
    )


def _shared_features_if_broadcastable(
    feature_index: DataFrame, limit: int = MAX_BROADCAST_WEIGHTS
) -> DataFrame | None:
    """Return the features in more than one sample, or None if there are too many to broadcast."""
    shared_features = feature_index.filter(col("sample_count") > 1)
    return shared_features if shared_features.count() <= limit else None


def _with_intercept(weights: DataFrame, intercept: float) -> DataFrame:
    intercept_df = weights.sparkSession.range(1).select(lit(INTERCEPT), lit(intercept))
    return weights.select("feature", "weight").union(intercept_df)


def _collect_feature_indices(terms: DataFrame, feature_index: DataFrame) -> DataFrame:
    return (
        terms.join(feature_index, "feature", "left")
        .groupBy("sample", "label")
        .agg(sort_array(collect_list("feature_number")).alias("indices"))
    )


def _apply_gradient_step(weight: _Weights, gradient: _Weights, step: float) -> _Weights:
    return weight * (1 - WEIGHT_DECAY * step) - gradient * step


def _descend_by_broadcast(
    samples: DataFrame, sample_count: int, name_count: int, steps: list[float]
) -> tuple[DataFrame, float]:
    spark = samples.sparkSession
    weights = np.append(np.zeros(name_count), INITIAL_INTERCEPT)
    indices_with_intercept = array_append(
        "indices", lit(name_count).cast("bigint")
    ).alias("indices")
    for step in steps:
        broadcast_weights = spark.sparkContext.broadcast(weights)
        errors = (
            samples.select("label", indices_with_intercept)
            .mapInArrow(
                partial(_sum_errors_by_feature, weights=broadcast_weights),
                "feature_number bigint, error double",
            )
            .groupBy("feature_number")
            .agg(F.sum("error").alias("error"))
            .toArrow()
        )
        broadcast_weights.unpersist()
        gradient = np.zeros(len(weights))
        gradient[errors["feature_number"].to_numpy()] = (
            errors["error"].to_numpy() / sample_count
        )
        weights = _apply_gradient_step(weights, gradient, step)
    weights_table = pa.table(
        {"feature_number": np.arange(name_count), "weight": weights[:-1]}
    )
    return spark.createDataFrame(weights_table), float(weights[-1])


def _sum_errors_by_feature(
    batches: Iterator[pa.RecordBatch], weights: Broadcast
) -> Iterator[pa.RecordBatch]:
    """For each feature, sum the prediction errors of this partition's samples that contain it."""
    error_sums = np.zeros(len(weights.value))
    for batch in batches:
        feature_indices = batch["indices"].flatten().to_numpy()
        sample_indices = np.repeat(
            np.arange(len(batch)), batch["indices"].value_lengths().to_numpy()
        )
        margins = np.bincount(
            sample_indices, weights.value[feature_indices], len(batch)
        )
        errors = np.exp(-np.logaddexp(0, -margins)) - batch["label"].to_numpy()
        np.add.at(error_sums, feature_indices, errors[sample_indices])
    nonzero_indices = np.flatnonzero(error_sums)
    yield pa.record_batch(
        {"feature_number": nonzero_indices, "error": error_sums[nonzero_indices]}
    )


def _fit_with_joins(
    samples: DataFrame, sample_count: int, name_count: int, steps: list[float]
) -> tuple[DataFrame, float]:
    terms = samples.select(
        "sample", "label", explode_outer("indices").alias("feature_number")
    )
    feature_numbers = samples.sparkSession.range(name_count).toDF("feature_number")
    weights = feature_numbers.withColumn("weight", lit(0.0))
    intercept = INITIAL_INTERCEPT
    for step in steps:
        error = sigmoid(intercept + zeroifnull(F.sum("weight"))) - col("label")
        weighted_terms = terms.join(weights, "feature_number", "left")
        errors = materialize(
            weighted_terms.groupBy("sample", "label").agg(error.alias("error"))
        )
        errors_by_feature = terms.join(errors, "sample").groupBy("feature_number")
        gradients = errors_by_feature.agg(
            (F.sum("error") / sample_count).alias("gradient")
        )
        updated_weight = _apply_gradient_step(
            col("weight"), col("gradient"), step
        ).alias("weight")
        weights = weights.join(gradients, "feature_number").select(
            "feature_number", updated_weight
        )
        weights = materialize(weights)
        intercept = _apply_gradient_step(
            intercept, errors.agg(avg("error")).first()[0], step
        )
    return weights, intercept
