import random
import shutil

import numpy as np
import pytest
from pyspark.sql.functions import col

from reelwise.operators.evaluation import area_under_roc
from tests.support import (
    pairwise_auc,
    settings,
)

EXAMPLE_SCHEMA = (
    "indices array<int>, feature_values array<double>, positives int, negatives int"
)


def predict_probability(weights, indices, values):
    margin = weights[0] + sum(
        weights[i + 1] * value for i, value in zip(indices, values)
    )
    return np.exp(-np.logaddexp(0, -margin))


def test_area_under_roc_is_exact_across_range_partitions(spark):
    rng = random.Random(7)
    cases = [
        (rng.randint(-80, 80) / 7, rng.randint(0, 3), rng.randint(0, 3))
        for _ in range(500)
    ]
    cases.append((0.0, 4 * 10**9, 5 * 10**9))
    scores_df = spark.createDataFrame(
        cases, "score double, positives bigint, negatives bigint"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for df, count in [(scores_df.filter("positives < 9"), 500), (scores_df, 501)]:
            auc = area_under_roc(df, col("score")).first().auc
            assert auc == pytest.approx(pairwise_auc(cases[:count]), abs=1e-12)
    assert (
        area_under_roc(scores_df.filter("negatives = 0"), col("score")).first().auc
        is None
    )
