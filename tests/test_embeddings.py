"""Tests for word embeddings and ALS latent factors."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import Word2Vec
from reelwise.plans import recall, similarity
from reelwise.sources.inputs import read_input
from reelwise.sources.workspace import Workspace
from tests.odd_tables import OLD
from tests.support import run_reference_sql, to_sorted_tuples, write_input


@pytest.mark.parametrize("tables", ["small", "medium"])
def test_word_vectors_capture_context_and_replace_pretrained_model(
    request, spark, tables
):
    ws = Workspace(spark, request.getfixturevalue(tables))
    texts = run_reference_sql(ws.data_dir, "item_words")["words"].to_pylist()
    vectors_df = similarity.word_vector_training(spark, ws.data_dir, ws.out_dir)
    words, counts, vectors = zip(*to_sorted_tuples(vectors_df))
    occurrences = Counter(word for text in texts for word in text)
    assert dict(zip(words, counts)) == {
        word: n for word, n in occurrences.items() if n >= 3
    }

    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert unit_vectors.shape[1] == 128 and np.isfinite(unit_vectors).all()
    similarities = unit_vectors @ unit_vectors.T
    word_index = {word: i for i, word in enumerate(words)}
    adjacent_similarities = [
        similarities[word_index[a], word_index[b]]
        for text in texts
        for a, b in pairwise(text)
        if a != b and a in word_index and b in word_index
    ]
    pair_weights = np.outer(counts, counts) * (1 - np.eye(len(words)))
    assert (
        np.mean(adjacent_similarities)
        >= np.average(similarities, weights=pair_weights) + 0.02
    )
    assert similarity.load_word_model(ws).count() == len(words)


@pytest.fixture(scope="module")
def two_topics(spark):
    rng = np.random.default_rng(1)
    texts = [[f"{'ab'[n % 2]}{i}" for i in rng.integers(0, 60, 20)] for n in range(300)]
    texts += [*[["alone"]] * 3, ["once"], []]
    return spark.createDataFrame(
        enumerate(texts), "item_id bigint, words array<string>"
    )


def test_loads_saved_mllib_model_as_word_model(spark, two_topics, tmp_path):
    model = Word2Vec(inputCol="words", vectorSize=3).fit(two_topics)
    model.save(str(tmp_path / "word_model"))
    expected = sorted(
        (word, vector.tolist()) for word, vector in model.getVectors().collect()
    )
    assert to_sorted_tuples(read_input(spark, str(tmp_path), "word_model")) == expected


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_als_factors_reconstruct_ratings(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    rows = to_sorted_tuples(recall.als_factors(spark, data_dir))
    factors = {
        (entity_type, entity_id): np.array(vector)
        for entity_type, entity_id, _, vector in rows
    }
    ratings = [
        (("user", sn), ("item", str(item_id)), score)
        for sn, item_id, _, score in to_sorted_tuples(
            run_reference_sql(data_dir, "profile_entries")
        )
    ]
    assert {row[:2]: row[2] for row in rows} == Counter(
        key for r in ratings for key in r[:2]
    )
    assert {len(vector) for vector in factors.values()} == {10}
    errors = [factors[user] @ factors[item] - score for user, item, score in ratings]
    assert np.sqrt(np.mean(np.square(errors))) < np.std([r[2] for r in ratings]) / 2


@pytest.mark.parametrize("has_structure", [True, False])
def test_holdout_rmse_beats_mean_baseline_only_for_structured_ratings(
    spark, tmp_path, has_structure
):
    rng = np.random.default_rng(8)
    scores = (
        rng.random((40, 2)) @ rng.random((2, 30))
        if has_structure
        else rng.random((40, 30))
    )
    cells = [
        (f"u{user}", "label", f"itemID:{item}", f"keyWord:|score:{5 * score}", OLD)
        for (user, item), score in np.ndenumerate(scores)
    ]
    write_input(tmp_path, "profile_cells", cells)
    [result] = recall.als_holdout_error(spark, tmp_path).collect()
    assert result.ratings == pytest.approx(0.2 * scores.size, rel=0.2)
    assert (result.rmse < result.mean_rmse) == has_structure
