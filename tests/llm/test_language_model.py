import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from reelwise.llm import queries
from reelwise.llm.language_model import fit_interpolation_weights, score_documents
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, numbered, words

START, END = " start", " end"


def ngrams(text, order):
    tokens = [*[START] * (order - 1), *words(text), END]
    return Counter(zip(*(tokens[shift:] for shift in range(order))))


def compute_reference_scores(rows, is_train, weights):
    """Yield the expected result rows, computed from in-memory n-gram counts."""
    counts, context_counts = Counter(), Counter()
    for doc_id, text, _ in rows:
        for ngram, freq in (
            ngrams(text, len(weights)).items() if is_train(doc_id) else ()
        ):
            for start in range(len(weights)):
                counts[ngram[start:]] += freq
                context_counts[ngram[start:-1]] += freq
    total = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in counts)
    for doc_id, text, _ in rows:
        sums = np.zeros(4)
        for ngram, freq in ngrams(text, len(weights)).items():
            prob = 1 / (vocab_size + 1)
            unigram_count = counts[ngram[-1:]]
            for order, bucket_weights in enumerate(weights, 1):
                if context_count := context_counts[ngram[-order:-1]]:
                    weight = bucket_weights[context_count.bit_length()]
                    prob = (
                        weight * counts[ngram[-order:]] / context_count
                        + (1 - weight) * prob
                    )
            base_score = math.log10((unigram_count + 1) / (total + vocab_size + 1))
            sums += [
                freq,
                freq * (unigram_count > 0),
                freq * base_score,
                freq * math.log10(prob),
            ]
        yield doc_id, not is_train(doc_id), *sums[:2], total, *sums[2:]


def assert_same_scores(actual, expected):
    def sort_rows(rows):
        return sorted(map(tuple, rows), key=lambda row: (str(row[0]), row[2]))

    for row, expected_row in zip(sort_rows(actual), sort_rows(expected), strict=True):
        assert row[:5] == expected_row[:5] and row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


def chain_text(seed):
    """Generate synthetic text from a nearly deterministic second-order Markov chain."""
    rng = random.Random(seed)
    states = [rng.randrange(7), rng.randrange(7)]
    for _ in range(40):
        states.append((states[-1] + 3 * states[-2] + (rng.random() < 0.05)) % 7)
    return " ".join(f"w{state}" for state in states)


def test_query_matches_reference_baseline_and_outperforms_it_on_held_out_docs(
    spark, medium, documents
):
    actual = queries.language_model_scores(spark, medium).collect()
    expected = compute_reference_scores(
        documents, lambda i: zlib.crc32(b"%d" % i) % 7 != 2, [np.zeros(64)]
    )
    assert_same_scores((row[:-1] for row in actual), (row[:-1] for row in expected))
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


@pytest.mark.parametrize("order, block_bytes", [(3, 1 << 24), (4, 1)])
def test_edge_case_scores_match_reference(spark, order, block_bytes):
    rows = [*EDGE_CASE_ROWS, *((100 + n, chain_text(n), "web") for n in range(60))]
    result = score_documents(
        make_df(spark, rows), col("doc_id") % 5 != 0, order, 3, block_bytes
    )
    expected = compute_reference_scores(
        rows, lambda i: i is not None and i % 5 != 0, result.weights
    )
    assert_same_scores(result.scores.collect(), expected)


def test_weights_favor_long_contexts_only_when_predictive(spark):
    rng = random.Random(2)
    noise = [" ".join(f"w{rng.randrange(7)}" for _ in range(40)) for _ in range(200)]
    chain_weight, noise_weight = (
        score_documents(make_df(spark, numbered(texts)), lit(True)).weights[2][8]
        for texts in (list(map(chain_text, range(200))), noise)
    )
    assert chain_weight > 0.8 and noise_weight < 0.3


def test_expectation_maximisation_finds_maximum_likelihood_weight():
    ratios = np.array([0, 0.5, 9.0])
    token_counts = np.array([3e5, 2e5, 5e5])
    weights = fit_interpolation_weights(np.full(3, 4), ratios, token_counts)
    grid = np.linspace(0.001, 0.999, 999)
    best_weight = grid[
        np.argmax([token_counts @ np.log(w * ratios + 1 - w) for w in grid])
    ]
    assert weights[0] == 0 and weights[1:] == pytest.approx(best_weight, abs=0.001)


def test_scores_are_zero_without_training_data(spark):
    scores = score_documents(make_df(spark, EDGE_CASE_ROWS[:5]), lit(False)).scores
    assert [row[3:] for row in scores.collect()] == [(0, 0, 0, 0)] * 5


def test_empty_input(spark):
    assert score_documents(make_df(spark, []), lit(True)).scores.collect() == []
