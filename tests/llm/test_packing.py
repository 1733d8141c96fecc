import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import crc32

from reelwise.llm import queries
from reelwise.llm.packing import pack_documents
from reelwise.llm.packing_plan import (
    enumerate_full_combinations,
    solve_repeat_counts,
    plan_windows,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_df,
    numbered,
    generate_text,
)


def check_packing_and_get_fill_ratio(chunks_df, rows, encode, window):
    """Assert that each token is in exactly one chunk and no chunks overlap; return the fill ratio."""
    assert collect_multiset(
        chunks_df, "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    ) == Counter(
        (doc_id, start, len(chunk), zlib.crc32(chunk), len(encode(text)))
        for doc_id, text, _ in rows
        for start in range(0, len(encode(text)), window)
        for chunk in [np.array(encode(text)[start : start + window], "<u4")]
    )
    seq_lengths = defaultdict(int)
    for chunk in (
        chunks_df.select("sequence_id", "offset", "length").orderBy("offset").collect()
    ):
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= window
    )
    return sum(seq_lengths.values()) / window / len(seq_lengths)


def test_query_padding_is_under_one_percent(spark, medium, documents, encode):
    assert (
        check_packing_and_get_fill_ratio(
            queries.sequence_packing(spark, medium), documents, encode, 2048
        )
        > 0.99
    )


@pytest.mark.parametrize("window", [2048, 777])
def test_packs_edge_cases_and_skewed_lengths(spark, vocabulary, encode, window):
    rows = [*EDGE_CASE_ROWS, *[(11, "a short text", "web")] * 3000]
    packing = pack_documents(make_df(spark, rows), vocabulary, window)
    check_packing_and_get_fill_ratio(
        packing.placed(crc32("ids").alias("ids_crc32")), rows, encode, window
    )


def test_sequences_match_document_tokens_regardless_of_input_order(
    spark, vocabulary, encode
):
    rows = numbered([generate_text(seed, seed % 23) for seed in range(80)])
    result, reversed_result = (
        sorted(
            pack_documents(make_df(spark, input_rows), vocabulary, 64)
            .sequences(pad_id=7)
            .collect()
        )
        for input_rows in (rows, rows[::-1])
    )
    assert result == reversed_result and sorted(
        i for row in result for i in row.doc_ids
    ) == list(range(80))
    for row in result:
        ids = [i for doc_id in row.doc_ids for i in encode(rows[doc_id][1])]
        padding = [] if len(ids).bit_count() == 1 else [7] * (64 - sum(row.lengths))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids + padding


def test_empty_input(spark, vocabulary):
    assert pack_documents(make_df(spark, []), vocabulary).placed().collect() == []


def test_repeat_counts_satisfy_least_squares_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(1).integers(0, 1000, 40))
    combinations = enumerate_full_combinations(40)
    matrix = np.array(
        [np.bincount(lengths, minlength=41)[1:] for lengths in combinations]
    )
    repeats = solve_repeat_counts(combinations, histogram)
    gradient = matrix @ (repeats @ matrix - histogram[1:])
    assert (
        repeats.min() >= 0
        and gradient.min() > -1e-5
        and np.abs(gradient[repeats > 0]).max() < 1e-5
    )


def test_least_squares_finds_perfect_packing_missed_by_greedy():
    histogram = np.bincount([4, 3, 3] * 600, minlength=11)
    assert plan_windows(histogram) == [({3: 2, 4: 1}, 600)]


@pytest.mark.parametrize(
    "window, most", [(1, 5), (2, 5), (50, 3), (256, 1000), (256, 10**11)]
)
def test_plan_matches_length_histogram_exactly(window, most):
    histogram = np.append(0, np.random.default_rng(window).integers(0, most, window))
    patterns = plan_windows(histogram)
    packed_counts = np.zeros_like(histogram)
    for pattern, num_windows in patterns:
        assert (
            num_windows > 0
            and sum(length * n for length, n in pattern.items()) <= window
        )
        packed_counts[list(pattern)] += np.array(list(pattern.values())) * num_windows
    assert (packed_counts == histogram).all() and len(patterns) <= 4 * window
