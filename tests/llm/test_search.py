import math
from collections import Counter, defaultdict
from string import punctuation

import numpy as np
import pytest

from reelwise.llm import queries
from reelwise.llm.arrays import Ragged, lengths_to_offsets
from reelwise.llm.inverted_index import InvertedIndex, build_index
from reelwise.llm.search import _search_tiles, search
from reelwise.llm.wand import PostingLists
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, numbered, generate_text, words
from tests.support import settings

QUERIES_SCHEMA = "query_id long, text string"


def terms(text):
    return words((text or "").translate(dict.fromkeys(map(ord, punctuation), " ")))


def assert_matches_brute_force(result, rows, query_rows, k=10):
    postings = defaultdict(dict)
    for doc_index, (_, text, _) in enumerate(rows):
        for term, frequency in Counter(terms(text)).items():
            postings[term][doc_index] = frequency
    lengths = np.array([len(terms(text)) for _, text, _ in rows])
    length_norms = (1.2 * (0.25 + 0.75 * lengths / lengths.mean())).tolist()
    actual_hits = defaultdict(list)
    for query_id, *hit in result.orderBy("rank").collect():
        actual_hits[query_id].append(hit)
    for query_id, text in query_rows:
        scores = Counter()
        for term in set(terms(text)):
            idf = math.log1p(
                (len(rows) - len(postings[term]) + 0.5) / (len(postings[term]) + 0.5)
            )
            for doc_index, frequency in postings[term].items():
                scores[doc_index] += (
                    idf * frequency * 2.2 / (frequency + length_norms[doc_index])
                )
        expected_hits = sorted(
            (-round(s, 9), rows[n][0] is None, rows[n][0]) for n, s in scores.items()
        )
        assert actual_hits.pop(query_id, []) == [
            [rank, doc_id, pytest.approx(-score, rel=1e-6)]
            for rank, (score, _, doc_id) in enumerate(expected_hits[:k], 1)
        ]
    assert not actual_hits


def test_query_matches_brute_force_bm25(spark, medium, documents):
    query_rows = [row[:2] for row in documents if row[0] % 50 == 0]
    assert_matches_brute_force(
        queries.bm25_search(spark, medium), documents, query_rows
    )


def test_top_k_merge_is_exact_across_shards_and_query_blocks_with_ties(spark, tmp_path):
    rows = numbered(
        [
            generate_text(n, n % 90) if n % 3 else generate_text(0, 40)
            for n in range(900)
        ]
    )
    query_rows = [
        (n, generate_text(n, length))
        for n, length in enumerate([40, 1, 2, 3, 5, 20, 300] * 3)
    ]
    build_index(make_df(spark, rows).repartition(20)).save(str(tmp_path))
    index = InvertedIndex.load(spark, str(tmp_path))
    result = search(
        index, make_df(spark, query_rows, QUERIES_SCHEMA), k=4, block_terms=200
    )
    assert index.shards.count() == 20
    assert_matches_brute_force(result, rows, query_rows, k=4)


def test_shards_are_stored_and_searched_one_at_a_time(spark, monkeypatch):
    def search_single_shard_batches(scoring, batches):
        for batch in batches:
            assert len(batch) == 1
            yield from original_search_tiles(scoring, [batch])

    original_search_tiles = _search_tiles
    monkeypatch.setattr(
        "reelwise.llm.search._search_tiles", search_single_shard_batches
    )
    rows = numbered([generate_text(n, 30) for n in range(60)])
    query_rows = [row[:2] for row in rows[:9]]
    batch_size_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    with settings(spark, {batch_size_key: "10"}):
        index = build_index(make_df(spark, rows).repartition(1), shard_bytes=1)
        result = search(
            index, make_df(spark, query_rows, QUERIES_SCHEMA), block_terms=50
        )
        assert spark.conf.get(batch_size_key) == "10"
    assert len(index.shards.inputFiles()) == index.shards.count() > 1
    assert_matches_brute_force(result, rows, query_rows)


@pytest.mark.parametrize("shard_bytes", [1, 1 << 30])
def test_edge_case_documents_and_queries(spark, shard_bytes):
    query_rows = [
        (1, "Quick, FOX!"),
        (2, None),
        (3, ""),
        (4, "zzz"),
        (None, "one more"),
        (5, "漢字"),
    ]
    index = build_index(make_df(spark, EDGE_CASE_ROWS), shard_bytes)
    split_query_rows = [(1, "Quick,"), (1, "quick FOX!"), *query_rows[1:]]
    result = search(index, make_df(spark, split_query_rows, QUERIES_SCHEMA))
    assert_matches_brute_force(result, EDGE_CASE_ROWS, query_rows)


@pytest.mark.parametrize(
    "rows, asked",
    [
        ([], [(1, "word")]),
        (numbered([None, ""]), [(1, "word")]),
        (EDGE_CASE_ROWS[:3], []),
    ],
)
def test_empty_index_or_query_set_returns_no_hits(spark, rows, asked):
    assert (
        search(
            build_index(make_df(spark, rows)), make_df(spark, asked, QUERIES_SCHEMA)
        ).collect()
        == []
    )


def test_pruning_skips_most_documents_and_returns_exact_top_k():
    rng = np.random.default_rng(5)
    term_probs = 0.9 / np.arange(1, 201)[:, None]
    weights = (
        (rng.random((200, 5000)) < term_probs) * rng.integers(8, 16, (200, 5000)) / 8
    )
    weights = (weights * np.ceil(-np.log(term_probs))).astype(np.float32)
    docs_by_term = Ragged(
        np.nonzero(weights)[1], lengths_to_offsets(np.count_nonzero(weights, axis=1))
    )
    postings = PostingLists(docs_by_term, weights[weights > 0], 5000)
    num_matches = 0
    for size in [1, 2, 3, 5, 10, 60] * 20:
        query = rng.choice(
            200, size, replace=False, p=term_probs.ravel() / term_probs.sum()
        )
        expected_scores = weights[query].sum(axis=0)
        top_docs = np.argsort(-expected_scores, kind="stable")[:10]
        for threshold in (0, expected_scores[top_docs[2]]):
            docs, scores = postings.top(query, 10, threshold)
            assert (
                docs.tolist()
                == top_docs[expected_scores[top_docs] >= threshold].tolist()
            )
            assert (scores == expected_scores[docs]).all()
            num_matches += np.count_nonzero(expected_scores)
    assert postings.scored < num_matches / 10
