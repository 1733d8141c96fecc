"""Block-max WAND (Ding and Suel, 2011) over the posting lists of one shard.

A document is fully scored only if its upper bound reaches the threshold, the k-th best score so
far. Bounds come first from the per-list maxima, then from the maxima of the document's block.
Instead of advancing cursors one document at a time, each check is vectorized over all blocks or
pivots.
"""

import numpy as np

from reelwise.llm.arrays import Ragged, concat_ranges

BLOCK_DOCS = 64

# Lists covering less than this fraction of the documents are cheaper to scan than to skip through.
_LONG_LIST_SHARE = 1 / 32
# Defer the longest lists while their maxima sum to less than this fraction of the threshold.
_LAGGING_SHARE = 0.25
# Block skipping is only faster when less than this fraction of the blocks survives pruning.
_SKIPPING_SHARE = 0.4
# Bounds are summed in float32, so lower the threshold slightly to allow for rounding error.
_SAFETY_FACTOR = 1 - 1e-3


class PostingLists:
    """One posting list of document indices per term, with a positive float32 weight per posting.

    Long lists are stored densely in blocks of documents, allowing random access to a block or a
    single document. ``scored`` counts the documents that were fully scored.
    """

    def __init__(self, lists: Ragged, weights: np.ndarray, n_docs: int):
        self._docs, self._weights = lists.values, weights
        self._starts = lists.bounds[:-1]
        self._lengths = lists.lengths
        self._slots = -(-n_docs // BLOCK_DOCS) * BLOCK_DOCS
        long_terms = np.flatnonzero(self._lengths > _LONG_LIST_SHARE * self._slots)
        long_terms = long_terms[np.argsort(-self._lengths[long_terms])]
        self._rows = np.full(len(lists), -1)
        self._rows[long_terms] = np.arange(len(long_terms))
        self._by_doc = np.zeros((len(long_terms), self._slots), np.float32)
        for row, term in zip(self._by_doc, long_terms):
            postings = slice(*lists.bounds[term : term + 2])
            row[self._docs[postings]] = weights[postings]
        self._by_block = self._by_doc.reshape(
            len(long_terms), self._slots // BLOCK_DOCS, BLOCK_DOCS
        )
        self._block_max = self._by_block.max(axis=2)
        self._list_max = self._block_max.max(axis=1)
        self.scored = 0

    def top(
        self, terms: np.ndarray, k: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top k documents scoring at least ``threshold``, and their scores.

        Ties are broken by lowest document index.
        """
        rows = self._rows[terms]
        short_terms = terms[rows < 0]
        long_rows = np.sort(rows[rows >= 0])
        postings = concat_ranges(self._starts[short_terms], self._lengths[short_terms])
        partial_scores = np.bincount(
            self._docs[postings], self._weights[postings], self._slots
        )
        if threshold <= 0:
            threshold = self._first_threshold(partial_scores, long_rows, k)

        pivots, bounds = self._pivots(partial_scores, long_rows, threshold)
        docs, scores = np.zeros(0, np.int64), np.zeros(0)
        batch_size = 2 * k
        while len(pivots):
            docs = np.concatenate([docs, pivots[:batch_size]])
            scores = np.concatenate(
                [scores, self._score(pivots[:batch_size], partial_scores, long_rows)]
            )
            top_k = np.lexsort((docs, -scores))[:k]
            top_k = top_k[scores[top_k] >= threshold]
            docs, scores = docs[top_k], scores[top_k]
            if len(docs) == k:
                threshold = scores[-1]
            remaining = slice(
                batch_size, np.count_nonzero(bounds >= _SAFETY_FACTOR * threshold)
            )
            pivots = pivots[remaining]
            bounds = bounds[remaining]
            batch_size = 4 * batch_size
        return docs, scores

    def _first_threshold(
        self, partial_scores: np.ndarray, long_rows: np.ndarray, k: int
    ) -> float:
        """Return an initial threshold that k documents reach, or else one that admits any match."""
        min_score = float(np.finfo(np.float32).tiny)
        if k > len(partial_scores):
            return min_score
        # Selecting among all documents is slow, because most of them tie at zero.
        block_max = np.sort(partial_scores.reshape(-1, BLOCK_DOCS).max(axis=1))
        candidates = np.flatnonzero(
            partial_scores >= (block_max[-k] if k <= len(block_max) else 0)
        )
        top_k = candidates[np.argsort(partial_scores[candidates], kind="stable")[-k:]]
        return max(self._score(top_k, partial_scores, long_rows).min(), min_score)

    def _pivots(
        self, partial_scores: np.ndarray, long_rows: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents and upper bounds that reach the threshold, by descending bound."""
        cutoff = _SAFETY_FACTOR * threshold
        n_deferred = np.searchsorted(
            np.cumsum(self._list_max[long_rows]), _LAGGING_SHARE * cutoff
        )
        block_max = self._block_max[long_rows]
        partial_scores = partial_scores.reshape(-1, BLOCK_DOCS)
        blocks = np.flatnonzero(
            partial_scores.max(axis=1) + block_max.sum(axis=0) >= cutoff
        )
        exact_sums = self._block_sums(long_rows[n_deferred:], blocks)
        bounds = (
            partial_scores[blocks]
            + (exact_sums + block_max[:n_deferred].sum(axis=0)[blocks, None])
        ).ravel()
        indices = np.flatnonzero(bounds >= cutoff)
        indices = indices[np.argsort(-bounds[indices])]
        return (
            blocks[indices // BLOCK_DOCS] * BLOCK_DOCS + indices % BLOCK_DOCS,
            bounds[indices],
        )

    def _block_sums(self, long_rows: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Sum the weights of the given long lists for each document in ``blocks``."""
        if len(blocks) < _SKIPPING_SHARE * self._by_block.shape[1]:
            return self._by_block[long_rows[:, None], blocks].sum(axis=0)
        sums = np.zeros(self._slots, np.float32)
        for row in long_rows.tolist():
            sums += self._by_doc[row]
        return sums.reshape(-1, BLOCK_DOCS)[blocks]

    def _score(
        self, docs: np.ndarray, partial_scores: np.ndarray, long_rows: np.ndarray
    ) -> np.ndarray:
        self.scored += len(docs)
        return partial_scores[docs] + self._by_doc[long_rows[:, None], docs].sum(
            axis=0, dtype=np.float64
        )
