"""Exact BM25 top-k search using per-shard block-max WAND with global corpus statistics."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log1p,
    nullif,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from reelwise.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    to_single_row_binary,
    to_single_row_list,
)
from reelwise.llm.inverted_index import (
    NULL_ID_SENTINEL,
    InvertedIndex,
    id_or_sentinel,
    term_frequencies,
)
from reelwise.llm.rows import LARGE_ROW_WRITE_OPTIONS, store
from reelwise.llm.text import split_batches, text_or_empty
from reelwise.llm.wand import PostingLists
from reelwise.session import holding_setting

TOP_K = 10
K1 = 1.2
B = 0.75
# Approximate number of terms in each query block joined to the shards.
BLOCK_TERMS = 2_000_000

# The cumulative number of index partitions searched grows by this factor with each wave.
_WAVE_GROWTH = 8
# Weights are quantized to multiples of this, so scores do not depend on summation order.
_WEIGHT_UNIT = 2.0**-24
# Number of posting weights computed per batch, in double precision.
_WEIGHT_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class _ScoringParams:
    k: int
    k1: float
    b: float
    mean_length: float


def search(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = TOP_K,
    k1: float = K1,
    b: float = B,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return each query's top k hits as ``query_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    ``queries`` has ``query_id`` and ``text``. Each distinct term in the full text contributes
    ``ln(1 + (N - n + 0.5) / (n + 0.5)) * f * (k1 + 1) / (f + k1 * (1 - b + b * length / mean))``,
    stored in single precision. Shards are searched in waves of increasing size, and a query's
    current k-th best score is its initial pruning threshold for the next wave.

    Ties are broken by ascending ``doc_id``, nulls last. A document must share a term with the
    query, so null or empty queries, or an empty index, return no rows. Rows with the same
    ``query_id``, including null, form one query. Other columns are ignored.
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 1:
        raise ValueError("need k >= 1, k1 >= 0 and b between 0 and 1")
    lengths = index.shards.select("partition", explode("lengths").alias("length"))
    n_docs, n_words, last = lengths.agg(
        count("*"), F.sum("length"), F.max("partition")
    ).first()
    search_tiles = partial(
        _search_tiles, _ScoringParams(k, k1, b, n_words / n_docs if n_words else 1.0)
    )
    terms = _weighted_terms(queries, index.terms, n_docs)
    [term_count] = terms.agg(zeroifnull(F.sum(size("idfs")))).first()
    block_count = term_count // block_terms + 1

    by_score = Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    spark, top_k = queries.sparkSession, None
    for wave in _wave_ranges(last or 0, spark.sparkContext.defaultParallelism):
        blocks = _query_blocks(
            terms, block_count, top_k and top_k.filter(col("rank") == k)
        )
        # Cross join query blocks with shards. Both sides are read in place, without a shuffle.
        shards = index.shards.filter(col("partition").between(*wave))
        tiles = shards.join(blocks.hint("shuffle_replicate_nl"))
        hits = tiles.mapInArrow(
            search_tiles, "query_id long, doc_id long, score double"
        )
        hits = hits.union(top_k.drop("rank")) if top_k else hits
        ranked = hits.withColumn("rank", row_number().over(by_score))
        with holding_setting(
            spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"
        ):
            top_k = store(ranked.filter(col("rank") <= k))
    null_ids = {
        name: nullif(name, lit(NULL_ID_SENTINEL)) for name in ("query_id", "doc_id")
    }
    return top_k.withColumns(null_ids).select("query_id", "rank", "doc_id", "score")


def _wave_ranges(last_partition: int, initial_size: int) -> Iterator[tuple[int, int]]:
    start, stop = 0, initial_size
    while start <= last_partition:
        yield start, stop - 1
        start, stop = stop, stop * _WAVE_GROWTH


def _weighted_terms(
    queries: DataFrame, index_terms: DataFrame, n_docs: int
) -> DataFrame:
    """Return one row per query, with its distinct indexed ``terms`` and their ``idfs``."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            terms, (term_idx, query_idx, _) = term_frequencies(batch["text"])
            columns = {
                "query_id": batch["query_id"].take(query_idx),
                "term": terms.take(term_idx),
            }
            yield pa.record_batch(columns)

    texts = queries.select(id_or_sentinel("query_id"), text_or_empty())
    terms = texts.mapInArrow(extract_terms, "query_id long, term binary").distinct()
    idf = log1p((n_docs - col("documents") + 0.5) / (col("documents") + 0.5))
    term_idfs = collect_list(struct("term", idf.alias("idf"))).alias("listed")
    by_query = terms.join(index_terms, "term").groupBy("query_id").agg(term_idfs)
    array_columns = {"terms": col("listed.term"), "idfs": col("listed.idf")}
    return store(by_query.withColumns(array_columns).drop("listed"))


def _query_blocks(
    terms: DataFrame, block_count: int, kth_best: DataFrame | None
) -> DataFrame:
    """Return one row per block, with dictionary-encoded queries and each term's bytes and IDF."""

    def pack_block(block: pa.Table) -> pa.Table:
        encoded = pc.list_flatten(block["terms"]).dictionary_encode().combine_chunks()
        idfs = np.zeros(len(encoded.dictionary))
        idfs[encoded.indices.to_numpy()] = pc.list_flatten(block["idfs"]).to_numpy()
        lengths = pc.list_value_length(block["terms"]).to_numpy()
        return pa.table(
            {
                "query_ids": to_single_row_list(block["query_id"].to_numpy()),
                "thresholds": to_single_row_list(
                    block["score"].fill_null(0).to_numpy()
                ),
                "query_bounds": to_single_row_list(lengths_to_offsets(lengths)),
                "query_terms": to_single_row_binary(encoded.indices.to_numpy()),
                "spellings": to_single_row_list(encoded.dictionary),
                "idfs": to_single_row_list(idfs),
            }
        )

    if kth_best is None:
        terms = terms.withColumn("score", lit(0.0))
    else:
        terms = terms.join(kth_best.select("query_id", "score"), "query_id", "left")
    schema = (
        "query_ids array<long>, thresholds array<double>, query_bounds array<long>, "
        "query_terms binary, spellings array<binary>, idfs array<double>"
    )
    df = terms.withColumn("block", pmod(xxhash64("query_id"), lit(block_count)))
    return store(
        df.groupBy("block").applyInArrow(pack_block, schema), **LARGE_ROW_WRITE_OPTIONS
    )


def _search_tiles(
    scoring: _ScoringParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            # A reused worker would otherwise retain the memory freed by earlier tiles and steps.
            pa.default_memory_pool().release_unused()
            yield _search_tile(scoring, batch.slice(row, 1))


def _search_tile(scoring: _ScoringParams, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Return the top hits in one shard for one query block, without copying either input."""

    def read_list(name: str) -> np.ndarray:
        return tile[name].flatten().to_numpy()

    def read_int32s(name: str) -> np.ndarray:
        blob = tile[name].cast(pa.large_binary())
        _, offsets, data = blob.buffers()
        start, stop = np.frombuffer(offsets, np.int64, 2, 8 * blob.offset).tolist()
        return np.frombuffer(data[start:stop] if data else b"", np.int32)

    shard_term_ids = pc.index_in(tile["spellings"].flatten(), tile["terms"].flatten())
    shard_term_ids = shard_term_ids.fill_null(-1).to_numpy()
    doc_lists = Ragged(
        read_int32s("docs"), lengths_to_offsets(read_list("list_lengths"))
    )
    idfs = np.zeros(len(doc_lists))
    idfs[shard_term_ids[shard_term_ids >= 0]] = read_list("idfs")[shard_term_ids >= 0]
    norms = scoring.k1 * (
        1 - scoring.b + scoring.b * read_list("lengths") / scoring.mean_length
    )
    weights = _weights(
        doc_lists, read_int32s("frequencies"), idfs * (scoring.k1 + 1), norms
    )
    postings = PostingLists(doc_lists, weights, len(norms))

    terms = shard_term_ids[read_int32s("query_terms")]
    queries = (terms[start:stop] for start, stop in pairwise(read_list("query_bounds")))
    hits = [
        postings.top(query[query >= 0], scoring.k, threshold)
        for query, threshold in zip(queries, read_list("thresholds").tolist())
    ]
    docs, scores = zip(*hits)
    return pa.record_batch(
        {
            "query_id": np.repeat(read_list("query_ids"), list(map(len, docs))),
            "doc_id": read_list("doc_ids")[np.concatenate(docs)],
            "score": np.concatenate(scores),
        }
    )


def _weights(
    doc_lists: Ragged,
    frequencies: np.ndarray,
    max_weights: np.ndarray,
    norms: np.ndarray,
) -> np.ndarray:
    """Compute each posting's BM25 weight as a fraction of its term's maximum weight."""
    terms = np.repeat(np.arange(len(doc_lists), dtype=np.int32), doc_lists.lengths)
    weights = np.empty(len(terms), np.float32)
    for start in range(0, len(terms), _WEIGHT_BATCH_SIZE):
        batch = slice(start, start + _WEIGHT_BATCH_SIZE)
        tf_norm = frequencies[batch] / (
            frequencies[batch] + norms[doc_lists.values[batch]]
        )
        weights[batch] = (
            np.ceil(max_weights[terms[batch]] * tf_norm / _WEIGHT_UNIT) * _WEIGHT_UNIT
        )
    return weights
