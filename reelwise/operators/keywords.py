"""Vocabulary fitting, TF-IDF and keyword extraction over rows of ``item_id`` and ``words``."""

from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    get,
    inline,
    lit,
    ln,
    sort_array,
    struct,
    transform,
    when,
)

from reelwise.functions.parsing import evaluate_once
from reelwise.operators.groups import top_per_key, top_rows
from reelwise.operators.textrank import rank_words

VOCABULARY_SIZE = 10_000
TFIDF_KEYWORDS = 20
TEXTRANK_KEYWORDS = 10
# Weights are compared at this precision so that floating-point error never breaks a tie.
RANKING_DECIMALS = 6


def term_counts(words: DataFrame) -> DataFrame:
    """Count the occurrences of each word per item. Counting within the row avoids a shuffle."""
    sorted_words = col("ordered")
    run_ends = array_compact(
        transform(
            sorted_words,
            lambda word, i: when(~word.eqNullSafe(get(sorted_words, i + 1)), i + 1),
        )
    )

    def encode_run(end: Column, run_index: Column) -> Column:
        start = coalesce(get("run_ends", run_index - 1), lit(0))
        run_length = (end - start).cast("bigint")
        return struct(
            get(sorted_words, start).alias("word"), run_length.alias("term_count")
        )

    return (
        words.select("item_id", evaluate_once(sort_array("words")).alias("ordered"))
        .withColumn("run_ends", evaluate_once(run_ends))
        .select("item_id", inline(transform("run_ends", encode_run)))
    )


def word_statistics(words: DataFrame) -> DataFrame:
    """Compute each word's total ``occurrences`` and document frequency (``item_count``)."""
    return (
        term_counts(words)
        .groupBy("word")
        .agg(F.sum("term_count").alias("occurrences"), count("*").alias("item_count"))
    )


def term_usage(words: DataFrame, terms: DataFrame) -> DataFrame:
    """Return word statistics for every dictionary term, with zeros for unused terms."""
    term_stats = word_statistics(words).withColumnRenamed("word", "term")
    return terms.join(term_stats, "term", "left").fillna(0)


def fit_vocabulary(words: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the most frequent words, indexed by frequency, with inverse document frequency."""
    if size < 1:
        raise ValueError(f"a vocabulary holds at least one word, not {size}")
    num_items = words.agg(count("*")).scalar()
    return top_rows(word_statistics(words), [desc("occurrences"), "word"], size).select(
        "word",
        (col("place") - 1).alias("word_index"),
        "occurrences",
        "item_count",
        ln((num_items + 1) / (col("item_count") + 1)).alias("idf"),
    )


def term_weights(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute the term count and TF-IDF weight of each item's in-vocabulary words."""
    tfidf = col("term_count") * col("idf")
    return (
        term_counts(words)
        .join(vocabulary, "word")
        .select("item_id", "word", "word_index", "term_count", tfidf.alias("tfidf"))
    )


def tfidf_keywords(
    words: DataFrame, vocabulary: DataFrame, top: int = TFIDF_KEYWORDS
) -> DataFrame:
    """Return each item's top words by TF-IDF. On a tie, the rarer word ranks first."""
    weights = term_weights(words, broadcast(vocabulary)).drop("term_count")
    top_words = _top_rows_per_item(
        weights, words, "tfidf", ("word_index", "descending"), top
    )
    return top_words.select("item_id", "word", "tfidf", "place")


def textrank_keywords(
    words: DataFrame, vocabulary: DataFrame, top: int = TEXTRANK_KEYWORDS
) -> DataFrame:
    """Return the top words by TextRank times IDF, for items with over ``top`` distinct words.

    Out-of-vocabulary words are ranked by their unweighted TextRank score.
    """
    weight = col("score") * coalesce("idf", lit(1.0))
    weighted_words = (
        rank_words(words.filter(F.size(array_distinct("words")) > top))
        .join(broadcast(vocabulary), "word", "left")
        .select("item_id", "word", weight.alias("weight"))
    )
    return _top_rows_per_item(
        weighted_words, words, "weight", ("word", "ascending"), top
    )


def merge_keywords(
    tfidf_df: DataFrame, textrank_df: DataFrame, require_both: bool = True
) -> DataFrame:
    """Return the sorted union of each item's keywords, by default only for items in both inputs."""
    combined_df = tfidf_df.select("item_id", "word", lit(True).alias("by_tfidf")).union(
        textrank_df.select("item_id", "word", lit(False))
    )
    merged_df = combined_df.groupBy("item_id").agg(
        sort_array(collect_set("word")).alias("keywords"),
        (F.min("by_tfidf") != F.max("by_tfidf")).alias("by_both"),
    )
    return (merged_df.filter("by_both") if require_both else merged_df).drop("by_both")


def join_item_attributes(keywords: DataFrame, items: DataFrame) -> DataFrame:
    """Join each item's extracted keywords with its catalog attributes."""
    attributes = items.drop("title", "item_name", "description", "keywords", "focus")
    return keywords.join(attributes, "item_id")


def diff_keywords(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the current, added and dropped keywords of every item in either table.

    ``change`` is ``added`` or ``removed`` for an item in only one table, otherwise ``changed`` or
    ``same``. Array order is preserved, and a missing item is treated as having no keywords.
    """
    old_keywords = coalesce("old", array())
    new_keywords = coalesce("new", array())
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(old_keywords != new_keywords, "changed")
        .otherwise("same")
    )
    return (
        old_df.select("item_id", col("keywords").alias("old"))
        .join(new_df.select("item_id", col("keywords").alias("new")), "item_id", "full")
        .select(
            "item_id",
            new_keywords.alias("keywords"),
            array_except(new_keywords, old_keywords).alias("added_keywords"),
            array_except(old_keywords, new_keywords).alias("dropped_keywords"),
            change_type.alias("change"),
        )
    )


def _top_rows_per_item(
    df: DataFrame, items: DataFrame, weight: str, tie: tuple[str, str], top: int
) -> DataFrame:
    """Rank each item's ``top`` rows in ``place``. ``df`` must derive from ``items`` without a shuffle.

    Rows are selected within their partition and only shuffled if ``items`` has duplicate ids.
    """
    select_top = partial(_select_top_in_batches, weight=weight, tie=tie, top=top)
    top_df = df.mapInArrow(select_top, df.withColumn("place", lit(0)).schema)
    if items.groupBy("item_id").count().filter(col("count") > 1).isEmpty():
        return top_df
    tie_col, direction = tie
    tiebreaker = asc(tie_col) if direction == "ascending" else desc(tie_col)
    return top_per_key(
        top_df, "item_id", [F.round(weight, RANKING_DECIMALS).desc(), tiebreaker], top
    )


def _select_top_in_batches(
    batches: Iterator[pa.RecordBatch], weight: str, tie: tuple[str, str], top: int
) -> Iterator[pa.RecordBatch]:
    """Yield each item's top rows. A batch's last item may continue in the next, so it carries over."""
    carryover = []
    for batch in filter(len, batches):
        candidates = pa.concat_batches(
            [*(pending.drop_columns("place") for pending in carryover), batch]
        )
        item_codes = pc.dictionary_encode(
            candidates["item_id"], "encode"
        ).indices.to_numpy()
        sort_cols = {
            "item": item_codes,
            "units": _quantize_weights(candidates[weight].to_numpy()),
            tie[0]: candidates[tie[0]],
        }
        sort_keys = [("item", "ascending"), ("units", "descending"), tie]
        sorted_indices = pc.sort_indices(pa.record_batch(sort_cols), sort_keys)
        item_codes = item_codes[sorted_indices]
        ranks = (
            np.arange(1, len(item_codes) + 1) - np.searchsorted(item_codes, item_codes)
        ).astype(np.int32)
        is_top = ranks <= top
        top_batch = candidates.take(sorted_indices.filter(is_top)).append_column(
            "place", pa.array(ranks[is_top])
        )
        last_item_start = np.searchsorted(item_codes[is_top], item_codes[-1])
        carryover = [top_batch.slice(last_item_start)]
        yield top_batch.slice(0, last_item_start)
    yield from carryover


def _quantize_weights(weights: np.ndarray) -> np.ndarray:
    """Scale weights by ``10**RANKING_DECIMALS`` and round half up, matching Spark's ``round``."""
    scaled = weights * 10**RANKING_DECIMALS
    quantized = np.rint(scaled)
    for i in np.flatnonzero(
        np.abs(scaled - quantized) > 0.5 - 4 * np.spacing(np.abs(scaled))
    ):
        scaled_decimal = Decimal(str(weights[i])).scaleb(RANKING_DECIMALS)
        quantized[i] = scaled_decimal.to_integral_value(ROUND_HALF_UP)
    return quantized
