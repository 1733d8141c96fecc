"""Sparse item vectors over the vocabulary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)

from reelwise.functions.parsing import evaluate_once, is_finite
from reelwise.functions.vectors import array_sum, sparse_vector_struct


def compute_keyword_weights(
    keywords: DataFrame, tfidf: DataFrame, vocabulary: DataFrame, word_model: DataFrame
) -> DataFrame:
    """Weight each item's in-vocabulary keywords by TF-IDF times the mean of the word embedding.

    A missing TF-IDF or embedding counts as 1, as does an embedding without a finite mean.
    """
    embedding_mean = try_divide(array_sum(col("embedding")), size("embedding"))
    # Both broadcasts hold at most one row per vocabulary word.
    embedding_factors = (
        word_model.join(broadcast(vocabulary.select("word")), "word", "left_semi")
        .select("word", evaluate_once(embedding_mean).alias("factor"))
        .filter(is_finite(col("factor")))
    )
    word_indices = broadcast(vocabulary.select("word", "word_index"))

    def collect_per_item(
        words: DataFrame, entry: Column | str, output_col: str
    ) -> DataFrame:
        indexed_words = words.join(word_indices, "word")
        return indexed_words.groupBy("item_id").agg(
            collect_list(entry).alias(output_col)
        )

    # Aggregate both tables to one row per item before joining, with indices in place of words.
    exploded_keywords = keywords.select("item_id", explode("keywords").alias("word"))
    item_tfidf = collect_per_item(tfidf, struct("word_index", "tfidf"), "known")
    matching_entries = F.filter(
        "known", lambda entry: entry["word_index"] == col("word_index")
    )
    weight = coalesce("tfidf", lit(1.0)) * coalesce("factor", lit(1.0))
    return (
        collect_per_item(exploded_keywords, "word_index", "wanted")
        .join(item_tfidf, "item_id", "left")
        .select("item_id", explode("wanted").alias("word_index"), "known")
        .select(
            "item_id",
            "word_index",
            explode_outer(matching_entries["tfidf"]).alias("tfidf"),
        )
        .join(word_indices, "word_index")
        .join(broadcast(embedding_factors), "word", "left")
        .select("item_id", "word_index", "word", weight.alias("weight"))
    )


def pack_vectors(weights: DataFrame, keep_zeros: bool = False) -> DataFrame:
    """Build one sparse vector per item, with ascending ``indices`` and their ``feature_values``."""
    entry = struct("word_index", "weight")
    filtered_entry = entry if keep_zeros else when(col("weight") != 0, entry)
    return (
        weights.groupBy("item_id")
        .agg(sort_array(collect_list(filtered_entry)).alias("entries"))
        .select(
            "item_id",
            col("entries.word_index").alias("indices"),
            col("entries.weight").alias("feature_values"),
        )
    )


def vectors_as_json(weights: DataFrame, vector_size: int) -> DataFrame:
    vector = sparse_vector_struct(
        lit(vector_size), col("indices"), col("feature_values")
    )
    return pack_vectors(weights, keep_zeros=True).select(
        "item_id",
        lit(vector_size).alias("vector_size"),
        size("indices").alias("entry_count"),
        to_json(vector).alias("vector_json"),
    )
