"""Queries that run each corpus operator on the full input tables with production settings.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality) and ``pages``
(page_id, url, html), each stored in ``data_dir`` as ``<name>.parquet``. Jobs that write files use
``out_dir``, which defaults to a scratch directory that lasts until the application ends.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha1,
)

from reelwise.llm import quality, token_shards
from reelwise.llm.exact_dedup import exact_duplicate_groups
from reelwise.llm.inverted_index import build_index
from reelwise.llm.language_model import score_documents
from reelwise.llm.mixing import plan_mix
from reelwise.llm.packing import pack_documents
from reelwise.llm.rows import long_array, store
from reelwise.llm.search import search
from reelwise.llm.sharding import assign_shards
from reelwise.llm.simhash import near_duplicate_groups
from reelwise.llm.text import text_or_empty
from reelwise.llm.tokens import Vocabulary
from reelwise.llm.warc_reader import read_archives, resolve_revisits
from reelwise.llm.warc_writer import write_archives
from reelwise.operators.groups import number_rows
from reelwise.sources.scratch import scratch_path

END_ID = 1
SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_SAMPLE_INTERVAL = 50
TRAINING_ORDER_KEY = "epoch-0"
CAPTURED_AT = datetime(2024, 2, 1, tzinfo=UTC)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train without the held-out labels and predict each document's probability of high quality."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, training_labels(spark, data_dir))
    score = model.score(spark, text_or_empty()).alias("score")
    scored = docs.select("doc_id", _label_is_held_out().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= quality.THRESHOLD).cast("int")
    )


def training_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as shuffled token shards, read them back and return one row per sequence."""
    path = out_dir or scratch_path(spark)
    docs = read_table(spark, data_dir, "documents")
    token_shards.write_token_shards(
        docs, path, Vocabulary.load(spark, END_ID), TRAINING_ORDER_KEY
    )
    sequences = token_shards.read_token_shards(spark, path).withColumn(
        "ids_crc32", crc32("ids")
    )
    sequences = sequences.drop("ids")
    with_doc_ids = sequences.join(
        token_shards.sequence_documents(spark, path), "sequence_id"
    )
    return with_doc_ids.select(*sequences.columns, "doc_ids")


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the corpus with every 50th document's full text and return each one's top 10 hits."""
    docs = read_table(spark, data_dir, "documents")
    query_docs = docs.filter(col("doc_id") % QUERY_SAMPLE_INTERVAL == 0)
    return search(
        build_index(docs), query_docs.select(col("doc_id").alias("query_id"), "text")
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    path = out_dir or scratch_path(spark)
    write_archives(read_table(spark, data_dir, "pages"), path, CAPTURED_AT)
    payload = col("payload")
    digests = {
        "payload_bytes": length(payload).cast("long"),
        "payload_digest": sha1(payload),
    }
    records = read_archives(spark, path).withColumns(digests)
    records = store(
        records.select("page_id", *digests, "record_type", "record_id", "refers_to")
    )
    return resolve_revisits(records, *digests).select(
        "page_id", *digests, "record_type", col("original_page_id").alias("refers_to")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of nearly equal byte size."""
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    assignments = assign_shards(
        read_table(spark, data_dir, "documents"), SHARDS, [checksum]
    )
    law = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", law, "shard", "slot", grown_shard
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document chunk with its position in a packed training sequence."""
    docs = read_table(spark, data_dir, "documents")
    packing = pack_documents(docs, Vocabulary.load(spark, END_ID))
    return packing.placed(crc32("ids").alias("ids_crc32"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under the default source weights."""
    docs = read_table(spark, data_dir, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_mix(docs, source_weights(docs)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model fit on 6/7 of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"), ~_in_fold(2, of=7)
    ).scores


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels, excluding the 20% held out for testing."""
    labels = read_table(spark, data_dir, "labels").filter(~_label_is_held_out())
    return labels.select("doc_id", col("quality").alias("label"))


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign the default weights round-robin to the sources in code point order, nulls last."""
    sources = store(docs.select("source").distinct())
    numbered = number_rows(sources, [asc_nulls_last("source")], "place")
    weight = long_array(SOURCE_WEIGHTS)[
        (col("place") % len(SOURCE_WEIGHTS)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def _label_is_held_out() -> Column:
    return _in_fold(0, of=5)


def _in_fold(fold: int, of: int) -> Column:
    """Check if the id string's CRC-32 modulo ``of`` equals ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
