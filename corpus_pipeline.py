"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Outputs are checkpointed as Parquet in
the shared checkpoint directory, so executor loss never triggers recomputation of earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from reelwise.llm.exact_dedup import drop_exact_duplicates
from reelwise.llm.mixing import mix_documents
from reelwise.llm.packing import pack_documents
from reelwise.llm.quality import fit_quality_model, filter_by_quality_score
from reelwise.llm.queries import END_ID, read_table, source_weights, training_labels
from reelwise.llm.rows import store
from reelwise.llm.simhash import drop_near_duplicates
from reelwise.llm.tokens import Vocabulary


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Null text is treated as empty. If there are no training labels, all documents are kept.
    """
    return filter_by_quality_score(
        docs, fit_quality_model(docs, training_labels(spark, sf_dir))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the highest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each SimHash group. Texts with no words form one group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target proportion.

    Repeated rows keep their original ID.
    """
    return mix_documents(docs, source_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return each segment's token IDs and position."""
    packing = pack_documents(docs, Vocabulary.load(spark, END_ID))
    return packing.placed(crc32("ids").alias("ids_crc32"), "ids")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Every stage except the last preserves its input columns, regardless of their names. Empty
    input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
