"""Text quality classifier: a linear SVM on n-gram features scaled by naive Bayes (NBSVM).

Features are binary indicators of word n-grams and word-shape n-grams. A shape is a pattern such
as ``Aa,`` plus a flag for whether the word repeats the previous one. Shapes generalise to words
and languages that are absent from the labelled data.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    length,
    lit,
    xxhash64,
)

from reelwise.llm import svm
from reelwise.llm.arrays import Ragged, to_single_row_list, run_starts, mix64
from reelwise.llm.rows import join_narrow, store
from reelwise.llm.text import (
    Words,
    ngram_hashes,
    iter_text_slices,
    text_or_empty,
    translate_bytes,
)

THRESHOLD = 0.3
COST = 4.0
# Limits on the SVM training sample: labelled rows, and total features across those rows.
SAMPLE_ROWS = 8_000
SAMPLE_FEATURES = 8_000_000

WORD_NGRAM_ORDER = 2
SHAPE_NGRAM_ORDER = 3
FEATURE_BITS = 20

_NUM_FEATURES = 1 << FEATURE_BITS
# Features per block when aggregating feature counts; each block is summed by a single task.
_BLOCK_SIZE = 1024
_SHAPE_TRANSLATION_TABLE = bytes.maketrans(
    (ascii_uppercase + ascii_lowercase + digits).encode() + bytes(range(0x80, 0x100)),
    b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 0x80,
)


@dataclass(frozen=True)
class QualityModel:
    """A log-count ratio and weight per hashed feature, plus the sigmoid calibration parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of label 1, computed from the full text and no other input.

        Texts with no known features, such as null or empty texts, score ``sigmoid(intercept)``.
        """
        broadcast_params = spark.sparkContext.broadcast((self.ratios, self.weights))
        slope, intercept = self.slope, self.intercept

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            margins = np.zeros(len(texts))
            for row_slice in iter_text_slices(texts):
                margins[row_slice] = svm.margins(
                    text_features(texts[row_slice]), *broadcast_params.value
                )
            return pa.array(svm.sigmoid(slope * margins + intercept))

        return quality(coalesce(text, lit("")))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(self.as_row()).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        return cls.from_row(spark.read.parquet(path).toArrow())

    def as_row(self) -> pa.Table:
        arrays = {
            "ratios": to_single_row_list(self.ratios),
            "weights": to_single_row_list(self.weights),
        }
        return pa.table(arrays | {"slope": [self.slope], "intercept": [self.intercept]})

    @classmethod
    def from_row(cls, row: pa.Table) -> "QualityModel":
        arrays = (row[name][0].values.to_numpy() for name in ("ratios", "weights"))
        return cls(*arrays, row["slope"][0].as_py(), row["intercept"][0].as_py())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = COST,
    sample_rows: int = SAMPLE_ROWS,
    sample_features: int = SAMPLE_FEATURES,
) -> QualityModel:
    """Train on the documents that have a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Log-count ratios are computed from all labelled documents. The weights and the sigmoid are
    fitted on a hash-based sample of at most ``sample_rows`` rows and ``sample_features`` features.

    Multiple labels for one id are resolved by majority vote; ties, other values and null ids are
    treated as unlabelled. Duplicate documents are each counted, null text is treated as empty, and
    other columns are ignored. If the sample lacks either class, every text scores the sample's
    smoothed proportion of label 1, which is 0.5 when there are no labels or documents.
    """
    examples = _build_examples(docs, labels)
    sample = _sample_examples(examples, sample_rows, sample_features)
    num_negative, num_positive = sample.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()
    if not (num_negative and num_positive):
        zeros = np.zeros(_NUM_FEATURES, np.float32)
        return QualityModel(
            zeros, zeros, 0.0, math.log((num_positive + 1) / (num_negative + 1))
        )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        _count_features_by_class(examples)
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by("draw")
        features = Ragged.from_binary(rows["features"], np.int32)
        targets = rows["label"].to_numpy()
        ratios = svm.log_count_ratios(broadcast_counts.value)
        weights, bias = svm.fit_linear_svm(features, targets, ratios, cost)
        cv_margins = svm.cross_validated_margins(
            features, targets, broadcast_counts.value, cost
        )
        slope, intercept = svm.fit_sigmoid(cv_margins, targets)
        model = QualityModel(ratios, weights, slope, slope * bias + intercept)
        yield from model.as_row().to_batches()

    schema = "ratios array<float>, weights array<float>, slope double, intercept double"
    return QualityModel.from_row(
        sample.coalesce(1).mapInArrow(fit_partition, schema).toArrow()
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep documents scoring at least ``threshold``. Preserves all columns and needs no shuffle."""
    return docs.filter(model.score(docs.sparkSession, text_or_empty()) >= threshold)


def text_features(texts: pa.Array) -> Ragged:
    """Return the distinct hashed feature indices of each text."""
    words = Words.of(translate_bytes(texts)).hashed()
    is_repeat = words.values == np.roll(words.values, 1)
    is_repeat[words.bounds[:-1][words.lengths > 0]] = False
    shapes = Ragged(
        mix64(Words.of(_word_shapes(texts)).hashed().values + is_repeat), words.bounds
    )
    row_prefixes = words.row_numbers().astype(np.uint64) << FEATURE_BITS
    ngrams = [
        *ngram_hashes(words, WORD_NGRAM_ORDER),
        *ngram_hashes(shapes, SHAPE_NGRAM_ORDER),
    ]
    keys = np.sort(
        np.concatenate(
            [row_prefixes | (hashes >> 64 - FEATURE_BITS) for hashes in ngrams]
        )
    )
    keys = keys[run_starts(keys)].astype(np.int64)
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return Ragged((keys % _NUM_FEATURES).astype(np.int32), offsets)


def _word_shapes(texts: pa.Array) -> Ragged:
    """Collapse runs of uppercase letters, other letters and digits to ``A``, ``a`` and ``0``."""
    char_classes = translate_bytes(texts, _SHAPE_TRANSLATION_TABLE)
    data = char_classes.values
    keep_mask = np.ones(len(data) + 1, bool)
    is_alnum = (data == ord("A")) | (data == ord("a")) | (data == ord("0"))
    keep_mask[1:-1] = (data[1:] != data[:-1]) | ~is_alnum[1:]
    keep_mask[char_classes.bounds] = True
    positions = np.flatnonzero(keep_mask)
    return Ragged(data[positions[:-1]], np.searchsorted(positions, char_classes.bounds))


def _build_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    @arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                text_features(texts[row_slice]).to_binary()
                for row_slice in iter_text_slices(texts)
            ]
        )

    votes = labels.filter(col("label").isin(0, 1)).groupBy("doc_id")
    votes = votes.agg(avg("label").alias("share")).filter(col("share") != 0.5)
    majority_labels = store(
        votes.select("doc_id", (col("share") > 0.5).cast("int").alias("label"))
    )
    labelled = join_narrow(
        docs.select("doc_id", text_or_empty()), majority_labels, "doc_id"
    )
    sample_hash = xxhash64("doc_id", "text").alias("draw")
    examples = labelled.select(
        "label", sample_hash, extract_features("text").alias("features")
    )
    return store(examples.withColumn("size", (length("features") / 4).cast("int")))


def _sample_examples(
    examples: DataFrame, max_rows: int, max_features: int
) -> DataFrame:
    """Return the deduplicated examples with the lowest hashes, up to the row and feature limits."""
    candidates = (
        examples.select("draw", "size")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    sample_hashes = candidates.filter(
        np.cumsum(candidates["size"].to_numpy()) <= max_features
    ).select(["draw"])
    sample = examples.join(
        broadcast(examples.sparkSession.createDataFrame(sample_hashes)), "draw"
    )
    return store(sample.distinct())


def _count_features_by_class(examples: DataFrame) -> np.ndarray:
    """Count the examples containing each feature, per class. The result has a fixed size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * _NUM_FEATURES, np.int64)
        for batch in batches:
            features = Ragged.from_binary(batch["features"], np.int32)
            labels = np.repeat(batch["label"].to_numpy(), features.lengths)
            counts += np.bincount(
                labels * _NUM_FEATURES + features.values, minlength=len(counts)
            )
        yield _pack_count_blocks(counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _pack_count_blocks(_sum_count_blocks(batches))

    schema = "block long, counts binary"
    partial_counts = examples.select("label", "features").mapInArrow(
        count_partition, schema
    )
    totals = partial_counts.repartition("block").mapInArrow(merge_counts, schema)
    return _sum_count_blocks(totals.toArrow().to_batches()).reshape(2, _NUM_FEATURES)


def _pack_count_blocks(counts: np.ndarray) -> pa.RecordBatch:
    blocks = counts.reshape(-1, _BLOCK_SIZE)
    nonzero_ids = np.flatnonzero(blocks.any(axis=1))
    packed = Ragged(
        blocks[nonzero_ids].ravel(), np.arange(len(nonzero_ids) + 1) * _BLOCK_SIZE
    )
    return pa.record_batch({"block": nonzero_ids, "counts": packed.to_binary()})


def _sum_count_blocks(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    totals = np.zeros((2 * _NUM_FEATURES // _BLOCK_SIZE, _BLOCK_SIZE), np.int64)
    for batch in batches:
        blocks = Ragged.from_binary(batch["counts"], np.int64).values.reshape(
            -1, _BLOCK_SIZE
        )
        for block_id, counts in zip(batch["block"].to_pylist(), blocks):
            totals[block_id] += counts
    return totals
