"""Distributed logistic regression that exchanges only shared feature weights during training.

A feature is private if it occurs in only one sample, as most id feature crosses do. All private
features of a sample have the same gradient and hence the same weight, which is computed locally in
the sample's task. The shared feature weights are broadcast, with the intercept as the last element.
"""

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    when,
)

from reelwise.operators.groups import number_rows
from reelwise.operators.logistic import MAX_ITERATIONS
from reelwise.session import run_concurrently
from reelwise.sources.scratch import materialize

# Number of weights per gradient chunk. Each chunk is aggregated in a single task.
_CHUNK_SIZE = 1 << 16
_CHUNK_COLUMNS = ["start", "places", "sums"]
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-9


class _SampleBlock(NamedTuple):
    """A block of a few thousand samples in a sparse row layout.

    ``indices`` concatenates the samples' indices into the broadcast weights, and ``lengths`` holds
    the number of indices per sample.
    """

    samples: np.ndarray
    labels: np.ndarray
    private_counts: np.ndarray
    private_weights: np.ndarray
    lengths: np.ndarray
    indices: np.ndarray

    def shared_margins(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            weights[self.indices], np.cumsum(self.lengths) - self.lengths
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return self.shared_margins(weights) + self.private_counts * self.private_weights

    def as_row(self) -> pa.RecordBatch:
        columns = [
            [values.astype(dtype).tobytes()]
            for values, dtype in zip(self, _BLOCK_TYPES)
        ]
        return pa.record_batch(columns, self._fields)


_BLOCK_TYPES = (np.int64, np.int8, np.int32, np.float64, np.int32, np.int32)
_BLOCK_SCHEMA = ", ".join(f"{name} binary" for name in _SampleBlock._fields)
# Maps a block and the broadcast weights to a block with updated private weights.
_BlockUpdateFn = Callable[[_SampleBlock, np.ndarray], _SampleBlock]
# Maps the current weights and their gradient to updated weights.
_StepFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class SharedWeightsTrainer:
    """Logistic regression trainer for rows of ``key``, ``label`` and ``feature``.

    ``shared_features`` holds the features that occur in multiple samples. Fitting returns a
    DataFrame of ``feature`` and ``weight``, and the intercept.
    """

    def __init__(self, terms: DataFrame, key: str, shared_features: DataFrame):
        self._spark = terms.sparkSession
        self._names = number_rows(
            shared_features.select("feature", "sample_count"), ["feature"], "number"
        )
        self._size = self._names.count()
        sample_features = terms.join(self._names, "feature", "left").groupBy(
            key, "label"
        )
        sample_features = sample_features.agg(
            sort_array(collect_list("number")).alias("indices"),
            collect_list(when(isnull("number"), col("feature"))).alias("private"),
        )
        self._samples = materialize(
            sample_features.withColumn("sample", monotonically_increasing_id())
        )
        indices = array_append("indices", lit(self._size).cast("bigint")).alias(
            "indices"
        )
        encoded_samples = self._samples.select(
            "sample", "label", size("private").alias("private"), indices
        )
        self._blocks = materialize(
            encoded_samples.mapInArrow(_serialize_blocks, _BLOCK_SCHEMA)
        )

    def minimise(self, ridge: float, positive_rate: float) -> tuple[DataFrame, float]:
        """Minimize the total L2-regularized log loss with L-BFGS.

        ``ridge`` must be positive. ``positive_rate`` is the fraction of labels equal to 1.
        """
        solve_private = partial(_solve_private_weights, ridge)
        penalties = np.append(np.full(self._size, ridge), 0.0)

        def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = self._loss_and_gradient(self._blocks, weights, ridge)
            return loss + penalties @ weights**2 / 2, gradient + penalties * weights

        sample_count = self._samples.count()
        feature_counts = (
            self._names.select("number", "sample_count").toArrow().sort_by("number")
        )
        feature_counts = np.append(
            feature_counts["sample_count"].to_numpy(), sample_count
        )
        initial_weights = np.append(
            np.zeros(self._size), math.log(positive_rate / (1 - positive_rate))
        )
        hessian_diag = feature_counts * positive_rate * (1 - positive_rate) + penalties
        weights = _lbfgs(
            evaluate_objective, initial_weights, hessian_diag, _TOLERANCE * sample_count
        )
        return self._named(self._updated(self._blocks, weights, solve_private), weights)

    def descend(
        self, intercept: float, steps: Iterable[_StepFn]
    ) -> tuple[DataFrame, float]:
        """Run gradient descent ``steps`` on the mean loss, from ``intercept`` and zero weights."""
        blocks = self._blocks
        sample_count = self._samples.count()
        weights = np.append(np.zeros(self._size), intercept)
        for step in steps:
            (_, gradient), blocks = run_concurrently(
                self._spark,
                partial(self._loss_and_gradient, blocks, weights),
                partial(
                    self._updated,
                    blocks,
                    weights,
                    partial(_step_private_weights, step, sample_count),
                ),
            )
            weights = step(weights, gradient / sample_count)
        return self._named(blocks, weights)

    def _loss_and_gradient(
        self, blocks: DataFrame, weights: np.ndarray, ridge: float = 0.0
    ) -> tuple[float, np.ndarray]:
        """Compute the total loss and its gradient with respect to ``weights``.

        If ``ridge`` is nonzero, solve for the private weights first and include their L2 penalty.
        """
        broadcast_weights = self._spark.sparkContext.broadcast(weights)

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(len(broadcast_weights.value) + 1)
            for block in _deserialize_blocks(batches):
                block = (
                    _solve_private_weights(ridge, block, broadcast_weights.value)
                    if ridge
                    else block
                )
                margins = block.margins(broadcast_weights.value)
                residuals = _sigmoid(margins) - block.labels
                np.add.at(totals, block.indices, np.repeat(residuals, block.lengths))
                totals[-1] += np.sum(np.logaddexp(0, margins) - block.labels * margins)
                totals[-1] += (
                    ridge * (block.private_counts @ block.private_weights**2) / 2
                )
            for start in range(0, len(totals), _CHUNK_SIZE):
                yield from _serialize_chunk(
                    start, totals[start : start + _CHUNK_SIZE]
                ).to_batches()

        def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
            totals = np.zeros(_CHUNK_SIZE)
            for _, offsets, sums in _deserialize_chunks(partial_sums.sort_by("sums")):
                totals[offsets] += sums
            return _serialize_chunk(partial_sums["start"][0].as_py(), totals)

        schema = "start bigint, places binary, sums binary"
        chunks = (
            blocks.mapInArrow(compute_partial_sums, schema)
            .groupBy("start")
            .applyInArrow(merge_partial_sums, schema)
        )
        totals = np.zeros(len(weights) + 1)
        for start, offsets, sums in _deserialize_chunks(chunks.toArrow()):
            totals[start:][offsets] = sums
        broadcast_weights.destroy()
        return totals[-1], totals[:-1]

    def _updated(
        self, blocks: DataFrame, weights: np.ndarray, update_fn: _BlockUpdateFn
    ) -> DataFrame:
        broadcast_weights = self._spark.sparkContext.broadcast(weights)

        def update_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                update_fn(block, broadcast_weights.value).as_row()
                for block in _deserialize_blocks(batches)
            )

        blocks = materialize(blocks.mapInArrow(update_partition, _BLOCK_SCHEMA))
        broadcast_weights.destroy()
        return blocks

    def _named(self, blocks: DataFrame, weights: np.ndarray) -> tuple[DataFrame, float]:
        def extract_private_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _deserialize_blocks(batches):
                yield pa.record_batch(
                    {"sample": block.samples, "weight": block.private_weights}
                )

        private_weights = blocks.mapInArrow(
            extract_private_weights, "sample bigint, weight double"
        )
        private_weights = self._samples.join(private_weights, "sample").select(
            explode("private"), "weight"
        )
        weight_table = pa.table({"number": np.arange(len(weights)), "weight": weights})
        shared_weights = self._names.join(
            self._spark.createDataFrame(weight_table), "number"
        )
        return shared_weights.select("feature", "weight").union(private_weights), float(
            weights[-1]
        )


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scalar_columns = (
            batch[name].to_numpy() for name in ("sample", "label", "private")
        )
        lengths = batch["indices"].value_lengths()
        indices = batch["indices"].flatten()
        yield _SampleBlock(
            *scalar_columns,
            np.zeros(len(batch)),
            lengths.to_numpy(),
            indices.to_numpy(),
        ).as_row()


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_SampleBlock]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield _SampleBlock(
                *map(np.frombuffer, (value.as_py() for value in row), _BLOCK_TYPES)
            )


def _serialize_chunk(start: int, totals: np.ndarray) -> pa.Table:
    nonzero_offsets = np.flatnonzero(totals).astype(np.uint16)
    return pa.table(
        [[start], [nonzero_offsets.tobytes()], [totals[nonzero_offsets].tobytes()]],
        _CHUNK_COLUMNS,
    )


def _deserialize_chunks(
    chunks: pa.Table,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for start, offsets, sums in zip(*chunks.columns):
        yield start.as_py(), np.frombuffer(offsets.as_py(), np.uint16), np.frombuffer(
            sums.as_py()
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _step_private_weights(
    step: _StepFn, sample_count: int, block: _SampleBlock, weights: np.ndarray
) -> _SampleBlock:
    residuals = _sigmoid(block.margins(weights)) - block.labels
    return block._replace(
        private_weights=step(block.private_weights, residuals / sample_count)
    )


def _solve_private_weights(
    ridge: float, block: _SampleBlock, weights: np.ndarray
) -> _SampleBlock:
    """Solve for each sample's optimal private weight using Newton's method.

    Starting from a margin of 0 ensures that the steps never overshoot.
    """
    shared_margins = block.shared_margins(weights)
    private_scale = block.private_counts / ridge
    margins = np.zeros(len(shared_margins))
    for _ in range(MAX_ITERATIONS):
        probabilities = _sigmoid(margins)
        margin_errors = (
            margins - shared_margins + private_scale * (probabilities - block.labels)
        )
        if np.abs(margin_errors).max() < 1e-10:
            break
        margins -= margin_errors / (
            1 + private_scale * probabilities * (1 - probabilities)
        )
    return block._replace(private_weights=(block.labels - probabilities) / ridge)


def _lbfgs(
    objective_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    weights: np.ndarray,
    hessian_diag: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimize with L-BFGS (Nocedal, 1980), preconditioned by an estimate of the Hessian diagonal."""
    loss, gradient = objective_fn(weights)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    scale = 1.0
    for _ in range(MAX_ITERATIONS):
        if gradient @ (gradient / hessian_diag) < tolerance:
            break
        step, alphas = -gradient, []
        for weight_delta, gradient_delta in reversed(history):
            alphas.append(weight_delta @ step / (weight_delta @ gradient_delta))
            step -= alphas[-1] * gradient_delta
        step *= scale / hessian_diag
        for weight_delta, gradient_delta in history:
            step += (
                alphas.pop() - gradient_delta @ step / (weight_delta @ gradient_delta)
            ) * weight_delta
        while (trial_result := objective_fn(weights + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 4
            if -(gradient @ step) < 1e-15 * loss:
                return weights
        gradient_delta = trial_result[1] - gradient
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta))
            scale = (
                step
                @ gradient_delta
                / (gradient_delta @ (gradient_delta / hessian_diag))
            )
        weights, (loss, gradient) = weights + step, trial_result
    return weights
