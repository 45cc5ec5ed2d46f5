"""Distributed training data for fitting all cross-validation folds at once.

Fitting 25 folds sequentially scans the data 25 times as often as needed. Instead, the rows are
cached once as numeric blocks. The trainer sends its current models to the executors, each block
produces partial sums for all models, and Spark aggregates the results.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from threading import Lock
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import named_columns
from tallyhouse.models.folds import FOLDS, with_folds

BLOCK_ROWS = 2048
PARTITION_ROWS = 500_000

# Log-odds at which a probability is exactly 0 or 1.
_SATURATED_LOGIT = 1000.0


class ModelColumns(NamedTuple):
    """Model input columns: a unique key, a 0/1 label, non-null numeric features and categorical features."""

    key: str
    label: str
    numbers: Sequence[str]
    categories: Sequence[str] = ()


class FeatureBlock(NamedTuple):
    """A batch of rows as NumPy arrays. `values` holds a 64-bit hash of each categorical (column, value) pair."""

    label: np.ndarray
    numbers: np.ndarray
    values: np.ndarray
    folds: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> FeatureBlock:
        """Build a block from an Arrow batch of `TrainingSet.packed` output."""
        list_columns = batch["_numbers"], batch["_values"], batch["_folds"]
        matrices = (
            column.flatten().to_numpy().reshape(len(batch), -1)
            for column in list_columns
        )
        return cls(batch["_label"].to_numpy(), *matrices)

    def where(self, mask: np.ndarray) -> FeatureBlock:
        """Return the rows selected by `mask`."""
        return FeatureBlock(*(array[mask] for array in self))

    def held_out(self) -> np.ndarray:
        """Return the holdout mask, shaped (models, rows). Without folds, a single model trains on every row."""
        if not self.folds.size:
            return np.zeros((1, len(self.label)), dtype=bool)
        return (self.folds.T[:, None, :] == np.arange(FOLDS)[:, None]).reshape(
            -1, len(self.label)
        )

    def weights(self, class_weights: np.ndarray) -> np.ndarray:
        """Return the sample weights, shaped (models, rows), with 0 for held-out rows."""
        return class_weights[:, self.label] * ~self.held_out()


class FoldModels(Protocol):
    """One fitted model per fold."""

    def log_odds(self, block: FeatureBlock) -> np.ndarray:
        """Return the log-odds of label 1, shaped (models, rows)."""


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with a numerically stable sigmoid."""
    return np.exp(-np.logaddexp(0, -log_odds))


class TrainingSet:
    """Training data for `repeats` rounds of five-fold cross-validation, or for a single fit if `repeats` is 0.

    `label_counts` holds the row count per class, and `class_sizes` each model's training row count per class.
    `rows` is scanned several times, so pass a materialized table. Use as a context manager to unpersist
    the cache on exit. If an executor is lost, its blocks are recomputed deterministically from `rows`.
    """

    def __init__(self, rows: DataFrame, inputs: ModelColumns, repeats: int = 0) -> None:
        self.inputs = inputs
        self.rows = (
            with_folds(rows, inputs.key, inputs.label, repeats) if repeats else rows
        )
        fold_count_exprs = [
            f"count_if(get(folds, {repeat}) <> {fold})"
            for repeat in range(repeats)
            for fold in range(FOLDS)
        ]
        count_exprs = ["count(*)", *(fold_count_exprs or ["count(*)"])]
        counts_by_label = dict(
            self.rows.groupBy(inputs.label)
            .agg(*named_columns(counts=f"array({', '.join(count_exprs)})"))
            .collect()
        )
        sizes = np.array(
            [counts_by_label.get(label, [0] * len(count_exprs)) for label in (0, 1)],
            float,
        ).T
        self.size = int(sizes[0].sum())
        self.label_counts = sizes[0]
        self.class_sizes = sizes[1:]
        cores = rows.sparkSession.sparkContext.defaultParallelism
        self.partitions = max(
            self.size // PARTITION_ROWS, min(cores, self.size // BLOCK_ROWS), 1
        )
        self._blocks: RDD | None = None
        self._lock = Lock()

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *_) -> None:
        if self._blocks is not None:
            self._blocks.unpersist()

    def total(
        self, summarize: Callable[[FeatureBlock], Sequence[np.ndarray]]
    ) -> Sequence[np.ndarray]:
        """Apply `summarize` to every block in a single pass and sum each returned array across blocks."""
        with self._lock:
            if self._blocks is None:
                self._blocks = (
                    self._encode()
                    .setName("training blocks")
                    .persist(StorageLevel.MEMORY_AND_DISK)
                )
        depth = 1 if self.partitions <= 64 else 3
        summaries = self._blocks.map(lambda arrays: summarize(FeatureBlock(*arrays)))
        return summaries.treeReduce(
            lambda left, right: list(map(np.add, left, right)), depth
        )

    def class_weights(self, balanced: bool) -> np.ndarray:
        """Return the class weights, shaped (models, classes). Balanced weights give each class half of the total."""
        if not balanced:
            return np.ones_like(self.class_sizes)
        return self.class_sizes.sum(axis=1, keepdims=True) / (
            2 * np.maximum(self.class_sizes, 1)
        )

    def prior_log_odds(self, balanced: bool) -> np.ndarray:
        """Return each model's prior log-odds. A model trained on a single class starts and stays saturated."""
        with np.errstate(divide="ignore"):
            log_negative, log_positive = np.log(
                self.class_sizes * self.class_weights(balanced)
            ).T
        return np.clip(log_positive - log_negative, -_SATURATED_LOGIT, _SATURATED_LOGIT)

    def positions(self, numeric_columns: Sequence[str] | None) -> list[int]:
        """Return the column indices of the given numeric features in a block, defaulting to all of them."""
        return [
            list(self.inputs.numbers).index(name)
            for name in numeric_columns or self.inputs.numbers
        ]

    def score(
        self, rows: DataFrame, keep: Sequence[str], **fitted_models: FoldModels
    ) -> DataFrame:
        """Return the `keep` columns and one probability per keyword, averaged over the models not trained on the row.

        Pass this set's own `rows` for out-of-fold scores, or new rows for a single fit.
        """

        def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches):
                block = FeatureBlock.of(batch)
                holdout_mask = block.held_out() if block.folds.size else True
                scores = [
                    probability(models.log_odds(block)).mean(axis=0, where=holdout_mask)
                    for models in fitted_models.values()
                ]
                yield pa.record_batch(
                    [*(batch[name] for name in keep), *scores], [*keep, *fitted_models]
                )

        schema = rows.selectExpr(
            *keep, *(f"double(NULL) AS {name}" for name in fitted_models)
        ).schema
        return self.packed(self._placed(rows), keep).mapInArrow(predict, schema)

    def packed(self, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select the `keep` expressions and pack the model inputs into the arrays that `FeatureBlock.of` reads."""
        # xxhash64 skips nulls, so null becomes a category of its own.
        hashes = ", ".join(
            f"xxhash64({i}, {column})"
            for i, column in enumerate(self.inputs.categories)
        )
        return rows.selectExpr(
            *keep,
            f"tinyint({self.inputs.label}) AS _label",
            f"CAST(array({', '.join(self.inputs.numbers)}) AS array<double>) AS _numbers",
            f"CAST(array({hashes}) AS array<bigint>) AS _values",
            f"{'folds' if 'folds' in rows.columns else 'CAST(array() AS array<tinyint>)'} AS _folds",
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        # Partitioning and sorting by key makes every block, and so every sum, independent of storage order.
        return rows.repartition(self.partitions, self.inputs.key).sortWithinPartitions(
            self.inputs.key
        )

    def _encode(self) -> RDD:
        def serialize_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches):
                yield pa.record_batch(
                    {"block": [pickle.dumps(tuple(FeatureBlock.of(batch)))]}
                )

        serialized_df = self.packed(self._placed(self.rows)).mapInArrow(
            serialize_blocks, "block binary"
        )
        return serialized_df.rdd.map(lambda row: pickle.loads(row.block))


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + BLOCK_ROWS]
        for batch in batches
        for start in range(0, len(batch), BLOCK_ROWS)
    )
