"""Range-partition a corpus into shards of near-equal byte size using sampled split points.

Records are ordered by a hash key. Size-weighted key samples provide quantile boundaries, and the resulting ranges
are measured exactly. A range is resampled and split if it is too large for one task, or if it crosses a shard
boundary and exceeds the tolerance. Planning uses a narrow table of keys and sizes, so full records are shuffled once.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import array_literal, named_columns, bucket_index
from tallyhouse.llm.batches import lengths_to_offsets, is_run_start
from tallyhouse.llm.corpus import packed, unpack_documents
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.storage import materialize

# Record size in bytes: the UTF-8 text plus 8 bytes for the id.
RECORD_SIZE_EXPR = "coalesce(octet_length(text), 0) + 8L"

_TASK_BYTES = 512 << 20
_SAMPLES_PER_RANGE = 16
_BOUNDARY_FANOUT = 64


@dataclass(frozen=True)
class _KeyRanges:
    """Statistics for the non-empty key ranges, in key order. Their count scales with shards and tasks, not records."""

    lowest: np.ndarray
    highest: np.ndarray
    rows: np.ndarray
    size: np.ndarray

    @classmethod
    def weigh(cls, keys: DataFrame, boundaries: np.ndarray) -> _KeyRanges:
        aggregations = named_columns(
            lowest="min(key)", highest="max(key)", rows="count(*)", size="sum(size)"
        )
        range_stats = (
            keys.groupBy(*named_columns(range=bucket_index("key", boundaries.tolist())))
            .agg(*aggregations)
            .toArrow()
        )
        return cls(
            *(column.to_numpy() for column in range_stats.sort_by("range").columns[1:])
        )

    def number_of(self, key: str) -> str:
        """Build SQL for the index of the range that contains `key`."""
        return bucket_index(key, self.lowest[1:].tolist())


def assign_shards(
    documents: DataFrame, num_shards: int, tolerance: float = 0.001, seed: int = 0
) -> DataFrame:
    """Add each record's `size`, zero-based `shard`, and `slot` (its contiguous, zero-based position in the shard).

    Shard sizes deviate from the mean by at most `tolerance` times the mean, or by the bytes of one key if larger.
    The key is a hash of `doc_id`, the text and `seed`, so duplicate texts are spread across shards and reruns are
    deterministic. The result is partitioned and sorted.

    All rows are retained, including duplicates and rows with nulls; a null text has size 8. Rows with the same id
    and text are adjacent, unless they would overload a task or skew a shard. In that case all keys are salted with
    a row id and the records are materialized. Small inputs may leave some shards empty. Existing columns with the
    output names are replaced, and all others are preserved.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    records = packed(
        documents,
        f"{RECORD_SIZE_EXPR} AS size",
        f"xxhash64(doc_id, text, {seed}) AS key",
    )
    keys = materialize(records.select("key", "size"))
    key_stats = keys.groupBy("key").agg(
        *named_columns(size="sum(size)", repeated="sum(size) - max(size)")
    )
    total_size, max_duplicate_size = key_stats.agg(
        *named_columns(
            total="coalesce(sum(size), 1)", repeated="coalesce(max(repeated), 0)"
        )
    ).first()
    shard_size = total_size / num_shards
    task_size = min(
        total_size / get_shuffle_partitions(documents.sparkSession), _TASK_BYTES
    )
    if max_duplicate_size > min(task_size, shard_size) / 10:
        records = materialize(
            records.withColumn(
                "key", F.xxhash64("key", F.monotonically_increasing_id())
            )
        )
        keys = records.select("key", "size")
    return _assign_ranges(
        records,
        _split_key_space(keys, shard_size, task_size, tolerance),
        shard_size,
        task_size,
    )


def _split_key_space(
    keys: DataFrame, shard_size: float, task_size: float, tolerance: float
) -> _KeyRanges:
    """Split the key space until no range with multiple keys is oversized."""
    boundaries = np.empty(0, np.int64)
    for iteration in count():
        ranges = _KeyRanges.weigh(keys, boundaries)
        crosses_boundary = np.diff(lengths_to_offsets(ranges.size) // shard_size) > 0
        task_splits = np.where(
            ranges.size > task_size, np.ceil(4 * ranges.size / task_size), 0
        )
        boundary_splits = np.where(
            crosses_boundary & (ranges.size > tolerance * shard_size),
            _BOUNDARY_FANOUT,
            0,
        )
        split_counts = np.maximum(task_splits, boundary_splits) * (
            ranges.lowest < ranges.highest
        )
        if not split_counts.any():
            return ranges
        # Also split off each oversized range's highest key, so the range shrinks even if the sample misses it.
        split_points = [
            ranges.lowest[1:],
            ranges.highest[split_counts > 0],
            _sample_split_points(keys, ranges, split_counts, iteration),
        ]
        boundaries = np.unique(np.concatenate(split_points))


def _sample_split_points(
    keys: DataFrame, ranges: _KeyRanges, split_counts: np.ndarray, seed: int
) -> np.ndarray:
    """Return the quantiles of a size-weighted key sample. A key may be drawn more than once."""
    draws_per_byte = array_literal(
        (_SAMPLES_PER_RANGE * split_counts / ranges.size).tolist(), "double"
    )
    uniform_expr = f"pmod(xxhash64(key, {seed}), {2**40}) / {2**40}"
    draw_counts = keys.selectExpr(
        "key",
        f"floor(size * {draws_per_byte}[{ranges.number_of('key')}] + {uniform_expr}) AS draws",
    )
    sample = draw_counts.where("draws > 0").toArrow()
    return np.sort(np.repeat(sample["key"].to_numpy(), sample["draws"].to_numpy()))[
        ::_SAMPLES_PER_RANGE
    ]


def _assign_ranges(
    records: DataFrame, ranges: _KeyRanges, shard_size: float, task_size: float
) -> DataFrame:
    """Assign each range to the shard containing its midpoint, and group a shard's consecutive ranges into tasks."""
    midpoints = lengths_to_offsets(ranges.size)[:-1] + ranges.size / 2
    shard_ids = (midpoints // shard_size).astype(np.int64)
    row_offsets = lengths_to_offsets(ranges.rows)[:-1]
    slot_offsets = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]
    is_task_start = is_run_start(shard_ids) | is_run_start(midpoints // task_size)
    with_task = records.selectExpr(
        "*", f"{bucket_index('key', ranges.lowest[is_task_start][1:].tolist())} AS task"
    )
    row_index_expr = "row_number() OVER (PARTITION BY task ORDER BY key) - 1"
    sharded = with_task.repartitionById(
        max(int(is_task_start.sum()), 1), "task"
    ).selectExpr(
        "*",
        f"{array_literal(shard_ids[is_task_start].tolist(), 'int')}[task] AS shard",
        f"{array_literal(slot_offsets[is_task_start].tolist())}[task] + {row_index_expr} AS slot",
    )
    return unpack_documents(sharded, "size", "shard", "slot")


def write_shards(
    documents: DataFrame,
    out_dir: str,
    num_shards: int,
    tolerance: float = 0.001,
    seed: int = 0,
) -> DataFrame:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by shard, and read it back.

    Each file contains consecutive slots in order.
    """
    sharded = assign_shards(documents, num_shards, tolerance, seed)
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        out_dir, partitionBy="shard", compression="zstd"
    )
    return documents.sparkSession.read.schema(sharded.schema).parquet(out_dir)
