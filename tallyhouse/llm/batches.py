"""Vectorized processing of text batches on executors, sliced to bound per-task memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, np.ndarray | pa.Array | list]

_SLICE_BYTES = 2 << 20
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# SplitMix64 constants: the increment and the two finalizer multipliers.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `_SLICE_BYTES`, unless the session already configures a limit.

    Spark's default batches are much larger, and are buffered off-heap on both sides of a worker.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, _SLICE_BYTES)


def _iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield contiguous row slices of about `_SLICE_BYTES` each. An oversized value is never split."""
    slice_ids = (
        lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[:-1]
        // _SLICE_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply `func` to record batch slices, each holding a few megabytes of the `sized_by` column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _iter_slices(batch[sized_by]):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), arrow_schema)

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group as a single record batch. The caller must bound the group size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(
            func(pa.concat_batches(group.to_batches())), arrow_schema
        )

    return groups.applyInArrow(process_group, schema)


def with_text_results(
    df: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add or replace the columns that `func` computes from slices of `text`, treating nulls as empty strings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    @F.arrow_udf(schema)
    def process_texts(texts: pa.Array) -> pa.Array:
        outputs = (
            func(texts[row_slice].fill_null("")) for row_slice in _iter_slices(texts)
        )
        return pa.concat_arrays(
            [
                pa.RecordBatch.from_pydict(cols, arrow_schema).to_struct_array()
                for cols in outputs
            ]
        )

    _limit_arrow_batch_size(df.sparkSession)
    results = process_texts(F.col("text").cast("string"))
    return df.withColumns({name: results[name] for name in arrow_schema.names})


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a text batch. Expensive work runs once per distinct word, mapped back via `codes`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold_case: bool = True) -> TokenizedTexts:
        """Tokenize on ASCII whitespace. `texts` must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if fold_case else texts
        )
        tokens = token_lists.flatten().cast(pa.binary())
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
        )

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, deterministic across machines."""
        return pd.util.hash_array(
            self.distinct.to_numpy(zero_copy_only=False), categorize=False
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of every word as a flat array in text order."""
        return self.distinct_hashes()[self.codes]

    def total_per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, which has one entry per distinct word, over the words of each text."""
        return segment_sums(word_values[self.codes], self.offsets)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each contiguous segment, returning 0 for empty segments."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def expand_intervals(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand intervals into a flat array of the positions they cover, in interval order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate binary values into one byte array and return it with the value offsets."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(values)], values), b"")[0]
    return np.frombuffer(joined.as_buffer(), np.uint8), offsets


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seed-dependent pseudo-random permutation (SplitMix64) to unsigned 64-bit values."""
    mixed = values + np.uint64((seed + 1) * int(_GOLDEN_GAMMA) % 2**64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `width` consecutive hashes."""
    num_shingles = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_shingles, np.uint64)
    for offset in range(width):
        combined *= _GOLDEN_GAMMA
        combined += hashes[offset : offset + num_shingles]
    return mix64(combined)
