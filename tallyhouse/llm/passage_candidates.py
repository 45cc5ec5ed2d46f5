"""Find candidate duplicate passages: spans of text that share MinHash signatures with another document."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm.batches import (
    Columns,
    TokenizedTexts,
    map_slices,
    expand_intervals,
    mix64,
    shingles,
)
from tallyhouse.llm.compact_windows import (
    CompactWindows,
    build_compact_windows,
    interval_coverage,
    join_windows,
    find_true_runs,
)
from tallyhouse.llm.postings import find_shared_keys
from tallyhouse.operators.skew import split_by_bloom_filter
from tallyhouse.sources.storage import materialize

WORD_HASH_DTYPE = np.dtype(np.uint32)

_CANDIDATES_SCHEMA = (
    "doc_id long, offset long, words binary, unanimous binary,"
    " claims array<struct<source_id: long, start: long, end: long>>"
)


@dataclass(frozen=True)
class PassageRule:
    """Criteria for duplicate windows. A window is a duplicate if its `width`-word shingles have a Jaccard similarity
    of at least `threshold` with a window of an earlier document that also contains its first and last shingle.

    A window is a candidate if all MinHash values in at least one of its `bands` are shared. Exact duplicates always
    qualify. With the defaults, a single window with similarity 0.8 qualifies with 95% probability.
    """

    min_words: int = 50
    width: int = 5
    threshold: float = 0.8
    bands: int = 3
    hashes_per_band: int = 2

    def __post_init__(self) -> None:
        if (
            min(self.width, self.bands, self.hashes_per_band) < 1
            or self.length < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "counts must be positive, width at most min_words, and threshold above 0 and at most 1"
            )

    @property
    def length(self) -> int:
        """The number of shingles in a window."""
        return self.min_words - self.width + 1


class _WindowedBatch:
    """The concatenated word hashes of a batch of texts, with the compact windows of all bands."""

    def __init__(self, batch: pa.RecordBatch, rule: PassageRule) -> None:
        words = TokenizedTexts.of(batch["text"])
        self.offsets = words.offsets
        self.words = words.hashes().astype(WORD_HASH_DTYPE)
        shingle_hashes = shingles(self.words, rule.width)
        starts = self.offsets[:-1]
        ends = self.offsets[1:] - rule.width + 1
        windows_per_seed = (
            build_compact_windows(
                mix64(shingle_hashes, seed), starts, ends, rule.length
            )
            for seed in count()
        )
        bands = [
            reduce(join_windows, islice(windows_per_seed, rule.hashes_per_band))
            for _ in range(rule.bands)
        ]
        self.windows = CompactWindows(*map(np.concatenate, zip(*bands, strict=True)))
        self.holders = batch["doc_id"].to_numpy()[self.text_at(self.windows.first)]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1


def lookup_first_doc_ids(
    shared_keys: pa.Array, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `keys` found in a column of (`key`, `first_id`) lists, and their first document IDs."""
    entries = shared_keys.flatten()
    unique_keys, first_indices = np.unique(
        entries.field("key").to_numpy(), return_index=True
    )
    indices = pd.Index(unique_keys).get_indexer(keys.view(np.int64))
    return (
        np.flatnonzero(indices >= 0),
        entries.field("first_id").to_numpy()[first_indices[indices[indices >= 0]]],
    )


def group_shared_keys_by_document(shared_keys: DataFrame) -> DataFrame:
    """Collect the output of `find_shared_keys` into one `shared` list per document."""
    return shared_keys.groupBy("doc_id").agg(
        *named_columns(shared="collect_list(struct(key, first_id))")
    )


def find_candidates(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return one row per maximal run of windows that each share at least one band with another document.

    Each row has the `offset` of its first window, its hashed `words`, `unanimous` (one byte per window, set if all
    bands are shared), and `claims`. A claim is an unverified match: a window range [`start`, `end`) whose
    signatures first occur in the earlier document `source_id`.
    """

    def extract_signatures(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        windowed = _WindowedBatch(batch, rule)
        return windowed.windows.signature, windowed.holders

    # The estimate assumes about two compact windows per hash function and window length, and six bytes per word.
    (total_bytes,) = texts.agg(F.expr("coalesce(sum(octet_length(text)), 0)")).first()
    shared_keys = find_shared_keys(
        texts,
        extract_signatures,
        expected=rule.bands * rule.hashes_per_band * total_bytes // (3 * rule.length),
    )
    candidate_docs = materialize(group_shared_keys_by_document(shared_keys))
    candidate_texts = split_by_bloom_filter(texts, candidate_docs, ["doc_id"])[0].join(
        candidate_docs, "doc_id"
    )
    return map_slices(
        candidate_texts,
        lambda batch: _find_shared_passages(batch, rule),
        _CANDIDATES_SCHEMA,
    )


def _find_shared_passages(batch: pa.RecordBatch, rule: PassageRule) -> Columns:
    """Return the passages with at least one shared band, along with their claims against earlier documents."""
    windowed = _WindowedBatch(batch, rule)
    num_words = len(windowed.words)
    shared_indices, source_ids = lookup_first_doc_ids(
        batch["shared"], windowed.windows.signature
    )
    interval_starts = windowed.windows.first[shared_indices]
    interval_ends = windowed.windows.last[shared_indices] + 1
    band_counts = interval_coverage(interval_starts, interval_ends, num_words)
    starts, ends = find_true_runs(band_counts > 0)

    # An interval whose signature occurs in an earlier document yields a claim for its overlap with each passage.
    first_passage = np.searchsorted(ends, interval_starts, side="right")
    stop_passage = np.searchsorted(starts, interval_ends)
    overlap_counts = (stop_passage - first_passage) * (
        source_ids < windowed.holders[shared_indices]
    )
    interval_indices = np.repeat(np.arange(len(shared_indices)), overlap_counts)
    passage_indices = expand_intervals(first_passage, overlap_counts)
    doc_offsets = windowed.offsets[windowed.text_at(starts)]
    claims = pd.DataFrame(
        {
            "passage": passage_indices,
            "source_id": source_ids[interval_indices],
            "start": np.maximum(
                interval_starts[interval_indices], starts[passage_indices]
            )
            - doc_offsets[passage_indices],
            "end": np.minimum(interval_ends[interval_indices], ends[passage_indices])
            - doc_offsets[passage_indices],
        }
    )
    claims = _merge_intervals(claims, by=["passage", "source_id"])
    claim_offsets = np.searchsorted(
        claims.pop("passage"), np.arange(len(starts) + 1)
    ).astype(np.int32)
    passages = list(zip(starts.tolist(), ends.tolist(), strict=True))
    return {
        "doc_id": batch["doc_id"].take(windowed.text_at(starts)),
        "offset": starts - doc_offsets,
        "words": [
            windowed.words[start : end + rule.min_words - 1].tobytes()
            for start, end in passages
        ],
        "unanimous": [
            (band_counts[start:end] == rule.bands).tobytes() for start, end in passages
        ],
        "claims": pa.ListArray.from_arrays(
            claim_offsets, pa.RecordBatch.from_pandas(claims).to_struct_array()
        ),
    }


def _merge_intervals(intervals: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    """Merge overlapping or adjacent intervals within each group and return them in sorted order."""
    ordered = intervals.sort_values([*by, "start"])
    groups = ordered.groupby(by, sort=False)
    is_new_interval = (groups.cumcount() == 0) | (
        ordered["start"] > groups["end"].cummax().shift()
    )
    merged = ordered[is_new_interval].reset_index(drop=True)
    return merged.assign(
        end=np.maximum.reduceat(
            ordered["end"].to_numpy(), np.flatnonzero(is_new_interval)
        )
    )
