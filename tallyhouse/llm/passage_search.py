"""Fallback search for a window's source among all earlier documents that share its signatures.

This runs for windows that did not match the first documents containing their signatures. Every later document with
a signature has a claim against the first one, so that first document and those with claims against it form a
*cell*, which covers all documents with its signatures. A *probe* is a run of windows to look up in a cell.

A cell's source documents and probes are each partitioned into blocks, and each task processes one pair of blocks,
a *tile*. Source blocks are searched in increasingly large rounds until none remain. Matched windows are excluded
from later rounds.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm.batches import (
    Columns,
    map_groups,
    map_slices,
    expand_intervals,
    shingles,
    is_run_start,
)
from tallyhouse.llm.compact_windows import interval_coverage
from tallyhouse.llm.passage_candidates import (
    PassageRule,
    lookup_first_doc_ids,
    group_shared_keys_by_document,
)
from tallyhouse.llm.passage_checks import (
    MATCHES_SCHEMA,
    WINDOW_BATCH_SIZE,
    WORD_HASH_BYTES,
    PassageBatch,
    jaccard,
    find_first_indices,
    with_spans,
)
from tallyhouse.llm.postings import find_shared_keys
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.storage import materialize, create_small_df

_PROBES_SCHEMA = "cell long, doc_id long, offset long, words binary"
_WORDS_PER_BLOCK = 1 << 17
_WAVE_GROWTH = 32


def search_earlier_documents(
    candidates: DataFrame, existing_matches: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the runs of claimed windows outside `existing_matches` that match an earlier document in their cells."""
    matches = create_small_df(candidates.sparkSession, [], MATCHES_SCHEMA)
    probes = materialize(_build_probes(candidates, existing_matches, rule))
    if probes.isEmpty():
        return matches
    sources = materialize(
        _assign_blocks(
            materialize(_find_source_documents(candidates, probes)), "weight", "block"
        )
    )
    (max_block,) = sources.agg(F.max("block")).first()
    start_block, end_block = 0, 1
    while not probes.isEmpty():
        round_sources = sources.where(f"block >= {start_block} AND block < {end_block}")
        new_matches = materialize(
            _search_blocks(probes, round_sources, candidates, rule)
        )
        matches = matches.unionByName(new_matches)
        if end_block > max_block:
            break
        probes = materialize(_without(probes, new_matches, rule))
        start_block = end_block
        end_block = end_block * _WAVE_GROWTH
    return matches.distinct()


class _ShingledPassages(PassageBatch):
    """A batch of passages whose windows are treated as sets of shingles."""

    def __init__(self, rows: pa.RecordBatch, rule: PassageRule) -> None:
        super().__init__(rows, rule)
        self.ids = rows["doc_id"].to_numpy()[self.row_of]
        self.shingles = shingles(self.words, rule.width)
        # To count distinct shingles, count each one only in windows that exclude its previous occurrence.
        order = np.argsort(self.shingles, kind="stable")
        previous_positions = np.where(
            is_run_start(self.shingles[order]), -1, np.roll(order, 1)
        )
        self._counts_from = np.empty_like(order)
        self._counts_from[order] = (
            np.maximum(order - rule.length, previous_positions) + 1
        )
        self.sizes = self.count(np.arange(len(order)))

    def owners(self) -> np.ndarray:
        """Return the ID of the document in which each shingle starts."""
        return (
            self._rows["doc_id"]
            .to_numpy()
            .repeat(np.diff(self.offsets))[: len(self.shingles)]
        )

    def count(self, positions: np.ndarray, windows: slice = slice(None)) -> np.ndarray:
        """Count each window's distinct shingles at `positions`, which must lie within the range `windows` covers."""
        starts = self.starts[windows]
        offset = starts[0]
        size = starts[-1] + self._rule.length - starts[0]
        return interval_coverage(
            (self._counts_from[positions] - offset).clip(min=0),
            positions + 1 - offset,
            size,
        )[starts - offset]

    def places(self, windows: slice = slice(None)) -> np.ndarray:
        """Return the positions of the shingles in `windows`. This excludes shingles that cross a row boundary."""
        starts = self.starts[windows]
        relative_starts = starts - starts[0]
        length = self._rule.length
        return starts[0] + np.flatnonzero(
            interval_coverage(
                relative_starts, relative_starts + length, relative_starts[-1] + length
            )
        )

    def may_repeat(self, in_source: np.ndarray, min_size: int = 1) -> np.ndarray:
        """Return whether each window could match, given the `in_source` mask and the minimum source window size."""
        meets_threshold = (
            _similarity_upper_bound(
                self.count(np.flatnonzero(in_source)), self.sizes, min_size
            )
            >= self._rule.threshold
        )
        return (
            meets_threshold
            & in_source[self.starts]
            & in_source[self.starts + self._rule.length - 1]
        )

    def probes(self, window_indices: np.ndarray, cells: np.ndarray) -> Columns:
        """Group the given windows into probes: runs of consecutive windows in the same cell, with their words."""
        run_starts = np.flatnonzero(
            is_run_start(self.starts[window_indices] - np.arange(len(window_indices)))
            | is_run_start(cells)
        )
        starts = self.starts[window_indices[run_starts]]
        ends = (
            starts
            + np.diff(run_starts, append=len(window_indices))
            + self._rule.min_words
            - 1
        )
        return {
            "cell": cells[run_starts],
            "doc_id": self.ids[window_indices[run_starts]],
            "offset": self.numbers()[window_indices[run_starts]],
            "words": [
                self.words[start:end].tobytes()
                for start, end in zip(starts, ends, strict=True)
            ],
        }


def _similarity_upper_bound(
    shared: np.ndarray, sizes: np.ndarray, min_size: int
) -> np.ndarray:
    """Return the maximum Jaccard similarity to a set of at least `min_size` elements, with at most `shared` in common."""
    return shared / (sizes + np.maximum(min_size - shared, 0))


def _build_probes(
    candidates: DataFrame, existing_matches: DataFrame, rule: PassageRule
) -> DataFrame:
    """Build probes from the claimed windows that are still unmatched and could be duplicates.

    A window can only be a duplicate if its first and last shingle, and enough others, occur in earlier candidates.
    This prunes windows that extend from a shared passage into text unique to the document.
    """

    def flag_matched_endpoints(passages: PassageBatch) -> np.ndarray:
        # A matched window's first and last shingle are known to occur in its source, so they need no lookup.
        in_source = np.zeros(len(passages.words) - rule.width + 1, bool)
        starts = passages.starts[passages.settled()]
        in_source[starts] = in_source[starts + rule.length - 1] = True
        return in_source

    def extract_postings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        passages = PassageBatch(batch, rule)
        shingle_counts = np.diff(passages.offsets) - rule.width + 1
        positions = expand_intervals(passages.offsets[:-1], shingle_counts)
        needs_lookup = ~flag_matched_endpoints(passages)[positions]
        return (
            shingles(passages.words, rule.width)[positions[needs_lookup]],
            batch["doc_id"].to_numpy().repeat(shingle_counts)[needs_lookup],
        )

    def select_probes(batch: pa.RecordBatch) -> Columns:
        passages = _ShingledPassages(batch, rule)
        in_source, (positions, first_ids) = flag_matched_endpoints(
            passages
        ), lookup_first_doc_ids(batch["shared"], passages.shingles)
        in_source[positions] |= first_ids < passages.owners()[positions]
        is_eligible = passages.may_repeat(in_source) & ~passages.settled()

        claims = batch["claims"].flatten()
        rows = pc.list_parent_indices(batch["claims"]).to_numpy()
        cells, starts, ends = (
            claims.field(name).to_numpy() for name in ("source_id", "start", "end")
        )
        first_windows = (
            np.searchsorted(passages.row_of, rows)
            + starts
            - batch["offset"].to_numpy()[rows]
        )
        claimed_windows = expand_intervals(first_windows, ends - starts)
        return passages.probes(
            claimed_windows[is_eligible[claimed_windows]],
            cells.repeat(ends - starts)[is_eligible[claimed_windows]],
        )

    (num_shingles,) = candidates.agg(
        F.expr(f"coalesce(sum(length(unanimous) + {rule.length - 1}), 0)")
    ).first()
    passages = with_spans(candidates.drop("unanimous"), existing_matches, rule)
    duplicate_keys = find_shared_keys(
        passages.drop("claims"), extract_postings, num_shingles, sized_by="words"
    ).where("first_id < doc_id")
    has_unmatched_claim = "exists(claims, c -> NOT coalesce(exists(spans, s -> s.start <= c.start AND s.end >= c.end), false))"
    pending_passages = passages.where(has_unmatched_claim).join(
        materialize(group_shared_keys_by_document(duplicate_keys)), "doc_id", "left"
    )
    return map_slices(pending_passages, select_probes, _PROBES_SCHEMA, sized_by="words")


def _without(probes: DataFrame, matches: DataFrame, rule: PassageRule) -> DataFrame:
    """Remove the windows covered by `matches` from the probes."""

    def drop_matched_windows(batch: pa.RecordBatch) -> Columns:
        passages = _ShingledPassages(batch, rule)
        unmatched = np.flatnonzero(~passages.settled())
        return passages.probes(
            unmatched, batch["cell"].to_numpy()[passages.row_of[unmatched]]
        )

    return map_slices(
        with_spans(probes, matches, rule),
        drop_matched_windows,
        _PROBES_SCHEMA,
        sized_by="words",
    )


def _find_source_documents(candidates: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the documents in each probed `cell`, with their `weight` in bytes.

    Documents with identical passages are deduplicated, keeping the lowest `doc_id`.
    """
    documents = candidates.groupBy("doc_id").agg(
        *named_columns(
            content="xxhash64(sort_array(collect_list(xxhash64(words))))",
            weight="sum(length(words))",
            cells="array_distinct(flatten(collect_list(claims.source_id)))",
        )
    )
    cell_members = documents.selectExpr(
        "explode(array_append(cells, doc_id)) AS cell", "doc_id", "content", "weight"
    )
    probed_members = lookup_join(
        cell_members,
        materialize(probes.select("cell").distinct()),
        ["cell"],
        ["doc_id"],
        "left_semi",
    )
    return (
        probed_members.groupBy("cell", "content", "weight")
        .agg(*named_columns(doc_id="min(doc_id)"))
        .drop("content")
    )


def _assign_blocks(rows: DataFrame, weight: str, output_column: str) -> DataFrame:
    """Hash each cell's documents to a block ID in `output_column`. The total `weight` in bytes sets the block count."""
    block_counts = rows.groupBy("cell").agg(
        *named_columns(
            blocks=f"ceil(sum({weight}) / {WORD_HASH_BYTES * _WORDS_PER_BLOCK})"
        )
    )
    with_block_counts = lookup_join(
        rows, materialize(block_counts), ["cell"], ["doc_id"]
    )
    return with_block_counts.selectExpr(
        *rows.columns, f"pmod(xxhash64(doc_id), blocks) AS {output_column}"
    )


def _search_blocks(
    probes: DataFrame, sources: DataFrame, candidates: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the matches from all tiles formed by pairing the probes with the given source blocks."""
    partitioned_probes = _assign_blocks(probes, "length(words)", "part")
    probe_blocks = partitioned_probes.select("cell", "part").distinct()
    source_blocks = sources.select("cell", "block").distinct()
    tiles = materialize(probe_blocks.join(source_blocks, "cell"))
    probe_rows = lookup_join(
        partitioned_probes, tiles, ["cell", "part"], ["doc_id"]
    ).withColumn("probes", F.lit(True))
    tiled_sources = lookup_join(
        sources.drop("weight"), tiles, ["cell", "block"], ["doc_id"]
    )
    source_rows = tiled_sources.join(
        candidates.select("doc_id", "offset", "words"), "doc_id"
    ).withColumn("probes", F.lit(False))
    tile_groups = probe_rows.unionByName(source_rows).groupBy("cell", "part", "block")
    return map_groups(
        tile_groups, lambda tile: _search_tile(tile, rule), MATCHES_SCHEMA
    )


def _search_tile(tile: pa.RecordBatch, rule: PassageRule) -> Columns:
    """For each probe window, find the first earlier source document in the tile that matches it."""
    tile = tile.sort_by([("doc_id", "ascending"), ("offset", "ascending")])
    probes, sources = (
        _ShingledPassages(tile.filter(mask), rule)
        for mask in (tile["probes"], pc.invert(tile["probes"]))
    )
    codes, unique_shingles = pd.factorize(
        np.concatenate([probes.shingles, sources.shingles])
    )
    probe_codes, source_codes = np.split(codes, [len(probes.shingles)])
    probe_windows, source_windows = (
        sliding_window_view(side, rule.length) for side in (probe_codes, source_codes)
    )

    def build_code_mask(selected_codes: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(unique_shingles), bool)
        mask[selected_codes] = True
        return mask

    def find_matching_windows(
        indices: np.ndarray,
        source_slice: slice,
        positions: np.ndarray,
        in_source: np.ndarray,
    ) -> np.ndarray:
        windows = probe_windows[probes.starts[indices]]
        starts = sources.starts[source_slice]
        sizes = sources.sizes[source_slice]
        can_match = (
            _similarity_upper_bound(
                in_source[windows].sum(axis=1), probes.sizes[indices], sizes.min()
            )
            >= rule.threshold
        )
        if not can_match.any():
            return indices[can_match]
        indices = indices[can_match]
        windows = windows[can_match]
        # The source window aligned on the first shingle usually matches. Otherwise, try all of the source's windows.
        aligned_starts = starts[
            np.searchsorted(
                starts,
                positions[find_first_indices(windows[:, 0], source_codes[positions])],
                side="right",
            )
            - 1
        ]
        is_similar = jaccard(windows, source_windows[aligned_starts]) >= rule.threshold
        for i in np.flatnonzero(~is_similar):
            shared_counts = sources.count(
                positions[build_code_mask(windows[i])[source_codes[positions]]],
                source_slice,
            )
            is_similar[i] = (
                shared_counts / (probes.sizes[indices[i]] + sizes - shared_counts)
            ).max() >= rule.threshold
        return indices[is_similar]

    earliest_ids = probes.ids.copy()
    pending = np.flatnonzero(
        probes.may_repeat(
            _occurs_earlier(probes, sources, probe_codes, source_codes),
            sources.sizes.min(),
        )
    )
    for doc_start, doc_end in pairwise(
        [*np.flatnonzero(is_run_start(sources.ids)), len(sources.ids)]
    ):
        # Sources are sorted by ID, so this filter also drops windows that have already matched.
        if not len(pending := pending[earliest_ids[pending] > sources.ids[doc_start]]):
            break
        positions, starts = (
            sources.places(slice(doc_start, doc_end)),
            probes.starts[pending],
        )
        in_source = build_code_mask(source_codes[positions])
        eligible = pending[
            in_source[probe_codes[starts]]
            & in_source[probe_codes[starts + rule.length - 1]]
        ]
        for batch_start in range(0, len(eligible), WINDOW_BATCH_SIZE):
            batch_indices = eligible[batch_start : batch_start + WINDOW_BATCH_SIZE]
            earliest_ids[
                find_matching_windows(
                    batch_indices, slice(doc_start, doc_end), positions, in_source
                )
            ] = sources.ids[doc_start]
    matched = np.flatnonzero(earliest_ids < probes.ids)
    return probes.matches(matched, earliest_ids[matched])


def _occurs_earlier(
    probes: _ShingledPassages,
    sources: _ShingledPassages,
    probe_codes: np.ndarray,
    source_codes: np.ndarray,
) -> np.ndarray:
    """Return whether each probe shingle occurs in an earlier source document, given factorized shingle codes."""
    earliest_ids = np.full(len(probe_codes) + len(source_codes), np.iinfo(np.int64).max)
    np.minimum.at(earliest_ids, source_codes, sources.owners())
    return earliest_ids[probe_codes] < probes.owners()
