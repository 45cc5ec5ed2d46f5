"""Find keys shared by multiple documents when the vast majority of keys are unique.

Postings are shuffled as arrays, one packet per document slice and key range, at about 12 bytes per posting.
Only shared keys are expanded into rows.

Each slice emits a key to its range once, with the smallest id of the documents that contain it (the `leader`).
If several documents in the slice contain the key, their posting list (the `party`) is shuffled separately and
merged with the leader's result afterwards. This limits skew: even a hot key found in a third of all documents
adds at most one posting per slice to its range.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm.batches import Columns, map_groups, map_slices, mix64, is_run_start
from tallyhouse.session import get_shuffle_partitions

PostingsExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

_POSTINGS_PER_RANGE = 1 << 19


def find_shared_keys(
    df: DataFrame,
    extract_postings: PostingsExtractor,
    expected: int,
    sized_by: str = "text",
) -> DataFrame:
    """Return `key`, `doc_id` and `first_id` (the key's smallest document id) for keys found in multiple documents.

    `extract_postings` returns a slice's hash keys and the document id for each. `expected` estimates the total
    number of postings; it sizes the key ranges and does not affect the result. An id that occurs in multiple
    input rows may be returned more than once per key.
    """
    num_ranges = max(
        get_shuffle_partitions(df.sparkSession), expected // _POSTINGS_PER_RANGE + 1
    )
    packets = map_slices(
        # Sort for determinism: a retried task must produce the same slices, and therefore the same leaders.
        df.sortWithinPartitions("doc_id", sized_by),
        lambda batch: _pack_postings(*extract_postings(batch), num_ranges),
        "route long, slice long, keys array<long>, leaders array<long>, parties array<array<long>>",
        sized_by,
    )
    schema = "key long, slice long, leader long, first_id long, party array<long>"
    shared_postings = (
        map_groups(packets.groupBy("route"), _unpack_postings, schema)
        .groupBy("key", "slice", "leader")
        .agg(*named_columns(first_id="min(first_id)", party="any_value(party, true)"))
    )
    return shared_postings.selectExpr(
        "key", "explode(coalesce(party, array(leader))) AS doc_id", "first_id"
    )


def _to_list_array(starts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split `values` into consecutive lists at `starts`. Offsets past the end produce empty lists."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).clip(max=len(values)).astype(np.int32), values
    )


def _pack_postings(keys: np.ndarray, doc_ids: np.ndarray, num_ranges: int) -> Columns:
    """Pack a slice's postings into packets. Leaders are routed by key range, and posting lists use negative routes."""
    slice_hash = mix64(mix64(keys) + doc_ids.view(np.uint64)).sum(keepdims=True)
    order = np.lexsort((doc_ids, keys))
    order = order[is_run_start(keys[order]) | is_run_start(doc_ids[order])]
    starts = np.flatnonzero(is_run_start(keys[order]))
    keys = keys[order[starts]]
    leaders = doc_ids[order[starts]]
    posting_lists = _to_list_array(starts, doc_ids[order])
    shared_indices = np.flatnonzero(np.diff(starts, append=len(order)) > 1)

    def hash_partition(values: np.ndarray) -> np.ndarray:
        return (mix64(values) % np.uint64(num_ranges)).astype(np.int64)

    routes = np.concatenate(
        [-1 - hash_partition(keys[shared_indices] + slice_hash), hash_partition(keys)]
    )
    key_indices = np.concatenate([shared_indices, np.arange(len(keys))])
    route_order = np.lexsort((leaders[key_indices], routes))
    key_indices = key_indices[route_order]
    packet_starts = np.flatnonzero(is_run_start(routes[route_order]))
    return {
        "route": routes[route_order[packet_starts]],
        "slice": slice_hash.view(np.int64).repeat(len(packet_starts)),
        "keys": _to_list_array(packet_starts, keys[key_indices].view(np.int64)),
        "leaders": _to_list_array(packet_starts, leaders[key_indices]),
        "parties": _to_list_array(
            packet_starts, posting_lists.take(key_indices[: len(shared_indices)])
        ),
    }


def _unpack_postings(packets: pa.RecordBatch) -> Columns:
    keys, leaders = (packets[name].flatten().to_numpy() for name in ("keys", "leaders"))
    slices = np.repeat(
        packets["slice"].to_numpy(), packets["keys"].value_lengths().to_numpy()
    )
    postings = {"key": keys, "slice": slices, "leader": leaders}
    if packets["route"][0].as_py() < 0:
        return postings | {"first_id": leaders, "party": packets["parties"].flatten()}
    order = np.argsort(keys)
    starts = np.flatnonzero(is_run_start(keys[order]))
    group_sizes = np.diff(starts, append=len(keys))
    min_ids, max_ids = (
        np.repeat(ufunc.reduceat(leaders[order], starts), group_sizes)
        for ufunc in (np.minimum, np.maximum)
    )
    shared_postings = {
        name: values[order[min_ids < max_ids]] for name, values in postings.items()
    }
    return shared_postings | {
        "first_id": min_ids[min_ids < max_ids],
        "party": pa.nulls(np.count_nonzero(min_ids < max_ids)),
    }
