"""Executor-side ledger sequencing: order each day's transactions by chaining their balances.

Rows arrive as Arrow batches sorted by account, day, `_before` and `trans_id`, where `_before`
and `_after` are the balances before and after a transaction, in cents. `_offset` identifies a block
of consecutive days by the number of earlier transactions in the account, and `_opening` is the
block's opening balance. A task holds one batch in memory at a time, plus any incomplete day.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHAIN_COLUMNS = ("account_id", "tx_date", "trans_id", "_before", "_after")


def follow_balances(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append `tx_seq` and `_error` (the running balance minus `_before`, in cents)."""
    last_block_key, balance, last_seq = None, 0, 0
    for table in _rebatch_by_account_day(batches):
        is_block_start = _is_group_start(table, "account_id", "_offset")
        opening = table["_opening"].to_numpy().copy()
        offset = table["_offset"].to_numpy().copy()
        if _get_block_key(table, 0) == last_block_key:
            opening[0], offset[0] = balance, last_seq

        order = _chain_order(table, is_block_start, opening)
        before = table["_before"].to_numpy()[order]
        after = table["_after"].to_numpy()[order]
        positions = np.arange(len(table))
        block_start = np.maximum.accumulate(np.where(is_block_start, positions, 0))
        sequence = np.empty_like(before)
        error = np.empty_like(before)
        sequence[order] = offset[block_start] + positions - block_start + 1
        error[order] = np.where(is_block_start, opening, np.roll(after, 1)) - before

        last_block_key = _get_block_key(table, -1)
        balance = after[-1]
        last_seq = sequence[order[-1]]
        yield from table.append_column("tx_seq", [sequence]).append_column(
            "_error", [error]
        ).to_batches()


def _get_block_key(table: pa.Table, row_index: int) -> tuple:
    return table["account_id"][row_index].as_py(), table["_offset"][row_index].as_py()


def _is_group_start(table: pa.Table | pa.RecordBatch, *columns: str) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any of `columns` differs from the previous row."""
    changed = np.zeros(len(table), dtype=bool)
    changed[0] = True
    for column in columns:
        changed[1:] |= np.asarray(
            pc.not_equal(table[column][1:], table[column][:-1]), dtype=bool
        )
    return changed


def _rebatch_by_account_day(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches so that all rows for the same account and day stay together."""
    pending = []
    for batch in filter(len, batches):
        last_day_start = np.flatnonzero(
            _is_group_start(batch, "account_id", "tx_date")
        )[-1]
        if last_day_start:
            yield pa.Table.from_batches([*pending, batch[:last_day_start]])
            pending = []
        pending.append(batch[last_day_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _chain_order(
    table: pa.Table, is_block_start: np.ndarray, opening: np.ndarray
) -> np.ndarray:
    """Return the row indices in chain order. Single-transaction days are skipped; a day of m rows takes O(m log m).

    A day's transactions are bucketed by `_before`, and each bucket is consumed in `trans_id` order. Binary search
    finds the buckets on either side of the running balance; `next_links` and `prev_links` skip exhausted buckets.
    """
    is_day_start = _is_group_start(table, "account_id", "tx_date")
    day_bounds = np.append(np.flatnonzero(is_day_start), len(table))
    bucket_bounds = np.append(
        np.flatnonzero(is_day_start | _is_group_start(table, "_before")), len(table)
    )
    first_bucket = np.searchsorted(bucket_bounds, day_bounds)
    multi_tx_days = np.flatnonzero(np.diff(day_bounds) > 1)
    spans = np.column_stack(
        [
            bounds[multi_tx_days + side]
            for bounds in (day_bounds, first_bucket)
            for side in (0, 1)
        ]
    )

    ids = table["trans_id"].to_numpy()
    after = memoryview(table["_after"].to_numpy())
    bucket_balances = memoryview(table["_before"].to_numpy()[bucket_bounds[:-1]])
    head = memoryview(bucket_bounds[:-1].copy())
    end = memoryview(bucket_bounds[1:])
    next_links = memoryview(np.arange(len(bucket_bounds)))
    prev_links = memoryview(np.arange(len(bucket_bounds)))
    order = memoryview(np.arange(len(table)))

    for start, stop, low, high in spans.tolist():
        balance = (
            int(opening[start]) if is_block_start[start] else after[order[start - 1]]
        )
        for position in range(start, stop):
            candidate = bisect_left(bucket_balances, balance, low, high)
            bucket = (
                candidate
                if next_links[candidate] == candidate
                else _find_next_unused(next_links, candidate)
            )
            if bucket >= high or bucket_balances[bucket] != balance:
                prev_bucket = _find_next_unused(prev_links, candidate) - 1
                if bucket >= high or (
                    prev_bucket >= low
                    and (balance - bucket_balances[prev_bucket], ids[head[prev_bucket]])
                    < (bucket_balances[bucket] - balance, ids[head[bucket]])
                ):
                    bucket = prev_bucket
            row_index = order[position] = head[bucket]
            balance = after[row_index]
            head[bucket] = row_index + 1
            if row_index + 1 == end[bucket]:
                next_links[bucket], prev_links[bucket + 1] = bucket + 1, bucket
    return np.asarray(order)


def _find_next_unused(links: memoryview, index: int) -> int:
    """Follow `links` from `index` to the first self-referencing entry (union-find with path halving)."""
    while links[index] != index:
        links[index] = links[links[index]]
        index = links[index]
    return index
