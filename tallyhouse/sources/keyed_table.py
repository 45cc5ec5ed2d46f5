"""Merge-on-read upserts on plain Parquet: batches append changed rows, and reads return the latest row per key."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.repeats import first_copies
from tallyhouse.operators.skew import fits_broadcast, sparse_join
from tallyhouse.sources.storage import (
    TABLE_COMPRESSION,
    exists,
    list_names,
    materialize,
    read_text,
    create_small_df,
    write_text,
)

# Maps each range partition id to its data directories, relative to the table root.
Layout = dict[str, list[str]]


class RangePartitioning(NamedTuple):
    """On-disk range partitioning by `column`, or by `value`, an integer SQL expression derived from it.

    Each range covers `width` consecutive values. Partition ids wrap around after `count` ranges, which bounds the
    directories per batch even for sparse values. `split_by` optionally subpartitions each range by another column.
    """

    column: str
    width: int
    value: str | None = None
    count: int = 4096
    split_by: RangePartitioning | None = None

    @property
    def columns(self) -> list[str]:
        """The columns that determine a row's partition."""
        return [self.column, *(self.split_by.columns if self.split_by else [])]

    @property
    def number(self) -> str:
        """The SQL expression for a row's partition id."""
        partition_expr = f"coalesce(pmod(bigint({self.value or self.column}) DIV {self.width}, {self.count}), 0)"
        return (
            f"({partition_expr} + {self.count} * {self.split_by.number})"
            if self.split_by
            else partition_expr
        )

    def spanning(self, lower_bound: str, upper_bound: str) -> str:
        """Return a SQL array expression with a value in each partition that overlaps the inclusive integer bounds."""
        first, last = (
            f"({bound} DIV {self.width})" for bound in (lower_bound, upper_bound)
        )
        return f"transform(sequence({first}, {first} + least({last} - {first}, {self.count})), n -> n * {self.width})"


class StorageProjection(NamedTuple):
    """The base `columns` from which `restore` derives all others. They must include the partitioning columns.

    `restore` must pass all of its input columns through unchanged.
    """

    columns: Sequence[str]
    restore: Callable[[DataFrame], DataFrame]


class KeyedTable:
    """A table that accepts numbered batches of upserts and deletes.

    Each batch writes only its changes, overwrites its own directory and becomes visible only once
    committed. A job that derives batch n from `read(before=n)` is therefore idempotent: it can be
    rerun, or resumed after a crash, without losing or duplicating rows.

    Lookups on the `ranges` columns use partition pruning. A partition that accumulates `compact_at` directories
    is compacted into one, so read and compaction costs don't grow with the rest of the table's history.
    If an `essence` projection is given, only its columns are shuffled and sorted on write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        ranges: RangePartitioning,
        compact_at: int = 8,
        essence: StorageProjection | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._key = key
        self.ranges = ranges
        self._compact_at = compact_at
        self._stored_schema = f"{schema}, _batch bigint, _deleted boolean"
        self.columns = StructType.fromDDL(schema).names
        self._essence = essence or StorageProjection(self.columns, lambda df: df)

    def upsert(
        self, batch_id: int, df: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Write and commit a batch. `deleted` holds the full original rows; a key that is also in `df` is replaced."""
        if (last_batch_id := self.last_batch() or 0) > batch_id:
            raise ValueError(
                f"{self._path} already holds batch {last_batch_id}, so it cannot take batch {batch_id}"
            )
        changes_df = df.selectExpr(
            *self.columns, f"{batch_id}L AS _batch", "false AS _deleted"
        )
        if deleted is not None:
            changes_df = changes_df.union(
                deleted.selectExpr(*self.columns, f"{batch_id}L", "true")
            )
        layout = self._layout(before=batch_id)
        for partition_id, folders in self._write(
            f"changes/{batch_id}", changes_df
        ).items():
            layout[partition_id] = layout.get(partition_id, []) + folders
        if partitions_to_compact := [
            folders for folders in layout.values() if len(folders) >= self._compact_at
        ]:
            layout |= self._write(
                f"compacted/{batch_id}", self._latest(partitions_to_compact)
            )
        write_text(
            self._spark,
            f"{self._path}/changes/{batch_id}/_layout.json",
            [json.dumps(layout)],
        )
        write_text(self._spark, f"{self._path}/changes/{batch_id}/_COMMITTED", [])

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        ranges_of: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding batch `before`.

        `matching` filters rows with a semi join on all of its columns. It is applied before
        deduplication, so those columns may change for a key only through a delete and an insert.
        The scan is pruned to the partitions touched by `ranges_of`, which defaults to `matching`.
        """
        layout, ranges_of = self._layout(before), (
            matching if ranges_of is None else ranges_of
        )
        if (
            ranges_of is not None
            and set(self.ranges.columns) <= set(ranges_of.columns)
            and len(layout) > 1
        ):
            selected_ids = {
                partition_id
                for (partition_id,) in ranges_of.selectExpr(self.ranges.number)
                .distinct()
                .collect()
            }
            layout = {
                partition_id: folders
                for partition_id, folders in layout.items()
                if int(partition_id) in selected_ids
            }
        return self._latest(list(layout.values()), matching).selectExpr(*self.columns)

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by a batch."""
        return (
            self._scan([f"changes/{batch_id}"])
            .where("NOT _deleted")
            .selectExpr(*self.columns)
        )

    def deleted_by(self, batch_id: int) -> DataFrame:
        """Return the rows deleted by a batch."""
        return (
            self._scan([f"changes/{batch_id}"])
            .where("_deleted")
            .selectExpr(*self.columns)
        )

    def last_batch(self) -> int | None:
        """Return the id of the latest committed batch, if any."""
        return next(self._committed(), None)

    def expired(self) -> list[str]:
        """List the directories a retention job can delete without affecting the table or a rerun of its last batch."""
        recent_ids = list(islice(self._committed(), 2))
        layouts = (self._layout(before=batch_id + 1) for batch_id in recent_ids)
        referenced = {
            folder.rpartition("/")[0]
            for layout in layouts
            for folders in layout.values()
            for folder in folders
        }
        stored_batches = (
            (kind, batch_id)
            for kind in ("changes", "compacted")
            for batch_id in self._numbers(kind)
        )
        candidates = (
            f"{kind}/{batch_id}"
            for kind, batch_id in stored_batches
            if recent_ids and batch_id < recent_ids[-1]
        )
        return [
            f"{self._path}/{folder}"
            for folder in candidates
            if folder not in referenced
        ]

    def _write(self, folder: str, df: DataFrame) -> Layout:
        projected_df = df.selectExpr(
            *self._essence.columns,
            "_batch",
            "_deleted",
            f"{self.ranges.number} AS key_range",
        )
        sorted_df = projected_df.hint("rebalance", "key_range").sortWithinPartitions(
            "key_range", *self.ranges.columns
        )
        output_df = self._essence.restore(sorted_df).select(
            *self.columns, "_batch", "_deleted", "key_range"
        )
        output_df.write.parquet(
            f"{self._path}/{folder}", "overwrite", "key_range", TABLE_COMPRESSION
        )
        partition_names = (
            name
            for name in list_names(self._spark, f"{self._path}/{folder}")
            if "=" in name
        )
        return {
            name.partition("=")[2]: [f"{folder}/{name}"] for name in partition_names
        }

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        if not (paths := [f"{self._path}/{folder}" for folder in folders]):
            return create_small_df(self._spark, [], self._stored_schema)
        return self._spark.read.schema(self._stored_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _latest(
        self, partitions: Sequence[Sequence[str]], matching: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(folder for folders in partitions for folder in folders)
        if matching is not None and partitions:
            df = self._matching(df, matching)
        if any(len(folders) > 1 for folders in partitions):
            df = first_copies(df, self._key, "_batch DESC, _deleted")
        return df.where("NOT _deleted")

    def _matching(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Semi-join to `lookup_df`. If too large to broadcast, first reduce it to stored keys, shuffling only keys."""
        join_keys = lookup_df.columns
        if fits_broadcast(lookup_df):
            return df.join(F.broadcast(lookup_df), join_keys, "left_semi")
        matched_keys_df = materialize(
            df.select(*join_keys)
            .distinct()
            .join(lookup_df, join_keys)
            .select(*join_keys)
            .distinct()
        )
        return sparse_join(df, matched_keys_df, join_keys, self._key, "left_semi")

    def _numbers(self, kind: str) -> list[int]:
        return sorted(
            int(name)
            for name in list_names(self._spark, f"{self._path}/{kind}")
            if name.isdigit()
        )

    def _committed(self, before: int | None = None) -> Iterator[int]:
        """Iterate over committed batch ids, latest first."""
        batch_ids = (
            batch_id
            for batch_id in reversed(self._numbers("changes"))
            if before is None or batch_id < before
        )
        return (
            batch_id
            for batch_id in batch_ids
            if exists(self._spark, f"{self._path}/changes/{batch_id}/_COMMITTED")
        )

    def _layout(self, before: int | None) -> Layout:
        batch_id = next(self._committed(before), None)
        return (
            {}
            if batch_id is None
            else json.loads(
                read_text(self._spark, f"{self._path}/changes/{batch_id}/_layout.json")
            )
        )
