"""Type 2 slowly changing dimensions (SCD2), which retain every row version across successive loads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import flag, literal
from tallyhouse.sources.keyed_table import KeyedTable, RangePartitioning

_KEYS_PER_RANGE = 1 << 22


class HistoryTable:
    """An SCD2 table at `path` that versions `tracked_columns` by integer `key`. `template_df` supplies the column types."""

    def __init__(
        self,
        path: str,
        template_df: DataFrame,
        key: str,
        tracked_columns: Sequence[str],
    ) -> None:
        self._key = key
        self._tracked = list(tracked_columns)
        validity_exprs = (
            "CAST(NULL AS date) AS valid_from",
            "CAST(NULL AS date) AS valid_to",
        )
        schema = (
            template_df.selectExpr(
                key, "1 AS version", *tracked_columns, *validity_exprs
            )
            .schema.toNullable()
            .toDDL()
        )
        self._versions = KeyedTable(
            template_df.sparkSession,
            path,
            schema,
            [key, "version"],
            RangePartitioning(key, _KEYS_PER_RANGE),
        )

    def merge(self, snapshot_df: DataFrame, load_date: date) -> None:
        """Merge a dimension snapshot with one row per key, without reading earlier snapshots.

        A key gets a new version if it is new or a tracked column changed (null-safe comparison). Keys missing from the
        snapshot keep their current version. The latest load can be rerun, even after a crash; older loads are rejected.
        """
        batch_id = load_date.toordinal()
        date_literal = literal(load_date)
        current_df = (
            self._versions.read(before=batch_id)
            .where("valid_to IS NULL")
            .selectExpr(self._key, "struct(*) AS was")
        )
        is_unchanged = " AND ".join(
            [
                "was IS NOT NULL",
                *(f"{column} <=> was.{column}" for column in self._tracked),
            ]
        )
        changed_df = (
            snapshot_df.select(self._key, *self._tracked)
            .join(current_df, self._key, "left")
            .where(f"NOT ({is_unchanged})")
        )
        new_exprs = [
            self._key,
            "coalesce(was.version, 0) + 1",
            *self._tracked,
            date_literal,
            "NULL",
        ]
        expired_exprs = [
            *(f"was.{column}" for column in self._versions.columns[:-1]),
            date_literal,
        ]
        updates_df = changed_df.selectExpr(
            f"stack(2, {', '.join(new_exprs + expired_exprs)}) AS ({', '.join(self._versions.columns)})"
        )
        self._versions.upsert(batch_id, updates_df.where("version IS NOT NULL"))

    def last_load(self) -> date | None:
        """Return the load date of the last completed merge, or None if there is none."""
        batch_id = self._versions.last_batch()
        return None if batch_id is None else date.fromordinal(batch_id)

    def read(self) -> DataFrame:
        """Return all versions, numbered from 1 and valid over [`valid_from`, `valid_to`). `is_current` flags a null `valid_to`."""
        return self._versions.read().selectExpr(
            "*", f"{flag('valid_to IS NULL')} AS is_current"
        )

    def as_of(self, as_of_date: date) -> DataFrame:
        """Return the version of each key that was valid on `as_of_date`."""
        return self.read().where(
            f"valid_from <= {literal(as_of_date)} AND (valid_to > {literal(as_of_date)}) IS NOT FALSE"
        )
