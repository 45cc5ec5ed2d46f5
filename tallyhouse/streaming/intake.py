"""Incremental transaction cleaning, with the same rules and results as a full batch run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.skew import sparse_join
from tallyhouse.plans.silver.bank import ACCOUNT, TRANSACTION, UNKNOWN_OPERATION
from tallyhouse.plans.silver.cleaning import ACCEPTED, QUARANTINE_SCHEMA, REJECTED
from tallyhouse.session import run_concurrently
from tallyhouse.sources.keyed_table import (
    StorageProjection,
    KeyedTable,
    RangePartitioning,
)
from tallyhouse.sources.storage import (
    TABLE_COMPRESSION,
    cached,
    materialize,
    scratch_space,
)
from tallyhouse.streaming.landing import LandingZone

IDS_PER_RANGE = 1 << 20


def _reparse_raw_fields(rows: DataFrame) -> DataFrame:
    """Derive the silver columns of accepted transactions from the raw fields in `delivered`."""
    raw_fields = [
        f"delivered.{column}"
        for column in TRANSACTION.raw.columns
        if column != "trans_id"
    ]
    return TRANSACTION.typed(
        rows.select("*", *raw_fields),
        evidence=False,
        carried=rows.drop("trans_id").columns,
    )


class TransactionIngestor:
    """Ingest transactions into `accepted` (keyed by `trans_id`) and `quarantine` (by `row_key`) under `out_dir`.

    Accepted rows retain their raw fields in `delivered`, because a duplicate with a lower `row_id` may arrive later
    and cause them to be quarantined. `accounts` is the silver account table. Both output tables are partitioned
    into ranges of `ids_per_range` transaction IDs, and a batch reads only the partitions containing its IDs.
    """

    def __init__(
        self, accounts: DataFrame, out_dir: str, ids_per_range: int = IDS_PER_RANGE
    ) -> None:
        self.spark = accounts.sparkSession
        self.accounts = accounts
        self.out_dir = out_dir
        schema = f"{TRANSACTION.schema}, delivered struct<{TRANSACTION.raw.schema}>"
        id_partitioning = RangePartitioning("trans_id", ids_per_range)
        ref_partitioning = RangePartitioning("row_ref", ids_per_range)
        path = f"{out_dir}/silver_transaction"
        raw_projection = StorageProjection(
            ["trans_id", "delivered"], _reparse_raw_fields
        )
        self.accepted = KeyedTable(
            self.spark,
            path,
            schema,
            ["trans_id"],
            id_partitioning,
            essence=raw_projection,
        )
        self.quarantine = KeyedTable(
            self.spark,
            f"{out_dir}/quarantine",
            QUARANTINE_SCHEMA,
            ["row_key"],
            ref_partitioning,
        )

    def admit(self, raw_df: DataFrame, batch_id: int) -> None:
        """Ingest a batch of raw transactions. Batch IDs must increase, but the latest batch may be replayed.

        The batch is validated together with the stored first occurrence of each of its transaction IDs,
        so the standard deduplication rule decides which row to keep.
        """
        with scratch_space(self.spark):
            existing = materialize(
                self._first_copies(raw_df.select("trans_id"), before=batch_id)
            )
            candidates = self._without(raw_df, existing).unionByName(existing)
            validated = TRANSACTION.screen(
                candidates, {ACCOUNT.name: self.accounts}
            ).selectExpr(
                *TRANSACTION.columns,
                "rule_id",
                "row_key",
                "payload",
                f"{TRANSACTION.raw_row} AS delivered",
            )
            existing_keys = existing.selectExpr("row_id AS row_key")
            with cached(validated) as outcomes:
                newly_accepted = sparse_join(
                    outcomes.where(ACCEPTED),
                    existing_keys,
                    ["row_key"],
                    ["trans_id"],
                    "left_anti",
                )
                superseded = outcomes.where(
                    f"{REJECTED} AND {UNKNOWN_OPERATION.condition}"
                )
                run_concurrently(
                    self.spark,
                    lambda: self.accepted.upsert(
                        batch_id,
                        newly_accepted,
                        superseded.join(existing_keys, "row_key", "left_semi"),
                    ),
                    lambda: self.quarantine.upsert(
                        batch_id, TRANSACTION.quarantine(outcomes)
                    ),
                )

    @staticmethod
    def _without(raw_df: DataFrame, existing: DataFrame) -> DataFrame:
        """Drop redelivered rows whose `row_id` is already in `existing`. These are expected to be rare."""
        redelivered_ids = sparse_join(
            raw_df, existing.select("row_id"), ["row_id"], ["trans_id"], "left_semi"
        ).select("row_id")
        return sparse_join(
            raw_df, materialize(redelivered_ids), ["row_id"], ["trans_id"], "left_anti"
        )

    def _first_copies(self, incoming_ids: DataFrame, before: int) -> DataFrame:
        """Return the stored raw rows for these IDs that were accepted, or rejected only for an unknown operation."""
        ids = materialize(incoming_ids.distinct(), TABLE_COMPRESSION)
        accepted = self.accepted.read(before, matching=ids).select("delivered")
        rejected = (
            self.quarantine.read(
                before, matching=ids.selectExpr("string(trans_id) AS row_ref")
            )
            .where(f"rule_id = '{UNKNOWN_OPERATION.rule_id}'")
            .selectExpr(f"from_json(payload, '{TRANSACTION.raw.schema}') AS delivered")
        )
        return accepted.unionByName(rejected).select("delivered.*")

    def follow(self, landing: LandingZone) -> StreamingQuery:
        """Start a streaming query that ingests files from the landing zone."""
        raw_stream = landing.read(self.spark, TRANSACTION.raw.name)
        return landing.start(
            self.spark,
            raw_stream.writeStream.foreachBatch(self.admit),
            self.out_dir,
            "intake",
        )

    def outcomes(self) -> DataFrame:
        """Return each raw row's outcome: 'accepted', with its date and signed amount, or the ID of the failed rule."""
        accepted = self.accepted.read().selectExpr(
            "delivered.row_id",
            "trans_id",
            "'accepted' AS outcome",
            "tx_date",
            "signed_amount",
        )
        rejected = self.quarantine.read().selectExpr(
            "row_key AS row_id", "bigint(row_ref) AS trans_id", "rule_id AS outcome"
        )
        return accepted.unionByName(rejected, allowMissingColumns=True)
