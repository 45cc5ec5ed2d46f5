"""Incremental aggregation of transactions into monthly flows per account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import month_index, year_month
from tallyhouse.functions.expressions import flag, named_columns
from tallyhouse.operators.skew import sparse_join
from tallyhouse.sources.keyed_table import KeyedTable, RangePartitioning
from tallyhouse.sources.storage import materialize, scratch_space
from tallyhouse.streaming.intake import IDS_PER_RANGE, TransactionIngestor
from tallyhouse.streaming.landing import LandingZone

_KEY = ["account_key", "year_month"]
_MONTH_PARTITIONING = RangePartitioning(
    "year_month", width=1, value=month_index("date(year_month || '-01')")
)
_SCHEMA = (
    "account_key bigint, year_month string, n_tx bigint, credits double, debits double, "
    "min_balance double, had_overdraft int, lowest_id bigint, highest_id bigint"
)
_AGGREGATE_FUNCTIONS = {
    "n_tx": "sum",
    "credits": "sum",
    "debits": "sum",
    "min_balance": "min",
    "had_overdraft": "max",
    "lowest_id": "min",
    "highest_id": "max",
}
_MERGE_TEMPLATES = {
    "sum": "{0} + coalesce(was.{0}, 0)",
    "min": "least({0}, was.{0})",
    "max": "greatest({0}, was.{0})",
}

# Up to this many new transactions, stored aggregates are filtered to the affected keys before any shuffle.
FEW_MOVEMENTS = 250_000


def _aggregate_flows(flows: DataFrame) -> DataFrame:
    return flows.groupBy(*_KEY).agg(
        *named_columns(
            **{
                column: f"{agg_func}({column})"
                for column, agg_func in _AGGREGATE_FUNCTIONS.items()
            }
        )
    )


def _transactions_to_flows(movements: DataFrame) -> DataFrame:
    """Map each transaction to a single-row partial aggregate for its account and month."""
    return movements.select(
        *named_columns(
            account_key="account_id",
            year_month=year_month("tx_date"),
            n_tx="1L",
            credits="if(direction = 'credit', amount, 0)",
            debits="if(direction = 'debit', amount, 0)",
            min_balance="balance_after",
            had_overdraft=flag("balance_after < 0"),
            lowest_id="trans_id",
            highest_id="trans_id",
        )
    )


class MonthlyFlows:
    """Maintain counts, sums and the minimum balance per active account-month in `months`, stored under `out_dir`."""

    def __init__(
        self, accounts: DataFrame, out_dir: str, ids_per_range: int = IDS_PER_RANGE
    ) -> None:
        self.intake = TransactionIngestor(accounts, out_dir, ids_per_range)
        self.months = KeyedTable(
            accounts.sparkSession,
            f"{out_dir}/account_month_flows",
            _SCHEMA,
            _KEY,
            _MONTH_PARTITIONING,
        )

    def update(self, raw_df: DataFrame, batch_id: int) -> None:
        """Ingest a batch of raw transactions and upsert the affected months, regardless of their age.

        New transactions are merged into the stored aggregates. A minimum does not support retraction, so in the
        rare case that a duplicate with a lower `row_id` supersedes a transaction, its month is recomputed.
        That scan is limited to the ranges between the month's lowest and highest transaction ID.
        """
        self.intake.admit(raw_df, batch_id)
        transactions = self.intake.accepted
        new_flows = _transactions_to_flows(transactions.written_by(batch_id))
        deleted = transactions.deleted_by(batch_id)
        with scratch_space(self.intake.spark):
            updates, stale = self._added_to_stored(new_flows, batch_id), None
            if not deleted.isEmpty():
                stale_keys = materialize(
                    _transactions_to_flows(deleted).select(*_KEY).distinct()
                )
                stale = materialize(self.months.read(batch_id, matching=stale_keys))
                id_spans = stale.unionByName(
                    sparse_join(new_flows, stale_keys, _KEY, ["lowest_id"], "left_semi")
                )
                recomputed = _aggregate_flows(
                    self._counted_in(id_spans, stale_keys, batch_id)
                )
                valid_updates = updates.join(
                    stale_keys.selectExpr("*", "true AS spoiled"), _KEY, "left"
                ).where("spoiled IS NULL")
                updates = valid_updates.drop("spoiled").unionByName(recomputed)
            self.months.upsert(batch_id, updates, deleted=stale)

    def _added_to_stored(self, new_flows: DataFrame, batch_id: int) -> DataFrame:
        """Merge new flows with their stored aggregates. Both sides are aggregated by account-month before the join."""
        filter_keys = (
            new_flows.select(*_KEY).distinct()
            if new_flows.count() <= FEW_MOVEMENTS
            else None
        )
        stored = self.months.read(batch_id, matching=filter_keys, ranges_of=new_flows)
        joined = _aggregate_flows(new_flows).join(
            stored.selectExpr(*_KEY, "struct(*) AS was"), _KEY, "left"
        )
        return joined.select(
            *_KEY,
            *named_columns(
                **{
                    column: _MERGE_TEMPLATES[agg_func].format(column)
                    for column, agg_func in _AGGREGATE_FUNCTIONS.items()
                }
            ),
        )

    def _counted_in(
        self, spans: DataFrame, months: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the per-transaction flows in `months` after a batch, reading only ID ranges that overlap `spans`."""
        transactions = self.intake.accepted
        ids = spans.selectExpr(
            f"explode({transactions.ranges.spanning('lowest_id', 'highest_id')}) AS trans_id"
        )
        accounts = months.selectExpr("account_key AS account_id").distinct()
        candidate_flows = _transactions_to_flows(
            transactions.read(batch_id + 1, matching=accounts, ranges_of=ids)
        )
        return sparse_join(candidate_flows, months, _KEY, ["lowest_id"], "left_semi")

    def read(self) -> DataFrame:
        """Return the current aggregates for every account and month."""
        return self.months.read().drop("lowest_id", "highest_id")

    def follow(self, landing: LandingZone) -> StreamingQuery:
        """Start a streaming query that updates the monthly aggregates from the landing zone."""
        writer = landing.read(self.intake.spark, "trans").writeStream.foreachBatch(
            self.update
        )
        return landing.start(self.intake.spark, writer, self.intake.out_dir, "flows")
