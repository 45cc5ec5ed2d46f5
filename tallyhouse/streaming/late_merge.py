"""Incremental merge of late-arriving and duplicate transactions into a stored ledger and monthly panel."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import year_month
from tallyhouse.functions.expressions import flag, named_columns
from tallyhouse.functions.measures import equal_in_cents
from tallyhouse.operators.ledger import sequence_movements
from tallyhouse.operators.repeats import first_copies
from tallyhouse.operators.reshaping import union_all
from tallyhouse.operators.skew import lookup_join
from tallyhouse.plans.gold.facts import build_monthly_panel
from tallyhouse.plans.tables import Period
from tallyhouse.session import run_concurrently
from tallyhouse.sources.keyed_table import KeyedTable, RangePartitioning
from tallyhouse.sources.storage import materialize, scratch_space
from tallyhouse.streaming.intake import IDS_PER_RANGE, TransactionIngestor

ACCOUNTS_PER_RANGE = 1 << 12

_YEAR_PARTITIONING = RangePartitioning(
    "year_month", width=1, value="left(year_month, 4)", count=32
)
_FIRST_CHANGED_MONTH = year_month("since")

_TRANSACTION_SCHEMA = (
    "trans_id bigint, account_id bigint, tx_date date, direction string, operation string, category string, "
    "amount double, signed_amount double, balance_after double"
)
_TRANSACTION_COLUMNS = [column.split()[0] for column in _TRANSACTION_SCHEMA.split(",")]
_LEDGER_SCHEMA = f"{_TRANSACTION_SCHEMA}, tx_seq bigint, balance_chain_ok int, balance_drift double, year_month string"

_ACCOUNT_MONTH_KEY = ["account_key", "year_month"]
_COUNT_COLUMNS = ("n_tx", "n_cash_tx", "n_card_tx", "had_overdraft")
_MONETARY_COLUMNS = ("credits", "debits", "closing_balance", "min_balance")
_ACCOUNT_MONTH_SCHEMA = (
    "account_key bigint, year_month string, month_end_date_key int, n_tx bigint, credits double, debits double, "
    "n_cash_tx bigint, n_card_tx bigint, closing_balance double, min_balance double, had_overdraft int, "
    "changed_by bigint"
)


class IncrementalLedger:
    """Maintain the `ledger` and monthly `panel` under `out_dir`, always matching a full rebuild from all batches.

    Both are partitioned by year and by ranges of `accounts_per_range` account IDs. A third table indexes each
    account's active months. A merge therefore reads only the affected years and the year that holds their
    opening state, and processes only the active months within them.
    """

    def __init__(
        self,
        accounts: DataFrame,
        out_dir: str,
        period: Period | None = None,
        ids_per_range: int = IDS_PER_RANGE,
        accounts_per_range: int = ACCOUNTS_PER_RANGE,
    ) -> None:
        def create_table(
            name: str,
            schema: str,
            key: list[str],
            partition_column: str,
            split_by: RangePartitioning | None = None,
        ) -> KeyedTable:
            partitioning = RangePartitioning(
                partition_column, accounts_per_range, split_by=split_by
            )
            return KeyedTable(
                accounts.sparkSession, f"{out_dir}/{name}", schema, key, partitioning
            )

        self._accounts = accounts
        self._period = period or Period()
        self.intake = TransactionIngestor(accounts, out_dir, ids_per_range)
        self.ledger = create_table(
            "ledger", _LEDGER_SCHEMA, ["trans_id"], "account_id", _YEAR_PARTITIONING
        )
        self.panel = create_table(
            "fact_account_month",
            _ACCOUNT_MONTH_SCHEMA,
            _ACCOUNT_MONTH_KEY,
            "account_key",
            _YEAR_PARTITIONING,
        )
        self._active = create_table(
            "active_months",
            "account_id bigint, months array<string>",
            ["account_id"],
            "account_id",
        )

    def merge(self, raw_df: DataFrame, batch_id: int) -> None:
        """Merge a batch of raw transactions without reprocessing earlier batches.

        Batch IDs must increase. Every step starts from the table snapshots before this batch,
        so the merge is idempotent and can be retried after an interruption.
        """
        self.intake.admit(raw_df, batch_id)
        added = self.intake.accepted.written_by(batch_id)
        deleted = self.intake.accepted.deleted_by(batch_id)
        with scratch_space(self.intake.spark):
            affected_accounts = materialize(
                self._due_accounts(batch_id, added.unionByName(deleted))
            )
            recent = materialize(
                self._recent_movements(
                    batch_id, affected_accounts.where("months IS NOT NULL")
                )
            )
            self._resequence(batch_id, recent, added, deleted.select("trans_id"))
            transactions = (
                recent.where("tx_date < since")
                .drop("since")
                .unionByName(self.ledger.written_by(batch_id))
            )
            run_concurrently(
                self.intake.spark,
                lambda: self._list_months(batch_id, affected_accounts, transactions),
                lambda: self._refresh_panel(batch_id, affected_accounts, transactions),
            )

    def panel_after(self, batch_id: int) -> DataFrame:
        """Return the panel after a batch; `changed` is 1 where it changed a count or an amount at cent precision."""
        panel = self.panel.read(before=batch_id + 1)
        return panel.select(
            "*", *named_columns(changed=flag(f"changed_by = {batch_id}"))
        ).drop("changed_by")

    def _due_accounts(self, batch_id: int, changes: DataFrame) -> DataFrame:
        """Return changed accounts with their earliest changed date (`since`), and new accounts (null `months`)."""
        changed_accounts = materialize(
            changes.groupBy("account_id").agg(*named_columns(since="min(tx_date)"))
        )
        active_months = self._active.read(
            batch_id, matching=changed_accounts.select("account_id")
        )
        new_accounts = self._accounts.select("account_id").subtract(
            self._active.read(batch_id).select("account_id")
        )
        return changed_accounts.join(active_months, "account_id", "left").join(
            new_accounts, "account_id", "full"
        )

    def _recent_movements(
        self, batch_id: int, changed_accounts: DataFrame
    ) -> DataFrame:
        """Read each account's stored transactions, starting at the last active month before its first changed month."""
        start_month_expr = f"coalesce(array_max(filter(months, month -> month < {_FIRST_CHANGED_MONTH})), '')"
        month_keys = changed_accounts.selectExpr(
            "account_id", "months", f"{start_month_expr} AS start"
        ).selectExpr(
            "account_id",
            "explode(filter(months, month -> month >= start)) AS year_month",
        )
        stored = self.ledger.read(batch_id, matching=month_keys)
        return lookup_join(
            stored,
            changed_accounts.select("account_id", "since"),
            ["account_id"],
            ["trans_id"],
        )

    def _resequence(
        self, batch_id: int, recent: DataFrame, added: DataFrame, deleted_ids: DataFrame
    ) -> None:
        """Resequence each changed account's `recent` transactions from its earliest changed date, `since`.

        The last transaction before that date is included as an anchor. As the only row on its date, it sorts
        first and provides the opening balance, and its stored `tx_seq` gives the sequence offset.
        """
        anchors = materialize(
            first_copies(recent.where("tx_date < since"), ["account_id"], "tx_seq DESC")
        )
        affected = recent.where("tx_date >= since")
        retained = affected.join(deleted_ids, "trans_id", "left_anti")
        sequenced = sequence_movements(
            union_all(
                df.selectExpr(*_TRANSACTION_COLUMNS)
                for df in (anchors, retained, added)
            )
        )
        sequence_offsets = anchors.selectExpr("account_id", "tx_seq - 1 AS skipped")
        renumbered = (
            lookup_join(
                sequenced, sequence_offsets, ["account_id"], ["trans_id"], "left"
            )
            .where("skipped IS NULL OR tx_seq > 1")
            .selectExpr(
                *_TRANSACTION_COLUMNS,
                "tx_seq + coalesce(skipped, 0) AS tx_seq",
                "balance_chain_ok",
                "balance_drift",
            )
            .select("*", *named_columns(year_month=year_month("tx_date")))
        )
        self.ledger.upsert(
            batch_id,
            renumbered,
            deleted=affected.join(deleted_ids, "trans_id", "left_semi"),
        )

    def _list_months(
        self, batch_id: int, affected_accounts: DataFrame, transactions: DataFrame
    ) -> None:
        """Update the active-month index: keep months before the first change, derive the rest from `transactions`."""
        earlier_months_expr = f"explode_outer(filter(months, month -> month < {_FIRST_CHANGED_MONTH})) AS year_month"
        active_months = affected_accounts.selectExpr(
            "account_id", earlier_months_expr
        ).unionByName(transactions.select("account_id", "year_month"))
        self._active.upsert(
            batch_id,
            active_months.groupBy("account_id").agg(
                *named_columns(months="collect_set(year_month)")
            ),
        )

    def _refresh_panel(
        self, batch_id: int, affected_accounts: DataFrame, transactions: DataFrame
    ) -> None:
        """Rebuild each account's panel from its first changed month (in full if new) and upsert the changed rows."""
        start_months = affected_accounts.select(
            *named_columns(
                account_key="account_id",
                start=f"if(months IS NULL, '', {_FIRST_CHANGED_MONTH})",
            )
        )
        panel = build_monthly_panel(
            self._accounts.join(affected_accounts, "account_id", "left_semi"),
            transactions,
            self._period,
        )
        rebuilt = panel.join(start_months, "account_key").where("year_month >= start")

        last_year = self._period.last_day.year
        years_expr = f"transform(sequence(least(year(since), {last_year}), {last_year}), year -> year || '-01')"
        existing_accounts = affected_accounts.where("months IS NOT NULL").selectExpr(
            "account_id AS account_key", "since"
        )
        partition_keys = existing_accounts.selectExpr(
            "account_key", f"explode({years_expr}) AS year_month"
        )
        stored = self.panel.read(
            batch_id,
            matching=existing_accounts.select("account_key"),
            ranges_of=partition_keys,
        )
        joined = rebuilt.join(
            stored.selectExpr(*_ACCOUNT_MONTH_KEY, "struct(*) AS was"),
            _ACCOUNT_MONTH_KEY,
            "left",
        )
        is_equivalent = " AND ".join(
            [
                *(f"{c} <=> was.{c}" for c in _COUNT_COLUMNS),
                *(equal_in_cents(c, f"was.{c}") for c in _MONETARY_COLUMNS),
            ]
        )
        is_unchanged = f"{is_equivalent} AND closing_balance <=> was.closing_balance AND min_balance <=> was.min_balance"
        changed_by = f"if({is_equivalent}, was.changed_by, {batch_id}L)"
        self.panel.upsert(
            batch_id,
            joined.where(f"NOT ({is_unchanged})").select(
                "*", *named_columns(changed_by=changed_by)
            ),
        )
