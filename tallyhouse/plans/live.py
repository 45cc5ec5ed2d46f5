"""Silver and gold tables derived on demand, for jobs that start from raw tables without a persisted warehouse."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cache, partial
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.ledger import TRANSACTION_COLUMNS, sequence_movements
from tallyhouse.operators.reshaping import union_all
from tallyhouse.operators.screening import DuplicateKeys, find_duplicate_keys
from tallyhouse.operators.skew import lookup_join
from tallyhouse.plans.gold.catalogue import GOLD_TABLES
from tallyhouse.plans.gold.dimensions import account_openings
from tallyhouse.plans.gold.facts import (
    PANEL_INPUT_COLUMNS,
    classify_transactions,
    get_latest_balances,
    loan_terms,
    build_monthly_panel,
)
from tallyhouse.plans.silver.bank import TRANSACTION
from tallyhouse.plans.silver.catalogue import CLEANINGS, SILVER_TABLES
from tallyhouse.plans.silver.movements import encode_transactions, decode_transactions
from tallyhouse.plans.tables import Period, Tables, Years, within_years
from tallyhouse.session import map_concurrently
from tallyhouse.sources.registry import read_raw
from tallyhouse.sources.storage import TABLE_COMPRESSION, materialize

# The name to use in `reused` for valid transactions before ledger sequencing.
TRANSACTIONS = "movements"
_ACCOUNT_MONTH_TABLE = "fact_account_month"


def _materialize_table(name: str, rows: DataFrame) -> DataFrame:
    if name == TRANSACTIONS:
        return decode_transactions(
            materialize(encode_transactions(rows, rows.columns), TABLE_COMPRESSION),
            rows.columns,
        )
    return materialize(rows, TABLE_COMPRESSION)


class LazyTables(Tables):
    """Tables exposed as lazy query plans over the raw data, so Catalyst can prune anything unused downstream.

    `source` is a directory of raw Parquet tables, or a function that returns a raw table by name.
    The tables named in `reused` are materialized on first use instead of being recomputed for each consumer.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | Callable[[str], DataFrame],
        reused: Collection[str] = (),
        period: Period | None = None,
    ) -> None:
        super().__init__(spark, period)
        self._read = cache(
            source if callable(source) else partial(read_raw, spark, source)
        )
        self._reused = reused
        self._derived: dict[str, DataFrame] = {}
        self._screened: dict[str, DataFrame] = {}
        self._repeats: dict[str, DuplicateKeys] = {}
        self._locks = {
            name: RLock()
            for name in (TRANSACTIONS, *SILVER_TABLES, *GOLD_TABLES, *CLEANINGS)
        }

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._derived:
                df = self._derive(name)
                self._derived[name] = (
                    _materialize_table(name, df) if name in self._reused else df
                )
            return self._derived[name]

    def _derive(self, name: str) -> DataFrame:
        if name in GOLD_TABLES:
            return GOLD_TABLES[name].build(self)
        if name == TRANSACTION.name:
            return self._sequenced(TRANSACTION.columns)
        cleaning_spec = TRANSACTION if name == TRANSACTIONS else SILVER_TABLES[name]
        is_materialized = name in self._reused or cleaning_spec.name in self._reused
        duplicate_keys = (
            self.repeats(cleaning_spec.raw.name) if is_materialized else None
        )
        return cleaning_spec.accept(
            self.raw(cleaning_spec.raw.name),
            self,
            wide=is_materialized,
            repeats=duplicate_keys,
        )

    def raw(self, name: str) -> DataFrame:
        return self._read(name)

    def repeats(self, name: str) -> DuplicateKeys:
        """Return a source table's duplicate keys, computed once for both its valid and rejected rows."""
        with self._locks[name]:
            if name not in self._repeats:
                cleaning_spec = CLEANINGS[name]
                self._repeats[name] = find_duplicate_keys(
                    cleaning_spec.typed(self.raw(name), evidence=False),
                    cleaning_spec.rules,
                )
            return self._repeats[name]

    def screened(self, name: str) -> DataFrame:
        """Return all source rows, each tagged with the rule that rejects it, if any. Duplicate detection runs once."""
        with self._locks[name]:
            if name not in self._screened:
                self._screened[name] = CLEANINGS[name].screen(
                    self.raw(name), self, self.repeats(name)
                )
            return self._screened[name]

    def rejected(self, name: str) -> DataFrame:
        return CLEANINGS[name].quarantine(self.screened(name))

    def quarantine(self) -> DataFrame:
        return union_all(map_concurrently(self.spark, self.rejected, CLEANINGS))

    def movements(self) -> DataFrame:
        return self[
            TRANSACTION.name if TRANSACTION.name in self._reused else TRANSACTIONS
        ]

    def ledger(self, *carried: str) -> DataFrame:
        return (
            self[TRANSACTION.name]
            if TRANSACTION.name in self._reused
            else self._sequenced(carried)
        )

    def _sequenced(
        self, carried: Collection[str], accounts_df: DataFrame | None = None
    ) -> DataFrame:
        # Catalyst cannot push projections or account filters through the sequencing step, so apply them first.
        def filter_accounts(rows: DataFrame) -> DataFrame:
            return (
                rows
                if accounts_df is None
                else lookup_join(
                    rows, accounts_df, ["account_id"], ["trans_id"], "left_semi"
                )
            )

        columns = list(dict.fromkeys([*carried, *TRANSACTION_COLUMNS]))
        encoded_df = filter_accounts(encode_transactions(self[TRANSACTIONS], columns))
        sizing_df = (
            None if TRANSACTIONS in self._reused else filter_accounts(self.raw("trans"))
        )
        return decode_transactions(
            sequence_movements(encoded_df, sized_by=sizing_df), columns
        )

    def activity(self, years: Years | None = None) -> DataFrame:
        return classify_transactions(self.movements()).where(
            within_years("date_key", years)
        )

    def closing_balances(self) -> DataFrame:
        if _ACCOUNT_MONTH_TABLE in self._reused:
            return super().closing_balances()
        return get_latest_balances(self["silver_account"], self.ledger(), self.period)

    def months_of(self, accounts_df: DataFrame) -> DataFrame:
        if _ACCOUNT_MONTH_TABLE in self._reused or TRANSACTION.name in self._reused:
            return super().months_of(accounts_df)
        selected_accounts_df = materialize(
            self["silver_account"].join(
                accounts_df.select("account_id"), "account_id", "left_semi"
            )
        )
        return build_monthly_panel(
            selected_accounts_df,
            self._sequenced(
                PANEL_INPUT_COLUMNS, selected_accounts_df.select("account_id")
            ),
            self.period,
        )

    def payments(self) -> DataFrame:
        return self["silver_card_tx"].withColumnRenamed("tx_id", "transaction_key")

    def loans(self) -> DataFrame:
        return loan_terms(self["silver_loan"])

    def accounts(self) -> DataFrame:
        return account_openings(self)
