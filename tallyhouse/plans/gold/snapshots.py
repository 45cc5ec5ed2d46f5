"""Point-in-time snapshots of the account dimension and its SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import literal
from tallyhouse.operators.history import HistoryTable
from tallyhouse.plans.gold.catalogue import GOLD_TABLES
from tallyhouse.plans.tables import Period, Tables

TRACKED_COLUMNS = ("owner_age_band", "has_loan", "best_card_type")

# The effective date column of each silver table that has one.
_EFFECTIVE_DATE_COLUMNS = {
    "silver_account": "opened_on",
    "silver_card": "issued_on",
    "silver_loan": "granted_on",
    "silver_transaction": "tx_date",
}


class AsOfTables(Tables):
    """Gold tables built from silver data as of a given date, which is also the reference date for age and tenure."""

    def __init__(self, tables: Tables, as_of_date: date) -> None:
        super().__init__(
            tables.spark,
            Period(
                min(tables.period.first_year, as_of_date.year),
                as_of_date.year,
                as_of_date,
            ),
        )
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        if name in GOLD_TABLES:
            return GOLD_TABLES[name].build(self)
        df = self._tables[name]
        return (
            df.where(
                f"{_EFFECTIVE_DATE_COLUMNS[name]} <= {literal(self.period.last_day)}"
            )
            if name in _EFFECTIVE_DATE_COLUMNS
            else df
        )

    def raw(self, name: str) -> DataFrame:
        return self._tables.raw(name)

    def rejected(self, name: str) -> DataFrame:
        return self._tables.rejected(name)


def load_account_history(
    tables: Tables,
    path: str,
    snapshot_dates: Iterable[date],
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
) -> HistoryTable:
    """Merge `dim_account` snapshots into the history at `path` in date order, skipping dates before its last load."""
    history = HistoryTable(path, tables["dim_account"], "account_key", tracked_columns)
    resume_from = history.last_load() or date.min
    for as_of_date in sorted(day for day in snapshot_dates if day >= resume_from):
        history.merge(AsOfTables(tables, as_of_date)["dim_account"], as_of_date)
    return history
