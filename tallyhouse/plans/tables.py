"""Table access interface for rules, analyses and models, scoped to one reporting period."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

# The two fact tables that grow over time, mapped to their yyyymmdd date key columns.
DATE_KEYS = {"fact_transaction": "date_key", "fact_account_month": "month_end_date_key"}

Years = tuple[int, int]


def within_years(date_key: str, years: Years | None) -> str:
    """Return a SQL predicate for a yyyymmdd key in an inclusive year range, or `true` if no range is given."""
    return f"{date_key} BETWEEN {years[0]}0101 AND {years[1]}1231" if years else "true"


@dataclass(frozen=True)
class Period:
    """The calendar years that the warehouse covers.

    The last day is the as-of date for all age and tenure calculations, so results don't depend on the run date.
    An optional `cut_off` within the last year ends the period early.
    """

    first_year: int = 1993
    last_year: int = 1998
    cut_off: date | None = None

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError(
                f"the period ends in {self.last_year}, before it starts in {self.first_year}"
            )

    @property
    def first_day(self) -> date:
        """January 1 of the first year."""
        return date(self.first_year, 1, 1)

    @property
    def last_day(self) -> date:
        """The cut-off date if set, otherwise December 31 of the last year."""
        return self.cut_off or date(self.last_year, 12, 31)

    @property
    def last_month(self) -> str:
        """The closing month as 'yyyy-mm'."""
        return f"{self.last_day:%Y-%m}"

    @property
    def inner_years(self) -> Years:
        """The year range excluding the first and last years."""
        return self.first_year + 1, self.last_year - 1

    def covers(self, date_key: str, inner: bool = False) -> str:
        """Return a SQL predicate for a yyyymmdd key in the period's years, or in `inner_years` if `inner` is set."""
        return within_years(
            date_key, self.inner_years if inner else (self.first_year, self.last_year)
        )


class Tables(ABC):
    """Base class for accessing warehouse tables by name, whether persisted or computed on demand.

    The convenience accessors guarantee only a subset of a table's columns. Persisted implementations just
    read the table, while on-demand implementations can skip computing the remaining columns.
    """

    def __init__(self, spark: SparkSession, period: Period | None = None) -> None:
        self.spark = spark
        self.period = period or Period()

    @abstractmethod
    def __getitem__(self, name: str) -> DataFrame:
        """Return a table by name, such as 'silver_loan' or 'dim_account'."""

    @abstractmethod
    def raw(self, name: str) -> DataFrame:
        """Return a raw table, such as 'trans', with the schema defined in the source registry."""

    @abstractmethod
    def rejected(self, name: str) -> DataFrame:
        """Return the quarantined rows of a raw table."""

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows of all raw tables."""
        return self["quarantine"]

    def movements(self) -> DataFrame:
        """Return valid transactions, for callers that don't need ledger order."""
        return self["silver_transaction"]

    def ledger(self, *extra_columns: str) -> DataFrame:
        """Return transactions in ledger order, with at least ids, dates, monetary columns and `extra_columns`."""
        return self["silver_transaction"]

    def of_years(self, name: str, years: Years | None) -> DataFrame:
        """Return a fact table listed in `DATE_KEYS`, optionally filtered to an inclusive year range."""
        return self[name].where(within_years(DATE_KEYS[name], years))

    def activity(self, years: Years | None = None) -> DataFrame:
        """Return transactions with `account_key`, `date_key`, `amount`, `direction`, `category` and `channel`."""
        return self.of_years("fact_transaction", years).join(
            self["dim_tx_type"], "tx_type_key"
        )

    def closing_balances(self) -> DataFrame:
        """Return `account_key` and `closing_balance` for the last month of the period."""
        last_year_df = self.of_years(
            "fact_account_month", (self.period.last_year, self.period.last_year)
        )
        return last_year_df.where(f"year_month = '{self.period.last_month}'").select(
            "account_key", "closing_balance"
        )

    def months_of(self, accounts_df: DataFrame) -> DataFrame:
        """Return monthly account snapshots, for callers that need only the `account_id` values in `accounts_df`."""
        return self["fact_account_month"]

    def loans(self) -> DataFrame:
        """Return the terms and outcome of each loan, for callers that don't need account history."""
        return self["fact_loan"]

    def payments(self) -> DataFrame:
        """Return card payments by `transaction_key`, with `time_s`, `amount`, `is_fraud` and the PCA features."""
        return self["fact_card_tx"].join(
            self["fact_card_tx_features"], "transaction_key"
        )

    def accounts(self) -> DataFrame:
        """Return each account's district and opening details, for callers that don't need holders or products."""
        return self["dim_account"]
