"""Cleaning jobs that read the raw Parquet tables in `data_dir`.

Jobs that take an `out_dir` overwrite their previous output there; the default is a new shared
directory. Single-table jobs also overwrite that table's quarantine rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import literal, named_columns
from tallyhouse.operators.reshaping import union_all
from tallyhouse.plans.live import LazyTables
from tallyhouse.plans.silver import bank, extracts
from tallyhouse.plans.silver.build import (
    build_silver,
    store_cleaned,
    store_fix_log,
    store_quarantine,
)
from tallyhouse.plans.silver.catalogue import CLEANINGS
from tallyhouse.plans.warehouse import Warehouse


def silver_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean all eleven tables and count the written rows by table and outcome ('accepted' or the rejecting rule)."""
    warehouse = Warehouse(spark, out_dir, data_dir)
    build_silver(warehouse)
    accepted_dfs = (
        warehouse[spec.name].select(
            *named_columns(source=literal(spec.raw.source.name), tbl=literal(name))
        )
        for name, spec in CLEANINGS.items()
    )
    outcomes_df = union_all(accepted_dfs).unionByName(
        warehouse["quarantine"], allowMissingColumns=True
    )
    return outcomes_df.groupBy(
        "source", "tbl", *named_columns(outcome="coalesce(rule_id, 'accepted')")
    ).agg(*named_columns(n_rows="count(*)"))


def quarantine_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the rejected rows from all sources with their rule ID, rejection reason and raw payload."""
    return store_quarantine(Warehouse(spark, out_dir, data_dir))


def fix_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the number of rows affected by each fix, so that every change is auditable."""
    return store_fix_log(Warehouse(spark, out_dir, data_dir)).select(
        "fix_id", "description", "rows_affected"
    )


def largest_fixes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the top 14 fixes by rows affected, with their source and table."""
    warehouse = Warehouse(spark, out_dir, data_dir)
    store_fix_log(warehouse)
    return warehouse["largest_fixes"]


def ledger_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence accepted transactions per account and flag whether each balance reconciles with the previous one."""
    return LazyTables(spark, data_dir).ledger().drop("signed_amount", "balance_after")


def silver_district(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean districts, renaming and casting their measures. Missing measures stay null."""
    return store_cleaned(Warehouse(spark, out_dir, data_dir), bank.DISTRICT)


def silver_account(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean accounts, requiring a valid opening date, a known statement frequency and an accepted district."""
    return store_cleaned(Warehouse(spark, out_dir, data_dir), bank.ACCOUNT)


def silver_client(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean clients, parsing birth date and gender from the birth number."""
    return store_cleaned(Warehouse(spark, out_dir, data_dir), bank.CLIENT)


def silver_disposition(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean dispositions (account access rights), requiring a valid client, account and role."""
    return store_cleaned(Warehouse(spark, out_dir, data_dir), bank.DISPOSITION)


def silver_card(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean cards, requiring a valid issue date, a known type and an accepted disposition."""
    return store_cleaned(Warehouse(spark, out_dir, data_dir), bank.CARD)


def silver_loan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean loans, validating their terms and adding a status label and a default flag."""
    return store_cleaned(Warehouse(spark, out_dir, data_dir), bank.LOAN)


def silver_standing_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean standing orders, requiring a positive amount and mapping purpose codes to labels."""
    return store_cleaned(Warehouse(spark, out_dir, data_dir), bank.STANDING_ORDER)


def silver_transaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate transactions, adding signed amounts and labels. Ledger sequencing is not applied."""
    return store_cleaned(Warehouse(spark, out_dir, data_dir), bank.TRANSACTION)


def silver_card_tx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean card payments, removing invalid rows and exact duplicates and deriving the day and hour."""
    return store_cleaned(Warehouse(spark, out_dir, data_dir), extracts.CARD_PAYMENT)


def silver_credit_application(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean credit applications, correcting the misspelled job title and recoding the outcome to 0/1."""
    return store_cleaned(
        Warehouse(spark, out_dir, data_dir), extracts.CREDIT_APPLICATION
    )


def silver_marketing_contact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean marketing contacts, replacing the source's missing-value sentinels with nulls."""
    return store_cleaned(
        Warehouse(spark, out_dir, data_dir), extracts.MARKETING_CONTACT
    )
