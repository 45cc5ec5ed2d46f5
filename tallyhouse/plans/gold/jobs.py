"""Jobs that build star schema tables from the raw Parquet tables in `data_dir`, bypassing the quality gate.

Each job overwrites its previous output in `out_dir`, which defaults to a new shared directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import named_columns
from tallyhouse.plans.gold.build import build_gold
from tallyhouse.plans.gold.snapshots import load_account_history
from tallyhouse.plans.live import TRANSACTIONS, LazyTables
from tallyhouse.plans.silver.build import build_silver
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import map_concurrently
from tallyhouse.sources.storage import scratch_space, create_small_df


def _store(tables: LazyTables, out_dir: str | None, *table_names: str) -> DataFrame:
    """Build and write the named tables, and return the first."""
    warehouse = Warehouse(tables.spark, out_dir)
    with scratch_space(tables.spark):
        return map_concurrently(
            tables.spark, lambda name: warehouse.write(name, tables[name]), table_names
        )[0]


def gold_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build silver and then all sixteen gold tables, and return each gold table's row and distinct key counts."""
    warehouse = Warehouse(spark, out_dir, data_dir)
    build_silver(warehouse)
    table_counts = [
        (name, row_count, row_count - duplicate_count)
        for name, (row_count, duplicate_count) in build_gold(warehouse).items()
    ]
    return create_small_df(
        spark, table_counts, "tbl string, n_rows bigint, n_keys bigint"
    )


def dim_date_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the date dimension and return it with daily transaction counts."""
    tables = LazyTables(spark, data_dir)
    daily_counts_df = (
        tables.activity().groupBy("date_key").agg(*named_columns(n_tx="count(*)"))
    )
    return (
        _store(tables, out_dir, "dim_date")
        .join(daily_counts_df, "date_key", "left")
        .fillna(0, ["n_tx"])
    )


def fact_card_tx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the card payment fact table with amount bands, and a separate table for the 28 PCA features."""
    tables = LazyTables(spark, data_dir, reused=["silver_card_tx"])
    return _store(tables, out_dir, "fact_card_tx", "fact_card_tx_features")


def dim_district(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the district dimension with crime rate, size, salary quartile and unemployment band."""
    return _store(LazyTables(spark, data_dir), out_dir, "dim_district")


def dim_client(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the client dimension with age and age band as of the end of the reporting period."""
    return _store(LazyTables(spark, data_dir), out_dir, "dim_client")


def dim_card(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the card dimension with account, cardholder and cardholder role."""
    return _store(LazyTables(spark, data_dir), out_dir, "dim_card")


def dim_account(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the account dimension with tenure, owner, co-holder count, loan flag and highest card tier."""
    return _store(LazyTables(spark, data_dir), out_dir, "dim_account")


def dim_account_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load year-end snapshots into an SCD Type 2 history of owner age band, loan flag and highest card tier.

    If `out_dir` already contains an account history, loading resumes from its latest load date.
    """
    source_names = ("account", "client", "disposition", "card", "loan")
    tables = LazyTables(
        spark, data_dir, reused=[f"silver_{name}" for name in source_names]
    )
    year_ends = [
        date(year, 12, 31)
        for year in range(tables.period.first_year, tables.period.last_year + 1)
    ]
    with scratch_space(spark):
        history = load_account_history(
            tables, f"{Warehouse(spark, out_dir).root}/history/dim_account", year_ends
        )
    return history.read()


def dim_tx_type(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the transaction type dimension with surrogate key, channel and purpose."""
    return _store(LazyTables(spark, data_dir), out_dir, "dim_tx_type")


def fact_transaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per transaction with dimension keys, ledger sequence number and balance."""
    return _store(
        LazyTables(spark, data_dir, reused=[TRANSACTIONS]), out_dir, "fact_transaction"
    )


def fact_account_month(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the gap-filled monthly account panel with cash flows, forward-filled closing balance and overdraft flag."""
    return _store(LazyTables(spark, data_dir), out_dir, "fact_account_month")


def fact_loan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write loans with features from only the six months before origination, avoiding data leakage."""
    return _store(LazyTables(spark, data_dir), out_dir, "fact_loan")


def fact_credit_application(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write credit applications with age, duration and amount bands and monthly repayment."""
    return _store(LazyTables(spark, data_dir), out_dir, "fact_credit_application")


def fact_marketing_contact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write campaign calls with age, interest rate, contact frequency and call duration bands."""
    return _store(LazyTables(spark, data_dir), out_dir, "fact_marketing_contact")


def bridge_account_client(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the account-client bridge table with each client's role on the account."""
    return _store(LazyTables(spark, data_dir), out_dir, "bridge_account_client")


def fact_standing_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write standing orders with account, receiving bank and purpose."""
    return _store(LazyTables(spark, data_dir), out_dir, "fact_standing_order")


def fact_card_tx_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the 28 anonymized PCA features of each card payment, using the same key as `fact_card_tx`."""
    return _store(LazyTables(spark, data_dir), out_dir, "fact_card_tx_features")
