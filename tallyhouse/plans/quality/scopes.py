"""Input DataFrames (scopes) for data quality rules. Rules with the same scope share its scan and joins."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import named_columns
from tallyhouse.functions.measures import to_cents
from tallyhouse.operators.lookups import mark_known
from tallyhouse.operators.repeats import prefilter_duplicates
from tallyhouse.operators.reshaping import union_all
from tallyhouse.operators.skew import sparse_join
from tallyhouse.plans.silver.bank import TRANSACTION
from tallyhouse.plans.silver.catalogue import CLEANINGS
from tallyhouse.plans.tables import Tables
from tallyhouse.sources.registry import PCA_COLUMNS
from tallyhouse.sources.storage import materialize

Scope = Callable[[Tables], DataFrame]


@cache
def accepted(raw_table: str) -> Scope:
    """Return a scope that reads the silver rows for a raw table."""
    cleaning = CLEANINGS[raw_table]
    return lambda tables: (
        tables.movements() if cleaning is TRANSACTION else tables[cleaning.name]
    )


@cache
def layers(raw_table: str) -> Scope:
    """Return a scope with one row per raw, silver and quarantined row; `delivered` is true for raw rows."""

    def union_layers(tables: Tables) -> DataFrame:
        processed_dfs = (
            df.selectExpr("false AS delivered")
            for df in (tables.rejected(raw_table), accepted(raw_table)(tables))
        )
        return union_all(
            [tables.raw(raw_table).selectExpr("true AS delivered"), *processed_dfs]
        )

    return union_layers


def _get_account_open_dates(tables: Tables) -> DataFrame:
    return tables["silver_account"].selectExpr(
        "account_id", "opened_on", "true AS known_account_id"
    )


def _join_account(tables: Tables, df: DataFrame) -> DataFrame:
    return df.join(_get_account_open_dates(tables), "account_id", "left")


def movements(tables: Tables) -> DataFrame:
    """Flag whether each transaction's account exists, and add the opening date for suspect accounts.

    An account is suspect if it is missing, duplicated or opened after its first transaction. Checking this
    per account means only suspect accounts need to be joined back to the transactions.
    """
    transactions_df = tables.movements()
    accounts_df = _join_account(
        tables,
        transactions_df.groupBy("account_id").agg(
            *named_columns(first_moved="min(tx_date)")
        ),
    )
    key_counts_df = accounts_df.select(
        "*", *named_columns(listings="count(*) OVER (PARTITION BY account_id)")
    )
    suspect_df = key_counts_df.where(
        "known_account_id IS NULL OR first_moved < opened_on OR listings > 1"
    )
    suspect_df = materialize(
        suspect_df.selectExpr(
            "account_id", "opened_on", "known_account_id IS NULL AS lacking"
        )
    )
    joined_df = sparse_join(
        transactions_df, suspect_df, ["account_id"], ["trans_id"], "left"
    )
    return joined_df.select(
        "*",
        *named_columns(
            known_account_id="if(account_id IS NULL OR lacking, NULL, true)"
        ),
    ).drop("lacking")


def select_transaction_ids(tables: Tables) -> DataFrame:
    """Select transaction IDs as a separate scope so that other rules' counters are not shuffled with them."""
    return tables.movements().select("trans_id")


def ledger(tables: Tables) -> DataFrame:
    """Return transactions in ledger order."""
    return tables.ledger("operation")


def aggregate_ledger_totals(tables: Tables) -> DataFrame:
    """Compute each account's transaction, balance break and interest posting counts, net amount and final balance."""
    return (
        ledger(tables)
        .groupBy("account_id")
        .agg(
            *named_columns(
                movements="count(*)",
                breaks="count_if(balance_chain_ok = 0)",
                interest_postings="count_if(operation = 'interest_credit')",
                moved_cents=f"sum(CAST({to_cents('signed_amount')} AS decimal(20, 0)))",
                final_cents=f"max_by({to_cents('balance_after')}, tx_seq)",
            )
        )
    )


def count_account_owners(tables: Tables) -> DataFrame:
    """Count the `owners` of each account that has dispositions."""
    return (
        tables["silver_disposition"]
        .groupBy("account_id")
        .agg(*named_columns(owners="count_if(disp_type = 'owner')"))
    )


def accounts(tables: Tables) -> DataFrame:
    """Add transaction (`movements`) and `owners` counts to each account, and flag whether its district exists."""
    tx_counts_df = (
        tables.movements()
        .groupBy("account_id")
        .agg(*named_columns(movements="count(*)"))
    )
    accounts_df = mark_known(
        tables["silver_account"], "district_id", tables["silver_district"]
    )
    return accounts_df.join(tx_counts_df, "account_id", "left").join(
        count_account_owners(tables), "account_id", "left"
    )


def enrich_dispositions(tables: Tables) -> DataFrame:
    """Flag whether each disposition's client and account exist."""
    return _join_account(
        tables,
        mark_known(tables["silver_disposition"], "client_id", tables["silver_client"]),
    )


def enrich_cards(tables: Tables) -> DataFrame:
    """Join each card to its disposition, then look up the account's opening date."""
    dispositions_df = tables["silver_disposition"].selectExpr(
        "disp_id", "account_id", "true AS known_disp_id"
    )
    return _join_account(
        tables, tables["silver_card"].join(dispositions_df, "disp_id", "left")
    )


def loans(tables: Tables) -> DataFrame:
    """Add the account's opening date to each loan."""
    return _join_account(tables, tables["silver_loan"])


def enrich_standing_orders(tables: Tables) -> DataFrame:
    """Flag whether each standing order's account exists."""
    return _join_account(tables, tables["silver_standing_order"])


def count_repayment_orders(tables: Tables) -> DataFrame:
    """Count repayment `orders` and `loans` for each account that has a loan repayment order."""
    orders_df = tables["silver_standing_order"].where("purpose = 'loan_repayment'")
    loan_counts_df = (
        tables["silver_loan"]
        .groupBy("account_id")
        .agg(*named_columns(loans="count(*)"))
    )
    return (
        orders_df.groupBy("account_id")
        .agg(*named_columns(orders="count(*)"))
        .join(loan_counts_df, "account_id", "left")
    )


def count_duplicate_payments(tables: Tables) -> DataFrame:
    """Count the `copies` of each distinct card payment, shuffling only candidate duplicates."""
    payments_df = tables["silver_card_tx"].select(
        "time_s", "amount", *PCA_COLUMNS, "is_fraud"
    )
    candidates_df, unique_df = prefilter_duplicates(
        payments_df, payments_df.columns, payments_df
    )
    counts_df = candidates_df.groupBy(*payments_df.columns).agg(
        *named_columns(copies="count(*)")
    )
    return counts_df.unionByName(unique_df.select("*", *named_columns(copies="1L")))
