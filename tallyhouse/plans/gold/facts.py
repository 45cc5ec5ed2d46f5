"""The fact tables of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    date_key,
    month_index_from_key,
    month_end,
    month_index,
    year_month,
)
from tallyhouse.functions.expressions import flag, literal, named_columns, is_in
from tallyhouse.functions.measures import round_half_up, sum_where
from tallyhouse.operators.panel import fill_gaps
from tallyhouse.plans.gold import bands
from tallyhouse.plans.gold.dimensions import CHANNEL, TX_TYPE_COLUMNS
from tallyhouse.plans.silver.codes import FINISHED_STATUSES
from tallyhouse.plans.tables import Period, Tables
from tallyhouse.sources.registry import PCA_COLUMNS

LOOKBACK_MONTHS = 6

# Transaction columns required by the monthly panel in addition to the ledger ordering columns.
PANEL_INPUT_COLUMNS = (*TX_TYPE_COLUMNS, "amount")


def fact_transaction(tables: Tables) -> DataFrame:
    """Build the transaction fact table with dimension keys, ledger sequence number and balance."""
    tx_types_df = F.broadcast(
        tables["dim_tx_type"].select("tx_type_key", *TX_TYPE_COLUMNS)
    )  # At most 108 rows
    return (
        tables.ledger(
            *TX_TYPE_COLUMNS, "amount", "counterpart_bank", "is_negative_balance"
        )
        .join(tx_types_df, TX_TYPE_COLUMNS)
        .selectExpr(
            "trans_id AS transaction_key",
            f"{date_key('tx_date')} AS date_key",
            "account_id AS account_key",
            "tx_type_key",
            "tx_seq",
            "amount",
            "signed_amount",
            "balance_after",
            "counterpart_bank",
            "is_negative_balance",
            "balance_chain_ok",
        )
    )


def classify_transactions(transactions_df: DataFrame) -> DataFrame:
    """Return classified `fact_transaction` amounts without the cost of ledger sequencing or surrogate keys."""
    return transactions_df.selectExpr(
        "account_id AS account_key",
        f"{date_key('tx_date')} AS date_key",
        "amount",
        "direction",
        "category",
        f"{CHANNEL} AS channel",
    )


def build_monthly_panel(
    accounts_df: DataFrame, ledger_df: DataFrame, period: Period
) -> DataFrame:
    """Compute each account's monthly cash flows and closing balance from its opening to the end of the period.

    Map-side aggregation runs first, so even a very large account has only one row per month going
    into the window. Transactions before the first panel month still determine its closing balance.
    """
    first_month, last_month = (
        month_index(literal(day)) for day in (period.first_day, period.last_day)
    )
    opening_month = f"greatest({month_index('opened_on')}, {first_month})"
    openings_df = accounts_df.select(
        "account_id", *named_columns(month=opening_month, opening_month=opening_month)
    )
    events_df = ledger_df.select(
        "*", *named_columns(month=month_index("tx_date"))
    ).unionByName(openings_df, allowMissingColumns=True)
    is_cash_tx = f"{is_in('operation', bands.CASH_OPERATIONS)} AND NOT {is_in('category', bands.CHARGES)}"
    monthly_df = (
        events_df.where(f"month <= {last_month}")
        .groupBy("account_id", "month")
        .agg(
            *named_columns(
                opening_month="max(opening_month)",
                n_tx="count(tx_seq)",
                credits=sum_where("amount", "direction = 'credit'"),
                debits=sum_where("amount", "direction = 'debit'"),
                n_cash_tx=f"count_if({is_cash_tx})",
                n_card_tx="count_if(operation = 'card_withdrawal')",
                closing_balance="max_by(balance_after, tx_seq)",
                min_balance="min(balance_after)",
            )
        )
    )
    panel_df = fill_gaps(
        monthly_df,
        "account_id",
        "month",
        "opening_month",
        last_month,
        carried=["closing_balance"],
    )
    return panel_df.selectExpr(
        "account_id AS account_key",
        f"{year_month(month_end('month'))} AS year_month",
        f"{date_key(month_end('month'))} AS month_end_date_key",
        *(
            f"coalesce({metric}, 0) AS {metric}"
            for metric in ("n_tx", "credits", "debits", "n_cash_tx", "n_card_tx")
        ),
        "closing_balance",
        "min_balance",
        f"{flag('min_balance < 0')} AS had_overdraft",
    )


def fact_account_month(tables: Tables) -> DataFrame:
    """Build the gap-filled monthly panel for all accounts."""
    return build_monthly_panel(
        tables["silver_account"], tables.ledger(*PANEL_INPUT_COLUMNS), tables.period
    )


def get_latest_balances(
    accounts_df: DataFrame, ledger_df: DataFrame, period: Period
) -> DataFrame:
    """Return each account's closing balance at the end of the period without building the full monthly panel."""
    end_date = literal(period.last_day)
    balance_aggs = named_columns(closing_balance="max_by(balance_after, tx_seq)")
    balances_df = (
        ledger_df.where(f"tx_date <= {end_date}")
        .groupBy("account_id")
        .agg(*balance_aggs)
    )
    open_accounts_df = accounts_df.where(f"opened_on <= {end_date}").join(
        balances_df, "account_id", "left"
    )
    return open_accounts_df.selectExpr("account_id AS account_key", "closing_balance")


def loan_terms(loans_df: DataFrame) -> DataFrame:
    """Return the `fact_loan` columns that depend only on the loan record."""
    return loans_df.selectExpr(
        "loan_id AS loan_key",
        "account_id AS account_key",
        f"{date_key('granted_on')} AS granted_date_key",
        "amount",
        "duration_months",
        "monthly_payment",
        "status_code",
        "status_label",
        "is_default",
        f"if({is_in('status_code', FINISHED_STATUSES)}, 'terminé', 'en cours') AS lifecycle",
        f"{round_half_up('monthly_payment * duration_months - amount')} AS interest_cost_implied",
        f"{bands.LOAN_AMOUNT.label('amount')} AS amount_band",
    )


def fact_loan(tables: Tables) -> DataFrame:
    """Build the loan fact table with account features from only the six months before the origination month.

    Each loan is exploded into its six lookback months. This turns the range join into an equi-join
    and reduces skew by spreading an account's loans over many join keys.
    """
    loans_df = loan_terms(tables["silver_loan"])
    granted_month = month_index_from_key("granted_date_key")
    lookback_months = (
        f"sequence({granted_month} - {LOOKBACK_MONTHS}, {granted_month} - 1)"
    )
    loan_months_df = loans_df.selectExpr(
        "loan_key", "account_key", f"explode({lookback_months}) AS month"
    )
    features_df = (
        tables.months_of(tables["silver_loan"])
        .select("*", *named_columns(month=month_index_from_key("month_end_date_key")))
        .join(loan_months_df, ["account_key", "month"])
        .groupBy("loan_key")
        .agg(
            *named_columns(
                pre_avg_balance_6m="avg(closing_balance)",
                pre_avg_monthly_inflow_6m="avg(credits)",
                pre_avg_monthly_outflow_6m="avg(debits)",
                pre_overdraft_months_6m="sum(had_overdraft)",
                pre_months_observed="count(*)",
            )
        )
    )
    payment_ratio = round_half_up(
        "try_divide(monthly_payment, pre_avg_monthly_inflow_6m)", 3
    )
    return loans_df.join(features_df, "loan_key", "left").select(
        "*", *named_columns(payment_to_inflow_ratio=payment_ratio)
    )


def fact_standing_order(tables: Tables) -> DataFrame:
    """Build the standing order fact table with account and purpose."""
    return tables["silver_standing_order"].selectExpr(
        "order_id AS order_key",
        "account_id AS account_key",
        "bank_to",
        "amount",
        "purpose",
    )


def fact_card_tx(tables: Tables) -> DataFrame:
    """Build the card payment fact table with amount bands, excluding the 28 PCA features."""
    return tables["silver_card_tx"].selectExpr(
        "tx_id AS transaction_key",
        "time_s",
        "day_index",
        "hour_of_day AS hour_key",
        "amount",
        "is_zero_amount",
        "is_fraud",
        f"{bands.PAYMENT_AMOUNT.label('amount')} AS amount_band",
        f"{bands.PAYMENT_AMOUNT.number('amount')} AS amount_band_order",
    )


def fact_card_tx_features(tables: Tables) -> DataFrame:
    """Return the anonymized PCA features of each card payment."""
    return tables["silver_card_tx"].selectExpr("tx_id AS transaction_key", *PCA_COLUMNS)


def fact_credit_application(tables: Tables) -> DataFrame:
    """Build the credit application fact table with age, duration and amount bands and monthly repayment."""
    passthrough_columns = """checking_balance credit_history purpose savings_balance employment_length personal_status
        other_debtors property other_installment_plans housing job duration_months amount_dm installment_rate
        residence_years age existing_credits dependents has_telephone foreign_worker is_default"""
    return tables["silver_credit_application"].selectExpr(
        "application_id AS application_key",
        *passthrough_columns.split(),
        f"{bands.APPLICANT_AGE.label('age')} AS age_band",
        f"{bands.CREDIT_DURATION.label('duration_months')} AS duration_band",
        f"{bands.CREDIT_AMOUNT.label('amount_dm')} AS amount_band",
        "round(try_divide(amount_dm, duration_months)) AS monthly_burden_dm",
    )


def fact_marketing_contact(tables: Tables) -> DataFrame:
    """Build the campaign call fact table with age, interest rate, contact frequency and call duration bands."""
    passthrough_columns = """age job marital_status education has_credit_default has_housing_loan has_personal_loan
        contact_channel contact_month contact_weekday call_duration_s campaign_contacts days_since_prev_campaign
        previous_contacts previous_outcome euribor3m emp_var_rate cons_conf_idx subscribed"""
    return tables["silver_marketing_contact"].selectExpr(
        "contact_id AS contact_key",
        *passthrough_columns.split(),
        f"{bands.PROSPECT_AGE.label('age')} AS age_band",
        f"{bands.EURIBOR.label('euribor3m')} AS euribor_band",
        f"{bands.CONTACT_FREQUENCY.label('campaign_contacts')} AS pressure_band",
        f"{bands.CALL_LENGTH.label('call_duration_s')} AS duration_band",
    )
