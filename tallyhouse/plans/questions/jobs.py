"""Jobs that answer business questions from the raw Parquet tables in `data_dir`, cleaning only the required inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.gold.build import build_gold
from tallyhouse.plans.live import TRANSACTIONS, LazyTables
from tallyhouse.plans.quality.gate import evaluate_rules
from tallyhouse.plans.questions import (
    customers,
    deposits,
    fraud,
    insights,
    loans,
    monitoring,
    targeting,
)
from tallyhouse.plans.questions.catalogue import QUESTIONS, answer_table
from tallyhouse.plans.questions.export import export_answers
from tallyhouse.plans.questions.folder import ANALYST_QUESTIONS, read_questions
from tallyhouse.plans.silver.build import build_silver
from tallyhouse.plans.views import run_sql
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import map_concurrently, run_concurrently

# Tables reused across multiple queries.
_LEDGER_TABLES = (TRANSACTIONS, "silver_account", "fact_account_month")
SHARED_TABLES = (
    *_LEDGER_TABLES,
    "dim_account",
    "silver_card_tx",
    "fact_credit_application",
    "fact_marketing_contact",
)


def _compute_answers(tables: LazyTables, *question_ids: str) -> insights.Answers:
    answers = map_concurrently(
        tables.spark,
        lambda question_id: QUESTIONS[question_id].answer(tables),
        question_ids,
    )
    return dict(zip(question_ids, answers, strict=True))


def analysis_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the tables once, export the answers to all 28 questions to `out_dir`, and return each file's size."""
    return export_answers(
        Warehouse(spark, out_dir), LazyTables(spark, data_dir, SHARED_TABLES)
    ).drop("question")


def client_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the warehouse without enforcing the quality gate, then query each client's position across all accounts."""
    warehouse = Warehouse(spark, out_dir, data_dir)
    build_silver(warehouse)
    run_concurrently(
        spark,
        lambda: build_gold(warehouse),
        lambda: warehouse.write("quality_results", evaluate_rules(warehouse)),
    )
    reopened_warehouse = Warehouse(spark, warehouse.root)
    return run_sql(
        reopened_warehouse,
        customers.CLIENT_POSITIONS_SQL.format(
            last_month=reopened_warehouse.period.last_month
        ),
    )


def analyst_answers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    question_dir: str = ANALYST_QUESTIONS,
) -> DataFrame:
    """Build gold, export the results of the SQL in `question_dir`, and return their union with question metadata."""
    questions = read_questions(spark, question_dir)
    warehouse = Warehouse(spark, out_dir, data_dir)
    build_silver(warehouse)
    build_gold(warehouse)
    metadata_df = export_answers(warehouse, questions=questions).select(
        "question_id", "domain", "title"
    )
    combined_df = metadata_df.select("question_id").limit(0)
    for question in questions:
        answer_df = warehouse[answer_table(question.question_id)].withColumn(
            "question_id", F.lit(question.question_id)
        )
        combined_df = combined_df.unionByName(answer_df, allowMissingColumns=True)
    return metadata_df.join(combined_df, "question_id")


def answer_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report January counter withdrawals, strong scorecard variables, top PCA components and the largest regions."""
    return insights.answer_highlights(
        _compute_answers(LazyTables(spark, data_dir), "Q04", "Q16", "F04", "G02")
    )


def deposit_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline metrics for growth, revenue, deposit concentration and seasonality."""
    tables = LazyTables(spark, data_dir, _LEDGER_TABLES)
    return insights.deposit_insights(
        _compute_answers(tables, "Q01", "Q02", "Q13", "Q14", "Q15", "Q16"),
        tables.period,
    )


def customer_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline metrics for owners, regions, channels and segments."""
    tables = LazyTables(spark, data_dir, [*_LEDGER_TABLES, "dim_account"])
    return insights.customer_insights(
        _compute_answers(tables, "Q03", "Q04", "Q05", "Q06", "Q08", "Q17")
    )


def loan_risk_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline metrics for loan defaults by count, amount, vintage and payment burden."""
    return insights.loan_risk_insights(LazyTables(spark, data_dir))


def fraud_and_targeting_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline metrics for fraud by hour and amount, strong scorecard variables and campaign conversion."""
    tables = LazyTables(spark, data_dir, ["fact_card_tx"])
    return insights.fraud_and_targeting_insights(
        _compute_answers(tables, "F02", "F03", "G02", "M02", "M03")
    )


def key_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicators of the bank's size at the end of the period."""
    return deposits.key_figures(LazyTables(spark, data_dir))


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accounts, transactions, cash flows and deposits by month."""
    return deposits.monthly_activity(LazyTables(spark, data_dir))


def owner_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of female owners, card and loan penetration, and mean balance by owner age band."""
    return customers.owner_profile(LazyTables(spark, data_dir))


def regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accounts, deposits, salary and unemployment by region."""
    return customers.regions(LazyTables(spark, data_dir))


def channel_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction counts and amounts by channel and direction."""
    return deposits.channel_usage(LazyTables(spark, data_dir))


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into active, recently inactive and dormant by latest transaction date."""
    return customers.dormant_accounts(LazyTables(spark, data_dir))


def overdraft_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile accounts and their owners by overdraft frequency."""
    return customers.overdraft_profile(LazyTables(spark, data_dir))


def card_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card penetration and compare counter usage across card tiers."""
    return customers.card_usage(LazyTables(spark, data_dir))


def loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loan counts and amounts by status."""
    return loans.loan_book(LazyTables(spark, data_dir))


def default_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loan default rates by amount, duration, owner age and district unemployment."""
    return loans.default_factors(LazyTables(spark, data_dir))


def loan_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates and the share of active loans by origination year."""
    return loans.loan_vintages(LazyTables(spark, data_dir))


def pre_grant_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by payment burden, with pre-origination account behaviour."""
    return loans.pre_grant_warnings(LazyTables(spark, data_dir))


def observable_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly fees, penalties and interest paid, and the implied interest rate on deposits."""
    return deposits.observable_revenue(LazyTables(spark, data_dir))


def deposit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of deposits held by the top 1%, next 9% and remaining 90% of accounts."""
    return deposits.deposit_concentration(LazyTables(spark, data_dir))


def opening_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean balance and activity at 12 and 24 months for each opening-year cohort."""
    return deposits.opening_cohorts(LazyTables(spark, data_dir))


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity and the share of counter withdrawals by calendar month."""
    return deposits.seasonality(LazyTables(spark, data_dir))


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into five segments by overdrafts, balance, owner age and activity."""
    return customers.account_segments(LazyTables(spark, data_dir))


def standing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate standing orders by purpose."""
    return customers.standing_orders(LazyTables(spark, data_dir))


def fraud_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of card fraud by count and amount."""
    return fraud.fraud_share(LazyTables(spark, data_dir))


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by hour of day."""
    return fraud.fraud_by_hour(LazyTables(spark, data_dir))


def fraud_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the amounts of fraudulent and legitimate payments."""
    return fraud.fraud_by_amount(LazyTables(spark, data_dir))


def separating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each anonymised PCA component separates fraudulent from legitimate payments."""
    return fraud.separating_components(LazyTables(spark, data_dir))


def default_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit default rates across seven borrower features."""
    return targeting.default_by_profile(LazyTables(spark, data_dir))


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the information value (IV) of eleven scorecard variables."""
    return targeting.information_value(LazyTables(spark, data_dir))


def conversion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates overall and by channel, previous campaign outcome, occupation and age."""
    return targeting.conversion_profile(LazyTables(spark, data_dir))


def contact_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates by contact frequency."""
    return targeting.contact_pressure(LazyTables(spark, data_dir))


def rate_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates by the Euribor rate at the time of the call."""
    return targeting.rate_context(LazyTables(spark, data_dir))


def call_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates by call duration, which is only known after the call."""
    return targeting.call_duration(LazyTables(spark, data_dir))


def balance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 closing balances by month."""
    return monitoring.balance_percentiles(LazyTables(spark, data_dir))


def active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active accounts by month and channel."""
    return monitoring.active_accounts(LazyTables(spark, data_dir))
