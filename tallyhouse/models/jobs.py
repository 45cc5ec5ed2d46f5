"""Model jobs that read the raw Parquet tables in `data_dir`.

Jobs that accept `out_dir` write their output there, overwriting the previous result. The default is a new shared directory.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import credit, fraud, loans, marketing
from tallyhouse.models.build import train_models
from tallyhouse.models.drift import input_stability
from tallyhouse.models.linear_scorer import strongest_inputs
from tallyhouse.operators.bootstrap import auc_interval
from tallyhouse.operators.ranking_metrics import ranking_metrics
from tallyhouse.plans.live import LazyTables
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import run_concurrently
from tallyhouse.sources.registry import PCA_COLUMNS

log = logging.getLogger(__name__)


def _load_time_split(spark: SparkSession, data_dir: str) -> fraud.TimeSplit:
    return fraud.split_by_time(LazyTables(spark, data_dir))


def models_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and evaluate all four models, write their tables, and return their 22 metrics."""
    return train_models(Warehouse(spark, out_dir), LazyTables(spark, data_dir))


def loan_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan model's features as of the grant date, with median imputation for missing values."""
    return loans.model_features(LazyTables(spark, data_dir))


def loan_default_coefficients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the coefficients of the loan default model fitted on all loans."""
    coefficients = loans.default_coefficients(loan_model_features(spark, data_dir))
    return Warehouse(spark, out_dir).write("ml_loan_coefficients", coefficients)


def loan_default_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each loan's out-of-sample default score and risk quintile, along with a naive baseline."""
    scores = loans.default_scores(loan_model_features(spark, data_dir))
    return Warehouse(spark, out_dir).write("ml_loan_scores", scores).drop("amount")


def loan_risk_quintiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize loan defaults by predicted risk quintile."""
    scores = loans.default_scores(loan_model_features(spark, data_dir))
    return Warehouse(spark, out_dir).write(
        "ml_loan_risk_quintiles", loans.risk_quintiles(scores)
    )


def fraud_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time-based train/test split for the fraud models."""
    return fraud.split_summary(_load_time_split(spark, data_dir))


def fraud_coefficients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the top twelve features of the linear fraud model."""
    top_features = strongest_inputs(
        spark,
        fraud.linear_model(_load_time_split(spark, data_dir)),
        fraud.REPORTED_INPUTS,
    )
    return Warehouse(spark, out_dir).write("ml_fraud_coefficients", top_features)


def fraud_model_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return test set scores for both fraud models and the selected one. Also write the model selection metrics."""
    comparison = fraud.compare_models(_load_time_split(spark, data_dir))
    warehouse = Warehouse(spark, out_dir)
    warehouse.write("ml_fraud_choice", comparison.metrics)
    return warehouse.write("ml_fraud_scores", comparison.scores)


def fraud_alert_gains(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    review_cost: float = fraud.REVIEW_COST,
) -> DataFrame:
    """Return the detected fraud, cost and savings for each alert budget."""
    gains = fraud.alert_gains(
        fraud.compare_models(_load_time_split(spark, data_dir)), review_cost
    )
    return Warehouse(spark, out_dir).write("ml_fraud_gains", gains)


def credit_scorecard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's out-of-sample default score, computed without protected attributes."""
    return credit.scorecard_scores(LazyTables(spark, data_dir))


def credit_acceptance_policy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bad_loan_cost: float = credit.BAD_LOAN_COST,
    refusal_cost: float = credit.REFUSAL_COST,
) -> DataFrame:
    """Compute the cost of each acceptance rate and identify the rate with the lowest cost."""
    policy = credit.acceptance_policy(
        credit_scorecard_scores(spark, data_dir), bad_loan_cost, refusal_cost
    )
    return Warehouse(spark, out_dir).write("ml_credit_policy", policy)


def marketing_response_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each call's out-of-sample score with and without call duration. Also write and log both ROC-AUC values."""
    scores = marketing.response_scores(LazyTables(spark, data_dir))
    warehouse = Warehouse(spark, out_dir)
    stored_scores, leakage = run_concurrently(
        spark,
        lambda: warehouse.write("ml_marketing_scores", scores),
        lambda: warehouse.write("ml_marketing_leakage", marketing.leakage(scores)),
    )
    for row in leakage.collect():
        log.info("ROC-AUC of %s: %s", row.variable, row.auc)
    return stored_scores


def marketing_lift_deciles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize subscriptions by decile of the ranked call list."""
    scores = marketing.response_scores(LazyTables(spark, data_dir), show_leak=False)
    return Warehouse(spark, out_dir).write(
        "ml_marketing_deciles", marketing.lift_deciles(scores)
    )


def model_input_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each fraud and loan model feature between two periods, using the population stability index."""
    return input_stability(LazyTables(spark, data_dir))


def score_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each PCA component and the amount as a univariate fraud score: exact ROC-AUC, Gini, average precision and KS."""
    return ranking_metrics(
        LazyTables(spark, data_dir).payments(), [*PCA_COLUMNS, "amount"], "is_fraud"
    )


def auc_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the univariate ROC-AUC of duration, amount and age for credit default, with 95% bootstrap confidence intervals."""
    applications = LazyTables(spark, data_dir)["silver_credit_application"]
    return auc_interval(
        applications, ["duration_months", "amount_dm", "age"], "is_default"
    )
