"""Tests that compare each job expressible in SQL with its reference query."""

import inspect
import json

import numpy as np
import pytest
from tallyhouse.plans.questions import jobs as questions
from tallyhouse.plans.reports import jobs as reports
from tallyhouse.plans.silver import jobs as silver
from tallyhouse.sources.registry import RAW_TABLES
from tests.support import ExpectedResults, assert_same_rows, read_raw_rows

REFERENCE_QUERY_NAMES = {
    "bronze_load": "load_log",
    "silver_build": "cleaning_outcomes",
    "gold_build": "gold_sizes",
}

# Expected row count queries for jobs with no SQL equivalent. Their components are tested elsewhere.
ROW_COUNTS = {
    "analysis_export": "SELECT 28",
    "data_dictionary": "SELECT 198",
    "models_run": "SELECT 22",
    "loan_default_coefficients": "SELECT 7",
    "loan_default_scores": "SELECT count(*) FROM silver_loan",
    "loan_risk_quintiles": "SELECT 5",
    "fraud_model_scores": "SELECT transactions FROM fraud_time_split WHERE side = 'test'",
    "fraud_alert_gains": "SELECT 7",
    "marketing_lift_deciles": "SELECT 10",
    "auc_bootstrap_interval": "SELECT 3",
}


@pytest.fixture(scope="module")
def expected(tiny_dir):
    return ExpectedResults(tiny_dir)


def test_fix_log_counts_every_correction(spark, tiny_dir, expected):
    assert_same_rows(
        silver.fix_log(spark, tiny_dir).drop("description"), expected["fix_counts"]
    )


def test_largest_fixes_returns_top_fixes_by_rows_affected(spark, tiny_dir, expected):
    top_fixes = expected.query(
        "SELECT * FROM fix_counts WHERE rows_affected > 0 ORDER BY 2 DESC, 1 LIMIT 14"
    )
    assert_same_rows(
        silver.largest_fixes(spark, tiny_dir).select("fix_id", "rows_affected"),
        top_fixes,
    )


def test_quarantine_stores_full_payload_of_every_rejected_row(
    spark, tiny_dir, expected, tmp_path
):
    summary_df = reports.quarantine_summary(spark, tiny_dir, str(tmp_path)).drop(
        "detail"
    )
    rejected_sql = "SELECT source, tbl, outcome AS rule_id, n_rows FROM cleaning_outcomes WHERE outcome <> 'accepted'"
    assert_same_rows(summary_df, expected.query(rejected_sql))

    raw_rows = {
        (name, row[table.key]): row
        for name, table in RAW_TABLES.items()
        for row in read_raw_rows(tiny_dir, name)
    }
    quarantined_rows = silver.quarantine_rows(spark, tiny_dir, str(tmp_path)).collect()
    assert len(quarantined_rows) == sum(
        expected.query(rejected_sql)["n_rows"].to_pylist()
    )
    for row in quarantined_rows:
        raw_fields = {
            column: value
            for column, value in raw_rows[row.tbl, row.row_key].items()
            if value is not None
        }
        assert raw_fields.items() <= json.loads(row.payload).items()
        assert row.row_ref == str(raw_fields.get("trans_id", row.row_key))
