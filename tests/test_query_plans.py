"""Test physical plan properties that query results on small datasets would not reveal."""

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import skew
from tallyhouse.plans.live import LazyTables
from tallyhouse.plans.questions import jobs
from tallyhouse.plans.silver.bank import TRANSACTION
from tests.odd_rows import TABLES, make_transaction
from tests.support import write_raw_tables


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_plan_avoids_cross_joins_and_single_partition(spark, tiny_dir):
    plan = get_physical_plan(LazyTables(spark, tiny_dir)["fact_loan"])
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython", plan
    )
    assert plan.count("MapInArrow") == 1


def test_loan_history_sequences_only_accounts_with_loans(spark, tiny_dir):
    sequencing_subplan = get_physical_plan(
        LazyTables(spark, tiny_dir)["fact_loan"]
    ).partition("MapInArrow")[2]
    plan_above_dedup = sequencing_subplan.partition("WindowGroupLimit")[0]
    assert re.search(
        r"Join \[account_id#\w+\], \[account_id#\w+\], LeftSemi", plan_above_dedup
    )


@pytest.mark.parametrize("job", [jobs.key_figures, jobs.owner_profile, jobs.regions])
def test_closing_balances_do_not_generate_month_sequence(spark, tiny_dir, job):
    assert "sequence(" not in get_physical_plan(job(spark, tiny_dir))


def test_ledger_branches_reuse_account_shuffle(spark, tiny_dir):
    max_seq_df = (
        LazyTables(spark, tiny_dir).ledger().groupBy("account_id").max("tx_seq")
    )
    max_seq_df.collect()
    plan = get_physical_plan(max_seq_df).partition("Initial Plan")[0]
    assert re.search(r"ReusedExchange .* hashpartitioning\(account_id", plan)


def test_partial_deduplication_runs_before_shuffle(spark, tiny_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(LazyTables(spark, tiny_dir).movements()),
    )


def test_query_reads_and_parses_only_required_columns(spark, tiny_dir):
    plan = get_physical_plan(jobs.channel_usage(spark, tiny_dir))
    assert "MapInArrow" not in plan
    assert "bank#" not in plan
    assert plan.count("regexp_extract(amount#") == 1


def test_unused_account_dimension_joins_are_pruned(spark, tiny_dir):
    plan = get_physical_plan(jobs.default_factors(spark, tiny_dir))
    assert "card_id#" not in plan


def test_joins_on_skewed_account_and_transaction_ids_are_salted(
    spark, tmp_path, like_a_cluster, configure, monkeypatch
):
    configure("spark.sql.adaptive.skewJoin.enabled", "false")
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    duplicates = [
        make_transaction(row_id, 1, "970101", str(row_id), "1")
        for row_id in range(5000)
    ]
    tables = LazyTables(
        spark, write_raw_tables(tmp_path, TABLES | {"trans": duplicates})
    )
    validated_df = TRANSACTION.screen(
        tables.raw("trans").repartition(6), tables
    ).select("rule_id")
    assert sum(row.rule_id is None for row in validated_df.collect()) == 1
    assert set(
        re.findall(
            r"SortMergeJoin \[(\w+)#\w+, _salt#", get_physical_plan(validated_df)
        )
    ) == {"account_id", "trans_id"}
    assert (
        max(
            row["count"]
            for row in validated_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1500
    )
