"""Test that skew-aware joins and aggregations match the standard ones and spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import bucket_index
from tallyhouse.operators import skew
from tallyhouse.operators.skew import (
    lookup_join,
    salted_join,
    split_by_bloom_filter,
    with_group_totals,
)
from tests.support import assert_same_rows, evaluate


@pytest.fixture
def rows(spark):
    return spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 5 THEN id % 500 END AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(0, 1000, 2).selectExpr("id AS key", "string(id) AS label")


def get_max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, table, like_a_cluster, how):
    assert_same_rows(
        salted_join(rows, table, ["key"], ["id"], how), rows.join(table, "key", how)
    )


def test_lookup_join_broadcasts_only_within_size_threshold(
    rows, table, like_a_cluster, monkeypatch
):
    def is_broadcast(joined_df):
        return "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()

    assert is_broadcast(lookup_join(rows, table, ["key"], ["id"], "left"))
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1000)
    salted_df = lookup_join(rows, table, ["key"], ["id"], "left")
    assert not is_broadcast(salted_df)
    assert (
        get_max_partition_rows(salted_df)
        < 750
        < get_max_partition_rows(rows.join(table, "key", "left"))
    )


def test_group_totals_match_window_aggregation(rows, like_a_cluster):
    non_null_df = rows.dropna()
    totals_df = with_group_totals(
        non_null_df, ["key"], ["id"], n=("sum", "1"), lowest=("min", "id")
    )
    over_clause = "OVER (PARTITION BY key)"
    expected_df = non_null_df.selectExpr(
        "key", "id", f"count(*) {over_clause} AS n", f"min(id) {over_clause} AS lowest"
    )
    assert_same_rows(totals_df, expected_df)
    assert get_max_partition_rows(totals_df) < 750


def test_bloom_filter_split_preserves_rows_without_false_negatives(rows, table):
    candidates_df, unmatched_df = split_by_bloom_filter(rows, table, ["key"])
    assert_same_rows(candidates_df.union(unmatched_df), rows)
    assert unmatched_df.join(table, "key").isEmpty()
    assert candidates_df.join(table, "key", "left_anti").count() < 20


@pytest.mark.parametrize("boundaries", [[], [0], [-(2**63), -3, 0, 1, 7, 2**63 - 1]])
def test_bucket_index_maps_keys_to_ranges(spark, boundaries):
    keys = [-(2**63), -4, -3, 0, 1, 2, 8, 2**63 - 1]
    expected = [sum(boundary <= key for boundary in boundaries) for key in keys]
    assert evaluate(spark, bucket_index("x", boundaries), [*keys, None], "bigint") == [
        *expected,
        0,
    ]
