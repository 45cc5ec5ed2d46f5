"""Tests that wide rows are not shuffled, and results are unchanged, when lookup tables are too large to broadcast."""

import re
from collections import Counter
from contextlib import redirect_stdout
from functools import partial
from io import StringIO
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import parsing
from tallyhouse.operators import ledger, repeats, screening, skew
from tallyhouse.operators.lookups import keep_known, mark_known
from tallyhouse.operators.repeats import flag_duplicates, prefilter_duplicates
from tallyhouse.operators.screening import (
    Deduplicate,
    Require,
    filter_valid_rows,
    mark_rejected,
)
from tallyhouse.plans import live
from tallyhouse.plans.quality import scopes
from tallyhouse.plans.reports.jobs import layer_reconciliation
from tallyhouse.plans.silver import build, codes
from tallyhouse.plans.silver.bank import TRANSACTION
from tallyhouse.plans.silver.build import store_fix_log
from tallyhouse.plans.silver.jobs import largest_fixes
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources import keyed_table, storage
from tallyhouse.sources.registry import PCA_COLUMNS
from tallyhouse.streaming import flows
from tests import odd_rows
from tests.support import assert_same_rows, evaluate, make_raw_table, write_raw_tables


@pytest.fixture
def small_broadcasts(configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1000)


def get_final_plan(df):
    """Execute `df` and return its final physical plan as text."""
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return plan.getvalue().partition("\n+- == Initial Plan")[0]


def get_max_shuffle_rows(df):
    """Execute `df` and return the row count of its largest shuffle stage."""
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return max(
        map(
            float,
            re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan.getvalue()),
        ),
        default=0,
    )


@pytest.mark.parametrize("look_up", [mark_known, keep_known])
def test_large_parent_lookup_does_not_shuffle_child_rows(
    spark, small_broadcasts, look_up
):
    df = spark.range(3000).selectExpr("id", "nullif(id % 500, 7) AS key")
    parent_keys = spark.range(3, 600).union(spark.range(9, 10)).selectExpr("id AS key")
    optimized_df = look_up(df, "key", parent_keys, ["id"])
    baseline_df = look_up(df, "key", parent_keys)
    assert_same_rows(optimized_df, baseline_df)
    assert get_max_shuffle_rows(optimized_df) == 0
    assert get_max_shuffle_rows(baseline_df) > 2900


@pytest.mark.parametrize("key", [["key"], ["key", "parity"]])
def test_flag_duplicates_shuffles_only_candidate_duplicates(
    spark, small_broadcasts, key
):
    df = spark.range(3000).selectExpr("id", "id % 2900 AS key", "id % 2 AS parity")
    flagged_df = flag_duplicates(df, key, "id", among="id <> 5")
    assert_same_rows(
        flagged_df, df.selectExpr("*", "id >= 2900 AND id <> 2905 AS is_repeat")
    )
    assert 0 < get_max_shuffle_rows(flagged_df) < 300


def test_wide_rows_with_unique_id_skip_shuffle(spark):
    df = spark.range(3000).selectExpr("id", "nullif(id % 2900, 7) AS key")
    rules = [
        Require("BAD", "bad", "id <> 5"),
        Deduplicate("DUP", "repeated", ["key"], "id", is_id=True),
    ]
    valid_df = filter_valid_rows(df, rules, wide=True)
    assert_same_rows(valid_df, filter_valid_rows(df, rules))
    assert 0 < get_max_shuffle_rows(valid_df) < 300


def test_fix_log_reuses_ledger_and_validation_results(
    spark, tmp_path, tmp_path_factory, monkeypatch
):
    tables = live.LazyTables(
        spark, write_raw_tables(tmp_path, odd_rows.TABLES), ["silver_transaction"]
    )
    transaction_count = tables.ledger().count()
    monkeypatch.setattr(live, "sequence_movements", None)
    log_df = store_fix_log(
        Warehouse(spark, str(tmp_path_factory.mktemp("out"))), tables
    )
    assert log_df.where("fix_id = 'T08'").first().rows_affected == transaction_count
    assert tables.screened("trans") is tables.screened("trans")


def test_large_lookup_shuffles_only_matching_stored_rows(
    spark, tmp_path, small_broadcasts
):
    table = keyed_table.KeyedTable(
        spark,
        str(tmp_path),
        "id long, text string",
        ["id"],
        keyed_table.RangePartitioning("id", 9000),
    )
    df = spark.range(3000).selectExpr("id", "string(id) AS text")
    table.upsert(1, df)
    matched_df = table.read(matching=spark.range(2800, 6000))
    assert_same_rows(matched_df, df.where("id >= 2800"))
    assert 0 < get_max_shuffle_rows(matched_df) < 300


def test_columns_outside_storage_projection_are_derived_after_shuffle(spark, tmp_path):
    projection = keyed_table.StorageProjection(
        ["id"], lambda df: df.selectExpr("*", "string(id) AS text")
    )
    partitioning = keyed_table.RangePartitioning("id", 10)
    table = keyed_table.KeyedTable(
        spark,
        str(tmp_path),
        "id long, text string",
        ["id"],
        partitioning,
        essence=projection,
    )
    table.upsert(
        1, spark.range(20).selectExpr("id", "string(raise_error('shuffled')) AS text")
    )
    assert_same_rows(table.read(), projection.restore(spark.range(20)))


def test_large_batches_update_only_affected_months(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(flows, "FEW_MOVEMENTS", 0)
    job = flows.MonthlyFlows(
        spark.range(1).selectExpr("id AS account_id"), str(tmp_path)
    )
    for batch_id, days in enumerate(
        [{1: "970101", 2: "970201"}, {3: "970202", 4: "970301"}]
    ):
        rows = [
            odd_rows.make_transaction(n, n, day, "1", str(n), account_id=0)
            for n, day in days.items()
        ]
        job.update(spark.createDataFrame(make_raw_table("trans", rows)), batch_id)
    written_df = job.months.written_by(1).select(
        "year_month", "n_tx", "credits", "min_balance", "highest_id"
    )
    assert sorted(written_df.collect()) == [
        ("1997-02", 2, 2.0, 2.0, 3),
        ("1997-03", 1, 1.0, 4.0, 4),
    ]


def test_parse_bigint_ignores_surrounding_whitespace(spark):
    inputs = ["12", " -3\t", " 7　", "1.5", "1 2", "", None]
    assert evaluate(spark, parsing.parse_bigint("x"), inputs, "string") == [
        12,
        -3,
        7,
        None,
        None,
        None,
        None,
    ]


def test_sort_partitions_scale_with_ledger_size(spark, monkeypatch):
    amount_exprs = ("1D AS signed_amount", "1D + id DIV 200 AS balance_after")
    date_expr = "date_add(DATE '1997-01-01', int(id DIV 200)) AS tx_date"
    transactions = spark.range(1000).selectExpr(
        "id AS trans_id", "id % 200 AS account_id", date_expr, *amount_exprs
    )
    monkeypatch.setattr(ledger, "SORTED_ROWS", 80)
    rows = (
        ledger.sequence_movements(transactions)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted((row.trans_id, row.tx_seq) for row in rows) == [
        (n, n // 200 + 1) for n in range(1000)
    ]
    assert len({row.task for row in rows}) == 12


def test_transactions_join_large_account_table_without_shuffle(
    spark, tmp_path, small_broadcasts
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write(
        "silver_account",
        spark.range(2, 500).selectExpr("id account_id", "DATE '1997-01-05' opened_on"),
    )
    columns = (
        "id AS trans_id",
        "nullif(id % 500, 9) AS account_id",
        "date_add(DATE '1997-01-01', int(id)) AS tx_date",
    )
    warehouse.write("silver_transaction", spark.range(3000).selectExpr(*columns))
    joined_df = scopes.movements(warehouse)
    counts = joined_df.selectExpr(
        "count(*)",
        "count_if(known_account_id IS NULL)",
        "count_if(tx_date < opened_on)",
    )
    assert counts.first() == (3000, 18, 2)
    assert get_max_shuffle_rows(joined_df) == 0


def test_warehouse_tables_use_zstd_compression(spark, tmp_path):
    stored_df = Warehouse(spark, str(tmp_path)).write("dim_account", spark.range(5))
    assert {path.split(".")[-2] for path in stored_df.inputFiles()} == {"zstd"}


def test_prefilter_has_few_false_positives_with_over_a_million_duplicate_ids(spark):
    ids = spark.range(2_800_000).selectExpr("id DIV 2 AS key")
    candidates, _ = prefilter_duplicates(
        spark.range(1_399_900, 1_500_000).toDF("key"), ["key"], ids
    )
    duplicates, false_positives = candidates.selectExpr(
        "count_if(key < 1400000)", "count_if(key >= 1400000)"
    ).first()
    assert duplicates == 100
    assert false_positives < 1000


def test_silver_build_shuffles_transactions_by_account_once(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(
        spark,
        str(tmp_path / "out"),
        write_raw_tables(tmp_path / "raw", odd_rows.TABLES),
    )
    plans, original_write = {}, warehouse.write

    def spy_write(name, df):
        plans[name] = get_final_plan(df)
        return original_write(name, df)

    monkeypatch.setattr(build, "CLEANINGS", {"trans": TRANSACTION})
    monkeypatch.setattr(warehouse, "write", spy_write)
    build.build_silver(warehouse)
    assert re.search(
        r"ReusedExchange .* hashpartitioning\(account_id", plans["silver_transaction"]
    )


def test_ledger_excludes_label_and_derived_columns_from_shuffle_and_restores_them(
    spark, tmp_path, monkeypatch
):
    combinations = product(
        codes.DIRECTIONS,
        [*codes.OPERATIONS, ""],
        [*codes.PURPOSES, "?"],
        ["-0", "0.125"],
    )
    rows = [
        odd_rows.make_transaction(
            n,
            n,
            "970101",
            amount,
            str(n - 9),
            trans_type=direction,
            operation=operation,
            k_symbol=purpose,
        )
        for n, (direction, operation, purpose, amount) in enumerate(combinations)
    ]
    tables = live.LazyTables(
        spark, write_raw_tables(tmp_path, odd_rows.TABLES | {"trans": rows})
    )
    baseline_df = ledger.sequence_movements(tables.movements())
    shuffled_cols = []
    by_account = ledger._by_account
    monkeypatch.setattr(
        ledger,
        "_by_account",
        lambda df, n: shuffled_cols.extend(df.columns) or by_account(df, n),
    )
    assert_same_rows(tables["silver_transaction"], baseline_df)
    assert set(shuffled_cols) == {
        *ledger.TRANSACTION_COLUMNS,
        "counterpart_bank",
        "counterpart_account",
        "_labels",
    }


def test_composite_keys_are_compared_only_for_duplicate_hashes(spark, monkeypatch):
    df = spark.range(3000).selectExpr("id", "id % 2900 AS a", "id % 2 AS b")
    shuffle_sizes = []
    materialize = repeats.materialize

    def spy_materialize(input_df):
        if "a" in input_df.columns:
            shuffle_sizes.append(get_max_shuffle_rows(input_df))
        return materialize(input_df)

    monkeypatch.setattr(repeats, "materialize", spy_materialize)
    flagged_df = mark_rejected(
        df,
        [
            Require("BAD", "bad", "id <> 5"),
            Deduplicate("DUP", "repeated", ["a", "b"], "id"),
        ],
    )
    rule_id_expr = "CASE WHEN id = 5 THEN 'BAD' WHEN id >= 2900 AND id <> 2905 THEN 'DUP' END AS rule_id"
    assert_same_rows(flagged_df, df.selectExpr("*", rule_id_expr))
    assert 0 < max(shuffle_sizes) < 300


def test_wide_rows_with_unique_hash_skip_shuffle(spark):
    # Nulls do not affect the hash, so the two added rows collide even though their keys differ.
    df = spark.range(3000).selectExpr("id", "id % 2900 AS a", "id % 2 AS b")
    df = df.union(spark.sql("VALUES (3000L, 1L, NULL), (3001L, NULL, 1L)"))
    valid_df = filter_valid_rows(
        df, [Deduplicate("DUP", "repeated", ["a", "b"], "id")], wide=True
    )
    assert_same_rows(valid_df, df.where("id NOT BETWEEN 2900 AND 2999"))
    assert 0 < get_max_shuffle_rows(valid_df) < 300


def test_count_duplicate_payments_shuffles_only_candidate_duplicates(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    exprs = (
        "id % 2900 AS time_s",
        "1D AS amount",
        *(f"nullif(id % 2, 0D) AS {v}" for v in PCA_COLUMNS),
        "0 is_fraud",
    )
    payments = warehouse.write("silver_card_tx", spark.range(3000).selectExpr(*exprs))
    counts = scopes.count_duplicate_payments(warehouse)
    assert_same_rows(
        counts, payments.groupBy(*payments.columns).agg(F.count("*").alias("copies"))
    )
    assert 0 < get_max_shuffle_rows(counts) < 300


def test_fix_log_compares_only_transactions_with_duplicate_ids(
    spark, tmp_path, monkeypatch
):
    rows = [
        odd_rows.make_transaction(n, n % 48, "970101", "1", str(n + 1))
        for n in range(50)
    ]
    raw_dir = write_raw_tables(tmp_path / "raw", odd_rows.TABLES | {"trans": rows})
    compared_counts = []

    def spy_first_copies(df, *args):
        compared_counts.append(df.count())
        return repeats.first_copies(df, *args)

    monkeypatch.setattr(build, "CLEANINGS", {"trans": TRANSACTION})
    monkeypatch.setattr(screening, "first_copies", spy_first_copies)
    log_df = store_fix_log(Warehouse(spark, str(tmp_path / "out"), raw_dir))
    counts = dict(log_df.select("fix_id", "rows_affected").collect())
    assert (counts["T07"], counts["T08"], counts["T09"]) == (48, 48, 0)
    assert compared_counts == [4]


@pytest.mark.parametrize("look_up", [mark_known, keep_known])
def test_lookup_with_many_missing_parents_shuffles_only_orphan_rows(
    spark, small_broadcasts, look_up
):
    df = spark.range(6000).selectExpr("id", "nullif(id % 3000, 700) AS key")
    parent_keys = (
        spark.range(120, 3100).union(spark.range(900, 901)).selectExpr("id AS key")
    )
    optimized_df = look_up(df, "key", parent_keys, ["id"])
    assert_same_rows(optimized_df, look_up(df, "key", parent_keys))
    assert 0 < get_max_shuffle_rows(optimized_df) < 300


def generate_daily_transactions(spark, num_days):
    date_expr = "date_add(DATE '1993-01-01', int(id)) AS tx_date"
    amount_exprs = ("1D AS signed_amount", "1D + id AS balance_after")
    return spark.range(num_days).selectExpr(
        "id AS trans_id", "1L AS account_id", date_expr, *amount_exprs
    )


def test_sort_partitions_scale_with_account_size(spark, monkeypatch):
    monkeypatch.setattr(ledger, "SORTED_ROWS", 50)
    sequenced_df = ledger.sequence_movements(
        generate_daily_transactions(spark, 1000), task_rows=100
    )
    rows = sequenced_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((row.trans_id, row.tx_seq, row.balance_drift) for row in rows) == [
        (n, n + 1, 0) for n in range(1000)
    ]
    assert max(Counter(row.task for row in rows).values()) == 50


def test_transactions_are_counted_by_account_once(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    df = generate_daily_transactions(spark, 200)
    ledger.sequence_movements(
        df, task_rows=100, sized_by=df.mapInArrow(count_rows, df.schema)
    )
    assert rows_scanned.value == 200


@pytest.fixture
def large_account_dir(tmp_path, monkeypatch):
    """Write raw tables with one account large enough to be split: 50 transactions, two with a duplicate id."""
    monkeypatch.setattr(
        live, "sequence_movements", partial(ledger.sequence_movements, task_rows=40)
    )
    rows = [
        odd_rows.make_transaction(n, n % 48, "970101", "1", str(n + 1))
        for n in range(50)
    ]
    return write_raw_tables(tmp_path / "raw", odd_rows.TABLES | {"trans": rows})


@pytest.fixture
def stored_movements(monkeypatch):
    """Record the columns of each full transaction scratch table, skipping the split-account one (has cents columns)."""
    column_sets, original_store = [], storage._store

    def spy_store(df, *args):
        if "balance_after" in df.columns and "_after" not in df.columns:
            column_sets.append(set(df.columns))
        return original_store(df, *args)

    monkeypatch.setattr(storage, "_store", spy_store)
    return column_sets


def test_layer_reconciliation_materializes_transactions_once(
    spark, large_account_dir, stored_movements
):
    assert layer_reconciliation(spark, large_account_dir).where(
        "tbl = 'trans'"
    ).first() == ("trans", 50, 48, 2, 48, 2)
    assert len(stored_movements) == 1


def test_largest_fixes_scans_for_duplicate_ids_once(
    spark, large_account_dir, monkeypatch
):
    column_lists = []
    materialize = repeats.materialize
    monkeypatch.setattr(build, "CLEANINGS", {"trans": TRANSACTION})
    monkeypatch.setattr(
        repeats,
        "materialize",
        lambda df: column_lists.append(df.columns) or materialize(df),
    )
    counts = dict(
        largest_fixes(spark, large_account_dir)
        .select("fix_id", "rows_affected")
        .collect()
    )
    assert (counts["T07"], counts["T08"]) == (48, 48)
    assert column_lists.count(["_digest"]) == 1
