"""Tests for ledger sequencing against a brute-force reference implementation."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tallyhouse.operators import ledger
from tallyhouse.operators.balance_chain import follow_balances
from tallyhouse.operators.ledger import sequence_movements
from tallyhouse.sources.storage import create_small_df

SCHEMA = "trans_id bigint, account_id bigint, tx_date date, signed_amount double, balance_after double"


def brute_force_sequence(transactions):
    """Return `tx_seq` and balance drift by id for (id, account, day, amount, balance) tuples, with money in cents."""
    rows_by_account_day = defaultdict(list)
    balances = defaultdict(int)
    counts = defaultdict(int)
    result = {}
    for trans_id, account, day, amount, balance in transactions:
        rows_by_account_day[account, day].append((trans_id, amount, balance))
    for (account, _), rows in sorted(rows_by_account_day.items()):
        while rows:
            rows.sort(
                key=lambda row: (abs(balances[account] + row[1] - row[2]), row[0])
            )
            trans_id, amount, balance = rows.pop(0)
            counts[account] += 1
            result[trans_id] = counts[account], balances[account] + amount - balance
            balances[account] = balance
    return result


def run_sequencing(spark, transactions, **options):
    rows = [
        (i, a, date(1995, 1, 1) + timedelta(day), x / 100, b / 100)
        for i, a, day, x, b in transactions
    ]
    return {
        row.trans_id: row
        for row in sequence_movements(
            create_small_df(spark, rows, SCHEMA), **options
        ).collect()
    }


def get_sequence_and_drift(rows_by_id):
    return {
        trans_id: (row.tx_seq, round(row.balance_drift * 100))
        for trans_id, row in rows_by_id.items()
    }


def simulate_accounts(seed):
    """Generate transactions skewed toward account 0, with repeated amounts to force balance ties and some dropped."""
    rng, transactions = random.Random(seed), []
    for account in range(6):
        balance = 0
        for day in range(30):
            for _ in range(rng.randint(0, 25 if account == 0 else 3)):
                amount = 100 * rng.randint(-3, 3)
                balance += amount
                if rng.random() > 0.05:
                    transactions.append((account, day, amount, balance))
    rng.shuffle(transactions)
    return [
        (trans_id, *transaction) for trans_id, transaction in enumerate(transactions)
    ]


def test_same_day_transactions_are_ordered_by_balance_chain(spark):
    rows = run_sequencing(
        spark, [(1, 1, 0, -300, 600), (2, 1, 0, 150, 750), (3, 1, 0, 900, 900)]
    )
    assert get_sequence_and_drift(rows) == {3: (1, 0), 1: (2, 0), 2: (3, 0)}


def test_balance_check_tolerates_rounding_and_flags_only_mismatched_row(spark):
    rows = run_sequencing(
        spark, [(1, 1, 0, 100, 115), (2, 1, 1, 100, 231), (3, 1, 2, 100, 331)]
    )
    assert [(rows[i].balance_chain_ok, rows[i].balance_drift) for i in (1, 2, 3)] == [
        (1, -0.15),
        (0, -0.16),
        (1, 0),
    ]


@pytest.mark.parametrize("task_rows", [ledger.TASK_ROWS, 60])
def test_unsplit_and_split_accounts_match_brute_force(spark, like_a_cluster, task_rows):
    transactions = simulate_accounts(seed=task_rows)
    assert get_sequence_and_drift(
        run_sequencing(spark, transactions, task_rows=task_rows)
    ) == brute_force_sequence(transactions)


def test_correction_propagating_through_all_blocks_converges_in_few_passes(
    spark, monkeypatch
):
    # Each day moves between 0 and 500 and closes at its opening balance, so a wrong opening never self-corrects.
    offsetting = [
        (2 * day + is_credit, 1, day, 1000 * is_credit - 500, 500 * is_credit)
        for day in range(1, 16)
        for is_credit in (0, 1)
    ]
    transactions = [(0, 1, 0, 500, 500), *offsetting]
    walk_inputs = []
    original_walk = ledger._walk
    monkeypatch.setattr(
        ledger, "_walk", lambda df: walk_inputs.append(df) or original_walk(df)
    )
    assert get_sequence_and_drift(
        run_sequencing(spark, transactions, task_rows=1)
    ) == brute_force_sequence(transactions)
    assert sum("_block" in df.columns for df in walk_inputs) == 4


def test_only_multi_transaction_days_and_next_transaction_are_processed_in_python(
    spark, monkeypatch
):
    transactions = [
        (trans_id, 1, day, 100, 100 * trans_id)
        for trans_id, day in enumerate([0, 1, 2, 2, 3, 4, 5, 5])
    ]
    walk_inputs, original_walk = [], ledger._walk
    monkeypatch.setattr(
        ledger, "_walk", lambda df: walk_inputs.append(df) or original_walk(df)
    )
    assert get_sequence_and_drift(
        run_sequencing(spark, transactions)
    ) == brute_force_sequence(transactions)
    assert [sorted(row.trans_id for row in df.collect()) for df in walk_inputs] == [
        [2, 3, 4, 6, 7]
    ]


def test_preserves_extra_columns_and_string_ids(spark):
    rows = [
        ("b", "x", date(1995, 1, 1), 1.0, 1.0, None),
        ("a", "x", date(1995, 1, 1), 1.0, 1.0, "memo"),
    ]
    df = create_small_df(
        spark, rows, SCHEMA.replace("bigint", "string") + ", `free text` string"
    )
    result = sequence_movements(df).select("tx_seq", "trans_id", "free text").collect()
    assert sorted(map(tuple, result)) == [(1, "a", "memo"), (2, "b", None)]


def test_null_balance_raises(spark):
    with pytest.raises(SparkRuntimeException, match="lacks its"):
        sequence_movements(
            create_small_df(spark, [(1, 1, date(1995, 1, 1), 1.0, None)], SCHEMA)
        ).collect()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2), st.integers(0, 3), st.integers(-4, 4), st.integers(-4, 4)
        ),
        min_size=1,
    ),
    st.integers(1, 9),
)
def test_follow_balances_matches_brute_force_for_any_batch_size(rows, batch_size):
    transactions = [(trans_id, *row) for trans_id, row in enumerate(rows)]
    sorted_rows = sorted(
        (account, day, b - amount, i, b, 0, 0)
        for i, account, day, amount, b in transactions
    )
    columns = [
        "account_id",
        "tx_date",
        "_before",
        "trans_id",
        "_after",
        "_offset",
        "_opening",
    ]
    batches = pa.table(
        list(map(list, zip(*sorted_rows, strict=True))), columns
    ).to_batches(batch_size)
    result = pa.Table.from_batches(follow_balances(batches)).to_pylist()
    assert {
        row["trans_id"]: (row["tx_seq"], row["_error"]) for row in result
    } == brute_force_sequence(transactions)
