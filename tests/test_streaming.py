"""Test that incremental jobs match batch results regardless of arrival order, batching and restarts."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tallyhouse.plans.live import LazyTables
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.storage import materialize
from tallyhouse.streaming.card_payments import HourlyFraudMonitor
from tallyhouse.streaming.flows import MonthlyFlows
from tallyhouse.streaming.landing import LandingZone
from tallyhouse.streaming.late_merge import IncrementalLedger
from tests import odd_rows
from tests.support import (
    ExpectedResults,
    assert_same_rows,
    make_raw_table,
    write_raw_tables,
)

# Each duplicate arrives before its original, so previously stored rows must be replaced.
DUPLICATES_FIRST_ROW_IDS = (
    {4, 6, 8, 9, 17},
    {3, 5, 7, 10, 11, 12},
    {1, 2, 13, 14, 15, 16},
)
TRANSACTION_BATCHES = [
    [row for row in odd_rows.TABLES["trans"] if row["row_id"] in ids]
    for ids in DUPLICATES_FIRST_ROW_IDS
]
PAYMENT_BATCHES = [odd_rows.TABLES["card_tx"][1::2], odd_rows.TABLES["card_tx"][::2]]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("raw"), odd_rows.TABLES)


@pytest.fixture(scope="module")
def expected(odd_dir):
    return ExpectedResults(odd_dir)


@pytest.fixture(scope="module")
def accounts(spark, odd_dir):
    return materialize(LazyTables(spark, odd_dir)["silver_account"])


@pytest.fixture
def landing(tmp_path_factory):
    return LandingZone(str(tmp_path_factory.mktemp("landing")), files_per_batch=1)


def write_landing_file(landing, table_name, rows):
    pq.write_table(
        make_raw_table(table_name, rows),
        f"{landing.folder}/{rows[0]['row_id']}.parquet",
    )


def crash(*_, **__):
    raise OSError("storage went away")


def test_ingestion_and_flows_recover_from_crash_between_writes(
    accounts, expected, landing, tmp_path, monkeypatch
):
    flows = MonthlyFlows(accounts, str(tmp_path), ids_per_range=4)
    write_landing_file(landing, "trans", TRANSACTION_BATCHES[0])
    flows.follow(landing).awaitTermination()
    write_landing_file(landing, "trans", TRANSACTION_BATCHES[1])
    monkeypatch.setattr(flows.intake.quarantine, "upsert", crash)
    with pytest.raises(StreamingQueryException, match="storage went away"):
        flows.follow(landing).awaitTermination()
    write_landing_file(landing, "trans", TRANSACTION_BATCHES[2])
    flows = MonthlyFlows(accounts, str(tmp_path), ids_per_range=4)
    flows.follow(landing).awaitTermination()

    outcomes_df = flows.intake.outcomes().select("row_id", "trans_id", "outcome")
    assert_same_rows(
        outcomes_df, expected["screened_movements"].select(outcomes_df.columns)
    )
    assert_same_rows(
        flows.intake.accepted.read().drop("delivered"), expected["silver_transaction"]
    )
    monthly_flows_sql = """SELECT account_id AS account_key, strftime(tx_date, '%Y-%m') AS year_month, count(*) AS n_tx,
        sum(amount + signed_amount) / 2 AS credits, sum(amount - signed_amount) / 2 AS debits,
        min(balance_after) AS min_balance, max(is_negative_balance) AS had_overdraft
        FROM silver_transaction GROUP BY ALL"""
    assert_same_rows(flows.read(), expected.query(monthly_flows_sql))


@pytest.fixture
def files_and_rows_read(monkeypatch):
    """Return a function that runs an action and counts the keyed table files it scans and the rows in them."""
    original_scan = KeyedTable._scan
    scanned_files = set()

    def scan_spy(table, folders):
        df = original_scan(table, folders)
        scanned_files.update(urlparse(uri).path for uri in df.inputFiles())
        return df

    def measure_reads(action, *args):
        scanned_files.clear()
        action(*args)
        return len(scanned_files), sum(
            pq.read_metadata(path).num_rows for path in scanned_files
        )

    monkeypatch.setattr(KeyedTable, "_scan", scan_spy)
    return measure_reads


def create_raw_transactions_df(spark, rows):
    return spark.createDataFrame(make_raw_table("trans", rows))


def test_small_batch_read_cost_is_independent_of_history_size(
    spark, tmp_path, files_and_rows_read
):
    accounts_df = spark.range(40).selectExpr(
        "id AS account_id", "DATE '1997-01-01' AS opened_on"
    )

    def create_batch_df(ids):
        rows = [
            odd_rows.make_transaction(
                n, n, "970301", "1", str(n % 25), account_id=n // 25
            )
            for n in ids
        ]
        return create_raw_transactions_df(spark, rows)

    def measure_read_cost(history_size):
        ledger = IncrementalLedger(
            accounts_df,
            f"{tmp_path}/{history_size}",
            ids_per_range=50,
            accounts_per_range=2,
        )
        ledger.merge(create_batch_df(range(1, history_size)), 1)
        return files_and_rows_read(ledger.merge, create_batch_df([0, 1]), 2)

    assert measure_read_cost(history_size=1000) == measure_read_cost(history_size=100)


@pytest.mark.parametrize(
    ("job", "take_in"), [(IncrementalLedger, "merge"), (MonthlyFlows, "update")]
)
def test_correction_read_cost_is_independent_of_account_age(
    spark, tmp_path, files_and_rows_read, job, take_in
):
    accounts_df = spark.range(1).selectExpr(
        "id AS account_id", "DATE '1993-01-01' AS opened_on"
    )

    def make_deposit(row_id, month):
        return odd_rows.make_transaction(
            row_id,
            month,
            f"{month // 12}{month % 12 + 1:02}15",
            "1",
            str(month),
            account_id=0,
        )

    def measure_read_cost(years):
        ingest = getattr(
            job(accounts_df, f"{tmp_path}/{years}", ids_per_range=12), take_in
        )
        ingest(
            create_raw_transactions_df(
                spark,
                [
                    make_deposit(month, month)
                    for month in range(12 * (99 - years), 12 * 99)
                ],
            ),
            1,
        )
        return files_and_rows_read(
            ingest, create_raw_transactions_df(spark, [make_deposit(0, 12 * 98 + 6)]), 2
        )

    assert measure_read_cost(years=6) == measure_read_cost(years=1)


def test_merge_carries_balances_across_inactive_years_and_emptied_months(
    spark, tmp_path
):
    accounts_df = spark.range(1).selectExpr(
        "id AS account_id", "DATE '1993-01-01' AS opened_on"
    )
    # The second batch moves the only 1995 transaction to 1998, so the third must start from the 1993 balance.
    batches = [
        [
            (10, 1, "930510", "5", "5"),
            (11, 2, "950610", "2", "7"),
            (12, 3, "981110", "1", "11"),
        ],
        [(1, 2, "980110", "2", "10")],
        [(13, 4, "970310", "3", "8")],
    ]
    rows_by_batch = [
        [odd_rows.make_transaction(*fields, account_id=0) for fields in batch]
        for batch in batches
    ]
    merged, rebuilt = (
        IncrementalLedger(accounts_df, f"{tmp_path}/{name}")
        for name in ("merged", "rebuilt")
    )
    for batch_id, batch in enumerate(rows_by_batch):
        merged.merge(create_raw_transactions_df(spark, batch), batch_id)
    rebuilt.merge(
        create_raw_transactions_df(
            spark, [row for batch in rows_by_batch for row in batch]
        ),
        0,
    )

    ledger_df = (
        merged.ledger.read()
        .orderBy("tx_seq")
        .select("tx_seq", "trans_id", "balance_chain_ok")
    )
    assert ledger_df.collect() == [(1, 1, 1), (2, 4, 1), (3, 2, 1), (4, 3, 1)]
    assert_same_rows(
        merged.panel_after(2).drop("changed"), rebuilt.panel_after(0).drop("changed")
    )


def test_fraud_monitor_deduplicates_across_restarts(spark, expected, landing, tmp_path):
    for rows in PAYMENT_BATCHES:
        write_landing_file(landing, "card_tx", rows)
        monitor = HourlyFraudMonitor(spark, str(tmp_path))
        for query in monitor.follow(landing):
            query.awaitTermination()
    assert any(tmp_path.glob("progress/hours/state/**/*.sst"))
    hourly_fraud_sql = """SELECT day_index, hour_of_day, count(*) AS transactions, sum(is_fraud)::BIGINT AS fraudes,
        sum(amount) AS montant_total, 1e4 * fraudes / transactions AS fraudes_pour_10000
        FROM silver_card_tx GROUP BY day_index, hour_of_day"""
    assert_same_rows(monitor.hours.read(), expected.query(hourly_fraud_sql))
    expected_invalid = expected.query(
        "SELECT row_id AS row_key FROM screened_payments WHERE outcome = 'F_BAD'"
    )
    assert_same_rows(
        spark.read.parquet(monitor.quarantine_path).select("row_key"), expected_invalid
    )
