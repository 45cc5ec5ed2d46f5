"""Reconstruct the order of each account's transactions from their balances.

Neither ids nor arrival order give the order within a day, but each transaction records its
resulting balance. An account starts at 0. Within a day, the next transaction is the one whose
amount best matches the difference between its balance and the running balance, with ties broken by
lowest `trans_id`. Its balance then becomes the running balance, so discrepancies do not propagate.

Regular accounts are sequenced with window functions. Only multi-transaction days, and the first
transaction after each, are ordered in Python. Skewed accounts, too large for one task, are split
at day boundaries into blocks that run in parallel. A block depends on earlier ones only for its
opening balance, which is resolved exactly beforehand. One day of one account is the smallest unit
of work, because each greedy choice depends on all the previous ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.functions.expressions import all_not_null, flag, named_columns
from tallyhouse.functions.measures import to_cents
from tallyhouse.operators.balance_chain import CHAIN_COLUMNS, follow_balances
from tallyhouse.operators.skew import lookup_join
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.storage import TABLE_COMPRESSION, materialize

# Interest is rounded by the bank, which leaves balances off by about 10 cents.
TOLERANCE_CENTS = 15
TASK_ROWS = 100_000

# Approximate limit on the transactions sorted per task, so that they fit in memory.
SORTED_ROWS = 500_000

TRANSACTION_COLUMNS = (
    "trans_id",
    "account_id",
    "tx_date",
    "signed_amount",
    "balance_after",
)

_ACCOUNT_DAY_KEY = ["account_id", "tx_date"]

# Applied to daily rows, never to individual transactions, so the date range bounds the window size.
_ACCOUNT_DATE_WINDOW = "PARTITION BY account_id ORDER BY tx_date"


def sequence_movements(
    movements: DataFrame,
    tolerance_cents: int = TOLERANCE_CENTS,
    task_rows: int = TASK_ROWS,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add `tx_seq`, `balance_chain_ok` and `balance_drift` to a table of typed transactions.

    `movements` must contain the `TRANSACTION_COLUMNS`, all non-null; other columns are passed
    through. Accounts with more than `task_rows` transactions are split. If `movements` is expensive
    to compute, pass a cheap table with similar row counts per `account_id` as `sized_by`, so that
    `movements` is computed only once. Neither `task_rows` nor `sized_by` affects the result.
    """
    counts_df = _count_skewed_accounts(
        movements if sized_by is None else sized_by, task_rows
    )
    is_skewed = "account_id IS NOT NULL"
    total_count, skewed_count = counts_df.selectExpr(
        "coalesce(sum(count), 0)", f"sum(count) FILTER (WHERE {is_skewed})"
    ).first()
    if not skewed_count:
        sequenced_df = _sequence_accounts(_by_account(movements, total_count))
    else:
        transactions_df = (
            movements if sized_by is None else materialize(movements, TABLE_COMPRESSION)
        )
        skewed_ids_df = materialize(counts_df.where(is_skewed).select("account_id"))
        regular_df, skewed_df = (
            lookup_join(
                transactions_df, skewed_ids_df, ["account_id"], ["trans_id"], how
            )
            for how in ("anti", "semi")
        )
        skewed_df = materialize(_with_cents(skewed_df), TABLE_COMPRESSION)
        sequenced_skewed_df = _sequence_in_blocks(
            skewed_df, max(task_rows // 4, 1), skewed_count
        )
        sequenced_df = _sequence_accounts(
            _by_account(regular_df, total_count)
        ).unionByName(sequenced_skewed_df)
    return sequenced_df.selectExpr(
        *(f"`{column}`" for column in movements.columns),
        "tx_seq",
        f"{flag(f'abs(_error) <= {tolerance_cents}')} AS balance_chain_ok",
        "_error / 100D AS balance_drift",
    )


def _count_skewed_accounts(rows: DataFrame, task_rows: int) -> DataFrame:
    """Return the row `count` of each account above `task_rows`, with all other rows totalled under a null id."""
    counts_df = rows.groupBy("account_id").count()
    relabeled_df = counts_df.selectExpr(
        f"if(count > {task_rows}, account_id, NULL) AS account_id", "count"
    )
    return materialize(
        relabeled_df.groupBy("account_id").agg(*named_columns(count="sum(count)"))
    )


def _by_account(movements: DataFrame, size: int) -> DataFrame:
    """Repartition by account into enough partitions for `size` rows, adding the cents columns after the shuffle."""
    min_partitions = size // SORTED_ROWS
    partition_args = (
        [min_partitions]
        if min_partitions > get_shuffle_partitions(movements.sparkSession)
        else []
    )
    return _with_cents(movements.repartition(*partition_args, "account_id"))


def _with_cents(movements: DataFrame) -> DataFrame:
    after_expr = to_cents("balance_after")
    error_expr = (
        "raise_error('a movement lacks its id, account, date, amount or balance')"
    )
    before_expr = f"if({all_not_null(*TRANSACTION_COLUMNS)}, {after_expr} - {to_cents('signed_amount')}, {error_expr})"
    return movements.select("*", *named_columns(_before=before_expr, _after=after_expr))


def _sequence_accounts(rows: DataFrame) -> DataFrame:
    """Sequence whole accounts. A single-transaction day that follows another one needs only the previous row.

    The remaining transactions form runs of consecutive days, each of which is a block with a known opening balance.
    """
    over_clause = "OVER (PARTITION BY account_id ORDER BY tx_date, _before, trans_id)"
    same_day_as_previous = f"tx_date <=> lag(tx_date) {over_clause}"
    continues_run = f"({same_day_as_previous} OR lag(tx_date) {over_clause} = lag(tx_date, 2) {over_clause}) IS TRUE"
    numbered_df = rows.select(
        "*",
        *named_columns(
            _place=f"bigint(row_number() {over_clause})",
            _opening=f"lag(_after, 1, 0L) {over_clause}",
            _continues=continues_run,
            _in_run=f"{continues_run} OR tx_date <=> lead(tx_date) {over_clause}",
        ),
    )
    input_columns = [f"`{column}`" for column in rows.columns]
    run_offset_expr = f"max(if(_continues, NULL, _place - 1)) {over_clause} AS _offset"
    sequenced_df = _walk(
        numbered_df.where("_in_run").selectExpr(
            *input_columns, "_opening", run_offset_expr
        )
    ).drop("_opening", "_offset")
    # The generator prevents column pruning, so both branches need the same shuffle and Spark reuses the exchange.
    single_tx_expr = f"inline(array(struct({', '.join(input_columns)}, _place AS tx_seq, _opening - _before AS _error)))"
    return (
        numbered_df.where("NOT _in_run")
        .selectExpr(single_tx_expr)
        .unionByName(sequenced_df)
    )


def _sequence_in_blocks(rows: DataFrame, block_rows: int, size: int) -> DataFrame:
    chain_df = rows.select(*CHAIN_COLUMNS)
    days_df = _resolve_opening_balances(
        chain_df, _assign_day_blocks(chain_df, block_rows), size
    )
    partitioned_df = _repartition_round_robin(
        rows.drop("_before", "_after").join(days_df, _ACCOUNT_DAY_KEY), "_block", size
    )
    return _walk(_with_cents(partitioned_df)).drop("_offset", "_opening", "_block")


def _repartition_round_robin(rows: DataFrame, index_expr: str, size: int) -> DataFrame:
    """Distribute an account's blocks round-robin over enough partitions for `size` rows, avoiding hash collisions."""
    num_partitions = max(get_shuffle_partitions(rows.sparkSession), size // SORTED_ROWS)
    return rows.repartitionById(
        num_partitions,
        F.expr(f"int(pmod(bigint(hash(account_id)) + {index_expr}, {num_partitions}))"),
    )


def _walk(blocks: DataFrame) -> DataFrame:
    schema = StructType(
        [
            *blocks.schema,
            StructField("tx_seq", LongType()),
            StructField("_error", LongType()),
        ]
    )
    return blocks.sortWithinPartitions(
        *_ACCOUNT_DAY_KEY, "_before", "trans_id"
    ).mapInArrow(follow_balances, schema)


def _assign_day_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Return the count of earlier transactions (`_offset`) and the `_block` index for each account and day."""
    days_df = rows.groupBy(*_ACCOUNT_DAY_KEY).agg(
        *named_columns(
            _offset=f"sum(count(*)) OVER ({_ACCOUNT_DATE_WINDOW}) - count(*)"
        )
    )
    block_expr = f"dense_rank() OVER (PARTITION BY account_id ORDER BY _offset DIV {block_rows}) - 1"
    return materialize(days_df.select("*", *named_columns(_block=block_expr)))


def _resolve_opening_balances(
    rows: DataFrame, days_df: DataFrame, size: int
) -> DataFrame:
    """Add each day's exact `_opening` balance, which is the previous day's closing balance.

    All blocks are first sequenced from an initial guess of 0. Later passes recompute only those whose
    predecessor closed on a different balance. A closing balance rarely depends on the opening one, but
    when it does, the correction must propagate. Each pass therefore lets a task propagate it through four
    times as many blocks as the previous pass, so six years of daily blocks need at most seven passes.
    """
    days_df = days_df.select("*", *named_columns(_opening="0L", closing="bigint(NULL)"))
    blocks_per_group = 1
    while True:
        # A day with a null closing balance is unresolved. Sequence each block group from its first unresolved day.
        group_window = (
            f"PARTITION BY account_id, _block DIV {blocks_per_group} ORDER BY tx_date"
        )
        start_expr = f"first(if(closing IS NULL, struct(_offset, _opening), NULL), true) OVER ({group_window})"
        with_start_df = days_df.select("*", *named_columns(start=start_expr))
        pending_df = with_start_df.where("start IS NOT NULL").select(
            *_ACCOUNT_DAY_KEY, "_block", "start.*"
        )
        sequenced_df = _walk(
            _repartition_round_robin(
                rows.join(pending_df, _ACCOUNT_DAY_KEY),
                f"_block DIV {blocks_per_group}",
                size,
            )
        )
        closing_df = sequenced_df.groupBy(*_ACCOUNT_DAY_KEY).agg(
            *named_columns(new="max_by(_after, tx_seq)")
        )

        # A day stays resolved if it was sequenced together with the previous day, or opened on that day's closing balance.
        prev_closing_expr = (
            f"lag(coalesce(new, closing), 1, 0L) OVER ({_ACCOUNT_DATE_WINDOW})"
        )
        closing_expr = f"if(start._offset < _offset OR _opening = {prev_closing_expr}, coalesce(new, closing), NULL)"
        updated_df = with_start_df.join(closing_df, _ACCOUNT_DAY_KEY, "left")
        days_df = materialize(
            updated_df.select(
                *_ACCOUNT_DAY_KEY,
                "_offset",
                "_block",
                *named_columns(closing=closing_expr, _opening=prev_closing_expr),
            )
        )
        if days_df.where("closing IS NULL").isEmpty():
            return days_df.drop("closing")
        blocks_per_group *= 4
