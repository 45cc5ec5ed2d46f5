"""Write the silver layer: tables, quarantine and fix log.

Tables are built independently: each recomputes the accepted keys of its comparatively small
parent tables from the raw data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import named_columns
from tallyhouse.operators.checks import enforce_constraints
from tallyhouse.operators.ledger import TRANSACTION_COLUMNS, sequence_movements
from tallyhouse.plans.live import LazyTables
from tallyhouse.plans.silver.bank import LEDGER_FIXES, TRANSACTION
from tallyhouse.plans.silver.catalogue import CLEANINGS
from tallyhouse.plans.silver.cleaning import (
    ACCEPTED,
    REJECTED,
    CleaningSpec,
    Fix,
    build_constraints,
)
from tallyhouse.plans.silver.movements import (
    DERIVED_COLUMNS,
    encode_transactions,
    decode_transactions,
)
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import map_concurrently, run_concurrently
from tallyhouse.sources.storage import (
    TABLE_COMPRESSION,
    cached,
    materialize,
    scratch_space,
    create_small_df,
)

LARGEST_FIXES_LIMIT = 14

Result = TypeVar("Result")


def build_silver(warehouse: Warehouse) -> None:
    """Clean all raw tables, overwriting the silver tables, quarantine and fix log.

    Each raw table is validated once for all its outputs. Transactions are written in ledger order, and
    every written table is checked against its primary key and constraints.
    """

    def build_table(spec: CleaningSpec, tables: LazyTables) -> list[tuple]:
        with _materialize_outcomes(spec, tables) as outcomes_df:
            accepted_df = outcomes_df.where(ACCEPTED)
            if spec is TRANSACTION:
                accepted_df = decode_transactions(
                    sequence_movements(encode_transactions(accepted_df, spec.columns)),
                    spec.columns,
                )
            else:
                accepted_df = accepted_df.selectExpr(*spec.columns)
            silver_df, fix_entries, _ = run_concurrently(
                warehouse.spark,
                lambda: warehouse.write(spec.name, accepted_df),
                lambda: _build_fix_log_entries(spec, outcomes_df, spec.fixes),
                lambda: warehouse.write_rejected(
                    spec.raw.name, spec.quarantine(outcomes_df)
                ),
            )
        enforce_constraints(
            spec.name, silver_df, [spec.key], build_constraints(spec.fields)
        )
        return fix_entries + (
            _build_ledger_fix_entries(silver_df) if spec is TRANSACTION else []
        )

    _write_fix_log(warehouse, _for_each_table(warehouse, build_table))


def store_cleaned(warehouse: Warehouse, spec: CleaningSpec) -> DataFrame:
    """Clean a single raw table, write its accepted and quarantined rows, and return the accepted rows."""
    tables = LazyTables(warehouse.spark, warehouse.raw)
    with scratch_space(warehouse.spark):
        # With only two outputs, validating twice is cheaper than caching.
        outcomes_df = _select_outcomes(spec, tables)
        silver_df, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.write(
                spec.name, outcomes_df.where(ACCEPTED).selectExpr(*spec.columns)
            ),
            lambda: warehouse.write_rejected(
                spec.raw.name, spec.quarantine(outcomes_df)
            ),
        )
    return silver_df


def store_quarantine(warehouse: Warehouse) -> DataFrame:
    """Overwrite only the quarantine table and return it."""

    def write_rejected_rows(spec: CleaningSpec, tables: LazyTables) -> None:
        warehouse.write_rejected(spec.raw.name, tables.rejected(spec.raw.name))

    _for_each_table(warehouse, write_rejected_rows)
    return warehouse["quarantine"]


def store_fix_log(warehouse: Warehouse, tables: LazyTables | None = None) -> DataFrame:
    """Overwrite only the fix log and return it. Pass `tables` to reuse their validation results and ledger."""
    spark = warehouse.spark
    get_ledger = LazyTables.ledger if tables else _build_minimal_ledger
    tables = tables or LazyTables(spark, warehouse.raw)

    def count_fixes(spec: CleaningSpec) -> list[tuple]:
        return _build_fix_log_entries(
            spec, _select_outcomes(spec, tables, spec.fixes), spec.fixes
        )

    with scratch_space(spark):
        table_logs, ledger_log = run_concurrently(
            spark,
            lambda: map_concurrently(spark, count_fixes, CLEANINGS.values()),
            lambda: _build_ledger_fix_entries(get_ledger(tables)),
        )
    return _write_fix_log(warehouse, [*table_logs, ledger_log])


def _for_each_table(
    warehouse: Warehouse, action: Callable[[CleaningSpec, LazyTables], Result]
) -> list[Result]:
    tables = LazyTables(warehouse.spark, warehouse.raw)
    with scratch_space(warehouse.spark):
        return map_concurrently(
            warehouse.spark, lambda spec: action(spec, tables), CLEANINGS.values()
        )


def _build_fix_count_exprs(fixes: Sequence[Fix]) -> list[str]:
    return [f"{fix.count_in_row} AS {fix.fix_id}" for fix in fixes]


def _select_outcomes(
    spec: CleaningSpec, tables: LazyTables, fixes: Sequence[Fix] = ()
) -> DataFrame:
    """Project validated rows to the columns the outputs need, dropping the raw values of accepted rows."""
    validated_df = tables.screened(spec.raw.name)
    row_key_expr = f"if({REJECTED}, row_key, NULL) AS row_key"
    return validated_df.selectExpr(
        *spec.columns,
        "rule_id",
        row_key_expr,
        "payload",
        *_build_fix_count_exprs(fixes),
    )


def _materialize_outcomes(
    spec: CleaningSpec, tables: LazyTables
) -> AbstractContextManager[DataFrame]:
    """Materialize the validation outcomes and fix counts once for all outputs.

    Transactions use a scratch table: with a cached input, Spark would rerun the ledger shuffle for each consumer.
    """
    outcomes_df = _select_outcomes(spec, tables, spec.fixes)
    if spec is TRANSACTION:
        return nullcontext(
            materialize(outcomes_df.drop(*DERIVED_COLUMNS), TABLE_COMPRESSION)
        )
    return cached(outcomes_df)


def _build_fix_log_entries(
    spec: CleaningSpec, counts_df: DataFrame, fixes: Sequence[Fix]
) -> list[tuple]:
    if not fixes:
        return []
    (totals,) = counts_df.agg(
        *named_columns(
            **{fix.fix_id: f"coalesce(sum({fix.fix_id}), 0)" for fix in fixes}
        )
    ).collect()
    raw_table = spec.raw
    return [
        (
            raw_table.source.name,
            raw_table.name,
            fix.fix_id,
            fix.description,
            totals[fix.fix_id],
        )
        for fix in fixes
    ]


def _build_minimal_ledger(tables: LazyTables) -> DataFrame:
    """Return IDs, dates and amounts in ledger order. Only candidate duplicates are shuffled before sequencing."""
    raw_df = tables.raw(TRANSACTION.raw.name)
    accepted_df = TRANSACTION.accept(
        raw_df, tables, wide=True, repeats=tables.repeats(TRANSACTION.raw.name)
    )
    return sequence_movements(accepted_df.select(*TRANSACTION_COLUMNS), sized_by=raw_df)


def _build_ledger_fix_entries(ledger_df: DataFrame) -> list[tuple]:
    return _build_fix_log_entries(
        TRANSACTION,
        ledger_df.selectExpr(*_build_fix_count_exprs(LEDGER_FIXES)),
        LEDGER_FIXES,
    )


def _write_fix_log(warehouse: Warehouse, logs: Sequence[Sequence[tuple]]) -> DataFrame:
    entries = sorted(entry for log in logs for entry in log)
    schema = "source string, tbl string, fix_id string, description string, rows_affected bigint"
    log_df = warehouse.write(
        "fix_log", create_small_df(warehouse.spark, entries, schema)
    )
    top_fixes_df = (
        log_df.where("rows_affected > 0")
        .orderBy(F.desc("rows_affected"), "fix_id")
        .limit(LARGEST_FIXES_LIMIT)
    )
    warehouse.write("largest_fixes", top_fixes_df)
    return log_df
