"""Report jobs that read the raw Parquet tables in `data_dir` without enforcing the quality gate.

Jobs that take an `out_dir` overwrite their previous output there. The default is a new shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.build import train_models
from tallyhouse.plans.bronze.jobs import bronze_load
from tallyhouse.plans.gold.build import profile_gold
from tallyhouse.plans.live import LazyTables
from tallyhouse.plans.quality.gate import evaluate_rules
from tallyhouse.plans.quality.jobs import MUCH_CHECKED, MUCH_COUNTED
from tallyhouse.plans.questions.catalogue import QUESTIONS
from tallyhouse.plans.questions.jobs import SHARED_TABLES
from tallyhouse.plans.reports import dashboard, governance
from tallyhouse.plans.reports.trace import trace_delivery
from tallyhouse.plans.silver.build import store_fix_log
from tallyhouse.plans.silver.jobs import quarantine_rows
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import map_concurrently, run_concurrently
from tallyhouse.sources.lines import parse_lines, read_lines
from tallyhouse.sources.storage import scratch_space


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts across the bronze, silver and gold layers for every source table."""
    with scratch_space(spark):
        return governance.layer_reconciliation(
            LazyTables(spark, data_dir, MUCH_COUNTED)
        )


def data_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Document every gold table and column with its actual data type, key role and size."""
    with scratch_space(spark):
        dictionary_df = governance.data_dictionary(
            profile_gold(LazyTables(spark, data_dir, MUCH_CHECKED))
        )
    return Warehouse(spark, out_dir).write("data_dictionary", dictionary_df)


def platform_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the platform's data volumes, quality results and main risk rates in a single DataFrame."""
    tables = LazyTables(spark, data_dir, MUCH_CHECKED)
    volumes_df, quality_df = run_concurrently(
        spark,
        lambda: governance.volumes_and_rates(tables),
        lambda: evaluate_rules(tables),
    )
    return volumes_df.unionByName(governance.rule_counts(quality_df))


def quarantine_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count rejected rows per rule so that source owners can prioritise fixes."""
    return governance.quarantine_summary(quarantine_rows(spark, data_dir, out_dir))


def source_lineage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the raw lines and report each table's files and row counts with its source's origin and licence."""
    return governance.source_lineage(bronze_load(spark, data_dir, out_dir))


def delivery_record_trace(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the raw lines through to gold and trace each record to its gold row or rejection reason."""
    with scratch_space(spark):
        return trace_delivery(
            Warehouse(spark, out_dir), parse_lines(read_lines(spark, data_dir))
        )


def dashboard_figures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, models: bool = True
) -> DataFrame:
    """Rebuild the tables behind the five dashboard views and return their metrics.

    Model metrics are omitted if `models` is False. Lineage metrics describe the raw tables' underlying files.
    """
    tables = LazyTables(spark, data_dir, [*SHARED_TABLES, "silver_transaction"])
    warehouse = Warehouse(spark, out_dir)
    dashboard_questions = [
        question
        for question in QUESTIONS.values()
        if question.table in dashboard.TABLES_SHOWN
    ]

    def write_lineage() -> None:
        load_log_df = warehouse.write("load_log", governance.raw_files(tables))
        warehouse.write("source_lineage", governance.source_lineage(load_log_df))

    with scratch_space(spark):
        run_concurrently(
            spark,
            write_lineage,
            lambda: train_models(warehouse, tables) if models else None,
            lambda: map_concurrently(
                spark,
                lambda question: warehouse.write(
                    question.table, question.answer(tables)
                ),
                dashboard_questions,
            ),
            lambda: warehouse.write("quality_results", evaluate_rules(tables)),
            lambda: warehouse.write(
                "layer_reconciliation", governance.layer_reconciliation(tables)
            ),
            lambda: store_fix_log(warehouse, tables),
        )
    return warehouse.write(
        "dashboard_figures", dashboard.dashboard_figures(warehouse, models)
    )
