"""Record-level lineage: trace each record in a delivery to its gold row or rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import case_when, literal, named_columns, is_in
from tallyhouse.functions.parsing import parse_double, sanitize_number
from tallyhouse.operators.checks import enforce_constraints
from tallyhouse.operators.repeats import flag_duplicates
from tallyhouse.operators.reshaping import union_all
from tallyhouse.operators.skew import lookup_join
from tallyhouse.plans.bronze.load import SET_ASIDE, load_bronze
from tallyhouse.plans.gold.build import build_gold
from tallyhouse.plans.gold.catalogue import GOLD_TABLES, GoldTable
from tallyhouse.plans.silver.build import build_silver
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import map_concurrently
from tallyhouse.sources.delivery import UNREGISTERED, Delivery
from tallyhouse.sources.registry import ARRIVAL_ORDER_COLUMN, RAW_TABLES, RawTable

_LINEAGE_COLUMNS = ("_source_file AS source_file", "_row_num AS row_num")


def trace_delivery(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Process a delivery through to gold, bypassing the quality gate, then write and return each record's `outcome`.

    The outcome is the first match among MALFORMED, BAD_HEADER (unknown table, or a missing or duplicate column),
    KEY_BAD, KEY_DUP and the cleaning rules. Otherwise it is 'accepted', and `gold_table` and `gold_key` are set.
    Every well-formed record is written to the `admission` directory with its key, source file and row number.
    """
    spark = warehouse.spark
    admission_dir = f"{warehouse.root}/admission"
    load_log = load_bronze(warehouse, delivery)

    def validate_and_stage(table: RawTable) -> DataFrame:
        validated_df = _validate_bronze_records(
            table, warehouse[f"bronze_{table.name}"], load_log
        )
        validated_df.write.parquet(f"{admission_dir}/{table.name}", mode="overwrite")
        return spark.read.schema(validated_df.schema).parquet(
            f"{admission_dir}/{table.name}"
        )

    staged_dfs = dict(
        zip(
            RAW_TABLES,
            map_concurrently(spark, validate_and_stage, RAW_TABLES.values()),
            strict=True,
        )
    )
    target = warehouse.reading(
        lambda name: staged_dfs[name]
        .where("refusal IS NULL")
        .select(RAW_TABLES[name].columns)
    )
    build_silver(target)
    build_gold(target)

    traced_dfs = [
        _resolve_outcomes(gold, staged_dfs[gold.raw], target)
        for gold in GOLD_TABLES.values()
        if gold.raw
    ]
    unparsed_dfs = [
        target[name].selectExpr(
            *_LINEAGE_COLUMNS,
            f"'{outcome}' AS outcome",
            "NULL AS gold_table",
            "NULL AS gold_key",
        )
        for name, outcome in (
            (SET_ASIDE, "MALFORMED"),
            (f"bronze_{UNREGISTERED}", "BAD_HEADER"),
        )
    ]
    columns = (
        "source_file",
        "row_num",
        "get(split(source_file, '/'), 1) AS tbl",
        "outcome",
        "gold_table",
        "gold_key",
    )
    trace_df = target.write(
        "record_trace", union_all([*traced_dfs, *unparsed_dfs]).selectExpr(*columns)
    )
    file_counts_df = trace_df.groupBy("source_file").agg(
        *named_columns(outcomes="count(outcome)", records="count(DISTINCT row_num)")
    )
    completeness_checks = [
        f"rows_in_file = coalesce({column}, 0)" for column in ("outcomes", "records")
    ]
    enforce_constraints(
        "record_trace",
        load_log.join(file_counts_df, "source_file", "left"),
        ["source_file"],
        completeness_checks,
    )
    return trace_df


def _get_business_key(table: RawTable) -> str:
    """Return the column that identifies the table's rows in gold."""
    return "trans_id" if "trans_id" in table.columns else table.key


def _validate_bronze_records(
    table: RawTable, bronze_df: DataFrame, load_log: DataFrame
) -> DataFrame:
    """Return bronze records with typed IDs, lineage columns and a `refusal` code for any failed header or key check."""
    header_check = " AND ".join(
        f"size(filter(header, name -> {is_in('lower(name)', table.names_of(column))})) = 1"
        for column in table.required
    )
    files_df = load_log.where(load_log.tbl == table.name).select(
        "earlier_rows", *named_columns(_source_file="source_file", fits=header_check)
    )
    column_exprs = {
        c: f"bigint({sanitize_number(parse_double(c))})" if table.is_id(c) else c
        for c in table.required
    }
    typed_df = lookup_join(bronze_df, files_df, ["_source_file"], ["_row_num"]).select(
        "fits",
        *named_columns(
            source_file="_source_file",
            row_num="_row_num",
            **{ARRIVAL_ORDER_COLUMN: "earlier_rows + _row_num"},
            **column_exprs,
        ),
    )
    has_key = f"{_get_business_key(table)} IS NOT NULL"
    rejection_codes = {"NOT fits": "BAD_HEADER", f"NOT {has_key}": "KEY_BAD"}
    if table.key != ARRIVAL_ORDER_COLUMN:
        typed_df, rejection_codes["is_repeat"] = (
            flag_duplicates(
                typed_df, [table.key], ARRIVAL_ORDER_COLUMN, f"fits AND {has_key}"
            ),
            "KEY_DUP",
        )
    return typed_df.select(
        *table.columns,
        "source_file",
        "row_num",
        *named_columns(refusal=case_when(rejection_codes)),
    )


def _resolve_outcomes(
    gold: GoldTable, validated_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Resolve outcomes by joining admitted records to the quarantine and gold. Records in neither get no outcome."""
    table = RAW_TABLES[gold.raw]
    records_df = validated_df.select(
        "source_file",
        "row_num",
        "refusal",
        *named_columns(row_key=table.key, key=_get_business_key(table)),
    )
    quarantine_df = warehouse.rejected(table.name).select("row_key", "rule_id")
    screened_df = records_df.where("refusal IS NULL").join(
        quarantine_df, "row_key", "left"
    )
    # Join only accepted records to gold, so heavily duplicated keys cannot skew the join.
    published_df = screened_df.where("rule_id IS NULL").join(
        warehouse[gold.name].select(*named_columns(key=gold.key[0])), "key"
    )

    def select_outcome(
        df: DataFrame, outcome: str, gold_table: str = "NULL", gold_key: str = "NULL"
    ) -> DataFrame:
        return df.select(
            "source_file",
            "row_num",
            *named_columns(outcome=outcome, gold_table=gold_table, gold_key=gold_key),
        )

    return union_all(
        [
            select_outcome(published_df, "'accepted'", literal(gold.name), "key"),
            select_outcome(screened_df.where("rule_id IS NOT NULL"), "rule_id"),
            select_outcome(records_df.where("refusal IS NOT NULL"), "refusal"),
        ]
    )
