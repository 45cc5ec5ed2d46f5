"""Ingestion jobs for source files provided as a table of text lines in `data_dir`.

Jobs that take an `out_dir` overwrite their previous output there. It defaults to a new shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.bronze.load import conforming_records, load_bronze
from tallyhouse.plans.bronze.manifest import store_manifest
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.lines import (
    fingerprint_lines,
    split_headers_and_records,
    parse_lines,
    read_lines,
)
from tallyhouse.sources.storage import scratch_space


def source_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a manifest with the size, row count and SHA-256 checksum of each source file."""
    return store_manifest(
        Warehouse(spark, out_dir), fingerprint_lines(read_lines(spark, data_dir))
    )


def bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text fields of each record that conforms to its header, numbered in file order."""
    headers, records = split_headers_and_records(read_lines(spark, data_dir))
    return conforming_records(records, headers).select(
        "source_file", "row_num", "field_values"
    )


def bronze_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the source files into bronze tables and return each file's metadata and total and loaded row counts."""
    with scratch_space(spark):
        load_log_df = load_bronze(
            Warehouse(spark, out_dir), parse_lines(read_lines(spark, data_dir))
        )
    return load_log_df.select(
        "source_file",
        "source",
        "tbl",
        "column_names",
        "rows_in_file",
        "rows_loaded",
        "sha256",
    )
