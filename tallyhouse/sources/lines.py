"""Parse deliveries from a table of text lines: `row_id` (order within the file), `file_path` and `line_text`."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import named_columns, evaluate_once
from tallyhouse.functions.parsing import split_delimited_line
from tallyhouse.operators.ordering import with_rank
from tallyhouse.sources.delivery import (
    UNREGISTERED,
    Delivery,
    has_text,
    strip_carriage_return,
)
from tallyhouse.sources.registry import DEFAULT_SEPARATOR, RAW_TABLES, SOURCES
from tallyhouse.sources.storage import materialize

LINE_SCHEMA = "row_id bigint, file_path string, line_text string"

# Lines are concatenated into chunks spanning 2**14 row ids. Ids are unique, so this bounds the chunk size.
_CHUNK_BITS = 14


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `raw_line.parquet` from `data_dir`."""
    return spark.read.schema(LINE_SCHEMA).parquet(f"{data_dir}/raw_line.parquet")


def _split_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-empty lines into `source_file`, `row_num` (0 for the header), `text` and `field_values`.

    `field_values` is null for lines with malformed quoting. One file may hold most of the lines, so
    they are numbered by range partition rather than with a per-file window to avoid skew.
    """
    non_empty_df = lines_df.where(has_text("line_text")).select(
        "file_path", "row_id", *named_columns(text=strip_carriage_return("line_text"))
    )
    when_clauses = " ".join(
        f"WHEN startswith(file_path, '{source.name}/') THEN {split_delimited_line('text', source.separator)}"
        for source in SOURCES
        if source.separator != DEFAULT_SEPARATOR
    )
    fields_expr = f"CASE {when_clauses} ELSE {split_delimited_line('text', DEFAULT_SEPARATOR)} END"
    return with_rank(non_empty_df, ["row_id"], by=["file_path"]).select(
        "text",
        "out_of",
        *named_columns(
            source_file="file_path",
            row_num="rank - 1",
            field_values=evaluate_once(fields_expr),
        ),
    )


def split_headers_and_records(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the headers (`source_file`, `header`, `rows_in_file`) and the data records as separate DataFrames."""
    parsed_df = _split_lines(lines_df)
    headers_df = parsed_df.where("row_num = 0").select(
        "source_file", *named_columns(header="field_values", rows_in_file="out_of - 1")
    )
    return materialize(headers_df), parsed_df.where("row_num > 0").drop("out_of")


def parse_lines(lines_df: DataFrame) -> Delivery:
    """Parse a table of lines into a `Delivery`, using the second segment of each file path as the table name."""
    headers_df, records_df = split_headers_and_records(lines_df)
    files_df = fingerprint_lines(lines_df).withColumnRenamed("file_path", "source_file")
    table_filters = {
        name: f"split_part(source_file, '/', 2) = '{name}'" for name in RAW_TABLES
    }
    table_filters[UNREGISTERED] = f"NOT ({' OR '.join(table_filters.values())})"
    records_by_table = {
        name: records_df.where(condition) for name, condition in table_filters.items()
    }
    return Delivery(files_df.join(headers_df, "source_file", "left"), records_by_table)


def fingerprint_lines(lines_df: DataFrame) -> DataFrame:
    """Compute `source`, `tbl`, `n_bytes`, `n_lines` and `sha256` per `file_path`, using LF-terminated lines.

    SHA-256 must process a file's bytes sequentially. Lines are therefore sorted and concatenated into
    chunks in parallel, and only the hashing step streams through each file's chunks, in constant memory.
    """
    sorted_lines_expr = (
        "sort_array(collect_list(struct(row_id, coalesce(line_text, '') AS text))).text"
    )
    chunks_df = lines_df.groupBy(
        "file_path", *named_columns(piece=f"shiftright(row_id, {_CHUNK_BITS})")
    ).agg(
        *named_columns(
            n_lines="count(*)",
            content=rf"binary(concat(array_join({sorted_lines_expr}, '\n'), '\n'))",
        )
    )
    return (
        chunks_df.repartition("file_path")
        .sortWithinPartitions("file_path", "piece")
        .mapInArrow(
            _hash_chunks,
            "file_path string, n_bytes bigint, n_lines bigint, sha256 string",
        )
        .select(
            "*",
            *named_columns(
                source="get(split(file_path, '/'), 0)",
                tbl="get(split(file_path, '/'), 1)",
            ),
        )
    )


def _hash_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for path, file_chunks in groupby(chunks, itemgetter("file_path")):
        digest, n_bytes, n_lines = hashlib.sha256(), 0, 0
        for chunk in file_chunks:
            digest.update(chunk["content"])
            n_bytes = n_bytes + len(chunk["content"])
            n_lines = n_lines + chunk["n_lines"]
        fingerprint = {
            "file_path": path,
            "n_bytes": n_bytes,
            "n_lines": n_lines,
            "sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([fingerprint])
