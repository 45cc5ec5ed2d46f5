"""Shared test helpers for building raw tables, writing them as source files, and comparing results."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cross_checks import resolve_dependencies, statements
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.registry import RAW_TABLES
from tallyhouse.sources.storage import create_small_df


class ExpectedResults:
    """Results of the DuckDB reference queries over a directory of raw tables, each materialized once."""

    def __init__(self, data_dir: str | Path) -> None:
        self._connection = duckdb.connect()
        self._built: set[str] = set()
        for path in Path(data_dir).glob("raw_*.parquet"):
            self._connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'"
            )

    def query(self, sql: str) -> pa.Table:
        """Run `sql` against the raw and reference tables, materializing its dependencies first."""
        for name in resolve_dependencies(sql):
            if name not in self._built:
                self._connection.execute(f"CREATE TABLE {name} AS {statements()[name]}")
                self._built.add(name)
        return self._connection.sql(sql).to_arrow_table()

    def __getitem__(self, name: str) -> pa.Table:
        return self.query(f"SELECT * FROM {name}")


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    tables = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    assert tables[0].schema.types == tables[1].schema.types
    exact_cols = [
        field.name for field in tables[0].schema if not pa.types.is_floating(field.type)
    ]
    float_cols = [name for name in tables[0].column_names if name not in exact_cols]
    order = [
        (name, "ascending")
        for name in exact_cols + float_cols
        if not pa.types.is_nested(tables[0][name].type)
    ]
    left, right = (table.sort_by(order) for table in tables)
    assert left.select(exact_cols).to_pylist() == right.select(exact_cols).to_pylist()
    for name in float_cols:
        assert (
            left[name].is_null().to_pylist() == right[name].is_null().to_pylist()
        ), name
        np.testing.assert_allclose(
            left[name].to_numpy(),
            right[name].to_numpy(),
            rtol=1e-9,
            atol=1e-12,
            err_msg=name,
        )


def read_stored_table(warehouse: Warehouse, name: str) -> pa.Table:
    """Read a warehouse table directly from its Parquet files, bypassing Spark."""
    return pq.read_table(warehouse.path(name))


def evaluate(
    spark: SparkSession, sql: str, values: Iterable, value_type: str = "string"
) -> list:
    """Evaluate a SQL expression for each of `values`, exposed as column `x`."""
    return [
        row[0]
        for row in create_small_df(spark, [(v,) for v in values], f"x {value_type}")
        .selectExpr(sql)
        .collect()
    ]


def make_raw_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of the named raw table; missing fields are null."""
    table = RAW_TABLES[name]
    schema = pa.schema(
        [
            (column, pa.int64() if table.is_id(column) else pa.string())
            for column in table.columns
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_raw_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all eleven raw tables to `data_dir`; any missing from `tables` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in RAW_TABLES:
        pq.write_table(
            make_raw_table(name, tables.get(name, [])), data_dir / f"raw_{name}.parquet"
        )
    return str(data_dir)


def read_raw_rows(data_dir: str, name: str) -> list[dict]:
    """Read a raw table as a list of dicts."""
    return pq.read_table(f"{data_dir}/raw_{name}.parquet").to_pylist()


def write_source_file(source_dir: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Write a raw table as a single CSV file, using its source's delimiter and header names."""
    table = RAW_TABLES[name]
    table_dir = source_dir / table.source.name / name
    table_dir.mkdir(parents=True, exist_ok=True)
    with open(table_dir / f"{name}.csv", "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, delimiter=table.source.separator, lineterminator="\n")
        writer.writerow(
            table.header_names.get(column, column) for column in table.columns
        )
        writer.writerows([row.get(column) for column in table.columns] for row in rows)


def write_source_files(data_dir: str, source_dir: Path) -> str:
    """Write every raw table in `data_dir` as a source file under `source_dir`."""
    for name in RAW_TABLES:
        write_source_file(source_dir, name, read_raw_rows(data_dir, name))
    return str(source_dir)
