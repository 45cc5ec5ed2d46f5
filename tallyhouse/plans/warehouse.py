"""Parquet-backed warehouse with one directory per layer.

The gold layer uses blue/green publishing through `gold/blue` and `gold/green`. A build writes to the inactive
directory and, once validated, adds a marker such as `gold/published/000007-green`. The highest-numbered marker
identifies the active build, so readers see a consistent set of tables and are unaffected by failed builds.
"""

from __future__ import annotations

from collections.abc import Callable
from copy import copy
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import year_from_key
from tallyhouse.functions.parsing import parse_bigint
from tallyhouse.plans.silver.cleaning import QUARANTINE_SCHEMA
from tallyhouse.plans.tables import DATE_KEYS, Period, Tables, Years
from tallyhouse.sources.delivery import UNREGISTERED
from tallyhouse.sources.registry import RAW_TABLES, read_raw
from tallyhouse.sources.storage import (
    TABLE_COMPRESSION,
    exists,
    list_names,
    generate_unique_path,
    create_small_df,
    write_text,
)

# A table's name prefix determines its layer; logs, results and reports default to 'audit'.
_LAYER_BY_PREFIX = {
    "bronze": "bronze",
    "silver": "silver",
    "quarantine": "silver",
    "dim": "gold",
    "bridge": "gold",
    "fact": "gold",
    "gold": "gold",
    "ml": "models",
    "answer": "analysis",
}

# Storage-only columns that are hidden from readers. Fact tables that grow over time are partitioned by year,
# and bronze tables store malformed records, with their raw text, in a separate partition.
YEAR = "calendar_year"
IS_SET_ASIDE = "is_set_aside"
SET_ASIDE_TEXT = "_set_aside_text"
_PARTITION_COLUMNS = dict.fromkeys(DATE_KEYS, YEAR) | {
    f"bronze_{name}": IS_SET_ASIDE for name in (*RAW_TABLES, UNREGISTERED)
}


def _get_layer(name: str) -> str:
    return _LAYER_BY_PREFIX.get(name.partition("_")[0], "audit")


class Warehouse(Tables):
    """Tables persisted under `root`, which defaults to a new directory in the session's shared storage.

    Raw tables are read from the bronze layer, or from the Parquet tables in `raw_dir` if given.
    `build` is the number of the latest published gold build when the warehouse was opened, or 0 if there was none.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        raw_dir: str | None = None,
        period: Period | None = None,
    ) -> None:
        super().__init__(spark, period)
        self.root = root or generate_unique_path(spark, "warehouse")
        self.build = max(
            (
                int(marker.partition("-")[0])
                for marker in list_names(spark, self._markers)
            ),
            default=0,
        )
        self._read_raw = partial(read_raw, spark, raw_dir) if raw_dir else None
        self._opened: dict[str, DataFrame] = {}

    @property
    def _markers(self) -> str:
        return f"{self.root}/gold/published"

    @property
    def _colour(self) -> str:
        return ("blue", "green")[self.build % 2]

    def _folder(self, layer: str) -> str:
        return (
            f"{self.root}/gold/{self._colour}"
            if layer == "gold"
            else f"{self.root}/{layer}"
        )

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self._folder(_get_layer(name))}/{name}"

    def names(self) -> list[str]:
        """List the stored tables across all layers."""
        layers = dict.fromkeys([*_LAYER_BY_PREFIX.values(), "audit"])
        return [
            name
            for layer in layers
            for name in list_names(self.spark, self._folder(layer))
        ]

    def __contains__(self, name: str) -> bool:
        return exists(self.spark, self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        df = self.with_partitions(name)
        partition_column = _PARTITION_COLUMNS.get(name)
        if partition_column == IS_SET_ASIDE:
            df = df.where(f"{IS_SET_ASIDE} = 0").drop(SET_ASIDE_TEXT)
        return df.drop(partition_column) if partition_column else df

    def with_partitions(self, name: str) -> DataFrame:
        """Return a table as stored, including all partitions and partition columns."""
        path = self.path(name)
        if path not in self._opened:
            if name not in self:
                raise FileNotFoundError(
                    f"{self.root} has no table {name}: run the stage that builds it first"
                )
            self._opened[path] = self._open(name)
        return self._opened[path]

    def _open(self, name: str) -> DataFrame:
        if name != "quarantine":
            return self.spark.read.parquet(self.path(name))
        # Restore the declared column order, since Spark puts the partition column last.
        schema = StructType.fromDDL(QUARANTINE_SCHEMA)
        return (
            self.spark.read.schema(schema).parquet(self.path(name)).select(schema.names)
        )

    def of_years(self, name: str, years: Years | None) -> DataFrame:
        return (
            self.with_partitions(name).where(F.col(YEAR).between(*years)).drop(YEAR)
            if years
            else self[name]
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files."""
        path = self.path(name)
        self._opened.pop(path, None)
        if name in DATE_KEYS:
            # Most queries read only a few months; sorting by date enables Parquet data skipping within a year.
            df = df.withColumn(
                YEAR, F.expr(year_from_key(DATE_KEYS[name]))
            ).sortWithinPartitions(YEAR, DATE_KEYS[name])
        df.write.parquet(
            path,
            mode="overwrite",
            partitionBy=_PARTITION_COLUMNS.get(name),
            compression=TABLE_COMPRESSION,
        )
        if name in _PARTITION_COLUMNS and not any(
            "=" in entry for entry in list_names(self.spark, path)
        ):
            # An empty partitioned write produces no data files, so add an empty file to preserve the schema.
            create_small_df(self.spark, [], df.schema.toDDL()).write.parquet(
                path, mode="append"
            )
        if _get_layer(name) == "models":
            write_text(self.spark, self._stamp(name), [])
        self._opened[path] = self.spark.read.schema(df.schema).parquet(path)
        return self[name]

    def write_rejected(self, name: str, df: DataFrame) -> None:
        """Overwrite the quarantine partition for one raw table."""
        df.drop("tbl").write.parquet(
            f"{self.path('quarantine')}/tbl={RAW_TABLES[name].name}", mode="overwrite"
        )
        self._opened.pop(self.path("quarantine"), None)

    def reading(self, read_raw_table: Callable[[str], DataFrame]) -> Warehouse:
        """Return a copy of this warehouse that loads raw tables by name through `read_raw_table`."""
        clone = copy(self)
        clone._read_raw = read_raw_table
        return clone

    def in_session(self, spark: SparkSession) -> Warehouse:
        """Return a copy of this warehouse bound to another Spark session, at the same gold build."""
        clone = copy(self)
        clone.spark, clone._opened = spark, {}
        return clone

    def next_build(self) -> Warehouse:
        """Return a staging copy of this warehouse that points to the inactive gold directory."""
        staging = copy(self)
        staging.build = Warehouse(self.spark, self.root).build + 1
        return staging

    def publish(self, staging: Warehouse) -> None:
        """Atomically publish all gold tables of a staging warehouse created by `next_build`."""
        write_text(
            self.spark, f"{self._markers}/{staging.build:06}-{staging._colour}", []
        )
        self.build = staging.build

    def is_current(self, name: str) -> bool:
        """Return whether a table exists and, for model tables, was built from the published gold build."""
        return exists(
            self.spark,
            self._stamp(name) if _get_layer(name) == "models" else self.path(name),
        )

    def _stamp(self, name: str) -> str:
        return f"{self.path(name)}/_GOLD_BUILD_{self.build}"

    def rejected(self, name: str) -> DataFrame:
        return self["quarantine"].where(F.col("tbl") == name)

    def raw(self, name: str) -> DataFrame:
        if self._read_raw:
            return self._read_raw(name)
        table = RAW_TABLES[name]
        return self[f"bronze_{name}"].selectExpr(
            *(
                f"{parse_bigint(c)} AS {c}" if table.is_id(c) else c
                for c in table.columns
            )
        )
