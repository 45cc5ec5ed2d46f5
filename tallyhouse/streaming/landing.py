"""Streaming source for raw Parquet files in a landing zone."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.session import setting
from tallyhouse.sources.registry import RAW_TABLES

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class LandingZone(NamedTuple):
    """Input directory and trigger settings for a file stream.

    With an `interval` such as '1 minute', the query keeps running on a processing-time trigger. Without one,
    it processes the available files and stops, and the next run resumes from the checkpoint.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read a raw table as a stream, using its registered schema."""
        reader = spark.readStream.schema(RAW_TABLES[table_name].schema)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, out_dir: str, name: str
    ) -> StreamingQuery:
        """Start a query that checkpoints under `out_dir` and keeps any state off-heap in RocksDB."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with setting(
            spark, "spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER
        ):
            return (
                writer.option("checkpointLocation", f"{out_dir}/progress/{name}")
                .trigger(**trigger)
                .start()
            )
