"""Utilities for intermediate tables and small files on storage shared by all executors.

Lineage is truncated by writing Parquet under the directory configured in
`spark.checkpoint.dir`, so intermediate results survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from contextvars import ContextVar
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.session import setting

# Compression codec for large or long-lived tables.
TABLE_COMPRESSION = "zstd"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyhouse-")
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def generate_unique_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/tallyhouse-{label}-{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@contextmanager
def _create_scratch_space(spark: SparkSession) -> Iterator[None]:
    scratch_dir = generate_unique_path(spark, "scratch")
    token = _scratch_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        filesystem, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
        filesystem.delete(hadoop_path, True)


def scratch_space(spark: SparkSession) -> AbstractContextManager[None]:
    """Use a new scratch directory for tables materialized inside the block, and delete it on exit.

    Nested blocks reuse the outer directory, since other threads may still be reading the same tables.
    """
    return nullcontext() if _scratch_folder.get() else _create_scratch_space(spark)


def _store(
    rows: DataFrame, scratch: str | None, compression: str | None = None
) -> DataFrame:
    spark = rows.sparkSession
    path = (
        f"{scratch}/{uuid.uuid4().hex}"
        if scratch
        else generate_unique_path(spark, "scratch")
    )
    rows.write.parquet(path, compression=compression)
    if not scratch:
        filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
        filesystem.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to shared storage and return a DataFrame backed by the written files.

    Downstream plans get accurate size statistics, so Spark broadcasts the result only when it is small. The files
    are kept until the enclosing `scratch_space` or `materialize_with_cleanup` exits, or else until application exit.
    """
    return _store(rows, _scratch_folder.get(), compression)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate tables it materialized.

    During the call, Spark removes shuffle files as each step finishes instead of waiting for garbage collection.
    """
    outer_scratch_dir = _scratch_folder.get()
    with _create_scratch_space(spark), setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        return _store(build(), outer_scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` and unpersist on exit. Lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, using Arrow to avoid Python worker tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it doesn't exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, chunks: Iterable[str]) -> None:
    """Stream text chunks to a UTF-8 file, overwriting any existing file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        chunk_iter = iter(chunks)
        while batch := list(islice(chunk_iter, 1000)):
            stream.write("".join(batch).encode())
    finally:
        stream.close()
