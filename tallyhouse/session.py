"""Spark session setup and helpers for running jobs concurrently."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # One account may hold a third of all transactions: split skewed join partitions even if it adds a shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run reuses a few query plans across hundreds of jobs: cache the generated code and keep plan strings short.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    # Tables have few partitions, so a task can write them concurrently instead of sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Skip compression: validated rows are cached only until their outputs are written.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# Tasks on a single machine are short, and would otherwise spend much of their time zeroing large memory pages,
# recompiling the same code and running garbage collection.
SINGLE_MACHINE_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}

# A run of a few minutes ends before the JVM's optimising JIT compiler pays off. These settings slow down longer runs.
SHORT_RUN_SETTINGS = {
    "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseTransparentHugePages"
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same SparkContext and settings, but its own temporary views."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 12,
) -> list[Result]:
    """Apply `action` to each item using up to `at_once` threads, and return the results in input order.

    This lets independent Spark jobs share the cluster instead of waiting on each other's straggler tasks.
    The first failure is raised after running actions finish; pending actions are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers=at_once)
    try:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(action),
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(
        spark, lambda action: action(), actions, at_once=len(actions)
    )
