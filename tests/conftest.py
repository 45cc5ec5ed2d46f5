"""Shared fixtures for the Spark session and the sample data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import (
    SHORT_RUN_SETTINGS,
    SINGLE_MACHINE_SETTINGS,
    build_session,
)

pytest.register_assert_rewrite("tests.support")

_FAILURE_INTERVAL_SECONDS = 0.25


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        **SINGLE_MACHINE_SETTINGS,
        **SHORT_RUN_SETTINGS,
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure: Callable[[str, str], None]) -> None:
    """Exercise large-scale code paths on small data: many partitions, no auto-broadcast, many Arrow batches."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")


@pytest.fixture
def losing_machines(
    spark: SparkSession, configure: Callable[[str, str], None]
) -> Iterator[list[int]]:
    """Simulate repeated worker failures that lose all shuffle output, and collect the IDs of retried stages.

    Each failure waits for the jobs affected by the previous one to end, as Spark aborts a stage that keeps failing.
    """
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = jvm_context.env().blockManager().blockManagerId().host()
    stop_event = Event()
    retried_stage_ids = []

    def inject_failures() -> None:
        affected_jobs = set()
        while not stop_event.wait(_FAILURE_INTERVAL_SECONDS):
            if (
                active_jobs := set(tracker.getActiveJobsIds())
            ) and active_jobs.isdisjoint(affected_jobs):
                stage_ids = [
                    stage_id
                    for job in filter(None, map(tracker.getJobInfo, affected_jobs))
                    for stage_id in job.stageIds
                ]
                stages = filter(None, map(tracker.getStageInfo, stage_ids))
                retried_stage_ids.extend(
                    stage.stageId for stage in stages if stage.currentAttemptId
                )
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "lost for a test"
                )
                affected_jobs = active_jobs

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        yield retried_stage_ids
        stop_event.set()
    future.result()


def _sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.1")
