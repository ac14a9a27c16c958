"""Shared pytest fixtures for the Spark session and input data directories."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby
from pathlib import Path
from threading import Event

import pytest

from tests.awkward_tables import write_edge_case_tables
from tracklake.session import build_session
from tracklake.sources import scratch
from tracklake.sources.catalog import Catalog


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tracklake tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and AQE partition coalescing so small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def losing_workers(spark, configure, as_if_large):
    """Simulate worker loss once per job, after its first tasks start, so later tasks read recomputed shuffle files."""
    configure(
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism + 5)}
    )
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    finished = Event()
    scheduler = context.dagScheduler()
    host = context.env().blockManager().blockManagerId().host()
    seen_stage_ids = set()

    def poll_running_jobs():
        while not finished.wait(0.02):
            for stage in map(
                tracker.getStageInfo, set(tracker.getActiveStageIds()) - seen_stage_ids
            ):
                if (
                    stage
                    and stage.currentAttemptId == 0
                    and stage.numActiveTasks + stage.numCompletedTasks
                ):
                    seen_stage_ids.add(stage.stageId)
                    yield scheduler.numTotalJobs()

    def inject_worker_failures():
        for _ in groupby(poll_running_jobs()):
            scheduler.workerRemoved("worker", host, "lost on purpose")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_failures)
        yield
        finished.set()
        future.result()
    assert any(
        stage.currentAttemptId
        for stage in map(tracker.getStageInfo, seen_stage_ids)
        if stage
    ), "nothing was retried"


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


@pytest.fixture
def stored_frames(monkeypatch):
    """Capture the schema and physical plan of each DataFrame written as an intermediate table during a test."""
    captured, original_store = [], scratch._store

    def store_spy(df, *args):
        captured.append((df.schema, df._jdf.queryExecution().executedPlan().toString()))
        return original_store(df, *args)

    monkeypatch.setattr(scratch, "_store", store_spy)
    return captured


@pytest.fixture
def catalog(spark):
    return Catalog.scratch(spark)


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(medium_dir, tmp_path_factory):
    target_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(medium_dir, str(target_dir))
    return str(target_dir)
