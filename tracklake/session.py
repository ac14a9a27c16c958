"""Spark session setup for CLI jobs, and helpers for working with a shared session."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Executor, Future
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits skewed join partitions and checks runtime sizes before broadcasting.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The new-artist queue keeps state per artist, so use RocksDB to store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Refreshes and iterative graph jobs exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With one session per application, artifact isolation only forces Spark to recompile those classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "tracklake", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master, memory, metastore and shared directory come from the cluster config."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring the previous value on exit."""
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def submit[Result](
    pool: Executor, spark: SparkSession, func: Callable[..., Result], *args: object
) -> Future[Result]:
    """Submit ``func`` to the pool with its own copy of the caller's job group, tags and other local properties."""
    return pool.submit(inheritable_thread_target(spark)(func), *args)
