"""Spark session configuration and helpers for running independent jobs concurrently."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

ROWS_PER_TASK = "spark.stageflow.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 200_000
_CONCURRENT_JOBS = 11

_COMPRESSION_FACTOR = "spark.sql.sources.fileCompressionFactor"
_PARQUET_EXPANSION = "8"
_size_estimate_ref_counts: Counter[SparkSession] = Counter()
_size_estimate_lock = Lock()

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Observed write metrics are delivered through this queue, which drops events when full.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Jobs over eleven tables build and compile many small plans; these three settings reduce that overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams accept arbitrarily late data, so their state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("stageflow").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count below which ordered operations are not worth splitting across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))


@contextmanager
def decoded_sizes(spark: SparkSession) -> Iterator[None]:
    """Plan joins using in-memory size estimates, unless the session already sets a file compression factor.

    By default Spark estimates from file size, but a few megabytes of Parquet can hold millions of IDs, which are
    collected on the driver for every broadcast join. The factor is unset when the session's last such context exits.
    """
    with _size_estimate_lock:
        owns_setting = (
            spark in _size_estimate_ref_counts
            or spark.conf.get(_COMPRESSION_FACTOR, None) is None
        )
        if owns_setting:
            _size_estimate_ref_counts[spark] += 1
            spark.conf.set(_COMPRESSION_FACTOR, _PARQUET_EXPANSION)
    try:
        yield
    finally:
        with _size_estimate_lock:
            if owns_setting:
                _size_estimate_ref_counts[spark] -= 1
                if not _size_estimate_ref_counts[spark]:
                    del _size_estimate_ref_counts[spark]
                    spark.conf.unset(_COMPRESSION_FACTOR)


def map_concurrently(
    spark: SparkSession,
    items: Iterable[Item],
    func: Callable[[Item], Result],
    dependencies: Mapping[Item, Iterable[Item]] | None = None,
) -> dict[Item, Result]:
    """Return ``{item: func(item)}``, submitting the Spark jobs for different items concurrently.

    ``dependencies`` maps each item to the earlier items that must finish before it starts.
    """
    futures: dict[Item, Future] = {}

    def run_after_dependencies(item: Item) -> Result:
        for dependency in dependencies[item] if dependencies else ():
            futures[dependency].result()
        return func(item)

    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        for item in items:
            futures[item] = pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_after_dependencies),
                item,
            )
        return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results."""
    return list(map_concurrently(spark, steps, lambda step: step()).values())
