"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet: that survives the loss of any executor, lets later steps read only the
columns they need, and gives the planner their true size.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from stageflow.sources import files
from stageflow.sources.parquet import write_with_metrics

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_checkpoint_dir_lock = Lock()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="stageflow-"))
        return sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_scope.get() or _get_checkpoint_dir(spark)}/stageflow-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store this context's intermediate results in a dedicated directory that is deleted on exit.

    DataFrames built inside the context must be written or shown before it exits.
    """
    scratch_dir = scratch_path(spark)
    fs, hadoop_path = files.resolve_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs.delete(hadoop_path, True)


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Checkpoint ``rows`` to Parquet to truncate lineage, then read it back with ``spark`` (default: its own session).

    If given, ``partition_by`` becomes the last column, and filters on it benefit from partition pruning.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark)
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(path, partitionBy=partition_by, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_text(rows: DataFrame) -> DataFrame:
    """Materialize a text-heavy DataFrame with ZSTD, which compresses text much better than the default codec."""
    return materialize(rows, compression="zstd")


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame, collecting its row ``count`` and the given metrics in the same pass."""
    return write_with_metrics(rows, materialize, **metrics)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    rows, metrics = materialize_with_metrics(rows)
    return rows, metrics["count"]
