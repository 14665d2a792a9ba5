"""Parquet helpers for compressed writes, write metrics and export completeness checks."""

from collections.abc import Callable, Sequence
from time import monotonic, sleep

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from stageflow.sources import files

OBSERVATION_SECONDS = 10


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def write_with_metrics(
    rows: DataFrame, write: Callable[[DataFrame], DataFrame], **metrics: Column
) -> tuple[DataFrame, dict]:
    """Call ``write``, which must return the written data, and collect the row ``count`` and any extra metrics.

    Metrics are observed during the write and delivered as a listener event, which a busy session may drop. If they
    do not arrive within ``OBSERVATION_SECONDS``, they are recomputed from the written data.
    """
    observation = Observation()
    aggregates = [
        expr("count(*) AS count"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ]
    written_df = write(rows.observe(observation, *aggregates))
    metrics_future = observation._jo.future()
    deadline = monotonic() + OBSERVATION_SECONDS
    while monotonic() < deadline:
        if metrics_future.isCompleted():
            return written_df, observation.get
        sleep(0.005)
    return written_df, written_df.agg(*aggregates).first().asDict()


def write_parquet(rows: DataFrame, path: str) -> int:
    """Write a ZSTD-compressed Parquet table and return its row count. Fails if the path already exists."""

    def write(observed_df: DataFrame) -> DataFrame:
        observed_df.write.parquet(path, compression="zstd")
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    return write_with_metrics(rows, write)[1]["count"]


def is_export_complete(spark: SparkSession, paths: Sequence[str]) -> bool:
    """Return whether every table in an export (a directory or a single file) exists and is fully written.

    If any directory has a ``_SUCCESS`` marker, all directories must have one. Many writers omit markers, in which
    case directories must have no in-progress writes and every data file must end with a Parquet footer.
    """
    folders = [path for path in paths if not files.is_file(spark, path)]
    has_marker = [files.exists(spark, f"{folder}/_SUCCESS") for folder in folders]
    is_complete = (
        has_marker
        if any(has_marker)
        else (_has_complete_files(spark, folder) for folder in folders)
    )
    return all(is_complete) and all(
        _has_footer(spark, path) for path in paths if path not in folders
    )


def _has_complete_files(spark: SparkSession, path: str) -> bool:
    if files.is_file(spark, path):
        return _has_footer(spark, path)
    names = files.list_names(spark, path) if files.exists(spark, path) else []
    parts = [f"{path}/{name}" for name in names if not name.startswith(("_", "."))]
    return (
        bool(parts)
        and "_temporary" not in names
        and all(_has_complete_files(spark, part) for part in parts)
    )


def _has_footer(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = files.resolve_path(spark, path)
    file_size = fs.getFileStatus(hadoop_path).getLen()
    if file_size < 12:
        return False
    stream = fs.open(hadoop_path)
    try:
        stream.seek(file_size - 4)
        return bytes(stream.readAllBytes()) == b"PAR1"
    finally:
        stream.close()
