"""Helpers for reading corpus tables and processing their text in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from stageflow.llm.arrays import run_starts
from stageflow.sources import files
from stageflow.sources.parquet import table_path
from stageflow.sources.scratch import materialize, materialize_with_count

CHUNK_BYTES = 1 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Divides evenly into chunks of 1, 2 or 3 MiB.
_DEFAULT_BATCH_BYTES = 6 * CHUNK_BYTES
_ROW_GROUP_BYTES = 128 << 20
_MAX_BROADCAST_KEYS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning it across all cores if it is too small to give each core a row group."""
    path = table_path(folder, name)
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        files.total_bytes(spark, path) < _ROW_GROUP_BYTES
        and len(df.inputFiles()) < num_cores
    ):
        return df.repartition(num_cores)
    return df


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return coalesce(make_valid_utf8(column), lit("")).alias(column)


def select_id_and_text(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only the columns an operator reads, to avoid name collisions with the columns it adds."""
    return documents.select(
        col("doc_id").cast("bigint"), sanitize_text(), *extra_columns
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def text_hash_fraction() -> Column:
    """Hash ``text`` to a number in [0, 1) for deterministic sampling."""
    return pmod(xxhash64("text"), lit(1 << 53)) / (1 << 53)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Materialize and count a narrow key table, and broadcast it if small so that joins avoid shuffling the text."""
    keys = materialize(keys)
    return broadcast(keys) if keys.count() <= _MAX_BROADCAST_KEYS else keys


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``rejected`` on ``doc_id``, preserving all columns. Rows with a null id are kept."""
    rejected_ids = broadcast_if_small(rejected.select("doc_id"))
    return documents.join(
        rejected_ids, documents["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def split_duplicates(
    df: DataFrame, key: str, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is null or occurs at most once in ``keys``, and rows with a duplicate key.

    This lets callers merge duplicates without shuffling the other rows. With no duplicates, ``df`` is scanned only once.
    """
    duplicate_keys, count = materialize_with_count(
        keys.groupBy(key).count().filter("count > 1").select(key)
    )
    if not count:
        return df, df.limit(0)
    duplicate_keys = (
        broadcast(duplicate_keys) if count <= _MAX_BROADCAST_KEYS else duplicate_keys
    )
    join_condition = df[key] == duplicate_keys[key]
    return df.join(duplicate_keys, join_condition, "left_anti"), df.join(
        duplicate_keys, join_condition, "left_semi"
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``max_bytes`` of ``text`` each. A single text is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts = np.flatnonzero(run_starts((np.cumsum(sizes) - sizes) // max_bytes))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` on text rows, setting ``BATCH_BYTES_CONF`` on the session if it is unset.

    Several copies of each batch are held in off-heap executor memory, which is costly at Spark's default batch size.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONF, None) is None:
        conf.set(BATCH_BYTES_CONF, str(_DEFAULT_BATCH_BYTES))
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns a dict of output columns, to each chunk of rows."""

    def process_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, max_bytes):
            yield pa.record_batch(func(chunk))

    return map_batches(df, process_chunks, schema)
