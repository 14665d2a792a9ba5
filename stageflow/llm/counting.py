"""Join each document's hashed keys, such as its n-grams, to their corpus-wide counts.

The logical plan is relational: explode documents into keys, aggregate the keys into hash-partitioned count
tables, join those tables to the exploded keys and regroup the counts by document. One Spark row per key would
be many times larger than the text, so rows are packed instead:

* documents are hash-partitioned into blocks of a few megabytes, and each block pre-aggregates its keys, so
  even the hottest key is sent to its partition only once per block;
* the data for each (block, partition) pair is shuffled as a single row of varints;
* the joined counts are returned in request order, without their keys.

Block assignment depends only on ids and texts, so a task retried after executor loss produces the same rows.
Within a partition, whose size does not grow with the corpus, keys are identified by 40 bits of their hash.
About one key in a million therefore collides with another and shares its count; counts are never underestimated.
"""

from collections.abc import Callable, Sequence
from math import ceil
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from stageflow.llm.arrays import (
    group_by_value,
    from_binary,
    sizes_to_offsets,
    run_starts,
    to_binary,
    scatter_group_values,
)
from stageflow.llm.corpus import map_texts

BLOCK_BYTES_CONF = "spark.stageflow.textBlockBytes"
_DEFAULT_BLOCK_BYTES = 4 << 20
_BYTES_PER_ROW = 200
_KEY_BITS = 40
_MIN_PARTITIONS = 32
_MAX_PARTITIONS = 1 << (63 - _KEY_BITS)
_PARTIAL_COUNTS_SCHEMA = (
    "block bigint, table int, partition bigint, keys binary, counts binary"
)
_TOTAL_COUNTS_SCHEMA = "block bigint, table int, partition bigint, counts binary"


class HasKeys(Protocol):
    """An exploded block that holds, for each count table, the 64-bit hash of every key occurrence."""

    keys: Sequence[np.ndarray]


Exploded = TypeVar("Exploded", bound=HasKeys)


def join_counts(
    df: DataFrame,
    explode: Callable[[pa.Table], Exploded],
    finalize: Callable[[Exploded, list[np.ndarray]], dict],
    schema: str,
    corpus: DataFrame | None = None,
) -> DataFrame:
    """Join each exploded block to its key counts and return the columns that ``finalize`` computes from them.

    ``df`` must have ``doc_id``, ``text``, a ``digest`` of the text and any columns that ``explode`` needs. Rows with
    the same id and digest go to the same block. Keys are counted in ``corpus``, which defaults to ``df``.
    """
    is_self_join = corpus is None
    texts = df if is_self_join else df.unionByName(corpus)
    total_bytes = (
        texts.agg(F.sum(octet_length("text").cast("bigint") + _BYTES_PER_ROW)).first()[
            0
        ]
        or 0
    )
    spark = df.sparkSession
    block_bytes = int(spark.conf.get(BLOCK_BYTES_CONF, str(_DEFAULT_BLOCK_BYTES)))
    num_blocks = max(
        ceil(total_bytes / block_bytes), 2 * spark.sparkContext.defaultParallelism
    )
    num_partitions = min(max(num_blocks // 2, _MIN_PARTITIONS), _MAX_PARTITIONS)

    # Blocks from a separate corpus get negative ids: they contribute counts but receive no join results.
    blocks = _assign_blocks(df, num_blocks)
    all_blocks = (
        blocks
        if is_self_join
        else blocks.unionByName(_assign_blocks(corpus, num_blocks, first=-num_blocks))
    )

    def pre_aggregate(block: pa.Table) -> pa.Table:
        block_id = block["block"][0].as_py()
        is_counted = is_self_join or block_id < 0
        keys_by_table = enumerate(explode(_opened(block)).keys)
        return pa.concat_tables(
            _build_partial_counts(
                block_id,
                table_id,
                _to_partitioned_keys(keys, num_partitions),
                is_counted,
            )
            for table_id, keys in keys_by_table
        )

    def finalize_block(block: pa.Table, total_counts: pa.Table) -> pa.Table:
        exploded = explode(_opened(block))
        total_counts = total_counts.sort_by("partition")
        counts = []
        for table_id, keys in enumerate(exploded.keys):
            key_counts, _ = _from_varints(
                total_counts["counts"].filter(
                    total_counts["table"].to_numpy() == table_id
                )
            )
            counts.append(
                scatter_group_values(
                    key_counts,
                    *group_by_value(_to_partitioned_keys(keys, num_partitions)),
                )
            )
        return pa.table(finalize(exploded, counts))

    partial_counts = all_blocks.groupBy("block").applyInArrow(
        pre_aggregate, _PARTIAL_COUNTS_SCHEMA
    )
    total_counts = partial_counts.groupBy("table", "partition").applyInArrow(
        _count_and_join, _TOTAL_COUNTS_SCHEMA
    )
    return (
        blocks.groupBy("block")
        .cogroup(total_counts.groupBy("block"))
        .applyInArrow(finalize_block, schema)
    )


def _assign_blocks(df: DataFrame, num_blocks: int, first: int = 0) -> DataFrame:
    """Assign each row to a ``block`` by hash and compress its text for the shuffle."""
    passthrough_schema = df.drop("text").schema
    passthrough_columns = passthrough_schema.names

    def compress(chunk: pa.RecordBatch) -> dict:
        codec = pa.Codec("zstd")
        texts = chunk["text"].cast(pa.binary()).to_pylist()
        compressed = pa.array(
            [codec.compress(text, asbytes=True) for text in texts], pa.binary()
        )
        return {name: chunk[name] for name in passthrough_columns} | {
            "packed": compressed,
            "size": np.array(list(map(len, texts))),
        }

    compressed = map_texts(
        df,
        compress,
        f"{passthrough_schema.toNullable().toDDL()}, packed binary, size bigint",
    )
    return compressed.withColumn(
        "block", first + pmod(xxhash64("doc_id", "digest"), lit(num_blocks))
    )


def _opened(block: pa.Table) -> pa.Table:
    codec = pa.Codec("zstd")
    compressed = zip(block["packed"].to_pylist(), block["size"].to_pylist())
    texts = pa.array(
        [codec.decompress(data, size, asbytes=True) for data, size in compressed],
        pa.string(),
    )
    return block.drop_columns(["packed", "size"]).append_column("text", texts)


def _to_partitioned_keys(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    """Reduce each key to a partition id in the high bits followed by ``_KEY_BITS`` hash bits."""
    return (keys % np.uint64(num_partitions << _KEY_BITS)).view(np.int64)


def _build_partial_counts(
    block_id: int, table_id: int, partitioned_keys: np.ndarray, is_counted: bool
) -> pa.Table:
    """Return one row per partition with the block's delta-encoded distinct keys and their counts."""
    partitioned_keys, counts = np.unique(partitioned_keys, return_counts=True)
    starts = np.flatnonzero(run_starts(partitioned_keys >> _KEY_BITS))
    deltas = np.diff(partitioned_keys, prepend=0)
    offsets = np.append(starts, len(partitioned_keys))
    deltas[starts] = partitioned_keys[starts] % (1 << _KEY_BITS)
    return pa.table(
        {
            "block": np.full(len(starts), block_id, np.int64),
            "table": np.full(len(starts), table_id, np.int32),
            "partition": partitioned_keys[starts] >> _KEY_BITS,
            "keys": _to_varints(deltas, offsets),
            "counts": _to_varints(counts * is_counted, offsets),
        }
    )


def _count_and_join(cells: pa.Table) -> pa.Table:
    """Sum partial counts into one partition of a count table, and sort-merge join it to each block's keys."""
    deltas, offsets = _from_varints(cells["keys"])
    prefix_sums = sizes_to_offsets(deltas)
    keys = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    sort_indices, key_offsets = group_by_value(keys)
    count_table = np.diff(
        sizes_to_offsets(_from_varints(cells["counts"])[0][sort_indices])[key_offsets]
    )

    joined = scatter_group_values(count_table, sort_indices, key_offsets)
    total_counts = cells.select(["block", "table", "partition"]).append_column(
        "counts", _to_varints(joined, offsets)
    )
    return total_counts.filter(cells["block"].to_numpy() >= 0)


def _to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode rows of non-negative integers as varints: 7 bits per byte, low bits first, with a high continuation bit."""
    max_bytes = max(1, ceil(int(values.max(initial=0)).bit_length() / 7))
    encoded = np.empty((len(values), max_bytes), np.uint8)
    is_used = np.ones((len(values), max_bytes), bool)
    sizes = np.ones(len(values), np.uint8)
    for byte_index in range(max_bytes):
        low_bits = values.astype(np.uint8) & 0x7F
        values = values >> 7
        has_more = values > 0
        encoded[:, byte_index] = low_bits | has_more.view(np.uint8) << 7
        is_used[:, byte_index + 1 : byte_index + 2] = has_more[:, None]
        sizes += has_more
    return to_binary(encoded[is_used], sizes_to_offsets(sizes)[offsets])


def _from_varints(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = from_binary(column)
    ends = np.flatnonzero(data < 0x80)
    sizes = np.diff(ends, prepend=-1)
    values = data[ends].astype(np.int64)
    for offset_from_end in range(1, int(sizes.max(initial=0))):
        pending = np.flatnonzero(sizes > offset_from_end)
        values[pending] = (
            values[pending] << 7 | data[ends[pending] - offset_from_end] & 0x7F
        )
    return values, np.searchsorted(ends, byte_offsets)
