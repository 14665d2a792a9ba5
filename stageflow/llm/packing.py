"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Spark builds a histogram of piece lengths, ``complements`` turns it into packing patterns, and each piece is
assigned a slot by its rank among pieces of the same length. The packing is therefore global, although only
the histogram (at most ``capacity`` rows) is collected to the driver.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    crc32,
    expr,
    sort_array,
    struct,
    when,
)

from stageflow.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_binary,
)
from stageflow.llm.complements import Pattern, plan_patterns
from stageflow.llm.corpus import (
    CHUNK_BYTES,
    select_id_and_text,
    map_batches,
    chunk_batches,
    read_table,
)
from stageflow.llm.tokens import Encoder, read_tokenizer
from stageflow.operators.ordered import with_row_number
from stageflow.sources.dataset import create_summary_df
from stageflow.sources.scratch import materialize

CAPACITY = 1024
END_OF_DOCUMENT = 2


def split_into_pieces(
    documents: DataFrame,
    capacity: int = CAPACITY,
    eod_id: int = END_OF_DOCUMENT,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``eod_id`` and split the ids into as few pieces as ``capacity`` allows.

    Only the first ``piece`` can be shorter than ``capacity``. ``start`` is a piece's token offset in the document,
    and ``ids`` holds its ``length`` token ids as little-endian uint32. Null or empty text yields one piece with just
    ``eod_id``. Rows are split independently, even if their ids are null or duplicated; other columns are ignored.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in chunk_batches(batches, 2 * CHUNK_BYTES):
            encoder = encoder or Encoder(tokenizer_json)
            ids, offsets = encoder.ids(chunk["text"])
            ids = np.insert(ids, offsets[1:], eod_id).astype("<u4")
            sizes = np.diff(offsets) + 1
            piece_counts = -(-sizes // capacity)
            doc_idx = offsets_to_row_indices(sizes_to_offsets(piece_counts))
            piece_idx = concat_ranges(0, piece_counts)
            ends = sizes[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            lengths = np.minimum(ends, capacity)
            columns = {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
            }
            columns |= {
                "start": ends - lengths,
                "length": lengths,
                "ids": to_binary(ids, sizes_to_offsets(lengths)),
            }
            yield pa.record_batch(columns)

    return map_batches(
        select_id_and_text(documents),
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each ``(doc_id, piece, length)`` row a 0-based ``sequence_id`` and a contiguous ``offset`` within it.

    Pieces of equal length are assigned in id order, so the result does not depend on partitioning. Duplicate
    rows each get their own slot, and empty input yields no sequences. Existing ``sequence_id`` and ``offset``
    columns are replaced; others are preserved. Raises ValueError if a length is null or outside 1 to ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    keyed_pieces = materialize(
        pieces.select("length", "doc_id", "piece", struct("*").alias("row"))
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(keyed_pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have a length from 1 to {capacity}"
        )

    # Safe to broadcast: one row per length, with slots bounded by the plan, whose size depends only on the capacity.
    slots = broadcast(
        _build_slot_ranges(pieces.sparkSession, plan_patterns(length_counts, capacity))
    )
    ranked = with_row_number(
        keyed_pieces, ["length"], ["doc_id", "piece"], "rank", after=-1
    ).join(slots, "length")
    return ranked.withColumn(
        "slot", expr("element_at(filter(slots, slot -> slot.rank <= rank), -1)")
    ).selectExpr(
        "row.*",
        "slot.sequence_id + (rank - slot.rank) DIV slot.repeats AS sequence_id",
        "slot.offset + (rank - slot.rank) % slot.repeats * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each piece's sequence and offset, with a CRC32 checksum in place of its token ids."""
    return pack_pieces(
        split_into_pieces(documents).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def run_packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest for packing all documents into 1024-token sequences."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def _build_slot_ranges(spark: SparkSession, plan: Mapping[Pattern, int]) -> DataFrame:
    """Map each piece length to the rank ranges that fill ``repeats`` adjacent slots in consecutive sequences."""
    slots = defaultdict(list)
    next_rank = defaultdict(int)
    sequence_id = 0
    for pattern, num_sequences in sorted(plan.items()):
        offset = 0
        for length in sorted(set(pattern), reverse=True):
            repeats = pattern.count(length)
            slots[length].append((next_rank[length], sequence_id, offset, repeats))
            next_rank[length] += repeats * num_sequences
            offset += repeats * length
        sequence_id += num_sequences
    schema = "length bigint, slots array<struct<rank: bigint, sequence_id: bigint, offset: bigint, repeats: bigint>>"
    return create_summary_df(spark, slots.items(), schema)
