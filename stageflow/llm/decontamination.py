"""Detect benchmark contamination in documents, including items with reordered sentences or changed words.

Every tile (matched span) starts with a seed: an n-gram of ``min_match`` words shared by a document and an item.
A single scan with a size-bounded Bloom filter reduces each document to the words in candidate seeds. These are
joined to the item seeds, and pairs with enough overlap are verified by greedy string tiling. The benchmark is
never explicitly broadcast, so it can be any size, and document text is never shuffled.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_distinct, expr, when, xxhash64

from stageflow.llm.arrays import concat_ranges, to_binary, to_list_array
from stageflow.llm.corpus import (
    select_id_and_text,
    map_texts,
    read_table,
    sanitize_text,
    without,
)
from stageflow.llm.tiling import greedy_string_tiling
from stageflow.llm.words import tokenize_alphanumeric, rolling_hashes
from stageflow.operators.joins import lookup_join
from stageflow.sources.scratch import materialize

_MAX_FILTER_WORDS = 1 << 22
_FILTER_WORDS_PER_SEED = 16
_TEMPLATE_ITEM_THRESHOLD = 16
_ITEMS_SCHEMA = "item_id bigint, item bigint, item_words int, seed_words int, tokens binary, seeds array<bigint>"
_EXCERPTS_SCHEMA = "doc_id bigint, seeds array<bigint>, excerpt binary, spans binary"
_TILES_SCHEMA = "array<struct<item_word: int, words: int, start: int, end: int>>"
_TILE_TYPE = pa.list_(
    pa.struct([(name, pa.int32()) for name in ("item_word", "words", "start", "end")])
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 5,
    min_coverage: float = 0.5,
    min_item_words: int = 4,
) -> DataFrame:
    """Return one row per document-item pair whose ``tiles`` cover at least ``min_coverage`` of the item's words.

    Words are lowercased alphanumeric tokens. A tile is a sequence of at least ``min_match`` words found in both
    texts. It records its first ``item_word``, its length in ``words``, and its ``start`` and ``end`` code point
    offsets in the document. Items shorter than ``min_match`` must match in full, and items shorter than
    ``min_item_words`` are skipped as common phrases. Ties between tiles are broken by earliest position.

    Null text and text without words never match, in either input. Duplicate rows count once, null ids are
    passed through, and other columns are ignored.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "the shortest match must be at least 1, and the coverage above 0 and at most 1"
        )
    items = materialize(
        _prepare_benchmark_items(benchmark, min_match).filter(
            col("item_words") >= max(1, min_item_words)
        )
    )
    excerpts = _extract_excerpts(select_id_and_text(documents), items)
    excerpts = materialize(
        excerpts.withColumn("text_id", xxhash64("doc_id", "excerpt", "spans"))
    )
    pairs = _find_candidate_pairs(excerpts, items, min_coverage)
    pairs = lookup_join(
        pairs,
        items.select("item", "item_id", "item_words", "seed_words", "tokens"),
        "item",
        "inner",
    )
    pairs = lookup_join(pairs, excerpts.drop("seeds").distinct(), "text_id", "inner")
    tiled_pairs = pairs.mapInArrow(
        _tile_pairs,
        f"doc_id bigint, item_id bigint, item_words int, tiles {_TILES_SCHEMA}",
    )
    coverage = expr(
        "aggregate(tiles, 0, (words, tile) -> words + tile.words) / item_words"
    )
    return tiled_pairs.withColumn("coverage", coverage).filter(
        col("coverage") >= min_coverage
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop documents whose id is flagged by ``find_contamination``, preserving all columns."""
    return without(documents, find_contamination(documents, benchmark, **options))


def run_benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents containing at least half of a benchmark item, with the item and the matching spans."""
    return find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Return deduplicated items, keyed by ``item``, with their word hashes and seeds in text order."""

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        words = tokenize_alphanumeric(batch["text"])
        hashes = words.hashes()
        lengths = np.diff(words.offsets)
        seed_words = np.minimum(lengths, min_match)
        seed_size_per_word = np.repeat(seed_words, lengths)
        seeds = np.zeros_like(hashes)
        for size in np.unique(seed_size_per_word):
            seeds = np.where(
                seed_size_per_word == size, rolling_hashes(hashes, size), seeds
            )
        starts = np.flatnonzero(words.remaining() >= seed_size_per_word)
        return {
            "item_id": batch["item_id"],
            "item": batch["item"],
            "item_words": lengths.astype(np.int32),
            "seed_words": seed_words.astype(np.int32),
            "tokens": to_binary(hashes, words.offsets),
            "seeds": to_list_array(
                seeds[starts].view(np.int64), np.searchsorted(starts, words.offsets)
            ),
        }

    distinct_items = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text()
    ).distinct()
    return map_texts(
        distinct_items.withColumn("item", xxhash64("item_id", "text")),
        tokenize_batch,
        _ITEMS_SCHEMA,
    )


def _build_seed_bloom_filter(items: DataFrame) -> tuple[np.ndarray, Sequence[int]]:
    """Return a seed Bloom filter (two bits in one 64-bit word per seed, at most 32 MB) and the distinct seed sizes."""
    seed_count, seed_sizes = items.agg(
        F.sum(F.size("seeds")), collect_set("seed_words")
    ).first()
    filter_size = min(
        1 << (_FILTER_WORDS_PER_SEED * (seed_count or 0)).bit_length(),
        _MAX_FILTER_WORDS,
    )
    mask_expr = "shiftleft(1L, int(shiftrightunsigned(seed, 58))) | shiftleft(1L, int(shiftrightunsigned(seed, 52) & 63))"
    grouped_seeds = items.selectExpr("explode(seeds) AS seed").groupBy(
        expr(f"seed & {filter_size - 1} AS place")
    )
    bitmasks = grouped_seeds.agg(expr(f"bit_or({mask_expr}) AS bits")).toArrow()
    bloom_filter = np.zeros(filter_size, np.int64)
    bloom_filter[bitmasks["place"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bloom_filter.view(np.uint64), seed_sizes


def _extract_excerpts(documents: DataFrame, items: DataFrame) -> DataFrame:
    """For documents with candidate ``seeds``, return the hashes and ``spans`` of the words those seeds cover.

    The word after each covered range is kept as a sentinel hash of 0, so tiles cannot cross omitted text.
    """
    bloom_filter, seed_sizes = _build_seed_bloom_filter(items)
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(bloom_filter)

    def scan_batch(batch: pa.RecordBatch) -> dict:
        bloom = broadcast_filter.value
        words = tokenize_alphanumeric(batch["text"])
        hashes = words.hashes()
        remaining = words.remaining()
        is_covered = np.zeros(len(hashes), bool)
        starts = [remaining[:0]]
        seeds = [hashes[:0]]
        for size in seed_sizes:
            ngram_hashes = rolling_hashes(hashes, size)
            bitmasks = bloom[(ngram_hashes & np.uint64(len(bloom) - 1)).view(np.int64)]
            hits = np.flatnonzero(
                bitmasks >> (ngram_hashes >> 58)
                & bitmasks >> (ngram_hashes >> 52 & 63)
                & 1
            )
            starts.append(hits[remaining[hits] >= size])
            seeds.append(ngram_hashes[starts[-1]])
            is_covered[concat_ranges(starts[-1], np.full(len(starts[-1]), size))] = True
        starts = np.concatenate(starts)
        seeds = np.concatenate(seeds).view(np.int64)
        order = np.argsort(starts)
        word_indices = np.flatnonzero(
            is_covered | np.roll(is_covered & (remaining > 1), 1)
        )
        seed_offsets = np.searchsorted(starts[order], words.offsets)
        offsets = np.searchsorted(word_indices, words.offsets)
        columns = {
            "doc_id": batch["doc_id"],
            "seeds": to_list_array(seeds[order], seed_offsets),
            "excerpt": to_binary(
                hashes[word_indices] * is_covered[word_indices], offsets
            ),
            "spans": to_binary(
                words.spans[word_indices].astype(np.int32).ravel(), 2 * offsets
            ),
        }
        return {
            name: column.filter(np.diff(seed_offsets) > 0)
            for name, column in columns.items()
        }

    return map_texts(documents, scan_batch, _EXCERPTS_SCHEMA)


def _find_candidate_pairs(
    excerpts: DataFrame, items: DataFrame, min_coverage: float
) -> DataFrame:
    """Return ``(text_id, item)`` pairs whose shared seeds could cover at least ``min_coverage`` of the item.

    Template seeds are hot join keys: each occurrence would match every item that shares the template. If an item's
    template alone is below ``min_coverage``, its template seeds are excluded from the join and assumed to match.
    """
    seeds = items.selectExpr(
        "item", "item_words", "seed_words", "posexplode(seeds) AS (place, seed)"
    )
    template_flags = seeds.groupBy("seed").agg(
        (count_distinct("item") > _TEMPLATE_ITEM_THRESHOLD).alias("is_template")
    )
    seeds = materialize(lookup_join(seeds, template_flags, "seed"))
    template_positions = seeds.filter("is_template").selectExpr(
        "item", "explode(sequence(place, place + seed_words - 1)) AS word"
    )
    template_sizes = template_positions.groupBy("item").agg(
        count_distinct("word").alias("template_words")
    )
    assumed_matches = when(
        col("template_words") / col("item_words") < min_coverage, col("template_words")
    ).otherwise(0)
    seeds = (
        lookup_join(seeds, template_sizes, "item")
        .withColumn("assumed", assumed_matches)
        .filter("NOT is_template OR assumed = 0")
    )

    matched_seeds = excerpts.selectExpr(
        "text_id", "explode(array_distinct(seeds)) AS seed"
    ).join(seeds, "seed")
    coverage_bounds = matched_seeds.groupBy("text_id", "item").agg(
        expr("(max(assumed) + sum(seed_words)) / max(item_words) AS reach")
    )
    return coverage_bounds.filter(col("reach") >= min_coverage).drop("reach")


def _tile_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_tiles(pair: dict) -> list[tuple[int, int, int, int]]:
        item = np.frombuffer(pair["tokens"], np.uint64)
        excerpt = np.frombuffer(pair["excerpt"], np.uint64)
        spans = np.frombuffer(pair["spans"], np.int32).reshape(-1, 2)
        tiles = sorted(greedy_string_tiling(item, excerpt, pair["seed_words"]))
        return [
            (item_word, length, spans[start, 0], spans[start + length - 1, 1])
            for item_word, start, length in tiles
        ]

    for batch in batches:
        tiles = pa.array(map(compute_tiles, batch.to_pylist()), _TILE_TYPE)
        yield batch.select(["doc_id", "item_id", "item_words"]).append_column(
            "tiles", tiles
        )
