"""Stupid backoff language-model scoring, using distributed count tables that are never collected.

Based on Brants et al., "Large language models in machine translation" (EMNLP 2007). There is one hash-partitioned
table per n-gram order. ``counting`` joins the tables to each document's exploded n-grams; this module converts
the joined counts to per-word scores and sums them per document.
"""

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from stageflow.llm.arrays import (
    group_by_value,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    to_list_array,
    scatter_group_values,
)
from stageflow.llm.corpus import select_id_and_text, read_table, split_duplicates
from stageflow.llm.counting import join_counts
from stageflow.llm.words import hash_whitespace_tokens, rolling_hashes

_SCHEMA = (
    "doc_id bigint, n_words bigint, log_score double, words_by_order array<bigint>"
)
_DUPLICATES_PER_RUN = 10_000


@dataclass(frozen=True)
class _Ngrams:
    """Hashed n-grams: ``keys[n]`` holds those ending at positions ``ends[n]``. Order 0 uses one key to count all words."""

    doc_ids: pa.ChunkedArray
    offsets: np.ndarray
    ends: list[np.ndarray]
    keys: list[np.ndarray]


def score_documents(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Compute each row's ``log_score`` (the sum of the natural logs of its word scores) and ``perplexity``.

    A word's score is the count of the longest known n-gram ending at that word divided by the count of its
    context, multiplied by ``backoff`` for each longer n-gram that is in the text but missing from the counts. An
    out-of-vocabulary word backs off once more and gets a count of 1. ``words_by_order`` holds the number of words
    matched at order 0 (out of vocabulary), 1 and so on. Text is split on whitespace, with A to Z lowercased, and
    n-grams never cross document boundaries.

    Counts come from ``corpus``. The default is leave-one-out scoring against all other rows, because a document
    would never back off if its own n-grams were included. Duplicate rows therefore raise each other's scores.

    Null or empty text has no words, a ``log_score`` of 0 and a null ``perplexity``. Every input row is scored,
    even if its id is null or duplicated. Other columns are ignored.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "the order must be at least 1, and the backoff above 0 and at most 1"
        )
    leave_one_out = corpus is None

    def score_block(ngrams: _Ngrams, counts: list[np.ndarray]) -> dict:
        if leave_one_out:
            counts = [
                total - doc_count
                for total, doc_count in zip(counts, _count_ngrams_per_document(ngrams))
            ]
        return _sum_scores(ngrams, counts, backoff)

    reference_corpus = None if leave_one_out else _with_unique_digest(corpus)
    scores = join_counts(
        _with_unique_digest(documents),
        lambda block: _extract_ngrams(block, order),
        score_block,
        _SCHEMA,
        reference_corpus,
    )
    return scores.withColumn("perplexity", expr("exp(try_divide(-log_score, n_words))"))


def run_backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram model built from all other documents."""
    return score_documents(read_table(spark, folder, "documents"))


def _with_unique_digest(documents: DataFrame) -> DataFrame:
    """Add a unique ``digest`` to each row. Duplicates are salted with a sequence number to spread them across blocks."""
    df = select_id_and_text(documents).withColumn("digest", xxhash64("doc_id", "text"))
    unique_rows, duplicate_rows = split_duplicates(df, "digest", df)
    runs = duplicate_rows.groupBy(df.columns).count()
    runs = runs.selectExpr(
        "*", f"explode(sequence(1, count, {_DUPLICATES_PER_RUN})) AS first"
    )
    runs = runs.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "digest", "first"
    )
    numbered = runs.selectExpr(
        "*",
        f"explode(sequence(first, least(first + {_DUPLICATES_PER_RUN - 1}, count))) AS number",
    )
    return unique_rows.union(
        numbered.selectExpr("doc_id", "text", "xxhash64(digest, number) AS digest")
    )


def _extract_ngrams(block: pa.Table, order: int) -> _Ngrams:
    hashes, offsets = hash_whitespace_tokens(block["text"])
    word_positions = concat_ranges(1, np.diff(offsets))
    ends = [np.flatnonzero(word_positions >= n) for n in range(order + 1)]
    keys = [rolling_hashes(hashes, n)[ends[n] - (n - 1)] for n in range(1, order + 1)]
    return _Ngrams(block["doc_id"], offsets, ends, [np.zeros_like(hashes), *keys])


def _count_ngrams_per_document(ngrams: _Ngrams) -> list[np.ndarray]:
    """Count the occurrences of each n-gram within its own document."""
    doc_indices = offsets_to_row_indices(ngrams.offsets)
    salts = mix64(doc_indices.view(np.uint64))
    counts = [np.diff(ngrams.offsets)[doc_indices]]
    for ends, keys in zip(ngrams.ends[1:], ngrams.keys[1:]):
        sort_indices, offsets = group_by_value(keys ^ salts[ends])
        counts.append(scatter_group_values(np.diff(offsets), sort_indices, offsets))
    return counts


def _sum_scores(ngrams: _Ngrams, counts: list[np.ndarray], backoff: float) -> dict:
    order = len(counts) - 1
    lengths = np.diff(ngrams.offsets)
    context_count = np.maximum(counts[0], 1)
    ratio = 1 / context_count
    matched_order = np.zeros(len(context_count), np.int64)
    for n in range(1, order + 1):
        ngram_count = np.zeros_like(context_count)
        ngram_count[ngrams.ends[n]] = counts[n]
        is_known = (ngram_count > 0) & (ngram_count <= context_count)
        ratio[is_known], matched_order[is_known] = (
            ngram_count[is_known] / context_count[is_known],
            n,
        )
        context_count = np.roll(ngram_count, 1)
    max_order = np.minimum(concat_ranges(1, lengths), order)
    words_by_order = np.bincount(
        offsets_to_row_indices(ngrams.offsets) * (order + 1) + matched_order,
        minlength=len(lengths) * (order + 1),
    )
    return {
        "doc_id": ngrams.doc_ids,
        "n_words": lengths,
        "log_score": row_sums(
            np.log(ratio) + (max_order - matched_order) * log(backoff), ngrams.offsets
        ),
        "words_by_order": to_list_array(
            words_by_order, np.arange(len(lengths) + 1) * (order + 1)
        ),
    }
