"""Toxicity scores from a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

After Wang and Manning, "Baselines and bigrams" (ACL 2012). A feature is the logarithm of how many different
words of a text hold an n-gram. The weights are sparse, so a long clean text gathers little score from noise, and
how much evidence a longer text needs is learned and not imposed by normalising.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, sqrt, try_divide

from stageflow.llm.arrays import (
    distinct,
    from_binary,
    sizes_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_starts,
    take_rows,
    to_binary,
)
from stageflow.llm.corpus import (
    broadcast_if_small,
    select_id_and_text,
    in_fold,
    map_batches,
    map_texts,
    chunk_batches,
    read_table,
    text_hash_fraction,
    sanitize_text,
    without,
)
from stageflow.llm.words import tokenize_alphanumeric, character_ngrams
from stageflow.sources.scratch import materialize

_FEATURE_BITS = 22
_NGRAM_SIZES = (3, 4, 5, 6, 7)
# Low enough to admit an insult seen twice among few labels; the sparse fit discards what passes by chance.
_MIN_Z_SCORE = 3.0
_SHORT_TEXT_WORDS = 100
_SWEEPS, _LASSO, _RIDGE = 30, 1.0, 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted ``ngrams`` by hash, their log-count ``ratios`` and the ``weights`` of the scaled features.

    The ``discount`` weighs a text's length against its evidence.
    """

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    discount: float
    bias: float


class _Features(NamedTuple):
    """Each text's distinct ``ngrams`` and their ``values``, delimited by ``offsets``, and its log-``length``."""

    ngrams: np.ndarray
    values: np.ndarray
    offsets: np.ndarray
    length: np.ndarray


def with_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of the documents that have a label; an id with several is toxic if any says so."""
    known = labels.groupBy("doc_id").agg(F.max(col("toxic").cast("int")).alias("toxic"))
    return (
        select_id_and_text(documents)
        .join(broadcast_if_small(known), "doc_id")
        .drop("doc_id")
    )


def fit_toxicity_model(
    labelled: DataFrame, rows_per_class: int = 20_000, max_features: int = 2048
) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1). Rows with any other label teach nothing, and copies count once.

    N-grams are counted over all rows, and the ``max_features`` that point to toxicity most clearly are kept.
    Their weights are fitted on a sample of up to ``rows_per_class`` texts of each class on average, and never more
    than twice that in all. Without rows of both classes the model gives every text the same score, which is
    below 0.5 unless toxic rows were seen.
    """
    labelled = labelled.select(sanitize_text(), col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    labelled = materialize(labelled.distinct())
    counted = dict(labelled.groupBy("toxic").count().collect())
    sizes = [counted.get(0, 0), counted.get(1, 0)]
    if 0 in sizes:
        prior = log((sizes[1] + 0.5) / (sizes[0] + 1))
        return ToxicityModel(
            np.zeros(0, np.int32), np.zeros(0), np.zeros(0), 0.0, prior
        )

    ngrams, ratios = _log_count_ratios(labelled, *sizes, max_features)
    weights, discount, bias = _fit_logistic(
        *_sample_features(labelled, ngrams, sizes, rows_per_class), ratios
    )
    # The classes are sampled at different rates, which shifts the bias by a known amount.
    clean_rate, toxic_rate = (min(1.0, rows_per_class / size) for size in sizes)
    return ToxicityModel(
        ngrams, ratios, weights, discount, bias + log(clean_rate / toxic_rate)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row: the probability ``score`` that its whole text is toxic, and ``predicted``, 1 from 0.5 up.

    Null or empty text has no features and gets the score of the bias. Each input row is judged by its text
    alone, whether its id is null or repeated, and other columns are ignored.
    """
    used = model.weights > 0
    ngrams = model.ngrams[used]
    effects = (model.weights * model.ratios)[used]

    def score(portion: pa.RecordBatch) -> dict:
        features = _extract_features(portion["text"], ngrams)
        evidence = row_sums(
            effects[features.ngrams] * features.values, features.offsets
        )
        margins = model.bias + evidence - model.discount * features.length
        return {"doc_id": portion["doc_id"], "score": _sigmoid(margins)}

    scores = map_texts(
        select_id_and_text(documents), score, "doc_id bigint, score double"
    )
    return scores.withColumn("predicted", expr("int(score >= 0.5)"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents, with all their columns, less those whose id has a text that is predicted toxic."""
    return without(documents, score_toxicity(documents, model).filter("predicted = 1"))


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model that has not seen the fifth that is ``held_out``."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity_model(
        with_labels(documents.filter(~held_out), read_table(spark, folder, "labels"))
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _extract_features(texts: pa.Array, chosen: np.ndarray | None = None) -> _Features:
    """The features of all n-grams; with sorted ``chosen``, only of those, which are then named by their place there."""
    words = tokenize_alphanumeric(texts)
    ngrams, offsets = character_ngrams(words.vocabulary, _FEATURE_BITS, _NGRAM_SIZES)
    if chosen is not None:
        kept = np.flatnonzero(np.isin(ngrams, chosen, kind="table"))
        ngrams = np.searchsorted(chosen, ngrams[kept])
        offsets = np.searchsorted(kept, offsets)
    used = distinct(offsets_to_row_indices(words.offsets) << 32 | words.codes)
    ngrams, offsets = take_rows(ngrams, offsets, used & 0xFFFFFFFF)
    held = np.sort(np.repeat(used >> 32 << 32, np.diff(offsets)) | ngrams)
    firsts = np.flatnonzero(run_starts(held))
    text_starts = np.arange(len(texts) + 1) << 32
    values = np.log2(np.diff(firsts, append=len(held)) + 1, dtype=np.float32)
    length = np.log1p(np.diff(np.searchsorted(used, text_starts)) / _SHORT_TEXT_WORDS)
    return _Features(
        held[firsts].astype(np.int32),
        values,
        np.searchsorted(held[firsts], text_starts),
        length,
    )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For a whole task, the number of its clean and of its toxic texts that hold each n-gram."""
    counts = np.zeros(2 << _FEATURE_BITS, np.int32)
    for portion in chunk_batches(batches):
        ngrams, _, offsets, _ = _extract_features(portion["text"])
        np.add.at(
            counts,
            2 * ngrams + np.repeat(portion["toxic"].to_numpy(), np.diff(offsets)),
            np.int32(1),
        )
    clean, toxic = counts[::2], counts[1::2]
    seen = np.flatnonzero(clean | toxic).astype(np.int32)
    yield pa.record_batch({"ngram": seen, "clean": clean[seen], "toxic": toxic[seen]})


def _log_count_ratios(
    labelled: DataFrame, clean: int, toxic: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams whose share of toxic texts is most significantly high, and their smoothed log-count ratios."""
    counts = map_batches(
        labelled, _count_ngrams, "ngram int, clean int, toxic int"
    ).groupBy("ngram")
    in_clean = F.sum("clean")
    in_toxic = F.sum("toxic")
    prior = toxic / (clean + toxic)
    held = in_clean + in_toxic
    variance = held * prior * (1 - prior) * (1 - held / (clean + toxic))
    z_score = try_divide(in_toxic - held * prior, sqrt(variance))
    ratio = F.log((in_toxic + prior) / toxic) - F.log((in_clean + 1 - prior) / clean)
    telling = counts.agg(z_score.alias("z_score"), ratio.alias("ratio")).filter(
        col("z_score") >= _MIN_Z_SCORE
    )
    best = (
        telling.orderBy(desc("z_score"), "ngram")
        .limit(limit)
        .toArrow()
        .sort_by("ngram")
    )
    return best["ngram"].to_numpy(), best["ratio"].to_numpy()


def _sample_features(
    labelled: DataFrame, ngrams: np.ndarray, sizes: list[int], limit: int
) -> tuple[_Features, np.ndarray]:
    """The features and labels of about ``limit`` texts per class, drawn by hash, and at most twice that in all."""

    def describe(portion: pa.RecordBatch) -> dict:
        found, values, offsets, length = _extract_features(portion["text"], ngrams)
        columns = {
            "ngrams": to_binary(found, offsets),
            "values": to_binary(values, offsets),
            "length": length,
        }
        return {"toxic": portion["toxic"], "draw": portion["draw"], **columns}

    rate = lit([limit / size for size in sizes])[col("toxic")]
    drawn = labelled.withColumn("draw", text_hash_fraction() / rate).filter("draw < 1")
    described = map_texts(
        drawn,
        describe,
        "toxic int, draw double, ngrams binary, values binary, length double",
    )
    sample = described.toArrow().sort_by("draw").slice(0, 2 * limit)
    (found, offsets), (values, _) = from_binary(
        sample["ngrams"], np.int32
    ), from_binary(sample["values"], np.float32)
    return (
        _Features(found, values, offsets, sample["length"].to_numpy()),
        sample["toxic"].to_numpy(),
    )


def _fit_logistic(
    features: _Features, labels: np.ndarray, ratios: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Weights, discount and bias of elastic-net logistic regression, by damped coordinate Newton steps.

    Only the bias may be negative.
    """
    order = np.argsort(features.ngrams, kind="stable")
    edges = sizes_to_offsets(np.bincount(features.ngrams, minlength=len(ratios)))
    rows, scaled = (
        offsets_to_row_indices(features.offsets)[order],
        (features.values * ratios[features.ngrams])[order],
    )
    columns = [(rows[start:end], scaled[start:end]) for start, end in pairwise(edges)]
    # The length is one more column, centred so that it does not compete with the bias.
    usual_length = features.length.sum() / max(1, len(labels))
    columns = [*columns, (np.arange(len(labels)), usual_length - features.length)]
    scales = np.append(ratios, 1)

    weights = np.zeros(len(columns))
    bias = log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    margins = np.full(len(labels), bias)
    strongest_first = np.argsort(-scales, kind="stable")
    for sweep in range(_SWEEPS):
        # Weights at zero mostly stay there, so they are revisited only now and then.
        for column in (
            strongest_first
            if sweep % 5 == 0
            else strongest_first[weights[strongest_first] > 0]
        ):
            rows, values = columns[column]
            predicted = _sigmoid(margins[rows])
            slope = (
                values @ (labels[rows] - predicted) - _RIDGE * weights[column] - _LASSO
            )
            curvature = values**2 @ (predicted * (1 - predicted)) + _RIDGE
            step = max(
                -weights[column],
                -1 / scales[column],
                min(slope / curvature, 1 / scales[column]),
            )
            weights[column] += step
            margins[rows] += step * values
        predicted = _sigmoid(margins)
        step = np.clip(
            (labels - predicted).sum() / ((predicted * (1 - predicted)).sum() + _RIDGE),
            -1,
            1,
        )
        bias, margins = bias + step, margins + step
    return weights[:-1], float(weights[-1]), float(bias + weights[-1] * usual_length)
