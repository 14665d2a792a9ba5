"""Word-level language identification, with span labels for code-switched text.

A linear-chain conditional random field (CRF) scores each word by its affixes, character n-grams and frequency in
each language's lexicon, and learned transitions propagate those scores to neighbouring words. Labels exist only
at document level, so the CRF is trained on synthetic code-switched text built by concatenating passages.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    regexp_extract_all,
    size,
    struct,
    xxhash64,
)

from stageflow.llm.arrays import (
    distinct,
    offsets_to_row_indices,
    row_sums,
    run_starts,
    to_list_array,
    combine_chunks,
)
from stageflow.llm.chain import forward_backward
from stageflow.llm.corpus import (
    select_id_and_text,
    in_fold,
    map_texts,
    read_table,
    text_hash_fraction,
    sanitize_text,
    without,
)
from stageflow.llm.words import (
    TokenizedTexts,
    character_ngrams,
    hash_words,
    tokenize_alphabetic,
)
from stageflow.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_CHUNK_BYTES = 3 << 20
_WORDS_PER_SLICE = 8192
_FEATURE_BITS = 17
_NGRAM_SIZES, _AFFIX_SIZES = (1, 2, 3), (4, 5)
_STEPS = 120
_PASSAGES_PER_LANGUAGE_AND_STEP = 16
_LEARNING_RATE = 0.1
_SCHEMA = (
    "doc_id bigint, lang_pred string, score double, n_words bigint,"
    " spans array<struct<start: bigint, end: bigint, lang: string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters. ``lexicon`` holds sorted word hashes, ``frequencies`` their scaled log-frequency per language."""

    languages: list[str]
    lexicon: np.ndarray
    frequencies: np.ndarray
    spelling_weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    def features(
        self, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's hashed affixes and n-grams (as values and offsets) and its lexicon features."""
        hashes = hash_words(vocabulary)
        indices = np.searchsorted(self.lexicon, hashes, "right") - 1
        lexicon_features = (
            self.frequencies[indices] * (self.lexicon[indices] == hashes)[:, None]
        )
        return (
            *character_ngrams(vocabulary, _FEATURE_BITS, _NGRAM_SIZES, _AFFIX_SIZES),
            lexicon_features,
        )

    def scores(
        self, ngram_ids: np.ndarray, offsets: np.ndarray, lexicon_features: np.ndarray
    ) -> np.ndarray:
        spelling_scores = np.column_stack(
            [row_sums(weights[ngram_ids], offsets) for weights in self.spelling_weights]
        )
        return spelling_scores + lexicon_features @ self.lexicon_weights

    def word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        """Score each word per language, in slices because features use far more memory than the words themselves."""
        starts = range(0, max(1, len(vocabulary)), _WORDS_PER_SLICE)
        return np.vstack(
            [
                self.scores(*self.features(vocabulary.slice(start, _WORDS_PER_SLICE)))
                for start in starts
            ]
        )


def fit_language_model(
    labelled: DataFrame, passages_per_language: int = 2000, lexicon_words: int = 100_000
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null ``lang`` or no letters.

    Words are counted over all rows, and the ``lexicon_words`` with the highest relative frequency in any language
    form the lexicon. The weights are fitted on a sample of at most ``passages_per_language`` passages of up to 340
    characters. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = labelled.select(sanitize_text(), "lang").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    text_counts = labelled.groupBy("lang").agg(count_distinct(xxhash64("text")))
    text_counts = dict(text_counts.limit(MAX_LANGUAGES + 1).collect())
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = sorted(text_counts) or [UNDETERMINED]
    n_langs = len(languages)
    weights = (
        np.zeros(shape, np.float32)
        for shape in (
            (n_langs, 1 << _FEATURE_BITS),
            (n_langs, n_langs),
            (n_langs, n_langs),
        )
    )
    labelled = labelled.select(
        "text", (array_position(lit(languages), col("lang")) - 1).alias("label")
    )
    model = LanguageModel(
        languages, *_build_lexicon(labelled, n_langs, lexicon_words), *weights
    )
    if n_langs > 1:
        _train(
            model,
            _sample_passages(
                labelled,
                [text_counts[language] for language in languages],
                passages_per_language,
            ),
        )
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's ``lang_pred``, the language with the highest expected fraction of words (``score``).

    ``spans`` lists runs of words with the same most likely language, as code point offsets. Each text is decoded
    as one sequence regardless of length, and ties go to the language that sorts first. Null text and text without
    letters get ``und`` with score 0, as does all text if the model was fitted on no languages. Predictions depend
    only on each row's text, even for null or duplicate ids, and other columns are ignored.
    """
    broadcast_params = documents.sparkSession.sparkContext.broadcast(vars(model))

    def predict_batch(portion: pa.RecordBatch) -> dict:
        crf = LanguageModel(**broadcast_params.value)
        words = tokenize_alphabetic(portion["text"])
        scores = crf.word_scores(words.vocabulary)[words.codes]
        marginals, _ = forward_backward(
            scores, words.offsets, crf.transitions, count_moves=False
        )
        word_counts = np.diff(words.offsets)
        language_names = np.array(crf.languages, object)
        proportions = (
            row_sums(marginals.astype(float), words.offsets)
            / np.maximum(word_counts, 1)[:, None]
        )
        predictions = np.where(
            word_counts > 0, language_names[proportions.argmax(axis=1)], UNDETERMINED
        )
        return {
            "doc_id": portion["doc_id"],
            "lang_pred": pa.array(predictions, pa.string()),
            "score": np.minimum(proportions.max(axis=1), 1.0)
            * (predictions != UNDETERMINED),
            "n_words": word_counts,
            "spans": _build_language_spans(
                words, marginals.argmax(axis=1), language_names
            ),
        }

    # Per-batch arrays have one column per language, so shrink the batch size as the language count grows.
    return map_texts(
        select_id_and_text(documents),
        predict_batch,
        _SCHEMA,
        4 * _CHUNK_BYTES // max(len(model.languages), 4),
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Drop document ids with any text predicted outside ``languages`` or below ``min_score``, preserving all columns."""
    is_accepted = col("lang_pred").isin(list(languages or model.languages)) & (
        col("score") >= min_score
    )
    if model.languages == [UNDETERMINED]:
        is_accepted = col("n_words") > 0
    return without(documents, identify_languages(documents, model).filter(~is_accepted))


def run_language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, with one of four folds ``held_out`` from training."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "n_words",
        size("spans").alias("n_spans"),
    )


def _build_language_spans(
    words: TokenizedTexts, labels: np.ndarray, language_names: np.ndarray
) -> pa.ListArray:
    is_span_start = run_starts(labels) | run_starts(
        offsets_to_row_indices(words.offsets)
    )
    first = np.flatnonzero(is_span_start)
    last = np.flatnonzero(np.roll(is_span_start, -1))
    columns = [
        words.spans[first, 0],
        words.spans[last, 1],
        pa.array(language_names[labels[first]], pa.string()),
    ]
    spans = pa.StructArray.from_arrays(columns, ["start", "end", "lang"])
    return to_list_array(spans, np.searchsorted(first, words.offsets))


def _count_words(portion: pa.RecordBatch) -> dict:
    words = tokenize_alphabetic(portion["text"])
    labels = np.repeat(portion["label"].to_numpy(), np.diff(words.offsets))
    pairs, counts = np.unique(
        words.codes.astype(np.int64) * MAX_LANGUAGES + labels, return_counts=True
    )
    hashes = hash_words(words.vocabulary).view(np.int64)
    return {
        "label": pairs % MAX_LANGUAGES,
        "word": hashes[pairs // MAX_LANGUAGES],
        "count": counts,
    }


def _build_lexicon(
    labelled: DataFrame, n_langs: int, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted word hashes with a leading 0 sentinel, and their log-frequency per language scaled to [0, 1]."""
    counts = map_texts(
        labelled, _count_words, "label bigint, word bigint, count bigint", _CHUNK_BYTES
    )
    counts = materialize(
        counts.groupBy("word", "label").agg(F.sum("count").alias("count"))
    )
    totals = dict(counts.groupBy("label").sum("count").collect())
    relative_freq = (
        col("count")
        / lit([totals.get(label, 1) for label in range(n_langs)])[
            col("label").cast("int")
        ]
    )
    # Exclude words seen only once so that a training passage's own words do not leak its label.
    entries = (
        counts.filter("count > 1")
        .groupBy("word")
        .agg(
            F.max(relative_freq).alias("largest"),
            collect_list(struct("label", relative_freq.alias("share"))).alias("shares"),
        )
        .orderBy(desc("largest"), "word")
        .limit(max_words)
        .select("word", inline("shares"))
        .toArrow()
    )
    word_hashes = entries["word"].to_numpy().view(np.uint64)
    lexicon = distinct(np.append(word_hashes, np.uint64(0)))
    frequencies = np.zeros((len(lexicon), n_langs), np.float32)
    log_frequencies = np.log1p(1e6 * entries["share"].to_numpy()) / np.log1p(1e6)
    frequencies[np.searchsorted(lexicon, word_hashes), entries["label"].to_numpy()] = (
        log_frequencies
    )
    return lexicon, frequencies


def _sample_passages(
    labelled: DataFrame, texts_per_language: list[int], limit: int
) -> pa.Table:
    """Hash-sample up to ``limit`` passages per language, from any position in roughly ``limit`` of its texts."""
    sample_rate = lit([limit / count for count in texts_per_language])[
        col("label").cast("int")
    ]
    sampled = labelled.filter(text_hash_fraction() < sample_rate)
    passage = explode(
        regexp_extract_all("text", lit(r"\p{L}[^\n]{0,299}\p{L}{0,40}"), 0)
    )
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(xxhash64("text"), "text")
    )
    passages = (
        sampled.select("label", passage.alias("text"))
        .distinct()
        .withColumn("place", row_number)
    )
    return (
        passages.filter(col("place") <= limit)
        .toArrow()
        .sort_by([("label", "ascending"), ("place", "ascending")])
    )


def _train(model: LanguageModel, passages: pa.Table) -> None:
    """Maximize conditional likelihood with AdaGrad on random passages, concatenated and split at random words."""
    rng = np.random.default_rng(0)
    texts = combine_chunks(passages["text"])
    passage_labels = passages["label"].to_numpy()
    parameters = (model.spelling_weights, model.lexicon_weights, model.transitions)
    accumulators = [np.ones_like(weights) for weights in parameters]
    for _ in range(_STEPS if len(texts) else 0):
        batch_indices = rng.integers(
            len(texts), size=_PASSAGES_PER_LANGUAGE_AND_STEP * len(model.languages)
        )
        words = tokenize_alphabetic(texts.take(batch_indices))
        labels = np.repeat(passage_labels[batch_indices], np.diff(words.offsets))
        sequence_offsets = distinct(
            np.append(
                rng.integers(len(labels) + 1, size=len(labels) // 16), [0, len(labels)]
            )
        )
        gradients = _compute_gradients(model, words, labels, sequence_offsets)
        # The few dense weights get a higher learning rate, as they must change far more than any spelling weight.
        for weights, accumulator, gradient, lr_multiplier in zip(
            parameters, accumulators, gradients, (1, 4, 4)
        ):
            accumulator += gradient**2
            weights += lr_multiplier * _LEARNING_RATE * gradient / np.sqrt(accumulator)


def _compute_gradients(
    model: LanguageModel,
    words: TokenizedTexts,
    labels: np.ndarray,
    sequence_offsets: np.ndarray,
) -> list[np.ndarray]:
    """Return gradients (observed minus expected feature counts) for the spelling, lexicon and transition weights."""
    ngram_ids, offsets, lexicon_features = features = model.features(words.vocabulary)
    marginals, expected_transitions = forward_backward(
        model.scores(*features)[words.codes], sequence_offsets, model.transitions
    )
    observed = np.eye(len(model.languages), dtype=np.float32)[labels]
    next_indices = np.flatnonzero(~run_starts(offsets_to_row_indices(sequence_offsets)))
    errors = np.array(
        [
            np.bincount(words.codes, column, len(lexicon_features))
            for column in (observed - marginals).T
        ]
    )
    word_indices = offsets_to_row_indices(offsets)
    spelling_gradient = np.array(
        [
            np.bincount(ngram_ids, error[word_indices], 1 << _FEATURE_BITS)
            for error in errors
        ],
        np.float32,
    )
    return [
        spelling_gradient,
        lexicon_features.T @ errors.T,
        observed[next_indices - 1].T @ observed[next_indices] - expected_transitions,
    ]
