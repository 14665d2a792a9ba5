"""Tests for Stupid Backoff scoring over partitioned count tables, using in-memory counts as the reference."""

import random
from collections import Counter
from math import exp, log

import pytest

from stageflow.llm import backoff
from stageflow.llm.backoff import score_documents
from stageflow.llm.counting import BLOCK_BYTES_CONF
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    enforce_max_block_size,
    random_text,
    spaced,
)
from tests.support.compare import assert_same_rows


def ngram_counts(texts, order):
    counts = Counter()
    for words in map(spaced, texts):
        ends = range(1, len(words) + 1)
        counts.update(
            tuple(words[end - size : end])
            for end in ends
            for size in range(min(end, order) + 1)
        )
    return counts


def reference_score(doc_id, text, counts, order):
    words = spaced(text)
    log_score = 0.0
    words_by_order = [0] * (order + 1)
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(0, end - order) : end])
        while ngram and not counts[ngram]:
            ngram, log_score = ngram[1:], log_score + log(0.4)
        log_score += log(
            counts[ngram] / counts[ngram[:-1]] if ngram else 1 / max(1, counts[()])
        )
        words_by_order[len(ngram)] += 1
    row = {
        "doc_id": doc_id,
        "n_words": len(words),
        "log_score": log_score,
        "words_by_order": words_by_order,
    }
    return row | {"perplexity": exp(-log_score / len(words)) if words else None}


def make_corpus(seed):
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 20_000, "a b c"),
        *(random_text(rng, n, "a b c D") for n in range(60)),
    ]
    return [*enumerate(texts), (40, texts[40]), (None, "a b c a")]


@pytest.mark.parametrize("order", [1, 3, 5])
def test_leave_one_out_scores_match_reference(spark, configure, order):
    configure(BLOCK_BYTES_CONF, 2000)
    rows = make_corpus(7)
    counts = ngram_counts((text for _, text in rows), order)
    expected = [
        reference_score(doc_id, text, counts - ngram_counts([text], order), order)
        for doc_id, text in rows
    ]
    assert_same_rows(score_documents(documents(spark, rows), order=order), expected)


@pytest.mark.parametrize("other", [make_corpus(8)[20:], []])
def test_scores_documents_against_separate_corpus(spark, other):
    rows = make_corpus(9)
    counts = ngram_counts((text for _, text in other), 3)
    expected = [reference_score(doc_id, text, counts, 3) for doc_id, text in rows]
    assert_same_rows(
        score_documents(documents(spark, rows), documents(spark, other)), expected
    )


def test_duplicate_rows_are_all_scored_and_distributed_across_blocks(
    spark, configure, monkeypatch
):
    configure(BLOCK_BYTES_CONF, 100_000)
    enforce_max_block_size(monkeypatch, backoff, 1000)
    row_counts = {(1, "a b c"): 20_001, (None, "a b d"): 3000, (2, "b c d e"): 1}
    rows = list(Counter(row_counts).elements())
    counts = ngram_counts((text for _, text in rows), 3)
    expected = [
        reference_score(*row, counts - ngram_counts(row[1:], 3), 3) | {"count": n}
        for row, n in row_counts.items()
    ]
    scores_df = score_documents(documents(spark, rows))
    assert_same_rows(scores_df.groupBy(scores_df.columns).count(), expected)


def test_empty_input_returns_no_scores(spark):
    assert score_documents(documents(spark, [])).isEmpty()
