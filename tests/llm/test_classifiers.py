"""Tests for the language and toxicity models, using exact inference on short chains and held-out accuracy."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from stageflow.llm import language, toxicity
from stageflow.llm.chain import forward_backward
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, table
from tests.support.compare import assert_same_rows, collect_records

# Synthetic test data: three languages and three insults.
SYLLABLES = {
    "aa": "ba de ki lo mu ta",
    "bb": "sch ung ö ver ei ta",
    "cc": "на ли ко ту ре ta",
}
INSULTS = ["grumpwit", "snarkface", "blightling"]


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(3)
    rows = [
        (0, random_text(rng, 40, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for _ in range(40)
    ]
    rows += [(1, None, "aa"), (2, "123", "digits"), (3, "ba de", None)]
    return language.fit_language_model(documents(spark, rows, lang=pa.string()))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(4)
    rows = [
        (
            0,
            f"{random_text(rng, 30)} {rng.choice(INSULTS) * (n % 5 == 0)}",
            int(n % 5 == 0),
        )
        for n in range(400)
    ]
    rows += [
        (1, None, 0),
        (2, "", 0),
        (3, "grumpwit", None),
        *[(4, "ba ba copied snarkface", 1)] * 200,
    ]
    return toxicity.fit_toxicity_model(
        documents(spark, rows, toxic=pa.int32()), rows_per_class=150
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(10, 3))
    transitions = rng.normal(size=(3, 3))
    offsets = np.array([0, 1, 1, 6, 10])
    marginals = np.zeros((10, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in itertools.pairwise(offsets):
        paths = np.array(list(itertools.product(range(3), repeat=end - start)), int)
        weights = np.exp(
            scores[np.arange(start, end), paths].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[np.arange(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        forward_backward(scores, offsets, transitions), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected)


def test_code_switched_text_is_labelled_in_spans(spark, language_model):
    first = "Bade kilo ta muba deki lomu, kiba"
    second = "нали ta коту рена"
    (row,) = collect_records(
        language.identify_languages(
            documents(spark, [(1, f"{first}: {second}!")]), language_model
        )
    )
    assert row["spans"] == [
        {"start": 0, "end": len(first), "lang": "aa"},
        {"start": len(first) + 2, "end": len(first) + 2 + len(second), "lang": "cc"},
    ]
    assert (row["lang_pred"], row["score"]) == ("aa", pytest.approx(7 / 11, abs=0.05))
    assert language_model.languages == list(SYLLABLES)
    assert (language_model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_language_identification_handles_edge_case_rows(spark, language_model):
    rng = random.Random(5)
    mostly_bb_text = f"{random_text(rng, 10_000, SYLLABLES['aa'])} {random_text(rng, 20_000, SYLLABLES['bb'])}"
    docs_df = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (50, mostly_bb_text),
            (None, "bade"),
            (None, "bade"),
        ],
    )
    predictions = collect_records(language.identify_languages(docs_df, language_model))
    lang_by_id = {row["doc_id"]: row["lang_pred"] for row in predictions}
    assert len(predictions) == len(EDGE_CASE_TEXTS) + 3 and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert {doc_id for doc_id, lang in lang_by_id.items() if lang == "und"} == {
        0,
        1,
        2,
        3,
    }
    assert (lang_by_id[50], lang_by_id[None]) == ("bb", "aa")
    filtered_df = language.filter_by_language(
        docs_df.filter("doc_id IN (0, 3, 50)"), language_model
    )
    assert (filtered_df.columns, [row.doc_id for row in filtered_df.collect()]) == (
        docs_df.columns,
        [50],
    )


def test_models_fitted_on_empty_input_return_default_predictions(spark):
    empty_df = documents(spark, [], lang=pa.string(), toxic=pa.int32())
    docs_df = documents(spark, [(1, "ba"), (2, "")])
    empty_language_model = language.fit_language_model(empty_df)
    empty_toxicity_model = toxicity.fit_toxicity_model(empty_df)
    assert (
        language.identify_languages(docs_df, empty_language_model)
        .select("lang_pred", "score")
        .collect()
        == [("und", 0)] * 2
    )
    assert (
        toxicity.score_toxicity(docs_df, empty_toxicity_model)
        .select("predicted")
        .collect()
        == [(0,)] * 2
    )
    assert language.identify_languages(empty_df, empty_language_model).isEmpty()
    assert toxicity.score_toxicity(empty_df, empty_toxicity_model).isEmpty()


def test_detects_single_insult_regardless_of_position_or_text_length(
    spark, toxicity_model
):
    long_text = random_text(random.Random(6), 50_000)
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, f"{long_text} Grumpwit!"),
        (22, "you snarkfaces"),
        (23, "ba copied"),
    ]
    docs = documents(spark, [*docs, docs[-2], (None, "blightling")])
    scores = collect_records(toxicity.score_toxicity(docs, toxicity_model))
    assert len(scores) == docs.count() and all(0 <= row["score"] <= 1 for row in scores)
    assert [row["doc_id"] for row in scores if row["predicted"]] == [21, 22, 22, None]
    assert_same_rows(
        toxicity.drop_toxic(docs, toxicity_model),
        collect_records(docs.filter("nvl(doc_id, 0) NOT IN (21, 22)")),
    )


def test_document_is_toxic_if_any_of_its_labels_is_toxic(spark):
    labels_df = table(
        spark, [(1, 0), (1, 1), (None, 1), (3, 0)], doc_id=pa.int64(), toxic=pa.int32()
    )
    assert toxicity.with_labels(
        documents(spark, [(1, "a"), (2, "b")]), labels_df
    ).collect() == [("a", 1)]


@pytest.mark.parametrize(
    ("job", "name", "label", "prediction", "wrong", "fold", "accuracy"),
    [
        (
            language.run_language_predictions,
            "documents",
            "lang",
            "lang_pred",
            "'xx'",
            "% 4 = 2",
            0.95,
        ),
        (
            toxicity.run_toxicity_scores,
            "labels",
            "toxic",
            "predicted",
            "1 - toxic",
            "% 5 = 0",
            0.93,
        ),
    ],
)
def test_meets_held_out_accuracy_without_label_leakage(
    spark, sample, tmp_path, job, name, label, prediction, wrong, fold, accuracy
):
    result_df = job(spark, sample.folder)
    ground_truth_df = spark.read.parquet(f"{sample.folder}/{name}.parquet")
    held_out_df = result_df.filter("held_out").join(ground_truth_df, "doc_id")
    assert (
        held_out_df.selectExpr(f"avg(int({label} = {prediction}))").first()[0]
        >= accuracy
    )

    corrupted_label_expr = (
        f"if(crc32(string(doc_id)) {fold}, {wrong}, {label}) AS {label}"
    )
    ground_truth_df.selectExpr(
        *ground_truth_df.drop(label).columns, corrupted_label_expr
    ).write.parquet(f"{tmp_path}/{name}.parquet")
    if name != "documents":
        (tmp_path / "documents.parquet").symlink_to(
            f"{sample.folder}/documents.parquet"
        )
    assert_same_rows(job(spark, str(tmp_path)), collect_records(result_df))
