"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py CORPUS_DIR OUT_DIR``.

The corpus directory contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage processes
the full output of the previous one, and its result is materialized in the shared directory before the next runs.

Filters operate on ``doc_id`` and pass all columns through unchanged, so rows that share an id are kept or dropped
together. Rows with a null id cannot be tracked and are dropped in the first stage. The second stage drops null and
empty texts, and the third deduplicates rows with the same id and text. An empty corpus produces no sequences.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from stageflow import build_session
from stageflow.llm.corpus import read_table
from stageflow.llm.decontamination import drop_contaminated
from stageflow.llm.jaccard import drop_near_duplicates
from stageflow.llm.language import fit_language_model, filter_by_language
from stageflow.llm.packing import build_packing_manifest
from stageflow.llm.toxicity import drop_toxic, fit_toxicity_model, with_labels
from stageflow.sources.scratch import materialize, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus's labelled documents."""
    labelled_docs = with_labels(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(
        docs.filter("doc_id IS NOT NULL"), fit_toxicity_model(labelled_docs)
    )


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters, or in which no language accounts for at least half of the words."""
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 1024-token sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing manifest for those that remain."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    corpus_dir, out_dir = sys.argv[1:]
    session = build_session()
    with scratch_scope(session):
        run(session, corpus_dir).write.parquet(out_dir)
