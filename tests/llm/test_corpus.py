"""Tests that tasks receive complete texts in batches of bounded size."""

import random

import pyarrow as pa
import pytest

from stageflow.llm.backoff import score_documents
from stageflow.llm.corpus import BATCH_BYTES_CONF, map_batches
from stageflow.llm.jaccard import near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
)
from tests.support.compare import assert_same_rows, collect_records


@pytest.mark.parametrize(("chosen", "most_rows"), [(None, 63), ("1m", 11)])
def test_batch_size_respects_default_or_configured_limit(
    spark, configure, chosen, most_rows
):
    def count_batch_rows(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)]})

    if chosen:
        configure(BATCH_BYTES_CONF, chosen)
    texts_df = spark.range(0, 200, numPartitions=1).selectExpr(
        "rpad(string(id), 100000, 'x') AS text"
    )
    batch_sizes = [
        row.rows
        for row in map_batches(texts_df, count_batch_rows, "rows bigint").collect()
    ]
    assert (sum(batch_sizes), max(batch_sizes)) == (200, most_rows)


@pytest.mark.parametrize("operator", [score_documents, near_duplicate_groups])
def test_result_is_unchanged_when_groups_span_multiple_batches(
    spark, configure, operator
):
    rng = random.Random(14)
    base_text = random_text(rng, 100)
    docs_df = documents(
        spark,
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(apply_random_edits(rng, base_text, n % 4) for n in range(40)),
            ]
        ),
    )
    expected = collect_records(operator(docs_df))
    configure(BATCH_BYTES_CONF, 200)
    assert_same_rows(operator(docs_df), expected)
