"""Tests that queries expressible in plain SQL match that SQL on a full table with added edge-case rows."""

import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stageflow.llm.backoff import run_backoff_scores
from stageflow.llm.jaccard import run_near_duplicate_groups
from stageflow.llm.statements import BACKOFF_SCORES_SQL, NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (run_backoff_scores, BACKOFF_SCORES_SQL),
        (run_near_duplicate_groups, NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["backoff_scores", "near_duplicate_groups"],
)
def test_query_matches_reference_sql(spark, tmp_path, query, sql):
    source_table = pq.read_table(
        f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet",
        columns=["doc_id", "text"],
    )
    edge_case_rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS, -100), (None, "one two")]
    ]
    documents = pa.concat_tables(
        [
            source_table,
            source_table.slice(0, 3),
            pa.Table.from_pylist(edge_case_rows, source_table.schema),
        ]
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        expected = pa.table(connection.sql(sql).arrow())
    assert_same_rows(query(spark, str(tmp_path)), expected.to_pylist())
