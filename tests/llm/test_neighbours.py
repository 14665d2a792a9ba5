"""Tests for the permutation index, using exact nearest-neighbour search as the reference."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet
import pytest

from stageflow.llm.neighbours import (
    build_index,
    compute_recall,
    run_nearest_neighbours,
    search,
)
from tests.llm.support import table
from tests.support.compare import assert_same_rows, collect_records


def make_vectors_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def exact_neighbours(points, query_ids, k):
    ids = np.array(list(points))
    matrix = np.array(list(points.values()), float)
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - np.array(points[query_id]), axis=1)
        nearest = [idx for idx in np.lexsort((ids, distances)) if ids[idx] != query_id][
            :k
        ]
        for rank, idx in enumerate(nearest, start=1):
            yield {
                "query_id": query_id,
                "rank": rank,
                "vec_id": int(ids[idx]),
                "score": float(distances[idx]),
            }


def share_found(result_df, ground_truth):
    scores = {
        (row["query_id"], row["vec_id"]): row["score"]
        for row in collect_records(result_df)
    }
    return np.mean(
        [
            scores.get((row["query_id"], row["vec_id"])) == pytest.approx(row["score"])
            for row in ground_truth
        ]
    )


@pytest.mark.parametrize("spread_of_a_third", [1, 0.01])
def test_recall_across_shards_with_and_without_dense_cluster(spark, spread_of_a_third):
    matrix = np.random.default_rng(12).normal(size=(12_000, 64))
    matrix[::3] = spread_of_a_third * matrix[::3] + (1 - spread_of_a_third) * matrix[1]
    points = dict(enumerate(matrix.astype(np.float32).tolist()))
    vectors_df = make_vectors_df(spark, points.items())
    index = build_index(vectors_df, shard_rows=5000)
    queries_df = vectors_df.filter("vec_id % 200 = 0")
    recall = share_found(
        search(index, queries_df), exact_neighbours(points, range(0, 12_000, 200), 10)
    )
    assert (index.shards, index.entries.count()) == (3, 12_000)
    assert recall >= 0.9 and compute_recall(index, queries_df) == pytest.approx(recall)


def test_recall_on_sample_embeddings(spark, sample):
    rows = pyarrow.parquet.read_table(f"{sample.folder}/embeddings.parquet").to_pylist()
    points = {row["vec_id"]: row["embedding"] for row in rows}
    ground_truth = exact_neighbours(
        points, [vec_id for vec_id in points if vec_id % 100 == 0], 10
    )
    assert (
        share_found(run_nearest_neighbours(spark, sample.folder), ground_truth) >= 0.9
    )


def test_breaks_ties_by_smallest_id_and_ignores_invalid_vectors(spark):
    points = {n: [1.0, 2.0] for n in range(400)} | {500: [1.0, 3.0], 501: [-4.0, 0.5]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = make_vectors_df(
        spark,
        [
            *points.items(),
            (0, [1.0, 2.0]),
            (None, [1.0, 2.0]),
            *enumerate(invalid_vectors, start=600),
        ],
    )
    result_df = search(
        build_index(vectors_df, shard_rows=250),
        vectors_df.filter("vec_id < 2 OR vec_id >= 399"),
        k=3,
    )
    assert_same_rows(result_df, exact_neighbours(points, [0, 1, 399, 500, 501], 3))


@pytest.mark.parametrize("points", [{}, {1: [1.0]}, {1: [1.0], 2: [3.0]}])
def test_search_handles_fewer_than_k_vectors(spark, points):
    vectors_df = make_vectors_df(spark, points.items())
    assert_same_rows(
        search(build_index(vectors_df), vectors_df),
        exact_neighbours(points, points, 10),
    )
