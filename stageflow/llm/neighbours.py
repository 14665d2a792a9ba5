"""Approximate nearest neighbour search using a permutation index.

Based on Amato and Savino, "Approximate similarity search in metric spaces using inverted files" (2008). Each
vector is represented by a ranked list of its nearest pivots and added to each pivot's posting list with that
rank. A query scans the posting lists of its own nearest pivots, ranks vectors by the Spearman footrule distance
between the two permutations and reranks the top candidates by exact distance.

Vectors are hash-partitioned by id into shards of bounded size, each with its own inverted files, so hot pivots
and duplicate vectors do not cause task skew. Queries run against every shard in blocks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, row_number, size, xxhash64

from stageflow.llm.arrays import from_list_array, sizes_to_offsets, to_list_array
from stageflow.llm.corpus import read_table
from stageflow.sources.scratch import materialize

_SAMPLES_PER_PIVOT = 4
# Within this fraction of the maximum footrule distance, the pivots are too far away to rank vectors reliably.
_INDISTINCT_SHARE = 0.25
_QUERIES_PER_BLOCK = 4096
_SHARDS_PER_MERGE = 256


@dataclass(frozen=True)
class PermutationIndex:
    """``entries`` holds every vector with its ``shard`` and its ``permutation``: the ``prefix`` nearest ``pivots``."""

    pivots: np.ndarray
    prefix: int
    shards: int
    entries: DataFrame


def build_index(
    vectors: DataFrame, num_pivots: int = 256, prefix: int = 64, shard_rows: int = 8192
) -> PermutationIndex:
    """Index all ``(vec_id, embedding)`` rows. Only pivot selection uses a sample, of about four rows per pivot.

    Rows are dropped if the id is null, if the vector is null, all zeros or has a null or non-finite component,
    or if its dimension is not the most common one. Duplicate ids are deduplicated by keeping the smallest
    vector. Other columns are ignored, and empty input produces an index that returns no results.
    """
    vectors = materialize(_get_valid_vectors(vectors))
    dim_counts = (
        vectors.groupBy(size("embedding").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
    )
    dimensions, count = dim_counts.first() or (0, 0)
    vectors = vectors.filter(size("embedding") == dimensions)
    sample = vectors.filter(
        f"pmod(xxhash64('pivot', vec_id), {max(1, count)}) < {_SAMPLES_PER_PIVOT * num_pivots}"
    )
    pivots = _farthest_point_sample(
        _to_matrix(sample.toArrow().sort_by("vec_id")["embedding"]), num_pivots
    )
    prefix = min(prefix, len(pivots))
    num_shards = max(1, ceil(count / shard_rows))
    entries = _with_permutations(vectors, pivots, prefix).selectExpr(
        "*", f"pmod(xxhash64(vec_id), {num_shards}) AS shard"
    )
    return PermutationIndex(pivots, prefix, num_shards, materialize(entries))


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 10,
    rerank_fraction: float = 0.15,
    exclude_self: bool = True,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision Euclidean distance, with ties broken by smaller id. Each shard reranks
    ``rerank_fraction`` of its vectors plus ``20 * k``, along with any ties and any dense cluster around the
    query; a fraction of 1 gives an exact search. Queries are ``(vec_id, embedding)`` rows validated as in
    ``build_index``; invalid queries return no rows.
    """
    prefix = index.prefix
    num_pivots = len(index.pivots)
    queries = _get_valid_vectors(queries).filter(
        size("embedding") == index.pivots.shape[1]
    )
    queries = materialize(_with_permutations(queries, index.pivots, prefix))
    num_blocks = max(1, ceil(queries.count() / _QUERIES_PER_BLOCK))
    replicated_queries = queries.selectExpr(
        "*",
        f"explode(sequence(0L, {index.shards - 1})) AS shard",
        f"pmod(xxhash64(vec_id), {num_blocks}) AS block",
    )
    replicated_entries = index.entries.selectExpr(
        "*", f"explode(sequence(0L, {num_blocks - 1})) AS block"
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        ids = shard["vec_id"].to_numpy()
        vectors = _to_matrix(shard["embedding"])
        inverted_files = _InvertedFiles(
            from_list_array(shard["permutation"])[0], prefix, num_pivots
        )
        rerank_count = min(len(ids), ceil(rerank_fraction * len(ids)) + 20 * k)
        results = [(ids[:0], ids[:0], np.zeros(0))]
        query_rows = zip(
            block["vec_id"].to_pylist(),
            _to_matrix(block["embedding"]),
            _to_matrix(block["permutation"]),
        )
        for query_id, query_vector, permutation in query_rows if len(ids) else ():
            footrules = inverted_files.footrules(permutation)
            cutoff = max(
                np.partition(footrules, rerank_count - 1)[rerank_count - 1],
                _INDISTINCT_SHARE * prefix * (prefix + 1),
            )
            candidates = np.flatnonzero(footrules <= cutoff)
            candidates = (
                candidates[ids[candidates] != query_id] if exclude_self else candidates
            )
            distances = np.sqrt(
                np.square(vectors[candidates] - query_vector).sum(axis=1)
            )
            top_k = np.lexsort((ids[candidates], distances))[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[candidates[top_k]],
                    distances[top_k],
                )
            )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    cogrouped = replicated_entries.groupBy("shard", "block").cogroup(
        replicated_queries.groupBy("shard", "block")
    )
    neighbours = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    if index.shards > _SHARDS_PER_MERGE:
        neighbours = _top_k_neighbours(
            neighbours,
            k,
            pmod(xxhash64("vec_id"), lit(ceil(index.shards / _SHARDS_PER_MERGE))),
        )
    return _top_k_neighbours(neighbours, k)


def compute_recall(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 10,
    rerank_fraction: float = 0.15,
) -> float:
    """Compute recall@k of ``search`` against a brute-force search. Return 1 if there are no true neighbours."""
    exact = search(index, queries, k, 1.0)
    approx = search(index, queries, k, rerank_fraction)
    joined = exact.join(
        approx.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.agg(expr("nvl(avg(nvl(hit, 0)), 1D)")).first()[0]


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(build_index(embeddings), embeddings.filter("vec_id % 100 = 0"))


class _InvertedFiles:
    """A shard's posting lists: for each pivot, the rows whose permutation contains it and its position in each."""

    def __init__(self, permutations: np.ndarray, prefix: int, num_pivots: int):
        postings = np.argsort(permutations, kind="stable")
        boundaries = sizes_to_offsets(np.bincount(permutations, minlength=num_pivots))[
            1:-1
        ]
        self._rows = np.split(postings // prefix, boundaries)
        self._positions = np.split(postings % prefix, boundaries)
        self._prefix = prefix
        self._count = len(permutations) // prefix

    def footrules(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance to ``permutation``. Missing pivots are assigned position ``prefix``."""
        distances = np.full(self._count, self._prefix * (self._prefix + 1))
        for position, pivot in enumerate(permutation.tolist()):
            distances[self._rows[pivot]] -= 2 * (
                self._prefix - np.maximum(self._positions[pivot], position)
            )
        return distances


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    df = df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values, _ = from_list_array(column)
    return values.reshape(len(column), len(values) // max(1, len(column)))


def _farthest_point_sample(points: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` distinct points by farthest-point sampling, since nearby pivots are redundant."""
    selected = []
    distances = np.full(len(points), np.inf)
    while len(selected) < count and distances.any():
        selected.append(distances.argmax())
        distances = np.minimum(
            distances, np.square(points - points[selected[-1]]).sum(axis=1)
        )
    return points[selected]


def _with_permutations(
    vectors: DataFrame, pivots: np.ndarray, prefix: int
) -> DataFrame:
    def add_permutations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            # Centring keeps the expanded squared distance numerically stable far from the origin.
            centroid = pivots.mean(axis=0)
            points = _to_matrix(batch["embedding"]) - centroid
            centred_pivots = pivots - centroid
            nearest = np.argsort(
                np.square(centred_pivots).sum(axis=1) - 2 * points @ centred_pivots.T,
                axis=1,
            )[:, :prefix]
            permutations = to_list_array(
                nearest.astype(np.int16).ravel(), np.arange(len(batch) + 1) * prefix
            )
            yield batch.append_column("permutation", permutations)

    return vectors.mapInArrow(
        add_permutations,
        "vec_id bigint, embedding array<double>, permutation array<smallint>",
    )


def _top_k_neighbours(
    candidates: DataFrame, k: int, *partition_cols: Column
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id", *partition_cols).orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
