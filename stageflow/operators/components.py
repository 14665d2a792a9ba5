"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each iteration
every node merges into the neighbour with the lowest hash, which shrinks any graph by a constant factor,
so even long chains take a logarithmic number of iterations and the total work is linear.
"""

from collections.abc import Sequence

import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from stageflow.operators.joins import lookup_join
from stageflow.session import rows_per_task
from stageflow.sources.scratch import materialize, materialize_with_count


def star_edges(df: DataFrame, node_col: str, group_cols: Sequence[str]) -> DataFrame:
    """Group nodes by ``group_cols`` and return edges ``(a, b)`` from each node to the smallest node in its group."""
    groups = df.groupBy(*group_cols).agg(
        F.min(node_col).alias("_lowest"), F.max(node_col).alias("_highest")
    )
    joined_df = lookup_join(
        df, groups.filter("_lowest < _highest"), group_cols, "inner"
    )
    return joined_df.selectExpr(f"{node_col} AS a", "_lowest AS b").filter("a != b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with its ``component`` (smallest node id) and component ``size``."""
    edges = materialize(edges.selectExpr("bigint(a) AS a", "bigint(b) AS b"))
    merge_maps = []
    while True:
        merge_maps.append(
            materialize(_choose_merge_targets(edges, salt=len(merge_maps)))
        )
        edges, num_edges = materialize_with_count(
            _contract_edges(edges, merge_maps[-1])
        )
        if num_edges <= rows_per_task(edges.sparkSession):
            break
    if num_edges:
        merge_maps.append(_local_union_find(edges))

    roots = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        target_roots = roots.selectExpr("node AS target", "target AS root")
        roots = materialize(
            lookup_join(merge_map, target_roots, "target").selectExpr(
                "node", "nvl(root, target) AS target"
            )
        )
    components = roots.groupBy("target").agg(
        expr("min(node) AS component"), expr("count(*) AS size")
    )
    return lookup_join(roots, components, "target").drop("target")


def _choose_merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({salt}, a) < xxhash64({salt}, b), a, b) AS target",
    )
    return endpoints.groupBy("node").agg(
        expr(f"min_by(target, xxhash64({salt}, target)) AS target")
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges,
            merge_map.selectExpr(f"node AS {endpoint}", f"target AS new_{endpoint}"),
            endpoint,
            "inner",
        )
    non_loop_edges = edges.filter("new_a != new_b")
    return non_loop_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


def _local_union_find(edges: DataFrame) -> DataFrame:
    """Run union-find on the remaining edges to avoid many small iterations. The edges must fit in one task."""

    def union_find(table: pyarrow.Table) -> pyarrow.Table:
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for a, b in zip(table["a"].to_pylist(), table["b"].to_pylist()):
            parent[find_root(a)] = find_root(b)
        return pyarrow.table(
            {"node": list(parent), "target": [find_root(node) for node in parent]}
        )

    return edges.groupBy(lit(True)).applyInArrow(
        union_find, "node bigint, target bigint"
    )
