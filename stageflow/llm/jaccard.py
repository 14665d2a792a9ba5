"""Compute exact near-duplicate groups with a Jaccard self-join of word shingles on PartEnum signatures.

1. Reduce exact duplicates to one representative.
2. Count signatures across the corpus. Each representative emits only its required signatures that are shared.
3. Merge the heavily overlapping buckets of a near-duplicate cluster into a neighbourhood, so that each member's
   shingles are shuffled once per neighbourhood instead of once per candidate pair.
4. Verify neighbourhoods in chunks of bounded size. Each chunk returns a spanning forest instead of all its pairs.
5. In multi-chunk neighbourhoods, compare only the outliers (members outside the largest component) with the
   other chunks. This keeps the cost linear for a near-duplicate cluster of any size.
6. If the outliers exceed one chunk, as when many pages share a template, first use shingle counts to prune
   members that cannot meet the similarity threshold, then compare the rest.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr, greatest, lit, nvl, sha2, unhex

from stageflow.llm.arrays import (
    from_binary,
    sizes_to_offsets,
    offsets_to_row_indices,
    run_starts,
    to_binary,
    to_list_array,
)
from stageflow.llm.corpus import (
    select_id_and_text,
    read_table,
    split_duplicates,
    without,
)
from stageflow.llm.counting import join_counts
from stageflow.llm.signatures import (
    Signatures,
    enumerate_signatures,
    build_shingle_sets,
)
from stageflow.operators.components import connected_components, star_edges
from stageflow.operators.joins import lookup_join
from stageflow.sources.scratch import materialize, materialize_with_count

_SHINGLES_PER_SET_IN_CHUNK = 1000
_MATRIX_CELLS = 1 << 22
_SETS_SCHEMA = "node bigint, digest binary, n_shingles bigint, signatures array<bigint>, shingles binary"
_MEMBER_COLUMNS = ["hub", "node", "component", "text_id", "n_shingles"]


@dataclass(frozen=True)
class _ShingleBlock:
    """The representatives in one block of documents, with their shingle sets and signatures."""

    rows: pa.Table
    shingles: np.ndarray
    offsets: np.ndarray
    signatures: Signatures

    @property
    def keys(self) -> list[np.ndarray]:
        return [self.signatures.values]


def near_duplicate_groups(
    documents: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    chunk_sets: int = 1024,
) -> DataFrame:
    """Return each row's ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two texts match if the Jaccard similarity of their shingle sets is at least ``percent`` percent. Text is split
    on whitespace, only ASCII letters are lowercased, and shingles are compared by 64-bit hash. A text shorter than
    ``shingle_words`` forms a single shingle. Null text and text without words have no shingles and never match.
    Rows with the same id share a component, and rows with a null id are dropped. Other columns are ignored.
    ``chunk_sets`` controls the work per task and does not affect the result.
    """
    if not 0 < percent <= 100:
        raise ValueError("the percentage must be from 1 to 100")
    texts = (
        select_id_and_text(documents)
        .filter("doc_id IS NOT NULL")
        .withColumn("digest", unhex(sha2("text", 256)))
    )
    members = materialize(texts.drop("text"))
    sets = materialize(
        _build_representative_sets(texts, members, percent, shingle_words)
    )
    members = lookup_join(
        members, sets.select("node", "digest", "n_shingles"), "digest"
    )
    members = materialize(
        members.selectExpr(
            "doc_id", "n_shingles", "if(n_shingles = 0, doc_id, node) AS node"
        )
    )
    same_id_edges = star_edges(members, "node", ["doc_id"])
    components = _find_duplicate_components(
        sets.filter("size(signatures) > 0"), same_id_edges, percent, chunk_sets
    )
    component_id = nvl("component", "node").alias("component_id")
    return lookup_join(members, components, "node").select(
        "doc_id", "n_shingles", component_id
    )


def drop_near_duplicates(
    documents: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Keep the documents with the smallest id in each near-duplicate group, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id belong to no group and are all kept.
    """
    groups = materialize(near_duplicate_groups(documents, percent, shingle_words))
    representatives = without(documents, groups.filter("doc_id != component_id"))
    unique_rows, duplicate_rows = split_duplicates(
        representatives, "doc_id", groups.filter("doc_id = component_id")
    )
    return unique_rows.union(duplicate_rows.dropDuplicates(["doc_id", "text"]))


def run_near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def _build_representative_sets(
    texts: DataFrame, members: DataFrame, percent: int, shingle_words: int
) -> DataFrame:
    """Return each distinct text's smallest id as ``node``, its emitted ``signatures`` and, if any, its ``shingles``."""
    min_ids = members.groupBy("digest").agg(F.min("doc_id").alias("first"))
    exact_duplicates = (
        lookup_join(members, min_ids, "digest").filter("doc_id != first").distinct()
    )
    # Deduplicate first to avoid skew: all duplicates of a row would land in the same block.
    unique_rows, duplicate_rows = split_duplicates(texts, "doc_id", members)
    texts = unique_rows.union(duplicate_rows.distinct())
    # Send a marker row to each exact duplicate's block to avoid joining the full texts.
    markers = exact_duplicates.selectExpr(
        "doc_id", "'' AS text", "digest", "true AS is_marker"
    )
    rows = texts.withColumn("is_marker", lit(False)).unionByName(markers)

    def build_shingle_block(block: pa.Table) -> _ShingleBlock:
        keys = list(zip(block["doc_id"].to_pylist(), block["digest"].to_pylist()))
        duplicate_keys = {
            key
            for key, is_marker in zip(keys, block["is_marker"].to_pylist())
            if is_marker
        }
        index_by_key = {
            key: index for index, key in enumerate(keys) if key not in duplicate_keys
        }
        block = block.take(pa.array(index_by_key.values(), pa.int64()))
        shingles, offsets = build_shingle_sets(block["text"], shingle_words)
        return _ShingleBlock(
            block, shingles, offsets, enumerate_signatures(shingles, offsets, percent)
        )

    return join_counts(rows, build_shingle_block, _build_postings, _SETS_SCHEMA)


def _build_postings(block: _ShingleBlock, counts: list[np.ndarray]) -> dict:
    signatures = block.signatures
    sizes = np.diff(block.offsets)
    posting_indices = np.flatnonzero(signatures.needed(counts[0]) & (counts[0] > 1))
    postings_per_set = np.bincount(
        signatures.sets[offsets_to_row_indices(signatures.offsets)[posting_indices]],
        minlength=len(sizes),
    )
    is_candidate = postings_per_set > 0
    return {
        "node": block.rows["doc_id"],
        "digest": block.rows["digest"],
        "n_shingles": sizes,
        "signatures": to_list_array(
            signatures.values[posting_indices].view(np.int64),
            sizes_to_offsets(postings_per_set),
        ),
        "shingles": to_binary(
            block.shingles[np.repeat(is_candidate, sizes)],
            sizes_to_offsets(sizes * is_candidate),
        ),
    }


def _build_neighbourhoods(sets: DataFrame) -> DataFrame:
    """Return ``(hub, node, n_shingles)`` rows such that any two nodes emitting the same signature share a hub.

    A bucket's leader is its node with the most signatures. A leader's hub is the top leader of any node in its buckets.
    """
    postings = sets.selectExpr(
        "node",
        "n_shingles",
        "size(signatures) AS reach",
        "explode(signatures) AS signature",
    )
    buckets = postings.groupBy("signature").agg(
        expr("max(struct(reach, node)) AS leader"), expr("count(*) AS n")
    )
    shared_postings = lookup_join(
        postings.drop("reach"), buckets.filter("n > 1").drop("n"), "signature", "inner"
    )
    memberships = materialize(
        shared_postings.select("leader", "node", "n_shingles").distinct()
    )
    top_leaders = memberships.groupBy("node").agg(F.max("leader").alias("best"))
    hubs = (
        lookup_join(memberships, top_leaders, "node")
        .groupBy("leader")
        .agg(expr("max(best).node AS hub"))
    )
    return materialize(
        lookup_join(memberships, hubs, "leader")
        .select("hub", "node", "n_shingles")
        .distinct()
    )


def _find_duplicate_components(
    sets: DataFrame, initial_edges: DataFrame, percent: int, chunk_sets: int
) -> DataFrame:
    """Return the ``component`` of every ``node`` that has a near-duplicate or appears in ``initial_edges``."""
    members = _build_neighbourhoods(sets)
    chunk_counts = materialize(
        members.groupBy("hub").agg(_required_chunk_count(chunk_sets).alias("chunks"))
    )
    members = lookup_join(members, chunk_counts, "hub")

    # Replicate the hub to every chunk so that the chunks of one cluster stay connected.
    chunked = members.filter("node != hub").selectExpr(
        "hub", "node", "pmod(xxhash64(node), chunks) AS tile"
    )
    chunked = chunked.union(
        chunk_counts.selectExpr(
            "hub", "hub AS node", "explode(sequence(0, chunks - 1)) AS tile"
        )
    )
    edges = _verify(
        chunked.selectExpr("*", "true AS probes", "true AS is_probed"), sets, percent
    )
    components = connected_components(edges.union(initial_edges)).drop("size")
    if chunk_counts.filter("chunks > 1").isEmpty():
        return components

    components = materialize(components)
    members = lookup_join(members.filter("chunks > 1"), components, "node").withColumn(
        "is_close", lit(True)
    )
    members = _with_outsider_flag(
        members.withColumn("component", nvl("component", "node"))
    )
    skewed_hubs = (
        members.filter("is_outsider")
        .groupBy("hub")
        .agg(_required_chunk_count(chunk_sets).alias("chunks"))
    )
    skewed_hubs, skewed_hub_count = materialize_with_count(
        skewed_hubs.filter("chunks > 1")
    )
    if skewed_hub_count:
        candidates = _filter_linkable_members(
            lookup_join(members, skewed_hubs, "hub", "semi"), sets, percent
        )
        members = lookup_join(members, skewed_hubs, "hub", "anti").unionByName(
            _with_outsider_flag(candidates)
        )
    cross_chunk_edges = _verify(
        _build_comparison_tiles(members, chunk_sets), sets, percent
    )
    return connected_components(
        cross_chunk_edges.union(components.select("node", "component"))
    ).drop("size")


def _required_chunk_count(chunk_sets: int) -> Column:
    return ceil(
        greatest(F.count("*"), F.sum("n_shingles") / _SHINGLES_PER_SET_IN_CHUNK)
        / chunk_sets
    )


def _with_outsider_flag(members: DataFrame) -> DataFrame:
    """Add ``is_outsider``, which flags members outside the largest component of their neighbourhood."""
    members = materialize(
        members.select("hub", "node", "n_shingles", "component", "is_close")
    )
    main_components = members.groupBy("hub", "component").count().groupBy("hub")
    main_components = main_components.agg(
        expr("max(struct(count, component)).component AS main")
    )
    return materialize(
        lookup_join(members, main_components, "hub")
        .withColumn("is_outsider", expr("component != main"))
        .drop("main")
    )


def _filter_linkable_members(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Keep members that could still match another component in their neighbourhood, and add ``is_close``.

    ``own`` counts a set's shingles found in no other component there; these add to every cross-component union
    but to no intersection. ``room`` is the largest ``own`` a matching set can have, given this set's shared
    shingles. ``is_close`` means ``own <= room``, which holds for at least one set in every matching pair.
    """
    sets = sets.selectExpr(
        "node", "xxhash64(digest) AS text_id", "n_shingles", "shingles"
    )
    member_sets = lookup_join(members.drop("n_shingles"), sets, "node", "inner").select(
        *_MEMBER_COLUMNS, "shingles"
    )
    schema = (
        "".join(f"{name} bigint, " for name in _MEMBER_COLUMNS)
        + "shingles array<bigint>"
    )
    member_shingles = member_sets.mapInArrow(_unpack_shingles, schema).selectExpr(
        *_MEMBER_COLUMNS, "explode(shingles) AS shingle"
    )
    shared_flags = member_shingles.groupBy("hub", "shingle").agg(
        expr("min(component) < max(component) AS is_shared")
    )
    shared_counts = (
        lookup_join(
            member_shingles,
            materialize(shared_flags.filter("is_shared")),
            ["hub", "shingle"],
            "semi",
        )
        .groupBy(*_MEMBER_COLUMNS)
        .count()
    )
    slack_expr = f"(100 * count) DIV {percent} - n_shingles AS room"
    bounds = materialize(
        shared_counts.selectExpr("*", "n_shingles - count AS own", slack_expr).filter(
            "room >= 0"
        )
    )
    min_exclusive_counts = bounds.groupBy("hub").agg(F.min("own").alias("fewest"))
    return (
        lookup_join(bounds, min_exclusive_counts, "hub")
        .filter("room >= fewest")
        .withColumn("is_close", expr("own <= room"))
    )


def _unpack_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.select(_MEMBER_COLUMNS).append_column(
            "shingles", to_list_array(*from_binary(batch["shingles"], np.int64))
        )


def _build_comparison_tiles(members: DataFrame, chunk_sets: int) -> DataFrame:
    """Build two tile grids per hub: ``is_close`` outliers vs. all members, other outliers vs. ``is_close`` members."""
    grid_keys = ["hub", "grid"]
    chunk_count = _required_chunk_count(chunk_sets)
    probes = members.filter("is_outsider").withColumn(
        "grid", expr("if(is_close, 0, 1)")
    )
    targets = members.withColumn(
        "grid", expr("explode(if(is_close, array(0, 1), array(0)))")
    )
    heights = probes.groupBy(grid_keys).agg(chunk_count.alias("height"))
    widths = targets.groupBy(grid_keys).agg(chunk_count.alias("width"))
    grid_shapes = materialize(heights.join(widths, grid_keys))
    probes = lookup_join(probes, grid_shapes, grid_keys, "inner").selectExpr(
        "*",
        "pmod(xxhash64(node), height) AS i",
        "explode(sequence(0, width - 1)) AS j",
        "true AS probes",
    )
    targets = lookup_join(targets, grid_shapes, grid_keys, "inner").selectExpr(
        "*",
        "explode(sequence(0, height - 1)) AS i",
        "pmod(xxhash64(node), width) AS j",
        "false AS probes",
    )
    tile_expr = "2 * (i * width + j) + grid AS tile"
    return probes.unionByName(targets).selectExpr(
        "hub", "node", tile_expr, "probes", "NOT probes AS is_probed"
    )


def _verify(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare each tile's probe and target sets, and return a spanning forest of the matches as ``(a, b)`` edges."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        left, right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("probes", "is_probed")
        )
        shingles, offsets = from_binary(tile["shingles"], np.uint64)
        overlaps = _intersection_sizes(shingles, offsets, left, right)
        sizes = np.diff(offsets)
        a, b = np.nonzero(
            100 * overlaps >= percent * (sizes[left, None] + sizes[right] - overlaps)
        )
        roots = _find_component_roots(len(nodes), left[a], right[b])
        return pa.table({"a": nodes, "b": nodes[roots]}).filter(nodes != nodes[roots])

    tile_sets = lookup_join(tiles, sets.select("node", "shingles"), "node", "inner")
    return tile_sets.groupBy("hub", "tile").applyInArrow(
        build_spanning_forest, "a bigint, b bigint"
    )


def _intersection_sizes(
    elements: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute left-by-right intersection sizes by multiplying binary matrices. Self-pairs may be undercounted."""
    order = np.argsort(elements)
    is_first = run_starts(elements[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = offsets_to_row_indices(offsets)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    set_count = len(offsets) - 1
    column_count = int(columns.max(initial=-1)) + 1
    step = max(1, _MATRIX_CELLS // set_count)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, column_count, step):
        chunk_slice = slice(*np.searchsorted(columns, [start, start + step]))
        matrix = np.zeros((set_count, min(step, column_count - start)), np.float32)
        matrix[rows[chunk_slice], columns[chunk_slice] - start] = 1
        overlaps += (matrix[left] @ matrix[right].T).astype(np.int64)
    return overlaps


def _find_component_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, return the smallest node index in its connected component."""
    roots = np.arange(count)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_cross_component = roots[a] != roots[b]
        a = roots[a[is_cross_component]]
        b = roots[b[is_cross_component]]
    return roots
