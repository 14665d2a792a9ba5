"""Exact top-k matching by set overlap, without a cross join of seekers and offers within each scope.

The distinct item sets of both sides traverse a tree of item subsets breadth-first, one level per iteration,
visiting only subsets common to a seeker and an offer. At each subset, seekers are compared with a few
candidates: the offers with the lowest ids. An offer whose intersection with a seeker is exactly S can be in
that seeker's top k only if it is a candidate at S or at an ancestor of S, since any lower offer containing S
overlaps at least as much and wins the tie.

A branch is pruned once its remaining items cannot improve the seeker's current matches. Items are ordered
rarest first so that pruning happens early. The number of rows per set grows slowly with the size of the other
side, up to a bound determined by the set's own items.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from stageflow.operators.joins import lookup_join, union_by_name
from stageflow.operators.ranking import first_rows
from stageflow.session import decoded_sizes, run_concurrently
from stageflow.sources.scratch import materialize, materialize_with_count

TOP_CANDIDATES = 16
_NODE_KEYS = ["scope", "subset"]


def find_best_overlaps(seeker_items: DataFrame, offers: DataFrame, k: int) -> DataFrame:
    """Return each seeker's top ``k`` offers in its scope, by most ``shared`` items (at least one), then lowest offer.

    ``seeker_items`` has ``scope``, ``seeker`` and one ``item`` per row; a seeker has a single scope. ``offers``
    has one row per ``scope`` and ``offer`` with its sorted, distinct ``items``. The result has
    ``seeker``, ``choice_no``, ``offer`` and ``shared``.
    """
    with decoded_sizes(seeker_items.sparkSession):
        return materialize(_best_offers_per_seeker(seeker_items, offers, k))


def _best_offers_per_seeker(
    seeker_items: DataFrame, offers: DataFrame, k: int
) -> DataFrame:
    offers = first_rows(offers, ["scope", "items"], ["offer"], k)
    offer_items = materialize(
        offers.selectExpr("scope", "offer", "explode(items) AS item")
    )
    item_counts = offer_items.groupBy("scope", "item").count()

    def collect_rarest_first(df: DataFrame, id_column: str) -> DataFrame:
        grouped = lookup_join(df, item_counts, ["scope", "item"], "inner").groupBy(
            "scope", id_column
        )
        return materialize(
            grouped.agg(
                expr("sort_array(collect_set(struct(count, item))).item AS untried")
            )
        )

    seekers, candidates = run_concurrently(
        seeker_items.sparkSession,
        lambda: collect_rarest_first(seeker_items, "seeker"),
        lambda: collect_rarest_first(offer_items, "offer"),
    )
    profiles = seekers.groupBy("scope", "untried").agg(expr("min(seeker) AS profile"))
    best_offers = _search_subsets(profiles, candidates, k)
    seekers = lookup_join(seekers, profiles.hint("merge"), ["scope", "untried"])
    return seekers.join(best_offers.hint("merge"), "profile").drop(
        "profile", "scope", "untried"
    )


def _search_subsets(profiles: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` offers per ``profile``. Each comparison is a lower bound on ``shared``; at least one is exact."""
    root_sql = "slice(untried, 1, 0) AS subset"
    max_candidates = max(TOP_CANDIDATES, k)
    top_k = []
    profiles = profiles.selectExpr("*", root_sql)
    candidates = candidates.selectExpr("*", root_sql)
    for depth in count():
        node_stats = candidates.groupBy(*_NODE_KEYS).agg(
            expr("count(*) AS crowd"), expr("max(size(untried)) AS reach")
        )
        nodes = first_rows(candidates, _NODE_KEYS, ["offer"], max_candidates).groupBy(
            *_NODE_KEYS
        )
        nodes = nodes.agg(
            expr("collect_list(struct(offer, untried)) AS leaders"),
            expr("max(offer) AS last"),
        )
        score_sql = f"it -> struct(-{depth} - size(array_intersect(untried, it.untried)) AS lack, it.offer)"
        best_at_node = expr(
            f"slice(sort_array(transform(leaders, {score_sql})), 1, {k})"
        )
        # Force a sort-merge join: Spark estimates the profiles at their size before the explode and would broadcast them.
        profiles = lookup_join(
            profiles.drop("floor"),
            nodes.join(node_stats, _NODE_KEYS).hint("merge"),
            _NODE_KEYS,
            "inner",
        )
        profiles = materialize(
            profiles.withColumn("best", best_at_node).drop("leaders")
        )
        matches = (
            profiles.selectExpr("profile", "inline(best)")
            .filter("lack < 0")
            .withColumn("shared", -col("lack"))
        )
        top_k = [materialize(_top_k_offers(union_by_name([*top_k, matches]), k))]

        # A remaining offer at this node must share more than `floor` items to displace the profile's k-th match.
        profiles = lookup_join(
            profiles.filter(f"crowd > {max_candidates}"),
            top_k[0].filter(f"choice_no = {k}"),
            "profile",
        )
        profiles = profiles.withColumn(
            "floor", expr("nvl(shared - int(offer > last), 0)")
        )
        profiles, active_count = materialize_with_count(
            profiles.filter(f"{depth} + least(size(untried), reach) > floor")
        )
        if not active_count:
            return top_k[0]
        thresholds = profiles.groupBy(*_NODE_KEYS, "last").agg(
            expr("min(floor) AS floor")
        )
        candidates = _expand_subsets(
            lookup_join(candidates, thresholds, _NODE_KEYS, "inner").filter(
                "offer > last"
            ),
            "offer",
        )
        profiles = _expand_subsets(profiles, "profile")
        candidates = materialize(
            lookup_join(
                candidates, profiles.select(*_NODE_KEYS).distinct(), _NODE_KEYS, "semi"
            ).drop("floor")
        )


def _top_k_offers(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("profile").orderBy(desc("shared"), "offer")
    )
    offers = matches.groupBy("profile", "offer").agg(expr("max(shared) AS shared"))
    return offers.withColumn("choice_no", rank).filter(col("choice_no") <= k)


def _expand_subsets(df: DataFrame, id_column: str) -> DataFrame:
    """Emit one child subset per ``untried`` item, pruning those whose maximum overlap cannot exceed ``floor``."""
    expanded = df.selectExpr("*", "posexplode(untried) AS (place, item)").selectExpr(
        "scope",
        id_column,
        "floor",
        "concat(subset, array(item)) AS subset",
        "slice(untried, place + 2, size(untried)) AS untried",
    )
    return expanded.filter("size(subset) + size(untried) > floor")
