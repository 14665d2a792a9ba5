"""Incrementally maintain mentor score totals and rankings as evaluations arrive."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stageflow.functions.exact import mean_desc_sort_key, mean
from stageflow.operators.joins import lookup_join, mark
from stageflow.operators.ranking import rank_table
from stageflow.schema import Tables
from stageflow.sources.dataset import open_tables
from stageflow.sources.scratch import materialize
from stageflow.sources.store import Append, Store, Upsert, Write
from stageflow.streaming.batches import (
    CATCH_UP,
    Pace,
    first_arrivals,
    follow_table,
    named_in,
    pinned_snapshot,
)
from stageflow.views import SCORE_IN_RANGE, select_with_join_key


def add_to_totals(
    snapshot: Tables, scores: DataFrame, store: Store
) -> Mapping[str, Write]:
    """Add each team's new scores to ``mentor_total`` for all of its mentors.

    ``scored_team`` tracks the teams that have already been counted.
    """
    projects = materialize(
        named_in(
            scores,
            "project_id",
            select_with_join_key(snapshot, "project", "team_id").dropna(),
        )
    )
    team_scores = (
        lookup_join(scores, projects, "project_id", "inner")
        .groupBy("team_id")
        .agg(
            expr("count(*) AS evaluations"),
            expr("sum(score) AS total"),
            expr("max(score) AS best_score"),
        )
    )
    counted_teams = store.get("scored_team", team_scores.select("team_id").limit(0))
    team_scores = materialize(
        mark(team_scores, named_in(projects, "team_id", counted_teams), "counted")
    )

    assignments = materialize(
        named_in(team_scores, "team_id", snapshot["team_mentor"]).distinct()
    )
    mentors = named_in(
        assignments, "mentor_id", select_with_join_key(snapshot, "mentor")
    )
    deltas = lookup_join(
        lookup_join(assignments, mentors, "mentor_id", "semi"),
        team_scores,
        "team_id",
        "inner",
    )
    deltas = deltas.selectExpr(
        "mentor_id",
        "bigint(NOT counted) AS scored_teams",
        "evaluations",
        "total",
        "best_score",
    )
    if "mentor_total" in store:
        deltas = deltas.unionByName(
            named_in(assignments, "mentor_id", store["mentor_total"])
        )
    totals = deltas.groupBy("mentor_id").agg(
        expr("sum(scored_teams) AS scored_teams"),
        expr("sum(evaluations) AS evaluations"),
        expr("CAST(sum(total) AS decimal(20, 2)) AS total"),
        expr("max(best_score) AS best_score"),
    )
    return {
        "scored_team": Append(
            team_scores.filter("NOT counted").select("team_id"), "team_id"
        ),
        "mentor_total": Upsert(totals, ["mentor_id"]),
    }


def ranked_mentors(store: Store) -> DataFrame:
    """Return each mentor's current totals and rank by exact mean score.

    One score can change every mentor's rank, so ranks are computed on read rather than stored.
    """
    totals = store["mentor_total"].withColumn(
        "standing", mean_desc_sort_key("total", "evaluations")
    )
    return lookup_join(
        totals, rank_table(totals, [], "standing", "ranking"), "standing"
    ).select(
        "mentor_id",
        "scored_teams",
        "evaluations",
        mean("total", "evaluations").alias("mean_score"),
        "best_score",
        "ranking",
    )


def run_stream_mentor_leaderboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Stream the evaluations in ``data_dir``, resuming from ``out_dir``; return the mentor ranking.

    Duplicate evaluations and out-of-range scores are dropped.
    """

    def deduplicate_valid_scores(evaluations: DataFrame) -> DataFrame:
        return first_arrivals(
            evaluations.filter(SCORE_IN_RANGE).select("id", "project_id", "score")
        )

    store = Store(spark, out_dir)
    tables = open_tables(spark, data_dir)
    snapshot = pinned_snapshot(
        store,
        project=tables["project"].select("id", "team_id"),
        team_mentor=tables["team_mentor"].select("team_id", "mentor_id"),
        mentor=tables["mentor"].select("id"),
    )
    process_batch = partial(add_to_totals, snapshot)
    return ranked_mentors(
        follow_table(
            data_dir,
            "evaluation",
            deduplicate_valid_scores,
            store,
            process_batch,
            pace,
            "update",
        )
    )
