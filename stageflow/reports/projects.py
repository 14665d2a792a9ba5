"""Project-level and hackathon-level metrics for dashboards."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from stageflow.functions.exact import mean_desc_sort_key, mean
from stageflow.functions.status import is_delivered
from stageflow.functions.times import days_between, timestamp_literal
from stageflow.operators.joins import lookup_join, union_by_name
from stageflow.operators.ordered import with_row_number
from stageflow.operators.ranking import rank_table
from stageflow.schema import HISTORY, Tables
from stageflow.session import map_concurrently
from stageflow.sources.dataset import open_tables
from stageflow.sources.scratch import materialize
from stageflow.sources.store import Store
from stageflow.views import (
    SCORE_IN_RANGE,
    final_scores,
    select_with_join_key,
    count_links,
    project_scores,
    projects_with_team,
    teams_with_track,
)

DEFAULT_AS_OF = datetime(2025, 1, 1)


def project_fact_table(tables: Tables) -> DataFrame:
    """Build one denormalized row per project with its team, track, headcounts, earliest milestones and scores."""
    team_facts = (
        teams_with_track(tables, "hackathon_id", how="left")
        .join(
            count_links(tables, "team_participant", "team_id", "members"),
            "team_id",
            "full",
        )
        .join(
            count_links(tables, "team_mentor", "team_id", "mentors"), "team_id", "full"
        )
    )
    milestones = (
        tables[HISTORY]
        .filter("status IN ('Approved', 'Delivered')")
        .groupBy("project_id")
        .agg(
            expr("min(changed_at) FILTER (WHERE status = 'Approved') AS approved_at"),
            expr("min(changed_at) FILTER (WHERE status = 'Delivered') AS delivered_at"),
        )
    )
    return (
        lookup_join(
            select_with_join_key(tables, "project", "team_id", "current_status"),
            team_facts,
            "team_id",
        )
        .join(milestones, "project_id", "left")
        .join(project_scores(tables), "project_id", "left")
        .fillna(0, ["members", "mentors", "evaluations"])
        .select(
            "project_id",
            "team_id",
            "hackathon_id",
            "track_name",
            "current_status",
            "members",
            "mentors",
            "approved_at",
            "delivered_at",
            "evaluations",
            mean("total", "evaluations").alias("mean_score"),
            expr("CAST(best_score AS decimal(5, 2)) AS best_score"),
        )
    )


def project_standings(tables: Tables) -> DataFrame:
    """Rank scored projects by exact mean score within their track, within their hackathon and overall.

    Only each judge's latest in-range score for a project is used. Ties share a rank and leave gaps.
    """
    partition_cols_by_rank = {
        "track_rank": ["track_id"],
        "hackathon_rank": ["hackathon_id"],
        "overall_rank": [],
    }
    scored_df = materialize(
        final_scores(tables)
        .groupBy("project_id")
        .agg(expr("count(*) AS judges"), expr("sum(score) AS total"))
        .join(projects_with_team(tables, ["hackathon_id", "track_id"]), "project_id")
        .withColumn("standing", mean_desc_sort_key("total", "judges"))
    )
    rank_tables = map_concurrently(
        scored_df.sparkSession,
        partition_cols_by_rank,
        lambda name: rank_table(
            scored_df, partition_cols_by_rank[name], "standing", name
        ),
    )
    ranked_df = scored_df
    for name, partition_cols in partition_cols_by_rank.items():
        ranked_df = lookup_join(
            ranked_df, rank_tables[name], [*partition_cols, "standing"]
        )
    mean_score = mean("total", "judges").alias("mean_score")
    return ranked_df.select(
        "project_id",
        "hackathon_id",
        "track_id",
        "judges",
        mean_score,
        *partition_cols_by_rank
    )


def evaluation_backlog(tables: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Return delivered projects with no in-range score, numbered per hackathon by their latest delivery time."""
    scored_project_ids = (
        tables["evaluation"].filter(SCORE_IN_RANGE).select("project_id").distinct()
    )
    deliveries_by_project = (
        tables[HISTORY].filter("status = 'Delivered'").groupBy("project_id")
    )
    backlog_df = (
        projects_with_team(tables, ["hackathon_id"], "current_status")
        .filter("current_status = 'Delivered'")
        .join(scored_project_ids, "project_id", "anti")
        .join(
            deliveries_by_project.agg(expr("max(changed_at) AS delivered_at")),
            "project_id",
            "left",
        )
        .select("project_id", "hackathon_id", "delivered_at")
        .withColumn(
            "waiting_days", days_between(col("delivered_at"), timestamp_literal(as_of))
        )
    )
    return with_row_number(
        backlog_df,
        ["hackathon_id"],
        ["delivered_at IS NULL", "delivered_at", "project_id"],
        "queue_no",
    )


def hackathon_scorecard(tables: Tables) -> DataFrame:
    """Return one row of KPIs per hackathon. ``unplaced`` counts participants with no team in that hackathon."""
    teams = select_with_join_key(tables, "team", "hackathon_id")

    def get_linked_ids(link_table: str, id_col: str) -> DataFrame:
        links = lookup_join(
            tables[link_table].select("team_id", id_col).dropna(),
            teams,
            "team_id",
            "inner",
        )
        return links.select(id_col, "hackathon_id").distinct()

    team_members = get_linked_ids("team_participant", "participant_id").withColumn(
        "placed", lit(True)
    )
    participants = select_with_join_key(
        tables, "participant", "hackathon_id"
    ).distinct()
    projects = select_with_join_key(
        tables, "project", "team_id", "current_status"
    ).join(project_scores(tables), "project_id", "left")
    metric_dfs = [
        participants.join(
            team_members, ["participant_id", "hackathon_id"], "left"
        ).selectExpr(
            "hackathon_id", "1 AS participants", "int(placed IS NULL) AS unplaced"
        ),
        teams.selectExpr("hackathon_id", "1 AS teams"),
        get_linked_ids("team_mentor", "mentor_id").selectExpr(
            "hackathon_id", "1 AS mentors"
        ),
        lookup_join(projects, teams, "team_id", "inner")
        .withColumn("delivered", is_delivered("current_status").cast("int"))
        .selectExpr(
            "hackathon_id", "1 AS projects", "delivered", "evaluations", "total"
        ),
    ]
    count_cols = [
        "participants",
        "unplaced",
        "teams",
        "mentors",
        "projects",
        "delivered",
        "evaluations",
    ]
    totals = (
        union_by_name(metric_dfs)
        .groupBy("hackathon_id")
        .agg(*(F.sum(name).alias(name) for name in [*count_cols, "total"]))
    )
    return (
        select_with_join_key(tables, "hackathon")
        .join(totals, "hackathon_id", "left")
        .fillna(0, count_cols)
        .select(
            "hackathon_id",
            *count_cols,
            mean("total", "evaluations").alias("mean_score")
        )
    )


def run_project_fact_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish and return the ``project_fact`` table for ``data_dir``, replacing any previous version."""
    fact_df = project_fact_table(open_tables(spark, data_dir))
    return Store(spark, out_dir).publish({"project_fact": fact_df})["project_fact"]


def run_project_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute project rankings from the tables in ``data_dir``."""
    return project_standings(open_tables(spark, data_dir))


def run_evaluation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog of projects awaiting evaluation from the tables in ``data_dir``."""
    return evaluation_backlog(open_tables(spark, data_dir))


def run_hackathon_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-hackathon KPIs from the tables in ``data_dir``."""
    return hackathon_scorecard(open_tables(spark, data_dir))
