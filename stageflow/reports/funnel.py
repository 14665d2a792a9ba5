"""Project lifecycle funnel reports: current totals, rollups by hackathon and track, and daily snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from stageflow.functions.status import (
    STAGES,
    is_valid_status,
    status_to_stage,
    stage_to_status,
)
from stageflow.schema import Tables
from stageflow.sources.dataset import open_tables
from stageflow.views import projects_with_team, status_log


def status_funnel(tables: Tables) -> DataFrame:
    """Count projects per current status, in lifecycle order. Invalid and null statuses sort last."""
    totals = tables["project"].groupBy("current_status").agg(expr("count(*) AS total"))
    return totals.orderBy(
        status_to_stage("current_status").asc_nulls_last(), "current_status"
    )


def status_funnel_rollup(tables: Tables) -> DataFrame:
    """Compute the five-stage funnel per track, per hackathon and overall.

    ``total`` counts the projects currently at a stage and ``reached`` those at or beyond it; ``conversion`` is
    the fraction of projects reaching the previous stage that also reached this one.
    """
    group_columns = ["hackathon_id", "track_id"]
    projects = projects_with_team(tables, group_columns, "current_status").filter(
        is_valid_status("current_status")
    )
    per_track = (
        projects.withColumn("stage", status_to_stage("current_status"))
        .groupBy(*group_columns)
        .agg(
            *(
                expr(f"count_if(stage >= {stage}) AS reached_{stage}")
                for stage in STAGES
            )
        )
    )
    funnels = per_track.rollup(*group_columns).agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'track' WHEN 1 THEN 'hackathon' ELSE 'all' END AS grain"
        ),
        array(*(F.sum(f"reached_{stage}") for stage in STAGES)).alias("funnel"),
    )
    return (
        funnels.filter("funnel[0] > 0")
        .selectExpr("*", "posexplode(funnel) AS (place, reached)")
        .selectExpr(
            "grain",
            *group_columns,
            "place + 1 AS stage_no",
            "reached - nvl(get(funnel, place + 1), 0) AS total",
            "reached",
            "try_divide(reached, get(funnel, place - 1)) AS conversion",
        )
    )


def daily_status_backlog(tables: Tables) -> DataFrame:
    """Return the end-of-day project count and the number of log entries for each log date and status.

    Each project-day contributes +1 to its end-of-day status and -1 to its previous end-of-day status;
    running sums of these deltas give the funnel. Both windows have at most one row per date in each partition.
    """
    project_days = (
        status_log(tables)
        .groupBy("project_id", expr("CAST(changed_at AS date)").alias("log_date"))
        .agg(
            expr("max(struct(changed_at, id, stage)).stage AS closed_in"),
            *(expr(f"count_if(stage = {stage}) AS logged_{stage}") for stage in STAGES),
        )
        .selectExpr(
            "*",
            "lag(closed_in) OVER (PARTITION BY project_id ORDER BY log_date) AS opened_in",
        )
    )
    stage_aggs = (
        expr(
            f"""struct({stage} AS stage, sum(logged_{stage}) AS logged,
                       count_if(closed_in = {stage}) - count_if(opened_in = {stage}) AS gained)"""
        )
        for stage in STAGES
    )
    daily_deltas = project_days.groupBy("log_date").agg(
        array(*stage_aggs).alias("stages")
    )
    return daily_deltas.selectExpr("log_date", "inline(stages)").select(
        "log_date",
        stage_to_status("stage").alias("status"),
        expr("sum(gained) OVER (PARTITION BY stage ORDER BY log_date) AS projects"),
        "logged",
    )


def run_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count projects per current status for the tables in ``data_dir``."""
    return status_funnel(open_tables(spark, data_dir))


def run_status_funnel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel per track, per hackathon and overall for the tables in ``data_dir``."""
    return status_funnel_rollup(open_tables(spark, data_dir))


def run_daily_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day funnel snapshots for the tables in ``data_dir``."""
    return daily_status_backlog(open_tables(spark, data_dir))
