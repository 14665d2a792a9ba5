"""Status history reports from the audit log: transitions, validity intervals and time in status.

Each project's rows are ordered by timestamp, then id. Redelivered rows are deduplicated, and rows without
a project, a timestamp or a valid status are excluded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, percentile_approx

from stageflow.functions.status import stage_to_status
from stageflow.functions.times import days_between
from stageflow.operators.ordered import (
    SlicedWindowFunction,
    count_preceding,
    lead_value,
    min_preceding,
    lag_non_null,
    with_window_columns,
)
from stageflow.schema import Tables
from stageflow.sources.dataset import open_tables
from stageflow.sources.scratch import scratch_scope
from stageflow.sources.store import Store
from stageflow.views import status_log

_QUANTILE_ACCURACY = 10_000


def _with_next_entry(
    tables: Tables, **extra_columns: SlicedWindowFunction
) -> DataFrame:
    entries = with_window_columns(
        status_log(tables),
        ["project_id"],
        ["changed_at", "id"],
        next_stage=lead_value("stage"),
        next_at=lead_value("changed_at"),
        **extra_columns,
    )
    return entries.withColumn("days", days_between(col("changed_at"), col("next_at")))


def status_transition_matrix(tables: Tables) -> DataFrame:
    """Return the observed status transitions, including skips and reversals, with their share and mean duration."""
    per_project = (
        _with_next_entry(tables)
        .filter("next_stage IS NOT NULL")
        .groupBy("stage", "next_stage", "project_id")
        .agg(expr("count(*) AS moves"), expr("sum(days) AS days"))
    )
    transitions = per_project.groupBy("stage", "next_stage").agg(
        expr("sum(moves) AS moves"),
        expr("count(*) AS projects"),
        expr("sum(days) AS days"),
    )
    return transitions.select(
        stage_to_status("stage").alias("from_status"),
        stage_to_status("next_stage").alias("to_status"),
        expr("""CASE WHEN next_stage = stage THEN 'repeat'
                    WHEN next_stage = stage + 1 THEN 'advance'
                    WHEN next_stage > stage THEN 'skip'
                    ELSE 'reversal' END AS move_kind"""),
        "moves",
        "projects",
        expr("moves / sum(moves) OVER (PARTITION BY stage) AS share"),
        expr("days / moves AS mean_days"),
    )


def approx_stay_quantiles(tables: Tables) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of days until the next log entry, per status."""
    by_stage = _with_next_entry(tables).filter("next_at IS NOT NULL").groupBy("stage")
    return by_stage.agg(
        expr("count(*) AS stays"),
        percentile_approx("days", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    ).select(
        stage_to_status("stage").alias("status"),
        "stays",
        expr("quantiles[0] AS p50_days"),
        expr("quantiles[1] AS p90_days"),
        expr("quantiles[2] AS p99_days"),
    )


def status_intervals(tables: Tables) -> DataFrame:
    """Collapse each project's consecutive entries with the same status into an interval, valid until the next begins."""
    entries = _with_next_entry(
        tables, earlier=count_preceding(), first_at=min_preceding("changed_at")
    )
    interval_ends = entries.filter("next_stage IS DISTINCT FROM stage").selectExpr(
        "project_id",
        "stage",
        "earlier + 1 AS rows_so_far",
        "nvl(first_at, changed_at) AS first_at",
        "next_at AS valid_to",
    )
    intervals = with_window_columns(
        interval_ends,
        ["project_id"],
        ["rows_so_far"],
        earlier_stays=count_preceding(),
        earlier_rows=lag_non_null("rows_so_far"),
        began_at=lag_non_null("valid_to"),
    )
    return intervals.select(
        "project_id",
        expr("earlier_stays + 1 AS stay_no"),
        stage_to_status("stage").alias("status"),
        expr("nvl(began_at, first_at) AS valid_from"),
        "valid_to",
        expr("rows_so_far - nvl(earlier_rows, 0) AS log_rows"),
    )


def run_status_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the status transition matrix for the tables in ``data_dir``."""
    return status_transition_matrix(open_tables(spark, data_dir))


def run_approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time-in-status percentiles for the tables in ``data_dir``."""
    return approx_stay_quantiles(open_tables(spark, data_dir))


def run_status_intervals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the validity intervals of the audit log in ``data_dir`` as ``status_interval`` and return them."""
    store = Store(spark, out_dir)
    with scratch_scope(spark):
        store.publish(
            {"status_interval": status_intervals(open_tables(spark, data_dir))}
        )
    return store["status_interval"]
