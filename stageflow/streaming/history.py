"""Incrementally maintain tables from an audit log whose rows may be out of order or duplicated."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stageflow.functions.status import is_valid_status
from stageflow.functions.times import days_between
from stageflow.operators.joins import union_by_name
from stageflow.reports.durations import delivery_times
from stageflow.schema import HISTORY
from stageflow.sources.store import Append, Store, Upsert, Write
from stageflow.streaming.batches import (
    CATCH_UP,
    Pace,
    first_arrivals,
    follow_table,
    named_in,
)
from stageflow.views import timestamped_history


def latest_entries(history: DataFrame) -> DataFrame:
    """Return each project's latest entry and earliest timestamp, breaking ties by highest id.

    The aggregation state has a fixed size per project.
    """
    return (
        timestamped_history(history)
        .filter(is_valid_status("status"))
        .groupBy("project_id")
        .agg(
            expr("max(struct(changed_at, id, status)) AS latest"),
            expr("min(changed_at) AS first_seen_at"),
        )
        .selectExpr(
            "project_id",
            "latest.id AS history_id",
            "latest.status",
            "latest.changed_at",
            "first_seen_at",
        )
    )


def update_current_status(changed: DataFrame, store: Store) -> Mapping[str, Write]:
    """Upsert changed projects into ``current_status`` and apply the count deltas to ``status_funnel``."""
    count_dfs = [changed.selectExpr("status", "1L AS projects")]
    if "current_status" in store:
        previous_statuses = named_in(changed, "project_id", store["current_status"])
        count_dfs += [
            previous_statuses.selectExpr("status", "-1L AS projects"),
            store["status_funnel"],
        ]
    funnel = (
        union_by_name(count_dfs)
        .groupBy("status")
        .agg(expr("sum(projects) AS projects"))
        .filter("projects > 0")
    )
    return {"current_status": Upsert(changed, ["project_id"]), "status_funnel": funnel}


def new_sightings(history: DataFrame) -> DataFrame:
    """Deduplicate entry ids and project ids per date and status; ``is_entry`` distinguishes the two."""
    occurrences = history.filter(is_valid_status("status")).selectExpr(
        "CAST(changed_at AS date) AS log_date",
        "status",
        "stack(2, true, id, false, project_id) AS (is_entry, seen)",
    )
    return first_arrivals(occurrences.dropna())


def update_daily_counts(sightings: DataFrame, store: Store) -> Mapping[str, Write]:
    """Add new entry and project counts to ``daily_status_count``, which has one row per calendar date and status."""
    counts = sightings.selectExpr(
        "log_date",
        "status",
        "int(is_entry) AS changes",
        "int(NOT is_entry) AS projects",
    )
    if "daily_status_count" in store:
        counts = counts.union(store["daily_status_count"])
    aggregations = (expr("sum(changes) AS changes"), expr("sum(projects) AS projects"))
    return {
        "daily_status_count": counts.groupBy("log_date", "status").agg(*aggregations)
    }


def milestones_of(history: DataFrame) -> DataFrame:
    """Return the Approved and Delivered rows that have a project id and a timestamp."""
    milestones = timestamped_history(history).filter(
        "status IN ('Approved', 'Delivered')"
    )
    return milestones.select("project_id", "status", "changed_at")


def update_delivery_times(milestones: DataFrame, store: Store) -> Mapping[str, Write]:
    """Recompute ``delivery_time`` for projects with new Approved or Delivered rows.

    A late-arriving approval can make any previously received delivery the first one after approval, so all
    these rows are retained. Storing them in the ``milestone`` table keeps a project with many deliveries
    from overloading a single task.
    """
    new_milestones = all_milestones = milestones.distinct()
    if "milestone" in store:
        all_milestones = new_milestones.union(
            named_in(new_milestones, "project_id", store["milestone"])
        )
    elapsed_days = days_between(col("approved_at"), col("delivered_at"))
    durations = (
        delivery_times(all_milestones)
        .filter("delivered_at IS NOT NULL")
        .withColumn("elapsed_days", elapsed_days)
    )
    return {
        "milestone": Append(new_milestones, "project_id"),
        "delivery_time": Upsert(durations, ["project_id"]),
    }


def run_stream_current_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Stream the audit log in ``data_dir``, resuming from ``out_dir``; return each project's latest status."""
    store = Store(spark, out_dir)
    follow_table(
        data_dir, HISTORY, latest_entries, store, update_current_status, pace, "update"
    )
    return store["current_status"]


def run_stream_daily_status_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Stream the audit log in ``data_dir``, resuming from ``out_dir``.

    Return change and project counts per day and status.
    """
    store = follow_table(
        data_dir,
        HISTORY,
        new_sightings,
        Store(spark, out_dir),
        update_daily_counts,
        pace,
        "update",
    )
    return store["daily_status_count"]


def run_stream_delivery_times(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Stream the audit log in ``data_dir``, resuming from ``out_dir``; return each project's time to delivery."""
    store = follow_table(
        data_dir,
        HISTORY,
        milestones_of,
        Store(spark, out_dir),
        update_delivery_times,
        pace,
    )
    return store["delivery_time"]
