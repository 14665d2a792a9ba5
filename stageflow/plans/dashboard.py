"""Dashboard refresh job: apply pending writes, replace the export and recompute the reports from it.

Every stage is idempotent, so a failed job can simply be rerun: no request is applied twice, an
interrupted export is completed and the reports are replaced together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stageflow.operators.joins import union_by_name
from stageflow.plans.export import export_snapshot
from stageflow.plans.runs import stage
from stageflow.reports.durations import transition_durations
from stageflow.reports.funnel import status_funnel
from stageflow.reports.mentors import mentor_leaderboard
from stageflow.schema import REQUESTS, Tables
from stageflow.session import map_concurrently
from stageflow.sources.dataset import ParquetFolder, open_tables
from stageflow.sources.scratch import materialize, scratch_path, scratch_scope
from stageflow.sources.store import Store
from stageflow.writes.changes import apply_requests, load_current_tables
from stageflow.writes.replay import replay_request_log

REPORTS = {
    report.__name__: report
    for report in (status_funnel, transition_durations, mentor_leaderboard)
}


def refresh_dashboard(
    spark: SparkSession, data_dir: str, requests: DataFrame | None, export_dir: str
) -> Store:
    """Apply any new ``requests``, export the eleven tables to ``export_dir`` and publish ``REPORTS`` from that export.

    ``data_dir`` is never modified. Updated tables are stored in ``<export_dir>/_tables`` and the returned
    reports in ``<export_dir>/reports``. Raises ``StageFailed`` at the first stage that fails.
    """
    tables_dir = f"{export_dir}/_tables"
    if requests is not None:
        with stage("apply"):
            apply_requests(replay_request_log, spark, data_dir, tables_dir, requests)
    with stage("export"):
        export_snapshot(
            load_current_tables(Store(spark, tables_dir), data_dir),
            Store(spark, export_dir),
        )
    with stage("report"), scratch_scope(spark):
        exported = ParquetFolder(spark, export_dir)
        reports = map_concurrently(spark, REPORTS, lambda name: REPORTS[name](exported))
        return Store(spark, f"{export_dir}/reports").publish_in_place(reports)


def get_dashboard_metrics(reports: Tables) -> DataFrame:
    """Return the ``label``, primary count (``amount``) and primary ``measure`` for each row of the saved reports."""
    report_columns = {
        "status_funnel": ("current_status", "NULL", "total", "NULL"),
        "transition_durations": ("from_status", "NULL", "NULL", "avg_days"),
        "mentor_leaderboard": ("full_name", "mentor_id", "teams_mentored", "avg_score"),
    }
    return union_by_name(
        reports[name].selectExpr(
            f"'{name}' AS report",
            f"{label} AS label",
            f"bigint({mentor_id}) AS mentor_id",
            f"bigint({amount}) AS amount",
            f"CAST({measure} AS decimal(12, 2)) AS measure",
        )
        for name, (label, mentor_id, amount, measure) in report_columns.items()
    )


def run_refresh_dashboard_after_writes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return dashboard metrics ``before`` and ``after`` applying the request log, exporting to ``out_dir`` each time."""
    export_dir = out_dir or scratch_path(spark)
    metrics = []
    for phase, requests in (
        ("before", None),
        ("after", open_tables(spark, data_dir)[REQUESTS]),
    ):
        reports = refresh_dashboard(spark, data_dir, requests, export_dir)
        metrics.append(
            materialize(
                get_dashboard_metrics(reports).select(lit(phase).alias("phase"), "*")
            )
        )
    return union_by_name(metrics)
