"""Validate streaming write requests against a fixed snapshot of the other tables.

Each micro-batch is validated with the same rules as the bulk job, against the snapshot plus the rows accepted
by earlier batches. That state is a published table rather than per-key state, so skewed keys (a mentor with a
million teams, or a project receiving a third of the requests) are still distributed across many tasks. The
snapshot and state are sorted by key, so each batch reads only the relevant key ranges. Batches are processed
in file arrival order, and requests within a batch are ordered by ``seq``.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stageflow.operators.joins import union_by_name
from stageflow.schema import HISTORY, REQUESTS, SPECS, Tables
from stageflow.sources.dataset import open_tables
from stageflow.sources.scratch import materialize
from stageflow.sources.store import Append, Store, Upsert, Write
from stageflow.streaming.batches import (
    CATCH_UP,
    Pace,
    follow_table,
    named_in,
    pinned_snapshot,
)
from stageflow.views import get_max_id
from stageflow.writes.changes import ACCEPTED, DEFAULT_WRITE_TIME
from stageflow.writes.evaluations import (
    decide_submissions,
    evaluation_rows,
    numbered_acceptances,
)
from stageflow.writes.memberships import decide_members, decide_mentors
from stageflow.writes.projects import (
    decide_creations,
    decide_updates,
    log_entries,
    status_changes,
    status_settings,
)

DECISION = "decision"
ACCEPTED_PAIR = "accepted_pair"


def _load_link_tables(
    snapshot: Tables, batch: DataFrame, store: Store, link_table: str
) -> Tables:
    """Load the snapshot rows and previously accepted pairs needed to validate a batch of link requests."""
    capacity = SPECS[link_table].capacity
    pairs = (
        snapshot[link_table].unionByName(store[ACCEPTED_PAIR])
        if ACCEPTED_PAIR in store
        else snapshot[link_table]
    )
    parents = {
        name: named_in(batch, f"{name}_id", snapshot[name], "id")
        for name in (capacity.owner, capacity.partner)
    }
    return {**parents, link_table: named_in(batch, capacity.owner_id, pairs)}


def _build_link_writes(
    decisions: DataFrame, link_table: str, count_col: str
) -> Mapping[str, Write]:
    decisions = materialize(
        decisions.withColumnRenamed("held_after", count_col).drop("held")
    )
    accepted_pairs = decisions.filter(ACCEPTED).select(*SPECS[link_table].key)
    return {
        DECISION: Append(decisions),
        ACCEPTED_PAIR: Append(accepted_pairs, SPECS[link_table].capacity.owner_id),
    }


def _with_statuses(project: DataFrame, statuses: DataFrame) -> DataFrame:
    """Override each project's ``current_status`` with the ``status`` set by earlier batches, if any."""
    joined = project.join(
        named_in(project, "id", statuses.selectExpr("project_id AS id", "status")),
        "id",
        "left",
    )
    return joined.selectExpr(
        "id", "team_id", "nvl(status, current_status) AS current_status"
    )


def admit_members(
    snapshot: Tables, batch: DataFrame, store: Store
) -> Mapping[str, Write]:
    """Append one ``decision`` row per membership request, including the resulting team size."""
    tables = _load_link_tables(snapshot, batch, store, "team_participant")
    hackathons = named_in(tables["team"], "hackathon_id", snapshot["hackathon"], "id")
    return _build_link_writes(
        decide_members({**tables, "hackathon": hackathons}, batch),
        "team_participant",
        "members_after",
    )


def admit_mentors(
    snapshot: Tables, batch: DataFrame, store: Store
) -> Mapping[str, Write]:
    """Append one ``decision`` row per mentor request, including the mentor's resulting team count."""
    decisions = decide_mentors(
        _load_link_tables(snapshot, batch, store, "team_mentor"), batch
    )
    return _build_link_writes(decisions, "team_mentor", "teams_after")


def accept_scores(
    snapshot: Store, batch: DataFrame, store: Store
) -> Mapping[str, Write]:
    """Append one ``decision`` row per submission, plus an evaluation and an Evaluated history row if accepted.

    New ids continue from each table's maximum id in the snapshot, offset by the published evaluation count.
    """
    projects = materialize(named_in(batch, "team_id", snapshot["project"]))
    tables = {
        "project": (
            _with_statuses(projects, store[HISTORY]) if HISTORY in store else projects
        ),
        "evaluation": named_in(projects, "id", snapshot["evaluation"], "project_id"),
        "judge": named_in(batch, "judge_id", snapshot["judge"], "id"),
    }
    decisions = decide_submissions(tables, batch)
    max_ids = snapshot.marks["last_id"]
    accepted = numbered_acceptances(
        decisions, max_ids["evaluation"] + store.row_counts().get("evaluation", 0)
    )
    accepted = accepted.withColumn(
        "history_id", col("id") - max_ids["evaluation"] + max_ids[HISTORY]
    )
    new_ids = accepted.selectExpr("seq", "id AS evaluation_id", "history_id")
    history_rows = accepted.selectExpr(
        "seq", "history_id AS id", "project_id", "status"
    )
    return {
        DECISION: Append(
            decisions.select("seq", "project_id", "outcome", "stored_score").join(
                new_ids, "seq", "left"
            )
        ),
        "evaluation": Append(evaluation_rows(accepted, batch, DEFAULT_WRITE_TIME)),
        HISTORY: Append(
            log_entries(history_rows, batch, DEFAULT_WRITE_TIME), "project_id"
        ),
    }


def log_statuses(
    snapshot: Tables, batch: DataFrame, store: Store
) -> Mapping[str, Write]:
    """Append one ``status_log`` row per status change (excluding no-ops) and per accepted project creation.

    New projects are not assigned ids here, so their rows reference the team through ``new_for_team_id``.
    ``streaming.replay`` assigns ids and tracks subsequent changes to those projects.
    """
    target_projects = named_in(batch, "project_id", snapshot["project"], "id")
    occupied_teams = snapshot["occupied_team"]
    if "status_log" in store:
        target_projects = _with_statuses(target_projects, store["last_status"])
        occupied_teams = occupied_teams.union(store["occupied_team"])
    create_requests = batch.filter("kind = 'create_project'")
    tables = {
        "project": named_in(create_requests, "team_id", occupied_teams),
        "team": named_in(create_requests, "team_id", snapshot["team"], "id"),
    }

    changes = materialize(
        status_changes(
            status_settings(decide_updates({"project": target_projects}, batch))
        )
    )
    creations = materialize(decide_creations(tables, batch).filter(ACCEPTED))
    log_rows = union_by_name([changes, creations]).withColumnRenamed(
        "team_id", "new_for_team_id"
    )
    log_rows = log_rows.select(
        "seq", "project_id", "new_for_team_id", "previous_status", "status"
    )
    latest_statuses = changes.groupBy("project_id").agg(
        expr("max_by(status, seq) AS status")
    )
    return {
        "status_log": Append(log_entries(log_rows, batch, DEFAULT_WRITE_TIME)),
        "last_status": Upsert(latest_statuses, ["project_id"]),
        "occupied_team": Append(creations.select("team_id"), "team_id"),
    }


def _stream_requests(
    step: Callable,
    kinds: list[str],
    snapshot: Store,
    data_dir: str,
    store: Store,
    pace: Pace,
) -> Store:
    def filter_by_kind(requests: DataFrame) -> DataFrame:
        return requests.filter(col("kind").isin(kinds))

    return follow_table(
        data_dir, REQUESTS, filter_by_kind, store, partial(step, snapshot), pace
    )


def run_stream_team_admissions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Stream membership requests from ``data_dir``, resuming from ``out_dir``, and return all decisions so far."""
    store = Store(spark, out_dir)
    tables = open_tables(spark, data_dir)
    snapshot = pinned_snapshot(
        store,
        hackathon=tables["hackathon"].select("id", "max_team_size"),
        team=tables["team"].select("id", "hackathon_id"),
        participant=tables["participant"].select("id"),
        team_participant=tables["team_participant"].select("team_id", "participant_id"),
    )
    return _stream_requests(
        admit_members, ["add_member"], snapshot, data_dir, store, pace
    )[DECISION]


def run_stream_mentor_assignments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Stream mentor requests from ``data_dir``, resuming from ``out_dir``, and return all decisions so far."""
    store = Store(spark, out_dir)
    tables = open_tables(spark, data_dir)
    snapshot = pinned_snapshot(
        store,
        team=tables["team"].select("id"),
        mentor=tables["mentor"].select("id", "max_teams"),
        team_mentor=tables["team_mentor"].select("mentor_id", "team_id"),
    )
    return _stream_requests(
        admit_mentors, ["assign_mentor"], snapshot, data_dir, store, pace
    )[DECISION]


def run_stream_evaluations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Stream score submissions from ``data_dir``, resuming from ``out_dir``, and return all decisions so far."""
    store = Store(spark, out_dir)
    tables = open_tables(spark, data_dir)
    snapshot = pinned_snapshot(
        store,
        project=tables["project"].select("team_id", "id", "current_status"),
        evaluation=tables["evaluation"].select("project_id", "judge_id"),
        judge=tables["judge"].select("id"),
    )
    if "last_id" not in snapshot.marks:
        snapshot.publish(
            {},
            {
                "last_id": {
                    name: get_max_id(tables[name]) for name in ("evaluation", HISTORY)
                }
            },
        )
    return _stream_requests(
        accept_scores, ["submit_evaluation"], snapshot, data_dir, store, pace
    )[DECISION]


def run_stream_status_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Stream project creations and updates from ``data_dir``, resuming from ``out_dir``, and return the status log."""
    store = Store(spark, out_dir)
    tables = open_tables(spark, data_dir)
    snapshot = pinned_snapshot(
        store,
        project=tables["project"].select("id", "team_id", "current_status"),
        occupied_team=tables["project"].select("team_id"),
        team=tables["team"].select("id"),
    )
    _stream_requests(
        log_statuses,
        ["create_project", "update_project"],
        snapshot,
        data_dir,
        store,
        pace,
    )
    return store["status_log"].drop("changed_at")
