"""Randomly assign tracks, members, mentors, statuses and scores to existing teams and projects.

Results are deterministic for a given seed and input, regardless of row order or partitioning.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from stageflow.functions.draws import RandomDraws
from stageflow.functions.status import (
    STAGES,
    is_delivered,
    is_valid_status,
    status_to_stage,
    stage_to_status,
)
from stageflow.functions.times import (
    MICROS_PER_DAY,
    micros_between,
    timestamp_literal,
    add_micros,
)
from stageflow.operators.joins import lookup_join
from stageflow.operators.ordered import (
    with_row_number,
    with_window_columns,
    sum_preceding,
)
from stageflow.operators.sampling import sample_from_pool
from stageflow.schema import SCORE, SPECS, Tables
from stageflow.sources.dataset import open_tables
from stageflow.synthesis.entities import DEFAULT_SEED
from stageflow.views import select_with_join_key

DEFAULT_ANCHOR = datetime(2025, 1, 1)

# The percentage of projects in each status.
STATUS_WEIGHTS = {
    "Idea": 5,
    "Approved": 10,
    "In Development": 20,
    "Delivered": 40,
    "Evaluated": 25,
}


def draw_team_tracks(tables: Tables, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample one track per team from its hackathon, or null if there are none; ``choices`` is the pool size."""
    teams = select_with_join_key(tables, "team", "hackathon_id")
    tracks = select_with_join_key(tables, "track", "hackathon_id")
    sampled = sample_from_pool(
        teams,
        tracks,
        ["hackathon_id"],
        "track_id",
        lit(1),
        RandomDraws(seed, "team_id"),
    )
    return sampled.select("team_id", "hackathon_id", "choices", "track_id")


def draw_team_members(tables: Tables, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample at least two members per team from its hackathon, making the first the lead.

    At least one slot stays open if the size limit allows. A participant may be assigned to several teams.
    """
    rng = RandomDraws(seed, "team_id")
    hackathons = select_with_join_key(tables, "hackathon", "max_team_size").filter(
        SPECS["hackathon"].checks["team_size"]
    )
    teams = lookup_join(
        select_with_join_key(tables, "team", "hackathon_id"),
        hackathons,
        "hackathon_id",
        "inner",
    )
    pool = select_with_join_key(tables, "participant", "hackathon_id").distinct()
    team_size = rng.between("roster size", 2, expr("greatest(max_team_size - 1, 2)"))
    return (
        sample_from_pool(
            teams, pool, ["hackathon_id"], "participant_id", team_size, rng
        )
        .filter("participant_id IS NOT NULL")
        .selectExpr(
            "team_id",
            "seat_no",
            "participant_id",
            "if(seat_no = 1, 'Lead', 'Member') AS role",
        )
    )


def draw_mentor_assignments(tables: Tables, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample one or two candidate mentors per team; each is ``assigned`` in team id order, up to their capacity."""
    rng = RandomDraws(seed, "team_id")
    pool = select_with_join_key(tables, "mentor", "max_teams").filter("max_teams > 0")
    sampled = sample_from_pool(
        select_with_join_key(tables, "team"),
        pool,
        [],
        "mentor_id",
        rng.between("mentor count", 1, 2),
        rng,
    )
    ranked = with_row_number(
        sampled.filter("mentor_id IS NOT NULL").drop("choices"),
        ["mentor_id"],
        ["team_id"],
        "turn",
    )
    return ranked.selectExpr(
        "team_id", "seat_no AS draw_no", "mentor_id", "turn <= max_teams AS assigned"
    )


def draw_project_statuses(tables: Tables, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate one project per team, numbered from 1 by team id, with a status sampled using ``STATUS_WEIGHTS``."""
    projects = with_row_number(
        select_with_join_key(tables, "team"), [], ["team_id"], "project_id"
    )
    return projects.withColumn(
        "current_status",
        RandomDraws(seed, "team_id").weighted("status", STATUS_WEIGHTS),
    )


def expand_status_history(
    tables: Tables, seed: int = DEFAULT_SEED, anchor: datetime = DEFAULT_ANCHOR
) -> DataFrame:
    """Generate each project's status history, with one row per stage from Idea to its current status.

    The history starts one to two years before ``anchor``. Each later stage follows a random gap between zero
    and an upper bound sampled from 3 to 21 days. Ids start at 1 and are ordered by project, then stage.
    """
    rng = RandomDraws(seed, "project_id")
    earliest, latest = (
        timestamp_literal(anchor) - expr(f"INTERVAL {years} YEARS") for years in (2, 1)
    )
    offset_micros = rng.below("first entry", micros_between(earliest, latest))
    for stage in STAGES[1:]:
        max_gap_micros = rng.between(f"longest gap {stage}", 3, 21) * MICROS_PER_DAY
        offset_micros += when(
            col("stage_no") >= stage, rng.below(f"gap {stage}", max_gap_micros + 1)
        ).otherwise(0)

    projects = tables["project"].filter(is_valid_status("current_status"))
    projects = projects.select(
        col("id").alias("project_id"), status_to_stage("current_status").alias("stages")
    )
    return (
        with_window_columns(
            projects, [], ["project_id"], earlier_rows=sum_preceding("stages")
        )
        .selectExpr("*", "explode(sequence(1, stages)) AS stage_no")
        .select(
            expr("earlier_rows + stage_no AS id"),
            "project_id",
            "stage_no",
            stage_to_status("stage_no").alias("status"),
            add_micros(earliest, offset_micros).alias("changed_at"),
            lit("system").alias("changed_by"),
        )
    )


def draw_judge_panels(tables: Tables, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample one to three distinct judges per delivered project, each with a score from 50.00 to 99.99."""
    rng = RandomDraws(seed, "project_id")
    projects = select_with_join_key(tables, "project", "current_status").filter(
        is_delivered("current_status")
    )
    panels = sample_from_pool(
        projects,
        select_with_join_key(tables, "judge"),
        [],
        "judge_id",
        rng.between("panel size", 1, 3),
        rng,
    )
    unscaled_score = RandomDraws(seed, "project_id", "seat_no").between(
        "score", 5_000, 9_999
    )
    score = (unscaled_score * expr("0.01BD")).cast(SCORE).alias("score")
    return panels.filter("judge_id IS NOT NULL").select(
        "project_id", "seat_no", "judge_id", score
    )


def run_draw_team_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a track for each team in ``data_dir``."""
    return draw_team_tracks(open_tables(spark, data_dir))


def run_draw_team_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample members for each team in ``data_dir``."""
    return draw_team_members(open_tables(spark, data_dir))


def run_draw_mentor_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample mentors for each team in ``data_dir``."""
    return draw_mentor_assignments(open_tables(spark, data_dir))


def run_draw_project_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a project with a random status for each team in ``data_dir``."""
    return draw_project_statuses(open_tables(spark, data_dir))


def run_expand_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a plausible status history for each project in ``data_dir``."""
    return expand_status_history(open_tables(spark, data_dir))


def run_draw_judge_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample judges and scores for each delivered project in ``data_dir``."""
    return draw_judge_panels(open_tables(spark, data_dir))
