"""Table views shared across jobs.

The views work on both raw and loaded tables. ``participant``, ``project_status_history`` and
``evaluation`` may contain duplicate rows; no constraints are assumed for the link tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stageflow.functions.status import is_valid_status, status_to_stage
from stageflow.functions.text import decode_list, sorted_distinct_items, person
from stageflow.operators.joins import lookup_join
from stageflow.schema import HISTORY, LIST, SPECS, Capacity, Tables

SCORE_IN_RANGE = SPECS["evaluation"].checks["score"]


def select_with_join_key(tables: Tables, table_name: str, *columns: str) -> DataFrame:
    """Select ``id`` as the join key ``<table_name>_id``, plus any additional SQL expressions."""
    return tables[table_name].selectExpr(f"id AS {table_name}_id", *columns)


def get_distinct_ids(tables: Tables, table_name: str) -> DataFrame:
    """Return the distinct ids of a parent table."""
    ids = select_with_join_key(tables, table_name)
    return ids.distinct() if table_name == "participant" else ids


def get_max_id(table: DataFrame) -> int:
    """Return the maximum id, or 0 for an empty table. New rows are numbered after it."""
    return table.selectExpr("coalesce(max(id), 0)").first()[0]


def get_distinct_links(tables: Tables, link_table: str) -> DataFrame:
    """Return the distinct key pairs of a link table, excluding pairs that contain a null."""
    return tables[link_table].select(*SPECS[link_table].key).dropna().distinct()


def count_links(
    tables: Tables, link_table: str, group_key: str, alias: str
) -> DataFrame:
    """Count the distinct links per ``group_key`` in a link table."""
    return (
        get_distinct_links(tables, link_table)
        .groupBy(group_key)
        .agg(expr(f"count(*) AS {alias}"))
    )


def get_capacity_limits(tables: Tables, capacity: Capacity) -> DataFrame:
    """Return each team's or mentor's capacity as ``allowed``; null means unlimited."""
    if capacity.owner == "mentor":
        return select_with_join_key(tables, "mentor", "max_teams AS allowed")
    limits = select_with_join_key(tables, "hackathon", "max_team_size AS allowed")
    return lookup_join(
        select_with_join_key(tables, "team", "hackathon_id"), limits, "hackathon_id"
    ).drop("hackathon_id")


def teams_with_track(tables: Tables, *columns: str, how: str = "inner") -> DataFrame:
    """Return teams with their ``track_name`` and the requested team columns."""
    tracks = select_with_join_key(tables, "track", "name AS track_name")
    return lookup_join(
        select_with_join_key(tables, "team", "track_id", *columns),
        tracks,
        "track_id",
        how,
    ).drop("track_id")


def projects_with_team(
    tables: Tables, team_columns: list[str], *columns: str
) -> DataFrame:
    """Inner join projects to teams that have no nulls in ``team_columns``."""
    teams = select_with_join_key(tables, "team", *team_columns).dropna()
    return lookup_join(
        select_with_join_key(tables, "project", "team_id", *columns),
        teams,
        "team_id",
        "inner",
    )


def people_with_email(tables: Tables, table_name: str, *columns: str) -> DataFrame:
    """Return participants, mentors or judges with a non-blank email, deriving a ``person`` key from it."""
    people = select_with_join_key(tables, table_name, "email", *columns).withColumn(
        "person", person("email")
    )
    return people.filter("trim(email) != ''").drop("email")


def skill_sets(tables: Tables, table_name: str) -> DataFrame:
    """Return distinct participants, mentors or judges with their sorted ``skills``; malformed text yields null."""
    skills_column = next(
        field.name for field in SPECS[table_name].fields if field.type == LIST
    )
    people = select_with_join_key(
        tables, table_name, f"{skills_column} AS skills"
    ).distinct()
    skills = (
        decode_list(col("skills"))
        if dict(people.dtypes)["skills"] == "string"
        else col("skills")
    )
    return people.withColumn("skills", sorted_distinct_items(skills))


def timestamped_history(history: DataFrame) -> DataFrame:
    """Return history rows with a non-null ``project_id`` and ``changed_at``."""
    return history.filter("project_id IS NOT NULL AND changed_at IS NOT NULL")


def status_log(tables: Tables) -> DataFrame:
    """Return distinct valid history rows with ``id``, ``project_id``, ``changed_at`` and the status as ``stage``."""
    valid_rows = timestamped_history(tables[HISTORY]).filter(is_valid_status("status"))
    return valid_rows.select(
        "id", "project_id", "changed_at", status_to_stage("status").alias("stage")
    ).distinct()


def project_scores(tables: Tables) -> DataFrame:
    """Return the count, total and best score of each project's distinct in-range evaluations."""
    scores = (
        tables["evaluation"]
        .filter(SCORE_IN_RANGE)
        .select("id", "project_id", "score")
        .distinct()
    )
    return scores.groupBy("project_id").agg(
        expr("count(*) AS evaluations"),
        expr("sum(score) AS total"),
        expr("max(score) AS best_score"),
    )


def final_scores(tables: Tables) -> DataFrame:
    """Return each judge's latest in-range ``score`` for each project, by evaluation id."""
    scores = tables["evaluation"].filter(
        f"project_id IS NOT NULL AND judge_id IS NOT NULL AND {SCORE_IN_RANGE}"
    )
    return scores.groupBy("project_id", "judge_id").agg(
        expr("max_by(score, id) AS score")
    )
