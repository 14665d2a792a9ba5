"""Generate all eleven tables together as a consistent synthetic dataset."""

from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, initcap

from stageflow.functions.draws import RandomDraws
from stageflow.operators.ordered import with_row_number
from stageflow.schema import HISTORY, SPECS, Tables
from stageflow.session import map_concurrently
from stageflow.sources.csv import write_csv_tables
from stageflow.sources.scratch import materialize, scratch_scope
from stageflow.synthesis import entities, relations, words
from stageflow.synthesis.entities import DEFAULT_SEED
from stageflow.synthesis.relations import DEFAULT_ANCHOR

# Row counts at scale factor 1; the other tables are derived from these.
ROWS_PER_SCALE_UNIT = {
    "hackathon": 5,
    "participant": 800,
    "team": 120,
    "mentor": 40,
    "judge": 20,
}


def infer_scale_factor(tables: Tables) -> int:
    """Return the smallest scale factor that yields at least as many teams as ``tables`` contains."""
    return max(1, ceil(tables["team"].count() / ROWS_PER_SCALE_UNIT["team"]))


def synthesize_tables(
    spark: SparkSession,
    size: int,
    seed: int = DEFAULT_SEED,
    anchor: datetime = DEFAULT_ANCHOR,
) -> Tables:
    """Generate a dataset with the row counts in ``ROWS_PER_SCALE_UNIT`` scaled by ``size``.

    The tables satisfy all declared constraints and have the same columns as their CSV files.
    """
    if size < 1:
        raise ValueError(f"size must be at least 1, not {size}")
    counts = {name: rows * size for name, rows in ROWS_PER_SCALE_UNIT.items()}
    tables = {
        "hackathon": entities.synthesize_hackathons(spark, counts["hackathon"], seed),
        "track": entities.synthesize_tracks(spark, counts["hackathon"], seed),
        "team": entities.synthesize_teams(
            spark, counts["team"], counts["hackathon"], seed
        ),
        "mentor": entities.synthesize_mentors(spark, counts["mentor"], seed),
        "judge": entities.synthesize_judges(spark, counts["judge"], seed),
    }
    upstream_builders = {
        "participant": lambda: entities.synthesize_participants(
            tables["hackathon"], counts["participant"], seed
        ),
        "project": lambda: _synthesize_projects(tables, seed),
        "team_mentor": lambda: relations.draw_mentor_assignments(tables, seed).filter(
            "assigned"
        ),
    }
    tables |= map_concurrently(
        spark, upstream_builders, lambda name: upstream_builders[name]()
    )
    downstream_builders = {
        "team": lambda: _assign_team_tracks(tables, seed),
        "team_participant": lambda: relations.draw_team_members(tables, seed),
        HISTORY: lambda: relations.expand_status_history(
            tables, seed, anchor
        ).selectExpr("*", "string(NULL) AS notes"),
        "evaluation": lambda: _synthesize_evaluations(tables, seed),
    }
    tables |= map_concurrently(
        spark, downstream_builders, lambda name: downstream_builders[name]()
    )
    return {
        name: tables[name].select(*spec.file_columns) for name, spec in SPECS.items()
    }


def generate_dataset(
    spark: SparkSession,
    csv_dir: str,
    size: int,
    seed: int = DEFAULT_SEED,
    anchor: datetime = DEFAULT_ANCHOR,
    gzip: bool = False,
) -> dict[str, int]:
    """Write the output of ``synthesize_tables`` as CSV for the bulk load and return each table's row count."""
    with scratch_scope(spark):
        return write_csv_tables(
            spark, synthesize_tables(spark, size, seed, anchor), csv_dir, gzip=gzip
        )


def _assign_team_tracks(tables: Tables, seed: int) -> DataFrame:
    return tables["team"].join(
        relations.draw_team_tracks(tables, seed).selectExpr(
            "team_id AS id", "track_id"
        ),
        "id",
    )


def _synthesize_projects(tables: Tables, seed: int) -> DataFrame:
    rng = RandomDraws(f"{seed}/project", "id")
    projects = materialize(
        relations.draw_project_statuses(tables, seed).withColumnRenamed(
            "project_id", "id"
        )
    )
    return projects.withColumns(
        {
            "title": initcap(words.random_phrase(rng, "title", 3)),
            "description": words.random_phrase(rng, "description", 20),
            "repo_url": expr(f"concat('https://code.{words.DOMAIN}/projects/', id)"),
        }
    )


def _synthesize_evaluations(tables: Tables, seed: int) -> DataFrame:
    scores = with_row_number(
        relations.draw_judge_panels(tables, seed), [], ["project_id", "seat_no"], "id"
    )
    return scores.withColumn(
        "feedback", words.random_phrase(RandomDraws(seed, "id"), "feedback", 12)
    )
