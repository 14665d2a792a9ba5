"""Generate synthetic hackathons, tracks, teams and people with consecutive ids starting at 1."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, date_add, lit, posexplode

from stageflow.functions.draws import RandomDraws
from stageflow.functions.times import MICROS_PER_DAY, add_micros
from stageflow.operators.sampling import sample_from_pool
from stageflow.schema import TIME
from stageflow.session import rows_per_task
from stageflow.sources.dataset import open_tables
from stageflow.synthesis import words

DEFAULT_SEED = 42
TRACKS_PER_HACKATHON = 4

# Range of hackathon start dates, and the length of the registration window before each start.
_FIRST_START = date(2022, 1, 1)
_LAST_START = date(2024, 6, 1)
_REGISTRATION_DAYS = 30

_MAX_PARTITIONS = 100_000
_MIN_PARTITION_ROWS = 10_000


def _ids(spark: SparkSession, count: int) -> DataFrame:
    """Generate ids 1 to ``count`` in task-sized partitions, or smaller ones if needed to use all cores."""
    min_partitions = min(
        spark.sparkContext.defaultParallelism, count // _MIN_PARTITION_ROWS
    )
    num_partitions = max(count // rows_per_task(spark) + 1, min_partitions)
    return spark.range(1, count + 1, numPartitions=min(num_partitions, _MAX_PARTITIONS))


def synthesize_hackathons(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate uniquely named hackathons lasting two to five days, with maximum team sizes from 4 to 6."""
    rng = RandomDraws(f"{seed}/hackathon", "id")
    start_date = date_add(
        lit(_FIRST_START), rng.between("start", 0, (_LAST_START - _FIRST_START).days)
    )
    return _ids(spark, count).select(
        "id",
        concat_ws(" ", words.random_name(rng, "name"), lit("Build Days"), "id").alias(
            "name"
        ),
        rng.between("edition", 1, 5).alias("edition"),
        start_date.alias("start_date"),
        date_add(start_date, rng.between("length", 2, 5)).alias("end_date"),
        words.random_name(rng, "location").alias("location"),
        rng.between("team size", 4, 6).alias("max_team_size"),
    )


def synthesize_tracks(
    spark: SparkSession, hackathons: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate four tracks with distinct names for each hackathon id from 1 to ``hackathons``."""
    names = RandomDraws(seed, "id").distinct_choices(
        "track names", lit(TRACKS_PER_HACKATHON), words.TRACK_NAMES
    )
    return (
        _ids(spark, hackathons)
        .select(
            col("id").alias("hackathon_id"), posexplode(names).alias("place", "name")
        )
        .selectExpr(
            f"(hackathon_id - 1) * {TRACKS_PER_HACKATHON} + place + 1 AS id",
            "hackathon_id",
            "name",
        )
        .withColumn(
            "description",
            words.random_phrase(RandomDraws(seed, "id"), "track description", 10),
        )
    )


def synthesize_teams(
    spark: SparkSession, count: int, hackathons: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate teams without tracks, distributed uniformly over hackathon ids 1 to ``hackathons``."""
    rng = RandomDraws(f"{seed}/team", "id")
    return _ids(spark, count).select(
        "id",
        (rng.below("hackathon", hackathons) + 1).alias("hackathon_id"),
        concat_ws(" ", words.random_name(rng, "name"), lit("Crew"), "id").alias("name"),
    )


def _synthesize_people(
    spark: SparkSession, count: int, role: str, seed: int
) -> tuple[DataFrame, RandomDraws]:
    rng = RandomDraws(f"{seed}/{role}", "id")
    people = _ids(spark, count).withColumn("full_name", words.full_name(rng))
    return people.withColumn("email", words.email(role)), rng


def synthesize_mentors(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate mentors with one to four skills and a capacity of two to five teams."""
    mentors, rng = _synthesize_people(spark, count, "mentor", seed)
    return mentors.withColumns(
        {
            "expertise": words.skills(rng, 1, 4),
            "company": concat(words.random_name(rng, "company"), lit(" Works")),
            "max_teams": rng.between("limit", 2, 5),
        }
    )


def synthesize_judges(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate judges with one to three skills."""
    judges, rng = _synthesize_people(spark, count, "judge", seed)
    return judges.withColumn("expertise", words.skills(rng, 1, 3))


def synthesize_participants(
    hackathon: DataFrame, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``count`` participants with unique emails, distributed uniformly over hackathons with a start date.

    Each registers in the 30 days before the start. The result is empty if no hackathon has a start date.
    """
    rng = RandomDraws(f"{seed}/participant", "id")
    start_dates = hackathon.selectExpr("id AS hackathon_id", "start_date").dropna()
    participants = sample_from_pool(
        _ids(hackathon.sparkSession, count),
        start_dates,
        [],
        "hackathon_id",
        lit(1),
        rng,
    )
    lead_time_micros = rng.below(
        "registration", _REGISTRATION_DAYS * MICROS_PER_DAY + 1
    )
    return (
        participants.filter("hackathon_id IS NOT NULL")
        .withColumn("full_name", words.full_name(rng))
        .select(
            "id",
            "hackathon_id",
            "full_name",
            words.email("participant").alias("email"),
            words.skills(rng, 2, 5).alias("skills"),
            concat(lit("University of "), words.random_name(rng, "university")).alias(
                "university"
            ),
            words.random_name(rng, "country").alias("country"),
            add_micros(col("start_date").cast(TIME), -lead_time_micros).alias(
                "registered_at"
            ),
        )
    )


def run_synthesize_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic participants for the hackathons in ``data_dir``, matching its participant row count."""
    tables = open_tables(spark, data_dir)
    return synthesize_participants(tables["hackathon"], tables["participant"].count())
