"""Data quality checks beyond the declared constraints: team roster audits and column profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stageflow.operators.joins import lookup_join, union_by_name
from stageflow.schema import SPECS, Tables
from stageflow.sources.dataset import open_tables
from stageflow.views import select_with_join_key

# 2^14 HyperLogLog registers per column give a standard error of 0.8%.
_SKETCH_BITS = 14


def audit_team_rosters(tables: Tables) -> DataFrame:
    """Count each team's members, leads, members registered for another hackathon and members on multiple
    teams, and flag teams whose track belongs to another hackathon.
    """
    teams = select_with_join_key(tables, "team", "hackathon_id", "track_id")
    memberships = (
        tables["team_participant"]
        .dropna(subset=["team_id", "participant_id"])
        .groupBy("team_id", "participant_id")
        .agg(expr("bool_or(role = 'Lead') AS is_lead"))
    )
    members = (
        memberships.groupBy("participant_id")
        .agg(expr("count(*) AS teams"))
        .join(
            select_with_join_key(
                tables, "participant", "hackathon_id AS registered_for"
            ).distinct(),
            "participant_id",
            "left",
        )
    )
    rosters = (
        lookup_join(
            lookup_join(memberships, members, "participant_id"),
            teams,
            "team_id",
            "inner",
        )
        .groupBy("team_id")
        .agg(
            expr("count(*) AS members"),
            expr("count_if(is_lead) AS leads"),
            expr("count_if(registered_for != hackathon_id) AS outsiders"),
            expr("count_if(teams > 1) AS shared"),
        )
    )
    count_columns = ["members", "leads", "outsiders", "shared"]
    return (
        lookup_join(
            teams,
            select_with_join_key(tables, "track", "hackathon_id AS track_of"),
            "track_id",
        )
        .join(rosters, "team_id", "left")
        .fillna(0, count_columns)
        .selectExpr(
            "team_id",
            *count_columns,
            "(track_of != hackathon_id) IS TRUE AS foreign_track",
        )
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Profile every column in one scan: exact null count and maximum string length, and approximate distinct count."""

    def build_profile_sql(name: str, dtype: str) -> str:
        max_length = (
            f"max(length(`{name}`))" if dtype == "string" else "CAST(NULL AS int)"
        )
        # Hash the values first, because HLL sketches support few types and ignore empty strings.
        sketch = (
            f"hll_sketch_agg(nvl2(`{name}`, xxhash64(`{name}`), NULL), {_SKETCH_BITS})"
        )
        return f"""struct('{name}' AS column_name, count(*) AS row_count, count_if(`{name}` IS NULL) AS null_rows,
                          {max_length} AS max_length, hll_sketch_estimate({sketch}) AS distinct_values)"""

    columns = ", ".join(build_profile_sql(name, dtype) for name, dtype in rows.dtypes)
    return rows.selectExpr(f"array({columns}) AS columns").selectExpr("inline(columns)")


def profile_tables(tables: Tables) -> DataFrame:
    """Run ``profile_columns`` on all eleven tables, to inspect a dataset before loading it."""
    return union_by_name(
        profile_columns(tables[name]).selectExpr(f"'{name}' AS table_name", "*")
        for name in SPECS
    )


def run_team_roster_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the roster of every team in ``data_dir``."""
    return audit_team_rosters(open_tables(spark, data_dir))


def run_approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the tables in ``data_dir``."""
    return profile_tables(open_tables(spark, data_dir))
