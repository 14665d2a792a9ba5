"""Approximate distinct participant counts for any set of tracks, using one stored HyperLogLog sketch per track."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, hll_sketch_agg

from stageflow.operators.joins import lookup_join
from stageflow.schema import Tables
from stageflow.sources.dataset import open_tables
from stageflow.sources.store import Store
from stageflow.views import select_with_join_key

# 2^14 HyperLogLog registers: at most 16 KiB per sketch and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

_REACH_AGGREGATES = (
    "nvl(sum(teams), 0) AS teams",
    "nvl(hll_sketch_estimate(hll_union_agg(participants)), 0) AS participants",
)


def track_summaries(tables: Tables) -> DataFrame:
    """Return the exact count of non-empty ``teams`` and an HLL sketch of ``participants`` for each named track.

    Team counts are additive because each team has one track. Sketches merge without double counting.
    """
    memberships = (
        tables["team_participant"].select("team_id", "participant_id").dropna()
    )
    team_tracks = select_with_join_key(tables, "team", "track_id")
    # Count teams separately: a distinct count in the sketch aggregation would shuffle one sketch per team.
    teams_with_members = team_tracks.join(
        memberships.select("team_id").distinct(), "team_id"
    )
    team_counts = teams_with_members.groupBy("track_id").agg(expr("count(*) AS teams"))
    members_by_track = lookup_join(
        memberships, team_tracks, "team_id", "inner"
    ).groupBy("track_id")
    sketches = members_by_track.agg(
        hll_sketch_agg("participant_id", HLL_LG_CONFIG_K).alias("participants")
    )
    tracks = select_with_join_key(
        tables, "track", "hackathon_id", "name AS track_name"
    ).filter("track_name IS NOT NULL")
    return tracks.join(team_counts, "track_id").join(sketches, "track_id")


def reach(summaries: DataFrame) -> DataFrame:
    """Return total teams and approximate distinct participants. Filter ``summaries`` first to select tracks."""
    return summaries.selectExpr(*_REACH_AGGREGATES)


def reach_by_track_name(summaries: DataFrame) -> DataFrame:
    """Compute ``reach`` for each track name, plus a grand total row."""
    per_name_df = summaries.groupBy("track_name").agg(*map(expr, _REACH_AGGREGATES))
    overall_df = reach(summaries).selectExpr(
        "'all' AS grain", "CAST(NULL AS string) AS track_name", "*"
    )
    return per_name_df.selectExpr("'track' AS grain", "*").unionByName(overall_df)


def run_approx_participant_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``track_summary`` for ``data_dir`` and compute reach per track name from the published table."""
    store = Store(spark, out_dir).publish(
        {"track_summary": track_summaries(open_tables(spark, data_dir))}
    )
    return reach_by_track_name(store["track_summary"])
