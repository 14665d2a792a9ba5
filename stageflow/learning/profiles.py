"""Cluster participants into skill profiles with k-means, to help form balanced teams."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit

from stageflow.schema import Tables
from stageflow.session import map_concurrently
from stageflow.sources.dataset import open_tables
from stageflow.sources.scratch import materialize, materialize_with_count, scratch_scope
from stageflow.sources.store import Store
from stageflow.views import skill_sets

_MAX_VOCAB_SIZE = 2**31 - 1
_NUM_RESTARTS = 4


def cluster_participants_by_skill(
    tables: Tables, n_profiles: int = 6, seed: int = 42
) -> DataFrame:
    """Assign a 1-based ``profile_no`` to each participant with ``skills``. Identical skill sets share a profile.

    Each distinct skill set is one point, weighted by its participant count. K-means can converge to a poor local
    optimum, so it runs with several random initializations and the model with the lowest training cost is kept.
    """
    members = materialize(skill_sets(tables, "participant")).filter("size(skills) > 0")
    counts, n_skill_sets = materialize_with_count(
        members.groupBy("skills").agg(expr("count(*) AS holders"))
    )
    if min(n_skill_sets, n_profiles) <= 1:
        return members.withColumn("profile_no", lit(1))
    encoder = CountVectorizer(
        inputCol="skills", outputCol="features", vocabSize=_MAX_VOCAB_SIZE, binary=True
    ).fit(counts)

    def fit_kmeans(run_seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=min(n_skill_sets, n_profiles),
            initMode="random",
            seed=run_seed,
            weightCol="holders",
            tol=0.01,
        )
        return kmeans.fit(encoder.transform(counts))

    models = map_concurrently(
        counts.sparkSession, range(seed, seed + _NUM_RESTARTS), fit_kmeans
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return best_model.transform(encoder.transform(members)).selectExpr(
        *members.columns, "prediction + 1 AS profile_no"
    )


def describe_profiles(members: DataFrame) -> DataFrame:
    """Return each profile's size and the fraction of its members with each skill."""
    # Empty input has no skills either; the placeholder size only defines the schema of the empty result.
    profile_sizes = members.groupBy("profile_no").count().collect() or [(1, 1)]
    shares = (
        expr(
            f"struct({num} AS profile_no, {size}L AS profile_size, count_if(profile_no = {num}) / {size} AS share)"
        )
        for num, size in profile_sizes
    )
    member_skills = members.selectExpr("profile_no", "explode(skills) AS skill")
    return (
        member_skills.groupBy("skill")
        .agg(array(*shares).alias("shares"))
        .selectExpr("skill", "inline(shares)")
    )


def run_cluster_participants_by_skill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster the participants in ``data_dir`` into six profiles, publish ``skill_profile`` and return assignments."""
    store = Store(spark, out_dir)
    with scratch_scope(spark):
        members = materialize(
            cluster_participants_by_skill(open_tables(spark, data_dir))
        )
        assignments = members.selectExpr(
            "participant_id", "size(skills) AS skill_count", "profile_no"
        )
        store.publish(
            {
                "participant_profile": assignments,
                "skill_profile": describe_profiles(members),
            }
        )
    return store["participant_profile"]
