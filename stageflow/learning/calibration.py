"""Adjust project scores for judge bias by jointly estimating project and judge effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from stageflow.functions.exact import mean
from stageflow.operators.effects import fit_crossed_effects
from stageflow.schema import Tables
from stageflow.sources.dataset import open_tables
from stageflow.sources.scratch import materialize_with_metrics, scratch_scope
from stageflow.sources.store import Store
from stageflow.views import final_scores


def calibrate_judge_scores(
    tables: Tables, tolerance: float = 1e-7
) -> tuple[DataFrame, DataFrame]:
    """Compute project ``raw_score`` and ``adjusted_score``, and judge ``bias``, to within ``tolerance`` points.

    A judge's final score is modelled as the global mean plus a project effect plus the judge's bias. A ridge
    penalty on both effects shrinks estimates based on few scores towards the mean and makes the solution unique.
    """
    scores, metrics = materialize_with_metrics(
        final_scores(tables), overall=mean("sum(score)", "count(*)")
    )
    global_mean = lit(metrics["overall"] or 0.0)
    centered_scores = scores.select(
        "project_id", "judge_id", (col("score") - global_mean).alias("value")
    )
    project_effects, judge_effects = fit_crossed_effects(
        centered_scores, "project_id", "judge_id", tolerance
    )
    calibrated_scores = (
        scores.groupBy("project_id")
        .agg(
            expr("count(*) AS judges"),
            mean("sum(score)", "count(*)").alias("raw_score"),
        )
        .join(project_effects, "project_id")
        .select(
            "project_id",
            "judges",
            "raw_score",
            (global_mean + col("effect")).alias("adjusted_score"),
        )
    )
    return calibrated_scores, judge_effects.withColumnRenamed("effect", "bias")


def run_calibrate_judge_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``judge_bias`` and ``calibrated_score`` for the evaluations in ``data_dir``; return the latter."""
    store = Store(spark, out_dir)
    with scratch_scope(spark):
        calibrated_scores, judge_biases = calibrate_judge_scores(
            open_tables(spark, data_dir)
        )
        store.publish(
            {"calibrated_score": calibrated_scores, "judge_bias": judge_biases}
        )
    return store["calibrated_score"]
