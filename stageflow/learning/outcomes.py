"""Predict project delivery and score from team composition.

The models use a team's track name, member count and mentor count as features, and train only on
competitions before the holdout date. Teams with identical features are first aggregated into weighted
examples, so training stays cheap regardless of the number of teams.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stageflow.functions.exact import mean
from stageflow.functions.status import is_delivered, is_valid_status
from stageflow.learning.models import (
    DEFAULT_HOLDOUT_START,
    add_columns_transformer,
    load_model,
    publish_model,
    split_teams,
)
from stageflow.operators.joins import lookup_join
from stageflow.schema import Tables
from stageflow.sources.dataset import open_tables
from stageflow.sources.scratch import materialize, materialize_with_metrics
from stageflow.sources.store import Store
from stageflow.views import select_with_join_key, count_links, project_scores

# Counts are log-transformed and centered on a typical team, so that a few oversized teams cannot skew the fit.
_FEATURES = {
    "track": "track_name",
    "crew": "log1p(members) - log1p(3)",
    "coaches": "log1p(mentors) - log1p(1)",
    "no_members": "int(members = 0)",
    "no_mentors": "int(mentors = 0)",
}
_HASH_BUCKETS = 2_048
# Ridge penalty, in units of training rows. Shrinks the coefficients of rare track names towards zero.
_PRIOR_WEIGHT = 5.0


def get_team_composition(
    tables: Tables, holdout_start: date = DEFAULT_HOLDOUT_START
) -> DataFrame:
    """Return the input to both models: each team's ``track_name``, ``members``, ``mentors`` and ``held_out``."""
    return (
        split_teams(tables, holdout_start)
        .join(
            count_links(tables, "team_participant", "team_id", "members"),
            "team_id",
            "left",
        )
        .join(
            count_links(tables, "team_mentor", "team_id", "mentors"), "team_id", "left"
        )
        .fillna(0, ["members", "mentors"])
    )


def _with_features(teams: DataFrame) -> DataFrame:
    return teams.selectExpr(
        "*", *(f"{expression} AS {name}" for name, expression in _FEATURES.items())
    )


def _build_feature_hasher() -> FeatureHasher:
    return FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=_HASH_BUCKETS
    )


def _aggregate_training_examples(
    examples: DataFrame, label: str, *group_by: str
) -> tuple[DataFrame, int, float | None]:
    """Return weighted examples with their mean ``label``, the training row count and the global label mean."""
    weighted_examples, metrics = materialize_with_metrics(
        _with_features(examples.filter(f"NOT held_out AND {label} IS NOT NULL"))
        .groupBy(*_FEATURES, *group_by)
        .agg(expr("count(*) AS weight"), expr(f"avg(double({label})) AS label")),
        weight=expr("nvl(sum(weight), 0)"),
        mean=expr("sum(weight * label) / sum(weight)"),
    )
    return (
        _build_feature_hasher().transform(weighted_examples),
        metrics["weight"],
        metrics["mean"],
    )


def _fit_delivery_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on ``delivered``; fall back to the base rate with one class, or 0.5 with no data."""
    train_df, n_rows, base_rate = _aggregate_training_examples(
        examples, "delivered", "delivered"
    )
    if base_rate in (None, 0.0, 1.0):
        return PipelineModel(
            [
                add_columns_transformer(
                    f"{0.5 if base_rate is None else base_rate}D AS probability"
                )
            ]
        )
    regression = LogisticRegression(
        weightCol="weight",
        probabilityCol="chances",
        regParam=_PRIOR_WEIGHT / n_rows,
        standardization=False,
        tol=1e-5,
    )
    return PipelineModel([_build_feature_hasher(), regression.fit(train_df)])


def with_delivery_probability(teams: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the delivery ``probability`` to a DataFrame with the ``get_team_composition`` schema."""
    scored = model.transform(_with_features(teams))
    probability = (
        vector_to_array(col("chances"))[1]
        if "chances" in scored.columns
        else col("probability")
    )
    return scored.select(*teams.columns, probability.alias("probability"))


def _fit_score_model(examples: DataFrame) -> PipelineModel:
    """Fit a ridge regression on ``mean_score``; with no training rows, return a model that predicts null."""
    train_df, n_rows, _ = _aggregate_training_examples(examples, "mean_score")
    if not n_rows:
        return PipelineModel([add_columns_transformer("double(NULL) AS prediction")])
    regression = LinearRegression(
        weightCol="weight",
        regParam=_PRIOR_WEIGHT / n_rows,
        standardization=False,
        solver="l-bfgs",
        tol=1e-5,
    )
    return PipelineModel([_build_feature_hasher(), regression.fit(train_df)])


def with_predicted_score(teams: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_score``, clamped to [0, 100], to a DataFrame with the ``get_team_composition`` schema."""
    clamped_score = "CASE WHEN prediction < 0 THEN 0 WHEN prediction > 100 THEN 100 ELSE prediction END"
    return model.transform(_with_features(teams)).selectExpr(
        *teams.columns, f"{clamped_score} AS predicted_score"
    )


def predict_delivery(
    tables: Tables, store: Store, holdout_start: date = DEFAULT_HOLDOUT_START
) -> DataFrame:
    """Fit and publish the delivery model; return each project's predicted probability and actual outcome."""
    projects = select_with_join_key(
        tables, "project", "team_id", "current_status"
    ).filter(is_valid_status("current_status"))
    projects = projects.withColumn("delivered", is_delivered("current_status"))
    examples = materialize(
        lookup_join(
            projects, get_team_composition(tables, holdout_start), "team_id", "inner"
        )
    )
    publish_model(store, _fit_delivery_model(examples))
    # Reload: a newly fitted logistic model references the session via its training summary and cannot be serialized.
    model = load_model(store.spark, store.folder)
    return with_delivery_probability(examples, model).select(
        "project_id", "held_out", "delivered", "probability"
    )


def predict_project_score(
    tables: Tables, store: Store, holdout_start: date = DEFAULT_HOLDOUT_START
) -> DataFrame:
    """Fit and publish the score model; return each project's predicted score and actual mean score."""
    scores = project_scores(tables).select(
        "project_id", mean("total", "evaluations").alias("mean_score")
    )
    projects = select_with_join_key(tables, "project", "team_id").join(
        scores, "project_id", "left"
    )
    examples = materialize(
        lookup_join(
            projects, get_team_composition(tables, holdout_start), "team_id", "inner"
        )
    )
    model = _fit_score_model(examples)
    publish_model(store, model)
    return with_predicted_score(examples, model).select(
        "project_id", "held_out", "mean_score", "predicted_score"
    )


def run_predict_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the delivery model on the tables in ``data_dir`` and save it in ``out_dir``."""
    return predict_delivery(open_tables(spark, data_dir), Store(spark, out_dir))


def run_predict_project_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the score model on the tables in ``data_dir`` and save it in ``out_dir``."""
    return predict_project_score(open_tables(spark, data_dir), Store(spark, out_dir))
