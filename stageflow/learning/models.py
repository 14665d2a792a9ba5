"""Shared model utilities: the train/holdout split by competition date, and model persistence."""

from collections.abc import Mapping
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from stageflow.operators.joins import lookup_join
from stageflow.schema import Tables
from stageflow.sources.store import Store
from stageflow.views import select_with_join_key, teams_with_track

DEFAULT_HOLDOUT_START = date(2024, 1, 1)


def split_teams(tables: Tables, holdout_start: date) -> DataFrame:
    """Return each team's ``track_name`` and ``held_out``: whether its competition starts on or after the cutoff."""
    teams = teams_with_track(tables, "hackathon_id", how="left")
    held_out = coalesce(col("start_date") >= holdout_start, lit(False)).alias(
        "held_out"
    )
    teams_with_date = lookup_join(
        teams, select_with_join_key(tables, "hackathon", "start_date"), "hackathon_id"
    )
    return teams_with_date.select("team_id", "track_name", held_out)


def add_columns_transformer(*columns: str) -> SQLTransformer:
    """Build a pipeline stage that adds columns from SQL expressions, so that they are saved with the model."""
    return SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")


def publish_model(
    store: Store, model: PipelineModel, tables: Mapping[str, DataFrame] | None = None
) -> Store:
    """Publish a model and any associated tables as the store's current version."""
    path = f"{store.new_version_name()}/model"
    model.write().session(store.spark).save(f"{store.folder}/{path}")
    return store.publish(tables or {}, marks={"model": path})


def load_model(spark: SparkSession, store_dir: str) -> PipelineModel:
    """Load the latest model published in ``store_dir``."""
    return (
        PipelineModel.read()
        .session(spark)
        .load(f"{store_dir}/{Store(spark, store_dir).marks['model']}")
    )
