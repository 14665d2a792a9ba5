"""Load, validate, update and analyse team-competition data with Apache Spark.

Teams build projects, mentors coach them, projects move through five statuses and judges score them.
Jobs take a mapping from table name to DataFrame and return DataFrames. Their ``run_*`` wrappers
take a SparkSession and a data directory instead, and publish any output the job writes.
"""

from stageflow.session import build_session
from stageflow.sources.dataset import open_tables
from stageflow.sources.store import Store

__all__ = ["Store", "build_session", "open_tables"]
