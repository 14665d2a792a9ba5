"""Clustered file layouts that use data skipping in place of indexes for common lookups.

Tables are range-partitioned and sorted on their lookup column, so Parquet min/max statistics let readers
skip files that cannot contain a key. Tables with a status column are also partitioned by status on disk.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id, when

from stageflow.functions.status import is_valid_status
from stageflow.operators.joins import union_by_name
from stageflow.schema import HISTORY, STATUSES, Tables
from stageflow.session import map_concurrently
from stageflow.sources.dataset import open_tables
from stageflow.sources.store import Store

SLICE = "slice_name"
_OTHER = "other"

# Evaluations are sorted by project, so secondary lookups by judge use a bloom filter.
_BLOOM_FILTERS = {
    "parquet.bloom.filter.enabled#judge_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


@dataclass(frozen=True)
class Layout:
    """Table layout. ``order`` lists the sort columns, lookup column first; ``status`` is the column to partition by."""

    order: tuple[str, ...]
    status: str | None = None


LAYOUTS = {
    "participant": Layout(("hackathon_id",)),
    "team": Layout(("hackathon_id", "track_id")),
    "team_participant": Layout(("team_id",)),
    "team_mentor": Layout(("mentor_id",)),
    "project": Layout(("team_id",), status="current_status"),
    HISTORY: Layout(("project_id", "changed_at"), status="status"),
    "evaluation": Layout(("project_id",)),
}


def write_clustered_tables(tables: Tables, store: Store) -> Store:
    """Publish the tables in ``LAYOUTS`` clustered by their lookup columns, leaving the data unchanged."""
    clustered_tables = map_concurrently(
        store.spark, LAYOUTS, lambda name: _apply_layout(tables[name], LAYOUTS[name])
    )
    return store.publish(clustered_tables, writer=_write_slices)


def _apply_layout(rows: DataFrame, layout: Layout) -> DataFrame:
    sort_cols = list(layout.order)
    if layout.status:
        rows = rows.withColumn(
            SLICE,
            when(is_valid_status(layout.status), col(layout.status)).otherwise(_OTHER),
        )
        sort_cols.insert(0, SLICE)
    # Salt the range key with the source partition ID: it splits hot keys across files and is stable on retry.
    repartitioned_df = rows.withColumn(
        "_source", spark_partition_id()
    ).repartitionByRange(*sort_cols, "_source")
    return repartitioned_df.drop("_source").sortWithinPartitions(*sort_cols)


def _write_slices(rows: DataFrame, path: str) -> int:
    partition_col = SLICE if SLICE in rows.columns else None
    rows.write.options(**_BLOOM_FILTERS).parquet(
        path, partitionBy=partition_col, compression="zstd"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path).count()


def find_rows(
    store: Store, name: str, key: int | None = None, status: str | None = None
) -> DataFrame:
    """Filter a clustered table by lookup key, status or both, using data skipping and partition pruning."""
    layout, rows = LAYOUTS[name], store[name]
    if key is not None:
        rows = rows.filter(col(layout.order[0]) == key)
    if status is not None:
        partition_filter = col(SLICE) == (status if status in STATUSES else _OTHER)
        rows = rows.filter(partition_filter & (col(layout.status) == status))
    return rows.drop(SLICE)


def describe_slices(store: Store) -> DataFrame:
    """Return the row count, distinct lookup key count and key range for each stored table partition."""
    lookup_keys = union_by_name(
        store[name].selectExpr(
            f"'{name}' AS table_name",
            SLICE if layout.status else f"'all' AS {SLICE}",
            f"{layout.order[0]} AS key",
        )
        for name, layout in LAYOUTS.items()
    )
    return lookup_keys.groupBy("table_name", SLICE).agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT key) AS lookup_keys"),
        expr("min(key) AS min_key"),
        expr("max(key) AS max_key"),
    )


def run_write_clustered_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a clustered copy of the tables in ``data_dir`` and return partition statistics."""
    return describe_slices(
        write_clustered_tables(open_tables(spark, data_dir), Store(spark, out_dir))
    )
