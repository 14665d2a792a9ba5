"""Ingest audit log CSV files as they arrive, deduplicating by id and quarantining invalid rows.

Batches are deduplicated against the output tables, so a state store needs no second copy of the ids.
Ids increase over time, so a batch's ids prune most of the output files. The stream itself only lists the
new files; they are read like any other CSV input, in splits and with the same parsing rules.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when

from stageflow.operators.joins import lookup_join, mark
from stageflow.operators.ranking import first_rows
from stageflow.quality.values import any_broken, judge_values, to_declared_types
from stageflow.schema import HISTORY, SPECS
from stageflow.sources import files
from stageflow.sources.csv import MALFORMED, read_csv, text_schema
from stageflow.sources.scratch import materialize
from stageflow.sources.store import Append, Store, Write
from stageflow.streaming.batches import CATCH_UP, Pace, named_in, publish_batches

QUARANTINE = f"{HISTORY}_quarantine"

_SPEC = SPECS[HISTORY]
_INPUT_COLUMNS = [*_SPEC.file_columns, MALFORMED]


def _deduplicate_batch(batch: DataFrame, store: Store) -> DataFrame:
    """Deduplicate by ``entry_id`` within and across batches, keeping all rows without a valid id."""
    batch = batch.withColumn("entry_id", expr("try_cast(id AS bigint)"))
    deduplicated = first_rows(
        batch.filter("entry_id IS NOT NULL"),
        ["entry_id"],
        [MALFORMED, *_SPEC.file_columns],
    )
    if HISTORY in store:
        existing_ids = (
            store[HISTORY]
            .selectExpr("id AS entry_id")
            .union(store[QUARANTINE].select("entry_id"))
        )
        deduplicated = lookup_join(
            deduplicated, named_in(batch, "entry_id", existing_ids), "entry_id", "anti"
        )
    return deduplicated.union(batch.filter("entry_id IS NULL"))


def sort_entries(
    project: DataFrame, arrivals: DataFrame, store: Store
) -> Mapping[str, Write]:
    """Append new valid rows from incoming files to the history table and quarantine new invalid rows.

    The outcome is the first failed check, in this order: ``missing`` (a required value), a column type
    violation (such as ``bad_label`` or ``too_long``), then ``no_parent``.
    """
    paths = [files.escape_glob(row.path) for row in arrivals.collect()]
    batch = materialize(read_csv(store.spark, paths, text_schema(_INPUT_COLUMNS)))
    validated, rules = judge_values(
        _deduplicate_batch(batch, store).withColumn(
            "received", struct(*_INPUT_COLUMNS)
        ),
        _SPEC,
    )
    outcome = when(
        any_broken(rule for rule in rules if rule.kind == "not_null"), "missing"
    )
    for rule in rules:
        if rule.kind == "type":
            outcome = outcome.when(col(rule.flag), rule.problem)
    outcome = outcome.when(~col("has_project"), "no_parent").alias("outcome")
    project_ids = named_in(
        batch, "try_cast(project_id AS bigint)", project, "id"
    ).selectExpr("id AS project_id")
    entries = materialize(
        mark(validated, project_ids, "has_project").select(
            "entry_id", "received.*", outcome
        )
    )
    return {
        HISTORY: Append(to_declared_types(entries.filter("outcome IS NULL"), _SPEC)),
        QUARANTINE: Append(entries.filter("outcome IS NOT NULL")),
    }


def stream_history_ingest(
    spark: SparkSession,
    csv_dir: str,
    project: DataFrame,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> Store:
    """Ingest CSV files with header rows as they arrive in ``csv_dir``, resuming from ``out_dir``.

    An unreadable file fails the stream, reporting the file name and line; fix it in place and restart.
    """
    listing_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    new_files = (
        pace.reader(spark)
        .format("binaryFile")
        .schema(listing_schema)
        .load(csv_dir)
        .select("path")
    )
    return publish_batches(
        new_files, Store(spark, out_dir), partial(sort_entries, project), pace
    )


def ingested_entries(store: Store) -> DataFrame:
    """Return all loaded and quarantined entries with their id, outcome and main columns."""
    quarantined = to_declared_types(store[QUARANTINE], _SPEC, "outcome")
    entries = (
        store[HISTORY].withColumn("outcome", lit("loaded")).unionByName(quarantined)
    )
    return entries.select(
        "id", "outcome", "project_id", "status", "changed_at", "notes"
    )
