"""Tests for CSV, type inference, the versioned store, clustered layouts, JDBC and scratch space."""

import csv
import gzip
import random
from itertools import pairwise, product
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stageflow import Store, open_tables
from stageflow.functions.text import decode_list, encode_list
from stageflow.schema import HISTORY
from stageflow.sources import parquet as parquet_module
from stageflow.sources import store as store_module
from stageflow.sources.layout import LAYOUTS, find_rows, write_clustered_tables
from stageflow.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from stageflow.sources.store import Append, Upsert
from tests.support.compare import assert_same_rows
from tests.support.dirty_data import EDGE_CASE_TEXTS

SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
TEXT_PAIRS = [
    {"a": a, "b": b}
    for a, b in product([None, "long " * 8_000, *EDGE_CASE_TEXTS], repeat=2)
]


def test_metrics_fall_back_to_written_rows_when_observation_times_out(
    spark, monkeypatch
):
    monkeypatch.setattr(parquet_module, "OBSERVATION_SECONDS", 0)
    assert materialize_with_metrics(spark.range(5), top=F.max("id"))[1] == {
        "count": 5,
        "top": 4,
    }


def test_large_encoded_list_round_trips(spark):
    items = [None, 'a"\\' * 20_000, *map(str, range(20_000))]
    df = spark.createDataFrame([(items,)], "items array<string>")
    assert df.select(decode_list(encode_list(col("items")))).first()[0] == items


def test_failed_publish_leaves_store_unchanged_and_rerun_succeeds(spark, tmp_path):
    folder = str(tmp_path)
    Store(spark, folder).publish({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="stopped"):
        Store(spark, folder).publish(
            {
                "a": spark.range(5),
                "b": spark.range(5).filter("raise_error('stopped') IS NULL"),
            }
        )
    assert {name: df.count() for name, df in Store(spark, folder).items()} == {
        "a": 1,
        "b": 1,
    }
    Store(spark, folder).publish({"a": spark.range(5), "b": spark.range(5)})
    assert {name: df.count() for name, df in open_tables(spark, folder).items()} == {
        "a": 5,
        "b": 5,
    }


def test_concurrent_publish_rejects_second_writer(spark, tmp_path):
    first = Store(spark, str(tmp_path))
    second = Store(spark, str(tmp_path))
    first.publish({}, marks={"by": "first"})
    with pytest.raises(FileExistsError):
        second.publish({}, marks={"by": "second"})
    assert Store(spark, str(tmp_path)).marks == {"by": "first"}


def test_compaction_preserves_appended_and_upserted_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 4)
    for step in range(9):
        store = Store(spark, str(tmp_path))
        assert store.version == step
        batch_df = spark.range(step, step + 1 + step % 3).selectExpr(
            "id", f"{step} AS step"
        )
        store.publish({"all": Append(batch_df), "latest": Upsert(batch_df, ["id"])})
    written_rows = [
        {"id": id, "step": step}
        for step in range(9)
        for id in range(step, step + 1 + step % 3)
    ]
    assert_same_rows(store["all"], written_rows)
    assert_same_rows(store["latest"], {row["id"]: row for row in written_rows}.values())
    assert len(store.paths("all")) <= 4
    with pytest.raises(ValueError, match="columns and types"):
        store.publish({"all": Append(spark.range(1))})


def test_scratch_scope_removes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scratch_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scratch_file.exists()
        )
    assert not scratch_file.exists()
    assert outer_df.count() == 3


def test_clustered_files_are_sorted_disjoint_and_complete(spark, dirty, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    store = write_clustered_tables(open_tables(spark, dirty.folder), Store(spark))
    for name, layout in LAYOUTS.items():
        assert_same_rows(find_rows(store, name), dirty.rows[name])
        ranges_by_partition = {}
        for path in Path(store.paths(name)[0]).rglob("part-*.parquet"):
            rows = (
                pyarrow.parquet.ParquetFile(path)
                .read(columns=list(layout.order))
                .to_pylist()
            )
            keys = [
                [(row[column] is not None, row[column]) for column in layout.order]
                for row in rows
            ]
            assert keys == sorted(keys)
            ranges_by_partition.setdefault(path.parent, []).extend(
                [(keys[0], keys[-1])] if keys else []
            )
        assert all(
            a[1] <= b[0]
            for key_ranges in ranges_by_partition.values()
            for a, b in pairwise(sorted(key_ranges))
        )

    for status in ("In Development", "delivered"):
        expected = [row for row in dirty.rows[HISTORY] if row["status"] == status]
        assert_same_rows(find_rows(store, HISTORY, status=status), expected)
    configure("spark.sql.maxMetadataStringLength", 1_000)
    plan = (
        find_rows(store, HISTORY, key=7, status="Idea")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "= Idea" in plan.split("PartitionFilters")[1]
        and "EqualTo(project_id,7)" in plan
    )
