"""Versioned Parquet storage with atomic multi-table commits.

Spark commits one table at a time. Here, each publish writes ``<table>.parquet`` directories under a new
version directory, then creates a numbered JSON manifest listing the paths of every table. Readers use
the latest manifest, so writes from an interrupted job are never visible. Nothing is overwritten or
deleted, which also makes it safe to derive a table from its own previous version. For external tools,
``publish_in_place`` keeps the latest version at a fixed path instead.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct, xxhash64
from pyspark.sql.types import StructType

from stageflow.session import map_concurrently
from stageflow.sources import files
from stageflow.sources.parquet import table_path, write_parquet
from stageflow.sources.scratch import materialize, scratch_path

MAX_PARTS = 32
SUCCESS_MARKER = "_SUCCESS"
_VERSION = "_version"

Writer = Callable[[DataFrame, str], int]


@dataclass(frozen=True)
class Append:
    """Rows to append to a table, sorted by ``lookup_by`` to enable data skipping on that column."""

    rows: DataFrame
    lookup_by: str | None = None


@dataclass(frozen=True)
class Upsert:
    """Rows to upsert into a table. They must be unique on ``key`` and are stored sorted by it."""

    rows: DataFrame
    key: Sequence[str]


Write = DataFrame | Append | Upsert


class Store(Mapping[str, DataFrame]):
    """Snapshot of the tables published in ``folder`` (a new scratch directory by default), taken when opened.

    ``marks`` holds small JSON metadata values committed with the tables, such as job progress.
    Assumes a single writer; publishing fails if another writer has committed since the snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or scratch_path(spark)
        self.version = self._newest_version()
        manifest = (
            json.loads(files.read_text(spark, self._commit_path(self.version)))
            if self.version
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.marks: dict = manifest.get("marks", {})

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        table = self._tables[name]
        rows = self._read(name, table["parts"])
        if not table["key"]:
            return rows
        return (
            _get_latest_rows(rows, table["key"]) if len(table["parts"]) > 1 else rows
        ).drop(_VERSION)

    def paths(self, name: str) -> list[str]:
        """Return a table's Parquet directories, for tools that read the files directly."""
        return [f"{self.folder}/{part['path']}" for part in self._tables[name]["parts"]]

    def row_counts(self) -> dict[str, int]:
        """Return the stored row count per table, including rows superseded by upserts."""
        return {
            name: sum(part["rows"] for part in table["parts"])
            for name, table in self._tables.items()
        }

    def new_version_name(self) -> str:
        """Generate a unique subdirectory name for the next version's data files."""
        return f"v{self.version + 1:06d}-{uuid4().hex[:8]}"

    def publish(
        self,
        tables: Mapping[str, Write],
        marks: Mapping | None = None,
        writer: Writer = write_parquet,
    ) -> "Store":
        """Write the tables, then commit them atomically with ``marks``. A plain DataFrame replaces its table."""
        return self._commit(
            {**self._tables, **self._write_version(tables, writer)}, marks or {}
        )

    def publish_in_place(self, tables: Mapping[str, DataFrame]) -> "Store":
        """Publish tables at ``<folder>/<table>.parquet`` so any Parquet reader can load them directly.

        New data is staged first, so existing tables stay intact until a brief swap moves them to ``_superseded``.
        The ``_SUCCESS`` marker is absent during the swap, and rerunning completes an interrupted swap. If a target
        path exists but was not written by this store, publishing fails and leaves it untouched.
        """
        managed_entries = self.marks.get("in_place", [])
        entries = [SUCCESS_MARKER, *(f"{name}.parquet" for name in tables)]
        existing_entries = [
            entry
            for entry in entries
            if files.exists(self.spark, f"{self.folder}/{entry}")
        ]
        if unmanaged_entries := [
            entry for entry in existing_entries if entry not in managed_entries
        ]:
            raise FileExistsError(
                f"{self.folder} already holds {', '.join(unmanaged_entries)}, which no export wrote"
            )
        staged_tables = self._write_version(tables, write_parquet)
        archive_dir = f"_superseded/{self.new_version_name()}"

        unchanged_tables = {
            name: table for name, table in self._tables.items() if name not in tables
        }
        self._commit(
            unchanged_tables,
            {"in_place": sorted({*managed_entries, *entries}), "is_switching": True},
        )
        for entry in existing_entries:
            files.move(
                self.spark,
                f"{self.folder}/{entry}",
                f"{self.folder}/{archive_dir}/{entry}",
            )
        for name, table in staged_tables.items():
            [part] = table["parts"]
            files.move(
                self.spark,
                f"{self.folder}/{part['path']}",
                table_path(self.folder, name),
            )
            part["path"] = f"{name}.parquet"
        files.create_text(self.spark, f"{self.folder}/{SUCCESS_MARKER}", "")
        return self._commit(
            {**unchanged_tables, **staged_tables}, {"is_switching": False}
        )

    @property
    def is_interrupted(self) -> bool:
        """Whether a ``publish_in_place`` swap has started but not completed."""
        return self.marks.get("is_switching", False)

    def _commit(self, tables: dict[str, dict], marks: Mapping) -> "Store":
        manifest = {"tables": tables, "marks": {**self.marks, **marks}}
        files.create_text(
            self.spark, self._commit_path(self.version + 1), json.dumps(manifest)
        )
        self.version, self._tables, self.marks = (
            self.version + 1,
            manifest["tables"],
            manifest["marks"],
        )
        return self

    def _write_version(
        self, tables: Mapping[str, Write], writer: Writer
    ) -> dict[str, dict]:
        version_dir = self.new_version_name()
        return map_concurrently(
            self.spark,
            tables,
            lambda name: self._write(
                name, tables[name], table_path(version_dir, name), writer
            ),
        )

    def _write(self, name: str, operation: Write, path: str, writer: Writer) -> dict:
        is_overwrite = isinstance(operation, DataFrame)
        rows = operation if is_overwrite else operation.rows
        key = list(operation.key) if isinstance(operation, Upsert) else []
        if key:
            rows = rows.withColumn(_VERSION, lit(self.version + 1))
        parts = [] if is_overwrite or name not in self else self._tables[name]["parts"]
        if parts and self._schema(name).simpleString() != rows.schema.simpleString():
            raise ValueError(
                f"the rows added to {name} do not have the table's columns and types"
            )
        if len(parts) >= MAX_PARTS:
            # Compact the smaller half of the parts to bound the directory count with low write amplification.
            parts = sorted(parts, key=lambda part: part["rows"], reverse=True)
            parts, parts_to_compact = parts[: MAX_PARTS // 2], parts[MAX_PARTS // 2 :]
            rows = rows.unionByName(self._read(name, parts_to_compact))
            rows = _get_latest_rows(rows, key) if key else rows
        if sort_cols := key or (
            [] if is_overwrite or not operation.lookup_by else [operation.lookup_by]
        ):
            # Salt the range key with the row hash so hot keys can be split across files.
            rows = (
                materialize(rows)
                .repartitionByRange(*sort_cols, xxhash64(*rows.columns))
                .sortWithinPartitions(*sort_cols)
            )
        part = {"path": path, "rows": writer(rows, f"{self.folder}/{path}")}
        return {"schema": rows.schema.jsonValue(), "key": key, "parts": [*parts, part]}

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"])

    def _read(self, name: str, parts: list[dict]) -> DataFrame:
        paths = [f"{self.folder}/{part['path']}" for part in parts]
        return self.spark.read.schema(self._schema(name)).parquet(*paths)

    def _commit_path(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:06d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by binary search. Commit numbers are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _get_latest_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest row per key. Grouping by the key lets filters and semi-joins on it be pushed down."""
    latest_df = rows.groupBy(*key).agg(
        max_by(struct(*rows.drop(*key).columns), _VERSION).alias("_row")
    )
    return latest_df.select(
        *(name if name in key else f"_row.{name}" for name in rows.columns)
    )
