"""Helpers for comparing job output with independently computed expected rows."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow.parquet
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stageflow.schema import REQUESTS, SPECS


@dataclass(frozen=True)
class Data:
    """A directory of the twelve Parquet tables, which tests can also read as dicts or query with DuckDB."""

    folder: str

    @cached_property
    def rows(self) -> dict[str, list[dict]]:
        return {
            name: pyarrow.parquet.read_table(self._path(name)).to_pylist()
            for name in (*SPECS, REQUESTS)
        }

    def query(self, sql: str) -> pyarrow.Table:
        with duckdb.connect() as connection:
            for name in (*SPECS, REQUESTS):
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{self._path(name)}')"
                )
            return pyarrow.table(connection.sql(sql).arrow())

    def _path(self, name: str) -> Path:
        return Path(self.folder) / f"{name}.parquet"


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance and other values exactly."""

    def sort_rows(rows: Iterable[dict]) -> list[dict]:
        return sorted(
            rows,
            key=lambda row: [
                repr(row[name]) for name in sorted(row) if type(row[name]) is not float
            ],
        )

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-12) if type(value) is float else value
        )

    actual = sort_rows(
        collect_records(actual) if isinstance(actual, DataFrame) else actual
    )
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == {
            name: approx_if_float(value) for name, value in expected_row.items()
        }
    assert len(actual) == len(expected)


def assert_schema_and_unique_key(job_name: str, result_df: DataFrame) -> DataFrame:
    """Check column names, types and key uniqueness, and return the materialized result to avoid recomputing it."""
    lines = Path(__file__).with_name("result_shapes.txt").read_text().splitlines()
    _, key, schema_ddl = next(
        line.split(" | ") for line in lines if line.startswith(f"{job_name} | ")
    )
    assert (
        result_df.schema.simpleString() == StructType.fromDDL(schema_ddl).simpleString()
    )
    table = result_df.toArrow()
    assert len(
        {
            tuple(row[name] for name in key.split(", ") if name)
            for row in table.to_pylist()
        }
    ) == len(table)
    return result_df.sparkSession.createDataFrame(table, result_df.schema)


def read_library_sql(package: str, name: str) -> str:
    return (files(f"stageflow.{package}") / "sql" / f"{name}.sql").read_text()


def assert_matches_sql(actual_df: DataFrame, data: Data, sql: str) -> None:
    expected = data.query(sql)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected.to_pylist())


def select_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [{name: row.get(name) for name in columns} for row in rows]
