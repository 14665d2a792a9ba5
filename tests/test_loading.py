"""Tests for validation and both load paths, using a row-by-row check of the declared rules as the reference."""

import random
from datetime import datetime
from pathlib import Path

import pytest

from stageflow import Store, open_tables
from stageflow.quality.conform import apply_column_defaults, run_conform_participants
from stageflow.quality.validation import (
    RULE_KINDS,
    run_validate_dataset,
    validate_dataset,
)
from stageflow.schema import SPECS
from tests.support.compare import assert_same_rows, collect_records
from tests.support.row_by_row import find_violations_per_row
from tests.support.traffic import traffic

LOAD_TIME = datetime(2025, 3, 9, 2, 30, 0, 1)


def write_raw_csv_files(folder: Path, **csv_by_table: str) -> str:
    """Write one CSV file per table with LF line endings. Omitted tables get a header-only file."""
    folder.mkdir()
    for name, spec in SPECS.items():
        (folder / spec.csv_name).write_text(
            csv_by_table.get(name, ",".join(spec.file_columns) + "\n")
        )
    return str(folder)


def make_tables_with_judges(spark, made, num_judges: int):
    judges = [
        {"id": id, "full_name": "Judge", "email": f"{id}@example.org"}
        for id in range(num_judges)
    ]
    return open_tables(spark, made(judge=judges).folder)


def test_validation_counts_invalid_rows_per_rule_kind(spark, data, tmp_path):
    violations = {name: find_violations_per_row(data.rows, name) for name in SPECS}
    expected = [
        {
            "table_name": name,
            "kind": kind,
            "row_count": len(rows),
            "bad_rows": sum(kind in row for row in rows),
        }
        for name, rows in violations.items()
        for kind in RULE_KINDS
    ]
    assert_same_rows(run_validate_dataset(spark, data.folder, str(tmp_path)), expected)

    store = Store(spark, str(tmp_path))
    expected_violations = {
        (
            name,
            kind,
            "/".join(
                "" if row[column] is None else str(row[column]) for column in spec.key
            ),
        )
        for name, spec in SPECS.items()
        for row, kinds in zip(data.rows[name], violations[name])
        for kind in kinds
    }
    assert {
        (row["table_name"], row["kind"], row["row_key"])
        for row in collect_records(store["violation"])
    } == expected_violations
    assert collect_records(store["verdict"]) == [{"passed": not expected_violations}]


def test_defaults_fill_missing_columns_and_preserve_explicit_nulls(spark):
    source_df = spark.createDataFrame(
        [(None, 2, 1)], "role string, participant_id bigint, team_id bigint"
    )
    for input_df, expected_role in (
        (source_df, None),
        (source_df.drop("role"), "Member"),
    ):
        tables = apply_column_defaults(
            {"team_participant": input_df}, Store(spark), LOAD_TIME
        )
        assert tables["team_participant"].collect() == [
            (1, 2, expected_role, LOAD_TIME)
        ]


def test_invalid_registration_values_are_recorded_verbatim(spark, made, tmp_path):
    row = {
        "id": 1,
        "skills": "{a,",
        "country": "x" * 101,
        "registered_at": "",
        "email": " Kept@example.org ",
    }
    run_conform_participants(spark, made(participant=[row, row]).folder, str(tmp_path))
    expected = [
        {"id": 1, "column_name": name, "value": row[name]}
        for name in ("skills", "country", "registered_at")
    ]
    assert_same_rows(Store(spark, str(tmp_path))["bad_value"], expected)


def test_keys_are_shuffled_once_when_there_are_no_violations(spark, configure, made):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    tables = make_tables_with_judges(spark, made, 5_000)
    with traffic(spark) as metrics:
        assert validate_dataset(spark, tables).passed
    assert 0 < metrics["shuffleWriteRecords"] < 3 * 5_000
