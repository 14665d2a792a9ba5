"""Tests for reports with no exact SQL equivalent, hand-computed edge cases, row order and query plans."""

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise
from math import ceil, floor

import pytest

from stageflow import Store
from stageflow.quality.audit import run_approx_column_profile
from stageflow.reports import history, reach
from stageflow.schema import HISTORY, SPECS, STATUSES
from tests.support.compare import collect_records


def approx_estimate(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_reach_is_within_tolerance_by_track_name_and_for_track_subset(
    spark, data, tmp_path
):
    def query_expected_reach(sql_suffix: str) -> list[dict]:
        rows = data.query(
            f"""WITH members AS (
                    SELECT name, track_id, team_id, participant_id
                    FROM team_participant
                    JOIN (SELECT id AS team_id, track_id FROM team) USING (team_id)
                    JOIN track ON track.id = track_id
                    WHERE name IS NOT NULL AND participant_id IS NOT NULL)
                SELECT count(DISTINCT team_id) AS teams, count(DISTINCT participant_id) AS participants {sql_suffix}"""
        )
        return [
            {**row, "participants": approx_estimate(row["participants"])}
            for row in rows.to_pylist()
        ]

    rows = collect_records(
        reach.run_approx_participant_reach(spark, data.folder, str(tmp_path))
    )
    grain_expr = "if(name IS NULL, 'all', 'track') AS grain"
    expected = query_expected_reach(
        f", {grain_expr}, name AS track_name FROM members GROUP BY ROLLUP (name)"
    )
    assert len(rows) == len(expected) and all(row in expected for row in rows)
    track_subset_df = Store(spark, str(tmp_path))["track_summary"].filter(
        "track_id > 9"
    )
    assert collect_records(reach.reach(track_subset_df)) == query_expected_reach(
        "FROM members WHERE track_id > 9"
    )


def test_status_duration_quantiles_are_within_rank_tolerance(spark, data):
    distinct_entries = {
        (row["project_id"], row["changed_at"], row["id"], row["status"])
        for row in data.rows[HISTORY]
    }
    entries = sorted(
        entry
        for entry in distinct_entries
        if None not in entry and entry[-1] in STATUSES
    )
    durations = defaultdict(list)
    for (project_id, started_at, _, status), (
        next_project_id,
        ended_at,
        _,
        _,
    ) in pairwise(entries):
        if project_id == next_project_id:
            durations[status].append((ended_at - started_at) / timedelta(days=1))
    rows = collect_records(history.run_approx_stay_quantiles(spark, data.folder))
    assert {row["status"]: row["stays"] for row in rows} == {
        status: len(days) for status, days in durations.items()
    }
    for row in rows:
        days = sorted(durations[row["status"]])
        for column, quantile in (
            ("p50_days", 0.5),
            ("p90_days", 0.9),
            ("p99_days", 0.99),
        ):
            assert (
                row[column]
                in days[
                    max(floor((quantile - 0.002) * len(days)), 1)
                    - 1 : ceil((quantile + 0.002) * len(days))
                ]
            )


def test_column_profile_is_exact_except_for_distinct_counts(spark, data):
    rows = collect_records(run_approx_column_profile(spark, data.folder))
    assert len(rows) == sum(len(spec.file_columns) for spec in SPECS.values())
    for row in rows:
        table, column = row["table_name"], row["column_name"]
        values = [
            record[column] for record in data.rows[table] if record[column] is not None
        ]
        assert (row["row_count"], row["row_count"] - row["null_rows"]) == (
            len(data.rows[table]),
            len(values),
        )
        assert row["max_length"] == max(
            (len(value) for value in values if isinstance(value, str)), default=None
        )
        assert row["distinct_values"] == approx_estimate(len(set(values)))


def write_mentor_score_dataset(made, *score_lists: list[str]) -> str:
    """Write a dataset with one mentor, team and project per list of scores and return its folder."""
    ids = range(1, len(score_lists) + 1)
    project_scores = [
        (id, Decimal(score)) for id, scores in zip(ids, score_lists) for score in scores
    ]
    return made(
        mentor=[{"id": id} for id in ids],
        team_mentor=[{"team_id": id, "mentor_id": id} for id in ids],
        project=[{"id": id, "team_id": id} for id in ids],
        evaluation=[
            {"id": id, "project_id": project_id, "score": score}
            for id, (project_id, score) in enumerate(project_scores)
        ],
    ).folder
