"""Tests for synthetic data: invariants, distributions and independence from partitioning."""

from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from itertools import pairwise, permutations

import pytest
from pyspark.sql.functions import expr, lit

from stageflow import open_tables
from stageflow.functions.draws import RandomDraws
from stageflow.schema import HISTORY, SPECS, STATUSES
from stageflow.session import ROWS_PER_TASK
from stageflow.synthesis import entities, relations, words
from stageflow.synthesis.dataset import ROWS_PER_SCALE_UNIT, synthesize_tables
from tests.support.compare import assert_same_rows, collect_records


def assert_counts_near_expected(counts: Counter, expected: dict) -> None:
    """Assert that each count is within five standard deviations of its expectation and no unexpected values occur."""
    assert counts.keys() <= expected.keys()
    assert all(
        abs(counts[value] - mean) <= 5 * mean**0.5 + 2
        for value, mean in expected.items()
    )


def uniform_counts(total: int, values) -> dict:
    return dict.fromkeys(values, total / len(values))


def group_rows(
    rows: list[dict], group_key: str, sort_key: str
) -> dict[int, list[dict]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_key]):
        groups[row[group_key]].append(row)
    return groups


def assert_distinct_seats(rows: list[dict], position_col: str, id_col: str) -> None:
    assert [row[position_col] for row in rows] == list(
        range(1, len({row[id_col] for row in rows}) + 1)
    )


def test_sampling_without_replacement_is_uniform_over_permutations(spark):
    rows = collect_records(
        spark.range(12_000).select(
            RandomDraws(1, "id").distinct_below("test", lit(3), 4).alias("picks")
        )
    )
    assert_counts_near_expected(
        Counter(tuple(row["picks"]) for row in rows),
        uniform_counts(12_000, list(permutations(range(4), 3))),
    )


def test_participants_are_valid_and_match_expected_distributions(spark, sample):
    rows = collect_records(entities.run_synthesize_participants(spark, sample.folder))
    dated_hackathons = [row for row in sample.rows["hackathon"] if row["start_date"]]
    start_times = {
        row["id"]: datetime.combine(row["start_date"], time())
        for row in dated_hackathons
    }
    assert sorted(row["id"] for row in rows) == list(
        range(1, len(sample.rows["participant"]) + 1)
    )
    assert_counts_near_expected(
        Counter(row["hackathon_id"] for row in rows),
        uniform_counts(len(rows), start_times),
    )
    days_before_start = Counter(
        (start_times[row["hackathon_id"]] - row["registered_at"]).days for row in rows
    )
    assert_counts_near_expected(days_before_start, uniform_counts(len(rows), range(30)))
    assert_counts_near_expected(
        Counter(len(set(row["skills"]) & set(words.SKILLS)) for row in rows),
        uniform_counts(len(rows), range(2, 6)),
    )
    assert len(
        {row["email"] for row in rows if row["email"].endswith("@example.org")}
    ) == len(rows)
    assert all(all(row.values()) for row in rows)


def test_registrations_are_uniform_over_thirty_days(spark):
    hackathon = spark.sql("SELECT 1L AS id, DATE '2024-03-31' AS start_date")
    daily_counts_df = (
        entities.synthesize_participants(hackathon, 300_000)
        .groupBy(expr("day(registered_at)"))
        .count()
    )
    assert_counts_near_expected(
        Counter(dict(daily_counts_df.collect())), uniform_counts(300_000, range(1, 31))
    )


def test_team_tracks_are_sampled_from_the_same_hackathon(spark, data):
    tracks = group_rows(
        [row for row in data.rows["track"] if row["hackathon_id"] is not None],
        "hackathon_id",
        "id",
    )
    rows = collect_records(relations.run_draw_team_tracks(spark, data.folder))
    assert Counter(row["team_id"] for row in rows) == Counter(
        row["id"] for row in data.rows["team"]
    )
    for hackathon_id, teams in group_rows(rows, "hackathon_id", "team_id").items():
        track_ids = [track["id"] for track in tracks[hackathon_id]]
        assert {team["choices"] for team in teams} == {len(track_ids)}
        assert_counts_near_expected(
            Counter(team["track_id"] for team in teams),
            uniform_counts(len(teams), track_ids or [None]),
        )


def test_team_members_are_sampled_from_the_same_hackathon(spark, data):
    limits = {row["id"]: row["max_team_size"] or 0 for row in data.rows["hackathon"]}
    pools = defaultdict(set)
    for row in data.rows["participant"]:
        pools[row["hackathon_id"]].add(row["id"])
    rosters = group_rows(
        collect_records(relations.run_draw_team_members(spark, data.folder)),
        "team_id",
        "seat_no",
    )
    expected_sizes = Counter()
    for team in data.rows["team"]:
        members, limit, pool = (
            rosters[team["id"]],
            limits.get(team["hackathon_id"], 0),
            pools[team["hackathon_id"]],
        )
        sizes = (
            [min(size, len(pool)) for size in range(2, max(limit, 3))]
            if 2 <= limit <= 10
            else [0]
        )
        assert len(members) in sizes and all(
            member["participant_id"] in pool for member in members
        )
        assert all(
            member["role"] == ("Lead" if member["seat_no"] == 1 else "Member")
            for member in members
        )
        assert_distinct_seats(members, "seat_no", "participant_id")
        for size in sizes:
            expected_sizes[size] += 1 / len(sizes)
    assert_counts_near_expected(Counter(map(len, rosters.values())), expected_sizes)


def test_sampled_mentors_are_assigned_in_team_id_order_up_to_capacity(spark, data):
    capacities = {
        row["id"]: row["max_teams"]
        for row in data.rows["mentor"]
        if (row["max_teams"] or 0) > 0
    }
    rows = collect_records(relations.run_draw_mentor_assignments(spark, data.folder))
    draws_by_team = group_rows(rows, "team_id", "draw_no")
    for team_draws in draws_by_team.values():
        assert_distinct_seats(team_draws, "draw_no", "mentor_id")
    for mentor_id, draws in group_rows(rows, "mentor_id", "team_id").items():
        assert [draw["assigned"] for draw in draws] == [
            rank < capacities[mentor_id] for rank in range(len(draws))
        ]
    assert len(draws_by_team) == len(data.rows["team"])
    assert_counts_near_expected(
        Counter(map(len, draws_by_team.values())),
        uniform_counts(len(draws_by_team), [1, 2]),
    )
    assert_counts_near_expected(
        Counter(row["mentor_id"] for row in rows),
        uniform_counts(len(rows), capacities or [None]),
    )


def test_statuses_match_weights_and_are_independent_of_other_teams(spark, sample):
    teams = open_tables(spark, sample.folder)["team"]
    rows = collect_records(
        relations.draw_project_statuses({"team": teams}).orderBy("team_id")
    )
    assert [row["project_id"] for row in rows] == list(
        range(1, len(sample.rows["team"]) + 1)
    )
    expected_counts = {
        status: len(rows) * weight / 100
        for status, weight in zip(STATUSES, (5, 10, 20, 40, 25))
    }
    assert_counts_near_expected(
        Counter(row["current_status"] for row in rows), expected_counts
    )
    subset_rows = collect_records(
        relations.draw_project_statuses({"team": teams.filter("id > 500")}).orderBy(
            "team_id"
        )
    )
    assert [row["current_status"] for row in subset_rows] == [
        row["current_status"] for row in rows[-len(subset_rows) :]
    ]


def test_history_runs_from_idea_to_the_current_status(spark, data):
    rows = collect_records(
        relations.run_expand_status_history(spark, data.folder).orderBy(
            "project_id", "stage_no"
        )
    )
    assert [row["id"] for row in rows] == list(range(1, len(rows) + 1))
    history_by_project = group_rows(rows, "project_id", "stage_no")
    for project in data.rows["project"]:
        history, status = history_by_project[project["id"]], project["current_status"]
        num_stages = STATUSES.index(status) + 1 if status in STATUSES else 0
        assert tuple(row["status"] for row in history) == STATUSES[:num_stages]
        assert all(row["changed_at"].year == 2023 for row in history[:1])
        assert all(
            timedelta(0) <= b["changed_at"] - a["changed_at"] <= timedelta(21)
            for a, b in pairwise(history)
        )


def test_panels_score_every_delivered_project(spark, data):
    rows = collect_records(relations.run_draw_judge_panels(spark, data.folder))
    panels = group_rows(rows, "project_id", "seat_no")
    assert panels.keys() == {
        row["id"]
        for row in data.rows["project"]
        if row["current_status"] in STATUSES[3:]
    }
    for panel in panels.values():
        assert_distinct_seats(panel, "seat_no", "judge_id")
    assert_counts_near_expected(
        Counter(map(len, panels.values())), uniform_counts(len(panels), [1, 2, 3])
    )
    assert_counts_near_expected(
        Counter(int(row["score"] // 10) for row in rows),
        uniform_counts(len(rows), range(5, 10)),
    )
    judge_ids = [row["id"] for row in data.rows["judge"]]
    assert_counts_near_expected(
        Counter(row["judge_id"] for row in rows),
        uniform_counts(len(rows), judge_ids or [None]),
    )


@pytest.mark.parametrize("judges", [0, 1])
def test_panel_size_is_capped_by_available_judges(spark, made, judges):
    projects = [{"id": id, "current_status": "Delivered"} for id in range(30)]
    data = made(project=projects, judge=[{"id": 7}] * judges)
    rows = collect_records(relations.run_draw_judge_panels(spark, data.folder))
    assert [(row["seat_no"], row["judge_id"]) for row in rows] == [(1, 7)] * 30 * judges


def test_dataset_is_consistent_and_independent_of_partitioning(spark, configure):
    tables = {
        name: collect_records(df)
        for name, df in synthesize_tables(spark, 2, seed=7).items()
    }
    for name, spec in SPECS.items():
        assert not spec.has_id or sorted(row["id"] for row in tables[name]) == list(
            range(1, len(tables[name]) + 1)
        )
    assert {name: len(tables[name]) for name in ROWS_PER_SCALE_UNIT} == {
        name: 2 * num_rows for name, num_rows in ROWS_PER_SCALE_UNIT.items()
    }
    hackathon_by_track, hackathon_by_team, hackathon_by_participant = (
        {row["id"]: row["hackathon_id"] for row in tables[name]}
        for name in ("track", "team", "participant")
    )
    assert set(Counter(hackathon_by_track.values()).values()) == {4}
    assert all(
        hackathon_by_track[team["track_id"]] == team["hackathon_id"]
        for team in tables["team"]
    )
    assert all(
        hackathon_by_team[row["team_id"]]
        == hackathon_by_participant[row["participant_id"]]
        for row in tables["team_participant"]
    )
    assert len(tables[HISTORY]) == sum(
        STATUSES.index(row["current_status"]) + 1 for row in tables["project"]
    )

    configure(ROWS_PER_TASK, 70)
    configure("spark.sql.shuffle.partitions", 3)
    for name, df in synthesize_tables(spark, 2, seed=7).items():
        assert_same_rows(df, tables[name])


def test_rejects_scale_below_one(spark):
    with pytest.raises(ValueError, match="at least 1"):
        synthesize_tables(spark, 0)
