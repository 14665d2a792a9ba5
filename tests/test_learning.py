"""Tests for the ML models: held-out accuracy, data leakage and model persistence."""

import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy
import pytest

from stageflow import Store, open_tables
from stageflow.learning import outcomes, tracks
from stageflow.learning.calibration import run_calibrate_judge_scores
from stageflow.learning.models import load_model
from stageflow.learning.profiles import run_cluster_participants_by_skill
from stageflow.schema import STATUSES
from stageflow.session import ROWS_PER_TASK
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    read_library_sql,
    collect_records,
)
from tests.support.traffic import traffic


def column_to_array(rows: list[dict], column: str) -> numpy.ndarray:
    return numpy.array([row[column] for row in rows], dtype=float)


def by_project(rows: list[dict], column: str) -> dict:
    return {row["project_id"]: row[column] for row in rows}


def test_delivery_model_meets_held_out_auc_without_label_leakage(spark, sample, made):
    rows = collect_records(outcomes.run_predict_delivery(spark, sample.folder))
    held_out = [row for row in rows if row["held_out"]]
    probabilities = column_to_array(held_out, "probability")
    delivered = column_to_array(held_out, "delivered") == 1
    assert (
        numpy.sign(probabilities[delivered, None] - probabilities[~delivered]).mean()
        + 1
    ) / 2 >= 0.7

    flipped_statuses = {
        row["project_id"]: "Idea" if row["delivered"] else "Delivered"
        for row in held_out
    }
    projects = [
        {
            **row,
            "current_status": flipped_statuses.get(row["id"], row["current_status"]),
        }
        for row in sample.rows["project"]
    ]
    rerun_rows = collect_records(
        outcomes.run_predict_delivery(
            spark, made(**{**sample.rows, "project": projects}).folder
        )
    )
    assert by_project(rerun_rows, "probability") == pytest.approx(
        by_project(rows, "probability")
    )


def test_saved_score_model_beats_the_training_mean(spark, sample, tmp_path):
    rows = collect_records(
        outcomes.run_predict_project_score(spark, sample.folder, str(tmp_path))
    )
    training, held_out = (
        [r for r in rows if r["held_out"] == split and r["mean_score"] is not None]
        for split in (0, 1)
    )
    labels = column_to_array(held_out, "mean_score")
    baseline_error = numpy.linalg.norm(
        labels - column_to_array(training, "mean_score").mean()
    )
    assert (
        numpy.linalg.norm(labels - column_to_array(held_out, "predicted_score"))
        <= 0.95 * baseline_error
    )

    teams = spark.createDataFrame(
        [("Unheard Of", 1, 0), (None, 5, 2)],
        "track_name string, members int, mentors int",
    )
    solo_team, mentored_team = collect_records(
        outcomes.with_predicted_score(teams, load_model(spark, str(tmp_path)))
    )
    assert 0 <= solo_team["predicted_score"] < mentored_team["predicted_score"] <= 100


def test_saved_track_model_beats_majority_baseline_and_ignores_case(
    spark, sample, tmp_path
):
    rows = collect_records(
        tracks.run_suggest_project_track(spark, sample.folder, str(tmp_path))
    )
    label_counts = Counter(row["track_name"] for row in rows if not row["held_out"])
    held_out = [row for row in rows if row["held_out"]]
    accuracy = numpy.mean(
        [row["suggested_track"] == row["track_name"] for row in held_out]
    )
    assert (
        accuracy
        >= numpy.mean(
            [row["track_name"] == label_counts.most_common(1)[0][0] for row in held_out]
        )
        + 0.2
    )
    assert {row["suggested_track"] for row in rows} <= label_counts.keys()

    projects = open_tables(spark, sample.folder)["project"]
    uppercase_df = projects.selectExpr(
        "id AS project_id", "upper(title) AS title", "upper(description) AS description"
    )
    uppercase_rows = collect_records(
        tracks.with_suggested_track(uppercase_df, Store(spark, str(tmp_path)))
    )
    assert (
        by_project(rows, "suggested_track").items()
        <= by_project(uppercase_rows, "suggested_track").items()
    )


def test_held_out_scores_never_affect_the_score_model(spark, sample, made):
    rows = collect_records(outcomes.run_predict_project_score(spark, sample.folder))
    held_out_ids = {row["project_id"] for row in rows if row["held_out"]}
    scores = sample.rows["evaluation"]
    scores = [
        {**row, "score": Decimal(1)} if row["project_id"] in held_out_ids else row
        for row in scores
    ]
    rerun_rows = collect_records(
        outcomes.run_predict_project_score(
            spark, made(**{**sample.rows, "evaluation": scores}).folder
        )
    )
    assert by_project(rerun_rows, "predicted_score") == pytest.approx(
        by_project(rows, "predicted_score")
    )


def test_track_model_predicts_rarest_label_but_never_held_out_labels(spark, made):
    examples = [
        (1, f"Track {n}", f"an app about topic{n} topic{n}")
        for n in range(100)
        for _ in range(2 - n // 99)
    ]
    examples += [(2, "Held Out", "an app about TOPIC99 TOPIC99")] * 5
    data = made(
        hackathon=[
            {"id": 1, "start_date": date(2023, 1, 1)},
            {"id": 2, "start_date": date(2024, 1, 1)},
        ],
        track=[{"id": id, "name": name} for id, (_, name, _) in enumerate(examples)],
        team=[
            {"id": id, "hackathon_id": hackathon_id, "track_id": id}
            for id, (hackathon_id, _, _) in enumerate(examples)
        ],
        project=[
            {"id": id, "team_id": id, "description": text}
            for id, (*_, text) in enumerate(examples)
        ],
    )
    rows = collect_records(tracks.run_suggest_project_track(spark, data.folder))
    assert all(
        row["suggested_track"] == ("Track 99" if row["held_out"] else row["track_name"])
        for row in rows
    )


@pytest.mark.parametrize(
    ("job", "truth", "eligible"),
    [
        (
            outcomes.run_predict_delivery,
            "current_status IN ('Delivered', 'Evaluated') AS delivered",
            f"current_status IN {STATUSES}",
        ),
        (
            outcomes.run_predict_project_score,
            """(SELECT avg(score)::DOUBLE FROM (SELECT DISTINCT * FROM evaluation)
                WHERE project_id = project.id AND score BETWEEN 0 AND 100) AS mean_score""",
            "true",
        ),
        (
            tracks.run_suggest_project_track,
            "track.name AS track_name",
            "project.description != '' AND track.name IS NOT NULL",
        ),
    ],
    ids=["delivery", "score", "track"],
)
def test_every_eligible_project_in_dirty_data_gets_a_prediction(
    spark, dirty, job, truth, eligible
):
    result = job(spark, dirty.folder)
    prediction_col = result.columns[-1]
    assert result.filter(f"{prediction_col} IS NULL").isEmpty()
    expected_sql = f"""SELECT project.id AS project_id, coalesce(start_date >= '2024-01-01', false) AS held_out, {truth}
                   FROM project JOIN team ON team.id = team_id
                   LEFT JOIN track ON track.id = track_id
                   LEFT JOIN hackathon ON hackathon.id = team.hackathon_id
                   WHERE {eligible}"""
    assert_matches_sql(result.drop(prediction_col), dirty, expected_sql)


@pytest.mark.parametrize(
    ("start", "expected"),
    [(date(2023, 12, 31), (1.0, 70.0, "Air")), (date(2024, 1, 1), (0.5, None, None))],
)
def test_models_handle_one_or_zero_training_rows(spark, made, start, expected):
    data = made(
        hackathon=[{"id": 1, "start_date": start}],
        track=[{"id": 1, "name": "Air"}],
        team=[{"id": 1, "hackathon_id": 1, "track_id": 1}],
        project=[
            {"id": 1, "team_id": 1, "description": "...", "current_status": "Evaluated"}
        ],
        evaluation=[{"id": 1, "project_id": 1, "score": Decimal(70)}],
    )
    jobs = (
        outcomes.run_predict_delivery,
        outcomes.run_predict_project_score,
        tracks.run_suggest_project_track,
    )
    assert tuple(job(spark, data.folder).first()[-1] for job in jobs) == expected


def skills_by_participant(data) -> dict[int, frozenset]:
    decoded = data.query(read_library_sql("quality", "decode_skill_lists")).to_pylist()
    skill_lists = {
        row["id"]: row["skill_list"] or []
        for row in decoded
        if row["table_name"] == "participant"
    }
    return {
        id: frozenset(filter(None, skills))
        for id, skills in skill_lists.items()
        if any(skills)
    }


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_skill_clustering_reduces_variance_and_saves_profiles(
    spark, open_data, tmp_path, tables
):
    skills = skills_by_participant(open_data(tables))
    rows = collect_records(
        run_cluster_participants_by_skill(
            spark, open_data(tables).folder, str(tmp_path)
        )
    )
    counts = sorted((row["participant_id"], row["skill_count"]) for row in rows)
    assert counts == sorted((id, len(skill_set)) for id, skill_set in skills.items())
    profiles = defaultdict(list)
    for row in rows:
        profiles[row["profile_no"]].append(skills[row["participant_id"]])
    assert profiles.keys() == set(range(1, 7))
    assert sum(len(set(skill_sets)) for skill_sets in profiles.values()) == len(
        set(skills.values())
    )

    def count_skills(skill_sets) -> Counter:
        return Counter(skill for skill_set in skill_sets for skill in skill_set)

    def sum_squared_errors(skill_sets) -> float:
        return sum(
            count * (1 - count / len(skill_sets))
            for count in count_skills(skill_sets).values()
        )

    assert sum(map(sum_squared_errors, profiles.values())) <= 0.8 * sum_squared_errors(
        skills.values()
    )
    skill_counts = {
        profile_no: count_skills(members) for profile_no, members in profiles.items()
    }
    expected_profiles = [
        {
            "skill": skill,
            "profile_no": profile_no,
            "profile_size": len(members),
            "share": skill_counts[profile_no][skill] / len(members),
        }
        for skill in count_skills(skills.values())
        for profile_no, members in profiles.items()
    ]
    assert_same_rows(Store(spark, str(tmp_path))["skill_profile"], expected_profiles)


@pytest.mark.parametrize(
    "lists", [[None, "{", '{"",NULL}'], ["{a}", '{"a",a}'], ["{a}", "{b}", "{b}"]]
)
def test_clustering_handles_fewer_skill_sets_than_profiles(spark, made, lists):
    data = made(
        participant=[{"id": id, "skills": text} for id, text in enumerate(lists)]
    )
    skills = skills_by_participant(data)
    rows = collect_records(run_cluster_participants_by_skill(spark, data.folder))
    assert len(rows) == len(skills) and len({row["profile_no"] for row in rows}) == len(
        set(skills.values())
    )


def test_calibrated_scores_match_closed_form_solution(spark, data, tmp_path):
    non_null_rows = [
        row
        for row in data.rows["evaluation"]
        if None not in (row["project_id"], row["judge_id"], row["score"])
    ]
    sorted_rows = sorted(
        (row for row in non_null_rows if 0 <= row["score"] <= 100),
        key=lambda row: row["id"],
    )
    scores = {
        (("project", row["project_id"]), ("judge", row["judge_id"])): float(
            row["score"]
        )
        for row in sorted_rows
    }
    effect_index = {
        effect: index
        for index, effect in enumerate({effect for pair in scores for effect in pair})
    }
    global_mean = sum(scores.values()) / max(len(scores), 1)
    normal_matrix = numpy.eye(len(effect_index))
    residual_sums = numpy.zeros(len(effect_index))
    for pair, score in scores.items():
        indices = [effect_index[effect] for effect in pair]
        normal_matrix[numpy.ix_(indices, indices)] += 1
        residual_sums[indices] += score - global_mean
    expected = dict(zip(effect_index, numpy.linalg.solve(normal_matrix, residual_sums)))

    rows = collect_records(
        run_calibrate_judge_scores(spark, data.folder, str(tmp_path))
    )
    actual = {
        ("project", row["project_id"]): row["adjusted_score"] - global_mean
        for row in rows
    }
    actual |= {
        ("judge", row["judge_id"]): row["bias"]
        for row in collect_records(Store(spark, str(tmp_path))["judge_bias"])
    }
    assert actual == pytest.approx(expected, abs=1e-7)
    assert sum(row["judges"] * row["raw_score"] for row in rows) == pytest.approx(
        sum(scores.values())
    )


def random_projects(spark, num_projects: int, num_tracks: int):
    rng, rows = random.Random(3), []
    for id in range(num_projects):
        words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(12))]
        rows.append((id, f"Track {rng.randrange(num_tracks)}", None, " ".join(words)))
    return spark.createDataFrame(
        rows, "project_id bigint, track_name string, title string, description string"
    )


@pytest.mark.parametrize("rows_per_task", [30, 10_000])
def test_suggested_tracks_match_brute_force_scoring(spark, configure, rows_per_task):
    configure(ROWS_PER_TASK, rows_per_task)
    projects = random_projects(spark, 300, 120)
    model = Store(spark).publish(
        tracks.fit_track_model(projects.filter("project_id < 200"))
    )
    priors = model["track_prior"].collect()
    gains = {(word, name): gain for word, name, gain in model["track_word"].collect()}
    vocabulary = {word for word, _ in gains}
    majority_class = min((-prior, name) for name, prior, _ in priors)
    suggestions = collect_records(tracks.with_suggested_track(projects, model))
    assert len(suggestions) == 300
    for row in suggestions:
        words = [word for word in row["description"].split() if word in vocabulary]
        costs = [
            (round(-(prior + len(words) * baseline + gain), 6), name)
            for name, prior, baseline in priors
            if (gain := sum(gains.get((word, name), 0) for word in words))
        ]
        assert row["suggested_track"] == min(costs, default=majority_class)[1]


def test_track_suggestion_does_not_shuffle_project_track_cross_join(spark):
    projects = random_projects(spark, 2_000, 500)
    model = Store(spark).publish(tracks.fit_track_model(projects))
    with traffic(spark) as metrics:
        tracks.with_suggested_track(projects, model).collect()
    assert 0 < metrics["shuffleWriteRecords"] < 2_000 * 20
