"""Many small synthetic competitions with interdependent requests, randomly interleaved into one log.

A single replay covers hundreds of orderings of create, evaluate and delete requests.
"""

import random
from collections import defaultdict
from decimal import Decimal

from stageflow.schema import REQUESTS
from tests.support.one_at_a_time import ReferenceDatabase

_REQUEST_KIND_WEIGHTS = {
    "add_member": 4,
    "assign_mentor": 8,
    "register": 1,
    "create_project": 2,
    "update_project": 7,
    "submit_evaluation": 8,
    "delete_team": 5,
    "delete_project": 4,
    "delete_hackathon": 3,
}


def generate_interdependent_rows(
    seed: int, num_scenarios: int = 300
) -> dict[str, list[dict]]:
    rng, rows = random.Random(seed), defaultdict(list)
    last_id = 10 * num_scenarios + 10
    rows["project"].append({"id": last_id})
    rows["participant"].append({"id": last_id})
    for scenario in range(1, num_scenarios + 1):
        ids = [10 * scenario + offset for offset in range(3)]
        for id in ids:
            rows["hackathon"].append(
                {"id": id, "max_team_size": rng.choice([1, 2, None])}
            )
            rows["track"].append({"id": id, "hackathon_id": id})
            rows["team"].append(
                {"id": id, "hackathon_id": rng.choice(ids), "track_id": rng.choice(ids)}
            )
            rows["mentor"].append({"id": id, "max_teams": rng.choice([1, 1, 2])})
            rows["judge"].append({"id": id})
            if rng.random() < 0.7:
                status = rng.choice(["Delivered", "Idea"])
                rows["project"].append(
                    {"id": id, "team_id": rng.choice(ids[:2]), "current_status": status}
                )
        rows["participant"].append(
            {"id": ids[0], "hackathon_id": ids[0], "email": "a@example.org"}
        )
        rows["team_mentor"].append({"team_id": rng.choice(ids), "mentor_id": ids[0]})
        rows["team_participant"].append(
            {
                "team_id": ids[0],
                "participant_id": rng.choice([ids[0], last_id + scenario]),
            }
        )
        if rng.random() < 0.3:
            rows["evaluation"].append(
                {"id": scenario, "project_id": rng.choice(ids), "judge_id": ids[0]}
            )
        for kind in rng.choices(
            list(_REQUEST_KIND_WEIGHTS), list(_REQUEST_KIND_WEIGHTS.values()), k=40
        ):
            generated_id = last_id + scenario
            rows[REQUESTS].append(
                {
                    "kind": kind,
                    "hackathon_id": rng.choice(ids),
                    "team_id": rng.choice(ids),
                    "mentor_id": rng.choice(ids[:2]),
                    "judge_id": rng.choice(ids[:2]),
                    "participant_id": rng.choice([ids[0], generated_id]),
                    "project_id": rng.choice(
                        [*ids, generated_id] if kind == "update_project" else ids
                    ),
                    "status": rng.choice(["Delivered", "Delivered", "Idea", None]),
                    "title": f"Title {rng.randrange(9)}",
                    "score": Decimal(rng.choice([50, 60, 70, -1])),
                    "full_name": f"Person {rng.randrange(2)}",
                    "email": rng.choice(["a@example.org", "b@example.org"]),
                }
            )
    rng.shuffle(rows[REQUESTS])
    rows[REQUESTS] = [
        {"seq": seq, **request}
        for seq, request in enumerate(rows[REQUESTS], start=-100)
    ]
    return rows


def generate_project_churn_rows(
    seed: int, num_requests: int = 4_000
) -> dict[str, list[dict]]:
    """Generate tables whose requests repeatedly create, deliver and delete projects, targeting auto-generated ids."""
    rng, team_ids = random.Random(seed), range(1, 60)
    rows = defaultdict(list, team=[{"id": id} for id in team_ids], judge=[{"id": 1}])
    rows["project"] = [
        {"id": id, "team_id": id, "current_status": "Idea"} for id in range(1, 6)
    ]
    rows["evaluation"] = [{"id": 1, "project_id": 9, "judge_id": 1}]
    database = ReferenceDatabase(rows)
    weights = dict(
        create_project=30,
        delete_project=30,
        update_project=8,
        submit_evaluation=8,
        delete_team=1,
    )
    for seq, kind in enumerate(
        rng.choices(list(weights), list(weights.values()), k=num_requests)
    ):
        candidates = [
            *database.by_id["project"],
            database.last_id["project"] + 1,
            database.last_id["project"] - 9,
        ]
        request = {
            "seq": seq,
            "kind": kind,
            "team_id": rng.choice([*team_ids, 99]),
            "project_id": rng.choice(candidates),
        }
        request |= {
            "status": rng.choice(["Delivered", "Idea", "Idea", None, None, "bad"]),
            "title": "Title",
        }
        request |= {
            "judge_id": rng.choice([1, 2]),
            "score": Decimal(50),
            "feedback": None,
            "actor": None,
        }
        getattr(database, kind)({**request, "at": None})
        rows[REQUESTS].append(request)
    return rows
