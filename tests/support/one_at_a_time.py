"""Pure Python reference implementation of the write rules that applies requests sequentially."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from stageflow.schema import HISTORY, REQUEST_KINDS, REQUESTS, SPECS, STATUSES


def exceeds_length(text: str | None, max_length: int) -> bool:
    return text is not None and len(text) > max_length


def first_matching_outcome(**conditions: bool) -> str:
    return next(
        (outcome for outcome, is_met in conditions.items() if is_met), "accepted"
    )


class ReferenceDatabase:
    def __init__(self, rows: dict[str, list[dict]]):
        self.requests = sorted(rows[REQUESTS], key=lambda request: request["seq"])
        self.rows = {name: [dict(row) for row in rows[name]] for name in SPECS}
        self.by_id = {
            name: {row["id"]: row for row in self.rows[name]}
            for name in SPECS
            if SPECS[name].has_id
        }
        self.last_id = {name: max(ids, default=0) for name, ids in self.by_id.items()}
        self.deleted = defaultdict(set)
        self.renamed = {}
        self.members = self._index("team_participant", "team_id", "participant_id")
        self.mentors = self._index("team_mentor", "team_id", "mentor_id")
        self.mentored = self._index("team_mentor", "mentor_id", "team_id")
        self.projects = self._index("project", "team_id", "id")
        self.judges = self._index("evaluation", "project_id", "judge_id")
        self.evaluated = Counter(row["project_id"] for row in self.rows["evaluation"])
        self.registered = {}
        for row in sorted(self.rows["participant"], key=lambda row: row["id"]):
            self.registered.setdefault((row["hackathon_id"], row["email"]), row["id"])

    def apply(self, *kinds: str) -> Iterator[dict]:
        """Lazily apply requests of the given kinds (default: all), yielding each with its ``outcome`` and new ids."""
        for request in self.requests:
            if not kinds or request["kind"] in kinds:
                request = {
                    **request,
                    "at": request["requested_at"] or datetime(2025, 4, 1),
                }
                is_known = request["kind"] in REQUEST_KINDS
                previous_ids = dict(self.last_id)
                outcome = (
                    getattr(self, request["kind"])(request)
                    if is_known
                    else "unknown_kind"
                )
                new_ids = {
                    name: id
                    for name, id in self.last_id.items()
                    if id != previous_ids[name]
                }
                id_fields = {
                    "history_id": new_ids.pop(HISTORY, None),
                    "new_id": next(iter(new_ids.values()), None),
                }
                yield {**request, "outcome": outcome, **id_fields}

    def table(self, name: str) -> list[dict]:
        refs = [
            ("id", name),
            *(
                (field.name, field.parent)
                for field in SPECS[name].foreign_keys
                if field.cascades
            ),
        ]
        rows = [
            row
            for row in self.rows[name]
            if not any(row.get(key) in self.deleted[table] for key, table in refs)
        ]
        if name == "participant":
            rows = [
                {**row, "full_name": self.renamed.get(row["id"], row.get("full_name"))}
                for row in rows
            ]
        return rows

    def add_member(self, request: dict) -> str:
        team_id = request["team_id"]
        participant_id = request["participant_id"]
        team = self.by_id["team"].get(team_id, {})
        limit = (
            self.by_id["hackathon"]
            .get(team.get("hackathon_id"), {})
            .get("max_team_size")
        )
        outcome = first_matching_outcome(
            string_data_right_truncation=exceeds_length(request["role"], 50),
            check_violation=limit is not None and len(self.members[team_id]) >= limit,
            not_null_violation=None in (team_id, participant_id),
            unique_violation=participant_id in self.members[team_id],
            foreign_key_violation=not team
            or participant_id not in self.by_id["participant"],
        )
        if outcome == "accepted":
            self.members[team_id].add(participant_id)
            role = "Member" if request["role"] is None else request["role"]
            self.rows["team_participant"].append(
                {"team_id": team_id, "participant_id": participant_id, "role": role}
            )
        return outcome

    def assign_mentor(self, request: dict) -> str:
        team_id = request["team_id"]
        mentor_id = request["mentor_id"]
        limit = self.by_id["mentor"].get(mentor_id, {}).get("max_teams")
        outcome = first_matching_outcome(
            check_violation=limit is not None
            and len(self.mentored[mentor_id]) >= limit,
            not_null_violation=None in (team_id, mentor_id),
            unique_violation=team_id in self.mentored[mentor_id],
            foreign_key_violation=team_id not in self.by_id["team"]
            or mentor_id not in self.by_id["mentor"],
        )
        if outcome == "accepted":
            self.pair(team_id, mentor_id)
        return outcome

    def pair(self, team_id: int, mentor_id: int) -> None:
        self.mentored[mentor_id].add(team_id)
        self.mentors[team_id].add(mentor_id)
        self.rows["team_mentor"].append({"team_id": team_id, "mentor_id": mentor_id})

    def register(self, request: dict) -> str:
        hackathon_id = request["hackathon_id"]
        full_name = request["full_name"]
        email = request["email"]
        outcome = first_matching_outcome(
            string_data_right_truncation=exceeds_length(full_name, 200)
            or exceeds_length(email, 200),
            not_null_violation=None in (hackathon_id, full_name, email),
            foreign_key_violation=hackathon_id not in self.by_id["hackathon"],
        )
        if outcome == "accepted":
            if (hackathon_id, email) not in self.registered:
                timestamp = (
                    request["at"]
                    .strftime("%Y-%m-%d %H:%M:%S.%f")
                    .rstrip("0")
                    .rstrip(".")
                )
                new_id = self._insert(
                    "participant",
                    hackathon_id=hackathon_id,
                    email=email,
                    registered_at=timestamp,
                )
                self.registered[hackathon_id, email] = new_id
            self.renamed[self.registered[hackathon_id, email]] = full_name
        return outcome

    def create_project(self, request: dict) -> str:
        team_id = request["team_id"]
        title = request["title"]
        outcome = first_matching_outcome(
            invalid_text_representation=request["status"] not in (None, *STATUSES),
            string_data_right_truncation=exceeds_length(title, 300),
            not_null_violation=None in (team_id, title),
            unique_violation=self.projects[team_id],
            foreign_key_violation=team_id not in self.by_id["team"],
        )
        request["project_id"] = None
        if outcome == "accepted":
            request["project_id"] = self._insert(
                "project", team_id=team_id, title=title, current_status=None
            )
            self.projects[team_id].add(request["project_id"])
            self._set_status(request, request["status"] or "Idea")
            request["current_status"] = request["status"] or "Idea"
        return outcome

    def update_project(self, request: dict) -> str:
        project = self.by_id["project"].get(request["project_id"])
        outcome = first_matching_outcome(
            invalid_text_representation=request["status"] not in (None, *STATUSES),
            string_data_right_truncation=exceeds_length(request["title"], 300),
            no_data_found=not project,
        )
        if outcome == "accepted":
            project["title"] = (
                project["title"] if request["title"] is None else request["title"]
            )
            self._set_status(request, request["status"] or project["current_status"])
        return outcome

    def submit_evaluation(self, request: dict) -> str:
        project_id = request["project_id"] = min(
            self.projects[request["team_id"]], default=None
        )
        judge_id = request["judge_id"]
        score = request["score"]
        score = (
            None
            if score is None
            else score.quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
        )
        outcome = first_matching_outcome(
            no_data_found=project_id is None,
            invalid_parameter_value=self.by_id["project"]
            .get(project_id, {})
            .get("current_status")
            != "Delivered",
            numeric_value_out_of_range=score is not None and abs(score) >= 100,
            not_null_violation=None in (score, judge_id),
            check_violation=score is not None and score < 0,
            unique_violation=judge_id in self.judges[project_id],
            foreign_key_violation=judge_id not in self.by_id["judge"],
        )
        if outcome == "accepted":
            values = {
                "project_id": project_id,
                "judge_id": judge_id,
                "score": score,
                "feedback": request["feedback"],
            }
            request |= {
                "evaluation_id": self._insert("evaluation", **values),
                "stored_score": score,
            }
            self.judges[project_id].add(judge_id)
            self.evaluated[project_id] += 1
            self._set_status(request, "Evaluated")
        return outcome

    def delete_project(self, request: dict) -> str:
        project = self.by_id["project"].get(request["project_id"])
        outcome = first_matching_outcome(
            not_found=not project, blocked=self.evaluated[request["project_id"]]
        )
        if outcome == "accepted":
            self._delete("project", project["id"])
            self.projects[project["team_id"]].discard(project["id"])
        return outcome

    def delete_team(self, request: dict) -> str:
        team_id = request["team_id"]
        outcome = first_matching_outcome(
            not_found=team_id not in self.by_id["team"], blocked=self.projects[team_id]
        )
        if outcome == "accepted":
            self._delete("team", team_id)
            self.members[team_id].clear()
            for mentor_id in self.mentors.pop(team_id, ()):
                self.mentored[mentor_id].remove(team_id)
        return outcome

    def delete_hackathon(self, request: dict) -> str:
        hackathon_id = request["hackathon_id"]
        teams = self.by_id["team"].values()
        track_ids = {
            track["id"]
            for track in self.rows["track"]
            if track["hackathon_id"] == hackathon_id
        }
        outcome = first_matching_outcome(
            not_found=hackathon_id not in self.by_id["hackathon"],
            blocked=any(
                row["hackathon_id"] == hackathon_id
                for row in (*teams, *self.rows["participant"])
            ),
            blocked_by_track=any(team["track_id"] in track_ids for team in teams),
        )
        if outcome == "accepted":
            self._delete("hackathon", hackathon_id)
        return outcome

    def _index(self, name: str, key_column: str, value_column: str) -> dict[int, set]:
        index = defaultdict(set)
        for row in self.rows[name]:
            if None not in (row[key_column], row[value_column]):
                index[row[key_column]].add(row[value_column])
        return index

    def _insert(self, name: str, **values) -> int:
        self.last_id[name] += 1
        row = self.by_id[name][self.last_id[name]] = {
            "id": self.last_id[name],
            **values,
        }
        self.rows[name].append(row)
        return row["id"]

    def _delete(self, name: str, row_id: int) -> None:
        del self.by_id[name][row_id]
        self.deleted[name].add(row_id)

    def _set_status(self, request: dict, status: str | None) -> None:
        project = self.by_id["project"][request["project_id"]]
        if status != project["current_status"]:
            entry = {
                "status": status,
                "changed_at": request["at"],
                "changed_by": request["actor"],
            }
            self._insert(HISTORY, project_id=project["id"], **entry)
        project |= {"current_status": status, "updated_at": request["at"]}
