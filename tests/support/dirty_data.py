"""Small, seeded tables that violate every constraint, with hot keys, ties, duplicates and 64-bit ids.

All names, addresses and corrupted values are synthetic.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow
import pyarrow.parquet

from stageflow.schema import HISTORY, REQUEST_TYPES, REQUESTS, SPECS, STATUSES

Rows = dict[str, list[dict]]

_ARROW_TYPES = {
    "bigint": pyarrow.int64(),
    "int": pyarrow.int32(),
    "string": pyarrow.string(),
    "date": pyarrow.date32(),
    "timestamp_ntz": pyarrow.timestamp("us"),
    "decimal(5,2)": pyarrow.decimal128(5, 2),
    "decimal(12,4)": pyarrow.decimal128(12, 4),
}

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        " padded ",
        "NULL",
        "\\N",
        "#note",
        "a,b",
        '"',
        '""',
        'say "hi"',
        '",',
        "\\",
        '\\"',
        "tab\there",
    ),
    *(
        "one\ntwo",
        "one\r\ntwo",
        "one\rtwo",
        "\r\n",
        "ends\r",
        "\n\n",
        'a\r\n\r\n""\r\nb',
        "🚀 é 試作",
    ),
]
_BAD_LISTS = [
    "",
    "{",
    "{a,}",
    "{,}",
    '{"a}',
    "a,b",
    '{"a"b}',
    "{a}\n",
    "{{a}}",
    "{a\\b}",
    " {a}",
]
_LIST_ITEMS = [
    "Radio",
    '"Radio"',
    " Radio",
    '"Web, App"',
    '"7\\" Disk"',
    '"a\\\\b"',
    '"{x}"',
    "NULL",
    '"NULL"',
    '""',
]
_BAD_TIMES = [
    "",
    "n/a",
    "2023-02-29 10:00:00",
    "2023-05-01 24:00:00",
    "2023-05-01T10:00:00",
    "2023-05-01 10:00:00.",
]
_REQUEST_KIND_WEIGHTS = {
    "add_member": 16,
    "assign_mentor": 22,
    "register": 6,
    "create_project": 6,
    "update_project": 20,
    "submit_evaluation": 20,
    "delete_team": 6,
    "delete_project": 3,
    "delete_hackathon": 3,
    "ADD_MEMBER": 1,
    None: 1,
}


def arrow_table(name: str, rows: list[dict]) -> pyarrow.Table:
    """Build an Arrow table with the named table's input schema, filling missing columns with nulls."""
    types = REQUEST_TYPES if name == REQUESTS else SPECS[name].received_types
    schema = pyarrow.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in types.items()
    )
    return pyarrow.Table.from_pylist(rows, schema)


def write_tables(output_dir: Path, tables: Rows) -> str:
    """Write all twelve tables as Parquet. Tables that are not provided are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in (*SPECS, REQUESTS):
        pyarrow.parquet.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class _DirtyDataRandom(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        sizes = {
            "hackathon": 12,
            "track": 24,
            "participant": 150,
            "team": 80,
            "mentor": 25,
            "project": 60,
            "judge": 9,
        }
        self.ids = {name: self.new_ids(size) for name, size in sizes.items()}

    def new_ids(self, count: int) -> list[int]:
        ids = [
            *self.sample(range(1, 5 * count), count - 4),
            *(2**60 + offset for offset in (1, 2, 3, 5)),
        ]
        return self.sample(ids, count)

    def mostly(self, typical, *edge_cases):
        return typical if self.random() < 0.94 else self.choice([None, *edge_cases])

    def id_of(self, table: str, among: int | None = None):
        """Sample a foreign key skewed toward the table's hot key, occasionally returning an unknown id or null."""
        ids = self.ids[table][:among]
        return self.mostly(
            ids[0] if self.random() < 0.25 else self.choice(ids), -7, 10**9
        )

    def limited(self, text: str, max_length: int):
        return self.mostly(text, "", "🚀" * max_length, "x" * (max_length + 1))

    def email(self):
        address = f"p{self.randrange(110)}@example.org"
        return self.limited(
            self.choice(
                [address] * 4 + [f" {address.upper()} ", f"É{address}", f"é{address}"]
            ),
            200,
        )

    def person(self) -> dict:
        return {
            "full_name": self.limited(f"Person {self.randrange(3)}", 200),
            "email": self.email(),
        }

    def free_text(self):
        return self.choice([None, "plain words", *EDGE_CASE_TEXTS])

    def skills(self):
        items = self.choices(
            _LIST_ITEMS + [f"s{n}" for n in range(6)],
            k=self.choice([0, 1, 2, 3, 3, 4, 14]),
        )
        return self.mostly("{" + ",".join(items) + "}", *_BAD_LISTS)

    def status(self):
        return self.mostly(
            self.choice([*STATUSES, "Delivered", "Delivered"]), "", "delivered", "Idea "
        )

    def time(self):
        start = datetime(2024, 12, 1) + timedelta(days=self.randrange(40))
        return self.mostly(
            start
            + timedelta(
                microseconds=self.choice([0, 0, 1, self.randrange(86_400_000_000)])
            )
        )

    def time_text(self):
        return self.mostly(
            f"2023-02-10 08:15:00{self.choice(['', '.5', '.000001'])}", *_BAD_TIMES
        )

    def score(self, *edge_cases: str):
        typical = self.choice(
            ["70", "80", "80", f"{self.uniform(0, 99):.2f}", *edge_cases[:1]]
        )
        score = self.mostly(typical, "0", "-1", "100", "105", *edge_cases)
        return score and Decimal(score)

    def resent(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 12
        return self.sample(rows, len(rows))


def generate_dirty_rows(seed: int) -> Rows:
    rng = _DirtyDataRandom(seed)
    ids = rng.ids
    start_dates = [date(2023, 3, 1), date(2023, 9, 1), date(2024, 1, 1)]
    return {
        "hackathon": [
            {
                "id": id,
                "name": rng.limited(f"Event {id % 50}", 200),
                "edition": rng.mostly(rng.randint(1, 2)),
                "start_date": rng.mostly(rng.choice(start_dates)),
                "end_date": rng.mostly(date(2024, 2, 1), start_dates[0]),
                "location": rng.limited("Hall", 200),
                "max_team_size": rng.mostly(rng.choice([2, 3, 5, 10]), 0, 11, -1),
            }
            for id in ids["hackathon"]
        ],
        "track": [
            {
                "id": id,
                "hackathon_id": rng.id_of("hackathon"),
                "name": rng.limited(
                    rng.choice(
                        ["Water", "water", "Water ", "Soil, Food", "Música", "Air"]
                    ),
                    100,
                ),
                "description": rng.free_text(),
            }
            for id in ids["track"]
        ],
        "participant": rng.resent(
            [
                {
                    "id": id,
                    "hackathon_id": rng.id_of("hackathon", among=5),
                    **rng.person(),
                    "skills": rng.skills(),
                    "university": rng.limited("College", 200),
                    "country": rng.limited("Land", 100),
                    "registered_at": rng.time_text(),
                }
                for id in ids["participant"]
            ]
        ),
        "team": [
            {
                "id": id,
                "hackathon_id": rng.id_of("hackathon", among=6),
                "track_id": rng.id_of("track", among=14),
                "name": rng.limited(f"Team {id % 90}", 200),
            }
            for id in ids["team"]
        ],
        "team_participant": rng.resent(
            [
                {
                    "team_id": rng.id_of("team"),
                    "participant_id": rng.id_of("participant"),
                    "role": rng.limited(rng.choice(["Lead", "Member", "lead"]), 50),
                }
                for _ in range(190)
            ]
        ),
        "mentor": [
            {
                "id": id,
                **rng.person(),
                "expertise": rng.skills(),
                "company": rng.limited("Works, Inc.", 200),
                "max_teams": rng.mostly(rng.choice([1, 3, 4, 6, 24, 1_000_000]), 0, -1),
            }
            for id in ids["mentor"]
        ],
        "team_mentor": rng.resent(
            [
                {"team_id": rng.id_of("team"), "mentor_id": rng.id_of("mentor")}
                for _ in range(80)
            ]
        ),
        "project": [
            {
                "id": id,
                "team_id": rng.id_of("team"),
                "title": rng.limited("Title", 300),
                "description": rng.free_text(),
                "repo_url": rng.limited("https://code.example.org/x", 500),
                "current_status": rng.status(),
            }
            for id in ids["project"]
        ],
        HISTORY: rng.resent(
            [
                {
                    "id": id,
                    "project_id": rng.id_of("project"),
                    "status": rng.status(),
                    "changed_at": rng.time(),
                    "changed_by": rng.limited("system", 200),
                    "notes": rng.free_text(),
                }
                for id in rng.new_ids(500)
            ]
        ),
        "judge": [
            {"id": id, **rng.person(), "expertise": rng.skills()} for id in ids["judge"]
        ],
        "evaluation": rng.resent(
            [
                {
                    "id": id,
                    "project_id": rng.id_of("project", among=28),
                    "judge_id": rng.id_of("judge"),
                    "score": rng.score(),
                    "feedback": rng.free_text(),
                }
                for id in rng.new_ids(90)
            ]
        ),
        REQUESTS: [
            {
                "seq": seq,
                "kind": rng.choices(
                    list(_REQUEST_KIND_WEIGHTS), list(_REQUEST_KIND_WEIGHTS.values())
                )[0],
                "requested_at": rng.time(),
                "actor": rng.mostly(f"staff {seq % 5}"),
                **{f"{name}_id": rng.id_of(name) for name in ids if name != "track"},
                "role": rng.choice([None, rng.limited("Lead", 50)]),
                "status": rng.choice([None, rng.status(), rng.status(), rng.status()]),
                "title": rng.choice(
                    [None, *(rng.limited(f"Title {seq}", 300) for _ in range(3))]
                ),
                "score": rng.score(
                    "64.125", "99.994", "99.995", "-0.004", "-0.005", "-100"
                ),
                "feedback": rng.free_text(),
                **rng.person(),
            }
            for seq in rng.new_ids(1_200)
        ],
    }
