"""Schemas and constraints for the hackathon tables.

File formats do not store constraints, so they are defined once here. Loading, validation, deletion and the
write jobs all use these definitions.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]

# Project statuses, in lifecycle order.
STATUSES = ("Idea", "Approved", "In Development", "Delivered", "Evaluated")

HISTORY = "project_status_history"
REQUESTS = "write_request"

LIST = "array<string>"
TIME = "timestamp_ntz"
SCORE = "decimal(4,2)"

LOAD_TIME = object()


@dataclass(frozen=True)
class Field:
    """Column definition. ``type`` is the Spark type after loading, and ``arrives_as`` is the raw type before
    validation, if different. ``default`` is used when the column is missing from an input file.
    """

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    labels: tuple[str, ...] = ()
    default: object = None
    in_files: bool = True
    arrives_as: str | None = None
    parent: str | None = None
    cascades: bool = False


@dataclass(frozen=True)
class Capacity:
    """Cardinality constraint on a link table that limits the distinct ``partner`` rows per ``owner``."""

    owner: str
    partner: str

    @property
    def owner_id(self) -> str:
        return f"{self.owner}_id"

    @property
    def partner_id(self) -> str:
        return f"{self.partner}_id"


@dataclass(frozen=True)
class TableSpec:
    """Table definition. ``checks`` maps constraint names to SQL predicates; a null result passes."""

    name: str
    csv_name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ("id",)
    unique: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    capacity: Capacity | None = None

    def __getitem__(self, column: str) -> Field:
        return {col.name: col for col in self.fields}[column]

    @property
    def has_id(self) -> bool:
        return self.key == ("id",)

    @property
    def file_columns(self) -> list[str]:
        return [col.name for col in self.fields if col.in_files]

    @property
    def received_types(self) -> dict[str, str]:
        """The columns and types of the table as it arrives."""
        return {
            col.name: col.arrives_as or col.type for col in self.fields if col.in_files
        }

    @property
    def foreign_keys(self) -> list[Field]:
        return [col for col in self.fields if col.parent]


def _foreign_key_field(parent: str, cascades: bool = False) -> Field:
    return Field(
        f"{parent}_id", "bigint", required=True, parent=parent, cascades=cascades
    )


def _load_timestamp_field(name: str) -> Field:
    return Field(name, TIME, default=LOAD_TIME, in_files=False)


_ID = Field("id", "bigint", required=True)
_FULL_NAME = Field("full_name", required=True, max_length=200)
_EMAIL = Field("email", required=True, max_length=200)
_EXPERTISE = Field("expertise", LIST, arrives_as="string")

_SPECS_IN_DEPENDENCY_ORDER = (
    TableSpec(
        "hackathon",
        "hackathons.csv",
        (
            _ID,
            Field("name", required=True, max_length=200),
            Field("edition", "int", required=True, default=1),
            Field("start_date", "date", required=True),
            Field("end_date", "date", required=True),
            Field("location", max_length=200),
            Field("max_team_size", "int", required=True, default=5),
            _load_timestamp_field("created_at"),
        ),
        unique=("name",),
        checks={
            "team_size": "max_team_size BETWEEN 2 AND 10",
            "dates": "end_date > start_date",
        },
    ),
    TableSpec(
        "track",
        "tracks.csv",
        (
            _ID,
            _foreign_key_field("hackathon", cascades=True),
            Field("name", required=True, max_length=100),
            Field("description"),
        ),
        unique=("hackathon_id", "name"),
    ),
    TableSpec(
        "participant",
        "participants.csv",
        (
            _ID,
            _foreign_key_field("hackathon"),
            _FULL_NAME,
            _EMAIL,
            Field("skills", LIST, arrives_as="string"),
            Field("university", max_length=200),
            Field("country", max_length=100),
            Field("registered_at", TIME, default=LOAD_TIME, arrives_as="string"),
        ),
        unique=("hackathon_id", "email"),
    ),
    TableSpec(
        "team",
        "teams.csv",
        (
            _ID,
            _foreign_key_field("hackathon"),
            _foreign_key_field("track"),
            Field("name", required=True, max_length=200),
            _load_timestamp_field("created_at"),
        ),
        unique=("hackathon_id", "name"),
    ),
    TableSpec(
        "team_participant",
        "team_participants.csv",
        (
            _foreign_key_field("team", cascades=True),
            _foreign_key_field("participant"),
            Field("role", max_length=50, default="Member"),
            _load_timestamp_field("joined_at"),
        ),
        key=("team_id", "participant_id"),
        capacity=Capacity(owner="team", partner="participant"),
    ),
    TableSpec(
        "mentor",
        "mentors.csv",
        (
            _ID,
            _FULL_NAME,
            _EMAIL,
            _EXPERTISE,
            Field("company", max_length=200),
            Field("max_teams", "int", required=True, default=3),
        ),
        unique=("email",),
        checks={"max_teams": "max_teams > 0"},
    ),
    TableSpec(
        "team_mentor",
        "team_mentors.csv",
        (
            _foreign_key_field("team", cascades=True),
            _foreign_key_field("mentor"),
            _load_timestamp_field("assigned_at"),
        ),
        key=("team_id", "mentor_id"),
        capacity=Capacity(owner="mentor", partner="team"),
    ),
    TableSpec(
        "project",
        "projects.csv",
        (
            _ID,
            _foreign_key_field("team"),
            Field("title", required=True, max_length=300),
            Field("description"),
            Field("repo_url", max_length=500),
            Field("current_status", required=True, labels=STATUSES, default="Idea"),
            _load_timestamp_field("created_at"),
            _load_timestamp_field("updated_at"),
        ),
        unique=("team_id",),
    ),
    TableSpec(
        HISTORY,
        "project_status_history.csv",
        (
            _ID,
            _foreign_key_field("project", cascades=True),
            Field("status", required=True, labels=STATUSES),
            Field("changed_at", TIME, required=True, default=LOAD_TIME),
            Field("changed_by", max_length=200),
            Field("notes"),
        ),
    ),
    TableSpec(
        "judge", "judges.csv", (_ID, _FULL_NAME, _EMAIL, _EXPERTISE), unique=("email",)
    ),
    TableSpec(
        "evaluation",
        "evaluations.csv",
        (
            _ID,
            _foreign_key_field("project"),
            _foreign_key_field("judge"),
            Field("score", SCORE, required=True, arrives_as="decimal(5,2)"),
            Field("feedback"),
            _load_timestamp_field("submitted_at"),
        ),
        unique=("project_id", "judge_id"),
        checks={"score": "score BETWEEN 0 AND 100"},
    ),
)

SPECS = {spec.name: spec for spec in _SPECS_IN_DEPENDENCY_ORDER}

ANALYSIS_TABLES = tuple(name for name in SPECS if name not in ("hackathon", "judge"))

REQUEST_KINDS = (
    "add_member",
    "assign_mentor",
    "register",
    "create_project",
    "update_project",
    "submit_evaluation",
    "delete_team",
    "delete_project",
    "delete_hackathon",
)

# Write request schema. ``kind`` determines which of the argument columns after ``actor`` apply.
REQUEST_TYPES = {
    "seq": "bigint",
    "kind": "string",
    "requested_at": TIME,
    "actor": "string",
    "hackathon_id": "bigint",
    "team_id": "bigint",
    "participant_id": "bigint",
    "mentor_id": "bigint",
    "project_id": "bigint",
    "judge_id": "bigint",
    "role": "string",
    "status": "string",
    "title": "string",
    "score": "decimal(12,4)",
    "feedback": "string",
    "full_name": "string",
    "email": "string",
}


def get_input_schema(name: str) -> str:
    """Return the input schema of a table or the request log as a DDL string."""
    column_types = REQUEST_TYPES if name == REQUESTS else SPECS[name].received_types
    return ", ".join(
        f"{column} {data_type}" for column, data_type in column_types.items()
    )
