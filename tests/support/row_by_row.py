"""Pure Python reference implementation that validates schema constraints row by row."""

import re
from collections import Counter, defaultdict
from datetime import datetime

from stageflow.schema import LIST, SPECS, TableSpec

Rows = dict[str, list[dict]]

_ITEM = r'(?:"(?:[^"\\]|\\.)*"|[^{},"\\]+)'


def is_list_text(text: str) -> bool:
    return bool(re.fullmatch(rf"\{{(?:{_ITEM}(?:,{_ITEM})*)?\}}", text, re.DOTALL))


def is_time_text(text: str) -> bool:
    try:
        datetime.fromisoformat(text)
    except ValueError:
        return False
    return bool(
        re.fullmatch(
            r"\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:\d\d){2}(\.\d{1,6})?", text, re.ASCII
        )
    )


def find_row_level_violations(spec: TableSpec, row: dict) -> set[str]:
    non_null = {column: value for column, value in row.items() if value is not None}
    type_violations = [
        (spec[column].max_length and len(value) > spec[column].max_length)
        or (spec[column].labels and value not in spec[column].labels)
        or (spec[column].type == LIST and not is_list_text(value))
        or (column == "registered_at" and not is_time_text(value))
        or (column == "score" and abs(value) >= 100)
        for column, value in non_null.items()
    ]
    violations = {
        "not_null": any(
            spec[column].required and column not in non_null for column in row
        ),
        "type": any(type_violations),
        "check": not 2 <= non_null.get("max_team_size", 2) <= 10
        or non_null.get("max_teams", 1) <= 0
        or not 0 <= non_null.get("score", 0) <= 100
        or (
            {"start_date", "end_date"} <= non_null.keys()
            and non_null["end_date"] <= non_null["start_date"]
        ),
    }
    return {kind for kind, violated in violations.items() if violated}


def _values(row: dict, columns: tuple[str, ...]) -> tuple:
    return tuple(row[column] for column in columns)


def _get_capacity_limits(tables: Rows, owner_table: str) -> dict[int, int | None]:
    if owner_table == "mentor":
        return {row["id"]: row["max_teams"] for row in tables["mentor"]}
    max_team_sizes = {row["id"]: row["max_team_size"] for row in tables["hackathon"]}
    return {
        row["id"]: max_team_sizes.get(row["hackathon_id"]) for row in tables["team"]
    }


def _find_over_capacity_owners(tables: Rows, spec: TableSpec) -> set[int]:
    limits = _get_capacity_limits(tables, spec.capacity.owner)
    partners = defaultdict(set)
    for row in tables[spec.name]:
        partners[row[spec.capacity.owner_id]].add(row[spec.capacity.partner_id])
    usage = {
        owner_id: len(ids - {None})
        for owner_id, ids in partners.items()
        if limits.get(owner_id) is not None
    }
    return {owner_id for owner_id, count in usage.items() if count > limits[owner_id]}


def find_violations_per_row(tables: Rows, name: str) -> list[set[str]]:
    """Return the set of violated constraint types for each row of a table."""
    spec, rows = SPECS[name], tables[name]
    key_counts, unique_counts = (
        Counter(_values(row, columns) for row in rows)
        for columns in (spec.key, spec.unique)
    )
    parent_ids = {
        field.name: {None} | {row["id"] for row in tables[field.parent]}
        for field in spec.foreign_keys
    }
    over_capacity_ids = (
        _find_over_capacity_owners(tables, spec) if spec.capacity else set()
    )

    def find_violations(row: dict) -> set[str]:
        primary_key = _values(row, spec.key)
        unique_key = _values(row, spec.unique)
        violations = {
            "primary_key": None in primary_key or key_counts[primary_key] > 1,
            "unique": unique_key
            and None not in unique_key
            and unique_counts[unique_key] > 1,
            "foreign_key": any(
                row[column] not in ids for column, ids in parent_ids.items()
            ),
            "capacity": spec.capacity
            and row[spec.capacity.owner_id] in over_capacity_ids,
        }
        return find_row_level_violations(spec, row) | {
            kind for kind, violated in violations.items() if violated
        }

    return [find_violations(row) for row in rows]


def split_by_load_outcome(tables: Rows) -> dict[str, Rows]:
    """Simulate a load that quarantines invalid rows, and group each table's rows by outcome."""
    outcomes, loaded = {}, {}
    for name, spec in SPECS.items():
        parent_ids = {
            field.name: {row["id"] for row in loaded[field.parent]}
            for field in spec.foreign_keys
        }
        limits = (
            _get_capacity_limits(loaded, spec.capacity.owner) if spec.capacity else {}
        )
        sort_keys = (spec.capacity.partner_id, "role") if spec.capacity else spec.key
        seen_rows = set()
        seen_keys = set()
        usage = Counter()
        outcomes[name] = defaultdict(list)
        for row in sorted(
            tables[name],
            key=lambda row: [(row.get(key) is None, row.get(key)) for key in sort_keys],
        ):
            unique_key = _values(row, spec.unique or spec.key)
            owner_id = row[spec.capacity.owner_id] if spec.capacity else None
            if tuple(row.values()) in seen_rows:
                outcome = "copies"
            elif find_row_level_violations(spec, row):
                outcome = "bad_value"
            elif any(row[column] not in ids for column, ids in parent_ids.items()):
                outcome = "no_parent"
            elif unique_key in seen_keys:
                outcome = "key_clash"
            else:
                seen_keys.add(unique_key)
                usage[owner_id] += 1
                outcome = (
                    "over_capacity"
                    if spec.capacity and usage[owner_id] > limits[owner_id]
                    else "loaded"
                )
            seen_rows.add(tuple(row.values()))
            outcomes[name][outcome].append(row)
        loaded[name] = outcomes[name]["loaded"]
    return outcomes
