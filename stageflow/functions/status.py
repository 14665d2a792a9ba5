"""Project statuses and their lifecycle stages."""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr

from stageflow.schema import STATUSES

STATUS_TRANSITIONS = tuple(pairwise(STATUSES))
STAGES = range(1, len(STATUSES) + 1)

_STATUS_SQL_LITERALS = ", ".join(f"'{status}'" for status in STATUSES)


def is_valid_status(column: str) -> Column:
    """Check whether a value exactly matches one of the five statuses. Null input returns null."""
    return expr(f"{column} IN ({_STATUS_SQL_LITERALS})")


def is_delivered(column: str) -> Column:
    """Check whether a status is Delivered or later."""
    return expr(f"{column} IN ('Delivered', 'Evaluated')")


def status_to_stage(column: str) -> Column:
    """Map a status to its stage number, from 1 (Idea) to 5 (Evaluated), or null for any other value."""
    cases = " ".join(
        f"WHEN '{status}' THEN {stage}" for stage, status in zip(STAGES, STATUSES)
    )
    return expr(f"CASE {column} {cases} END")


def stage_to_status(stage: str) -> Column:
    """Map a stage number to its status."""
    return expr(f"elt({stage}, {_STATUS_SQL_LITERALS})")
