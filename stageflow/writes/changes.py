"""Change sets produced by write jobs, and exactly-once publishing of those changes.

Requests are rows of ``write_request``; their unique ``seq`` is the arrival order. A rejected request
changes nothing, and its outcome is the standard SQL name of the error condition that caused the rejection.
"""

import logging
from collections import ChainMap
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import wraps
from inspect import signature

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from stageflow.functions.times import timestamp_literal
from stageflow.operators.joins import union_by_name
from stageflow.schema import REQUEST_KINDS, REQUESTS, SPECS, Tables
from stageflow.sources.dataset import open_tables
from stageflow.sources.scratch import materialize_with_count, scratch_scope
from stageflow.sources.store import Append, Store, Write

log = logging.getLogger(__name__)

# Default timestamp for requests that have none. It is a constant rather than the current time,
# so that a rerun writes the same rows.
DEFAULT_WRITE_TIME = datetime(2025, 4, 1)

ACCEPTED = "outcome = 'accepted'"

# Per-folder request tracking tables: processed requests, rejected late arrivals, and updates logged but not applied.
DECIDED = "decided_request"
LATE = "late_request"
LOGGED_ONLY = "logged_update"


class BatchRefused(ValueError):
    """Raised when a request in an all-or-nothing batch is rejected."""


@dataclass(frozen=True)
class Changes:
    """The result of a write job: its ``report``, ``replaced`` tables, ``added`` rows and ``refused`` requests.

    A job that takes ``next_ids``, the folder's id counters, returns their updated values.
    """

    report: DataFrame
    replaced: dict[str, DataFrame] = field(default_factory=dict)
    added: dict[str, DataFrame] = field(default_factory=dict)
    refused: DataFrame | None = None
    next_ids: dict[str, int] = field(default_factory=dict)


Job = Callable[[Tables, DataFrame, datetime], Changes]


def handles(*kinds: str, only_logs: bool = False) -> Callable[[Job], Job]:
    """Declare the request kinds that a job applies (or just logs, with ``only_logs``) and filter out all others."""

    def decorator(job: Job) -> Job:
        @wraps(job)
        def wrapper(tables: Tables, requests: DataFrame, *args, **kwargs) -> Changes:
            return job(
                tables, requests.filter(col("kind").isin(*kinds)), *args, **kwargs
            )

        wrapper.kinds, wrapper.only_logs = kinds, only_logs
        return wrapper

    return decorator


def select_requests_by_kind(requests: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Select ``seq`` and the given SQL expressions from the requests of a single kind."""
    return requests.filter(f"kind = '{kind}'").selectExpr("seq", *columns)


def exceeds_max_length(table: str, column: str) -> str:
    """Return a SQL predicate that is true when a request's ``column`` exceeds the table's length limit."""
    return f"length({column}) > {SPECS[table][column].max_length}"


def written_at(now: datetime) -> Column:
    """Return the write timestamp for a request's rows: ``requested_at``, falling back to ``now``."""
    return coalesce("requested_at", timestamp_literal(now)).alias("written_at")


def with_request_columns(
    decisions: DataFrame, requests: DataFrame, now: datetime, *columns: str
) -> DataFrame:
    """Join back each request's ``written_at`` and the given columns, which were left out of the decision shuffles."""
    return decisions.join(requests.select("seq", written_at(now), *columns), "seq")


def get_rejected_requests(decisions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the full rows of the rejected requests, with their ``outcome``."""
    return requests.join(
        decisions.filter(f"NOT {ACCEPTED}").select("seq", "outcome"), "seq"
    )


def align_to_schema(target_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """New rows in exactly a table's columns and types, null where they have no value."""
    exprs = {
        name: name if name in new_df.columns else "NULL" for name in target_df.columns
    }
    return new_df.selectExpr(
        *(
            f"CAST({exprs[name]} AS {dtype}) AS {name}"
            for name, dtype in target_df.dtypes
        )
    )


def append_rows(target_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the union of a table and new rows aligned to its schema."""
    return target_df.union(align_to_schema(target_df, new_df))


def load_current_tables(store: Store, data_dir: str) -> Tables:
    """Load a data folder's tables, preferring any versions that earlier write jobs published to the store."""
    return ChainMap(store, open_tables(store.spark, data_dir))


def build_writes(
    store: Store, tables: Tables, job_name: str, changes: Changes
) -> dict[str, Write]:
    """Build the writes to publish atomically: all changed tables, ``<job_name>_report`` and ``<job_name>_refused``.

    A table that already exists in the store is appended to without being rewritten.
    """
    writes = {f"{job_name}_report": changes.report, **changes.replaced}
    for name, added_df in changes.added.items():
        writes[name] = (
            Append(align_to_schema(tables[name], added_df))
            if name in store
            else append_rows(tables[name], added_df)
        )
    if changes.refused is not None:
        writes[f"{job_name}_refused"] = Append(changes.refused)
    return writes


def apply_requests(
    job: Job,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests: DataFrame | None = None,
    now: datetime = DEFAULT_WRITE_TIME,
    strict: bool = False,
) -> DataFrame:
    """Apply a job's new requests, read from the folder's ``write_request`` by default, and return its report.

    The changes are published to ``out_dir``, which may be ``data_dir`` itself, together with the ``seq`` of every
    processed request, so no job applies a request to that folder a second time. A rerun without new requests
    returns the last report. Updates that were only logged stay pending for the next job that applies them.

    An unseen request that arrives after a higher ``seq`` of its kind is rejected as ``out_of_order``: it is stored
    in ``late_request`` and included in the report if that lists outcomes. With ``strict``, any rejection fails the
    whole batch and nothing is published.
    """
    store = Store(spark, out_dir)
    report_table = f"{job.__name__}_report"
    tables = load_current_tables(store, data_dir)
    kinds = getattr(job, "kinds", None)
    requests = tables[REQUESTS] if requests is None else requests
    with scratch_scope(spark):
        new_df, late_df, last_seq = _split_requests_by_watermark(
            store, requests.filter(col("kind").isin(*kinds)) if kinds else requests
        )
        has_unprocessed = late_df is not None or last_seq != store.marks.get(
            "last_seq", {}
        )
        only_logs = getattr(job, "only_logs", False)
        include_logged = (
            "update_project" in (kinds or REQUEST_KINDS)
            and store.row_counts().get(LOGGED_ONLY, 0) > 0
        )
        if (
            report_table in store
            and not has_unprocessed
            and (only_logs or not include_logged)
        ):
            return store[report_table]

        next_ids = store.marks.get("next_id") or Store(spark, data_dir).marks.get(
            "next_id", {}
        )
        job_kwargs = (
            {"next_ids": next_ids} if "next_ids" in signature(job).parameters else {}
        )
        changes = job(
            tables,
            union_by_name([new_df, store[LOGGED_ONLY]]) if include_logged else new_df,
            now,
            **job_kwargs,
        )
        for rejected_df in (late_df, changes.refused) if strict else ():
            if rejected_df is not None and (rejected_row := rejected_df.first()):
                raise BatchRefused(
                    f"nothing was applied because of a refusal: {rejected_row.asDict()}"
                )

        tracking_writes: dict[str, Write] = {
            DECIDED: Append(new_df.select("seq", _known_kind()))
        }
        if include_logged and not only_logs:
            tracking_writes[LOGGED_ONLY] = store[LOGGED_ONLY].limit(0)
        if late_df is not None:
            log.warning(
                "requests that came out of order were refused; see the table %s in %s",
                LATE,
                store.folder,
            )
            tracking_writes |= {
                DECIDED: Append(
                    union_by_name([new_df, late_df]).select("seq", _known_kind())
                ),
                LATE: Append(late_df),
            }
            if {"seq", "outcome"} <= set(changes.report.columns):
                changes = replace(changes, report=append_rows(changes.report, late_df))
        marks = {"last_seq": last_seq, "next_id": next_ids | changes.next_ids}
        return store.publish(
            build_writes(store, tables, job.__name__, changes) | tracking_writes, marks
        )[report_table]


def _known_kind() -> Column:
    return (
        when(col("kind").isin(*REQUEST_KINDS), col("kind"))
        .otherwise("unknown")
        .alias("known_kind")
    )


def _split_requests_by_watermark(
    store: Store, requests: DataFrame
) -> tuple[DataFrame, DataFrame | None, dict[str, int]]:
    """Return the requests above each kind's ``seq`` watermark, any unprocessed late ones, and the new watermarks."""
    watermarks = store.marks.get("last_seq", {})
    is_old = lit(False)
    for kind, watermark in watermarks.items():
        is_old = is_old | ((_known_kind() == kind) & (col("seq") <= watermark))
    kind_stats = (
        requests.groupBy(_known_kind()).agg(F.max("seq"), bool_or(is_old)).collect()
    )
    last_seq = watermarks | {
        kind: max(max_seq, watermarks.get(kind, max_seq))
        for kind, max_seq, _ in kind_stats
    }
    late_df, late_count = None, 0
    if DECIDED in store and any(has_old for *_, has_old in kind_stats):
        unprocessed_df = (
            requests.filter(is_old)
            .select("*", _known_kind())
            .join(store[DECIDED], ["seq", "known_kind"], "anti")
        )
        late_df, late_count = materialize_with_count(
            unprocessed_df.selectExpr(*requests.columns, "'out_of_order' AS outcome")
        )
    return requests.filter(~is_old), late_df if late_count else None, last_seq
