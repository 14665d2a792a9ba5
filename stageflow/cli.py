"""Command-line interface. ``python -m stageflow --help`` lists the commands; each command prints its result."""

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stageflow.functions.times import utc_now
from stageflow.learning import calibration, outcomes, profiles, tracks
from stageflow.plans import analysis, dashboard, export, load, runs
from stageflow.quality import audit, conform, validation, violations
from stageflow.reports import (
    durations,
    funnel,
    history,
    judging,
    mentors,
    participants,
    projects,
    reach,
)
from stageflow.session import build_session
from stageflow.sources import csv, inference, layout
from stageflow.sources.dataset import open_tables, register_views
from stageflow.sources.jdbc import Database
from stageflow.sources.records import UnreadableCsv
from stageflow.sources.scratch import scratch_scope
from stageflow.sources.store import Store
from stageflow.streaming import history as history_streams
from stageflow.streaming import ingest, leaderboard, requests
from stageflow.streaming.batches import Pace
from stageflow.streaming.replay import (
    request_outcomes,
    stream_request_logs,
    tables_after,
)
from stageflow.synthesis import entities, relations
from stageflow.writes import deletes, evaluations, memberships, registrations, replay
from stageflow.writes import projects as project_writes
from stageflow.writes.changes import BatchRefused, Job, apply_requests

_JOB_MODULES = (
    *(durations, funnel, history, judging, mentors, participants, projects, reach),
    *(audit, conform, violations, csv, layout),
    *(
        memberships,
        project_writes,
        evaluations,
        registrations,
        deletes,
        replay,
        dashboard,
    ),
    *(requests, history_streams, leaderboard),
    *(entities, relations, calibration, outcomes, profiles, tracks),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name.removeprefix("run_"): job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if name.startswith("run_")
}

WRITE_JOBS: dict[str, Job] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if hasattr(job, "kinds")
} | {"replay_request_log": replay.replay_request_log}

_EXPECTED_ERRORS = (
    *(load.LoadRefused, BatchRefused, runs.StageFailed),
    *(UnreadableCsv, FileNotFoundError, FileExistsError),
)

_OPTIONS = {
    "data_dir": {
        "help": "a folder of <table>.parquet entries, or one that a load or export published"
    },
    "csv_dir": {"help": "a folder of CSV files"},
    "out_dir": {"help": "the folder to publish in"},
    "work_dir": {"help": "the run's folder; give it again to restart"},
    "export_dir": {"help": "the folder that other tools read <table>.parquet from"},
    "arrivals_dir": {
        "help": "a folder with one subfolder of Parquet request files per source"
    },
    "--export": {
        "metavar": "DIR",
        "help": "export the current tables there when the stream has caught up",
    },
    "url": {"help": "a JDBC URL"},
    "query": {"help": "Spark SQL over the table names"},
    "write_job": {
        "choices": WRITE_JOBS,
        "metavar": "write_job",
        "help": "one of %(choices)s",
    },
    "requests": {"help": "a Parquet table of write requests"},
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the UTC time of requests that carry none; by default the clock",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail and change nothing if any request is refused",
    },
    "--size": {
        "type": int,
        "default": 1,
        "help": "in units of 120 teams and 800 participants",
    },
    "--seed": {"type": int, "default": entities.DEFAULT_SEED},
    "--anchor": {
        "type": datetime.fromisoformat,
        "default": relations.DEFAULT_ANCHOR,
        "help": "the data's today",
    },
    "--violations": {
        "metavar": "DIR",
        "help": "where a refused load lists its violations",
    },
    "--properties": {
        "type": Path,
        "metavar": "FILE",
        "help": "connection properties, such as the user, as JSON",
    },
    "--readers": {
        "type": int,
        "default": Database.max_readers,
        "help": "the most connections per table",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, such as every '1 minute'; else stop when caught up",
    },
    "--files-per-batch": {
        "type": int,
        "metavar": "N",
        "help": "the most new files that one batch takes",
    },
    "--save": {
        "metavar": "DIR",
        "help": "also publish the whole result there, under the job's name",
    },
}


def _show(df: DataFrame, args: Namespace) -> None:
    df.show(args.rows, truncate=False)


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Write a synthetic dataset as CSV files and validate them."""
    _show(
        runs.generate_and_validate(
            spark, args.csv_dir, args.size, args.seed, args.anchor
        ),
        args,
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load the eleven CSV files atomically; fail if any row violates a constraint."""
    result = load.bulk_load_dataset(
        spark, args.csv_dir, args.out_dir, violations_dir=args.violations
    )
    _show(result.report, args)
    result.raise_if_refused()


def _load_with_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Load the valid rows of the eleven CSV files and quarantine the rest."""
    _show(load.load_with_quarantine(spark, args.csv_dir, args.out_dir), args)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate Parquet tables against all declared constraints and list the violations; fail if there are any."""
    _show(validation.run_validate_dataset(spark, args.data_dir, args.out_dir), args)
    if not Store(spark, args.out_dir)["verdict"].first().passed:
        raise load.LoadRefused(
            f"the tables break declared rules; see the table 'violation' in {args.out_dir}"
        )


def _convert(spark: SparkSession, args: Namespace) -> None:
    """Convert the nine analysis CSV files to Parquet with inferred types."""
    _show(
        inference.describe_columns(
            inference.convert_csv_to_parquet(spark, args.csv_dir, args.out_dir)
        ),
        args,
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the eleven tables as a ZSTD Parquet snapshot."""
    _show(export.run_export_parquet_snapshot(spark, args.data_dir, args.out_dir), args)


def _export_database(spark: SparkSession, args: Namespace) -> None:
    """Export the eleven tables of a relational database as a ZSTD Parquet snapshot."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    _show(
        export.export_database_tables(
            spark, Database(args.url, properties, args.readers), args.out_dir
        ),
        args,
    )


def _insights(spark: SparkSession, args: Namespace) -> None:
    """Save and print the three insight reports from the directory's Parquet export, falling back to its CSV files."""
    for name, report in analysis.publish_insights(
        spark, args.data_dir, args.out_dir
    ).items():
        print(name)
        _show(report, args)


def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Generate, load, export and analyse, stopping at the first failure."""
    _show(
        runs.generate_and_analyse(
            spark, args.work_dir, args.size, args.seed, args.anchor
        ),
        args,
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Load raw CSV files, quarantine invalid rows, export and analyse, stopping at the first failure."""
    _show(runs.refresh_from_raw_files(spark, args.csv_dir, args.work_dir), args)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest status history CSV files as they arrive, validating them against the data directory's projects."""
    project_df = open_tables(spark, args.data_dir)["project"]
    pace = Pace(args.every, args.files_per_batch)
    store = ingest.stream_history_ingest(
        spark, args.csv_dir, project_df, args.out_dir, pace
    )
    _show(ingest.ingested_entries(store).groupBy("outcome").count(), args)


def _apply(spark: SparkSession, args: Namespace) -> None:
    """Apply new write requests to loaded tables, publishing the result as their next version."""
    job = WRITE_JOBS[args.write_job]
    log_df = spark.read.parquet(args.requests)
    _show(
        apply_requests(
            job,
            spark,
            args.data_dir,
            args.data_dir,
            log_df,
            args.now or utc_now(),
            args.strict,
        ),
        args,
    )


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Apply new write requests, replace the Parquet export, and save and print the dashboard's reports."""
    log_df = spark.read.parquet(args.requests)
    for name, report in dashboard.refresh_dashboard(
        spark, args.data_dir, log_df, args.export_dir
    ).items():
        print(name)
        _show(report, args)


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Process write requests of all types as their files arrive, keeping the tables up to date."""
    store = stream_request_logs(
        spark, args.arrivals_dir, args.data_dir, args.out_dir, args.every
    )
    if args.export:
        export.export_snapshot(
            tables_after(open_tables(spark, args.data_dir), store),
            Store(spark, args.export),
        )
    _show(request_outcomes(store).groupBy("source", "outcome").count(), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against the tables in a directory, including any that jobs have published there."""
    register_views(open_tables(spark, args.data_dir))
    _show(spark.sql(args.query), args)


def _job(spark: SparkSession, args: Namespace) -> None:
    """Run a report, data quality, write, streaming, data generation or ML job on a data directory."""
    options = {"out_dir": args.out_dir} if "out_dir" in args else {}
    if "every" in args:
        options["pace"] = Pace(args.every, args.files_per_batch)
    result = JOBS[args.name](spark, args.data_dir, **options)
    _show(
        (
            Store(spark, args.save).publish({args.name: result})[args.name]
            if args.save
            else result
        ),
        args,
    )


_COMMANDS = {
    "generate": (_generate, "csv_dir", "--size", "--seed", "--anchor"),
    "load": (_load, "csv_dir", "out_dir", "--violations"),
    "load-with-quarantine": (_load_with_quarantine, "csv_dir", "out_dir"),
    "validate": (_validate, "data_dir", "out_dir"),
    "convert": (_convert, "csv_dir", "out_dir"),
    "export": (_export, "data_dir", "out_dir"),
    "export-database": (
        _export_database,
        "url",
        "out_dir",
        "--properties",
        "--readers",
    ),
    "insights": (_insights, "data_dir", "out_dir"),
    "run-all": (_run_all, "work_dir", "--size", "--seed", "--anchor"),
    "refresh": (_refresh, "csv_dir", "work_dir"),
    "ingest": (
        _ingest,
        "csv_dir",
        "data_dir",
        "out_dir",
        "--every",
        "--files-per-batch",
    ),
    "apply": (_apply, "write_job", "requests", "data_dir", "--now", "--strict"),
    "dashboard": (_dashboard, "data_dir", "requests", "export_dir"),
    "follow": (_follow, "arrivals_dir", "data_dir", "out_dir", "--every", "--export"),
    "sql": (_sql, "data_dir", "query"),
}


def _add_command(
    subparsers, name: str, func: Callable, arguments: Sequence[str]
) -> ArgumentParser:
    docstring = inspect.getdoc(func)
    command_parser = subparsers.add_parser(
        name, help=docstring.splitlines()[0], description=docstring
    )
    for argument in arguments:
        command_parser.add_argument(argument, **_OPTIONS[argument])
    return command_parser


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "stageflow",
        description="Load, check, update and analyse team-competition data.",
    )
    parser.add_argument(
        "--master", help="the Spark master; by default the one that spark-submit gives"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (action, *arguments) in _COMMANDS.items():
        _add_command(subparsers, name, action, arguments).set_defaults(action=action)

    job_subparsers = _add_command(subparsers, "job", _job, []).add_subparsers(
        required=True, dest="name", metavar="JOB"
    )
    for name, job in JOBS.items():
        job_params = inspect.signature(job).parameters
        arguments = [param for param in ("data_dir", "out_dir") if param in job_params]
        arguments += ["--every", "--files-per-batch"] if "pace" in job_params else []
        _add_command(job_subparsers, name, job, [*arguments, "--save"]).set_defaults(
            action=_job
        )
    return parser


def run(spark: SparkSession, args: Namespace) -> int:
    """Run a parsed command and return its exit status."""
    try:
        with scratch_scope(spark):
            args.action(spark, args)
    except _EXPECTED_ERRORS as error:
        print(f"stageflow: {error}", file=sys.stderr)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("stageflow").setLevel(logging.INFO)
    with build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    ) as spark:
        return run(spark, args)
