"""Import and analyse network sensor logs on Spark."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import fields
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from wiretally.catalog import JOBS, LIVE_JOBS
from wiretally.functions.times import DAY, MAX_EPOCH_SECONDS, TimeRange, midnight
from wiretally.incremental.updates import update_all
from wiretally.ingest import (
    ImportConfig,
    RunInProgress,
    compact_store,
    reports,
    run_configured_import,
    run_history,
)
from wiretally.ingest.options import OPTION_KEYS
from wiretally.ingest.publishing import publish_store
from wiretally.ingest.retention import expire_rows
from wiretally.session import build_session
from wiretally.sources.archive import pack_log_folder
from wiretally.sources.imported import ImportedLogs
from wiretally.sources.tables import Within
from wiretally.storage import CommitConflict
from wiretally.streaming import stream_log_files, watch_log_folders
from wiretally.streaming.tables import file_pickup

log = logging.getLogger("wiretally")

_LOG_LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR")
_DATED_PARAMETERS = "from_ms to_ms ranges_ms history_from forecast_from score_from training_days".split()
_IMPORT_SWITCHES = {
    "--add-new-columns": "widen tables instead of rejecting files with new columns",
    "--replace-changed-files": "let a changed file replace its rows instead of adding to them",
    "--quoted-cells": "let a cell that starts with a double quote span tabs and lines",
    "--trust-size-and-time": "do not hash files whose size and time are unchanged",
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 0 on success, 1 on failure and 2 for wrong usage."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        options.command(options)
    except (FileNotFoundError, ValueError, RunInProgress, CommitConflict) as failure:
        log.error("%s", failure)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("wiretally", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(name: str, action: Callable[..., None]) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(command=action)
        return subparser

    add = command("import", _import).add_argument
    add(
        "--config",
        type=Path,
        help="JSON file of settings, which the other options override",
    )
    add(
        "--logs-dir",
        "--directory",
        dest="logs_directory",
        help="base folder or one dated folder",
    )
    add("--database", dest="database_path", help="folder of the store")
    add(
        "--days",
        dest="days_back",
        type=int,
        help="only this many of the newest dated folders",
    )
    add("--dates-per-commit", type=int, help="commit after this many dates")
    for switch, effect in _IMPORT_SWITCHES.items():
        add(switch, action="store_true", default=None, help=effect)
    add("--log-file", help="also write the run's messages to this local file")
    add("--log-level", choices=_LOG_LEVELS)

    command("status", _status).add_argument("--database", required=True)
    command("compact", _compact).add_argument("--database", required=True)
    command("jobs", _list_jobs)

    add = command("update", _update).add_argument
    add("--database", required=True)
    add(
        "--summaries-dir",
        required=True,
        help="folder that keeps the summaries between updates",
    )

    add = command("publish", _publish).add_argument
    add("--database", required=True)
    add("--publish-dir", required=True, help="folder that other tools read")
    add("--from-ms", type=int, default=0, help="start of the panels' range")
    add(
        "--to-ms",
        type=int,
        default=MAX_EPOCH_SECONDS * 1000,
        help="end of the panels' range",
    )

    add = command("expire", _expire).add_argument
    add("--database", required=True)
    add(
        "--keep-days", type=int, required=True, help="how long before now a row may lie"
    )

    add = command("pack", _pack).add_argument
    add("--logs-dir", required=True, help="the sensor's base folder")
    add("--tables-dir", required=True, help="folder that gets the table log_archive")

    parameters = {"nargs": "*", "type": _parameter, "metavar": "NAME=VALUE"}
    add = command("run", _run).add_argument
    add("job", choices=JOBS, metavar="JOB")
    add(
        "parameters", **parameters, help="a parameter of the job, as JSON or plain text"
    )
    add("--source", required=True, help="a store, or a folder of Parquet tables")
    add(
        "--since",
        type=midnight,
        metavar="DAY",
        help="use only log rows from this UTC day on",
    )
    add(
        "--before",
        type=midnight,
        metavar="DAY",
        help="use only log rows before this UTC day",
    )
    add(
        "--save",
        help="write the whole result to this new folder instead of showing its start",
    )
    add("--format", choices=("parquet", "json", "csv"), default="parquet")
    add("--rows", type=int, default=30, help="how many rows to show")

    add = command("live", _live).add_argument
    add("job", choices=[file_pickup.__name__, *LIVE_JOBS], metavar="JOB")
    add("parameters", **parameters, help="a parameter of the job, as JSON")
    add("--logs-dir", required=True, help="the sensor's base folder")
    add(
        "--output-dir",
        required=True,
        help="folder for the job's tables and its progress",
    )
    add("--every", help="keep running, like '1 minute'; by default, catch up and end")
    add(
        "--partitions",
        type=int,
        help="parts of the job's state, fixed by its first start",
    )
    return parser


def _import(options: argparse.Namespace) -> None:
    """Load new and changed log files into a store."""
    keys = {field.name for field in fields(ImportConfig)}.union(OPTION_KEYS)
    given = {
        k: value
        for k, value in vars(options).items()
        if k in keys and value is not None
    }
    config = ImportConfig.from_json(
        options.config.read_text() if options.config else "{}", **given
    )
    log.setLevel(config.log_level)
    if config.log_file:
        Path(config.log_file).parent.mkdir(parents=True, exist_ok=True)
        handler = logging.FileHandler(config.log_file)
        handler.setFormatter(logging.root.handlers[0].formatter)
        log.addHandler(handler)
    run = run_configured_import(_get_or_create_session(), config)
    for folder in reports.get_folder_totals(run).orderBy("folder").collect():
        log.info("%s: %d files added rows, %d did not, %d rows", *folder)


def _status(options: argparse.Namespace) -> None:
    """Show a store's latest runs and failing files, and check its tables against the ledger."""
    spark = _get_or_create_session()
    logs = ImportedLogs.open(spark, options.database)
    if not logs.exists:
        raise FileNotFoundError(f"nothing was ever imported to {options.database}")
    run_history(spark, options.database).orderBy("run_no", ascending=False).show(
        truncate=False
    )
    reports.get_failing_files(logs).orderBy("path", ascending=False).show(
        truncate=False
    )
    reports.reconcile_row_counts(logs).orderBy("log_type").show(len(logs.columns))


def _compact(options: argparse.Namespace) -> None:
    """Merge the small files of a store's tables."""
    compact_store(_get_or_create_session(), options.database)


def _update(options: argparse.Namespace) -> None:
    """Merge newly imported rows into the summaries, and show the hosts that are new."""
    update_all(_get_or_create_session(), options.database, options.summaries_dir).show(
        truncate=False
    )


def _publish(options: argparse.Namespace) -> None:
    """Publish a store's logs, its ledger and the panels as plain Parquet folders."""
    folders = (options.database, options.publish_dir)
    span = (options.from_ms, options.to_ms)
    publish_store(_get_or_create_session(), *folders, *span).show(1000, truncate=False)


def _expire(options: argparse.Namespace) -> None:
    """Take the rows that are past their retention out of a store's tables."""
    expire_rows(
        _get_or_create_session(),
        options.database,
        options.keep_days * DAY,
        int(time.time()),
    ).show(1000)


def _pack(options: argparse.Namespace) -> None:
    """Add new versions of raw files to the archive table, which the file audits read."""
    print(
        pack_log_folder(_get_or_create_session(), options.logs_dir, options.tables_dir),
        "files packed",
    )


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs with their parameters."""
    live = [file_pickup, *(job for job, _ in LIVE_JOBS.values())]
    for command, jobs in (("run", JOBS.values()), ("live", live)):
        for job in jobs:
            print(
                command,
                job.__name__,
                *(f"[{name}=]" for name in _get_parameter_names(job)),
            )
            print("   ", inspect.getdoc(job).splitlines()[0])


def _run(options: argparse.Namespace) -> None:
    """Run a batch job."""
    job, source = JOBS[options.job], options.source
    parameters = _validate_parameters(job, options.parameters)
    for name in _get_parameter_names(job):
        if name in _DATED_PARAMETERS and name not in parameters:
            usual = inspect.signature(job).parameters[name].default
            log.warning(
                "%s is not given, so the site's default applies: %s", name, usual
            )
    if options.since or options.before:
        source = Within(
            source, TimeRange(options.since or 0, options.before or MAX_EPOCH_SECONDS)
        )
    result = job(_get_or_create_session(), source, **parameters)
    if options.save:
        result.write.save(options.save, options.format, header=True)
    else:
        result.show(options.rows, truncate=False)


def _live(options: argparse.Namespace) -> None:
    """Run a streaming job on the files that appear in a sensor's folder."""
    spark = _get_or_create_session()
    logs_dir = options.logs_dir
    if options.job in LIVE_JOBS:
        job, logs = LIVE_JOBS[options.job]
        streams = (
            stream_log_files(spark, logs_dir, name, options.output_dir) for name in logs
        )
        table = job(
            *streams,
            options.output_dir,
            **_validate_parameters(job, options.parameters),
        )
    else:
        table = file_pickup(
            watch_log_folders(spark, logs_dir), options.output_dir, logs_dir
        )
    if options.every:
        table.start(options.every, options.partitions).awaitTermination()
    else:
        table.catch_up(options.partitions)


def _parameter(text: str) -> tuple[str, Any]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _get_parameter_names(job: Callable) -> list[str]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def _validate_parameters(
    job: Callable, parameters: Sequence[tuple[str, Any]]
) -> dict[str, Any]:
    known = _get_parameter_names(job)
    for name, _ in parameters:
        if name not in known:
            raise ValueError(
                f"{job.__name__} has no parameter {name!r}; it takes {known}"
            )
    return dict(parameters)


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()
