"""The command line: `python -m hourbook COMMAND --help`. Commands print where their results lie."""

from __future__ import annotations

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from hourbook.catalog import all_queries
from hourbook.models import categories, durations
from hourbook.models.store import ModelStore
from hourbook.plans.close import close_month
from hourbook.plans.controls import compute_close_totals
from hourbook.plans.jobs import Jobs
from hourbook.plans.publishing import FINAL_SHEET, get_current_path, publish_audit
from hourbook.policy import Policy
from hourbook.quality.uploads import validate
from hourbook.records.corrections import CorrectedSheet
from hourbook.records.deliveries import ExportStore
from hourbook.records.intake import Intake
from hourbook.records.months import MonthlyHours
from hourbook.records.register import StudentRegister
from hourbook.session import get_or_create_session
from hourbook.sources.files import join_path
from hourbook.sources.folder import DataFolder, read_policy, with_exempt_loggers
from hourbook.sources.layouts import CORRECTIONS, EXPORT, MASTER, MEETINGS, SHEET
from hourbook.sources.scratch import scratch_scope
from hourbook.sources.sheets import Sheet
from hourbook.sources.tables import FORMAT_OPTIONS, Table
from hourbook.sources.uploads import UploadError, read_upload
from hourbook.streaming import entries, meetings, mentors, sittings
from hourbook.streaming.job import StreamJob

_PATH_HELP = {
    "export": "the time tracker's raw export",
    "sheet": "a working sheet, prepared or audited",
    "master": "the student list",
    "mentors": "the staff list",
    "meetings": "the meeting reports",
    "extra-hours": "the requests for extra hours",
    "corrections": "a delivery of corrections",
    "uploads": "a folder with a folder of CSV files for each upload",
    "model": "the folder that the model was trained into",
    "data": "a folder with the month's tables under their standard names",
    "output": "the folder of the results",
}
_MODELS = {"category": categories, "duration": durations}
_STREAMS: dict[str, Callable[[DataFolder, str], StreamJob]] = {
    "dedupe": lambda data, output: entries.distinct_entries(
        data.stream(EXPORT), output
    ),
    "prepare": lambda data, output: entries.prepared_entries(
        data.stream(EXPORT), data.master, data.mentors, output
    ),
    "audit": lambda data, output: entries.audited_lines(
        data.stream(SHEET), data.policy, output
    ),
    "day-flags": lambda data, output: mentors.overlong_days(
        data.stream(SHEET), data.mentors, data.policy, output
    ),
    "payroll": lambda data, output: mentors.payroll_totals(
        data.stream(SHEET), data.master, data.limits, output
    ),
    "no-shows": lambda data, output: meetings.no_show_alerts(
        data.stream(SHEET), data.limits, output
    ),
    "sessions": lambda data, output: meetings.confirmed_sessions(
        data.stream(SHEET), data.stream(MEETINGS), output
    ),
    "bursts": lambda data, output: sittings.logging_bursts(data.stream(EXPORT), output),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command; returns the exit status, which is 1 if an input is at fault."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hourbook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_or_create_session()
    try:
        with scratch_scope(spark):
            tables = options.run(spark, options)
    except (UploadError, FileNotFoundError) as error:
        print(f"hourbook: {error}", file=sys.stderr)
        return 1
    for version in filter(None, map(Table.latest, tables)):
        print(version.path)
    return 0


def _prepare(spark: SparkSession, options: Namespace) -> Sequence[Table]:
    """Turn the raw export into a working sheet."""
    jobs = Jobs(spark, file_format=options.format)
    return [
        jobs.prepare(options.export, options.master, options.mentors, options.output)
    ]


def _audit(spark: SparkSession, options: Namespace) -> Sequence[Table]:
    """Audit a working sheet."""
    return [_create_jobs(spark, options).audit(options.sheet, options.output)]


def _flags(spark: SparkSession, options: Namespace) -> Sequence[Table]:
    """List part-time mentors' days and students with repeated no-shows."""
    return _create_jobs(spark, options).flags(
        options.sheet, options.mentors, options.output
    )


def _payroll(spark: SparkSession, options: Namespace) -> Sequence[Table]:
    """Write the payroll and the student summary."""
    lists = (options.master, options.mentors, options.meetings, options.extra_hours)
    return _create_jobs(spark, options).payroll(options.sheet, *lists, options.output)


def _close(spark: SparkSession, options: Namespace) -> Sequence[Table]:
    """Run or resume the whole month-end close, with control totals."""
    lists = (options.master, options.mentors, options.meetings, options.extra_hours)
    month = close_month(
        _create_jobs(spark, options), options.export, *lists, options.output
    )
    totals = Table(spark, join_path(options.output, "control totals"))
    export = read_upload(spark, options.export, EXPORT)
    totals.write(
        compute_close_totals(export, month).repartition(1), file_format=options.format
    )
    return [*month, totals]


def _publish(spark: SparkSession, options: Namespace) -> Sequence[Table]:
    """Audit a working sheet, with any corrections, and publish it as the final sheet."""
    sheet = read_upload(spark, options.sheet, SHEET)
    policy = _create_jobs(spark, options).policy
    fixes = (
        read_upload(spark, options.corrections, CORRECTIONS)
        if options.corrections
        else None
    )
    return [publish_audit(sheet, policy, options.output, fixes, options.format)]


def _current(spark: SparkSession, options: Namespace) -> Sequence[Table]:
    """Print where the current edition of a sheet lies."""
    print(get_current_path(spark, options.output, options.name))
    return []


def _intake(spark: SparkSession, options: Namespace) -> Sequence[Table]:
    """Store the sound ones of many CSV exports, and report the broken files of the others."""
    intake = Intake(spark, options.output)
    intake.take_in(options.uploads)
    return [intake.entries, intake.faults, intake.outcomes]


def _validate(spark: SparkSession, options: Namespace) -> Sequence[Table]:
    """Part an export into accepted and quarantined rows."""
    return validate(read_upload(spark, options.export, EXPORT), options.output)


def _load(spark: SparkSession, options: Namespace) -> Sequence[Table]:
    """Add an export to the entry store, each delivery once."""
    export = read_upload(spark, options.export, EXPORT.stamped())
    store = ExportStore(spark, options.output)
    if options.delivery:
        store.load(options.delivery, export)
    else:
        store.load_by_week(export)
    return [store.table]


def _backfill(spark: SparkSession, options: Namespace) -> Sequence[Table]:
    """Rebuild mentors' hours by the month of the work."""
    hours = MonthlyHours(spark, options.output)
    hours.rebuild(read_upload(spark, options.sheet, SHEET), options.months)
    return [hours]


def _correct(spark: SparkSession, options: Namespace) -> Sequence[Table]:
    """Merge corrections into a stored sheet, and write it out for another audit."""
    sheet = read_upload(spark, options.sheet, SHEET.without("received_at").stamped())
    corrections = read_upload(spark, options.corrections, CORRECTIONS)
    stored = CorrectedSheet(spark, options.output)
    if not stored.lines.latest():
        stored.store(sheet)
    stored.merge(corrections)
    corrected = Sheet(spark, join_path(options.output, "Data"), SHEET)
    corrected.write(stored.read().select(sheet.columns), file_format=options.format)
    unmatched = Table(spark, join_path(options.output, "Unmatched corrections"))
    unmatched.write(stored.unmatched.read(), file_format=options.format)
    return [corrected, unmatched]


def _register(spark: SparkSession, options: Namespace) -> Sequence[Table]:
    """Merge a month's student list into the register."""
    register = StudentRegister(spark, options.output)
    register.merge(read_upload(spark, options.master, MASTER))
    return [register.students, register.unidentified]


def _train(spark: SparkSession, options: Namespace) -> Sequence[Table]:
    """Train a model on a working sheet."""
    store = ModelStore(spark, options.output)
    _MODELS[options.name].train(read_upload(spark, options.sheet, SHEET), store)
    return [store.table]


def _propose(spark: SparkSession, options: Namespace) -> Sequence[Table]:
    """Add a trained model's proposals to a working sheet."""
    sheet = read_upload(spark, options.sheet, SHEET)
    store = ModelStore(spark, options.model)
    result = Table(spark, options.output)
    result.write(
        _MODELS[options.name].predict(sheet, store), file_format=options.format
    )
    return [result]


def _stream(spark: SparkSession, options: Namespace) -> Sequence[Table]:
    """Run or resume a stream; once it has caught up, write out its result."""
    job = _STREAMS[options.name](DataFolder(spark, options.data), options.output)
    result = Table(spark, join_path(options.output, "result"))
    result.write(job.catch_up(options.every), file_format=options.format)
    return [result]


def _query(spark: SparkSession, options: Namespace) -> Sequence[Table]:
    """Write the result of any query, such as a report or a quality check."""
    result = Table(spark, options.output)
    result.write(
        all_queries()[options.name](spark, options.data), file_format=options.format
    )
    return [result]


def _create_jobs(spark: SparkSession, options: Namespace) -> Jobs:
    policy = read_policy(spark, options.policy) if options.policy else Policy()
    if options.exempt:
        policy = with_exempt_loggers(spark, policy, options.exempt)
    return Jobs(spark, policy, options.format)


def _build_parser() -> argparse.ArgumentParser:
    formatted = argparse.ArgumentParser(add_help=False)
    formatted.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
    judged = argparse.ArgumentParser(add_help=False, parents=[formatted])
    judged.add_argument(
        "--policy", metavar="PATH", help="a TOML file of limits and the pay month"
    )
    judged.add_argument(
        "--exempt", metavar="PATH", help="a list of exempt head-office staff"
    )

    parser = argparse.ArgumentParser(
        prog="hourbook", description="Timesheet audit and payroll."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run, *paths: str, parent=None) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        parents = [parent] if parent else []
        purpose = run.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        for path in (*paths, "output"):
            added.add_argument(
                f"--{path}", required=True, metavar="PATH", help=_PATH_HELP[path]
            )
        added.set_defaults(run=run)
        return added

    lists = ("master", "mentors", "meetings", "extra-hours")
    command(_prepare, "export", "master", "mentors", parent=formatted)
    command(_audit, "sheet", parent=judged)
    command(_flags, "sheet", "mentors", parent=judged)
    command(_payroll, "sheet", *lists, parent=judged)
    command(_close, "export", *lists, parent=judged)
    command(_publish, "sheet", parent=judged).add_argument(
        "--corrections", metavar="PATH", help="all corrections so far"
    )
    command(_current).add_argument(
        "name",
        nargs="?",
        default=FINAL_SHEET,
        help='a sheet below it, such as "payroll/Summary"',
    )
    command(_intake, "uploads")
    command(_validate, "export")
    command(_load, "export").add_argument(
        "--delivery",
        help="the delivery's name; without it, each week of the export is one",
    )
    command(_backfill, "sheet").add_argument(
        "--months", nargs="+", help="months as yyyy-MM, or undated; all by default"
    )
    command(_correct, "sheet", "corrections", parent=formatted)
    command(_register, "master")
    command(_train, "sheet").add_argument("name", choices=_MODELS)
    command(_propose, "sheet", "model", parent=formatted).add_argument(
        "name", choices=_MODELS
    )
    stream = command(_stream, "data", parent=formatted)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--every", help='keep running, with a batch every "5 minutes" or the like'
    )
    command(_query, "data", parent=formatted).add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    return parser
