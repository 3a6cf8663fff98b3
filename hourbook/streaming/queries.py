"""Run each streaming job over all files in a data directory, writing to a new shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourbook.sources.folder import DataFolder
from hourbook.sources.layouts import EXPORT, MEETINGS, SHEET
from hourbook.sources.scratch import new_scratch_folder
from hourbook.streaming import entries, meetings, mentors, sittings


def stream_dedupe_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated export entries."""
    export = DataFolder(spark, data_dir).stream(EXPORT)
    return entries.distinct_entries(
        export, new_scratch_folder(spark, "stream")
    ).catch_up()


def stream_prepare_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export entries, prepared as they arrive."""
    data = DataFolder(spark, data_dir)
    output = new_scratch_folder(spark, "stream")
    job = entries.prepared_entries(
        data.stream(EXPORT), data.master, data.mentors, output
    )
    return job.catch_up()


def stream_audit_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audited sheet, updated incrementally as lines arrive."""
    data = DataFolder(spark, data_dir)
    output = new_scratch_folder(spark, "stream")
    return entries.audited_lines(data.stream(SHEET), data.policy, output).catch_up()


def stream_mentor_day_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag part-time mentors' days as soon as they exceed the daily limit."""
    data = DataFolder(spark, data_dir)
    output = new_scratch_folder(spark, "stream")
    return mentors.overlong_days(
        data.stream(SHEET), data.mentors, data.policy, output
    ).catch_up()


def stream_payroll_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mentor's month-to-date hours and remaining allowance."""
    data = DataFolder(spark, data_dir)
    output = new_scratch_folder(spark, "stream")
    return mentors.payroll_totals(
        data.stream(SHEET), data.master, data.limits, output
    ).catch_up()


def stream_no_show_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per student, raised on the third missed meeting."""
    data = DataFolder(spark, data_dir)
    output = new_scratch_folder(spark, "stream")
    return meetings.no_show_alerts(data.stream(SHEET), data.limits, output).catch_up()


def stream_session_report_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions confirmed by a meeting report within three days."""
    data = DataFolder(spark, data_dir)
    output = new_scratch_folder(spark, "stream")
    return meetings.confirmed_sessions(
        data.stream(SHEET), data.stream(MEETINGS), output
    ).catch_up()


def stream_logging_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logging sessions in which a mentor entered five or more distinct dates."""
    export = DataFolder(spark, data_dir).stream(EXPORT)
    return sittings.logging_bursts(
        export, new_scratch_folder(spark, "stream")
    ).catch_up()
