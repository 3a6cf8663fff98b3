"""The month-end close pipeline: four jobs that turn five raw uploads into six sheets."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from hourbook.concurrency import run_concurrently
from hourbook.plans.jobs import MENTOR_DAYS, NO_SHOWS, PAYROLL, STUDENT_SUMMARY, Jobs
from hourbook.sources.files import join_path
from hourbook.sources.sheets import Sheet

# Reports derived from the audited sheet, keyed by output folder.
_REPORT_FOLDERS = {
    "flags": (MENTOR_DAYS, NO_SHOWS),
    "payroll": (PAYROLL, STUDENT_SUMMARY),
}


class ClosedMonth(NamedTuple):
    """The six output sheets of a month-end close, in pipeline order."""

    prepared: Sheet
    audited: Sheet
    mentor_day_flags: Sheet
    no_show_counts: Sheet
    mentor_payroll: Sheet
    student_summary: Sheet


def prepare_and_audit(
    jobs: Jobs, export: str, master: str, mentors: str, output: str
) -> tuple[Sheet, Sheet]:
    """Write the prepared sheet, then read it back and audit it.

    The round trip is required: preparation leaves blank cells, which the audit must read as nulls.
    """
    prepared = jobs.prepare(export, master, mentors, join_path(output, "prepared"))
    return prepared, jobs.audit(prepared.path, join_path(output, "audited"))


def close_month(
    jobs: Jobs,
    export: str,
    master: str,
    mentors: str,
    meetings: str,
    extra_hours: str,
    output: str,
) -> ClosedMonth:
    """Bring all six sheets under `output` up to date.

    An interrupted run resumes after the last completed sheet. If an upload or the policy has
    changed since, the sheets that depend on it are rebuilt.
    """
    jobs = replace(jobs, resume=True)
    input_paths = {
        "master": master,
        "mentors": mentors,
        "meetings": meetings,
        "extra_hours": extra_hours,
    }
    jobs.check(
        [spec for specs in _REPORT_FOLDERS.values() for spec in specs], **input_paths
    )

    prepared, audited = prepare_and_audit(jobs, export, master, mentors, output)

    def write_reports(folder: str) -> list[Sheet]:
        specs = _REPORT_FOLDERS[folder]
        return jobs.make(
            specs, join_path(output, folder), sheet=audited.path, **input_paths
        )

    flags, payroll = run_concurrently(jobs.spark, write_reports, list(_REPORT_FOLDERS))
    return ClosedMonth(prepared, audited, *flags, *payroll)
