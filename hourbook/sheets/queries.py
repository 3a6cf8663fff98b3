"""Diagnostic queries that run individual steps of the monthly sheets against a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourbook.functions.hours import convert_tick_columns_to_hours
from hourbook.sheets import audit, flags, payroll, preparation, students
from hourbook.sources.folder import DataFolder


def cleaned_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export with strings trimmed and durations parsed, before the roster joins."""
    return preparation.clean_export(DataFolder(spark, data_dir).export)


def entries_with_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned entries joined by student name to every matching student id."""
    data = DataFolder(spark, data_dir)
    return preparation.attach_student_ids(
        preparation.clean_export(data.export), data.master
    )


def entries_with_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned entries joined on `logged_by` to every matching mentor's manager."""
    data = DataFolder(spark, data_dir)
    return preparation.attach_managers(
        preparation.clean_export(data.export), data.mentors
    )


def audit_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's screening outcome: kept, or the reason it is dropped."""
    data = DataFolder(spark, data_dir)
    return audit.get_screening_outcomes(data.sheet, data.policy)


def audit_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile and billing status the audit assigns to each line."""
    data = DataFolder(spark, data_dir)
    return audit.resolve_billing(data.sheet, data.policy).select(
        "line_id", "ps_number", "billable"
    )


def audit_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category the audit assigns to each line."""
    data = DataFolder(spark, data_dir)
    return audit.categories(data.sheet, data.policy)


def audit_label_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's remark from the label rules, which check its wording and profile."""
    data = DataFolder(spark, data_dir)
    return audit.get_label_remarks(data.sheet, data.policy)


def audit_entry_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's remark from the entry rules, which check that it is payable as logged."""
    data = DataFolder(spark, data_dir)
    return audit.get_entry_remarks(data.sheet, data.policy)


def audit_student_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student line with the student's total hours and an over-limit flag."""
    data = DataFolder(spark, data_dir)
    return audit.get_lines_with_student_totals(data.sheet, data.policy)


def audit_all_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rule violations for each line, so a mentor can fix them in one pass."""
    data = DataFolder(spark, data_dir)
    return audit.findings(data.sheet, data.policy)


def mentor_day_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time logged per mentor and date, regardless of employment type."""
    data = DataFolder(spark, data_dir)
    return flags.mentor_day_hours(data.sheet, data.policy)


def absence_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that contribute to the no-show counts."""
    absences = flags.student_absences(DataFolder(spark, data_dir).sheet)
    return absences.select(
        "line_id", "ps_number", "entry_label", "entry_date", "logged_by"
    )


def mentor_allowances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mentor's student count and the resulting allowance in hours."""
    data = DataFolder(spark, data_dir)
    return convert_tick_columns_to_hours(payroll.allowances(data.master, data.limits))


def mentor_billed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billable and non-billable hours logged by each person."""
    return convert_tick_columns_to_hours(
        payroll.billed_time(DataFolder(spark, data_dir).sheet)
    )


def requested_extra_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours each mentor requested beyond their allowance."""
    return convert_tick_columns_to_hours(
        payroll.sum_requested_time(DataFolder(spark, data_dir).extra_hours)
    )


def student_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster student's advising hours, before the meetings join fans out the rows."""
    data = DataFolder(spark, data_dir)
    return students.student_hours(data.sheet, data.master)
