"""Run the data quality checks on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourbook.quality import bookings, labels, lines, names, side_effects, uploads
from hourbook.sheets.payroll import mentor_payroll
from hourbook.sources import layouts
from hourbook.sources.folder import DataFolder
from hourbook.sources.scratch import new_scratch_folder

_MONTHLY_UPLOADS = (
    layouts.EXPORT,
    layouts.MASTER,
    layouts.MENTORS,
    layouts.MEETINGS,
    layouts.EXTRA_HOURS,
)


def upload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, padded and distinct values in every column of the five monthly uploads."""
    data = DataFolder(spark, data_dir)
    return uploads.profile_uploads(
        {
            layout.name: data.read(layout.without("received_at"))
            for layout in _MONTHLY_UPLOADS
        }
    )


def validate_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined export rows with their reasons; write valid rows to an accepted table."""
    export = DataFolder(spark, data_dir).export
    return uploads.validate(
        export, new_scratch_folder(spark, "validation")
    ).quarantined.read()


def coerced_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duration strings that are not plain numbers, with their coerced values."""
    return uploads.coerced_durations(DataFolder(spark, data_dir).export)


def unmatched_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return student names in the export that have no match in the student roster."""
    data = DataFolder(spark, data_dir)
    return names.unmatched_students(data.export, data.master)


def suggest_student_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely roster match for each misspelt student name."""
    data = DataFolder(spark, data_dir)
    return names.suggest_student_matches(data.export, data.master)


def resolve_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve names shared by several students to each mentor's intended student."""
    data = DataFolder(spark, data_dir)
    return bookings.resolve_namesakes(data.export, data.master, data.prior_master)


def rebook_admin_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match student work in the administrative profile to the student referenced in its label."""
    data = DataFolder(spark, data_dir)
    return bookings.rebook_admin_lines(data.sheet, data.master, data.policy)


def logger_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify how each logger's name matches the staff roster."""
    data = DataFolder(spark, data_dir)
    return names.logger_match_report(data.export, data.mentors)


def roster_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate names in the student and staff rosters that cause join fan-out."""
    data = DataFolder(spark, data_dir)
    return names.roster_fanout(data.export, data.master, data.mentors)


def student_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster student ids linked by shared names across the current and prior rosters."""
    data = DataFolder(spark, data_dir)
    return names.student_identity_clusters(data.master, data.prior_master)


def duplicate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate lines that would be paid twice."""
    return lines.duplicate_entries(DataFolder(spark, data_dir).sheet)


def duration_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose minutes and hours disagree."""
    return lines.duration_mismatches(DataFolder(spark, data_dir).sheet)


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose duration is a high outlier for their label."""
    return lines.duration_outliers(DataFolder(spark, data_dir).sheet)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of each mentor's lines for manual review."""
    return lines.sample_for_review(DataFolder(spark, data_dir).sheet)


def frequent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently used labels."""
    return labels.frequent_labels(DataFolder(spark, data_dir).export)


def date_like_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return date-like labels that the audit treats as blank entries."""
    return labels.date_like_labels(DataFolder(spark, data_dir).sheet)


def pay_month_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the audit's month-keyword check with each line's date."""
    data = DataFolder(spark, data_dir)
    return labels.pay_month_check(data.sheet, data.limits)


def multiplied_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how duplicate roster names inflate each logger's hours."""
    data = DataFolder(spark, data_dir)
    return side_effects.multiplied_hours(data.export, data.master, data.mentors)


def repeated_payroll_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mentors who have multiple payroll rows and could be paid twice."""
    data = DataFolder(spark, data_dir)
    payroll = mentor_payroll(
        data.sheet, data.master, data.mentors, data.extra_hours, data.limits
    )
    return side_effects.repeated_payroll_rows(payroll)


def false_no_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels that the audit misclassifies as no-shows, with the resulting unbilled hours."""
    data = DataFolder(spark, data_dir)
    return side_effects.false_no_shows(data.sheet, data.policy)


def category_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare manually assigned categories with the audit's categories."""
    data = DataFolder(spark, data_dir)
    return side_effects.category_agreement(data.sheet, data.policy)
