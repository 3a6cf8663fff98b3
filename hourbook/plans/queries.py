"""Run the monthly jobs on a data folder, writing to a new shared folder and reading sheets back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourbook.plans import close, controls, jobs, publishing
from hourbook.plans.jobs import Jobs, SheetSpec
from hourbook.policy import Policy
from hourbook.sources import layouts
from hourbook.sources.files import literal_path
from hourbook.sources.folder import DataFolder
from hourbook.sources.scratch import new_scratch_folder


def prepare_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the working sheet from the raw export."""
    data = DataFolder(spark, data_dir)
    return _build_sheet(data, jobs.PREPARED, data.limits)


def audit_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the data folder's working sheet."""
    data = DataFolder(spark, data_dir)
    return _build_sheet(data, jobs.AUDITED, data.policy)


def mentor_day_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return part-time mentors' daily hours, flagging days over the daily limit."""
    data = DataFolder(spark, data_dir)
    return _build_sheet(data, jobs.MENTOR_DAYS, data.policy)


def no_show_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students whose no-show count exceeds the limit."""
    data = DataFolder(spark, data_dir)
    return _build_sheet(data, jobs.NO_SHOWS, data.limits)


def mentor_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each mentor's hours with their allowance."""
    data = DataFolder(spark, data_dir)
    return _build_sheet(data, jobs.PAYROLL, data.limits)


def student_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's country, advising hours and reported meetings."""
    data = DataFolder(spark, data_dir)
    return _build_sheet(data, jobs.STUDENT_SUMMARY, data.limits)


def prepare_and_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the raw export, write the intermediate sheet and audit it."""
    data = DataFolder(spark, data_dir)
    input_paths = map(data.path, (layouts.EXPORT, layouts.MASTER, layouts.MENTORS))
    output = new_scratch_folder(spark, "audit")
    _, audited = close.prepare_and_audit(Jobs(spark, data.policy), *input_paths, output)
    return audited.read()


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full month-end close, writing all six sheets, and return the payroll sheet."""
    data = DataFolder(spark, data_dir)
    close_result = close.close_month(
        Jobs(spark, data.policy),
        export=data.path(layouts.EXPORT),
        master=data.path(layouts.MASTER),
        mentors=data.path(layouts.MENTORS),
        meetings=data.path(layouts.MEETINGS),
        extra_hours=data.path(layouts.EXTRA_HOURS),
        output=new_scratch_folder(spark, "close"),
    )
    return close_result.mentor_payroll.read()


def close_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and total hours at each stage from the export to the six sheets."""
    data = DataFolder(spark, data_dir)
    return controls.compute_trial_close_totals(
        data.export,
        data.master,
        data.mentors,
        data.meetings,
        data.extra_hours,
        data.policy,
    )


def publish_final_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the final sheet, republish it with corrections and read it as a consumer would."""
    data = DataFolder(spark, data_dir)
    output = new_scratch_folder(spark, "published")
    publishing.publish_audit(data.sheet, data.policy, output)
    publishing.publish_audit(data.sheet, data.policy, output, data.corrections)
    current = spark.read.parquet(
        literal_path(publishing.get_current_path(spark, output))
    )
    return current.withColumnsRenamed(
        {field.header: field.name for field in layouts.SHEET.fields}
    )


def _build_sheet(data: DataFolder, spec: SheetSpec, policy: Policy) -> DataFrame:
    paths = {name: data.path(layout) for name, layout in spec.inputs.items()}
    [sheet] = Jobs(data.spark, policy).make(
        [spec], new_scratch_folder(data.spark, "sheets"), **paths
    )
    return sheet.read()
