"""Entry points that run each report against a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourbook.reports import (
    limits,
    managers,
    meetings,
    pay,
    statements,
    students,
    workload,
)
from hourbook.sheets.audit import apply_line_rules, audit
from hourbook.sources.folder import DataFolder
from hourbook.sources.scratch import new_scratch_folder
from hourbook.sources.tables import Table


def payroll_net_of_disapproved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payable hours, excluding entries disapproved by the audit."""
    data = DataFolder(spark, data_dir)
    return pay.net_of_disapproved(
        audit(data.sheet, data.policy), data.master, data.policy
    )


def mentor_pay_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return pay statements showing which lines each mentor's allowance covers."""
    data = DataFolder(spark, data_dir)
    output_path = new_scratch_folder(spark, "statements")
    return statements.write_statements(
        data.sheet, data.master, data.limits, output_path
    ).read()


def limit_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cases and time each limit would flag at 0.5x to 2x its configured value."""
    data = DataFolder(spark, data_dir)
    return limits.limit_what_if(data.sheet, data.master, data.mentors, data.policy)


def extra_hours_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each mentor's allowance overrun with their requested extra hours."""
    data = DataFolder(spark, data_dir)
    return pay.extra_hours_cover(data.sheet, data.master, data.extra_hours, data.limits)


def top_overruns_per_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's top three mentors by allowance overrun."""
    data = DataFolder(spark, data_dir)
    return pay.top_overruns(data.sheet, data.master, data.mentors, data.limits)


def payable_hours_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate payable hours to the students' countries of study."""
    data = DataFolder(spark, data_dir)
    return pay.payable_hours_by_country(data.sheet, data.master, data.limits)


def caseload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the month-over-month change in each mentor's allowance."""
    data = DataFolder(spark, data_dir)
    return pay.caseload_changes(data.master, data.prior_master, data.limits)


def idle_mentors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mentors who have students but logged nothing under their name."""
    data = DataFolder(spark, data_dir)
    return pay.idle_mentors(data.sheet, data.master, data.meetings, data.limits)


def category_minutes_by_mentor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each mentor's audited minutes by category. This does not require student totals."""
    data = DataFolder(spark, data_dir)
    return workload.pivot_minutes_by_category(apply_line_rules(data.sheet, data.policy))


def rolling_week_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each part-time mentor's rolling seven-day workload for each day worked."""
    data = DataFolder(spark, data_dir)
    return workload.rolling_weekly_workload(data.sheet, data.mentors, data.policy)


def late_logging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each mentor's delay between doing work and logging it."""
    return workload.late_logging(DataFolder(spark, data_dir).export)


def audit_remarks_by_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the audit remarks for each manager's mentors."""
    data = DataFolder(spark, data_dir)
    return managers.remarks_by_manager(audit(data.sheet, data.policy))


def manager_hours_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum hours per mentor, with subtotals per manager and a grand total."""
    return managers.hours_rollup(DataFolder(spark, data_dir).sheet)


def approx_students_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct student counts from sketches stored per manager and week."""
    sketch_table = Table(spark, new_scratch_folder(spark, "student-sketches"))
    sketch_table.write(managers.student_sketches(DataFolder(spark, data_dir).sheet))
    return managers.students_served(sketch_table.read())


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of entry duration per manager."""
    return managers.duration_percentiles(DataFolder(spark, data_dir).sheet)


def reporting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each mentor's management chain to its root, detecting cycles."""
    return managers.reporting_lines(DataFolder(spark, data_dir).mentors)


def hours_under_each_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate headcount and hours over each manager's direct and indirect reports."""
    data = DataFolder(spark, data_dir)
    return managers.hours_under_each_manager(data.sheet, data.mentors)


def country_advising_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize advising hours and meeting coverage by country."""
    data = DataFolder(spark, data_dir)
    return students.country_summary(data.sheet, data.master, data.meetings, data.limits)


def students_without_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students with no contact in the last two weeks of the pay month."""
    data = DataFolder(spark, data_dir)
    return students.find_uncontacted_students(
        data.sheet, data.master, data.meetings, data.limits
    )


def entries_outside_caseload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time that mentors logged for students not assigned to them."""
    data = DataFolder(spark, data_dir)
    return students.find_time_outside_caseload(
        data.sheet, data.master, data.prior_master, data.policy
    )


def double_billed_student_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which multiple mentors billed time for the same student."""
    return students.find_double_billed_days(DataFolder(spark, data_dir).sheet)


def student_limit_crossing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first line at which each student exceeded the hour limit."""
    data = DataFolder(spark, data_dir)
    return students.find_limit_crossings(data.sheet, data.policy)


def session_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged sessions with reported meetings per student and day."""
    data = DataFolder(spark, data_dir)
    return meetings.reconcile_meetings(data.sheet, data.meetings)


def team_leader_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team leader's reported meetings and the share that match a logged session."""
    data = DataFolder(spark, data_dir)
    return meetings.team_leader_coverage(data.sheet, data.meetings)


def no_show_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missed meetings, a sign that a student is dropping out of contact."""
    return meetings.no_show_streaks(DataFolder(spark, data_dir).sheet)


def no_show_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon each missed meeting was made up."""
    return meetings.no_show_follow_up(DataFolder(spark, data_dir).sheet)
