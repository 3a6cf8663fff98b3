"""Head office watch lists: part-time mentors' daily hours and students with repeated no-shows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook import wording
from hourbook.functions.entries import is_absence, is_exempt, is_student_line
from hourbook.functions.hours import ticks_to_hours, sum_ticks, ticks
from hourbook.operators.skew import skew_join
from hourbook.policy import Policy


def mentor_lines(sheet: DataFrame, policy: Policy) -> DataFrame:
    """Return lines whose `logged_by` is neither null nor exempt."""
    return sheet.filter(F.isnotnull("logged_by") & ~is_exempt(policy))


def part_time_rows(mentors: DataFrame) -> DataFrame:
    """Return part-time staff rows, including duplicates, with `mentor` renamed to `logged_by`."""
    part_time = mentors.filter(mentors["mentor_status"] == wording.PART_TIME)
    return part_time.withColumnRenamed("mentor", "logged_by").drop("mentor_status")


def part_time_names(mentors: DataFrame) -> DataFrame:
    """Return distinct part-time mentor names as `logged_by`."""
    return part_time_rows(mentors).select("logged_by").distinct()


def mentor_day_hours(sheet: DataFrame, policy: Policy) -> DataFrame:
    """Sum minutes and hours per mentor and date, grouping on the unparsed date string."""
    return (
        mentor_lines(sheet, policy)
        .groupBy("logged_by", "entry_date")
        .agg(
            F.sum("duration_minutes").alias("total_minutes"),
            ticks_to_hours(sum_ticks(ticks())).alias("total_hours"),
        )
    )


def mentor_day_flags(sheet: DataFrame, mentors: DataFrame, policy: Policy) -> DataFrame:
    """Return daily totals for each part-time staff row, with a remark on days over the limit."""
    daily_totals = mentor_day_hours(sheet, policy)
    part_time_days = skew_join(
        daily_totals, part_time_rows(mentors), ["logged_by"], "inner", left_keys=sheet
    )
    limit = policy.daily_hours_limit
    remark = F.when(
        F.col("total_hours") > limit, wording.LONG_DAY_REMARK.format(hours=limit)
    )
    return part_time_days.select(
        *daily_totals.columns, "regional_manager", remark.alias("hq_remark")
    )


def student_absences(sheet: DataFrame) -> DataFrame:
    """The lines that report a student's no-show or missed meeting."""
    return sheet.filter(is_student_line() & is_absence())


def no_show_counts(sheet: DataFrame, policy: Policy) -> DataFrame:
    """Return absence counts for students who exceed the policy's no-show limit."""
    counts = (
        student_absences(sheet)
        .groupBy("ps_number")
        .agg(F.count("*").alias("no_show_count"))
    )
    return counts.filter(counts["no_show_count"] > policy.no_show_count_limit)
