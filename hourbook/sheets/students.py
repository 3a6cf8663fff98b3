"""Build the student sheet: each roster student's country, advising hours and reported meetings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.hours import ticks_to_hours, ticks, total_ticks
from hourbook.operators.skew import lookup_join, skew_join


def sum_advising_time(sheet: DataFrame) -> DataFrame:
    """Sum the logged time per `student_id` as `advised_ticks`."""
    return (
        sheet.filter("ps_number IS NOT NULL")
        .groupBy(sheet["ps_number"].alias("student_id"))
        .agg(total_ticks(ticks()).alias("advised_ticks"))
    )


def student_hours(sheet: DataFrame, master: DataFrame) -> DataFrame:
    """Return advising hours for each distinct id, name and country in the student roster.

    Hours are counted once per roster row, so a student listed twice gets double the hours.
    The total is multiplied by the row count instead of being joined to each duplicate.
    """
    roster_counts = master.groupBy("student_id", "student_name", "country").agg(
        F.count("*").alias("listings")
    )
    with_ticks = lookup_join(
        roster_counts, sum_advising_time(sheet), ["student_id"], left_keys=master
    )
    hours = ticks_to_hours(F.zeroifnull("advised_ticks") * F.col("listings"))
    return with_ticks.select(
        "student_id", "student_name", "country", hours.alias("advising_hours")
    )


def student_summary(
    sheet: DataFrame, master: DataFrame, meetings: DataFrame
) -> DataFrame:
    """Left join students to their reported meetings, repeating the total hours on every row."""
    students = student_hours(sheet, master)
    return skew_join(students, meetings, ["student_id"], left_keys=master).select(
        "student_id",
        "student_name",
        "mentor_name",
        "team_leader",
        "country",
        "meeting_date",
        "advising_hours",
    )
