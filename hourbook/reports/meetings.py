"""Reconciliation of logged sessions with reported meetings, and analysis of student no-shows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.dates import leading_day
from hourbook.functions.entries import (
    is_absence,
    is_held_session,
    is_student_line,
    work_day,
)
from hourbook.functions.hours import total
from hourbook.operators.ordered import along_groups, last_non_null, running_sum
from hourbook.operators.sizes import materialize_if_large
from hourbook.operators.skew import lookup_join
from hourbook.sources.tables import union_by_name

MEETING_KEY = ("student_id", "meeting_day")


def held_sessions(sheet: DataFrame) -> DataFrame:
    """Filter to sessions that took place and add the `MEETING_KEY` columns."""
    key_columns = {"student_id": F.col("ps_number"), "meeting_day": work_day()}
    return sheet.filter(is_held_session()).withColumns(key_columns)


def dated_reports(meetings: DataFrame) -> DataFrame:
    """Add `meeting_day` to the meeting reports so they can be joined on `MEETING_KEY`."""
    return meetings.withColumn("meeting_day", leading_day("meeting_date"))


def reconcile_meetings(sheet: DataFrame, meetings: DataFrame) -> DataFrame:
    """Reconcile logged sessions with reported meetings per student and day."""
    sessions = held_sessions(sheet).filter(is_student_line())
    sources = [
        sessions.selectExpr(*MEETING_KEY, "duration_minutes", "true AS is_session"),
        dated_reports(meetings).selectExpr(*MEETING_KEY, "true AS is_report"),
    ]
    status = (
        F.when(F.col("report_count") == 0, "unreported")
        .when(F.col("session_count") == 0, "unlogged")
        .otherwise("both")
    )
    return (
        union_by_name(sources)
        .dropna(subset=MEETING_KEY)
        .groupBy(*MEETING_KEY)
        .agg(
            F.count("is_session").alias("session_count"),
            F.count("is_report").alias("report_count"),
            total("duration_minutes").alias("session_minutes"),
        )
        .withColumn("status", status)
    )


def team_leader_coverage(sheet: DataFrame, meetings: DataFrame) -> DataFrame:
    """Count each team leader's reported meetings and how many match a logged session."""
    session_days = held_sessions(sheet).select(*MEETING_KEY).dropna().distinct()
    reports = dated_reports(meetings).select(*MEETING_KEY, "team_leader", "mentor_name")
    return (
        lookup_join(
            reports, session_days.withColumn("is_backed", F.lit(True)), MEETING_KEY
        )
        .groupBy("team_leader")
        .agg(
            F.count("*").alias("report_count"),
            F.count_distinct("mentor_name").alias("mentor_count"),
            F.count_distinct("student_id").alias("student_count"),
            F.count("is_backed").alias("backed_count"),
        )
        .selectExpr("*", "backed_count / report_count AS backed_share")
    )


def no_show_streaks(sheet: DataFrame, min_length: int = 2) -> DataFrame:
    """Find each student's streaks of at least `min_length` consecutive absences."""
    # Gaps and islands: absences with the same running count of held sessions form one streak.
    numbered = along_groups(
        _attendance(sheet),
        ["ps_number"],
        ["day", "line_id"],
        sessions_so_far=running_sum(F.col("was_held").cast("int")),
    )
    return (
        numbered.filter("NOT was_held")
        .groupBy("ps_number", "sessions_so_far")
        .agg(
            F.min_by("line_id", F.struct("day", "line_id")).alias("first_line_id"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("absence_count"),
        )
        .filter(F.col("absence_count") >= min_length)
        .drop("sessions_so_far")
    )


def no_show_follow_up(sheet: DataFrame) -> DataFrame:
    """Match each absence to the student's first session on a later day, with the gap in days."""
    # Sort newest first, with each day's absences before its sessions, so the last non-null session
    # is the next one chronologically. This avoids joining each absence to all later sessions.
    attendance = _attendance(sheet).selectExpr(
        "*", "-unix_date(day) AS days_back", "~line_id AS lines_back"
    )
    session = F.when(F.col("was_held"), F.struct("line_id", "day"))
    with_next_session = along_groups(
        attendance,
        ["ps_number"],
        ["days_back", "was_held", "lines_back"],
        next=last_non_null(session),
    )
    return with_next_session.filter("NOT was_held").selectExpr(
        "line_id",
        "ps_number",
        "day AS absence_day",
        "next.line_id AS next_line_id",
        "datediff(next.day, day) AS days_waited",
    )


def _attendance(sheet: DataFrame) -> DataFrame:
    """Return students' dated absences and held sessions, distinguished by `was_held`."""
    meetings = sheet.filter(is_student_line() & (is_absence() | is_held_session()))
    attendance = meetings.select(
        "ps_number",
        "line_id",
        work_day().alias("day"),
        (~is_absence()).alias("was_held"),
    )
    return materialize_if_large(attendance.filter("day IS NOT NULL"), "attendance")
