"""Student reports: advising time, the mentors who logged it, and gaps in contact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook import wording
from hourbook.functions.dates import leading_day
from hourbook.functions.entries import (
    is_absence,
    is_billable,
    is_student_line,
    work_day,
)
from hourbook.functions.hours import (
    convert_tick_columns_to_hours,
    sum_ticks,
    split_ticks,
    ticks,
    total,
    total_ticks,
)
from hourbook.functions.text import match_key, mentions
from hourbook.operators.ordered import along_groups, running_sum
from hourbook.operators.quantiles import median, value_ranks
from hourbook.operators.sizes import materialize_if_large
from hourbook.operators.skew import lookup_join
from hourbook.policy import Policy
from hourbook.sheets import audit
from hourbook.sheets.flags import mentor_lines
from hourbook.sheets.students import sum_advising_time
from hourbook.sources.tables import union_by_name


def student_countries(master: DataFrame) -> DataFrame:
    """Deduplicate students by `student_id`, keeping the alphabetically first country."""
    students = master.filter("student_id IS NOT NULL")
    return students.groupBy("student_id").agg(F.min("country").alias("country"))


def country_summary(
    sheet: DataFrame, master: DataFrame, meetings: DataFrame, policy: Policy
) -> DataFrame:
    """Summarize advising hours and meeting coverage by country, counting each student once."""
    students_with_meetings = meetings.selectExpr(
        "student_id", "true AS was_met"
    ).distinct()
    students = (
        student_countries(master)
        .join(sum_advising_time(sheet), "student_id", "left")
        .join(students_with_meetings, "student_id", "left")
        .fillna(0, "advised_ticks")
    )
    ranks = value_ranks(
        students, ["country"], "advised_ticks", F.count("was_met").alias("met")
    )
    summary = ranks.groupBy("country").agg(
        total("value_rows").alias("student_count"),
        total("value_rows", audit.is_over_limit("advised_ticks", policy)).alias(
            "over_limit_count"
        ),
        total("met").alias("met_count"),
        total_ticks(F.expr("advised_ticks * value_rows")).alias("total_ticks"),
        median("advised_ticks").alias("median_ticks"),
    )
    return convert_tick_columns_to_hours(summary)


def find_uncontacted_students(
    sheet: DataFrame,
    master: DataFrame,
    meetings: DataFrame,
    policy: Policy,
    lookback_days: int = 14,
) -> DataFrame:
    """Find students in `master` with no contact in the last `lookback_days` days of the pay month.

    A contact is a reported meeting or any line other than an absence or an unanswered message.
    """
    is_failed_contact = is_absence() | mentions(
        "entry_label", wording.NO_RESPONSE_WORDS
    )
    logged_contacts = sheet.filter(~is_failed_contact.eqNullSafe(True)).select(
        "ps_number", work_day()
    )
    reported_contacts = meetings.select(
        "student_id", leading_day("meeting_date").alias("day")
    )
    month_end = F.lit(policy.month_end)
    last_contacts = (
        reported_contacts.union(logged_contacts)
        .groupBy("student_id")
        .agg(
            F.max(F.when(F.col("day") <= month_end, F.col("day"))).alias("last_contact")
        )
    )
    by_student = master.filter("student_id IS NOT NULL").groupBy("student_id")
    return (
        by_student.agg(F.min("mentor").alias("mentor"))
        .join(last_contacts, "student_id", "left")
        .withColumn("days_silent", F.datediff(month_end, "last_contact"))
        .filter(F.isnull("days_silent") | (F.col("days_silent") >= lookback_days))
    )


def find_time_outside_caseload(
    sheet: DataFrame, master: DataFrame, prior_master: DataFrame, policy: Policy
) -> DataFrame:
    """Find time that mentors logged for students not assigned to them, with the likely reason."""
    lines = mentor_lines(sheet, policy).filter(is_student_line())
    key_exprs = ("mentor AS logged_by", "student_id AS ps_number")
    # Union the three tables and aggregate once to avoid two joins on (mentor, student).
    sources = [
        lines.selectExpr(
            "logged_by", "ps_number", "duration_minutes", "true AS is_line"
        ),
        master.selectExpr(*key_exprs, "true AS is_assigned"),
        prior_master.selectExpr(*key_exprs, "true AS was_assigned"),
    ]
    outside_caseload = (
        union_by_name(sources)
        .groupBy("logged_by", "ps_number")
        .agg(
            F.count("is_line").alias("line_count"),
            total("duration_minutes").alias("total_minutes"),
            F.max("is_assigned").alias("is_assigned"),
            F.max("was_assigned").alias("was_assigned"),
        )
        .filter("line_count > 0 AND is_assigned IS NULL")
    )
    assignment_counts = (
        master.groupBy("student_id")
        .agg(F.count("mentor"))
        .toDF("ps_number", "mentor_rows")
    )
    reason = (
        F.when(F.col("was_assigned"), "former_mentor")
        .when(F.isnull("mentor_rows"), "unknown_student")
        .when(F.col("mentor_rows") == 0, "unassigned")
        .otherwise("other_mentor")
    )
    return lookup_join(
        outside_caseload, assignment_counts, ["ps_number"], left_keys=lines
    ).select(
        "logged_by", "ps_number", reason.alias("reason"), "line_count", "total_minutes"
    )


def find_double_billed_days(sheet: DataFrame) -> DataFrame:
    """Find days on which two or more mentors billed time for the same student."""
    billed_lines = sheet.filter(
        is_student_line() & is_billable() & (F.col("duration_minutes") > 0)
    )
    per_mentor = (
        billed_lines.filter("logged_by IS NOT NULL")
        .groupBy(
            "ps_number",
            work_day().alias("work_day"),
            match_key("logged_by").alias("mentor"),
        )
        .agg(F.count("*").alias("lines"), F.sum("duration_minutes").alias("minutes"))
    )
    return (
        per_mentor.groupBy("ps_number", "work_day")
        .agg(
            F.count("*").alias("mentor_count"),
            F.array_join(F.sort_array(F.collect_list("mentor")), "; ").alias(
                "mentor_names"
            ),
            F.sum("lines").alias("line_count"),
            F.sum("minutes").alias("total_minutes"),
        )
        .filter("mentor_count > 1 AND work_day IS NOT NULL")
    )


def find_limit_crossings(sheet: DataFrame, policy: Policy) -> DataFrame:
    """Find the first line at which each student's running total exceeded the hour limit.

    Uses the lines counted by the audit, ordered by work day with undated lines last.
    """
    lines = audit.filter_counted_lines(sheet, policy).select(
        "ps_number",
        "line_id",
        work_day().alias("work_day"),
        F.zeroifnull(ticks()).alias("time"),
    )
    high, low = split_ticks("time")
    running_totals = along_groups(
        materialize_if_large(lines, "student-lines").withColumn(
            "is_undated", F.isnull("work_day")
        ),
        ["ps_number"],
        ["is_undated", "work_day", "line_id"],
        place=running_sum(F.lit(1)),
        high=running_sum(high),
        low=running_sum(low),
    ).withColumn("running_ticks", F.expr("high + low"))
    over_limit_position = F.when(
        audit.is_over_limit("running_ticks", policy), F.col("place")
    )
    crossing_columns = ("line_id", "work_day", "running_ticks")
    crossings = running_totals.groupBy("ps_number").agg(
        *(F.min_by(name, over_limit_position).alias(name) for name in crossing_columns),
        (F.count("*") - F.min(over_limit_position)).alias("lines_after"),
        sum_ticks("time").alias("final_ticks"),
    )
    return convert_tick_columns_to_hours(crossings.filter("line_id IS NOT NULL"))
