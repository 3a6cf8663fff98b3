"""Payroll reports: payable hours, allowance overruns and allowance changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourbook.functions.hours import (
    ticks_to_hours,
    cap_at_allowance,
    convert_tick_columns_to_hours,
    ticks,
    ticks_in,
    total_ticks,
)
from hourbook.functions.text import match_key
from hourbook.operators.sizes import materialize_if_large
from hourbook.operators.skew import lookup_join
from hourbook.policy import Policy
from hourbook.reports.students import student_countries
from hourbook.sheets.payroll import allowances, sum_requested_time, sum_worked_time
from hourbook.sheets.rules import disapproving_remarks


def net_of_disapproved(
    audited: DataFrame, master: DataFrame, policy: Policy
) -> DataFrame:
    """Compute each mentor's payable hours, excluding lines with a disapproving audit remark."""
    is_disapproved = F.col("audit_remark").isin(*disapproving_remarks(policy))
    mentor_totals = (
        audited.filter("logged_by IS NOT NULL AND billable IS NOT NULL")
        .withColumns({"mentor": audited["logged_by"], "line_ticks": ticks()})
        .groupBy("mentor")
        .agg(
            total_ticks("line_ticks").alias("total_ticks"),
            total_ticks("line_ticks", is_disapproved).alias("disapproved_ticks"),
        )
        .selectExpr("*", "total_ticks - disapproved_ticks AS net_ticks")
    )
    with_allowances = mentor_totals.join(
        allowances(master, policy).drop("student_count"), "mentor", "left"
    )
    payable = cap_at_allowance(F.col("net_ticks"), F.col("allowed_ticks"))
    return convert_tick_columns_to_hours(
        with_allowances.withColumn("payable_ticks", payable)
    )


def extra_hours_cover(
    sheet: DataFrame, master: DataFrame, extra_hours: DataFrame, policy: Policy
) -> DataFrame:
    """Reconcile overruns with requested extra hours, giving covered, uncovered and unused hours."""
    mentor_totals = (
        sum_worked_time(sheet)
        .join(sum_requested_time(extra_hours), "mentor", "full")
        .join(allowances(master, policy), "mentor", "left")
        .selectExpr(
            "mentor", "worked_ticks AS total_ticks", "allowed_ticks", "requested_ticks"
        )
        .fillna(0)
    )
    requested = F.col("requested_ticks")
    overrun = _clip_at_zero(F.expr("total_ticks - allowed_ticks"))
    covered = _clip_at_zero(F.least(overrun, requested))
    balance_columns = {
        "overrun_ticks": overrun,
        "covered_ticks": covered,
        "uncovered_ticks": overrun - covered,
        "unused_ticks": _clip_at_zero(requested - covered),
    }
    return convert_tick_columns_to_hours(mentor_totals.withColumns(balance_columns))


def top_overruns(
    sheet: DataFrame,
    master: DataFrame,
    mentors: DataFrame,
    policy: Policy,
    top_n: int = 3,
) -> DataFrame:
    """Return the `top_n` mentors by allowance overrun for each manager in the staff list."""
    overruns = (
        sum_worked_time(sheet)
        .join(allowances(master, policy), "mentor", "left")
        .selectExpr(
            "mentor", "worked_ticks - coalesce(allowed_ticks, 0) AS overrun_ticks"
        )
        .filter("overrun_ticks > 0")
    )
    staff = mentors.select("regional_manager", "mentor").dropna().distinct()
    rank_window = Window.partitionBy("regional_manager").orderBy(
        F.desc("overrun_ticks"), "mentor"
    )
    # Spark also applies the rank limit before the shuffle, so a large team is never fully shuffled.
    ranked = lookup_join(
        staff, overruns, ["mentor"], "inner", left_keys=mentors
    ).select(
        "regional_manager",
        F.row_number().over(rank_window).alias("place"),
        "mentor",
        "overrun_ticks",
    )
    return convert_tick_columns_to_hours(ranked.filter(ranked["place"] <= top_n))


def payable_hours_by_country(
    sheet: DataFrame, master: DataFrame, policy: Policy
) -> DataFrame:
    """Allocate each mentor's payable hours equally across their students and sum by country."""
    assignments = master.select("mentor", "student_id").dropna().distinct()
    # Aggregate first so the window processes one row per mentor and country, not per student.
    per_country = (
        lookup_join(
            assignments, student_countries(master), ["student_id"], left_keys=master
        )
        .groupBy("mentor", "country")
        .agg(F.count("*").alias("students"))
        .withColumn("caseload", F.sum("students").over(Window.partitionBy("mentor")))
    )
    caseload = F.col("caseload")
    payable = cap_at_allowance(
        F.zeroifnull("worked_ticks"), caseload * ticks_in(policy.hours_per_student)
    )
    return (
        per_country.join(sum_worked_time(sheet), "mentor", "left")
        .groupBy("country")
        .agg(
            F.sum("students").alias("assignment_count"),
            F.count("*").alias("mentor_count"),
            ticks_to_hours(F.sum(payable * F.col("students") / caseload)).alias(
                "payable_hours"
            ),
        )
    )


def caseload_changes(
    master: DataFrame, prior_master: DataFrame, policy: Policy
) -> DataFrame:
    """Break down each mentor's allowance change by enrolled, departed and reassigned students."""
    snapshots = (
        master.selectExpr("student_id", "mentor", "true AS is_new")
        .union(prior_master.selectExpr("student_id", "mentor", "false AS is_new"))
        .filter("student_id IS NOT NULL")
    )
    assignments = (
        snapshots.filter("mentor IS NOT NULL")
        .groupBy("student_id", "mentor")
        .agg(
            F.expr("any(NOT is_new) AS was_assigned"),
            F.expr("any(is_new) AS is_assigned"),
        )
    )
    students = snapshots.groupBy("student_id").agg(
        F.expr("any(is_new) AND any(NOT is_new) AS stayed")
    )
    count_conditions = {
        "students_before": "was_assigned",
        "students_now": "is_assigned",
        "enrolled": "NOT was_assigned AND NOT stayed",
        "moved_in": "NOT was_assigned AND stayed",
        "departed": "NOT is_assigned AND NOT stayed",
        "moved_out": "NOT is_assigned AND stayed",
    }
    caseload_delta = F.expr("students_now - students_before")
    return (
        lookup_join(assignments, students, ["student_id"], left_keys=snapshots)
        .groupBy("mentor")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
        .withColumn(
            "allowance_change",
            ticks_to_hours(caseload_delta * ticks_in(policy.hours_per_student)),
        )
    )


def idle_mentors(
    sheet: DataFrame, master: DataFrame, meetings: DataFrame, policy: Policy
) -> DataFrame:
    """Find mentors missing from the payroll, who have students but no lines under their exact name.

    `other_spelling` flags names logged with different casing or leading or trailing spaces.
    """
    logged_names = materialize_if_large(sheet.select("logged_by").distinct(), "loggers")
    normalized_names = logged_names.select(
        match_key("logged_by").alias("spelling")
    ).distinct()
    report_counts = (
        meetings.groupBy("mentor_name").count().toDF("mentor", "report_count")
    )
    return (
        allowances(master, policy)
        .filter("student_count > 0")
        .join(logged_names, F.expr("mentor = logged_by"), "left")
        .filter("logged_by IS NULL")
        .join(report_counts, "mentor", "left")
        .join(normalized_names, match_key("mentor") == F.col("spelling"), "left")
        .select(
            "mentor",
            "student_count",
            ticks_to_hours("allowed_ticks").alias("allowed_hours"),
            F.zeroifnull("report_count").alias("report_count"),
            F.isnotnull("spelling").alias("other_spelling"),
        )
    )


def _clip_at_zero(amount: Column) -> Column:
    return F.greatest(amount, F.lit(0))
