"""The payroll sheet and the per-mentor aggregates it shares with the pay reports.

Every input is aggregated before joining, so the raw lines of a hot key are never shuffled.
Columns ending in `_ticks` represent hours exactly; see `hourbook.functions.hours`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.functions.entries import counts_for_pay, is_billable, is_non_billable
from hourbook.functions.hours import (
    cap_at_allowance,
    convert_tick_columns_to_hours,
    subtotal,
    sum_subtotals,
    sum_ticks,
    ticks,
    ticks_in,
    total_ticks,
)
from hourbook.operators.sizes import materialize_if_large
from hourbook.operators.skew import lookup_join, skew_join
from hourbook.policy import Policy


def allowances(master: DataFrame, policy: Policy) -> DataFrame:
    """Compute `student_count` and the resulting `allowed_ticks` per mentor in the student list."""
    caseloads = (
        master.filter("mentor IS NOT NULL")
        .groupBy("mentor")
        .agg(F.count_distinct("student_id").alias("student_count"))
    )
    ticks_per_student = ticks_in(policy.hours_per_student)
    return caseloads.withColumn(
        "allowed_ticks", caseloads["student_count"] * ticks_per_student
    )


def sum_requested_time(extra_hours: DataFrame) -> DataFrame:
    """Sum each mentor's requested extra hours as `requested_ticks`."""
    return (
        extra_hours.filter("mentor IS NOT NULL")
        .groupBy("mentor")
        .agg(total_ticks(ticks("requested_hours")).alias("requested_ticks"))
    )


def sum_worked_time(sheet: DataFrame) -> DataFrame:
    """Sum billable and non-billable time as `worked_ticks` for each mentor with logged lines."""
    return (
        sheet.filter("logged_by IS NOT NULL")
        .groupBy(sheet["logged_by"].alias("mentor"))
        .agg(total_ticks(ticks(), counts_for_pay()).alias("worked_ticks"))
    )


def billed_time(sheet: DataFrame) -> DataFrame:
    """Sum `billable_ticks` and `non_billable_ticks` per `mentor`, including the null group.

    Lines with a different billing status count as 0, so a sum is null only if every line in the
    group has the matching status and null hours.
    """
    return _aggregate_billed_time(sheet, sum_ticks)


def employment_types(mentors: DataFrame) -> DataFrame:
    """Return the distinct (`mentor`, `employment_type`) pairs in the staff list."""
    return mentors.selectExpr("mentor", "mentor_status AS employment_type").distinct()


def mentor_payroll(
    sheet: DataFrame,
    master: DataFrame,
    mentors: DataFrame,
    extra_hours: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Compare hours with allowances, returning one row per mentor, manager and employment type.

    Names must match exactly. A user with no assigned students has no allowance and therefore no
    payable hours. The three blank columns are for manual entry by head office.
    """
    manager_subtotals = materialize_if_large(
        _aggregate_billed_time(sheet, subtotal, "regional_manager"), "billed-time"
    )
    tick_columns = ("billable_ticks", "non_billable_ticks")
    mentor_totals = (
        manager_subtotals.groupBy("mentor")
        .agg(*(sum_subtotals(F.col(name)).alias(name) for name in tick_columns))
        .join(allowances(master, policy), "mentor", "left")
        .join(sum_requested_time(extra_hours), "mentor", "left")
    )
    # A shared login appears under nearly every manager, so even the aggregated rows can be skewed.
    # Wrapping the key in a struct makes the join null-safe for lines without `logged_by`.
    join_key = F.struct("mentor").alias("account")
    mentor_managers = manager_subtotals.select("mentor", "regional_manager", join_key)
    joined = lookup_join(
        skew_join(mentor_managers, employment_types(mentors), ["mentor"]),
        mentor_totals.select("*", join_key).drop("mentor"),
        ["account"],
        left_keys=mentor_managers,
    )
    worked_ticks = F.expr("billable_ticks + non_billable_ticks")
    blank = F.lit("")
    payroll = joined.select(
        "mentor",
        "employment_type",
        "regional_manager",
        "student_count",
        "allowed_ticks",
        blank.alias("total_time"),
        "billable_ticks",
        "non_billable_ticks",
        worked_ticks.alias("total_ticks"),
        cap_at_allowance(worked_ticks, F.col("allowed_ticks")).alias("payable_ticks"),
        F.zeroifnull("requested_ticks").alias("requested_ticks"),
        blank.alias("total_payment"),
        blank.alias("hq_remark"),
    )
    return convert_tick_columns_to_hours(payroll)


def _aggregate_billed_time(
    sheet: DataFrame, agg_func: Callable[[Column], Column], *group_keys: str
) -> DataFrame:
    line_ticks = F.col("line_ticks")
    lines = sheet.withColumns({"mentor": sheet["logged_by"], "line_ticks": ticks()})
    return lines.groupBy("mentor", *group_keys).agg(
        agg_func(F.when(is_billable(), line_ticks).otherwise(0)).alias(
            "billable_ticks"
        ),
        agg_func(F.when(is_non_billable(), line_ticks).otherwise(0)).alias(
            "non_billable_ticks"
        ),
    )
