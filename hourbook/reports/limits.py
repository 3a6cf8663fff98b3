"""What-if analysis of policy violations under lower or higher limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook import wording
from hourbook.functions.hours import (
    TICKS_PER_HOUR,
    ticks_to_hours,
    subtotal,
    sum_subtotals,
    sum_ticks,
    ticks,
    ticks_in,
    total,
)
from hourbook.functions.text import mentions
from hourbook.policy import Policy
from hourbook.sheets import audit, flags, payroll
from hourbook.sources.tables import union_by_name


def limit_what_if(
    sheet: DataFrame,
    master: DataFrame,
    mentors: DataFrame,
    policy: Policy,
    percents: Sequence[int] = range(50, 201, 10),
) -> DataFrame:
    """Return the case count, violation count and total excess per rule and percentage of its limit.

    Cases are pre-aggregated by the highest percentage they exceed, so only those few aggregates,
    rather than every case, are exploded across the percentages.
    """
    limits = {
        "entry_hours": policy.entry_hours_limit,
        "no_show_minutes": policy.no_show_minutes_limit,
        "student_hours": policy.student_hours_limit,
        "day_hours": policy.daily_hours_limit,
        "absences": policy.no_show_count_limit,
        "allowance": policy.hours_per_student,
    }
    rules = F.lit(list(limits))
    limit = F.map_from_arrays(rules, F.lit(list(map(ticks_in, limits.values()))))[
        F.col("rule")
    ]
    value = F.col("value")
    multiplier = F.col("shares")
    exceeded_percents = (
        F.when(100 * value > F.col("bound") * p, p)
        for p in sorted(percents, reverse=True)
    )
    subtotals = (
        _build_rule_cases(sheet, master, mentors, policy)
        .withColumn("bound", limit * multiplier)
        .groupBy("rule", F.coalesce(*exceeded_percents).alias("exceeded"))
        .agg(
            F.count(value).alias("cases"),
            subtotal(value).alias("sum"),
            F.sum(multiplier).alias("shares"),
        )
    )
    # Ensure rules with no cases still appear in the output.
    all_rules = sheet.sparkSession.range(1).select(F.explode(rules).alias("rule"))
    scenarios = union_by_name([subtotals, all_rules]).withColumn(
        "limit_percent", F.explode(F.lit(list(percents)))
    )

    threshold_ticks = limit * F.col("limit_percent") / 100
    is_over_limit = F.col("exceeded") >= F.col("limit_percent")
    violation_total = F.zeroifnull(sum_subtotals(F.when(is_over_limit, F.col("sum"))))
    return scenarios.groupBy("rule", "limit_percent").agg(
        ticks_to_hours(threshold_ticks).alias("tried_limit"),
        total("cases").alias("case_count"),
        total("cases", is_over_limit).alias("over_count"),
        ticks_to_hours(
            violation_total - threshold_ticks * total(multiplier, is_over_limit)
        ).alias("excess"),
    )


def _build_rule_cases(
    sheet: DataFrame, master: DataFrame, mentors: DataFrame, policy: Policy
) -> DataFrame:
    """Return one row per case: `rule`, `value` (ten-thousandths), `shares` (limit multiplier)."""

    def select_cases(
        rule: str, df: DataFrame, value: Column | str, multiplier: str | None = None
    ):
        return df.select(F.lit(rule), value, multiplier or F.lit(1)).toDF(
            "rule", "value", "shares"
        )

    def scale_to_ticks(column_name: str) -> Column:
        return F.col(column_name).cast("double") * TICKS_PER_HOUR

    auditable_lines = audit.filter_auditable_lines(sheet, policy)
    no_shows = auditable_lines.filter(mentions("entry_label", wording.NO_SHOW_WORDS))
    student_totals = audit.student_totals(audit.filter_counted_lines(sheet, policy))
    mentor_days = flags.mentor_lines(sheet, policy).groupBy("logged_by", "entry_date")
    mentor_days = mentor_days.agg(sum_ticks(ticks()).alias("time"))
    absences = flags.student_absences(sheet).groupBy("ps_number").count()
    mentor_totals = payroll.billed_time(sheet).join(
        payroll.allowances(master, policy), "mentor"
    )
    worked_ticks = F.expr("billable_ticks + non_billable_ticks")
    return union_by_name(
        [
            select_cases("entry_hours", auditable_lines, ticks()),
            select_cases(
                "no_show_minutes", no_shows, scale_to_ticks("duration_minutes")
            ),
            select_cases("student_hours", student_totals, "student_ticks"),
            select_cases(
                "day_hours",
                mentor_days.join(flags.part_time_names(mentors), "logged_by"),
                "time",
            ),
            select_cases("absences", absences, scale_to_ticks("count")),
            select_cases("allowance", mentor_totals, worked_ticks, "student_count"),
        ]
    )
