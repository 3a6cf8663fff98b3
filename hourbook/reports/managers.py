"""Reports by regional manager and on the management hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.functions.dates import week_start
from hourbook.functions.entries import (
    counts_for_pay,
    is_billable,
    is_non_billable,
    is_student_line,
    work_day,
)
from hourbook.functions.hours import (
    convert_tick_columns_to_hours,
    subtotal,
    sum_subtotals,
    ticks,
    total,
)
from hourbook.operators.chains import resolve_roots, sum_descendant_weights
from hourbook.operators.ordered import along_groups, group_sum
from hourbook.operators.sizes import materialize_if_large
from hourbook.sources.tables import union_by_name

# 2**14 registers give a HyperLogLog (HLL) sketch a standard error of 0.8% in at most 16 KB.
_SKETCH_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
_PERCENTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}


def remarks_by_manager(audited: DataFrame) -> DataFrame:
    """Aggregate lines, mentors, minutes and share of the manager's lines by manager and remark."""
    remarks = audited.groupBy("regional_manager", "audit_remark").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("logged_by").alias("mentor_count"),
        total("duration_minutes").alias("total_minutes"),
    )
    return along_groups(
        materialize_if_large(remarks, "remark-counts"),
        ["regional_manager"],
        ["audit_remark"],
        manager_lines=group_sum(F.col("line_count")),
    ).selectExpr(*remarks.columns, "line_count / manager_lines AS line_share")


def hours_rollup(sheet: DataFrame) -> DataFrame:
    """Roll up lines, students and hours by billing state at `mentor`, `manager` and `all` grain."""
    billing_states = {
        "billable_ticks": is_billable(),
        "non_billable_ticks": is_non_billable(),
        "other_ticks": ~counts_for_pay().eqNullSafe(True),
    }
    student = F.when(is_student_line(), F.col("ps_number"))
    # Distinct counts are not additive, so compute every grain from these per-student subtotals.
    per_student = (
        sheet.withColumns({"student": student, "line_ticks": ticks()})
        .groupBy("regional_manager", "logged_by", "student")
        .agg(
            F.count("*").alias("line_count"),
            *(
                subtotal("line_ticks", condition).alias(name)
                for name, condition in billing_states.items()
            ),
        )
    )
    measures = [
        total("line_count").alias("line_count"),
        F.count_distinct("student").alias("student_count"),
        *(
            F.zeroifnull(sum_subtotals(F.col(name))).alias(name)
            for name in billing_states
        ),
    ]
    return convert_tick_columns_to_hours(
        _rollup_by_manager(per_student, "logged_by", "mentor", measures)
    )


def student_sketches(sheet: DataFrame) -> DataFrame:
    """Compute `line_count` and a mergeable HLL sketch of `students` per manager and week."""
    lines = sheet.filter(is_student_line()).withColumn(
        "week_start", week_start(work_day())
    )
    return (
        lines.filter("week_start IS NOT NULL")
        .groupBy("regional_manager", "week_start")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("ps_number", _SKETCH_BITS).alias("students"),
        )
    )


def students_served(sketches: DataFrame) -> DataFrame:
    """Estimate distinct students from HLL sketches at `week`, `manager` and `all` grain."""
    measures = [
        total("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("students")).alias("student_estimate"),
    ]
    return _rollup_by_manager(sketches, "week_start", "week", measures)


def duration_percentiles(sheet: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of positive line durations, in minutes, per manager."""
    quantiles = list(_PERCENTILES.values())
    estimates = F.percentile_approx("duration_minutes", quantiles, _PERCENTILE_ACCURACY)
    return (
        sheet.filter("duration_minutes > 0")
        .groupBy("regional_manager")
        .agg(
            F.count("*").alias("line_count"),
            *(estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)),
        )
    )


def reporting_lines(mentors: DataFrame) -> DataFrame:
    """Return each mentor's manager, top-level manager, hierarchy depth and a cycle flag."""
    return resolve_roots(_manager_links(mentors)).selectExpr(
        "node AS mentor",
        "parent AS manager",
        "top AS top_manager",
        "depth",
        "top IS NULL AS loops",
    )


def hours_under_each_manager(sheet: DataFrame, mentors: DataFrame) -> DataFrame:
    """Return each manager's direct report count, and headcount and hours for all levels below."""
    edges = _manager_links(mentors)
    logged_time = sheet.groupBy("logged_by").agg(subtotal(ticks())).toDF("node", "time")
    subtotal_exprs = (f"zeroifnull(time.{part}) AS {part}" for part in ("high", "low"))
    staff = edges.join(logged_time, "node", "left")
    weighted = staff.selectExpr("node", "parent", "1L AS staff", *subtotal_exprs)
    descendant_totals = sum_descendant_weights(
        weighted, ["staff", "high", "low"]
    ).selectExpr("node", "staff AS staff_count", "high + low AS total_ticks")
    direct_counts = (
        edges.filter("node != parent")
        .groupBy("parent")
        .count()
        .toDF("node", "direct_count")
    )
    return convert_tick_columns_to_hours(
        direct_counts.join(descendant_totals, "node").withColumnRenamed(
            "node", "manager"
        )
    )


def _manager_links(mentors: DataFrame) -> DataFrame:
    """Return one manager edge per mentor, choosing the first by name if several are listed."""
    valid_mentors = mentors.filter("mentor IS NOT NULL")
    return (
        valid_mentors.groupBy("mentor")
        .agg(F.min("regional_manager"))
        .toDF("node", "parent")
    )


def _rollup_by_manager(
    df: DataFrame, detail_column: str, detail_grain: str, measures: list[Column]
) -> DataFrame:
    """Aggregate by manager and `detail_column`, by manager, and overall, labeled by `grain`."""
    keys = ["regional_manager", detail_column]
    grain = F.when(F.grouping(detail_column) == 1, "manager").otherwise(detail_grain)
    grouped = df.groupingSets([keys, keys[:1]], *keys).agg(
        grain.alias("grain"), *measures
    )
    # Compute the grand total separately, since a rollup omits it when the input is empty.
    grand_total = df.agg(F.lit("all").alias("grain"), *measures)
    return union_by_name([grouped, grand_total]).select(
        "grain", *keys, *grand_total.columns[1:]
    )
