"""The effects of corrections on line history, audit remarks and mentors' pay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.entries import counts_for_pay
from hourbook.functions.hours import (
    ticks_to_hours,
    cap_at_allowance,
    ticks,
    total_ticks,
)
from hourbook.operators.ordered import (
    along_groups,
    last_non_null,
    next_value,
    running_sum,
)
from hourbook.operators.sizes import repartition_for_cores, materialize_if_large
from hourbook.policy import Policy
from hourbook.records.corrections import CORRECTABLE_COLUMNS, net_corrections
from hourbook.sheets import audit
from hourbook.sheets.payroll import allowances
from hourbook.sources.scratch import materialize
from hourbook.sources.tables import union_by_name


def entry_history(sheet: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return every version of each corrected line with its validity interval (SCD Type 2).

    Version 0 is the original line. The history ends with the first withdrawal.
    """
    corrected_ids = materialize_if_large(
        corrections.select("line_id").distinct(), "corrected-lines"
    )
    originals = sheet.join(corrected_ids, "line_id", "left_semi").selectExpr(
        "line_id",
        *CORRECTABLE_COLUMNS,
        "false AS is_deleted",
        "received_at AS valid_from",
        "0 AS is_fix",
    )
    changes = corrections.distinct().withColumnRenamed("corrected_at", "valid_from")
    correction_flag = F.col("is_fix")
    withdrawal_flag = F.col("is_deleted").cast("int")
    versions = along_groups(
        materialize_if_large(
            union_by_name([originals, changes.withColumn("is_fix", F.lit(1))]),
            "line-events",
        ),
        ["line_id"],
        ["is_fix", "valid_from", "correction_id"],
        version_no=running_sum(correction_flag),
        originals=running_sum(1 - correction_flag),
        withdrawals=running_sum(withdrawal_flag),
        next_change=next_value(F.col("valid_from")),
        **{f"known_{name}": last_non_null(F.col(name)) for name in CORRECTABLE_COLUMNS},
    )
    has_original = F.col("originals") > 0
    no_prior_withdrawal = F.col("withdrawals") == withdrawal_flag
    return versions.filter(has_original & no_prior_withdrawal).selectExpr(
        "line_id",
        "int(version_no) AS version_no",
        "correction_id",
        "is_deleted",
        *(f"known_{name} AS {name}" for name in CORRECTABLE_COLUMNS),
        "valid_from",
        "IF(is_deleted, NULL, next_change) AS valid_to",
    )


def reaudit(sheet: DataFrame, corrections: DataFrame, policy: Policy) -> DataFrame:
    """Return lines that enter or leave the audit, or whose remark changes, after corrections.

    A correction can also affect remarks on a student's other lines by changing the student's total.
    Uncorrected lines are assessed once and reused for both audits.
    """
    assessed = audit.apply_line_rules(
        _before_and_after(repartition_for_cores(sheet), corrections), policy
    )
    required_columns = (
        "line_id",
        "in_before",
        "in_after",
        "logged_by",
        "duration_hours",
        *audit.ASSESSMENT_COLUMNS,
    )
    lines = materialize(assessed.select(*required_columns), "assessed-lines")
    audited = lines
    for snapshot in ("before", "after"):
        totals = audit.student_totals(lines.filter(f"in_{snapshot}"))
        audited = audit.finalize_remarks(
            audited, audit.students_over_limit(totals, policy)
        ).selectExpr(
            "* EXCEPT (audit_remark)",
            f"IF(in_{snapshot}, audit_remark, NULL) AS remark_{snapshot}",
        )

    has_changed = "in_before != in_after OR NOT remark_before <=> remark_after"
    comparison_columns = ("in_before", "in_after", "remark_before", "remark_after")
    agg_exprs = (F.max(name).alias(name) for name in comparison_columns)
    paired = audited.filter(has_changed).groupBy("line_id").agg(*agg_exprs)
    change_kind = (
        F.when(~F.col("in_after"), "removed")
        .when(~F.col("in_before"), "added")
        .when(F.isnull("remark_after"), "cleared")
        .when(F.isnull("remark_before"), "raised")
        .otherwise("changed")
    )
    return paired.filter(has_changed).select(
        "line_id", change_kind.alias("change_kind"), "remark_before", "remark_after"
    )


def payroll_adjustments(
    sheet: DataFrame, corrections: DataFrame, master: DataFrame, policy: Policy
) -> DataFrame:
    """Compute the change in payable hours for mentors whose hours were corrected after payroll."""
    payroll_lines = sheet.filter(F.isnotnull("logged_by") & counts_for_pay())
    net_changes = net_corrections(corrections).select(
        "line_id", "is_withdrawn", "new_duration_hours"
    )
    corrected_hours = F.expr(
        "IF(is_withdrawn, NULL, coalesce(new_duration_hours, duration_hours))"
    )
    changed_totals = (
        payroll_lines.join(
            materialize_if_large(net_changes, "net-corrections"), "line_id", "left"
        )
        .groupBy(payroll_lines["logged_by"].alias("mentor"))
        .agg(
            total_ticks(ticks()).alias("before"),
            total_ticks(ticks(corrected_hours)).alias("after"),
        )
        .filter("before != after")
    )
    before = F.col("before")
    after = F.col("after")
    allowed = F.col("allowed_ticks")
    return changed_totals.join(allowances(master, policy), "mentor", "left").select(
        "mentor",
        ticks_to_hours(before).alias("hours_before"),
        ticks_to_hours(after).alias("hours_after"),
        ticks_to_hours(allowed).alias("allowed_hours"),
        ticks_to_hours(
            cap_at_allowance(after, allowed) - cap_at_allowance(before, allowed)
        ).alias("payable_change"),
    )


def _before_and_after(sheet: DataFrame, corrections: DataFrame) -> DataFrame:
    """Flag lines as `in_before` and `in_after` corrections; updated lines get a row for each."""
    net_changes = materialize_if_large(net_corrections(corrections), "net-corrections")
    snapshot_flags = """inline(CASE
        WHEN is_withdrawn IS NULL THEN array((true, true))
        WHEN is_withdrawn THEN array((true, false))
        ELSE array((true, false), (false, true))
    END) AS (in_before, in_after)"""
    values = {
        name: F.expr(f"IF(in_before, {name}, coalesce(new_{name}, {name}))")
        for name in CORRECTABLE_COLUMNS
    }
    return (
        sheet.join(net_changes, "line_id", "left")
        .selectExpr("*", snapshot_flags)
        .withColumns(values)
    )
