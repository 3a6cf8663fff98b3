"""Control totals: row counts and total hours at each stage of the close.

They show where name matching adds hours to the export and where screening removes them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.hours import ticks_to_hours, ticks, total_ticks
from hourbook.plans.close import ClosedMonth
from hourbook.policy import Policy
from hourbook.sheets import audit, flags, payroll, preparation, rules, students
from hourbook.sources import layouts
from hourbook.sources.scratch import materialize
from hourbook.sources.tables import union_by_name
from hourbook.sources.uploads import conform_to_layout

# The hours column to sum at each stage; the no-show report has none.
_HOURS_COLUMN_BY_STAGE = {
    "export": "duration_hours",
    "prepared": "duration_hours",
    "audited": "duration_hours",
    "mentor_day_flags": "total_hours",
    "no_show_counts": None,
    "mentor_payroll": "total_hours",
    "student_summary": "advising_hours",
}


def compute_close_totals(export: DataFrame, closed_month: ClosedMonth) -> DataFrame:
    """Compute control totals for the export and the sheets written by a close."""
    stage_dfs = {stage: sheet.read() for stage, sheet in closed_month._asdict().items()}
    return _union_stage_totals(
        {"export": preparation.clean_export(export), **stage_dfs}
    )


def compute_trial_close_totals(
    export: DataFrame,
    master: DataFrame,
    mentors: DataFrame,
    meetings: DataFrame,
    extra_hours: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Compute control totals for a dry run of the close, without writing its sheets.

    Remarks and categories do not affect totals, so only the audit's screening and billing run.
    """
    prepared = preparation.prepare(export, master, mentors)
    layout = layouts.SHEET.only(*layouts.SHEET_COLUMNS)
    conformed = conform_to_layout(prepared, layout)
    with_billing = audit.resolve_billing(conformed, policy)
    with_billing = with_billing.withColumn(
        "is_kept", rules.screening_outcome(policy) == rules.KEPT
    )
    entries = materialize(
        with_billing.drop("student_full_name", "category", "audit_remark"),
        "trial-close",
    )
    audited = entries.filter("is_kept")
    return _union_stage_totals(
        {
            "export": preparation.clean_export(export),
            "prepared": entries,
            "audited": audited,
            "mentor_day_flags": flags.mentor_day_flags(audited, mentors, policy),
            "no_show_counts": flags.no_show_counts(audited, policy),
            "mentor_payroll": payroll.mentor_payroll(
                audited, master, mentors, extra_hours, policy
            ),
            "student_summary": students.student_summary(audited, master, meetings),
        }
    )


def _union_stage_totals(stage_dfs: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(_aggregate_stage(stage, df) for stage, df in stage_dfs.items())


def _aggregate_stage(stage: str, df: DataFrame) -> DataFrame:
    hours_col = _HOURS_COLUMN_BY_STAGE[stage]
    total_hours = (
        ticks_to_hours(total_ticks(ticks(hours_col)))
        if hours_col
        else F.lit(None).cast("double")
    )
    return df.agg(
        F.lit(stage).alias("stage"),
        F.count("*").alias("row_count"),
        total_hours.alias("hours_sum"),
    )
