"""Timesheet audit: drop empty entries, resolve profile, billing and category, and assign remarks.

Only the student total depends on other lines. It is aggregated per student and only students over
the limit are joined back, so no single task holds all lines for a student or profile.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook import wording
from hourbook.functions.hours import ticks_to_hours, sum_ticks, ticks, ticks_in
from hourbook.operators.sizes import repartition_for_cores, materialize_if_large
from hourbook.operators.skew import lookup_join
from hourbook.policy import Policy
from hourbook.sheets import rules

# Columns added by `apply_line_rules` and used by `finalize_remarks` to select the final remark.
ASSESSMENT_COLUMNS = ("counted_student", "label_remark", "entry_remark")


def audit(sheet: DataFrame, policy: Policy) -> DataFrame:
    """Audit the lines that pass screening, returning the input columns and at most one remark each."""
    flagged = _flag_by_student_totals(
        sheet, apply_line_rules(repartition_for_cores(sheet), policy), policy
    )
    return _with_final_remark(flagged).select(sheet.columns)


def filter_auditable_lines(sheet: DataFrame, policy: Policy) -> DataFrame:
    """Return the lines that pass audit screening."""
    return sheet.filter(rules.screening_outcome(policy) == rules.KEPT)


def filter_counted_lines(sheet: DataFrame, policy: Policy) -> DataFrame:
    """Return lines that count toward a student's total, with that student as `counted_student`."""
    return _with_counted_student(sheet, policy).filter("counted_student IS NOT NULL")


def apply_line_rules(sheet: DataFrame, policy: Policy) -> DataFrame:
    """Apply the row-level rules to auditable lines and add the `ASSESSMENT_COLUMNS`."""
    resolved_columns = {
        **_billing_columns(),
        "category": rules.resolve_category(),
        "label_remark": rules.first_remark(rules.label_rules(policy)),
        "entry_remark": rules.entry_remark(rules.entry_rules(policy)),
    }
    return (
        _screen_with_rule_inputs(sheet, policy)
        .withColumns(resolved_columns)
        .drop(*rules.RULE_INPUT_COLUMNS)
    )


def student_totals(lines: DataFrame) -> DataFrame:
    """Sum the time of assessed or counted lines per `counted_student` as `student_ticks`."""
    totals = lines.groupBy("counted_student").agg(
        sum_ticks(ticks()).alias("student_ticks")
    )
    return totals.filter("counted_student IS NOT NULL")


def is_over_limit(ticks_column: str, policy: Policy) -> Column:
    """Return whether a student's total exceeds the limit; false if the total is null."""
    return F.zeroifnull(ticks_column) > ticks_in(policy.student_hours_limit)


def students_over_limit(totals: DataFrame, policy: Policy) -> DataFrame:
    """Return each `counted_student` whose total exceeds the limit."""
    return totals.filter(is_over_limit("student_ticks", policy)).select(
        "counted_student"
    )


def finalize_remarks(assessed: DataFrame, over_limit_students: DataFrame) -> DataFrame:
    """Assign the final remark to each assessed line, given the students over the limit."""
    return _with_final_remark(_flag_over_limit(assessed, over_limit_students))


def get_screening_outcomes(sheet: DataFrame, policy: Policy) -> DataFrame:
    """Return each line's screening outcome: kept, or the reason it is dropped."""
    return sheet.select("line_id", rules.screening_outcome(policy).alias("outcome"))


def resolve_billing(sheet: DataFrame, policy: Policy) -> DataFrame:
    """Resolve the profile and billing status of every line, without screening."""
    return (
        rules.with_rule_inputs(sheet, policy)
        .withColumns(_billing_columns())
        .drop(*rules.RULE_INPUT_COLUMNS)
    )


def categories(sheet: DataFrame, policy: Policy) -> DataFrame:
    """Return the resolved category of every line, without screening."""
    category = rules.resolve_category()
    return rules.with_rule_inputs(sheet, policy).select(
        "line_id", category.alias("category")
    )


def get_label_remarks(sheet: DataFrame, policy: Policy) -> DataFrame:
    """Return every line's remark from the label rules alone, without screening."""
    remark = rules.first_remark(rules.label_rules(policy))
    return rules.with_rule_inputs(sheet, policy).select(
        "line_id", remark.alias("remark")
    )


def get_entry_remarks(sheet: DataFrame, policy: Policy) -> DataFrame:
    """Return every line's remark from the entry rules alone, without screening."""
    remark = rules.entry_remark(rules.entry_rules(policy))
    return rules.with_rule_inputs(sheet, policy).select(
        "line_id", remark.alias("remark")
    )


def get_lines_with_student_totals(sheet: DataFrame, policy: Policy) -> DataFrame:
    """Join each student's total onto the lines that count toward it."""
    counted_lines = filter_counted_lines(sheet, policy)
    totals = materialize_if_large(student_totals(counted_lines), "student-totals")
    lines = counted_lines.select("line_id", "counted_student", "logged_by")
    line_keys = _unscreened_student_keys(sheet, policy)
    return lookup_join(lines, totals, ["counted_student"], left_keys=line_keys).select(
        "line_id",
        F.col("counted_student").alias("ps_number"),
        ticks_to_hours("student_ticks").alias("student_hours"),
        (is_over_limit("student_ticks", policy) & _has_logger()).alias("over_limit"),
    )


def findings(sheet: DataFrame, policy: Policy) -> DataFrame:
    """Return all rule violations per auditable line, flagging the one that sets its remark."""
    label_rules, entry_rules = rules.label_rules(policy), rules.entry_rules(policy)
    violation_columns = {
        rule.finding: rule.is_broken for rule in label_rules + entry_rules
    }
    evaluated = _screen_with_rule_inputs(
        repartition_for_cores(sheet), policy
    ).withColumns(violation_columns)
    # Point the rules at the computed columns so each predicate is evaluated only once.
    label_rules, entry_rules = (
        [rule._replace(is_broken=evaluated[rule.finding]) for rule in rule_set]
        for rule_set in (label_rules, entry_rules)
    )
    lines = evaluated.select(
        "line_id",
        "counted_student",
        "logged_by",
        *violation_columns,
        rules.first_finding(label_rules).alias("label_finding"),
        rules.first_finding(entry_rules).alias("entry_finding"),
        rules.entry_remark(entry_rules).alias("entry_remark"),
    )
    over_limit_finding = F.when(F.col("over_limit"), rules.STUDENT_TOTAL_FINDING)
    shown_finding = rules.resolve_by_priority(
        "label_finding", rules.STUDENT_TOTAL_FINDING, "entry_finding"
    )
    exploded_finding = F.explode(
        F.array(
            *(F.when(F.col(name), name) for name in violation_columns),
            over_limit_finding,
        )
    )
    return (
        _flag_by_student_totals(sheet, lines, policy)
        .withColumn("shown", shown_finding)
        .select("line_id", exploded_finding.alias("finding"), "shown")
        .filter("finding IS NOT NULL")
        .selectExpr("line_id", "finding", "finding <=> shown AS is_shown")
    )


def get_lines_with_finding(sheet: DataFrame, finding: str, policy: Policy) -> DataFrame:
    """Return auditable lines violating the given label or entry rule, even if it is not shown."""
    all_rules = rules.label_rules(policy) + rules.entry_rules(policy)
    [is_violated] = [rule.is_broken for rule in all_rules if rule.finding == finding]
    return (
        rules.with_rule_inputs(filter_auditable_lines(sheet, policy), policy)
        .filter(is_violated)
        .select(sheet.columns)
    )


def _billing_columns() -> dict[str, Column]:
    return {"ps_number": F.col("_profile"), "billable": rules.resolve_billable()}


def _with_counted_student(sheet: DataFrame, policy: Policy) -> DataFrame:
    return filter_auditable_lines(sheet, policy).withColumn(
        "counted_student", rules.counted_student(policy)
    )


def _screen_with_rule_inputs(sheet: DataFrame, policy: Policy) -> DataFrame:
    auditable_lines = rules.with_rule_inputs(
        _with_counted_student(sheet, policy), policy
    )
    # observe() acts as a whole-stage codegen boundary. Without it, the generated method exceeds
    # the JVM's 8,000-byte JIT compilation limit and runs at less than half the speed.
    return auditable_lines.observe(
        f"audit-{uuid.uuid4().hex}", F.count("*").alias("kept_lines")
    )


def _unscreened_student_keys(sheet: DataFrame, policy: Policy) -> DataFrame:
    """Select student join keys for hot key detection without reading entry labels."""
    return sheet.select(rules.counted_student(policy).alias("counted_student"))


def _flag_by_student_totals(
    sheet: DataFrame, lines: DataFrame, policy: Policy
) -> DataFrame:
    students = students_over_limit(
        student_totals(_with_counted_student(sheet, policy)), policy
    )
    return _flag_over_limit(lines, students, _unscreened_student_keys(sheet, policy))


def _flag_over_limit(
    lines: DataFrame, students: DataFrame, line_keys: DataFrame | None = None
) -> DataFrame:
    students = materialize_if_large(students, "students-over-limit").withColumn(
        "over_limit", F.lit(True)
    )
    flagged = lookup_join(lines, students, ["counted_student"], left_keys=line_keys)
    return flagged.withColumn("over_limit", F.isnotnull("over_limit") & _has_logger())


def _with_final_remark(flagged: DataFrame) -> DataFrame:
    remark = rules.resolve_by_priority(
        "label_remark", wording.STUDENT_TOTAL_REMARK, "entry_remark"
    )
    return flagged.withColumn("audit_remark", remark).drop("over_limit")


def _has_logger() -> Column:
    """Check that `logged_by` is set. Lines without it add to the total but have no owner to fix them."""
    return F.isnotnull("logged_by")
