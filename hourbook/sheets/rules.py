"""Row-level audit rules as column expressions.

Expressions defined after `with_rule_inputs` read the helper columns it adds, so each input is
computed once per line. A condition that evaluates to null is treated as false.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook import wording
from hourbook.functions.dates import is_date_like
from hourbook.functions.entries import is_exempt, is_non_billable, is_student_line
from hourbook.functions.text import ascii_lower, contains_any, mentions
from hourbook.policy import Policy

KEPT = "kept"
STUDENT_TOTAL_FINDING = "student_total"
RULE_INPUT_COLUMNS = (
    "_label",
    "_exempt",
    "_profile",
    "_no_show",
    "_in_admin",
    "_base_category",
)


class Rule(NamedTuple):
    """An audit rule: its finding name, remark text and violation condition."""

    finding: str
    remark: str
    is_broken: Column


def screening_outcome(policy: Policy) -> Column:
    """Return the reason a line is dropped (`empty`, `no_label`, `timesheet`), or `kept`."""
    is_unlabelled = F.isnull("entry_label")
    return (
        F.when(is_unlabelled & (F.zeroifnull("duration_minutes") == 0), "empty")
        .when(is_exempt(policy), KEPT)
        .when(is_unlabelled, "no_label")
        .when(mentions("entry_label", wording.TIMESHEET_WORDS), "timesheet")
        .otherwise(KEPT)
    )


def counted_student(policy: Policy) -> Column:
    """Return the student id a kept line counts toward, or null for office work and exempt staff."""
    return F.when(is_student_line() & ~is_exempt(policy), F.col("ps_number"))


def with_rule_inputs(sheet: DataFrame, policy: Policy) -> DataFrame:
    """Add the columns in `RULE_INPUT_COLUMNS`. `_profile` is the line's final profile."""
    own_admin_profile = F.concat("logged_by", F.lit(f" - {wording.ADMIN_PROFILE}"))
    profile = F.when(F.col("_exempt"), own_admin_profile).otherwise(F.col("ps_number"))
    return (
        sheet.withColumns(
            {"_label": ascii_lower("entry_label"), "_exempt": is_exempt(policy)}
        )
        .withColumns(
            {
                "_profile": profile,
                "_no_show": _label_contains_any(wording.NO_SHOW_WORDS),
            }
        )
        .withColumns(
            {
                "_in_admin": mentions("_profile", wording.ADMIN_PROFILE_WORDS),
                "_base_category": _base_category(),
            }
        )
    )


def resolve_billable() -> Column:
    """Return the line's billing status.

    No-shows are never billable. Otherwise, any non-null value is billable unless it exactly
    matches the non-billable marker.
    """
    return F.when(F.col("_no_show") | is_non_billable(), wording.NON_BILLABLE).when(
        F.isnotnull("billable"), wording.BILLABLE
    )


def resolve_category() -> Column:
    """Refine the base category by label keywords, unless it is null, no-show or admin task."""
    base = F.col("_base_category")
    is_task = _label_equals(wording.TASK_LABEL) | _label_contains_any(
        wording.COMMUNICATION_WORDS
    )
    return (
        F.when(base.isNull() | base.isin(wording.NO_SHOW, wording.ADMIN_TASK), base)
        .when(is_task, wording.STUDENT_TASK)
        .when(
            _is_report() & ~_label_contains_any(wording.TASK_WORDS), wording.ADMIN_TASK
        )
        .when(_label_contains_any(wording.SESSION_WORDS), wording.STUDENT_SESSION)
        .when(
            _label_contains_any(wording.CHAT_WORDS) & (base != wording.STUDENT_SESSION),
            wording.CHAT,
        )
        .otherwise(base)
    )


def label_rules(policy: Policy) -> list[Rule]:
    """Return the rules that check label wording and profile. These take priority over all others."""
    in_admin = F.col("_in_admin")
    is_long = F.length(F.trim("entry_label")) > policy.no_show_label_limit
    return [
        Rule(
            "long_no_show_label",
            wording.LONG_LABEL_REMARK,
            (F.col("_base_category") == wording.NO_SHOW) & is_long,
        ),
        Rule(
            "missed_meeting_label",
            wording.MISSED_MEETING_REMARK,
            _label_equals(wording.MISSED_MEETING_LABEL),
        ),
        Rule(
            "report_outside_admin",
            wording.REPORT_OUTSIDE_ADMIN_REMARK,
            ~in_admin & _is_report(),
        ),
        Rule(
            "task_in_admin",
            wording.TASK_IN_ADMIN_REMARK,
            in_admin
            & _label_contains_any(wording.TASK_WORDS + wording.COMMUNICATION_WORDS),
        ),
        Rule(
            "no_response_minutes",
            wording.NO_RESPONSE_REMARK,
            _label_contains_any(wording.NO_RESPONSE_WORDS)
            & (F.col("duration_minutes") > 0),
        ),
    ]


def entry_rules(policy: Policy) -> list[Rule]:
    """Return the rules that check whether an entry is payable as logged, highest priority first."""
    no_show_limit = policy.no_show_minutes_limit
    by_mentor_in_admin = F.expr("logged_by IS NOT NULL AND NOT _exempt AND _in_admin")
    return [
        Rule(
            "long_no_show",
            wording.LONG_NO_SHOW_REMARK.format(minutes=no_show_limit),
            F.col("_no_show") & (F.col("duration_minutes") > no_show_limit),
        ),
        Rule(
            "student_id_in_admin",
            wording.TASK_IN_ADMIN_REMARK,
            by_mentor_in_admin & _label_contains_any(wording.STUDENT_ID_WORDS),
        ),
        Rule("blank_entry", wording.BLANK_ENTRY_REMARK, is_date_like("entry_label")),
        Rule(
            "dummy_entry",
            wording.DUMMY_ENTRY_REMARK,
            _label_contains_any(wording.DUMMY_WORDS),
        ),
        Rule(
            "other_month",
            wording.OTHER_MONTH_REMARK,
            _label_contains_any(policy.other_month_words),
        ),
        Rule(
            "am_pm",
            wording.AM_PM_REMARK,
            F.col("duration_hours") > policy.entry_hours_limit,
        ),
    ]


def disapproving_remarks(policy: Policy) -> tuple[str, ...]:
    """Return the remarks that reject a line for payment."""
    long_no_show = wording.LONG_NO_SHOW_REMARK.format(
        minutes=policy.no_show_minutes_limit
    )
    return long_no_show, wording.DUMMY_ENTRY_REMARK, wording.OTHER_MONTH_REMARK


def first_remark(rules: Sequence[Rule]) -> Column:
    """Return the remark of the first violated rule, or null if there is none."""
    return _first_violation(rules, [rule.remark for rule in rules])


def first_finding(rules: Sequence[Rule]) -> Column:
    """Return the finding name of the first violated rule, or null if there is none."""
    return _first_violation(rules, [rule.finding for rule in rules])


def entry_remark(rules: Sequence[Rule]) -> Column:
    """Return the first violated entry rule's remark, falling back to the existing `audit_remark`."""
    return F.coalesce(first_remark(rules), "audit_remark")


def resolve_by_priority(
    label_result: Column | str, total_result: str, entry_result: Column | str
) -> Column:
    """Return the first applicable result: label rules, then student total, then entry rules.

    Requires the `over_limit` and `entry_remark` columns. An AM/PM error takes priority over the
    student total, since it is the likely cause of the excess hours.
    """
    total_applies = F.col("over_limit") & ~F.col("entry_remark").eqNullSafe(
        wording.AM_PM_REMARK
    )
    return F.coalesce(label_result, F.when(total_applies, total_result), entry_result)


def _first_violation(rules: Sequence[Rule], values: Sequence[str]) -> Column:
    case_expr = F.when(rules[0].is_broken, values[0])
    for rule, value in zip(rules[1:], values[1:]):
        case_expr = case_expr.when(rule.is_broken, value)
    return case_expr


def _base_category() -> Column:
    is_absence = F.col("_no_show") | _label_equals(wording.MISSED_MEETING_LABEL)
    is_student_work = F.isnotnull("_label") & ~mentions("_profile", wording.ADMIN_WORDS)
    return (
        F.when(is_absence, wording.NO_SHOW)
        .when(is_student_work, wording.STUDENT_TASK)
        .otherwise(F.col("category"))
    )


def _is_report() -> Column:
    return _label_equals(wording.REPORT_LABEL) | _label_contains_any(
        wording.REPORT_WORDS
    )


def _label_contains_any(keywords: Sequence[str]) -> Column:
    return contains_any(F.col("_label"), keywords)


def _label_equals(label: str) -> Column:
    return F.col("_label") == label
