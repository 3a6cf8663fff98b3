"""Tests for audit rules on handwritten lines, covering boundary values and remark precedence."""

from __future__ import annotations

import pytest

from hourbook import Policy
from hourbook.sheets import audit
from tests.support import sheet, collect_sorted_tuples

POLICY = Policy(exempt_loggers=("Hana Head",))
ADMIN_PROFILE = {"ps_number": "Administrative Profile"}
EXEMPT_LOGGER = {"logged_by": "Hana Head"}
OVER_STUDENT_LIMIT = {"duration_hours": 4.0}
OVER_ENTRY_LIMIT = {"duration_hours": 12.01}

LONG_LABEL_REMARK = "Please adjust the entry label as per SOP"
MISSED_MEETING_REMARK = "Rectify the entry label as per SOP"
REPORT_OUTSIDE_ADMIN_REMARK = "Reporting needs to be in Admin Profile"
TASK_IN_ADMIN_REMARK = "Student task booked in admin profile. Please rectify"
NO_RESPONSE_REMARK = "Rectify the minutes entered for no response"
STUDENT_TOTAL_REMARK = "Rectify the total time entered for this student"
LONG_NO_SHOW_REMARK = "No show > 20 min - Disapproved for payment"
BLANK_ENTRY_REMARK = "Blank entry - Please delete"
DUMMY_ENTRY_REMARK = "Dummy entry - Disapproved for payment"
OTHER_MONTH_REMARK = "Task pertaining to previous or next month will not be paid"
AM_PM_REMARK = "Please rectify the AM/PM Error"

REMARK_CASES = [
    ("essay", {}, None),
    ("essay", {"audit_remark": "checked"}, "checked"),
    ("no show - 15 ch  ", {}, None),
    ("no show - 16 chr", {}, LONG_LABEL_REMARK),
    ("did not turn up at all", {"category": "No Show"}, None),
    (
        "did not turn up at all",
        {"category": "No Show", "ps_number": None},
        LONG_LABEL_REMARK,
    ),
    ("Missed Meeting", {}, MISSED_MEETING_REMARK),
    ("missed meeting ", {}, None),
    ("MPR", {}, REPORT_OUTSIDE_ADMIN_REMARK),
    ("MPR", ADMIN_PROFILE, None),
    ("MPR", {"ps_number": None}, None),
    ("student comms", ADMIN_PROFILE, TASK_IN_ADMIN_REMARK),
    ("student task", EXEMPT_LOGGER, TASK_IN_ADMIN_REMARK),
    ("no response", {"duration_minutes": 0}, None),
    ("no response", {"duration_minutes": 1}, NO_RESPONSE_REMARK),
    ("essay", {"duration_hours": 3.5}, None),
    ("essay", {"duration_hours": 3.5001}, STUDENT_TOTAL_REMARK),
    ("essay", OVER_STUDENT_LIMIT | {"logged_by": None}, None),
    ("essay", OVER_STUDENT_LIMIT | EXEMPT_LOGGER, None),
    ("essay", OVER_STUDENT_LIMIT | ADMIN_PROFILE, None),
    ("NS1", {"duration_minutes": 20}, None),
    ("NS1", {"duration_minutes": 21}, LONG_NO_SHOW_REMARK),
    ("ps3 essay", ADMIN_PROFILE, TASK_IN_ADMIN_REMARK),
    ("ps3 essay", ADMIN_PROFILE | EXEMPT_LOGGER, None),
    ("ps3 essay", ADMIN_PROFILE | {"logged_by": None}, None),
    ("12:30", {}, BLANK_ENTRY_REMARK),
    ("(Date)", {}, DUMMY_ENTRY_REMARK),
    ("maybe", {}, OTHER_MONTH_REMARK),
    ("essay", ADMIN_PROFILE | {"duration_hours": 12.0}, None),
    ("essay", ADMIN_PROFILE | OVER_ENTRY_LIMIT, AM_PM_REMARK),
]
PRIORITY_CASES = [
    ("no show, see report", {}, LONG_LABEL_REMARK),
    ("missed meeting", OVER_STUDENT_LIMIT, MISSED_MEETING_REMARK),
    ("report no response", {}, REPORT_OUTSIDE_ADMIN_REMARK),
    ("student task no response", ADMIN_PROFILE, TASK_IN_ADMIN_REMARK),
    ("no response", OVER_ENTRY_LIMIT, NO_RESPONSE_REMARK),
    ("essay", OVER_ENTRY_LIMIT, AM_PM_REMARK),
    ("essay", OVER_STUDENT_LIMIT | {"audit_remark": AM_PM_REMARK}, AM_PM_REMARK),
    ("in may", OVER_ENTRY_LIMIT, STUDENT_TOTAL_REMARK),
    ("NS1", OVER_STUDENT_LIMIT | {"duration_minutes": 240}, STUDENT_TOTAL_REMARK),
    ("NS1 ps3", ADMIN_PROFILE | {"duration_minutes": 21}, LONG_NO_SHOW_REMARK),
    ("ps3 (date)", ADMIN_PROFILE, TASK_IN_ADMIN_REMARK),
    ("5", ADMIN_PROFILE | OVER_ENTRY_LIMIT, BLANK_ENTRY_REMARK),
    ("(date) may", {}, DUMMY_ENTRY_REMARK),
    (
        "in may",
        ADMIN_PROFILE | OVER_ENTRY_LIMIT | {"audit_remark": "checked"},
        OTHER_MONTH_REMARK,
    ),
]
CATEGORY_CASES = [
    ("essay", {"category": "No Show"}, "Student Task"),
    ("Sessions 1:1", {}, "No Show"),
    ("missed meeting", ADMIN_PROFILE, "No Show"),
    ("student comm session", {}, "Student Task"),
    ("session report", {}, "Administrative Task"),
    ("student task report 1-1", {}, "Student Session"),
    ("whatsapp 1 on 1", {}, "Student Session"),
    ("whatsapp", {}, "Whatsapp Communication"),
    ("whatsapp", ADMIN_PROFILE | {"category": "Student Session"}, "Student Session"),
    (
        "whatsapp",
        {"ps_number": "Administrative", "category": "other"},
        "Whatsapp Communication",
    ),
    (
        "1:1 meeting",
        ADMIN_PROFILE | {"category": "Administrative Task"},
        "Administrative Task",
    ),
    ("1:1 meeting", {"ps_number": None}, None),
    ("1:1 meeting", EXEMPT_LOGGER, None),
]
BILLING_CASES = [
    ("NS 3", {}, "Non Billable"),
    ("NS 3", {"billable": None}, "Non Billable"),
    ("missed meeting", {}, "Billable"),
    ("essay", {"billable": "Non Billable"}, "Non Billable"),
    ("essay", {"billable": "non billable"}, "Billable"),
    ("essay", {"billable": None}, None),
]
PROFILE_CASES = [
    ("essay", EXEMPT_LOGGER, "Hana Head - Administrative Profile"),
    ("essay", {"logged_by": "hana head", "ps_number": "PS0"}, "PS0"),
]


def make_sheet_from_cases(spark, cases):
    lines = [
        {"entry_label": label, "ps_number": f"PS{i}", **overrides}
        for i, (label, overrides, _) in enumerate(cases, 1)
    ]
    return sheet(spark, *lines)


def assert_outcomes(cases, result_df):
    actual = [
        (label, overrides, row[1])
        for (label, overrides, _), row in zip(cases, collect_sorted_tuples(result_df))
    ]
    assert actual == cases


@pytest.mark.parametrize(
    ("column", "cases"),
    [
        ("audit_remark", REMARK_CASES),
        ("audit_remark", PRIORITY_CASES),
        ("category", CATEGORY_CASES),
        ("billable", BILLING_CASES),
        ("ps_number", PROFILE_CASES),
    ],
)
def test_audit_sets_expected_column_values(spark, column, cases):
    audited_df = audit.audit(make_sheet_from_cases(spark, cases), POLICY)
    assert_outcomes(cases, audited_df.select("line_id", column))


def test_screening_outcomes(spark):
    cases = [
        (None, {"duration_minutes": 0}, "empty"),
        (None, EXEMPT_LOGGER | {"duration_minutes": None}, "empty"),
        (None, {"duration_minutes": -1}, "no_label"),
        (None, EXEMPT_LOGGER, "kept"),
        (" ", {"duration_minutes": 0}, "kept"),
        ("Timesheets", {"logged_by": None}, "timesheet"),
        ("Timesheets", EXEMPT_LOGGER, "kept"),
    ]
    assert_outcomes(
        cases, audit.get_screening_outcomes(make_sheet_from_cases(spark, cases), POLICY)
    )


def test_student_total_excludes_screened_out_and_exempt_lines(spark):
    lines_at_limit = [{"duration_hours": 0.1}] * 35
    excluded_lines = [
        OVER_STUDENT_LIMIT | {"entry_label": "timesheet"},
        OVER_STUDENT_LIMIT | EXEMPT_LOGGER,
    ]
    lines_df = sheet(spark, *lines_at_limit, *excluded_lines)
    assert audit.audit(lines_df, POLICY).filter("audit_remark IS NOT NULL").count() == 0
    lines_df = sheet(spark, *lines_at_limit, {"entry_label": "NS1", "logged_by": None})
    assert (
        audit.audit(lines_df, POLICY).filter("audit_remark IS NOT NULL").count() == 35
    )


def test_findings_include_lower_priority_violations(spark):
    lines_df = sheet(
        spark,
        OVER_ENTRY_LIMIT | {"entry_label": "report (date) may"},
        {"ps_number": "PS2"},
    )
    assert collect_sorted_tuples(audit.findings(lines_df, POLICY)) == [
        (1, "am_pm", False),
        (1, "dummy_entry", False),
        (1, "other_month", False),
        (1, "report_outside_admin", True),
        (1, "student_total", False),
    ]


def test_audit_uses_limits_and_month_from_policy(spark):
    policy = Policy(no_show_minutes_limit=5, student_hours_limit=5).for_month(2025, 10)
    cases = [
        ("NS1", {}, "No show > 5 min - Disapproved for payment"),
        ("in may", OVER_STUDENT_LIMIT, None),
        ("in November", {}, OTHER_MONTH_REMARK),
    ]
    audited_df = audit.audit(make_sheet_from_cases(spark, cases), policy)
    assert_outcomes(cases, audited_df.select("line_id", "audit_remark"))
