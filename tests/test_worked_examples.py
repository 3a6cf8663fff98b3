"""Query tests on small synthetic months, with expected results calculated independently of the SQL.

Each example covers values on both sides of its thresholds, plus a null key, a tie and a duplicate
row where applicable. Entry sheet rows are specified as overrides of a valid default row: Mia
Moss's billable 6 minutes (0.1 hours) for PS1 on 3 June, with Rae Reed as regional manager.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from hourbook.catalog import all_queries
from tests.support import at, sheet_lines, collect_sorted_tuples, write_data_folder

MIA = "Mia Moss"
RAE = "Rae Reed"
ADMIN = "Administrative Profile"
HEAD_OFFICE = [("Hana Head",)]

_COLUMN_ALIASES = {
    "by": "logged_by",
    "hours": "duration_hours",
    "minutes": "duration_minutes",
    "label": "entry_label",
    "student": "ps_number",
    "manager": "regional_manager",
    "on": "entry_date",
    "first": "student_first",
    "last": "student_last",
    "got": "received_at",
}
EXAMPLES = {}


def line(**fields) -> dict:
    """Build an entry sheet or export row. An integer `on` is treated as a day in June."""
    if isinstance(fields.get("on"), int):
        fields["on"] = june(fields["on"]).isoformat()
    row = {_COLUMN_ALIASES.get(key, key): value for key, value in fields.items()}
    return {"received_at": at(3), **row}


def june(day: int) -> date:
    return date(2025, 6, day)


def make_master_row(student_id, mentor=None, country=None, name=None) -> tuple:
    return student_id, name, country, mentor


def example(
    query: str, expected: list[tuple], *, where: str = "true", **tables: list
) -> None:
    tables["entry_sheet"] = sheet_lines(*tables.pop("sheet", []))
    EXAMPLES[query] = tables, where, expected


MIA_MASTER_ROWS = [
    make_master_row("PS1", MIA),
    make_master_row("PS1", MIA),
    make_master_row("PS2", MIA),
    make_master_row(None, MIA),
]

example(
    "payroll_net_of_disapproved",
    [
        ("Bo", 3.0, 0.0, 3.0, 2.5, 2.5),
        ("Cy", 0.0, 0.0, 0.0, None, None),
        (MIA, 4.5, 3.0, 1.5, 5.0, 1.5),
    ],
    sheet=[
        line(label="no show", minutes=20, hours=0.5),
        *[line(label="no show", minutes=21, hours=1.0)] * 2,
        line(label="notes from May", student="PS2", hours=1.0),
        line(label="May report", student="PS2", hours=1.0),
        line(label="timesheet", hours=9.0),
        line(billable=None, student="PS3", hours=2.0),
        line(by=None, student="PS3"),
        line(by="Bo", student="PS4", hours=3.0),
        line(by="Cy", hours=None),
    ],
    student_master=[*MIA_MASTER_ROWS, make_master_row("PS4", "Bo")],
)
example(
    "payroll_adjustments",
    [("Bo", 1.0, 0.0, None, None), (MIA, 4.0, 6.0, 5.0, 1.0)],
    sheet=[
        *[line(hours=2.0)] * 2,
        line(by="Bo", hours=1.0),
        line(by="Cy"),
        line(by=None),
    ],
    entry_corrections=[
        (1, 1, False, None, None, 9.0, at(20)),
        *[(2, 1, False, None, None, 4.0, at(20))] * 2,
        (3, 1, False, "new label", None, None, at(21)),
        (4, 3, True, None, None, None, at(20)),
        (5, 3, False, None, None, 7.0, at(21)),
        (6, 4, False, None, None, 0.10004, at(20)),
        (7, 5, True, None, None, None, at(20)),
        (8, 99, False, None, None, 1.0, at(20)),
    ],
    student_master=MIA_MASTER_ROWS,
)
example(
    "extra_hours_cover",
    [
        ("Bo", 2.5, 2.5, 1.0, 0.0, 0.0, 0.0, 1.0),
        ("Cy", 1.0, 0.0, -2.0, 1.0, 0.0, 1.0, 0.0),
        ("Di", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        (MIA, 8.0, 5.0, 2.0, 3.0, 2.0, 1.0, 0.0),
    ],
    sheet=[
        *[line(hours=4.0)] * 2,
        line(billable="Yes", hours=9.0),
        line(by="Bo", hours=2.5),
        line(by="Cy", billable="Non Billable", hours=1.0),
        line(by=None),
    ],
    student_master=[*MIA_MASTER_ROWS, make_master_row("PS3", "Bo")],
    extra_hours=[
        (MIA, 1.0),
        (MIA, 1.0),
        ("Bo", 1.0),
        ("Cy", -2.0),
        ("Di", None),
        (None, 5.0),
    ],
)
example(
    "payable_hours_by_country",
    [(None, 2, 2, 2.5), ("Alba", 2, 2, 3.5)],
    sheet=[*[line(hours=4.0)] * 2, line(by="Bo", hours=1.0), line(by="Unlisted")],
    student_master=[
        make_master_row("PS1", MIA, "Zed"),
        make_master_row("PS1", "Bo", "Alba"),
        *[make_master_row("PS2", MIA)] * 2,
        make_master_row("PS3", "Idle"),
        make_master_row("PS4", None, "Zed"),
    ],
)
example(
    "multiplied_hours",
    [(None, 1, 1.0, 2, 2.0), ("mia moss", 3, 1.25, 15, 6.75)],
    timesheet_export=[
        *[line(first="Ada", last="Ash", by="mia moss", hours="0.5")] * 2,
        line(first="Nobody", last="Known", by="mia moss", hours="0.25"),
        line(first="Ada", last="Ash", hours="1"),
        line(first="Bo", last="Birch", by="Cy", hours="1"),
    ],
    student_master=[("PS1", "Ada Ash"), ("PS2", " ada ash"), ("PS3", "Bo Birch")],
    mentors=[(MIA,), (MIA,), ("MIA MOSS",), ("Mia Moss ",), ("Cy",)],
)
example(
    "repeated_payroll_rows",
    [("Cy", 2, None, None), (MIA, 4, 3.0, 9.0)],
    sheet=[
        *(
            line(by=by, manager=manager, hours=1.5)
            for by in (MIA, "Cy", None)
            for manager in (RAE, None)
        ),
        *[line(by="Bo")] * 2,
    ],
    student_master=MIA_MASTER_ROWS,
    mentors=[
        (MIA, RAE, "Part Time"),
        (MIA, RAE, "Full Time"),
        *[("Bo", RAE, "Part Time")] * 2,
    ],
)
example(
    "mentor_pay_statements",
    [
        (1, MIA, 5, None, 0.0, 4.0, 5.0, 0.0, 0.0),
        (2, MIA, 2, june(3), 2.0, 5.0, 5.0, 2.0, 0.0),
        (3, MIA, 3, june(3), 2.0, 7.0, 5.0, 0.0, 2.0),
        (4, MIA, 1, june(2), 3.0, 3.0, 5.0, 3.0, 0.0),
        (5, MIA, 4, june(4), -3.0, 4.0, 5.0, -1.0, -2.0),
        (6, "Bo", 1, june(3), 0.1, 0.1, None, None, None),
    ],
    sheet=[
        line(on="tbc", hours=None),
        *[line(hours=2.0)] * 2,
        line(on=2, hours=3.0),
        line(on=4, hours=-3.0),
        line(by="Bo"),
        line(by=None),
        line(billable="Yes"),
    ],
    student_master=MIA_MASTER_ROWS,
)
example(
    "limit_what_if",
    [
        ("absences", 50, 1.0, 1, 1, 1.0),
        ("absences", 100, 2.0, 1, 0, 0.0),
        ("allowance", 50, 1.25, 1, 1, 5.5),
        ("allowance", 100, 2.5, 1, 1, 3.0),
        ("day_hours", 50, 4.0, 1, 1, 4.0),
        ("day_hours", 100, 8.0, 1, 0, 0.0),
        ("entry_hours", 50, 6.0, 3, 1, 1.0),
        ("entry_hours", 100, 12.0, 3, 0, 0.0),
        ("no_show_minutes", 50, 10.0, 2, 2, 22.0),
        ("no_show_minutes", 100, 20.0, 2, 2, 2.0),
        ("student_hours", 50, 1.75, 2, 1, 5.25),
        ("student_hours", 100, 3.5, 2, 1, 3.5),
    ],
    where="limit_percent IN (50, 100)",
    sheet=[
        *[line(label="NS1", minutes=21, hours=0.5)] * 2,
        line(student="PS2", hours=7.0),
        line(student="PS3", hours=None),
        line(label="timesheet", by=None, hours=99.0),
    ],
    student_master=MIA_MASTER_ROWS,
    mentors=[(MIA, RAE, "Part Time")] * 2,
)
example(
    "top_overruns_per_manager",
    [
        ("Max", 1, "Bo", 2.0),
        (RAE, 1, "Bo", 2.0),
        (RAE, 2, "Cy", 1.0),
        (RAE, 3, "Di", 1.0),
    ],
    sheet=[
        line(hours=5.0),
        *(line(by=by, hours=1.0) for by in ("Bo", "Bo", "Ed", "Di", "Cy")),
    ],
    student_master=MIA_MASTER_ROWS,
    mentors=[
        *((name, RAE) for name in ("Bo", "Bo", "Cy", "Di", "Ed")),
        *[("Bo", "Max"), (MIA, "Max"), ("Ed", None)],
    ],
)
example(
    "caseload_changes",
    [("Bo", 0, 3, 1, 2, 0, 0, 7.5), (MIA, 3, 1, 0, 0, 1, 1, -5.0)],
    student_master_prior=[
        *MIA_MASTER_ROWS,
        make_master_row("PS3", MIA),
        make_master_row("PS4"),
    ],
    student_master=[
        make_master_row("PS1", MIA),
        *(make_master_row(f"PS{n}", "Bo") for n in (2, 4, 5, 5)),
    ],
)
example(
    "idle_mentors",
    [("Cy", 1, 2.5, 0, False), (MIA, 2, 5.0, 2, True)],
    sheet=[line(by=" mia moss"), line(by="Bo"), line(by=None)],
    student_master=[
        *MIA_MASTER_ROWS,
        make_master_row("PS3", "Bo"),
        make_master_row("PS4", "Cy"),
        make_master_row(None, "Di"),
    ],
    meeting_reports=[("PS1", MIA, None, None, at(3))] * 2,
)
example(
    "category_minutes_by_mentor",
    [(None, 0, 0, 0, 0, 0, 0), (MIA, 2, -2, 4, 8, 16, 32)],
    sheet=[
        *[line(label="1:1", minutes=1)] * 2,
        line(minutes=-2),
        line(label="WhatsApp", minutes=4),
        line(label="MPR", minutes=8),
        line(label="no show", minutes=16),
        line(student=ADMIN, minutes=32),
        line(label="timesheet", minutes=64),
        line(by=None, minutes=None),
    ],
)
example(
    "rolling_week_workload",
    [
        (MIA, date(2025, 5, 31), 12, 12, 1),
        (MIA, june(6), 0, 12, 2),
        (MIA, june(7), 100, 100, 2),
    ],
    sheet=[
        *[line(on="2025-05-31")] * 2,
        line(on=6, minutes=None),
        line(on=7, minutes=100),
        line(on="03/06/2025"),
        *(line(by=by) for by in ("Hana Head", "Bo", None)),
    ],
    mentors=[
        *((name, RAE, "Part Time") for name in (MIA, MIA, "Hana Head")),
        ("Bo", RAE, "part time"),
    ],
    exempt_loggers=HEAD_OFFICE,
)
example(
    "late_logging",
    [(MIA, 6, 2, 1, 4.5, 8)],
    timesheet_export=[
        *(
            line(by=f" {MIA}", on=10, got=at(day, 23))
            for day in (9, 10, 12, 17, 18, 18)
        ),
        line(by=MIA, on="2025-06-31"),
        line(on=3),
    ],
)
example(
    "audit_remarks_by_manager",
    [
        (None, "seen", 1, 0, 0, 1.0),
        (RAE, None, 1, 1, 6, 0.25),
        (RAE, "Blank entry - Please delete", 3, 2, 18, 0.75),
    ],
    sheet=[
        line(),
        *(line(label="12:30", by=by) for by in (MIA, MIA, "Bo")),
        line(label="timesheet"),
        line(manager=None, by=None, minutes=None, audit_remark="seen"),
    ],
)
example(
    "manager_hours_rollup",
    [
        ("all", None, None, 6, 2, 3.5001, 0.2, 1.0),
        ("manager", None, None, 1, 1, 0.0, 0.0, 1.0),
        ("manager", RAE, None, 5, 2, 3.5001, 0.2, 0.0),
        ("mentor", None, None, 1, 1, 0.0, 0.0, 1.0),
        ("mentor", RAE, "Bo", 2, 1, 0.0, 0.2, 0.0),
        ("mentor", RAE, MIA, 3, 2, 3.5001, 0.0, 0.0),
    ],
    sheet=[
        line(hours=1e13),
        line(hours=3.5001),
        line(hours=-1e13, student="PS2"),
        *[line(by="Bo", billable="Non Billable")] * 2,
        line(by=None, manager=None, billable=None, hours=1.0),
    ],
)
example(
    "mentor_payroll",
    [
        (MIA, None, manager, 2, 5.0, "", 3.5001, 0.0, 3.5001, 3.5001, 0.0, "", "")
        for manager in (None, RAE)
    ],
    sheet=[line(hours=1e13), line(hours=3.5001), line(hours=-1e13, manager=None)],
    student_master=MIA_MASTER_ROWS,
)

STAFF = [
    ("a", "b"),
    ("a", "z"),
    ("b", "top"),
    ("b", "top"),
    ("solo", None),
    (None, "top"),
]
STAFF += [("in", "x"), ("x", "y"), ("y", "x")]
example(
    "reporting_lines",
    [
        ("a", "b", "top", 2, False),
        ("b", "top", "top", 1, False),
        ("in", "x", None, None, True),
        ("solo", None, "solo", 0, False),
        ("x", "y", None, None, True),
        ("y", "x", None, None, True),
    ],
    mentors=STAFF,
)
example(
    "hours_under_each_manager",
    [("b", 1, 1, 2.0), ("top", 1, 2, 2.0), ("x", 2, 2, 20.0), ("y", 1, 2, 12.0)],
    sheet=[
        line(by=by, hours=hours)
        for by, hours in zip(
            ["a", "a", "in", "x", "y", None], [1.0, 1.0, 4.0, 8.0, 16.0, 32.0]
        )
    ],
    mentors=STAFF,
)
example(
    "country_advising_summary",
    [(None, 1, 0, 0, 0.0, 0.0), ("Alba", 2, 1, 1, 7.5, 3.75)],
    sheet=[line(hours=3.5), *[line(student="PS2", hours=2.0)] * 2, line(student=None)],
    student_master=[
        make_master_row("PS1", country="Zed"),
        *(
            make_master_row(student, country="Alba")
            for student in ("PS1", "PS2", "PS2", None)
        ),
        make_master_row("PS3"),
    ],
    meeting_reports=[("PS1", MIA, None, None, at(3))] * 2,
)
example(
    "students_without_contact",
    [("PS1", "Bo", june(16), 14), ("PS4", None, None, None)],
    sheet=[
        line(on=16),
        line(on="2025-07-01"),
        *(
            line(on=20, label=label)
            for label in ("NS 2", "Missed meeting", "no response yet")
        ),
        line(student="PS2", on=17, label=None),
    ],
    student_master=[
        *MIA_MASTER_ROWS,
        make_master_row("PS1", "Bo"),
        make_master_row("PS3"),
        make_master_row("PS4"),
    ],
    meeting_reports=[
        ("PS3", MIA, None, "2025-06-30", at(3)),
        ("PS4", MIA, None, "soon", at(3)),
    ],
)
example(
    "entries_outside_caseload",
    [
        ("Bo", "PS1", "other_mentor", 2, 12),
        ("Bo", "PS3", "unassigned", 1, 6),
        ("Bo", "PS8", "former_mentor", 1, 6),
        ("Bo", "PS9", "unknown_student", 1, 6),
    ],
    sheet=[
        *(
            line(by="Bo", student=student)
            for student in ("PS1", "PS1", "PS3", "PS8", "PS9", ADMIN, None)
        ),
        *(line(by=by) for by in (MIA, "Hana Head", None)),
    ],
    student_master=[*MIA_MASTER_ROWS, make_master_row("PS1"), make_master_row("PS3")],
    student_master_prior=[make_master_row("PS8", "Bo")] * 2,
    exempt_loggers=HEAD_OFFICE,
)
example(
    "double_billed_student_days",
    [("PS1", june(3), 2, "bo; mia moss", 3, 13)],
    sheet=[
        *[line()] * 2,
        line(by="Bo", on="2025-06-03 00:00:00", minutes=1),
        line(by="Cy", minutes=0),
        line(by="Di", billable="Non Billable"),
        *(line(on=4, by=by) for by in (MIA, " MIA MOSS", None)),
        *(line(student=ADMIN, by=by) for by in (MIA, "Bo")),
    ],
)
example(
    "student_limit_crossing",
    [("PS1", 3, june(3), 4.0, 1, 1.0)],
    sheet=[
        line(on=None, hours=-3.0),
        *[line(hours=0.5)] * 2,
        line(on=2, hours=3.0, by=None),
        line(student="PS2", hours=3.5),
        line(student="PS2", label="timesheet"),
        line(student="PS2", by="Hana Head"),
        line(student=None, hours=9.0),
    ],
    exempt_loggers=HEAD_OFFICE,
)

SESSIONS = [*[line(label="1:1")] * 2, line(label="Session", on=4, minutes=None)]
SESSIONS += [line(label="session NS1", on=5), line(label="1:1", student=None)]
REPORTS = [("PS1", MIA, "Lee", f"2025-06-0{day}", at(6)) for day in (3, 3, 3, 5)]
REPORTS += [(None, None, None, "2025-06-03", at(6))]
example(
    "session_report_reconciliation",
    [
        ("PS1", june(3), 2, 3, 12, "both"),
        ("PS1", june(4), 1, 0, 0, "unreported"),
        ("PS1", june(5), 0, 1, 0, "unlogged"),
    ],
    sheet=SESSIONS,
    meeting_reports=REPORTS,
)
example(
    "team_leader_coverage",
    [(None, 1, 0, 0, 0, 0.0), ("Lee", 4, 1, 1, 3, 0.75)],
    sheet=SESSIONS,
    meeting_reports=REPORTS,
)
example(
    "stream_session_report_match",
    [(1, "PS1", june(3), "Lee", at(3), at(6))] * 3,
    sheet=[line(label="1:1"), line(label="1:1", got=at(3, 11, 59, 59)), *SESSIONS[2:]],
    meeting_reports=REPORTS,
)

ATTENDANCE = [
    line(label="no show", on=1),
    line(label="essay", on=2),
    line(label="Missed Meeting", on=3),
    line(label="1:1", on=3),
    line(label="NS1", on=3),
    *[line(label="1 on 1", on=5)] * 2,
    line(label="NS2", on=9),
    line(label="NS3", on=None),
    *[line(label="no show", student=None)] * 2,
]
example("no_show_streaks", [("PS1", 1, june(1), june(3), 2)], sheet=ATTENDANCE)
example(
    "no_show_follow_up",
    [
        (1, "PS1", june(1), 4, 2),
        (3, "PS1", june(3), 6, 2),
        (5, "PS1", june(3), 6, 2),
        (8, "PS1", june(9), None, None),
    ],
    sheet=ATTENDANCE,
)
example(
    "stream_no_show_alerts",
    [("PS1", 6, 3, at(3))],
    sheet=[
        *ATTENDANCE,
        line(label="NS1", got=at(2)),
        *[line(label="NS1", student="PS2")] * 2,
    ],
)
example(
    "upload_profile",
    [
        ("extra_hours", "mentor", 7, 2, 3, 4),
        ("extra_hours", "requested_hours", 7, 4, 0, 2),
        ("mentors", "mentor", 0, 0, 0, 0),
        ("student_master", "mentor", 0, 0, 0, 0),
    ],
    where="column_name IN ('mentor', 'requested_hours')",
    extra_hours=[
        ("Bo", 1.0),
        ("Bo", 1.0),
        (" NA", 2.0),
        ("Bo\t",),
        ("Bo\xa0",),
        ("NA",),
        (None,),
    ],
)

VALID_ENTRY = ("Ada", "Ash", None, " 2025-06-03", " 30", ".5", None, MIA, at(3))
INVALID_ENTRY = (" ", "Ash", None, "2025-06-31", "-5", "0,5", None, None, at(3))
ALL_REJECTION_REASONS = "no_student,no_logger,bad_date,bad_minutes,bad_hours"
example(
    "validate_export",
    [(*INVALID_ENTRY, ALL_REJECTION_REASONS)] * 2,
    timesheet_export=[VALID_ENTRY, INVALID_ENTRY, INVALID_ENTRY],
)
example(
    "coerced_durations",
    [
        ("duration_hours", "1e3", 1000.0, 1),
        ("duration_hours", "one", 0.0, 1),
        ("duration_minutes", "12.7", 12.0, 2),
        ("duration_minutes", "1e3", 1.0, 1),
        ("duration_minutes", "one", 0.0, 1),
    ],
    timesheet_export=[
        line(minutes=text, hours=text)
        for text in ("-5", "12.7", " 12.7", "1e3", "one", "NA", None)
    ],
)
example(
    "unmatched_students",
    [(None, 1, 0, at(3), at(3)), ("Åsa ash", 3, 2, at(2), at(9))],
    timesheet_export=[
        line(first="Åsa", last="ASH", by="Bo", got=at(9)),
        line(first=" Åsa", last="Ash", by=" Bo", got=at(2)),
        line(first="Åsa", last="Ash", by="bo"),
        line(first="ADA", last="Ash"),
        line(first="Additional", last="Hours"),
        line(first="Ada"),
    ],
    student_master=[(None, " ada ash"), ("PS2", "åsa ash"), ("PS3", None)],
)
example(
    "resolve_namesakes",
    [
        ("ada ash", None, 1, 3, None, "unresolved"),
        ("ada ash", "bo", 2, 3, "PS3", "caseload"),
        ("ada ash", "cy", 1, 3, "PS2", "prior_list"),
        ("ada ash", "di", 1, 3, None, "unresolved"),
        ("eve elm", "bo", 1, 2, "PS5", "prior_list"),
    ],
    timesheet_export=[
        *(
            line(first="Ada", last="Ash", by=by)
            for by in ("Bo", " bo", "Cy", "Di", None)
        ),
        line(first="Eve", last="Elm", by="Bo"),
        line(first="Only", last="One", by="Bo"),
    ],
    student_master=[
        *(
            make_master_row(student, "Cy", name="Ada Ash")
            for student in ("PS1", "PS2", "PS2", None)
        ),
        make_master_row("PS3", name="ADA ASH "),
        make_master_row("PS3", "BO", name="Another Name"),
        *(make_master_row(student, name="Eve Elm") for student in ("PS4", "PS5")),
        *[make_master_row("PS6", name="Only One")] * 2,
    ],
    student_master_prior=[
        ("PS2", "ada ash"),
        ("PS3", "Ada Ash"),
        ("PS4", "Eva"),
        ("PS5", "Eve Elm"),
    ],
)
example(
    "rebook_admin_lines",
    [
        (1, MIA, "rebooked", "PS20", 3.0, 4.0, True),
        (2, MIA, "rebooked", "PS20", 3.0, 4.0, True),
        (3, MIA, "rebooked", "PS30", 0.0, 3.5, False),
        (4, MIA, "ambiguous", None, None, None, None),
        (5, MIA, "unknown", None, None, None, None),
    ],
    sheet=[
        *[line(student=ADMIN, label="ps20, PS20 and PS299", hours=0.5)] * 2,
        line(student=ADMIN, label="for PS30", hours=3.5),
        line(student=ADMIN, label="PS20+PS30"),
        line(student=ADMIN, label="PS200"),
        *(line(student=ADMIN, label="PS20", by=by) for by in ("Hana Head", None)),
        line(student="PS20", label="PS20", hours=3.0),
    ],
    student_master=[
        make_master_row("PS20"),
        make_master_row("PS20"),
        make_master_row("PS30"),
        make_master_row(None),
    ],
    exempt_loggers=HEAD_OFFICE,
)
example(
    "logger_match_report",
    [
        ("Bo", "exact", 2, 2),
        ("Cy", "padded", 1, 1),
        ("bO", "case_only", 3, 1),
        ("Éva", "unknown", 0, 1),
    ],
    timesheet_export=[line(by=by) for by in ("Bo", " Bo", "bO", "Cy", "Éva", None)],
    mentors=[("Bo",), ("Bo",), ("BO",), ("cy ",), ("éva",), (None,)],
)
example(
    "roster_fanout",
    [("mentor", "bo", 2, 1, 3, 3), ("student", "ada ash", 3, 2, 2, 4)],
    timesheet_export=[
        *[line(first="Ada", last="Ash", by="Bo")] * 2,
        line(by=" BO"),
        line(by="Cy"),
    ],
    student_master=[
        ("PS1", "Ada Ash"),
        ("PS2", " ada ash"),
        (None, "Ada Ash"),
        *[("PS3", None)] * 2,
    ],
    mentors=[("Bo", RAE), ("bo", RAE), ("Cy", RAE), ("Cy ", RAE), *[("Idle", RAE)] * 2],
)
example(
    "student_identity_clusters",
    [
        ("PS1", "PS1", 3),
        ("PS2", "PS1", 3),
        ("PS3", "PS1", 3),
        ("PS4", "PS4", 1),
        ("PS5", "PS5", 1),
    ],
    student_master=[
        ("PS3", "Ada"),
        ("PS2", " ADA"),
        ("PS4", " "),
        ("PS5", " "),
        (None, "Ada"),
    ],
    student_master_prior=[
        ("PS2", "Bo"),
        ("PS1", "bo"),
        ("PS1", "bo"),
        ("PS4", None),
        ("PS5", None),
    ],
)
example(
    "duplicate_entries",
    [(1, 2, 3, MIA, 6), (3, 2, 3, MIA, 6), (7, 6, 2, None, None)],
    sheet=[
        line(got=at(4)),
        line(label=" Essay Feedback"),
        line(hours=9.0),
        line(minutes=7),
        line(on="2025-06-03 00:00:00"),
        *[line(by=None, minutes=None)] * 2,
    ],
)
example(
    "duration_mismatches",
    [
        (3, 29, 0.5001, 1.006, "hours_high"),
        (4, 32, 0.5, -2.0, "hours_low"),
        (5, None, 0.5, None, "no_minutes"),
        (6, 30, None, None, "no_hours"),
    ],
    sheet=[
        *(line(minutes=minutes, hours=0.5) for minutes in (29, 31)),
        line(minutes=29, hours=0.5001),
        *(line(minutes=minutes, hours=0.5) for minutes in (32, None)),
        *(line(minutes=minutes, hours=None) for minutes in (30, None)),
    ],
)
example(
    "duration_outliers",
    [(20, "essay feedback", 51, 10, 20)],
    sheet=[
        *(
            line(minutes=minutes)
            for minutes in [10] * 5 + [15] * 9 + [20] * 4 + [50, 51, 0]
        ),
        *(line(label="call", minutes=minutes) for minutes in [1] * 18 + [999]),
        *(line(label=None, minutes=minutes) for minutes in [1] * 20 + [999]),
    ],
)
example(
    "frequent_labels",
    [("call", 5, 1_000), ("essay", 992, 1_000)],
    timesheet_export=[
        line(label=label)
        for label in [" Essay"] * 992 + ["call"] * 5 + ["rare"] * 3 + [" ", None]
    ],
)
example(
    "date_like_labels",
    [("2025-02-31", 1), ("24:00", 2), ("5373484.4", 1), ("NOW", 1)],
    sheet=[
        line(label=label)
        for label in "24:00 24:00 25:00 2025-02-31 2025-6-1 5373484.4 5373484.5 -1 NOW NA".split()
    ],
)
example(
    "pay_month_check",
    [
        (2, MIA, 6, "within", "fragment"),
        (3, MIA, 6, "before", "word"),
        (4, MIA, 6, "after", "none"),
        (5, None, 6, "undated", "none"),
    ],
    sheet=[
        line(on=1),
        line(on=30, label="maybe"),
        line(on="2025-05-31", label="dismay in MAY"),
        line(on="2025-07-01"),
        line(on="2025-06-31", label=None, by=None),
    ],
)
example(
    "false_no_shows",
    [("piano show", 1, 0, 0.0), ("sessions 1:1", 5, 2, 2.2)],
    sheet=[
        *[line(label="Sessions 1:1")] * 2,
        line(label=" sessions 1:1", by="Bo", billable="Yes", hours=2.0),
        *(
            line(label="Sessions 1:1", billable=status)
            for status in ("Non Billable", None)
        ),
        line(label="piano show", by=None, hours=None),
        *(
            line(label=label)
            for label in ("Student no showed", "2 no shows", "Sessions 1:1 (NS2)")
        ),
        line(label="timesheet options 1"),
    ],
)
example(
    "category_agreement",
    [("No Show", "No Show", 1, 0), ("Student Session", "Student Task", 2, 12)],
    sheet=[
        *[line(category="Student Session")] * 2,
        line(category="No Show", label="NS1", minutes=None),
        line(category="No Show", label="timesheet"),
        line(category="no show"),
        line(),
    ],
)
example(
    "entry_history",
    [
        (1, 0, None, False, "essay feedback", 6, 0.1, at(3), at(20)),
        (1, 1, 7, False, "call", 6, 0.1, at(20), at(20)),
        (1, 2, 8, False, "call", 30, 0.1, at(20), at(21)),
        (1, 3, 2, True, "call", 30, 0.1, at(21), None),
    ],
    sheet=[line(), line()],
    entry_corrections=[
        *[(8, 1, False, None, 30, None, at(20))] * 2,
        (7, 1, False, "call", None, None, at(20)),
        (2, 1, True, None, None, None, at(21)),
        (9, 1, False, "too late", None, None, at(22)),
        (1, 99, False, "no such line", None, None, at(20)),
    ],
)
example(
    "merge_student_master",
    [
        ("PS1", "Ada", "Alba", MIA, "unchanged"),
        ("PS2", "BO", None, None, "updated"),
        ("PS3", "Cy", None, None, "retired"),
        ("PS4", "Di", None, None, "inserted"),
    ],
    student_master_prior=[("PS1", "Ada", "Alba", MIA), ("PS2", "Bo"), ("PS3", "Cy")],
    student_master=[
        ("PS1", " Ada"),
        ("PS2", "Bo"),
        ("PS2", "BO"),
        *[("PS4", "Di")] * 2,
        (None, "Ed"),
    ],
)
example(
    "close_control_totals",
    [
        ("audited", 4, 6.0),
        ("export", 3, 7.0),
        ("mentor_day_flags", 1, 6.0),
        ("mentor_payroll", 1, 6.0),
        ("no_show_counts", 0, None),
        ("prepared", 5, 10.0),
        ("student_summary", 3, 9.0),
    ],
    timesheet_export=[
        *[
            line(
                first="Ada",
                last="Ash",
                label="call",
                hours="1.5",
                billable="Yes",
                by=MIA,
            )
        ]
        * 2,
        line(label="timesheet", hours="4 h", by=MIA),
    ],
    student_master=[("PS1", "Ada Ash"), ("PS2", "Ada Ash")],
    mentors=[(MIA, RAE, "Part Time")],
    meeting_reports=[("PS1", MIA, None, None, at(3))] * 2,
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Return a future per selected example. Small jobs mostly wait, so run them concurrently."""
    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    selected_queries = [test.callspec.params["query"] for test in module_tests]

    def run_query(query: str, data_dir):
        tables, where, _ = EXAMPLES[query]
        return collect_sorted_tuples(
            all_queries()[query](spark, write_data_folder(data_dir, tables)).filter(
                where
            )
        )

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in selected_queries
        }


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_matches_hand_calculated_result(results, query):
    assert results[query].result() == EXAMPLES[query][2]
