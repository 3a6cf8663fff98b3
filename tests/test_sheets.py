"""Tests for preparation, flags, payroll and the student summary using handcrafted rows."""

from __future__ import annotations

from hourbook import Policy
from hourbook.sheets.flags import mentor_day_flags, no_show_counts
from hourbook.sheets.payroll import mentor_payroll
from hourbook.sheets.preparation import prepare
from hourbook.sheets.students import student_summary
from hourbook.sources.layouts import EXPORT, EXTRA_HOURS, MASTER, MEETINGS, MENTORS
from tests.support import make_df, sheet, collect_sorted_tuples

POLICY = Policy(exempt_loggers=("Hana Head",))


def test_prepare_emits_one_row_per_student_and_mentor_match(spark):
    export = [
        (
            " ADA",
            "ash ",
            " essay ",
            " 3 June",
            "45 min",
            ".75h",
            " Billable",
            " mia moss",
        )
    ]
    master = [("PS1", " Ada Ash"), ("PS2", "ada ash"), ("PS3", "Ada  Ash")]
    mentors = [("Mia Moss", "Rae"), ("MIA MOSS", None), ("Mia Moss ", "Padded")]
    prepared_df = prepare(
        make_df(spark, EXPORT.without("received_at"), export),
        make_df(spark, MASTER, master),
        make_df(spark, MENTORS, mentors),
    )
    entry = ("ADA ash", "essay", "3 June", 45, 0.75, "Billable", "", "mia moss")
    assert collect_sorted_tuples(prepared_df) == [
        (student, *entry, manager, "")
        for student in ("PS1", "PS2")
        for manager in (None, "Rae")
    ]


def test_prepare_keeps_unmatched_entries_and_classifies_admin_work(spark):
    export = [
        ("ADDITIONAL", "hours - x"),
        ("Additional ", "Shift"),
        ("Ada", None),
        ("ÉVA", "Elm"),
    ]
    prepared_df = prepare(
        make_df(spark, EXPORT, export),
        make_df(spark, MASTER, [("PS1", None), ("PS2", "éva elm")]),
        make_df(spark, MENTORS, [(None, "Rae")]),
    )
    selected_columns = (
        "student_full_name",
        "ps_number",
        "billable",
        "category",
        "regional_manager",
    )
    assert collect_sorted_tuples(prepared_df.select(*selected_columns)) == [
        (None, None, None, "", None),
        (
            "ADDITIONAL hours - x",
            "Administrative Profile",
            "Non Billable",
            "Administrative Task",
            None,
        ),
        ("Additional Shift", None, None, "", None),
        ("ÉVA Elm", None, None, "", None),
    ]


def test_only_days_over_the_limit_get_a_remark(spark):
    lines_df = sheet(
        spark,
        *[{"duration_hours": 0.1, "duration_minutes": 6}] * 80,
        {"entry_date": None, "duration_hours": 8.0001, "duration_minutes": None},
        *({"logged_by": name} for name in ("Hana Head", "Full Fay", "mia moss", None)),
    )
    mentors = [(name, "Boss", "Part Time") for name in ("Mia Moss", "Hana Head", None)]
    flags_df = mentor_day_flags(
        lines_df,
        make_df(spark, MENTORS, [*mentors, ("Full Fay", "Boss", "Full Time")]),
        POLICY,
    )
    remark = "Part Time Mentor spent more than 8 hours on the students on this day. Please review"
    assert collect_sorted_tuples(flags_df) == [
        ("Mia Moss", None, None, 8.0001, "Boss", remark),
        ("Mia Moss", "2025-06-03", 480, 8.0, "Boss", None),
    ]


def test_flags_students_with_at_least_three_no_shows(spark):
    labels = ("NS1", "missed meeting", "Sessions 1:1")
    lines = [
        {"ps_number": student, "entry_label": label}
        for student in ("PS1", None, "Old Administrative Profile", "PS2")
        for label in labels
    ]
    assert collect_sorted_tuples(no_show_counts(sheet(spark, *lines[:-1]), POLICY)) == [
        ("PS1", 3)
    ]


def test_payroll_caps_hours_at_the_allowance(spark):
    lines_df = sheet(
        spark,
        {"duration_hours": 4.0},
        {"duration_hours": 2.0, "billable": "Non Billable", "regional_manager": None},
        {"duration_hours": 9.0, "billable": "billable"},
        {"duration_hours": 1.0, "logged_by": "No Students"},
        {"duration_hours": None, "logged_by": "No Hours"},
    )
    caseloads = [
        ("PS1", "Mia Moss"),
        ("PS1", "Mia Moss"),
        ("PS2", "Mia Moss"),
        ("PS3", "No Hours"),
    ]
    payroll_df = mentor_payroll(
        lines_df,
        make_df(spark, MASTER.only("student_id", "mentor"), caseloads),
        make_df(
            spark,
            MENTORS,
            [("Mia Moss", "A", "Part Time"), ("Mia Moss", "B", "Part Time")],
        ),
        make_df(
            spark,
            EXTRA_HOURS,
            [("Mia Moss", 0.5), ("Mia Moss", 0.5), ("Mia Moss", None)],
        ),
        POLICY,
    )
    assert collect_sorted_tuples(
        payroll_df.drop("total_time", "total_payment", "hq_remark")
    ) == [
        ("Mia Moss", "Part Time", None, 2, 5.0, 4.0, 2.0, 6.0, 5.0, 1.0),
        ("Mia Moss", "Part Time", "Rae Reed", 2, 5.0, 4.0, 2.0, 6.0, 5.0, 1.0),
        ("No Hours", None, "Rae Reed", 1, 2.5, None, 0.0, None, 2.5, 0.0),
        ("No Students", None, "Rae Reed", None, None, 1.0, 0.0, 1.0, None, 0.0),
    ]


def test_student_summary_duplicates_hours_per_master_row_and_meeting(spark):
    summary_df = student_summary(
        sheet(spark, {"duration_hours": 1.5}, {"ps_number": None}),
        make_df(
            spark, MASTER, [("PS1", "Ada", "X"), ("PS1", "Ada", "X"), (None, "Bo", "Y")]
        ),
        make_df(
            spark,
            MEETINGS,
            [*(("PS1", "Mia", "Tl", day) for day in ("d1", "d2")), (None, "M")],
        ),
    )
    assert collect_sorted_tuples(summary_df) == [
        (None, "Bo", None, None, "Y", None, 0.0),
        ("PS1", "Ada", "Mia", "Tl", "X", "d1", 3.0),
        ("PS1", "Ada", "Mia", "Tl", "X", "d2", 3.0),
    ]
