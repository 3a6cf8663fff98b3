"""Transform the time tracker's raw export into the working sheet used by the audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook import wording
from hourbook.functions.numbers import leading_decimal, leading_integer
from hourbook.functions.text import ascii_lower, full_name, match_key, mentions
from hourbook.operators.sizes import repartition_for_cores
from hourbook.operators.skew import SkewJoinRightSide
from hourbook.sources.layouts import EXPORT_COLUMNS, SHEET_COLUMNS


def prepare(export: DataFrame, master: DataFrame, mentors: DataFrame) -> DataFrame:
    """Clean the export and enrich it with each student's id and each mentor's manager.

    The joins are on name, so an entry fans out to one row per matching pair of roster rows;
    `hourbook.quality.names.roster_fanout` reports where that inflates hours. Extra export
    columns, such as `received_at`, are passed through.
    """
    rosters = student_roster(master), mentor_roster(mentors)
    return prepare_with_rosters(export, *map(by_name, rosters))


def prepare_with_rosters(
    export: DataFrame, students: SkewJoinRightSide, staff: SkewJoinRightSide
) -> DataFrame:
    """Like `prepare`, but take rosters built with `by_name` so they can be reused across exports."""
    entries = clean_export(repartition_for_cores(export))
    with_ids = _join_by_name(entries, "student_full_name", students, entries)
    with_managers = _join_by_name(with_ids, "logged_by", staff, entries)
    return assign_admin_profile(with_managers).select(
        *SHEET_COLUMNS, *_extra_columns(export)
    )


def by_name(roster: DataFrame) -> SkewJoinRightSide:
    """Wrap a roster as the right side of a skew join on `name_key`."""
    return SkewJoinRightSide(roster, ["name_key"])


def clean_export(export: DataFrame) -> DataFrame:
    """Trim string columns, build the student's full name and parse durations as numbers."""
    return export.select(
        full_name("student_first", "student_last").alias("student_full_name"),
        F.trim("entry_label").alias("entry_label"),
        F.trim("entry_date").alias("entry_date"),
        leading_integer("duration_minutes").alias("duration_minutes"),
        leading_decimal("duration_hours").alias("duration_hours"),
        F.trim("billable").alias("billable"),
        F.trim("logged_by").alias("logged_by"),
        *_extra_columns(export),
    )


def student_roster(master: DataFrame) -> DataFrame:
    """Return the student lookup table, with columns `name_key` and `ps_number`."""
    return master.select(
        match_key("student_name").alias("name_key"),
        master["student_id"].alias("ps_number"),
    )


def mentor_roster(mentors: DataFrame) -> DataFrame:
    """Return the staff lookup table. The join key is not trimmed, so padded names never match."""
    return mentors.select(ascii_lower("mentor").alias("name_key"), "regional_manager")


def attach_student_ids(entries: DataFrame, master: DataFrame) -> DataFrame:
    """Left join on student name to add `ps_number`, producing one row per match."""
    return _join_by_name(
        entries, "student_full_name", by_name(student_roster(master)), entries
    )


def attach_managers(entries: DataFrame, mentors: DataFrame) -> DataFrame:
    """Left join on `logged_by` to add `regional_manager`, producing one row per match."""
    return _join_by_name(entries, "logged_by", by_name(mentor_roster(mentors)), entries)


def is_office_work(student_name: Column | str) -> Column:
    """Return whether the name is the placeholder student used to log office work."""
    return mentions(student_name, wording.OFFICE_WORK_WORDS)


def assign_admin_profile(entries: DataFrame) -> DataFrame:
    """Assign office work to the admin profile and initialize the columns the audit populates."""
    is_office = F.col("_office")
    return (
        entries.withColumn("_office", is_office_work("student_full_name"))
        .withColumns(
            {
                "ps_number": F.when(is_office, wording.ADMIN_PROFILE).otherwise(
                    F.col("ps_number")
                ),
                "billable": F.when(is_office, wording.NON_BILLABLE).otherwise(
                    F.col("billable")
                ),
                "category": F.when(is_office, wording.ADMIN_TASK).otherwise(""),
                "audit_remark": F.lit(""),
            }
        )
        .drop("_office")
    )


def _join_by_name(
    entries: DataFrame,
    name_col: str,
    roster: SkewJoinRightSide,
    sample_source: DataFrame,
) -> DataFrame:
    """Skew join on name, detecting hot keys in `sample_source` (the entries before costly steps)."""
    join_key = ascii_lower(name_col).alias("name_key")
    return roster.join(
        entries.select("*", join_key), left_keys=sample_source.select(join_key)
    ).drop("name_key")


def _extra_columns(export: DataFrame) -> list[str]:
    return [name for name in export.columns if name not in EXPORT_COLUMNS]
