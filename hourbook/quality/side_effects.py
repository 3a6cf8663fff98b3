"""Measure hours duplicated or misclassified by simplifications in the monthly rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook import wording
from hourbook.functions.entries import given_category, is_non_billable
from hourbook.functions.hours import (
    convert_tick_columns_to_hours,
    ticks,
    total,
    total_ticks,
)
from hourbook.functions.text import (
    ascii_lower,
    match_key,
    mentions,
    contains_word_prefix,
)
from hourbook.operators.skew import lookup_join
from hourbook.policy import Policy
from hourbook.sheets.audit import apply_line_rules, filter_auditable_lines
from hourbook.sheets.preparation import clean_export, mentor_roster, student_roster


def multiplied_hours(
    export: DataFrame, master: DataFrame, mentors: DataFrame
) -> DataFrame:
    """Return loggers affected by join fan-out, with their hours before and after preparation.

    Duplicate rows are counted without being generated, so this is cheap even for a large fan-out.
    """
    entries = clean_export(export).select(
        "logged_by",
        ascii_lower("student_full_name").alias("name_key"),
        ticks().alias("time"),
    )
    fanout_factor = F.coalesce("listings", F.lit(1))
    totals = (
        lookup_join(
            entries, _find_duplicate_names(student_roster(master)), ["name_key"]
        )
        .groupBy("logged_by")
        .agg(
            F.count("*").alias("logged_entries"),
            total_ticks("time").alias("logged_ticks"),
            F.sum(fanout_factor).alias("prepared_entries"),
            total_ticks(F.col("time") * fanout_factor).alias("prepared_ticks"),
        )
    )
    join_condition = ascii_lower("logged_by") == F.col("name_key")
    inflated = totals.join(
        _find_duplicate_names(mentor_roster(mentors)), join_condition, "left"
    )
    inflated = inflated.withColumns(
        {
            name: F.col(name) * fanout_factor
            for name in ("prepared_entries", "prepared_ticks")
        }
    )
    return convert_tick_columns_to_hours(
        inflated.filter("prepared_entries > logged_entries").select(totals.columns)
    )


def repeated_payroll_rows(payroll: DataFrame) -> DataFrame:
    """Return mentors with multiple payroll rows, and the hours overpaid if each row were paid.

    The payroll repeats a mentor's total hours for every manager and employment type.
    """
    payable_ticks = ticks("payable_hours")
    totals = payroll.groupBy("mentor").agg(
        F.count("*").alias("row_count"),
        F.max(payable_ticks).alias("payable_ticks"),
        (F.sum(payable_ticks) - F.max(payable_ticks)).alias("excess_ticks"),
    )
    return convert_tick_columns_to_hours(
        totals.filter("row_count > 1 AND mentor IS NOT NULL")
    )


def false_no_shows(sheet: DataFrame, policy: Policy) -> DataFrame:
    """Return labels of audited lines classified as no-shows only by a match starting mid-word.

    "Sessions 1:1" is a false positive for "ns 1", while "Student no showed" is a real absence.
    `unbilled_hours` are the hours that the audit would have billed without the misclassification.
    """
    keywords = wording.NO_SHOW_WORDS
    is_false_positive = mentions("entry_label", keywords) & ~contains_word_prefix(
        "entry_label", keywords
    )
    false_positives = filter_auditable_lines(sheet, policy).filter(is_false_positive)
    label_totals = false_positives.groupBy(
        match_key("entry_label").alias("label_key")
    ).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("logged_by").alias("mentor_count"),
        total_ticks(ticks(), ~is_non_billable()).alias("unbilled_ticks"),
    )
    return convert_tick_columns_to_hours(label_totals)


def category_agreement(sheet: DataFrame, policy: Policy) -> DataFrame:
    """Aggregate manually categorized lines by their manual and audit-assigned categories."""
    labelled = sheet.withColumn("given_category", given_category()).dropna(
        subset="given_category"
    )
    return (
        apply_line_rules(labelled, policy)
        .groupBy("given_category", F.col("category").alias("audit_category"))
        .agg(
            F.count("*").alias("line_count"),
            total("duration_minutes").alias("total_minutes"),
        )
    )


def _find_duplicate_names(roster: DataFrame) -> DataFrame:
    return (
        roster.groupBy("name_key")
        .agg(F.count("*").alias("listings"))
        .filter("listings > 1")
    )
