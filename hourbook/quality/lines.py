"""Detect suspicious working-sheet lines that the audit rules do not catch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.hours import TICKS_PER_HOUR, ticks
from hourbook.functions.text import match_key
from hourbook.operators.ordered import along_groups, group_min, group_sum, running_sum
from hourbook.operators.quantiles import quantile, value_ranks
from hourbook.operators.sizes import materialize_if_large
from hourbook.operators.skew import lookup_join


def duplicate_entries(sheet: DataFrame) -> DataFrame:
    """Return duplicate lines that would be paid again, each with its original line's id."""
    key_cols = ["ps_number", "logged_by", "entry_date", "duration_minutes"]
    lines = sheet.select(
        *key_cols, match_key("entry_label").alias("label"), "line_id", "received_at"
    )
    with_group_stats = along_groups(
        lines,
        [*key_cols, "label"],
        ["line_id"],
        group_size=group_sum(F.lit(1)),
        original=group_min(F.struct("received_at", "line_id")),
    )
    return with_group_stats.filter("line_id != original.line_id").selectExpr(
        "line_id",
        "original.line_id AS original_line_id",
        "group_size",
        "logged_by",
        "duration_minutes",
    )


def duration_mismatches(sheet: DataFrame, tolerance_minutes: float = 1) -> DataFrame:
    """Return lines whose minutes and hours disagree. The audit uses minutes; payroll uses hours."""
    minutes = F.col("duration_minutes").cast("double")
    gap = F.col("gap_minutes")
    mismatch_type = (
        F.when(
            F.expr("duration_minutes IS NULL AND duration_hours IS NOT NULL"),
            "no_minutes",
        )
        .when(
            F.expr("duration_hours IS NULL AND duration_minutes IS NOT NULL"),
            "no_hours",
        )
        .when(gap > tolerance_minutes, "hours_high")
        .when(gap < -tolerance_minutes, "hours_low")
    )
    exact_gap = (ticks() * 60 - minutes * TICKS_PER_HOUR) / TICKS_PER_HOUR
    return (
        sheet.select("line_id", "duration_minutes", "duration_hours")
        .withColumn("gap_minutes", exact_gap)
        .withColumn("problem", mismatch_type)
        .filter("problem IS NOT NULL")
    )


def duration_outliers(
    sheet: DataFrame, min_lines: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Return lines whose duration exceeds Q3 + `iqr_multiplier` * IQR for their label.

    Labels with fewer than `min_lines` lines of positive duration are skipped.
    """
    durations = sheet.filter("entry_label IS NOT NULL AND duration_minutes > 0").select(
        "line_id", match_key("entry_label").alias("label_key"), "duration_minutes"
    )
    quartiles = (
        value_ranks(durations, ["label_key"], "duration_minutes")
        .filter(F.col("group_rows") >= min_lines)
        .groupBy("label_key")
        .agg(
            quantile("duration_minutes", 0.25).alias("q1_minutes"),
            quantile("duration_minutes", 0.75).alias("q3_minutes"),
        )
    )
    scaled_iqr = F.try_multiply(
        F.expr("q3_minutes - q1_minutes"), F.lit(iqr_multiplier)
    )
    return (
        lookup_join(
            durations,
            materialize_if_large(quartiles, "quartiles"),
            ["label_key"],
            "inner",
        )
        .filter(F.expr("duration_minutes - q3_minutes") > scaled_iqr)
        .select(*durations.columns, "q1_minutes", "q3_minutes")
    )


def sample_for_review(sheet: DataFrame, one_in_n: int = 20, seed: int = 0) -> DataFrame:
    """Sample one in `one_in_n` lines per logger, rounded up, with weights to extrapolate findings.

    Lines are ranked by a hash of the seed and line id, so a given seed yields the same sample.
    """
    hashed = sheet.select(
        "line_id", "logged_by", F.xxhash64(F.lit(seed), "line_id").alias("lot")
    )
    one = F.lit(1)
    ranked = along_groups(
        hashed,
        ["logged_by"],
        ["lot", "line_id"],
        place=running_sum(one),
        group_lines=group_sum(one),
    )
    group_size = ranked["group_lines"]
    sample_size = F.ceil(group_size / one_in_n)
    return ranked.filter(ranked["place"] <= sample_size).select(
        "line_id",
        "logged_by",
        "group_lines",
        (group_size / sample_size).alias("weight"),
    )
