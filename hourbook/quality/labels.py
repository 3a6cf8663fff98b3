"""Profile mentors' entry labels and check them against the audit's keyword rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.dates import is_date_like
from hourbook.functions.entries import work_day
from hourbook.functions.text import match_key, mentions, contains_whole_word
from hourbook.policy import Policy


def count_labels(entries: DataFrame) -> DataFrame:
    """Return the `entry_count` of each non-blank label, trimmed and lowercased as `label_key`."""
    labelled = entries.filter("trim(entry_label) != ''")
    return (
        labelled.groupBy(match_key("entry_label"))
        .count()
        .toDF("label_key", "entry_count")
    )


def frequent_labels(export: DataFrame, one_in_n: int = 200) -> DataFrame:
    """Return exact counts for labels used by at least one in `one_in_n` labelled entries."""
    counts = count_labels(export)
    total_entries = counts.agg(F.sum("entry_count")).scalar()
    return counts.select(
        "label_key",
        counts["entry_count"].alias("estimated_entries"),
        total_entries.alias("labelled_entries"),
    ).filter(F.col("estimated_entries") * one_in_n >= F.col("labelled_entries"))


def date_like_labels(sheet: DataFrame) -> DataFrame:
    """Count lines per label that is only a date, time or number. The audit treats them as blank."""
    date_like = sheet.filter(is_date_like("entry_label"))
    return date_like.groupBy("entry_label").agg(F.count("*").alias("line_count"))


def pay_month_check(sheet: DataFrame, policy: Policy) -> DataFrame:
    """Return lines whose date or label places them outside the pay month.

    The audit uses only month keywords. Comparing them with the date reveals false negatives (missed
    work from other months) and false positives on substrings such as the "may" in "maybe".
    """
    day = F.col("work_day")
    date_status = (
        F.when(day.isNull(), "undated")
        .when(day < F.lit(policy.month_start), "before")
        .when(day > F.lit(policy.month_end), "after")
        .otherwise("within")
    )
    keywords = policy.other_month_words
    match_type = F.when(contains_whole_word("entry_label", keywords), "word").otherwise(
        "fragment"
    )
    label_status = F.when(mentions("entry_label", keywords), match_type).otherwise(
        "none"
    )
    return (
        sheet.withColumn("work_day", work_day())
        .select(
            "line_id",
            "logged_by",
            "duration_minutes",
            date_status.alias("by_date"),
            label_status.alias("by_label"),
        )
        .filter("by_date != 'within' OR by_label != 'none'")
    )
