"""Mentor workload reports: time by category, rolling weekly totals and logging delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourbook import wording
from hourbook.functions.dates import utc_day
from hourbook.functions.entries import work_day
from hourbook.functions.hours import total
from hourbook.operators.quantiles import median, value_ranks
from hourbook.policy import Policy
from hourbook.sheets.flags import mentor_lines, part_time_names
from hourbook.sheets.preparation import clean_export

_CATEGORY_COLUMNS = {
    wording.STUDENT_SESSION: "session_minutes",
    wording.STUDENT_TASK: "task_minutes",
    wording.CHAT: "chat_minutes",
    wording.ADMIN_TASK: "admin_minutes",
    wording.NO_SHOW: "no_show_minutes",
}


def pivot_minutes_by_category(audited: DataFrame) -> DataFrame:
    """Pivot minutes by category per `logged_by`; null or unmapped ones go to `other_minutes`."""
    category = audited["category"]
    conditions = {
        column: category == name for name, column in _CATEGORY_COLUMNS.items()
    }
    conditions["other_minutes"] = category.isNull() | ~category.isin(*_CATEGORY_COLUMNS)
    return audited.groupBy("logged_by").agg(
        *(
            total("duration_minutes", condition).alias(column)
            for column, condition in conditions.items()
        )
    )


def rolling_weekly_workload(
    sheet: DataFrame, mentors: DataFrame, policy: Policy
) -> DataFrame:
    """Compute rolling seven-day minutes and days worked per part-time mentor and work day."""
    daily_totals = (
        mentor_lines(sheet, policy)
        .groupBy("logged_by", work_day().alias("work_day"))
        .agg(total("duration_minutes").alias("day_minutes"))
        .filter("work_day IS NOT NULL")
    )
    # The inner join and the window process one row per mentor and day. Avoid a semi-join: Spark
    # pushes it below the aggregation, where it would process every line of a hot `logged_by` key.
    week_window = (
        Window.partitionBy("logged_by")
        .orderBy(F.unix_date("work_day"))
        .rangeBetween(-6, 0)
    )
    return daily_totals.join(part_time_names(mentors), "logged_by").withColumns(
        {
            "week_minutes": F.sum("day_minutes").over(week_window),
            "days_worked": F.count("*").over(week_window).cast("int"),
        }
    )


def late_logging(export: DataFrame, grace_days: int = 7) -> DataFrame:
    """Summarize the lag in days from work date to entry receipt for each `logged_by`."""
    lags = clean_export(export).select(
        "logged_by", F.datediff(utc_day("received_at"), work_day()).alias("lag")
    )
    lag = F.col("lag")
    return (
        value_ranks(lags.dropna(), ["logged_by"], "lag")
        .groupBy("logged_by")
        .agg(
            total("value_rows").alias("entry_count"),
            total("value_rows", lag > grace_days).alias("late_count"),
            total("value_rows", lag < 0).alias("ahead_count"),
            median("lag").alias("median_lag"),
            F.max(lag).alias("max_lag"),
        )
    )
