"""Forecast each regional manager's daily mentoring time for one week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.entries import work_day
from hourbook.functions.hours import total
from hourbook.models.durations import is_plausible_duration
from hourbook.operators.sizes import materialize_if_large

_DAY_OFFSETS = range(7)
# With this many lines of history, team and global weekly seasonality are weighted equally.
_SEASONALITY_PRIOR_LINES = 10_000


def daily_minutes(
    sheet: DataFrame, start_date: date, history_weeks: int = 3
) -> DataFrame:
    """Return forecast and actual minutes per manager and day for the week from `start_date`.

    The forecast distributes the manager's mean weekly total by day-of-week seasonality. A few weeks
    give a noisy estimate for small teams, so it is shrunk toward the global seasonality.
    """
    offset = F.col("offset")
    day_filters = {
        "past": [(offset < 0) & (F.pmod(offset, 7) == day) for day in _DAY_OFFSETS],
        "actual": [offset == day for day in _DAY_OFFSETS],
    }
    daily_totals = (
        F.array(
            *(total("duration_minutes", condition) for condition in conditions)
        ).alias(name)
        for name, conditions in day_filters.items()
    )
    manager_totals = materialize_if_large(
        sheet.filter(F.isnotnull("regional_manager") & is_plausible_duration())
        .withColumn("offset", F.datediff(work_day(), F.lit(start_date)))
        .filter(offset >= -7 * history_weeks)
        .groupBy("regional_manager")
        .agg(
            F.count_if(offset < 0).alias("past_lines"),
            total("duration_minutes", offset < 0).alias("past_minutes"),
            *daily_totals,
        )
        .filter("past_lines > 0"),
        "manager-weeks",
    )
    global_seasonality = manager_totals.agg(
        F.array(
            *(F.expr(f"sum(past[{day}]) / sum(past_minutes)") for day in _DAY_OFFSETS)
        )
    ).scalar()

    team_weight = F.expr(f"past_lines / (past_lines + {_SEASONALITY_PRIOR_LINES})")
    prior_minutes = F.col("past_minutes") * F.get(global_seasonality, "day")
    forecast = (
        team_weight * F.col("on_weekday") + (1 - team_weight) * prior_minutes
    ) / history_weeks
    return manager_totals.select(
        "*", F.posexplode("past").alias("day", "on_weekday")
    ).select(
        "regional_manager",
        F.date_add(F.lit(start_date), "day").alias("work_day"),
        F.get("actual", "day").alias("actual_minutes"),
        forecast.alias("forecast_minutes"),
    )
