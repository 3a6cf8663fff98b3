"""Exact fixed-point arithmetic on hours.

Limits such as 3.5 hours are exact thresholds, and a plain floating-point sum depends on task
completion order. Hours are therefore summed as whole *ticks* of 0.0001 hours. Ticks are stored as
doubles, which unlike decimals aggregate at native speed, and unlike 64-bit integers do not overflow
and fail the job on one outlier. To avoid losing small values added to an outlier, ticks are summed
as high and low parts. This is exact up to 1e19 hours, and only the result is rounded to a double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TICKS_PER_HOUR = 10_000
_HIGH_UNIT = float(2**24)


def ticks(hours: Column | str = "duration_hours") -> Column:
    """Convert hours to ticks, rounding the value as written to 4 decimals, half away from zero."""
    abs_hours = F.abs(hours)
    lower_ticks = F.rint(abs_hours * TICKS_PER_HOUR - 0.5)
    # The product is inexact, so compare against the midpoint in hours rather than ticks.
    rounds_up = abs_hours >= (lower_ticks + 0.5) / TICKS_PER_HOUR
    return F.signum(hours) * (lower_ticks + rounds_up.cast("int"))


def ticks_in(hours: float) -> float:
    """Convert a configured number of hours to ticks."""
    return float(round(hours * TICKS_PER_HOUR))


def ticks_to_hours(tick_count: Column | str) -> Column:
    """Convert ticks to hours."""
    return _to_column(tick_count) / TICKS_PER_HOUR


def total(column: Column | str, where: Column | None = None) -> Column:
    """Sum whole numbers, optionally filtered by `where`; return 0 if there are none."""
    return F.zeroifnull(F.sum(_null_unless(column, where)))


def total_ticks(tick_counts: Column | str, where: Column | None = None) -> Column:
    """Sum ticks exactly, optionally filtered by `where`; return 0 if there are none."""
    return F.zeroifnull(sum_ticks(_null_unless(tick_counts, where)))


def sum_ticks(tick_counts: Column | str) -> Column:
    """Sum ticks exactly; return null if there are none."""
    high, low = split_ticks(tick_counts)
    return F.sum(high) + F.sum(low)


def subtotal(tick_counts: Column | str, where: Column | None = None) -> Column:
    """Aggregate ticks into a struct of high and low partial sums, for use with `sum_subtotals`."""
    high, low = split_ticks(_null_unless(tick_counts, where))
    return F.struct(F.sum(high).alias("high"), F.sum(low).alias("low"))


def merge_subtotals(subtotals: Column) -> Column:
    """Aggregate several `subtotal` structs into one."""
    return F.struct(
        *(F.sum(subtotals[field]).alias(field) for field in ("high", "low"))
    )


def sum_subtotals(subtotals: Column) -> Column:
    """Aggregate `subtotal` structs into a total tick count; return null if there are none."""
    return F.sum(subtotals["high"]) + F.sum(subtotals["low"])


def split_ticks(tick_counts: Column | str) -> tuple[Column, Column]:
    """Split ticks into additive high and low parts that can each be summed without rounding."""
    ticks_col = _to_column(tick_counts)
    high = F.rint(ticks_col / _HIGH_UNIT) * _HIGH_UNIT
    return high, F.nanvl(ticks_col - high, F.lit(0.0)).cast("long")


def cap_at_allowance(amount: Column, allowance: Column) -> Column:
    """Return the amount if it is below the allowance, otherwise the allowance, even if null."""
    return F.when(amount < allowance, amount).otherwise(allowance)


def convert_tick_columns_to_hours(df: DataFrame) -> DataFrame:
    """Convert every `X_ticks` column to hours and rename it to `X_hours`."""
    return df.select(
        *(
            (
                ticks_to_hours(name).alias(name.removesuffix("ticks") + "hours")
                if name.endswith("_ticks")
                else name
            )
            for name in df.columns
        )
    )


def _null_unless(column: Column | str, where: Column | None) -> Column:
    return _to_column(column) if where is None else F.when(where, _to_column(column))


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
