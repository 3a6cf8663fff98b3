"""Exact quantiles per group, computed from value counts so that no task collects a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.operators.ordered import along_groups, group_sum, running_sum
from hourbook.operators.sizes import materialize_if_large


def value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return a row per group and distinct value, to aggregate by `keys` with the functions below.

    `value_rows` is the value's row count, `last_rank` is the cumulative count in the sorted group,
    and `group_rows` is the group's size. `extra_aggs` are additional aggregates per value.
    """
    counts = df.groupBy(*keys, value_col).agg(
        F.count("*").alias("value_rows"), *extra_aggs
    )
    weight = F.col("value_rows")
    return along_groups(
        materialize_if_large(counts, "value-counts"),
        keys,
        [value_col],
        last_rank=running_sum(weight),
        group_rows=group_sum(weight),
    )


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate to the smallest value whose cumulative row fraction is at least `probability`."""
    return F.min(
        F.when(
            F.col("last_rank") >= F.col("group_rows") * probability, F.col(value_col)
        )
    )


def median(value_col: str) -> Column:
    """Aggregate to the middle value, or the mean of the two middle values."""
    upper_median = F.min(F.when(F.expr("last_rank * 2 > group_rows"), F.col(value_col)))
    return (quantile(value_col, 0.5) + upper_median) / 2
