"""Skew-aware window calculations that avoid sorting all rows of a hot key in one task.

A window puts all rows of a key into one task. Here, hot keys are range-partitioned into slices
instead. Each slice is computed independently and then combined with a carry from the other slices,
which needs one summary row per slice. Without hot keys this is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hourbook.operators.sizes import shuffle_partitions
from hourbook.operators.skew import find_hot_keys, is_hot_key
from hourbook.sources.scratch import materialize

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_SLICES_PER_PARTITION = 2


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be computed per slice and then merged.

    Attributes:
        within: Computes the partial result over the ordered rows of one slice.
        summary: Aggregates a slice to one value, given the rows' sort key.
        carry: Computes a slice's carry from the ordered summaries of its group.
        combine: Merges the partial result with the carry, which may be null.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> WindowMeasure:
    """Build a measure for the cumulative sum of a non-null value, including the current row."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_RUNNING_FRAME)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda sums, window: F.sum(sums).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=lambda partial, carry: partial + F.zeroifnull(carry),
    )


def group_sum(value: Column) -> WindowMeasure:
    """Build a measure for the sum of a value over the whole group."""
    return _build_group_measure(F.sum, value)


def group_min(value: Column) -> WindowMeasure:
    """Build a measure for the minimum of a value over the whole group."""
    return _build_group_measure(F.min, value)


def last_non_null(value: Column) -> WindowMeasure:
    """Build a forward-fill measure: the group's last non-null value at or before each row."""
    return WindowMeasure(
        within=lambda window: F.last(value, True).over(
            window.rowsBetween(*_RUNNING_FRAME)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carry=lambda last_values, window: F.last(last_values, True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=F.coalesce,
    )


def next_value(value: Column) -> WindowMeasure:
    """Build a `lead` measure for a non-null value; the result is null in a group's last row."""
    return WindowMeasure(
        within=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        carry=lambda first_values, window: F.lead(first_values).over(window),
        combine=F.coalesce,
    )


def along_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per measure, partitioned by `keys` and in ascending `order`, nulls first.

    The order must have no ties within a group. Null is treated as a regular key value.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    window_exprs = {name: measure.within(window) for name, measure in measures.items()}
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return rows.withColumns(window_exprs)
    hot_df, regular_df = (
        rows.join(hot_keys, is_hot_key(keys), how) for how in ("left_semi", "left_anti")
    )
    return along_large_groups(hot_df, keys, order, **measures).unionByName(
        regular_df.withColumns(window_exprs)
    )


def along_large_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Like `along_groups` for groups known to be large: slice them all, without sampling."""
    num_slices = shuffle_partitions(rows) * _SLICES_PER_PARTITION
    partitioned = rows.repartitionByRange(num_slices, *keys, *order)
    # Materialize because both uses below must see the same range boundaries.
    sliced = materialize(
        partitioned.withColumn("_slice", F.spark_partition_id()), "hot-groups"
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    partial = sliced.withColumns(
        {name: measure.within(slice_window) for name, measure in measures.items()}
    )
    # Only the first and last group of a slice can cross its boundaries and have a carry.
    carries = F.broadcast(_compute_slice_carries(sliced, keys, order, measures))
    joined = partial.join(
        carries, F.struct(*keys, "_slice") == F.col("_carry_to"), "left"
    )
    return joined.withColumns(
        {
            name: measure.combine(F.col(name), F.col("_carry")[name])
            for name, measure in measures.items()
        }
    ).drop("_slice", "_carry_to", "_carry")


def _build_group_measure(
    aggregate: Callable[[Column], Column], value: Column
) -> WindowMeasure:
    return WindowMeasure(
        within=lambda window: aggregate(value).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        summary=lambda sort_key: aggregate(value),
        carry=lambda summaries, window: aggregate(summaries).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda partial, carry: F.coalesce(carry, partial),
    )


def _compute_slice_carries(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    sort_key = F.struct(*order)
    summaries = sliced.groupBy(*keys, "_slice").agg(
        *(measure.summary(sort_key).alias(name) for name, measure in measures.items())
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    carry_exprs = (
        measure.carry(F.col(name), window).alias(name)
        for name, measure in measures.items()
    )
    carries = summaries.select(
        F.struct(*keys, "_slice").alias("_carry_to"),
        F.struct(*carry_exprs).alias("_carry"),
        F.count("*").over(window.rowsBetween(*_UNBOUNDED_FRAME)).alias("slices"),
    )
    return carries.filter("slices > 1").drop("slices")
