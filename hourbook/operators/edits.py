"""Levenshtein distance up to 2, for strings of any length."""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DISTANCE = 2
# Spark's `levenshtein` takes quadratic time even with a threshold, so limit it to short strings.
_SHORT_TEXT = 200
# Characters consumed from each of the two strings by a substitution, a deletion and an insertion.
_EDITS = ((1, 1), (1, 0), (0, 1))


def may_be_within_distance(left_col: str, right_col: str) -> Column:
    """Return a cheap prefilter that is exact for short strings and always true for long ones."""
    return (F.length(left_col) > _SHORT_TEXT) | (
        F.levenshtein(left_col, right_col, MAX_DISTANCE) >= 0
    )


def filter_by_edit_distance(
    pairs: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Keep the string pairs that are at most two edits apart and add their `distance`."""
    a, b = F.col("_a"), F.col("_b")
    trimmed = pairs.withColumns({"_a": F.col(left_col), "_b": F.col(right_col)})
    for take_affix, take_remainder in ((F.left, F.right), (F.right, F.left)):
        affix_length = F.when(
            F.length(a) > _SHORT_TEXT, _common_affix_length(a, b, take_affix)
        ).otherwise(0)
        trimmed = trimmed.withColumn("_shared", affix_length).withColumns(
            {
                name: take_remainder(name, F.length(name) - F.col("_shared"))
                for name in ("_a", "_b")
            }
        )

    # Long strings now differ at both ends, so a match requires exactly one edit at each end.
    is_two_edits_apart = F.lit(False)
    for (a_front, b_front), (a_back, b_back) in product(_EDITS, repeat=2):
        is_two_edits_apart |= F.expr(
            f"substr(_a, {1 + a_front}, length(_a) - {a_front + a_back})"
            f" = substr(_b, {1 + b_front}, length(_b) - {b_front + b_back})"
        )
    short_text_distance = F.when(
        F.length(a) <= _SHORT_TEXT, F.levenshtein(a, b, MAX_DISTANCE)
    )
    distance = short_text_distance.when(is_two_edits_apart, MAX_DISTANCE)
    # Explode instead of filtering rows: predicate pushdown would inline all the expressions above.
    distance_or_empty = F.filter(F.array(distance), lambda edits: edits >= 0)
    return trimmed.select(
        *pairs.columns, F.explode(distance_or_empty).alias("distance")
    )


def _common_affix_length(
    a: Column, b: Column, take_affix: Callable[[Column, Column], Column]
) -> Column:
    """Find the length of the common prefix or suffix of two strings by binary search."""

    def extend_match(matched_length: Column, step: Column) -> Column:
        next_length = matched_length + step
        is_match = (next_length <= F.length(a)) & (
            take_affix(a, next_length) == take_affix(b, next_length)
        )
        return F.when(is_match, next_length).otherwise(matched_length)

    steps = F.expr("transform(sequence(30, 0), bit -> shiftleft(1, bit))")
    return F.aggregate(steps, F.lit(0), extend_match)
