"""Lenient parsing of numbers from free text, such as `45 min` or `0.75h`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"[+-]?\d+"
DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"


def leading_integer(text: Column | str) -> Column:
    """Parse a leading integer after any whitespace; return 0 if absent and null for null input.

    An integer that overflows 64 bits is treated as absent.
    """
    return _parse_leading_number(text, INTEGER, "bigint")


def leading_decimal(text: Column | str) -> Column:
    """Parse a leading decimal number, with the same fallbacks as `leading_integer`."""
    return _parse_leading_number(text, DECIMAL, "double")


def _parse_leading_number(text: Column | str, pattern: str, number_type: str) -> Column:
    number = F.regexp_substr(text, F.lit(rf"\A\s*{pattern}")).try_cast(number_type)
    return F.coalesce(number, F.when(F.isnotnull(text), 0))
