"""Parse dates from text and get UTC dates of ingestion timestamps, in any session time zone."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourbook.functions.numbers import DECIMAL
from hourbook.functions.text import is_full_match

_SECONDS_PER_DAY = 86_400

# Patterns for labels that contain only a date or time.
_ZONE = r"(?:[Zz]|[+-](?:0\d|1[0-4]):[0-5]\d)"
_TIME = rf"(?:[01]\d|2[0-4]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)? *(?:{_ZONE} *)?"
_DATE = r"-?\d{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
_DATETIME = rf"{_TIME}|{_DATE}[ T]*(?:{_TIME})?|(?i:now)"
# The Julian day number at which the year 9999 ends.
_JULIAN_DAY_END = 5_373_484.5


def leading_day(text: Column | str) -> Column:
    """Parse a leading `yyyy-MM-dd` date, returning null if it is missing or invalid."""
    is_iso = F.rlike(text, F.lit(r"\A(?!0000)\d{4}-\d\d-\d\d"))
    return F.when(is_iso, F.substring(text, 1, 10).try_cast("date"))


def is_date_like(text: Column | str) -> Column:
    """Check whether the entire text is a date, a time, `now` or a Julian day number."""
    is_number = is_full_match(text, f" *{DECIMAL} *")
    number = F.when(is_number, F.trim(text).try_cast("double"))
    is_julian_day = F.coalesce((number >= 0) & (number < _JULIAN_DAY_END), F.lit(False))
    # Only `now` starts with a letter, so this pre-check skips the regexes for nearly every label.
    is_candidate = (F.ascii(text) <= ord("9")) | (F.octet_length(text) == len("now"))
    return is_candidate & (is_full_match(text, _DATETIME) | is_julian_day)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> Column:
    """Return the start of a UTC day as a timestamp literal, which allows predicate pushdown."""
    return F.timestamp_seconds(F.lit(calendar.timegm(day.timetuple())))


def week_start(day: Column | str) -> Column:
    """Return the Monday of the date's week."""
    return F.trunc(day, "week")
