"""Value-level tests for the shared column expressions."""

from __future__ import annotations

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from hourbook import Policy
from hourbook.functions.dates import is_date_like, leading_day, utc_day, week_start
from hourbook.functions.hours import ticks_to_hours, cap_at_allowance, sum_ticks, ticks
from hourbook.functions.numbers import leading_decimal, leading_integer
from hourbook.functions.text import (
    ascii_lower,
    contains_any,
    mentions,
    contains_whole_word,
    null_if_missing,
    equals_ignore_case,
)
from hourbook.wording import MISSING_MARKERS, NO_SHOW_WORDS
from tests.support import at, columns


def assert_maps(spark, function, expected: dict):
    rows = columns(spark, value=list(expected)).select(function("value")).collect()
    assert dict(zip(expected, (result for (result,) in rows))) == expected


def test_leading_integer(spark):
    valid = {"12": 12, " 7 ": 7, "+5": 5, "007": 7, "\t\n\v\f\r9": 9, None: None}
    truncated = {"12.7": 12, "1e3": 1, "-3x": -3, "1,5": 1, "0x10": 0, "45 min": 45}
    invalid = dict.fromkeys(
        ["abc", "", ".5", "-", "٣٠", "\N{NO-BREAK SPACE}5", "9" * 20], 0
    )
    assert_maps(spark, leading_integer, valid | truncated | invalid)


def test_leading_decimal(spark):
    valid = {
        "12.7": 12.7,
        "1e3": 1000,
        ".5": 0.5,
        "5.": 5,
        "-.5E-1": -0.05,
        "\v2": 2,
        None: None,
    }
    truncated = {"-3x": -3, "1,5": 1, "5d": 5, "1e": 1, "1.2.3": 1.2, "0x1p3": 0}
    invalid = dict.fromkeys(["abc", "", ".", "inf", "NaN ", "e5"], 0)
    assert_maps(spark, leading_decimal, valid | truncated | invalid)


def test_date_like_labels(spark):
    dates = [
        "2025-06-01",
        "2025-06-01 00:00:00",
        "2025-06-01T10:00Z",
        "2025-06-01 ",
        "2025-02-31",
    ]
    times = [
        "12:30",
        "24:00",
        "10:00:00.5",
        "10:00 +14:59 ",
        "now",
        "NOW",
        "-2025-06-01",
    ]
    numbers = ["5", "5.5", "1e3", "+5", " 5", ".5", "-0", "5373484"]
    malformed_dates = [
        "2025-6-1",
        "06/01/2025",
        "2025-02-32",
        "2025-13-01",
        " 2025-06-01",
    ]
    malformed_times = [
        "2025-06-01 12",
        "2025-06-01Z",
        "1:1",
        "9:30",
        "12:30:61",
        "10:00+15:00",
    ]
    other_invalid = [
        "12:30\n",
        "now ",
        "-1",
        "5373484.5",
        "1e999",
        "inf",
        "1_0",
        "0x5",
        "5\t",
        "",
        "mpr",
    ]
    expected = dict.fromkeys(dates + times + numbers, True) | {None: None}
    expected |= dict.fromkeys(malformed_dates + malformed_times + other_invalid, False)
    assert_maps(spark, is_date_like, expected)


def test_leading_day(spark):
    leap_day = date(2024, 2, 29)
    valid = dict.fromkeys(
        ["2024-02-29", "2024-02-29 00:00:00", "2024-02-291"], leap_day
    )
    invalid = [
        "2025-02-29",
        "2025-6-3",
        "03/06/2025",
        " 2025-06-03",
        "0000-01-01",
        "2025",
        None,
    ]
    assert_maps(spark, leading_day, valid | dict.fromkeys(invalid))


def test_day_and_week_boundaries_use_utc(spark):
    expected = {at(8, 23, 59, 59): date(2025, 6, 2), at(9, 0): date(2025, 6, 9)}
    assert_maps(spark, lambda timestamp: week_start(utc_day(timestamp)), expected)


def test_only_exact_missing_markers_become_null(spark):
    unchanged = {text: text for text in (" NA", "na", "NONE", " ", "N/A.")}
    assert_maps(
        spark, null_if_missing, dict.fromkeys([*MISSING_MARKERS, None]) | unchanged
    )


def test_only_ascii_letters_are_lowercased(spark):
    kelvin = "\N{KELVIN SIGN}"
    assert_maps(
        spark, ascii_lower, {"ABC": "abc", "ÉVA": "Éva", "İX": "İx", kelvin: kelvin}
    )


@pytest.mark.parametrize(
    "search", [mentions, lambda text, words: contains_any(ascii_lower(text), words)]
)
def test_keyword_search_matches_substrings_ignoring_ascii_case(spark, search):
    hits = ["NS1", "Sessions 1:1", "x" * 30_000 + "\nNo Show"]
    misses = ["ns4", "no  show", "no ſhow", "ns", ""]
    expected = dict.fromkeys(hits, True) | dict.fromkeys(misses, False) | {None: None}
    assert_maps(spark, lambda text: search(text, NO_SHOW_WORDS), expected)
    assert_maps(
        spark, lambda text: search(text, ["(date)"]), {"(DATE)": True, "date": False}
    )
    assert_maps(spark, lambda text: search(text, []), {"anything": False})


def test_whole_word_and_full_string_matching(spark):
    expected = {"In May.": True, "maybe": False, "dismay, may": True, "émay1": True}
    assert_maps(
        spark, lambda text: contains_whole_word(text, ["april", "may"]), expected
    )
    assert_maps(
        spark,
        lambda text: equals_ignore_case(text, "mpr"),
        {"MpR": True, "mpr\n": False, "mpx": False},
    )


def test_ticks_match_decimal_half_up_rounding(spark):
    rng = random.Random(0)
    ties = [
        float(f"{rng.randrange(-999, 999)}.{rng.randrange(10**4):04}5")
        for _ in range(999)
    ]
    mixed_magnitudes = [
        rng.uniform(-1, 1) * 10 ** rng.randrange(-6, 11) for _ in range(999)
    ]
    expected = {
        hours: float(Decimal(repr(hours)).scaleb(4).to_integral_value(ROUND_HALF_UP))
        for hours in [
            0.0,
            0.25,
            3.5,
            0.00005,
            0.000049999999999999996,
            *ties,
            *mixed_magnitudes,
        ]
    }
    assert_maps(spark, ticks, expected)


def test_hour_sums_are_exact_and_handle_extreme_values(spark):
    def sum_hours(hours):
        return (
            columns(spark, hours=hours)
            .agg(ticks_to_hours(sum_ticks(ticks("hours"))))
            .first()[0]
        )

    assert sum_hours([0.1] * 35) == 3.5
    assert sum_hours([1e10, 0.0001, -1e10]) == 0.0001
    assert sum_hours([1e13, 3.5001, -1e13]) == 3.5001
    assert sum_hours([float("inf"), 1.0]) == float("inf")
    assert sum_hours([1e300, 1.0]) == pytest.approx(1e300)


def test_cap_returns_null_for_null_allowance(spark):
    df = columns(
        spark, amount=[1, 3, 2.5, 3, None], allowance=[2.5, 2.5, 2.5, None, 2.5]
    )
    payable = df.select(cap_at_allowance(df["amount"], df["allowance"])).collect()
    assert [value for (value,) in payable] == [1, 2.5, 2.5, None, 2.5]


def test_policy_derives_settings_from_pay_month():
    assert Policy().for_month(2025, 6) == Policy()
    assert Policy().last_full_week == date(2025, 6, 23)
    policy = Policy.from_toml(
        'month = "2026-01"\nexempt_loggers = ["A"]\ndaily_hours_limit = 6'
    )
    assert policy.other_month_words == ("november", "december", "february")
    assert (policy.month_end, policy.exempt_loggers) == (date(2026, 1, 31), ("A",))
    assert policy.daily_hours_limit == 6


def test_policy_rejects_settings_that_would_be_ignored():
    with pytest.raises(TypeError, match="daily_limit"):
        Policy.from_toml("daily_limit = 6")
    with pytest.raises(ValueError, match="lower case"):
        Policy(other_month_words=("May",))
