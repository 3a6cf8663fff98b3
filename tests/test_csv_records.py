"""Tests that CSV text parses identically when split at any line boundary. All data is synthetic."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from hourbook.sources.csv_records import (
    CsvParseError,
    SegmentKind,
    ends_in_quotes,
    parse_records,
    stretches,
)

CSV_TEXTS = st.text('a,""\r\n', max_size=30).map(lambda text: text + "\n")


def parse_reference_csv(text: str) -> list[list[str]] | None:
    try:
        return list(
            filter(None, csv.reader(io.StringIO(text, newline=""), strict=True))
        )
    except csv.Error:
        return None


def read_in_two_splits(lines: list[bytes], split_index: int) -> list[list[str]] | None:
    first_split = lines[:split_index]
    second_split = lines[split_index:]
    in_quotes = ends_in_quotes(b"".join(first_split), False)
    if ends_in_quotes(b"".join(second_split), in_quotes):
        return None
    segments = [*stretches(first_split, False), *stretches(second_split, in_quotes)]
    reassembled_record = b"".join(
        content for kind, content in segments if kind is not SegmentKind.WHOLE
    )
    ordered_chunks = [
        content if kind is SegmentKind.WHOLE else reassembled_record
        for kind, content in segments
        if kind is not SegmentKind.BEGUN
    ]
    try:
        return [
            record for content in ordered_chunks for record in parse_records(content)
        ]
    except CsvParseError:
        return None


@settings(deadline=None, database=None, max_examples=1_000)
@given(CSV_TEXTS)
def test_parsing_matches_reference_at_every_split_point(text):
    lines = io.BytesIO(text.encode()).readlines()
    for split_index in range(len(lines) + 1):
        assert read_in_two_splits(lines, split_index) == parse_reference_csv(text)
