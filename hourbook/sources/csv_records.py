"""Strict CSV parsing for input that arrives in line-aligned chunks.

Records may end in any mix of LF and CRLF. Quoted fields are preserved verbatim, and a quote inside
an unquoted field is a literal. Input that would misalign or drop fields raises `CsvParseError`.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterable, Iterator
from enum import Enum

UNCLOSED_QUOTE = "unclosed_quote"
STRAY_QUOTE = "stray_quote"
SURPLUS_FIELD = "surplus_field"
MISSING_FIELD = "missing_field"
MISSING_COLUMN = "missing_column"
NOT_UTF8 = "not_utf8"

# Report an unclosed quote after this many bytes instead of scanning to the end of the file.
MAX_RECORD_BYTES = 512 * 1024**2

_CLOSING_QUOTE_PATTERN = rb'(?:[^"]++|"")*+"'
_RECORD_END_PATTERN = (
    rb'(?:[^"\n]++|(?<![^,\r\n])"%b|(?<=[^,\r\n])")*+\n' % _CLOSING_QUOTE_PATTERN
)
_RECORDS = re.compile(rb"(?:%b)*+" % _RECORD_END_PATTERN)
_FIRST_RECORD = re.compile(rb"[\r\n]*+" + _RECORD_END_PATTERN)
_REST_OF_RECORD = re.compile(_CLOSING_QUOTE_PATTERN + _RECORD_END_PATTERN)


class CsvParseError(ValueError):
    """Malformed CSV. The arguments are an error code (defined above) and a readable message."""


class SegmentKind(Enum):
    """Segment types within a range of lines that may start or end inside a quoted field."""

    CONTINUED = "more of a record that began before these lines"
    WHOLE = "whole records"
    BEGUN = "the start of a record that is not over yet"


def ends_in_quotes(chunk: bytes, starts_in_quotes: bool) -> bool:
    """Return whether the chunk ends inside a quoted field."""
    start = find_open_record_end(chunk) if starts_in_quotes else 0
    return start is None or _RECORDS.match(chunk, start).end() < len(chunk)


def stretches(
    chunks: Iterable[bytes], in_quotes: bool, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[tuple[SegmentKind, bytes]]:
    """Regroup line-aligned chunks into segments split only at record boundaries."""
    kind = SegmentKind.CONTINUED if in_quotes else SegmentKind.WHOLE
    buffer = bytearray()
    for chunk in chunks:
        start = find_open_record_end(chunk) if in_quotes else 0
        buffer += chunk[:start]
        if len(buffer) > max_record_bytes:
            raise unclosed_quote(buffer)
        if start is not None:
            end = _RECORDS.match(chunk, start).end()
            yield kind, bytes(buffer)
            yield SegmentKind.WHOLE, chunk[start:end]
            kind = SegmentKind.WHOLE
            buffer = bytearray(chunk[end:])
            in_quotes = end < len(chunk)
    if in_quotes:
        yield SegmentKind.BEGUN if kind is SegmentKind.WHOLE else kind, bytes(buffer)


def unclosed_quote(record: bytes) -> CsvParseError:
    """Build the error for a record with an unclosed quote."""
    return CsvParseError(
        UNCLOSED_QUOTE, f"in {record[:200].decode(errors='replace')!r}"
    )


def parse_header(chunk: bytes) -> list[str] | None:
    """Parse the first record, or return None if the chunk does not contain all of it."""
    match = _FIRST_RECORD.match(chunk)
    return parse_records(match[0])[0] if match else None


def parse_records(content: bytes) -> list[list[str]]:
    """Parse complete records into lists of fields, skipping blank lines."""
    csv.field_size_limit(MAX_RECORD_BYTES)
    try:
        text = content.decode()
    except UnicodeDecodeError as error:
        raise CsvParseError(
            NOT_UTF8, f"at {content[error.start : error.start + 40]!r}"
        ) from None
    reader = csv.reader(io.StringIO(text, newline=""), strict=True)
    try:
        return list(filter(None, reader))
    except csv.Error:
        line = io.StringIO(text, newline="").readlines()[reader.line_num - 1]
        raise CsvParseError(STRAY_QUOTE, f"in or before {line!r:.200}") from None


def transpose_records(
    records: list[list[str]], num_columns: int
) -> list[tuple[str, ...]]:
    """Transpose records into columns. Each record must have as many fields as the header."""
    if set(map(len, records)) - {num_columns}:
        malformed = next(record for record in records if len(record) != num_columns)
        error_code = SURPLUS_FIELD if len(malformed) > num_columns else MISSING_FIELD
        raise CsvParseError(
            error_code,
            f"{len(malformed)} fields instead of {num_columns} in {malformed!r:.200}",
        )
    return list(zip(*records))


def serialize_record(fields: list[str]) -> bytes:
    """Serialize fields as a single, fully quoted CSV record."""
    buffer = io.StringIO(newline="")
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerow(fields)
    return buffer.getvalue().encode()


def find_open_record_end(chunk: bytes) -> int | None:
    """Return the open record's end offset in a chunk starting inside quotes, or None if absent."""
    match = _REST_OF_RECORD.match(chunk)
    return match.end() if match else None
