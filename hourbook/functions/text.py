"""Free-text matching. Case is folded for ASCII letters only, so `É` never equals `é`."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourbook.wording import MISSING_MARKERS

_MARKER_LIST = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)


def null_if_missing(name: str) -> Column:
    """Replace missing-value markers with null in the string column `name`."""
    return F.expr(f"IF(`{name}` IN ({_MARKER_LIST}), NULL, `{name}`)")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only. Pure ASCII text uses `lower`, which is several times faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def match_key(text: Column | str) -> Column:
    """Normalize a name or label for matching by trimming spaces and lowercasing ASCII letters."""
    return ascii_lower(F.trim(text))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the trimmed first and last name with a space; return null if either is null."""
    return F.concat(F.trim(first_name), F.lit(" "), F.trim(last_name))


def mentions(text: Column | str, words: Sequence[str]) -> Column:
    """Check whether the text contains any of the words, ignoring ASCII case; null for null input.

    Prefer this in filters, as it runs a single regex search regardless of the number of words.
    """
    is_long_enough = F.octet_length(text) >= min(map(len, words), default=0)
    return is_long_enough & F.rlike(
        text, F.lit(f"(?i){_build_alternation_pattern(words)}")
    )


def contains_whole_word(text: Column | str, words: Sequence[str]) -> Column:
    """Like `mentions`, but the match must not be directly preceded or followed by an ASCII letter."""
    return F.rlike(
        text, F.lit(f"(?i)(?<![a-z]){_build_alternation_pattern(words)}(?![a-z])")
    )


def contains_word_prefix(text: Column | str, words: Sequence[str]) -> Column:
    """Like `mentions`, but the match must not be directly preceded by any Unicode letter."""
    return F.rlike(text, F.lit(rf"(?i)(?<!\p{{L}}){_build_alternation_pattern(words)}"))


def equals_ignore_case(text: Column | str, expected: str) -> Column:
    """Check whether the text equals `expected`, ignoring ASCII case."""
    is_same_length = F.octet_length(text) == len(expected.encode())
    return is_same_length & is_full_match(text, f"(?i){re.escape(expected)}")


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the pattern matches the entire text, including any trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def contains_any(lowercase_text: Column, words: Sequence[str]) -> Column:
    """Like `mentions`, for an already lowercased column; cheaper when many predicates share it."""
    conditions = [lowercase_text.contains(word) for word in words]
    return reduce(or_, conditions) if conditions else F.lit(False)


def _build_alternation_pattern(words: Sequence[str]) -> str:
    if not words:
        return "(?!)"
    if len(words) == 1:
        return re.escape(words[0])
    # The lookahead avoids trying every alternative at every position.
    first_chars = re.escape("".join(sorted({word[0] for word in words})))
    return f"(?=[{first_chars}])(?:{'|'.join(map(re.escape, words))})"
