"""Tests for the array helpers against pure Python equivalents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hourbook.llm.batches import slices
from hourbook.llm.memo import SegmentCache
from hourbook.llm.words import LOWERCASE_TABLE, Words
from tests.llm.support import ascii_lower, plain_words

TEXTS = st.lists(st.text("aB é\n\t\x00\u00a0", max_size=12), min_size=1, max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 3))
def test_words_and_windows_do_not_cross_text_boundaries(texts, width):
    words = Words(pa.array(["left out", *texts])[1:], LOWERCASE_TABLE)
    expected = [
        [word.encode() for word in plain_words(ascii_lower(text))] for text in texts
    ]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.to_arrow().to_pylist() == [word for doc in expected for word in doc]
    windows = [
        b" ".join(doc[i : i + width]) for doc in expected for i in range(len(doc))
    ]
    full_windows = [window for window in windows if window.count(b" ") == width - 1]
    assert list(words.phrases(words.windows(width), width)) == full_windows


def test_slices_fit_size_limit_or_contain_single_item():
    batches = slices(np.array([3, 2, 0, 9, 5, 1]), 5)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 3),
        (3, 4),
        (4, 5),
        (5, 6),
    ]


def test_cache_encodes_each_segment_once_until_full():
    cache_misses = []

    def encode_as_lengths(segments):
        cache_misses.extend(segments.to_pylist())
        return pa.array(
            [[len(segment)] for segment in segments.to_pylist()], pa.list_(pa.int32())
        )

    def encode(*texts):
        return cache.encode(
            pa.array(texts), lambda data: data[1:] == ord(" "), encode_as_lengths
        ).to_pylist()

    for max_bytes, repeated_misses in ((10_000, []), (1, [" bb"])):
        cache_misses.clear()
        cache = SegmentCache(max_bytes)
        assert (
            encode("a bb bb", "", "a")
            == encode("a bb bb", "", "a")
            == [[1, 3, 3], [], [1]]
        )
        assert cache_misses == ["a", " bb", *repeated_misses]
        # Trailing null bytes don't change the hash slot, so these collide with each other and with "a".
        assert encode("a\0", "a\0\0", "a") == [[2], [3], [1]]
