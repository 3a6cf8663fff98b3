"""Vectorized word tokenization for batches of text, without allocating an object per word."""

from __future__ import annotations

from collections.abc import Container, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourbook.llm.batches import lengths_to_offsets, concat_ranges, array_to_buffers

WHITE_SPACE = b" \t\n\v\f\r"

_SPACE = ord(" ")
_PHRASE_BATCH_SIZE = 4096


def build_byte_table(separators: Container[int], *, lower: bool = False) -> bytes:
    """Build a `Words` translation table: optionally lowercase A-Z, then map separators to spaces."""
    all_bytes = bytes(range(256))
    case_mapped = all_bytes.lower() if lower else all_bytes
    return bytes(_SPACE if byte in separators else byte for byte in case_mapped)


CASE_PRESERVING_TABLE = build_byte_table(WHITE_SPACE)
LOWERCASE_TABLE = build_byte_table(WHITE_SPACE, lower=True)


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Attributes:
        counts: The number of words in each text.
        firsts: The index of each text's first word, followed by the total word count.
        lengths: Each word's size in bytes.
    """

    def __init__(self, texts: pa.Array, table: bytes = CASE_PRESERVING_TABLE):
        raw, self._text_starts = array_to_buffers(
            pc.binary_join_element_wise(texts, "", " ")
        )
        data = np.frombuffer(raw.tobytes().translate(table), np.uint8)
        keep_mask = data != _SPACE
        boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
        self._starts = boundaries[0::2]
        ends = boundaries[1::2]
        self.lengths = ends - self._starts
        self.firsts = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.firsts)

        # Keep one space after each word so that any n-gram is a contiguous slice of the buffer.
        keep_mask[ends] = True
        self._spaced = data[keep_mask].tobytes()
        self._bounds = lengths_to_offsets(self.lengths + 1)

    def __len__(self) -> int:
        return len(self.lengths)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def positions(self) -> np.ndarray:
        """Return each word's starting byte offset within its text."""
        return self._starts - np.repeat(self._text_starts[:-1], self.counts)

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of `width` words within a single text."""
        return concat_ranges(self.firsts[:-1], np.maximum(self.counts - width + 1, 0))

    def phrases(
        self, start_indices: np.ndarray, widths: np.ndarray | int
    ) -> Iterator[bytes]:
        """Iterate over the given n-grams, with words joined by single spaces."""
        buffer = self._spaced
        starts = self._bounds[start_indices]
        ends = self._bounds[start_indices + widths] - 1

        def extract_batch(offset: int) -> list[bytes]:
            batch = slice(offset, offset + _PHRASE_BATCH_SIZE)
            return [
                buffer[start:end]
                for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
            ]

        return chain.from_iterable(
            map(extract_batch, range(0, len(start_indices), _PHRASE_BATCH_SIZE))
        )

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._spaced)]
        return pc.binary_slice(
            pa.Array.from_buffers(pa.large_binary(), len(self), buffers), 0, -1
        )
