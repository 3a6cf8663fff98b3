"""Cache token ids per distinct text segment, since the same words recur throughout a corpus."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourbook.llm.batches import concat_ranges, array_to_buffers, array_from_buffers

_ID_BYTES = 4
_SLOT_BITS = 23
_MULTIPLIERS = np.random.default_rng(0).integers(0, 2**64, 64, np.uint64)

# Maps UTF-8 bytes to a mask of segment starts, with one flag per byte after the first.
Segmenter = Callable[[np.ndarray], np.ndarray]
# Maps each segment in an array to its 32-bit token ids.
Encoder = Callable[[pa.Array], pa.ListArray]


class SegmentCache:
    """An encoding cache for a tokenizer that never merges across known segment boundaries.

    Cached segments and their ids are stored in two Arrow arrays, indexed by a hash table. A lookup
    is a hit only if the stored segment equals the requested one. When the cache exceeds
    `max_bytes`, the newer half is evicted, since frequent words tend to be cached first.
    """

    def __init__(self, max_bytes: int = 64 * 1024**2):
        self._max_bytes = max_bytes
        # Unused slots point to an empty sentinel entry that never matches a segment.
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._segments = pa.array([""])
        self._packed_ids = pa.array([b""])

    def encode(
        self, texts: pa.Array, segmenter: Segmenter, encoder: Encoder
    ) -> pa.ListArray:
        """Return the token ids for each text. Every call must use the same tokenizer.

        The callbacks are not stored because a reference cycle would keep the cache alive after
        its job ends.
        """
        data, text_starts = array_to_buffers(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = segmenter(data)
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        segments = array_from_buffers(data, starts, pa.string()).dictionary_encode()

        packed_ids = self._look_up(segments.dictionary, encoder)
        ids, id_starts = array_to_buffers(packed_ids.take(segments.indices))
        text_offsets = id_starts[np.searchsorted(starts, text_starts)] // _ID_BYTES
        return pa.ListArray.from_arrays(text_offsets, ids.view(np.int32))

    def _look_up(self, segments: pa.Array, encoder: Encoder) -> pa.Array:
        if self._segments.nbytes + self._packed_ids.nbytes > self._max_bytes:
            self._forget_from((len(self._segments) + 1) // 2)
        slots = _hash_to_slots(segments)
        entries = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._segments.take(entries), segments))
        if len(misses):
            entries[misses] = self._slots[slots[misses]] = self._add(
                segments.take(misses), encoder
            )
        return self._packed_ids.take(entries)

    def _add(self, segments: pa.Array, encoder: Encoder) -> np.ndarray:
        ids = encoder(segments)
        first_entry = len(self._segments)
        offsets = ids.offsets.to_numpy() * _ID_BYTES
        packed_ids = array_from_buffers(ids.values.to_numpy(), offsets, pa.binary())
        self._segments = pa.concat_arrays([self._segments, segments])
        self._packed_ids = pa.concat_arrays([self._packed_ids, packed_ids])
        return np.arange(first_entry, len(self._segments))

    def _forget_from(self, cutoff: int) -> None:
        self._segments, self._packed_ids = (
            self._segments[:cutoff],
            self._packed_ids[:cutoff],
        )
        self._slots[self._slots >= cutoff] = 0


def _hash_to_slots(segments: pa.Array) -> np.ndarray:
    data, starts = array_to_buffers(segments)
    positions = concat_ranges(np.zeros(len(segments), int), np.diff(starts))
    hashes = np.add.reduceat(
        data * _MULTIPLIERS.take(positions & len(_MULTIPLIERS) - 1), starts[:-1]
    )
    return (hashes >> 64 - _SLOT_BITS).view(np.int64)
