"""Vectorized byte-pair encoding (BPE) merges over many short segments.

Each adjacent symbol pair that forms a vocabulary piece is a merge candidate. In each iteration,
every segment merges its best candidate, breaking ties by leftmost position, and adds candidates for
the two pairs that the new symbol forms. A segment leaves the working arrays once it has none left.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hourbook.llm.batches import lengths_to_offsets, array_to_buffers

_CODE_POINTS = 0x110000
# A candidate packs its piece's score rank in the high bits, and its id or position in the low bits.
_LOW_BITS = 32
_LOW_MASK = (1 << _LOW_BITS) - 1
_NO_ENTRY = 1 << 62


class BpeMergeTables:
    """Vocabulary lookup tables that map characters to ids and id pairs to merge candidates."""

    def __init__(self, ids: Mapping[str, int], costs: Mapping[str, float]):
        self._character_ids = np.full(_CODE_POINTS, -1, np.int32)
        ranks = {cost: rank for rank, cost in enumerate(sorted(set(costs.values())))}
        candidates = {}
        for piece, piece_id in ids.items():
            if len(piece) == 1:
                self._character_ids[ord(piece)] = piece_id
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    pair_key = ids[piece[:split]] << _LOW_BITS | ids[piece[split:]]
                    candidates[pair_key] = ranks[costs[piece]] << _LOW_BITS | piece_id
        self._pairs = pd.Index(list(candidates), dtype=np.int64)
        self._entries = np.array([*candidates.values(), _NO_ENTRY])

    def characters(self, segments: pa.Array) -> pa.ListArray:
        """Return the id of each character in the segments, or -1 if it is out of vocabulary."""
        code_points = np.frombuffer(
            array_to_buffers(segments)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        offsets = lengths_to_offsets(pc.utf8_length(segments).to_numpy())
        return pa.ListArray.from_arrays(offsets, self._character_ids.take(code_points))

    def merge(self, char_ids: pa.ListArray) -> pa.ListArray:
        """Apply BPE merges and return the token ids of each segment.

        Segments must be non-empty and fully in vocabulary. Runtime is quadratic in segment length.
        """
        symbols = char_ids.flatten().to_numpy().copy()
        lengths = char_ids.value_lengths().to_numpy()
        segment_ids = np.arange(len(char_ids))
        candidates = self._entries_for(symbols, np.roll(symbols, -1))
        candidates[np.cumsum(lengths) - 1] = _NO_ENTRY
        finished = [char_ids[:0]]
        finished_segment_ids = [segment_ids[:0]]

        while len(segment_ids):
            offsets = lengths_to_offsets(lengths)
            best = np.minimum.reduceat(
                candidates & ~_LOW_MASK | np.arange(len(candidates)), offsets[:-1]
            )
            is_active = best < _NO_ENTRY
            keep_mask = is_active.repeat(lengths)
            finished.append(
                pa.ListArray.from_arrays(
                    lengths_to_offsets(lengths[~is_active]), symbols[~keep_mask]
                )
            )
            finished_segment_ids.append(segment_ids[~is_active])

            merge_idx = best[is_active] & _LOW_MASK
            symbols[merge_idx], candidates[merge_idx] = (
                candidates[merge_idx] & _LOW_MASK,
                _NO_ENTRY,
            )
            prev_idx = merge_idx[merge_idx > offsets[:-1][is_active]] - 1
            non_final_idx = merge_idx[merge_idx + 2 < offsets[1:][is_active]]
            left_idx = np.append(prev_idx, non_final_idx)
            right_idx = np.append(prev_idx + 1, non_final_idx + 2)
            candidates[left_idx] = self._entries_for(
                symbols[left_idx], symbols[right_idx]
            )
            keep_mask[merge_idx + 1] = False
            symbols = symbols[keep_mask]
            candidates = candidates[keep_mask]
            lengths = lengths[is_active] - 1
            segment_ids = segment_ids[is_active]
        return pa.concat_arrays(finished).take(
            np.argsort(np.concatenate(finished_segment_ids))
        )

    def _entries_for(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Look up each pair's merge candidate. Unknown pairs get index -1, which holds `_NO_ENTRY`."""
        pair_keys = left_ids.astype(np.int64) << _LOW_BITS | right_ids
        return self._entries.take(self._pairs.get_indexer(pair_keys))
