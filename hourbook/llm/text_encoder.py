"""Encode batches of texts using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import string
from array import array
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hourbook.llm.batches import to_string_list, lengths_to_offsets, array_to_buffers
from hourbook.llm.memo import SegmentCache
from hourbook.llm.words import WHITE_SPACE

# The tokenizer is fastest on texts of about this many words.
_SEGMENT_BATCH_SIZE = 128
_TRIAL_CHARACTERS = 1_000


def _build_membership_table(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


_SPACES = _build_membership_table(WHITE_SPACE)
_PUNCTUATION = _build_membership_table(b".,;:!?")
_LETTERS = _build_membership_table(string.ascii_letters.encode())
_VISIBLE = _build_membership_table(bytes(range(0x21, 0x7F)))
# UTF-8 lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
_TWO_BYTE_LEADS = _build_membership_table(bytes(range(0xC3, 0xE0)))


class TextEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, untruncated.

    With `by_word`, texts are split where whitespace or punctuation follows a word, and each distinct
    segment is tokenized once. This is valid for tokenizers with GPT-2 or CLIP pre-tokenization.
    To detect incompatible tokenizers, a sample of each batch is first encoded split and unsplit.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._arguments = (tokenizer_json, by_word)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = partial(tokenizer.encode, add_special_tokens=False)
        self._memo = SegmentCache() if by_word else None

    def __reduce__(self):
        return TextEncoder, self._arguments

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._memo is None:
            ids = [self._encode(text).ids for text in to_string_list(texts)]
            return pa.array(ids, pa.list_(pa.int32()))
        self._try_cutting(texts[0].as_py()[:_TRIAL_CHARACTERS].encode())
        return self._memo.encode(texts, _word_boundary_mask, self._encode_segments)

    def _try_cutting(self, sample: bytes) -> None:
        bounds = (
            np.flatnonzero(_word_boundary_mask(np.frombuffer(sample, np.uint8))) + 1
        )
        segments = (
            sample[a:b].decode()
            for a, b in pairwise([0, *bounds.tolist(), len(sample)])
        )
        split_ids = [
            token_id for segment in segments for token_id in self._encode(segment).ids
        ]
        if split_ids != self._encode(sample.decode()).ids:
            raise ValueError("this tokenizer looks across words; pass by_word=False")

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        """Batch segments that meet at a word boundary, encode them, and split the ids by offset."""
        data, byte_offsets = array_to_buffers(segments)
        is_batch_start = np.append(
            True, ~_word_boundary_mask(data)[byte_offsets[1:-1] - 1]
        )
        is_batch_start[::_SEGMENT_BATCH_SIZE] = True
        text = data.tobytes().decode()
        char_offsets = lengths_to_offsets(pc.utf8_length(segments).to_numpy())

        batch_starts = char_offsets[:-1][is_batch_start]
        batch_ends = char_offsets[1:][np.roll(is_batch_start, -1)]
        ids = array("i")
        token_offsets = array("i")
        sizes = []
        for start, end in zip(batch_starts.tolist(), batch_ends.tolist()):
            encoding = self._encode(text[start:end])
            ids.fromlist(encoding.ids)
            token_offsets.fromlist([offset for offset, _ in encoding.offsets])
            sizes.append(len(encoding))
        # Clamp the offsets, as a whitespace-only token may be reported to start at its batch's end.
        absolute_offsets = np.minimum(
            batch_starts.repeat(sizes) + token_offsets, batch_ends.repeat(sizes) - 1
        )
        return pa.ListArray.from_arrays(
            absolute_offsets.searchsorted(char_offsets), np.array(ids)
        )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    content = data.tobytes()

    def is_in(table: bytes) -> np.ndarray:
        return np.frombuffer(content.translate(table), bool)

    is_visible_end = is_in(_VISIBLE)[:-1].copy()
    is_visible_end[1:] |= is_in(_TWO_BYTE_LEADS)[:-2]
    return (
        is_visible_end & is_in(_SPACES)[1:]
        | is_in(_LETTERS)[:-1] & is_in(_PUNCTUATION)[1:]
    )
