"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

Encoding starts from single characters. A priority queue holds adjacent symbol pairs that form a
piece, ordered by highest score and then leftmost position, and pairs are merged until it is empty
(Kudo and Richardson, "SentencePiece", EMNLP 2018). No merge can span two characters that are never
adjacent in any piece, so texts are split at those boundaries and each worker encodes a distinct
segment only once. Short segments use the vectorized merge in `BpeMergeTables`; the rest are merged
individually with a heap.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hourbook.llm.agendas import BpeMergeTables
from hourbook.llm.batches import (
    Columns,
    to_string_list,
    byte_lengths,
    slices,
    with_computed_columns,
)
from hourbook.llm.memo import SegmentCache
from hourbook.shipping import ship_library

# SentencePiece's space marker. It is converted back to a plain space for smaller, faster strings.
_SPACE_MARK = "▁"
_DECODE_BATCH_SIZE = 500_000
_MERGE_BATCH_BYTES = 256 * 1024
_SHORT_CHARACTERS = 48


class EncodingMismatchError(RuntimeError):
    """Raised when this encoder and the sentencepiece library produce different ids for a text."""


class SentencePieceModel:
    """A vocabulary from a `.model` file. Delegates normalization and decoding to sentencepiece."""

    def __init__(self, content: bytes):
        self._content = content
        self._library = processor = SentencePieceProcessor(model_proto=content)
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self._byte_ids)):
            raise ValueError("the model has no byte fallback")

        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self._ids = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(processor.get_piece_size())
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        self._costs = {
            piece: -processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }

        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            is_boundary[pair] = False
        self._is_apart = is_boundary.ravel()
        self._agendas = BpeMergeTables(self._ids, self._costs)
        self._memo = SegmentCache()

    def __reduce__(self):
        return SentencePieceModel, (self._content,)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS tokens."""
        normalized = [
            self._library.normalize(text).replace(_SPACE_MARK, " ") for text in texts
        ]
        return self._memo.encode(
            pa.array(normalized, pa.string()), self._may_cut, self._merge_each
        )

    def check(self, texts: list[str], ids: pa.ListArray) -> None:
        """Raise `EncodingMismatchError` unless sentencepiece encodes the full texts as `ids`."""
        expected_ids = self._library.encode_as_numpy(texts, num_threads=1)
        for text, actual, expected in zip(
            texts, _to_numpy_views(ids), expected_ids, strict=True
        ):
            if actual.tobytes() != expected.tobytes():
                raise EncodingMismatchError(
                    f"the library encodes this text otherwise: {text!r:.200}"
                )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        return list(map(self._library.decode, _to_numpy_views(ids)))

    def merge(self, segment: str) -> list[int]:
        """Apply BPE merges to a normalized segment and return its token ids, in O(n log n) time."""
        length, get_cost = len(segment), self._costs.get
        # Symbols are indexed by start offset. An end of 0 marks one merged into its left neighbor.
        ends = [*range(1, length + 1), 0]
        previous = list(range(-1, length))
        heap = [
            (cost, start, start + 2)
            for start in range(length - 1)
            if (cost := get_cost(segment[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], previous[end] = end, 0, start
            if start and (cost := get_cost(segment[previous[start] : end])) is not None:
                heappush(heap, (cost, previous[start], end))
            if (
                end < length
                and (cost := get_cost(segment[start : ends[end]])) is not None
            ):
                heappush(heap, (cost, start, ends[end]))

        ids, start = [], 0
        while start < length:
            symbol, start = segment[start : ends[start]], ends[start]
            if (piece_id := self._ids.get(symbol)) is not None:
                ids.append(piece_id)
            else:
                ids += [self._byte_ids[byte] for byte in symbol.encode()]
        return ids

    def _merge_each(self, segments: pa.Array) -> pa.ListArray:
        batch_slices = slices(byte_lengths(segments), _MERGE_BATCH_BYTES)
        return pa.concat_arrays([self._merge_some(segments[s]) for s in batch_slices])

    def _merge_some(self, segments: pa.Array) -> pa.ListArray:
        characters = self._agendas.characters(segments)
        offsets = characters.offsets.to_numpy()
        needs_byte_fallback = (
            np.minimum.reduceat(characters.values.to_numpy(), offsets[:-1]) < 0
        )
        use_heap = needs_byte_fallback | (np.diff(offsets) > _SHORT_CHARACTERS)
        vectorized_ids = self._agendas.merge(characters.filter(~use_heap))
        heap_ids = pa.array(
            map(self.merge, to_string_list(segments.filter(use_heap))),
            vectorized_ids.type,
        )
        indices = (
            np.where(
                use_heap,
                len(vectorized_ids) + np.cumsum(use_heap),
                np.cumsum(~use_heap),
            )
            - 1
        )
        return pa.concat_arrays([vectorized_ids, heap_ids]).take(indices)

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        return self._is_apart[data[:-1].astype(np.uint16) << 8 | data[1:]]


def encode_pieces(
    docs_df: DataFrame,
    model_path: str,
    *,
    text: str = "text",
    check: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text into `ids`. With `round_trip`, also decode them into `decoded`.

    With `check`, every batch is validated against sentencepiece and the job fails on any mismatch.
    This surfaces models that are not plain BPE or that have user-defined symbols.

    Rows are encoded independently, so duplicates are preserved and empty input yields empty output.
    Null or empty text yields no ids and decodes to an empty string. Long texts are not truncated.
    Other columns may have any type; those with an output column's name are replaced.
    """
    model = _broadcast_model(docs_df, model_path)

    def encode_batch(batch: pa.Array) -> Columns:
        texts = to_string_list(batch)
        ids = model.value.encode(texts)
        if check:
            model.value.check(texts, ids)
        return [ids, model.value.decode(ids)] if round_trip else [ids]

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return with_computed_columns(docs_df, [text], schema, encode_batch)


def decode_pieces(df: DataFrame, model_path: str, *, ids: str = "ids") -> DataFrame:
    """Decode each row's token ids into `decoded`, replacing the column if it exists.

    Null ids are skipped, and a null array decodes to an empty string. Invalid UTF-8 becomes U+FFFD.
    """
    model = _broadcast_model(df, model_path)

    @F.arrow_udf("string")
    def decode_batch(batch: pa.Array) -> pa.Array:
        batch_slices = slices(batch.value_lengths().to_numpy(), _DECODE_BATCH_SIZE)
        return pa.array(
            [text for s in batch_slices for text in model.value.decode(batch[s])],
            "string",
        )

    non_null_ids = F.array_compact(F.coalesce(F.col(ids).cast("array<int>"), F.array()))
    return df.withColumn("decoded", decode_batch(non_null_ids))


def _to_numpy_views(ids: pa.ListArray) -> list[np.ndarray]:
    """Return a NumPy view of each list to avoid allocating a Python object per id."""
    values = ids.values.to_numpy()
    return [values[start:end] for start, end in pairwise(ids.offsets.to_pylist())]


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    """Broadcast the model so each worker keeps one copy and reuses its cache across tasks.

    The broadcast payload is only as large as the model file.
    """
    ship_library(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(
        SentencePieceModel(Path(model_path).read_bytes())
    )
