"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

A window is a fixed number of consecutive words of one document. Texts are shuffled once, into
blocks of bounded size, and three passes read those blocks:

1. Each block sketches its windows, and the chunks are merged into one sharded `CountMinSketch`,
   which scales with the corpus and is never collected. Shards report to each block which of its
   counters reached 2. The sketch never underestimates a count, so there are no false negatives.
2. Only these candidate duplicates are shuffled and grouped exactly, by 128-bit digest.
   Among ten trillion windows, the probability of any hash collision is below 1e-12.
3. Each block removes the words covered by its duplicate windows.

A block sends the same counter or digest at most twice, so even a passage shared by a third of all
documents does not become a hot key. Responses are one bit per entry sent and need no document ids.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from hourbook.llm.columns import null_to_empty, temp_column_name
from hourbook.llm.countmin import CountMinSketch, PackedChunk
from hourbook.llm.words import Words
from hourbook.operators.sizes import core_count, shuffle_partitions
from hourbook.shipping import ship_library
from hourbook.sources.scratch import materialize

_MIN_TASK_BYTES = 128 * 1024
# Even if every window is a duplicate, the digests of this many blocks use less memory than a block.
_BLOCKS_PER_EXACT_SHARD = 2
_DIGEST = np.dtype("S16")
_CHUNKS_SCHEMA = "shard int, asker int, size long, content binary"
_RESPONSES_SCHEMA = "asker int, shard int, size long, flags binary, is_exact boolean"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class SizingConfig:
    """Block and sketch sizes. They affect memory use and shuffle volume, never the result.

    Attributes:
        block_bytes: Bytes of text per block. A task needs about 25 times as much memory.
        shard_counters: Maximum number of one-byte counters per sketch shard.
        counters_per_byte: Sketch width per byte of text. At 1, the false positive rate for
            unique windows of prose is about 2%.
        depth: Number of rows in the sketch.
    """

    block_bytes: int = 4 * 1024**2
    shard_counters: int = 1 << 26
    counters_per_byte: float = 1.0
    depth: int = 2

    @classmethod
    def for_corpus(cls, text_bytes: int) -> SizingConfig:
        """Return the default sizes, scaled with the square root of the corpus size above 2 TB.

        Every block sends a chunk to every shard, and this keeps about twenty counters per chunk.
        At 100 TB, a block is 30 MB and a task needs about 750 MB.
        """
        scale = max(math.sqrt(text_bytes / 2e12), 1)
        return cls(int(cls.block_bytes * scale), int(cls.shard_counters * scale))


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    window_words: int = 35,
    sizing: SizingConfig | None = None,
) -> DataFrame:
    """Remove from `text` every word in a window that occurs more than once in the corpus.

    Duplicates are detected on the input, and all occurrences are removed, including the first. Each
    word is removed with its trailing whitespace; the rest is unchanged. Adds or replaces `n_words`,
    `n_removed` and `removed_spans` (zero-based word indices, end exclusive).

    Returns one row per input row, even for empty input. A null text stays null and has no words, a
    text shorter than a window is unchanged, and a long one is searched in full. Repeated rows count
    as duplicates. `doc_id` is only used to spread copies over blocks, and may be null or non-unique.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    ship_library(docs.sparkSession)
    # Rename columns by position to avoid collisions with the caller's column names.
    column_names = [f"column{i}" for i in range(len(docs.columns))]
    text_col = column_names[docs.columns.index(text)]
    df = docs.select("*", F.xxhash64(doc_id, text)).toDF(*column_names, "spread")
    total_bytes, max_duplicate_bytes = _measure_text_bytes(df, text_col)
    sizing = sizing or SizingConfig.for_corpus(total_bytes)
    if max_duplicate_bytes > sizing.block_bytes:
        # Rows with the same id and text need a salt to avoid skew. Materialize to keep it stable.
        salted_df = df.withColumn("spread", F.xxhash64(F.monotonically_increasing_id()))
        df = materialize(salted_df, "numbered-documents")

    n_tasks = min(
        max(total_bytes // _MIN_TASK_BYTES, core_count(docs)), shuffle_partitions(docs)
    )

    def align_to_tasks(count: float) -> int:
        return n_tasks * max(math.ceil(count / n_tasks), 1)

    n_blocks = align_to_tasks(total_bytes / sizing.block_bytes)
    n_counters = sizing.depth * max(
        math.ceil(total_bytes * sizing.counters_per_byte), 1
    )
    n_shards = align_to_tasks(n_counters / sizing.shard_counters)
    sketch = CountMinSketch(sizing.depth, n_shards, math.ceil(n_counters / n_shards))
    steps = _DedupSteps(
        text_col,
        window_words,
        sketch,
        align_to_tasks(n_blocks / _BLOCKS_PER_EXACT_SHARD),
    )
    block_id = F.pmod("spread", F.lit(n_blocks)).cast("int").alias("block")

    result_col = temp_column_name()
    deduped_df = _run(df.select(*column_names, block_id), steps, n_tasks).toDF(
        *docs.columns, result_col
    )
    stats = {
        field: deduped_df[result_col][field]
        for field in ("n_words", "n_removed", "removed_spans")
    }
    return deduped_df.withColumns({text: deduped_df[result_col]["text"], **stats}).drop(
        result_col
    )


def _measure_text_bytes(df: DataFrame, text_col: str) -> tuple[int, int]:
    """Return the total text bytes and the maximum bytes in the duplicates of any single row."""
    size = F.octet_length(null_to_empty(text_col)) + 1
    sizes_df = df.groupBy("spread").agg(
        F.sum(size).alias("all"), F.max(size).alias("one")
    )
    total_bytes, max_duplicate_bytes = sizes_df.agg(
        F.sum("all"), F.max(F.col("all") - F.col("one"))
    ).first()
    return total_bytes or 0, max_duplicate_bytes or 0


def _run(df: DataFrame, steps: _DedupSteps, n_tasks: int) -> DataFrame:
    """Run the three passes and return all columns except `block`, plus a result struct.

    The passes form one query plan, in which Spark reuses a single shuffle of the rows.
    """

    def group_by_id(id_col: str, input_df: DataFrame) -> GroupedData:
        """Assign groups to partitions round-robin. Hash partitioning would skew the tasks."""
        return input_df.repartitionById(n_tasks, id_col).groupBy(id_col)

    sketches = group_by_id("block", df).applyInArrow(
        lambda block: steps.sketch_block(block), _CHUNKS_SCHEMA
    )
    estimates = group_by_id("shard", sketches).applyInArrow(
        lambda chunks: steps.merge(chunks), _RESPONSES_SCHEMA
    )
    with_estimates = group_by_id("block", df).cogroup(group_by_id("asker", estimates))
    candidates = with_estimates.applyInArrow(
        lambda block, responses: steps.suspects(block, responses), _CHUNKS_SCHEMA
    )
    exact_flags = group_by_id("shard", candidates).applyInArrow(
        lambda chunks: steps.group(chunks), _RESPONSES_SCHEMA
    )

    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    output_schema = StructType(df.schema.fields[:-1])
    result_type = to_arrow_type(result_schema)
    with_responses = group_by_id("block", df).cogroup(
        group_by_id("asker", estimates.unionByName(exact_flags))
    )
    return with_responses.applyInArrow(
        lambda block, responses: steps.cut(block, responses, result_type),
        output_schema.add("result", result_schema),
    )


@dataclass(frozen=True)
class _DedupSteps:
    """Per-block and per-shard deduplication steps. None depends on the input row order."""

    text: str
    window_words: int
    sketch: CountMinSketch
    exact_shards: int

    def sketch_block(self, block: pa.Table) -> pa.Table:
        """Build a block's local sketch, split into one chunk per shard."""
        counters = self.sketch.counters(self._digests(self._words(block)))
        entries = _keep_first_two_occurrences(np.sort(counters, axis=None))
        return _build_shard_chunks(
            block, entries, self.sketch.shard_of(entries), self.sketch.pack
        )

    def merge(self, chunks: pa.Table) -> pa.Table:
        """Merge a shard's chunks and flag which of each block's counters reached 2."""
        return _build_responses(
            chunks, self.sketch.merge(_extract_chunks(chunks)), is_exact=False
        )

    def suspects(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Return the digests of a block's windows that the sketch flags as candidate duplicates."""
        digests = self._digests(self._words(block))
        entries = _keep_first_two_occurrences(
            np.sort(digests[self._is_suspect(digests, responses)])
        )
        shard_ids = entries.view(">u4")[::4].astype(np.int64) * self.exact_shards >> 32
        return _build_shard_chunks(block, entries, shard_ids, np.ndarray.tobytes)

    def group(self, chunks: pa.Table) -> pa.Table:
        """Group a shard's digests and flag, for each block, those that occur more than once."""
        sizes, payloads = zip(*_extract_chunks(chunks))
        digests = np.frombuffer(b"".join(payloads), _DIGEST)
        group_ids = (
            pa.array(digests, pa.binary(16)).dictionary_encode().indices.to_numpy()
        )
        is_duplicate = np.bincount(group_ids)[group_ids] > 1
        return _build_responses(
            chunks, np.split(is_duplicate, np.cumsum(sizes[:-1], dtype=int)), True
        )

    def cut(
        self, block: pa.Table, responses: pa.Table, result_type: pa.DataType
    ) -> pa.Table:
        """Remove duplicate windows and return the block's rows with a `result` column."""
        words = self._words(block)
        digests = self._digests(words)
        is_candidate = self._is_suspect(digests, responses)
        is_duplicate = _map_responses_to_keys(
            digests[is_candidate], responses.filter(pc.field("is_exact"))
        )
        starts = words.windows(self.window_words)[is_candidate][is_duplicate]

        coverage_deltas = np.zeros(len(words) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self.window_words] -= 1
        is_covered = np.cumsum(coverage_deltas[:-1]) > 0
        word_offsets = words.positions()
        results = [
            _remove_words(text, word_offsets[a:b], is_covered[a:b])
            for text, (a, b) in zip(
                block[self.text].to_pylist(), pairwise(words.firsts.tolist())
            )
        ]
        return block.drop_columns("block").append_column(
            "result", pa.array(results, result_type)
        )

    def _words(self, block: pa.Table) -> Words:
        return Words(block[self.text].combine_chunks().fill_null(""))

    def _digests(self, words: Words) -> np.ndarray:
        starts = words.windows(self.window_words)
        windows = words.phrases(starts, self.window_words)
        return np.fromiter(map(xxh3_128_digest, windows), _DIGEST, len(starts))

    def _is_suspect(self, digests: np.ndarray, responses: pa.Table) -> np.ndarray:
        counters = self.sketch.counters(digests)
        reached_two = _map_responses_to_keys(
            counters.ravel(), responses.filter(~pc.field("is_exact"))
        )
        return reached_two.reshape(counters.shape).min(axis=0)


def _keep_first_two_occurrences(sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values[_first_two_occurrences_mask(sorted_values)]


def _first_two_occurrences_mask(sorted_values: np.ndarray) -> np.ndarray:
    mask = np.ones(len(sorted_values), bool)
    mask[2:] = sorted_values[2:] != sorted_values[:-2]
    return mask


def _map_responses_to_keys(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return the flag for each of a block's keys, which were sent sorted and at most twice each."""
    responses = responses.sort_by("shard")
    flags = [
        np.unpackbits(np.frombuffer(packed, np.uint8), count=size).view(bool)
        for size, packed in zip(
            responses["size"].to_pylist(), responses["flags"].to_pylist()
        )
    ]
    order = np.argsort(keys)
    key_flags = np.zeros(len(keys), bool)
    is_sent = _first_two_occurrences_mask(keys[order])
    if sum(map(len, flags)) != np.count_nonzero(is_sent):
        raise RuntimeError("the documents changed between two passes")
    if flags:
        key_flags[order] = np.concatenate(flags)[np.cumsum(is_sent) - 1]
    return key_flags


def _build_shard_chunks(
    block: pa.Table,
    entries: np.ndarray,
    shard_ids: np.ndarray,
    pack: Callable[[np.ndarray], bytes],
) -> pa.Table:
    bounds = np.append(np.flatnonzero(np.diff(shard_ids, prepend=-1)), len(entries))
    return pa.table(
        {
            "shard": shard_ids[bounds[:-1]].astype(np.int32),
            "asker": pa.repeat(block["block"][0], len(bounds) - 1),
            "size": np.diff(bounds),
            "content": pa.array(
                [pack(entries[a:b]) for a, b in pairwise(bounds)], pa.binary()
            ),
        }
    )


def _extract_chunks(chunks: pa.Table) -> list[PackedChunk]:
    return list(zip(chunks["size"].to_pylist(), chunks["content"].to_pylist()))


def _build_responses(
    chunks: pa.Table, flags: Sequence[np.ndarray], is_exact: bool
) -> pa.Table:
    packed = pa.array(
        [np.packbits(chunk_flags).tobytes() for chunk_flags in flags], pa.binary()
    )
    responses = chunks.select(["asker", "shard", "size"]).append_column("flags", packed)
    return responses.append_column("is_exact", pa.repeat(is_exact, len(chunks)))


def _remove_words(
    text: str | None, word_offsets: np.ndarray, is_removed: np.ndarray
) -> tuple:
    """Remove the flagged words, given each word's byte offset, and return the result tuple."""
    if not is_removed.any():
        return text, len(word_offsets), 0, []
    content = text.encode()
    word_bounds = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    byte_bounds = [
        0,
        *np.append(word_offsets, len(content))[word_bounds].tolist(),
        len(content),
    ]
    deduped_text = b"".join(
        content[a:b] for a, b in zip(byte_bounds[0::2], byte_bounds[1::2])
    )
    spans = list(zip(word_bounds[0::2].tolist(), word_bounds[1::2].tolist()))
    return deduped_text, len(word_offsets), int(is_removed.sum()), spans
