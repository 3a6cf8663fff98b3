"""Read and write a tokenized corpus as compact binary files for training.

Each token id is stored as its frequency rank in the corpus, encoded with Stream VByte, so that the
256 most frequent ids take one data byte. A folder contains:

- `tokens-START-HASH.svb`: blocks of whole documents. START, the file's global token offset,
  makes the names sort in document order. A block is `SVB1`, its token count and the CRC-32 of the
  body (little-endian, 32 bits each), followed by its control bytes and data bytes.
- `index/`: Parquet with one row per block: `file`, `offset`, `length`, `start` (token offset),
  and its documents' `doc_ids` and `lengths`. Only the files listed here belong to the corpus.
- `ranks.u32`: the token id of each rank, little-endian. Written last, as the completion marker.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.llm import streamvbyte
from hourbook.llm.batches import (
    SLICE_BYTES,
    Columns,
    byte_lengths,
    iter_rows,
    map_batches,
    lengths_to_offsets,
    slices,
)
from hourbook.llm.columns import null_to_empty
from hourbook.llm.storage import AtomicFileWriter, RangeReader, require_empty_folder
from hourbook.llm.text_encoder import TextEncoder
from hourbook.operators.sizes import shuffle_partitions
from hourbook.session import overridden
from hourbook.sources.files import HadoopFileSystem, join_path, literal_path
from hourbook.sources.scratch import scratch_scope, materialize

_MAGIC = b"SVB1"
_HEADER = struct.Struct("<4sII")
# The shuffle files of the sorted texts can be deleted once the token ids are materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class TokenFiles:
    """Reads and writes the token files in a shared folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = HadoopFileSystem(spark).qualified(str(folder))
        self._index_path = join_path(self.folder, "index")
        self._ranks_path = join_path(self.folder, "ranks.u32")

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        *,
        end_id: int,
        doc_id: str = "doc_id",
        text: str = "text",
        by_word: bool = True,
    ) -> None:
        """Tokenize each text in full, append `end_id`, and write the ids by ascending `doc_id`.

        The folder must be new or empty. See `TextEncoder` for `by_word`.

        A null or empty text yields only `end_id`, and a very long one gets its own block. Null
        ids sort first. Rows with duplicate ids are all stored, ordered by a hash of their text.
        Empty input produces a completed folder without token files. Other columns are not read.
        """
        require_empty_folder(self.spark, self.folder)
        encoder = TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"), by_word)
        tokenize = partial(
            _tokenize, self.spark.sparkContext.broadcast(encoder), end_id
        )
        texts_df = docs.select(F.col(doc_id).cast("long"), null_to_empty(text)).toDF(
            "doc_id", "text"
        )
        sort_keys = ["doc_id", F.xxhash64("text")]
        sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )

        with scratch_scope(self.spark):
            with overridden(self.spark, _SHUFFLE_CLEANUP_CONF):
                blocks_df = materialize(
                    map_batches(sorted_df, _TOKENIZED_SCHEMA, tokenize), "token-blocks"
                )
            ranked_ids = _rank_ids_by_frequency(blocks_df)
            write_blocks = partial(
                _store, self.folder, ranked_ids, _compute_partition_offsets(blocks_df)
            )
            index_df = map_batches(
                blocks_df.select(*_Block._fields), _INDEX_SCHEMA, write_blocks
            )
            index_df.write.parquet(self._index_path)
        HadoopFileSystem(self.spark).create(self._ranks_path, ranked_ids.tobytes())

    def read(self, *, packed: bool = False) -> DataFrame:
        """Return one row per document: `doc_id`, `start` (token offset), `n_tokens` and `ids`.

        The ids are an array or, with `packed`, a binary value of little-endian 32-bit integers.
        A corrupt block fails the job.
        """
        fs = HadoopFileSystem(self.spark)
        if not fs.exists(self._ranks_path):
            raise FileNotFoundError(f"no finished token files at {self.folder}")
        ranked_ids = np.frombuffer(fs.read_from(self._ranks_path), "<u4")
        index_df = self.spark.read.schema(_INDEX_SCHEMA).parquet(
            literal_path(self._index_path)
        )
        # Each index row represents a megabyte of work, so the index size must not set the parallelism.
        blocks_df = index_df.repartitionByRange(shuffle_partitions(index_df), "start")
        return map_batches(
            blocks_df.sortWithinPartitions("start"),
            f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
            partial(_load, self.folder, ranked_ids, packed),
        )


def pack_block(ranks: np.ndarray) -> bytes:
    """Serialize ranks into a token file block."""
    body = b"".join(streamvbyte.encode(ranks))
    return _HEADER.pack(_MAGIC, len(ranks), zlib.crc32(body)) + body


def unpack_block(block: bytes) -> np.ndarray:
    """Deserialize a token file block into ranks. Raises `ValueError` if the block is corrupt."""
    magic, count, checksum = _HEADER.unpack_from(block)
    body = memoryview(block)[_HEADER.size :]
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("a block of tokens is damaged")
    control_size = streamvbyte.control_size(count)
    return streamvbyte.decode(body[:control_size], body[control_size:], count)


class _Block(NamedTuple):
    """Tokenized documents before rank encoding. `start` is the token offset in partition `part`."""

    part: int
    start: int
    doc_ids: list[int | None]
    lengths: list[int]
    compressed_ids: bytes


_DOCUMENTS_SCHEMA = "doc_ids array<long>, lengths array<int>"
_TOKENIZED_SCHEMA = (
    f"part int, start long, {_DOCUMENTS_SCHEMA}, compressed_ids binary, "
    "n_tokens long, used_ids array<int>, uses array<int>"
)
_INDEX_SCHEMA = (
    f"file string, offset long, length long, start long, {_DOCUMENTS_SCHEMA}"
)


def _tokenize(
    encoder: Broadcast, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    start = 0
    for batch in batches:
        for row_slice in slices(byte_lengths(batch["text"]), SLICE_BYTES):
            encoded = encoder.value.encode(batch["text"][row_slice])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
            id_counts = np.bincount(ids).astype(np.int32)
            used_ids = np.flatnonzero(id_counts).astype(np.int32)
            compressed = pa.compress(ids, "zstd", asbytes=True)
            doc_ids = batch["doc_id"][row_slice].to_pylist()
            lengths = (np.diff(offsets) + 1).tolist()
            block = _Block(partition_id, start, doc_ids, lengths, compressed)
            yield [
                [value] for value in (*block, len(ids), used_ids, id_counts[used_ids])
            ]
            start += len(ids)


def _rank_ids_by_frequency(blocks_df: DataFrame) -> np.ndarray:
    """Return the used token ids by descending frequency, then ascending id.

    The number of rows collected is bounded by the vocabulary size.
    """
    counts_df = blocks_df.select(F.inline(F.arrays_zip("used_ids", "uses")))
    totals = counts_df.groupBy("used_ids").agg(F.sum("uses").alias("uses")).collect()
    ranked = sorted(totals, key=lambda row: (-row.uses, row.used_ids))
    return np.array([row.used_ids for row in ranked], "<u4")


def _compute_partition_offsets(blocks_df: DataFrame) -> dict[int, int]:
    """Return the global token offset at which each sorted partition starts."""
    sizes = dict(sorted(blocks_df.groupBy("part").sum("n_tokens").collect()))
    return dict(zip(sizes, accumulate(sizes.values(), initial=0)))


def _store(
    folder: str,
    ranked_ids: np.ndarray,
    part_starts: Mapping[int, int],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Columns]:
    """Write each run of contiguous blocks to one file, and yield its index rows."""
    id_to_rank = np.zeros(int(ranked_ids.max(initial=0)) + 1, "<u4")
    id_to_rank[ranked_ids] = np.arange(len(ranked_ids))

    blocks = (_Block(*row) for row in iter_rows(batches))
    rebased_blocks = (
        block._replace(start=part_starts[block.part] + block.start) for block in blocks
    )
    block = next(rebased_blocks, None)
    while block:
        entries, end = [], block.start
        with AtomicFileWriter(folder, f"tokens-{block.start:016d}", ".svb") as file:
            while block and block.start == end:
                count = sum(block.lengths)
                ids = np.frombuffer(
                    pa.decompress(block.compressed_ids, 4 * count, "zstd"), "i4"
                )
                byte_range = file.append(pack_block(id_to_rank.take(ids)))
                entries.append((*byte_range, block.start, block.doc_ids, block.lengths))
                block, end = next(rebased_blocks, None), end + count
        yield [[file.name] * len(entries), *zip(*entries)]


def _load(
    folder: str, ranked_ids: np.ndarray, packed: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    with RangeReader(folder) as reader:
        for *location, start, doc_ids, lengths in iter_rows(batches):
            ids, offsets = ranked_ids.take(
                unpack_block(reader.read(*location))
            ), lengths_to_offsets(lengths)
            if len(ids) != offsets[-1]:
                raise ValueError(f"the index does not fit the block at {location}")
            if packed:
                ids_per_doc = [
                    ids[a:b].tobytes() for a, b in pairwise(offsets.tolist())
                ]
            else:
                ids_per_doc = pa.ListArray.from_arrays(offsets, ids.view(np.int32))
            yield [doc_ids, start + offsets[:-1], lengths, ids_per_doc]
