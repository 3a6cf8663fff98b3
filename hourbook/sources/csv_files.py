"""Read manually maintained CSV files in parallel without dropping or misaligning fields.

Spark's built-in reader processes a multiline file in a single task, supports only one line ending
per file, and lets an unclosed quote consume the rest of the file. This module instead reads the
files as text with the usual input splits and parses them strictly, each against its own header.
The result is materialized once as Parquet.

A split can start inside a quoted field, but this is rare. Each split is therefore parsed
speculatively, assuming it starts on a record boundary, and its task also reports the final quote
state for both possible initial states. These states are propagated through each file, and only
misparsed splits are reparsed. The few records that span a split boundary are reassembled and
parsed last.

A stream cannot retract rows, so it resolves the quote states first, within its query plan. Each
split boundary is then aligned to the start of a record, and tasks read the aligned byte ranges.
"""

from __future__ import annotations

import bz2
import codecs
import gzip
import io
import json
import threading
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hourbook.operators.sizes import core_count, shuffle_partitions
from hourbook.session import is_local, overridden
from hourbook.shipping import ship_library
from hourbook.sources import csv_records
from hourbook.sources.csv_records import (
    MISSING_COLUMN,
    UNCLOSED_QUOTE,
    CsvParseError,
    SegmentKind,
)
from hourbook.sources.files import (
    HadoopFileSystem,
    FileStatus,
    arrow_file_system,
    literal_path,
)
from hourbook.sources.layouts import Layout
from hourbook.sources.scratch import materialize
from hourbook.sources.tables import union_by_name

# Tasks emit metadata rows (notes) alongside the records. `note` is one of these or an error type.
_HEADER = "header"
_FRAGMENT = "fragment"
_ABSENT = "absent"
_OUTLINE = "outline"
_NON_ERROR_NOTES = (_HEADER, _FRAGMENT, _ABSENT, _OUTLINE)
_METADATA_FIELDS = {
    "file": pa.string(),
    "split": pa.int64(),
    "note": pa.string(),
    "detail": pa.string(),
    "record": pa.int64(),
    "place": pa.int64(),
    "fragment": pa.binary(),
}
_RANGE_FIELDS = {"path": pa.string(), "start": pa.int64(), "stop": pa.int64()}
_RANGE_SUMMARY_SCHEMA = pa.schema(
    _RANGE_FIELDS | {"ends_in_quotes": pa.list_(pa.bool_()), "record_end": pa.int64()}
)
_RECORD_RANGE_SCHEMA = pa.schema(_RANGE_FIELDS | {"header": pa.list_(pa.string())})
# Sentinel split offset for records reassembled from fragments.
_REASSEMBLED_SPLIT = -1
_DECOMPRESSORS = {"gz": gzip.open, "bz2": bz2.open}
_CHUNK_BYTES = 1024**2
_HEADER_BYTES = 16 * 1024
_HEADER_THREADS = 16

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"
_split_conf_lock = threading.Lock()


class CsvContent(NamedTuple):
    """The result of reading a set of CSV files.

    Attributes:
        rows: `file` and the layout's columns as strings. Incomplete for malformed files.
        faults: `file`, `fault` and `detail`, with at least one row per malformed file.
        absent: Optional columns missing from at least one file.
    """

    rows: DataFrame
    faults: DataFrame
    absent: set[str]


class _SplitContext(NamedTuple):
    """File-level state needed by the tasks that parse a file's splits.

    `open_records` maps each split's start offset to the offset of the split where its first record
    began, or to None if the split starts on a record boundary.
    """

    header: list[str] | None
    open_records: Mapping[int, int | None]
    ends_in_quotes: bool


_UNSPLIT = _SplitContext(None, {0: None}, False)


@dataclass
class _SplitSummary:
    """Metadata collected by a task for one split of a multi-split file.

    Attributes:
        header: The file's first record. Only set for the first split.
        ends_in_quotes: Whether the split ends inside quotes when it starts outside and inside
            quotes, respectively.
        is_parsed: Whether a split after the first parsed without errors using the sniffed header.
    """

    file: str
    start: int
    length: int
    header: list[str] | None = None
    ends_in_quotes: Sequence[bool] = (False, True)
    is_parsed: bool = False


class _ParseResult(NamedTuple):
    """Materialized parser output, with note counts by type, missing columns and split summaries."""

    stored: DataFrame
    notes: Counter[str]
    absent: set[str]
    outlines: list[_SplitSummary]

    def including(self, other: _ParseResult) -> _ParseResult:
        return self._replace(
            stored=self.stored.union(other.stored), notes=self.notes + other.notes
        )


def read_csv_files(
    spark: SparkSession,
    files: Sequence[FileStatus],
    layout: Layout,
    folder: str | None = None,
) -> CsvContent:
    """Parse and validate all records in `files`. Pass their `folder` if it has no other files."""
    ship_library(spark)
    paths = [folder] if folder else [file.path for file in files]
    headers = _sniff_headers(spark, files)
    parse = partial(_parse_speculatively, layout, spark.sparkContext.broadcast(headers))
    parsed = _repair_splits(
        _parse_and_materialize(_read_lines(spark, paths), layout, parse),
        layout,
        headers,
    )

    notes = parsed.stored.where("note IS NOT NULL").select("file", "note", "detail")
    # Every error has a detail, so the not-null predicate lets Parquet skip pages without any.
    is_error = notes["detail"].isNotNull() & ~notes["note"].isin(*_NON_ERROR_NOTES)
    errors = (
        notes.where(is_error)
        if parsed.notes.keys() - _NON_ERROR_NOTES
        else notes.limit(0)
    )
    if parsed.notes[_HEADER] + parsed.notes[MISSING_COLUMN] != len(files):
        expected_files = spark.createDataFrame(
            pa.table({"file": [file.path for file in files]})
        )
        missing_column_error = (F.lit(MISSING_COLUMN), F.lit(layout.lacking_in([])))
        errors = errors.union(
            expected_files.join(notes, "file", "left_anti").select(
                "file", *missing_column_error
            )
        )
    rows = parsed.stored.where("note IS NULL").select("file", *layout.names)
    return CsvContent(rows, errors.toDF("file", "fault", "detail"), parsed.absent)


def parse_file_stream(files: DataFrame, layout: Layout) -> DataFrame:
    """Parse a stream of binary files into the layout's columns, as strings.

    Spark loads files that fit in one partition. Larger files are split across tasks, which read
    their byte ranges directly in chunks, so these files must be accessible to PyArrow. Compressed
    files are decompressed sequentially by a single task. A malformed file fails its micro-batch.
    """
    ship_library(files.sparkSession)
    split_bytes = files.sparkSession._jconf.filesMaxPartitionBytes()
    fits_partition = F.col("length") <= split_bytes
    is_compressed = F.lower(F.substring_index("path", ".", -1)).isin(*_DECOMPRESSORS)
    parts = [
        files.where(fits_partition).select("path", "content"),
        files.where(~fits_partition & is_compressed).select("path"),
        _split_into_record_ranges(
            files.where(~fits_partition & ~is_compressed), layout, split_bytes
        ),
    ]
    inputs = union_by_name(parts).select("content", "path", "start", "stop", "header")
    schema_ddl = ", ".join(f"{name} string" for name in layout.names)
    return inputs.mapInArrow(partial(_parse_stream_batches, layout), schema_ddl)


def complaint(layout: Layout, file: str, error_type: str, detail: str) -> str:
    """Format a parse error as a human-readable message."""
    if error_type == MISSING_COLUMN:
        return f"upload {layout.name} lacks column {detail} in {file}"
    return f"upload {layout.name} has a broken file, {file}: {error_type.replace('_', ' ')}, {detail}"


@contextmanager
def _translate_csv_errors(layout: Layout, file: str) -> Iterator[None]:
    try:
        yield
    except CsvParseError as error:
        raise ValueError(complaint(layout, file, *error.args)) from None


def _split_into_record_ranges(
    files: DataFrame, layout: Layout, split_bytes: int
) -> DataFrame:
    """Split files into record-aligned byte ranges, shuffling only one metadata row per split."""
    num_partitions = max(
        core_count(files),
        0 if is_local(files.sparkSession) else shuffle_partitions(files),
    )
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = files.select("path", "length", F.explode(starts).alias("start"))
    stop = F.least(F.col("start") + split_bytes, "length").alias("stop")
    return (
        splits.select("path", "start", stop)
        .repartition(num_partitions)
        .mapInArrow(_summarize_ranges, from_arrow_schema(_RANGE_SUMMARY_SCHEMA))
        .repartition("path")
        .mapInArrow(
            partial(_align_ranges, layout), from_arrow_schema(_RECORD_RANGE_SCHEMA)
        )
        .repartition(num_partitions)
    )


def _summarize_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add `ends_in_quotes` and `record_end` to each split.

    These are the final quote state for each initial state, and the offset where a record
    continued from the previous split would end.
    """
    for split in _iter_rows(batches):
        quote_states, record_end = [False, True], None
        for offset, chunk in _iter_range_chunks(
            split["path"], split["start"], split["stop"]
        ):
            quote_states = [
                csv_records.ends_in_quotes(chunk, state) for state in quote_states
            ]
            if record_end is None and (end := csv_records.find_open_record_end(chunk)):
                record_end = offset + end
        summary = {**split, "ends_in_quotes": quote_states, "record_end": record_end}
        yield pa.RecordBatch.from_pylist([summary], _RANGE_SUMMARY_SCHEMA)


def _align_ranges(
    layout: Layout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each file's record-aligned ranges, attaching the header to the ranges that follow it."""
    summaries = sorted(_iter_rows(batches), key=itemgetter("path", "start"))
    for file, splits in groupby(summaries, key=itemgetter("path")):
        boundaries, in_quotes = set(), False
        for split in splits:
            boundaries.add(split["record_end"] if in_quotes else split["start"])
            in_quotes = split["ends_in_quotes"][in_quotes]
            file_size = split["stop"]
        ranges, header = [], None
        for start, stop in pairwise(sorted({*boundaries, file_size} - {None})):
            ranges.append(
                {"path": file, "start": start, "stop": stop, "header": header}
            )
            with _translate_csv_errors(layout, file):
                header = header or _read_first_record(file, start, stop)
        yield pa.RecordBatch.from_pylist(ranges, _RECORD_RANGE_SCHEMA)


def _read_first_record(file: str, start: int, stop: int) -> list[str] | None:
    chunks = map(itemgetter(1), _iter_range_chunks(file, start, stop))
    for kind, content in csv_records.stretches(chunks, False):
        if kind is SegmentKind.WHOLE and (record := csv_records.parse_header(content)):
            return record
    return None


def _parse_stream_batches(
    layout: Layout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for content, *metadata in chain.from_iterable(
        zip(*batch.columns) for batch in batches
    ):
        file, start, stop, header = (value.as_py() for value in metadata)
        if start is None:
            chunks = _iter_file_chunks(file, content.as_buffer())
        else:
            # With the header prepended, a record-aligned range parses like a standalone file.
            header_chunks = [csv_records.serialize_record(header)] if header else []
            chunks = chain(
                header_chunks, map(itemgetter(1), _iter_range_chunks(file, start, stop))
            )
        with _translate_csv_errors(layout, file):
            for rows in _parse_split(layout, file, 0, chunks, _UNSPLIT):
                yield rows.filter(rows["note"].is_null()).select(layout.names)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _sniff_headers(
    spark: SparkSession, files: Sequence[FileStatus]
) -> dict[str, list[str]]:
    """Read a best-effort header from the first bytes of each file that Spark may split."""
    min_partitions = int(
        spark.conf.get(_MIN_PARTITION_NUM_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    partition_bytes = max(
        sum(file.size for file in files) // min_partitions,
        spark._jconf.filesOpenCostInBytes(),
    )
    split_threshold = min(partition_bytes, spark._jconf.filesMaxPartitionBytes())
    paths = [file.path for file in files if file.size > split_threshold]
    read_prefix = partial(HadoopFileSystem(spark).read_start, size=_HEADER_BYTES)

    def read_header(path: str) -> list[str]:
        return (
            _parse_header_or_empty(read_prefix(path).removeprefix(codecs.BOM_UTF8))
            or []
        )

    with ThreadPoolExecutor(_HEADER_THREADS) as pool:
        return dict(zip(paths, pool.map(read_header, paths)))


def _read_lines(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read lines with their file path and their split's `start` and `length` (null if unsplit)."""
    text = spark.read.text(
        list(map(literal_path, paths)), lineSep="\n", recursiveFileLookup=True
    )
    return text.select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("start"),
        F.nullif("_metadata.file_block_length", "_metadata.file_size").alias("length"),
        F.concat("value", F.lit("\n")).cast("binary").alias("line"),
    )


def _parse_and_materialize(
    lines: DataFrame, layout: Layout, parse: Callable
) -> _ParseResult:
    parsed_df = materialize(
        lines.mapInArrow(parse, from_arrow_schema(_output_schema(layout))), "parsed-csv"
    )
    detail = F.when(parsed_df["note"].isin(_ABSENT, _OUTLINE), parsed_df["detail"])
    # Safe to collect: at most about one row per split, less than Spark holds to plan the scan.
    count_rows = (
        parsed_df.where("note IS NOT NULL").groupBy("note", detail).count().collect()
    )
    note_counts = Counter()
    for note, _, count in count_rows:
        note_counts[note] += count
    missing_optional = {name for note, name, _ in count_rows if note == _ABSENT}
    summaries = (
        _SplitSummary(**json.loads(text))
        for note, text, _ in count_rows
        if note == _OUTLINE
    )
    return _ParseResult(
        parsed_df,
        note_counts,
        missing_optional,
        sorted(summaries, key=attrgetter("file", "start")),
    )


def _repair_splits(
    parsed: _ParseResult, layout: Layout, headers: Mapping[str, list[str]]
) -> _ParseResult:
    """Replace the output of misparsed splits and add the records that span split boundaries."""
    misparsed, contexts = [], {}
    for file, group in groupby(parsed.outlines, key=attrgetter("file")):
        context = _build_split_context(summaries := list(group))
        if to_reparse := [
            split
            for split in summaries
            if _needs_reparse(split, context, headers.get(file))
        ]:
            open_records = {
                split.start: context.open_records[split.start] for split in to_reparse
            }
            contexts[file] = context._replace(
                open_records={_REASSEMBLED_SPLIT: None, **open_records}
            )
            misparsed += to_reparse
    if not misparsed:
        return parsed

    spark = parsed.stored.sparkSession
    parse = partial(_parse_known_splits, layout, spark.sparkContext.broadcast(contexts))
    misparsed_keys = [f"{split.file}:{split.start}" for split in misparsed]
    retained_df = parsed.stored.where(
        ~F.concat_ws(":", "file", "split").isin(misparsed_keys)
    )
    split_bytes = max(split.length for split in parsed.outlines)
    reparsed = _reparse_splits(spark, misparsed, split_bytes, layout, parse)
    parsed = parsed._replace(stored=retained_df).including(reparsed)
    if not parsed.notes[_FRAGMENT]:
        return parsed
    return parsed.including(
        _parse_and_materialize(_reassemble_fragments(parsed.stored), layout, parse)
    )


def _needs_reparse(
    split: _SplitSummary, context: _SplitContext, sniffed_header: list[str] | None
) -> bool:
    assumptions_hold = (
        context.open_records[split.start] is None and context.header == sniffed_header
    )
    return context.ends_in_quotes or not (
        split.start == 0 or (split.is_parsed and assumptions_hold)
    )


def _reparse_splits(
    spark: SparkSession,
    splits: list[_SplitSummary],
    split_bytes: int,
    layout: Layout,
    parse: Callable,
) -> _ParseResult:
    lines = _read_lines(spark, {split.file for split in splits})
    lines = lines.where(lines["start"].isin({split.start for split in splits}))
    # Spark derives the split size from the total input size, so pin it to get the same splits.
    with _split_conf_lock, overridden(
        spark, {_MAX_PARTITION_BYTES_KEY: str(split_bytes), _MIN_PARTITION_NUM_KEY: "1"}
    ):
        parsed = _parse_and_materialize(lines, layout, parse)
    split_key = attrgetter("file", "start", "length")
    if set(map(split_key, parsed.outlines)) != set(map(split_key, splits)):
        raise RuntimeError(
            f"the files of upload {layout.name} changed while they were read"
        )
    return parsed


def _reassemble_fragments(parsed_df: DataFrame) -> DataFrame:
    """Concatenate fragments into complete records, in the format returned by `_read_lines`."""
    fragments = parsed_df.where(F.col("note") == _FRAGMENT).groupBy("file", "record")
    records = fragments.agg(
        F.expr("listagg(fragment) WITHIN GROUP (ORDER BY place) AS line")
    )
    encoded_path = F.replace("file", F.lit("%"), F.lit("%25"))
    start = F.lit(_REASSEMBLED_SPLIT).cast("long")
    length = F.lit(None).cast("long")
    return records.select(encoded_path, start, length, "line")


def _group_chunks_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    for split, chunks in groupby(_iter_chunks(batches), key=itemgetter(0)):
        yield split, map(itemgetter(1), chunks)


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, bytes]]:
    """Yield `((file, start, length), chunk)` for consecutive lines from the same split."""
    previous_split = None
    for batch in batches:
        files, starts, lengths, lines = batch.columns
        run_ends = (
            pc.run_end_encode(column).run_ends.to_pylist() for column in (files, starts)
        )
        for first, stop in pairwise(sorted({0, *chain(*run_ends)})):
            file = unquote(files[first].as_py()).replace(":///", ":/", 1)
            split = file, starts[first].as_py(), lengths[first].as_py()
            chunk = b"".join(lines[first:stop].to_numpy(zero_copy_only=False))
            is_file_start = split != previous_split and split[1] == 0
            yield split, chunk.removeprefix(codecs.BOM_UTF8) if is_file_start else chunk
            previous_split = split


def _iter_file_chunks(file: str, content: pa.Buffer | None) -> Iterator[bytes]:
    """Yield an entire file as line-aligned chunks, reading from `content` if provided."""
    source = _open_file(file) if content is None else pa.BufferReader(content)
    open_stream = _DECOMPRESSORS.get(file.rpartition(".")[2].lower(), io.BufferedReader)
    with source, open_stream(source) as stream:
        for index, lines in enumerate(
            iter(partial(stream.readlines, _CHUNK_BYTES), [])
        ):
            chunk = b"".join(lines).removesuffix(b"\n") + b"\n"
            yield chunk if index else chunk.removeprefix(codecs.BOM_UTF8)


def _iter_range_chunks(file: str, start: int, stop: int) -> Iterator[tuple[int, bytes]]:
    """Yield `(offset, chunk)` pairs covering the lines that start within a byte range."""
    with io.BufferedReader(_open_file(file)) as stream:
        if start:
            stream.seek(start - 1)
            stream.readline(stop - start + 1)
        while (offset := stream.tell()) < stop:
            if not (chunk := stream.read(min(_CHUNK_BYTES, stop - offset))):
                return
            if not chunk.endswith(b"\n"):
                chunk += stream.readline().removesuffix(b"\n") + b"\n"
            yield offset, chunk if offset else chunk.removeprefix(codecs.BOM_UTF8)


def _open_file(file: str) -> pa.NativeFile:
    folder, _, name = file.rpartition("/")
    fs, dir_path = arrow_file_system(folder)
    return fs.open_input_file(f"{dir_path}/{name}")


def _summarize_chunks(
    chunks: Iterable[bytes], summary: _SplitSummary
) -> Iterator[bytes]:
    """Yield a split's chunks unchanged while updating `summary` in place."""
    prefix = b""
    for chunk in chunks:
        quote_states = summary.ends_in_quotes
        transitions = {
            state: csv_records.ends_in_quotes(chunk, state)
            for state in set(quote_states)
        }
        summary.ends_in_quotes = [transitions[state] for state in quote_states]
        if summary.start == 0 and summary.header is None:
            prefix += chunk
            summary.header = _parse_header_or_empty(prefix)
        yield chunk


def _summary_note(layout: Layout, summary: _SplitSummary) -> pa.RecordBatch:
    detail = json.dumps(vars(summary))
    return _build_batch(
        layout, summary.file, summary.start, note=[_OUTLINE], detail=[detail]
    )


def _parse_header_or_empty(prefix: bytes) -> list[str] | None:
    """Parse the header, returning `[]` if malformed. Parsing the split reports the error later."""
    try:
        return csv_records.parse_header(prefix)
    except CsvParseError:
        return []


def _build_split_context(summaries: Sequence[_SplitSummary]) -> _SplitContext:
    open_records, origin_split = {}, None
    for split in summaries:
        open_records[split.start] = origin_split
        # Records that span consecutive split boundaries are reassembled as a single block.
        if not split.ends_in_quotes[origin_split is not None]:
            origin_split = None
        elif origin_split is None:
            origin_split = split.start
    return _SplitContext(
        summaries[0].header or [], open_records, origin_split is not None
    )


def _parse_speculatively(
    layout: Layout, headers: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse each split assuming it starts on a record boundary.

    For multi-split files, also emit a summary of each split.
    """
    for (file, start, length), chunks in _group_chunks_by_split(batches):
        if length is None:
            yield from _parse_or_record_error(layout, file, start, chunks, _UNSPLIT)
            continue
        summary = _SplitSummary(file, start, length)
        chunks = _summarize_chunks(chunks, summary)
        assumed_context = _SplitContext(
            headers.value.get(file, []), {start: None}, False
        )
        if start == 0:
            yield from _parse_or_record_error(
                layout, file, start, chunks, assumed_context
            )
        else:
            # A wrong assumption can cause errors or oversized records, so defer to the repair pass.
            with suppress(CsvParseError):
                yield from _parse_split(
                    layout, file, start, chunks, assumed_context, _CHUNK_BYTES
                )
                summary.is_parsed = True
        # Drain any chunks left after an error so the summary covers the entire split.
        deque(chunks, maxlen=0)
        yield _summary_note(layout, summary)


def _parse_known_splits(
    layout: Layout, splits: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse only the splits whose initial state is given in the `splits` broadcast."""
    for (file, start, length), chunks in _group_chunks_by_split(batches):
        if start in splits.value[file].open_records:
            yield from _parse_or_record_error(
                layout, file, start, chunks, splits.value[file]
            )
            yield _summary_note(layout, _SplitSummary(file, start, length))


def _parse_or_record_error(
    layout: Layout,
    file: str,
    start: int,
    chunks: Iterable[bytes],
    splits: _SplitContext,
) -> Iterator[pa.RecordBatch]:
    try:
        yield from _parse_split(layout, file, start, chunks, splits)
    except CsvParseError as error:
        yield _build_batch(
            layout, file, start, note=[error.args[0]], detail=[error.args[1]]
        )


def _parse_split(
    layout: Layout,
    file: str,
    start: int,
    chunks: Iterable[bytes],
    splits: _SplitContext,
    max_record_bytes: int = csv_records.MAX_RECORD_BYTES,
) -> Iterator[pa.RecordBatch]:
    if splits.ends_in_quotes:
        raise CsvParseError(UNCLOSED_QUOTE, "still open at the end of the file")
    header, origin_split = splits.header if start else None, splits.open_records[start]
    for kind, content in csv_records.stretches(
        chunks, origin_split is not None, max_record_bytes
    ):
        if kind is SegmentKind.BEGUN and splits == _UNSPLIT:
            raise csv_records.unclosed_quote(content)
        if kind is not SegmentKind.WHOLE:
            # A split can finish one partial record and then start another, so preserve that order.
            record_id = start if origin_split is None else origin_split
            sort_key = 2 * start + (kind is SegmentKind.BEGUN)
            fragment_keys = {"record": [record_id], "place": [sort_key]}
            yield _build_batch(
                layout,
                file,
                start,
                note=[_FRAGMENT],
                fragment=[content],
                **fragment_keys,
            )
            continue
        records = csv_records.parse_records(content)
        if records and header is None:
            header = records.pop(0)
            yield _header_notes(layout, file, header)
        if records:
            columns = csv_records.transpose_records(records, len(header))
            columns_by_name = {
                name: columns[index] for name, index in layout.places_in(header).items()
            }
            yield _build_batch(
                layout, file, start, note=[None] * len(records), **columns_by_name
            )


def _header_notes(layout: Layout, file: str, header: list[str]) -> pa.RecordBatch:
    if missing_required := layout.lacking_in(header):
        raise CsvParseError(MISSING_COLUMN, missing_required)
    missing_optional = layout.without(*layout.places_in(header)).names
    return _build_batch(
        layout,
        file,
        0,
        note=[_HEADER, *[_ABSENT] * len(missing_optional)],
        detail=[None, *missing_optional],
    )


def _output_schema(layout: Layout) -> pa.Schema:
    return pa.schema(_METADATA_FIELDS | dict.fromkeys(layout.names, pa.string()))


def _build_batch(
    layout: Layout, file: str, start: int, **columns: Sequence
) -> pa.RecordBatch:
    """Build a record batch matching `_output_schema`, filling omitted columns with nulls."""
    num_rows = len(columns["note"])
    schema = _output_schema(layout)
    columns |= {"file": pa.repeat(file, num_rows), "split": pa.repeat(start, num_rows)}
    arrays = [
        pa.array(columns.get(field.name, pa.nulls(num_rows)), field.type)
        for field in schema
    ]
    return pa.record_batch(arrays, schema)
