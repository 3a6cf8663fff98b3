"""Web archive that stores pages in WARC files, with a capture index for lookup by URL.

Tasks write records to `warc/`. A `CaptureIndex` in `index/` holds one CDXJ line per record: its
URL key, timestamp and location as JSON. Only files referenced by the index belong to the archive.
Payloads are deduplicated: one page stores the payload, and its duplicates get revisit records.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.llm.batches import SLICE_BYTES, Columns, iter_rows, map_batches
from hourbook.llm.capture_index import CaptureIndex
from hourbook.llm.columns import null_to_empty
from hourbook.llm.storage import AtomicFileWriter, RangeReader, require_empty_folder
from hourbook.llm.urls import key_ranges, url_key
from hourbook.llm.warc_records import REVISIT, Page, Record, pack_record, unpack_record
from hourbook.operators.sizes import shuffle_partitions
from hourbook.operators.skew import lookup_join
from hourbook.sources.files import HadoopFileSystem, join_path
from hourbook.sources.scratch import scratch_scope, materialize

_LOCATION_SCHEMA = "file string, offset long, length long"
_WRITTEN_SCHEMA = (
    f"page_id long, url string, digest string, is_original boolean, {_LOCATION_SCHEMA}"
)
_CAPTURE_SCHEMA = f"page_id long, url string, digest string, {_LOCATION_SCHEMA}, original struct<{_LOCATION_SCHEMA}>"
# Bounds memory use: index rows are buffered until their file is closed and has its final name.
_MAX_FILE_RECORDS = 100_000
# Records in the same file block of this size are read by one task, in offset order.
_NEIGHBOURHOOD_BYTES = 1024**2


class WebArchive:
    """A WARC archive and its capture index in a shared folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = HadoopFileSystem(spark).qualified(str(folder))
        self.index = CaptureIndex(spark, join_path(self.folder, "index"))
        self._records = join_path(self.folder, "warc")

    def write(
        self,
        pages: DataFrame,
        *,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 100,
        file_bytes: int = 1024**3,
        block_lines: int = 1000,
    ) -> None:
        """Write one record per row of `page_id`, `url` and `html` to a new or empty folder.

        Identical payloads of at least `min_revisit_bytes` are deduplicated. The page with the
        lowest id (ties broken by lowest URL) gets the response record; the others get revisits.

        Null html becomes an empty payload, and payloads are never truncated. A null or empty URL
        is recorded as about:blank and matched by a null lookup. A page without an id is never the
        target of a revisit. Duplicate rows produce duplicate records, and empty input produces an
        empty archive. Other columns are ignored.
        """
        require_empty_folder(self.spark, self.folder)
        capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
        payloads = pages.select(
            F.col("page_id").cast("long"),
            "url",
            null_to_empty("html").cast("binary").alias("payload"),
        ).withColumn("digest", F.sha2("payload", 256))
        write_partition = partial(
            _write_records,
            self._records,
            f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
            file_bytes,
        )

        with scratch_scope(self.spark):
            originals = materialize(
                _find_original_pages(payloads, min_revisit_bytes), "shared-payloads"
            )
            records = lookup_join(payloads, originals, ["digest"]).select(
                *payloads.columns, "original"
            )
            written = materialize(
                map_batches(records, _WRITTEN_SCHEMA, write_partition), "captures"
            )
            self.index.write(
                _build_index_lines(written, f"{capture_time:%Y%m%d%H%M%S}"), block_lines
            )

    def find(
        self, urls: DataFrame, *, url: str = "url", match: str = "exact"
    ) -> DataFrame:
        """Return one index entry per capture that matches any of the URLs; see `key_ranges`.

        Columns: `url_key`, `timestamp`, `page_id`, `url`, `digest`, the record's `file`, `offset`
        and `length`, and for a revisit, the location of its response as the `original` struct.
        """
        ranges = urls.select(F.inline(key_ranges(url, match)))
        lines = self.index.search(ranges, may_overlap=match != "exact")
        parts = F.split("line", " ", 3)
        capture = F.from_json(parts[2], _CAPTURE_SCHEMA).alias("capture")
        entries = lines.select(
            parts[0].alias("url_key"), parts[1].alias("timestamp"), capture
        )
        return entries.select("url_key", "timestamp", "capture.*")

    def read(self, captures: DataFrame) -> DataFrame:
        """Fetch the records for the index entries with range reads. A corrupt record fails the job.

        Columns: `page_id`, `url` and `record_type` from the record's headers, and the full `payload`.
        For a revisit, the payload comes from its response and `refers_to` is that response's page id.
        """
        locations = captures.select("file", "offset", "length", "original")
        offset_bucket = F.expr(f"offset div {_NEIGHBOURHOOD_BYTES}")
        partitioned = locations.repartition(
            shuffle_partitions(locations), "file", offset_bucket
        )
        return map_batches(
            partitioned.sortWithinPartitions("file", "offset"),
            "page_id long, url string, record_type string, refers_to long, payload binary",
            partial(_read_records, self._records),
        )


def _find_original_pages(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `digest` and `original` page of each duplicated payload of at least `min_bytes`."""
    candidate = F.when(F.isnotnull("page_id"), F.struct("page_id", "url"))
    by_digest = payloads.filter(F.length("payload") >= min_bytes).groupBy("digest")
    digest_counts = by_digest.agg(
        F.min(candidate).alias("original"), F.count("*").alias("pages")
    )
    return digest_counts.filter("pages > 1").drop("pages")


def _build_index_lines(written: DataFrame, timestamp: str) -> DataFrame:
    location = F.min(F.struct("file", "offset", "length")).alias("original")
    responses = written.filter("is_original").groupBy("digest").agg(location)
    original = F.when(~F.col("is_original"), F.col("original")).alias("original")
    capture = F.struct(*written.drop("is_original").columns, original)
    resolved = lookup_join(
        written, materialize(responses, "response-places"), ["digest"]
    )
    return resolved.select(
        F.concat_ws(" ", url_key("url"), F.lit(timestamp), F.to_json(capture))
    )


def _write_records(
    folder: str, date: str, file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Write records and yield their locations. `is_original` is null unless deduplication applies."""
    rows = iter_rows(batches)
    for file_index, first_row in enumerate(rows):
        stem = f"pages-{TaskContext.get().partitionId():05d}-{file_index:03d}"
        index_rows = []
        with AtomicFileWriter(folder, stem, ".warc.gz") as writer:
            for page_id, url, payload, digest, original_fields in chain(
                [first_row], rows
            ):
                page, original = Page(page_id, url), original_fields and Page(
                    **original_fields
                )
                is_original = original and page == original
                record = pack_record(
                    page, payload, digest, date, None if is_original else original
                )
                index_rows.append((*page, digest, is_original, *writer.append(record)))
                if writer.size >= file_bytes or len(index_rows) >= _MAX_FILE_RECORDS:
                    break
        *metadata_columns, offsets, lengths = zip(*index_rows)
        yield [*metadata_columns, [writer.name] * len(index_rows), offsets, lengths]


def _read_records(folder: str, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    with RangeReader(folder) as reader, RangeReader(folder) as response_reader:

        @lru_cache(maxsize=16)
        def read_response(file: str, offset: int, length: int) -> Record:
            return unpack_record(response_reader.read(file, offset, length))

        buffered_rows, buffered_bytes = [], 0
        for *location, original in iter_rows(batches):
            record = unpack_record(reader.read(*location))
            headers, payload, refers_to = *record, None
            if headers["WARC-Type"] == REVISIT:
                response = read_response(**original)
                if response.headers["WARC-Record-ID"] != headers["WARC-Refers-To"]:
                    raise ValueError(
                        f"the index names the wrong response for {location}"
                    )
                payload, refers_to = response.payload, response.page_id
            target_uri, record_type = headers["WARC-Target-URI"], headers["WARC-Type"]
            buffered_rows.append(
                (record.page_id, target_uri, record_type, refers_to, payload)
            )
            buffered_bytes += len(target_uri) + len(payload)
            if buffered_bytes >= SLICE_BYTES:
                yield list(zip(*buffered_rows))
                buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield list(zip(*buffered_rows))
