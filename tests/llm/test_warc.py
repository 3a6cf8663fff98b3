"""Tests for web archives: WARC conformance, index lookups, and exact round trips.

All URLs and pages are synthetic.
"""

from __future__ import annotations

import gzip
import re
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from hourbook.llm.queries import archived_pages
from hourbook.llm.storage import AtomicFileWriter
from hourbook.llm.urls import key_ranges, url_key
from hourbook.llm.warc import WebArchive
from hourbook.session import overridden
from tests.llm.support import read_test_rows, add_conflicting_columns
from tests.support import columns, data_dir, collect_sorted_tuples

PAGE_SCHEMA = pa.schema({"page_id": "int64", "url": "string", "html": "string"})
HOSTS = (
    "example.com",
    "docs.example.com",
    "example.com:8080",
    "example-shop.com",
    "example.org",
)


def make_pages_df(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(PAGE_SCHEMA.names, row)) for row in rows], PAGE_SCHEMA
    )
    return add_conflicting_columns(
        spark.createDataFrame(table), "digest", "original", "payload", "low"
    )


def read_warc_records(archive_dir: Path) -> list[tuple[dict, bytes]]:
    """Read all records sequentially, following the WARC specification."""
    records = []
    for path in archive_dir.glob("warc/*.warc.gz"):
        with gzip.open(path) as stream:
            while version := stream.readline():
                assert version == b"WARC/1.1\r\n"
                lines = (
                    line.decode("ascii") for line in iter(stream.readline, b"\r\n")
                )
                headers = dict(
                    line.removesuffix("\r\n").split(": ", 1) for line in lines
                )
                records.append((headers, stream.read(int(headers["Content-Length"]))))
                assert stream.read(4) == b"\r\n\r\n"
    return records


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    """Archive 500 pages across five hosts, plus 250 captures of one URL with identical payloads."""
    rows = [(i, f"https://{HOSTS[i % 5]}/p/{i}", f"page {i}") for i in range(500)]
    rows += [(i, "http://busy.example.net/", "same " * 30) for i in range(500, 750)]
    archive_dir = tmp_path_factory.mktemp("crawl") / "with [odd] name"
    archive = WebArchive(spark, archive_dir)
    captured_at = datetime(2025, 6, 1, 8, 30, tzinfo=UTC)
    archive.write(
        make_pages_df(spark, rows),
        captured_at=captured_at,
        file_bytes=9_000,
        block_lines=10,
    )
    return archive, archive_dir


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "https://www.Example.com:443/A?y=1&x=2#top": "com,example)/a?x=2&y=1",
        " http://ada@www2.docs.example.com.:8080 ": "com,example,docs:8080)/",
        "example.com?q=a b\nc": "com,example)/?q=a%20b%20c",
        "http://example.com/a@b:80?": "com,example)/a@b:80",
        "not a url": "not%20a%20url)/",
        None: ")/",
    }
    assert (
        dict(columns(spark, url=list(expected)).select("url", url_key("url")).collect())
        == expected
    )


def test_files_conform_to_warc_spec(crawl):
    records = read_warc_records(crawl[1])
    type_counts = Counter(headers["WARC-Type"] for headers, _ in records)
    assert type_counts == {"response": 501, "revisit": 249}
    blocks_by_id = {headers["WARC-Record-ID"]: block for headers, block in records}
    assert len(blocks_by_id) == 750
    for headers, block in records:
        assert headers["WARC-Date"] == "2025-06-01T08:30:00Z"
        if headers["WARC-Type"] == "revisit":
            assert block.endswith(b"Content-Length: 150\r\n\r\n")
            block = blocks_by_id[headers["WARC-Refers-To"]]
        payload = block.partition(b"\r\n\r\n")[2]
        assert headers["WARC-Payload-Digest"] == f"sha256:{sha256(payload).hexdigest()}"


def test_secondary_index_points_to_sorted_blocks(crawl):
    lines, index_dir = [], crawl[1] / "index"
    for blocks_path, index_path in zip(
        sorted(index_dir.glob("*.gz")), sorted(index_dir.glob("*.idx"))
    ):
        for first_key, last_key, *byte_range in map(
            str.split, index_path.read_text().splitlines()
        ):
            offset, length = map(int, byte_range)
            gzip_member = blocks_path.read_bytes()[offset : offset + length]
            entries = gzip.decompress(gzip_member).decode().splitlines()
            assert len(entries) <= 10 and (
                entries[0].split()[0],
                entries[-1].split()[0],
            ) == (first_key, last_key)
            lines += entries
    assert len(lines) == 750 and lines == sorted(lines)


@pytest.mark.parametrize(
    ("match", "urls", "expected"),
    [
        (
            "exact",
            ["HTTP://www.example.com/p/10#x", "example.com/p/10", "example.com/p/1"],
            [10],
        ),
        ("exact", ["a.aaa", "z.zzz", None], []),
        ("exact", ["busy.example.net"], range(500, 750)),
        (
            "prefix",
            ["example.org/p/4", "example.org/p/44"],
            [4, 44, 49, *range(404, 500, 5)],
        ),
        ("host", ["example.com/any"], [i for i in range(500) if i % 5 in (0, 2)]),
        ("domain", ["example.com"], [i for i in range(500) if i % 5 < 3]),
    ],
)
def test_lookups_return_each_capture_once(spark, crawl, match, urls, expected):
    archive, _ = crawl
    captures_df = archive.find(columns(spark, url=urls), match=match)
    assert sorted(row.page_id for row in captures_df.collect()) == list(expected)


@pytest.mark.parametrize(
    ("match", "expected"), [("exact", [99]), ("prefix", [9, 94, 99])]
)
def test_many_lookups_in_one_block_return_each_capture_once(
    spark, crawl, match, expected
):
    missing_urls = [f"example.org/p/95/{i}" for i in range(5_000)]
    boundary_urls = [
        "example.org/p/9" if match == "prefix" else "example.org/p/90",
        "example.org/p/99",
    ]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        captures_df = crawl[0].find(
            columns(spark, url=missing_urls + boundary_urls), match=match
        )
        assert sorted(row.page_id for row in captures_df.collect()) == expected


def test_lookup_prunes_blocks_by_key_range(spark, crawl):
    def find_blocks(url):
        ranges_df = columns(spark, url=[url]).select(
            F.inline(key_ranges("url", "exact"))
        )
        return crawl[0].index.blocks_for(ranges_df).collect()

    assert len(find_blocks("example.org/p/249")) == 1
    assert find_blocks("zzz.zzz") == []
    assert len({block.file for block in find_blocks("busy.example.net")}) > 1


def test_edge_case_pages_round_trip(spark, tmp_path, any_size):
    threshold_html = "é" * 50
    short_html = "x" * 99
    long_html = "\r\n\r\nWARC/1.1\r\n" * 300_000
    pages = {
        (5, "http://a.example/", threshold_html): ("revisit", 3),
        (3, "http://b.example/", threshold_html): ("response", None),
        (3, "http://c.example/", threshold_html): ("revisit", 3),
        (None, "http://d.example/", threshold_html): ("revisit", 3),
        (6, None, short_html): ("response", None),
        (7, "", short_html): ("response", None),
        (8, "http://a.example/é\u2028 \r\nWARC-Type: forged", None): ("response", None),
        (9, "http://a.example/", ""): ("response", None),
        (-1, "http://a.example/long", long_html): ("response", None),
    }
    rows = [*pages, *list(pages)[:2]]
    archive = WebArchive(spark, tmp_path)
    archive.write(make_pages_df(spark, rows))
    records = archive.read(archive.find(make_pages_df(spark, rows))).toArrow()
    expected = [(row[0], *pages[row], (row[2] or "").encode()) for row in rows]
    assert Counter(collect_sorted_tuples(records.drop_columns("url"))) == Counter(
        expected
    )
    assert all(re.fullmatch("[!-~]+", url) for url in records["url"].to_pylist())


def test_empty_input_creates_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    archive = WebArchive(spark, tmp_path)
    archive.write(make_pages_df(spark, []))
    assert (
        archive.read(archive.find(columns(spark, url=["example.com"]))).collect() == []
    )
    with pytest.raises(FileExistsError):
        archive.write(make_pages_df(spark, []))


def test_read_fails_on_truncated_file(spark, tmp_path):
    archive = WebArchive(spark, tmp_path)
    pages_df = make_pages_df(spark, [(1, "example.com", "text")])
    archive.write(pages_df)
    [path] = tmp_path.glob("warc/*.warc.gz")
    # Deliberately truncate the file.
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(PythonException, match="ends before"):
        archive.read(archive.find(pages_df)).collect()


def test_retried_write_leaves_one_complete_file(tmp_path):
    with pytest.raises(InterruptedError), AtomicFileWriter(
        f"file:{tmp_path}", "part", ".bin"
    ) as writer:
        writer.append(b"half")
        raise InterruptedError
    for _ in range(2):
        with AtomicFileWriter(f"file:{tmp_path}", "part", ".bin") as writer:
            assert [writer.append(b"half"), writer.append(b" and half")] == [
                (0, 4),
                (4, 9),
            ]
    assert [path.read_bytes() for path in tmp_path.glob("*.bin")] == [b"half and half"]


def test_archived_pages_round_trips_every_page(spark):
    expected, first_id_by_payload = [], {}
    for row in sorted(read_test_rows("pages"), key=lambda row: row["page_id"]):
        page_id = row["page_id"]
        payload = (row["html"] or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *type_and_ref)
        )
    assert collect_sorted_tuples(archived_pages(spark, data_dir("sf0.01"))) == expected
