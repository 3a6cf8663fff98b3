"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# Standard WARC profile URI for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_GZIP, _LEVEL = 31, 3


class Page(NamedTuple):
    """The source page of a record's payload."""

    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        """The percent-encoded URL for use in a header, or about:blank if it is missing."""
        return quote(self.url, safe=string.punctuation) if self.url else "about:blank"

    def record_id(self, digest: str, date: str) -> str:
        """Return a deterministic id, so a revisit can reference its response without reading it."""
        name = f"{self.page_id} {self.url} {digest} {date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


class Record(NamedTuple):
    """A parsed record: its WARC headers and its payload without the HTTP headers."""

    headers: dict[str, str]
    payload: bytes

    @property
    def page_id(self) -> int | None:
        """The id in the extension header `WARC-Page-ID`."""
        return (
            int(self.headers["WARC-Page-ID"])
            if "WARC-Page-ID" in self.headers
            else None
        )


def pack_record(
    page: Page, payload: bytes, digest: str, date: str, original: Page | None
) -> bytes:
    """Serialize a response record or, if `original` is given, a revisit record with no payload."""
    block = _HTTP_HEAD % len(payload) + _BLANK_LINE + (b"" if original else payload)
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": page.record_id(digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest, date),
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
        }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join([_VERSION, *lines]).encode()
    return zlib.compress(_BLANK_LINE.join([header_bytes, block, b""]), _LEVEL, _GZIP)


def unpack_record(member: bytes) -> Record:
    """Parse the record in a gzip member; raise `ValueError` or `zlib.error` if it is corrupt."""
    header_bytes, _, body = zlib.decompress(member, _GZIP).partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers.get("Content-Length", -1))
    if version != _VERSION or body[length:] != _BLANK_LINE:
        raise ValueError("not a whole WARC record")
    return Record(headers, body[body.index(_BLANK_LINE) + len(_BLANK_LINE) : length])
