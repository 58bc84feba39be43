"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

# Header values required by the standard, plus a custom header for the page id.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_PAGE_ID_HEADER = "Page-ID"

_NO_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 4


def digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_record_id(name: str) -> str:
    """Return a deterministic record id (UUIDv5) for ``name``."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else _NO_URL


def _build_gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header_text = "WARC/1.1" + "".join(
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return (
        compressor.compress(
            b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])
        )
        + compressor.flush()
    )


def build_warcinfo_member(name: str, date: str) -> bytes:
    """Build the warcinfo record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": make_record_id(name),
        "WARC-Date": date,
    }
    fields = b"software: hopledger\r\nformat: WARC File Format 1.1\r\n"
    return _build_gzip_member(
        {**headers, "Content-Type": "application/warc-fields"}, fields
    )


def build_page_member(
    name: str,
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: tuple[str, str | None] | None,
) -> bytes:
    """Build a response record, or a revisit if ``original`` is the (name, URL) of a response with the same payload."""
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(name),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": _HTTP_RESPONSE,
        _PAGE_ID_HEADER: page_id,
    }
    if not original:
        return _build_gzip_member(headers, http_headers + _BLANK_LINE + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original[0]),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original[1]),
        "WARC-Refers-To-Date": date,
    }
    return _build_gzip_member(headers | revisit_headers, http_headers + _BLANK_LINE)


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from a decompressed stream. Raise ``ValueError`` on a corrupt record."""
    while version := stream.readline():
        lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
        headers = dict(line.split(": ", 1) for line in lines)
        block = stream.read(int(headers.get("Content-Length", 0)))
        has_valid_framing = (
            version.startswith(b"WARC/")
            and stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        )
        if (
            not has_valid_framing
            or headers.get("WARC-Block-Digest") != f"sha1:{digest(block)}"
        ):
            raise ValueError(f"damaged WARC record {headers.get('WARC-Record-ID')}")
        record_type = headers["WARC-Type"]
        expected_digest = headers.get("WARC-Payload-Digest", "").removeprefix("sha1:")
        payload = block.partition(_BLANK_LINE)[2] if record_type == "response" else None
        if payload is not None and digest(payload) != expected_digest:
            raise ValueError(
                f"the payload of WARC record {headers['WARC-Record-ID']} does not have its digest"
            )
        if record_type in ("response", "revisit"):
            yield {
                "record_id": headers["WARC-Record-ID"],
                "record_type": record_type,
                "page_id": (
                    int(headers[_PAGE_ID_HEADER])
                    if _PAGE_ID_HEADER in headers
                    else None
                ),
                "url": headers["WARC-Target-URI"],
                "original_id": headers.get("WARC-Refers-To"),
                "payload_digest": expected_digest,
                "payload_bytes": None if payload is None else len(payload),
                "payload": payload,
            }
