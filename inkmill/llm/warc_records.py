"""Read and write individual WARC 1.1 records (ISO 28500) and format their CDXJ index lines."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
from urllib.parse import quote

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the format used by web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(page: dict, date: str) -> bytes:
    """Serialize ``page_id, url, payload`` as a gzipped record, a revisit if ``original`` is set."""
    payload = page["payload"]
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_record_id(page["name"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
    }
    if original:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = _format_record_id(original["name"])
        headers["WARC-Refers-To-Target-URI"] = _escape_uri(original["url"])
        headers["WARC-Refers-To-Date"] = date
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _format_headers("WARC/1.1", headers) + block + _BLANK_LINE,
        compresslevel=3,
        mtime=0,
    )


def format_index_line(
    url: str | None, date: str, filename: str, offset: int, length: int
) -> str:
    """Format a CDXJ line: a SURT-style sort key, the timestamp and the record's location."""
    uri = _escape_uri(url)
    host, _, path = uri.lower().split("://", 1)[-1].partition("/")
    location = {
        "url": uri,
        "filename": filename,
        "offset": str(offset),
        "length": str(length),
    }
    sort_key = f"{','.join(reversed(host.split('.')))})/{path.partition('#')[0]}"
    return f"{sort_key} {re.sub('[^0-9]', '', date)} {json.dumps(location)}\n"


def read_record(data: bytes) -> dict:
    """Parse one record, optionally gzipped. An HTTP message's payload is its undecoded body."""
    record = gzip.decompress(data) if data[:2] == _GZIP_MAGIC else data
    raw_headers, _, body = record.partition(_BLANK_LINE)
    if not raw_headers.startswith(b"WARC/"):
        raise ValueError("no WARC record starts here")
    lines = re.sub("\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    parts = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in parts}
    length = int(headers.get("content-length", -1))
    if not 0 <= length <= len(body):
        raise ValueError("the WARC record is cut short")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = body[:length].partition(_BLANK_LINE)[2] if is_http else body[:length]
    is_revisit = headers.get("warc-type") == "revisit"
    declared_digest = (
        headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    )
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": headers.get("warc-page-id"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "original_id": headers.get("warc-refers-to"),
        "payload_digest": declared_digest if is_revisit else payload_digest(payload),
        "payload": None if is_revisit else payload,
    }


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _format_record_id(hex_id: str) -> str:
    return f"<urn:uuid:{hex_id[:8]}-{hex_id[8:12]}-{hex_id[12:16]}-{hex_id[16:20]}-{hex_id[20:32]}>"


def _escape_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters, which would break a header or index line."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )
