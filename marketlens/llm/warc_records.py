"""Serialization and parsing of WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import re
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WINDOW_BITS = 31
_GZIP_LEVEL = 3


class Capture(NamedTuple):
    """The fields that identify an archived page."""

    page_id: int | None
    url: str | None
    payload_digest: str

    @property
    def record_id(self) -> str:
        """A deterministic id derived from the capture, so a revisit can reference a record written by another task."""
        return uuid.uuid5(uuid.NAMESPACE_URL, ascii(tuple(self))).urn

    @property
    def target(self) -> str:
        """The URL escaped for use in a WARC header, or about:blank if it is missing."""
        return re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), self.url or "about:blank"
        )


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no payload and references the record that stores it."""

    record_type: str
    page_id: int | None
    payload_digest: str
    refers_to_record: str | None
    payload: bytes | None


def build_response_record(page: Capture, payload: bytes, date: str) -> bytes:
    return _build_record(
        RESPONSE, page, date, {}, _HTTP_HEADER_TEMPLATE % len(payload) + payload
    )


def build_revisit_record(
    page: Capture, original: Capture, payload_bytes: int, date: str
) -> bytes:
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{original.record_id}>",
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
    }
    return _build_record(
        REVISIT, page, date, revisit_headers, _HTTP_HEADER_TEMPLATE % payload_bytes
    )


def parse_record(gzip_member: bytes | memoryview) -> Record:
    """Parse a record, raising ValueError if it is corrupt or its payload does not match its digest."""
    try:
        header_text, _, body = zlib.decompress(
            gzip_member, _GZIP_WINDOW_BITS
        ).partition(_BLANK_LINE)
    except zlib.error as error:
        raise ValueError(f"not a whole gzip member: {error}") from error
    version, *lines = header_text.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers["Content-Length"])
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("not a whole WARC record")

    digest = base64.b32decode(
        headers["WARC-Payload-Digest"].removeprefix("sha1:")
    ).hex()
    payload = (
        body[:length].partition(_BLANK_LINE)[2]
        if headers["WARC-Type"] == RESPONSE
        else None
    )
    if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError("the payload does not match its digest")
    page_id = int(headers["Page-ID"]) if "Page-ID" in headers else None
    return Record(
        headers["WARC-Type"],
        page_id,
        digest,
        headers.get("WARC-Refers-To", "").strip("<>") or None,
        payload,
    )


def _build_record(
    record_type: str, page: Capture, date: str, extra_headers: dict, block: bytes
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{page.record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page.payload_digest)).decode()}",
        **extra_headers,
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header_text.encode() + _BLANK_LINE + block + _BLANK_LINE,
        _GZIP_LEVEL,
        _GZIP_WINDOW_BITS,
    )
