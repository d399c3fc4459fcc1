"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote, unquote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "about:invalid"
_URL_PUNCTUATION = "!#$&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A page's WARC record. A revisit has no `payload`, only the original's size and digest."""

    page_id: int | None
    url: str | None
    record_type: str
    record_id: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_record: str | None
    payload: bytes | None


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(record: Record, date: str) -> bytes:
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (record.payload or b"")
    is_revisit = record.record_type == "revisit"
    warc_headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{record.record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(record.url or _UNKNOWN_URL, _URL_PUNCTUATION + "%"),
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{record.refers_to_record}>" if is_revisit else None,
        "Page-ID": record.page_id,
        "Page-URL": record.url and quote(record.url, _URL_PUNCTUATION),
        "Refers-To-Page-ID": record.refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _format_header("WARC/1.1", warc_headers) + block + _BLANK_LINE, 4, mtime=0
    )


def parse_record(gzip_member: bytes) -> Record:
    """Parse the output of `format_record`. Raise `ValueError` on a payload digest mismatch."""
    warc_headers, body = _parse_header(gzip.decompress(gzip_member))
    http_headers, payload = _parse_header(body[: int(warc_headers["Content-Length"])])
    is_revisit = warc_headers["WARC-Type"] == "revisit"
    payload_digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if not is_revisit and digest(payload) != payload_digest:
        raise ValueError(
            f"the payload of {warc_headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to, url = map(
        warc_headers.get, ("Page-ID", "Refers-To-Page-ID", "Page-URL")
    )
    return Record(
        page_id=page_id and int(page_id),
        url=url and unquote(url),
        record_type=warc_headers["WARC-Type"],
        record_id=warc_headers["WARC-Record-ID"].strip("<>"),
        payload_bytes=(
            int(http_headers["Content-Length"]) if is_revisit else len(payload)
        ),
        payload_digest=payload_digest,
        refers_to=refers_to and int(refers_to),
        refers_to_record=(
            warc_headers["WARC-Refers-To"].strip("<>") if is_revisit else None
        ),
        payload=None if is_revisit else payload,
    )


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
