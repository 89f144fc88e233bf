"""Serialize, parse and validate individual WARC 1.1 (ISO 28500) records."""

import gzip
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from breachbook.errors import InvalidInputError

# Version line, media types and revisit profile defined by the WARC specification.
_VERSION = "WARC/1.1"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
_WARC_FIELDS_CONTENT_TYPE = "application/warc-fields"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:invalid"
_GZIP_LEVEL = 4


class OriginalPage(NamedTuple):
    """The page whose response record contains the payload that a revisit record refers to."""

    page_id: int
    url: str | None


class PageRecord(NamedTuple):
    """A response or revisit record. Revisits have a payload size and digest but no payload."""

    page_id: int
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def sha256_hex(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the compressed warcinfo record that starts a WARC file."""
    fields = {"WARC-Filename": file_name, "Content-Type": _WARC_FIELDS_CONTENT_TYPE}
    block = b"software: breachbook\r\nformat: WARC File Format 1.1\r\n"
    return _compress_record(
        "warcinfo", _record_id(file_name, date), date, fields, block
    )


def build_page_record(
    page_id: int,
    url: str | None,
    payload: bytes,
    digest: str,
    duplicate_index: int,
    original: OriginalPage | None,
    date: str,
) -> bytes:
    """Build a compressed response record, or a revisit record if `original` is given.

    `duplicate_index` gives otherwise identical rows distinct record IDs.
    """
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d\r\n\r\n" % len(payload)
    fields = {
        "WARC-Target-URI": _uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
        "Page-ID": page_id,
    }
    record_id = _record_id(page_id, digest, duplicate_index, date)
    if original is None:
        return _compress_record("response", record_id, date, fields, block + payload)
    fields |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original.page_id, digest, 0, date),
        "WARC-Refers-To-Target-URI": _uri(original.url),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _compress_record("revisit", record_id, date, fields, block)


def _uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else _PLACEHOLDER_URL


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, key_parts))).urn}>"


def _compress_record(
    warc_type: str, record_id: str, date: str, fields: dict, block: bytes
) -> bytes:
    """Compress a record as a separate gzip member, so that readers can seek to any record."""
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
    } | fields
    fields |= {
        "WARC-Block-Digest": f"sha256:{sha256_hex(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [_VERSION, *(f"{name}: {value}" for name, value in fields.items())]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, _GZIP_LEVEL, mtime=0
    )


def parse_pages(stream: BinaryIO) -> Iterator[PageRecord]:
    """Yield the page records of an uncompressed stream, raising on a corrupt record."""
    while version := stream.readline():
        if version.rstrip() != _VERSION.encode():
            raise InvalidInputError(f"a record starts with {version[:40]!r}")
        fields = _parse_fields(iter(lambda: stream.readline().rstrip(), b""))
        block = stream.read(int(fields["Content-Length"]))
        digest_matches = fields["WARC-Block-Digest"] == f"sha256:{sha256_hex(block)}"
        if not digest_matches or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise InvalidInputError(f"the record {fields['WARC-Record-ID']} is damaged")
        if fields["WARC-Type"] != "warcinfo":
            yield _build_page_record(fields, block)


def _parse_fields(lines: Iterable[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _build_page_record(fields: dict[str, str], block: bytes) -> PageRecord:
    page_id = int(fields["Page-ID"])
    uri = fields["WARC-Target-URI"]
    url = None if uri == _PLACEHOLDER_URL else uri
    http_header, _, payload = block.partition(_BLANK_LINE)
    if fields["WARC-Type"] == "response":
        digest = sha256_hex(payload)
        return PageRecord(page_id, url, "response", None, len(payload), digest, payload)
    size = int(_parse_fields(http_header.splitlines()[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    return PageRecord(
        page_id, url, "revisit", int(fields["Refers-To-Page-ID"]), size, digest, None
    )
