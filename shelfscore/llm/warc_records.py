"""Encode and decode individual WARC 1.1 records (ISO 28500), uncompressed or with one gzip member per record."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Mapping
from urllib.parse import quote

RECORD_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 31
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC extension fields that store the caller's page IDs.
PAGE_FIELD = "WARC-Page-ID"
REFERRED_PAGE_FIELD = "WARC-Refers-To-Page-ID"
# Read sizes in bytes, tried in order until the end of the header is found.
HEADER_READ_SIZES = (1 << 10, 1 << 14, 1 << 22)
INFLATE_READ_SIZE = 1 << 13

VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)

# Reads a byte range given an offset and a length. Returns fewer bytes than requested at EOF.
RangeReader = Callable[[int, int], bytes]


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of the payload, the conventional format in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Encode a response record, or a revisit record (HTTP header without payload) if ``refers_to`` is set."""
    digest = payload_digest(payload)
    block = _encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_FIELD: page_id,
    }
    if refers_to is None:
        block += payload
    else:
        original_record_id = _record_id(refers_to, digest)
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_record_id,
            REFERRED_PAGE_FIELD: refers_to,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_header("WARC/1.1", fields) + block + BLANK_LINE


def decode_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Return a record's WARC header fields, HTTP header fields and raw payload. Field names are lowercased."""
    header, _, body = record.partition(BLANK_LINE)
    fields = _parse_header_fields(header)
    block = body.removesuffix(BLANK_LINE)
    if len(block) != int(fields["content-length"]):
        raise ValueError("A gzip member must hold exactly one WARC record.")
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, {}, block
    http_header, _, payload = block.partition(BLANK_LINE)
    return fields, _parse_header_fields(http_header), payload


def plain_successor(read: RangeReader, offset: int) -> int | None:
    """Return the offset just past the uncompressed record at ``offset``, or None if no valid record starts there."""
    if not VERSION_LINE.match(read(offset, 10)):
        return None
    for read_size in HEADER_READ_SIZES:
        header, separator, _ = read(offset, read_size).partition(BLANK_LINE)
        if separator:
            length_match = CONTENT_LENGTH.search(header + separator)
            if not length_match:
                return None
            block_end = offset + len(header) + len(separator) + int(length_match[1])
            return (
                block_end + len(BLANK_LINE)
                if read(block_end, len(BLANK_LINE)) == BLANK_LINE
                else None
            )
    return None


def gzip_successor(read: RangeReader, offset: int) -> int | None:
    """Like ``plain_successor``, but for a gzip member, which must be decompressed to find its end."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    prefix = b""
    while not decompressor.eof:
        compressed = read(offset, INFLATE_READ_SIZE)
        try:
            prefix = (prefix + decompressor.decompress(compressed))[: len(RECORD_MAGIC)]
        except zlib.error:
            return None
        if not compressed or not RECORD_MAGIC.startswith(prefix):
            return None
        offset += len(compressed)
    return offset - len(decompressor.unused_data) if prefix == RECORD_MAGIC else None


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
