"""Web archive records: read ARC versions 1 and 2, and read and write WARC 1.1."""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Header line patterns by ARC version. Old crawlers left spaces in URLs and content types.
_LEADING_FIELDS = (
    r"(?P<url>\S.*?) (?P<ip>[\w.:-]+) (?P<date>\d{8}(?:\d\d){0,3}) (?P<type>\S.*?)"
)
_HEADER_LINES = {
    1: re.compile(rf"{_LEADING_FIELDS} (?P<length>\d+)", re.ASCII),
    2: re.compile(
        rf"{_LEADING_FIELDS} (?:\d+|-) \S+ \S+ \d+ \S+ (?P<length>\d+)", re.ASCII
    ),
}
_READ_CHUNK_BYTES = 2**24
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7F]")
_GZIP_ERRORS = (OSError, EOFError, zlib.error)


class Record(NamedTuple):
    """A WARC record, or a parse error in an archive if ``problem`` is set.

    The record block is the optional HTTP header (``head``) followed by the ``payload``.
    ``offset`` is the record's byte offset in the uncompressed ``source``.
    """

    source: str | None
    offset: int
    problem: str | None = None
    record_id: str | None = None
    record_type: str | None = None
    target_uri: str | None = None
    date: str | None = None
    ip_address: str | None = None
    content_type: str | None = None
    refers_to: str | None = None
    payload_digest: str | None = None
    head: bytes = b""
    payload: bytes = b""


RECORD_SCHEMA = ", ".join(
    f"{name} { {int: 'long', bytes: 'binary'}.get(field_type, 'string') }"
    for name, field_type in Record.__annotations__.items()
)


def digest(content: bytes) -> str:
    """Return the Base32 SHA-1 digest with the algorithm prefix used in WARC headers."""
    return f"sha1:{b32encode(hashlib.sha1(content).digest()).decode()}"


def record_id(*key_parts: object) -> str:
    """Build a deterministic record ID, so repeated conversions produce the same ID."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _open_archive(content: bytes) -> BinaryIO:
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content.startswith(b"\x1f\x8b") else stream


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, since a corrupt header may declare any length."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    separator = _HTTP_HEADER_END.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def read_arc(source: str | None, content: bytes | None) -> Iterator[Record]:
    """Read an optionally gzipped ARC file and yield each record converted to WARC.

    Record boundaries come from the declared length, regardless of content. After an invalid header
    line, parsing resumes at the next valid one. Header lines are never truncated.
    """
    stream = _open_archive(content or b"")
    version = 1
    offset = 0
    resyncing = False
    try:
        while line := stream.readline():
            start, offset = offset, offset + len(line)
            text = line.decode(errors="replace").strip("\r\n")
            if text.startswith("filedesc:"):
                version = 2 if _HEADER_LINES[2].fullmatch(text) else 1
            if header := _HEADER_LINES[version].fullmatch(text):
                block = _read_block(stream, int(header["length"]))
                offset, resyncing = offset + len(block), False
                yield _convert_arc_record(source, start, header, block)
            elif text and not resyncing:
                resyncing = True
                yield Record(source, start, f"not a version {version} header line")
    except _GZIP_ERRORS:
        yield Record(source, offset, "damaged compression")


def _convert_arc_record(
    source: str | None, offset: int, header: re.Match, block: bytes
) -> Record:
    if len(block) < int(header["length"]):
        return Record(source, offset, "shorter than declared", payload=block)
    timestamp = header["date"].ljust(14, "0")
    try:
        date = datetime.fromisoformat(f"{timestamp[:8]}T{timestamp[8:]}")
    except ValueError:
        return Record(source, offset, "impossible date", payload=block)

    record_type = "resource"
    content_type = header["type"]
    http_header = b""
    payload = block
    if header["url"].startswith("filedesc:"):
        record_type = "metadata"
    elif block.startswith(b"HTTP/"):
        record_type = "response"
        content_type = "application/http; msgtype=response"
        http_header, payload = _split_http(block)
    elif content_type == "no-type":
        content_type = "application/octet-stream"
    payload_digest = digest(payload)
    return Record(
        source,
        offset,
        record_id=record_id(source, offset, header[0], payload_digest),
        record_type=record_type,
        target_uri=_UNSAFE_IN_URI.sub(
            lambda match: f"%{ord(match[0]):02X}", header["url"]
        ),
        date=f"{date.isoformat()}Z",
        ip_address=None if header["ip"] in ("0", "0.0.0.0", "-") else header["ip"],
        content_type=content_type,
        payload_digest=payload_digest,
        head=http_header,
        payload=payload,
    )


def warc_bytes(record: Record, more_fields: Mapping[str, str] | None = None) -> bytes:
    """Serialize a record in WARC format."""
    block = record.head + record.payload
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": record.date,
        "WARC-Target-URI": record.target_uri,
        "WARC-IP-Address": record.ip_address,
        "WARC-Refers-To": record.refers_to,
        **(more_fields or {}),
        "WARC-Payload-Digest": record.payload_digest,
        "WARC-Block-Digest": digest(block),
        "Content-Type": record.content_type,
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def read_warc(source: str | None, content: bytes | None) -> Iterator[Record]:
    """Yield records from an optionally gzipped WARC file, validating length and SHA-1 digest."""
    stream = _open_archive(content or b"")
    offset = 0
    resyncing = False
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                resyncing = False
                yield _next_warc_record(source, offset, stream)
            elif line.strip() and not resyncing:
                resyncing = True
                yield Record(source, offset, "not the start of a record")
            offset = stream.tell()
    except _GZIP_ERRORS:
        yield Record(source, offset, "damaged compression")


def _next_warc_record(source: str | None, offset: int, stream: BinaryIO) -> Record:
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.lstrip(" ")
    length = fields.get("content-length", "")
    if not length.isdecimal():
        return Record(source, offset, "no declared length")
    block = _read_block(stream, int(length))
    if len(block) < int(length):
        return Record(source, offset, "shorter than declared", payload=block)
    expected_digest = fields.get("warc-block-digest", "")
    if expected_digest.startswith("sha1:") and expected_digest != digest(block):
        return Record(source, offset, "wrong block digest", payload=block)
    is_http = fields.get("content-type", "").startswith("application/http")
    http_header, payload = _split_http(block) if is_http else (b"", block)
    return Record(
        source,
        offset,
        record_id=fields.get("warc-record-id"),
        record_type=fields.get("warc-type"),
        target_uri=fields.get("warc-target-uri"),
        date=fields.get("warc-date"),
        ip_address=fields.get("warc-ip-address"),
        content_type=fields.get("content-type"),
        refers_to=fields.get("warc-refers-to"),
        payload_digest=fields.get("warc-payload-digest"),
        head=http_header,
        payload=payload,
    )
