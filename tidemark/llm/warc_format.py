"""Parse and serialize WARC (ISO 28500) records, uncompressed or gzipped."""

import base64
import gzip
import hashlib
import io
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"

# A gzip header with one extra field, "sl", holding the member's compressed and uncompressed sizes.
# Crawlers write it so that readers can skip a record without decompressing it.
_GZIP_HEADER_FORMAT = "<4s6x6sII"
_GZIP_HEADER_BYTES = struct.calcsize(_GZIP_HEADER_FORMAT)
_GZIP_FEXTRA_PREFIX = _GZIP_MAGIC + b"\x08\x04"
_SKIP_LENGTH_FIELD = struct.pack("<H2sH", 12, b"sl", 8)

_MAX_LINE_BYTES = 1 << 20
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_FIELD_NAME = re.compile(r"[\w!#$%&'*+.^`|~-]+", re.ASCII)


class WarcError(ValueError):
    """Raised when a file is corrupt or is not a WARC archive."""


class Record:
    """A WARC record with parsed headers and a lazily read content block."""

    def __init__(self, headers: dict[str, str], stream: BinaryIO) -> None:
        self.headers = headers
        if not headers.get("content-length", "").isdecimal():
            raise WarcError("A record lacks a valid Content-Length")
        self.length = int(headers["content-length"])
        self._stream = stream

    def read_block(self) -> tuple[str | None, bytes]:
        """Read the block and return its HTTP head (None if not an HTTP message) and raw payload."""
        block = self._stream.read(self.length)
        if len(block) < self.length:
            raise WarcError("The archive ends within a record")
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, block
        http_head, *payload = _END_OF_HTTP_HEAD.split(block, maxsplit=1)
        return http_head.decode("latin-1"), b"".join(payload)

    def verify(self, payload: bytes) -> None:
        """Raise ``WarcError`` if the payload does not match the header's base32 SHA-1 digest.

        Revisit, truncated and segmented records are skipped, as are those without such a digest.
        """
        algorithm, _, expected_digest = self.headers.get(
            "warc-payload-digest", ""
        ).partition(":")
        is_partial = self.headers.keys() & {"warc-truncated", "warc-segment-number"}
        if self.headers.get("warc-type") == "revisit" or is_partial:
            return
        if algorithm.lower() == "sha1" and len(expected_digest) == 32:
            if (
                base64.b32encode(hashlib.sha1(payload).digest()).decode()
                != expected_digest.upper()
            ):
                raise WarcError(
                    f"Wrong payload digest in {self.headers.get('warc-record-id')}"
                )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield records from a seekable archive. Each is readable only until the iterator advances.

    Unread blocks are skipped by seeking in uncompressed files and in gzip members that declare
    their size. Other gzip data must be decompressed to find its end, and is then discarded.
    """
    file_size = file.seek(0, io.SEEK_END)
    offset = 0
    while offset < file_size:
        file.seek(offset)
        header = file.read(_GZIP_HEADER_BYTES).ljust(_GZIP_HEADER_BYTES)
        file.seek(offset)
        magic, extra_field, member_size, _ = struct.unpack(_GZIP_HEADER_FORMAT, header)
        if (magic, extra_field) != (
            _GZIP_FEXTRA_PREFIX,
            _SKIP_LENGTH_FIELD,
        ) or not member_size:
            yield from _scan_records(
                gzip.GzipFile(fileobj=file) if header[:2] == _GZIP_MAGIC else file
            )
            return
        offset += member_size
        if offset > file_size:
            raise WarcError("The archive ends within a record")
        if record := _next_record(gzip.GzipFile(fileobj=file)):
            yield record


def serialize_record(headers: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """Serialize one WARC record.

    Control characters in header values are percent-encoded to prevent header injection.
    """
    lines = ["WARC/1.1"]
    for name, value in [*headers, ("Content-Length", str(len(block)))]:
        if not _FIELD_NAME.fullmatch(name):
            raise ValueError(f"{name!r} cannot name a WARC field")
        lines.append(
            f"{name}: " + _CONTROL_CHARACTER.sub(lambda m: f"%{ord(m[0]):02X}", value)
        )
    return b"\r\n\r\n".join(["\r\n".join(lines).encode(), block, b""])


def gzip_member(record: bytes) -> bytes:
    """Compress a record into a standalone gzip member whose header declares its size."""
    deflated = zlib.compress(record, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    size = _GZIP_HEADER_BYTES + len(deflated) + len(trailer)
    header = struct.pack(
        _GZIP_HEADER_FORMAT, _GZIP_FEXTRA_PREFIX, _SKIP_LENGTH_FIELD, size, len(record)
    )
    return header + deflated + trailer


def _scan_records(stream: BinaryIO) -> Iterator[Record]:
    while record := _next_record(stream):
        block_end = stream.tell() + record.length
        yield record
        if stream.tell() < block_end:
            stream.seek(block_end - 1)
            if not stream.read(1):
                raise WarcError("The archive ends within a record")


def _next_record(stream: BinaryIO) -> Record | None:
    """Parse the next record's header, or return None at the end of the stream.

    Field names are lowercased, and the values of repeated fields are joined with commas.
    """
    while (line := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise WarcError(f"Expected the start of a record, found {line[:40]!r}")
    headers, name = {}, None
    while (line := stream.readline(_MAX_LINE_BYTES)) not in (b"\r\n", b"\n"):
        if not line.endswith(b"\n"):
            raise WarcError("A record's header is cut short")
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            headers[name] += f" {text.strip()}"
            continue
        name, _, value = text.partition(":")
        name, value = name.strip().lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return Record(headers, stream)
