"""Read and write WARC records (ISO 28500), loading content lazily so that it can be skipped.

A compressed archive has one gzip member per record. Members written here store their length in the
conventional ``sl`` extra field, so a reader can seek to the next one without decompressing.
"""

from __future__ import annotations

import base64
import contextlib
import hashlib
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import BinaryIO

# Header of a gzip member whose only optional part is an "sl" field, up to that field's data.
_GZIP_MEMBER_HEADER = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"

# The "sl" field data and the gzip trailer each consist of two 32-bit integers.
_PAIR, _PAIR_BYTES = "<II", 8

# Read and decompression chunk sizes, for headers and for content respectively.
_PEEK_BYTES, _BULK_BYTES = 1 << 10, 1 << 16

_MAX_LINE_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a complete record, percent-encoding control characters in header values."""
    lines = ["WARC/1.1"]
    for name, value in {**headers, "Content-Length": str(len(block))}.items():
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", name):
            raise ValueError(f"not a header name: {name!r}")
        escaped = re.sub(
            r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", value
        )
        lines.append(f"{name}: {escaped}")
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def gzip_member(record: bytes, level: int = 4) -> bytes:
    """Compress a record into a gzip member that stores its compressed and uncompressed lengths."""
    body = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    member_length = len(_GZIP_MEMBER_HEADER) + len(body) + 2 * _PAIR_BYTES
    lengths = struct.pack(_PAIR, member_length, len(record))
    trailer = struct.pack(_PAIR, zlib.crc32(record), len(record))
    return b"".join([_GZIP_MEMBER_HEADER, lengths, body, trailer])


def scan_records(
    file: BinaryIO,
) -> Iterator[tuple[int, dict[str, str], Callable[[], bytes]]]:
    """Yield each record's offset, headers keyed by lowercase name, and a function to read its block.

    The function may be called at most once, before advancing to the next record. The file may be
    uncompressed, gzipped per record or gzipped as a whole. For compressed files, offsets refer to
    the gzip members.
    """
    size = file.seek(0, io.SEEK_END)
    file.seek(0)
    is_compressed = file.read(2) == _GZIP_MEMBER_HEADER[:2]
    file.seek(0)
    yield from (
        _scan_gzip_members(file, size)
        if is_compressed
        else _scan_uncompressed(file, size)
    )


def parse_http_message(block: bytes) -> tuple[int | None, bytes]:
    """Return an HTTP message's status code, if any, and its decoded body.

    Chunked transfer encoding is removed and compressed content is decompressed. A body that does
    not match its declared encoding is left unchanged.
    """
    headers, body = [*re.split(rb"\r?\n\r?\n", block, maxsplit=1), b""][:2]
    status_match = re.match(rb"HTTP/\S+ +([0-9]{3})\b", headers)
    if re.search(rb"(?im)^transfer-encoding:.*chunked", headers):
        with contextlib.suppress(ValueError, OverflowError):
            body = b"".join(_iter_http_chunks(io.BytesIO(body)))
    if re.search(rb"(?im)^content-encoding:.*(gzip|deflate)", headers):
        with contextlib.suppress(zlib.error):
            body = zlib.decompress(body, wbits=zlib.MAX_WBITS | 32)
    return status_match and int(status_match[1]), body


def _iter_http_chunks(body: BinaryIO) -> Iterator[bytes]:
    while size := int(body.readline().split(b";")[0], 16):
        yield body.read(size)
        body.readline()


def _scan_uncompressed(file: BinaryIO, size: int) -> Iterator[tuple]:
    while record_header := _read_record_header(file):
        offset, headers, length = record_header
        end = file.tell() + length
        if end > size:
            raise CorruptArchiveError("the last record is cut off")
        yield offset, headers, partial(file.read, length)
        file.seek(end)


def _scan_gzip_members(file: BinaryIO, size: int) -> Iterator[tuple]:
    while (offset := file.tell()) < size:
        member_length, uncompressed_length = _peek_member_lengths(file)
        if offset + member_length > size:
            raise CorruptArchiveError("the last record is cut off")
        member = io.BufferedReader(_GzipMemberReader(file), _PEEK_BYTES)
        while record_header := _read_record_header(member):
            _, headers, length = record_header
            start = member.tell()
            yield offset, headers, partial(_read_exactly, member, length)
            remaining = start + length - member.tell()
            if remaining and start + length + len(b"\r\n\r\n") == uncompressed_length:
                file.seek(offset + member_length)
                break
            while remaining:
                remaining -= len(_read_exactly(member, min(remaining, _BULK_BYTES)))


def _peek_member_lengths(file: BinaryIO) -> tuple[int, int]:
    """Return the lengths in the next member's ``sl`` field, or zeros if it has none."""
    offset = file.tell()
    prefix_length = len(_GZIP_MEMBER_HEADER)
    header = file.read(prefix_length + _PAIR_BYTES).ljust(
        prefix_length + _PAIR_BYTES, b"\0"
    )
    file.seek(offset)
    lengths = struct.unpack(_PAIR, header[prefix_length:])
    has_lengths = (
        header[3] & 4
        and header[12:prefix_length] == _GZIP_MEMBER_HEADER[12:]
        and lengths[0]
    )
    return lengths if has_lengths else (0, 0)


def _read_record_header(stream: BinaryIO) -> tuple[int, dict[str, str], int] | None:
    """Read the next record's offset, headers and block length, comma-joining repeated headers."""
    while (line := stream.readline(_MAX_LINE_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"expected a record, found {line[:40]!r}")
    offset = stream.tell() - len(line)
    headers = {}
    name = None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", "")):
        raise CorruptArchiveError("a record has no valid Content-Length")
    return offset, headers, int(headers["content-length"])


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    if len(content := stream.read(length)) < length:
        raise CorruptArchiveError("a record is cut off")
    return content


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompress one gzip member. At EOF, the file is positioned just past the member."""

    def __init__(self, file: BinaryIO):
        self._file, self._position = file, 0
        self._inflater = zlib.decompressobj(wbits=zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        inflater, decompressed = self._inflater, b""
        while not (decompressed or inflater.eof):
            compressed = inflater.unconsumed_tail or self._file.read(
                min(len(buffer), _BULK_BYTES)
            )
            try:
                decompressed = inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            if inflater.eof:
                self._file.seek(-len(inflater.unused_data), io.SEEK_CUR)
            elif not (compressed or decompressed):
                raise CorruptArchiveError("the last record is cut off")
        buffer[: len(decompressed)] = decompressed
        self._position += len(decompressed)
        return len(decompressed)
