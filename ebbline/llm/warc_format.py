"""Encode and parse WARC 1.1 records, stored uncompressed or as gzip members."""

import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

# A gzip header whose extra field "sl" holds the member's compressed and uncompressed lengths.
_GZIP_HEADER_FORMAT = "<4s6xH2sHII"
_GZIP_HEADER_BYTES = struct.calcsize(_GZIP_HEADER_FORMAT)
_GZIP_HEADER_PREFIX = (b"\x1f\x8b\x08\x04", 12, b"sl", 8)
_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_READ_BYTES = 2**9
_FILE_READ_BYTES = 2**13
_DISCARD_BYTES = 2**16


class Record(NamedTuple):
    """A parsed WARC record with lower-case header names. ``block`` is ``None`` if skipped."""

    offset: int
    headers: dict[str, str]
    block: bytes | None


def encode_record(headers: Mapping[str, str | None], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member that stores its length, so readers can seek past it."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    record = b"".join([header_text.encode(), block, b"\r\n\r\n"])
    deflated = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    body_and_trailer = deflated + struct.pack("<II", zlib.crc32(record), len(record))
    member_size = _GZIP_HEADER_BYTES + len(body_and_trailer)
    return (
        struct.pack(_GZIP_HEADER_FORMAT, *_GZIP_HEADER_PREFIX, member_size, len(record))
        + body_and_trailer
    )


def scan_records(
    file: io.BufferedReader,
    end: int,
    should_read_block: Callable[[dict[str, str]], bool],
) -> Iterator[Record]:
    """Yield records from the current file position up to ``end``, reading only requested blocks.

    Other blocks are skipped by seeking in uncompressed files and in gzip members that store their
    length; otherwise they are decompressed and discarded in chunks. Any corruption encountered
    raises an error.
    """
    while (offset := file.tell()) < end:
        leading_bytes = file.read(_GZIP_HEADER_BYTES)
        file.seek(offset)
        is_gzip = leading_bytes.startswith(_GZIP_MAGIC)
        *prefix_fields, member_size, _ = struct.unpack(
            _GZIP_HEADER_FORMAT, leading_bytes.ljust(_GZIP_HEADER_BYTES)
        )
        stream = (
            io.BufferedReader(_GzipMember(file), _HEADER_READ_BYTES)
            if is_gzip
            else file
        )
        while headers := _read_headers(stream):
            length = int(headers["content-length"])
            block = None
            if should_read_block(headers):
                block = stream.read(length)
            elif (
                tuple(prefix_fields) == _GZIP_HEADER_PREFIX
                and member_size > _GZIP_HEADER_BYTES
            ):
                yield Record(offset, headers, None)
                file.seek(offset + member_size)
                break
            else:
                _skip_bytes(stream, length)
            if stream.read(4) != b"\r\n\r\n":
                raise ValueError(
                    f"the WARC record at byte {offset} does not end where it should"
                )
            yield Record(offset, headers, block)
            if not is_gzip:
                break


def extract_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    """Return the block with any HTTP headers stripped. Transfer encodings are not decoded."""
    if headers.get("content-type", "").startswith("application/http"):
        return block.partition(b"\r\n\r\n")[2]
    return block


class _GzipMember(io.RawIOBase):
    """A decompressing stream over one gzip member. At EOF, the file is positioned just past it."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and not self._inflater.eof:
            deflated = self._inflater.unconsumed_tail or self._file.read1(
                _FILE_READ_BYTES
            )
            if not deflated:
                raise ValueError("the WARC file ends inside a gzip member")
            content = self._inflater.decompress(deflated, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        buffer[: len(content)] = content
        return len(content)


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Return the next record's headers, or ``None`` at EOF. Repeated headers are comma-joined."""
    while (version := stream.readline(_HEADER_READ_BYTES)).isspace():
        pass
    if not version:
        return None
    headers, name = {}, None
    while version.startswith(b"WARC/") and (line := stream.readline().rstrip()):
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            headers[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise ValueError(
            f"expected a WARC record with a length, but found {version[:40]!r}"
        )
    return headers


def _skip_bytes(stream: BinaryIO, n_bytes: int) -> None:
    if stream.seekable():
        stream.seek(n_bytes, io.SEEK_CUR)
    else:
        while n_bytes and (chunk := stream.read(min(n_bytes, _DISCARD_BYTES))):
            n_bytes -= len(chunk)
