"""Serialize and parse individual WARC records (ISO 28500), either uncompressed or as gzip members."""

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_FIELD = re.compile(rb"(?:([!-9;-~]+):|[ \t])(.*)\r\n")
_GZIP_WINDOW, _GZIP_LEVEL = 31, 3


class BadRecordError(ValueError):
    """Raised when the bytes at an offset do not form a complete WARC record."""


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    def http_parts(self) -> tuple[str | None, bytes]:
        """Return the HTTP header (None if the block is not an HTTP message) and the raw payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return None, self.block
        header, _, payload = self.block.partition(_BLANK_LINE)
        return header.decode("latin-1"), payload


def encode_record(header_lines: bytes, block: bytes, compress: bool) -> bytes:
    """Serialize a record, appending ``Content-Length`` to the given header lines."""
    record = b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header_lines,
        len(block),
        block,
    )
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WINDOW) if compress else record


class _GzipMemberReader(io.RawIOBase):
    """Decompress the gzip member at the current position, leaving the stream positioned just after it."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._stream.read(
                io.DEFAULT_BUFFER_SIZE
            )
            try:
                decompressed = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise BadRecordError(f"damaged gzip member: {error}") from error
            if self._inflater.eof:
                self._stream.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not decompressed:
                raise BadRecordError("the file ends inside a gzip member")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise BadRecordError("no record starts here")
    fields, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        match = _FIELD.fullmatch(line)
        if not match or not (match[1] or name):
            raise BadRecordError("malformed header line")
        value = match[2].strip().decode(errors="replace")
        if match[1]:
            fields[name := match[1].decode().lower()] = value
        else:
            fields[name] += f" {value}"
    if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
        raise BadRecordError("no valid Content-Length")
    return fields


def _read_record(stream: BinaryIO, file_size: int, keep_block: bool) -> Record:
    fields, chunks = _read_fields(stream), []
    remaining_bytes = int(fields["content-length"])
    if stream.seekable() and stream.tell() + remaining_bytes > file_size:
        raise BadRecordError("the file ends inside a block")
    if stream.seekable() and not keep_block:
        stream.seek(remaining_bytes, io.SEEK_CUR)
    else:
        # Read in chunks, because a spurious header may declare an arbitrarily large Content-Length.
        while chunk := stream.read(min(remaining_bytes, 2**20)):
            remaining_bytes -= len(chunk)
            chunks.extend([chunk] * keep_block)
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise BadRecordError("no blank line after the block")
    return Record(fields, b"".join(chunks))


def read_next_records(
    stream: BinaryIO, file_size: int, keep_blocks: bool = True
) -> Iterator[Record]:
    """Yield the next uncompressed record, or all records in the next gzip member, advancing the stream past them."""
    magic = stream.read(len(GZIP_MAGIC))
    stream.seek(-len(magic), io.SEEK_CUR)
    if magic != GZIP_MAGIC:
        yield _read_record(stream, file_size, keep_blocks)
        return
    member = io.BufferedReader(_GzipMemberReader(stream))
    while member.peek(1):
        yield _read_record(member, file_size, keep_blocks)
