"""A streaming WARC 1.0 parser that holds one record in memory at a time."""

import io
import re
import zlib
from collections import deque
from collections.abc import Iterator
from contextlib import suppress
from typing import Any, BinaryIO, NamedTuple

# Payloads are truncated to this size: the maximum JVM array length minus a margin.
MAX_PAYLOAD_BYTES = 2_147_482_623

_MAX_ARRAY_BYTES = 2**31 - 16
_CHUNK_BYTES = 1 << 16
_MAX_READ_BYTES = 8 << 20
_LINE_END = b"\r\n"
_HEADERS = (
    b"warc-type",
    b"warc-target-uri",
    b"warc-date",
    b"content-type",
    b"content-length",
)


class DamagedRecordError(ValueError):
    """Raised when the stream is corrupt or truncated and cannot be read any further."""


class Record(NamedTuple):
    """A WARC record: its headers keyed by lowercase name, its block and declared block `length`, and its location.

    Decompression can start at `file_offset`. The record begins `inner_offset` decompressed bytes after that point and
    is `record_length` bytes long.
    """

    headers: dict[bytes, str]
    length: int
    block: bytes
    file_offset: int
    inner_offset: int
    record_length: int


def _decompress_until_error(decompressor: Any, compressed: bytes) -> bytes:
    """Decompress a corrupt gzip member byte by byte and return the output produced before the error."""
    decompressed = bytearray()
    with suppress(zlib.error):
        for position in range(len(compressed)):
            decompressed += decompressor.decompress(compressed[position : position + 1])
    return bytes(decompressed)


class _GzipMemberReader(io.RawIOBase):
    """Decompresses gzip members one at a time, so that a corrupt member does not affect earlier ones.

    Each member's last byte is withheld until its checksum is verified, so the last record of a corrupt member is
    never treated as valid.
    """

    def __init__(self, file: BinaryIO):
        self._chunks = filter(None, self._unpack(file))
        self._ready = memoryview(b"")
        self._starts: deque[tuple[int, int]] = deque()

    def _unpack(self, file: BinaryIO) -> Iterator[bytes]:
        pending = file.read(_CHUNK_BYTES)
        decompressed_bytes = 0
        compressed_bytes = len(pending)
        while pending:
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            withheld = b""
            self._starts.append((compressed_bytes - len(pending), decompressed_bytes))
            while not decompressor.eof:
                snapshot = decompressor.copy()
                try:
                    chunk = decompressor.decompress(pending, _MAX_READ_BYTES)
                except zlib.error as error:
                    yield (withheld + _decompress_until_error(snapshot, pending))[:-1]
                    raise DamagedRecordError("bad_gzip") from error
                if not (chunk or pending or decompressor.eof):
                    raise DamagedRecordError("cut_short")
                decompressed_bytes += len(chunk)
                chunk = withheld + chunk
                yield chunk if decompressor.eof else chunk[:-1]
                withheld = chunk[-1:]
                pending = decompressor.unused_data or decompressor.unconsumed_tail
                if not pending:
                    pending = file.read(_CHUNK_BYTES)
                    compressed_bytes += len(pending)

    def locate(self, position: int) -> tuple[int, int]:
        """Map a decompressed position to the file offset of its gzip member and its offset within that member.

        Positions must be passed in ascending order.
        """
        while len(self._starts) > 1 and self._starts[1][1] <= position:
            self._starts.popleft()
        return self._starts[0][0], position - self._starts[0][1]

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        available = self._ready or memoryview(next(self._chunks, b""))
        count = min(len(buffer), len(available))
        buffer[:count], self._ready = available[:count], available[count:]
        return count


def open_decompressed(file: BinaryIO, is_gzipped: bool) -> io.BufferedReader:
    """Return a buffered stream of uncompressed bytes, starting at the file's current position."""
    return io.BufferedReader(
        _GzipMemberReader(file) if is_gzipped else file, _CHUNK_BYTES
    )


def read_chunks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Yield up to `length` bytes in bounded chunks, since a corrupt header may declare an arbitrarily large length."""
    while length and (chunk := stream.read(min(length, _MAX_READ_BYTES))):
        length -= len(chunk)
        yield chunk


def _read_headers(stream: io.BufferedReader) -> tuple[dict[bytes, str], int]:
    """Return the headers listed in `_HEADERS` and the total header length. Other lines of any length are skipped."""
    if stream.read(5) != b"WARC/":
        raise DamagedRecordError("no_first_line")
    headers, length, chunk = {}, 0, b"WARC/"
    while chunk != _LINE_END:
        name, colon, value = chunk.partition(b":")
        is_known_header, value_chunks, tail = (
            colon and (name := name.strip().lower()) in _HEADERS,
            [value],
            chunk[-2:],
        )
        length += len(chunk)
        while tail != _LINE_END:
            if not (chunk := stream.readline(_CHUNK_BYTES)):
                raise DamagedRecordError("cut_short")
            length = length + len(chunk)
            tail = (tail + chunk)[-2:]
            if is_known_header:
                value_chunks.append(chunk)
        if is_known_header:
            headers[name] = b"".join(value_chunks).strip().decode(errors="replace")
        chunk = stream.readline(_CHUNK_BYTES)
    return headers, length + len(_LINE_END)


def _read_block(stream: io.BufferedReader, length: int) -> bytes:
    """Read a record's block, truncating the payload after the first empty line to `MAX_PAYLOAD_BYTES`."""
    chunks, remaining_capacity = [], _MAX_ARRAY_BYTES
    for chunk in read_chunks(stream, length):
        chunks.append(chunk[:remaining_capacity])
        remaining_capacity -= len(chunks[-1])
    if stream.read(2 * len(_LINE_END)) != 2 * _LINE_END:
        raise DamagedRecordError("cut_short")
    block = b"".join(chunks)
    header_end = len(block) > MAX_PAYLOAD_BYTES and re.search(rb"(?:^|\n)\r?\n", block)
    return block[: header_end.end() + MAX_PAYLOAD_BYTES] if header_end else block


def read_records(file: BinaryIO, is_gzipped: bool) -> Iterator[Record]:
    """Yield the records of a WARC file. Raises `DamagedRecordError` if it is corrupt or truncated."""
    stream = open_decompressed(file, is_gzipped)
    position = 0
    while stream.peek(1):
        offsets = stream.raw.locate(position) if is_gzipped else (position, 0)
        headers, header_length = _read_headers(stream)
        length = headers.get(b"content-length", "")
        if not (length.isascii() and length.isdigit() and len(length) < 100):
            raise DamagedRecordError("no_length")
        record_length = header_length + int(length) + 2 * len(_LINE_END)
        yield Record(
            headers,
            int(length),
            _read_block(stream, int(length)),
            *offsets,
            record_length,
        )
        position += record_length
