"""Serialize WARC records (ISO 28500) and recover them from possibly corrupt files."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import pyarrow as pa

END_OF_HEADER = END_OF_RECORD = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_START_MARKER = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):[ \t]*(.*?)[ \t]*", re.DOTALL)
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_SUPPORTED_DIGESTS = ("sha1", "sha256", "sha512", "md5")
_HEADER_SIZES = (1 << 12, 1 << 16, 1 << 24)
_STEP_BYTES = 1 << 14
_BUFFER_BYTES = 1 << 22


@dataclass(frozen=True)
class Record:
    """A validated record, with its byte range or that of its enclosing gzip member."""

    offset: int
    length: int
    fields: Mapping[str, str]
    block: bytes


@dataclass(frozen=True)
class CorruptRange:
    """A byte range with no valid record, and the first validation error in it."""

    offset: int
    length: int
    damage: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def serialize_record(
    fields: Mapping[str, str | None], block: bytes, compress: bool
) -> bytes:
    """Serialize a record with its non-null fields, length and block digest, optionally gzipped."""
    computed = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in (fields | computed).items()
        if value is not None
    ]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode()
        + END_OF_HEADER
        + block
        + END_OF_RECORD
    )
    return gzip_member(record) if compress else record


def gzip_member(record: bytes) -> bytes:
    """Compress a serialized record into a standalone gzip member."""
    return zlib.compress(record, wbits=_GZIP_WBITS)


def recover_records(
    file: pa.NativeFile, largest_record: int, start: int = 0, end: int | None = None
) -> Iterator[Record | CorruptRange]:
    """Yield a file's valid records and corrupt ranges, which together cover every byte.

    After a validation error, the reader resynchronizes at the next gzip member or version line
    that passes all checks, so only the corrupted records are lost. With `start` and `end` from
    `find_split_offsets`, the output matches the corresponding part of a full-file read.
    """
    reader = _BufferedReader(file)
    offset = start
    corrupt_range = None
    end = reader.size if end is None else end
    while offset < end:
        try:
            entries, next_offset = _read_at(reader, offset, largest_record)
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(offset, 0, str(error))
            offset = reader.next_possible_start(offset + 1, end)
            continue
        if corrupt_range:
            yield replace(corrupt_range, length=offset - corrupt_range.offset)
        yield from entries
        offset, corrupt_range = next_offset, None
    if corrupt_range:
        yield replace(corrupt_range, length=end - corrupt_range.offset)


def probe_range(
    file: pa.NativeFile, largest_record: int, start: int, end: int
) -> tuple[int, int]:
    """Scan from an arbitrary `start` and return (first valid offset, offset where reading stopped).

    Reads every record that begins before `end`. If none is valid, the first offset is `end`.
    """
    reader = _BufferedReader(file)
    first_valid = end
    offset = start
    while offset < end:
        try:
            _, next_offset = _read_at(reader, offset, largest_record)
        except _CorruptRecordError:
            offset = reader.next_possible_start(offset + 1, end)
        else:
            first_valid, offset = min(first_valid, offset), next_offset
    return first_valid, offset


def find_split_offsets(
    file: pa.NativeFile, largest_record: int, probes: Iterable[tuple[int, int, int]]
) -> list[int]:
    """Return 0, the file size, and each range's first record offset as seen by a sequential read.

    `probes` holds each range's end and `probe_range` result, in order. If a probe matched inside
    another record, as with a nested archive, it is rerun from the end of the enclosing record.
    """
    split_offsets, offset = {0, file.size()}, 0
    for end, first_valid, next_offset in probes:
        if first_valid < offset:
            first_valid, next_offset = probe_range(file, largest_record, offset, end)
        if first_valid < end:
            split_offsets.add(first_valid)
        offset = next_offset
    return sorted(split_offsets)


class _BufferedReader:
    """A random-access file reader with a buffer of a few megabytes."""

    def __init__(self, file: pa.NativeFile):
        self.size = file.size()
        self._file = file
        self._start = 0
        self._bytes = b""

    def read(self, offset: int, length: int) -> bytes:
        """Read `length` bytes from `offset`, returning fewer only at the end of the file."""
        end = min(offset + length, self.size)
        if offset < end and not self._start <= offset <= end <= self._start + len(
            self._bytes
        ):
            read_size = min(max(length, _BUFFER_BYTES), self.size - offset)
            self._start, self._bytes = offset, self._file.read_at(read_size, offset)
        return self._bytes[offset - self._start : end - self._start]

    def next_possible_start(self, offset: int, end: int) -> int:
        """Find the first gzip signature or version line in [offset, end), or return `end`."""
        for start in range(offset, end, _STEP_BYTES):
            if match := _START_MARKER.search(
                self.read(start, _STEP_BYTES + _MAX_START_MARKER_BYTES)
            ):
                return min(start + match.start(), end)
        return end


def _read_at(
    reader: _BufferedReader, offset: int, max_bytes: int
) -> tuple[list[Record | CorruptRange], int]:
    if reader.read(offset, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        record = _parse_record(reader, offset, max_bytes)
        return [record], offset + record.length
    content, end = _inflate(reader, offset, max_bytes)
    if not _VERSION_LINE.search(content):
        raise _CorruptRecordError("gzip member holds no record")
    # Decompressed bytes have no file offsets, so every entry gets the whole member's byte range.
    entries = recover_records(
        pa.BufferReader(content), min(max_bytes, len(content) - 1)
    )
    return [
        replace(entry, offset=offset, length=end - offset) for entry in entries
    ], end


def _inflate(
    reader: _BufferedReader, offset: int, max_bytes: int
) -> tuple[bytearray, int]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        if not (compressed := reader.read(offset, _STEP_BYTES)):
            raise _CorruptRecordError("gzip member is cut off")
        try:
            content += decompressor.decompress(compressed)
        except zlib.error:
            raise _CorruptRecordError("gzip member is corrupt") from None
        if len(content) > max_bytes:
            raise _CorruptRecordError("gzip member is too large")
        offset += len(compressed)
    return content, offset - len(decompressor.unused_data)


def _parse_record(reader: _BufferedReader, offset: int, max_bytes: int) -> Record:
    header = _read_header(reader, offset)
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    matches = [_FIELD.fullmatch(line) for line in unfolded.split("\r\n")[1:]]
    if not all(matches):
        raise _CorruptRecordError("header line is malformed")
    names = [match[1].lower() for match in matches]
    if any(names.count(name) != 1 for name in _REQUIRED_FIELDS):
        raise _CorruptRecordError("required field is missing or repeated")
    fields = dict(zip(names, (match[2] for match in matches)))
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("content length is no number")
    start = offset + len(header) + len(END_OF_HEADER)
    length = int(fields["content-length"])
    if reader.read(start + length, len(END_OF_RECORD)) != END_OF_RECORD:
        raise _CorruptRecordError("record does not end at its content length")
    if length > max_bytes:
        raise _CorruptRecordError("record is too large")
    block = reader.read(start, length)
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("block digest differs")
    return Record(offset, start + length + len(END_OF_RECORD) - offset, fields, block)


def _read_header(reader: _BufferedReader, offset: int) -> bytes:
    if not _VERSION_LINE.match(reader.read(offset, _MAX_START_MARKER_BYTES)):
        raise _CorruptRecordError("version line is missing")
    for size in _HEADER_SIZES:
        header, terminator, _ = reader.read(offset, size).partition(END_OF_HEADER)
        if terminator:
            return header
    raise _CorruptRecordError("header has no end")


def _digest_matches(expected_digest: str, block: bytes) -> bool:
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in _SUPPORTED_DIGESTS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    base32 = base64.b32encode(digest).decode().lower()
    return value.rstrip("=") in (digest.hex(), base32.rstrip("="))
