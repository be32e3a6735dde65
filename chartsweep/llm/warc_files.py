"""Low-level, per-task I/O for WARC files, either uncompressed or with one gzip member per record."""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

BLANK_LINE = b"\r\n\r\n"

_VERSION_PREFIX = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 4
_CHUNK_BYTES = 1 << 14

_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_HEADER_LINES_RE = re.compile(rb"\n(?:(?:[\w-]++:|[ \t])[^\r\n]*+\r\n)*+")
_CONTENT_LENGTH_RE = re.compile(
    rb"\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r", re.IGNORECASE
)
_HEADER_FIELD_RE = re.compile(r"\n([\w-]+):[ \t]*([^\r\n]*)")
_LINE_FOLD_RE = re.compile(r"\r\n[ \t]+")


class ByteRange:
    """Reader for the records that start in a byte range of a file. They may extend past its end."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._size = file.size()
        self._start = start
        self._end = end
        self._held = file.read_at(min(end + _CHUNK_BYTES, self._size) - start, start)
        self._zipped = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._fields_end, self._lengths = -1, []

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the offset of each candidate record and the offset where the next would start."""
        magic = _GZIP_MAGIC if self._zipped else _VERSION_PREFIX
        find_end = self._member_end if self._zipped else self._record_end
        pos = -1
        limit = self._end - self._start + len(magic) - 1
        while (pos := self._held.find(magic, pos + 1, limit)) >= 0:
            if next_offset := find_end(self._start + pos):
                yield self._start + pos, next_offset

    def record(self, offset: int, next_offset: int) -> tuple[dict[str, str], bytes]:
        """Return a record's header fields by lowercase name, and its block without HTTP headers."""
        content = self._read(offset, next_offset - offset)
        if self._zipped:
            content = zlib.decompress(content, _GZIP_WBITS)
        header, _, block = content.partition(BLANK_LINE)
        raw_fields = _HEADER_FIELD_RE.findall(
            _LINE_FOLD_RE.sub(" ", header.decode(errors="replace"))
        )
        fields = {name.lower(): value.rstrip(" \t") for name, value in raw_fields}
        block = block.removesuffix(BLANK_LINE)
        is_http = fields.get("content-type", "").startswith("application/http")
        return fields, block.partition(BLANK_LINE)[2] if is_http else block

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        pos = offset - self._start
        if length > 0 and pos + length > len(self._held):
            return self._file.read_at(length, offset)
        return self._held[pos : pos + length]

    def _record_end(self, offset: int) -> int | None:
        """Return the end offset of the uncompressed record at ``offset``, or None if it is invalid.

        Must be called with offsets in ascending order.
        """
        version = self._read(offset, len(_VERSION_LINES[0]))
        if version not in _VERSION_LINES:
            return None
        newline_offset = offset + len(version) - 1
        # A header starting inside the previous one shares its lines, so reuse the cached parse.
        if newline_offset >= self._fields_end:
            self._fields_end, self._lengths = self._fields_after(newline_offset)
        length_index = bisect_left(self._lengths, (newline_offset,))
        if (
            length_index == len(self._lengths)
            or self._read(self._fields_end, 2) != b"\r\n"
        ):
            return None
        block_end = self._fields_end + 2 + self._lengths[length_index][1]
        is_terminated = self._read(block_end, len(BLANK_LINE)) == BLANK_LINE
        return block_end + len(BLANK_LINE) if is_terminated else None

    def _fields_after(self, newline_offset: int) -> tuple[int, list[tuple[int, int]]]:
        """Return the end offset of the header fields and each Content-Length's offset and value."""
        read_size = 1 << 10
        while True:
            buffer = self._read(newline_offset, read_size)
            parsed_end = _HEADER_LINES_RE.match(buffer).end()
            if len(buffer) < read_size or b"\n" in buffer[parsed_end:]:
                break
            read_size *= 8
        matches = _CONTENT_LENGTH_RE.finditer(buffer, 0, parsed_end)
        return newline_offset + parsed_end, [
            (newline_offset + m.start(), int(m[1])) for m in matches
        ]

    def _member_end(self, offset: int) -> int | None:
        """Return the end offset of a gzip member, or None unless it contains exactly one record."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        prefix = b""
        size = 0
        while not decompressor.eof:
            chunk = self._read(offset, _CHUNK_BYTES)
            try:
                content = decompressor.decompress(chunk)
            except zlib.error:
                return None
            if BLANK_LINE not in prefix:
                prefix += content
            if not chunk or not _VERSION_PREFIX.startswith(
                prefix[: len(_VERSION_PREFIX)]
            ):
                return None
            offset = offset + len(chunk)
            size = size + len(content)
        header = prefix.partition(BLANK_LINE)[0] + BLANK_LINE
        length_match = _CONTENT_LENGTH_RE.search(header)
        is_single_record = length_match and size == len(header) + int(
            length_match[1]
        ) + len(BLANK_LINE)
        return offset - len(decompressor.unused_data) if is_single_record else None


@contextmanager
def open_range(uri: str, start: int, end: int) -> Iterator[ByteRange]:
    """Open a byte range of the file at ``uri``, on any filesystem that Arrow supports."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as file:
        yield ByteRange(file, start, end)


def write_file(
    folder_uri: str, name: str, records: Iterable[bytes], compress: bool
) -> int:
    """Write serialized records to a single file and return its size in bytes.

    The data goes to a temporary file that is renamed on completion. A failed task therefore leaves
    no partial output visible to readers, and a retried task overwrites its own file.
    """
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/_draft-{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for record in records:
            file.write(
                zlib.compress(record, _GZIP_LEVEL, _GZIP_WBITS) if compress else record
            )
        size = file.tell()
    filesystem.move(temp_path, f"{folder}/{name}.warc{'.gz' if compress else ''}")
    return size
