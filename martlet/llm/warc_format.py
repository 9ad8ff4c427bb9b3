"""Encode, locate and decode WARC 1.1 records, each compressed as a separate gzip member."""

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 31
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
BLANK_LINE = b"\r\n\r\n"
CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*chunked")
CHUNK_SIZE = re.compile(rb"(?:\A|\r\n)([0-9A-Fa-f]+) *(?:;[^\r\n]*)?\r\n")

READ_BYTES = 1 << 20
INFLATE_BYTES = 1 << 14
MAX_HEADER_BYTES = 16 << 20

# Maximum size of a stored (uncompressed) deflate block. An archive nested in a payload can
# therefore expose intact gzip members for at most this many consecutive bytes.
STORED_BLOCK_BYTES = 0xFFFF


class DamagedArchiveError(ValueError):
    """Raised when no valid record can be decoded at an expected record boundary."""


class Record(NamedTuple):
    offset: int
    end: int
    headers: dict[str, str]  # keyed by lowercase name
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block or, for an HTTP message, its body with any chunked encoding removed."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return self.block
        head, _, body = self.block.partition(BLANK_LINE)
        return _decode_chunked_body(body) if CHUNKED.search(head) else body


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member, omitting headers whose value is None."""
    all_headers = {**headers, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}" for name, value in all_headers.items() if value is not None
    ]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        header_bytes + BLANK_LINE + block + BLANK_LINE, compresslevel=6, mtime=0
    )


class Archive:
    """A splittable reader for a compressed WARC file: any byte range can be read independently."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._window_start, self._window = 0, b""

    def records(self, start: int, stop: int) -> Iterator[Record]:
        """Yield every record that begins in [start, stop), even if it ends beyond the range.

        Raises `DamagedArchiveError` for corruption within the range, or just after it if that would
        cause the reader of the next range to skip records.
        """
        offset = self._first_record(start, stop) if start else 0
        stop = min(stop, self._size)
        if offset >= stop:
            return
        while offset < stop and (record := self._decode(offset)):
            yield record
            offset = record.end
        if not self._is_boundary(offset):
            raise DamagedArchiveError(
                f"{self._name} is damaged at or soon after byte {offset}"
            )

    def _first_record(self, start: int, stop: int) -> int:
        for position in range(start, stop, INFLATE_BYTES):
            data = self._read(
                position, min(INFLATE_BYTES, stop - position) + len(GZIP_MAGIC) - 1
            )
            for match in re.finditer(GZIP_MAGIC, data):
                if self._is_boundary(position + match.start()):
                    return position + match.start()
        return stop

    def _is_boundary(self, offset: int) -> bool:
        """Check that valid records continue from `offset` far enough to rule out a nested archive."""
        lookahead_end = min(offset + STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end and (record := self._decode(offset)):
            offset = record.end
        return offset >= lookahead_end

    def _decode(self, offset: int) -> Record | None:
        """Decode the record at `offset`, or return None on an invalid checksum, header or length.

        Aborts once the gzip member exceeds the record's size, as with whole-file compression.
        """
        decompressor = zlib.decompressobj(GZIP_WBITS)
        content = bytearray()
        position = offset
        headers = None
        block_start = 0
        size = MAX_HEADER_BYTES
        while not decompressor.eof:
            data = self._read(position, INFLATE_BYTES)
            position += len(data)
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not VERSION_LINE.match(content):
                return None
            if headers is None and (header_size := content.find(BLANK_LINE)) >= 0:
                headers = _parse_headers(content[:header_size])
                block_start = header_size + len(BLANK_LINE)
                if not headers.get("content-length", "").isdecimal():
                    return None
                size = block_start + int(headers["content-length"]) + len(BLANK_LINE)
            if len(content) > size:
                return None
        if len(content) != size or not content.endswith(BLANK_LINE):
            return None
        end = position - len(decompressor.unused_data)
        return Record(
            offset, end, headers, bytes(content[block_start : -len(BLANK_LINE)])
        )

    def _read(self, offset: int, count: int) -> bytes:
        count = max(min(count, self._size - offset), 0)
        start = offset - self._window_start
        if count and not 0 <= start <= len(self._window) - count:
            self._window = self._file.read_at(READ_BYTES, offset)
            self._window_start, start = offset, 0
        return self._window[start : start + count]


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )
    fields = (line.partition(":") for line in lines[1:])
    return {name.lower(): value.strip() for name, _, value in fields}


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body. Return it unchanged if the crawler dechunked or truncated it."""
    chunks, position = [], 0
    while size_match := CHUNK_SIZE.match(body, position):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        position = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : position])
    return body
