"""Encodes and parses WARC records (ISO 28500), either uncompressed or in gzip members.

A member may store its length in the gzip extra field `sl`, as those written here do, which lets the reader skip a
record with a seek. Otherwise a skipped record is decompressed and discarded in chunks, so it is never fully in memory.
"""

import struct
import zlib
from collections.abc import Iterable
from typing import BinaryIO

Fields = dict[str, str]

VERSION = "WARC/1.1"
BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_HAS_EXTRA_FIELD = 0x04
# A gzip header with no timestamp and one extra field, `sl`, holding the member length and the uncompressed length.
_LENGTHS_FIELD = b"sl\x08\x00"
_MEMBER_START = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00" + _LENGTHS_FIELD
)
_MEMBER_HEADER = len(_MEMBER_START) + 8
_MEMBER_TRAILER = 8
_AUTO_DETECT_WBITS = 47
_PIECE = 2**16
_HEADER_CHUNK_BYTES = 2**10


class CorruptArchiveError(ValueError):
    """Raised when the archive contains a malformed or truncated record."""


def encode_header(first_line: str, fields: Iterable[tuple[str, object]]) -> bytes:
    """Encode a WARC or HTTP header, omitting null fields. Line breaks become spaces to prevent header injection."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields if value is not None),
    ]
    return (
        "\r\n".join(
            line.replace("\r", " ").replace("\n", " ") for line in lines
        ).encode()
        + BLANK_LINE
    )


def encode_gzip_member(content: bytes, level: int) -> bytes:
    """Compress `content` into a gzip member that stores its own length in the header."""
    compressed = zlib.compress(content, level, -zlib.MAX_WBITS)
    lengths = struct.pack(
        "<II", _MEMBER_HEADER + len(compressed) + _MEMBER_TRAILER, len(content)
    )
    return b"".join(
        [
            _MEMBER_START,
            lengths,
            compressed,
            struct.pack("<II", zlib.crc32(content), len(content)),
        ]
    )


def parse_header(block: bytes) -> tuple[str, Fields]:
    """Parse a header into its first line and fields keyed by lowercase name. Repeated fields are joined with commas."""
    first_line, *lines = (
        block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\n")
    )
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            value = value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return first_line.strip(), fields


def decode_entity(body: bytes, http_fields: Fields) -> bytes:
    """Decode an HTTP body's chunked transfer encoding and its gzip or deflate content encoding.

    Crawlers often decode a body but keep the encoding header, so a body not encoded as declared is left unchanged.
    """
    if "chunked" in http_fields.get("transfer-encoding", "").lower():
        body = _decode_chunked_body(body)
    if http_fields.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
        try:
            return zlib.decompress(body, _AUTO_DETECT_WBITS)
        except zlib.error:
            return body
    return body


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, offset = [], 0
    while (end := body.find(b"\r\n", offset)) >= 0:
        size_hex = body[offset:end].partition(b";")[0].strip()
        if not size_hex or size_hex.strip(b"0123456789abcdefABCDEF"):
            break
        if not (size := int(size_hex, 16)):
            return b"".join(chunks)
        chunks.append(body[end + 2 : end + 2 + size])
        offset = end + size + 4
    return body


class RecordStream:
    """Streams records from a file of `size` bytes, beginning at `start`. Reading the block after a header is optional.

    `offset` is the byte offset of the current record, or of the gzip member in which it starts.
    """

    def __init__(self, file: BinaryIO, size: int, start: int):
        self._file, self._size = file, size
        self._position = self.offset = start
        self._raw, self._raw_start = b"", start
        self._content, self._unread = bytearray(), 0
        self._inflater = None
        self._member_start = start
        self._member_end = None
        self._member_rest = 0
        self._is_gzip = self._peek(2) == _GZIP_MAGIC

    def next_header(self, end: int) -> Fields | None:
        """Skip the rest of the current record and parse the next header. Return None if none starts before `end`."""
        self.finish_record()
        while not (content := self._content.lstrip(b"\r\n")):
            self._content.clear()
            self.offset = self._member_start if self._inflater else self._position
            if self.offset >= end or not self._fill(_HEADER_CHUNK_BYTES):
                return None
        self._content = content
        self.offset = (
            self._member_start if self._is_gzip else self._position - len(content)
        )
        if self.offset >= end:
            return None
        self._need(5)
        if not self._content.startswith(b"WARC/"):
            raise CorruptArchiveError("no record begins here")
        _, fields = parse_header(self._take(self._header_length(float("inf"))))
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("the record has no valid Content-Length")
        self._unread = int(fields["content-length"])
        return fields

    def http_header(self) -> tuple[str, Fields]:
        """Read the HTTP header at the start of the block."""
        return parse_header(self.read(self._header_length(self._unread)))

    def read(self, length: int | None = None) -> bytes:
        """Read `length` bytes of the block, or all remaining bytes if `length` is None."""
        length = self._unread if length is None else length
        self._unread -= length
        return self._take(length)

    def finish_record(self) -> None:
        """Skip the rest of the block. If this finishes decompressing a gzip member, its checksum is verified."""
        bytes_to_skip, self._unread = self._unread - len(self._content), 0
        del self._content[: len(self._content) + bytes_to_skip]
        if bytes_to_skip > 0 and not self._is_gzip:
            self._seek(self._position + bytes_to_skip)
        elif (
            bytes_to_skip > 0
            and self._member_end
            and self._member_rest == bytes_to_skip + len(BLANK_LINE)
        ):
            self._seek(self._member_end)
        else:
            while bytes_to_skip > 0:
                bytes_to_skip -= len(self._take(min(bytes_to_skip, _PIECE)))
            while self._inflater and len(self._content) <= len(BLANK_LINE):
                self._fill(_HEADER_CHUNK_BYTES)

    def _seek(self, position: int) -> None:
        if position > self._size:
            raise CorruptArchiveError("the file ends within a record")
        self._position, self._inflater = position, None

    def _header_length(self, limit: float) -> int:
        """Return the number of bytes up to and including the next blank line, capped at `limit`."""
        search_start = 0
        while True:
            end_offsets = [
                offset + len(delimiter)
                for delimiter in (b"\n\r\n", b"\n\n")
                if (offset := self._content.find(delimiter, search_start)) >= 0
            ]
            if end_offsets or len(self._content) >= limit:
                return min([*end_offsets, limit])
            search_start = max(len(self._content) - 2, 0)
            self._need(len(self._content) + 1)

    def _take(self, length: int) -> bytes:
        self._need(length)
        data = bytes(self._content[:length])
        del self._content[:length]
        return data

    def _need(self, length: int) -> None:
        while len(self._content) < length:
            if not self._fill(
                min(max(length - len(self._content), _HEADER_CHUNK_BYTES), 16 * _PIECE)
            ):
                raise CorruptArchiveError("the file ends within a record")

    def _peek(self, length: int) -> memoryview:
        """Return up to `length` raw bytes from the current position without advancing it."""
        buffer_offset = self._position - self._raw_start
        if (
            buffer_offset + length > len(self._raw)
            and self._raw_start + len(self._raw) < self._size
        ):
            self._file.seek(self._position)
            self._raw, self._raw_start, buffer_offset = (
                self._file.read(max(length, 16 * _PIECE)),
                self._position,
                0,
            )
        return memoryview(self._raw)[buffer_offset : buffer_offset + length]

    def _fill(self, length: int) -> bool:
        """Append up to `length` bytes to the content buffer. Return False at end of file."""
        raw_bytes = self._peek(min(length, _PIECE))
        if not self._is_gzip:
            self._content += raw_bytes
            self._position += len(raw_bytes)
        elif raw_bytes or self._inflater:
            self._inflate(raw_bytes, length)
        return bool(raw_bytes)

    def _inflate(self, compressed: memoryview, length: int) -> None:
        if not self._inflater:
            self._open_member(bytes(compressed[:_MEMBER_HEADER]))
        if not compressed:
            raise CorruptArchiveError("the file ends within a gzip member")
        try:
            decompressed = self._inflater.decompress(compressed, length)
        except zlib.error as error:
            raise CorruptArchiveError(f"a gzip member is corrupt ({error})") from error
        self._content += decompressed
        self._member_rest -= len(decompressed)
        unused = (
            self._inflater.unused_data
            if self._inflater.eof
            else self._inflater.unconsumed_tail
        )
        self._position += len(compressed) - len(unused)
        if self._inflater.eof:
            self._inflater = None

    def _open_member(self, header: bytes) -> None:
        self._inflater = zlib.decompressobj(_AUTO_DETECT_WBITS)
        self._member_start, self._member_end = self._position, None
        if (
            len(header) == _MEMBER_HEADER
            and header[3] & _HAS_EXTRA_FIELD
            and header[:-8].endswith(_LENGTHS_FIELD)
        ):
            length, self._member_rest = struct.unpack("<II", header[-8:])
            self._member_end = self._position + length if length > len(header) else None
