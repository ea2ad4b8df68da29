"""Splits classic pcap files into frames. Only this sequential scan over the records needs Python."""

import io
import struct
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_micros

from fleetgauge.sources import direct

FILE_HEADER_BYTES, RECORD_HEADER_BYTES = 24, 16

# Maps each pcap magic number to its byte order and timestamp ticks per microsecond.
_MAGIC = {
    b"\xa1\xb2\xc3\xd4": (">", 1),
    b"\xd4\xc3\xb2\xa1": ("<", 1),
    b"\xa1\xb2\x3c\x4d": (">", 1000),
    b"\x4d\x3c\xb2\xa1": ("<", 1000),
}
# Far larger than any link-layer frame. A greater length means the rest of the file is corrupt.
_MAX_FRAME_BYTES = 2**24
_BATCH_BYTES = 4 * 2**20
_FRAME_SCHEMA = "file_no bigint, frame_no bigint, micros bigint, link_type bigint, frame binary, fault string"


class Frame(NamedTuple):
    """A frame, or the error (`fault`) that stops parsing a file. Frames are numbered from 1; file errors use 0."""

    frame_no: int
    micros: int | None = None
    link_type: int | None = None
    frame: bytes | None = None
    fault: str | None = None


def read_frames(file: BinaryIO) -> Iterator[Frame]:
    """Yield the frames of a pcap file. Supports both byte orders, and microsecond or nanosecond timestamps."""
    header = file.read(FILE_HEADER_BYTES)
    if header[:4] not in _MAGIC or len(header) < FILE_HEADER_BYTES:
        yield Frame(
            0,
            fault=(
                "cut_header"
                if header[:4] in _MAGIC
                else "not_a_capture" if header else "empty_file"
            ),
        )
        return
    endian, ticks_per_micro = _MAGIC[header[:4]]
    link_type = struct.unpack(f"{endian}I", header[-4:])[0] & 0xFFFF
    record = struct.Struct(f"{endian}4I")
    frame_no = 0
    while record_header := file.read(RECORD_HEADER_BYTES):
        frame_no += 1
        if len(record_header) < RECORD_HEADER_BYTES:
            yield Frame(frame_no, fault="cut_frame")
            return
        seconds, fraction, length, _ = record.unpack(record_header)
        micros = seconds * 10**6 + fraction // ticks_per_micro
        frame = file.read(min(length, _MAX_FRAME_BYTES))
        if len(frame) < length:
            yield Frame(
                frame_no,
                micros,
                fault="cut_frame" if length <= _MAX_FRAME_BYTES else "corrupt_record",
            )
            return
        yield Frame(frame_no, micros, link_type, frame)


def _open_capture(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    fs, fs_path = direct.resolve_filesystem(path)
    return fs.open_input_stream(fs_path, compression=None, buffer_size=_BATCH_BYTES)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    arrow_types = [pa.int64()] * 4 + [pa.binary(), pa.string()]
    return pa.record_batch(
        list(map(pa.array, zip(*rows, strict=True), arrow_types)),
        ["file_no", *Frame._fields],
    )


def split_captures(files: DataFrame) -> DataFrame:
    """Split each capture file into one row per `Frame`, with its `file_no` and timestamp `ts`.

    A file whose `content` is null is streamed from its `path`, so it can be of any size.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file_no, path, content in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            with _open_capture(path.as_py(), content.as_py()) as file:
                file_number = file_no.as_py()
                for frame in read_frames(file):
                    rows.append((file_number, *frame))
                    if (
                        buffered_bytes := buffered_bytes + len(frame.frame or b"") + 100
                    ) >= _BATCH_BYTES:
                        yield _to_record_batch(rows)
                        rows, buffered_bytes = [], 0
        if rows:
            yield _to_record_batch(rows)

    frames = files.select("file_no", "path", "content").mapInArrow(
        parse_partition, _FRAME_SCHEMA
    )
    return frames.withColumn("ts", timestamp_micros("micros")).drop("micros")
