"""The `warc` data source, which reads and writes web archives as tables with one row per record.

The reader parses a record's WARC header first and evaluates the pushed-down predicates against it. The HTTP header is
parsed and the payload decoded only if the record matches and the schema requires them. Any string, bigint or timestamp
column that is not in `SCHEMA` maps to the corresponding header field: `ip_address` maps to `WARC-IP-Address`.

Small files are packed into one partition. A large file is split if a sidecar index, `NAME.idx`, lists record start
offsets, one per line. The writer emits this index because record boundaries cannot be reliably detected mid-file.

| Option | Default | Meaning |
| --- | --- | --- |
| `partitionBytes` | 128 MiB | target on-disk bytes per input partition |
| `failOnDamage` | true | if false, a corrupt record yields an `error` row and the rest of its split is skipped |
| `fileBytes` | 1 GiB | size at which the writer rolls over to a new file |
| `gzipLevel` | 4 | compression level from 1 to 9, or 0 for uncompressed files |
"""

import bisect
import operator
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.llm import warc_format
from fleetgauge.llm.warc_format import (
    BLANK_LINE,
    CorruptArchiveError,
    Fields,
    RecordStream,
)
from fleetgauge.sources.direct import resolve_filesystem

SCHEMA = (
    "file string, offset bigint, record_type string, record_id string, date timestamp, target_uri string, "
    "refers_to string, payload_digest string, content_type string, content_length bigint, headers map<string, string>, "
    "http_status int, http_line string, http_headers map<string, string>, payload binary, error string"
)

Record = dict[str, object]

_HTTP_COLUMNS = {"http_status", "http_line", "http_headers"}
_BLOCK_COLUMNS = {*_HTTP_COLUMNS, "payload"}
_OTHER_COLUMNS = {*_BLOCK_COLUMNS, "file", "offset", "headers", "error"}
_COLUMN_TO_FIELD = {
    "record_type": "WARC-Type",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
_ACRONYMS = {"id", "ip", "uri"}
_ARCHIVE_PATTERN = re.compile(r"\.(warc|wat|wet)(\.gz)?\Z")
_INDEX_SUFFIX = ".idx"
_INDEX_SPACING = 2**18
_OPEN_COST = 2**20
_BATCH_BYTES, _BATCH_ROWS = 4 * 2**20, 4096
_COMPARISON_OPERATORS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def register(spark: SparkSession) -> None:
    """Register the `warc` format with the session and enable filter pushdown."""
    if spark.conf.get("spark.fleetgauge.warc.registered", None) is None:
        spark.dataSource.register(WarcSource)
        spark.conf.set("spark.fleetgauge.warc.registered", "true")
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def column_to_field_name(column: str) -> str:
    """Return the WARC header field name for a column."""
    words = (
        word.upper() if word in _ACRONYMS else word.capitalize()
        for word in column.split("_")
    )
    return _COLUMN_TO_FIELD.get(column) or "-".join(["WARC", *words])


def _get_predicate_column(predicate: api.Filter) -> str:
    return (
        _get_predicate_column(predicate.child)
        if isinstance(predicate, api.Not)
        else ".".join(predicate.attribute)
    )


def _evaluate_predicate(predicate: api.Filter, value: object) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where a comparison with null returns None."""
    match predicate:
        case api.Not(child):
            child_result = _evaluate_predicate(child, value)
            return None if child_result is None else not child_result
        case api.IsNull() | api.IsNotNull():
            return (value is None) == isinstance(predicate, api.IsNull)
        case api.EqualNullSafe():
            return value == predicate.value
    return (
        None
        if value is None
        else _COMPARISON_OPERATORS[type(predicate)](value, predicate.value)
    )


def _parse_long(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def _parse_timestamp(text: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _strip_angle_brackets(text: str) -> str:
    return text[1:-1] if text[:1] + text[-1:] == "<>" else text


_PARSERS: dict[str, Callable[[str], object]] = {
    "string": _strip_angle_brackets,
    "long": _parse_long,
    "timestamp": _parse_timestamp,
}


class FileSplit(NamedTuple):
    """The byte range [`start`, `end`) of a file of `size` bytes."""

    path: str
    size: int
    start: int
    end: int


class WarcReader(api.DataSourceReader):
    """Reads one file, or all archives in a directory recursively. Missing or malformed fields are read as null."""

    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self.path = options["path"].rstrip("/")
        self.layout = to_arrow_schema(schema)
        self.partition_bytes = int(options.get("partitionBytes", 128 * 2**20))
        self.fail_on_damage = options.get("failOnDamage", "true").lower() == "true"
        self.predicates: list[tuple[str, api.Filter]] = []
        fields = [field for field in schema if field.name not in _OTHER_COLUMNS]
        if unsupported := [
            field.name for field in fields if field.dataType.typeName() not in _PARSERS
        ]:
            raise TypeError(
                f"a header field must be read as string, bigint or timestamp: {', '.join(unsupported)}"
            )
        self.fields = [
            (
                f.name,
                column_to_field_name(f.name).lower(),
                _PARSERS[f.dataType.typeName()],
            )
            for f in fields
        ]

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        """Push down predicates on the file, offset, header fields and HTTP status, and return the rest to Spark."""
        pushable_columns = {
            "file",
            "offset",
            "http_status",
            *(column for column, _, _ in self.fields),
        }
        candidates = [
            (_get_predicate_column(predicate), predicate) for predicate in filters
        ]
        self.predicates = [
            (column, predicate)
            for column, predicate in candidates
            if column in pushable_columns
        ]
        return [
            predicate
            for column, predicate in candidates
            if column not in pushable_columns
        ]

    def partitions(self) -> list[api.InputPartition]:
        """Pack file splits into partitions of about `partitionBytes`, pruning files excluded by a predicate."""
        groups, group_bytes = [[]], 0
        for split in self._spans():
            if (
                groups[-1]
                and group_bytes + split.end - split.start > self.partition_bytes
            ):
                groups.append([])
                group_bytes = 0
            groups[-1].append(split)
            group_bytes += split.end - split.start + _OPEN_COST
        return [api.InputPartition(group) for group in groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield a partition's matching records as Arrow batches of bounded size."""
        batch, batch_bytes = [], 0
        for record in chain.from_iterable(map(self._read_span, partition.value)):
            batch.append(record)
            batch_bytes += len(record.get("payload") or b"")
            if batch_bytes >= _BATCH_BYTES or len(batch) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(batch, self.layout)
                batch, batch_bytes = [], 0
        if batch:
            yield pa.RecordBatch.from_pylist(batch, self.layout)

    def _passes(self, record: Record) -> bool:
        """Return whether the columns parsed so far satisfy the pushed-down predicates."""
        return all(
            _evaluate_predicate(predicate, record[column])
            for column, predicate in self.predicates
            if column in record
        )

    def _spans(self) -> Iterator[FileSplit]:
        filesystem, root = resolve_filesystem(self.path)
        root_entries = filesystem.get_file_info([root, root + _INDEX_SUFFIX])
        entries = (
            root_entries
            if root_entries[0].is_file
            else filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        )
        sizes = {
            entry.path[len(root) :]: entry.size for entry in entries if entry.is_file
        }
        for name, size in sorted(sizes.items()):
            is_archive = not name or (
                _ARCHIVE_PATTERN.search(name) and not re.search("/[_.]", name)
            )
            if size and is_archive and self._passes({"file": self.path + name}):
                split_size = (
                    self.partition_bytes if name + _INDEX_SUFFIX in sizes else size
                )
                yield from (
                    FileSplit(
                        self.path + name, size, start, min(start + split_size, size)
                    )
                    for start in range(0, size, split_size)
                )

    def _read_span(self, split: FileSplit) -> Iterator[Record]:
        filesystem, path = resolve_filesystem(split.path)
        start, end = split.start, split.end
        if end - start < split.size:
            with filesystem.open_input_file(path + _INDEX_SUFFIX) as index:
                offsets = [
                    0,
                    *(min(int(line), split.size) for line in index.read().split()),
                    split.size,
                ]
            start, end = (
                offsets[bisect.bisect_left(offsets, boundary)]
                for boundary in (start, end)
            )
        block_columns = _BLOCK_COLUMNS.intersection(self.layout.names)
        with filesystem.open_input_file(path) as file:
            stream = RecordStream(file, split.size, start)
            try:
                while (header := stream.next_header(end)) is not None:
                    if record := self._record(
                        stream, header, split.path, block_columns
                    ):
                        stream.finish_record()
                        yield record
            except CorruptArchiveError as error:
                if self.fail_on_damage:
                    raise CorruptArchiveError(
                        f"{split.path} at byte {stream.offset}: {error}"
                    ) from error
                null_record = dict.fromkeys(self.layout.names)
                if self._passes(
                    record := null_record
                    | {"file": split.path, "offset": stream.offset, "error": str(error)}
                ):
                    yield record

    def _record(
        self, stream: RecordStream, header: Fields, path: str, block_columns: set[str]
    ) -> Record | None:
        record = {
            column: parse(header[name]) if name in header else None
            for column, name, parse in self.fields
        }
        record.update(file=path, offset=stream.offset, headers=header)
        if not self._passes(record):
            return None
        if block_columns:
            is_http = (
                header.get("content-type", "").lower().startswith("application/http")
            )
            start_line, http_headers = stream.http_header() if is_http else (None, None)
            status_match = re.match(r"HTTP/\S+ +([0-9]{3})\b", start_line or "")
            record.update(
                http_status=status_match and int(status_match[1]),
                http_line=start_line,
                http_headers=http_headers,
            )
            if not self._passes(record):
                return None
            if "payload" in block_columns:
                record["payload"] = warc_format.decode_entity(
                    stream.read(), http_headers or {}
                )
        return record


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Appends archives to a directory. Files are staged until the job commits, so task retries create no duplicates.

    A record's content block is its `payload`, preceded by an HTTP header if it has an `http_line`.
    """

    def __init__(self, schema: StructType, options: Mapping[str, str]):
        if missing := {"record_type", "record_id", "date"} - set(schema.names):
            raise ValueError(f"a record needs the columns {', '.join(sorted(missing))}")
        self.path = options["path"].rstrip("/")
        self.draft = f"{self.path}/_draft-{uuid.uuid4().hex}"
        self.file_bytes = int(options.get("fileBytes", 2**30))
        self.level = int(options.get("gzipLevel", 4))
        columns = (
            name
            for name in schema.names
            if name not in {*_OTHER_COLUMNS, "content_length"}
        )
        self.fields = {column: column_to_field_name(column) for column in columns}
        self.taken = {"content-length", *map(str.lower, self.fields.values())}

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        """Write one task's records to staged files of about `fileBytes`, each with an offset index."""
        filesystem, staging_dir = resolve_filesystem(self.draft)
        records = (
            self._encode(record) for batch in iterator for record in batch.to_pylist()
        )
        names = []
        for first_record in records:
            name = f"part-{uuid.uuid4().hex}.warc{'.gz' if self.level else ''}"
            filesystem.create_dir(staging_dir)
            with filesystem.open_output_stream(
                f"{staging_dir}/{name}", compression=None, buffer_size=_BATCH_BYTES
            ) as file:
                offsets = self._fill(
                    file, chain([self._introduction(name), first_record], records)
                )
            with filesystem.open_output_stream(
                f"{staging_dir}/{name}{_INDEX_SUFFIX}"
            ) as index:
                index.write("".join(f"{offset}\n" for offset in offsets).encode())
            names += [name + _INDEX_SUFFIX, name]
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        """Move the files of successful tasks from the staging directory to the output directory."""
        filesystem, staging_dir = resolve_filesystem(self.draft)
        filesystem.create_dir(staging_dir)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(
                f"{staging_dir}/{name}", f"{posixpath.dirname(staging_dir)}/{name}"
            )
        self.abort(messages)

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        """Delete this job's staging directory."""
        filesystem, staging_dir = resolve_filesystem(self.draft)
        if filesystem.get_file_info(staging_dir).type == fs.FileType.Directory:
            filesystem.delete_dir(staging_dir)

    def _fill(self, file: pa.NativeFile, records: Iterator[bytes]) -> list[int]:
        offsets = [0]
        bytes_written = file.write(next(records))
        for record in records:
            if bytes_written - offsets[-1] >= _INDEX_SPACING:
                offsets.append(bytes_written)
            bytes_written += file.write(record)
            if bytes_written >= self.file_bytes:
                break
        return offsets

    def _introduction(self, filename: str) -> bytes:
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": uuid.uuid4().urn,
            "WARC-Date": datetime.now(UTC),
        }
        fields |= {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
        return self._frame(
            fields, b"software: fleetgauge\r\nformat: WARC File Format 1.1\r\n"
        )

    def _encode(self, record: Record) -> bytes:
        fields = {field: record[column] for column, field in self.fields.items()}
        fields.update(
            (name, value)
            for name, value in record.get("headers") or ()
            if name.lower() not in self.taken
        )
        start_line = record.get("http_line")
        http_header = (
            warc_format.encode_header(start_line, record.get("http_headers") or ())
            if start_line
            else b""
        )
        return self._frame(fields, http_header + (record.get("payload") or b""))

    def _frame(self, fields: dict[str, object], block: bytes) -> bytes:
        formatted_fields = [
            (name, _format_header_value(name, value))
            for name, value in fields.items()
            if value is not None
        ]
        header = warc_format.encode_header(
            warc_format.VERSION, [*formatted_fields, ("Content-Length", len(block))]
        )
        content = b"".join([header, block, BLANK_LINE])
        return (
            warc_format.encode_gzip_member(content, self.level)
            if self.level
            else content
        )


def _format_header_value(name: str, value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat().replace("+00:00", "Z")
    is_record_id = name in (
        "WARC-Record-ID",
        "WARC-Refers-To",
        "WARC-Concurrent-To",
        "WARC-Warcinfo-ID",
    )
    return f"<{value}>" if is_record_id else value


class WarcSource(api.DataSource):
    """Spark data source for the `warc` format."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append to the folder or choose a new one"
            )
        return WarcWriter(schema, self.options)
