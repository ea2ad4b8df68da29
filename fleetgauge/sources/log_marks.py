"""Incremental reads of growing logs, using one stored checkpoint per log.

A checkpoint holds the number and hash of the last line read. That line may have been partially written, so it is
reread if it has changed. Earlier lines are not parsed or shuffled again, and for text files they are not even fetched.
"""

import codecs
import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when, zeroifnull

from fleetgauge.monitoring import observe_label_counts
from fleetgauge.scaling.lookup import Directory
from fleetgauge.scaling.scratch import Workspace
from fleetgauge.sources import direct
from fleetgauge.sources.inputs import read_log_files
from fleetgauge.sources.listing import file_name, list_files

logger = logging.getLogger(__name__)

# Tables: `checksum` covers all lines before the last. Files: the last line starts at `offset` of `size` total bytes.
CHECKPOINT_SCHEMA = "log_id string, last_no int, last_hash bigint, checksum decimal(38, 0), offset bigint, size bigint"

CHUNK_BYTES = 32 * 2**20

_LINE_HASH = "xxhash64(line_no, line)"
_IS_UNREAD = f"last_no IS NULL OR line_no > last_no OR (line_no = last_no AND {_LINE_HASH} != last_hash)"
_LAST_LINE_AGGS = (
    "max(line_no) AS last_no",
    f"max_by({_LINE_HASH}, line_no) AS last_hash",
)
_ESTIMATED_LINE_BYTES = 2**16


class UnreadLines(NamedTuple):
    """New `lines` as `collector_log` rows, and the checkpoints (`marks`) of all logs after they are processed."""

    lines: DataFrame
    marks: DataFrame


def _with_checkpoint(lines: DataFrame, checkpoints: DataFrame) -> DataFrame:
    if checkpoints.isEmpty():
        return lines.selectExpr(
            "*", "int(NULL) AS last_no", "bigint(NULL) AS last_hash"
        )
    return Directory.store(
        checkpoints.select("log_id", "last_no", "last_hash"), "log_id"
    ).attach(lines, "left")


def _filter_unread_lines(lines: DataFrame, checkpoints: DataFrame) -> DataFrame:
    return (
        _with_checkpoint(lines, checkpoints)
        .filter(_IS_UNREAD)
        .select("log_id", "line_no", "line")
    )


def _upsert_checkpoints(checkpoints: DataFrame, updates: DataFrame) -> DataFrame:
    return checkpoints.join(updates, "log_id", "left_anti").unionByName(
        updates, allowMissingColumns=True
    )


def get_unread_from_batch(
    batch_df: DataFrame, checkpoints: DataFrame, workspace: Workspace
) -> UnreadLines:
    """Return unread lines from a batch of logs that arrive in order. Lines before a checkpoint count as duplicates."""
    observed_df, get_counts = observe_label_counts(
        _with_checkpoint(batch_df, checkpoints), expr(_IS_UNREAD)
    )
    lines = workspace.store(
        observed_df.filter(_IS_UNREAD).select("log_id", "line_no", "line")
    )
    if n_duplicates := get_counts().get(False):
        logger.warning(
            "%d lines lie at or before the marks of their logs, and are taken for repeats",
            n_duplicates,
        )
    return UnreadLines(
        lines,
        _upsert_checkpoints(
            checkpoints, lines.groupBy("log_id").agg(*map(expr, _LAST_LINE_AGGS))
        ),
    )


def get_unread_from_table(
    log_df: DataFrame, checkpoints: DataFrame, workspace: Workspace
) -> UnreadLines:
    """Return unread lines from a table of complete logs. A log whose earlier lines have changed is reread in full."""
    line_hash = expr(_LINE_HASH).cast("decimal(28, 0)")
    totals = workspace.store(
        _with_checkpoint(log_df, checkpoints)
        .selectExpr(*log_df.columns, "last_no AS marked_no")
        .groupBy("log_id")
        .agg(
            *map(expr, _LAST_LINE_AGGS),
            F.sum(line_hash).alias("total"),
            zeroifnull(F.sum(when(expr("line_no < marked_no"), line_hash))).alias(
                "checksum"
            ),
        )
    )
    valid_checkpoints = checkpoints.join(totals, ["log_id", "checksum"], "left_semi")
    updates = totals.selectExpr(
        "log_id", "last_no", "last_hash", "total - last_hash AS checksum"
    )
    return UnreadLines(
        _filter_unread_lines(log_df, valid_checkpoints),
        _upsert_checkpoints(checkpoints, updates),
    )


def get_unread_from_folder(
    folder: str,
    checkpoints: DataFrame,
    workspace: Workspace,
    chunk_bytes: int = CHUNK_BYTES,
) -> UnreadLines:
    """Return unread lines from a folder of text files. Tasks read the appended data in chunks of `chunk_bytes`.

    A file that has shrunk is treated as rotated: it is read from the start, with line numbers continuing from the
    checkpoint. Compressed files, and files that only Spark's readers can access, are read in full as a table.
    """
    spark = checkpoints.sparkSession
    files = workspace.store(
        list_files(spark, folder).select(file_name().alias("log_id"), "path", "length")
    )
    sample_path, is_compressed = files.agg(
        F.max("path"), F.max(col("path").rlike(r"\.(gz|bz2|zst|lz4)\z"))
    ).first()
    if is_compressed or (sample_path and not direct.has_filesystem(sample_path)):
        return get_unread_from_table(
            read_log_files(spark, folder), checkpoints, workspace
        )

    changed_df = files.join(checkpoints, "log_id", "left").filter("NOT length <=> size")
    ranges = changed_df.selectExpr(
        "log_id",
        "path",
        "length AS size",
        "IF(length > size, offset, 0) AS offset",
        "CASE WHEN size IS NULL THEN 1 WHEN length > size AND size > 0 THEN last_no ELSE last_no + 1 END AS first_no",
    )
    chunks = ranges.filter("size > 0").selectExpr(
        "*", f"explode(sequence(offset, size - 1, {chunk_bytes})) AS piece"
    )
    n_chunks, n_bytes = chunks.agg(
        count("*"), expr(f"sum(least(size - piece, {chunk_bytes}))")
    ).first()
    n_tasks = max(
        min(n_chunks, spark.sparkContext.defaultParallelism),
        (n_bytes or 0) // chunk_bytes,
        1,
    )
    chunk_lines = workspace.store(
        _read_chunks(chunks.repartition(n_tasks), chunk_bytes)
    )

    counts = chunk_lines.groupBy("log_id", "piece", "first_no").count()
    n_preceding = F.sum("count").over(
        Window.partitionBy("log_id").orderBy("piece")
    ) - col("count")
    chunk_key = struct("log_id", "piece").alias("place")
    starts = Directory.store(
        counts.select(chunk_key, (col("first_no") + n_preceding).alias("start_no")),
        "place",
    )
    lines = starts.attach(chunk_lines.select("*", chunk_key)).withColumn(
        "line_no", expr("int(start_no + number)")
    )
    updates = lines.groupBy("log_id", "size").agg(
        *map(expr, _LAST_LINE_AGGS), F.max("offset").alias("offset")
    )
    resets = changed_df.filter("length = 0 AND size > 0").selectExpr(
        "log_id", "last_no", "0L AS offset", "0L AS size"
    )
    return UnreadLines(
        _filter_unread_lines(lines, checkpoints),
        _upsert_checkpoints(
            checkpoints, updates.unionByName(resets, allowMissingColumns=True)
        ),
    )


def _read_lines_in_range(
    file: pa.NativeFile, start: int, end: int, size: int, at_line_start: bool
) -> tuple[int, list[bytes]]:
    """Return the first line's offset and all lines that begin in [`start`, `end`), never reading past `size`."""
    read_offset = start if at_line_start else start - 1
    file.seek(read_offset)
    data = file.read(end - read_offset)
    skipped_bytes = 0 if at_line_start else data.find(b"\n") + 1 or len(data)
    parts, position = [data[skipped_bytes:]], end
    while parts[-1] and not parts[-1].endswith(b"\n") and position < size:
        parts.append(
            b"".join(
                file.read(min(_ESTIMATED_LINE_BYTES, size - position)).partition(b"\n")[
                    :2
                ]
            )
        )
        position += _ESTIMATED_LINE_BYTES
    text = b"".join(parts)
    return read_offset + skipped_bytes, (
        text.removesuffix(b"\n").split(b"\n") if text else []
    )


def _read_chunks(chunks: DataFrame, chunk_bytes: int) -> DataFrame:
    """Read each chunk's lines, with their byte `offset` in the file and zero-based `number` within the chunk."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, chunk in enumerate(batch.to_pylist()):
                (fs, path), start, size = (
                    direct.resolve_filesystem(chunk["path"]),
                    chunk["piece"],
                    chunk["size"],
                )
                with fs.open_input_file(path) as file:
                    first_offset, lines = _read_lines_in_range(
                        file,
                        start,
                        min(start + chunk_bytes, size),
                        size,
                        start == chunk["offset"],
                    )
                offsets = np.cumsum([first_offset, *(len(line) + 1 for line in lines)])[
                    :-1
                ]
                if lines and not first_offset:
                    lines[0] = lines[0].removeprefix(codecs.BOM_UTF8)
                chunk_cols = batch.select(["log_id", "piece", "size", "first_no"]).take(
                    np.full(len(lines), row_index)
                )
                line_cols = {
                    "offset": offsets,
                    "number": np.arange(len(lines)),
                    "line": pa.array(lines, pa.binary()),
                }
                yield pa.record_batch(
                    dict(zip(chunk_cols.column_names, chunk_cols.columns, strict=True))
                    | line_cols
                )

    schema = "log_id string, piece bigint, size bigint, first_no int, offset bigint, number bigint, line binary"
    return chunks.mapInArrow(read_partition, schema).withColumn(
        "line", col("line").cast("string")
    )
