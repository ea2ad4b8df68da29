"""File listings as DataFrames. File names stay in the JVM, and contents are read only on executors."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
)

from fleetgauge.sources import direct, filesystem

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def unescape_uri(uri: Column | str) -> Column:
    """Convert a percent-encoded URI or file name from Spark's metadata to Hadoop path format."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return regexp_replace(decoded, r"\A(\w+):///", "$1:/")


def file_name() -> Column:
    """Return the basename of the `path` column."""
    return substring_index("path", "/", -1)


def read_binary_files(
    spark: SparkSession, folder: str, recursive: bool = False
) -> DataFrame:
    """Read `folder` with Spark's `binaryFile` source, which skips empty files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
    return reader.load(folder)


def with_empty_files(non_empty_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Add a row with `length` 0 for each input file of `source_df` whose `path` is missing from `non_empty_df`."""
    paths_df = filesystem.list_input_files(source_df).select(
        unescape_uri("value").alias("path")
    )
    return paths_df.join(non_empty_df, "path", "left").fillna({"length": 0})


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """List the `path`, `modificationTime` and `length` of each file in `folder`. Empty files have a null time."""
    files = read_binary_files(spark, folder, recursive)
    return with_empty_files(files.select("path", "modificationTime", "length"), files)


def read_hidden_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` and `content` of files in `folder` that Spark skips. `content` is null if the read fails."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["value"].to_pylist()):
            try:
                fs, fs_path = direct.resolve_filesystem(path)
                if not fs.get_file_info(fs_path).is_file:
                    continue
                with fs.open_input_file(fs_path) as file:
                    content = file.read()
            except (OSError, ValueError):
                content = None
            yield pa.record_batch(
                {"path": [path], "content": pa.array([content], pa.binary())}
            )

    return filesystem.list_hidden_entries(spark, folder).mapInArrow(
        read_partition, "path string, content binary"
    )
