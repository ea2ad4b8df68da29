"""Readers for the input tables, and for the text files that are an alternative source for some of them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from fleetgauge.scaling.ordered import OrderedGroups, row_number
from fleetgauge.scaling.scratch import materialize
from fleetgauge.sources import listing
from fleetgauge.sources.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read the Parquet file or folder at `path` with the declared schema of `table`."""
    df = spark.read.schema(INPUT_SCHEMAS[table]).parquet(path)
    return df.select(*(field.split()[0] for field in INPUT_SCHEMAS[table].split(",")))


def read_table_stream(
    spark: SparkSession, table: str, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under `folder`, with the declared schema of `table`."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).option(
        "recursiveFileLookup", "true"
    )
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(folder)


def read_whole_files(spark: SparkSession, folder: str, name_col: str) -> DataFrame:
    """Read each text file in `folder` as one row of name and `content`, as in `oid_files` and `mapping_files`.

    Includes hidden files that Spark's readers would skip, such as `_core.txt`. Empty files also get a row, because
    they are reported as findings.
    """
    files = spark.read.text(folder, wholetext=True)
    path = listing.unescape_uri("_metadata.file_path").alias("path")
    length = col("_metadata.file_size").alias("length")
    visible_df = listing.with_empty_files(
        files.select(path, length, col("value").alias("content")), files
    )
    hidden_df = listing.read_hidden_files(spark, folder).selectExpr(
        "path", "string(content) AS content"
    )
    contents_df = (
        visible_df.fillna({"content": ""}).drop("length").unionByName(hidden_df)
    )
    return contents_df.select(listing.file_name().alias(name_col), "content")


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text files in `folder` as `collector_log` rows. Large files are read and numbered in splits."""
    lines = materialize(
        spark.read.text(folder, lineSep="\n").select(
            listing.unescape_uri("_metadata.file_name").alias("log_id"),
            col("_metadata.file_block_start").alias("piece"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line"),
        )
    )
    numbered_df = OrderedGroups(lines, ["log_id"], ["piece", "place"]).scan(
        lines, line_no=row_number()
    )
    return numbered_df.select("log_id", col("line_no").cast("int"), "line")
