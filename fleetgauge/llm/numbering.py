"""Exact row numbering within sorted groups, without forcing a whole group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from fleetgauge.scaling.lookup import Directory
from fleetgauge.scaling.scratch import Workspace


def with_positions(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    workspace: Workspace,
) -> DataFrame:
    """Add each row's zero-based `position` within its group, and the group's `size`. `df` must be materialized.

    Rows are sorted into evenly sized range partitions, whose boundaries may fall anywhere, even between tied rows.
    Positions are then derived from the row count of each (partition, group) pair.
    """
    sort_keys = [*group_keys, *order_by, "_row"]
    sorted_df = (
        df.withColumn("_row", monotonically_increasing_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    indexed_df = workspace.store(
        sorted_df.withColumns(
            {"_row": monotonically_increasing_id(), "_range": spark_partition_id()}
        )
    )
    indexed_df = indexed_df.withColumn("_piece", struct("_range", *group_keys))

    counts_df = indexed_df.groupBy("_piece").agg(
        F.min("_row").alias("first"), count("*").alias("n")
    )
    group_window = Window.partitionBy(*(col("_piece")[key] for key in group_keys))
    offset = F.sum("n").over(group_window.orderBy("first")) - col("n") - col("first")
    offsets_df = counts_df.select(
        "_piece", offset.alias("_shift"), F.sum("n").over(group_window).alias("size")
    )
    joined_df = Directory.store(offsets_df, "_piece").attach(indexed_df)
    return joined_df.select(*df.columns, expr("_row + _shift AS position"), "size")
