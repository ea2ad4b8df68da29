"""Detect groups that are too large for one task and split them into blocks of consecutive rows."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    collect_set,
    count,
    from_json,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from fleetgauge.scaling.sizes import estimate_input_bytes

logger = logging.getLogger(__name__)

# Groups with fewer rows than this are never split.
MIN_ROWS_SETTING = "spark.fleetgauge.block.minRows"
# The block size scales up so that the entire input would need at most this many split points.
MAX_CUTS_SETTING = "spark.fleetgauge.block.maxCuts"

_DEFAULT_MIN_ROWS = 250_000
_DEFAULT_CUTS_PER_PARTITION = 8
_STORED_BYTES_PER_ROW = 32
_SAMPLES_PER_BLOCK = 32
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Blocks:
    """A plan for splitting skewed groups into blocks.

    `is_cut` flags rows in a split group. `number` is the row's block number, non-decreasing within the group,
    and `all_numbers` lists the group's blocks. Rows with equal sort keys cannot be split across blocks;
    `large_ties` indicates whether any set of tied rows exceeds the block size.
    """

    is_cut: Column
    number: Column
    all_numbers: Column
    rows_each: int
    large_ties: bool


def count_at_most(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of an ascending array that are at most `value`, using binary search."""
    steps = lit([2**bit for bit in reversed(range(length.bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                try_element_at(sorted_array, index + step) <= target, index + step
            ).otherwise(index)

        return aggregate(steps, lit(0), advance)

    # Wrap `value` in an array so it is evaluated once rather than at every step.
    return transform(array(value), binary_search)[0]


def _sample(
    rows: DataFrame,
    columns: Sequence[Column | str],
    sample_on: Sequence[str],
    fraction: float,
) -> DataFrame:
    if not sample_on:
        return rows.sample(fraction, seed=0).select(*columns)
    return (
        rows.filter(xxhash64(*sample_on) <= (fraction - 0.5) * 2**64)
        .select(*columns)
        .distinct()
    )


def _cut(
    sample: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stride: int,
    max_splits: int,
    block_size: int,
) -> Blocks | None:
    """Start a block every `stride` sampled rows in each group. Return None if no group has enough rows."""
    split_points = (
        sample.withColumn(
            "_rank", row_number().over(Window.partitionBy("_group").orderBy(*order))
        )
        .filter(f"_rank > 1 AND pmod(_rank - 1, {stride}) = 0")
        .select(struct("_group", *order).alias("cut"))
        .limit(max_splits)
    )
    distinct = sort_array(collect_set("cut"))
    split_groups, encoded, n_splits, n_with_ties = split_points.agg(
        collect_set("cut._group"),
        to_json(distinct, _LOSSLESS_TIMESTAMP_OPTIONS),
        size(distinct),
        count("*"),
    ).first()
    if not n_splits:
        return None
    logger.info(
        "cutting %d large groups of (%s) at %d points",
        len(split_groups),
        ", ".join(keys),
        n_splits,
    )

    group = xxhash64(*keys)
    splits = from_json(
        lit(encoded), ArrayType(sample.schema), _LOSSLESS_TIMESTAMP_OPTIONS
    )
    is_split = group.isin(split_groups)
    block_number = count_at_most(
        splits, n_splits, struct(group.alias("_group"), *order)
    )
    first_block, last_block = (
        count_at_most(splits["_group"], n_splits, bound) for bound in (group - 1, group)
    )
    return Blocks(
        is_split,
        number=when(is_split, block_number).otherwise(0),
        all_numbers=when(is_split, sequence(first_block, last_block)).otherwise(
            lit([0])
        ),
        rows_each=block_size,
        large_ties=n_with_ties > n_splits,
    )


def plan_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], sample_on: Sequence[str]
) -> Blocks | None:
    """Choose split points from a single sample of `rows`. Return None if every group fits in one task.

    Rows are sampled by a hash of `sample_on`, which Spark can evaluate during the scan, before any expensive step.
    If `sample_on` is empty, sampling is random, which also detects groups that are large only due to duplicates.
    The number of split points is capped at twice `MAX_CUTS_SETTING`, regardless of input size.
    """
    conf = rows.sparkSession.conf
    min_rows = int(conf.get(MIN_ROWS_SETTING, None) or _DEFAULT_MIN_ROWS)
    if estimate_input_bytes(rows) < min_rows * _STORED_BYTES_PER_ROW:
        return None
    n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    max_splits = int(
        conf.get(MAX_CUTS_SETTING, None) or _DEFAULT_CUTS_PER_PARTITION * n_partitions
    )
    stride = min(_SAMPLES_PER_BLOCK, min_rows)

    sample = _sample(
        rows, [xxhash64(*keys).alias("_group"), *order], sample_on, stride / min_rows
    ).persist()
    try:
        max_group_size, sample_size = (
            sample.groupBy("_group").count().agg(F.max("count"), F.sum("count")).first()
        )
        block_size = max(
            min_rows, (sample_size or 0) * min_rows // stride // max_splits
        )
        if (max_group_size or 0) * min_rows <= block_size * stride:
            return None
        return _cut(
            sample.sample(min_rows / block_size, seed=1),
            keys,
            order,
            stride,
            2 * max_splits,
            block_size,
        )
    finally:
        sample.unpersist()
