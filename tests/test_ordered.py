"""Tests comparing window functions over block-partitioned groups with plain Python results."""

import statistics
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from fleetgauge.scaling import ordered
from fleetgauge.scaling.blocks import MIN_ROWS_SETTING
from fleetgauge.scaling.ordered import OrderedGroups
from tests.builders import values

_RNG = Random(3)
GROUPS = {
    key: [_RNG.choice(choices) for _ in range(size)]
    for key, size, choices in [
        ("busy", 150, [1, 1, 1, 2, None]),
        ("sparse", 60, [None] * 20 + [5]),
        ("blank", 20, [None]),
        ("single", 1, [4]),
        (None, 30, [7, 8, None]),
    ]
}


@pytest.fixture
def rows(frame):
    numbered = enumerate(
        (key, value) for key, group in GROUPS.items() for value in group
    )
    return frame(
        "n int, key string, value int", [(n, *row) for n, row in numbered]
    ).repartition(3)


def _same_value(earlier, later):
    return earlier["value"].eqNullSafe(later["value"])


def test_scans(rows, either_way):
    scanned = OrderedGroups(rows, ["key"], ["n"]).scan(
        rows,
        a=ordered.previous_non_null("value"),
        b=ordered.next_non_null("value"),
        c=ordered.row_number(),
        d=ordered.group_size(),
    )
    assert values(scanned, "a", "b", "c", "d") == [
        (
            next(filter(None, reversed(group[:i])), None),
            next(filter(None, group[i + 1 :]), None),
            i + 1,
            len(group),
        )
        for group in GROUPS.values()
        for i in range(len(group))
    ]


def test_first(rows, either_way):
    starts = accumulate(map(len, GROUPS.values()), initial=0)
    expected = [
        start
        for start, group in zip(starts, GROUPS.values(), strict=False)
        for _ in group
    ]
    assert (
        values(
            OrderedGroups(rows, ["key"], ["n"]).scan(rows, start=ordered.first("n")),
            "start",
        )
        == expected
    )


def test_runs(rows, either_way):
    lengths = [len(list(run)) for group in GROUPS.values() for _, run in groupby(group)]
    groups = OrderedGroups(rows, ["key"], ["n"])
    runs = groups.runs(rows, ["n", "value"], _same_value)
    assert values(runs, "run_row", "run_length") == [
        (i + 1, length) for length in lengths for i in range(length)
    ]
    assert runs.filter(
        "run_first.n + run_length != coalesce(run_next.n, run_last.n + 1)"
    ).isEmpty()
    for min_length in (1, 3):
        long_runs = groups.long_runs(rows, ["value"], _same_value, min_length)
        assert values(long_runs, "run_length") == [
            length for length in lengths if length >= min_length
        ]


def test_lags(rows, either_way):
    lagged = OrderedGroups(rows, ["key"], ["n"]).lags(rows, "value", list("abcde"))
    assert values(lagged, *"abcde") == [
        tuple(group[i - offset] if offset <= i else None for offset in range(1, 6))
        for group in GROUPS.values()
        for i in range(len(group))
    ]


def test_medians(rows, either_way):
    medians = ordered.exact_medians(
        rows.filter("value IS NOT NULL"), ["key"], "value", "n"
    )
    non_null_values = {
        key: list(filter(None, group)) for key, group in GROUPS.items() if any(group)
    }
    assert set(values(medians)) == {
        (key, len(v), statistics.median(v), max(v))
        for key, v in non_null_values.items()
    }


@pytest.mark.parametrize("spill_after", [2**31 - 1, 1000])
def test_scans_group_larger_than_window_buffer(spark, configure, spill_after):
    configure({"spark.sql.windowExec.buffer.spill.threshold": spill_after})
    df = spark.range(20_001).selectExpr("id", "id DIV 30000 AS key")
    marker = expr("IF(pmod(id, 100) = 0, struct(id, string(id) AS text), NULL)")
    scanned = OrderedGroups(df, ["key"], ["id"]).scan(
        df, a=ordered.previous_non_null(marker), b=ordered.next_non_null(marker)
    )
    actual = values(
        scanned.selectExpr("id", "a.text AS a", "b.text AS b").filter(
            "id BETWEEN 1 AND 19999"
        ),
        "a",
        "b",
    )
    assert actual == [
        (str((n - 1) // 100 * 100), str(n // 100 * 100 + 100)) for n in range(1, 20_000)
    ]


def test_skewed_group_is_split_across_partitions_despite_identical_timestamps(
    spark, configure
):
    configure({MIN_ROWS_SETTING: 1000, "spark.sql.shuffle.partitions": 32})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(300_000).selectExpr(
        "id", "greatest(id, 100000) AS key", "timestamp_micros(1) AS ts"
    )
    scanned = OrderedGroups(df, ["key"], ["ts", "id"]).scan(
        df, place=ordered.row_number()
    )
    partition_stats = scanned.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max("place").alias("last")
    )
    max_partition_size, max_row_number = partition_stats.agg(
        F.max("rows"), F.max("last")
    ).first()
    assert max_row_number == 100_001
    assert max_partition_size < 20_000


def test_group_of_duplicates_is_detected_as_skewed(spark, configure):
    configure({MIN_ROWS_SETTING: 1000})
    df = spark.range(90_000).selectExpr(
        "greatest(id, 30000) AS key", "0 AS place", "id AS rank"
    )
    groups = OrderedGroups(df, ["key"], ["place"], sample_on=())
    assert values(
        groups.break_ties(df, "rank").filter(groups.blocks.is_cut), "key", "rank"
    ) == [(30_000, 30_000)]


@pytest.mark.parametrize(("copies", "rows_left"), [(3, 90_000), (30_000, 3)])
def test_ties_are_reduced_before_shuffle_only_when_heavily_duplicated(
    spark, configure, copies, rows_left
):
    configure({MIN_ROWS_SETTING: 1000})
    df = spark.range(90_000).selectExpr(
        "0 AS key", f"id DIV {copies} AS place", "id AS rank"
    )
    groups = OrderedGroups(df, ["key"], ["place"], sample_on=())
    assert groups.shrink_ties(df, "rank").count() == rows_left
    assert values(groups.break_ties(df, "rank").select("rank")) == list(
        range(copies - 1, 90_000, copies)
    )


def test_small_groups_are_not_split(spark, configure):
    configure({MIN_ROWS_SETTING: 1000})
    assert (
        OrderedGroups(
            spark.range(100_000).selectExpr("id", "id DIV 50 AS key"), ["key"], ["id"]
        ).blocks
        is None
    )


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (2**20, False)])
def test_block_state_broadcast_depends_on_row_size_not_file_size(
    spark, configure, length, is_broadcast
):
    configure({MIN_ROWS_SETTING: 2})
    df = spark.range(60).selectExpr("id", "0 AS key", f"repeat('x', {length}) AS text")
    scanned = OrderedGroups(df, ["key"], ["id"]).scan(
        df, earlier=ordered.previous_non_null("text")
    )
    lengths = scanned.select("id", F.length("earlier").alias("length"))
    assert (
        "BroadcastHashJoin" in lengths._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast
    assert values(lengths, "length") == [None, *[length] * 59]
