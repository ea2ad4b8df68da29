"""Check physical plans for performance problems that timing on small datasets would not reveal."""

import re

import pytest
from pyspark.sql.functions import count, expr

from fleetgauge.fleet import Fleet
from fleetgauge.operators import collector_logs, packets
from fleetgauge.plans.capture import queries as capture
from fleetgauge.plans.export import queries as export
from fleetgauge.plans.history import queries as history
from fleetgauge.scaling.blocks import MIN_ROWS_SETTING
from fleetgauge.scaling.lookup import MAX_BROADCAST_SETTING, lookup


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def test_gauge_conversion_runs_in_jvm_with_one_shuffle(spark, data_dir, plan_of):
    plan = plan_of(Fleet(spark, data_dir).gauges)
    assert not re.search("Python|Arrow", plan)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "In(value_tag, [2,4,67])" in plan


def test_poll_plan_is_broadcast_only_below_size_threshold(
    spark, data_dir, configure, plan_of
):
    assert "BroadcastHashJoin" in plan_of(Fleet(spark, data_dir).gauges)
    configure({MAX_BROADCAST_SETTING: 50_000})
    assert "Broadcast" not in plan_of(Fleet(spark, data_dir).gauges)


@pytest.mark.parametrize(
    "block_rows", [500, 10**9], ids=["busy device", "no busy device"]
)
def test_samples_are_shuffled_once_when_poll_plan_is_too_large_to_broadcast(
    spark, data_dir, configure, plan_of, block_rows
):
    configure({MAX_BROADCAST_SETTING: 1, MIN_ROWS_SETTING: block_rows})
    plan = plan_of(Fleet(spark, data_dir).gauges)
    assert ("_block" in plan) == (block_rows == 500)
    assert (
        plan.count("SortMergeJoin"),
        plan.count("Exchange"),
        plan.count("Sort ["),
    ) == (1, 2, 2)


def test_polls_decode_each_datagram_once_without_self_join(spark, data_dir, plan_of):
    plan = plan_of(capture.retry_resolve(spark, data_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert plan.count("packets.parquet") == 1
    assert "payload" not in plan[: plan.index("Exchange", plan.rindex("Window"))]


def test_timestamp_filter_is_pushed_down_through_decoder(spark, data_dir, plan_of):
    decoded_df = packets.decode_responses(Fleet(spark, data_dir).table("packets"))
    plan = plan_of(decoded_df.filter("reason IS NULL AND ts > timestamp '2025-03-11'"))
    assert re.search(r"PushedFilters: .*GreaterThan\(ts", plan)


def test_log_lines_are_parsed_once_without_shuffle(spark, plan_of):
    plan = plan_of(
        collector_logs.scan_documents(
            spark.range(10**10).selectExpr("string(id) AS line")
        )
    )
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan


def test_log_too_small_to_split_is_repartitioned_before_parsing(
    spark, data_dir, plan_of
):
    post_shuffle, pre_shuffle = plan_of(export.otlp_scan(spark, data_dir)).split(
        "Exchange"
    )
    assert (pre_shuffle.count("parseJson"), post_shuffle.count("parseJson")) == (0, 1)


def test_deduplication_and_resampling_share_one_shuffle(spark, data_dir, plan_of):
    assert plan_of(history.series_resample(spark, data_dir)).count("Exchange") == 1


def test_ranking_applies_partial_limit_before_shuffle(spark, data_dir, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(history.top_devices(spark, data_dir))
    )


def test_oid_filter_is_pushed_down_to_scan(spark, data_dir, plan_of):
    assert re.search(
        r"PushedFilters: .*In\(oid",
        plan_of(history.memory_utilisation(spark, data_dir)),
    )


def test_non_broadcast_lookups_use_skew_join(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    facts_df = spark.range(0, 300_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 0, id DIV 10) AS key", "xxhash64(id) AS x"
    )
    lookup_dfs = [
        spark.range(30_000).groupBy(expr("id * 1 AS key")).agg(count("*").alias(name))
        for name in "ab"
    ]
    joined_df = (
        lookup(lookup(facts_df, lookup_dfs[0], "key", "left"), lookup_dfs[1], "key")
        .groupBy("key")
        .max("x", "a", "b")
    )
    assert len(joined_df.collect()) == 30_000
    assert plan_of(joined_df).count("skew=true") == 2
