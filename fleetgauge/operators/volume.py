"""Measure ingest volume by source and estimate series cardinality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    posexplode,
    xxhash64,
)

from fleetgauge.functions.clock import HOUR, floor_time
from fleetgauge.functions.evaluation import evaluate_once
from fleetgauge.functions.oids import normalize_oid, subtrees
from fleetgauge.operators.series import count_samples

# 2**14 registers: about 8 KiB per sketch and a standard error below 1%.
SKETCH_PRECISION = 14


def subtree_rollup(samples: DataFrame) -> DataFrame:
    """Count the distinct samples, OIDs and targets under each node of the OID tree."""
    # Pre-aggregate to one row per series before exploding to ancestor OIDs.
    return (
        count_samples(samples)
        .withColumn("oid", evaluate_once(normalize_oid("oid")))
        .select("*", posexplode(subtrees("oid")).alias("index", "subtree"))
        .groupBy("subtree", expr("index + 1 AS n_arcs"))
        .agg(
            expr("sum(n_samples) AS n_samples"),
            expr("count(DISTINCT oid) AS n_oids"),
            expr("count(DISTINCT target) AS n_targets"),
        )
    )


def find_heavy_hitters(samples: DataFrame, share_denominator: int = 200) -> DataFrame:
    """Find targets and OIDs with at least 1 / `share_denominator` of all rows. Duplicates count, as they add load."""
    items = samples.selectExpr("stack(2, 'target', target, 'oid', oid) AS (kind, item)")
    return (
        items.filter("item IS NOT NULL")
        .groupBy("kind", "item")
        .agg(count("*").alias("n_rows"))
        .filter(
            col("n_rows") * share_denominator >= samples.select(count("*")).scalar()
        )
    )


def build_hourly_series_sketches(gauges: DataFrame) -> DataFrame:
    """Count `points` and build a HyperLogLog `sketch` of their series per endpoint and UTC hour."""
    return gauges.groupBy(
        "endpoint_url", floor_time("ts", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("points"),
        hll_sketch_agg(xxhash64("target", "name", "unit"), SKETCH_PRECISION).alias(
            "sketch"
        ),
    )


def estimate_series_cardinality(sketches: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge hourly sketches by `keys` into total `points` and an estimated `n_series`."""
    return sketches.groupBy(*keys).agg(
        F.sum("points").alias("points"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_series"),
    )
