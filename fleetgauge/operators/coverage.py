"""Compare reported series with the poll plan, and audit metric mappings and export conversion loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, count_if, expr, isnull

from fleetgauge.functions.evaluation import evaluate_once
from fleetgauge.functions.otlp import round_significant
from fleetgauge.functions.values import has_gauge_type, is_finite, decode_reported_value
from fleetgauge.operators.gauges import (
    add_metric_identity,
    deduplicate_samples,
    filter_gauge_types,
    filter_planned,
)
from fleetgauge.operators.mappings import parse_files
from fleetgauge.operators.series import SERIES_KEYS, count_samples
from fleetgauge.scaling.graphs import connected_components
from fleetgauge.scaling.lookup import Directory, lookup
from fleetgauge.scaling.scratch import materialize


def compute_plan_coverage(samples: DataFrame, plan: DataFrame) -> DataFrame:
    """Return every planned or observed series with its `state`: 'reporting', 'missing' or 'unplanned'."""
    observed = count_samples(samples.filter("target IS NOT NULL AND oid IS NOT NULL"))
    planned = plan.selectExpr(*SERIES_KEYS, "true AS planned").distinct()
    return observed.join(planned, list(SERIES_KEYS), "full").selectExpr(
        *SERIES_KEYS,
        "CASE WHEN n_samples IS NULL THEN 'missing' WHEN planned THEN 'reporting' ELSE 'unplanned' END AS state",
        "coalesce(n_samples, 0) AS n_samples",
        "last_ts",
    )


def compute_list_yield(samples: DataFrame, plan: DataFrame) -> DataFrame:
    """Count the `devices` polled, `answering` and `yielding` gauges for each OID of each list in use.

    Polls run sequentially, so `wasted_polls` lengthen the cycle. A poll is wasted if the device never
    returns a gauge for the OID, or if it comes from a duplicate entry in the list.
    """
    planned = plan.groupBy("list_id", *SERIES_KEYS).agg(
        expr("min(position) AS position"), expr("count(*) AS polls")
    )
    observed = samples.groupBy(*SERIES_KEYS).agg(
        bool_or(has_gauge_type()).alias("yields")
    )
    return (
        planned.join(observed, list(SERIES_KEYS), "left")
        .groupBy("list_id", "position", "oid")
        .agg(
            expr("count(*) AS devices"),
            expr("count(yields) AS answering"),
            expr("count_if(yields) AS yielding"),
            expr("sum(polls) - count_if(yields) AS wasted_polls"),
        )
    )


def count_exported_samples(samples: DataFrame, profiles: Directory) -> DataFrame:
    """Return `n_samples` per exported series and value type, with its labels, `name` and `unit`.

    Aggregating before the join needs one plan lookup per series instead of one per sample.
    """
    return add_metric_identity(
        filter_planned(
            count_samples(filter_gauge_types(samples), "value_tag"), profiles
        )
    )


def find_unmapped_oids(sample_counts: DataFrame, mapping_files: DataFrame) -> DataFrame:
    """Return the OIDs exported under a fallback name for each mapping, with the `cause` and their volume."""
    file_validity = parse_files(mapping_files).selectExpr(
        "mapping_id", "entries IS NOT NULL AS sound"
    )
    cause = """
        CASE WHEN mapping_id = '' THEN 'no_mapping'
             WHEN sound IS NULL THEN 'file_missing'
             WHEN NOT sound THEN 'file_invalid'
             WHEN map_name IS NULL THEN 'no_entry'
             ELSE 'empty_name' END
    """
    return (
        sample_counts.filter("coalesce(map_name, '') = ''")
        .fillna({"mapping_id": ""})
        .groupBy("mapping_id", "oid")
        .agg(
            expr("max(map_name) AS map_name"),
            expr("sum(n_samples) AS points"),
            expr("count(DISTINCT target) AS devices"),
        )
        .transform(lookup, file_validity, "mapping_id", "left")
        .selectExpr("mapping_id", "oid", f"{cause} AS cause", "points", "devices")
    )


def suggest_mappings(unmapped: DataFrame, mapping: DataFrame) -> DataFrame:
    """Suggest the most common `name` and `unit` for each `find_unmapped_oids` row whose OID other files map.

    `agreeing` counts how many of those `files` match the suggestion; ties go to the smallest name and unit.
    `name_taken` flags names that the row's own file already uses for another OID.
    """
    named_entries = mapping.filter("name != ''")
    most_common = (
        named_entries.groupBy("oid", "name", "unit")
        .agg(expr("count(*) AS votes"))
        .groupBy("oid")
        .agg(
            expr("min(struct(-votes AS rank, name, unit)) AS best"),
            expr("sum(votes) AS files"),
        )
        .selectExpr("oid", "best.name", "best.unit", "-best.rank AS agreeing", "files")
    )
    used_names = named_entries.selectExpr(
        "mapping_id", "name", "true AS name_taken"
    ).distinct()
    suggestions = lookup(
        unmapped.select("mapping_id", "oid", "points"), most_common, "oid"
    )
    return lookup(suggestions, used_names, ["mapping_id", "name"], "left").fillna(
        {"name_taken": False}
    )


def find_name_conflicts(sample_counts: DataFrame) -> DataFrame:
    """Find metric names with multiple OIDs or units, and count the devices on which those OIDs collide."""
    # A device has at most a few rows per planned OID here, so the window partitions are small.
    has_collision = "min(oid) OVER (PARTITION BY target, name) != max(oid) OVER (PARTITION BY target, name)"
    return (
        sample_counts.withColumn("collides", expr(has_collision))
        .groupBy("name")
        .agg(
            expr("sum(n_samples) AS points"),
            expr("count(DISTINCT oid) AS n_oids"),
            expr("count(DISTINCT unit) AS n_units"),
            expr("count(DISTINCT target) AS devices"),
            expr("count(DISTINCT target) FILTER (WHERE collides) AS colliding_devices"),
        )
        .filter("n_oids > 1 OR n_units > 1")
    )


def find_alias_groups(mapping: DataFrame) -> DataFrame:
    """Assign each named OID to its connected component, where an edge links OIDs that share a metric name."""
    oid_names = materialize(
        mapping.filter("name != ''").select("oid", "name").distinct()
    )
    # Linking each OID to the smallest OID with the same name gives the same components as linking all pairs.
    hubs = oid_names.groupBy("name").agg(F.min("oid").alias("hub"))
    edges = lookup(oid_names, hubs, "name")
    components = connected_components(edges.select("oid", "hub")).toDF(
        "oid", "group_oid"
    )
    members = (
        edges.groupBy("oid")
        .agg(expr("count_if(oid = hub) AS names_led"))
        .join(components, "oid", "left")
        .withColumn("group_oid", coalesce("group_oid", "oid"))
    )
    group_sizes = members.groupBy("group_oid").agg(
        expr("count(*) AS n_oids"), expr("sum(names_led) AS n_names")
    )
    return lookup(members, group_sizes, "group_oid").select(
        "oid", "group_oid", "n_oids", "n_names"
    )


def summarise_conversion_loss(samples: DataFrame) -> DataFrame:
    """Count samples per OID and wire type that the export drops, defaults to 0, sends as non-finite or rounds."""
    complete_samples = samples.filter(
        "target IS NOT NULL AND oid IS NOT NULL AND value_tag IS NOT NULL"
    )
    decoded = deduplicate_samples(
        complete_samples.withColumn("number", evaluate_once(decode_reported_value())),
        "oid",
        "value_tag",
        "number",
    )
    return (
        decoded.withColumn("exported", round_significant("number"))
        .groupBy("oid", "value_tag")
        .agg(
            count("*").alias("n_samples"),
            count_if(~has_gauge_type()).alias("dropped"),
            count_if(has_gauge_type() & isnull("number")).alias("defaulted"),
            count_if(~is_finite("number")).alias("non_finite"),
            count_if(is_finite("number") & expr("number != exported")).alias("rounded"),
        )
    )
