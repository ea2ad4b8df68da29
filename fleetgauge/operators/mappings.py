"""Parse mapping files: JSON objects that map OIDs to a metric name and unit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    forall,
    isnotnull,
    isnull,
    map_entries,
    map_values,
    posexplode_outer,
    when,
)

from fleetgauge.functions import strict_json
from fleetgauge.scaling.lookup import lookup
from fleetgauge.scaling.sizes import spread_out

_TEXT_FIELDS = ("name", "unit", "type")


def _is_valid_entry(entry: Column) -> Column:
    return entry.isNotNull() & forall(
        map_entries(entry),
        lambda field: ~field["key"].isin(*_TEXT_FIELDS)
        | strict_json.is_json_string(field["value"]),
    )


def _get_last_field(name: str) -> Column:
    occurrences = f"filter(map_entries(entry.value), field -> field.key = '{name}')"
    return expr(f"coalesce(string(try_element_at({occurrences}, -1).value), '')")


def parse_files(mapping_files: DataFrame) -> DataFrame:
    """Return one row per file with its ordered `entries`, which are null if the file is not a valid mapping."""
    parsed = strict_json.with_nested_maps(
        spread_out(mapping_files), "content", "members"
    )
    is_valid = forall(map_values("members"), _is_valid_entry)
    return parsed.select(
        "mapping_id", when(is_valid, map_entries("members")).alias("entries")
    )


def scan_entries(mapping_files: DataFrame) -> DataFrame:
    """Return `mapping_id`, `entry_no`, `oid`, `name` and `unit` for every entry, including duplicate keys.

    Missing fields default to ''. An invalid file yields one row with `entry_no` 0 and `reason` 'invalid_mapping'.
    """
    has_entry = isnotnull("entry")
    return (
        parse_files(mapping_files)
        .select(
            "mapping_id",
            isnull("entries").alias("bad"),
            posexplode_outer("entries").alias("i", "entry"),
        )
        .filter(has_entry | col("bad"))
        .select(
            "mapping_id",
            expr("coalesce(i + 1, 0) AS entry_no"),
            col("entry.key").alias("oid"),
            when(has_entry, _get_last_field("name")).alias("name"),
            when(has_entry, _get_last_field("unit")).alias("unit"),
            expr("IF(bad, 'invalid_mapping', NULL) AS reason"),
        )
    )


def keep_first_entries(entries: DataFrame) -> DataFrame:
    """Keep the first valid entry per file and OID, counting later duplicates in `shadowed`."""
    return (
        entries.filter("reason IS NULL")
        .groupBy("mapping_id", "oid")
        .agg(
            expr("min(struct(entry_no, name, unit)) AS first"),
            expr("count(*) - 1 AS shadowed"),
        )
        .select("mapping_id", "oid", "first.*", "shadowed")
    )


def attach_mapping(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Join `map_name` and `map_unit` from `keep_first_entries` on `mapping_id` and `oid`; null if unmatched."""
    labels = mapping.selectExpr(
        "mapping_id", "oid", "name AS map_name", "unit AS map_unit"
    )
    return lookup(df, labels, ["mapping_id", "oid"], "left")
