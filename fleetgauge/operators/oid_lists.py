"""Parse and validate OID lists: text files of the scalar objects to poll on a device, one per line."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    posexplode,
    split,
    when,
)

from fleetgauge.functions.evaluation import evaluate_once
from fleetgauge.functions.oids import split_arcs, normalize_oid

MAX_OIDS_PER_LIST = 128


def scan_lines(oid_files: DataFrame) -> DataFrame:
    """Return `list_id`, `line_no` and the left-trimmed `line` for each line, skipping blanks and comments."""
    return (
        oid_files.select(
            "list_id", posexplode(split("content", "\n")).alias("index", "line")
        )
        .selectExpr(
            "list_id", "index + 1 AS line_no", r"trim(LEADING ' \t' FROM line) AS line"
        )
        .filter("line != '' AND NOT startswith(line, '#')")
    )


def parse_oids(lines: DataFrame) -> DataFrame:
    """Add each line's canonical `oid` and `n_arcs`, or set `reason` to 'invalid_oid'."""
    return lines.withColumn("oid", evaluate_once(normalize_oid("line"))).withColumns(
        {
            "n_arcs": array_size(split_arcs("oid")),
            "reason": expr("IF(oid IS NULL, 'invalid_oid', NULL)"),
        }
    )


def reject_non_scalars(oids: DataFrame) -> DataFrame:
    """Set `reason` to 'not_scalar' for OIDs whose last arc isn't 0, since an SNMP Get cannot walk a table."""
    return oids.withColumn(
        "reason", expr("IF(substring_index(oid, '.', -1) != '0', 'not_scalar', reason)")
    )


def assign_oid_positions(
    oids: DataFrame, limit: int | None = MAX_OIDS_PER_LIST
) -> DataFrame:
    """Assign a `position` to the valid lines of each list, rejecting those beyond `limit` as 'over_limit'."""
    # A window is safe here: all lines of a list come from a single input row.
    list_window = Window.partitionBy("list_id").orderBy("line_no")
    numbered = oids.withColumn(
        "position", count_if(isnull("reason")).over(list_window).cast("int")
    )
    if limit is not None:
        over_limit_reason = when(col("position") > limit, "over_limit")
        numbered = numbered.withColumn("reason", coalesce("reason", over_limit_reason))
    return numbered.withColumn("position", expr("IF(reason IS NULL, position, NULL)"))


def validate_lists(
    oid_files: DataFrame, limit: int | None = MAX_OIDS_PER_LIST
) -> DataFrame:
    """Validate the lines of every list, returning each with an `oid` and `position` or a rejection `reason`."""
    return assign_oid_positions(
        reject_non_scalars(parse_oids(scan_lines(oid_files))), limit
    )
