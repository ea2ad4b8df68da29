"""Find devices that repeatedly restart together, which suggests shared power or a common fault.

Two targets are linked if each has two reboots that coincide with reboots of the other. Four optimizations
avoid quadratic growth with fleet size without changing the result:

- In a large fleet every reboot coincides with many others by chance. Targets are therefore indexed by pairs of
  their own reboots, and compared only if both timestamps of a pair are close.
- A mass restart of any duration gives many targets their two main reboots. Links through those reboots are
  computed by range counting instead of pairwise comparison.
- Targets that rebooted in the same two bursts form a clique. Range counting already links them all, so the join
  skips pairs within a clique.
- Links are counted as they are found. Only one edge per target and grid cell is kept, which preserves the
  connected components.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
)

from fleetgauge.functions.clock import SECOND
from fleetgauge.scaling.graphs import connected_components
from fleetgauge.scaling.lookup import lookup
from fleetgauge.scaling.ordered import OrderedGroups, group_size, row_number
from fleetgauge.scaling.scratch import materialize

# Targets with more reboots would generate too many pairs, so they are matched on individual reboots.
_MAX_PAIRED_REBOOTS = 16
_SLOTS_PER_BURST = 30
# A cell is dense if its target count exceeds this fraction of the tile size.
_DENSITY_THRESHOLD = 1 / 16
_NO_CLIQUE = "CAST(array() AS array<bigint>)"


def _time_bucket(time_expr: str, tolerance: int) -> Column:
    """Return the time bucket index. Timestamps in the same bucket are at most `tolerance` apart."""
    return expr(
        f"({time_expr} - pmod({time_expr}, {tolerance + 1})) DIV {tolerance + 1}"
    )


def _explode_adjacent_buckets(time_expr: str, tolerance: int) -> Column:
    return explode(
        sequence(
            _time_bucket(time_expr, tolerance) - 1,
            _time_bucket(time_expr, tolerance) + 1,
        )
    )


def _tiled_join(
    visitors: DataFrame, residents: DataFrame, cell: Sequence[str], tile_size: int
) -> DataFrame:
    """Join on `cell`, salted by tile to reduce skew. Skip matches within a clique or between main reboots."""
    group_keys = [*cell, "other_clique", "other_is_main"]
    tile_counts = residents.groupBy(*group_keys).agg(
        expr(f"ceil(count(*) / {tile_size}) AS tiles")
    )
    salted = lookup(residents, tile_counts, group_keys).withColumn(
        "tile", expr("pmod(xxhash64(other), tiles)")
    )
    replicated = (
        lookup(visitors, tile_counts, cell)
        .filter(
            f"(clique = {_NO_CLIQUE} OR clique != other_clique) AND NOT (is_main AND other_is_main)"
        )
        .withColumn("tile", expr("explode(sequence(0, tiles - 1))"))
    )
    return replicated.join(salted.hint("merge"), [*group_keys, "tile"]).filter(
        "target != other"
    )


def _select_boundary_reboots(resets: DataFrame, tolerance: int) -> DataFrame:
    """Return `target` and time `at` for the first two and last two reboots per target and cell.

    The reboots within tolerance of another always form a prefix or suffix of a cell, so the rest cannot affect a link.
    """
    reboots = resets.filter("boot_ts IS NOT NULL").selectExpr(
        "target", "ts", "unix_micros(boot_ts) AS at"
    )
    reboots = materialize(reboots.withColumn("cell", _time_bucket("at", tolerance)))
    cells = OrderedGroups(reboots, ["target", "cell"], ["at", "ts"])
    ranked = cells.scan(reboots, place=row_number(), size=group_size())
    return ranked.filter("place <= 2 OR place > size - 2").select("target", "at")


def _with_bursts(reboots: DataFrame, tolerance: int) -> DataFrame:
    """Add `burst`: the `size` and `start` of the busiest sliding window of `tolerance` containing each reboot."""
    slot_width = max(tolerance // _SLOTS_PER_BURST, 1)
    bucketed = reboots.withColumn("slot", _time_bucket("at", slot_width - 1))
    bursts = (
        bucketed.groupBy("slot")
        .count()
        .selectExpr(
            "*",
            f"explode(sequence(slot + 1 - {(tolerance + 1) // slot_width}, slot)) AS start",
        )
        .selectExpr("*", "sum(count) OVER (PARTITION BY start) AS size")
        .groupBy("slot")
        .agg(expr("max(struct(size, start)) AS burst"))
    )
    return lookup(bucketed, bursts, "slot")


def _histories(reboots: DataFrame, tolerance: int, tile_size: int) -> DataFrame:
    """Collect each target's sorted reboot `times`, with its `clique` and `main` reboots.

    `clique` is set if more than `tile_size` targets share the target's two largest bursts. `main` holds its reboot
    times in those bursts if it is in a clique or those times fall in a dense cell, and is null otherwise.
    """
    top_bursts = F.slice(
        sort_array(collect_list(struct("burst", "at")), asc=False), 1, 2
    )
    histories = (
        _with_bursts(reboots, tolerance)
        .groupBy("target")
        .agg(expr("sort_array(collect_list(at)) AS times"), top_bursts.alias("largest"))
        .selectExpr(
            "target",
            "times",
            "largest.burst.start AS clique",
            "sort_array(largest.at) AS main",
        )
        .withColumn(
            "cell",
            array(
                _time_bucket("main[0]", tolerance), _time_bucket("main[1]", tolerance)
            ),
        )
        .transform(materialize)
    )
    sizes = {
        key: histories.groupBy(key).agg(count("*").alias(f"in_{key}"))
        for key in ("clique", "cell")
    }
    return lookup(
        lookup(histories, sizes["clique"], "clique"), sizes["cell"], "cell"
    ).selectExpr(
        "target",
        "times",
        f"IF(in_clique > {tile_size}, clique, {_NO_CLIQUE}) AS clique",
        f"IF(in_clique > {tile_size} OR in_cell > {tile_size * _DENSITY_THRESHOLD}, main, NULL) AS main",
    )


def _links_by_ranges(histories: DataFrame, tolerance: int) -> DataFrame:
    """Count `links` through `main` reboots per `target` and cell, with the cell's minimum target as `other`.

    The two timestamps form a point in a 2D grid, and all points in a cell are linked. A point in the next cell is
    linked if its offset within that cell is smaller on each axis where the cells differ. The first axis is compared
    by partitioning on the offsets' common bit prefix and requiring the next bit to differ; the second uses a
    running count. The work therefore scales with the number of points rather than pairs.
    """
    points = histories.filter("main IS NOT NULL").withColumns(
        {f"c{axis}": _time_bucket(f"main[{axis}]", tolerance) for axis in (0, 1)}
    )
    cells = points.groupBy("c0", "c1").agg(
        F.min("target").alias("other"), count("*").alias("members")
    )
    same_cell = lookup(points, cells, ["c0", "c1"]).selectExpr(
        "target", "other", "members - 1 AS links"
    )

    def build_offset_expr(axis: int) -> str:
        offset = f"pmod(main[{axis}], {tolerance + 1})"
        return f"CASE d{axis} WHEN 1 THEN {offset} WHEN -1 THEN {tolerance} - {offset} ELSE visits END"

    shifts = ", ".join(
        f"({a}, {b}, {probe})"
        for a in (-1, 0, 1)
        for b in (-1, 0, 1)
        if a or b
        for probe in (0, 1)
    )
    prefix_window = Window.partitionBy(
        "c0", "c1", "d0", "d1", "bit", expr("shiftright(x, bit + 1)")
    )
    running_count = F.sum(1 - col("visits")).over(
        prefix_window.orderBy("y", desc("visits"))
    )
    cross_cell = (
        points.selectExpr("*", f"inline(array({shifts})) AS (d0, d1, visits)")
        .withColumns(
            {f"c{axis}": expr(f"c{axis} + visits * d{axis}") for axis in (0, 1)}
        )
        .withColumns({"x": expr(build_offset_expr(0)), "y": expr(build_offset_expr(1))})
        .withColumn("bit", explode(lit(list(range(max(tolerance.bit_length(), 1))))))
        .filter("getbit(x, bit) = visits")
        .withColumn("passed", running_count)
        .filter("visits = 1 AND passed > 0")
        .groupBy("target", "c0", "c1")
        .agg(F.sum("passed").alias("links"))
    )
    return same_cell.filter("links > 0").union(
        lookup(cross_cell, cells, ["c0", "c1"]).select("target", "other", "links")
    )


def _links_by_pairs(histories: DataFrame, tolerance: int, tile_size: int) -> DataFrame:
    """Count `links` through reboot pairs per `target` and cell, with the minimum linked target as `other`."""
    pairs = (
        histories.selectExpr(
            "target", "clique", "main", "times", "posexplode(times) AS (i1, t1)"
        )
        .selectExpr("*", "posexplode(times) AS (i2, t2)")
        .filter("i1 < i2")
        .withColumn("is_main", expr("array(t1, t2) <=> main"))
    )
    right_columns = (
        "other",
        "other_clique",
        "other_main",
        "other_times",
        "j1",
        "u1",
        "j2",
        "u2",
        "other_is_main",
    )
    right = pairs.toDF(*right_columns).withColumns(
        {"c1": _time_bucket("u1", tolerance), "c2": _time_bucket("u2", tolerance)}
    )
    left = pairs.withColumn(
        "c1", _explode_adjacent_buckets("t1", tolerance)
    ).withColumn("c2", _explode_adjacent_buckets("t2", tolerance))
    # Two targets can match on several reboot pairs. Count the link once: at the main pair, or else the earliest.
    already_counted = f"""
        (abs(main[0] - other_main[0]) <= {tolerance} AND abs(main[1] - other_main[1]) <= {tolerance}) IS TRUE
        OR size(times) + size(other_times) > 4
        AND exists(sequence(0, size(times) - 1), i -> exists(sequence(0, size(other_times) - 1), j ->
            abs(times[i] - other_times[j]) <= {tolerance}
            AND (i < i1 OR j < j1 OR (i > i1 AND j > j1 AND (i < i2 OR j < j2)))))
    """
    return (
        _tiled_join(left, right, ["c1", "c2"], tile_size)
        .filter(f"abs(t1 - u1) <= {tolerance} AND abs(t2 - u2) <= {tolerance}")
        .groupBy("target", "c1", "c2")
        .agg(
            expr("min(other) AS other"),
            expr(f"count_if(NOT ({already_counted})) AS links"),
        )
        .drop("c1", "c2")
    )


def _links_by_reboots(reboots: DataFrame, tolerance: int, tile_size: int) -> DataFrame:
    """Find links where either target `is_frequent`, with the same output schema as `_links_by_pairs`."""
    counts = reboots.groupBy("target", "is_frequent", "at").count()
    counts = counts.selectExpr("*", f"{_NO_CLIQUE} AS clique", "false AS is_main")
    right = counts.toDF(
        "other", "is_frequent", "u", "u_copies", "other_clique", "other_is_main"
    )
    left = counts.filter("is_frequent").selectExpr(
        "target", "at AS t", "count AS t_copies", "clique", "is_main"
    )
    has_two_matches = "(min(t) < max(t) OR max(t_copies) > 1) AND (min(u) < max(u) OR max(u_copies) > 1)"
    links = (
        left.withColumn("cell", _explode_adjacent_buckets("t", tolerance))
        .transform(
            _tiled_join,
            right.withColumn("cell", _time_bucket("u", tolerance)),
            ["cell"],
            tile_size,
        )
        .filter(f"abs(t - u) <= {tolerance}")
        .groupBy("target", "other", "is_frequent")
        .agg(expr(has_two_matches).alias("linked"))
    )
    # Emit the reverse edge only if the other target is not frequent; otherwise the join already produces it.
    edges = "stack(2, target, other, linked, other, target, linked AND NOT is_frequent) AS (target, other, counts)"
    return (
        links.selectExpr(edges)
        .filter("counts")
        .selectExpr("target", "other", "1L AS links")
    )


def find_restart_groups(
    resets: DataFrame, tolerance: int = 30 * SECOND, tile_size: int = 500
) -> DataFrame:
    """Return each linked target with its number of `links` and its connected component's minimum target and size.

    Takes the output of `detect_uptime_resets`. Reboots coincide if they are at most `tolerance` microseconds apart.
    `tile_size` controls how the work is partitioned and does not affect the result.
    """
    boundaries = _select_boundary_reboots(resets, tolerance)
    candidates = materialize(
        lookup(
            boundaries,
            boundaries.groupBy("target").count().filter("count > 1"),
            "target",
        )
    )
    reboots = candidates.selectExpr(
        "target", "at", f"count > {_MAX_PAIRED_REBOOTS} AS is_frequent"
    )
    histories = materialize(
        _histories(reboots.filter("NOT is_frequent"), tolerance, tile_size)
    )
    links = materialize(
        _links_by_ranges(histories, tolerance)
        .union(_links_by_pairs(histories, tolerance, tile_size))
        .union(_links_by_reboots(reboots, tolerance, tile_size))
    )
    members = (
        links.groupBy("target")
        .agg(F.sum("links").alias("links"))
        .join(
            connected_components(links.select("target", "other")).toDF(
                "target", "component"
            ),
            "target",
            "left",
        )
        .selectExpr("target", "links", "coalesce(component, target) AS group_target")
    )
    return lookup(
        members,
        members.groupBy("group_target").agg(count("*").alias("group_size")),
        "group_target",
    )
