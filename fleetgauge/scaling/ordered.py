"""Skew-tolerant window functions.

A standard window sorts each group in a single task. This module samples the input to detect oversized groups
and choose split points that divide them into blocks of consecutive rows. The window runs within each block, and
values needed from other blocks come from one summary row per block. Split points only affect load balancing:
results are exact for any choice of them. If no group is oversized, a standard window is used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from fleetgauge.scaling.blocks import plan_blocks
from fleetgauge.scaling.scratch import materialize
from fleetgauge.scaling.sizes import estimate_uncompressed_bytes

_BLOCK_COLUMN = "_block"
_MAX_CARRY_BYTES = 16 * 2**20

ContinuationPredicate = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class WindowScan:
    """A window function decomposed into four steps, so that it can be computed per block and then combined."""

    value: Column
    within: Callable[[str, WindowSpec], Column]
    summary: Callable[[str, Column], Column]
    across: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _nearest(
    value: Column | str,
    offset_function: str,
    aggregate: Callable[[Column, Column], Column],
) -> WindowScan:
    def get_nearest(name: str, window: WindowSpec) -> Column:
        return expr(f"{offset_function}(`{name}`) IGNORE NULLS").over(window)

    def summarise(name: str, sort_key: Column) -> Column:
        return aggregate(col(name), when(isnotnull(name), sort_key))

    return WindowScan(
        col(value) if isinstance(value, str) else value,
        get_nearest,
        summarise,
        get_nearest,
        coalesce,
    )


def previous_non_null(value: Column | str) -> WindowScan:
    """Build a scan for the nearest preceding non-null `value` in the group."""
    return _nearest(value, "lag", max_by)


def next_non_null(value: Column | str) -> WindowScan:
    """Build a scan for the nearest following non-null `value` in the group."""
    return _nearest(value, "lead", min_by)


def first(value_col: str) -> WindowScan:
    """Build a scan for the group's first value of `value_col`, which must be non-null."""
    return WindowScan(
        value=col(value_col),
        within=lambda name, window: F.first(name).over(window),
        summary=min_by,
        across=lambda name, window: F.first(name).over(window),
        combine=lambda block_first, group_first: coalesce(group_first, block_first),
    )


def is_duplicate(id_col: str) -> WindowScan:
    """Build a scan that flags rows repeating the previous row's `id_col`. Duplicates tie, so they share a block."""
    return WindowScan(
        value=col(id_col),
        within=lambda name, window: F.lag(name).over(window).eqNullSafe(col(name)),
        summary=lambda *_: lit(False),
        across=lambda *_: lit(False),
        combine=lambda block_result, _: block_result,
    )


def row_number() -> WindowScan:
    """Build a scan for the 1-based row number within the group."""
    return WindowScan(
        value=lit(1),
        within=lambda _, window: F.row_number().over(window).cast("bigint"),
        summary=lambda name, _: count(name),
        across=lambda name, window: F.sum(name).over(window) - col(name),
        combine=lambda block_position, offset: block_position
        + coalesce(offset, lit(0)),
    )


def group_size() -> WindowScan:
    """Build a scan for the number of rows in the group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowScan(
        value=lit(1),
        within=lambda name, window: count(name).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summary=lambda name, _: count(name),
        across=lambda name, window: F.sum(name).over(
            window.rowsBetween(*unbounded_frame)
        ),
        combine=lambda block_count, group_count: coalesce(group_count, block_count),
    )


class OrderedGroups:
    """Rows grouped by `keys` and sorted by the non-null `order` columns. Only duplicates may tie.

    For large inputs, the constructor runs a Spark job that samples `like`: either the input itself or a cheaper
    table with a similar group distribution. `sample_on` is passed to `plan_blocks` and defaults to `keys` + `order`.
    Duplicates may differ in the `prefer` column, in which case scans see the row with the highest value first.
    """

    def __init__(
        self,
        like: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sample_on: Sequence[str] | None = None,
        prefer: str | None = None,
    ):
        self.keys = list(keys)
        self.order = list(order)
        self._prefer = prefer
        self.blocks = plan_blocks(
            like, keys, order, [*keys, *order] if sample_on is None else sample_on
        )
        self._unit = self.keys if self.blocks is None else [*keys, _BLOCK_COLUMN]

    def pin(self, rows: DataFrame) -> DataFrame:
        """Add the internal block number column if needed, so that consecutive scans share one shuffle."""
        return (
            rows
            if self._is_pinned(rows)
            else rows.withColumn(_BLOCK_COLUMN, self.blocks.number)
        )

    def shrink_ties(self, rows: DataFrame, rank_col: str) -> DataFrame:
        """If tied rows would overload a task, reduce them before the shuffle to one with the highest `rank_col`."""
        if self.blocks is None or not self.blocks.large_ties:
            return rows
        aggregations = (
            max_by(name, rank_col).alias(name)
            for name in rows.drop(*self.keys, *self.order).columns
        )
        deduplicated = (
            rows.filter(self.blocks.is_cut)
            .groupBy(*self.keys, *self.order)
            .agg(*aggregations)
        )
        return rows.filter(~self.blocks.is_cut).unionByName(deduplicated)

    def break_ties(self, rows: DataFrame, rank_col: str) -> DataFrame:
        """Deduplicate tied rows, keeping one with the highest `rank_col`. Later scans need no further shuffle."""
        rows = self.pin(self.shrink_ties(rows, rank_col))
        window = Window.partitionBy(*self._unit).orderBy(*self.order, rank_col)
        is_superseded = reduce(
            and_, (lead(name).over(window).eqNullSafe(col(name)) for name in self.order)
        )
        return (
            rows.repartition(*self._unit)
            .withColumn("_beaten", is_superseded)
            .filter("NOT _beaten")
            .drop("_beaten")
        )

    def attach(
        self, rows: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the result of `break_ties` to a `table` with one row per group. Only `table` needs a shuffle."""
        if self.blocks is not None:
            table = table.withColumn(_BLOCK_COLUMN, explode(self.blocks.all_numbers))
        return rows.join(table, self._unit, how).drop(_BLOCK_COLUMN)

    def scan(self, rows: DataFrame, **scans: WindowScan) -> DataFrame:
        """Evaluate each of `scans` and add the result as a column named after its keyword."""
        if not self._is_pinned(rows):
            return self.scan(self.pin(rows), **scans).drop(_BLOCK_COLUMN)

        values = {name: scan.value for name, scan in scans.items()}
        window = self._window(*self._unit)
        # Repartition explicitly, or Spark would reuse a partitioning on a subset of the keys, which may be skewed.
        block_results = (
            rows.repartition(*self._unit)
            .withColumns(values)
            .withColumns(
                {name: scan.within(name, window) for name, scan in scans.items()}
            )
        )
        if self.blocks is None:
            return block_results

        carryover = self._carry(
            rows.filter(self.blocks.is_cut).withColumns(values), scans
        )
        combined = {
            name: scan.combine(col(name), col("_carry")[name])
            for name, scan in scans.items()
        }
        return self._complete(block_results, carryover, combined)

    def _complete(
        self, rows: DataFrame, carryover: DataFrame, columns: dict[str, Column]
    ) -> DataFrame:
        """Join each row to its block's `_carry` value in `carryover` and compute `columns`."""
        # The carryover row count is bounded by the number of split points, but its values can be arbitrarily large.
        materialised = materialize(carryover)
        strategy = (
            "broadcast"
            if estimate_uncompressed_bytes(materialised) <= _MAX_CARRY_BYTES
            else "merge"
        )
        joined = rows.join(
            materialised.hint(strategy), struct(*self._unit) == col("_unit"), "left"
        )
        return joined.withColumns(columns).drop("_unit", "_carry")

    def _is_pinned(self, rows: DataFrame) -> bool:
        return self.blocks is None or _BLOCK_COLUMN in rows.columns

    def _window(self, *keys: str) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(
            *self.order, *([desc(self._prefer)] if self._prefer else [])
        )

    def _carry(self, rows: DataFrame, scans: dict[str, WindowScan]) -> DataFrame:
        """Return one row per block of a split group, with the values carried over from the group's other blocks."""
        sort_key = struct(*self.order)
        summaries = rows.groupBy(*self.keys, _BLOCK_COLUMN).agg(
            *(scan.summary(name, sort_key).alias(name) for name, scan in scans.items())
        )
        window = Window.partitionBy(*self.keys).orderBy(_BLOCK_COLUMN)
        carryover = struct(
            *(scan.across(name, window).alias(name) for name, scan in scans.items())
        )
        return summaries.select(
            struct(*self._unit).alias("_unit"), carryover.alias("_carry")
        )

    def runs(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        predicate: ContinuationPredicate,
        **scans: WindowScan,
    ) -> DataFrame:
        """Split each group into maximal runs in which every pair of consecutive rows satisfies `predicate`.

        `predicate` receives the earlier and later rows as structs of `columns`. In addition to `scans`, this adds
        `run_row` (1-based), `run_length` and three structs of `columns`: `run_first`, `run_last` and
        `run_next` (the row after the run, or null for a group's last run).
        """
        return self._measure_runs(self._mark_runs(rows, columns, predicate, **scans))

    def long_runs(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        predicate: ContinuationPredicate,
        min_length: int,
    ) -> DataFrame:
        """Return the first row of each run with at least `min_length` rows. See `runs`."""
        boundary_filter = "_opens != _closes" if min_length > 1 else "_opens OR _closes"
        run_boundaries = self._measure_runs(
            self._mark_runs(rows, columns, predicate).filter(boundary_filter)
        )
        return run_boundaries.filter(f"run_row = 1 AND run_length >= {min_length}")

    def _mark_runs(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        predicate: ContinuationPredicate,
        **scans: WindowScan,
    ) -> DataFrame:
        current = struct(*columns)
        run_scans = {
            "_previous": previous_non_null(current),
            "_next": next_non_null(current),
            "_place": row_number(),
        }
        return self.scan(self.pin(rows), **run_scans, **scans).withColumns(
            {
                "_own": current,
                "_opens": isnull("_previous") | ~predicate(col("_previous"), current),
                "_closes": isnull("_next") | ~predicate(current, col("_next")),
            }
        )

    def _measure_runs(self, marked_rows: DataFrame) -> DataFrame:
        run_start = expr("IF(_opens, struct(_place, _own), NULL)")
        run_end = expr("IF(_closes, struct(_place, _own, _next), NULL)")
        return (
            self.scan(
                marked_rows,
                _head=previous_non_null(run_start),
                _tail=next_non_null(run_end),
            )
            .withColumns(
                {
                    "_head": coalesce(run_start, "_head"),
                    "_tail": coalesce(run_end, "_tail"),
                }
            )
            .selectExpr(
                "*",
                "_place - _head._place + 1 AS run_row",
                "_tail._place - _head._place + 1 AS run_length",
                "_head._own AS run_first",
                "_tail._own AS run_last",
                "_tail._next AS run_next",
            )
            .drop(
                _BLOCK_COLUMN,
                "_own",
                "_previous",
                "_next",
                "_place",
                "_opens",
                "_closes",
                "_head",
                "_tail",
            )
        )

    def lags(
        self, rows: DataFrame, value_col: str, output_cols: Sequence[str]
    ) -> DataFrame:
        """Add `output_cols` holding `value_col` lagged by one row, two rows, and so on."""
        partitioned = self.pin(rows).repartition(*self._unit)
        window = self._window(*self._unit)
        block_lags = {
            name: F.lag(value_col, lag).over(window)
            for lag, name in enumerate(output_cols, 1)
        }
        if self.blocks is None:
            return partitioned.withColumns(block_lags)

        lagged = partitioned.withColumns(
            {**block_lags, "_place": F.row_number().over(window)}
        )
        combined = {
            name: expr(
                f"IF(_place > {lag}, `{name}`, try_element_at(_carry, _place - 1 - {lag}).`{value_col}`)"
            )
            for lag, name in enumerate(output_cols, 1)
        }
        carryover = self._histories(
            partitioned.filter(self.blocks.is_cut), value_col, len(output_cols)
        )
        return self._complete(lagged, carryover, combined).drop("_place", _BLOCK_COLUMN)

    def _histories(self, rows: DataFrame, value_col: str, max_lag: int) -> DataFrame:
        """Return the `max_lag` values preceding each block of a split group, exchanging only each block's last rows."""
        lookahead = lead(_BLOCK_COLUMN, max_lag).over(self._window(*self._unit))
        trailing_rows = rows.withColumn("_onward", lookahead).filter("_onward IS NULL")
        preceding = collect_list(struct(value_col)).over(
            self._window(*self.keys).rowsBetween(-max_lag, -1)
        )
        return (
            trailing_rows.withColumn("_preceding", preceding)
            .groupBy(struct(*self._unit).alias("_unit"))
            .agg(min_by("_preceding", struct(*self.order)).alias("_carry"))
        )


def exact_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Return `keys`, `n_rows`, `median` and `maximum` of `value_col` per group. `id_col` must be unique per group.

    Uses ranking because Spark's built-in `median` buffers all of a group's values in one task's memory.
    """
    rows = rows.select(*keys, value_col, id_col)
    groups = OrderedGroups(rows, keys, [value_col, id_col], sample_on=[*keys, id_col])
    ranked = groups.scan(rows, place=row_number(), n_rows=group_size())
    is_middle_row = expr("2 * place - n_rows BETWEEN 0 AND 2")
    middle_value = when(is_middle_row, col(value_col))
    return (
        ranked.filter(is_middle_row | expr("place = n_rows"))
        .groupBy(*keys, "n_rows")
        .agg(
            (F.min(middle_value) / 2 + F.max(middle_value) / 2).alias("median"),
            F.max(value_col).alias("maximum"),
        )
    )
