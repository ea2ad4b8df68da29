"""Deadband filtering for export: keep a reading only if it differs enough from the last one kept.

Each decision depends on the previous one, which no window function can express, so Spark folds over an array of
sorted readings. A series too long for one task is split into chunks that run in parallel, each from an estimate of
its anchor, the last reading kept before it. Chunks with a wrong estimate are reprocessed until the anchors converge.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr

from fleetgauge.functions.clock import HOUR
from fleetgauge.functions.evaluation import evaluate_once
from fleetgauge.operators.series import SERIES_KEYS, Series
from fleetgauge.scaling.ordered import row_number
from fleetgauge.scaling.scratch import materialize

_CHUNK_KEYS = [*SERIES_KEYS, "chunk"]
_NULL_READING = "CAST(NULL AS struct<place: bigint, at: bigint, value: double>)"
# Appending to an array is expensive, so fold the readings in strides whose decisions fit in one 64-bit mask.
_STRIDE = 64


@dataclass(frozen=True)
class Deadband:
    """Filter that keeps a reading if its relative change exceeds 1/`parts` or `heartbeat` microseconds have elapsed."""

    parts: int = 20
    heartbeat: int = 6 * HOUR

    def thin(self, series: Series) -> DataFrame:
        """Return the kept readings with their `cause` and the number `skipped` since the previous kept reading."""
        blocks = series.in_order.blocks
        numbered = series.in_order.scan(series.readings, place=row_number()).select(
            *SERIES_KEYS, "ts", "place", "value"
        )
        unchunked = numbered.selectExpr(
            "*", "0L AS chunk", f"{_NULL_READING} AS anchor"
        )
        if blocks is None:
            kept_readings = self._walk(unchunked, SERIES_KEYS)
        else:
            chunk_size = blocks.rows_each
            is_chunked = blocks.is_cut
            chunked = materialize(
                numbered.filter(is_chunked).selectExpr(
                    "*", f"(place - 1) DIV {chunk_size} AS chunk"
                )
            )
            kept_readings = self._walk(
                unchunked.filter(~is_chunked).unionByName(
                    chunked.join(self._anchors(chunked), _CHUNK_KEYS)
                ),
                _CHUNK_KEYS,
            )
        return kept_readings.selectExpr(
            *SERIES_KEYS, "timestamp_micros(at) AS ts", "value", "cause", "skipped"
        )

    def _anchors(self, chunked: DataFrame) -> DataFrame:
        """Compute the `anchor` of every chunk. Each iteration finalises at least one more chunk per series."""
        chunk_stats = chunked.groupBy(*_CHUNK_KEYS).agg(
            expr("min(value) AS low"),
            expr("max(value) AS high"),
            expr("unix_micros(max(ts)) AS end"),
        )
        chunks = materialize(
            chunk_stats.selectExpr(
                "*",
                f"{_NULL_READING} AS anchor",
                f"{_NULL_READING} AS last_kept",
                "true AS stale",
            )
        )
        # Skip chunks whose min/max statistics rule out keeping a reading. This saves most work on slowly changing series.
        can_skip = f"""
            {self.parts} * greatest(abs(low - anchor.value), abs(high - anchor.value)) <= abs(anchor.value)
            AND end - anchor.at < {self.heartbeat}
        """
        propagated_anchor = expr("lag(last_kept) IGNORE NULLS").over(
            Window.partitionBy(*SERIES_KEYS).orderBy("chunk")
        )
        while not chunks.filter("stale").isEmpty():
            pending = chunks.filter(f"stale AND ({can_skip}) IS NOT TRUE").select(
                *_CHUNK_KEYS, "anchor"
            )
            recomputed = (
                self._walk(chunked.join(pending, _CHUNK_KEYS), _CHUNK_KEYS)
                .groupBy(*_CHUNK_KEYS)
                .agg(expr("max(struct(place, at, value)) AS found"))
            )
            chunks = materialize(
                chunks.join(recomputed, _CHUNK_KEYS, "left")
                .withColumn("last_kept", expr("IF(stale, found, last_kept)"))
                .withColumn("handed_on", propagated_anchor)
                .withColumns(
                    {
                        "stale": expr("NOT handed_on <=> anchor"),
                        "anchor": col("handed_on"),
                    }
                )
                .drop("found", "handed_on")
            )
        return chunks.select(*_CHUNK_KEYS, "anchor")

    def _cause(self, reading: str, last_kept: str) -> str:
        return f"""
            CASE WHEN {last_kept} IS NULL THEN 'first'
                 WHEN {self.parts} * abs({reading}.value - {last_kept}.value) > abs({last_kept}.value) THEN 'change'
                 WHEN {reading}.at - {last_kept}.at >= {self.heartbeat} THEN 'heartbeat' END
        """

    def _walk(self, df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        """Apply the deadband filter to each chunk, starting from its `anchor`."""
        stride_expr = f"""
            aggregate(slice(readings, start, {_STRIDE}), struct(element_at(strides, -1).kept AS kept, 0L AS marks),
                (state, reading) -> IF(({self._cause("reading", "state.kept")}) IS NULL, state, struct(
                    reading AS kept, state.marks | shiftleft(1L, int(reading.place - readings[0].place)) AS marks)))
        """
        bitmasks_expr = f"""
            aggregate(sequence(1, size(readings), {_STRIDE}), array(struct(anchor AS kept, 0L AS marks)),
                (strides, start) -> array_append(strides, {stride_expr})).marks
        """
        filter_expr = f"filter(readings, (reading, n) -> getbit(marks[n DIV {_STRIDE} + 1], n % {_STRIDE}) = 1)"
        return (
            df.repartition(*partition_keys)
            .groupBy(*_CHUNK_KEYS, "anchor")
            .agg(
                expr(
                    "sort_array(collect_list(struct(place, unix_micros(ts) AS at, value))) AS readings"
                )
            )
            .withColumn("marks", evaluate_once(expr(bitmasks_expr)))
            .withColumn("kept", evaluate_once(expr(filter_expr)))
            .withColumn(
                "pairs",
                expr(
                    "transform(kept, (own, n) -> struct(own, IF(n = 0, anchor, kept[n - 1])))"
                ),
            )
            .selectExpr(*_CHUNK_KEYS, "inline(pairs) AS (own, last)")
            .selectExpr(
                *_CHUNK_KEYS,
                "own.*",
                f"{self._cause('own', 'last')} AS cause",
                "zeroifnull(own.place - last.place - 1) AS skipped",
            )
        )
