"""Mix sources to target weights using hash-based sampling, without sorting documents.

Each source is repeated for as many full epochs as fit in its target. The remainder is filled by the documents with
the lowest hashes. A histogram of word counts by hash bucket locates the cutoff, and only that bucket is subdivided
until one document is left. All budgets use the same hash, so a smaller mix is a subset of a larger one.

All work runs as JVM aggregations and joins. No source is shuffled into a single task, and no table is collected.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fleetgauge.llm.frames import WORD_PATTERN, left_join_lookup
from fleetgauge.scaling.lookup import Directory, lookup
from fleetgauge.scaling.ordered import OrderedGroups, row_number
from fleetgauge.scaling.scratch import Workspace, materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]

_MAX_SAMPLING_HASH = 2**62 - 1


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source in `weights`, falling back to `default`."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources_df.withColumn("weight", coalesce(*cases, lit(float(default))))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns `weights` round-robin to sources in code point order, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        sort_exprs = ("source IS NULL AS unnamed", "ifnull(source, '') AS name")
        sortable_df = sources_df.selectExpr("*", "true AS everything", *sort_exprs)
        ranked_df = OrderedGroups(
            sortable_df, ["everything"], ["unnamed", "name"]
        ).scan(sortable_df, place=row_number())
        weight = lit([float(weight) for weight in weights])[
            ((col("place") - 1) % len(weights)).cast("int")
        ]
        return ranked_df.select(*sources_df.columns, weight.alias("weight"))

    return add_weights


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source"))


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), col("doc_id").cast("bigint")), 2)


def _allocate_budget(
    sources_df: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from capped sources until none exceeds its limit."""
    limit = col("source_size") * float(max_epochs)
    weight = greatest("weight", lit(0.0))
    scale = 0.0
    while True:
        is_capped = weight * scale >= limit
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size"))),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_scale = (
            (share * total_words - max_epochs * (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale * (1 + 1e-12):
            break
        scale = next_scale
    return sources_df.select(
        "origin",
        lit(float(share)).alias("share"),
        "source_size",
        least(limit, weight * scale).alias("target"),
    )


def _narrow_search_ranges(
    doc_sizes_df: DataFrame, ranges_df: DataFrame, buckets: int
) -> DataFrame:
    """Narrow each hash range [`low`, `high`] to the bucket where the cumulative word count reaches `rest`."""
    histogram_df = (
        Directory.store(ranges_df, "origin")
        .attach(doc_sizes_df.filter("size > 0"))
        .filter("draw BETWEEN low AND high")
        .groupBy(
            "origin",
            "share",
            "rest",
            expr(f"(draw - low) DIV ((high - low) DIV {buckets} + 1)"),
        )
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("origin", "share").orderBy("low")
    ) - col("words")
    return (
        histogram_df.withColumn("below", preceding_words)
        .filter("below < rest AND rest <= below + words")
        .selectExpr("origin", "share", "rest - below AS rest", "low", "high", "words")
    )


def _find_sampling_thresholds(
    doc_sizes_df: DataFrame, targets_df: DataFrame, buckets: int, workspace: Workspace
) -> DataFrame:
    """For each target with a partial epoch, find the exclusive hash `threshold` that best fills the remainder."""
    ranges_df = targets_df.selectExpr(
        "origin",
        "share",
        "target - epochs * source_size AS rest",
        "0L AS low",
        f"{_MAX_SAMPLING_HASH}L AS high",
    ).filter("rest > 0")
    converged_dfs = []
    while not converged_dfs or not ranges_df.isEmpty():
        narrowed_df = workspace.store(
            _narrow_search_ranges(doc_sizes_df, ranges_df, buckets)
        )
        converged_dfs.append(narrowed_df.filter("low = high"))
        ranges_df = narrowed_df.filter("low < high").drop("words")
    threshold_expr = "IF(2 * rest >= words, low + 1, low) AS threshold"
    return reduce(DataFrame.union, converged_dfs).selectExpr(
        "origin", "share", threshold_expr
    )


@dataclass(frozen=True)
class SourceMix:
    """A sampling plan with per-document word counts (`sized`) and `quotas` for each source and budget."""

    sized: DataFrame
    quotas: Directory
    shares: Sequence[float]
    seed: int

    @classmethod
    def plan(
        cls,
        documents_df: DataFrame,
        weight_fn: WeightFunction,
        shares: Sequence[float] = (1.0,),
        max_epochs: int = 3,
        seed: int = 0,
        buckets: int = 4096,
    ) -> Self:
        """Plan a mix of `documents_df` by `source` for each budget in `shares`, given as a fraction of total words.

        No document is sampled more than `max_epochs` times. Each source ends up within half a document of its target.
        If the sources with a positive weight cannot fill a budget, they are all repeated `max_epochs` times.

        Null texts count as zero words, and null sources form a single source. Within a source, rows with the same
        `doc_id` (including null) are counted individually but sampled together. Other columns are ignored.
        """
        if buckets < 2:
            raise ValueError("a histogram needs at least two buckets")
        word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("bigint")
        doc_sizes_df = materialize(
            documents_df.select(
                "doc_id",
                _source_join_key().alias("origin"),
                _sampling_hash(seed).alias("draw"),
                word_count.alias("size"),
            )
        )
        with Workspace() as workspace:
            totals_df = workspace.store(
                doc_sizes_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
            )
            sources_df = workspace.store(
                weight_fn(totals_df.select("*", "origin.source"))
            )
            targets_df = reduce(
                DataFrame.union,
                (_allocate_budget(sources_df, share, max_epochs) for share in shares),
            )
            targets_df = targets_df.withColumn(
                "epochs", zeroifnull(floor(try_divide("target", "source_size")))
            )
            quotas_df = lookup(
                targets_df,
                _find_sampling_thresholds(doc_sizes_df, targets_df, buckets, workspace),
                ["origin", "share"],
                "left",
            )
            return cls(
                doc_sizes_df,
                Directory.store(quotas_df.fillna({"threshold": 0}), "origin"),
                tuple(shares),
                seed,
            )

    def decisions(self, share: float = 1.0) -> DataFrame:
        """Return `doc_id`, `source`, `size`, `source_size`, the source's `target` and `copies` for each planned row."""
        copies = col("epochs") + (col("draw") < col("threshold")).cast("bigint")
        return lookup(self.sized, self._quotas(share), "origin").select(
            "doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            copies.alias("copies"),
        )

    def take(self, documents_df: DataFrame, share: float = 1.0) -> DataFrame:
        """Sample `documents_df`, returning one row per copy with all input columns and a zero-based `epoch`.

        An existing `epoch` column is overwritten. Rows from sources that are not in the plan are dropped.
        """
        quotas_df = self._quotas(share).select(
            "origin", struct("epochs", "threshold").alias("epoch")
        )
        copies = col("epoch.epochs") + (
            _sampling_hash(self.seed) < col("epoch.threshold")
        ).cast("bigint")
        epochs = when(copies > 0, sequence(lit(0), copies.cast("int") - 1))
        return left_join_lookup(documents_df, _source_join_key(), quotas_df).withColumn(
            "epoch", explode(epochs)
        )

    def _quotas(self, share: float) -> DataFrame:
        if share not in self.shares:
            raise ValueError(f"no mix was planned for the share {share}")
        return self.quotas.table.filter(col("share") == share).drop("share")
