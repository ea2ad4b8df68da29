"""Merkle trees backed by tables, with only every n-th level stored.

The stored levels are called tiers. Between two tiers, a tree splits into aligned subtrees of bounded width, one per
row. A single expression recomputes a subtree's internal nodes from the stored ones, extracts the root or the
requested siblings, and discards the rest, so internal nodes are never written or shuffled.

Nodes are SHA-256 digests in lowercase hex. A parent hashes its children's concatenated hex, even for a single child.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    element_at,
    inline,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
)

from fleetgauge.scaling.lookup import Directory
from fleetgauge.sources import filesystem

# `position` is the node's zero-based index among the `size` nodes of its `tree` in that tier.
NODE_SCHEMA = "tree string, position bigint, size bigint, digest string"
# One entry per level on the path to the root, holding the concatenated left and right sibling digests.
PROOF_SCHEMA = "array<struct<left: string, right: string>>"

_MAX_WIDTH = 2**12


def sha256_concat(*parts: Column) -> Column:
    """Return the SHA-256 of the concatenated `parts`, or null if any part is null."""
    return sha2(concat(*parts), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root digest from a `leaf` and its inclusion `proof`."""
    return aggregate(
        proof, leaf, lambda node, step: sha256_concat(step["left"], node, step["right"])
    )


def concat_siblings(proof: Column | str) -> Column:
    """Concatenate all sibling digests in `proof`, level by level and from left to right."""
    return array_join(
        transform(proof, lambda step: concat(step["left"], step["right"])), ""
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _concat_node_slice(nodes: Column, start: Column, length: Column | int) -> Column:
    return array_join(
        F.slice(nodes, (start + 1).cast("int"), lit(length).cast("int")), ""
    )


@dataclass(frozen=True)
class TreeConfig:
    """Tree layout: up to `arity` children per node, with a tier every `stride` levels. Stride does not affect digests."""

    arity: int = 2
    stride: int = 8

    def __post_init__(self) -> None:
        if self.arity < 2 or self.stride < 1 or self.width > _MAX_WIDTH:
            raise ValueError(
                f"the arity must be 2 or more, and its power of the stride from 2 to {_MAX_WIDTH}"
            )

    @property
    def width(self) -> int:
        """The number of stored nodes in a full subtree."""
        return self.arity**self.stride

    def ancestor(self, n_tiers: int = 1) -> Column:
        """Return the `tree` and `position` of the ancestor `n_tiers` above the current row."""
        return struct(
            "tree",
            _integer_divide(col("position"), self.width**n_tiers).alias("position"),
        )

    def subtrees(self, tier_df: DataFrame) -> DataFrame:
        """Group a tier by subtree root (`top`), collecting digests into `nodes` in position order."""
        sorted_digests = sort_array(collect_list(struct("position", "digest")))[
            "digest"
        ]
        return tier_df.groupBy(self.ancestor().alias("top")).agg(
            F.max("size").alias("size"), sorted_digests.alias("nodes")
        )

    def tier_above(self, tier_df: DataFrame) -> DataFrame:
        """Compute the root of every subtree. A tree already reduced to its root passes through unchanged."""
        root_digest = self._regenerated(lambda levels: element_at(levels, -1)[0])
        size = _integer_divide(col("size") + self.width - 1, self.width)
        return self.subtrees(tier_df).select(
            "top.*", size.alias("size"), root_digest.alias("digest")
        )

    def proven(self, requested_column: str) -> Column:
        """Pair each `node` in the array `requested_column` with its proof `steps` to the root of the row's subtree."""
        spans = lit([self.arity**level for level in range(self.stride)])

        def build_step(nodes: Column, index: Column) -> Column:
            n_left = index % self.arity
            left = _concat_node_slice(nodes, index - n_left, n_left)
            right = _concat_node_slice(nodes, index + 1, self.arity - 1 - n_left)
            return struct(left.alias("left"), right.alias("right"))

        def build_proof(node: Column, levels: Column) -> Column:
            offset = node["position"] % self.width
            non_root_levels = F.slice(levels, 1, F.size(levels) - 1)
            steps = transform(
                non_root_levels,
                lambda nodes, level: build_step(
                    nodes, _integer_divide(offset, spans[level])
                ),
            )
            return struct(node.alias("node"), steps.alias("steps"))

        return self._regenerated(
            lambda levels: transform(
                requested_column, lambda node: build_proof(node, levels)
            )
        )

    def _regenerated(self, finish: Callable[[Column], Column]) -> Column:
        """Recompute all levels of a `subtrees` row, from its stored nodes to its root, and apply `finish` to them."""

        def add_level(levels: Column, _: Column) -> Column:
            nodes = element_at(levels, -1)
            starts = sequence(lit(0), F.size(nodes) - 1, lit(self.arity))
            return array_append(
                levels,
                transform(
                    starts,
                    lambda start: sha256_concat(
                        _concat_node_slice(nodes, start, self.arity)
                    ),
                ),
            )

        spans = lit([self.arity**level for level in range(self.stride)])
        return aggregate(
            F.filter(spans, lambda span: span < col("size")),
            array("nodes"),
            add_level,
            finish,
        )


@dataclass(frozen=True)
class MerkleForest:
    """A collection of Merkle trees, stored as `tiers` ordered from leaves to roots."""

    shape: TreeConfig
    tiers: list[DataFrame]

    @classmethod
    def grow(cls, leaves_df: DataFrame, shape: TreeConfig, path: str) -> Self:
        """Write the leaves and all higher tiers under `path`. `leaves_df` needs at least the `NODE_SCHEMA` columns."""
        spark, tiers = leaves_df.sparkSession, []

        def write_tier(tier_df: DataFrame) -> DataFrame:
            tier_path = f"{path}/level-{len(tiers) * shape.stride:03}"
            tier_df.write.parquet(tier_path)
            tiers.append(spark.read.schema(tier_df.schema).parquet(tier_path))
            return tiers[-1]

        max_leaf_count = write_tier(leaves_df).agg(F.max("size")).first()[0] or 0
        while max_leaf_count > shape.width ** (len(tiers) - 1):
            write_tier(shape.tier_above(tiers[-1]))
        return cls(shape, tiers)

    @classmethod
    def open(cls, spark: SparkSession, shape: TreeConfig, path: str) -> Self:
        """Load the forest stored under `path`."""
        return cls(
            shape,
            [
                spark.read.parquet(f"{path}/{name}")
                for name in filesystem.list_visible_entries(spark, path)
            ],
        )

    def around(self, leaves_df: DataFrame) -> Self:
        """Prune the forest to the nodes needed to prove the materialized `leaves_df`, so no others are shuffled."""

        def prune_tier(height: int, tier_df: DataFrame) -> DataFrame:
            ancestor_key = self.shape.ancestor(height + 1).alias("top")
            ancestor_lookup = Directory.store(
                leaves_df.select(ancestor_key).distinct(), "top"
            )
            return ancestor_lookup.attach(
                tier_df.withColumn("top", self.shape.ancestor()), "left_semi"
            ).drop("top")

        return replace(
            self,
            tiers=[
                prune_tier(height, tier_df) for height, tier_df in enumerate(self.tiers)
            ],
        )

    def prove(self, leaves_df: DataFrame, roots_df: DataFrame) -> DataFrame:
        """Add an inclusion `proof`, built top-down, to each leaf in `leaves_df`. Leaves must be unique.

        `roots_df` has one row per `tree` with the `proof` that continues from its root. Its other columns are added too.
        """
        extra_columns = roots_df.drop("tree", "proof").columns
        parents_df = roots_df.selectExpr(
            "struct(tree, 0L AS position) AS top", "proof", *extra_columns
        )
        for tier_df in reversed(self.tiers[1:-1]):
            node_key = struct("tree", "position").alias("top")
            parents_df = self._descend(
                tier_df, tier_df.select("tree", "position"), parents_df
            ).select(node_key, "proof", *extra_columns)
        return self._descend(self.tiers[0], leaves_df, parents_df)

    def _descend(
        self, tier_df: DataFrame, requested_df: DataFrame, parents_df: DataFrame
    ) -> DataFrame:
        grouped_df = requested_df.groupBy(self.shape.ancestor().alias("top")).agg(
            collect_list(struct("*")).alias("asked")
        )
        subtrees_df = (
            self.shape.subtrees(tier_df)
            .join(grouped_df.hint("merge"), "top")
            .join(parents_df.hint("merge"), "top")
        )
        proofs_df = subtrees_df.select(
            inline(self.shape.proven("asked")), *parents_df.drop("top").columns
        )
        return proofs_df.select(
            "node.*",
            concat("steps", "proof").alias("proof"),
            *parents_df.drop("top", "proof").columns,
        )
