"""Graph algorithms using iterative joins. Both halve path lengths per iteration, so long chains converge quickly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fleetgauge.scaling.lookup import lookup
from fleetgauge.scaling.scratch import Workspace


def find_roots(parents: DataFrame) -> DataFrame:
    """Return `node`, `root` and `depth` for a two-column table of nodes and their nullable parents.

    Every parent must also appear as a node. Paths that lead into a cycle have a null root and depth.
    """
    initial_paths = parents.toDF("node", "parent").selectExpr(
        "node",
        "coalesce(parent, node) AS reached",
        "bigint(parent IS NOT NULL) AS depth",
        "parent IS NULL AS at_root",
    )
    with Workspace() as workspace:
        paths, n_previous = workspace.store(initial_paths), None
        # Pointer jumping doubles the distance covered. If an iteration resolves no paths, the rest all end in cycles.
        while (n_unresolved := paths.filter("NOT at_root").count()) not in (
            0,
            n_previous,
        ):
            next_hops = paths.toDF("reached", "further", "more", "at_root")
            extended = (
                paths.filter("NOT at_root")
                .drop("at_root")
                .transform(lookup, next_hops, "reached")
                .selectExpr(
                    "node", "further AS reached", "depth + more AS depth", "at_root"
                )
            )
            paths, n_previous = (
                workspace.replace(paths, paths.filter("at_root").unionByName(extended)),
                n_unresolved,
            )
        workspace.keep(paths)
    return paths.selectExpr(
        "node",
        "IF(at_root, reached, NULL) AS root",
        "int(IF(at_root, depth, NULL)) AS depth",
    )


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        expr("some(is_leaf) AND count(*) > 1 AS tangled")
    )
    return degrees.filter("tangled").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `node` connected to a smaller node, with the smallest connected node as its `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never increases, and adjacency lists are never collected.
    """
    oriented_edges = (
        links.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    with Workspace() as workspace:
        edges = workspace.store(oriented_edges.distinct())
        while not _is_star_forest(edges):
            large_star = lookup(
                edges, _min_neighbours(edges, "low"), "low", "left"
            ).selectExpr("high", "coalesce(lowest, low) AS low")
            small_star = lookup(
                large_star, _min_neighbours(large_star, "high"), "high"
            ).selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
            edges = workspace.replace(edges, small_star.distinct())
        return workspace.keep(edges).toDF("node", "component")
