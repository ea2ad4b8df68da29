"""A Merkle manifest of a corpus: a root digest that commits to every document, with an inclusion proof for each.

Each corpus partition has a tree over its documents ordered by ID, and a top-level tree combines those subroots. A
change to a partition changes its subroot, and a document can be verified using only its proof and the root.
Texts are hashed map-side, so only digests are shuffled. Large partitions are distributed across tasks to avoid skew.
"""

import json
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, ifnull, lit, octet_length, struct

from fleetgauge.llm.merkle import (
    PROOF_SCHEMA,
    MerkleForest,
    TreeConfig,
    sha256_concat,
    compute_root_from_proof,
)
from fleetgauge.llm.numbering import with_positions
from fleetgauge.scaling.lookup import Directory, lookup
from fleetgauge.scaling.scratch import Workspace, materialize
from fleetgauge.sources import filesystem


@dataclass(frozen=True)
class ManifestSpec:
    """The string or integer `fields` hashed into each leaf, and the `partition` column (one tree per value)."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    partition: str = "lang"

    def leaf(self) -> Column:
        """Hash the fields, encoding each as `<byte length>:<text>`, or as `-` if null."""
        values = (col(name).cast("string") for name in self.fields)
        length_prefixed = (
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        )
        return sha256_concat(*(ifnull(field, lit("-")) for field in length_prefixed))


@dataclass(frozen=True)
class Manifest:
    """A stored manifest: a forest over the `documents`, and a single tree over their `partitions`.

    Every row is a leaf, including duplicates. Null IDs and partitions sort first, and rows with the same ID are
    ordered by digest. Null and empty fields hash differently, texts are never truncated, and columns outside
    `coverage` are ignored. The manifest of an empty table has no root and no proofs.
    """

    coverage: ManifestSpec
    documents: MerkleForest
    partitions: MerkleForest

    @classmethod
    def build(
        cls,
        documents_df: DataFrame,
        path: str,
        spec: ManifestSpec = ManifestSpec(),
        shape: TreeConfig = TreeConfig(),
    ) -> Self:
        """Build the manifest of `documents_df` and publish it atomically to the new directory `path`."""
        spark = documents_df.sparkSession

        def write_manifest(staging_path: str) -> None:
            tree_id = col(spec.partition).cast("string").alias("tree")
            leaves_df = documents_df.select(
                tree_id, col("doc_id").cast("bigint"), spec.leaf().alias("digest")
            )
            with Workspace() as workspace:
                indexed_df = with_positions(
                    workspace.store(leaves_df),
                    ["tree"],
                    ["doc_id", "digest"],
                    workspace,
                )
                roots_df = MerkleForest.grow(
                    indexed_df, shape, f"{staging_path}/documents"
                ).tiers[-1]
                subroots_df = roots_df.selectExpr(
                    "'' AS tree", "tree AS partition", "digest"
                )
                MerkleForest.grow(
                    with_positions(subroots_df, ["tree"], ["partition"], workspace),
                    shape,
                    f"{staging_path}/partitions",
                )
            settings = {"coverage": asdict(spec), "shape": asdict(shape)}
            filesystem.write_text(
                spark, f"{staging_path}/manifest.json", json.dumps(settings)
            )

        if not filesystem.publish_atomically(spark, path, write_manifest):
            raise FileExistsError(path)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load the manifest stored at `path`."""
        settings = json.loads(filesystem.read_text(spark, f"{path}/manifest.json"))
        spec = ManifestSpec(
            tuple(settings["coverage"]["fields"]), settings["coverage"]["partition"]
        )
        shape = TreeConfig(**settings["shape"])
        return cls(
            spec,
            *(
                MerkleForest.open(spark, shape, f"{path}/{subdir}")
                for subdir in ("documents", "partitions")
            ),
        )

    def root(self) -> str | None:
        """Return the root digest of the corpus."""
        return self.partitions.tiers[-1].agg(F.max("digest")).first()[0]

    def subroots(self) -> DataFrame:
        """Return each `partition` with its `subroot`."""
        return self.partitions.tiers[0].selectExpr("partition", "digest AS subroot")

    def proofs(self, doc_ids_df: DataFrame | None = None) -> DataFrame:
        """Return `doc_id`, `leaf`, `subroot`, `root` and `proof` for all documents, or only those in `doc_ids_df`."""
        forest = self.documents
        leaves_df = self.documents.tiers[0]
        if doc_ids_df is not None:
            requested_ids = Directory.store(
                doc_ids_df.select(col("doc_id").cast("bigint")).distinct(), "doc_id"
            )
            leaves_df = materialize(requested_ids.attach(leaves_df, "left_semi"))
            forest = forest.around(leaves_df)
        return self._prove(forest, leaves_df)

    def audit(self, documents_df: DataFrame) -> DataFrame:
        """Return all `proofs` with the root recomputed from `documents_df` (`folded_root`) and a `verified` flag.

        If several rows match a leaf's ID, an unchanged one is preferred. If none match, `folded_root` is null.
        """
        join_key = struct(col("doc_id").cast("bigint").alias("doc_id")).alias("id")
        digests_df = materialize(
            documents_df.select(join_key, self.coverage.leaf().alias("digest"))
        )
        distinct_digests_df = digests_df.selectExpr(
            "digest", "true AS is_unchanged"
        ).distinct()
        fallback_digests_df = digests_df.groupBy("id").agg(
            F.min("digest").alias("other")
        )
        leaves_df = lookup(
            self.documents.tiers[0].select("*", join_key),
            fallback_digests_df,
            "id",
            "left",
        )
        observed_df = lookup(
            leaves_df, distinct_digests_df, "digest", "left"
        ).selectExpr(
            "tree",
            "position",
            "doc_id",
            "digest",
            "IF(is_unchanged, digest, other) AS presented",
        )
        proofs_df = self._prove(self.documents, observed_df, "presented")
        recomputed_df = proofs_df.withColumn(
            "folded_root", compute_root_from_proof("presented", "proof")
        )
        return recomputed_df.withColumn(
            "verified", col("folded_root").eqNullSafe(col("root"))
        ).drop("presented")

    def unlisted(self, documents_df: DataFrame) -> DataFrame:
        """Return `doc_id` and `leaf` for rows of `documents_df` added or changed since the manifest was built."""
        leaves_df = documents_df.select(
            col("doc_id").cast("bigint"), self.coverage.leaf().alias("leaf")
        )
        return lookup(
            leaves_df,
            self.documents.tiers[0].selectExpr("digest AS leaf").distinct(),
            "leaf",
            "left_anti",
        )

    def _prove(
        self, forest: MerkleForest, leaves_df: DataFrame, *extra_columns: str
    ) -> DataFrame:
        root_df = self.partitions.tiers[-1].selectExpr(
            "tree", f"CAST(array() AS {PROOF_SCHEMA}) AS proof", "digest AS root"
        )
        subroots_df = self.partitions.prove(self.partitions.tiers[0], root_df)
        proofs_df = forest.prove(
            leaves_df,
            subroots_df.selectExpr(
                "partition AS tree", "proof", "digest AS subroot", "root"
            ),
        )
        return proofs_df.selectExpr(
            "doc_id", "digest AS leaf", "subroot", "root", "proof", *extra_columns
        )
