"""Exact Jaccard similarity join on word shingles, using prefix filtering under multiple global orderings.

1. A count-min sketch identifies shingles unique to one document and orders the rest by ascending frequency. Most
   documents have only unique shingles in their prefix and cannot match anything. A prefilter that sketches only
   part of the hash range removes nearly all of them first, so their texts are never shuffled.
2. Documents with the same shingle count and shared shingles form an equivalence class, keyed by `twins`. They have
   the same links, so one representative is enough. This collapses any number of exact duplicates and of templates
   with a unique field.
3. The remaining sets are grouped into tiles of bounded size, with similar sets mostly colocated. An inverted index
   on the frequency-ordered prefixes finds the candidate tile pairs.
4. For each tile pair, `prefix_filter` intersects the filters of all orderings and verifies the remaining candidates.
   Tasks emit only counts and a spanning forest, so document pairs are never materialized as rows.

Counting links requires comparing every pair of tiles in a near-duplicate group, but finding the groups does not.
In that case, tiles are first compared along a tree, which connects nearly all of a large group in linear time. Each
large component then gets its own tiles, which are still compared with other tiles but no longer with each other.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from fleetgauge.llm.arrays import mix64, counts_to_offsets, pack_lists, unpack
from fleetgauge.llm.blocks import BLOCK_BYTES, BlockedRows
from fleetgauge.llm.count_min import CountMinSketch
from fleetgauge.llm.frames import (
    make_column_aliases,
    select_text_columns,
    exclude_doc_ids,
)
from fleetgauge.llm.kernels import (
    Columns,
    arrow_schema,
    iter_chunks,
    with_memory_release,
)
from fleetgauge.llm.prefix_filter import Tile, find_similar_pairs
from fleetgauge.llm.words import TokenizedTexts
from fleetgauge.scaling.graphs import connected_components
from fleetgauge.scaling.lookup import Directory, lookup
from fleetgauge.scaling.scratch import Workspace, materialize

_SIZES_SCHEMA = "doc_id bigint, n_bytes bigint, n_shingles bigint"
_PROFILES_SCHEMA = (
    "doc_id bigint, n_shingles bigint, n_shared bigint, prefix_length bigint, "
    "twins binary, anchor bigint, shared array<bigint>"
)
_LINK_SUMMARY_SCHEMA = "twins binary, doc_id bigint, reaches bigint, n_links bigint"
_SHINGLES_PER_TILE = 2**18
_MAX_COUNT = 2**16 - 1
_TREE_FAN_OUT = 8
# Fraction of the hash range the prefilter samples beyond the prefix fraction, to allow for variance and boilerplate.
_SCREEN_MARGIN = 0.125
# The prefilter needs only 48-bit hashes. Collisions make shingles look shared, which can only add false positives.
_SHORT_HASH_DTYPE = np.dtype([("low", "<u4"), ("high", "<u2")])


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit hashes.
    The number of orderings (`orders`) and the block and tile sizes affect performance only, never the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    orders: int = 3
    block_bytes: int = BLOCK_BYTES
    sets_per_tile: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def components(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row. Extra columns are ignored.

        `component_id` is the smallest ID in the row's connected component, including its own, and `n_links` is the
        number of other rows it is directly linked to.

        A text with too few words is treated as a single shingle. A null text or one without words has no shingles
        and no links. Duplicate rows link to each other, and rows that share an ID are one node in the graph. A row
        with a null ID has no links and a null component. Empty input returns no rows. Texts are never split, and a
        very long one needs about twenty times its size in memory on a single Python worker.
        """
        return self._join(documents, self._all_links)

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return `components` without `n_links`, skipping comparisons between documents known to be connected."""
        return self._join(documents, self._spanning_links).drop("n_links")

    def keep_one_of_each(self, documents: DataFrame) -> DataFrame:
        """Deduplicate `documents`, keeping the one with the smallest ID in each group and preserving all columns.

        Duplicate rows are reduced to one. Rows without links are kept.
        """
        groups = self.groups(documents)
        aliases = make_column_aliases(documents)
        ids_to_drop = Directory.store(
            groups.filter("doc_id != component_id").select("doc_id").distinct(),
            "doc_id",
        )
        retained_docs = exclude_doc_ids(documents, ids_to_drop)
        # Only rows that share an ID can be duplicates, so no other text is shuffled. Hashing gives null IDs a join key.
        id_counts = groups.groupBy(xxhash64("doc_id").alias("id_hash")).count()
        repeated_ids = Directory.store(
            id_counts.filter("count > 1").select("id_hash"), "id_hash"
        )
        if repeated_ids.table.isEmpty():
            return retained_docs
        alias_by_name = {name.lower(): alias for alias, name in aliases.items()}
        keyed_docs = retained_docs.toDF(*aliases).withColumn(
            "id_hash", xxhash64(col(alias_by_name["doc_id"]).cast("bigint"))
        )
        deduplicated = repeated_ids.attach(keyed_docs, "left_semi").dropDuplicates(
            [alias_by_name["doc_id"], alias_by_name["text"]]
        )
        return (
            repeated_ids.attach(keyed_docs, "left_anti")
            .unionByName(deduplicated)
            .select(*aliases)
            .toDF(*documents.columns)
        )

    def _join(
        self,
        documents: DataFrame,
        find_links: Callable[[DataFrame, Workspace], DataFrame],
    ) -> DataFrame:
        with Workspace() as workspace:
            texts = select_text_columns(documents)
            screened = workspace.store(self._screen(texts))
            candidate_ids = Directory.store(
                screened.filter("may_link").select("doc_id").distinct(), "doc_id"
            )
            lengths = candidate_ids.attach(screened, "left_semi").select("n_bytes")
            profiles = workspace.store(
                self._profiles(candidate_ids.attach(texts, "left_semi"), lengths)
            )
            candidates = profiles.filter("twins IS NOT NULL")
            classes = workspace.store(_group_duplicate_profiles(candidates))
            link_summaries = find_links(classes, workspace)
            members = workspace.store(
                lookup(
                    candidates.select("doc_id", "n_shingles", "twins"),
                    self._count_links(classes, link_summaries),
                    "twins",
                )
            )
            edges = link_summaries.select("doc_id", "reaches").union(
                members.filter("n_links > 0").select("doc_id", "leader")
            )
            pruned_docs = candidate_ids.attach(screened, "left_anti").select(
                "doc_id", "n_shingles"
            )
            non_candidates = pruned_docs.union(
                profiles.filter("twins IS NULL").select(pruned_docs.columns)
            )
            isolated_docs = non_candidates.selectExpr("*", "0L AS n_links")
            components = _with_connected_components(
                isolated_docs.union(members.select(isolated_docs.columns)), edges
            )
            return materialize(
                components.select("doc_id", "n_shingles", "component_id", "n_links")
            )

    def _all_links(self, classes: DataFrame, workspace: Workspace) -> DataFrame:
        """Return link summaries that count every link between two equivalence `classes` exactly once."""
        tiles = workspace.store(self._tiles(classes))
        return workspace.store(self._compare(_build_all_comparisons(tiles)))

    def _spanning_links(self, classes: DataFrame, workspace: Workspace) -> DataFrame:
        """Return link summaries with the same connectivity as `_all_links`. Links may be counted twice or omitted."""
        tiles = workspace.store(self._tiles(classes))
        tree_tiles = tiles.filter("parent IS NOT NULL")
        if tree_tiles.isEmpty():
            return workspace.store(self._compare(_build_all_comparisons(tiles)))
        tree_links = workspace.store(self._compare(_build_tree_comparisons(tree_tiles)))
        components = _with_connected_components(
            tree_links.select("twins", "doc_id").distinct(),
            tree_links.select("doc_id", "reaches"),
        )
        large_components = (
            components.groupBy("component_id")
            .count()
            .filter(col("count") > self.sets_per_tile)
        )
        assignments = workspace.store(
            lookup(components, large_components, "component_id").selectExpr(
                "twins", "component_id AS settled"
            )
        )
        tiles = workspace.replace(
            tiles,
            self._tiles(lookup(classes.drop("settled"), assignments, "twins", "left")),
        )
        return tree_links.union(
            workspace.store(self._compare(_build_cross_component_comparisons(tiles)))
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _sets(self, block: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingles and their offsets. Runs in chunks because tokenizing is memory-intensive."""
        texts = block["text"]
        shingles = [np.empty(0, np.uint64)]
        sizes = [np.empty(0, np.int64)]
        for chunk in iter_chunks(texts):
            hashes, offsets = TokenizedTexts.lower_cased(texts[chunk]).shingle_sets(
                self.shingle_words
            )
            shingles.append(hashes)
            sizes.append(np.diff(offsets))
        return np.concatenate(shingles), counts_to_offsets(np.concatenate(sizes))

    def _prefix_lengths(self, sizes: np.ndarray, n_shared: np.ndarray) -> np.ndarray:
        """Return the number of shared shingles in each set's prefix. Zero or less means there are none."""
        return (
            n_shared + (-sizes * self._ratio.numerator // self._ratio.denominator) + 1
        )

    def _screen(self, texts: DataFrame) -> DataFrame:
        """Return each row's sizes and `may_link` prefilter flag. Unsampled shingles are assumed to be shared."""
        sample_fraction = min(1 - self.threshold + _SCREEN_MARGIN, 1)
        schema = f"{_SIZES_SCHEMA}, text binary, block int"
        batch_schema = arrow_schema(schema)

        def sample_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in iter_chunks(batch["text"]):
                    yield pa.record_batch(
                        list(self._abridged(batch[chunk], sample_fraction)),
                        schema=batch_schema,
                    )

        text_blocks = BlockedRows.deal(texts, int(self.block_bytes / sample_fraction))
        blocks = replace(
            text_blocks,
            rows=text_blocks.rows.mapInArrow(
                with_memory_release(sample_shingles), schema
            ),
        )
        # Overestimates are cheap here, so a coarse sketch is enough.
        sketch = CountMinSketch(blocks.count, ceiling=2, depth=2, counters_per_key=6.0)
        counts = sketch.count(blocks, lambda block: _get_block_shingles(block)[0])
        return blocks.apply(
            lambda *tables: self._verdicts(*tables, sketch),
            f"{_SIZES_SCHEMA}, may_link boolean",
            counts,
        )

    def _abridged(self, batch: pa.RecordBatch, sample_fraction: float) -> Columns:
        """Add size columns and replace each text with its shingles from `sample_fraction` of the hash range."""
        shingles, offsets = self._sets(batch)
        sampled_indices = np.flatnonzero(
            shingles >> 48 < round(sample_fraction * 2**16)
        )
        short_hashes = np.empty(len(sampled_indices), _SHORT_HASH_DTYPE)
        short_hashes["low"], short_hashes["high"] = (
            shingles[sampled_indices],
            shingles[sampled_indices] >> 32,
        )
        n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
        return (
            batch["doc_id"],
            n_bytes,
            np.diff(offsets),
            pack_lists(short_hashes, np.searchsorted(sampled_indices, offsets)),
            batch["block"],
        )

    def _verdicts(
        self, block: pa.Table, sketch_counts: pa.Table, sketch: CountMinSketch
    ) -> Columns:
        shingles, offsets = _get_block_shingles(block)
        n_unshared = np.diff(
            counts_to_offsets(sketch.estimates(shingles, sketch_counts) < 2)[offsets]
        )
        sizes = block["n_shingles"].to_numpy()
        may_link = (sizes > 0) & (self._prefix_lengths(sizes, sizes - n_unshared) > 0)
        return block["doc_id"], block["n_bytes"], sizes, may_link

    def _profiles(
        self, texts: DataFrame, lengths: DataFrame | None = None
    ) -> DataFrame:
        blocks = BlockedRows.deal(texts, self.block_bytes, lengths=lengths)
        sketch = CountMinSketch(blocks.count, _MAX_COUNT)
        counts = sketch.count(blocks, lambda block: self._sets(block)[0])
        return blocks.apply(
            lambda block, sketch_counts: self._profile(block, sketch_counts, sketch),
            _PROFILES_SCHEMA,
            counts,
        )

    def _profile(
        self, block: pa.Table, sketch_counts: pa.Table, sketch: CountMinSketch
    ) -> Columns:
        """Return each document's profile: its size and, if its prefix has any, its shared shingles, rarest first."""
        shingles, offsets = self._sets(block)
        counts = sketch.estimates(shingles, sketch_counts)
        sizes, is_shared = np.diff(offsets), counts > 1
        shingles = shingles[is_shared].view(np.int64)
        counts = counts[is_shared]
        offsets = counts_to_offsets(is_shared)[offsets]
        n_shared = np.diff(offsets)
        prefix_lengths = self._prefix_lengths(sizes, n_shared)

        class_keys, anchors, shared_shingles = ([None] * len(block) for _ in range(3))
        for row in np.flatnonzero(
            (sizes > 0) & (prefix_lengths > 0) & block["doc_id"].is_valid().to_numpy()
        ):
            doc_slice = slice(offsets[row], offsets[row + 1])
            class_keys[row] = hashlib.blake2b(
                sizes[row].tobytes() + shingles[doc_slice].tobytes(), digest_size=16
            ).digest()
            anchors[row] = _select_anchor_shingle(
                shingles[doc_slice], counts[doc_slice]
            )
            shared_shingles[row] = shingles[doc_slice][
                np.argsort(counts[doc_slice], kind="stable")
            ]
        return (
            block["doc_id"],
            sizes,
            n_shared,
            prefix_lengths,
            class_keys,
            anchors,
            shared_shingles,
        )

    def _tiles(self, classes: DataFrame) -> DataFrame:
        """Group equivalence classes into tiles by anchor shingle and known component (`settled`), if any.

        Oversized buckets are hash-partitioned into multiple tiles. These form a tree whose root is its own `parent`.
        """
        bucketed = classes.withColumn("pile", xxhash64("anchor", "settled"))
        load_factor = greatest(
            count("*") / self.sets_per_tile, F.sum("n_shared") / _SHINGLES_PER_TILE
        )
        tile_counts = bucketed.groupBy("pile").agg(ceil(load_factor).alias("n_tiles"))
        tile_index = pmod(xxhash64("twins"), "n_tiles")
        parent = when(
            col("n_tiles") > 1, xxhash64("pile", floor(tile_index / _TREE_FAN_OUT))
        )
        return (
            lookup(bucketed, tile_counts, "pile")
            .groupBy(
                xxhash64("pile", tile_index).alias("tile"),
                parent.alias("parent"),
                "settled",
            )
            .agg(
                collect_list(struct(*classes.drop("anchor", "settled").columns)).alias(
                    "members"
                )
            )
        )

    def _compare(self, comparisons: DataFrame) -> DataFrame:
        batch_schema = arrow_schema(_LINK_SUMMARY_SCHEMA)
        threshold = self._ratio
        n_orders = self.orders

        def compare_tiles(
            left: pa.StructArray, right: pa.StructArray | None
        ) -> pa.RecordBatch:
            tile = Tile.of(left)
            is_similar = find_similar_pairs(
                tile, tile if right is None else Tile.of(right), threshold, n_orders
            )
            if right is None:
                return pa.record_batch(
                    _summarise_links(left, *np.nonzero(np.triu(is_similar))),
                    schema=batch_schema,
                )
            left_indices, right_indices = np.nonzero(is_similar)
            members = pa.concat_arrays([left, right])
            return pa.record_batch(
                _summarise_links(members, left_indices, right_indices + len(left)),
                schema=batch_schema,
            )

        def compare_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs = zip(batch["members"], batch["others"], strict=True)
                yield pa.concat_batches(
                    [compare_tiles(left.values, right.values) for left, right in pairs]
                )

        return comparisons.mapInArrow(
            with_memory_release(compare_batches), _LINK_SUMMARY_SCHEMA
        )

    def _count_links(self, classes: DataFrame, link_summaries: DataFrame) -> DataFrame:
        """Return each class's representative (`leader`) and its per-document `n_links`, within and across classes."""
        union_size = 2 * col("n_shingles") - col("n_shared")
        members_match = (
            col("n_shared") * self._ratio.denominator
            >= union_size * self._ratio.numerator
        )
        n_intra_class_links = when(members_match, col("copies") - 1).otherwise(0)
        intra_class_links = classes.select(
            "twins", "doc_id", n_intra_class_links.alias("n_links")
        )
        return (
            intra_class_links.union(link_summaries.select(intra_class_links.columns))
            .groupBy("twins")
            .agg(F.min("doc_id").alias("leader"), F.sum("n_links").alias("n_links"))
        )


def _get_block_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampled shingle hashes packed in a block's `text` column, and their offsets."""
    short_hashes, offsets = unpack(block["text"], _SHORT_HASH_DTYPE)
    return (
        mix64(short_hashes["high"].astype(np.uint64) << 32 | short_hashes["low"]),
        offsets,
    )


def _select_anchor_shingle(shingles: np.ndarray, counts: np.ndarray) -> int:
    """Return a shingle that near-duplicates tend to share: the smallest hash near the document's median frequency.

    This skips both rare edits and any boilerplate shared with unrelated documents.
    """
    median = int(np.partition(counts, len(counts) // 2)[len(counts) // 2])
    return int(
        shingles[
            (counts >= math.ceil(median / 2)) & (counts <= min(2 * median, _MAX_COUNT))
        ].min()
    )


def _group_duplicate_profiles(profiles: DataFrame) -> DataFrame:
    common_columns = (
        first(name).alias(name) for name in profiles.drop("twins", "doc_id").columns
    )
    classes = profiles.groupBy("twins").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *common_columns
    )
    return classes.withColumn("settled", lit(None).cast("bigint"))


def _with_connected_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the smallest ID reachable from each `doc_id` through `edges`."""
    joined = lookup(
        df, connected_components(edges).toDF("doc_id", "component_id"), "doc_id", "left"
    )
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _build_prefix_index(tiles: DataFrame) -> DataFrame:
    prefixes = "array_distinct(flatten(transform(members, member -> slice(member.shared, 1, member.prefix_length))))"
    return tiles.select("tile", "settled", explode(expr(prefixes)).alias("shingle"))


def _find_candidate_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Return the (`tile`, `other`) pairs that share a prefix shingle."""
    index = _build_prefix_index(tiles).drop("settled")
    return (
        index.join(index.toDF("other", "shingle"), "shingle")
        .filter("tile < other")
        .select("tile", "other")
    )


def _build_tile_comparisons(
    tiles: DataFrame, pairs: DataFrame, self_join_tiles: DataFrame
) -> DataFrame:
    """Return `members` and `others` for each tile pair, plus self-comparisons (null `others`) for `self_join_tiles`.

    The result is repartitioned explicitly: near-duplicates compress so well that Spark would underestimate the work.
    """
    spark = tiles.sparkSession
    tile_members = tiles.select("tile", "members")
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        4 * spark.sparkContext.defaultParallelism,
    )
    cross_tile_comparisons = lookup(
        lookup(pairs.distinct(), tile_members, "tile"),
        tile_members.toDF("other", "others"),
        "other",
    )
    comparisons = cross_tile_comparisons.unionByName(
        self_join_tiles.filter("size(members) > 1"), allowMissingColumns=True
    )
    return comparisons.repartition(n_partitions, "tile", "other").select(
        "members", "others"
    )


def _build_all_comparisons(tiles: DataFrame) -> DataFrame:
    return _build_tile_comparisons(tiles, _find_candidate_tile_pairs(tiles), tiles)


def _build_tree_comparisons(tiles: DataFrame) -> DataFrame:
    """Pair each tile with its parent. Roots are compared as usual, since one group may have several anchors."""
    roots = tiles.filter("tile = parent")
    tree_edges = tiles.filter("tile != parent").select("tile", "parent")
    return _build_tile_comparisons(
        tiles, _find_candidate_tile_pairs(roots).union(tree_edges), roots
    )


def _build_cross_component_comparisons(tiles: DataFrame) -> DataFrame:
    """Build all comparisons except those within a known component (`settled`). The joins never generate those pairs."""
    index = _build_prefix_index(tiles)
    right_index = index.toDF("other", "rival", "shingle")
    unassigned_pairs = (
        index.filter("settled IS NULL")
        .join(right_index, "shingle")
        .filter("tile < other OR rival IS NOT NULL")
    )
    component_shingles = (
        right_index.filter("rival IS NOT NULL").drop("other").distinct()
    )
    cross_component_pairs = (
        index.join(component_shingles, "shingle")
        .filter("settled < rival")
        .join(right_index, ["shingle", "rival"])
    )
    pairs = unassigned_pairs.select("tile", "other").union(
        cross_component_pairs.select("tile", "other")
    )
    return _build_tile_comparisons(tiles, pairs, tiles.filter("settled IS NULL"))


def _summarise_links(
    members: pa.StructArray, src: np.ndarray, dst: np.ndarray
) -> Columns:
    """Return the smallest reachable ID and linked document count for each member with an edge `src[i]`-`dst[i]`."""
    doc_ids = members.field("doc_id").to_numpy()
    class_sizes = members.field("copies").to_numpy()
    n_links = (
        np.bincount(src, class_sizes[dst], len(members))
        + np.bincount(dst, class_sizes[src], len(members))
    ).astype(np.int64)
    sorted_ids, node_indices = np.unique(doc_ids, return_inverse=True)
    root = np.arange(len(sorted_ids))
    src = node_indices[src]
    dst = node_indices[dst]
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    linked = np.flatnonzero(n_links)
    return [
        members.field("twins").take(linked),
        doc_ids[linked],
        sorted_ids[root[node_indices[linked]]],
        n_links[linked],
    ]
