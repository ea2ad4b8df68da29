"""Detect benchmark items in documents using SimHash over sliding windows sized to the items.

For each item size, a window starts at every word of every document. Each window is fingerprinted from its word
bigrams, and a multi-index search finds all item fingerprints within a Hamming radius. Each hit gives a candidate
position, where a window of exactly the item's length is verified against the item by the weighted Jaccard similarity
of their shingles. A verbatim copy has distance 0 and similarity 1, so it is always found.

Items of similar length share the window size of the shortest, and every window of that size within an item is
indexed. This bounds the work per word and also finds items truncated by a few words at one end. An item shorter
than a shingle is treated as a single feature and a single shingle, so only windows at distance 0 can match it.

The corpus is scanned once and never shuffled. Items are indexed in groups small enough to broadcast. With multiple
groups, that scan prefilters and stores the texts that may share a shingle with any item, and each group searches only
those. The prefilter loses no matches, since a passage with no shared shingle has similarity 0.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    log,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from fleetgauge.llm.arrays import to_list_array, find
from fleetgauge.llm.bloom import BloomFilter
from fleetgauge.llm.frames import (
    left_join_lookup,
    document_key,
    make_column_aliases,
    select_text_columns,
)
from fleetgauge.llm.kernels import (
    Columns,
    arrow_schema,
    iter_chunks,
    map_chunks,
    with_memory_release,
)
from fleetgauge.llm.simhash import HammingIndex, window_fingerprints
from fleetgauge.llm.words import TokenizedTexts, sliding_hashes, span_hashes
from fleetgauge.scaling.lookup import Directory, lookup
from fleetgauge.scaling.scratch import Workspace, materialize

_MATCHES_SCHEMA = "doc_id bigint, content bigint, item_id bigint, start bigint, end bigint, similarity double"
_FEATURE_WORDS = 2
_SHINGLE_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class Decontaminator:
    """Finds passages whose similarity to an item is at least `threshold`, using shingles of `shingle_words` words.

    Words are lowercased runs of letters and digits, so matching ignores case and punctuation. In scripts without
    spaces, each character is a word. A shingle shared by `n` distinct items has weight `1 / (1 + ln n)`, so a shared
    template alone does not produce a match.

    Candidates are windows whose 64-bit fingerprint is within Hamming distance `radius`. An item is at most `size_step`
    times as long as its windows; at 1, each item length gets its own window size. Items are searched in groups of
    about `group_words` words.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    radius: int = 11
    size_step: float = 1.25
    group_words: int = 200_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {self.threshold}"
            )

    def matches(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return `doc_id`, `item_id`, and the best passage with its `similarity` for each matching document-item pair.

        The passage spans the zero-based word offsets `[start, end)`; ties go to the earliest passage.
        `benchmark` must have `item_id` and `text`. An item shorter than a shingle matches wherever it appears in full.
        Items and documents that are null or have no words never match, and empty input yields no matches. Duplicate
        rows in either input count once, null ids are preserved, and other columns are ignored.
        """
        return self._search(documents, benchmark).drop("content")

    def flag(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add the match count `n_items` and the best match's `item_id` and `similarity` to each row of `documents`.
        Clean documents get a null `item_id` and a `similarity` of 0. Existing columns with these names are replaced.
        """
        best_item_id = F.min(struct(-col("similarity"), "item_id"))["item_id"]
        matches_by_doc = self._search(documents, benchmark).groupBy(
            struct("doc_id", "content").alias("document")
        )
        max_similarity = F.max("similarity").alias("similarity")
        summary = matches_by_doc.agg(
            count("*").alias("n_items"), best_item_id.alias("item_id"), max_similarity
        )
        flagged = left_join_lookup(
            documents, document_key(), Directory.store(summary, "document").table
        )
        return flagged.withColumns(
            {name: zeroifnull(name) for name in ("n_items", "similarity")}
        )

    def keep_clean(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows of `documents` that match no benchmark item, unchanged."""
        matched = (
            self._search(documents, benchmark)
            .select(struct("doc_id", "content").alias("document"))
            .distinct()
        )
        aliases = make_column_aliases(documents)
        keyed = documents.select("*", document_key()).toDF(*aliases, "document")
        return (
            Directory.store(matched, "document")
            .attach(keyed, "left_anti")
            .select(*aliases)
            .toDF(*documents.columns)
        )

    def _search(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        texts = select_text_columns(
            documents, document_key()["content"].alias("content")
        )
        texts = texts.withColumn("text", make_valid_utf8("text"))
        group_matches = []
        with Workspace() as workspace:
            items = workspace.store(self._items(benchmark, workspace))
            n_groups = (
                items.agg(F.sum(size("words"))).first()[0] or 0
            ) // self.group_words + 1
            if n_groups > 1:
                texts = workspace.store(self._sharing_a_shingle(texts, items))
            for group_id in range(n_groups):
                group = items.filter(
                    pmod(xxhash64("item_id", "words"), lit(n_groups)) == group_id
                )
                group_matches.append(self._search_group(texts, group.toArrow()))
        return reduce(DataFrame.union, group_matches).distinct()

    def _items(self, benchmark: DataFrame, workspace: Workspace) -> DataFrame:
        """Return each item's hashed `words`, its hashed `shingles` in ascending order, and their `weights`."""

        def tokenize(chunk: pa.RecordBatch) -> Columns:
            words = TokenizedTexts.segmented(chunk["text"])
            shingles, offsets = words.shingle_sets(self.shingle_words)
            hashes = to_list_array(words.hashes().view(np.int64), words.offsets)
            return (
                chunk["item_id"],
                hashes,
                to_list_array(shingles.view(np.int64), offsets),
            )

        texts = benchmark.selectExpr(
            "bigint(item_id) AS item_id", "string(text) AS text"
        )
        items = workspace.store(
            map_chunks(
                texts,
                tokenize,
                "item_id bigint, words array<bigint>, shingles array<bigint>",
            )
            .filter(size("words") > 0)
            .withColumn("wording", xxhash64("words"))
        )
        item_shingles = items.select(
            "wording", explode("shingles").alias("shingle")
        ).distinct()
        weights = item_shingles.groupBy("shingle").agg(
            (1 / (1 + log(count("*")))).alias("weight")
        )
        sorted_shingles = sort_array(collect_list(struct("shingle", "weight"))).alias(
            "weighed"
        )
        weighted_shingles = (
            lookup(item_shingles, weights, "shingle")
            .groupBy("wording")
            .agg(sorted_shingles)
        )
        return lookup(
            items.drop("shingles").distinct(), weighted_shingles, "wording"
        ).selectExpr(
            "item_id",
            "words",
            "weighed.shingle AS shingles",
            "weighed.weight AS weights",
        )

    def _sharing_a_shingle(self, texts: DataFrame, items: DataFrame) -> DataFrame:
        """Return the `texts` that share a shingle with any of the `items`, plus a few Bloom filter false positives."""
        lengths = items.select(least(size("words"), lit(self.shingle_words))).distinct()
        widths = [width for (width,) in lengths.collect()]
        bits = texts.sparkSession.sparkContext.broadcast(
            BloomFilter.of(items.select(explode("shingles"))).bits
        )

        def filter_candidates(chunk: pa.RecordBatch) -> Columns:
            words = TokenizedTexts.segmented(chunk["text"])
            bloom = BloomFilter(bits.value)
            hashes = words.hashes()
            is_candidate = np.zeros(len(chunk), bool)
            for width in widths:
                starts = words.windows(width)
                hit_starts = starts[
                    bloom.admitted(span_hashes(hashes, starts, starts + width))
                ]
                is_candidate[
                    np.searchsorted(words.offsets, hit_starts, "right") - 1
                ] = True
            return chunk.filter(is_candidate).columns

        return map_chunks(
            texts, filter_candidates, "doc_id bigint, text string, content bigint"
        )

    def _search_group(self, texts: DataFrame, items: pa.Table) -> DataFrame:
        # Use cloudpickle to ship the code with the index; a plain broadcast would need it installed on the executors.
        broadcast_index = texts.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(_ItemIndex(items, self))
        )
        schema = arrow_schema(_MATCHES_SCHEMA)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = cloudpickle.loads(broadcast_index.value)
            for batch in batches:
                for chunk in iter_chunks(batch["text"]):
                    if hits := list(
                        index.matches(TokenizedTexts.segmented(batch["text"][chunk]))
                    ):
                        rows, *hit_cols = map(list, zip(*hits, strict=True))
                        yield pa.record_batch(
                            [*batch[chunk].drop_columns("text").take(rows), *hit_cols],
                            schema=schema,
                        )

        matches = materialize(
            (texts if len(items) else texts.limit(0)).mapInArrow(
                with_memory_release(search), _MATCHES_SCHEMA
            )
        )
        broadcast_index.destroy()
        return matches


class _ItemIndex:
    """A search index over a group of benchmark items, with one Hamming index per window size."""

    def __init__(self, items: pa.Table, settings: Decontaminator):
        self._settings = settings
        self._ids = items["item_id"].to_pylist()
        words, self._shingles, self._weights = (
            [cell.values.to_numpy() for cell in items[name]]
            for name in ("words", "shingles", "weights")
        )
        self._lengths = np.array([len(item) for item in words])
        self._shingle_words = np.minimum(self._lengths, settings.shingle_words)

        entries_by_window: dict[tuple[int, int], list[tuple[np.ndarray, ...]]] = {}
        window_size = 0
        min_fuzzy_length = max(settings.shingle_words, _FEATURE_WORDS)
        for item in np.argsort(self._lengths):
            if (
                window_size < min_fuzzy_length
                or self._lengths[item] > window_size * settings.size_step
            ):
                window_size = int(self._lengths[item])
            ngram_size = (
                window_size if window_size < min_fuzzy_length else _FEATURE_WORDS
            )
            width = window_size - ngram_size + 1
            (fingerprints,) = window_fingerprints(
                sliding_hashes(words[item].view(np.uint64), ngram_size), [width]
            )
            entry = (
                fingerprints,
                np.full(len(fingerprints), item),
                np.arange(len(fingerprints)),
            )
            entries_by_window.setdefault((ngram_size, width), []).append(entry)
        # Keyed by words per feature (n-gram size), then by features per window.
        self._indexes: dict[
            int, dict[int, tuple[HammingIndex, np.ndarray, np.ndarray]]
        ] = {}
        for (ngram_size, width), entries in entries_by_window.items():
            fingerprints, item, offsets = map(
                np.concatenate, zip(*entries, strict=True)
            )
            index = HammingIndex(fingerprints, settings.radius if width > 1 else 0)
            self._indexes.setdefault(ngram_size, {})[width] = index, item, offsets

    def matches(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int | None, int, int, float]]:
        """Yield (text index, item id, start, end, similarity) for the best passage of each matching text-item pair."""
        hashes = words.hashes()
        items, texts, starts = self._candidates(words, hashes)
        by_width = {
            width: sliding_hashes(hashes, width).view(np.int64)
            for width in set(self._shingle_words[items])
        }
        for item in set(items.tolist()):
            text_idx, start, shingles = (
                texts[items == item],
                starts[items == item],
                by_width[self._shingle_words[item]],
            )
            end = np.minimum(start + self._lengths[item], words.offsets[text_idx + 1])
            batches = np.array_split(
                np.arange(len(start)),
                len(start) * self._lengths[item] // _SHINGLE_BATCH_SIZE + 1,
            )
            scores = np.concatenate(
                [
                    self._similarities(item, shingles, start[batch], end[batch])
                    for batch in batches
                ]
            )
            ranked = np.lexsort((start, -scores, text_idx))
            for best in ranked[np.unique(text_idx[ranked], return_index=True)[1]]:
                if scores[best] >= self._settings.threshold:
                    offset = words.offsets[text_idx[best]]
                    yield text_idx[best], self._ids[item], start[best] - offset, end[
                        best
                    ] - offset, scores[best]

    def _candidates(self, words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
        """Return the distinct (item, text, start word) candidates from windows within an item's Hamming radius."""
        candidates = []
        for ngram_size, indexes in self._indexes.items():
            all_fingerprints = window_fingerprints(
                sliding_hashes(hashes, ngram_size), list(indexes)
            )
            for (width, (index, items, offsets)), fingerprints in zip(
                indexes.items(), all_fingerprints, strict=True
            ):
                window, entry = index.search(fingerprints)
                item = items[entry]
                text_idx = np.searchsorted(words.offsets, window, "right") - 1
                text_start = words.offsets[text_idx]
                text_end = words.offsets[text_idx + 1]
                start = np.maximum(
                    np.minimum(window - offsets[entry], text_end - self._lengths[item]),
                    text_start,
                )
                candidates.append(
                    np.array([item, text_idx, start])[
                        :, window + width + ngram_size - 1 <= text_end
                    ]
                )
        return np.unique(np.concatenate(candidates, axis=1), axis=1)

    def _similarities(
        self, item: int, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return each passage's weighted Jaccard similarity to the item. Shingles not in the item have weight 1."""
        width = self._shingle_words[item]
        weights = self._weights[item]
        positions = np.minimum(
            starts[:, None] + np.arange(self._lengths[item] - width + 1),
            ends[:, None] - width,
        )
        passages = np.sort(shingles[positions], axis=1)
        is_first_occurrence = np.ones(passages.shape, bool)
        is_first_occurrence[:, 1:] = passages[:, 1:] != passages[:, :-1]
        shingle_idx, in_item = find(self._shingles[item], passages)
        covered = np.zeros((len(passages), len(weights)), bool)
        covered[np.nonzero(in_item)[0], shingle_idx[in_item]] = True
        shared_weight = (covered * weights).sum(axis=1)
        missing_weight = (~covered * weights).sum(axis=1)
        return shared_weight / (
            shared_weight
            + missing_weight
            + (is_first_occurrence & ~in_item).sum(axis=1)
        )
