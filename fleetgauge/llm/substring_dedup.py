"""Substring deduplication with a count-min sketch as the prefilter.

1. Each block adds its windows to a sketch, keyed by anchor. The merged sketch never underestimates, so a window with
   a count of one is guaranteed to be unique. This filters out most windows.
2. The remaining candidates are grouped exactly, by a 128-bit digest, to find the first occurrence of each.
3. The positions of all later occurrences are sent back to their blocks, which remove the duplicate words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fleetgauge.llm.anchors import AnchoredWindows
from fleetgauge.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    is_run_start,
    parent_indices,
    pack_lists,
    unpack,
)
from fleetgauge.llm.blocks import (
    BLOCK_BYTES,
    FAN_OUT,
    BlockedRows,
    hash_to_shard,
    split_by_shard,
)
from fleetgauge.llm.count_min import CountMinSketch
from fleetgauge.llm.frames import make_column_aliases, select_text_columns
from fleetgauge.llm.kernels import Columns, iter_chunks
from fleetgauge.llm.words import TokenizedTexts, encode_utf8, span_hashes

_CANDIDATES_SCHEMA = "block int, shard int, high binary, low binary, doc_ids binary, positions binary, repeats binary"
_DUPLICATES_SCHEMA = "block int, shard int, beaten binary, repeats binary"
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"
_MAX_DOC_ID = 2**63 - 1


@dataclass(frozen=True)
class SubstringDedup:
    """Finds duplicate spans of `window` consecutive words. The other settings affect performance, never the result."""

    window: int = 20
    block_bytes: int = BLOCK_BYTES
    counters_per_window: float = 4.0
    fan_out: int = FAN_OUT
    anchor_words: int = 12

    def remove_repeats(self, documents: DataFrame) -> DataFrame:
        """Remove from `documents` every word covered by a window that duplicates an earlier one.

        Words are split on ASCII whitespace and compared verbatim. Windows are ordered by `doc_id`, then by position
        in the document. Duplicates are detected on the original input, not on the text left after removal.

        `text` is replaced, preserving the whitespace around the remaining words. Adds `n_words`, `n_removed` and
        `removed`, the zero-based [`start`, `end`) ranges of removed word indices. Existing columns with these names
        are overwritten, and all others pass through. Empty input returns no rows. A text is never split, so a very
        long one needs about twenty times its size in memory on a single Python worker.

        Returns one row per input row. Text that is null, empty or shorter than a window is unchanged. Rows with the
        same id are ordered by text, so one copy of a duplicate row keeps its words. Null ids sort last.
        """
        result_df, columns = self._apply(documents)
        added_columns = ("n_words", "n_removed", "removed")
        return result_df.select(
            *(
                column.alias(name)
                for name, column in columns
                if name.lower() not in added_columns
            ),
            *added_columns,
        )

    def keep_first_occurrences(self, documents: DataFrame) -> DataFrame:
        """Like `remove_repeats`, but return only the input columns and drop documents whose words were all removed."""
        result_df, columns = self._apply(documents)
        remaining_df = result_df.filter("n_removed = 0 OR n_removed < n_words")
        return remaining_df.select(*(column.alias(name) for name, column in columns))

    def _apply(
        self, documents: DataFrame
    ) -> tuple[DataFrame, list[tuple[str, Column]]]:
        """Run the three passes and return the result, along with each input column's name and its result column."""
        aliases = make_column_aliases(documents)
        passthrough_columns = [
            alias for alias, name in aliases.items() if name.lower() != "text"
        ]
        input_df = (
            select_text_columns(documents, "*")
            .toDF("doc_id", "text", *aliases)
            .select("doc_id", "text", *passthrough_columns)
        )
        blocks = BlockedRows.deal(input_df, self.block_bytes, fan_out=self.fan_out)

        sketch = CountMinSketch(
            blocks.count, ceiling=2, counters_per_key=self.counters_per_window
        )
        counts = sketch.count(
            blocks,
            lambda block: np.concatenate(
                [batch.keys() for batch in self._windows(block)]
            ),
        )
        duplicates = blocks.ask(
            partial(self._suspects, sketch=sketch),
            _CANDIDATES_SCHEMA,
            _find_cross_block_duplicates,
            _DUPLICATES_SCHEMA,
            counts,
        )
        result_df = blocks.apply(
            lambda block, responses: [
                *self._cut(block, responses),
                *(block[alias] for alias in passthrough_columns),
            ],
            StructType(
                [
                    *StructType.fromDDL(_RESULT_SCHEMA),
                    *(input_df.schema[alias] for alias in passthrough_columns),
                ]
            ),
            duplicates,
        )
        return result_df, [
            (name, col(alias if alias in passthrough_columns else "text"))
            for alias, name in aliases.items()
        ]

    def _windows(self, block: pa.Table) -> Iterator[AnchoredWindows]:
        """Yield the block's windows in batches that fit in the CPU cache."""
        for chunk in iter_chunks(block["text"]):
            yield AnchoredWindows.of(
                TokenizedTexts.verbatim(block["text"][chunk]),
                self.window,
                self.anchor_words,
            )

    def _digests(
        self, batch: AnchoredWindows, is_candidate: np.ndarray, word_offset: int
    ) -> tuple[np.ndarray, ...]:
        """Return the block-relative start word index and two hashes for each window with a candidate anchor."""
        starts = batch.anchored_at(is_candidate)
        word_hashes = batch.hashes, batch.words.hashes(seed=1)
        return starts + word_offset, *(
            span_hashes(hashes, starts, starts + self.window) for hashes in word_hashes
        )

    def _suspects(
        self, block: pa.Table, responses: pa.Table, sketch: CountMinSketch
    ) -> Columns:
        """Emit the block's first occurrence of each candidate window, and mark later occurrences as duplicates."""
        batches = list(self._windows(block))
        estimates = sketch.estimates(
            np.concatenate([batch.keys() for batch in batches]), responses
        )
        candidate_masks = np.split(
            estimates > 1,
            counts_to_offsets([len(batch.anchors) for batch in batches])[1:-1],
        )
        digests = map(
            self._digests,
            batches,
            candidate_masks,
            counts_to_offsets([len(batch.hashes) for batch in batches]),
        )
        positions, high, low = map(np.concatenate, zip(*digests, strict=True))
        doc_indices = parent_indices(
            np.concatenate([batch.words.counts for batch in batches])
        )

        is_first = _is_first_occurrence(high, low)
        shards = hash_to_shard(high, sketch.n_shards)
        first_indices = np.flatnonzero(is_first)[
            np.argsort(shards[is_first], kind="stable")
        ]
        doc_ids = (
            block["doc_id"]
            .fill_null(_MAX_DOC_ID)
            .to_numpy()[doc_indices[positions[first_indices]]]
        )
        positions = positions.astype(np.uint32)
        shard_columns = split_by_shard(
            block,
            shards[first_indices],
            high[first_indices],
            low[first_indices],
            doc_ids,
            positions[first_indices],
        )
        # Spread the within-block duplicates evenly over the output rows, so a frequent window cannot skew one shard.
        local_duplicates = positions[~is_first]
        return [
            *shard_columns,
            pack_lists(
                local_duplicates,
                np.linspace(0, len(local_duplicates), len(shard_columns[0]) + 1).astype(
                    np.int64
                ),
            ),
        ]

    def _cut(self, block: pa.Table, responses: pa.Table) -> Columns:
        words = TokenizedTexts.verbatim(block["text"])
        duplicate_starts = np.concatenate(
            [unpack(responses[name], np.uint32)[0] for name in ("beaten", "repeats")]
        )
        duplicate_starts = np.sort(duplicate_starts).astype(np.int64)
        doc_indices = np.searchsorted(words.offsets, duplicate_starts, "right") - 1
        is_span_start = is_run_start(doc_indices) | (
            np.diff(duplicate_starts, prepend=0) > self.window
        )
        doc_indices = doc_indices[is_span_start]
        starts = duplicate_starts[is_span_start]
        ends = duplicate_starts[np.roll(is_span_start, -1)] + self.window

        span_offsets = np.searchsorted(doc_indices, np.arange(len(block) + 1))
        texts = encode_utf8(block["text"])
        for row in np.flatnonzero(np.diff(span_offsets)):
            row_spans = slice(span_offsets[row], span_offsets[row + 1])
            texts[row] = _remove_word_spans(
                texts[row], words, row, starts[row_spans], ends[row_spans]
            )
        deduplicated_texts = pa.array(
            texts, pa.binary(), mask=block["text"].is_null().to_numpy()
        ).view(pa.string())
        word_offsets = words.offsets[doc_indices]
        spans = pa.StructArray.from_arrays(
            [starts - word_offsets, ends - word_offsets], ["start", "end"]
        )
        return (
            deduplicated_texts,
            words.counts,
            np.diff(counts_to_offsets(ends - starts)[span_offsets]),
            to_list_array(spans, span_offsets),
        )


def _is_first_occurrence(
    high: np.ndarray, low: np.ndarray, rank: np.ndarray | None = None
) -> np.ndarray:
    """Return a mask marking the first entry for each digest, ordered by `rank` and then by input position."""
    order = np.argsort(high)
    # Sorting by both halves is several times slower, and only needed if distinct digests collide on the high half.
    if (is_run_start(low[order]) & ~is_run_start(high[order])).any():
        order = np.lexsort((low, high))
    is_group_start = is_run_start(high[order], low[order])
    starts = np.flatnonzero(is_group_start)
    is_first = np.zeros(len(order), bool)
    if rank is not None:
        ranks = rank[order]
        order = np.where(
            ranks == np.minimum.reduceat(ranks, starts)[np.cumsum(is_group_start) - 1],
            order,
            len(order),
        )
    is_first[np.minimum.reduceat(order, starts)] = True
    return is_first


def _find_cross_block_duplicates(suspects: pa.Table) -> Columns:
    """For each block, return the positions of windows that also occur in an earlier document in another block."""
    high, low = (unpack(suspects[half], np.uint64)[0] for half in ("high", "low"))
    positions, offsets = unpack(suspects["positions"], np.uint32)
    duplicate_indices = np.flatnonzero(
        ~_is_first_occurrence(high, low, unpack(suspects["doc_ids"], np.int64)[0])
    )
    duplicates_by_block = pack_lists(
        positions[duplicate_indices], np.searchsorted(duplicate_indices, offsets)
    )
    return (
        suspects["block"],
        suspects["shard"],
        duplicates_by_block,
        suspects["repeats"],
    )


def _remove_word_spans(
    text: bytes, words: TokenizedTexts, row: int, starts: np.ndarray, ends: np.ndarray
) -> bytes:
    """Remove each [start, end) word span and its trailing whitespace from `text`."""
    byte_offset = words.origins[row]
    segment_ends = [*(words.starts[starts] - byte_offset).tolist(), len(text)]
    segment_starts = (words.ends[ends - 1] - byte_offset).tolist()
    return text[: segment_ends[0]] + b"".join(
        text[start:end].lstrip()
        for start, end in zip(segment_starts, segment_ends[1:], strict=True)
    )
