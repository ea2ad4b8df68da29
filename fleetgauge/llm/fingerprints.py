"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range (FracMinHash).

Unlike a fixed-size sketch, a scaled sketch (Irber et al., 2022) samples all documents at the same rate. A paragraph's
sketch is therefore a subset of its document's sketch, and a collection's sketch is the union of its documents'
sketches. Sketches are sorted arrays, and every operation except building them runs in the JVM.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    conv,
    count,
    explode,
    explode_outer,
    ifnull,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    try_divide,
    xxhash64,
)

from fleetgauge.llm.arrays import to_list_array, mix64, counts_to_offsets, is_run_start
from fleetgauge.llm.frames import select_text_columns
from fleetgauge.llm.kernels import map_text_column
from fleetgauge.llm.words import encode_utf8
from fleetgauge.scaling.lookup import lookup

_MAX_HASH = 2**63 - 1
_HEX_DIGITS = 16


def hash_byte_shingles(data: bytes, width: int) -> np.ndarray:
    """Hash every sliding window of `width` bytes in `data`, reading eight bytes at a time."""
    n_shingles = max(len(data) - width + 1, 0)
    uint64_view = np.ndarray(
        n_shingles + width, "<u8", data + bytes(width + 8), strides=(1,)
    )
    hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(0, width, 8):
        hashes = mix64(
            hashes
            ^ uint64_view[offset : offset + n_shingles]
            & 2 ** (8 * min(width - offset, 8)) - 1
        )
    return hashes


@dataclass(frozen=True)
class ScaledSketch:
    """Samples one in `scale` distinct shingles of `shingle_bytes` bytes, so even a single sentence yields some hashes.

    Text is encoded as UTF-8, ASCII letters are lowercased, and each run of ASCII whitespace between words is collapsed
    to a single space. A text shorter than `shingle_bytes` is treated as one shingle.
    """

    scale: int = 16
    shingle_bytes: int = 20

    def of(self, text: Column | str) -> Column:
        """Compute the sketch of the full `text`. It is empty for null text and may be empty for very short text.

        Identical texts have identical sketches, regardless of the other columns in their rows.
        """
        return map_text_column(text, self._sketch, "array<bigint>")

    def _sketch(self, texts: pa.Array) -> pa.Array:
        normalized = [b" ".join(text.lower().split()) for text in encode_utf8(texts)]
        padded = [text and text.ljust(self.shingle_bytes) for text in normalized]
        hashes = (hash_byte_shingles(b"".join(padded), self.shingle_bytes) >> 1).view(
            np.int64
        )
        starts = np.flatnonzero(hashes <= _MAX_HASH // self.scale)
        offsets = counts_to_offsets(list(map(len, padded)))
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        within_text = starts + self.shingle_bytes <= offsets[text_idx + 1]
        text_idx = text_idx[within_text]
        hashes = hashes[starts[within_text]]
        hashes = hashes[np.lexsort((hashes, text_idx))]
        distinct = is_run_start(text_idx, hashes)
        return to_list_array(
            hashes[distinct],
            np.searchsorted(text_idx[distinct], np.arange(len(texts) + 1)),
        )

    def union(self, a: Column, b: Column) -> Column:
        """Merge two sketches into the sketch of their combined shingles."""
        return sort_array(array_union(a, b))

    def resemblance(self, a: Column, b: Column) -> Column:
        """Estimate Jaccard similarity: 1 for identical sketches (even if both are empty), 0 if only one is empty."""
        n_shared = size(array_intersect(a, b))
        return ifnull(try_divide(n_shared, size(a) + size(b) - n_shared), lit(1.0))

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of `query` shingles that also occur in `reference`, regardless of relative length.

        Returns null if `query` is empty, meaning its text was too short to have any hash below the sampling threshold.
        """
        return try_divide(size(array_intersect(query, reference)), size(query))

    def merge(self, documents: DataFrame, *keys: str) -> DataFrame:
        """Sketch all texts grouped by `keys`, returning one row per `hash` because group size is unbounded."""
        return documents.select(
            *keys, explode(self.of("text")).alias("hash")
        ).distinct()

    def containment_in(self, documents: DataFrame, merged: DataFrame) -> DataFrame:
        """Return each document's `doc_id` and its `containment` in a collection sketched by `merge`.

        Duplicate rows produce one output row, empty input produces none, and other columns are ignored.
        """
        texts = select_text_columns(documents, xxhash64("text").alias("content"))
        sketches = texts.withColumn("all", self.of("text"))
        hashes = sketches.select(
            "doc_id", "content", explode_outer("all").alias("hash")
        )
        reference_hashes = merged.select("hash", lit(True).alias("is_known")).distinct()
        containment = try_divide(count("is_known"), count("hash"))
        hashes_by_doc = lookup(hashes, reference_hashes, "hash", "left").groupBy(
            "doc_id", "content"
        )
        return hashes_by_doc.agg(containment.alias("containment")).drop("content")


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return lower(
        array_join(
            transform(sketch, lambda value: lpad(F.hex(value), _HEX_DIGITS, "0")), ""
        )
    )


def sketch_from_hex(text: Column) -> Column:
    """Decode a sketch from a hex string produced by `sketch_to_hex`."""
    hex_hashes = regexp_extract_all(text, lit(f"(.{{{_HEX_DIGITS}}})"))
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("bigint"))
