"""Sample documents that resemble a target corpus, using importance resampling on hashed n-grams (Xie et al., 2023).

The first pass counts features per bucket in both corpora and gives each bucket an integer gain: its target-to-source
log-likelihood ratio. The second pass computes document weights by bit-sliced aggregation, so they are exact and
independent of summation order. Adding Gumbel noise and taking the top-k scores then samples without replacement.
Texts are never shuffled, and only one count per bucket is collected to the driver.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    desc,
    expr,
    floor,
    lit,
    log,
    make_valid_utf8,
    sha2,
    struct,
    substring,
)

from fleetgauge.llm.arrays import parent_indices
from fleetgauge.llm.bit_planes import SignedBitPlanes
from fleetgauge.llm.frames import document_key, make_column_aliases, select_text_columns
from fleetgauge.llm.kernels import Columns, iter_chunks, map_chunks
from fleetgauge.llm.numbering import with_positions
from fleetgauge.llm.words import TokenizedTexts
from fleetgauge.scaling.lookup import Directory
from fleetgauge.scaling.scratch import Workspace, materialize

# Fixed-point scale: gains, weights and scores are integers in these units.
UNITS_PER_NAT = 1000

_CRC_MASK = 0xFFFFFFFF
# CRC-32 lookup table: the result of feeding each byte into a zeroed register.
_CRC_TABLE = np.array(
    [zlib.crc32(bytes([byte]), _CRC_MASK) ^ _CRC_MASK for byte in range(256)], np.uint32
)
_MAX_VECTORIZED_SPAN = 32


def _extend_checksums(
    checksums: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Update each running CRC-32 with its span of `data`. Short spans are vectorized, advancing one byte per step."""
    registers, lengths = ~checksums, ends - starts
    active = np.flatnonzero(lengths <= _MAX_VECTORIZED_SPAN)
    for step in range(_MAX_VECTORIZED_SPAN):
        active = active[lengths[active] > step]
        previous = registers[active]
        registers[active] = (
            _CRC_TABLE[previous.astype(np.uint8) ^ data[starts[active] + step]]
            ^ previous >> 8
        )
    extended = ~registers
    for span in np.flatnonzero(lengths > _MAX_VECTORIZED_SPAN):
        extended[span] = zlib.crc32(
            data[starts[span] : ends[span]], int(checksums[span])
        )
    return extended


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes each space-joined n-gram of 1 to `max_words` words to a bucket, using CRC-32 modulo `buckets`.

    Words are runs of digits, ASCII letters and non-ASCII characters. ASCII letters are lowercased.
    """

    buckets: int = 10_000
    max_words: int = 1

    def __post_init__(self) -> None:
        if self.buckets < 1 or self.max_words < 1:
            raise ValueError("buckets and max_words must be positive")

    def of(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and bucket of every n-gram, including duplicates."""
        text_idx = parent_indices(words.counts)
        checksums = _extend_checksums(
            np.zeros(len(text_idx), np.uint32), words.data, words.starts, words.ends
        )
        features = [(text_idx, checksums)]
        for offset in range(1, self.max_words):
            checksums = _extend_checksums(
                checksums[:-1],
                words.data,
                words.starts[offset:] - 1,
                words.ends[offset:],
            )
            within_text = text_idx[offset:] == text_idx[:-offset]
            features.append((text_idx[offset:][within_text], checksums[within_text]))
        text_idx, checksums = map(np.concatenate, zip(*features, strict=True))
        return text_idx, checksums.astype(np.int64) % self.buckets

    def histogram(self, df: DataFrame) -> np.ndarray:
        """Count features per bucket over the `text` column of `df`. Each task emits its partial counts only once."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for batch in batches:
                for chunk in iter_chunks(batch["text"]):
                    counts += np.bincount(
                        self.of(TokenizedTexts.alphanumeric(batch["text"][chunk]))[1],
                        minlength=self.buckets,
                    )
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        texts = df.select(make_valid_utf8(col("text").cast("string")).alias("text"))
        totals = (
            texts.mapInArrow(count_partition, "bucket bigint, n bigint")
            .groupBy("bucket")
            .sum("n")
            .toArrow()
        )
        counts = np.zeros(self.buckets, np.int64)
        counts[totals[0].to_numpy()] = totals[1].to_numpy()
        return counts


@dataclass(frozen=True)
class SamplingConfig:
    """Samples `share` of the documents with at least `min_words` words, rounded down. Deterministic given `seed`."""

    share: float = 0.1
    min_words: int = 20
    seed: int = 2024

    def __post_init__(self) -> None:
        if not 0 <= self.share <= 1:
            raise ValueError("the share must be from 0 to 1")

    def noise(self) -> Column:
        """Return Gumbel noise that depends only on the seed and `doc_id`."""
        digest = sha2(concat(lit(f"{self.seed}:"), col("doc_id").cast("string")), 256)
        uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
        return floor(-UNITS_PER_NAT * log(-log(uniform)))

    def ranked(self, doc_weights: DataFrame) -> DataFrame:
        """Add `score` and, for sampled rows, a 1-based `rank`. Requires `doc_id`, `n_words` and `weight` columns."""
        fraction = Fraction(self.share).limit_denominator(10**6)
        scored = doc_weights.withColumn("score", col("weight") + self.noise())
        with Workspace() as workspace:
            flagged = workspace.store(
                scored.selectExpr(
                    "*", f"n_words >= {self.min_words} AND isnotnull(score) AS enters"
                )
            )
            sort_keys = [desc("score"), "doc_id", *doc_weights.drop("doc_id").columns]
            numbered = with_positions(flagged, ["enters"], sort_keys, workspace)
            is_sampled = f"enters AND position < size * {fraction.numerator} DIV {fraction.denominator}"
            return materialize(
                numbered.select(
                    *scored.columns,
                    expr(f"IF({is_sampled}, position + 1, NULL) AS rank"),
                )
            )


@dataclass(frozen=True)
class ImportanceModel:
    """Holds the log-likelihood ratios (`gains`) for the hash buckets of `features`.

    Null text has no words, and text with no features has weight 0. Score ties go to the smaller id. Duplicate rows
    are each counted and each eligible for sampling. A row with a null id gets a weight but no score, and is never
    sampled. Empty input yields an empty result, other columns are ignored, and texts are never truncated.
    """

    features: HashedNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        target: DataFrame,
        features: HashedNgrams = HashedNgrams(),
    ) -> Self:
        """Fit the gains on the `text` of all rows in `documents` and `target`, with add-one smoothing."""
        source_counts, target_counts = (
            features.histogram(df) + 1.0 for df in (documents, target)
        )
        ratios = (
            target_counts * source_counts.sum() / (source_counts * target_counts.sum())
        )
        return cls(
            features,
            np.array([math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]),
        )

    def weigh(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_words`, `n_features` and `weight` (its mean feature gain, rounded down)."""
        return self._weigh(documents).drop("content")

    def rank(
        self, documents: DataFrame, config: SamplingConfig = SamplingConfig()
    ) -> DataFrame:
        """Return the output of `weigh` plus each row's `score` and `rank`. The rank is null for unsampled rows."""
        return config.ranked(self._weigh(documents)).drop("content")

    def resample(
        self, documents: DataFrame, config: SamplingConfig = SamplingConfig()
    ) -> DataFrame:
        """Return the sampled rows of `documents`, unchanged. All duplicates of a sampled row are included."""
        sampled = config.ranked(self._weigh(documents)).filter("rank IS NOT NULL")
        keys = Directory.store(
            sampled.select(struct("doc_id", "content").alias("document")).distinct(),
            "document",
        )
        aliases = make_column_aliases(documents)
        keyed = documents.select("*", document_key()).toDF(*aliases, "document")
        return keys.attach(keyed, "left_semi").select(*aliases).toDF(*documents.columns)

    def _weigh(self, documents: DataFrame) -> DataFrame:
        features = self.features
        gains = SignedBitPlanes.of(self.gains)

        def kernel(chunk: pa.RecordBatch) -> Columns:
            words = TokenizedTexts.alphanumeric(chunk["text"])
            text_idx, buckets = features.of(words)
            n_features = np.bincount(text_idx, minlength=len(chunk))
            weights = gains.dot_counts(text_idx, buckets, len(chunk)) // np.maximum(
                n_features, 1
            )
            return chunk["doc_id"], chunk["content"], words.counts, n_features, weights

        schema = "doc_id bigint, content bigint, n_words bigint, n_features bigint, weight bigint"
        return map_chunks(
            select_text_columns(documents, document_key()["content"].alias("content")),
            kernel,
            schema,
        )
