"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of +1 and -1. A trigram is encoded by rotating its letter vectors by two, one
and zero positions and multiplying them (binding). A text's profile is the sum of its trigram vectors (bundling), and
a language's prototype is the sum of its training profiles. Texts are classified by cosine similarity to the prototypes.

Each trigram is weighted by the square root of its frequency in the text, rounded up, so that one repeated word cannot
dominate the profile. All sums are over integers, so results do not depend on how the rows are partitioned.
"""

from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, make_valid_utf8

from fleetgauge.llm.arrays import mix64, is_run_start, parent_indices
from fleetgauge.llm.kernels import iter_chunks, with_memory_release, map_text_column

UNDETERMINED = "und"

_NGRAM_SIZE = 3
_TEXT_BITS = 8
_TEXT_BATCH_SIZE = 2**_TEXT_BITS
_NGRAM_BATCH_SIZE = 512
_DIMENSION_BATCH_SIZE = 256


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercase alphabet of `texts`, their symbols as alphabet indices, and each symbol's text index.

    Symbol 0 is the separator. It pads both ends of a text and replaces each run of non-letter characters.
    """
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(char.lower()[0]) if char.isalpha() else 0
        for char in map(chr, unique_code_points)
    ]
    alphabet, alphabet_indices = np.unique(normalized, return_inverse=True)
    symbol_lookup = np.zeros(unique_code_points[-1] + 1, np.int32)
    symbol_lookup[unique_code_points] = alphabet_indices
    symbols = symbol_lookup.take(code_points)
    text_ids = parent_indices([len(text) for text in padded]).astype(np.uint8)
    keep_mask = (symbols != 0) | is_run_start(symbols, text_ids)
    return alphabet, symbols[keep_mask], text_ids[keep_mask]


def _build_letter_vectors(alphabet: np.ndarray, dimensions: int) -> list[np.ndarray]:
    """Build bit-packed letter vectors for each trigram position. A set bit encodes -1, so multiplication is XOR."""
    hashes = mix64(alphabet[:, None] << 32 | np.arange(dimensions // 64))
    bits = np.unpackbits(hashes.view(np.uint8), axis=1)
    return [
        np.packbits(np.roll(bits, _NGRAM_SIZE - 1 - pos, axis=1), axis=1)
        for pos in range(_NGRAM_SIZE)
    ]


def sum_profiles_by_group(
    texts: pa.Array, group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the profiles of at most 256 `texts` by group, returning one row per ID from 0 to `max(group_ids)`."""
    alphabet, symbols, text_ids = _encode_letters(texts)
    ngram_count = max(len(symbols) - _NGRAM_SIZE + 1, 0)
    codes = np.zeros(ngram_count, np.int64)
    for pos in range(_NGRAM_SIZE):
        codes *= len(alphabet)
        codes += symbols[pos : pos + ngram_count]
    within_text = text_ids[:ngram_count] == text_ids[_NGRAM_SIZE - 1 :]
    codes, counts = np.unique(
        (codes << _TEXT_BITS | text_ids[:ngram_count])[within_text], return_counts=True
    )
    ngrams = codes >> _TEXT_BITS
    text_ids = codes & _TEXT_BATCH_SIZE - 1
    is_new = is_run_start(ngrams)
    weights = np.ceil(np.sqrt(counts)).astype(np.float32)
    ngram_ids = np.cumsum(is_new) - 1
    ngram_symbols = np.unravel_index(ngrams[is_new], [len(alphabet)] * _NGRAM_SIZE)

    vectors = _build_letter_vectors(alphabet, dimensions)
    negative_sums = np.zeros((group_ids.max() + 1, dimensions))
    for start in range(0, len(ngram_symbols[0]), _NGRAM_BATCH_SIZE):
        factors = [
            vectors[pos][ngram_symbols[pos][start : start + _NGRAM_BATCH_SIZE]]
            for pos in range(_NGRAM_SIZE)
        ]
        ngram_vectors = np.bitwise_xor.reduce(factors)
        batch = slice(*np.searchsorted(ngram_ids, [start, start + _NGRAM_BATCH_SIZE]))
        weight_matrix = np.zeros((len(negative_sums), len(ngram_vectors)), np.float32)
        np.add.at(
            weight_matrix.reshape(-1),
            group_ids[text_ids[batch]] * len(ngram_vectors) + ngram_ids[batch] - start,
            weights[batch],
        )
        # A block of this size stays in the CPU cache between unpacking and multiplication.
        for dim_start in range(0, dimensions, _DIMENSION_BATCH_SIZE):
            bits = np.unpackbits(
                ngram_vectors[
                    :, dim_start // 8 : (dim_start + _DIMENSION_BATCH_SIZE) // 8
                ],
                axis=1,
            )
            negative_sums[
                :, dim_start : dim_start + _DIMENSION_BATCH_SIZE
            ] += weight_matrix @ bits.astype(np.float32)
    return (
        np.bincount(group_ids[text_ids], weights, len(negative_sums))[:, None]
        - 2 * negative_sums
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """A language classifier with one row of `prototypes` per entry in `languages`."""

    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls, training_df: DataFrame, dimensions: int = 2048, max_languages: int = 1000
    ) -> Self:
        """Train on the full `text` of every row with a non-null `lang`. Rows are not deduplicated.

        `dimensions` must be a multiple of 64. `max_languages` limits the model size: `ValueError` is raised if `lang`
        has more distinct values. Languages whose examples have no letters are dropped. Empty input gives an empty model.
        """
        if dimensions <= 0 or dimensions % 64:
            raise ValueError(
                "the number of dimensions must be a positive multiple of 64"
            )
        labelled_df = training_df.selectExpr("string(lang) AS lang", "text").filter(
            "lang IS NOT NULL"
        )
        languages = sorted(
            row.lang
            for row in labelled_df.select("lang")
            .distinct()
            .limit(max_languages + 1)
            .collect()
        )
        if len(languages) > max_languages:
            raise ValueError(
                f"lang has more than {max_languages} values; clean it or raise max_languages"
            )
        language_index = (
            array_position(lit(languages).cast("array<string>"), col("lang")) - 1
        )

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = Counter()
            for batch in batches:
                for chunk in iter_chunks(batch["text"], _TEXT_BATCH_SIZE):
                    language_ids, group_ids = np.unique(
                        batch["number"][chunk].to_numpy(), return_inverse=True
                    )
                    profiles = sum_profiles_by_group(
                        batch["text"][chunk], group_ids, dimensions
                    ).astype(np.int64)
                    sums.update(dict(zip(language_ids.tolist(), profiles, strict=True)))
            for language_id, values in sums.items():
                yield pa.record_batch(
                    {
                        "cell": language_id * dimensions + np.arange(dimensions),
                        "value": values,
                    }
                )

        cells = (
            labelled_df.select(
                language_index.alias("number"), make_valid_utf8("text").alias("text")
            )
            .mapInArrow(
                with_memory_release(compute_partial_sums), "cell bigint, value bigint"
            )
            .groupBy("cell")
            .agg(F.sum("value").alias("value"))
            .toArrow()
        )
        prototypes = np.zeros((len(languages), dimensions))
        prototypes.reshape(-1)[cells["cell"].to_numpy()] = cells["value"].to_numpy()
        nonzero_indices = np.flatnonzero(prototypes.any(axis=1))
        return cls(
            [languages[index] for index in nonzero_indices], prototypes[nonzero_indices]
        )

    def predict(self, text: Column | str) -> Column:
        """Classify the full `text`, returning a struct of `lang` and `score` (cosine similarity, clipped at 0).

        Ties are broken by language name in ascending order. Null texts and texts without letters return `und` with
        score 0, as do all texts if the model is empty.
        """
        return map_text_column(
            text, self._nearest, "struct<lang: string, score: double>", _TEXT_BATCH_SIZE
        )

    def keep_recognised(
        self,
        documents_df: DataFrame,
        min_score: float | None = None,
        wanted: Collection[str] | None = None,
    ) -> DataFrame:
        """Filter `documents_df` to rows classified as a `wanted` language with a score of at least `min_score`.

        `wanted` defaults to all known languages, and an unknown language raises `ValueError`. `min_score` defaults to
        three standard deviations above the expected cosine similarity of random vectors.
        """
        threshold = (
            3 / np.sqrt(self.prototypes.shape[1]) if min_score is None else min_score
        )
        allowed_languages = list(self.languages if wanted is None else wanted)
        if unknown := sorted(set(allowed_languages) - set(self.languages)):
            raise ValueError(f"nothing was learned of {', '.join(unknown)}")

        def is_recognised(texts: pa.Array) -> pa.Array:
            langs, scores = (
                field.to_numpy(zero_copy_only=False)
                for field in self._nearest(texts).flatten()
            )
            return pa.array(
                (scores > 0) & (scores >= threshold) & np.isin(langs, allowed_languages)
            )

        return documents_df.filter(
            map_text_column("text", is_recognised, "boolean", _TEXT_BATCH_SIZE)
        )

    def _nearest(self, texts: pa.Array) -> pa.StructArray:
        best_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            profiles = sum_profiles_by_group(
                texts, np.arange(len(texts)), self.prototypes.shape[1]
            )
            norms = np.linalg.norm(profiles, axis=1)
            has_letters = norms > 0
            norm_products = np.outer(
                norms[has_letters], np.linalg.norm(self.prototypes, axis=1)
            )
            cosines = profiles[has_letters] @ self.prototypes.T / norm_products
            best_indices[has_letters], scores[has_letters] = cosines.argmax(
                axis=1
            ), cosines.max(axis=1).clip(0, 1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang", "score"])
