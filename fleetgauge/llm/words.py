"""Tokenize batches of texts into words, sliding windows and shingles, represented as offsets and 64-bit hashes."""

import string
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetgauge.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    is_run_start,
    expand_ranges,
)

_SPACE_BYTE = ord(" ")
_WHITESPACE = b"\t\n\v\f\r"
_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()

_CASE_PRESERVING_TABLE = bytes.maketrans(_WHITESPACE, b" " * len(_WHITESPACE))
_LOWERCASE_TABLE = bytes.maketrans(
    _WHITESPACE + _UPPER, b" " * len(_WHITESPACE) + _LOWER
)
_ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE_BYTE for byte in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Encode each text as UTF-8, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened words of a batch of texts. Text `i` covers word indices [`offsets[i]`, `offsets[i + 1]`).

    `data` is the shared byte buffer. `origins` holds each text's byte offset, and `starts` and `ends` delimit words.
    """

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def verbatim(cls, texts: pa.Array) -> Self:
        """Split on ASCII whitespace, preserving case."""
        return cls._split(texts, _CASE_PRESERVING_TABLE)

    @classmethod
    def lower_cased(cls, texts: pa.Array) -> Self:
        """Split on ASCII whitespace and lowercase ASCII letters."""
        return cls._split(texts, _LOWERCASE_TABLE)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> Self:
        """Tokenize into runs of digits, ASCII letters and non-ASCII characters, lowercasing ASCII letters."""
        return cls._split(texts, _ALPHANUMERIC_TABLE.lower())

    @classmethod
    def normalised(cls, texts: pa.Array) -> Self:
        """Tokenize into lowercase runs of Unicode letters and digits. The texts must be valid UTF-8."""
        return cls._split(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
            ),
            _ALPHANUMERIC_TABLE,
        )

    @classmethod
    def segmented(cls, texts: pa.Array) -> Self:
        """Tokenize like `normalised`, but treat each character as a word in scripts written without spaces."""
        return cls.normalised(
            pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
        )

    @classmethod
    def _split(cls, texts: pa.Array, translation_table: bytes) -> Self:
        encoded = encode_utf8(texts)
        data = np.frombuffer(
            b" ".join([b"", *encoded, b" " * 8]).translate(translation_table), np.uint8
        )
        in_word = data != _SPACE_BYTE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        text_starts = counts_to_offsets([len(text) + 1 for text in encoded]) + 1
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Hash each word in full, reading it in 8-byte blocks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_block(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                ^ mix64(remaining, seed)
            )

        lengths = self.ends - self.starts
        word_hashes = hash_block(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        long_word_idx, block_idx = expand_ranges(
            np.ones_like(long_words), (lengths[long_words] - 1) // 8
        )
        word_idx = long_words[long_word_idx]
        np.add.at(
            word_hashes,
            word_idx,
            hash_block(
                self.starts[word_idx] + 8 * block_idx, lengths[word_idx] - 8 * block_idx
            ),
        )
        return word_hashes

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that lies within a single text."""
        return expand_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))[
            1
        ]

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct hashes of each text's `width`-word shingles, and the per-text offsets.

        A text with fewer than `width` words yields a single shingle, and a text without words yields none.
        """
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        text_idx, starts = expand_ranges(self.offsets[:-1], counts)
        shingles = span_hashes(
            self.hashes(),
            starts,
            np.minimum(starts + width, self.offsets[1:][text_idx]),
        )
        shingle_offsets = counts_to_offsets(counts)
        for start, end in pairwise(shingle_offsets.tolist()):
            shingles[start:end].sort()
        distinct_idx = np.flatnonzero(is_run_start(text_idx, shingles))
        return shingles[distinct_idx], np.searchsorted(distinct_idx, shingle_offsets)


def span_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial rolling hash of each word span [`starts`, `ends`), in constant time per span."""
    size = len(word_hashes) + 1
    powers, inverses = (
        np.cumprod(np.full(size, base, np.uint64))
        for base in (GOLDEN_GAMMA, pow(GOLDEN_GAMMA, -1, 2**64))
    )
    prefix_sums = np.zeros(size, np.uint64)
    np.cumsum(word_hashes * powers[:-1], out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def sliding_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute `span_hashes` for every sliding window of `width` words."""
    starts = np.arange(len(word_hashes) - width + 1)
    return span_hashes(word_hashes, starts, starts + width)
