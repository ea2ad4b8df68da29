"""Selects a small set of n-gram fingerprints covering all windows of a text (Schleimer et al., "Winnowing", 2003).

A window's anchor is its word n-gram with the minimum hash. Identical windows have identical anchors, so an anchor
occurs at least as often as each of its windows. Adjacent windows usually share an anchor, so there are far fewer
anchors than windows.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from fleetgauge.llm.arrays import mix64
from fleetgauge.llm.words import TokenizedTexts, sliding_hashes

_MAX_HASH = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class AnchoredWindows:
    """Sliding windows over `words`, with their start `positions` and the per-word `hashes`.

    `runs` holds the hash of the n-gram starting at each word. A window contains `n_runs` n-grams, and `anchors` holds
    the indices of all n-grams that have the minimum hash in at least one window.
    """

    words: TokenizedTexts
    hashes: np.ndarray
    positions: np.ndarray
    runs: np.ndarray
    n_runs: int
    anchors: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, window_size: int, anchor_words: int) -> Self:
        """Compute the windows and their anchors. A window of at most `anchor_words` words is its own anchor."""
        ngram_size = min(anchor_words, window_size)
        hashes = words.hashes()
        positions = words.windows(window_size)
        ngrams_per_window = window_size - ngram_size + 1
        ngram_hashes = sliding_hashes(hashes, ngram_size)
        min_hashes = np.zeros(len(ngram_hashes) + ngrams_per_window - 1, np.uint64)
        min_hashes[positions + (ngrams_per_window - 1)] = _sliding_extreme(
            np.minimum, ngram_hashes, ngrams_per_window
        )[positions]
        anchors = np.flatnonzero(
            ngram_hashes == _sliding_extreme(np.maximum, min_hashes, ngrams_per_window)
        )
        return cls(words, hashes, positions, ngram_hashes, ngrams_per_window, anchors)

    def keys(self) -> np.ndarray:
        """Return a uniformly distributed hash of each anchor."""
        return mix64(self.runs[self.anchors])

    def anchored_at(self, anchor_mask: np.ndarray) -> np.ndarray:
        """Return the start positions of the windows whose anchor is selected by `anchor_mask`."""
        masked_hashes = np.full(len(self.runs), _MAX_HASH)
        indices = self.anchors[anchor_mask]
        masked_hashes[indices] = self.runs[indices]
        is_match = _sliding_extreme(
            np.minimum, masked_hashes, self.n_runs
        ) == _sliding_extreme(np.minimum, self.runs, self.n_runs)
        return self.positions[is_match[self.positions]]


def _sliding_extreme(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the rolling minimum or maximum, as given by `ufunc`, over `window_size` consecutive values."""
    span = 1
    while step := min(span, window_size - span):
        values = ufunc(values[:-step], values[step:])
        span = span + step
    return values
