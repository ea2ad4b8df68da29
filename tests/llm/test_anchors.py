"""Tests that anchors detect every duplicate window while being far fewer than the windows."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetgauge.llm.anchors import AnchoredWindows
from fleetgauge.llm.words import TokenizedTexts
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, text, words_of


def build_anchored_windows(texts: list[str | None], window: int) -> AnchoredWindows:
    return AnchoredWindows.of(
        TokenizedTexts.verbatim(pa.array(texts, pa.string())), window, anchor_words=12
    )


def find_duplicate_candidates(windows: AnchoredWindows) -> set[int]:
    _, key_indices, counts = np.unique(
        windows.keys(), return_inverse=True, return_counts=True
    )
    return set(windows.anchored_at(counts[key_indices] > 1).tolist())


@pytest.mark.parametrize("window", [1, 3, 12, 13, 20, 50])
def test_every_duplicate_window_has_duplicate_anchor(window):
    texts = [
        text(
            generate_words(seed, seed),
            generate_words(seed // 2 + 100, window),
            generate_words(seed + 200, 9),
        )
        for seed in range(60)
    ]
    texts += ["spam " * (window + 1), "to fro " * (window // 2 + 2), *EDGE_CASE_TEXTS]
    ngrams = [
        tuple(words[n : n + window])
        for words in map(words_of, texts)
        for n in range(len(words) - window + 1)
    ]
    windows = build_anchored_windows(texts, window)
    counts = Counter(ngrams)
    duplicate_positions = {
        position
        for position, ngram in zip(windows.positions.tolist(), ngrams, strict=True)
        if counts[ngram] > 1
    }
    assert len(
        duplicate_positions
    ) >= 60 and duplicate_positions <= find_duplicate_candidates(windows)


def test_text_without_duplicates_has_few_anchors_and_no_candidates():
    windows = build_anchored_windows([text(generate_words(1, 5000))], 20)
    assert len(windows.anchors) < len(
        windows.positions
    ) / 4 and not find_duplicate_candidates(windows)


def test_texts_with_at_most_one_window_have_no_candidates():
    assert not any(
        find_duplicate_candidates(
            build_anchored_windows([text(generate_words(1, n_words)), None], 20)
        )
        for n_words in range(21)
    )
