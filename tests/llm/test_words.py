"""Tests comparing vectorized tokenization, hashing and sketches with pure Python references."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from fleetgauge.llm.arrays import mix64
from fleetgauge.llm.blocks import BlockedRows
from fleetgauge.llm.calibration import PlattScaler, probability
from fleetgauge.llm.count_min import CountMinSketch
from fleetgauge.llm.kernels import iter_chunks
from fleetgauge.llm.words import TokenizedTexts
from tests.llm.corpus import (
    TEXT_SCHEMA,
    generate_words,
    extract_word_shingles,
    text,
    words_of,
)

texts = st.lists(
    st.none() | st.text("aAbÉ\x00 \t\n\x1c\u00a0", max_size=60), max_size=6
)


@given(texts)
def test_hashes_match_if_and_only_if_words_match(contents):
    words = TokenizedTexts.verbatim(pa.array(contents, pa.string()))
    expected = [word for content in contents for word in words_of(content)]
    assert words.counts.tolist() == [len(words_of(content)) for content in contents]
    pairs = set(zip(expected, words.hashes().tolist(), strict=True))
    assert len(pairs) == len(set(expected)) == len(set(words.hashes().tolist()))


@given(texts)
def test_shingle_set_and_union_sizes_match_reference(contents):
    shingles, offsets = TokenizedTexts.lower_cased(
        pa.array(contents, pa.string())
    ).shingle_sets(3)
    expected = [extract_word_shingles(content, 3) for content in contents]
    assert np.diff(offsets).tolist() == [len(shingle_set) for shingle_set in expected]
    assert len(set(shingles.tolist())) == len(set().union(*expected))


def test_normalization_ignores_unicode_case_and_punctuation():
    words = TokenizedTexts.normalised(
        pa.array(["“ÉCOLE”—d'été, 2024!", "école d été 2024"])
    )
    assert words.counts.tolist() == [4, 4]
    assert words.hashes()[:4].tolist() == words.hashes()[4:].tolist()


def test_chunks_cover_all_texts_without_splitting_any():
    chunks = list(
        iter_chunks(pa.array(["a", None, "b" * 2**20, "c", "d", "e"]), max_rows=2)
    )
    assert chunks == [slice(0, 2), slice(2, 3), slice(3, 5), slice(5, 6)]


def test_undersized_sketch_overestimates_consistently_across_blocks(frame):
    contents = [text(generate_words(seed, 300)) for seed in range(30)]
    blocks = BlockedRows.deal(frame(TEXT_SCHEMA, enumerate(contents)), block_bytes=5000)
    sketch = CountMinSketch(blocks.count, ceiling=1000, depth=2, counters_per_key=0.5)

    def hash_words(block):
        return mix64(TokenizedTexts.verbatim(block["text"]).hashes())

    def estimate_counts(block, responses):
        return hash_words(block).view(np.int64), sketch.estimates(
            hash_words(block), responses
        ).astype(np.int64)

    rows = blocks.apply(
        estimate_counts, "key bigint, estimate bigint", sketch.count(blocks, hash_words)
    ).collect()
    exact_counts = Counter(key for key, _ in rows)
    estimates = dict(rows)
    assert len(rows) == 9000 and len(set(rows)) == len(exact_counts)
    assert all(estimates[key] >= count for key, count in exact_counts.items())
    assert (
        any(estimates[key] > count for key, count in exact_counts.items())
        and 1 in estimates.values()
    )


def test_calibrated_threshold_separates_classes_despite_outliers():
    scores = np.concatenate(
        [np.linspace(-0.03, -0.01, 900), np.linspace(0.05, 0.1, 90), np.full(10, 30.0)]
    )
    labels = scores > 0
    scaler = PlattScaler.fit(scores, labels, np.ones(1000))
    assert ((probability(scaler.log_odds(scores)) >= 0.5) == labels).all()


def test_calibration_preserves_score_order_with_single_class():
    scaler = PlattScaler.fit(np.arange(8.0), np.zeros(8, bool), np.ones(8))
    assert scaler.slope == 1 and np.isclose(probability(scaler.intercept), 0.1)
