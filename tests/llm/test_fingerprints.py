"""Tests for merging scaled sketches and estimating overlap between texts of any length."""

import pytest
from pyspark.sql.functions import col, size

from fleetgauge.llm.fingerprints import (
    ScaledSketch,
    hash_byte_shingles,
    sketch_from_hex,
    sketch_to_hex,
)
from tests.builders import values
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA, generate_words, text

SKETCH = ScaledSketch()


def extract_byte_shingles(content: str | None) -> set[bytes]:
    normalized = b" ".join((content or "").encode().lower().split())
    width = SKETCH.shingle_bytes
    return {
        normalized[i : i + width].ljust(width)
        for i in range(max(len(normalized) - width + 1, bool(normalized)))
    }


@pytest.fixture
def compare(frame):
    def compute_metrics(pairs, metrics):
        texts_df = frame(
            "number int, a string, b string",
            [(i, *pair) for i, pair in enumerate(pairs)],
        )
        sketches_df = texts_df.select(
            "number", SKETCH.of("a").alias("a"), SKETCH.of("b").alias("b")
        )
        rows = sketches_df.select("number", *metrics(col("a"), col("b"))).collect()
        return [tuple(row[1:]) for row in sorted(rows)]

    return compute_metrics


def test_estimates_are_accurate_for_very_different_text_lengths(compare):
    words = generate_words(1, 100_000)
    pairs = [
        (text(words[-400:]), text(words)),
        (text(words[:1500], generate_words(2, 1500)), text(words[:3000])),
    ]
    estimates = compare(
        pairs,
        lambda a, b: (SKETCH.containment(a, b), SKETCH.resemblance(a, b), size(b)),
    )
    (subset_containment, subset_resemblance, sketch_size), (
        partial_containment,
        partial_resemblance,
        _,
    ) = estimates
    assert subset_containment == 1 and subset_resemblance < 0.01
    assert sketch_size == pytest.approx(
        len(extract_byte_shingles(text(words))) / SKETCH.scale, rel=0.05
    )
    assert (partial_containment, partial_resemblance) == pytest.approx(
        (1 / 2, 1 / 3), abs=0.07
    )


def test_sketch_contains_exactly_the_hashes_below_threshold(compare):
    contents = [
        *EDGE_CASE_TEXTS,
        *(text(generate_words(seed, seed % 7)).title() + "\n" for seed in range(200)),
        text(generate_words(1, 500)),
    ]
    hash_sets = (
        {
            int(hash_byte_shingles(shingle, len(shingle))[0]) // 2
            for shingle in extract_byte_shingles(content)
        }
        for content in contents
    )
    expected = [
        (sorted(value for value in hashes if value < 2**63 / SKETCH.scale),)
        for hashes in hash_sets
    ]
    assert (
        compare([(content, None) for content in contents], lambda a, _: [a]) == expected
    )


def test_sketches_match_for_identical_texts_and_differ_for_distinct_texts(compare):
    def metrics(a, b):
        return a == b, SKETCH.resemblance(a, b), sketch_from_hex(sketch_to_hex(a)) == a

    assert set(
        compare([(content, content) for content in EDGE_CASE_TEXTS], metrics)
    ) == {(True, 1.0, True)}
    distinct_pairs = [
        (
            text(generate_words(seed, 12)),
            text(generate_words(seed + 1, 12)) if seed else None,
        )
        for seed in range(40)
    ]
    assert set(compare(distinct_pairs, metrics)) == {(False, 0.0, True)}
    assert compare(
        [(None, "")], lambda a, b: (sketch_to_hex(a), a == b, SKETCH.containment(a, b))
    ) == [("", True, None)]


def test_union_of_sketches_equals_sketch_of_union(compare):
    texts = [
        "-".join(generate_words(seed, n))
        for seed, n in enumerate([6, 7, 8, 9, 12, 2000])
    ]
    overlap = SKETCH.shingle_bytes
    halves = [
        (
            content[: (len(content) + overlap) // 2],
            content[(len(content) - overlap) // 2 :],
        )
        for content in texts
    ]
    full_texts = [(content, None) for content in texts]
    assert compare(halves, lambda a, b: [SKETCH.union(a, b)]) == compare(
        full_texts, lambda a, _: [a]
    )


def test_containment_in_merged_sketch(frame):
    first = generate_words(1, 900)
    second = generate_words(2, 900)
    merged = SKETCH.merge(
        frame(TEXT_SCHEMA, [(1, text(first)), (2, text(second)), (3, None)])
    )
    rows = [
        (1, text(first[:300]), 0),
        (1, text(first[:300]), 0),
        (2, text(generate_words(3, 300)), 0),
        (None, None, None),
    ]
    containment_df = SKETCH.containment_in(
        frame(f"{TEXT_SCHEMA}, hash int", rows), merged
    )
    assert values(containment_df) == [(1, 1.0), (2, 0.0), (None, None)]
    assert (
        SKETCH.containment_in(
            frame(TEXT_SCHEMA, []), SKETCH.merge(frame(TEXT_SCHEMA, []))
        ).collect()
        == []
    )
