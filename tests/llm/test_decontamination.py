"""Tests that decontamination detects benchmark items at any position, without false positives."""

import re
from collections import Counter

import numpy as np
import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.arrays import mix64
from fleetgauge.llm.bloom import BloomFilter
from fleetgauge.llm.decontamination import Decontaminator
from fleetgauge.llm.simhash import HammingIndex, window_fingerprints
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    replace_random_words,
    generate_words,
    extract_word_shingles,
    text,
)

ITEM_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("widths", [[1, 14, 255], [7, 300, 6000]])
def test_simhash_fingerprint_is_bitwise_majority(widths):
    features = mix64(np.arange(5000))
    bits = features[:, None] >> np.arange(64, dtype=np.uint64) & 1
    for width, fingerprints in zip(
        widths, window_fingerprints(features, widths), strict=True
    ):
        majority_masks = (
            2 * bits[start : start + width].sum(axis=0) > width
            for start in range(5001 - width)
        )
        assert fingerprints.tolist() == [
            sum(1 << int(bit) for bit in np.flatnonzero(mask))
            for mask in majority_masks
        ]


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed_fingerprints = mix64(np.arange(200) % 190)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, index % 14, replace=False))
        for index in range(40_000)
    ]
    query_fingerprints = rng.choice(indexed_fingerprints, len(flip_masks)) ^ np.array(
        flip_masks, np.uint64
    )
    expected = np.argwhere(
        np.bitwise_count(query_fingerprints[:, None] ^ indexed_fingerprints) <= radius
    )
    assert set(
        map(
            tuple,
            HammingIndex(indexed_fingerprints, radius).search(query_fingerprints).T,
        )
    ) == set(map(tuple, expected))


@pytest.mark.parametrize("settings", [{}, {"size_step": 1, "group_words": 400}])
def test_verbatim_items_match_at_any_position_ignoring_case(frame, settings):
    items = [generate_words(length, length) for length in (5, 14, 15, 17, 33, 60, 700)]
    documents, expected = [], []
    for item_id, item in enumerate(items):
        for n_before, n_after in ((0, 0), (0, 9), (31, 0), (9000, 40)):
            reformatted_item = [f"{word.upper()}," for word in item]
            expected.append(
                (len(documents), item_id, n_before, n_before + len(item), 1.0)
            )
            documents.append(
                (
                    len(documents),
                    text(
                        generate_words(-1, n_before),
                        reformatted_item,
                        generate_words(-2, n_after),
                    ),
                )
            )
    matches_df = Decontaminator(**settings).matches(
        frame(TEXT_SCHEMA, documents), frame(ITEM_SCHEMA, enumerate(map(text, items)))
    )
    assert values(matches_df) == expected


def test_similarity_is_exact_and_shared_template_does_not_match(frame):
    item = [f"w{index}" for index in range(84)]
    template = generate_words(1, 60)
    items = [text(item)] + [
        text(template, [f"q{index}{suffix}" for suffix in "abcde"])
        for index in range(30)
    ]
    documents = [
        text(
            generate_words(2, 30),
            item[:40],
            ["changed"],
            item[41:],
            generate_words(3, 30),
        ),
        text(generate_words(4, 30), item[:42], generate_words(5, 60)),
        text(item[:42]),
        text(item[42:]),
        text(item[::-1]),
        text(template, generate_words(6, 30)),
    ]
    matches_df = Decontaminator().matches(
        frame(TEXT_SCHEMA, enumerate(documents)).coalesce(1),
        frame(ITEM_SCHEMA, enumerate(items)),
    )
    assert values(matches_df) == [(0, 0, 30, 114, 75 / 85)]


def test_short_and_unsegmented_items_require_full_match(frame):
    items = [
        "Who wrote Silent Spring?",
        "zyzzyva",
        "1 2 3",
        "中国的首都是哪个城市？",
        "เมืองหลวงของไทย",
        "a b c d e",
    ]
    documents = [
        "so, who wrote silent spring then",
        "ZYZZYVA",
        "0 1 2 3",
        "请问中国的首都是哪个城市呢",
        "ถามเมืองหลวงของไทยคือ",
    ]
    documents += [
        "x a b c d e",
        "who wrote silent",
        "spring 1 2",
        "3 zyzzyvas",
        "中国的首都很大",
        "a b c d",
    ]
    matches_df = Decontaminator().matches(
        frame(TEXT_SCHEMA, enumerate(documents)).coalesce(1),
        frame(ITEM_SCHEMA, enumerate(items)),
    )
    expected_spans = [(1, 5), (0, 1), (1, 4), (2, 12), (3, 18), (1, 6)]
    assert values(matches_df) == [
        (index, index, *span, 1.0) for index, span in enumerate(expected_spans)
    ]


def test_recall_on_edited_items_is_close_to_brute_force(frame):
    lengths = (15, 25, 40, 60, 120)
    items = []
    documents = []
    expected_similarities = {}
    while len(items) < 100 * len(lengths):
        length, seed = lengths[len(items) // 100], len(documents)
        item = [f"{word}{len(items)}" for word in generate_words(seed, length)]
        words = (
            generate_words(-1, 3)
            + replace_random_words(item, seed, 1 + seed % (length // 40 + 1))
            + generate_words(-2, 3)
        )
        item_shingles, window_shingles = extract_word_shingles(text(item)), (
            extract_word_shingles(text(words[start : start + length]))
            for start in range(7)
        )
        similarity = max(
            len(item_shingles & shingles) / len(item_shingles | shingles)
            for shingles in window_shingles
        )
        documents.append(text(words) if similarity >= 0.75 else None)
        if similarity >= 0.75:
            expected_similarities[seed, len(items)] = similarity
            items.append(text(item))
    matches_df = Decontaminator().matches(
        frame(TEXT_SCHEMA, enumerate(documents)), frame(ITEM_SCHEMA, enumerate(items))
    )
    similarities = {
        (doc_id, item_id): similarity
        for doc_id, item_id, _, _, similarity in values(matches_df)
    }
    recall = Counter(lengths[item_id // 100] for _, item_id in similarities)
    assert similarities.items() <= expected_similarities.items() and all(
        recall[length] >= 90 for length in lengths
    ), recall


def test_multiple_item_groups_scan_corpus_once_and_return_same_matches(spark, frame):
    items = [
        [f"{word}{length}" for word in generate_words(length, length)]
        for length in (1, 3, 5, 20, 60, 90, 120)
    ]
    item_variants = [
        *items,
        *(replace_random_words(item, 1, 1) for item in items),
        *(item[: len(item) // 2] for item in items),
    ]
    texts = [
        text(generate_words(-1, 20), words, generate_words(-2, 20))
        for words in item_variants
    ] + EDGE_CASE_TEXTS
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    documents_df = frame(TEXT_SCHEMA, enumerate(texts))
    benchmark_df = frame(ITEM_SCHEMA, enumerate(map(text, items)))
    grouped_matches = values(
        Decontaminator(group_words=80).matches(
            documents_df.mapInArrow(count_rows, TEXT_SCHEMA), benchmark_df
        )
    )
    assert rows_read.value == len(texts)
    assert grouped_matches == values(
        Decontaminator().matches(documents_df, benchmark_df)
    ) and len(grouped_matches) > len(items)


@pytest.mark.parametrize(
    ("max_bytes", "most_strangers"), [(2**20, 2), (2000, 100), (8, 50_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    frame, max_bytes, most_strangers
):
    hashes = mix64(np.arange(51_000))
    keys = [(key,) for key in [*hashes[:1000].view(np.int64).tolist(), None]]
    bloom = BloomFilter.of(frame("hash bigint", keys), max_bytes)
    positive_indices = bloom.admitted(hashes).tolist()
    assert (
        positive_indices[:1000] == list(range(1000))
        and len(positive_indices) <= 1000 + most_strangers
    )
    assert bloom.bits.nbytes <= max_bytes


def test_handles_edge_case_rows_in_documents_and_benchmark(frame):
    item = text(generate_words(1, 20))
    items_without_words = [(None, content) for content in (*EDGE_CASE_TEXTS[:3], "?")]
    benchmark_df = frame(
        ITEM_SCHEMA, [(8, item), (3, item), (3, item), *items_without_words]
    )
    clean_rows = [
        (doc_id, content, "mine") for doc_id, content in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, "no id", None)]
    documents_df = frame(
        f"{TEXT_SCHEMA}, item_id string",
        [*clean_rows, (50, item, "x"), (50, item, "x"), (None, item, "x")],
    )
    assert values(Decontaminator().keep_clean(documents_df, benchmark_df)) == clean_rows
    flagged_df = (
        Decontaminator()
        .flag(documents_df, benchmark_df)
        .select("n_items", "item_id", "similarity")
    )
    assert values(flagged_df) == [(0, None, 0.0)] * len(clean_rows) + [(2, 3, 1.0)] * 3


def test_handles_empty_tables(frame):
    rows = [(1, text(generate_words(1, 20)))]
    assert (
        values(
            Decontaminator().keep_clean(
                frame(TEXT_SCHEMA, rows), frame(ITEM_SCHEMA, [])
            )
        )
        == rows
    )
    assert (
        Decontaminator()
        .flag(frame(TEXT_SCHEMA, []), frame(ITEM_SCHEMA, rows))
        .collect()
        == []
    )


def test_query_matches_naive_substring_search(spark, data_dir, table):
    def normalize(content: str) -> str:
        return text([""], re.findall(r"[^\W_]+", content.lower()), [""])

    items = [normalize(row["text"]) for row in table("benchmark")]
    documents = {row["doc_id"]: normalize(row["text"]) for row in table("documents")}
    exact_match_ids = {
        doc_id
        for doc_id, content in documents.items()
        if any(item in content for item in items)
    }
    rows = queries.decontamination(spark, data_dir).collect()
    assert len(rows) == len(documents) and exact_match_ids
    assert {row.doc_id for row in rows if row.similarity == 1} == exact_match_ids
    assert all(row.contaminated == (row.similarity >= 0.75) for row in rows)
