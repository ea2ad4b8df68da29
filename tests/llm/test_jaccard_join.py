"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.jaccard_join import JaccardJoin
from fleetgauge.llm.prefix_filter import Tile, find_candidate_pairs, find_similar_pairs
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    replace_random_words,
    generate_words,
    extract_word_shingles,
    text,
)


def brute_force_jaccard_join(
    documents: list[tuple[int, str | None]], threshold_pct: int = 75
) -> list[tuple[int, int, int, int]]:
    shingle_sets = {
        doc_id: extract_word_shingles(content) for doc_id, content in documents
    }
    components, n_links = {doc_id: doc_id for doc_id in shingle_sets}, dict.fromkeys(
        shingle_sets, 0
    )
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        overlap = (
            len(left & right)
            if 100 * min(len(left), len(right))
            >= threshold_pct * max(len(left), len(right))
            else 0
        )
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            low, high = sorted((components[a], components[b]))
            if low < high:
                components = {
                    doc_id: low if label == high else label
                    for doc_id, label in components.items()
                }
    return sorted(
        (doc_id, len(shingles), components[doc_id], n_links[doc_id])
        for doc_id, shingles in shingle_sets.items()
    )


def make_overlapping_documents() -> list[tuple[int, str | None]]:
    template = generate_words(1, 90)
    boilerplate = generate_words(2, 40)
    chain = generate_words(3, 400)
    contents = [
        text(replace_random_words(template, seed, seed % 5)) for seed in range(120)
    ]
    contents += [
        text(boilerplate, generate_words(100 + seed, seed % 20)) for seed in range(60)
    ]
    contents += [text(chain[start : start + 74]) for start in range(0, 320, 10)]
    contents += [
        "Two Words",
        "two\twords",
        "TWO WORDS more",
        "É",
        "é",
        text(generate_words(4, 30_000)),
    ] * 2 + EDGE_CASE_TEXTS * 2
    return [(i * 7919 % 1009 - 500, content) for i, content in enumerate(contents)]


def make_near_duplicates(template: list[str], count: int, prefix: str) -> list[str]:
    """Build texts sharing a first word with one neighbour and a last with the other, so their shared shingles differ."""
    return [
        text([f"{prefix}{i // 2}"], template, [f"{prefix}{(i + 1) // 2}"])
        for i in range(count)
    ]


@pytest.mark.parametrize(
    ("percent", "settings"),
    [(75, {}), (75, {"block_bytes": 9000, "sets_per_tile": 8}), (50, {"orders": 5})],
)
def test_components_match_brute_force(frame, percent, settings):
    documents = make_overlapping_documents()
    components_df = JaccardJoin(percent / 100, **settings).components(
        frame(TEXT_SCHEMA, documents)
    )
    assert values(components_df) == brute_force_jaccard_join(documents, percent)


def test_groups_preserve_links_between_large_clusters_and_to_outliers(frame):
    words = generate_words(5, 200)
    cluster_a = make_near_duplicates(words[:100], 60, "a")
    cluster_b = make_near_duplicates(words[20:120], 60, "b")
    # A single link connects the two clusters, and another connects the outlier to a member of cluster B.
    bridge = [text(words[:108]), text(words[12:120])]
    member = text(words[20:140])
    outlier = text(words[44:140])
    documents = make_overlapping_documents() + list(
        enumerate([*cluster_a, *cluster_b, *bridge, member, outlier], 1000)
    )
    expected = [row[:3] for row in brute_force_jaccard_join(documents)]
    assert {component for doc_id, _, component in expected if doc_id >= 1000} == {1000}
    assert (
        values(JaccardJoin(sets_per_tile=4).groups(frame(TEXT_SCHEMA, documents)))
        == expected
    )


def test_tile_comparisons_scale_linearly_with_group_size(frame, monkeypatch):
    original_compare = JaccardJoin._compare
    pair_counts = []

    def spy_compare(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_compare(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_compare", spy_compare)
    groups_df = JaccardJoin(sets_per_tile=16).groups(
        frame(
            TEXT_SCHEMA,
            enumerate(make_near_duplicates(generate_words(1, 60), 1600, "a")),
        )
    )
    assert values(groups_df, "component_id") == [0] * 1600
    assert 90 <= sum(pair_counts) <= 110


def test_only_candidate_documents_are_fully_profiled(frame, monkeypatch):
    original_profiles = JaccardJoin._profiles
    profiled_ids = []

    def spy_profiles(join, texts_df, *args):
        profiled_ids.extend(row.doc_id for row in texts_df.collect())
        return original_profiles(join, texts_df, *args)

    monkeypatch.setattr(JaccardJoin, "_profiles", spy_profiles)
    documents = [(seed, text(generate_words(seed, 400))) for seed in range(40)] + [
        (40, text(replace_random_words(generate_words(7, 400), 1, 9)))
    ]
    assert values(
        JaccardJoin().components(frame(TEXT_SCHEMA, documents))
    ) == brute_force_jaccard_join(documents)
    assert sorted(profiled_ids) == [7, 40]


def test_threshold_is_inclusive_and_identical_shared_shingles_do_not_imply_a_link(
    frame,
):
    words = [f"w{i}" for i in range(10)]
    documents = [
        (doc_id, text(words, list(suffix)))
        for doc_id, suffix in enumerate(["", "ab", "cd", "efg"], 1)
    ]
    components_df = JaccardJoin().components(frame(TEXT_SCHEMA, documents))
    assert values(components_df) == [
        (1, 6, 1, 2),
        (2, 8, 1, 1),
        (3, 8, 1, 1),
        (4, 9, 4, 0),
    ]


def test_additional_orderings_prune_candidates_without_losing_matches():
    rng = np.random.default_rng(0)
    sets = [np.sort(rng.choice(80, 12, replace=False)) for _ in range(100)] * 2
    tile = Tile(
        np.full(200, 12), np.full(200, 12), np.full(200, 4), np.concatenate(sets)
    )
    threshold = Fraction(3, 4)
    n_candidates_1, n_candidates_2, n_candidates_3 = (
        find_candidate_pairs(tile, tile, threshold, n_orderings).sum()
        for n_orderings in (1, 2, 3)
    )
    assert n_candidates_1 > n_candidates_2 > n_candidates_3
    assert (
        find_similar_pairs(tile, tile, threshold, 3).sum()
        == find_similar_pairs(tile, tile, threshold, 0).sum()
        == 200
    )


def test_deduplication_handles_duplicate_rows_null_ids_and_column_name_collisions(
    frame,
):
    first = text(generate_words(1, 50))
    second = text(generate_words(2, 50))
    rows = [
        (5, first, "a"),
        (5, first, "a"),
        (7, first + " more", "b"),
        (None, first, "c"),
        (8, second, None),
    ]
    documents_df = frame(
        "doc_id bigint, text string, component_id string",
        [*rows, (9, None, "d"), (10, None, "e")],
    )
    deduplicated_df = JaccardJoin().keep_one_of_each(documents_df)
    assert values(deduplicated_df, "doc_id", "component_id") == [
        (5, "a"),
        (8, None),
        (9, "d"),
        (10, "e"),
        (None, "c"),
    ]


def test_deduplication_does_not_shuffle_text_when_ids_are_unique(frame, capsys):
    deduplicated_df = JaccardJoin().keep_one_of_each(
        frame(
            TEXT_SCHEMA,
            [(doc_id, text(generate_words(doc_id // 2, 30))) for doc_id in range(6)],
        )
    )
    deduplicated_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert values(deduplicated_df, "doc_id") == [0, 2, 4]


def test_handles_empty_input(frame):
    assert JaccardJoin().components(frame(TEXT_SCHEMA, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir, table):
    expected = brute_force_jaccard_join(
        [(row["doc_id"], row["text"]) for row in table("documents")]
    )
    assert (
        values(
            JaccardJoin().components(queries.read_table(spark, data_dir, "documents"))
        )
        == expected
    )
    assert values(queries.jaccard_join(spark, data_dir)) == [
        row[:3] for row in expected
    ]
