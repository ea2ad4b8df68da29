"""Tests that source mixing meets its targets as closely as a full sort by hash."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.mixing import SourceMix, cyclic_weights, named_weights
from tests.builders import values
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of

SOURCE_TEXT_SCHEMA = "doc_id bigint, text string, source string"


def test_excess_budget_is_redistributed_until_no_source_exceeds_capacity(frame):
    sizes = {"B": 10, "a": 60, "z": 830, "é": 0, None: 100}
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    decisions_df = SourceMix.plan(
        frame(SOURCE_TEXT_SCHEMA, rows), cyclic_weights([5, 2, 1])
    ).decisions()
    assert values(decisions_df, "target") == pytest.approx([30, 180, 490, 0, 300])
    assert values(decisions_df, "copies") == [3, 3, 1, 0, 3]


@pytest.mark.parametrize("buckets", [4096, 8])
def test_thresholds_match_full_sort_and_samples_are_nested_across_budgets(
    frame, buckets
):
    rows = [
        (doc_id, "w " * (doc_id % 17), "hot" if doc_id % 3 else f"s{doc_id % 4}")
        for doc_id in range(600)
    ]
    fractions = (0.2, 0.5, 1.0)
    mix = SourceMix.plan(
        frame(SOURCE_TEXT_SCHEMA, rows),
        named_weights({"hot": 2, "s0": 0}, default=1),
        fractions,
        buckets=buckets,
    )
    hash_by_id = dict(values(mix.sized, "doc_id", "draw"))
    previous_copies = Counter()
    for fraction in fractions:
        by_source = defaultdict(list)
        for row in sorted(
            mix.decisions(fraction).collect(), key=lambda row: hash_by_id[row.doc_id]
        ):
            by_source[row.source].append(row)
            assert previous_copies[row.doc_id] <= row.copies <= 3
            previous_copies[row.doc_id] = row.copies
        for source_rows in by_source.values():
            min_error = min(
                abs(n_words - source_rows[0].target)
                for n_words in accumulate(
                    [row.size for row in source_rows] * 3, initial=0
                )
            )
            assert abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            ) == pytest.approx(min_error)
        assert by_source["s0"][0].target == 0


def test_take_replicates_full_rows_including_edge_cases(frame):
    rows = [
        (doc_id, content, "small", "mine", "old")
        for doc_id, content in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        rows[3],
        (None, "no id", "small", "mine", "old"),
        (99, "w " * 500, None, "mine", "old"),
    ]
    documents_df = frame(f"{SOURCE_TEXT_SCHEMA}, origin string, epoch string", rows)
    sampled_df = SourceMix.plan(documents_df, named_weights({"small": 1})).take(
        documents_df
    )
    assert Counter(values(sampled_df)) == Counter(
        (*row[:4], epoch) for row in rows[:-1] for epoch in range(3)
    )


def test_handles_empty_input(frame):
    documents_df = frame(SOURCE_TEXT_SCHEMA, [])
    mix = SourceMix.plan(documents_df, cyclic_weights([1]))
    assert mix.decisions().collect() == mix.take(documents_df).collect() == []


def test_query_allocates_full_word_budget(spark, data_dir, table):
    rows = queries.source_mix(spark, data_dir).collect()
    sampled_word_counts = Counter()
    sizes = {row["doc_id"]: len(words_of(row["text"])) for row in table("documents")}
    assert {row.doc_id: row.size for row in rows} == sizes
    for row in rows:
        sampled_word_counts[row.source, row.target] += row.taken
    assert sum(target for _, target in sampled_word_counts) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert all(
        abs(n_words - target) <= max(row.size for row in rows) / 2
        for (_, target), n_words in sampled_word_counts.items()
    )
