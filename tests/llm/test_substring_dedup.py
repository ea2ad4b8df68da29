"""Tests for substring deduplication against a sequential-scan reference implementation."""

import hashlib

import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.substring_dedup import SubstringDedup
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    replace_random_words,
    generate_words,
    text,
    words_of,
)


def compute_retained_words(
    documents: list[tuple[int, str | None]], window_size: int
) -> dict[int, list[str]]:
    seen, retained = set(), {}
    for doc_id, content in sorted(documents):
        words, removed = words_of(content), set()
        for start in range(len(words) - window_size + 1):
            if (ngram := tuple(words[start : start + window_size])) in seen:
                removed.update(range(start, start + window_size))
            seen.add(ngram)
        retained[doc_id] = [
            word for position, word in enumerate(words) if position not in removed
        ]
    return retained


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"block_bytes": 4000, "counters_per_window": 0.01},
        {"block_bytes": 4000, "fan_out": 5},
    ],
)
def test_matches_reference_regardless_of_sketch_saturation(frame, settings):
    passage = generate_words(0, 60)
    contents = [
        text(generate_words(seed, seed), passage[seed % 45 :], generate_words(-seed, 9))
        for seed in range(1, 90)
    ]
    contents += [text(replace_random_words(passage, seed, 2)) for seed in range(9)] + [
        text(passage * 3),
        "spam " * 30_000,
    ]
    documents = [
        (i * 7919 % 1009 - 500, content)
        for i, content in enumerate(contents + EDGE_CASE_TEXTS)
    ]
    deduplicated_df = SubstringDedup(**settings).remove_repeats(
        frame(TEXT_SCHEMA, documents)
    )

    expected = compute_retained_words(documents, 20)
    word_counts = {doc_id: len(words_of(content)) for doc_id, content in documents}
    rows = values(deduplicated_df, "doc_id", "text", "n_words", "n_removed")
    assert {
        doc_id: words_of(retained_text) for doc_id, retained_text, *_ in rows
    } == expected
    assert all(
        (n_words, n_words - n_removed) == (word_counts[doc_id], len(expected[doc_id]))
        for doc_id, _, n_words, n_removed in rows
    )


def test_preserves_whitespace_and_reports_removed_ranges(frame):
    documents = [
        (1, " a b\tc\n"),
        (2, "x\n\na b c  y\tz a b c"),
        (3, "a b C"),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = SubstringDedup(window=3).remove_repeats(
        frame(TEXT_SCHEMA, documents)
    )
    assert values(deduplicated_df, "text", "removed") == [
        (" a b\tc\n", []),
        ("x\n\ny\tz ", [{"start": 1, "end": 4}, {"start": 6, "end": 9}]),
        ("a b C", []),
        (None, []),
        ("", []),
    ]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(frame):
    schema = "block string, doc_id bigint, n_words string, text string, _0 int"
    rows = [
        ("b", None, "n", "p q r s", 1),
        ("b", 9, "n", "p q r", 2),
        ("b", 9, "n", "p q r", 2),
        (None,) * 5,
    ]
    documents_df = frame(schema, rows)
    dedup = SubstringDedup(window=3)
    assert (
        dedup.remove_repeats(documents_df).columns
        == "block doc_id text _0 n_words n_removed removed".split()
    )
    retained_rows = dedup.keep_first_occurrences(documents_df).collect()
    assert sorted(map(tuple, retained_rows), key=str) == [
        ("b", 9, "n", "p q r", 2),
        ("b", None, "n", "s", 1),
        (None,) * 5,
    ]


def test_handles_empty_input(frame):
    assert SubstringDedup().remove_repeats(frame(TEXT_SCHEMA, [])).collect() == []


def test_query_hashes_retained_words_and_scans_input_once(spark, data_dir, table):
    expected = compute_retained_words(
        [(row["doc_id"], row["text"]) for row in table("documents")], 20
    )
    digests = {
        doc_id: hashlib.sha256(text(words).encode()).hexdigest()
        for doc_id, words in expected.items()
    }
    result_df = queries.substring_dedup(spark, data_dir)
    assert {row.doc_id: row.kept_sha256 for row in result_df.collect()} == digests
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1
