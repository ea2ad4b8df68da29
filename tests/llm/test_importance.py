"""Tests for importance weighting and sampling against a per-feature reference implementation."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import queries
from fleetgauge.llm.bit_planes import SignedBitPlanes, iter_count_planes
from fleetgauge.llm.importance import SamplingConfig, HashedNgrams, ImportanceModel
from fleetgauge.llm.numbering import with_positions
from fleetgauge.scaling.scratch import Workspace
from tests.builders import values
from tests.comparison import assert_tables_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA, generate_words, text
from tests.llm.statements import run_reference_query

ON_TOPIC = "zu qua wex yor fi"


def compute_reference_ranks(
    rows: list[tuple],
    target_texts: list[str | None],
    features: HashedNgrams,
    config: SamplingConfig,
) -> Counter:
    def tokenize(content: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (content or "").encode().lower().decode(),
        )

    def hash_ngrams(content: str | None) -> list[int]:
        tokens = tokenize(content)
        sizes = range(1, features.max_words + 1)
        ngrams = (
            " ".join(tokens[start : start + size])
            for size in sizes
            for start in range(len(tokens) - size + 1)
        )
        return [zlib.crc32(ngram.encode()) % features.buckets for ngram in ngrams]

    raw_counts = Counter(bucket for row in rows for bucket in hash_ngrams(row[1]))
    target_counts = Counter(
        bucket for content in target_texts for bucket in hash_ngrams(content)
    )
    n_raw = raw_counts.total() + features.buckets
    n_target = target_counts.total() + features.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * n_raw / ((raw_counts[b] + 1) * n_target)
            )
        )
        for b in raw_counts
    }
    scored = []
    for doc_id, content, *_ in rows:
        buckets = hash_ngrams(content)
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        uniform = (
            int(hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()[:8], 16)
            + 0.5
        ) / 2**32
        score = (
            None
            if doc_id is None
            else weight + math.floor(-1000 * math.log(-math.log(uniform)))
        )
        scored.append(
            [doc_id, len(tokenize(content)), len(buckets), weight, score, None]
        )
    eligible = [
        row for row in scored if row[1] >= config.min_words and row[4] is not None
    ]
    eligible.sort(key=lambda row: (-row[4], row[0]))
    for rank, row in enumerate(
        eligible[: round(100 * config.share) * len(eligible) // 100], 1
    ):
        row[5] = rank
    return Counter(map(tuple, scored))


@settings(deadline=None)
@given(
    st.lists(st.integers(-40_000, 40_000), min_size=1, max_size=200),
    st.integers(0, 3000),
    st.integers(0, 99),
)
def test_bit_plane_dot_product_is_exact(weights, n_features, seed):
    rng, weights = np.random.default_rng(seed), np.array(weights)
    row_ids = rng.integers(5, size=n_features)
    feature_ids = rng.zipf(1.5, n_features) % len(weights)
    expected = [weights[feature_ids[row_ids == row_id]].sum() for row_id in range(6)]
    assert (
        SignedBitPlanes.of(weights).dot_counts(row_ids, feature_ids, 6).tolist()
        == expected
    )


def test_each_plane_holds_one_bit_of_every_count():
    planes = iter_count_planes(
        np.array([0] * 5 + [2] * 4), np.array([3] * 5 + [64] * 4), width=2
    )
    assert [(rows.tolist(), bits.tolist()) for rows, bits in planes] == [
        ([0], [[8, 0]]),
        ([], []),
        ([0, 2], [[8, 0], [0, 1]]),
    ]


@pytest.mark.parametrize(
    ("features", "draw"),
    [
        (HashedNgrams(), SamplingConfig()),
        (HashedNgrams(97, 3), SamplingConfig(0.57, 1, 7)),
    ],
)
def test_weights_and_ranks_match_reference_on_edge_cases(frame, features, draw):
    contents = [text(generate_words(seed, 15 + seed % 9)) for seed in range(90)]
    contents += [
        *EDGE_CASE_TEXTS,
        "Snake_case @Home [x]`y{z} KK",
        "é" * 16 + " " + "é" * 17,
        text(generate_words(1, 120_000)),
    ]
    rows = [(i - 3, content, "mine") for i, content in enumerate(contents)]
    rows += [rows[8]] * 40 + [(None, contents[7], None), (4, contents[6], None)]
    target_texts = [text(generate_words(seed, 30, "ba ko zu")) for seed in range(9)] + [
        None,
        "",
    ]
    documents_df = frame(f"{TEXT_SCHEMA}, weight string", rows)
    model = ImportanceModel.fit(
        documents_df, frame("text string", zip(target_texts)), features
    )
    assert Counter(values(model.rank(documents_df, draw))) == compute_reference_ranks(
        rows, target_texts, features, draw
    )


def test_resample_favours_target_distribution_and_preserves_columns(frame):
    rows = [
        (
            n,
            text(generate_words(n, 50) if n % 5 else generate_words(n, 50, ON_TOPIC)),
            "mine",
        )
        for n in range(500)
    ]
    documents_df = frame(f"{TEXT_SCHEMA}, rank string", rows)
    model = ImportanceModel.fit(
        documents_df,
        frame("text string", [(text(generate_words(-1, 90_000, ON_TOPIC)),)]),
    )
    sample, other_sample = (
        values(model.resample(documents_df, SamplingConfig(seed=seed)))
        for seed in (1, 2)
    )
    assert (
        len(sample) == len(other_sample) == 50
        and sample != other_sample
        and set(sample) < set(rows)
    )
    assert sum(doc_id % 5 == 0 for doc_id, _, _ in sample) >= 40


def test_score_ties_are_broken_by_lowest_id(spark):
    weighted_df = (
        spark.range(10)
        .selectExpr("id AS doc_id", "20 AS n_words")
        .withColumn("weight", -SamplingConfig().noise())
    )
    assert (
        values(SamplingConfig(0.3).ranked(weighted_df), "score", "rank")
        == [(0, 1), (0, 2), (0, 3)] + [(0, None)] * 7
    )


def test_positions_are_exact_when_groups_and_ties_span_range_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(900).selectExpr(
        "IF(id < 600, NULL, id % 3) AS key", "IF(id < 300, 0, id) AS value"
    )
    with Workspace() as workspace:
        numbered_rows = values(
            with_positions(workspace.store(df), ["key"], ["value"], workspace)
        )
    for key, size in [(None, 600), (0, 100), (1, 100), (2, 100)]:
        group_rows = sorted(
            (position, value, n)
            for group, value, position, n in numbered_rows
            if group == key
        )
        assert group_rows == [
            (position, value, size)
            for position, value in enumerate(sorted(row[1] for row in group_rows))
        ]


def test_handles_empty_input(frame):
    empty_df = frame(TEXT_SCHEMA, [])
    single_row_df = frame(TEXT_SCHEMA, [(1, "word")])
    assert ImportanceModel.fit(empty_df, single_row_df).rank(empty_df).collect() == []
    assert values(ImportanceModel.fit(empty_df, empty_df).weigh(single_row_df)) == [
        (1, 1, 1, 0)
    ]


def test_query_matches_reference_sql(spark, data_dir):
    assert_tables_equal(
        queries.importance_resampling(spark, data_dir),
        run_reference_query("importance_ranks", data_dir),
    )
