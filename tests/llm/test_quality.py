"""Tests for co-training the quality classifier on its content and metadata views."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.calibration import PlattScaler, LogisticModel
from fleetgauge.llm.frames import bounded_sample
from fleetgauge.llm.quality import QualityModel, extract_features
from fleetgauge.llm.sparse import SparseLogisticModel, SparseRows
from fleetgauge.llm.words import TokenizedTexts
from tests.builders import values
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, text, words_of

PAGE_SCHEMA = "doc_id bigint, text string, source string, lang string"
LABEL_SCHEMA = "doc_id bigint, quality int"


def test_content_view_learns_unlabelled_vocabulary_from_metadata_view(frame):
    def make_page(doc_id: int) -> tuple:
        is_good, is_unlabelled = doc_id % 2, doc_id >= 200
        syllables = [["spam", "ba ko"], ["junk", "ri mu"]][is_unlabelled][is_good]
        content = text(generate_words(doc_id, 40, syllables))
        return (
            doc_id,
            content if is_good else content.upper(),
            "library" if is_good else "farm",
            "xx",
        )

    features_df = extract_features(frame(PAGE_SCHEMA, map(make_page, range(400))))
    labels_df = frame(LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(200)])

    def compute_margin(rounds: int) -> float:
        scores = values(
            QualityModel.co_train(features_df, labels_df, rounds).score(features_df),
            "content_score",
        )
        return min(scores[201::2]) - max(scores[200::2])

    assert compute_margin(0) < 0.5 and compute_margin(2) > 0.8


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 1), (3, 1)], [(0, 0), (0, 1), (3, 1), (4, None), (None, 0), (77, 1)]],
)
def test_scores_are_valid_probabilities_for_edge_case_rows_and_labels(frame, labels):
    rows = [
        (doc_id, content, None, "xx", "mine")
        for doc_id, content in enumerate(EDGE_CASE_TEXTS)
    ]
    features_df = extract_features(
        frame(f"{PAGE_SCHEMA}, values string", [*rows, rows[3], (None,) * 5])
    )
    scores = values(
        QualityModel.co_train(features_df, frame(LABEL_SCHEMA, labels), rounds=1).score(
            features_df
        ),
        "score",
    )
    assert len(scores) == len(rows) + 2 and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[3] == scores[4]
    assert labels or set(scores) == {0.5}


@pytest.mark.parametrize("word_buckets", [7, 2**18])
def test_content_features_match_reference_hashed_word_counts(frame, word_buckets):
    contents = [
        text(generate_words(seed, 9 * seed)).title() for seed in range(12)
    ] + EDGE_CASE_TEXTS
    pages_df = frame(
        PAGE_SCHEMA,
        [(doc_id, content, "web", "xx") for doc_id, content in enumerate(contents)],
    )
    view = SparseRows.read(
        extract_features(pages_df, word_buckets=word_buckets)
        .orderBy("doc_id")
        .toArrow()["content"]
    )
    for doc_id, content in enumerate(contents):
        words = words_of(content)
        counts = Counter(
            int(TokenizedTexts.lower_cased(pa.array([word])).hashes()[0]) % word_buckets
            for word in words
        )
        expected = {
            bucket: math.sqrt(count / len(words)) for bucket, count in counts.items()
        }
        expected[word_buckets] = len(counts) / max(len(words), 1)
        mask = view.rows == doc_id
        assert dict(
            zip(view.columns[mask].tolist(), view.values[mask], strict=True)
        ) == pytest.approx(expected, rel=1e-3)


def test_sparse_fit_matches_dense_fit():
    rng = np.random.default_rng(1)
    features = (
        rng.random((300, 80)) * (rng.random((300, 80)) < 0.1) * (np.arange(80) % 9 > 0)
    )
    labels = features @ rng.normal(size=80) + rng.normal(size=300) > 0
    sample_weights = rng.random(300)
    dense_model = LogisticModel.fit(features, labels, sample_weights, 0.02)
    sparse_model = SparseLogisticModel.fit(
        SparseRows.of(features), labels, sample_weights, 0.02
    )
    with_unseen_features = SparseRows.of(np.column_stack([features, np.ones((300, 5))]))
    assert sparse_model.log_odds(with_unseen_features) == pytest.approx(
        dense_model.log_odds(features), abs=0.03
    )


def test_co_training_matches_dense_reference(frame):
    def make_page(doc_id: int) -> tuple:
        is_good = doc_id % 2
        flip_source = doc_id % 11 == 0
        content = text(generate_words(doc_id, 12, ["spam ko", "ba ko"][is_good]))
        return doc_id, content, ["farm", "library"][is_good ^ flip_source], "xx"

    features_df = extract_features(
        frame(PAGE_SCHEMA, map(make_page, range(300))), word_buckets=99
    )
    labels_df = frame(LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(160)])
    scores = (
        QualityModel.co_train(features_df, labels_df, rounds=2)
        .score(features_df)
        .orderBy("doc_id")
        .toArrow()["score"]
    )

    rows = (
        features_df.selectExpr("*", "xxhash64(0, doc_id, content, metadata) AS draw")
        .orderBy("doc_id")
        .toArrow()
    )
    views = np.zeros((2, 300, 100))
    for dense, sparse in zip(
        views, map(SparseRows.read, (rows["content"], rows["metadata"])), strict=True
    ):
        dense[sparse.rows, sparse.columns] = sparse.values
    true_labels = np.arange(300) % 2 == 1
    is_held_out = rows["draw"].to_numpy()[:160] % 4 == 0
    train_examples = [(row, true_labels[row]) for row in np.flatnonzero(~is_held_out)]
    held_out_ids = np.flatnonzero(is_held_out)

    def calibrate(logits: np.ndarray) -> np.ndarray:
        return PlattScaler.fit(
            logits[held_out_ids], true_labels[held_out_ids], np.ones(len(held_out_ids))
        ).log_odds(logits)

    def fit_and_score(
        view: np.ndarray, pseudo_labels: list[tuple[int, bool]]
    ) -> np.ndarray:
        train_ids, train_labels = map(
            np.array, zip(*train_examples, *pseudo_labels, strict=True)
        )
        sample_weights = np.array(
            [1] * len(train_examples)
            + [min(1, len(train_examples) / len(pseudo_labels)) for _ in pseudo_labels]
        )
        return calibrate(
            LogisticModel.fit(
                view[train_ids], train_labels, sample_weights, 0.02
            ).log_odds(view)
        )

    pseudo_labels_by_view = [[], []]
    for _ in range(3):
        log_odds = list(map(fit_and_score, views, pseudo_labels_by_view))
        for teacher_logits, student_labels in zip(
            log_odds, reversed(pseudo_labels_by_view), strict=True
        ):
            student_labels += [
                (row, teacher_logits[row] > 0)
                for row in range(160, 300)
                if abs(teacher_logits[row]) >= math.log(9)
            ]
    assert any(pseudo_labels_by_view)
    assert scores.to_numpy() == pytest.approx(
        1 / (1 + np.exp(-calibrate(sum(log_odds)))), abs=0.01
    )


def test_scores_each_unlabelled_document_once_per_round(spark, frame, monkeypatch):
    n_scored = spark.sparkContext.accumulator(0)
    original_judge = QualityModel._judge

    def count_rows(batches):
        for batch in batches:
            n_scored.add(len(batch))
            yield batch

    def spy_judge(model, features_df, key):
        return original_judge(
            model, features_df.mapInArrow(count_rows, features_df.schema), key
        )

    monkeypatch.setattr(QualityModel, "_judge", spy_judge)
    pages = [
        (
            doc_id,
            text(generate_words(doc_id, 12, ["spam", "ba ko"][doc_id % 2])),
            "web",
            "xx",
        )
        for doc_id in range(150)
    ]
    labels_df = frame(LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(100)])
    QualityModel.co_train(
        extract_features(frame(PAGE_SCHEMA, pages)),
        labels_df,
        rounds=2,
        exchanged_per_round=10,
    )
    assert n_scored.value == 2 * 50


def test_handles_empty_input(frame):
    features_df = extract_features(frame(PAGE_SCHEMA, []))
    assert (
        QualityModel.co_train(features_df, frame(LABEL_SCHEMA, [(1, 1)]), rounds=1)
        .score(features_df)
        .collect()
        == []
    )


def test_bounded_sample_keeps_lowest_hashes(spark):
    df = spark.range(5000).selectExpr("xxhash64(id) AS draw")
    assert values(bounded_sample(df, 50, "draw")) == values(df)[:50]


def test_query_is_accurate_on_held_out_documents(spark, data_dir, table):
    true_labels = {row["doc_id"]: row["quality"] for row in table("labels")}
    predictions_df = queries.quality_classifier(spark, data_dir)
    held_out_rows = [
        row
        for row in predictions_df.collect()
        if row.held_out and row.doc_id in true_labels
    ]
    assert predictions_df.count() == len(table("documents"))
    assert (
        sum(row.predicted == true_labels[row.doc_id] for row in held_out_rows)
        >= 0.95 * len(held_out_rows)
        > 0
    )
