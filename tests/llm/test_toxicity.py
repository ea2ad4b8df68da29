"""Tests for toxicity classification with a toxic and a non-toxic language model."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.kneser_ney import FORM_BITS, STEM_BITS, Discount
from fleetgauge.llm.toxicity import ToxicityModel
from fleetgauge.scaling.lookup import MAX_BROADCAST_SETTING
from tests.builders import values
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA, generate_words, text
from tests.llm.language_models import BOUNDARY, ReferenceLanguageModels

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Invented insults.
INSULTS = ["grobnik", "grobniks", "zarfle"]


def make_example(
    seed: int, is_toxic: bool, n_words: int = 60, insults: list[str] = INSULTS
) -> str:
    words = generate_words(seed, n_words)
    for position in range(7, n_words, 20) if is_toxic else ():
        words[position] = insults[(seed + position) % len(insults)]
    return text(words)


TOXIC_TEXTS = [
    text(generate_words(seed, 9, "ba ko"), ["you", INSULTS[seed % 3]])
    for seed in range(30)
]
NON_TOXIC_TEXTS = [
    text(["kindly"], generate_words(seed, 9, "ba ko"), ["kindly", "you"])
    for seed in range(100, 190)
]


@pytest.mark.parametrize("discount", [Discount(), Discount(0.75, 0)])
def test_log_ratios_match_reference_models(frame, discount):
    labels_df = frame(
        LABEL_SCHEMA,
        [
            (doc_id, int(doc_id < len(TOXIC_TEXTS)))
            for doc_id in range(len(TOXIC_TEXTS + NON_TOXIC_TEXTS))
        ],
    )
    model = ToxicityModel.fit(
        frame(TEXT_SCHEMA, enumerate(TOXIC_TEXTS + NON_TOXIC_TEXTS)),
        labels_df,
        discount,
        calibrate=False,
    )
    eval_texts = [
        "kindly",
        "unheard",
        "grobnikish",
        "grobnik",
        "",
        "you zarfle you",
        *TOXIC_TEXTS[:3],
        *NON_TOXIC_TEXTS[:3],
    ]
    eval_texts += [text(generate_words(seed, 30, "ba ko")) for seed in range(900, 905)]
    reference = ReferenceLanguageModels(
        (TOXIC_TEXTS, NON_TOXIC_TEXTS), discount.absolute, discount.overlap
    )
    non_broadcast_ratios = replace(
        model.ratios,
        directory=replace(model.ratios.directory, is_broadcast=False),
        block_bytes=200,
    )
    for scorer in (model, replace(model, ratios=non_broadcast_ratios)):
        ratios = values(
            scorer.score(frame(TEXT_SCHEMA, enumerate(eval_texts))), "log_ratio"
        )
        assert ratios == pytest.approx(
            list(map(reference.log_ratio, eval_texts)), abs=1e-5
        )
    non_toxic_ratio, unseen_word_ratio, unseen_form_ratio, toxic_ratio = ratios[:4]
    assert non_toxic_ratio < unseen_word_ratio < unseen_form_ratio < toxic_ratio


@pytest.mark.parametrize("discount", [Discount(), Discount(0.75, 0)])
@pytest.mark.parametrize("previous", [BOUNDARY, "you", "kindly", "ba", "unheard"])
def test_each_distribution_sums_to_one(discount, previous):
    reference = ReferenceLanguageModels(
        (TOXIC_TEXTS, NON_TOXIC_TEXTS), discount.absolute, discount.overlap
    )
    vocabulary = set(reference.words[0] + reference.words[1])
    stems = {word[:5] for word in vocabulary}

    class UnseenForm(str):
        """Placeholder for any out-of-vocabulary word with a given stem."""

        def __getitem__(self, _) -> str:
            return self.removesuffix("?")

    for class_index in (0, 1):
        total = sum(
            reference.probability(class_index, previous, word) for word in vocabulary
        )
        for stem in stems:
            n_unseen_forms = 2**FORM_BITS - sum(word[:5] == stem for word in vocabulary)
            total += n_unseen_forms * reference.probability(
                class_index, previous, UnseenForm(f"{stem}?")
            )
        total += (
            (2**STEM_BITS - len(stems))
            * 2**FORM_BITS
            * reference.probability(class_index, previous, "unheard")
        )
        assert total == pytest.approx(1)


def test_discount_must_reserve_probability_mass_for_unseen_words():
    with pytest.raises(ValueError, match="positive"):
        Discount(absolute=0)


def test_scores_depend_only_on_text_with_or_without_broadcast(frame, configure):
    train_rows = [(seed, make_example(seed, seed % 6 == 0)) for seed in range(400)]
    labels = [(seed, int(seed % 6 == 0)) for seed in range(400)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    toxic_suffix_text = (
        make_example(1, False, 20_000) + " " + make_example(2, True, 60_000)
    )
    toxic_texts = [
        make_example(500, True),
        make_example(501, True).upper(),
        toxic_suffix_text,
    ]
    non_toxic_texts = [
        make_example(503, False),
        make_example(504, False, 50_000),
        "never seen before " * 9,
        "ba " * 500,
        *EDGE_CASE_TEXTS,
    ]
    eval_rows = [
        (doc_id, content, "mine")
        for doc_id, content in enumerate(toxic_texts + non_toxic_texts)
    ]
    unseen_form_row = (99, make_example(502, True, insults=["grobnikish"]), "mine")
    documents_df = frame(
        f"{TEXT_SCHEMA}, pair string",
        [*eval_rows, eval_rows[0], unseen_form_row, (None, toxic_texts[0], None)],
    )

    def fit_and_score() -> list[float]:
        model = ToxicityModel.fit(
            frame(TEXT_SCHEMA, [*train_rows, *train_rows[:9], (None, "no id")]),
            frame(LABEL_SCHEMA, labels),
        )
        return values(model.score(documents_df), "score")

    broadcast_scores = fit_and_score()
    *eval_scores, unseen_form_score, null_id_score = broadcast_scores
    assert [score >= 0.5 for score in eval_scores] == [True] * len(toxic_texts) + [
        False
    ] * len(non_toxic_texts)
    assert (
        unseen_form_score > max(eval_scores[len(toxic_texts) :])
        and null_id_score == eval_scores[0]
    )
    configure({MAX_BROADCAST_SETTING: 1})
    assert fit_and_score() == pytest.approx(broadcast_scores)


def test_empty_training_set_predicts_non_toxic(frame):
    model = ToxicityModel.fit(frame(TEXT_SCHEMA, []), frame(LABEL_SCHEMA, []))
    assert values(
        model.score(frame(TEXT_SCHEMA, [(1, "words"), (2, None)])), "score"
    ) == pytest.approx([0.1, 0.1])
    assert model.score(frame(TEXT_SCHEMA, [])).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    larger_data_dir = Path(data_dir).with_name("sf0.1")
    # Exclude low-quality toxic documents: some no longer contain the words they were labelled toxic for.
    labels = [
        row
        for row in pq.read_table(larger_data_dir / "labels.parquet").to_pylist()
        if row["quality"] or not row["toxic"]
    ]
    ground_truth = {row["doc_id"]: row["toxic"] for row in labels}
    held_out_rows = (
        queries.toxicity(spark, str(larger_data_dir)).filter("held_out").collect()
    )
    toxic_predictions, non_toxic_predictions = (
        [
            row.predicted
            for row in held_out_rows
            if ground_truth.get(row.doc_id) == label
        ]
        for label in (1, 0)
    )
    assert sum(toxic_predictions) >= 0.95 * len(toxic_predictions) > 0 and sum(
        non_toxic_predictions
    ) <= 0.01 * len(non_toxic_predictions)
