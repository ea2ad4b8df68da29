"""Tests for language identification with hyperdimensional profiles."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.language_id import (
    LanguageProfiles,
    _build_letter_vectors,
    sum_profiles_by_group,
)
from tests.builders import values
from tests.llm.corpus import TEXT_SCHEMA, generate_words, text

# Two synthetic languages.
SYLLABLES = {"north": "sk ja fø rn ul vik", "south": "la mi ño re cu ta"}
EXAMPLE_SCHEMA = "text string, lang string"


@pytest.fixture
def model(frame):
    rows = [
        (text(generate_words(seed, 80, syllables)), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(9)
    ]
    edge_cases = [
        (None, "north"),
        ("", "south"),
        ("123", "digits"),
        ("zzz qqq", None),
        rows[0],
    ]
    return LanguageProfiles.fit(frame(EXAMPLE_SCHEMA, rows + edge_cases))


def compute_reference_profile(content: str, dimensions: int) -> np.ndarray:
    def encode_letter(letter: str) -> np.ndarray:
        packed = _build_letter_vectors(
            np.array([0 if letter == " " else ord(letter)]), dimensions
        )[-1]
        return 1 - 2 * np.unpackbits(packed[0]).astype(int)

    normalized = re.sub(r"[\W\d_]+", " ", f" {content.lower()} ")
    counts = Counter(
        normalized[start : start + 3] for start in range(len(normalized) - 2)
    )
    vectors = {
        trigram: np.roll(encode_letter(trigram[0]), 2)
        * np.roll(encode_letter(trigram[1]), 1)
        * encode_letter(trigram[2])
        for trigram in counts
    }
    return sum(
        math.ceil(math.sqrt(count)) * vectors[trigram]
        for trigram, count in counts.items()
    )


def test_profile_is_weighted_sum_of_trigram_vectors():
    profiles = sum_profiles_by_group(
        pa.array(["other", "Banana, É: 12 ana"]), np.arange(2), 320
    )
    assert (profiles[1] == compute_reference_profile("banana é ana", 320)).all()


def test_prototypes_and_cosine_similarities_match_reference(frame):
    rows = [
        (text(generate_words(seed, 9, syllables)), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(4)
    ]
    prototypes = {
        lang: sum(
            compute_reference_profile(row[0], 128) for row in rows if row[1] == lang
        )
        for lang in SYLLABLES
    }
    fitted_model = LanguageProfiles.fit(frame(EXAMPLE_SCHEMA, rows), dimensions=128)
    assert fitted_model.prototypes.tolist() == [
        prototype.tolist() for prototype in prototypes.values()
    ]

    mixed_texts = [
        text(generate_words(seed, 3, " ".join(SYLLABLES.values())))
        for seed in range(20)
    ]
    predictions = values(
        frame(TEXT_SCHEMA, enumerate(mixed_texts)).withColumn(
            "best", fitted_model.predict("text")
        ),
        "best",
    )
    for profile, prediction in zip(
        (compute_reference_profile(content, 128) for content in mixed_texts),
        predictions,
        strict=True,
    ):
        similarities = {
            lang: profile @ prototype / math.hypot(*profile) / math.hypot(*prototype)
            for lang, prototype in prototypes.items()
        }
        assert prediction == {
            "lang": max(similarities, key=similarities.get),
            "score": pytest.approx(max(0, *similarities.values())),
        }


def test_predict_uses_full_text_and_returns_undetermined_without_letters(frame, model):
    mostly_south = text(
        generate_words(50, 3000, SYLLABLES["north"][:5]),
        generate_words(51, 60_000, SYLLABLES["south"]),
    )
    contents = [
        text(generate_words(99, 6, SYLLABLES["north"])).upper(),
        mostly_south,
        None,
        "",
        "12 ... 😀",
        "語",
    ]
    predictions_df = frame(TEXT_SCHEMA, enumerate(contents)).select(
        "doc_id", model.predict("text").alias("best")
    )
    *predictions, unseen_script = values(predictions_df, "best")
    assert [row["lang"] for row in predictions] == [
        "north",
        "south",
        "und",
        "und",
        "und",
    ]
    assert [row["score"] > 0.3 for row in predictions] == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert (
        unseen_script["lang"] in model.languages == ["north", "south"]
        and unseen_script["score"] < 0.1
    )


def test_filter_keeps_known_languages_and_preserves_columns_and_duplicates(
    frame, model
):
    known_row = (None, text(generate_words(7, 30, SYLLABLES["south"])), "mine")
    rows = [
        known_row,
        known_row,
        (2, "это совсем другой язык " * 9, "x"),
        (3, None, "y"),
    ]
    assert values(
        model.keep_recognised(frame("doc_id bigint, text string, score string", rows))
    ) == [known_row, known_row]


def test_ties_resolve_to_first_language_and_max_languages_is_enforced(frame):
    examples_df = frame(EXAMPLE_SCHEMA, [("same words", lang) for lang in "ccbb"])
    with pytest.raises(ValueError, match="more than 1 values"):
        LanguageProfiles.fit(examples_df, max_languages=1)
    tied_model = LanguageProfiles.fit(examples_df, max_languages=2)
    assert tied_model.languages == ["b", "c"]
    assert examples_df.select(tied_model.predict("text")["lang"]).first()[0] == "b"


def test_empty_training_set_predicts_undetermined(frame):
    empty_model = LanguageProfiles.fit(frame(EXAMPLE_SCHEMA, []))
    assert tuple(
        frame(TEXT_SCHEMA, [(1, "words")])
        .select(empty_model.predict("text"))
        .first()[0]
    ) == ("und", 0.0)
    assert empty_model.keep_recognised(frame(TEXT_SCHEMA, [])).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, data_dir, table):
    true_labels = {row["doc_id"]: row["lang"] for row in table("documents")}
    rows = values(queries.language_id(spark, data_dir))
    is_correct = [
        true_labels[doc_id] == lang for doc_id, held_out, lang, _ in rows if held_out
    ]
    assert len(rows) == len(true_labels) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert np.mean(is_correct) > 0.98 and all(0 <= score <= 1 for *_, score in rows)
