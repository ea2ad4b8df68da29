"""Builders for small test corpora. All texts are synthetic."""

import random
import re

from fleetgauge.llm.frames import WORD_PATTERN

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Edge-case texts that every operator must handle without failing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "1 2 3 ...",
    "\x00 nul\x00",
    "ÄÖ É ß İ 語 😀\u00a0😀",
    "x" * 70_000,
]


def generate_words(
    seed: int, n_words: int, syllables: str = "ba ko ri mun tel so vi dra pe lu"
) -> list[str]:
    """Generate random words of one to four `syllables` each."""
    rng = random.Random(seed)
    parts = syllables.split()
    return ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)]


def text(*parts: list[str]) -> str:
    """Join the words of all `parts` with spaces."""
    return " ".join(word for part in parts for word in part)


def replace_random_words(words: list[str], seed: int, n_edits: int) -> list[str]:
    """Return a copy of `words` with `n_edits` randomly chosen words replaced."""
    edit_indices = random.Random(seed).sample(range(len(words)), n_edits)
    return [
        f"edit{seed % 7}" if index in edit_indices else word
        for index, word in enumerate(words)
    ]


def words_of(content: str | None) -> list[str]:
    """Split `content` into words on ASCII whitespace."""
    return re.findall(WORD_PATTERN, content or "")


def extract_word_shingles(content: str | None, width: int = 5) -> set[tuple[str, ...]]:
    """Return the distinct ASCII-lowercased shingles of `width` words. A shorter non-blank text yields one shingle."""
    words = words_of(content and content.encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }
