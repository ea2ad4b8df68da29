"""Pure-Python reference implementation of interpolated Kneser-Ney smoothing over string tokens."""

import math
from collections import Counter
from itertools import pairwise

from fleetgauge.llm.kneser_ney import FORM_BITS, STEM_BITS

BOUNDARY = ""


def extract_bigrams(content: str) -> list[tuple[str, str]]:
    """Return the word bigrams of `content`, padded with start and end boundary tokens."""
    return list(pairwise([BOUNDARY, *content.split(), BOUNDARY]))


class ReferenceLanguageModels:
    """Bigram language models for two text classes: toxic (label 0) and non-toxic (label 1)."""

    def __init__(
        self,
        texts_by_class: tuple[list[str], list[str]],
        absolute: float,
        overlap: float,
    ):
        self.pairs = [
            Counter(
                bigram for content in texts for bigram in set(extract_bigrams(content))
            )
            for texts in texts_by_class
        ]
        self._scales = [
            counts.total() / min(map(Counter.total, self.pairs))
            for counts in self.pairs
        ]
        self._absolute, self._overlap = absolute, overlap
        self.words = [
            self._passed(self.pairs, label, lambda bigram: bigram[1])
            for label in (0, 1)
        ]
        self.stems = [
            self._passed(self.words, label, lambda word: word[:5]) for label in (0, 1)
        ]
        self._shared_words = self._passed(self.words, 0, str) + self._passed(
            self.words, 1, str
        )
        self._shared_stems = self._passed(self.stems, 0, str) + self._passed(
            self.stems, 1, str
        )

    def probability(self, label: int, previous: str, word: str) -> float:
        """Return P(`word` | `previous`) under the model for class `label`."""
        stem = word[:5]
        shared_stem_prob = (self._shared_stems[stem] + 2**-STEM_BITS) / (
            self._shared_stems.total() + 1
        )
        form_prob = (self._shared_words[word] + 2**-FORM_BITS) / (
            self.stems[0][stem] + self.stems[1][stem] + 1
        )
        stem_prob = self._interpolated(
            self.stems, label, stem, list(self.stems[label]), shared_stem_prob
        )
        word_prob = self._interpolated(
            self.words, label, word, list(self.words[label]), stem_prob * form_prob
        )
        context_bigrams = [
            bigram for bigram in self.pairs[label] if bigram[0] == previous
        ]
        return self._interpolated(
            self.pairs, label, (previous, word), context_bigrams, word_prob
        )

    def log_ratio(self, content: str) -> float:
        """Return the toxic minus the non-toxic log-likelihood, averaged over bigrams."""
        bigrams = extract_bigrams(content)
        toxic_log_prob, non_toxic_log_prob = (
            sum(math.log(self.probability(label, *bigram)) for bigram in bigrams)
            for label in (0, 1)
        )
        return (toxic_log_prob - non_toxic_log_prob) / len(bigrams)

    def _discount(self, counts, label, key) -> float:
        return self._scales[label] * (
            self._absolute
            + self._overlap * counts[1 - label][key] / self._scales[1 - label]
        )

    def _passed(self, counts, label, get_backoff_key) -> Counter:
        backoff_counts = Counter()
        for key, count in counts[label].items():
            backoff_counts[get_backoff_key(key)] += min(
                count, max(self._discount(counts, label, key), 1)
            )
        return backoff_counts

    def _interpolated(self, counts, label, key, context_keys, backoff_prob) -> float:
        if not context_keys:
            return backoff_prob
        backoff_mass = sum(
            min(counts[label][context_key], self._discount(counts, label, context_key))
            for context_key in context_keys
        )
        discounted_count = max(
            counts[label][key] - self._discount(counts, label, key), 0
        )
        return (discounted_count + backoff_mass * backoff_prob) / sum(
            counts[label][context_key] for context_key in context_keys
        )
