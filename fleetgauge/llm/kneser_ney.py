"""Two bigram language models, one per text class, with interpolated Kneser-Ney smoothing.

Bigrams are counted separately for each class. As in Kneser and Ney (1995), every count is discounted and the freed
probability mass goes to a lower order. The lower order uses continuation counts, the amounts discounted from the
order above: with a discount of at most 1, the number of distinct words that precede a word. The backoff chain is

    class bigrams -> class unigrams -> class stems -> shared unigrams -> uniform distribution

where the shared counts pool the amounts discounted from both classes. An n-gram that is distinctive of neither class
is therefore equally likely in both, and an unseen form of a known word backs off to its stem.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    log,
    rint,
    shiftright,
    shiftrightunsigned,
    try_divide,
    zeroifnull,
)

from fleetgauge.llm.words import TokenizedTexts
from fleetgauge.scaling.lookup import lookup
from fleetgauge.scaling.scratch import Workspace

CLASSES = ("toxic", "ordinary")
# Log ratios are summed as fixed-point integers, so the result does not depend on summation order.
UNITS_PER_NAT = 10**6
# A word ID has 32 bits. The low 12 distinguish words with the same stem (the first five bytes).
STEM_BITS, FORM_BITS = 20, 12

_STEM_BYTES = 5
_LOW_32_MASK = 2**32 - 1
# Word IDs 1 to 3 are reserved. In a bigram's first-word position, they tag the lower-order keys.
_CONTEXT, _WORD, _STEM = 1 << 32, 2 << 32, 3 << 32


def encode_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return bigrams as packed (previous, current) word IDs, and their offsets. ID 0 marks a text's start and end."""
    words = TokenizedTexts.normalised(texts)
    stems = replace(words, ends=np.minimum(words.ends, words.starts + _STEM_BYTES))
    word_ids = (
        np.maximum(stems.hashes() >> 64 - STEM_BITS, 1) << FORM_BITS
        | words.hashes() & 2**FORM_BITS - 1
    )
    padded_ids = np.insert(word_ids, words.offsets, 0)
    return (padded_ids[:-1] << 32 | padded_ids[1:]).view(
        np.int64
    ), words.offsets + np.arange(len(words.offsets))


def get_backoff_keys(bigrams: np.ndarray) -> list[np.ndarray]:
    """Return the bigram, context, word and stem keys used to look up the log ratios of `bigrams`."""
    word_ids = bigrams & _LOW_32_MASK
    return [
        bigrams,
        _CONTEXT | bigrams >> 32 & _LOW_32_MASK,
        _WORD | word_ids,
        _STEM | word_ids >> FORM_BITS,
    ]


def lookup_bigram_log_ratios(
    bigrams: np.ndarray,
    get_ratios: Callable[[np.ndarray, np.ndarray | int], np.ndarray],
    default_ratio: int,
) -> np.ndarray:
    """Look up log ratios with `get_ratios(keys, defaults)`, falling back to the default from `estimate_log_ratios`."""
    bigram_keys, context_keys, word_keys, stem_keys = get_backoff_keys(bigrams)
    return get_ratios(
        bigram_keys,
        get_ratios(context_keys, 0)
        + get_ratios(word_keys, get_ratios(stem_keys, default_ratio)),
    )


@dataclass(frozen=True)
class Discount:
    """Discounts each count by `absolute` plus `overlap` times the other class's count of the same n-gram.

    Both assume classes of equal size and are scaled up for the larger class. `Discount(0.75, 0)` is the standard
    setting for word prediction, but is too weak for classification: an insult is one word in a hundred, and is
    outweighed by chance differences between the classes in harmless words, topics and languages.
    """

    absolute: float = 4.0
    overlap: float = 2.0

    def __post_init__(self) -> None:
        if self.absolute <= 0 or self.overlap < 0:
            raise ValueError(
                "the absolute discount must be positive, and the overlap must not be negative"
            )

    def apply(self, counts: DataFrame, class_sizes: dict[str, float]) -> DataFrame:
        """Add each class's discounted count (`*_kept`) and continuation count (`*_passed`)."""
        scale = {
            label: max(class_sizes[label], 1) / max(min(class_sizes.values()), 1)
            for label in CLASSES
        }
        new_columns = {}
        for label, other_label in (CLASSES, CLASSES[::-1]):
            discount = scale[label] * (
                self.absolute + self.overlap * col(other_label) / scale[other_label]
            )
            new_columns[f"{label}_kept"] = greatest(col(label) - discount, lit(0.0))
            new_columns[f"{label}_passed"] = least(
                col(label), greatest(discount, lit(1.0))
            )
        return counts.withColumns(new_columns).withColumn(
            "shared", expr("toxic_passed + ordinary_passed")
        )


def estimate_log_ratios(
    counts: DataFrame, discount: Discount, workspace: Workspace
) -> tuple[DataFrame, int]:
    """Fit both models on the `toxic` and `ordinary` counts of each `pair`. Return a log-ratio table and a default.

    The table holds the log ratio as `value` for each `key` with a positive discounted count in either class, and for
    the context of each such bigram. For all other keys the shared probability cancels out, leaving the default.
    """
    counts = workspace.store(counts)
    class_sizes = _sum_columns(counts, *CLASSES)
    key_columns = {
        "context": shiftrightunsigned("pair", 32),
        "word": col("pair").bitwiseAND(_LOW_32_MASK),
    }
    bigrams = (
        discount.apply(counts, class_sizes)
        .withColumns(key_columns)
        .withColumn("stem", shiftright("word", FORM_BITS))
    )
    words = discount.apply(
        workspace.store(_count_continuations(bigrams, "stem", "word")), class_sizes
    )
    stems = discount.apply(
        workspace.store(_count_continuations(words, "stem")), class_sizes
    )

    n_shared = _sum_columns(stems, "shared")["shared"]
    stems, stem_backoffs = _interpolate(
        stems, "stem", lambda _: (col("shared") + 2.0**-STEM_BITS) / (n_shared + 1)
    )
    stem_probs = stems.selectExpr(
        "stem", "toxic_stem", "ordinary_stem", "toxic + ordinary AS shared_in_stem"
    )
    form_prob = (col("shared") + 2.0**-FORM_BITS) / (col("shared_in_stem") + 1)
    words, word_backoffs = _interpolate(
        words,
        "word",
        lambda label: col(f"{label}_stem") * form_prob,
        lambda df: lookup(df, stem_probs, "stem"),
    )

    totals = (F.sum(label).alias(f"{label}_total") for label in CLASSES)
    context_backoffs = (
        (1 - zeroifnull(try_divide(F.sum(f"{label}_kept"), F.sum(label)))).alias(
            f"{label}_context"
        )
        for label in CLASSES
    )
    contexts = bigrams.groupBy("context").agg(
        *totals, *context_backoffs, F.max(_has_discounted_count()).alias("has_kept")
    )
    contexts = workspace.store(contexts.filter("has_kept"))
    word_probs = words.select("word", "toxic_word", "ordinary_word")
    bigrams = lookup(
        lookup(bigrams.filter(_has_discounted_count()), contexts, "context"),
        word_probs,
        "word",
    )
    for label in CLASSES:
        discounted_prob = zeroifnull(try_divide(f"{label}_kept", f"{label}_total"))
        bigrams = bigrams.withColumn(
            f"{label}_pair",
            discounted_prob + col(f"{label}_context") * col(f"{label}_word"),
        )
        stems = stems.withColumn(
            f"{label}_stem", word_backoffs[label] * col(f"{label}_stem")
        )

    log_ratio_tables = (
        _build_log_ratio_table(bigrams, "pair", 0),
        _build_log_ratio_table(contexts, "context", _CONTEXT),
        _build_log_ratio_table(words.filter(_has_discounted_count()), "word", _WORD),
        _build_log_ratio_table(stems.filter(_has_discounted_count()), "stem", _STEM),
    )
    toxic_backoff, ordinary_backoff = (
        word_backoffs[label] * stem_backoffs[label] for label in CLASSES
    )
    return reduce(DataFrame.union, log_ratio_tables), round(
        math.log(toxic_backoff / ordinary_backoff) * UNITS_PER_NAT
    )


def _has_discounted_count() -> Column:
    return expr("toxic_kept + ordinary_kept > 0")


def _sum_columns(counts: DataFrame, *columns: str) -> dict[str, float]:
    return (
        counts.agg(*(zeroifnull(F.sum(name)).alias(name) for name in columns))
        .first()
        .asDict()
    )


def _count_continuations(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(F.sum(f"{label}_passed").alias(label) for label in CLASSES)
    )


def _interpolate(
    counts: DataFrame,
    order: str,
    lower_order_prob: Callable[[str], Column],
    join_lower_order: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> tuple[DataFrame, dict[str, float]]:
    """Add each class's interpolated probability for an `order` without context. Also return the backoff weights."""
    sums = _sum_columns(counts, *CLASSES, *(f"{label}_kept" for label in CLASSES))
    new_columns = {}
    backoffs = {}
    for label in CLASSES:
        total = max(sums[label], 1)
        backoffs[label] = 1 - sums[f"{label}_kept"] / total
        new_columns[f"{label}_{order}"] = col(f"{label}_kept") / total + backoffs[
            label
        ] * lower_order_prob(label)
    return join_lower_order(counts).withColumns(new_columns), backoffs


def _build_log_ratio_table(probs: DataFrame, order: str, key_tag: int) -> DataFrame:
    log_ratio = log(col(f"toxic_{order}") / col(f"ordinary_{order}")) * UNITS_PER_NAT
    return probs.select(
        col(order).bitwiseOR(key_tag).alias("key"),
        rint(log_ratio).cast("bigint").alias("value"),
    )
