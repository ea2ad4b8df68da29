"""Filters URLs by rules, falling back to the likelihood ratio of two character-level language models.

One variable-order Markov model is trained on accepted URLs and another on rejected URLs. Each character is predicted
from the longest context with enough support, interpolated with shorter contexts using Witten-Bell (1991) smoothing.
The per-character log-likelihood ratio is calibrated on URLs held out from both models.

Counting and scoring run as joins and aggregations in the JVM. The models are DataFrames, so they can be of any size.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    ifnull,
    lit,
    log,
    make_valid_utf8,
    md5,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from fleetgauge.llm.calibration import PlattScaler
from fleetgauge.llm.frames import left_join_lookup
from fleetgauge.scaling.lookup import Directory, lookup
from fleetgauge.scaling.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_CLASSES = ("accepted", "rejected")
_START, _END = "\x02", "\x03"
_ALPHABET_SIZE = 256
_CALIBRATION_FOLDS = 5
# Log ratios are summed as fixed-point integers so that the result does not depend on summation order.
_UNITS_PER_NAT = 10**9
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """A rule that assigns `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host followed by the path."""
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host after the first `://`, up to `/`, `?`, `#` or the end; empty if absent."""
    return translate(
        regexp_extract(ifnull(url, lit("")), _HOST_AND_PATH_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to `?`, `#` or the end; empty if there is no `://`."""
    return regexp_extract(ifnull(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """Return the `rule` and `verdict` of the longest matching rule (the first on ties), or null if none matches."""
    matched_rule = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        matched_rule = matched_rule.when(
            is_match,
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
    return matched_rule


def _sanitized_url() -> Column:
    return make_valid_utf8(ifnull(col("url").cast("string"), lit("")))


def _hash_url(url: Column) -> Column:
    return unhex(md5(url))


def _explode_ngrams(url: Column, max_order: int) -> Column:
    """Explode `url` into one n-gram per character and one for the end marker, with `max_order` context characters."""
    padded = concat(lit(_START * max_order), url, lit(_END))
    return explode(regexp_extract_all(padded, lit(f"(?s)(?=(.{{{max_order + 1}}})).")))


def _with_suffixes(ngrams: DataFrame, max_order: int) -> DataFrame:
    """Expand each `gram` to one row per order, adding the `suffix` that has `order` characters of `context`."""
    ngrams_by_order = ngrams.withColumn(
        "order", explode(sequence(lit(0), lit(max_order)))
    )
    return ngrams_by_order.selectExpr(
        "*", "right(gram, order + 1) AS suffix", "left(suffix, order) AS context"
    )


@dataclass(frozen=True)
class UrlModel:
    """Markov models of accepted and rejected URLs, stored as n-gram `counts` and per-context totals (`contexts`)."""

    counts: DataFrame
    contexts: DataFrame
    max_order: int
    min_support: int
    calibration: PlattScaler = PlattScaler(1.0, 0.0)

    @classmethod
    def fit(cls, examples: DataFrame, max_order: int = 4, min_support: int = 3) -> Self:
        """Train on the `url` of every row with a non-null boolean `accepted` label.

        A context has up to `max_order` characters and is used if it occurs at least `min_support` times in a class.
        Examples are deduplicated. A fifth of the URLs, selected by hash, are held out for calibration.
        """
        unique_examples = (
            examples.select(_sanitized_url().alias("url"), "accepted")
            .filter("accepted IS NOT NULL")
            .distinct()
        )
        is_holdout = pmod(xxhash64("url"), lit(_CALIBRATION_FOLDS)) == 0
        ngram_counts = (
            unique_examples.filter(~is_holdout)
            .select("accepted", _explode_ngrams(col("url"), max_order).alias("gram"))
            .groupBy("gram")
            .agg(
                count_if("accepted").alias("accepted"),
                count_if(~col("accepted")).alias("rejected"),
            )
        )
        class_sums = (F.sum(label).alias(label) for label in _CLASSES)
        counts = materialize(
            _with_suffixes(ngram_counts, max_order)
            .groupBy("suffix", "context")
            .agg(*class_sums)
        )
        contexts = counts.groupBy("context").agg(
            *(F.sum(label).alias(f"{label}_total") for label in _CLASSES),
            *(count_if(col(label) > 0).alias(f"{label}_kinds") for label in _CLASSES),
        )
        model = cls(
            counts.drop("context"), materialize(contexts), max_order, min_support
        )
        holdout_scores = model.score(unique_examples.filter(is_holdout))
        return replace(
            model,
            calibration=PlattScaler.fit_table(
                holdout_scores.select("log_ratio", "accepted")
            ),
        )

    def score(self, pages: DataFrame) -> DataFrame:
        """Add the `log_ratio` of the full `url` in nats per character and the probability `p_accepted` to `pages`.

        A null URL is scored as an empty string. Existing columns with either name are overwritten.
        """
        urls = (
            pages.select(_sanitized_url().alias("url"))
            .distinct()
            .withColumn("identity", _hash_url(col("url")))
        )
        ngrams = urls.select(
            "identity", _explode_ngrams(col("url"), self.max_order).alias("gram")
        )
        ratios = Directory.store(self._ratios(ngrams.select("gram").distinct()), "gram")
        mean_log_ratio = F.sum("ratio") / count("*") / _UNITS_PER_NAT
        scores = (
            ratios.attach(ngrams)
            .groupBy("identity")
            .agg(mean_log_ratio.alias("log_ratio"))
        )
        calibrated = scores.withColumn(
            "p_accepted", self.calibration.probability(col("log_ratio"))
        )
        return left_join_lookup(pages, _hash_url(_sanitized_url()), calibrated)

    def _ratios(self, ngrams: DataFrame) -> DataFrame:
        """Compute the log-likelihood `ratio` of the last character of each `gram`."""
        order_stats = (
            _with_suffixes(ngrams, self.max_order)
            .transform(lookup, self.counts, "suffix", "left")
            .transform(lookup, self.contexts, "context", "left")
            .drop("suffix", "context")
        )
        sorted_stats = sort_array(
            collect_list(struct(*order_stats.drop("gram").columns))
        )
        accepted_log_prob, rejected_log_prob = (
            log(self._likelihood(label)) for label in _CLASSES
        )
        ratio = F.round((accepted_log_prob - rejected_log_prob) * _UNITS_PER_NAT).cast(
            "bigint"
        )
        return (
            order_stats.groupBy("gram")
            .agg(sorted_stats.alias("levels"))
            .select("gram", ratio.alias("ratio"))
        )

    def _likelihood(self, label: str) -> Column:
        def interpolate(lower_order_prob: Column, stats: Column) -> Column:
            total = stats[f"{label}_total"]
            n_distinct = stats[f"{label}_kinds"]
            smoothed = (zeroifnull(stats[label]) + n_distinct * lower_order_prob) / (
                total + n_distinct
            )
            return when(total >= max(self.min_support, 1), smoothed).otherwise(
                lower_order_prob
            )

        return aggregate("levels", lit(1 / _ALPHABET_SIZE), interpolate)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Classify each page's `url`, adding `host`, `path`, `rule`, `verdict` and the `UrlModel.score` columns.

    The longest matching rule sets the verdict, with ties going to the first. If none matches, `rule` is null and the
    URL is allowed if `p_accepted` is at least `min_probability`. If no `model` is given, one is trained on the pages
    matched by the rules; if there are none, `p_accepted` is 0.5.

    Returns one row per input row, including duplicates. A URL that is null or lacks `://` has an empty host and path,
    and is classified by the model. Existing columns named like an added column are overwritten; others are preserved.
    """
    parsed_pages = pages.withColumns(
        {"host": extract_host(_sanitized_url()), "path": extract_path(_sanitized_url())}
    )
    matched_rule = _match_longest_rule(rules, col("host"), col("path"))
    model = model or UrlModel.fit(
        parsed_pages.select("url", (matched_rule["verdict"] == ALLOW).alias("accepted"))
    )
    model_verdict = when(col("p_accepted") >= min_probability, ALLOW).otherwise(BLOCK)
    return model.score(parsed_pages).withColumns(
        {
            "rule": matched_rule["rule"],
            "verdict": ifnull(matched_rule["verdict"], model_verdict),
        }
    )
