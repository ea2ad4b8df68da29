"""Tests for rule-based URL filtering, with character n-gram models as the fallback for unmatched URLs."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from fleetgauge.llm import queries
from fleetgauge.llm.url_filter import ALLOW, BLOCK, UrlRule, UrlModel, classify_urls
from tests.builders import values
from tests.comparison import assert_tables_equal
from tests.llm.corpus import generate_words
from tests.llm.statements import run_reference_query

PAGE_SCHEMA = "page_id bigint, url string"


def generate_url(seed: int, accepted: bool) -> str:
    site, page = generate_words(
        seed, 2, "wiki doc news uni lib" if accepted else "bet win 777 pill xxx"
    )
    return f"https://{site}.example/{page}"


def log_likelihood(
    url: str, examples: list[str], max_order: int, min_support: int
) -> float:
    def extract_ngrams(text: str) -> list[tuple[str, str]]:
        padded = "\x02" * max_order + text + "\x03"
        return [
            (padded[i - max_order : i], padded[i])
            for i in range(max_order, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    for context, character in (
        ngram for example in examples for ngram in extract_ngrams(example)
    ):
        for order in range(max_order + 1):
            counts_by_context[context[max_order - order :]][character] += 1
    total = 0.0
    for context, character in extract_ngrams(url):
        likelihood = 1 / 256
        for counts in (
            counts_by_context[context[max_order - order :]]
            for order in range(max_order + 1)
        ):
            if counts.total() >= min_support:
                likelihood = (counts[character] + len(counts) * likelihood) / (
                    counts.total() + len(counts)
                )
        total += math.log(likelihood)
    return total / (len(url) + 1)


def test_log_ratio_matches_reference_and_classifies_unseen_urls(frame):
    examples_df = frame(
        "url string, accepted boolean",
        [(generate_url(n, n % 3 > 0), n % 3 > 0) for n in range(300)],
    )
    model = UrlModel.fit(examples_df, max_order=3, min_support=2)
    train_rows = (
        examples_df.where(pmod(xxhash64("url"), lit(5)) > 0).distinct().collect()
    )
    urls = [generate_url(1000 + n, n % 2 == 0) for n in range(20)] + ["", "😀 é\n?"]
    scores = values(
        model.score(frame(PAGE_SCHEMA, enumerate(urls))), "log_ratio", "p_accepted"
    )

    for url, (ratio, _) in zip(urls, scores, strict=True):
        accepted_log_likelihood, rejected_log_likelihood = (
            log_likelihood(
                url, [u for u, label in train_rows if label == accepted], 3, 2
            )
            for accepted in (True, False)
        )
        assert ratio == pytest.approx(
            accepted_log_likelihood - rejected_log_likelihood, abs=1e-7
        )
    assert [p > 0.5 for _, p in scores[:20]] == [n % 2 == 0 for n in range(20)]


def test_applies_longest_matching_rule_and_classifies_malformed_urls(frame):
    expected = {
        "http://A.Example.ORG/es/x?q=/": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12#/es/": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "x://org/ES/a://b": ("org", "/ES/a://b", "org/", ALLOW),
        "http://É.com/de/"
        + "y" * 100_000: ("É.com", "/de/" + "y" * 100_000, "com/de/", BLOCK),
        "http://example.org?/es/": ("example.org", "", None),
        "http://a.org:80/": ("a.org:80", "/", None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = [(page_id, url, "old", 1) for page_id, url in enumerate(expected)]
    pages_df = frame(
        f"{PAGE_SCHEMA}, verdict string, identity int",
        [*rows, rows[-1], (None, None, None, None)],
    )
    classified_rows = values(
        classify_urls(pages_df, queries.URL_RULES),
        "host",
        "path",
        "rule",
        "verdict",
        "identity",
    )
    assert len(classified_rows) == len(rows) + 2 and classified_rows[0][-1] == 1
    for row, expected_row in zip(classified_rows, expected.values(), strict=False):
        assert row[: len(expected_row)] == expected_row and row[3] in (ALLOW, BLOCK)


def test_breaks_rule_length_ties_by_list_order(frame):
    rules = [UrlRule(BLOCK, "org", "/ab"), UrlRule(ALLOW, "x.org")]
    assert values(
        classify_urls(frame(PAGE_SCHEMA, [(1, "http://x.org/ab")]), rules),
        "rule",
        "verdict",
    ) == [("org/ab", BLOCK)]


def test_empty_training_set_predicts_equal_probabilities(frame):
    assert values(
        classify_urls(frame(PAGE_SCHEMA, [(1, "http://a.net/")]), []),
        "p_accepted",
        "verdict",
    ) == [(0.5, ALLOW)]
    assert classify_urls(frame(PAGE_SCHEMA, []), queries.URL_RULES).collect() == []


def test_query_applies_rules_without_python_udfs(spark, data_dir):
    classified_df = queries.url_filter(spark, data_dir)
    rule_verdicts_df = classified_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_tables_equal(rule_verdicts_df, run_reference_query("url_rulings", data_dir))
    assert not any(
        keyword in classified_df._jdf.queryExecution().toString()
        for keyword in ("Python", "Arrow", "Pandas")
    )
