"""Tests for URL rule matching, language model scores against a Python reference, and held-out accuracy."""

import math
import random
from collections import Counter, defaultdict

import pytest

from claimwright.llm.queries import URL_RULES, url_verdicts
from claimwright.llm.url_filter import (
    apply_rules,
    classify_urls,
    label_by_host_keywords,
    fit_platt_scaling,
    train_url_classifier,
)
from claimwright.operators.frames import create_small_dataframe
from tests.llm.corpus import assert_native_plan, with_conflicting_columns

SPAM = "casino bets pills bonus jackpot".split()
PLAIN = "garden recipes library physics travel".split()


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, url string")
    )


def generate_urls(seed, count):
    rng = random.Random(seed)
    labels = [rng.random() < 0.3 for _ in range(count)]
    format_url = "https://{}-{}.example.com/{}/{}".format
    return [
        (
            format_url(
                *rng.choices(SPAM if is_spam else PLAIN, k=3), rng.randrange(9999)
            ),
            is_spam,
        )
        for is_spam in labels
    ]


def mean_log_likelihood(url, training_urls, order=4):
    def extract_ngrams(text):
        padded = "\x02" * order + (text or "").lower() + "\x03"
        return [
            [
                (padded[i - context_len : i], padded[i])
                for context_len in range(order + 1)
            ]
            for i in range(order, len(padded))
        ]

    counts_by_context = defaultdict(Counter)
    log_probs = []
    for context, character in (
        ngram
        for text in training_urls
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    ):
        counts_by_context[context][character] += 1
    for ngrams in extract_ngrams(url):
        probability = 1 / 256
        for context, character in ngrams:
            if counts := counts_by_context.get(context):
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        log_probs.append(math.log(probability))
    return sum(log_probs) / len(log_probs)


@pytest.fixture(scope="module")
def classifier(spark):
    return train_url_classifier(
        create_small_dataframe(
            spark, [*generate_urls(1, 300), ("x", None)], "url string, blocked boolean"
        )
    )


def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    cases = {
        "http://A.Example.NET/en/1?x=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            False,
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", True),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", True),
        "https://example.net?next=/en/": ("example.net", "", None, None),
        "https://example.net:80/": ("example.net:80", "/", None, None),
        "https://planet/": ("planet", "/", None, None),
        "x://org/fr/a\nb#://example.com/de/": ("org", "/fr/a\nb", "org/fr/", False),
        "://É.example.com/de/": ("É.example.com", "/de/", "example.com/de/", True),
        "example.com/de/": ("", "", None, None),
        None: ("", "", None, None),
    }
    assert {
        row.url: row[2:]
        for row in apply_rules(pages(spark, enumerate(cases)), URL_RULES).collect()
    } == cases


def test_score_is_smoothed_log_likelihood_ratio_per_character(spark, classifier):
    urls = [
        None,
        "",
        "HTTP://ünï😀.example/😀",
        "https://" + "ab/" * 5000,
        *(url for url, _ in generate_urls(2, 4)),
    ]
    blocked_urls, allowed_urls = (
        [url for url, is_spam in generate_urls(1, 300) if is_spam == label]
        for label in (True, False)
    )
    rows = classify_urls(
        pages(spark, [*enumerate(urls), (None, urls[-1]), (1, "")]), classifier
    ).collect()
    assert len(rows) == len(urls) + 2
    for row in rows:
        expected = mean_log_likelihood(row.url, blocked_urls) - mean_log_likelihood(
            row.url, allowed_urls
        )
        assert row.score == pytest.approx(expected, abs=1e-8) and row.verdict in (
            "allow",
            "block",
        )


def test_classifies_held_out_urls_with_rules_taking_precedence(spark, classifier):
    rule_overrides = [
        ("https://casino-bets.example.net/en/pills/1", False),
        ("https://garden-travel.example.com/de/2", True),
    ]
    held_out = dict([*generate_urls(3, 200), *rule_overrides])
    classified_df = classify_urls(
        pages(spark, enumerate(held_out)), classifier, URL_RULES
    )
    assert_native_plan(classified_df)
    assert {
        row.url: row.verdict == "block" for row in classified_df.collect()
    } == held_out


def test_weak_labels_match_only_whole_words_in_host(spark):
    cases = {
        "https://WWW.Casino24.example/": True,
        "http://a.b-pills.example:80": True,
        "https://essex-alphabet.example/casino?ads": False,
        "casino.example": False,
        None: None,
    }
    assert (
        dict(label_by_host_keywords(pages(spark, enumerate(cases))).collect()) == cases
    )


def test_classifier_trained_on_weak_labels_generalises_beyond_keywords(spark):
    training_df = pages(spark, enumerate(url for url, _ in generate_urls(4, 400)))
    cases = {
        "https://casinobonus.example.com/jackpot/1": True,
        "https://bonus-jackpots.example.com/pills/2": True,
        "https://gardentravel.example.com/library/3": False,
    }
    held_out_df = pages(spark, enumerate(cases))
    assert label_by_host_keywords(held_out_df).where("blocked").isEmpty()
    classified_df = classify_urls(
        held_out_df, train_url_classifier(label_by_host_keywords(training_df))
    )
    assert {row.url: row.verdict == "block" for row in classified_df.collect()} == cases


def test_path_rule_does_not_bias_classifier_against_entire_domain(spark, tmp_path):
    rule_cases = {f"https://garden.example.com/de/{i}": True for i in range(50)}
    rule_cases |= {f"https://garden.example.org/fr/{i}": False for i in range(50)}
    # Exclude the one synthetic spam host that matches no keyword, since its weak label is wrong.
    model_cases = {
        url: is_spam
        for url, is_spam in generate_urls(5, 300)
        if "bonus-bonus" not in url
    }
    pages(spark, enumerate(rule_cases | model_cases)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert {
        row.url: row.verdict == "block"
        for row in url_verdicts(spark, tmp_path).collect()
    } == rule_cases | model_cases


def test_platt_scaling_recovers_logistic_curve_and_handles_separable_classes():
    probabilities = {
        score / 10: 1 / (1 + math.exp(1 - 0.3 * score)) for score in range(-20, 21)
    }
    bins = [
        (score, round(9999 * p), round(9999 * (1 - p)))
        for score, p in probabilities.items()
    ]
    assert fit_platt_scaling(bins) == pytest.approx((3, -1), abs=0.01)
    slope, intercept = fit_platt_scaling([(-1.0, 0, 10**9), (2.0, 10**3, 0)])
    assert -1 < -intercept / slope < 2


def test_blocks_nothing_without_labels_or_input_rows(spark_at_scale):
    pages_df = pages(spark_at_scale, [(1, "https://example.org/")])
    untrained_model = train_url_classifier(apply_rules(pages_df, []))
    assert classify_urls(pages_df, untrained_model).select(
        "verdict", "block_probability"
    ).collect() == [("allow", 0.5)]
    assert classify_urls(pages(spark_at_scale, []), untrained_model).collect() == []
