"""Allow or block URLs using host and path rules, falling back to a language model likelihood ratio."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.llm.url_model import (
    UrlModels,
    fit_url_models,
    compute_log_likelihood_ratios,
    url_key,
)
from claimwright.operators.lookup import join_lookup

# Common hostname keywords for gambling, adult, pharma spam, piracy, advertising and link-farm sites.
BLOCKED_HOST_KEYWORDS = """
    bet bets betting casino gambling jackpot poker slots
    adult escort porn sex xxx
    cialis pills viagra
    keygen torrent warez
    ads adserver popunder
    backlinks spam
""".split()

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CALIBRATION_FOLDS = 5
_NEWTON_ITERATIONS = 50
_L2_PENALTY = 1e-3


class UrlRule(NamedTuple):
    """A ``verdict`` of "allow" or "block" for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlClassifier:
    """URL language models with Platt scaling: the log odds of blocking are ``slope * score + intercept``."""

    models: UrlModels
    slope: float
    intercept: float


def _extract_host() -> Column:
    return F.translate(
        F.regexp_extract("url", "://([^/?#]*)", 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for verdict, host, path in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    ):
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule's verdict is allow or block, not {verdict}")
        is_match = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col(
            "path"
        ).startswith(path)
        matched_rule = matched_rule.when(
            is_match,
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
    return matched_rule


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return each row's ``page_id``, ``url``, ``host``, ``path``, longest matching ``rule`` and ``blocked`` flag.

    The host runs from the first "://" to the next "/", "?" or "#", with A-Z lowercased. The path runs from there
    to the next "?" or "#". Both are empty if the URL is null or has no "://". Block rules win ties in length.
    """
    parsed_urls = pages.select(
        "page_id",
        "url",
        _extract_host().alias("host"),
        F.regexp_extract("url", "://[^/?#]*([^?#]*)", 1).alias("path"),
    ).fillna("", ["host", "path"])
    matched_rule = _match_longest_rule(rules)
    return parsed_urls.select(
        "*",
        matched_rule.rule.alias("rule"),
        (matched_rule.verdict == "block").alias("blocked"),
    )


def label_by_host_keywords(
    pages: DataFrame, keywords: Sequence[str] = BLOCKED_HOST_KEYWORDS
) -> DataFrame:
    """Generate weak labels (``url``, ``blocked``) from host keywords, for crawls without a blocklist.

    A keyword must match a whole alphabetic token, so "essex" and "alphabet" are accepted. Detecting concatenated
    keywords is left to the models. Null URLs get a null label, and URLs without a host are accepted.
    """
    return pages.select(
        "url",
        F.exists(
            F.split(_extract_host(), "[^a-z]+"), lambda token: token.isin(*keywords)
        ).alias("blocked"),
    )


def fit_platt_scaling(bins: Sequence[tuple[float, int, int]]) -> tuple[float, float]:
    """Fit the log-odds slope and intercept to (score, rejected count, accepted count) bins with Newton's method."""
    total_rejected = sum(row[1] for row in bins)
    total_accepted = sum(row[2] for row in bins)
    # Label smoothing keeps the slope finite when the classes are perfectly separable.
    positive_target = (total_rejected + 1) / (total_rejected + 2)
    negative_target = 1 / (total_accepted + 2)
    slope = intercept = 0.0
    for _ in range(_NEWTON_ITERATIONS):
        grad_slope = _L2_PENALTY * slope
        grad_intercept = 0.0
        hess_slope = _L2_PENALTY
        hess_cross = 0.0
        hess_intercept = _L2_PENALTY
        for score, rejected, accepted in bins:
            probability = (1 + math.tanh((slope * score + intercept) / 2)) / 2
            error = rejected * (probability - positive_target) + accepted * (
                probability - negative_target
            )
            weight = (rejected + accepted) * probability * (1 - probability)
            grad_slope = grad_slope + error * score
            grad_intercept = grad_intercept + error
            hess_slope = hess_slope + weight * score**2
            hess_cross = hess_cross + weight * score
            hess_intercept = hess_intercept + weight
        determinant = hess_slope * hess_intercept - hess_cross * hess_cross
        slope -= (
            hess_intercept * grad_slope - hess_cross * grad_intercept
        ) / determinant
        intercept -= (
            hess_slope * grad_intercept - hess_cross * grad_slope
        ) / determinant
    return slope, intercept


def train_url_classifier(examples: DataFrame, order: int = 4) -> UrlClassifier:
    """Fit both language models on every ``url`` with a non-null ``blocked`` label, and calibrate their ratio.

    Scores on training data are overconfident, so calibration uses a 20% holdout scored by models fitted on
    the remaining URLs. With no labelled rows, every URL gets a probability of 0.5.
    """
    labelled_urls = examples.select("url", "blocked").where("blocked IS NOT NULL")
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0
    scores = compute_log_likelihood_ratios(
        labelled_urls.where(is_held_out),
        fit_url_models(labelled_urls.where(~is_held_out), order),
    )
    scored = join_lookup(
        labelled_urls.where(is_held_out).select(url_key(), "blocked"),
        scores,
        ["url_key"],
    )
    # Scores are mean log ratios, so rounding leaves few enough distinct values to collect.
    bins = (
        scored.groupBy(F.round("score", 2))
        .agg(F.count_if("blocked"), F.count_if(~F.col("blocked")))
        .collect()
    )
    return UrlClassifier(
        fit_url_models(labelled_urls, order), *fit_platt_scaling(sorted(bins))
    )


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each page's URL as "allow" or "block".

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``url``, ``score`` and ``block_probability``.
    If no rule matches, a URL is blocked when its probability exceeds ``threshold`` and allowed otherwise. Null
    URLs are scored as empty strings. Null ids and duplicate rows pass through, other columns are ignored,
    and empty input returns no rows.
    """
    rule_results = apply_rules(pages, rules).select("*", url_key())
    scored = join_lookup(
        rule_results,
        compute_log_likelihood_ratios(pages, classifier.models),
        ["url_key"],
    )
    probability = 1 / (
        1 + F.exp(-(F.col("score") * classifier.slope + classifier.intercept))
    )
    verdict = F.when(F.coalesce("blocked", probability > threshold), "block").otherwise(
        "allow"
    )
    classified = scored.withColumns(
        {"verdict": verdict, "block_probability": probability}
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "url",
        "score",
        "block_probability",
    )
