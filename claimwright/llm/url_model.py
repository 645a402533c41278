"""Character n-gram language models of accepted and rejected URLs, using only built-in DataFrame functions.

Each model predicts a character from up to ``order`` preceding characters. Witten-Bell smoothing interpolates
each context with the next shorter one, weighted by its frequency and number of distinct continuations, so
the effective order adapts to the data.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.operators.lookup import join_lookup
from claimwright.storage.scratch import checkpoint

START, END = "\x02", "\x03"
UNSEEN_PROBABILITY = 1 / 256

_CLASSES = ("rejected", "accepted")


@dataclass(frozen=True)
class UrlModels:
    """Per-class counts of each ``gram``. For ``is_context`` rows, ``*_kinds`` counts the distinct next characters."""

    order: int
    counts: DataFrame


def url_key() -> Column:
    """Hash ``url`` into a compact join key for its per-character rows. Null is treated as an empty string."""
    return F.unhex(F.md5(F.coalesce("url", F.lit("")))).alias("url_key")


def _explode_ngrams(order: int) -> Column:
    padded = F.concat_ws("", F.lit(START * order), F.lower("url"), F.lit(END))
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ).alias("longest")


def _explode_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    """Return one row per suffix (``gram``) of the ``longest`` n-gram."""
    with_lengths = ngrams.selectExpr(
        "*", f"explode(sequence(1, {order + 1})) AS length"
    )
    return with_lengths.selectExpr("*", "right(longest, length) AS gram")


def _expand_ngrams_and_contexts(ngrams: DataFrame) -> DataFrame:
    exploded = ngrams.selectExpr("*", "explode(array(false, true)) AS is_context")
    return exploded.withColumn(
        "gram", F.expr("left(gram, length(gram) - int(is_context))")
    )


def fit_url_models(labelled_urls: DataFrame, order: int) -> UrlModels:
    """Count the character n-grams in ``url`` for each value of the ``blocked`` label."""
    highest_order_counts = (
        labelled_urls.select("blocked", _explode_ngrams(order))
        .groupBy("longest")
        .agg(
            F.expr("count_if(blocked) AS rejected"),
            F.expr("count_if(NOT blocked) AS accepted"),
        )
    )
    count_aggs = [F.sum(class_name).alias(class_name) for class_name in _CLASSES]
    ngram_counts = (
        _explode_suffixes(highest_order_counts, order).groupBy("gram").agg(*count_aggs)
    )
    continuation_aggs = [
        F.expr(f"count_if({class_name} > 0) AS {class_name}_kinds")
        for class_name in _CLASSES
    ]
    return UrlModels(
        order,
        checkpoint(
            _expand_ngrams_and_contexts(ngram_counts)
            .groupBy("gram", "is_context")
            .agg(*count_aggs, *continuation_aggs)
        ),
    )


def _smoothed_probability(class_name: str, order: int) -> Column:
    """Aggregate an n-gram's suffix and context counts into its last character's smoothed probability for a class."""

    def get_count(column: str, length: int, is_context: bool) -> Column:
        return F.expr(
            f"zeroifnull(max({column}) FILTER (WHERE length = {length} AND is_context = {is_context}))"
        )

    probability = F.lit(UNSEEN_PROBABILITY)
    for length in range(1, order + 2):
        num_continuations = F.greatest(
            get_count(f"{class_name}_kinds", length, True), F.lit(1)
        )
        probability = (
            get_count(class_name, length, False) + num_continuations * probability
        ) / (get_count(class_name, length, True) + num_continuations)
    return probability


def compute_log_likelihood_ratios(urls: DataFrame, models: UrlModels) -> DataFrame:
    """Return a ``score`` per ``url_key``: the log-likelihood ratio of rejected to accepted, in nats per character."""
    distinct_urls = checkpoint(urls.select(url_key(), "url").distinct())
    url_ngrams = distinct_urls.select("url_key", _explode_ngrams(models.order))
    lookup_keys = _expand_ngrams_and_contexts(
        _explode_suffixes(url_ngrams.select("longest").distinct(), models.order)
    )
    rejected_prob, accepted_prob = (
        _smoothed_probability(class_name, models.order) for class_name in _CLASSES
    )
    ngram_counts = join_lookup(
        lookup_keys, models.counts, ["gram", "is_context"], "left"
    )
    log_ratios = ngram_counts.groupBy("longest").agg(
        F.log(rejected_prob / accepted_prob).alias("ratio")
    )
    score = F.round(F.avg("ratio"), 9).alias("score")
    return (
        join_lookup(url_ngrams, log_ratios, ["longest"]).groupBy("url_key").agg(score)
    )
