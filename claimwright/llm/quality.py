"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions vote on every document. Expectation-maximisation over the vote pattern
counts estimates each function's accuracy. The posterior labels are then used to train a linear scorer on
hashed features, which can also score texts where the labelling functions abstain or disagree.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimwright.llm.batches import collect_sample, flat_map, per_row
from claimwright.llm.columns import unique_column_name
from claimwright.llm.labellers import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    TextProfile,
    fit_label_model,
)
from claimwright.llm.optimize import minimize, sigmoid

NUM_FEATURE_BUCKETS = 1 << 16

_NUM_DEFECT_BINS = 20
_L2_PENALTY = 0.05


@dataclass(frozen=True)
class QualityModel:
    """The labelling functions, their fitted label model, and the scorer's weight for each feature bucket."""

    labellers: Sequence[LabellingFunction]
    label_model: LabelModel
    weights: np.ndarray


def hash_features(
    profile: TextProfile, labellers: Sequence[LabellingFunction]
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature buckets and values for a text's words, character class trigrams and defect scores."""
    named_features = {" bias": 1.0}
    for i, labeller in enumerate(labellers):
        if (defect_score := labeller.measure(profile)) is not None:
            named_features |= {
                f" fault {i}": 2 * defect_score,
                f" fault {i} {int(defect_score * _NUM_DEFECT_BINS)}": 0.5,
            }
    word_freqs = np.fromiter(
        profile.counts.values(), dtype=float, count=len(profile.counts)
    ) / len(profile.words)
    trigram_ids = np.flatnonzero(profile.triples)
    hashes = np.fromiter(
        map(crc32, map(str.encode, [*named_features, *profile.counts])), dtype=np.int64
    )
    values = np.concatenate(
        [
            list(named_features.values()),
            np.sqrt(word_freqs),
            np.sqrt(profile.triples.flat[trigram_ids] / sum(profile.kinds)),
        ]
    )
    return np.append(hashes % NUM_FEATURE_BUCKETS, trigram_ids).astype(
        np.int32
    ), values.astype(np.float32)


def _to_vote_matrix(
    votes: pa.ChunkedArray, labellers: Sequence[LabellingFunction]
) -> np.ndarray:
    return pc.list_flatten(votes).to_numpy().reshape(-1, len(labellers))


def _fit_scorer(sample: pa.Table, targets: np.ndarray) -> np.ndarray:
    """Fit an L2-regularised logistic regression on soft labels."""
    rows = np.repeat(
        np.arange(len(targets)), pc.list_value_length(sample["buckets"]).to_numpy()
    )
    buckets, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("buckets", "values")
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.bincount(rows, weights[buckets] * values, len(targets))
        loss = (
            np.logaddexp(0, logits).sum()
            - targets @ logits
            + _L2_PENALTY / 2 * weights @ weights
        )
        errors = sigmoid(logits) - targets
        return (
            loss,
            np.bincount(buckets, errors[rows] * values, NUM_FEATURE_BUCKETS)
            + _L2_PENALTY * weights,
        )

    return minimize(objective, NUM_FEATURE_BUCKETS, steps=60)


def train_quality_model(
    documents: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_training_rows: int = 8000,
) -> QualityModel:
    """Estimate the labellers' accuracies on all texts, and fit the scorer on at most ``max_training_rows`` of them.

    Texts that are null or contain no words are skipped. If no texts remain, all weights are zero.
    """

    def compute_votes(text: str | None) -> list[tuple]:
        profile = TextProfile(text)
        return (
            [([labeller.vote(profile) for labeller in labellers],)]
            if profile.words
            else []
        )

    def build_example(text: str | None) -> list[tuple]:
        return [
            (*votes, *hash_features(TextProfile(text), labellers))
            for votes in compute_votes(text)
        ]

    def build_examples(sampled_texts: DataFrame) -> DataFrame:
        schema = "votes array<byte>, buckets array<int>, values array<float>"
        return flat_map(
            sampled_texts, ["text"], per_row(build_example), schema, ["draw"]
        )

    texts = documents.select("text")
    # Collects at most 3 ** len(labellers) rows, regardless of corpus size.
    vote_patterns = (
        flat_map(texts, ["text"], per_row(compute_votes), "votes array<byte>")
        .groupBy("votes")
        .count()
        .toArrow()
    )
    label_model = fit_label_model(
        _to_vote_matrix(vote_patterns["votes"], labellers),
        vote_patterns["count"].to_numpy(),
    )
    sample = collect_sample(texts, "text", max_training_rows, build_examples)
    targets = label_model.posterior(_to_vote_matrix(sample["votes"], labellers))
    return QualityModel(labellers, label_model, _fit_scorer(sample, targets))


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    passthrough_cols: Sequence[str] = ("doc_id",),
    output_cols: tuple[str, str] = ("quality_score", "keep"),
) -> DataFrame:
    """Return each row's ``passthrough_cols``, its probability of being high quality, and whether that meets the threshold.

    ``output_cols`` gives the lowercase names of the two results, which replace existing columns of the same name.
    Texts that are null or contain no words score 0. Only ``text`` is read, so null ids and duplicate rows pass
    through unchanged.
    """

    def score_text(text: str | None) -> list[tuple[float, bool]]:
        profile, probability = TextProfile(text), 0.0
        if profile.words:
            buckets, values = hash_features(profile, model.labellers)
            probability = round(float(sigmoid(model.weights[buckets] @ values)), 6)
        return [(probability, probability >= threshold)]

    return flat_map(
        documents,
        ["text"],
        per_row(score_text),
        "{} double, {} boolean".format(*output_cols),
        passthrough_cols,
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``score_quality`` score meets the threshold, with their columns unchanged."""
    score_col = unique_column_name(documents, "_score")
    keep_col = unique_column_name(documents, "_verdict")
    scored = score_quality(
        documents, model, threshold, documents.columns, (score_col, keep_col)
    )
    return scored.where(keep_col).drop(score_col, keep_col)
