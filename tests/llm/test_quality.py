"""Tests for the weak-label model against known accuracies, and the quality classifier against held-out labels."""

from collections import Counter

import numpy as np
import pytest

from claimwright.llm.labellers import ABSTAIN, BAD, GOOD, fit_label_model
from claimwright.llm.quality import drop_low_quality, score_quality, train_quality_model
from claimwright.llm.queries import read_table
from tests.llm.corpus import documents, prose, words


@pytest.fixture(scope="module")
def model(spark, medium_data):
    return train_quality_model(
        read_table(spark, medium_data, "documents"), max_training_rows=500
    )


def test_expectation_maximisation_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(10)
    accuracies = np.array([[0.99, 0.95, 0.92, 0.97, 0.93], [0.9, 0.4, 0.6, 0.8, 0.3]])
    is_good = rng.random(40_000) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(is_good[:, None], *accuracies)
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good[:, None], GOOD, BAD),
    )
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert np.allclose(
        [label_model.accuracy_on_good, label_model.accuracy_on_bad],
        accuracies,
        atol=0.02,
    )
    assert abs(label_model.good_share - 0.7) < 0.02
    assert ((label_model.posterior(votes) > 0.5) == is_good).mean() > (
        (votes.sum(axis=1) >= 0) == is_good
    ).mean() + 0.03


def test_predictions_match_held_out_labels(spark, medium_data, model):
    predictions_df = score_quality(read_table(spark, medium_data, "documents"), model)
    labelled_df = predictions_df.join(
        read_table(spark, medium_data, "labels"), "doc_id"
    )
    confusion_matrix = Counter(labelled_df.select("quality", "keep").collect())
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_drop_low_quality_handles_edge_cases_and_preserves_columns(spark, model):
    noisy_text = " ".join(f"{word}###" for word in words(1, 50))
    rows = [
        (1, None),
        (2, " \n"),
        (3, noisy_text),
        (None, prose(2)),
        (4, prose(3)),
        (4, prose(3)),
        (5, prose(4, 30_000)),
    ]
    docs_df = documents(spark, rows)
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert Counter((row.doc_id, row.keep) for row in filtered_df.collect()) == Counter(
        (n, "theirs") for n in [None, 4, 4, 5]
    )


def test_keeps_all_of_clean_corpus_and_drops_all_of_low_quality_corpus(spark):
    clean_df = documents(spark, [(i, prose(i, 1 + 3 * i)) for i in range(60)])
    low_quality_df = documents(
        spark, [(i, "$$$ ".join(words(i, 40))) for i in range(60)]
    )
    assert drop_low_quality(clean_df, train_quality_model(clean_df)).count() == 60
    assert (
        drop_low_quality(low_quality_df, train_quality_model(low_quality_df)).count()
        == 0
    )


def test_training_and_scoring_handle_empty_input(spark):
    empty_df = documents(spark, [])
    assert score_quality(empty_df, train_quality_model(empty_df)).collect() == []
