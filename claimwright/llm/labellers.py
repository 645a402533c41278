"""Heuristic labelling functions for text quality, and a label model that learns their accuracy without ground truth."""

import math
import unicodedata
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np

from claimwright.llm.optimize import sigmoid

GOOD, ABSTAIN, BAD = 1, 0, -1

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = frozenset("""
    a and are as at be by for from in is it not of on that the this to was with
    als auf das dem den der die ein eine für im ist mit nicht sich und von zu
    au dans de des du en est et la le les pas pour que qui un une
    al con del el es las lo los no para por se su una y
    """.split())

SMALL, CAPITAL, DIGIT, SPACE, PUNCTUATION, SYMBOL = range(6)
_NUM_CHAR_CLASSES = 6
_PUNCT_SYMBOL_SLICE = slice(PUNCTUATION, SYMBOL + 1)

_EM_ITERATIONS = 200
# Pseudocounts of correct and incorrect votes, used to smooth each accuracy estimate.
_IMAGINED_RIGHT, _IMAGINED_WRONG = 2.0, 0.2
# Minimum accuracies. A labelling function targets one defect, so it may miss most bad texts but must pass most good ones.
_LEAST_ON_GOOD, _LEAST_ON_BAD = 0.9, 0.2


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return SPACE
    if category[0] in "LM":
        return CAPITAL if category == "Lu" else SMALL
    if category[0] == "N":
        return DIGIT
    return (
        PUNCTUATION if category[0] == "P" and character not in "#%&*@\\_{}" else SYMBOL
    )


_CHAR_CLASS_BY_CODEPOINT = np.array(
    [_classify_char(chr(code)) for code in range(1 << 16)], dtype=np.uint8
)


class TextProfile:
    """A text's words, with counts of its character classes and character-class trigrams."""

    def __init__(self, text: str | None):
        text = text or ""
        self.words = text.lower().split()
        self.counts = Counter(self.words)
        char_classes = _CHAR_CLASS_BY_CODEPOINT.take(
            np.frombuffer(f" {text} ".encode("utf-32-le"), dtype="<u4"), mode="clip"
        )
        trigram_ids = (
            char_classes[:-2] * _NUM_CHAR_CLASSES + char_classes[1:-1]
        ) * _NUM_CHAR_CLASSES + char_classes[2:]
        self.triples = np.bincount(
            trigram_ids, minlength=_NUM_CHAR_CLASSES**3
        ).reshape(_NUM_CHAR_CLASSES, _NUM_CHAR_CLASSES, _NUM_CHAR_CLASSES)
        self.kinds = self.triples.sum(axis=(0, 2)).tolist()
        self.letters = self.kinds[SMALL] + self.kinds[CAPITAL]


@dataclass(frozen=True)
class LabellingFunction:
    """Labels a text by thresholding ``fault``, a defect score from 0 to 1. Abstains between the two thresholds."""

    fault: Callable[[TextProfile], float]
    good_below: float
    bad_above: float
    min_words: int = 1

    def measure(self, text: TextProfile) -> float | None:
        """Return the defect score, or None if the text has fewer than ``min_words`` words."""
        return min(self.fault(text), 1.0) if len(text.words) >= self.min_words else None

    def vote(self, text: TextProfile) -> int:
        score = self.measure(text)
        if score is None or self.good_below <= score <= self.bad_above:
            return ABSTAIN
        return GOOD if score < self.good_below else BAD


def symbols_per_word(text: TextProfile) -> float:
    return text.kinds[SYMBOL] / len(text.words)


def non_letter_share(text: TextProfile) -> float:
    return 1 - text.letters / (sum(text.kinds) - text.kinds[SPACE])


def mark_share(text: TextProfile) -> float:
    return sum(text.kinds[_PUNCT_SYMBOL_SLICE]) / (sum(text.kinds) - text.kinds[SPACE])


def capital_share(text: TextProfile) -> float:
    return text.triples[CAPITAL, CAPITAL].sum() / max(text.letters, 1)


def mark_runs_per_word(text: TextProfile) -> float:
    return text.triples[_PUNCT_SYMBOL_SLICE, _PUNCT_SYMBOL_SLICE, SPACE].sum() / len(
        text.words
    )


def lone_mark_share(text: TextProfile) -> float:
    return text.triples[SPACE, _PUNCT_SYMBOL_SLICE, SPACE].sum() / len(text.words)


def content_word_share(text: TextProfile) -> float:
    return 1 - sum(filter(None, map(text.counts.get, FUNCTION_WORDS))) / len(text.words)


def stutter_share(text: TextProfile) -> float:
    return sum(map(eq, text.words, text.words[1:])) / len(text.words)


def top_word_share(text: TextProfile) -> float:
    return max(text.counts.values()) / len(text.words)


def repeated_trigram_share(text: TextProfile) -> float:
    return 1 - len(set(zip(text.words, text.words[1:], text.words[2:]))) / (
        len(text.words) - 2
    )


def vocabulary_shortfall(text: TextProfile) -> float:
    """Return 1 minus Herdan's C, which, unlike the type-token ratio, is nearly independent of text length."""
    return 1 - math.log(len(text.counts), len(text.words))


LABELLING_FUNCTIONS = (
    LabellingFunction(symbols_per_word, 0.05, 0.25, min_words=2),
    LabellingFunction(non_letter_share, 0.08, 0.7, min_words=10),
    LabellingFunction(mark_share, 0.08, 0.25, min_words=6),
    LabellingFunction(capital_share, 0.1, 0.4, min_words=3),
    LabellingFunction(mark_runs_per_word, 0.1, 0.4, min_words=2),
    LabellingFunction(lone_mark_share, 0.1, 0.25, min_words=4),
    LabellingFunction(content_word_share, 0.9, 0.98, min_words=20),
    LabellingFunction(stutter_share, 0.1, 0.3, min_words=8),
    LabellingFunction(top_word_share, 0.2, 0.35, min_words=20),
    LabellingFunction(repeated_trigram_share, 0.15, 0.4, min_words=10),
    LabellingFunction(vocabulary_shortfall, 0.15, 0.2, min_words=10),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each labelling function's accuracy on good and bad texts."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the text is good for each row of votes."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = math.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_vote_weights
            - (votes == BAD) @ bad_vote_weights
        )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit a Dawid-Skene model by expectation-maximisation on distinct rows of ``votes``, weighted by text ``counts``."""

    def estimate_accuracy(
        weights: np.ndarray, label: int, min_accuracy: float
    ) -> np.ndarray:
        total_votes = weights @ (votes != ABSTAIN) + _IMAGINED_RIGHT + _IMAGINED_WRONG
        return np.maximum(
            (weights @ (votes == label) + _IMAGINED_RIGHT) / total_votes, min_accuracy
        )

    good_probs = 1.0 - (votes == BAD).any(axis=1)
    for _ in range(_EM_ITERATIONS):
        model = LabelModel(
            (counts @ good_probs + 1) / (counts.sum() + 2),
            estimate_accuracy(counts * good_probs, GOOD, _LEAST_ON_GOOD),
            estimate_accuracy(counts * (1 - good_probs), BAD, _LEAST_ON_BAD),
        )
        previous_probs = good_probs
        good_probs = model.posterior(votes)
        if np.allclose(previous_probs, good_probs, rtol=0, atol=1e-8):
            break
    return model
