"""Batched Viterbi and forward-backward algorithms for hidden Markov models and conditional random fields.

All chains are concatenated along the position axis. ``emissions[p, s]`` is the log score of state ``s`` at
position ``p``, and ``transitions[p, r, s]`` is the log score of reaching it from state ``r`` at position ``p - 1``.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Marginals(NamedTuple):
    """The log partition function summed over chains, and the state and incoming transition marginals per position."""

    log_partition: float
    states: np.ndarray
    steps: np.ndarray


class ChainBatch:
    """A batch of concatenated chains of the given lengths. Each time step is vectorized across all chains."""

    def __init__(self, lengths: Sequence[int]):
        self.lengths = np.array(
            [length for length in lengths if length], dtype=np.int64
        )
        self.firsts = np.cumsum(self.lengths) - self.lengths
        longest_first = np.argsort(-self.lengths, kind="stable")
        active_counts = np.searchsorted(
            -self.lengths[longest_first], -np.arange(1, self.lengths.max(initial=1))
        )
        starts = self.firsts[longest_first]
        self._later_positions = [
            starts[:count] + offset for offset, count in enumerate(active_counts, 1)
        ]

    def viterbi(self, emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return the state at each position on its chain's best path, breaking ties by lowest state index."""
        best_scores = emissions.copy()
        backpointers = np.zeros(emissions.shape, dtype=np.int64)
        for positions in self._later_positions:
            path_scores = best_scores[positions - 1, :, None] + transitions[positions]
            backpointers[positions] = path_scores.argmax(axis=1)
            best_scores[positions] += path_scores.max(axis=1)
        states = best_scores.argmax(axis=1)
        for positions in reversed(self._later_positions):
            states[positions - 1] = backpointers[positions, states[positions]]
        return states

    def marginals(self, emissions: np.ndarray, transitions: np.ndarray) -> Marginals:
        """Compute state and transition marginals with the forward-backward algorithm."""
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for positions in self._later_positions:
            forward[positions] += np.logaddexp.reduce(
                forward[positions - 1, :, None] + transitions[positions], axis=1
            )
        log_partitions = np.logaddexp.reduce(
            forward[self.firsts + self.lengths - 1], axis=1
        )
        forward -= np.repeat(log_partitions, self.lengths)[:, None]
        transition_marginals = np.zeros(transitions.shape)
        for positions in reversed(self._later_positions):
            suffix_scores = (
                transitions[positions]
                + (emissions[positions] + backward[positions])[:, None, :]
            )
            backward[positions - 1] = np.logaddexp.reduce(suffix_scores, axis=2)
            transition_marginals[positions] = np.exp(
                forward[positions - 1, :, None] + suffix_scores
            )
        return Marginals(
            log_partitions.sum(), np.exp(forward + backward), transition_marginals
        )
