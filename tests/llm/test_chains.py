"""Test Viterbi and marginals against brute-force path enumeration, and the optimizer against a known minimum."""

from itertools import product

import numpy as np

from claimwright.llm.chains import ChainBatch
from claimwright.llm.optimize import minimize


def test_viterbi_and_marginals_match_brute_force():
    lengths = [3, 0, 1, 5, 2]
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(11, 3, 3))
    chains = ChainBatch(lengths)
    best_states = []
    log_partition = 0.0
    state_marginals = np.zeros((11, 3))
    transition_marginals = np.zeros((11, 3, 3))
    for start, length in zip(chains.firsts, chains.lengths):
        positions = start + np.arange(length)
        paths = np.array(list(product(range(3), repeat=length)))
        scores = emissions[positions, paths].sum(axis=1) + transitions[
            positions[1:], paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)
        best_states += paths[scores.argmax()].tolist()
        log_partition += np.log(np.exp(scores).sum())
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            state_marginals[positions, path] += probability
            transition_marginals[positions[1:], path[:-1], path[1:]] += probability
    marginals = chains.marginals(emissions, transitions)
    assert chains.viterbi(emissions, transitions).tolist() == best_states
    assert np.isclose(marginals.log_partition, log_partition)
    assert np.allclose(marginals.states, state_marginals) and np.allclose(
        marginals.steps, transition_marginals
    )


def test_minimize_solves_ill_conditioned_least_squares():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(40, 6)) * [1, 1, 3, 10, 30, 100]
    solution = rng.normal(size=6)

    def objective(weights):
        residuals = matrix @ (weights - solution)
        return residuals @ residuals, 2 * matrix.T @ residuals

    assert np.allclose(minimize(objective, 6), solution, atol=1e-3)
