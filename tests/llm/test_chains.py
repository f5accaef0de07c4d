"""Test the HMM algorithms against brute-force path enumeration, and test hash table lookups."""

from itertools import pairwise, product

import numpy as np
import pytest

from friperie.llm.batches import lengths_to_bounds, segment_sums
from friperie.llm.chains import SequenceLayout, forward_backward, forward_log10, viterbi
from friperie.llm.hash_table import HashTable

RNG = np.random.default_rng(3)
BOUNDS = lengths_to_bounds([2, 0, 5, 1, 5, 3])
START, TRANSITION, EMITTED = (
    RNG.random(shape) for shape in (3, (3, 3), (BOUNDS[-1], 3))
)


def paths(rows: range) -> dict[tuple, float]:
    return {
        path: START[path[0]]
        * TRANSITION[path[:-1], path[1:]].prod()
        * EMITTED[rows, path].prod()
        for path in product(range(3), repeat=len(rows))
    }


SEQUENCES = [range(start, end) for start, end in pairwise(BOUNDS) if end > start]


def test_forward_algorithm_sums_over_all_paths():
    log_probs = forward_log10(
        np.arange(len(EMITTED)), BOUNDS, START, TRANSITION, EMITTED
    )
    actual = segment_sums(log_probs, BOUNDS)[np.diff(BOUNDS) > 0]
    assert actual == pytest.approx(
        [np.log10(sum(paths(rows).values())) for rows in SEQUENCES]
    )


def test_viterbi_finds_most_likely_path():
    decoded = viterbi(np.log(EMITTED), BOUNDS, np.log(START), np.log(TRANSITION))
    for rows in SEQUENCES:
        assert (
            tuple(decoded[rows])
            == max(paths(rows).items(), key=lambda item: item[1])[0]
        )


def test_forward_backward_matches_brute_force_expectations():
    posteriors = np.zeros_like(EMITTED)
    start_counts = np.zeros(3)
    transition_counts = np.zeros((3, 3))
    for rows in SEQUENCES:
        weights = paths(rows)
        for path, weight in weights.items():
            path_prob = weight / sum(weights.values())
            posteriors[rows, path] += path_prob
            start_counts[path[0]] += path_prob
            for transition in pairwise(path):
                transition_counts[transition] += path_prob
    layout = SequenceLayout(BOUNDS)
    actual = forward_backward(layout, START, TRANSITION, EMITTED[layout.order])
    assert actual.states[layout.place] == pytest.approx(posteriors)
    assert actual.first == pytest.approx(
        start_counts
    ) and actual.moves == pytest.approx(transition_counts)


@pytest.mark.parametrize("size", [0, 1, 5_000])
def test_hash_table_finds_only_inserted_keys(size):
    keys = RNG.integers(1, 2**64, size + 100, np.uint64)
    indices = HashTable.of_places(keys[:size]).get(keys, missing=-1)
    assert indices.tolist() == [*range(size), *[-1] * 100]
