"""Forward-backward and Viterbi algorithms, vectorized over batches of sequences.

Sequences are packed in time-major order, longest first. The sequences still active at a time step
form a contiguous slice, so each step is a single array operation with no padding.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from friperie.llm.batches import lengths_to_bounds, segment_ids


class SequenceLayout:
    """Packed, time-major layout of the sequences between consecutive `bounds`."""

    def __init__(self, bounds: np.ndarray):
        lengths = np.diff(bounds)
        seq_ids = segment_ids(bounds)
        time_steps = np.arange(len(seq_ids)) - bounds[seq_ids]
        starts = lengths_to_bounds(np.bincount(time_steps))
        # `place` maps each element to its packed index; `order` is the inverse permutation.
        self.place = (
            starts[time_steps] + (-lengths).argsort(kind="stable").argsort()[seq_ids]
        )
        self.order = np.empty_like(self.place)
        self.order[self.place] = np.arange(len(seq_ids))
        self._starts = starts.tolist()

    def steps(self) -> Iterator[tuple[slice | None, slice]]:
        """Yield (previous, current) rows of each step's active sequences; previous starts as None."""
        prev_start = None
        for start, end in zip(self._starts, self._starts[1:]):
            prev_rows = (
                None
                if prev_start is None
                else slice(prev_start, prev_start + end - start)
            )
            yield prev_rows, slice(start, end)
            prev_start = start


class Expectations(NamedTuple):
    """Posterior state probabilities per row, and expected initial-state and transition counts."""

    states: np.ndarray
    first: np.ndarray
    moves: np.ndarray


def forward_backward(
    layout: SequenceLayout,
    start: np.ndarray,
    transition: np.ndarray,
    emissions: np.ndarray,
) -> Expectations:
    """Run the scaled forward-backward algorithm. Weights need not sum to 1.

    `emissions` has one row of per-state weights for each element, in `layout` order.
    """
    state_probs = np.empty_like(emissions)
    scale = np.empty((len(emissions), 1), emissions.dtype)
    steps = list(layout.steps())
    ones = np.ones((len(start), 1), emissions.dtype)
    for prev_rows, rows in steps:
        joint = emissions[rows] * (
            state_probs[prev_rows] @ transition if prev_rows else start
        )
        scale[rows] = joint @ ones
        np.divide(joint, scale[rows], out=state_probs[rows])

    transition_sums = np.zeros(transition.shape)
    beta = np.ones((steps[0][1].stop if steps else 0, len(start)), emissions.dtype)
    for prev_rows, rows in reversed(steps):
        active_beta = beta[: rows.stop - rows.start]
        state_probs[rows] *= active_beta
        if prev_rows:
            weighted_beta = emissions[rows] * active_beta / scale[rows]
            transition_sums += state_probs[prev_rows].T @ weighted_beta
            active_beta[:] = weighted_beta @ transition.T
    return Expectations(
        state_probs, state_probs[: len(beta)].sum(axis=0), transition_sums * transition
    )


def forward_log10(
    symbols: np.ndarray,
    bounds: np.ndarray,
    start: np.ndarray,
    transition: np.ndarray,
    emission: np.ndarray,
) -> np.ndarray:
    """Return the log10 probability of each symbol given the preceding symbols in its sequence.

    These are the forward algorithm's scale factors, so they do not underflow on long sequences.
    """
    layout = SequenceLayout(bounds)
    symbols, scale, ones = (
        symbols[layout.order],
        np.empty(len(symbols)),
        np.ones(len(start)),
    )
    prior = start[None]
    for _, rows in layout.steps():
        joint = emission.take(symbols[rows], axis=0)
        joint *= prior[: len(joint)]
        scale[rows] = total = joint @ ones
        joint /= total[:, None]
        prior = joint @ transition
    return np.log10(scale)[layout.place]


def viterbi(
    scores: np.ndarray, bounds: np.ndarray, start: np.ndarray, transition: np.ndarray
) -> np.ndarray:
    """Return each element's state on the highest-scoring path, breaking ties by lowest state index."""
    layout = SequenceLayout(bounds)
    best_scores = scores[layout.order]
    backpointers = np.zeros(scores.shape, np.uint8)
    steps = list(layout.steps())
    for prev_rows, rows in steps:
        candidate_scores = (
            best_scores[prev_rows, :, None] + transition
            if prev_rows
            else start[None, None]
        )
        backpointers[rows] = candidate_scores.argmax(axis=1)
        best_scores[rows] += candidate_scores.max(axis=1)
    path = best_scores.argmax(axis=1)
    for prev_rows, rows in reversed(steps[1:]):
        path[prev_rows] = np.take_along_axis(
            backpointers[rows], path[rows, None], axis=1
        )[:, 0]
    return path[layout.place]
