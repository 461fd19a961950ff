"""Scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989).

Sequences are batched in time-major order, longest first, so each time step is a single matrix
product over all active sequences.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shelfproof.llm.batches import offsets, sum_per_sequence


class Hmm(NamedTuple):
    """HMM probabilities or expected counts. ``emission`` has shape (n_symbols, n_states)."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalized over all state paths."""
        positions, step_offsets, time_major = _to_time_major(symbols, lengths)
        _, scale = self._forward(time_major, step_offsets)
        return sum_per_sequence(np.log10(scale[positions, 0]), lengths)

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> "Hmm":
        """Compute the expected start, transition and emission counts (Baum-Welch E-step)."""
        _, step_offsets, time_major = _to_time_major(symbols, lengths)
        posterior, scale = self._forward(time_major, step_offsets)
        backward_weights = self.emission.take(time_major, axis=0)
        backward_weights /= scale
        transition_counts = np.zeros(self.transition.shape)
        transition_t = self.transition.T.copy()
        for step in reversed(range(len(step_offsets) - 2)):
            next_weights = backward_weights[
                step_offsets[step + 1] : step_offsets[step + 2]
            ]
            active = slice(step_offsets[step], step_offsets[step] + len(next_weights))
            alpha = posterior[active]
            weights = backward_weights[active]
            beta = next_weights.dot(transition_t)
            transition_counts += alpha.T.dot(next_weights)
            weights *= beta
            alpha *= beta
        emission_counts = [
            np.bincount(time_major, probs, len(self.emission)) for probs in posterior.T
        ]
        start_counts = posterior[: len(lengths)].sum(axis=0)
        return Hmm(
            start_counts,
            transition_counts * self.transition,
            np.column_stack(emission_counts),
        )

    def _forward(
        self, time_major: np.ndarray, step_offsets: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's filtered state distribution and probability given earlier tokens."""
        alpha = self.emission.take(time_major, axis=0)
        scale = np.empty((len(alpha), 1), alpha.dtype)
        ones = np.ones((len(self.start), 1), alpha.dtype)
        prior = self.start[None]
        for start, stop in pairwise(step_offsets):
            current = alpha[start:stop]
            current *= prior[: stop - start]
            current /= current.dot(ones, out=scale[start:stop])
            prior = current.dot(self.transition)
        return alpha, scale


def _to_time_major(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Return each token's time-major position, the time step offsets and the reordered symbols."""
    time_steps = np.arange(len(symbols)) - np.repeat(offsets(lengths)[:-1], lengths)
    step_offsets = offsets(np.bincount(time_steps))
    positions = step_offsets[time_steps] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    time_major = np.empty(len(symbols), np.intp)
    time_major[positions] = symbols
    return positions, step_offsets.tolist(), time_major
