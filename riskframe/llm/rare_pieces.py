"""Adjust the boundaries between a passage's pieces to minimise spurious matches.

The pigeonhole principle holds for any boundaries, so they affect performance but never the result. Each piece's match
rate is estimated with a character-level Markov chain fitted on the passages themselves, which share their language and
common phrases with the texts that contain them. Dynamic programming finds the boundaries that minimise the sum of
these estimates.
"""

import numpy as np

from riskframe.llm.piece_hits import count_repeats, get_seed_lengths

_CONTEXT_LENGTH = 4
_MAX_SHIFT = 4
# Pseudocount weight of the lower-order estimate, whose context is one character shorter.
_SMOOTHING = 4
_ALPHABET_SIZE = 32
_PASSAGES_PER_BATCH = 4096


class RarityModel:
    """Markov model of the probability that a piece of `code_points` occurs at a given position in similar text."""

    def __init__(self, code_points: np.ndarray):
        probs = np.full(len(code_points), 1 / _ALPHABET_SIZE, np.float32)
        context_counts = len(code_points)
        self.openings = np.zeros(len(code_points), np.float32)
        log_probs = 0
        for length in range(1, _CONTEXT_LENGTH + 2):
            # For the n-gram starting at each position, estimate the probability of its last character given the rest.
            counts = count_repeats(code_points, length).astype(np.float32)
            probs = (counts + _SMOOTHING * np.roll(probs, -1)) / (
                np.maximum(context_counts, counts) + _SMOOTHING
            )
            self.openings += log_probs
            context_counts, log_probs = counts, np.log(probs)
        self.steps = np.cumsum(np.append(0.0, log_probs))

    def chances(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        log_probs = self.steps.take(
            np.maximum(ends - _CONTEXT_LENGTH, starts), mode="clip"
        ) - self.steps.take(starts, mode="clip")
        return np.exp(self.openings.take(starts, mode="clip") + log_probs)

    def best_cuts(self, boundaries: np.ndarray) -> np.ndarray:
        """Optimise the interior piece boundaries, given one passage per row.

        Seeds are never shortened, because each distinct seed length requires another pass.
        """
        batches = np.split(
            boundaries, range(_PASSAGES_PER_BATCH, len(boundaries), _PASSAGES_PER_BATCH)
        )
        return np.concatenate([self._best_cuts(batch) for batch in batches])

    def _best_cuts(self, boundaries: np.ndarray) -> np.ndarray:
        min_lengths = get_seed_lengths(np.diff(boundaries).min(axis=1))
        shifts = np.arange(-_MAX_SHIFT, _MAX_SHIFT + 1)
        # Per passage and shift of the current boundary: the minimum cost so far and a backpointer to the previous shift.
        min_costs = np.where(shifts == 0, 0, np.inf)[None]
        backpointers = []
        for left, right in zip(boundaries.T, boundaries.T[1:]):
            starts = (left[:, None] + shifts)[:, :, None]
            ends = (right[:, None] + shifts)[:, None, :]
            is_allowed = ends - starts >= min_lengths[:, None, None]
            costs = min_costs[:, :, None] + np.where(
                is_allowed, self.chances(starts, ends), np.inf
            )
            min_costs = costs.min(axis=1)
            backpointers.append(costs.argmin(axis=1))
        best_path = [np.full(len(boundaries), _MAX_SHIFT)]
        for pointers in reversed(backpointers):
            best_path.append(pointers[np.arange(len(boundaries)), best_path[-1]])
        return boundaries + shifts[np.column_stack(best_path[::-1])]
