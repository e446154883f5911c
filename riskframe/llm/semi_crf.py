"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a token sequence into typed segments and individual outside tokens. Its score is the sum of each
segment's feature weights for its type, plus a transition weight for each pair of adjacent labels. Features cover whole
segments, so boundaries and types are predicted jointly.
"""

import random
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

N_FEATURES = 2**17
_OUTSIDE = 0


class CandidateSegments(NamedTuple):
    """Candidate segments ending at the same token, each with a start index and a row of feature indices."""

    firsts: list[int]
    features: np.ndarray


class Segment(NamedTuple):
    first: int
    last: int
    type: int


@dataclass(frozen=True)
class SemiCRF:
    """Semi-Markov CRF model. Both axes of `transitions` list the outside label first, then the segment types."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[Sequence[CandidateSegments], Sequence[Segment]]],
        n_types: int,
        n_epochs: int = 2,
        learning_rate: float = 0.15,
    ) -> "SemiCRF":
        """Maximise the conditional likelihood of each example's segments by stochastic gradient ascent."""
        model = cls(
            np.zeros((N_FEATURES, n_types), np.float32),
            np.zeros((n_types + 1, n_types + 1)),
        )
        rng = random.Random(0)
        shuffled_examples = [
            example
            for _ in range(n_epochs)
            for example in rng.sample(examples, len(examples))
        ]
        for step, (lattice, segments) in enumerate(shuffled_examples):
            model._learn(
                lattice, segments, learning_rate * (1 - step / len(shuffled_examples))
            )
        return model

    def decode(self, lattice: Iterable[CandidateSegments]) -> list[Segment]:
        """Return the segments of the highest-scoring labelling using Viterbi decoding.

        `start_scores[i][label]` is the best score of any path on which `label` starts at token i.
        """
        start_scores = [self.transitions[_OUTSIDE]]
        backpointers = []
        for last, (firsts, features) in enumerate(lattice):
            end_scores = self._only_outside(start_scores[last])
            best_starts = np.full(len(self.transitions), last)
            if firsts:
                path_scores = np.array(
                    [start_scores[first][1:] for first in firsts]
                ) + self.weights[features].sum(axis=1)
                end_scores[1:], best_starts[1:] = path_scores.max(axis=0), np.take(
                    firsts, path_scores.argmax(axis=0)
                )
            transition_scores = end_scores[:, None] + self.transitions
            prev_labels = transition_scores.argmax(axis=0)
            start_scores.append(transition_scores.max(axis=0))
            backpointers.append(
                np.array([prev_labels, best_starts[prev_labels]], np.int32)
            )

        segments = []
        stop = len(backpointers)
        label = _OUTSIDE
        while stop:
            label, first = backpointers[stop - 1][:, label].tolist()
            if label != _OUTSIDE:
                segments.append(Segment(first, stop - 1, label - 1))
            stop = first
        return segments[::-1]

    def posteriors(
        self, lattice: Sequence[CandidateSegments], segments: Iterable[Segment]
    ) -> list[float]:
        """Return each segment's marginal probability, summed over all labellings that contain it."""
        marginals, _ = self._expectations(lattice)
        return [
            float(marginals[last][lattice[last].firsts.index(first), kind])
            for first, last, kind in segments
        ]

    def _expectations(
        self, lattice: Sequence[CandidateSegments]
    ) -> tuple[dict[int, np.ndarray], np.ndarray]:
        """Return the marginals per candidate and type, keyed by last token, and the expected transition counts."""
        start_scores = np.empty((len(lattice) + 1, len(self.transitions)))
        forward = []
        start_scores[0] = self.transitions[_OUTSIDE]
        for last, (firsts, features) in enumerate(lattice):
            end_scores = self._only_outside(start_scores[last])
            path_scores = None
            if firsts:
                path_scores = start_scores[firsts, 1:] + self.weights[features].sum(
                    axis=1
                )
                end_scores[1:] = np.logaddexp.reduce(path_scores)
                path_scores = np.exp(path_scores - end_scores[1:])
            transition_scores = end_scores[:, None] + self.transitions
            start_scores[last + 1] = np.logaddexp.reduce(transition_scores)
            forward.append(
                (path_scores, np.exp(transition_scores - start_scores[last + 1]))
            )

        # Backward pass: propagate the probability that a label starts at each token through the normalised forward scores.
        start_probs = np.zeros_like(start_scores)
        marginals = {}
        transition_counts = np.zeros_like(self.transitions)
        start_probs[-1, _OUTSIDE] = 1
        for last in reversed(range(len(lattice))):
            firsts, (path_scores, transition_scores) = (
                lattice[last].firsts,
                forward[last],
            )
            pair_probs = transition_scores * start_probs[last + 1]
            transition_counts += pair_probs
            end_probs = pair_probs.sum(axis=1)
            start_probs[last, _OUTSIDE] += end_probs[_OUTSIDE]
            if firsts:
                marginals[last] = path_scores * end_probs[1:]
                start_probs[firsts, 1:] += marginals[last]
        return marginals, transition_counts

    def _learn(
        self,
        lattice: Sequence[CandidateSegments],
        segments: Sequence[Segment],
        learning_rate: float,
    ) -> None:
        """Take one gradient step. The gradient is the true labelling's counts minus the expected counts."""
        marginals, transition_counts = self._expectations(lattice)
        self.transitions[...] -= learning_rate * transition_counts
        for last, probs in marginals.items():
            np.subtract.at(
                self.weights,
                lattice[last].features,
                (learning_rate * probs[:, None]).astype(np.float32),
            )

        labels = [[_OUTSIDE] for _ in lattice]
        for first, last, segment_type in segments:
            firsts, features = lattice[last]
            np.add.at(
                self.weights,
                (features[firsts.index(first)], segment_type),
                learning_rate,
            )
            labels[first : last + 1] = [[segment_type + 1]] + [[]] * (last - first)
        path = [
            _OUTSIDE,
            *(label for token_labels in labels for label in token_labels),
            _OUTSIDE,
        ]
        np.add.at(self.transitions, (path[:-1], path[1:]), learning_rate)
        # Fix outside transitions at zero. A positive weight would accumulate per token and penalise long segments.
        self.transitions[_OUTSIDE] = self.transitions[:, _OUTSIDE] = 0

    def _only_outside(self, start_scores: np.ndarray) -> np.ndarray:
        end_scores = np.full(len(self.transitions), -np.inf)
        end_scores[_OUTSIDE] = start_scores[_OUTSIDE]
        return end_scores
