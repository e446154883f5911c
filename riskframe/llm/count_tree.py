"""An R-tree over count vectors, for set similarity search within a single task.

Tokens are hashed into groups, and each set is represented by its vector of token counts per group. The overlap of two
sets is at most the sum of their element-wise minima. Computed against the upper corner of a bounding box, that sum
bounds the overlap with every set inside, so whole subtrees can be pruned. The remaining candidates are verified
token by token.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from riskframe.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    row_sums,
)

_FANOUT = 16
# The overlap bound is tight only when each group has few tokens.
_TOKENS_PER_GROUP = 4


class TokenSets(NamedTuple):
    """Sets of 64-bit hashes. Tokens unique to one set may be omitted, as long as `sizes` still counts them."""

    ids: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray

    def each(self) -> Iterator[tuple[int, int, np.ndarray]]:
        return zip(
            self.ids.tolist(),
            self.sizes.tolist(),
            np.split(self.tokens, self.offsets[1:-1]),
        )


def is_similar(overlap, size, other_size, percent: int):
    """Return whether the Jaccard similarity is at least `percent`, using exact integer arithmetic."""
    return 100 * overlap >= percent * (size + other_size - overlap)


class CountTree:
    def __init__(self, sets: TokenSets):
        self.sets = sets
        self.n_groups = max(
            _FANOUT, len(sets.tokens) // len(sets.ids) // _TOKENS_PER_GROUP
        )
        flat_indices = (
            row_indices(sets.offsets) * self.n_groups + sets.tokens % self.n_groups
        )
        vectors = (
            np.bincount(flat_indices, minlength=len(sets.ids) * self.n_groups)
            .astype(np.int32)
            .reshape(len(sets.ids), -1)
        )
        self.order = _packing_order(
            np.column_stack([sets.sizes, vectors]), np.arange(len(vectors))
        )
        # Per level, root first: each node's upper corner and minimum set size. Node i owns the i-th run of children.
        self.levels = [(vectors[self.order], sets.sizes[self.order])]
        while len(self.levels[0][1]) > _FANOUT:
            upper_corners, sizes = self.levels[0]
            child_starts = np.arange(0, len(sizes), _FANOUT)
            self.levels.insert(
                0,
                (
                    np.maximum.reduceat(upper_corners, child_starts),
                    np.minimum.reduceat(sizes, child_starts),
                ),
            )
        self.vocabulary, self.token_numbers = np.unique(
            sets.tokens, return_inverse=True
        )
        self.marks = np.zeros(len(self.vocabulary), bool)

    def candidates(self, tokens: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Return the rows that cannot be pruned, in descending order of their overlap bound."""
        query_vector = np.bincount(
            tokens % self.n_groups, minlength=self.n_groups
        ).astype(np.int32)
        nodes = np.zeros(1, np.int64)
        for upper_corners, min_sizes in self.levels:
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(upper_corners)]
            bounds = np.minimum(upper_corners[nodes], query_vector).sum(axis=1)
            is_candidate = is_similar(
                bounds, size, np.maximum(min_sizes[nodes], bounds), percent
            )
            nodes = nodes[is_candidate]
            bounds = bounds[is_candidate]
        return self.order[nodes[np.argsort(-bounds, kind="stable")]]

    def overlaps(self, tokens: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the exact size of the intersection of `tokens` with each of the rows."""
        vocab_indices = np.searchsorted(self.vocabulary, tokens) % len(self.vocabulary)
        vocab_indices = vocab_indices[self.vocabulary[vocab_indices] == tokens]
        starts = self.sets.offsets[rows]
        lengths = self.sets.offsets[rows + 1] - starts
        self.marks[vocab_indices] = True
        is_match = self.marks[self.token_numbers[concat_ranges(starts, lengths)]]
        self.marks[vocab_indices] = False
        return row_sums(is_match, lengths_to_offsets(lengths), np.int64)


def _packing_order(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order rows for top-down bulk loading: sort by the widest dimension, split into full subtrees, and recurse."""
    if len(rows) <= _FANOUT:
        return rows
    rows = rows[
        np.argsort(vectors[rows, np.ptp(vectors[rows], axis=0).argmax()], kind="stable")
    ]
    subtree_size = _FANOUT
    while subtree_size * _FANOUT < len(rows):
        subtree_size *= _FANOUT
    children = np.split(rows, range(subtree_size, len(rows), subtree_size))
    return np.concatenate([_packing_order(vectors, child) for child in children])


def all_links(
    held: TokenSets, probes: TokenSets, percent: int
) -> Iterator[tuple[int, int, float]]:
    """Yield (held id, probe id, similarity) for each pair with held id < probe id and at least `percent` similarity."""
    tree = CountTree(held)
    for probe_id, size, tokens in probes.each():
        rows = tree.candidates(tokens, size, percent)
        rows = rows[held.ids[rows] < probe_id]
        overlaps = tree.overlaps(tokens, rows)
        for row, overlap in zip(rows.tolist(), overlaps.tolist()):
            if is_similar(overlap, size, held.sizes[row], percent):
                yield held.ids[row], probe_id, overlap / (
                    size + held.sizes[row] - overlap
                )


def spanning_links(
    held: TokenSets, probes: TokenSets, percent: int
) -> Iterator[tuple[int, int]]:
    """Return a spanning forest that connects whatever `all_links` would, as (id, smallest id in its local component).

    Sets that are known to be connected may share an id. Pairs already in the same component are skipped, so a cluster
    of near-duplicates costs about one comparison per member.
    """
    tree = CountTree(held)
    ids, labels = np.unique(np.concatenate([held.ids, probes.ids]), return_inverse=True)
    initial_labels = labels.copy()
    for probe_index, (_, size, tokens) in enumerate(probes.each(), len(held.ids)):
        rows = tree.candidates(tokens, size, percent)
        batch_size = 1
        while len(rows := rows[labels[rows] != labels[probe_index]]):
            batch = rows[:batch_size]
            rows = rows[batch_size:]
            batch_size = 8 * batch_size
            matches = batch[
                is_similar(
                    tree.overlaps(tokens, batch), size, held.sizes[batch], percent
                )
            ]
            if len(matches):
                labels_to_merge = labels[[*matches, probe_index]]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    is_relabelled = labels != initial_labels
    return iter(
        set(
            zip(
                ids[initial_labels[is_relabelled]].tolist(),
                ids[labels[is_relabelled]].tolist(),
            )
        )
    )
