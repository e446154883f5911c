"""Per-shard posting lists, partitioned into blocks of similar documents (an exact variant of Bruch et al., 2024).

Terms are ranked by descending document frequency within the shard. A query reaches each document through the posting
list of the rarest term they share, so a block only needs upper bounds for its own term and more frequent ones. A block
summary is the element-wise maximum of its documents' impacts: a `peak` for its own term and one entry for each more
frequent term among the top `width`. Any other term is bounded by the highest peak of its own list. Summaries are
quantized to one byte per entry and rounded up, so a block is skipped only if none of its documents can be in the top k.
"""

import numpy as np
import pyarrow as pa

from riskframe.llm.arrays import (
    from_binaries,
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    to_binaries,
)

MAX_IMPACT = 10**6
MAX_SHARD_DOCS = 2**16
POSTING_LISTS_SCHEMA = "rank int, n_docs int, docs binary, impacts binary, members binary, peaks binary, summaries binary"

_IMPACT_PER_LEVEL = -(-MAX_IMPACT // 255)
_SKETCH_DIMENSIONS = 8
_INITIAL_BLOCKS = 16
_LOOKUPS_PER_BATCH = 2**20


def build_blocked_lists(
    docs: np.ndarray,
    impacts: np.ndarray,
    offsets: np.ndarray,
    block_docs: int,
    width: int,
) -> dict[str, pa.Array]:
    """Build the `POSTING_LISTS_SCHEMA` columns from posting lists given as values and offsets, each sorted by document.

    `members` stores a second copy of each list's documents in block order. A single-block list is as cheap to score as
    to bound, so its summary contains only its peak.
    """
    lengths = np.diff(offsets)
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    levels = (-(-impacts // _IMPACT_PER_LEVEL)).astype(np.uint8)
    term_ranks = np.repeat(ranks, lengths)
    is_frequent = term_ranks < width
    vectors = np.zeros((docs.max() + 1, width), np.uint8)
    vectors[docs[is_frequent], term_ranks[is_frequent]] = levels[is_frequent]

    order = _cluster_postings(docs, offsets, _compute_sketches(vectors), block_docs)
    members, (block_starts, block_sizes, block_offsets) = docs[
        order
    ], _get_block_layout(offsets, block_docs)
    widths = np.where(lengths > block_docs, np.minimum(ranks, width), 0)
    block_widths = np.repeat(widths, np.diff(block_offsets))
    starts, sizes, n_entries = (
        array[block_widths > 0] for array in (block_starts, block_sizes, block_widths)
    )
    maxima = np.zeros((len(starts), width), np.uint8)
    for position in range(block_docs):
        np.maximum(
            maxima,
            vectors[members[starts + np.minimum(position, sizes - 1)]],
            out=maxima,
        )
    return {
        "rank": pa.array(ranks, pa.int32()),
        "n_docs": pa.array(lengths, pa.int32()),
        "docs": to_binaries(docs.astype(np.uint16), offsets),
        "impacts": to_binaries(impacts.astype(np.uint32), offsets),
        "members": to_binaries(members.astype(np.uint16), offsets),
        "peaks": to_binaries(
            np.maximum.reduceat(levels[order], block_starts), block_offsets
        ),
        "summaries": to_binaries(
            maxima[np.arange(width) < n_entries[:, None]],
            lengths_to_offsets(block_widths)[block_offsets],
        ),
    }


def _get_block_layout(
    offsets: np.ndarray, block_docs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each block's start index in the postings, each block's size, and the block offsets of each list."""
    n_blocks = -(-np.diff(offsets) // block_docs)
    starts = np.repeat(offsets[:-1], n_blocks) + block_docs * concat_ranges(
        np.zeros_like(n_blocks), n_blocks
    )
    return starts, np.diff(starts, append=offsets[-1]), lengths_to_offsets(n_blocks)


def _compute_sketches(vectors: np.ndarray) -> np.ndarray:
    """Project the document vectors onto their leading principal components, returning one row per component."""
    centred = vectors - vectors.mean(axis=0, dtype=np.float32)
    return (
        np.linalg.eigh(centred.T @ centred).eigenvectors.T[-_SKETCH_DIMENSIONS:]
        @ centred.T
    )


def _cluster_postings(
    docs: np.ndarray, offsets: np.ndarray, sketches: np.ndarray, block_docs: int
) -> np.ndarray:
    """Return a permutation that groups each list's postings into blocks of `block_docs` similar documents.

    Each list is recursively bisected along the direction in which its documents vary most, estimated with one 2-means
    iteration. Each round of splits is vectorized across all lists.
    """
    order = np.arange(len(docs))
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    while (needs_split := lengths > block_docs).any():
        starts = starts[needs_split]
        lengths = lengths[needs_split]
        positions = concat_ranges(starts, lengths)
        cluster_offsets = lengths_to_offsets(lengths)
        points = sketches.take(docs[order[positions]], axis=1)
        centroids = np.add.reduceat(
            points, cluster_offsets[:-1], axis=1
        ) / lengths.astype(np.float32)
        points -= np.repeat(centroids, lengths, axis=1)
        projections = np.einsum(
            "dp,dp->p",
            points,
            np.repeat(points[:, cluster_offsets[:-1]], lengths, axis=1),
        )
        directions = np.add.reduceat(
            points * np.sign(projections), cluster_offsets[:-1], axis=1
        )
        projections = np.einsum(
            "dp,dp->p", points, np.repeat(directions, lengths, axis=1)
        )
        order[positions] = order[positions][
            np.lexsort((projections, row_indices(cluster_offsets)))
        ]
        left_sizes = -(-lengths // block_docs) // 2 * block_docs
        starts = np.concatenate([starts, starts + left_sizes])
        lengths = np.concatenate([left_sizes, lengths - left_sizes])
    return order


class BlockedPostingLists:
    """A searchable subset of one shard's posting lists, sorted by rank. `n_blocks_read` counts the blocks scored."""

    def __init__(self, lists: pa.Table, block_docs: int):
        docs, offsets = from_binaries(lists["docs"], np.uint16)
        self.n_docs = int(docs.max(initial=0)) + 1
        self.n_blocks_read = 0
        self.ranks = lists["rank"].to_numpy()
        self.keys = row_indices(offsets) * MAX_SHARD_DOCS + docs
        self.impacts, _ = from_binaries(lists["impacts"], np.uint32)
        self.members, _ = from_binaries(lists["members"], np.uint16)
        self.peaks, _ = from_binaries(lists["peaks"])
        self.summaries, summary_offsets = from_binaries(lists["summaries"])
        self.block_starts, self.block_sizes, self.block_offsets = _get_block_layout(
            offsets, block_docs
        )
        self.n_blocks = np.diff(self.block_offsets)
        self.widths = np.diff(summary_offsets) // self.n_blocks
        self.summary_starts = lengths_to_offsets(np.repeat(self.widths, self.n_blocks))
        self.list_peaks = np.maximum.reduceat(self.peaks, self.block_offsets[:-1])

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int, min_score: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` documents scoring at least `min_score`, with scores. `terms` are ascending list indices."""
        blocks, bounds = self.bounds(terms, weights)
        block_order = np.argsort(-bounds, kind="stable")
        blocks = blocks[block_order]
        bounds = bounds[block_order]
        scores, n_read = np.full(self.n_docs, -1), 0
        while n_read < (n_candidates := np.count_nonzero(bounds >= min_score)):
            batch = blocks[n_read : min(2 * n_read + _INITIAL_BLOCKS, n_candidates)]
            docs = self.members[
                concat_ranges(self.block_starts[batch], self.block_sizes[batch])
            ]
            docs = np.unique(docs[scores[docs] < 0])
            scores[docs] = self._scores(terms, weights, docs)
            if k <= len(scores):
                min_score = max(min_score, np.partition(scores, -k)[-k])
            n_read += len(batch)
        self.n_blocks_read += n_read
        docs = np.flatnonzero(scores >= min_score)
        docs = docs[np.argsort(-scores[docs], kind="stable")[:k]]
        return docs, scores[docs]

    def bounds(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the blocks of `terms` and their score upper bounds, valid for documents with no rarer query term."""
        blocks = concat_ranges(self.block_offsets[terms], self.n_blocks[terms])
        term_indices = np.repeat(np.arange(len(terms)), self.n_blocks[terms])
        n_summarised = np.searchsorted(self.ranks[terms], self.widths[terms])[
            term_indices
        ]
        peak_cumsum = lengths_to_offsets(weights * self.list_peaks[terms])
        bounds = (
            weights[term_indices] * self.peaks[blocks]
            + peak_cumsum[term_indices]
            - peak_cumsum[n_summarised]
        )
        summarised = np.arange(n_summarised.max(initial=0))
        entries = self.summaries.take(
            self.summary_starts[blocks, None] + self.ranks[terms[summarised]],
            mode="clip",
        )
        bounds += (entries * (summarised < n_summarised[:, None])) @ weights[summarised]
        return blocks, bounds * _IMPACT_PER_LEVEL

    def _scores(
        self, terms: np.ndarray, weights: np.ndarray, docs: np.ndarray
    ) -> np.ndarray:
        scores = np.zeros(len(docs), np.int64)
        batch_size = _LOOKUPS_PER_BATCH // max(len(docs), 1)
        for start in range(0, len(terms), batch_size):
            lookup_keys = (
                terms[start : start + batch_size, None] * MAX_SHARD_DOCS + docs
            )
            indices = np.minimum(
                np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
            )
            scores += weights[start : start + batch_size] @ (
                self.impacts[indices] * (self.keys[indices] == lookup_keys)
            )
        return scores
