"""Multi-pattern search for short substrings (pieces), using an index of a few integers per piece.

Each piece is indexed by its seed: the low bytes of its first few code points, packed into one integer. Every text
position is prefiltered against a bitmap of seed hashes, and the few candidates are verified code point by code point.
"""

from collections.abc import Iterator

import numpy as np

from riskframe.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges

# Each seed length in use costs one pass over the text.
_SEED_LENGTHS = np.array([1, 2, 4, 6, 8], np.uint64)
_HITS_PER_BATCH = 2**14
_COUNTER_BITS = 22


def _pack_windows(code_points: np.ndarray) -> np.ndarray:
    """Pack the low bytes of the eight code points starting at each position into a uint64."""
    low_bytes = np.concatenate([code_points.astype(np.uint8), np.zeros(8, np.uint8)])
    return np.ndarray(len(code_points), "<u8", low_bytes, strides=1)


def _hash_seeds(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return (windows & ~np.uint64(0) >> 64 - 8 * lengths) * GOLDEN_GAMMA


def get_seed_lengths(piece_lengths: np.ndarray) -> np.ndarray:
    return _SEED_LENGTHS[np.searchsorted(_SEED_LENGTHS, piece_lengths, "right") - 1]


def count_repeats(code_points: np.ndarray, length: int) -> np.ndarray:
    """Count the other occurrences of the n-gram of size `length` at each position. Hash collisions may overcount."""
    buckets = (
        _hash_seeds(_pack_windows(code_points), np.uint64(length)) >> 64 - _COUNTER_BITS
    ).view(np.int64)
    return np.bincount(buckets)[buckets] - 1


class PieceFinder:
    """Search index over the substrings of `code_points` defined by `starts` and `lengths`."""

    def __init__(
        self, code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ):
        self.points = code_points
        self.starts = starts
        self.lengths = lengths
        seed_lengths = get_seed_lengths(lengths)
        hashes = _hash_seeds(_pack_windows(code_points)[starts], seed_lengths)
        self.seed_lengths = np.unique(seed_lengths)
        self.by_seed = np.argsort(hashes)
        self.seeds = np.sort(hashes)
        n_bits = max(len(starts).bit_length() + 4, 18)
        self.shift = 64 - n_bits
        self.may_be_seed = np.zeros(2**n_bits, bool)
        self.may_be_seed[hashes >> self.shift] = True

    def hits(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all exact matches in the code points of `text`, as bounded batches of (positions, piece indices)."""
        windows = _pack_windows(text)
        for length in self.seed_lengths:
            hashes = _hash_seeds(windows, length)
            positions = np.flatnonzero(
                self.may_be_seed.take((hashes >> self.shift).view(np.int64))
            )
            lower_bounds, upper_bounds = (
                np.searchsorted(self.seeds, hashes[positions], side)
                for side in ("left", "right")
            )
            offsets = lengths_to_offsets(upper_bounds - lower_bounds)
            for batch_start in range(0, offsets[-1], _HITS_PER_BATCH):
                candidate_indices = np.arange(
                    batch_start, min(batch_start + _HITS_PER_BATCH, offsets[-1])
                )
                position_indices = (
                    np.searchsorted(offsets, candidate_indices, "right") - 1
                )
                piece_indices = self.by_seed[
                    lower_bounds[position_indices]
                    + candidate_indices
                    - offsets[position_indices]
                ]
                if (
                    is_match := self._occur_at(
                        text, positions[position_indices], piece_indices
                    )
                ).any():
                    yield positions[position_indices][is_match], piece_indices[is_match]

    def _occur_at(
        self, text: np.ndarray, positions: np.ndarray, piece_indices: np.ndarray
    ) -> np.ndarray:
        lengths = self.lengths[piece_indices]
        is_equal = (
            text.take(concat_ranges(positions, lengths), mode="clip")
            == self.points[concat_ranges(self.starts[piece_indices], lengths)]
        )
        return np.logical_and.reduceat(is_equal, lengths_to_offsets(lengths)[:-1]) & (
            positions + lengths <= len(text)
        )
