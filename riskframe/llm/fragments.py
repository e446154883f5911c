"""The alignment of a byte range under two tokenizers, as a monoid.

A boundary is a byte offset where both tokenizers end a token, and the tokens between adjacent boundaries form a group.
A token belongs to the range it ends in. Tokens up to the first boundary are an open prefix, since their group may have
started earlier, and tokens after the last are an open suffix. Appending the next range closes the group spanning both.
This merge is associative, so a text can be split at any offset and recombined with any reduction tree.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np

FRAGMENT_SCHEMA = """prefix_a binary, prefix_b binary, a_ids binary, b_ids binary, group_sizes binary, suffix_a binary,
               suffix_b binary, has_boundary boolean, is_broken boolean"""
SIZE_TYPE = np.dtype("<u4")
# Bit flags for which tokenizers end a token at a byte offset.
ONLY_A, ONLY_B, BOTH = 1, 2, 3


class Fragment(NamedTuple):
    """A partial alignment with packed token ids. `group_sizes` packs the A and B token counts of each closed group.

    Without a boundary all tokens are in the prefix, and `Fragment()` is the identity. `is_broken` marks a range whose
    tokens do not decode to its bytes; any merge with a broken fragment is also broken.
    """

    prefix_a: bytes = b""
    prefix_b: bytes = b""
    a_ids: bytes = b""
    b_ids: bytes = b""
    group_sizes: bytes = b""
    suffix_a: bytes = b""
    suffix_b: bytes = b""
    has_boundary: bool = False
    is_broken: bool = False

    def then(self, right: Self, bytes_per_id: int) -> Self:
        """Merge this fragment with the fragment of the next byte range."""
        if self.is_broken or right.is_broken:
            return Fragment(is_broken=True)
        if not self.has_boundary:
            return right._replace(
                prefix_a=self.prefix_a + right.prefix_a,
                prefix_b=self.prefix_b + right.prefix_b,
            )
        middle_a = self.suffix_a + right.prefix_a
        middle_b = self.suffix_b + right.prefix_b
        if not right.has_boundary:
            return self._replace(suffix_a=middle_a, suffix_b=middle_b)
        middle_sizes = np.array(
            [len(middle_a) // bytes_per_id, len(middle_b) // bytes_per_id], SIZE_TYPE
        ).tobytes()
        return self._replace(
            a_ids=self.a_ids + middle_a + right.a_ids,
            b_ids=self.b_ids + middle_b + right.b_ids,
            group_sizes=self.group_sizes + middle_sizes + right.group_sizes,
            suffix_a=right.suffix_a,
            suffix_b=right.suffix_b,
        )

    def closed(self, bytes_per_id: int) -> tuple[bytes, bytes, bytes]:
        """Return the A ids, B ids and group sizes of a fragment covering a whole text, whose start is also a boundary."""
        finalized = Fragment(has_boundary=True).then(self, bytes_per_id)
        return finalized.a_ids, finalized.b_ids, finalized.group_sizes


def fragments_between(
    token_ids: Sequence[np.ndarray],
    token_ends: Sequence[np.ndarray],
    starts: np.ndarray,
    stops: np.ndarray,
) -> Iterator[Fragment]:
    """Yield one fragment per byte range, given the ids and end offsets of the A and B tokens over the same bytes."""
    (a_ids, b_ids), end_flags = token_ids, end_marks(token_ends)
    # For each boundary, the number of A tokens and of B tokens before it.
    boundaries = np.column_stack(
        [np.flatnonzero(end_flags[ends] == BOTH) + 1 for ends in token_ends]
    )
    group_sizes = np.diff(boundaries, axis=0).astype(SIZE_TYPE)
    byte_ranges = np.column_stack([starts, stops])
    index_ranges = (
        np.searchsorted(offsets, byte_ranges, "right").tolist()
        for offsets in (*token_ends, token_ends[0][boundaries[:, 0] - 1])
    )
    for (a_start, a_stop), (b_start, b_stop), (boundary_start, boundary_stop) in zip(
        *index_ranges
    ):
        if boundary_start == boundary_stop:
            yield Fragment(
                a_ids[a_start:a_stop].tobytes(), b_ids[b_start:b_stop].tobytes()
            )
            continue
        (a_lo, b_lo), (a_hi, b_hi) = (
            boundaries[boundary_start].tolist(),
            boundaries[boundary_stop - 1].tolist(),
        )
        prefix, suffix = (a_ids[a_start:a_lo], b_ids[b_start:b_lo]), (
            a_ids[a_hi:a_stop],
            b_ids[b_hi:b_stop],
        )
        groups = (
            a_ids[a_lo:a_hi],
            b_ids[b_lo:b_hi],
            group_sizes[boundary_start : boundary_stop - 1],
        )
        yield Fragment(
            *(part.tobytes() for part in (*prefix, *groups, *suffix)), has_boundary=True
        )


def end_marks(token_ends: Sequence[np.ndarray]) -> np.ndarray:
    """Return a flag per byte offset for which tokenizers end a token there, or 0 if neither does."""
    flags = np.zeros(token_ends[0].max(initial=0) + 1, np.uint8)
    flags[token_ends[0]] = ONLY_A
    flags[token_ends[1]] += ONLY_B
    return flags
