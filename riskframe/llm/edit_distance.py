"""Myers' bit-parallel algorithm for finding the substring of a text with the minimum edit distance to a pattern.

Each column of the edit-distance matrix is stored as two bit vectors: the positive and the negative vertical deltas.
"""

import numpy as np

WORD_BITS = 64


def _next_column(match_mask, vert_pos, vert_neg):
    """Return the next column's vertical deltas, then its horizontal deltas. Accepts Python integers or NumPy arrays."""
    diag_zero = (
        (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
    )
    horiz_pos = vert_neg | ~(diag_zero | vert_pos)
    horiz_neg = vert_pos & diag_zero
    horiz_pos_shifted = horiz_pos << 1
    return (
        (horiz_neg << 1) | ~(diag_zero | horiz_pos_shifted),
        horiz_pos_shifted & diag_zero,
        horiz_pos,
        horiz_neg,
    )


def find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to a substring of `text`, and the end of the first such match."""
    char_masks: dict[str, int] = {}
    for position, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, char in enumerate(text, 1):
        vert_pos, vert_neg, horiz_pos, horiz_neg = _next_column(
            char_masks.get(char, 0), vert_pos & full_mask, vert_neg & full_mask
        )
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        if distance < best[0]:
            best = distance, end
            if not distance:
                break
    return best


def find_best_match_span(pattern: str, text: str) -> tuple[int, int, int]:
    """Return the best match as (distance, start, end). The start comes from running `find_best_match_end` backwards."""
    if (start := text.find(pattern)) >= 0:
        return 0, start, start + len(pattern)
    distance, end = find_best_match_end(pattern, text)
    _, length = find_best_match_end(
        pattern[::-1], text[max(0, end - len(pattern) - distance) : end][::-1]
    )
    return distance, end - length, end


def min_edit_distances(match_masks, lengths: np.ndarray) -> np.ndarray:
    """Return the minimum edit distances of many vectorized searches, for patterns of at most `WORD_BITS` characters.

    `match_masks` yields one array per text position: for each search, a bitmask of the matching pattern characters.
    """
    vert_pos = np.full(len(lengths), 2**WORD_BITS - 1, np.uint64)
    vert_neg = np.zeros(len(lengths), np.uint64)
    distances = lengths.astype(np.uint64)
    last_rows = distances - 1
    min_distances = distances.copy()
    for match_mask in match_masks:
        vert_pos, vert_neg, horiz_pos, horiz_neg = _next_column(
            match_mask, vert_pos, vert_neg
        )
        distances += (horiz_pos >> last_rows & 1) - (horiz_neg >> last_rows & 1)
        np.minimum(min_distances, distances, out=min_distances)
    return min_distances
