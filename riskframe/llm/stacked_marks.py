"""Incremental rescanning of a character with many combining marks, in time linear in the number of marks.

Unicode normalisation sorts marks by combining class, so a new mark can be inserted into text that was already scanned.
Only the first few marks of each class can compose with the base character. Those are normalised with it, and the rest
are appended to a per-class queue. Queue scans are memoised by (position, state), so a rescan skips repeated work.
"""

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable
from itertools import pairwise

# Maps (state, characters) to (next state, number of tokens added).
TransitionFn = Callable[[Hashable, str], tuple[Hashable, int]]

# No precomposed character contains more than three combining marks.
_NORMALISED_PER_CLASS = 4


class _MarkQueue:
    def __init__(self):
        self.marks: list[str] = []
        self.jumps: dict[tuple[int, Hashable], tuple[int, Hashable, int]] = {}

    def read(self, state: Hashable, advance: TransitionFn) -> tuple[Hashable, int]:
        pos, n_tokens, visited = 0, 0, []
        while pos < len(self.marks):
            visited.append((pos, state, n_tokens))
            pos, state, n_added = self.jumps.get((pos, state)) or (
                pos + 1,
                *advance(state, self.marks[pos]),
            )
            n_tokens += n_added
        for prev_pos, prev_state, prev_n_tokens in visited:
            self.jumps[prev_pos, prev_state] = pos, state, n_tokens - prev_n_tokens
        return state, n_tokens


class StackedMarks:
    def __init__(
        self, cluster: str, normalise: Callable[[str], str], advance: TransitionFn
    ):
        self.head = cluster
        self.normalise = normalise
        self.advance = advance
        self.n_in_head = Counter()
        self.queues = defaultdict(_MarkQueue)
        # Segments of the normalised head, each paired with the combining class whose queue is scanned after it.
        self.parts: list[tuple[str, int]] = []

    def read(self, state: Hashable, new_marks: str) -> tuple[Hashable, int]:
        """Append normalised marks and return the result of `advance` from `state` over the whole normalised cluster."""
        for mark in new_marks:
            self._add(mark, unicodedata.combining(mark))
        n_tokens = 0
        for chars, combining_class in self.parts:
            state, n_head_tokens = self.advance(state, chars)
            state, n_queue_tokens = self.queues[combining_class].read(
                state, self.advance
            )
            n_tokens += n_head_tokens + n_queue_tokens
        return state, n_tokens

    def _add(self, mark: str, combining_class: int) -> None:
        if self.n_in_head[combining_class] == _NORMALISED_PER_CLASS:
            self.queues[combining_class].marks.append(mark)
            return
        self.n_in_head[combining_class] += 1
        self.head += mark
        normalised = self.normalise(self.head)
        class_ends = {
            unicodedata.combining(char): pos
            for pos, char in enumerate(normalised, start=1)
        }
        parts = (
            normalised[start:stop]
            for start, stop in pairwise([0, *sorted(class_ends.values())])
        )
        self.parts = [(chars, unicodedata.combining(chars[-1])) for chars in parts]
