"""Vectorised text normalisation, word splitting and hashing."""

import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.arrays import from_lists, mix64, lengths_to_offsets, concat_ranges

SPACE = ord(" ")
MAX_CACHE_BYTES = 64 * 2**20


class NormalizedTexts(NamedTuple):
    """Code points of texts normalised to lowercase words, each followed by a single space."""

    points: np.ndarray
    offsets: np.ndarray
    # The index of each code point in its original text.
    origins: np.ndarray

    def joined(self) -> str:
        return self.points.tobytes().decode("utf-32-le")


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def fold(texts: Sequence[str], categories: str = "LMN") -> NormalizedTexts:
    """Normalise texts to lowercase words: runs of the Unicode `categories` (default: letters, marks and numbers)."""
    code_points = to_code_points(" ".join([*texts, ""]))
    starts = lengths_to_offsets([len(text) + 1 for text in texts])
    counts = np.bincount(code_points)
    lookup = np.full(len(counts), SPACE, np.uint32)
    for code_point in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code_point))[0] in categories:
            lookup[code_point] = ord(chr(code_point).lower()[0])
    code_points = lookup[code_points]
    in_word = code_points != SPACE
    keep_indices = np.flatnonzero(in_word | np.roll(in_word, 1))
    offsets = np.searchsorted(keep_indices, starts)
    return NormalizedTexts(
        code_points[keep_indices],
        offsets,
        keep_indices - np.repeat(starts[:-1], np.diff(offsets)),
    )


def is_ascii_space(code_units: np.ndarray) -> np.ndarray:
    return (code_units == SPACE) | (
        (code_units >= ord("\t")) & (code_units <= ord("\r"))
    )


def hash_spans(
    code_units: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each span of bytes or code points. Spans must be non-empty."""
    positions = concat_ranges(np.zeros_like(starts), lengths)
    packed = (positions << 21) | code_units[positions + np.repeat(starts, lengths)]
    return mix64(np.add.reduceat(mix64(packed), lengths_to_offsets(lengths)[:-1]))


class WordCache:
    """Memoises an expensive function over words delimited by ASCII whitespace.

    `compute` takes sorted words and returns a list of integers for each. The cache is cleared when it exceeds
    `max_bytes`, which forces recomputation but does not affect results.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Sequence],
        value_type: pa.DataType,
        max_bytes=MAX_CACHE_BYTES,
    ):
        self.compute = compute
        self.list_type = pa.list_(value_type)
        self.max_bytes = max_bytes
        self._forget()

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated per-word results for each text, as (values, offsets)."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        values, word_offsets = self.of_words(word_lists.flatten())
        return values, word_offsets[word_lists.offsets.to_numpy()]

    def of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the results for words that the caller has already split, as (values, offsets)."""
        words = words.dictionary_encode()
        cache_indices = self._places(words.dictionary)
        return from_lists(self.results.take(cache_indices).take(words.indices))

    def _places(self, distinct_words: pa.Array) -> np.ndarray:
        if self.words.nbytes + self.results.nbytes > self.max_bytes:
            self._forget()
        # Arrow builds a hash table from the second argument on every call, so pass the smaller array there.
        query_indices = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[query_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(distinct_words.take(misses)).to_numpy()]
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        self.results = pa.concat_arrays(
            [
                self.results,
                pa.array(self.compute(new_words.to_pylist()), self.list_type),
            ]
        )
        self.words = pa.concat_arrays([self.words, new_words])
        return cache_indices

    def _forget(self) -> None:
        self.words, self.results = pa.array([], pa.string()), pa.array(
            [], self.list_type
        )
