"""Exact token counts for every prefix of a text, used to apply token budgets without re-encoding.

Truncating a word changes its tokens, so the counts cannot be derived from a single encoding. They are computed with
dynamic programming instead. A token sequence is the BPE encoding of its bytes if and only if every adjacent pair,
encoded in isolation, yields the same two tokens. Each prefix of a word therefore has exactly one final token that is
compatible with the final token of the text before it, and its count is the count of that text plus one.
"""

import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache, partial, reduce
from itertools import pairwise
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    element_at,
    greatest,
    least,
    left,
    lit,
    size,
    transform,
    when,
)
from tokenizers import Tokenizer

from riskframe.llm.arrays import from_binaries, from_lists, lengths_to_offsets, to_lists
from riskframe.llm.stacked_marks import StackedMarks
from riskframe.llm.tasks import with_arrow_columns, text_or_empty
from riskframe.llm.vocabularies import CONTRACTIONS, is_word_level_tokenizer
from riskframe.llm.words import WordCache, is_ascii_space

# The type of run a character extends: letters, punctuation and symbols, or none (digits and whitespace).
_LETTERS, _SIGNS, _NOTHING = range(3)
_FIRST_COMBINING_MARK = "\N{COMBINING GRAVE ACCENT}"
# Marks with the lowest and highest combining class. Normalisation reorders them across any other mark.
_LOWEST_MARK = "\N{COMBINING TILDE OVERLAY}"
_HIGHEST_MARK = "\N{COMBINING GREEK YPOGEGRAMMENI}"
_MAX_REREAD_CHARS = 8
_MAX_SHARED_CHARS = 64
_MAX_CACHED_CHARS = 2**16
_MAX_CACHED_PAIRS = 2**18

# Solver state after a prefix. It is a plain tuple because one is allocated per character:
#   count        token count if the prefix ends here
#   run_type     type of run that the last character extends
#   symbols      trailing bytes of that run, as many as one token can span
#   dp_table     (last token, count) before each symbol and after the last one, assuming the run continues
#   contraction  (text, count before it) while the prefix ends in a partial contraction
_INITIAL_STATE = (0, _NOTHING, "", (), None)


class _PrefixCountSolver:
    """Dynamic programming solver for one word-level BPE tokenizer, using that tokenizer's Unicode rules."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.word_end = config["model"]["end_of_word_suffix"] or ""
        self.tokens = frozenset(config["model"]["vocab"])
        self.reach = max(map(len, self.tokens))
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self.ranks = {tuple(merge): rank for rank, merge in enumerate(merges)}
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self.contractions = {
            text: len(self.tokenizer.model.tokenize(text)) for text in CONTRACTIONS
        }
        self.agree = lru_cache(_MAX_CACHED_PAIRS)(self._agree)
        self.describe = lru_cache(_MAX_CACHED_CHARS)(self._describe)
        self.normalise = self.tokenizer.normalizer.normalize_str
        self.normalise_char = lru_cache(_MAX_CACHED_CHARS)(self.normalise)
        self.is_mark = lru_cache(_MAX_CACHED_CHARS)(self._is_mark)
        self.advance = lru_cache(_MAX_CACHED_CHARS)(self._advance)

    def count_changes(self, words: list[str]) -> Iterator[list[int]]:
        """Yield each word's per-character count deltas, reusing the prefix it shares with the previous word."""
        prev_word, checkpoints, counts = "", [], [0]
        for word in words:
            if self.specials.search(word):
                yield [
                    after - before
                    for before, after in pairwise(self._counts_with_specials(word))
                ]
                continue
            n_shared = min(len(commonprefix((prev_word, word))), len(checkpoints))
            del checkpoints[n_shared:], counts[n_shared + 1 :]
            self._read(word[n_shared:], checkpoints, counts)
            prev_word = word
            yield [after - before for before, after in pairwise(counts)]

    def _counts_with_specials(self, word: str) -> list[int]:
        """Return prefix counts, treating a complete special token as one token and a partial one as plain text."""
        counts = [0]
        parts = [*self.specials.split(word), ""]
        for plain_text, special_token in zip(parts[::2], parts[1::2]):
            base_count, part_counts = counts[-1], [0]
            self._read(plain_text + special_token[:-1], [], part_counts)
            counts += [base_count + count for count in part_counts[1:]]
            if special_token:
                counts.append(base_count + part_counts[len(plain_text)] + 1)
        return counts

    def _read(self, text: str, checkpoints: list[tuple], counts: list[int]) -> None:
        """Append the count after each character to `counts`, saving `checkpoints` for the leading characters.

        A combining mark can change the preceding characters. In that case a short cluster is reprocessed, and a long
        one is tracked with `StackedMarks`.
        """
        state, base_state, cluster = (
            checkpoints[-1] if checkpoints else (_INITIAL_STATE, _INITIAL_STATE, "")
        )
        marks = None
        for char in text:
            if len(cluster) >= _MAX_REREAD_CHARS and self.is_mark(char):
                marks = marks or StackedMarks(cluster, self.normalise, self.advance)
                state = _shift_state(*marks.read(base_state, self.normalise_char(char)))
                pending = ""
            elif (
                char < _FIRST_COMBINING_MARK
                or marks
                or self._starts_cluster(cluster, char)
            ):
                base_state, cluster, marks = state, char, None
                pending = self.normalise_char(char)
            else:
                consumed = self.normalise(cluster)
                cluster = cluster + char
                pending = self.normalise(cluster)
                state, pending = (
                    (state, pending[len(consumed) :])
                    if pending.startswith(consumed)
                    else (base_state, pending)
                )
            for normalised_char in pending:
                state = self._step(state, normalised_char)
            if len(checkpoints) == len(counts) - 1 < _MAX_SHARED_CHARS and not marks:
                checkpoints.append((state, base_state, cluster))
            counts.append(state[0])

    def _advance(self, state: tuple, chars: str) -> tuple[tuple, int]:
        """Consume `chars` and return the canonical state and the token count separately.

        The canonical state has its count rebased to zero and drops leading symbols that cannot start a token. Two such
        states are equal whenever the same text would add the same tokens to both.
        """
        count, run_type, symbols, dp_table, contraction = reduce(
            self._step, chars, state
        )
        n_active = next(
            n
            for n in range(len(symbols), -1, -1)
            if symbols[len(symbols) - n :] in self._token_beginnings
        )
        return (
            _shift_state(
                (
                    count,
                    run_type,
                    symbols[len(symbols) - n_active :],
                    dp_table[-n_active - 1 :],
                    contraction,
                ),
                -count,
            ),
            count,
        )

    @cached_property
    def _token_beginnings(self) -> frozenset[str]:
        return frozenset(
            token[:length] for token in self.tokens for length in range(len(token))
        )

    def _step(self, state: tuple, char: str) -> tuple:
        count, prev_run_type, symbols, dp_table, contraction = state
        run_type, new_symbols = self.describe(char)
        if contraction:
            contraction = contraction[0] + char, contraction[1]
            if contraction[0] in self.contractions:
                return (
                    contraction[1] + self.contractions[contraction[0]],
                    _NOTHING,
                    "",
                    (),
                    None,
                )
            if not any(
                candidate.startswith(contraction[0]) for candidate in self.contractions
            ):
                contraction = None
        if run_type != prev_run_type or run_type == _NOTHING:
            symbols, dp_table = "", (("", count),)
            if char == "'":
                contraction = char, count
        for symbol in new_symbols:
            symbols = symbols[-self.reach :] + symbol
            count = self._last_token(symbols, dp_table, self.word_end)[1]
            dp_table = (
                *dp_table[-self.reach :],
                self._last_token(symbols, dp_table, ""),
            )
        return count, run_type, symbols, dp_table, contraction

    def _last_token(
        self, symbols: str, dp_table: tuple, word_end: str
    ) -> tuple[str, int]:
        """Return the unique suffix of `symbols` that is a token compatible with its predecessor, and the new count."""
        start = -1
        while True:
            token = symbols[start:]
            if token + word_end in self.tokens:
                prev_token, count = dp_table[start]
                if self.agree(prev_token, token, word_end):
                    return token, count + 1
            start -= 1

    def _agree(self, prev_token: str, token: str, word_end: str) -> bool:
        """Check whether BPE merges the bytes of two tokens back into the same pair. `prev_token` is empty at run start."""
        parts = [*prev_token, *token[:-1], token[-1] + word_end]
        while merges := [
            (self.ranks[pair], index)
            for index, pair in enumerate(pairwise(parts))
            if pair in self.ranks
        ]:
            index = min(merges)[1]
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([prev_token] if prev_token else []) + [token + word_end]

    def _describe(self, char: str) -> tuple[int, str]:
        """Return a normalised character's run type and its bytes as tokenizer symbols."""
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        run_types = (
            run_type
            for run_type, probe in ((_LETTERS, "a"), (_SIGNS, "!"))
            if len(split(probe + char + probe)) == 1
        )
        return next(run_types, _NOTHING), "".join(piece for piece, _ in split(char))

    def _is_mark(self, char: str) -> bool:
        """Check whether the character is subject to canonical reordering in the tokenizer's Unicode version."""
        return not self.normalise(_HIGHEST_MARK + char + _LOWEST_MARK).startswith(
            _HIGHEST_MARK
        )

    def _starts_cluster(self, cluster: str, char: str) -> bool:
        if self.is_mark(char):
            return False
        return char.isspace() or self.normalise(cluster + char) == self.normalise(
            cluster
        ) + self.normalise_char(char)


def _shift_state(state: tuple, n_tokens: int) -> tuple:
    """Return `state` with all of its token counts offset by `n_tokens`."""
    count, run_type, symbols, dp_table, contraction = state
    dp_table = tuple(
        (token, prefix_count + n_tokens) for token, prefix_count in dp_table
    )
    return (
        count + n_tokens,
        run_type,
        symbols,
        dp_table,
        contraction and (contraction[0], contraction[1] + n_tokens),
    )


class PrefixCounter:
    """Prefix token counter for full texts. Whitespace ends a word, so the solver runs once per distinct word."""

    def __init__(self, path: str | Path):
        self.definition = Path(path).read_text(encoding="utf-8")
        if not is_word_level_tokenizer(json.loads(self.definition)):
            raise ValueError(f"{path} is not a word-level BPE tokenizer.")

    def count(self, texts: pa.Array) -> list[pa.ListArray]:
        data, _ = from_binaries(texts)
        in_word = ~is_ascii_space(data[data & 0xC0 != 0x80])
        deltas = np.zeros(len(in_word), np.int32)
        deltas[in_word] = self._words.apply(texts)[0]
        n_chars = pc.utf8_length(texts).to_numpy()
        totals = np.cumsum(
            np.insert(deltas, lengths_to_offsets(n_chars)[:-1], 0), dtype=np.int32
        )
        offsets = lengths_to_offsets(n_chars + 1)
        return [
            to_lists(totals - np.repeat(totals[offsets[:-1]], n_chars + 1), offsets)
        ]

    def answer_budget(self, texts: pa.Array, budget: int) -> list[np.ndarray]:
        """Return each text's token count and the length of its longest prefix with at most `budget` tokens."""
        counts, offsets = from_lists(self.count(texts)[0])
        within_budget = np.flatnonzero(counts <= budget)
        return [
            counts[offsets[1:] - 1],
            within_budget[np.searchsorted(within_budget, offsets[1:]) - 1]
            - offsets[:-1],
        ]

    @cached_property
    def _words(self) -> WordCache:
        return WordCache(_PrefixCountSolver(self.definition).count_changes, pa.int16())


def with_prefix_counts(
    docs: DataFrame, tokenizer: str | Path, text_col: str = "text"
) -> DataFrame:
    """Add a `prefix_counts` array column, where element i is the token count of the text's first i code points.

    Counts match the `tokenizers` library without added special tokens. They are not monotonic, because a character can
    complete a longer token. NULL or empty text yields `[0]`, and long texts are never truncated. Rows are processed
    independently, including duplicates. An existing `prefix_counts` column is overwritten and other columns are
    preserved. An empty DataFrame yields no rows.
    """
    counter = PrefixCounter(tokenizer)
    return with_arrow_columns(
        docs,
        counter.count,
        [text_or_empty(text_col)],
        "prefix_counts array<int>",
        3 * 2**20,
    )


def with_token_budget(
    docs: DataFrame, tokenizer: str | Path, budget: int, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens` and `chars_within_budget` columns, handling edge cases as in `with_prefix_counts`.

    Both are derived from the prefix counts inside the task, which avoids transferring four bytes per character.
    """
    if budget < 0:
        raise ValueError(f"A budget cannot be {budget}.")
    kernel = partial(PrefixCounter(tokenizer).answer_budget, budget=budget)
    return with_arrow_columns(
        docs,
        kernel,
        [text_or_empty(text_col)],
        "n_tokens long, chars_within_budget long",
        2**21,
    )


def total_tokens(counts: Column) -> Column:
    return element_at(counts, -1)


def tokens_in_prefix(counts: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first `n_chars` code points, or of the whole text if it is shorter."""
    return counts[least(greatest(lit(n_chars), lit(0)), size(counts) - 1)]


def chars_within_budget(counts: Column, budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most `budget` tokens, or NULL for a NULL or negative budget."""
    valid_lengths = transform(
        counts, lambda count, n_chars: when(count <= budget, n_chars)
    )
    return when(total_tokens(counts) <= budget, size(counts) - 1).otherwise(
        array_max(valid_lengths)
    )


def truncate(text: Column, counts: Column, budget: Column | int) -> Column:
    """Truncate `text` to its longest prefix with at most `budget` tokens."""
    return left(text, chars_within_budget(counts, budget))
