"""PII detection and redaction using regex patterns and a semi-Markov conditional random field (CRF).

The patterns cover the standard formats of four PII kinds. The span model adds what they miss: national phone formats,
mistyped card numbers, obfuscated email addresses, bank accounts, names and more. Its candidate segments are bounded in
length, contain an anchor such as a digit or two capitalised words, and never cross a line break or an ordinary
lower-case word. Text far from any anchor can therefore never be labelled as an entity, and costs only one regex pass.
A segment of the highest-scoring labelling is reported only if its posterior probability meets the threshold.
"""

import re
import uuid
import zlib
from bisect import bisect_left
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode_outer, isnull, octet_length

from riskframe.functions.sql import ident
from riskframe.llm.arrays import merge_windows
from riskframe.llm.pii_examples import (
    CUE_WORDS,
    STREET_WORDS,
    TITLES,
    generate_examples,
)
from riskframe.llm.pii_patterns import (
    PATTERN_KINDS,
    Span,
    get_matching_kind,
    passes_mod_97,
    find_pattern_spans,
)
from riskframe.llm.sampling import bounded_sample
from riskframe.llm.semi_crf import N_FEATURES, CandidateSegments, Segment, SemiCRF
from riskframe.llm.tasks import with_arrow_columns, text_or_empty
from riskframe.session import repartition_small_input

PII_KINDS = (*PATTERN_KINDS, "iban", "ssn", "person", "address")
MAX_ENTITY_TOKENS = 15
MAX_ENTITY_WORDS = 7
MAX_ENTITY_CHARS = 80
MIN_POSTERIOR = 0.7
N_SYNTHETIC_EXAMPLES = 6_000

_CONTEXT_CHARS = 32
_OBFUSCATED_SYMBOL_PATTERN = r"[\[(](?:at|AT|dot|DOT)[\])]"
# An anchor match ends inside the entity, if there is one.
_ANCHOR_PATTERN = rf"[0-9]|@|{_OBFUSCATED_SYMBOL_PATTERN}|\b(?:{'|'.join(TITLES)})\.? \p{{Lu}}|\p{{Lu}}\p{{Ll}}+ \p{{Lu}}"
_ANCHOR_REGEX = regex.compile(_ANCHOR_PATTERN)
_ORDINARY_WORD_PATTERN = rf"(?<!\S)(?<!{_OBFUSCATED_SYMBOL_PATTERN} )\p{{Ll}}++[^\w\s]*+(?!\S)(?! {_OBFUSCATED_SYMBOL_PATTERN})"
_TOKEN_REGEX = regex.compile(
    rf"(?P<gap>[\r\n]|{_ORDINARY_WORD_PATTERN})|[\p{{L}}\p{{M}}\p{{N}}]+|\S"
)
_KIND_BY_CUE_WORD = {
    word: str(kind) for kind, words in CUE_WORDS.items() for word in words
}
_YEAR = re.compile(r"(?:19|20)[0-9]{2}\b")
_DECIMAL_NUMBER = re.compile(r"[0-9]\.[0-9]+")
_CAPITALS = regex.compile(r"\p{Lu}+")
_OTHER_LETTERS = regex.compile(r"[^\P{L}\p{Lu}]+")
_DIGIT_RUN = re.compile("0+")
_WORD_SHAPE = re.compile("[0Aa]+")
_DIGITS_AS_ZERO = str.maketrans("123456789\t\r\n", "000000000   ")
_SPANS_SCHEMA = (
    "pii array<struct<start: int, end: int, kind: string, by_pattern: boolean>>"
)


class _TokenRun:
    """A run of consecutive non-gap tokens and its candidate segments."""

    def __init__(self, text: str, tokens: list[tuple[int, int]], anchors: list[int]):
        self.text = text
        self.tokens = tokens
        self.anchors = anchors

    def lattice(self) -> Iterator[CandidateSegments]:
        text, active_starts = self.text, deque()
        for last, (start, end) in enumerate(self.tokens):
            if text[start].isalnum() or text[start] in "+(":
                active_starts.append(
                    (
                        last,
                        start,
                        _Before.of(text[max(0, start - _CONTEXT_CHARS) : start]),
                    )
                )
            while active_starts and not _is_within_entity_limits(
                last - active_starts[0][0] + 1, text[active_starts[0][1] : end]
            ):
                active_starts.popleft()
            candidates = [
                entry
                for entry in active_starts
                if text[start].isalnum() and self.holds_anchor(entry[1], end)
            ]
            right_shape = _get_shape(text[end : end + 3])
            features = [
                _features(
                    left_context, text[span_start:end], text[start:end], right_shape
                )
                for _, span_start, left_context in candidates
            ]
            yield CandidateSegments(
                [first for first, *_ in candidates], np.array(features, np.int32)
            )

    def holds_anchor(self, start: int, end: int) -> bool:
        return bisect_left(self.anchors, start) < bisect_left(self.anchors, end)

    def segments(
        self, spans: Iterable[Span], lattice: list[CandidateSegments]
    ) -> list[Segment] | None:
        """Convert the spans in this run to segments. Return None if any is not a candidate or if two overlap."""
        index_by_start, index_by_end = (
            {token[side]: index for index, token in enumerate(self.tokens)}
            for side in (0, 1)
        )
        segments = []
        for start, end, kind in sorted(spans):
            if start < self.tokens[-1][1] and end > self.tokens[0][0]:
                first = index_by_start.get(start)
                last = index_by_end.get(end)
                if (
                    last is None
                    or first not in lattice[last].firsts
                    or (segments and first <= segments[-1].last)
                ):
                    return None
                segments.append(Segment(first, last, PII_KINDS.index(kind)))
        return segments


class _Before(NamedTuple):
    """A segment's left context: previous word, nearest cue's kind, attached prefix shape and preceding-number flag."""

    word: str
    cue: str
    joined: str
    is_number: bool

    @classmethod
    def of(cls, text: str) -> "_Before":
        word = "".join(re.findall(r"[^\W\d]+", text)[-1:])
        # A cue word applies only to the first number after it.
        recent_words = re.findall(r"[^\W\d]+", re.split("[0-9]", text)[-1].lower())
        cue = next(
            (
                _KIND_BY_CUE_WORD[token]
                for token in reversed(recent_words[-4:])
                if token in _KIND_BY_CUE_WORD
            ),
            "",
        )
        return cls(
            word,
            cue,
            _get_coarse_shape(_get_shape(text[-2:]).rpartition(" ")[2]),
            text[-2:-1].isdigit(),
        )


def _is_within_entity_limits(n_tokens: int, span: str) -> bool:
    return (
        n_tokens <= MAX_ENTITY_TOKENS
        and len(span) <= MAX_ENTITY_CHARS
        and span.count(" ") < MAX_ENTITY_WORDS
    )


def _features(
    left_context: _Before, span: str, last_token: str, right_shape: str
) -> list[int]:
    shape = _get_shape(span)
    coarse_shape = _get_coarse_shape(shape)
    n_digits = shape.count("0")
    has_letters = "a" in shape.lower()
    suffix_shape = _get_coarse_shape(right_shape[:2].partition(" ")[0])
    features = (
        "bias",
        f"shape {shape}",
        f"short shape {_DIGIT_RUN.sub('0', shape)}",
        f"outline {coarse_shape}",
        f"signs {''.join(sorted(set(coarse_shape)))} {n_digits > 0} {has_letters}",
        f"digits {n_digits} {has_letters}",
        f"opening {span[0] if span[0] in '0+(' else shape[0].replace('0', '1')} {n_digits}",
        f"alternations {min(shape.lower().count('0a'), 3)} {':' in shape}",
        f"pattern {get_matching_kind(span)}",
        f"brackets {span.count('(') - span.count(')')}",
        f"last token {last_token.lower().translate(_DIGITS_AS_ZERO)}",
        f"word before {left_context.word.lower()}",
        f"ends as a street {last_token in STREET_WORDS}",
        f"follows a title {left_context.word in TITLES}",
        f"joined before {left_context.joined}",
        f"joined after {suffix_shape}",
        f"cuts a compound {'w' in left_context.joined} {'w' in suffix_shape}",
        f"number before {left_context.is_number} {shape}",
        f"next {right_shape[:2]} {shape[-1]}",
        f"among numbers {left_context.is_number} {'0' in right_shape} {coarse_shape}",
        f"cue {left_context.cue}",
        f"cue {left_context.cue} {shape}",
        f"leading digit {span[0] if span[0].isdigit() else ''} {shape}",
        f"opens with a year {bool(_YEAR.match(span))}",
        f"check digits {n_digits > 8 and passes_mod_97(span)}",
    )
    return [zlib.crc32(feature.encode()) % N_FEATURES for feature in features]


def _get_shape(text: str) -> str:
    """Return the word shape: digits map to 0, upper-case runs to A, other letter runs to a, whitespace to spaces."""
    return _CAPITALS.sub("A", _OTHER_LETTERS.sub("a", text.translate(_DIGITS_AS_ZERO)))


def _get_coarse_shape(shape: str) -> str:
    """Collapse each alphanumeric run in a word shape to w."""
    return _WORD_SHAPE.sub("w", shape)


def _iter_token_runs(text: str) -> Iterator[_TokenRun]:
    anchors = [
        match.end() - 1 for match in _ANCHOR_REGEX.finditer(text, overlapped=True)
    ]
    radius = MAX_ENTITY_CHARS + _CONTEXT_CHARS
    for start, stop in merge_windows(anchors, radius, radius):
        for gap, matches in groupby(
            _TOKEN_REGEX.finditer(text, max(start, 0), stop),
            lambda match: match.lastgroup,
        ):
            token_run = _TokenRun(text, [match.span() for match in matches], anchors)
            if not gap and token_run.holds_anchor(
                token_run.tokens[0][0], token_run.tokens[-1][1]
            ):
                yield token_run


@dataclass(frozen=True)
class SpanModel:
    crf: SemiCRF
    min_posterior: float = MIN_POSTERIOR

    @classmethod
    def fit(
        cls,
        annotated_df: DataFrame,
        max_rows: int = 20_000,
        n_generated: int = N_SYNTHETIC_EXAMPLES,
    ) -> "SpanModel":
        """Train on up to `max_rows` rows of `annotated_df` (text, spans), plus `n_generated` synthetic sentences.

        `spans` is an array of (start, end, kind) that labels all PII in the text, with kinds from `PII_KINDS`.
        """
        rows = annotated_df.select("text", "spans").dropna()
        rows = (
            bounded_sample(rows, ["text"], max_rows, octet_length("text"))
            .orderBy("text")
            .collect()
        )
        examples = [
            (text, [Span(span.start, span.end, span.kind) for span in spans])
            for text, spans in rows
        ]
        return cls.from_examples([*examples, *generate_examples(n_generated)])

    @classmethod
    def from_examples(cls, examples: Iterable[tuple[str, list[Span]]]) -> "SpanModel":
        training_data = []
        for text, spans in examples:
            for token_run in _iter_token_runs(text):
                lattice = list(token_run.lattice())
                if (segments := token_run.segments(spans, lattice)) is not None:
                    training_data.append((lattice, segments))
        return cls(SemiCRF.fit(training_data, len(PII_KINDS)))

    def spans(self, text: str) -> Iterator[Span]:
        for token_run in _iter_token_runs(text):
            lattice = list(token_run.lattice())
            segments = self.crf.decode(lattice)
            for (first, last, kind), posterior in zip(
                segments, segments and self.crf.posteriors(lattice, segments)
            ):
                if posterior >= self.min_posterior:
                    yield Span(
                        token_run.tokens[first][0],
                        token_run.tokens[last][1],
                        PII_KINDS[kind],
                    )


@cache
def default_model() -> SpanModel:
    """Return the model trained on synthetic sentences only. Training is deterministic and takes a few seconds."""
    return SpanModel.from_examples(generate_examples(N_SYNTHETIC_EXAMPLES))


def find_pii(
    docs: DataFrame, model: SpanModel | None = None, text_col: str = "text"
) -> DataFrame:
    """Add a `pii` column: an array of (start, end, kind, by_pattern), sorted by start and then in `PII_KINDS` order.

    It contains the deduplicated union of pattern and model spans. NULL or empty text yields an empty array, and text
    is never truncated. Rows are processed independently, including duplicates. An existing `pii` column is
    overwritten; other columns pass through. Empty input returns no rows.
    """
    model = model or default_model()
    return with_arrow_columns(
        docs,
        lambda texts: [_find_all_spans(model, texts)],
        [text_or_empty(text_col)],
        _SPANS_SCHEMA,
    )


def redact_pii(
    docs: DataFrame,
    model: SpanModel | None = None,
    text_col: str = "text",
    secrets: Column | None = None,
) -> DataFrame:
    """Replace each `find_pii` span with a placeholder such as `<EMAIL>`, and each `secrets` span with `<SECRET>`.

    Overlapping spans are merged and take the first span's kind. The fractional part of a number is not treated as a
    card, even if it passes the Luhn check. NULL text stays NULL, text is never truncated, and all rows and other
    columns are preserved.
    """
    model = model or default_model()
    secrets = (
        array().cast("array<struct<start: int, end: int>>")
        if secrets is None
        else secrets
    )

    def redact(
        texts: pa.Array, is_null: pa.Array, secret_spans: pa.Array
    ) -> list[pa.Array]:
        redacted = []
        for text, row_pii, row_secrets in zip(
            texts, _find_all_spans(model, texts), secret_spans.to_pylist()
        ):
            spans = [Span(*span[:3]) for span in row_pii]
            spans += [
                Span(span["start"], span["end"], "secret") for span in row_secrets
            ]
            redacted.append(_redact_text(text.as_py(), spans) if spans else None)
        return [
            pc.if_else(
                is_null, None, pc.coalesce(pa.array(redacted, texts.type), texts)
            )
        ]

    # Spark cannot run a Python UDF on an argument with nested lambdas. A one-row explode evaluates it separately.
    spans_col = f"_secrets_{uuid.uuid4().hex}"
    with_secrets_df = repartition_small_input(docs).withColumn(
        spans_col, explode_outer(array(secrets))
    )
    inputs = [text_or_empty(text_col), isnull(ident(text_col)), col(spans_col)]
    return with_arrow_columns(
        with_secrets_df, redact, inputs, f"{ident(text_col)} string"
    ).drop(spans_col)


def _find_all_spans(model: SpanModel, texts: pa.Array) -> list[list[tuple]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _ANCHOR_PATTERN)
    ).to_pylist():
        text = texts[row].as_py()
        by_pattern = dict.fromkeys(model.spans(text), False) | dict.fromkeys(
            find_pattern_spans(text), True
        )
        sorted_spans = sorted(
            by_pattern,
            key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end),
        )
        spans_by_row[row] = [(*span, by_pattern[span]) for span in sorted_spans]
    return spans_by_row


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for start, end, kind in sorted(spans, key=lambda span: span.start):
        if (
            kind == "card"
            and start - 2 >= cursor
            and _DECIMAL_NUMBER.fullmatch(text, start - 2, end)
        ):
            continue
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
