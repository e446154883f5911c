"""Detection of PII in standard formats, using regex patterns and checksum validation."""

import re
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and `end` is exclusive."""

    start: int
    end: int
    kind: str


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    terms = (
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return sum(terms) % 10 == 0


def passes_mod_97(text: str) -> bool:
    """Return whether the text is an IBAN with valid check digits."""
    iban = text.replace(" ", "")
    if not re.fullmatch("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", iban):
        return False
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _is_ip(text: str) -> bool:
    return all(
        len(stripped := octet.lstrip("0")) <= 3 and stripped.zfill(3) <= "255"
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    return 14 <= len(digits := extract_digits(text)) <= 19 and passes_luhn(digits)


# The (pattern, validator) pair for each kind. The first two patterns scan a long non-matching run of characters only
# once, instead of retrying from every position in it.
_RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?"),
        lambda text: "@" in text,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_RULES)


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield each kind's valid leftmost non-overlapping matches. Substrings of an invalid match are not retried."""
    for kind, (pattern, is_valid) in _RULES.items():
        if kind != "email" or "@" in text:
            yield from (
                Span(*match.span(), kind)
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def get_matching_kind(text: str) -> str:
    """Return the first kind whose pattern and validator accept the entire text, or an empty string if none does."""
    kinds = (
        kind
        for kind, (pattern, is_valid) in _RULES.items()
        if pattern.fullmatch(text) and is_valid(text)
    )
    return next(kinds, "")
