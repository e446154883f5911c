"""Synthetic training sentences for the span model, for use until annotated data is available.

All values are fake: random syllables and digits in common PII formats, plus hard negatives in the formats of the
numbers and codes most easily mistaken for PII.
"""

import random
import re
from collections.abc import Iterator
from string import ascii_letters, ascii_uppercase, digits

from riskframe.llm.pii_patterns import Span, extract_digits, passes_luhn, passes_mod_97

TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Miss",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Mme",
    "Mlle",
    "Sr",
    "Sra",
)
STREET_WORDS = ("Street", "St", "Avenue", "Ave", "Road", "Lane", "Drive", "Boulevard")

# Context words that signal each PII kind. The None key lists cues for non-PII numbers.
CUE_WORDS = {
    "email": ("email", "mail"),
    "ip": ("ip", "host", "server"),
    "card": ("card", "visa", "mastercard", "amex"),
    "phone": ("tel", "phone", "telephone", "call", "mobile", "cell", "fax"),
    "iban": ("iban", "account"),
    "ssn": ("ssn", "social"),
    "person": ("name", "named", "dear", "signed", "regards", "sincerely"),
    "address": ("at", "address", "lives"),
    None: (
        "timestamp",
        "time",
        "id",
        "order",
        "serial",
        "seed",
        "isbn",
        "tracking",
        "invoice",
        "in",
        "since",
        "total",
    ),
}

# In a template, # is a random digit and {name} is a placeholder filled by `_ExampleGenerator.parts`.
_ENTITY_TEMPLATES = {
    "email": (
        "{user}@{site}.{tld}",
        "{user}@{site}.{site}.{tld}",
        "{user}.{user}@{site}.{tld}",
        "{user}.{user}@{site}.{site}.{tld}",
        "{user}_{user}@{site}-{site}.{tld}",
        "{user}+{word}@{site}.{tld}",
        "{user}[at]{site}.{tld}",
        "{user}.{user}(at){site}.{tld}",
        "{user}[at]{site}[dot]{tld}",
        "{user} [at] {site} [dot] {tld}",
        "{user} (at) {site} (dot) {tld}",
        "{user}.{user} [at] {site}.{tld}",
    ),
    "ip": (
        "{byte}.{byte}.{byte}.{byte}",
        "10.{byte}.{byte}.{byte}",
        "192.168.#.{byte}",
        "#.{byte}.#.{byte}",
        "{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}",
        "2001:{hex}::{hex}:{hex}",
    ),
    "card": (
        "{issuer}###############",
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
        "3##############",
    ),
    "phone": (
        "+# (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+#-###-###-####",
        "+# ### ### ####",
        "+## ## #### ####",
        "+###########",
        "+## # ## ## ## ##",
        "0# ## ## ## ##",
        "0### #######",
        "0##/#######",
    ),
    "iban": (
        "{country}## #### #### #### #### ##",
        "{country}####################",
        "{country}## #### #### #### #### ####",
        "{country}## {bank} #### #### #### ##",
        "{country}## {bank} #### #### ##",
        "{country}##{bank}##############",
        "{country}##{bank}##########",
        "{country}## #### #### #### #### #### ###",
    ),
    "ssn": ("###-##-####",),
    "person": ("{Word}", "{Word} {Word}", "{Word} {Word}-{Word}"),
    "address": ("{house} {Word} {street}", "{house} {Word} {Word} {street}"),
}
# These formats count as PII only after a cue word. Without one they are hard negatives.
_CUED_TEMPLATES = {
    "card": ("################",),
    "phone": ("##########", "0##########", "### ### ####", "###-####"),
    "ssn": ("### ## ####", "#########"),
    "person": ("{Word} {Word}",),
}
_HARD_NEGATIVE_TEMPLATES = (
    "{number}",
    "{number} {Word}",
    "{number} {Word} {Word}",
    "{Word} {number}",
    "{word}{number}",
    "{number}{word}",
    "#.#",
    "Version #.#",
    "v#.##.#",
    "#.#.#",
    "{Word}-{Word} #.#",
    "9##.{byte}.4##.{byte}",
    "#.#.####.###",
    "20##-0#-1#",
    "1#.0#.20##",
    "0#/2#/19##",
    "20##-0#-1# 1#:3#:0#",
    "1#:4#",
    "19##-20##",
    "(c) 20## {Word} {Word}",
    "${number}.##",
    "#,###,###",
    "# ### ###",
    "##%",
    "{number}-{number}",
    "({number})",
    "[{number}]",
    "+{number}",
    "{number} {number} {number} {number} {number}",
    "# # # # # # #",
    "1# 2# 3# 4# 5#",
    "######",
    "########",
    "1#########",
    "1############",
    "####################",
    "978-#-###-#####-#",
    "##.######",
    "@{word}",
    "{word} @ {number}",
    "{hex}{hex}{hex}{hex}{hex}{hex}{hex}{hex}",
    "{hex}{hex}-{hex}-{hex}-{hex}-{hex}{hex}{hex}",
    '{word} = "{hex}{hex}{hex}{hex}{hex}{hex}{hex}{hex}{hex}{hex}"',
    "https://{site}.{tld}/{word}/{number}",
    "{code}",
    "{Word} {code}",
    "{word}={code}",
    "{word}: {code}",
    "{word}_{code}",
    "{code}-{code}",
    "#.{fraction}",
    "0.{fraction}",
    "-{number}.{fraction}",
    "#.###############",
    "#.################",
    "#.##e-##",
    "[0.####, 0.####]",
    "({number}.{fraction}, {number}.{fraction})",
    "{row}",
    "{row}",
    "{row}",
    "{row}",
    "[{row}]",
    "1###############",
    "1##################",
    "{other}###############",
    "{other}##############",
    "##########",
    "#########",
    "### ## ####",
    "{Word} {Word}",
    "{Word} {Word} {Word}",
    "{year} {Word} {street}",
    "{year} {Word} {street}",
    "{Word} {street}",
    "{year} {year} {year} {year}",
    "{word}[{number}:{number}]",
)
_LISTED_KINDS = ("email", "ip", "card", "card", "phone", "phone", "iban", "ssn")
_CODE_ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    digits + ascii_uppercase,
    digits + ascii_letters,
)


def generate_examples(
    n_examples: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    generator = _ExampleGenerator(seed)
    return (generator.sentence() for _ in range(n_examples))


class _ExampleGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.parts = {
            "word": self.word,
            "Word": lambda: self.word().capitalize(),
            "user": lambda: self.fill(
                self.choice(
                    ["{word}", "{word}", "{Word}", "{word}{number}", "{number}"]
                )
            ),
            "site": lambda: self.fill(self.choice(["{word}", "{word}", "{word}#"])),
            "number": lambda: str(self.randrange(1, 10 ** self.randint(1, 4))),
            "house": lambda: str(self.randrange(1, self.choice([10, 100, 1000, 1800]))),
            "year": lambda: str(self.randrange(1900, 2040)),
            "fraction": lambda: self.fill("#" * self.randint(2, 17)),
            "row": self.row_of_numbers,
            "issuer": lambda: self.choice("456"),
            "other": lambda: self.choice("012789"),
            "bank": lambda: "".join(self.choices(ascii_uppercase, k=4)),
            "byte": lambda: str(self.randrange(256)),
            "hex": lambda: f"{self.randrange(2**16):04x}",
            "code": lambda: "".join(
                self.choices(self.choice(_CODE_ALPHABETS), k=self.randint(6, 40))
            ),
            "tld": lambda: self.choice(
                ["com", "org", "net", "edu", "de", "fr", "es", "io", "co.uk"]
            ),
            "country": lambda: self.choice(["DE", "FR", "ES", "GB", "NL", "AT", "IT"]),
            "street": lambda: self.choice(STREET_WORDS),
        }

    def sentence(self) -> tuple[str, list[Span]]:
        # Simulate lists and tables, where values are adjacent with no filler text between them.
        is_list = self.random() < 0.2
        text, spans = self.filler(), []
        for _ in range(2 if is_list else 1):
            kind = self.choice(
                _LISTED_KINDS if is_list else [*_ENTITY_TEMPLATES, *[None] * 10]
            )
            delimiters = (
                [("", "")] * (30 if is_list else 6)
                + [("", self.signs())] * 5
                + ["()", '""', "<>"]
            )
            prefix, suffix = self.choice(delimiters)
            has_cue = self.random() < (0.1 if is_list else 0.4)
            if has_cue:
                prefix += self.cue(kind)
            elif kind == "person":
                prefix += self.choice(TITLES) + self.choice([". ", " "])
            value = (
                self.value(kind, has_cue)
                if kind
                else self.fill(self.choice(_HARD_NEGATIVE_TEMPLATES))
            )
            text += prefix
            if kind:
                spans.append(Span(len(text), len(text) + len(value), kind))
            text += f"{value}{suffix} "
        trailing_text = self.filler()
        return (
            text
            + (
                trailing_text.lower()
                if kind == "person" and not suffix
                else trailing_text
            ),
            spans,
        )

    def cue(self, kind: str | None) -> str:
        word = self.choice([str.lower, str.lower, str.capitalize, str.upper])(
            self.choice(CUE_WORDS[kind])
        )
        return word + self.choice(
            [" ", " ", ": ", ". ", ", ", " is ", " number ", f" {self.word()} "]
        )

    def row_of_numbers(self) -> str:
        cell = self.choice(
            [
                "{number}",
                "{number}",
                "{byte}",
                "###",
                "##",
                "0.####",
                "#.##",
                "{number}.#",
            ]
        )
        return self.fill(
            self.choice([" ", " ", ", ", ",", "\t", " | "]).join(
                [cell] * self.randint(2, 12)
            )
        )

    def value(self, kind: str, has_cue: bool) -> str:
        use_cued_template = (
            has_cue
            and kind in _CUED_TEMPLATES
            and (kind == "person" or self.random() < 0.6)
        )
        value = self.fill(
            self.choice(
                (_CUED_TEMPLATES if use_cued_template else _ENTITY_TEMPLATES)[kind]
            )
        )
        if kind == "iban" and self.random() < 0.7:
            return next(
                candidate
                for checksum in range(2, 99)
                if passes_mod_97(candidate := f"{value[:2]}{checksum:02}{value[4:]}")
            )
        # A mistyped card number is as sensitive as a valid one, so only some get a correct check digit.
        if kind == "card" and self.random() < 0.5:
            return next(
                candidate
                for digit in digits
                if passes_luhn(extract_digits(candidate := value[:-1] + digit))
            )
        return value.upper() if kind == "email" and self.random() < 0.15 else value

    def fill(self, template: str) -> str:
        return re.sub(
            r"#|\{(\w+)\}",
            lambda match: self.parts[match[1]]() if match[1] else self.choice(digits),
            template,
        )

    def word(self) -> str:
        return "".join(
            self.choice("bcdfghlmnprst") + self.choice("aeiou")
            for _ in range(self.randint(1, 4))
        )

    def signs(self) -> str:
        return self.choice(
            [".", ".", ",", ";", self.choice("!?*#&$%|.-") * self.randint(1, 3)]
        )

    def filler(self) -> str:
        generators = (
            [self.word] * 4
            + [self.parts["Word"]] * 2
            + [lambda: self.word().upper(), self.signs]
        )
        return "".join(
            f"{self.choice(generators)()} " for _ in range(self.randint(0, 2))
        )
