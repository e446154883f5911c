"""All names, addresses and numbers in this module are synthetic test data."""

import copy
import random
import re

import numpy as np
import pytest

from riskframe.llm.pii import SpanModel, default_model, find_pii, redact_pii
from riskframe.llm.pii_examples import generate_examples
from riskframe.llm.pii_patterns import find_pattern_spans
from riskframe.llm.semi_crf import CandidateSegments, Segment, SemiCRF
from tests.llm.samples import EDGE_CASE_ROWS, corpus, numbered
from tests.llm.written_sentences import (
    SENTENCES_WITHOUT_PII,
    SENTENCES_WITH_PII,
    unmarked,
)


def luhn(text):
    digits = [int(char) for char in reversed(text) if char.isdigit()]
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
    return 14 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= sum(map(str.isdigit, text)) <= 15,
    ),
}


def test_pattern_spans_match_regex_reference():
    rng, seen_kinds = random.Random(1), set()
    fragments = [
        "a",
        "_",
        "@",
        "x.y",
        ".",
        ".",
        "25.",
        "0007.",
        "256",
        "1",
        "4111",
        "4111 ",
        "-",
        "+1",
        " (",
        "é",
    ]
    for _ in range(5000):
        text = "".join(rng.choices(fragments, k=25))
        expected = {
            (*match.span(), kind)
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        }
        assert set(find_pattern_spans(text)) == expected, text
        seen_kinds |= {kind for *_, kind in expected}
    assert seen_kinds == set(REFERENCE_RULES)


def enumerate_labellings(lattice, stop):
    if not stop:
        yield []
        return
    yield from enumerate_labellings(lattice, stop - 1)
    for first in lattice[stop - 1].firsts:
        yield from (
            [*prefix, Segment(first, stop - 1, kind)]
            for prefix in enumerate_labellings(lattice, first)
            for kind in (0, 1)
        )


def score(model, lattice, segments):
    labels, total, position = [0], 0.0, 0
    for first, last, kind in segments:
        labels += [0] * (first - position) + [kind + 1]
        total += model.weights[
            lattice[last].features[lattice[last].firsts.index(first)], kind
        ].sum()
        position = last + 1
    labels += [0] * (len(lattice) - position + 1)
    return total + model.transitions[labels[:-1], labels[1:]].sum()


@pytest.fixture(params=range(5))
def small_field(request):
    rng = np.random.default_rng(request.param)
    starts_by_end = [
        [first for first in range(max(0, last - 2), last + 1) if rng.random() < 0.7]
        for last in range(5)
    ]
    lattice = [
        CandidateSegments(starts, rng.integers(8, size=(len(starts), 2)))
        for starts in starts_by_end
    ]
    return (
        SemiCRF(rng.normal(size=(8, 2)), rng.normal(size=(3, 3))),
        lattice,
        list(enumerate_labellings(lattice, 5)),
    )


def test_decode_returns_highest_scoring_labelling(small_field):
    model, lattice, labellings = small_field
    best_score = max(score(model, lattice, labelling) for labelling in labellings)
    assert score(model, lattice, model.decode(lattice)) == pytest.approx(best_score)


def test_posteriors_match_brute_force_marginals(small_field):
    model, lattice, labellings = small_field
    weights = np.exp([score(model, lattice, labelling) for labelling in labellings])
    segments = sorted({segment for labelling in labellings for segment in labelling})
    expected = [
        weights[[segment in labelling for labelling in labellings]].sum()
        / weights.sum()
        for segment in segments
    ]
    assert model.posteriors(lattice, segments) == pytest.approx(expected)


def test_training_step_matches_numerical_log_likelihood_gradient(small_field):
    model, lattice, labellings = small_field

    def log_likelihood(crf):
        scores = [score(crf, lattice, labelling) for labelling in labellings]
        return scores[-1] - np.logaddexp.reduce(scores)

    updated = copy.deepcopy(model)
    updated._learn(lattice, labellings[-1], 1.0)
    for name, index in [
        ("weights", (3, 0)),
        ("weights", (5, 1)),
        ("transitions", (2, 2)),
        ("transitions", (2, 1)),
    ]:
        perturbed = copy.deepcopy(model)
        getattr(perturbed, name)[index] += 1e-6
        gradient = (log_likelihood(perturbed) - log_likelihood(model)) / 1e-6
        assert getattr(updated, name)[index] - getattr(model, name)[
            index
        ] == pytest.approx(gradient, abs=1e-4)


def test_precision_and_recall_on_held_out_sentences():
    expected, predicted = set(), set()
    for i, (text, spans) in enumerate(generate_examples(1000, seed=99)):
        expected |= {(i, span) for span in spans}
        predicted |= {(i, span) for span in default_model().spans(text)}
    assert len(expected & predicted) >= 0.96 * max(len(expected), len(predicted))


def test_model_redacts_pii_missed_by_patterns_and_preserves_other_numbers(spark):
    non_pii_text = "In 1999 The Firm sold 2,400 at $15.99 on 2020-01-05; see Chapter 3 Section Two, v1.2.3, CC BY 4.0."
    cases = {
        "Call (415) 555-0132 or see Dr. Jane Roe, 12 Baker Street.": "Call <PHONE> or see Dr. <PERSON>, <ADDRESS>.",
        "𝒳 jane[at]example.org has DE00 1234 5678 9012 3456 78": "𝒳 <EMAIL> has <IBAN>",
        "at +1 (415) 555-0132 4111111111111112 from 192.0.2.7": "at <PHONE> <CARD> from <IP>",
        "mail 192.0.2.7@example.com now": "mail <EMAIL> now",
        non_pii_text: non_pii_text,
    }
    assert [row.text for row in redact_pii(numbered(spark, cases)).collect()] == list(
        cases.values()
    )


def test_precision_and_recall_on_handwritten_sentences():
    expected, predicted = set(), set()
    for text, spans in map(unmarked, SENTENCES_WITH_PII + SENTENCES_WITHOUT_PII):
        expected |= {(text, *span) for span in spans}
        predicted |= {(text, *span) for span in default_model().spans(text)}
    print(
        f"{len(expected & predicted)} of {len(expected)} spans found, and {len(predicted - expected)} false ones"
    )
    assert len(expected & predicted) >= max(
        0.95 * len(predicted), 0.8 * len(expected)
    ), (predicted ^ expected)


def test_preserves_ordinary_numbers_and_redacts_pii_with_context_cues(spark):
    rng = random.Random(8)
    non_pii_texts = [
        "pi is 3.141592653589793",
        "timestamp 1700000000000000 us",
        "p = [0.9121, 0.0879]",
    ]
    non_pii_texts += ["In 2019 Wall Street fell", "x = 0.4111111111111111"]
    non_pii_texts.append(" ".join(map(str, rng.choices(range(1000), k=3000))))
    cases = {
        "IBAN GB82 WEST 1234 5698 7654 32": "IBAN <IBAN>",
        "tel 4155550132": "tel <PHONE>",
        "my ssn is 123 45 6789": "my ssn is <SSN>",
        "ask john [at] example [dot] com today": "ask <EMAIL> today",
    } | dict(zip(non_pii_texts, non_pii_texts))
    assert [row.text for row in redact_pii(numbered(spark, cases)).collect()] == list(
        cases.values()
    )


def test_learns_names_without_titles_from_annotations():
    names = [
        f"{first} {last}"
        for first in ("Ann", "Bo", "Carla", "Dev")
        for last in ("Eze", "Fox", "Gupta", "Holm")
    ]
    model = SpanModel.from_examples(
        [(f"we met {name} there", [(7, 7 + len(name), "person")]) for name in names * 3]
    )
    assert list(model.spans("they met John Smith once")) == [(9, 19, "person")]


def test_learns_new_format_from_annotations(spark):
    rows = [
        (f"insured as QQ{number}C since", [(11, 20, "ssn")])
        for number in range(123400, 123460)
    ]
    rows += [(None, None), ("marked 12 wrongly", [(0, 18, "ssn")])]
    annotated_df = spark.createDataFrame(
        rows, "text string, spans array<struct<start: int, end: int, kind: string>>"
    )
    text = "insured as AB654321D now"
    assert list(default_model().spans(text)) == []
    assert list(SpanModel.fit(annotated_df, n_generated=200).spans(text)) == [
        (11, 20, "ssn")
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = f"{'a' * 300_000} {'7' * 100_000} @ {'word ' * 100_000}"
    docs = corpus(
        spark, [*EDGE_CASE_ROWS, (6, f"{long_text}x@example.com")], "pii", "input_0"
    )
    result_df = find_pii(docs)
    assert result_df.columns == redact_pii(docs).columns == docs.columns
    assert [row.pii for row in result_df.collect()] == [[]] * len(EDGE_CASE_ROWS) + [
        [(len(long_text), len(long_text) + 13, "email", True)]
    ]
    assert [row[:2] for row in redact_pii(docs).collect()] == [
        *EDGE_CASE_ROWS,
        (6, f"{long_text}<EMAIL>"),
    ]
    assert find_pii(docs.limit(0)).count() == 0
