import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskframe.functions.decisions import json_response, score_outputs
from riskframe.functions.names import (
    clean_name,
    clean_names,
    deduplicate_names,
    is_marker,
)
from riskframe.functions.numeric import (
    count_below,
    difference,
    positive_part,
    ratio,
    sentinel_to_null,
)
from riskframe.functions.sql import ident, literal

INF, NAN = math.inf, math.nan


def evaluate(spark, expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def number(value):
    return f"double({literal(value)})"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_ratio_never_raises_or_returns_nan(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    pairs = [
        (1, 4),
        (3, 0),
        (-3, 0),
        (0, 0),
        (None, 0),
        (1, None),
        (NAN, 0),
        (1, NAN),
        (INF, INF),
        (1, INF),
    ]
    operands = [(number(a), number(b)) for a, b in pairs]
    assert evaluate(spark, [ratio(*pair) for pair in operands]) == [
        0.25,
        INF,
        -INF,
        *[None] * 6,
        0,
    ]
    assert evaluate(spark, [ratio(*pair, on_zero="null") for pair in operands]) == [
        0.25,
        *[None] * 8,
        0,
    ]


def test_ratio_rejects_unknown_on_zero_option():
    with pytest.raises(ValueError, match="on_zero"):
        ratio("a", "b", on_zero="zero")


def test_undefined_difference_is_null_and_its_positive_part_is_zero(spark):
    differences = [
        difference(number(a), number(b))
        for a, b in [(5, 2), (2, 5), (None, 1), (NAN, 1), (INF, INF)]
    ]
    assert evaluate(spark, differences) == [3, -3, None, None, None]
    assert evaluate(spark, map(positive_part, differences)) == [3, 0, 0, 0, 0]


def test_sentinel_to_null_requires_exact_match(spark):
    assert evaluate(
        spark, [sentinel_to_null(value, 7) for value in ("7", "7D", "7.5D", "-7")]
    ) == [None, None, 7.5, -7]


def test_count_below_is_strict_and_allows_duplicate_thresholds(spark):
    thresholds = [0.1, 0.29, 0.29, 0.5]
    values = [-INF, 0.1, 0.2, 0.29, math.nextafter(0.29, 1), 0.5, INF]
    expected = [sum(threshold < value for threshold in thresholds) for value in values]
    assert (
        evaluate(spark, [count_below(number(value), thresholds) for value in values])
        == expected
    )


@pytest.mark.parametrize("escaped", ["true", "false"])
def test_literals_round_trip_through_sql_parser(spark, settings, escaped):
    settings({"spark.sql.parser.escapedStringLiterals": escaped})
    values = [
        "",
        "it's",
        'a"b',
        "a\\nb",
        "a\nb",
        "${env:HOME}",
        "司机𝒳",
        "--",
        0.1,
        -1e-300,
        INF,
        2**62,
        True,
        None,
    ]
    assert evaluate(spark, map(literal, values)) == values


def test_ident_quotes_special_characters(spark):
    name = "a.b `c` 'd'"
    assert spark.range(1).toDF(name).selectExpr(ident(name)).columns == [name]


def test_output_methods(spark):
    def evaluate_outputs(score, **options):
        return evaluate(spark, score_outputs(number(score), **options).values())

    assert [evaluate_outputs(score) for score in (0.5, 0.51, 1.1, NAN, None)] == [
        [0],
        [1],
        [None],
        [None],
        [None],
    ]
    assert evaluate_outputs(0.25, threshold=0.2) == [1]
    assert evaluate_outputs(0.25, method="probability") == [0.75, 0.25]
    assert evaluate_outputs(1.0, method="log_probability") == [-INF, 0]
    with pytest.raises(ValueError, match="Unknown output method 'odds'"):
        score_outputs("p", method="odds")


def test_json_response(spark):
    assert evaluate(spark, [json_response("0.25D"), json_response("double(NULL)")]) == [
        '{"prediction":[0.75,0.25]}',
        None,
    ]


@pytest.mark.parametrize(
    "raw, clean",
    [
        ("PRIORITY_4-NOT SPECIFIED", "PRIORITY_4_NOT_SPECIFIED"),
        ("TYPE_House / flat", "TYPE_House_flat"),
        ("__a.b,  c:_", "a_b_c"),
        ("durée (m²)", "durée_m²"),
        ("café staff", "cafe_staff"),
        ("+++", ""),
    ],
)
def test_clean_name(raw, clean):
    assert clean_name(raw) == clean


def test_colliding_names_get_unused_numeric_suffixes():
    assert clean_names(["a b", "A-B", "a_b_2", "+++"]) == [
        "a_b",
        "A_B_3",
        "a_b_2",
        "col",
    ]
    assert deduplicate_names(["x", "y"], "~", reserved=["X"]) == ["x~2", "y"]


@given(st.lists(st.text("aA2_ -é", max_size=5)))
def test_cleaned_names_are_unique_and_valid(names):
    cleaned = clean_names(names)
    assert len({name.lower() for name in cleaned}) == len(names)
    assert all(re.fullmatch(r"[^\W_]+(_[^\W_]+)*", name) for name in cleaned)
    assert clean_names(cleaned) == cleaned


def test_is_marker_is_case_sensitive_and_requires_both_underscores():
    names = ["x_nan_mean", "x_XDA_mean", "x_nan", "x_nanny_mean", "x_xda_mean"]
    assert [is_marker(name) for name in names] == [True, True, False, False, False]
