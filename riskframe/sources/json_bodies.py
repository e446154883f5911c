"""Parse the JSON body of a scoring request and bind its values to model inputs.

A body is a single flat object. Numbers may be quoted, booleans map to 1 and 0, and null or an unquoted NaN is missing.
A duplicate key keeps its first position and its last value. Malformed bodies never raise an error.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.sql import (
    ident,
    idents,
    literal,
    literal_array,
    named,
    pushdown_barrier,
)
from riskframe.functions.text import is_decimal

BINDING_MODES = ("position", "name")
KEY_ORDERS = ("malformed", "in_order", "reordered", "other_keys")

# These patterns are anchored to the previous match and consume whole strings, so they never match inside a string.
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_UNQUOTED_NAN_PATTERN = literal(rf'\G((?:[^"N]++|"{_STRING_TAIL_PATTERN})*+)NaN')
_STRING_VALUE_PATTERN = literal(
    rf'\G((?:[^":]++|"{_STRING_TAIL_PATTERN}|:(?!\s*+"))*+:\s*+")({_STRING_TAIL_PATTERN})'
)
_STRING_VALUE_PREFILTER_PATTERN = literal(r':\s*+"')
_STRING_PREFIX = "s"

# The parser's string representations of booleans and of numbers that overflow a double.
_LITERAL_VALUES = {
    "true": 1.0,
    "false": 0.0,
    '"Infinity"': math.inf,
    '"-Infinity"': -math.inf,
}


def with_json_members(requests: DataFrame, body_col: str = "body") -> DataFrame:
    """Add the object's distinct `keys` in order, and its `members` as a string map. Both are NULL for a malformed body.

    String values are prefixed with a marker to distinguish them from numbers, booleans and nested values.
    """
    body_col = ident(body_col)
    sanitized = f"if(contains({body_col}, 'NaN'), regexp_replace({body_col}, {_UNQUOTED_NAN_PATTERN}, '$1null'), {body_col})"
    prefixed = (
        f"regexp_replace({sanitized}, {_STRING_VALUE_PATTERN}, '$1{_STRING_PREFIX}$2')"
    )
    prefixed = f"if({body_col} RLIKE {_STRING_VALUE_PREFILTER_PATTERN}, {prefixed}, {sanitized})"
    # from_json ignores trailing content after the first value. To detect it, wrap the body in an array that must end
    # with a sentinel holding the body's own digest, which the body itself cannot contain.
    wrapped = f"""concat('[', {prefixed}, ',{{"end":"', _digest, '"}}]')"""
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    parsed = f"from_json({wrapped}, 'array<map<string,string>>', {strict_options})"
    is_well_formed = "size(_listed) = 2 AND get(_listed, 1)['end'] = _digest"
    return (
        requests.selectExpr("*", f"md5({body_col}) AS _digest")
        .selectExpr("*", f"{pushdown_barrier(parsed)} AS _listed")
        .selectExpr(
            *idents(requests.columns),
            f"if({is_well_formed}, get(_listed, 0), NULL) AS members",
        )
        .selectExpr("*", "array_distinct(map_keys(members)) AS keys")
    )


def _last_member_expr(key: str) -> str:
    return f"get(map_values(members), size(members) - int(array_position(reverse(map_keys(members)), {key})))"


def _string_value_expr(member: str) -> str:
    """Build an expression that extracts a string value, or returns NULL for any other type."""
    return f"if(startswith({member}, '{_STRING_PREFIX}'), substr({member}, 2), NULL)"


def _numeric_value_expr(member: str) -> str:
    """Build an expression that casts a value to double. NaN flags a non-numeric value; no valid value produces it."""
    cases = " ".join(
        f"WHEN {member} = {literal(text)} THEN {literal(value)}"
        for text, value in _LITERAL_VALUES.items()
    )
    return f"""CASE WHEN {is_decimal(member)} THEN double({member}) {cases}
                    WHEN {is_decimal(_string_value_expr(member))} THEN double({_string_value_expr(member)})
                    WHEN {member} IS NOT NULL THEN double('nan') END"""


def bind_record(
    requests: DataFrame,
    numeric_keys: Sequence[str],
    text_keys: Sequence[str],
    body_col: str = "body",
) -> DataFrame:
    """Bind the body to numeric and text inputs by name. All inputs are optional.

    Adds `status` (`malformed`, `bad_value` or `ok`), the body's `keys`, and the arrays `numbers` and `texts`.
    """

    def members_expr(keys: Sequence[str]) -> str:
        return f"transform({literal_array(keys)}, key -> {_last_member_expr('key')})"

    numeric_values = f"transform({members_expr(numeric_keys)}, member -> {_numeric_value_expr('member')})"
    has_non_string = f"exists(_texts, member -> member IS NOT NULL AND {_string_value_expr('member')} IS NULL)"
    output_exprs = {
        "status": f"""CASE WHEN members IS NULL THEN 'malformed'
                           WHEN array_contains(_numbers, double('nan')) OR {has_non_string} THEN 'bad_value'
                           ELSE 'ok' END""",
        "keys": "keys",
        "numbers": "_numbers",
        "texts": f"transform(_texts, member -> {_string_value_expr('member')})",
    }
    return (
        with_json_members(requests, body_col)
        .selectExpr("*", f"{pushdown_barrier(numeric_values)} AS _numbers")
        .selectExpr("*", f"{members_expr(text_keys)} AS _texts")
        .selectExpr(*idents(requests.columns), *named(output_exprs))
    )


def bind_values(
    requests: DataFrame,
    features: Sequence[str],
    by: str = "position",
    body_col: str = "body",
) -> DataFrame:
    """Add `status`, `bad_feature` and `values`, an array of one double per feature (NULL unless the status is `ok`).

    Binding by position ignores keys and reports a size mismatch as `wrong_length`. Binding by name ignores extra keys
    and reports a missing key as `missing_feature`. `malformed` and `bad_value` apply to both modes.
    """
    if by not in BINDING_MODES:
        raise ValueError(
            f"Unknown binding {by!r}; choose one of {', '.join(BINDING_MODES)}."
        )
    feature_names = literal_array(features)
    if by == "name":
        lookup_keys = feature_names
        first_missing = f"get(array_except({feature_names}, keys), 0)"
        mismatch_case = "WHEN _absent IS NOT NULL THEN 'missing_feature'"
    else:
        lookup_keys = "keys"
        first_missing = "string(NULL)"
        mismatch_case = f"WHEN size(keys) <> {len(features)} THEN 'wrong_length'"
    last_value = _last_member_expr("key")
    raw_values = f"if(map_keys(members) = {lookup_keys}, map_values(members), transform({lookup_keys}, key -> {last_value}))"
    numeric_values = f"if(_rejected IS NULL, transform({raw_values}, text -> {_numeric_value_expr('text')}), NULL)"
    first_invalid_pos = "int(array_position(_numbers, double('nan')))"
    output_exprs = {
        "status": f"coalesce(_rejected, if({first_invalid_pos} > 0, 'bad_value', 'ok'))",
        "bad_feature": f"coalesce(_absent, get({feature_names}, {first_invalid_pos} - 1))",
        "values": f"if({first_invalid_pos} = 0, _numbers, NULL)",
    }
    return (
        with_json_members(requests, body_col)
        .selectExpr("*", f"{first_missing} AS _absent")
        .selectExpr(
            "*",
            f"CASE WHEN members IS NULL THEN 'malformed' {mismatch_case} END AS _rejected",
        )
        .selectExpr("*", f"{pushdown_barrier(numeric_values)} AS _numbers")
        .selectExpr(*idents(requests.columns), *named(output_exprs))
    )


def key_order_expr(features: Sequence[str]) -> str:
    """Build an expression that compares `keys` with the features and returns one of `KEY_ORDERS`."""
    return f"""CASE WHEN keys IS NULL THEN 'malformed'
                    WHEN keys = {literal_array(features)} THEN 'in_order'
                    WHEN sort_array(keys) = {literal_array(sorted(features))} THEN 'reordered'
                    ELSE 'other_keys' END"""
