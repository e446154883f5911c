"""Arithmetic expressions that use NULL as the only missing value and treat infinity as a valid number."""

from collections.abc import Iterable, Sequence

from riskframe.functions.sql import array, literal


def nan_to_null(value: str) -> str:
    return f"nanvl({value}, NULL)"


def finite_or_null(value: str) -> str:
    """Cast the value to double, replacing NaN and infinity with NULL."""
    return f"if(abs(double({value})) < double('inf'), double({value}), NULL)"


def sentinel_to_null(value: str, sentinel: int | float) -> str:
    """Replace a missing-value sentinel with NULL, preserving the data type."""
    return f"if({value} = {literal(sentinel)}, NULL, {value})"


def ratio(dividend: str, divisor: str, on_zero: str = "inf") -> str:
    """Divide safely: x/0 is signed infinity (NULL with `on_zero="null"`), and 0/0 and NaN are NULL."""
    if on_zero not in ("inf", "null"):
        raise ValueError(f"on_zero must be 'inf' or 'null', not {on_zero!r}.")
    quotient = f"try_divide(double({dividend}), double({divisor}))"
    if on_zero == "inf":
        quotient = (
            f"if(({divisor}) = 0, double({dividend}) * pow({divisor}, -1), {quotient})"
        )
    return nan_to_null(quotient)


def difference(left: str, right: str) -> str:
    """Subtract `right` from `left`, yielding NULL if either operand is missing."""
    return nan_to_null(f"double({left}) - double({right})")


def positive_part(value: str) -> str:
    """Clip negative values to 0. Missing values also become 0."""
    return f"greatest({nan_to_null(value)}, 0D)"


def count_true(conditions: Iterable[str]) -> str:
    """Count the true conditions per row with a constant-depth expression. Conditions must not be NULL."""
    return f"size(array_remove({array(['false', *conditions])}, false))"


def count_below(value: str, sorted_values: Sequence[float]) -> str:
    """Count the constants strictly below `value` using binary search. `sorted_values` must be in ascending order."""

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"if({value} > {literal(sorted_values[mid])}, {build_search_expr(mid + 1, high)}, {build_search_expr(low, mid)})"

    return build_search_expr(0, len(sorted_values))
