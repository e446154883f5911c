"""Spark SQL quoting helpers. Always use these to escape identifiers and values that come from data."""

import math
import re
from collections.abc import Iterable, Mapping

Scalar = str | int | float | bool | None

_PLAIN_TEXT = re.compile(r"[\w ]*", re.ASCII)


def ident(name: str) -> str:
    """Quote a column name as an identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def idents(names: Iterable[str]) -> list[str]:
    return [ident(name) for name in names]


def literal(value: Scalar) -> str:
    """Build a SQL literal. Strings with special characters are hex-encoded so parser settings cannot affect them."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def array(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def literal_array(values: Iterable[Scalar], element_type: str = "string") -> str:
    """Build an array literal that has the given element type even when empty."""
    return f"CAST({array(map(literal, values))} AS array<{element_type}>)"


def struct(fields: Mapping[str, str]) -> str:
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def inline(rows: Iterable[Mapping[str, str]]) -> str:
    """Build a generator that explodes each input row into `rows`, each a mapping of column name to expression."""
    return f"inline({array(map(struct, rows))})"


def pushdown_barrier(expression: str) -> str:
    """Wrap an expression in a single-row generator so that predicate pushdown cannot duplicate it."""
    return f"explode(array({expression}))"


def named(expressions: Mapping[str, str]) -> list[str]:
    """Build a select list from a mapping of output name to expression.

    Unchanged columns are not aliased, because each alias doubles the constraints that Spark infers for the column.
    """
    return [
        sql if sql == ident(name) else f"{sql} AS {ident(name)}"
        for name, sql in expressions.items()
    ]


def identity_projection(names: Iterable[str]) -> dict[str, str]:
    """Return a name-to-expression mapping that selects the given columns unchanged."""
    return {name: ident(name) for name in names}
