"""Helpers for selecting and renaming columns, and for filtering, unpivoting and unioning DataFrames."""

from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from riskframe.functions.names import clean_names
from riskframe.functions.numeric import nan_to_null, sentinel_to_null
from riskframe.functions.sql import (
    array,
    ident,
    idents,
    literal,
    named,
    identity_projection,
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "The table"
) -> None:
    existing = set(df.columns)
    missing = [name for name in dict.fromkeys(names) if name not in existing]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}."
        )


def _columns_of_type(
    df: DataFrame, types: type | tuple[type, ...], without: Collection[str]
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in without
    ]


def string_columns(df: DataFrame, without: Collection[str] = ()) -> list[str]:
    return _columns_of_type(df, StringType, without)


def numeric_columns(df: DataFrame, without: Collection[str] = ()) -> list[str]:
    return _columns_of_type(df, NumericType, without)


def columns_except(df: DataFrame, without: Collection[str]) -> list[str]:
    return [name for name in df.columns if name not in without]


def nan_to_null_exprs(df: DataFrame) -> dict[str, str]:
    """Return an expression for each column that replaces NaN with NULL and preserves the data type."""
    float_columns = set(_columns_of_type(df, (FloatType, DoubleType), ()))
    return {
        name: nan_to_null(ident(name)) if name in float_columns else ident(name)
        for name in df.columns
    }


def project(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Select columns from a mapping of output name to SQL expression."""
    return df.selectExpr(*named(expressions))


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns in place and append new ones, in a single projection."""
    return project(df, identity_projection(df.columns) | dict(expressions))


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.selectExpr(*idents(names))


def drop_columns(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Drop columns. Unlike `DataFrame.drop`, raise an error if a column does not exist."""
    require_columns(df, names)
    return select_columns(df, columns_except(df, names))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with NULL so that aggregates and comparisons skip it."""
    return project(df, nan_to_null_exprs(df))


def replace_sentinel_with_null(
    df: DataFrame, names: Iterable[str], sentinel: int | float
) -> DataFrame:
    """Replace the sentinel value and NaN with NULL in the given columns."""
    value_exprs = nan_to_null_exprs(df)
    return with_columns(
        df, {name: sentinel_to_null(value_exprs[name], sentinel) for name in names}
    )


def has_level(column: str, level: str | None) -> str:
    """Return a null-safe predicate that checks whether `column` equals `level`."""
    return f"({ident(column)} <=> {literal(level)})"


def filter_level(df: DataFrame, column: str, level: str | None) -> DataFrame:
    """Return the rows where `column` equals `level`. The result is empty if the level never occurs."""
    return df.filter(has_level(column, level))


def sanitize_names(df: DataFrame) -> DataFrame:
    """Rename all columns to unique names containing only letters, digits and single inner underscores."""
    return df.toDF(*clean_names(df.columns))


def select_features_and_label(df: DataFrame, key: str, label: str) -> DataFrame:
    """Select the key, the label cast to an integer, and then all remaining columns as features."""
    require_columns(df, [key, label])
    return project(
        df,
        identity_projection([key, label, *df.columns])
        | {label: f"int({ident(label)})"},
    )


def unpivot(
    df: DataFrame, value_exprs: Iterable[str], id_exprs: Mapping[str, str] | None = None
) -> DataFrame:
    """Unpivot each row into one (*id_exprs, place, value) row per entry in `value_exprs`, which must not be empty."""
    id_exprs = dict(id_exprs or {})
    array_df = project(df, id_exprs | {"_values": array(value_exprs)})
    # A non-outer explode makes Spark infer a filter on all the values, and planning time doubles with each aliased one.
    return array_df.selectExpr(
        *idents(id_exprs), "posexplode_outer(_values) AS (place, value)"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows and filling missing columns with NULL."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union DataFrames by column name, prepending a column that identifies each row's source."""
    return union_by_name(
        df.selectExpr(*named({source_column: literal(name)}), "*")
        for name, df in dfs.items()
    )
