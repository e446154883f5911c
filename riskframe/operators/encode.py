"""Categorical encoders. Each is fitted once and saved, so that later batches get the same schema."""

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, struct

from riskframe.functions.names import deduplicate_names, feature_name
from riskframe.functions.sql import (
    array,
    ident,
    idents,
    inline,
    literal,
    literal_array,
    named,
    identity_projection,
)
from riskframe.operators.columns import (
    has_level,
    columns_except,
    project,
    require_columns,
    string_columns,
    with_columns,
)
from riskframe.session import MAX_LEVELS

NULL_LEVEL_NAME = "nan"

# Up to this many levels, a linear search is as fast as a hash lookup.
_MAX_SEARCHED_LEVELS = 32
_LEVELS_PER_BUCKET = 4

# Builds the indicator name from the `column_name` and `level` of a long-format row.
INDICATOR_LABEL = (
    f"concat(column_name, '_', coalesce(level, {literal(NULL_LEVEL_NAME)}))"
)


class TooManyLevelsError(ValueError):
    """Raised when cardinality exceeds the limit, typically because a string column holds IDs or free text."""


def aggregate_by_level(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate by (*by, column_name, level) for all `columns` in one scan. Defaults to a row count, `n_rows`."""
    values_expr = f"CAST({array(idents(columns))} AS array<string>)"
    totals = totals or {"n_rows": "count(1)"}
    return (
        df.selectExpr("*", f"posexplode({values_expr}) AS (_column_no, _level)")
        .groupBy(*idents(by), "_column_no", "_level")
        .agg(*map(expr, named(totals)))
        .selectExpr(
            *idents(by),
            f"{literal_array(columns)}[_column_no] AS column_name",
            "_level AS level",
            *idents(totals),
        )
    )


def _collect_levels(levels_df: DataFrame, max_levels: int | None) -> list[Row]:
    """Collect non-NULL levels to the driver, enforcing a limit because each becomes a column or literal in the plan."""
    levels_df, max_levels = levels_df.filter(
        "level IS NOT NULL"
    ), max_levels or MAX_LEVELS.of(levels_df.sparkSession)
    rows = levels_df.orderBy("column_name", "level").limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        name, n_levels = (
            levels_df.groupBy("column_name").count().orderBy(desc("count")).first()
        )
        raise TooManyLevelsError(
            f"More than {max_levels} category levels, {n_levels} of them in {name}."
            f" Drop that column, or raise --max-levels or the setting {MAX_LEVELS.setting}."
        )
    return rows


def _group_levels_by_column(
    rows: Sequence[Row], columns: Sequence[str]
) -> dict[str, list[str]]:
    return {
        column: [row.level for row in rows if row.column_name == column]
        for column in columns
    }


def _level_index_expr(column: str, levels: Sequence[str]) -> str:
    """Return an expression for the zero-based index of a value in `levels`, or -1 if it is NULL or not found."""
    if len(levels) <= _MAX_SEARCHED_LEVELS:
        return f"int(coalesce(array_position({literal_array(levels)}, {ident(column)}), 0) - 1)"
    # Spark also searches map literals linearly, so split the levels into hash buckets.
    buckets = [{} for _ in range(len(levels) // _LEVELS_PER_BUCKET)]
    for index, level in enumerate(levels):
        buckets[zlib.crc32(level.encode()) % len(buckets)][level] = index
    levels_expr = array(literal_array(bucket) for bucket in buckets)
    indices_expr = array(
        literal_array([-1, *bucket.values()], "int") for bucket in buckets
    )
    value_expr = f"string({ident(column)})"
    bucket_expr = f"int(crc32(binary({value_expr})) % {len(buckets)})"
    return f"coalesce(get(get({indices_expr}, {bucket_expr}), int(array_position(get({levels_expr}, {bucket_expr}), {value_expr}))), -1)"


@dataclass(frozen=True)
class Indicator:
    """The one-hot column for one level. `tag` is empty, or a suffix (`~2`, `~3`, ...) if labels collide in Spark."""

    column: str
    level: str | None
    label: str
    tag: str

    @property
    def is_set(self) -> str:
        return has_level(self.column, self.level)

    @property
    def spelling(self) -> str:
        """The display label for reports, with the level unescaped. It may not be a valid column name."""
        return f"{self.column}_{NULL_LEVEL_NAME if self.level is None else self.level}"

    def name(self, prefix: str = "", statistic: str = "") -> str:
        """Return the feature name. The tag goes last so that it cannot create or break a marker such as `_nan_`."""
        return feature_name(prefix, self.label, statistic) + self.tag


@dataclass(frozen=True)
class Vocabulary:
    """One-hot encoder that orders each column's levels by code point, followed by an optional NULL indicator."""

    levels: dict[str, list[str]]
    null_indicator: bool = True
    reserved_names: list[str] = field(default_factory=list)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        null_indicator: bool = True,
        max_levels: int | None = None,
    ) -> Self:
        """Collect the distinct levels of `columns` in one scan. Defaults to all string columns."""
        columns = string_columns(df) if columns is None else columns
        rows = (
            _collect_levels(aggregate_by_level(df, columns).drop("n_rows"), max_levels)
            if columns
            else []
        )
        return cls(
            _group_levels_by_column(rows, columns),
            null_indicator,
            columns_except(df, columns),
        )

    @classmethod
    def from_table(cls, levels_df: DataFrame, max_levels: int | None = None) -> Self:
        """Build an encoder from stored (column_name, level) rows, with columns in alphabetical order."""
        columns = sorted(
            row.column_name
            for row in levels_df.select("column_name").distinct().collect()
        )
        return cls(
            _group_levels_by_column(_collect_levels(levels_df, max_levels), columns)
        )

    def levels_of(self, column: str) -> list[str | None]:
        """Return the levels of `column` that have an indicator."""
        return (
            [*self.levels[column], None] if self.null_indicator else self.levels[column]
        )

    @cached_property
    def indicators(self) -> list[Indicator]:
        column_levels = [
            (column, level)
            for column in self.levels
            for level in self.levels_of(column)
        ]
        # Escape `${...}` in column names, which Spark would substitute with a config value or environment variable.
        labels = {
            (
                column,
                level,
            ): f"{column}_{NULL_LEVEL_NAME if level is None else level}".replace(
                "${", "$ {"
            )
            for column, level in column_levels
        }
        # Sort NULL first so that it keeps `<column>_nan` if another level has the same label.
        nulls_first = sorted(column_levels, key=lambda pair: pair[1] is not None)
        names = dict(
            zip(
                nulls_first,
                deduplicate_names(
                    [labels[pair] for pair in nulls_first], "~", self.reserved_names
                ),
            )
        )
        return [
            Indicator(*pair, labels[pair], names[pair].removeprefix(labels[pair]))
            for pair in column_levels
        ]

    def encode(self, df: DataFrame) -> DataFrame:
        """Return the passthrough columns followed by the one-hot indicators. Unseen levels encode as all zeros."""
        require_columns(df, self.levels)
        passthrough_exprs = identity_projection(columns_except(df, self.levels))
        return project(
            df,
            passthrough_exprs
            | {
                indicator.name(): f"int({indicator.is_set})"
                for indicator in self.indicators
            },
        )

    def including(self, other: Self) -> Self:
        """Return an encoder with the levels of `other` merged in, equivalent to fitting on both datasets."""
        merged_levels = {
            column: sorted({*levels, *other.levels[column]})
            for column, levels in self.levels.items()
        }
        return replace(self, levels=merged_levels)

    def locate(self, df: DataFrame, key: str) -> DataFrame:
        """Encode in long format, returning the active indicator and its `level_no` for each row and column."""
        row_exprs = [
            {
                "column_name": literal(column),
                "level": ident(column),
                "level_no": self.level_no(column),
            }
            for column in self.levels
        ]
        return df.selectExpr(ident(key), inline(row_exprs)).selectExpr(
            ident(key),
            "column_name",
            f"if(level_no < 0, NULL, {INDICATOR_LABEL}) AS indicator",
            "if(level_no < 0, NULL, level_no) AS level_no",
        )

    def level_no(self, column: str) -> str:
        """Return an expression for the index of the active indicator of `column`, or -1 if none is active."""
        levels = self.levels[column]
        return f"if({ident(column)} IS NULL, {len(levels) if self.null_indicator else -1}, {_level_index_expr(column, levels)})"


@dataclass(frozen=True)
class CategoryCodes:
    """Ordinal encoder that maps levels to 0, 1, 2, ... by first appearance. NULL and unseen levels become -1."""

    levels: dict[str, list[str]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        order_by: Sequence[str],
        max_levels: int | None = None,
    ) -> Self:
        """Collect the levels of `columns` in order of first appearance.

        DataFrames are unordered, so `order_by` lists the sort keys, most significant first.
        """
        *leading_keys, last_key = order_by
        # Taking the min of a struct requires a sort, so pre-aggregate with the min of a scalar column.
        first_seen_df = (
            aggregate_by_level(
                df,
                columns,
                by=leading_keys,
                totals={"_first": f"min({ident(last_key)})"},
            )
            .groupBy("column_name", "level")
            .agg(F.min(struct(*idents(leading_keys), "_first")).alias("place"))
        )
        rows = sorted(
            _collect_levels(first_seen_df, max_levels), key=lambda row: row.place
        )
        return cls(_group_levels_by_column(rows, columns))

    def encode(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.levels)
        return with_columns(
            df,
            {
                column: _level_index_expr(column, levels)
                for column, levels in self.levels.items()
            },
        )
