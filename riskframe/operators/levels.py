"""Categorical levels in long format (one row per level), which needs neither a fitted vocabulary nor a wide schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col

from riskframe.functions.names import MARKERS
from riskframe.functions.sql import ident, idents, literal, named
from riskframe.operators.aggregate import INDICATOR_STATISTICS, aggregate
from riskframe.operators.columns import union_with_source, string_columns
from riskframe.operators.encode import INDICATOR_LABEL, aggregate_by_level
from riskframe.operators.joins import broadcast_if_small, join_lookup
from riskframe.operators.ordered import with_running_totals


def with_share(
    df: DataFrame, value_column: str, group_columns: Sequence[str]
) -> DataFrame:
    """Add `share`, each level's fraction of its group total. The window expects one row per level, not raw rows."""
    return df.withColumn(
        "share",
        col(value_column)
        / F.sum(value_column).over(Window.partitionBy(*idents(group_columns))),
    )


def compute_level_shares(
    df: DataFrame, key: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return (key, column_name, level, n_rows, share) for each level observed per key, including the NULL level."""
    columns = string_columns(df) if columns is None else columns
    counts_df = aggregate_by_level(
        df.filter(f"{ident(key)} IS NOT NULL"), columns, by=[key]
    )
    return with_share(counts_df, "n_rows", [key, "column_name"])


def build_indicator_table(df: DataFrame, key: str, column: str) -> DataFrame:
    """Compute the indicator min, max, mean, sum and variance for every (key, level) pair, including unobserved pairs.

    Levels are kept in a DataFrame rather than collected, so there is no cardinality limit.
    """
    levels_df = with_running_totals(
        count_all_levels(df.select(ident(column))),
        [],
        asc_nulls_last("level"),
        {"level_no": "1"},
    )
    levels_df = broadcast_if_small(levels_df.select("level", "level_no"))
    counts_df = aggregate_by_level(
        df.filter(f"{ident(key)} IS NOT NULL"), [column], by=[key]
    )
    per_key_exprs = {
        "n": "sum(n_rows)",
        "hits": "map_from_entries(collect_list(struct(level_no, n_rows)))",
    }
    dense_counts_df = (
        aggregate(
            join_lookup(counts_df, levels_df, ["level"], match_nulls=True),
            [key],
            per_key_exprs,
        )
        .selectExpr("*", f"explode(sequence(1L, {levels_df.count()})) AS level_no")
        .selectExpr(ident(key), "level_no", "n", "coalesce(hits[level_no], 0) AS k")
    )
    stats_exprs = {
        f"indicator_{name}": template.format(k="k", n="n")
        for name, template in INDICATOR_STATISTICS.items()
    }
    return join_lookup(dense_counts_df, levels_df, ["level_no"]).selectExpr(
        ident(key), "level", *named(stats_exprs)
    )


def count_all_levels(df: DataFrame) -> DataFrame:
    """Return (column_name, level, n_rows) for every string column, including a NULL level even if its count is 0."""
    columns = string_columns(df)
    null_row_df = df.sparkSession.range(1, numPartitions=1).selectExpr("0 AS _weight")
    weighted_df = df.selectExpr(*idents(columns), "1 AS _weight").unionByName(
        null_row_df, allowMissingColumns=True
    )
    return aggregate_by_level(weighted_df, columns, totals={"n_rows": "sum(_weight)"})


def build_vocabulary_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List each table's levels with their indicator name, row count and index in code point order (NULL last)."""
    levels_df = union_with_source(
        {
            name: count_all_levels(df)
            for name, df in tables.items()
            if string_columns(df)
        },
        "table_name",
    )
    numbered_df = with_running_totals(
        levels_df,
        ["table_name", "column_name"],
        asc_nulls_last("level"),
        {"place": "1"},
    )
    return numbered_df.selectExpr(
        "table_name",
        "column_name",
        "int(place - 1) AS level_no",
        "level",
        f"{INDICATOR_LABEL} AS indicator",
        "n_rows",
    )


def compare_level_distributions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each level's count and share across two named tables. `seen_in` is a table name or `both`."""
    left_name, right_name = tables
    unioned_df = union_with_source(tables, "_side")
    counts_df = aggregate_by_level(
        unioned_df,
        string_columns(unioned_df, without=["_side"]),
        totals={f"n_{name}": f"count_if(_side = {literal(name)})" for name in tables},
    )
    # Safe to broadcast: one row per column.
    totals_df = broadcast(
        aggregate(
            counts_df,
            ["column_name"],
            {f"all_{name}": f"sum(n_{name})" for name in tables},
        )
    )
    seen_in = f"CASE 0 WHEN n_{right_name} THEN {literal(left_name)} WHEN n_{left_name} THEN {literal(right_name)} ELSE 'both' END"
    share_exprs = {
        f"share_{name}": f"try_divide(n_{name}, all_{name})" for name in tables
    }
    return counts_df.join(totals_df, "column_name").selectExpr(
        *counts_df.columns, *named(share_exprs | {"seen_in": seen_in})
    )


def audit_names(raw_names_df: DataFrame) -> DataFrame:
    """Sanitize each distinct `raw_name`, flag markers and collisions, and assign a unique `final_name`.

    Colliding names get the suffixes `_2`, `_3`, ... in raw name order. If the result matches another row's sanitized
    name, the suffix uses a double underscore instead, which sanitized names never contain.
    """
    separator_pattern = literal(r"[^\p{L}\p{N}]+")
    return (
        raw_names_df.select("raw_name")
        .distinct()
        .selectExpr(
            "raw_name",
            f"btrim(regexp_replace(raw_name, {separator_pattern}, '_'), '_') AS clean_name",
        )
        .selectExpr(
            "*",
            "count(1) OVER (PARTITION BY lower(clean_name)) > 1 AS collides",
            "row_number() OVER (PARTITION BY lower(clean_name) ORDER BY raw_name) AS place",
        )
        .selectExpr(
            "*", "if(place = 1, clean_name, concat(clean_name, '_', place)) AS numbered"
        )
        .selectExpr(
            "raw_name",
            "clean_name",
            " OR ".join(f"contains(raw_name, {literal(marker)})" for marker in MARKERS)
            + " AS is_marker",
            "collides",
            "if(place > 1 AND count(1) OVER (PARTITION BY lower(numbered)) > 1,"
            " concat(clean_name, '__', place), numbered) AS final_name",
        )
    )
