"""Column profiling and join key checks for validating tables before feature engineering."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from riskframe.functions.numeric import finite_or_null
from riskframe.functions.sql import ident, literal, identity_projection
from riskframe.operators.aggregate import (
    aggregate,
    compute_measures,
    compute_partial_sketches,
)
from riskframe.operators.columns import (
    nan_to_null_exprs,
    project,
    string_columns,
    union_by_name,
)
from riskframe.operators.prune import DEFAULT_MAX_MISSING

# 2^14 buckets give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def profile_missing_values(
    df: DataFrame,
    sentinel: int,
    sentinel_columns: Collection[str],
    threshold: float = DEFAULT_MAX_MISSING,
) -> DataFrame:
    """Count missing (NULL or NaN) and sentinel values per column, and flag missing rates above `threshold`."""
    measures = {
        name: {
            "n_rows": "count(1)",
            "n_missing": f"count(1) - count({expr})",
            "n_sentinel": (
                f"count_if({ident(name)} = {literal(sentinel)})"
                if name in sentinel_columns
                else "0L"
            ),
        }
        for name, expr in nan_to_null_exprs(df).items()
    }
    missing_rate = "try_divide(n_missing, n_rows)"
    return compute_measures(df, "column_name", measures).selectExpr(
        "column_name",
        "n_rows",
        "n_missing",
        f"{missing_rate} AS missing_share",
        f"coalesce({missing_rate} > {literal(float(threshold))}, false) AS too_sparse",
        "n_sentinel",
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Compute per-column control totals for reconciling a load with its source.

    Returns the row count, the NULL count and the sum of absolute values (or of lengths, for string columns).
    """
    string_cols = string_columns(df)
    measures = {
        name: {
            "n_rows": "count(1)",
            "n_null": f"count(1) - count({expr})",
            "total": f"coalesce(sum({f'length({expr})' if name in string_cols else f'abs(double({expr}))'}), 0D)",
        }
        for name, expr in identity_projection(df.columns).items()
    }
    return compute_measures(df, "column_name", measures)


def profile_finite_values(
    df: DataFrame, exprs: Mapping[str, str], name_column: str
) -> DataFrame:
    """Return each expression's NULL, infinite and finite counts, and the min, max and mean of its finite values."""
    measures = {
        name: {
            "n_null": f"count(1) - count({ident(name)})",
            "n_infinite": f"count({ident(name)}) - count({finite_or_null(ident(name))})",
            "n_finite": f"count({finite_or_null(ident(name))})",
            "finite_min": f"min({finite_or_null(ident(name))})",
            "finite_max": f"max({finite_or_null(ident(name))})",
            "finite_mean": f"avg({finite_or_null(ident(name))})",
        }
        for name in exprs
    }
    return compute_measures(project(df, exprs), name_column, measures)


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-missing count and a HyperLogLog estimate of its distinct count."""
    hash_exprs, partial_aggs, final_aggs = {}, {}, {}
    for index, (name, expr) in enumerate(nan_to_null_exprs(df).items()):
        # Hash first, because the sketch supports neither doubles nor empty strings.
        hash_exprs[f"hash_{index}"] = f"nvl2({expr}, xxhash64({expr}), NULL)"
        partial_aggs[f"n_{index}"] = f"count(hash_{index})"
        partial_aggs[f"sketch_{index}"] = (
            f"hll_sketch_agg(hash_{index}, {_HLL_LG_CONFIG_K})"
        )
        n_values = f"coalesce(sum(n_{index}), 0)"
        estimate = f"hll_sketch_estimate(hll_union_agg(sketch_{index}))"
        final_aggs[name] = {
            "n_values": n_values,
            "n_distinct": f"least({estimate}, {n_values})",
        }
    return compute_measures(
        compute_partial_sketches(df, hash_exprs, partial_aggs),
        "column_name",
        final_aggs,
    )


def check_referential_integrity(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return a one-row summary of NULL keys, orphan keys, duplicate rows and key skew in `child_df`."""
    parent_keys = (
        parent_df.select(ident(key)).distinct().selectExpr("*", "true AS known")
    )
    key_counts = aggregate(child_df, [key], {"n": "count(1)"}).join(
        parent_keys, key, "left"
    )
    distinct_count_df = child_df.distinct().selectExpr("count(1) AS n_different")
    has_key = f"{ident(key)} IS NOT NULL"
    agg_exprs = {
        "n_rows": "sum(n)",
        "n_null_key": f"sum(if({has_key}, 0, n))",
        "n_keys": f"count_if({has_key})",
        "n_unknown_keys": f"count_if({has_key} AND known IS NULL)",
        "n_unknown_rows": f"sum(if({has_key} AND known IS NULL, n, 0))",
        "max_rows_per_key": f"max(if({has_key}, n, 0))",
        "n_repeats": "sum(n) - sum(n_different)",
    }
    combined_df = union_by_name([key_counts, distinct_count_df])
    return aggregate(
        combined_df,
        [],
        {name: f"coalesce({expr}, 0)" for name, expr in agg_exprs.items()},
    )
