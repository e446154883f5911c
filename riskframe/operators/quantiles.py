"""Approximate quantiles and exact medians, computed for many columns at once."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count

from riskframe.functions.numeric import finite_or_null
from riskframe.functions.sql import array, ident, literal_array
from riskframe.operators.aggregate import aggregate, compute_partial_sketches
from riskframe.operators.columns import unpivot
from riskframe.operators.ordered import with_running_totals

# KLL sketch sizes. At 99% confidence, the normalized rank error is below 0.04% and 0.3% respectively.
FINE_SKETCH_SIZE = 8192
COARSE_SKETCH_SIZE = 1024

_MEDIAN_BRACKET = (0.49, 0.51)


def finite_value_exprs(columns: Iterable[str]) -> dict[str, str]:
    return {name: finite_or_null(ident(name)) for name in columns}


def approximate_quantiles(
    df: DataFrame,
    values: Mapping[str, str],
    probabilities: Sequence[float],
    sketch_size: int = FINE_SKETCH_SIZE,
) -> DataFrame:
    """Return `column_name`, the exact `n_values` and approximate `quantiles` for each named double expression.

    NULLs are ignored, and all-NULL expressions are omitted from the result.
    """
    value_exprs = {f"value_{index}": expr for index, expr in enumerate(values.values())}
    sketches_expr = array(
        f"kll_sketch_agg_double({name}, {sketch_size})" for name in value_exprs
    )
    partial_sketches = compute_partial_sketches(
        df, value_exprs, {"parts": sketches_expr}
    ).selectExpr("posexplode(parts) AS (column_no, part)")
    return (
        aggregate(
            partial_sketches,
            ["column_no"],
            {"sketch": f"kll_merge_agg_double(part, {sketch_size})"},
        )
        .selectExpr("*", "kll_sketch_get_n_double(sketch) AS n_values")
        .filter("n_values > 0")
        .selectExpr(
            f"{literal_array(values)}[column_no] AS column_name",
            "n_values",
            f"kll_sketch_get_quantile_double(sketch, {literal_array(probabilities, 'double')}) AS quantiles",
        )
    )


def compute_bin_edges(
    df: DataFrame, values: Mapping[str, str], n_bins: int
) -> DataFrame:
    """Return the `n_bins - 1` approximate equal-frequency bin edges of each expression, numbered by `cut_no`."""
    return (
        approximate_quantiles(
            df, values, [cut_no / n_bins for cut_no in range(1, n_bins)]
        )
        .selectExpr("*", "posexplode(quantiles) AS (place, cut_value)")
        .selectExpr("column_name", "place + 1 AS cut_no", "n_values", "cut_value")
    )


def compute_lower_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's exact lower median: the value at ascending rank ceil(m / 2) of its m finite values.

    Columns with no finite values are omitted. A sketch bounds the median so that the second scan shuffles only about
    2% of the values. In the rare case that a median falls outside its bounds, it is recomputed without bounds.
    """
    if not columns:
        return {}
    quantile_rows = approximate_quantiles(
        df, finite_value_exprs(columns), _MEDIAN_BRACKET, COARSE_SKETCH_SIZE
    ).collect()
    medians = _compute_medians_within_bounds(
        df, {row.column_name: row.quantiles for row in quantile_rows}
    )
    retry_bounds = {
        name: (-math.inf, math.inf)
        for name, median in medians.items()
        if math.isinf(median)
    }
    return medians | _compute_medians_within_bounds(df, retry_bounds)


def _compute_medians_within_bounds(
    df: DataFrame, bounds: Mapping[str, Sequence[float]]
) -> dict[str, float]:
    """Compute lower medians, counting out-of-bounds values as -inf or inf.

    A median that is itself out of bounds is returned as -inf or inf.
    """
    if not bounds:
        return {}
    columns = list(bounds)
    low, high = (
        f"{literal_array(endpoints, 'double')}[column_no]"
        for endpoints in zip(*bounds.values())
    )
    clamped = f"CASE WHEN value < {low} THEN double('-inf') WHEN value > {high} THEN double('inf') ELSE value END"
    value_counts = (
        unpivot(df, (f"double({ident(name)})" for name in columns))
        .withColumnRenamed("place", "column_no")
        .filter(f"{finite_or_null('value')} IS NOT NULL")
        .groupBy("column_no", F.expr(f"{clamped} AS value"))
        .agg(count("*").alias("n"))
    )
    ranked_df = with_running_totals(
        value_counts, ["column_no"], asc("value"), {"place": "n"}
    )
    medians_df = ranked_df.filter(
        "(place_total + 1) div 2 BETWEEN place - n + 1 AND place"
    )
    return {columns[row.column_no]: row.value for row in medians_df.collect()}
