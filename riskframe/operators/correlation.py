"""Pearson correlation for every pair of columns, using pairwise-complete observations."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.functions.sql import ident, literal_array
from riskframe.operators.aggregate import aggregate
from riskframe.operators.columns import project

_MOMENTS_SCHEMA = "a int, b int, n double, mean_a double, mean_b double, squares_a double, squares_b double, products double"


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (column_a, column_b, n_rows, correlation) per column pair, using rows where both values are finite.

    The correlation is NULL if either column is constant over those rows. Each partition is reduced to one row of
    moments per column pair, and Spark then merges the partial moments by pair.
    """
    columns = sorted(columns)
    values_df = project(
        df,
        {
            f"c{position}": f"double({ident(name)})"
            for position, name in enumerate(columns)
        },
    )
    # Add an all-NULL row so that a DataFrame with no partitions still produces a row for each pair.
    null_row_df = df.sparkSession.range(1, numPartitions=1).select()
    moments_df = values_df.unionByName(
        null_row_df, allowMissingColumns=True
    ).mapInArrow(_partition_moments(len(columns)), _MOMENTS_SCHEMA)
    # Center the means on one partition's mean, so that a constant column sums to exactly 0.
    shifted_df = moments_df.selectExpr(
        "*",
        *(
            f"mean_{x} - max(if(n > 0, mean_{x}, NULL)) OVER (PARTITION BY a, b) AS shift_{x}"
            for x in "ab"
        ),
    )

    def merge_moments_expr(moment_column: str, x: str, y: str) -> str:
        return f"sum({moment_column} + n * {x} * {y}) - try_divide(sum(n * {x}) * sum(n * {y}), sum(n))"

    agg_exprs = {
        "n_rows": "bigint(sum(n))",
        "squares_a": merge_moments_expr("squares_a", "shift_a", "shift_a"),
        "squares_b": merge_moments_expr("squares_b", "shift_b", "shift_b"),
        "products": merge_moments_expr("products", "shift_a", "shift_b"),
    }
    correlation_expr = "greatest(-1D, least(1D, try_divide(products, sqrt(squares_a) * sqrt(squares_b))))"
    return aggregate(shifted_df, ["a", "b"], agg_exprs).selectExpr(
        f"{literal_array(columns)}[a] AS column_a",
        f"{literal_array(columns)}[b] AS column_b",
        "n_rows",
        f"if(squares_a > 0 AND squares_b > 0, {correlation_expr}, NULL) AS correlation",
    )


def _partition_moments(
    n_columns: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that computes the pairwise moments of a partition.

    In each matrix, entry [i, j] describes column i over the rows where both columns i and j are finite.
    """

    def compute_batch_moments(batch: pa.RecordBatch) -> np.ndarray:
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_finite = np.isfinite(values)
        values[~is_finite] = 0
        n, mean, squares, products = moments = np.zeros((4, n_columns, n_columns))
        for i in range(n_columns - 1):
            remaining = slice(i + 1, n_columns)
            pair_mask = is_finite[remaining] & is_finite[i]
            # Shift by each pair's first valid row, so deviations stay small and are exactly 0 for a constant column.
            first_valid = pair_mask.argmax(axis=1)
            x0 = values[i, first_valid]
            y0 = values[np.arange(i + 1, n_columns), first_valid]
            x = (values[i] - x0[:, None]) * pair_mask
            y = (values[remaining] - y0[:, None]) * pair_mask
            n[i, remaining] = n[remaining, i] = count = pair_mask.sum(axis=1)
            dx = x.sum(axis=1) / np.maximum(count, 1)
            dy = y.sum(axis=1) / np.maximum(count, 1)
            mean[i, remaining], mean[remaining, i] = x0 + dx, y0 + dy
            squares[i, remaining] = np.einsum("pr,pr->p", x, x) - count * dx * dx
            squares[remaining, i] = np.einsum("pr,pr->p", y, y) - count * dy * dy
            products[i, remaining] = np.einsum("pr,pr->p", x, y) - count * dx * dy
        return moments

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n, mean, squares, products = np.zeros((4, n_columns, n_columns))
        for batch in filter(len, batches):
            batch_n, batch_mean, batch_squares, batch_products = compute_batch_moments(
                batch
            )
            weight = batch_n / np.maximum(n + batch_n, 1)
            delta = batch_mean - mean
            squares += batch_squares + n * weight * delta * delta
            products += batch_products + n * weight * delta * delta.T
            mean += weight * delta
            n += batch_n
        a, b = (index.astype(np.int32) for index in np.triu_indices(n_columns, k=1))
        yield pa.record_batch(
            {
                "a": a,
                "b": b,
                "n": n[a, b],
                "mean_a": mean[a, b],
                "mean_b": mean[b, a],
                "squares_a": squares[a, b],
                "squares_b": squares[b, a],
                "products": products[a, b],
            }
        )

    return compute_partition_moments
