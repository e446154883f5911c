"""Detect constant and highly correlated features in a wide table.

Hundreds of columns produce around 100,000 pairs, each with its own pairwise-complete rows. Four matrix products per
batch give the sufficient statistics for all pairs, but these suffer from catastrophic cancellation on low-variance
columns. They are therefore used only for screening: the few highly correlated or inconclusive pairs are recomputed
with numerically stable aggregates.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.functions.numeric import finite_or_null
from riskframe.functions.sql import array, ident, idents, literal
from riskframe.operators.aggregate import aggregate
from riskframe.operators.columns import project
from riskframe.session import repartition_small_input

_SUFFICIENT_STATISTICS = ("n", "sum_a", "sum_b", "squares_a", "squares_b", "products")
# A sum of squared deviations (SSD) below this fraction of the sum of squares is too imprecise to rule a pair out.
_VARIANCE_TOLERANCE = 1e-6
_SCREENING_MARGIN = 1e-4
_CENTRING_SAMPLE_ROWS = 1_000
_MAX_CELLS_PER_BATCH = 2**21


class FeatureSelectionResult(NamedTuple):
    """Selection result for one feature.

    `status` is 'kept', 'constant' or 'redundant'. Redundant features record their `correlation` with `kept_feature`.
    """

    feature: str
    n_values: int
    rank_no: int
    status: str
    kept_feature: str | None = None
    correlation: float | None = None


FEATURE_SELECTION_SCHEMA = "feature string, n_values bigint, rank_no int, status string, kept_feature string, correlation double"


def evaluate_feature_redundancy(
    df: DataFrame, features: Mapping[str, str], max_correlation: float
) -> dict[str, FeatureSelectionResult]:
    """Classify each column in `features` as kept, constant or redundant.

    `features` maps columns to the names used for ranking and reporting. Columns are evaluated by descending finite
    value count, then by name. A column is constant if it has fewer than two distinct finite values, and redundant if
    its absolute correlation with a previously kept column exceeds `max_correlation`.
    """
    if not 0 <= max_correlation <= 1:
        raise ValueError(f"max_correlation must be from 0 to 1, not {max_correlation}.")
    n_values, non_constant_cols = _profile_columns(df, list(features))
    ranked_cols = sorted(
        features, key=lambda column: (-n_values[column], features[column])
    )
    correlations = find_correlated_pairs(
        df,
        [column for column in ranked_cols if column in non_constant_cols],
        max_correlation,
    )
    results, selected_cols = {}, []
    for rank_no, column in enumerate(ranked_cols, start=1):
        if column not in non_constant_cols:
            outcome = ["constant"]
        elif correlated_cols := [
            selected for selected in selected_cols if (selected, column) in correlations
        ]:
            outcome = [
                "redundant",
                features[correlated_cols[0]],
                correlations[correlated_cols[0], column],
            ]
        else:
            outcome = ["kept"]
            selected_cols.append(column)
        results[column] = FeatureSelectionResult(
            features[column], n_values[column], rank_no, *outcome
        )
    return results


def find_correlated_pairs(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> dict[tuple[str, str], float]:
    """Return the Pearson correlation of each column pair whose absolute correlation exceeds `threshold`.

    Each pair follows the order of `columns`. Only rows where both values are finite are used, and a pair is omitted
    if either column is constant over those rows.
    """
    if len(columns) < 2:
        return {}
    candidate_pairs = _find_candidate_pairs(
        project(
            df,
            {
                f"x{index}": f"double({ident(name)})"
                for index, name in enumerate(columns)
            },
        ),
        threshold,
    )
    column_indices, inverse_indices = np.unique(
        np.array(candidate_pairs, int), return_inverse=True
    )
    packed_df = repartition_small_input(
        _packed(df, [columns[index] for index in column_indices])
    )
    pairs_expr = f"from_json({literal(json.dumps(inverse_indices.reshape(-1, 2).tolist()))}, 'array<array<int>>')"
    pair_values = packed_df.selectExpr(
        "cells", f"posexplode({pairs_expr}) AS (pair_no, pair)"
    )
    pair_values = pair_values.selectExpr(
        "pair_no", "cells[pair[0]] AS a", "cells[pair[1]] AS b"
    )
    measures = {
        "both_vary": "min(a) < max(a) AND min(b) < max(b)",
        "r": "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))",
    }
    pair_values = pair_values.filter(
        f"{finite_or_null('a')} IS NOT NULL AND {finite_or_null('b')} IS NOT NULL"
    )
    correlations = aggregate(pair_values, ["pair_no"], measures).filter(
        "both_vary AND NOT isnan(r) AND r IS NOT NULL"
    )
    correlated_pairs = correlations.selectExpr(
        "pair_no", "greatest(-1D, least(1D, r)) AS r"
    ).filter(f"abs(r) > {literal(threshold)}")
    return {
        tuple(columns[index] for index in candidate_pairs[pair_no]): r
        for pair_no, r in correlated_pairs.collect()
    }


def _packed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        f"CAST({array(f'double({name})' for name in idents(columns))} AS array<double>) AS cells"
    )


def _profile_columns(
    df: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, int], set[str]]:
    """Return the finite value count of each column and the set of non-constant columns."""
    values_df = _packed(df, columns).selectExpr(
        "posexplode_outer(cells) AS (place, value)"
    )
    values_df = values_df.filter(f"{finite_or_null('value')} IS NOT NULL")
    column_stats = aggregate(
        values_df, ["place"], {"n": "count(1)", "varies": "min(value) < max(value)"}
    ).collect()
    n_values = dict.fromkeys(columns, 0) | {
        columns[row.place]: row.n for row in column_stats
    }
    return n_values, {columns[row.place] for row in column_stats if row.varies}


def _find_candidate_pairs(df: DataFrame, threshold: float) -> list[list[int]]:
    """Return the column index pairs that the sufficient statistics cannot rule out."""
    schema = ", ".join(
        ["a int", "b int", *(f"{name} double" for name in _SUFFICIENT_STATISTICS)]
    )
    pair_stats = repartition_small_input(df).mapInArrow(
        _make_partition_aggregator(_estimate_centres(df)), schema
    )
    pair_stats = aggregate(
        pair_stats,
        ["a", "b"],
        {name: f"sum({name})" for name in _SUFFICIENT_STATISTICS},
    )
    ssd_a, ssd_b = (
        f"(squares_{side} - try_divide(sum_{side} * sum_{side}, n))" for side in "ab"
    )
    is_below_threshold = f"""{ssd_a} > {_VARIANCE_TOLERANCE} * squares_a AND {ssd_b} > {_VARIANCE_TOLERANCE} * squares_b
                  AND abs(products - try_divide(sum_a * sum_b, n))
                      < {literal(threshold - _SCREENING_MARGIN)} * sqrt({ssd_a}) * sqrt({ssd_b})"""
    candidate_pairs = pair_stats.filter(
        f"n > 1 AND squares_a > 0 AND squares_b > 0 AND ({is_below_threshold}) IS NOT TRUE"
    )
    return sorted(map(list, candidate_pairs.select("a", "b").collect()))


def _estimate_centres(df: DataFrame) -> np.ndarray:
    """Estimate each column's median from a sample, for centring.

    A poor estimate produces more candidate pairs but does not change the final result.
    """
    columns = (
        column.to_numpy()
        for column in df.limit(_CENTRING_SAMPLE_ROWS).toArrow().columns
    )
    finite_values = (np.sort(column[np.isfinite(column)]) for column in columns)
    return np.array(
        [values[len(values) // 2] if len(values) else 0.0 for values in finite_values]
    )


def _make_partition_aggregator(
    centres: np.ndarray,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that computes a partition's pairwise sufficient statistics.

    In each accumulator matrix, entry [i, j] describes column i over the rows where column j is also finite.
    """
    n_columns = len(centres)
    chunk_size = max(_MAX_CELLS_PER_BATCH // n_columns, 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n, sums, squares, products = np.zeros((4, n_columns, n_columns))
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch[start : start + chunk_size]
                values = np.stack(
                    [column.to_numpy(zero_copy_only=False) for column in chunk.columns]
                )
                values -= centres[:, None]
                is_finite = np.isfinite(values)
                np.copyto(values, 0.0, where=~is_finite)
                # Features from the same history table usually share a missingness pattern, so sum once per pattern.
                first_index_by_mask = {}
                first_indices = [
                    first_index_by_mask.setdefault(mask.tobytes(), index)
                    for index, mask in enumerate(is_finite)
                ]
                unique_indices, pattern_ids = np.unique(
                    first_indices, return_inverse=True
                )
                patterns = is_finite[unique_indices].astype(float)
                n += (patterns @ patterns.T)[pattern_ids][:, pattern_ids]
                sums += (values @ patterns.T)[:, pattern_ids]
                products += values @ values.T
                squares += (np.square(values, out=values) @ patterns.T)[:, pattern_ids]
        a, b = (indices.astype(np.int32) for indices in np.nonzero(np.triu(n, k=1)))
        totals = (
            n[a, b],
            sums[a, b],
            sums[b, a],
            squares[a, b],
            squares[b, a],
            products[a, b],
        )
        yield pa.record_batch(
            {"a": a, "b": b, **dict(zip(_SUFFICIENT_STATISTICS, totals))}
        )

    return aggregate_partition
