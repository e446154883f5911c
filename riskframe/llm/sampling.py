"""Deterministic, size-limited sampling for model fitting."""

from collections.abc import Mapping, Sequence
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit, xxhash64

MAX_SAMPLE_BYTES = 128 * 2**20


def bounded_sample(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    row_size: Column | None = None,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> DataFrame:
    """Sample the rows with the lowest hashes of `keys`, up to `max_rows` rows and a total `row_size` of `max_bytes`.

    The sample depends only on the data, not on row order or partitioning. Rows with equal keys are included or
    excluded together.
    """
    key_hash = xxhash64(*keys)
    row_size = lit(0) if row_size is None else row_size
    # Pre-filter to a modest oversample so the cutoff search stays cheap regardless of table size.
    n_rows = df.count()
    oversample_size = _get_oversample_size(max_rows)
    if n_rows > oversample_size:
        df = df.filter(key_hash < 2**64 * oversample_size // n_rows - 2**63)
    df = df.filter(row_size <= max_bytes)
    return df.filter(
        _build_cutoff_filter(
            key_hash, df.select(key_hash, row_size), max_rows, max_bytes
        )
    )


def balanced_sample(
    df: DataFrame,
    group_col: str,
    group_sizes: Mapping[str, int],
    max_rows: int,
    row_size: Column,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> DataFrame:
    """Sample roughly the same number of distinct rows from each group, with the same limits as `bounded_sample`.

    `group_sizes` maps each value of `group_col` to its row count. A group smaller than its quota is included in full,
    and the unused quota goes to the other groups.
    """
    group_size = create_map(*map(lit, chain(*group_sizes.items())))[col(group_col)]
    # Approximate rank of each row within its group when ordered by hash.
    approx_rank = (xxhash64(*df.columns) / 2.0**64 + 0.5) * group_size
    df = df.filter(
        (approx_rank < _get_oversample_size(max_rows)) & (row_size <= max_bytes)
    )
    return df.filter(
        _build_cutoff_filter(
            approx_rank,
            df.select(approx_rank, row_size).distinct(),
            max_rows,
            max_bytes,
        )
    ).distinct()


def _get_oversample_size(n_rows: int) -> int:
    return 2 * n_rows + 64


def _build_cutoff_filter(
    sort_key: Column, keys_and_sizes: DataFrame, max_rows: int, max_bytes: int
) -> Column:
    """Build a predicate that selects as many of the lowest sort keys as the row and byte limits allow."""
    candidates = (
        keys_and_sizes.toDF("draw", "size")
        .orderBy("draw")
        .limit(max_rows + 1)
        .toArrow()
    )
    n_selected = min(
        max_rows, int((np.cumsum(candidates["size"].to_numpy()) <= max_bytes).sum())
    )
    return (
        lit(True)
        if n_selected == len(candidates)
        else sort_key < candidates["draw"][n_selected].as_py()
    )
