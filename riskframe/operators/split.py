"""A hash-based train/test split of exact size that depends only on the keys and the seed."""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from riskframe.functions.sql import ident
from riskframe.session import checkpoint

DEFAULT_SEED = 48
DEFAULT_TEST_SIZE = 0.2
SPLIT = "split"
SET_NAMES = ("train", "test")

# Number of additional hash bits resolved per pass, which limits each histogram to 4096 buckets.
_BITS_PER_PASS = 12


@dataclass(frozen=True)
class HoldoutSplit:
    """Assigns rows whose key hash is at most `cutoff` to the test set, which is empty if `cutoff` is None.

    The cutoff is found from histograms, so the table is neither sorted nor shuffled. Rows with the same key go to the
    same set, and the test size is exact when keys are unique.
    """

    key: str
    seed: int
    cutoff: int | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        test_size: float | int = DEFAULT_TEST_SIZE,
        seed: int = DEFAULT_SEED,
    ) -> Self:
        """Fit the hash cutoff for `test_size`, either a fraction of the rows (rounded up) or a row count."""
        hashes = checkpoint(df.selectExpr(f"{_hash_expr(key, seed)} AS hash"))
        return cls(key, seed, _find_cutoff(hashes, test_size))

    @property
    def split(self) -> str:
        """SQL expression that evaluates to 'test' or 'train'."""
        is_test = (
            "false"
            if self.cutoff is None
            else f"{_hash_expr(self.key, self.seed)} <= {self.cutoff}L"
        )
        return f"if({is_test}, 'test', 'train')"

    def assign(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{self.split} AS {SPLIT}")

    def sets(self, df: DataFrame) -> dict[str, DataFrame]:
        return {name: df.filter(f"{self.split} = '{name}'") for name in SET_NAMES}


def _hash_expr(key: str, seed: int) -> str:
    return f"xxhash64({int(seed)}L, {ident(key)})"


def _resolve_test_row_count(n_rows: int, test_size: float | int) -> int:
    if isinstance(test_size, int) and 0 <= test_size <= n_rows:
        return test_size
    if isinstance(test_size, float) and 0 < test_size < 1:
        # Use exact arithmetic: in binary floating point, 100 * 0.07 would round up to 8.
        return math.ceil(n_rows * Fraction(str(test_size)))
    raise ValueError(
        f"test_size must be a share between 0 and 1 or a row count up to {n_rows}, not {test_size!r}."
    )


def _find_cutoff(hashes: DataFrame, test_size: float | int) -> int | None:
    """Find the test set's hash cutoff by radix selection, using histograms of progressively longer hash prefixes."""

    def compute_histogram(df: DataFrame, shift: int) -> list[tuple[int, int]]:
        return sorted(df.groupBy(shiftright("hash", shift)).count().collect())

    shift = 64 - _BITS_PER_PASS
    buckets = compute_histogram(hashes, shift)
    n_remaining = _resolve_test_row_count(sum(size for _, size in buckets), test_size)
    while n_remaining:
        for bucket, size in buckets:
            if size >= n_remaining:
                break
            n_remaining -= size
        if size == n_remaining or shift == 0:
            return ((bucket + 1) << shift) - 1
        bucket_hashes = hashes.filter(f"shiftright(hash, {shift}) = {bucket}")
        shift = 0 if size <= 2 ** _BITS_PER_PASS else max(shift - _BITS_PER_PASS, 0)
        buckets = compute_histogram(bucket_hashes, shift)
    return None
