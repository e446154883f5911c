"""Convert a feature table into the vectors without missing values that Spark's tree models require.

Missing values are either imputed with the column mean or left for the trees to learn from. In the latter case, the
column appears in the vector twice: once filled with a sentinel below all values and once with a sentinel above them. A
split on the first copy sends missing values left and a split on the second sends them right, so each node learns its
default direction by choosing the better split.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from itertools import batched, groupby
from threading import Condition, Lock
from typing import NamedTuple, Self

import numpy as np
from pyspark.ml import Model
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from riskframe.functions.numeric import finite_or_null, nan_to_null
from riskframe.functions.sql import array, ident, idents, literal, identity_projection
from riskframe.models.binned import BinnedRows, SourceColumn, select_source_values
from riskframe.models.learners import LABEL_COL, FEATURES_COL, Learner
from riskframe.operators.aggregate import aggregate
from riskframe.operators.columns import numeric_columns, string_columns
from riskframe.operators.encode import Indicator, Vocabulary
from riskframe.operators.split import HoldoutSplit
from riskframe.session import ConfigurableLimit, checkpoint, run_concurrently

_TARGET_CELLS_PER_PARTITION = 100_000
_MAX_CELLS_PER_PARTITION = 128_000_000
FIT_PARTITIONS = ConfigurableLimit("spark.riskframe.fitPartitions", 12)
_SAMPLE_SEED = 7

# Training caches four bytes per cell and scans all cells for every level of every tree.
CACHED_CELLS_PER_CORE = ConfigurableLimit(
    "spark.riskframe.cachedCellsPerCore", 128_000_000
)

# Spark rejects infinities. Clipping them preserves their order; the missing-value sentinels lie outside that range.
_LARGE_FINITE_VALUE = 1e300
_BELOW_ALL, _ABOVE_ALL = -1e305, 1e305
# Spark tries 31 approximate quantile splits per feature. Rarer missing values could share a bin with observed values.
_RARE_MISSING_FRACTION = 1 / 16

_MAX_DENSE_INDICATORS = 256
# Below this row count, training time does not depend on the vector size.
_MIN_ROWS_TO_PAIR = 50_000
# Above this row count, trees are trained on binned data instead of vectors.
MAX_VECTOR_ROWS = ConfigurableLimit("spark.riskframe.maxVectorRows", 30_000)

_NUMBERS, _ASSEMBLED = "_numbers", "_assembled"


class Split(NamedTuple):
    """A node's split condition on a raw column. If `mirrored`, its branches are swapped relative to the trained tree."""

    feature: str
    split_at: float
    missing_left: bool
    mirrored: bool = False


class Slot(NamedTuple):
    """A vector slot holding a feature imputed with `fill`, or its 0/1 missing indicator if `fill` is None."""

    feature: str
    fill: float | None

    @property
    def value(self) -> str:
        value_sql = nan_to_null(f"double({ident(self.feature)})")
        if self.fill is None:
            return f"double({value_sql} IS NULL)"
        clipped_sql = f"least(greatest({value_sql}, {literal(-_LARGE_FINITE_VALUE)}), {literal(_LARGE_FINITE_VALUE)})"
        return f"if({value_sql} IS NULL, {literal(self.fill)}, {clipped_sql})"

    def of(self, numbers: np.ndarray) -> np.ndarray:
        """Compute `value` for a NumPy array in which missing values are NaN."""
        is_nan = np.isnan(numbers)
        return (
            is_nan.astype(float)
            if self.fill is None
            else np.where(
                is_nan,
                self.fill,
                numbers.clip(-_LARGE_FINITE_VALUE, _LARGE_FINITE_VALUE),
            )
        )

    def split(self, threshold: float) -> Split:
        """Return the split on the raw feature that is equivalent to `value <= threshold`."""
        if (
            self.fill is None
            or not -_LARGE_FINITE_VALUE <= threshold < _LARGE_FINITE_VALUE
        ):
            # No threshold is below negative infinity, so missing values can only be isolated on the right.
            return Split(
                self.feature, math.inf, missing_left=False, mirrored=threshold < 0
            )
        return Split(self.feature, threshold, missing_left=self.fill <= threshold)


class LevelSlot(NamedTuple):
    """A vector slot holding one or two indicators of a string column.

    The indicators are mutually exclusive. Encoding the first as 1, the second as 3 and neither as 2 yields exactly the
    same two candidate splits as separate slots would.
    """

    first: Indicator
    second: Indicator | None = None

    @property
    def feature(self) -> str:
        return self.first.name()

    @property
    def value(self) -> str:
        if self.second is None:
            return f"double({self.first.is_set})"
        return f"if({self.first.is_set}, 1D, if({self.second.is_set}, 3D, 2D))"

    def of(self, levels: list[str | None], level_indices: np.ndarray) -> np.ndarray:
        """Compute `value` for a NumPy array of indices into `levels`."""
        is_first = level_indices == levels.index(self.first.level)
        if self.second is None:
            return is_first.astype(float)
        return 2.0 - is_first + (level_indices == levels.index(self.second.level))

    def split(self, threshold: float) -> Split:
        if self.second is None:
            return Split(self.feature, threshold, missing_left=True)
        splits_first = threshold < 2
        return Split(
            (self.first if splits_first else self.second).name(),
            0.5,
            missing_left=True,
            mirrored=splits_first,
        )


def _double_array_sql(values: Iterable[str]) -> str:
    # The lambda excludes the array from whole-stage codegen, which would emit a method too large for the JVM to compile.
    return f"concat(CAST({array(values)} AS array<double>), filter(array(0D), zero -> false))"


def _as_continuous(vector: Column, name: str, size: int) -> Column:
    """Alias a vector with size-only ML metadata, so that trees treat every feature as continuous."""
    return vector.alias(name, metadata={"ml_attr": {"num_attrs": size}})


def _as_nominal(code: str, name: str, n_values: int) -> Column:
    return expr(f"double({code})").alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": n_values}}
    )


def choose_fit_partitions(spark: SparkSession, n_cells: int) -> int:
    """Choose the number of partitions for training.

    Every partition shuffles a histogram for each node of each tree, regardless of its row count. The partition count is
    therefore capped at `FIT_PARTITIONS`, and the cap rises in multiples of it only to avoid oversized partitions.
    """
    step = FIT_PARTITIONS.of(spark)
    min_partitions = math.ceil(n_cells / _MAX_CELLS_PER_PARTITION)
    target_partitions = math.ceil(math.sqrt(n_cells / _TARGET_CELLS_PER_PARTITION))
    return max(
        min_partitions, min(target_partitions, step * math.ceil(min_partitions / step))
    )


class _CacheBudget:
    """Limits concurrent fits so that their cached data stays in memory. A fit that exceeds the budget runs alone."""

    def __init__(self):
        self._n_cells, self._changed = 0, Condition()

    @contextmanager
    def taken(self, n_cells: int, max_cells: int) -> Iterator[None]:
        with self._changed:
            self._changed.wait_for(
                lambda: self._n_cells == 0 or self._n_cells + n_cells <= max_cells
            )
            self._n_cells += n_cells
        try:
            yield
        finally:
            with self._changed:
                self._n_cells -= n_cells
                self._changed.notify_all()


_CACHE_BUDGET = _CacheBudget()


@dataclass(frozen=True)
class ModelInputs:
    """Fitted preprocessing state: fill values for numeric columns, levels for string columns, and the order of both.

    `n_gaps` holds the missing counts of columns whose missing values are learned from rather than imputed. Columns in
    `shared_gaps` are missing in the same rows as an earlier column. With `paired_levels`, two indicators share a slot.
    """

    fills: dict[str, float]
    vocabulary: Vocabulary
    n_rows: int
    n_gaps: dict[str, int] = field(default_factory=dict)
    shared_gaps: list[str] = field(default_factory=list)
    paired_levels: bool = False

    @classmethod
    def fit(
        cls, df: DataFrame, without: tuple[str, ...], learn_gaps: bool = False
    ) -> Self:
        """Fit the vocabulary and fill values. A column's fill value is the mean of its finite values, or 0 if none.

        With `learn_gaps`, mean imputation applies only to columns that have no missing values in `df` to learn from.
        """
        numeric_cols = numeric_columns(df, without)
        explode_sql = f"posexplode_outer({_double_array_sql(f'double({name})' for name in idents(numeric_cols))}) AS (place, value)"
        measures = {
            # Casting to single precision drops the trailing digits, which depend on summation order.
            "fill": f"coalesce({finite_or_null(f'float(avg({finite_or_null("value")}))')}, 0D)",
            "n_gaps": f"count_if({nan_to_null('value')} IS NULL)",
            "gap_digest": f"bit_xor(if({nan_to_null('value')} IS NULL, _row_hash, 0L))",
            "n_rows": "count(1)",
        }
        # Aggregate in long format, because a wide aggregation over all columns generates a method too large to compile.
        hashed_df = df.selectExpr(
            "*",
            f"xxhash64(monotonically_increasing_id(), {_double_array_sql([])}) AS _row_hash",
        )
        stats, vocabulary = run_concurrently(
            df.sparkSession,
            aggregate(
                hashed_df.selectExpr("_row_hash", explode_sql), ["place"], measures
            ).collect,
            lambda: Vocabulary.fit(df, string_columns(df, without)),
        )
        n_rows = stats[0].n_rows if stats else 0
        stats = dict(zip(numeric_cols, sorted(stats)))
        fills = dict.fromkeys(numeric_cols, 0.0) | {
            name: row.fill for name, row in stats.items()
        }
        missing_counts = {
            name: row.n_gaps for name, row in stats.items() if learn_gaps and row.n_gaps
        }
        patterns = {name: (row.n_gaps, row.gap_digest) for name, row in stats.items()}
        first_by_pattern = {}
        same_pattern_cols = [
            name
            for name in missing_counts
            if first_by_pattern.setdefault(patterns[name], name) != name
        ]
        return cls(fills, vocabulary, n_rows, missing_counts, same_pattern_cols)

    @classmethod
    def from_dict(cls, state: dict) -> Self:
        return cls(**state | {"vocabulary": Vocabulary(**state["vocabulary"])})

    @property
    def columns(self) -> list[str]:
        """The input columns required for scoring."""
        return [*self.fills, *self.vocabulary.levels]

    @property
    def sources(self) -> dict[str, str]:
        """An ordered mapping from feature name to source column."""
        indicators = {
            indicator.name(): indicator.column
            for indicator in self.vocabulary.indicators
        }
        return {name: name for name in self.fills} | indicators

    @property
    def feature_values(self) -> dict[str, str]:
        """An ordered mapping from feature name to SQL expression, without imputation."""
        return identity_projection(self.fills) | {
            ind.name(): ind.is_set for ind in self.vocabulary.indicators
        }

    @cached_property
    def slots(self) -> list[Slot | LevelSlot]:
        """The slots of the feature vector, in order."""
        by_column = groupby(self.vocabulary.indicators, lambda ind: ind.column)
        per_slot = 1 + self.paired_levels
        return [
            *self.number_slots,
            *(
                LevelSlot(*batch)
                for _, group in by_column
                for batch in batched(group, per_slot)
            ),
        ]

    @property
    def has_many_levels(self) -> bool:
        return len(self.vocabulary.indicators) > _MAX_DENSE_INDICATORS

    @property
    def cells(self) -> str:
        """A SQL array for a row before one-hot encoding: the `number_slots`, then each string column's level index."""
        level_indices = (
            f"double({self.vocabulary.level_no(column)})"
            for column in self.vocabulary.levels
        )
        return _double_array_sql(
            [*(slot.value for slot in self.number_slots), *level_indices]
        )

    @property
    def cells_of_slots(self) -> list[tuple[int, int]]:
        """For each unpaired slot, its index in `cells` and the level index that sets it (-1 for numeric slots)."""
        n_numeric = len(self.number_slots)
        column_levels = map(self.vocabulary.levels_of, self.vocabulary.levels)
        level_cells = [
            (i, code)
            for i, levels in enumerate(column_levels, n_numeric)
            for code in range(len(levels))
        ]
        return [(i, -1) for i in range(n_numeric)] + level_cells

    @cached_property
    def slot_sources(self) -> list[SourceColumn]:
        """The `slots` in order, grouped by source column."""
        sources = []
        for name, group in groupby(self.number_slots, lambda slot: slot.feature):
            value = f"double({ident(name)})"
            has_missing = name in self.n_gaps
            imputed = f"coalesce({nan_to_null(value)}, {literal(self.fills[name])})"
            sources.append(
                SourceColumn(
                    value if has_missing else imputed,
                    [slot.of for slot in group],
                    has_missing,
                )
            )
        for name, group in groupby(
            self.slots[len(self.number_slots) :], lambda slot: slot.first.column
        ):
            levels = self.vocabulary.levels_of(name)
            encoders = [partial(slot.of, levels) for slot in group]
            sources.append(
                SourceColumn(
                    self.vocabulary.level_no(name), encoders, n_levels=len(levels)
                )
            )
        return sources

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the feature vector. Large vocabularies are encoded sparsely, so row size does not grow with cardinality."""
        dense_slots = self.number_slots if self.has_many_levels else self.slots
        encoded_df = df
        vector = array_to_vector(
            expr(_double_array_sql(slot.value for slot in dense_slots))
        )
        if self.has_many_levels:
            encoded_df, indicators = self._with_indicators(
                df.select("*", _as_continuous(vector, _NUMBERS, len(dense_slots)))
            )
            encoded_df = VectorAssembler(
                inputCols=[_NUMBERS, *indicators], outputCol=_ASSEMBLED
            ).transform(encoded_df)
            vector = col(_ASSEMBLED)
        return encoded_df.select(
            *idents(df.columns), _as_continuous(vector, FEATURES_COL, len(self.slots))
        )

    def labelled_vectors(self, df: DataFrame, label: str) -> DataFrame:
        # Declare both classes so that the model outputs two probabilities even if the data contains only one class.
        return self.with_vector(df).select(
            _as_nominal(ident(label), LABEL_COL, 2), FEATURES_COL
        )

    @cached_property
    def number_slots(self) -> list[Slot]:
        """The numeric slots. Columns missing in the same rows share one missing indicator, as more add no new splits."""

        def get_fill_values(name: str) -> list[float | None]:
            if name not in self.n_gaps:
                return [self.fills[name]]
            needs_indicator = (
                self.n_gaps[name] < _RARE_MISSING_FRACTION * self.n_rows
                and name not in self.shared_gaps
            )
            return (
                [_BELOW_ALL, _ABOVE_ALL, None]
                if needs_indicator
                else [_BELOW_ALL, _ABOVE_ALL]
            )

        return [
            Slot(name, fill) for name in self.fills for fill in get_fill_values(name)
        ]

    def _with_indicators(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return `df` with a sparse one-hot vector per string column, and their names. Fitting does not scan `df`."""
        codes = {}
        for i, column in enumerate(self.vocabulary.levels):
            # An unseen level has index -1, which wraps around to an extra last category that the encoder drops.
            name = f"_level_no_{i}"
            n_values = len(self.vocabulary.levels_of(column)) + 1
            codes[name] = _as_nominal(
                f"pmod({self.vocabulary.level_no(column)}, {n_values})", name, n_values
            )
        indexed_df = df.select("*", *codes.values())
        names = [f"_indicators_{i}" for i in range(len(codes))]
        return (
            OneHotEncoder(inputCols=list(codes), outputCols=names)
            .fit(indexed_df)
            .transform(indexed_df),
            names,
        )


def get_preparation_options(learner: Learner) -> tuple[int | None, bool, bool]:
    """Return a learner's `TrainingData.prepare` options. Learners with equal options can share prepared data."""
    return learner.max_fit_rows, learner.learn_gaps, learner.tries_every_split


@dataclass(frozen=True)
class TrainingData:
    """Preprocessed training data, materialized once and reusable across any number of fits.

    Spark's learners sample by partition and row position. Partitioning and sort order therefore depend only on the keys
    and row count, so that models are reproducible regardless of the cluster or its other workloads.

    Large datasets also provide `values` for binning. Their `vectors` are computed only if a fit needs them.
    """

    inputs: ModelInputs
    vectors: DataFrame
    n_rows: int
    n_partitions: int
    values: DataFrame | None = None
    _binned: dict[int, BinnedRows] = field(
        default_factory=dict, repr=False, compare=False
    )
    _binning: Lock = field(default_factory=Lock, repr=False, compare=False)

    @classmethod
    def for_learner(cls, df: DataFrame, key: str, label: str, learner: Learner) -> Self:
        return cls.prepare(df, key, label, *get_preparation_options(learner))

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        key: str,
        label: str,
        max_rows: int | None = None,
        learn_gaps: bool = False,
        narrow: bool = False,
    ) -> Self:
        """Prepare the rows labelled 0 or 1. Every numeric or string column except `key` and `label` is a feature.

        Fill values and levels are fitted on all labelled rows, but only the `max_rows` with the lowest key hashes are kept.
        `narrow` encodes the same candidate splits in fewer slots. Do not use it with learners that subsample features.
        """
        train_df = df.filter(f"{ident(label)} IN (0, 1)")
        inputs = ModelInputs.fit(train_df, (key, label), learn_gaps)
        if inputs.n_rows == 0:
            raise ValueError(f"Nothing to learn from: no row has a {label} of 0 or 1.")
        n_rows = min(inputs.n_rows, max_rows or inputs.n_rows)
        if n_rows < inputs.n_rows:
            train_df = HoldoutSplit.fit(train_df, key, n_rows, _SAMPLE_SEED).sets(
                train_df
            )["test"]
        if narrow:
            inputs = replace(
                inputs,
                paired_levels=n_rows >= _MIN_ROWS_TO_PAIR
                and not inputs.has_many_levels,
            )
        else:
            inputs = replace(inputs, shared_gaps=[])
        n_partitions = choose_fit_partitions(
            df.sparkSession, n_rows * len(inputs.slots)
        )
        partitioned_df = train_df.repartition(
            n_partitions, ident(key)
        ).sortWithinPartitions(ident(key))
        vectors = inputs.labelled_vectors(partitioned_df, label)
        if (
            n_rows <= MAX_VECTOR_ROWS.of(df.sparkSession)
            or inputs.has_many_levels
            or not inputs.slots
        ):
            return cls(inputs, checkpoint(vectors), n_rows, n_partitions)
        return cls(
            inputs,
            vectors,
            n_rows,
            n_partitions,
            select_source_values(train_df, key, label, inputs.slot_sources),
        )

    def binned(self, seed: int) -> BinnedRows:
        """Bin `values` using split points sampled with `seed`. The result is cached for fits with the same seed."""
        with self._binning:
            if seed not in self._binned:
                sources = self.inputs.slot_sources
                self._binned[seed] = BinnedRows.of(
                    self.values, sources, self.n_rows, self.n_partitions, seed
                )
            return self._binned[seed]

    @property
    def n_cells(self) -> int:
        return self.n_rows * len(self.inputs.slots)

    def fit(self, learner: Learner) -> Model:
        """Fit the learner's estimator, blocking until the cache budget has room for this data."""
        spark = self.vectors.sparkSession
        with _CACHE_BUDGET.taken(
            self.n_cells,
            CACHED_CELLS_PER_CORE.of(spark) * spark.sparkContext.defaultParallelism,
        ):
            return learner.estimator().fit(self.vectors)

    def for_several_fits(self, n_fits: int) -> Self:
        """Repartition the data so that `n_fits` concurrent fits use as many tasks in total as a single fit would."""
        n_partitions = math.ceil(
            max(self.n_partitions / n_fits, self.n_cells / _MAX_CELLS_PER_PARTITION)
        )
        hashed_df = self.vectors.withColumn("hash", xxhash64(LABEL_COL, FEATURES_COL))
        partitioned_df = (
            hashed_df.repartition(n_partitions, "hash")
            .sortWithinPartitions("hash")
            .drop("hash")
        )
        return replace(
            self, vectors=checkpoint(partitioned_df), n_partitions=n_partitions
        )
