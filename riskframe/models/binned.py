"""Binned training data using at most one byte per value, for tables where fitting on feature vectors is too slow.

A tree only compares values with split points, so a value's interval index is enough to evaluate every feature slot
derived from its column: both directions for missing values, or all one-hot indicators of a category. Columns with few
intervals are packed into one byte. As in Spark ML, only the split points use a sample; trees train on every row.
"""

import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame, Row

from riskframe.functions.sql import ident
from riskframe.operators.columns import project
from riskframe.operators.joins import join_lookup
from riskframe.session import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_N_INTERVALS = 32
_SPLIT_SAMPLE_ROWS = 10_000
_CODES_PER_BYTE = 256

# Maps each internal node to (feature slot, last bin routed left). The root is 1, and node n has children 2n and 2n + 1.
Splits = Mapping[int, tuple[int, int]]


class SourceColumn(NamedTuple):
    """A column's numeric SQL expression (the level index if categorical) and the transform for each feature slot."""

    value: str
    slots: list[Callable[[np.ndarray], np.ndarray]]
    has_gaps: bool = False
    n_levels: int = 0


class RowBlock(NamedTuple):
    """A block of binned rows. `codes` has shape (n_bytes, n_rows)."""

    codes: np.ndarray
    labels: np.ndarray
    hashes: np.ndarray


class Bins(NamedTuple):
    """Binning metadata per feature slot: its byte index, its code-to-bin lookup table and each bin's upper bound."""

    byte_nos: np.ndarray
    of_code: np.ndarray
    upper_ends: np.ndarray
    codes_per_byte: list[int]


def rows_by_leaf(
    bins: Bins, codes: np.ndarray, rows: np.ndarray, splits: Splits
) -> dict[int, np.ndarray]:
    """Route `rows` through `splits` and return the row indices in each leaf node."""
    rows_by_node = {1: rows}
    for node_id, (slot_idx, bin_idx) in sorted(splits.items()):
        node_rows = rows_by_node.pop(node_id)
        goes_right = (bins.of_code[slot_idx] > bin_idx).take(
            codes[bins.byte_nos[slot_idx]].take(node_rows)
        )
        rows_by_node[2 * node_id], rows_by_node[2 * node_id + 1] = node_rows.compress(
            ~goes_right
        ), node_rows.compress(goes_right)
    return rows_by_node


@dataclass(frozen=True)
class BinnedRows:
    """A binned training set. Each record in `batches` packs several thousand rows."""

    bins: Bins
    batches: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        sources: Sequence[SourceColumn],
        n_rows: int,
        n_partitions: int,
        seed: int,
    ) -> Self:
        """Bin a DataFrame produced by `select_source_values`."""
        fraction = min(_SPLIT_SAMPLE_ROWS / n_rows, 1.0)
        sample = _sample_rows(df, fraction, n_partitions, seed)
        codes_per_byte = [1]
        column_layouts = []
        slots = []
        for i, source in enumerate(sources):
            split_points = [
                _find_split_points(slot(sample[f"x{i}"].to_numpy()), fraction * n_rows)
                for slot in source.slots
            ]
            edges, representatives = _build_intervals(source, split_points)
            if codes_per_byte[-1] * len(representatives) > _CODES_PER_BYTE:
                codes_per_byte.append(1)
            byte_idx, stride = len(codes_per_byte) - 1, codes_per_byte[-1]
            codes_per_byte[-1] *= len(representatives)
            column_layouts.append((byte_idx, stride, edges))
            code_lookup = representatives[
                np.arange(_CODES_PER_BYTE) // stride % len(representatives)
            ]
            slots += [
                (byte_idx, points.searchsorted(slot(code_lookup)), points)
                for slot, points in zip(source.slots, split_points)
            ]

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                codes = np.zeros((len(codes_per_byte), len(batch)), np.uint8)
                for i, (byte_idx, stride, edges) in enumerate(column_layouts):
                    values = batch[f"x{i}"].to_numpy(zero_copy_only=False)
                    codes[byte_idx] += (stride * edges.searchsorted(values)).astype(
                        np.uint8
                    )
                block = RowBlock(
                    codes, batch["label"].to_numpy(), batch["hash"].to_numpy()
                )
                yield pa.record_batch(
                    {
                        name: [values.tobytes()]
                        for name, values in zip(RowBlock._fields, block)
                    }
                )

        byte_indices, code_lookup, split_points = zip(*slots)
        n_bins = max(map(len, split_points)) + 1
        upper_bounds = [
            np.pad(points, (0, n_bins - len(points)), constant_values=np.inf)
            for points in split_points
        ]
        bins = Bins(
            np.array(byte_indices),
            np.array(code_lookup, np.uint8),
            np.array(upper_bounds),
            codes_per_byte,
        )
        return cls(
            bins,
            checkpoint(
                df.drop("key").mapInArrow(
                    encode, "codes binary, labels binary, hashes binary"
                )
            ),
        )

    def blocks(self, n_partitions: int, block_bytes: float = math.inf) -> RDD:
        """Repartition evenly and emit a `RowBlock` whenever buffered codes reach `block_bytes` or a partition ends."""
        n_bytes = len(self.bins.codes_per_byte)

        def concat_batches(batches: Sequence[Row]) -> RowBlock:
            codes, labels, hashes = zip(*batches)
            codes = np.hstack(
                [
                    np.frombuffer(batch_codes, np.uint8).reshape(n_bytes, -1)
                    for batch_codes in codes
                ]
            )
            return RowBlock(
                codes,
                np.frombuffer(b"".join(labels), np.int8),
                np.frombuffer(b"".join(hashes), np.uint64),
            )

        def iter_blocks(batches: Iterator[Row]) -> Iterator[RowBlock]:
            buffer, buffered_bytes = [], 0
            for batch in batches:
                buffer.append(batch)
                buffered_bytes += len(batch.codes)
                if buffered_bytes >= block_bytes:
                    yield concat_batches(buffer)
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield concat_batches(buffer)

        return self.batches.repartition(n_partitions).rdd.mapPartitions(iter_blocks)


def select_source_values(
    df: DataFrame, key_col: str, label_col: str, sources: Sequence[SourceColumn]
) -> DataFrame:
    """Select `key`, `label`, the source columns as `x0`, `x1`, ..., and a `hash` of all these columns."""
    source_exprs = {f"x{i}": source.value for i, source in enumerate(sources)}
    # The lambdas disable whole-stage codegen for both projections, which would be too large for the JVM to compile.
    projected = project(
        df,
        {
            "key": ident(key_col),
            "label": f"transform(array({ident(label_col)}), y -> tinyint(y))[0]",
        }
        | source_exprs,
    )
    return projected.selectExpr(
        "*", "xxhash64(*, filter(array(0), zero -> false)) AS hash"
    )


def _sample_rows(
    df: DataFrame, fraction: float, n_partitions: int, seed: int
) -> pa.Table:
    """Sample the same rows as Spark ML would for this seed, so split points do not depend on the training method."""
    if fraction == 1:
        return df.toArrow()
    spark = df.sparkSession
    keys = (
        df.select("key")
        .repartition(n_partitions, "key")
        .sortWithinPartitions("key")
        ._jdf
    )
    seed = getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")(
        seed
    ).nextInt()
    sampled_keys = spark._jsparkSession.createDataFrame(
        keys.javaRDD().sample(False, fraction, seed), keys.schema()
    )
    matched = join_lookup(
        df,
        DataFrame(sampled_keys, spark).groupBy("key").count().hint("broadcast"),
        ["key"],
        "inner",
        True,
    )
    ranked = matched.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY hash) AS place"
    )
    return ranked.filter("place <= count").toArrow()


def _find_split_points(sample: np.ndarray, expected_size: float) -> np.ndarray:
    """Return approximate quantile splits between adjacent values. Any shortfall in sample size counts as zeros."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := expected_size - counts.sum()) > 1e-9:
        idx = values.searchsorted(0)
        values = np.insert(values, idx, 0)
        counts = np.insert(counts.astype(float), idx, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= _N_INTERVALS:
        return midpoints
    cum_counts, indices = counts.cumsum(), [-1]
    count_midpoints = (cum_counts[:-1] + cum_counts[1:]) / 2
    stride = expected_size / _N_INTERVALS
    while (
        idx := max(
            count_midpoints.searchsorted(stride * len(indices), "right"),
            indices[-1] + 1,
        )
    ) < len(midpoints):
        indices.append(idx)
    return midpoints[indices[1:]]


def _build_intervals(
    source: SourceColumn, split_points: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a column's interval upper bounds and representative values. NaN sorts last, into its own interval."""
    edges = (
        np.arange(float(source.n_levels))
        if source.n_levels
        else np.unique(np.concatenate([*split_points, [math.inf]]))
    )
    return edges, np.append(edges, math.nan) if source.has_gaps else edges
