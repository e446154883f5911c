"""Gradient boosting on binned rows. Fits the same trees as Spark ML at a fraction of the per-row cost.

At each tree level, every partition builds a histogram of residuals by byte value, and the merged histograms determine
the splits. Only the smaller of two siblings is aggregated; the other is derived by subtraction from their parent.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple, Self

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession

from riskframe.models.binned import BinnedRows, Bins, RowBlock, Splits, rows_by_leaf
from riskframe.models.ensemble import Node, TreeEnsemble, collect_model_table
from riskframe.models.inputs import ModelInputs, TrainingData
from riskframe.models.learners import BoostedTrees
from riskframe.sources.tables import create_small_dataframe

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The histograms for a whole level are transferred at once, and their size doubles with each level.
MAX_BINNED_DEPTH = 8

_TARGET_BYTES_PER_PARTITION = 2 * 2**20
_MAX_BYTES_PER_PARTITION = 16 * 2**20
# Every pass streams the rows to a Python worker. Small blocks bound its memory usage and fit in the CPU cache.
_BYTES_PER_BLOCK = 2**20
_MAX_COLLECTED_BYTES = 32 * 2**20
_TREES_PER_CHECKPOINT = 20
# Gains within this tolerance differ only by summation order, so they are treated as ties and the first is chosen.
_TIE_TOLERANCE = 1e-11

_NODES_SCHEMA = (
    "tree_no int, node_no int, slot_no int, value double, improvement double"
)


class FittedNode(NamedTuple):
    """A tree node. `value` is the split threshold or, for a leaf, its log-odds contribution. A leaf's `slot_no` is -1."""

    tree_no: int
    node_no: int
    slot_no: int
    value: float
    improvement: float


@dataclass(frozen=True)
class BoostedNodes:
    """Fitted gradient-boosted trees, using the same numbering as `TreeEnsemble`."""

    spark: SparkSession
    nodes: list[FittedNode]
    inputs: ModelInputs

    @classmethod
    def fit(cls, data: TrainingData, learner: BoostedTrees) -> Self:
        binned = data.binned(learner.seed)
        spark = binned.batches.sparkSession
        n_bytes = data.n_rows * len(binned.bins.codes_per_byte)
        n_partitions = choose_boosting_partitions(
            n_bytes, data.n_partitions, spark.sparkContext.defaultParallelism
        )
        return cls(
            spark, list(_fit_boosted_trees(binned, learner, n_partitions)), data.inputs
        )

    @classmethod
    def from_table(cls, table: DataFrame, inputs: ModelInputs) -> Self:
        rows = collect_model_table(table, FittedNode._fields, "The saved model")
        return cls(table.sparkSession, sorted(map(FittedNode._make, rows)), inputs)

    def save(self, path: str) -> None:
        create_small_dataframe(self.spark, self.nodes, _NODES_SCHEMA).write.parquet(
            path
        )

    def first(self, n_trees: int) -> Self:
        return replace(
            self, nodes=[node for node in self.nodes if node.tree_no <= n_trees]
        )

    @property
    def ensemble(self) -> TreeEnsemble:
        """The equivalent `TreeEnsemble` over raw numeric columns and 0/1 indicators."""
        nodes_by_key = {node[:2]: node for node in self.nodes}

        def convert(tree_no: int, fitted_node_no: int, node_no: int) -> Iterator[Node]:
            node = nodes_by_key[tree_no, fitted_node_no]
            if node.slot_no < 0:
                yield Node(tree_no, node_no, is_leaf=True, leaf_value=node.value)
                return
            feature, split_at, missing_left, swap_children = self.inputs.slots[
                node.slot_no
            ].split(node.value)
            yield Node(tree_no, node_no, False, feature, split_at, missing_left)
            for side in (0, 1):
                yield from convert(
                    tree_no,
                    2 * fitted_node_no + (side ^ swap_children),
                    2 * node_no + side,
                )

        return TreeEnsemble.of(
            node
            for tree_no, node_no in nodes_by_key
            if node_no == 1
            for node in convert(tree_no, 1, 1)
        )

    def probability(self) -> Column:
        return self.ensemble.probability(self.inputs.feature_values)

    def log_losses(self, df: DataFrame, label: str) -> list[float]:
        return self.ensemble.log_losses(df, label, self.inputs.feature_values)

    def importances(self) -> list[float]:
        """Return each feature slot's fraction of the total split gain."""
        slot_gains = np.zeros(len(self.inputs.slots))
        for node in self.nodes:
            slot_gains[node.slot_no] += node.improvement
        return (slot_gains / (slot_gains.sum() or 1.0)).tolist()


def choose_boosting_partitions(n_bytes: int, max_partitions: int, n_cores: int) -> int:
    """Choose the partition count for boosting, where each of hundreds of passes waits for one task per partition.

    Counts above `n_cores` are rounded down to a multiple of it, since one extra task could double the time of a pass.
    """
    n_by_size = max(
        math.sqrt(n_bytes / _TARGET_BYTES_PER_PARTITION),
        n_bytes / _MAX_BYTES_PER_PARTITION,
        2,
    )
    n_partitions = min(math.ceil(n_by_size), max_partitions)
    return n_partitions // n_cores * n_cores or n_partitions


def _init_state(block: RowBlock) -> tuple[np.ndarray, ...]:
    """Return the block's codes, -1/+1 labels, initial margins and residuals. The first tree is fitted to the labels."""
    signs = 2 * block.labels - 1
    return block.codes, signs, np.zeros(len(signs)), signs.astype(float)


def _add_tree(
    bins: Broadcast, splits: Splits, leaves: dict[int, float], state: tuple
) -> tuple[np.ndarray, ...]:
    codes, signs, margins, _ = state
    margins = margins.copy()
    for node_no, rows in rows_by_leaf(
        Bins(*bins.value), codes, np.arange(len(signs)), splits
    ).items():
        margins[rows] += leaves[node_no]
    return codes, signs, margins, 4 * signs / (1 + np.exp(2 * signs * margins))


def _sum_by_code(
    shared: Broadcast, splits: Splits, node_nos: Sequence[int], states: Iterator[tuple]
) -> Iterator[np.ndarray]:
    """Yield one partition's row counts and residual sums by node and code, concatenated across byte positions."""
    bins = Bins(*shared.value)
    *byte_offsets, n_codes = np.cumsum([0, *bins.codes_per_byte])
    # Complex numbers accumulate the row count (real part) and residual (imaginary part) in one operation.
    sums = np.zeros(len(node_nos) * n_codes, complex)
    for codes, *_, residuals in states:
        if splits:
            leaf_rows = rows_by_leaf(bins, codes, np.arange(len(residuals)), splits)
            node_rows = [leaf_rows[node_no] for node_no in node_nos]
            rows, node_offsets = np.concatenate(node_rows), np.arange(
                0, len(sums), n_codes
            ).repeat(list(map(len, node_rows)))
            indices_by_byte = (node_offsets + column.take(rows) for column in codes)
            increments = 1 + 1j * residuals.take(rows)
        else:
            indices_by_byte = (column.astype(np.intp) for column in codes)
            increments = 1 + 1j * residuals
        for offset, indices in zip(byte_offsets, indices_by_byte):
            np.add.at(sums[offset:], indices, increments)
    by_node = sums.reshape(len(node_nos), n_codes)
    yield np.stack([by_node.real, by_node.imag], axis=1)


def _sums_by_bin(
    states: RDD, shared: Broadcast, bins: Bins, splits: Splits, node_nos: Sequence[int]
) -> np.ndarray:
    """Return row counts and residual sums by node and feature slot, cumulative over the bins."""
    sizes, (n_slots, n_bins) = np.array(bins.codes_per_byte), bins.upper_ends.shape
    partial_sums = states.mapPartitions(
        partial(_sum_by_code, shared, dict(splits), node_nos)
    )
    fits_on_driver = (
        16 * len(node_nos) * sizes.sum() * states.getNumPartitions()
        <= _MAX_COLLECTED_BYTES
    )
    by_code = (
        partial_sums.reduce(np.add)
        if fits_on_driver
        else partial_sums.treeReduce(np.add, depth=3)
    )
    slot_nos, codes = np.nonzero(
        np.arange(bins.of_code.shape[1]) < sizes[bins.byte_nos, None]
    )
    code_idx = (sizes.cumsum() - sizes)[bins.byte_nos[slot_nos]] + codes
    bin_idx = slot_nos * n_bins + bins.of_code[slot_nos, codes]
    by_bin = [
        np.bincount(bin_idx, stat[code_idx], n_slots * n_bins)
        for node_stats in by_code
        for stat in node_stats
    ]
    return np.reshape(by_bin, (-1, 2, n_slots, n_bins)).cumsum(axis=3)


def _find_best_split(
    sums: np.ndarray, least_leaf: int
) -> tuple[tuple[int, int], float]:
    """Return the (slot, bin) split that most reduces the squared error, and its gain."""
    (n_left, left_sum), (n_right, right_sum) = sums, sums[:, :, -1:] - sums
    mean_diff = left_sum / np.maximum(n_left, 1) - right_sum / np.maximum(n_right, 1)
    is_valid = (np.minimum(n_left, n_right) >= least_leaf) & (
        np.abs(mean_diff) > _TIE_TOLERANCE
    )
    gains = is_valid * mean_diff**2 * n_left * n_right / (n_left + n_right)
    best_split = divmod(
        int(np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE))), gains.shape[1]
    )
    return best_split, float(gains[best_split])


def _grow_tree(
    states: RDD, shared: Broadcast, bins: Bins, learner: BoostedTrees
) -> tuple[Splits, dict, dict]:
    """Grow one tree and return its splits, their gains, and the mean residual of each leaf."""
    splits, gains = {}, {}
    level_sums = {1: _sums_by_bin(states, shared, bins, splits, [1])[0]}
    leaf_stats = {1: level_sums[1][:, 0, -1]}
    for depth in range(1, learner.depth + 1):
        smaller_children = []
        for node_no, sums in level_sums.items():
            (slot_no, bin_no), gain = _find_best_split(sums, learner.min_leaf_rows)
            if gain > 0:
                splits[node_no], gains[node_no] = (slot_no, bin_no), gain
                left = leaf_stats[2 * node_no] = sums[:, slot_no, bin_no]
                right = leaf_stats[2 * node_no + 1] = leaf_stats.pop(node_no) - left
                smaller_children.append(2 * node_no + int(right[0] < left[0]))
        if not smaller_children or depth == learner.depth:
            break
        child_sums = dict(
            zip(
                smaller_children,
                _sums_by_bin(states, shared, bins, splits, smaller_children),
            )
        )
        level_sums = child_sums | {
            node_no ^ 1: level_sums[node_no // 2] - sums
            for node_no, sums in child_sums.items()
        }
    return (
        splits,
        gains,
        {
            node_no: float(total / n_rows)
            for node_no, (n_rows, total) in leaf_stats.items()
        },
    )


def _fit_boosted_trees(
    binned: BinnedRows, learner: BoostedTrees, n_partitions: int
) -> Iterator[FittedNode]:
    states = binned.blocks(n_partitions, _BYTES_PER_BLOCK).map(_init_state)
    cached_rdds = []
    broadcast_bins = states.context.broadcast(tuple(binned.bins))
    try:
        for tree_no in range(1, learner.n_trees + 1):
            # Cache deserialized: a serialized cache is compressed and would be decompressed on every pass.
            cached_rdds.append(states.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if tree_no % _TREES_PER_CHECKPOINT == 0 and tree_no < learner.n_trees:
                states.checkpoint()
            splits, gains, means = _grow_tree(
                states, broadcast_bins, binned.bins, learner
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            # The learning rate does not apply to the first tree. The margin is half the log-odds.
            leaves = {
                node_no: mean * (learner.learning_rate if tree_no > 1 else 1)
                for node_no, mean in means.items()
            }
            for node_no, split in splits.items():
                yield FittedNode(
                    tree_no,
                    node_no,
                    split[0],
                    float(binned.bins.upper_ends[split]),
                    gains[node_no],
                )
            yield from (
                FittedNode(tree_no, node_no, -1, 2 * value, 0.0)
                for node_no, value in leaves.items()
            )
            states = states.map(partial(_add_tree, broadcast_bins, splits, leaves))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
