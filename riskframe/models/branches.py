"""Random forest training on the executors, so that the driver never holds the deep subtrees.

Large nodes are split level by level: every partition builds histograms of row counts per bin, and one task per tree
merges them and chooses the splits. The rows of the remaining small nodes are then shuffled into bundles of bounded
size, from which tasks grow the complete subtrees and write them to the node table.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from riskframe.models.binned import BinnedRows, Bins, RowBlock, rows_by_leaf
from riskframe.models.learners import RandomForest
from riskframe.sources.folders import resolve_output_folder
from riskframe.sources.tables import create_small_dataframe

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Below this many rows per partition, shuffling a node's histograms soon costs more than shuffling its rows.
_ROWS_WORTH_COUNTING = 1024
_ROWS_PER_BUNDLE = 2**16
_BUNDLES_PER_TASK = 8

_NODES_SCHEMA = (
    "tree_no int, node_no bigint, slot_no bigint, value double, improvement double"
)
_BUNDLES_SCHEMA = "tree_no int, bundle_no int, codes binary, labels binary, weights binary, node_nos binary"
# The Poisson(1) CDF scaled to the uint64 range. A row is sampled k times if its hash exceeds k of these thresholds.
_POISSON_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]) * 2.0**64
).astype(np.uint64)
_COMMON_DRAWS = 4


@dataclass
class _UpperTree:
    """The upper levels of a tree. `ends` maps each unsplit node to its class counts in the bootstrap sample."""

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    improvements: dict[int, float] = field(default_factory=dict)
    ends: dict[int, list[float]] = field(default_factory=dict)
    large: list[int] = field(default_factory=lambda: [1])
    small: list[int] = field(default_factory=list)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each value."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _draw_bootstrap_counts(hashes: np.ndarray) -> np.ndarray:
    """Return each row's bootstrap count. A few comparisons resolve nearly all rows; the rest use binary search."""
    counts = sum(
        (hashes > threshold).view(np.uint8)
        for threshold in _POISSON_THRESHOLDS[:_COMMON_DRAWS]
    )
    tail_rows = np.flatnonzero(counts == _COMMON_DRAWS)
    counts[tail_rows] = _POISSON_THRESHOLDS.searchsorted(hashes[tail_rows])
    return counts


@dataclass(frozen=True)
class _GrowthRules:
    """Sampling and split logic. All randomness comes from row and node hashes, so task placement does not affect a tree."""

    bins: Bins
    depth: int
    least_leaf: int
    seed: int

    def salt(self, tree_no: int) -> np.ndarray:
        return _splitmix64(
            _splitmix64(np.array([self.seed % 2**64], np.uint64)) + np.uint64(tree_no)
        )

    def drawn(
        self,
        block: RowBlock,
        tree_no: int,
        top: _UpperTree,
        target_nodes: Sequence[int],
    ) -> tuple[np.ndarray, dict]:
        """Return the tree's bootstrap weight for each row, and the sampled rows that reach each of `target_nodes`.

        Branches that contain no target node are not traversed.
        """
        weights = _draw_bootstrap_counts(_splitmix64(block.hashes ^ self.salt(tree_no)))
        ancestors = {
            node_no >> shift
            for node_no in target_nodes
            for shift in range(1, node_no.bit_length())
        }
        ancestor_splits = {node_no: top.splits[node_no] for node_no in ancestors}
        return weights, rows_by_leaf(
            self.bins, block.codes, np.flatnonzero(weights > 0), ancestor_splits
        )

    def slots(self, tree_no: int, node_nos: Iterable[int]) -> np.ndarray:
        """Sample ceil(sqrt(n_slots)) candidate feature slots for each node."""
        n_slots = len(self.bins.byte_nos)
        node_hashes = _splitmix64(np.asarray(node_nos, np.uint64) ^ self.salt(tree_no))
        order = _splitmix64(
            node_hashes[:, None] + np.arange(n_slots, dtype=np.uint64)
        ).argsort(axis=1)
        return order[:, : math.ceil(math.sqrt(n_slots))]

    def best_splits(self, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each node's best candidate slot index, bin, Gini impurity decrease, and left and right class counts.

        `counts` is indexed by class, node, candidate slot and bin.
        """
        left = counts.cumsum(axis=3, dtype=float).reshape(*counts.shape[:2], -1)
        right = left[:, :, -1:] - left
        n_left = left[0] + left[1]
        n_right = right[0] + right[1]
        gains = (
            2
            * (left[1] * n_right - right[1] * n_left) ** 2
            / np.maximum(n_left * n_right * (n_left + n_right), 1)
        )
        gains *= np.minimum(n_left, n_right) >= self.least_leaf
        nodes = np.arange(len(gains))
        best = gains.argmax(axis=1)
        return (
            *np.divmod(best, counts.shape[3]),
            gains[nodes, best],
            left[:, nodes, best].T,
            right[:, nodes, best].T,
        )

    def may_split(
        self, node_nos: np.ndarray | int, class_counts: np.ndarray
    ) -> np.ndarray:
        return (node_nos < 2**self.depth) & (np.min(class_counts, axis=-1) > 0)

    def count_large(self, block: RowBlock, tree_no: int, top: _UpperTree) -> np.ndarray:
        (weights, rows_by_node), slots = self.drawn(
            block, tree_no, top, top.large
        ), self.slots(tree_no, top.large)
        n_bins = self.bins.upper_ends.shape[1]
        n_codes = self.bins.of_code.shape[1]
        counts = np.zeros((2, *slots.shape, n_bins), np.int64)
        bin_offsets = n_bins * np.arange(2 * slots.shape[1]).reshape(-1, 2, 1)
        for node_idx, rows in enumerate(map(rows_by_node.get, top.large)):
            row_weights = weights.take(rows).astype(float)
            class_offsets = block.labels.take(rows).astype(np.intp) * n_codes
            by_code = np.zeros((slots.shape[1], 2 * n_codes))
            for slot_counts, byte_no in zip(
                by_code, self.bins.byte_nos[slots[node_idx]]
            ):
                np.add.at(
                    slot_counts,
                    class_offsets + block.codes[byte_no].take(rows),
                    row_weights,
                )
            bin_idx = bin_offsets + self.bins.of_code[slots[node_idx], None]
            by_bin = np.bincount(
                bin_idx.ravel(), by_code.ravel(), bin_offsets.size * n_bins
            )
            counts[:, node_idx] = by_bin.reshape(-1, 2, n_bins).swapaxes(0, 1)
        return counts

    def split_large(
        self, tree_no: int, top: _UpperTree, counts: np.ndarray, max_small_rows: int
    ) -> _UpperTree:
        """Return `top` extended by one level. Nodes with at most `max_small_rows` rows are classified as small."""
        updated = _UpperTree(
            dict(top.splits),
            dict(top.improvements),
            dict(top.ends),
            [],
            list(top.small),
        )
        candidates = zip(
            top.large, self.slots(tree_no, top.large), *self.best_splits(counts)
        )
        for node_no, slots, slot_idx, bin_no, gain, *child_counts in candidates:
            if gain <= 0 or self.depth == 0:
                updated.ends[node_no] = sum(child_counts).tolist()
                continue
            updated.ends.pop(node_no, None)
            updated.splits[node_no], updated.improvements[node_no] = (
                int(slots[slot_idx]),
                int(bin_no),
            ), float(gain)
            for child, class_counts in enumerate(child_counts, 2 * node_no):
                updated.ends[child] = class_counts.tolist()
                if self.may_split(child, class_counts):
                    (
                        updated.large
                        if class_counts.sum() > max_small_rows
                        else updated.small
                    ).append(child)
        return updated

    def bundle_small(
        self, block: RowBlock, tree_no: int, top: _UpperTree
    ) -> Iterator[tuple]:
        (weights, rows_by_node), small_nodes = self.drawn(
            block, tree_no, top, top.small
        ), np.array(top.small, np.int32)
        bundle_nos = (
            np.cumsum([sum(top.ends[node_no]) for node_no in top.small])
            // _ROWS_PER_BUNDLE
        )
        for bundle_no in np.unique(bundle_nos):
            node_nos = small_nodes[bundle_nos == bundle_no]
            node_rows = [rows_by_node[node_no] for node_no in node_nos]
            rows, node_nos = np.concatenate(node_rows), node_nos.repeat(
                list(map(len, node_rows))
            )
            arrays = (
                block.codes.take(rows, axis=1),
                block.labels[rows],
                weights[rows],
                node_nos,
            )
            yield tree_no, int(bundle_no), *(array.tobytes() for array in arrays)

    def grow_small(self, bundle: pa.Table) -> pa.Table:
        """Grow the subtrees rooted at one bundle's nodes and return all of their nodes."""
        bins = self.bins
        tree_no = bundle["tree_no"][0].as_py()
        levels = []
        n_bytes = len(bins.codes_per_byte)
        n_bins = bins.upper_ends.shape[1]
        codes = np.hstack(
            [
                np.frombuffer(buf, np.uint8).reshape(n_bytes, -1)
                for buf in bundle["codes"].to_pylist()
            ]
        )
        labels, weights, row_node_nos = (
            np.frombuffer(b"".join(bundle[name].to_pylist()), dtype).astype(np.int64)
            for name, dtype in [
                ("labels", np.int8),
                ("weights", np.uint8),
                ("node_nos", np.int32),
            ]
        )
        codes = codes.T.ravel()
        rows = np.arange(len(row_node_nos))
        while len(rows):
            node_nos, node_idx = np.unique(row_node_nos, return_inverse=True)
            class_counts = np.bincount(
                2 * node_idx + labels[rows], weights[rows], 2 * len(node_nos)
            ).reshape(-1, 2)
            level = {
                "tree_no": np.full(len(node_nos), tree_no, np.int32),
                "node_no": node_nos,
            }
            level |= {
                "slot_no": np.full(len(node_nos), -1),
                "value": class_counts[:, 1] / class_counts.sum(axis=1),
            }
            levels.append(level := level | {"improvement": np.zeros(len(node_nos))})
            is_splittable = self.may_split(node_nos, class_counts)
            if not is_splittable.any():
                break
            active = is_splittable[node_idx]
            rows = rows[active]
            row_node_nos = row_node_nos[active]
            node_idx = (is_splittable.cumsum() - 1)[node_idx[active]]
            slots = self.slots(tree_no, node_nos[is_splittable])
            row_codes = codes.take(
                bins.byte_nos[slots][node_idx] + (rows * n_bytes)[:, None]
            )
            row_bins = bins.of_code.take(
                (slots * bins.of_code.shape[1])[node_idx] + row_codes
            )
            bin_idx = (np.arange(2 * slots.size).reshape(-1, slots.shape[1]) * n_bins)[
                labels[rows] * len(slots) + node_idx
            ]
            bin_idx += row_bins
            counts = np.bincount(
                bin_idx.ravel(),
                weights[rows].repeat(slots.shape[1]),
                2 * slots.size * n_bins,
            )
            slot_idx, bin_nos, gains, *_ = self.best_splits(
                counts.reshape(2, *slots.shape, n_bins)
            )
            has_split = gains > 0
            internal_idx = np.flatnonzero(is_splittable)[has_split]
            slot_nos = slots[has_split, slot_idx[has_split]]
            level["slot_no"][internal_idx], level["improvement"][internal_idx] = (
                slot_nos,
                gains[has_split],
            )
            level["value"][internal_idx] = bins.upper_ends[slot_nos, bin_nos[has_split]]
            row_node_nos = 2 * row_node_nos + (
                row_bins[np.arange(len(rows)), slot_idx[node_idx]] > bin_nos[node_idx]
            )
            rows = rows[has_split[node_idx]]
            row_node_nos = row_node_nos[has_split[node_idx]]
        return pa.table(
            {
                name: np.concatenate([level[name] for level in levels])
                for name in levels[0]
            }
        )


def grow_forest(
    binned: BinnedRows, learner: RandomForest, n_partitions: int
) -> DataFrame:
    """Train a random forest and return its nodes in the `StoredForest` schema."""
    spark = binned.batches.sparkSession
    rules = _GrowthRules(binned.bins, learner.depth, learner.least_leaf, learner.seed)
    blocks = binned.blocks(n_partitions).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        upper_trees = _grow_upper_trees(blocks, rules, learner.n_trees)
        broadcast_trees = _broadcast_upper_trees(blocks, upper_trees)
        bundle_parts = blocks.flatMap(
            lambda block: (
                part
                for tree in _read_upper_trees(broadcast_trees).items()
                for part in rules.bundle_small(block, *tree)
            )
        )
        n_rows = sum(
            sum(top.ends[node_no])
            for top in upper_trees.values()
            for node_no in top.small
        )
        n_tasks = max(
            math.ceil(n_rows / (_ROWS_PER_BUNDLE * _BUNDLES_PER_TASK)), n_partitions
        )
        bundles = spark.createDataFrame(bundle_parts, _BUNDLES_SCHEMA).repartition(
            n_tasks, "tree_no", "bundle_no"
        )
        nodes = bundles.groupBy("tree_no", "bundle_no").applyInArrow(
            lambda bundle: rules.grow_small(bundle), _NODES_SCHEMA
        )
        nodes = nodes.union(
            create_small_dataframe(
                spark, _iter_upper_tree_nodes(upper_trees, binned.bins), _NODES_SCHEMA
            )
        )
        id_exprs = ["tree_no", "int(node_no - 1) AS node_no", "int(slot_no) AS slot_no"]
        left, right = (
            f"int(if(slot_no < 0, -1, {child}))"
            for child in ("2 * node_no - 1", "2 * node_no")
        )
        nodes = nodes.selectExpr(
            *id_exprs,
            "value",
            f"{left} AS left_child",
            f"{right} AS right_child",
            "improvement",
        )
        return resolve_output_folder(spark, None).write_table("nodes", nodes)
    finally:
        blocks.unpersist()


def _broadcast_upper_trees(
    blocks: RDD, upper_trees: dict[int, _UpperTree]
) -> Broadcast:
    """Broadcast the trees as plain dicts, because a broadcast cannot ship a class definition to executors."""
    return blocks.context.broadcast(
        {tree_no: vars(top) for tree_no, top in upper_trees.items()}
    )


def _read_upper_trees(shared: Broadcast) -> dict[int, _UpperTree]:
    return {tree_no: _UpperTree(**fields) for tree_no, fields in shared.value.items()}


def _grow_upper_trees(
    blocks: RDD, rules: _GrowthRules, n_trees: int
) -> dict[int, _UpperTree]:
    upper_trees, max_small_rows = {
        tree_no: _UpperTree() for tree_no in range(n_trees)
    }, _ROWS_WORTH_COUNTING * blocks.getNumPartitions()

    def grow_level(active_trees: dict[int, _UpperTree]) -> dict[int, _UpperTree]:
        broadcast_trees = _broadcast_upper_trees(blocks, active_trees)

        def build_histograms(block: RowBlock) -> Iterator[tuple[int, np.ndarray]]:
            return (
                (tree_no, rules.count_large(block, tree_no, top))
                for tree_no, top in _read_upper_trees(broadcast_trees).items()
            )

        def split_nodes(tree_counts: tuple[int, np.ndarray]) -> tuple[int, dict]:
            tree_no, counts = tree_counts
            return tree_no, vars(
                rules.split_large(
                    tree_no,
                    _UpperTree(**broadcast_trees.value[tree_no]),
                    counts,
                    max_small_rows,
                )
            )

        updated = (
            blocks.flatMap(build_histograms)
            .reduceByKey(np.add, partitionFunc=int)
            .map(split_nodes)
            .collectAsMap()
        )
        return {tree_no: _UpperTree(**fields) for tree_no, fields in updated.items()}

    while active_trees := {
        tree_no: top for tree_no, top in upper_trees.items() if top.large
    }:
        upper_trees |= grow_level(active_trees)
    return upper_trees


def _iter_upper_tree_nodes(
    upper_trees: dict[int, _UpperTree], bins: Bins
) -> Iterator[tuple]:
    for tree_no, top in upper_trees.items():
        for node_no, split in top.splits.items():
            yield tree_no, node_no, split[0], bins.upper_ends[split], top.improvements[
                node_no
            ]
        for node_no in top.ends.keys() - top.small:
            n_rows = sum(top.ends[node_no])
            yield tree_no, node_no, -1, (
                top.ends[node_no][1] / n_rows if n_rows else None
            ), 0.0
