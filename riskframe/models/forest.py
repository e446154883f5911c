"""Random forests that are too large for a single Spark ML model.

During training Spark ML keeps every node on one machine, at hundreds of bytes each, and the node count of deep trees
grows with the training set. Large forests are therefore stored as a node table. Binned rows are trained on directly by
the executors. With feature vectors, Spark ML fits small groups of trees, and each group is saved as soon as it is done.
"""

from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from riskframe.functions.sql import literal
from riskframe.models.branches import grow_forest
from riskframe.models.inputs import ModelInputs, TrainingData
from riskframe.models.learners import RandomForest
from riskframe.operators.aggregate import aggregate
from riskframe.operators.columns import project
from riskframe.session import MAX_GROWING_NODES, checkpoint, parallel_map
from riskframe.sources.folders import resolve_output_folder

# While one group waits for its next level to be planned, the others keep the cores busy.
_MAX_CONCURRENT_GROUPS = 4

_PACKED_NODE_DTYPE = np.dtype(
    [("value", "f8"), ("cell_no", "i4"), ("children", "i4", 2)]
)
_NODES_PER_FETCH = 400_000
_TREES_PER_BROADCAST = 10

# Spark numbers nodes in preorder from 0, so each left child directly follows its parent. A leaf's `slot_no` is -1.
_NODE_COLUMNS = {
    "tree_no": f"int(regexp_extract(file, {literal('/([0-9]+)/data/[^/]*$')})) + treeID",
    "node_no": "id",
    "slot_no": "split.featureIndex",
    "value": """if(leftChild < 0, impurityStats[1] / nullif(impurityStats[0] + impurityStats[1], 0),
                   split.leftCategoriesOrThreshold[0])""",
    "right_child": "rightChild",
    "improvement": "if(leftChild < 0, 0D, gain * (impurityStats[0] + impurityStats[1]))",
}


def get_max_concurrent_trees(data: TrainingData, learner: RandomForest) -> int:
    """Return the maximum number of trees that can be trained concurrently on `data`."""
    return max(
        MAX_GROWING_NODES.of(data.vectors.sparkSession)
        // learner.most_nodes(data.n_rows),
        1,
    )


@dataclass(frozen=True)
class StoredForest:
    """A forest stored as one row per node. `value` is the split threshold or, for a leaf, the probability of default.

    Node 0 is the root of each tree. If there is no `left_child` column, the left child is `node_no + 1`.
    """

    nodes: DataFrame
    inputs: ModelInputs

    @classmethod
    def fit(cls, data: TrainingData, learner: RandomForest) -> Self:
        """Fit the forest. Every tree draws its own bootstrap sample from all of `data`, as it would in a single fit."""
        if data.values is not None:
            return cls(
                grow_forest(data.binned(learner.seed), learner, data.n_partitions),
                data.inputs,
            )
        spark = data.vectors.sparkSession
        max_trees = get_max_concurrent_trees(data, learner)
        n_groups = min(max_trees, _MAX_CONCURRENT_GROUPS)
        group_size = max_trees // n_groups
        shared_data = data.for_several_fits(n_groups)
        folder = resolve_output_folder(spark, None)

        def fit_group(first_tree_no: int) -> str:
            # Spark adds the partition index to the seed, so space the seeds by the partition count.
            seed = learner.seed + first_tree_no * shared_data.n_partitions
            group_learner = replace(
                learner,
                n_trees=min(group_size, learner.n_trees - first_tree_no),
                seed=seed,
            )
            shared_data.fit(group_learner).save(folder.locate(str(first_tree_no)))
            return folder.locate(f"{first_tree_no}/data")

        saved_df = spark.read.parquet(
            *parallel_map(
                spark, fit_group, range(0, learner.n_trees, group_size), n_groups
            )
        )
        nodes = saved_df.selectExpr(
            "_metadata.file_path AS file", "treeID", "nodeData.*"
        )
        return cls(project(nodes, _NODE_COLUMNS), data.inputs)

    def save(self, path: str) -> None:
        self.nodes.write.parquet(path)

    def importances(self) -> list[float]:
        """Return each feature slot's fraction of the total split gain, weighting all trees equally."""
        gains = aggregate(
            self.nodes.filter("improvement > 0"),
            ["tree_no", "slot_no"],
            {"total": "sum(improvement)"},
        )
        shares = gains.selectExpr(
            "slot_no", "total / sum(total) OVER (PARTITION BY tree_no) AS share"
        )
        shares = dict(aggregate(shares, ["slot_no"], {"share": "sum(share)"}).collect())
        total = sum(shares.values()) or 1.0
        return [
            shares.get(slot_no, 0.0) / total
            for slot_no in range(len(self.inputs.slots))
        ]

    def probability(self) -> Column:
        """Average each row's leaf values across the trees with a vectorized Arrow UDF."""
        broadcasts = self._packed
        n_numeric = len(self.inputs.number_slots)
        node_dtype = _PACKED_NODE_DTYPE

        @arrow_udf("double")
        def average_leaf_values(rows: pa.Array) -> pa.Array:
            trees = [
                np.frombuffer(tree, node_dtype)
                for broadcast in broadcasts
                for tree in broadcast.value
            ]
            features = np.asarray(rows.flatten())
            totals = np.zeros(len(rows))
            n_features = len(features) // max(len(rows), 1)
            for tree in trees:
                values, feature_nos, children = (
                    np.ascontiguousarray(tree[name]).ravel()
                    for name in node_dtype.names
                )
                row_idx = np.arange(len(rows))
                node_idx = np.zeros(len(rows), np.intp)
                while len(row_idx):
                    feature_no = feature_nos[node_idx]
                    value = values[node_idx]
                    if (is_leaf := feature_no < 0).any():
                        totals[row_idx[is_leaf]] += value[is_leaf]
                        active = np.flatnonzero(~is_leaf)
                        row_idx = row_idx[active]
                        node_idx = node_idx[active]
                        feature_no = feature_no[active]
                        value = value[active]
                    feature_value = features[row_idx * n_features + feature_no]
                    is_numeric = feature_no < n_numeric
                    goes_right = is_numeric & (feature_value > value) | ~is_numeric & (
                        feature_value == value
                    )
                    node_idx = children[2 * node_idx + goes_right].astype(np.intp)
            return pa.array(totals / max(len(trees), 1))

        return average_leaf_values(expr(self.inputs.cells))

    @cached_property
    def _packed(self) -> list[Broadcast]:
        """The broadcast trees, at 20 bytes per node. Executors pack them; the driver only broadcasts them in batches.

        A node that splits on an indicator stores the feature index and the index of its category level.
        """
        # Append a sentinel entry for leaves, whose `slot_no` of -1 indexes the last element.
        (feature_nos, level_nos), node_dtype = (
            np.array([*self.inputs.cells_of_slots, (-1, -1)], np.int32).T,
            _PACKED_NODE_DTYPE,
        )

        def pack_tree(nodes: pa.Table) -> pa.Table:
            nodes = nodes.sort_by("node_no")
            columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
            tree = np.zeros(len(nodes), node_dtype)
            slot_nos = columns["slot_no"]
            children = np.stack(
                [
                    columns.get("left_child", columns["node_no"] + 1),
                    columns["right_child"],
                ],
                axis=1,
            )
            tree["cell_no"], tree["children"] = feature_nos[slot_nos], columns[
                "node_no"
            ].searchsorted(children)
            tree["value"] = np.where(
                level_nos[slot_nos] < 0, columns["value"], level_nos[slot_nos]
            )
            return pa.table(
                {"tree_no": columns["tree_no"][:1], "tree": [tree.tobytes()]}
            )

        # A tree with an empty bootstrap sample is a single leaf with a null value, so exclude it from the average.
        nodes = self.nodes.drop("improvement").filter("value IS NOT NULL")
        nodes = nodes.repartition(nodes.count() // _NODES_PER_FETCH + 1, "tree_no")
        trees = (
            nodes.groupBy("tree_no")
            .applyInArrow(pack_tree, "tree_no int, tree binary")
            .sortWithinPartitions("tree_no")
        )
        trees = (bytes(row.tree) for row in checkpoint(trees).toLocalIterator())
        return [
            nodes.sparkSession.sparkContext.broadcast(batch)
            for batch in batched(trees, _TREES_PER_BROADCAST)
        ]
