"""Decompose the deployed model's log-odds into per-feature contributions along each record's decision paths.

An internal node's expected value is the mean leaf value of the background records that pass through it. Each step down
a tree attributes the change in expected value to the split feature, so the contributions and the roots' expected values
sum to the log-odds.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from riskframe.functions.sql import array, ident, literal, literal_array
from riskframe.models.ensemble import (
    Node,
    TreeEnsemble,
    BatchTreeTraverser,
    numeric_column_exprs,
)


def compute_contributions(
    model: TreeEnsemble,
    background: DataFrame,
    records: DataFrame,
    key: str,
    features: Sequence[str],
) -> DataFrame:
    """Return one row per record and `feature` with its `feature_value`, `contribution` and the common `base` value."""
    traverser = BatchTreeTraverser.of(model.trees.values())
    base_value, contributions_by_tree = 0.0, []
    for tree, leaves, leaf_counts in zip(
        model.trees.values(),
        traverser.leaves,
        _count_leaf_visits(traverser, background),
    ):
        node_values = _compute_node_expected_values(leaves, leaf_counts)
        base_value += node_values[1]
        contributions_by_tree.append(
            np.array(
                [
                    _compute_path_contributions(tree, leaf, node_values, features)
                    for leaf in leaves
                ]
            )
        )
    walk, n_features = traverser.walk, len(features)

    @arrow_udf("array<double>")
    def sum_contributions(*inputs: pa.Array) -> pa.Array:
        totals = np.zeros((len(inputs[0]), n_features))
        for leaf_contributions, leaf_idx in zip(contributions_by_tree, walk(inputs)):
            totals += leaf_contributions.take(leaf_idx, axis=0)
        return pa.ListArray.from_arrays(
            n_features * np.arange(len(totals) + 1, dtype=np.int32), totals.ravel()
        )

    feature_exprs = numeric_column_exprs(records)
    feature_values = array(
        f"double({feature_exprs.get(feature, 'NULL')})" for feature in features
    )
    contributions_df = records.select(
        ident(key),
        expr(f"CAST({feature_values} AS array<double>) AS feature_value"),
        sum_contributions(*traverser.inputs(feature_exprs)).alias("contribution"),
    )
    explode_expr = (
        f"inline(arrays_zip({literal_array(features)}, feature_value, contribution))"
    )
    explode_expr = f"{explode_expr} AS (feature, feature_value, contribution)"
    return contributions_df.selectExpr(
        ident(key), explode_expr, f"{literal(base_value)} AS base"
    )


def _count_leaf_visits(
    traverser: BatchTreeTraverser, background: DataFrame
) -> list[list[int]]:
    """Count the background records that reach each leaf of each tree."""
    walk = traverser.walk
    sizes = [len(leaves) for leaves in traverser.leaves]
    offsets = np.cumsum([0, *sizes])

    def count_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(offsets[-1], np.int64)
        for batch in batches:
            for offset, size, leaf_idx in zip(offsets, sizes, walk(batch.columns)):
                totals[offset : offset + size] += np.bincount(leaf_idx, minlength=size)
        yield pa.record_batch({"leaf": np.flatnonzero(totals), "n": totals[totals > 0]})

    counts_df = background.select(
        traverser.inputs(numeric_column_exprs(background))
    ).mapInArrow(count_visits, "leaf long, n long")
    leaf_counts = dict(counts_df.groupBy("leaf").sum("n").collect())
    return [
        [leaf_counts.get(offset + i, 0) for i in range(size)]
        for offset, size in zip(offsets.tolist(), sizes)
    ]


def _compute_node_expected_values(
    leaves: Sequence[Node], leaf_counts: Sequence[int]
) -> dict[int, float]:
    """Return each node's expected value. An unvisited internal node inherits its parent's value, or 0 at the root."""
    n_records, totals = Counter(), Counter()
    for leaf, n in zip(leaves, leaf_counts):
        for shift in range(1, leaf.node_no.bit_length()):
            n_records[leaf.node_no >> shift] += n
            totals[leaf.node_no >> shift] += n * leaf.leaf_value
    node_values = {leaf.node_no: leaf.leaf_value for leaf in leaves}
    for node_no, n in sorted(n_records.items()):
        node_values[node_no] = (
            totals[node_no] / n if n else node_values.get(node_no // 2, 0.0)
        )
    return node_values


def _compute_path_contributions(
    tree: Mapping[int, Node],
    leaf: Node,
    node_values: Mapping[int, float],
    features: Sequence[str],
) -> list:
    contributions, node_no = Counter(), leaf.node_no
    while parent := node_no // 2:
        contributions[tree[parent].feature] += (
            node_values[node_no] - node_values[parent]
        )
        node_no = parent
    return [float(contributions[feature]) for feature in features]
