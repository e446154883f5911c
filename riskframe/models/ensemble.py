"""The deployed model format: boosted trees stored as a node table, independent of the training library.

The columns are (tree_no, node_no, is_leaf, feature, split_at, missing_left, leaf_value). Node 1 is the root. Internal
node n routes a record to 2n if its feature is at most `split_at`, or is missing and `missing_left` is true; otherwise
to 2n + 1. The probability of default is the logistic function of the sum of the record's leaf values.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, exp

from riskframe.functions.sql import ident
from riskframe.operators.columns import numeric_columns, require_columns
from riskframe.session import MAX_MODEL_ROWS
from riskframe.sources.tables import create_small_dataframe

NODES_SCHEMA = (
    "tree_no bigint, node_no bigint, is_leaf boolean, feature string, split_at double, missing_left boolean,"
    " leaf_value double"
)
INPUTS_SCHEMA = "feature string, input_no bigint"

# Each factor is at most 2, so a product of this many cannot overflow.
_FACTORS_PER_LOGARITHM = 512


class Node(NamedTuple):
    tree_no: int
    node_no: int
    is_leaf: bool
    feature: str = ""
    split_at: float = 0.0
    missing_left: bool = False
    leaf_value: float = 0.0


def collect_model_table(
    model_table: DataFrame, columns: Sequence[str], name: str
) -> list[tuple]:
    require_columns(model_table, columns, name)
    max_rows = MAX_MODEL_ROWS.of(model_table.sparkSession)
    table = model_table.select(*columns).limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(
            f"{name} has more than {max_rows} rows, too many to send to every task."
            f" Raise --max-model-rows or the setting {MAX_MODEL_ROWS.setting}."
        )
    return list(zip(*table.to_pydict().values()))


def get_input_features(model_inputs: DataFrame) -> list[str]:
    """Return the model's feature names in the order that requests must supply them."""
    rows = collect_model_table(model_inputs, ["input_no", "feature"], "model_inputs")
    return [feature for _, feature in sorted(rows)]


@dataclass(frozen=True)
class TreeEnsemble:
    """A boosted tree ensemble, with nodes indexed by tree number and node number."""

    trees: dict[int, dict[int, Node]]

    @classmethod
    def of(cls, nodes: Iterable[Node]) -> Self:
        trees = {}
        for node in sorted(nodes):
            trees.setdefault(node.tree_no, {})[node.node_no] = node
        return cls(trees)

    @classmethod
    def from_table(cls, model_nodes: DataFrame) -> Self:
        return cls.of(
            Node(*row)
            for row in collect_model_table(model_nodes, Node._fields, "model_nodes")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark,
            (node for tree in self.trees.values() for node in tree.values()),
            NODES_SCHEMA,
        )

    def score(
        self, df: DataFrame, feature_exprs: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Add the predicted probability as column `p1`.

        Features come from `feature_exprs`, or from the numeric columns by default. Any others are treated as missing.
        """
        feature_exprs = (
            numeric_column_exprs(df) if feature_exprs is None else feature_exprs
        )
        return df.withColumn("p1", self.probability(feature_exprs))

    def probability(self, feature_exprs: Mapping[str, str]) -> Column:
        return _logistic(_compute_margin(self.trees.values(), feature_exprs))

    def log_losses(
        self, df: DataFrame, label: str, feature_exprs: Mapping[str, str]
    ) -> list[float]:
        """Compute the mean log loss after each tree in a single scan. The losses are NaN if `df` is empty."""
        traverser = BatchTreeTraverser.of(self.trees.values())
        walk = traverser.walk
        leaf_values = [
            np.array([leaf.leaf_value for leaf in leaves])
            for leaves in traverser.leaves
        ]

        def sum_partition_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            losses, n_rows = np.zeros((2, len(leaf_values)))
            for signs, *features in (batch.columns for batch in batches):
                margins = np.zeros(len(signs))
                signs = signs.to_numpy()
                n_rows += len(signs)
                chunk_offsets = np.arange(0, len(signs), _FACTORS_PER_LOGARITHM)
                for tree_idx, leaf_idx in enumerate(walk(features)):
                    margins += signs * leaf_values[tree_idx].take(leaf_idx)
                    products = np.multiply.reduceat(
                        1 + np.exp(-np.abs(margins)), chunk_offsets
                    )
                    losses[tree_idx] += (
                        np.log(products).sum() - np.minimum(margins, 0).sum()
                    )
            yield pa.record_batch(
                {"place": np.arange(len(losses)), "loss": losses, "n_rows": n_rows}
            )

        # The lambda keeps the projection out of whole-stage codegen, where it would be too large for the JVM to compile.
        sign = F.expr(f"transform(array({ident(label)}), y -> 2D * y - 1)[0] AS _sign")
        input_df = df.select(sign, *traverser.inputs(feature_exprs))
        sums = input_df.mapInArrow(
            sum_partition_losses, "place bigint, loss double, n_rows double"
        ).filter("n_rows > 0")
        mean_losses = dict(
            sums.groupBy("place").agg(F.sum("loss") / F.sum("n_rows")).collect()
        )
        return [
            mean_losses.get(tree_idx, np.nan) for tree_idx in range(len(leaf_values))
        ]

    def score_stages(self, df: DataFrame, tree_counts: Sequence[int]) -> DataFrame:
        """Add a `p1_<n>` column for each n in `tree_counts`, using trees numbered up to n. Each tree is evaluated once."""
        stage_ends = sorted(set(tree_counts))
        stage_margins = [
            _compute_margin(
                [
                    tree
                    for tree_no, tree in self.trees.items()
                    if start < tree_no <= end
                ],
                numeric_column_exprs(df),
            )
            for start, end in pairwise([-np.inf, *stage_ends])
        ]
        return df.withColumns(
            {
                f"p1_{end}": _logistic(margin)
                for end, margin in zip(stage_ends, accumulate(stage_margins))
            }
        )


def numeric_column_exprs(df: DataFrame) -> dict[str, str]:
    return {name: ident(name) for name in numeric_columns(df)}


def _logistic(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


class BatchTreeTraverser(NamedTuple):
    """Vectorized tree traversal over batches of records.

    `walk` takes one array per name in `features` and yields, for each tree, every record's index into that tree's
    `leaves`. It is a closure so that it can be serialized to executors that do not have this package installed.
    """

    features: list[str]
    leaves: list[list[Node]]
    walk: Callable[[Sequence[pa.Array]], Iterator[np.ndarray]]

    @classmethod
    def of(cls, trees: Iterable[Mapping[int, Node]]) -> Self:
        slots: dict[str, int] = {}

        def build_subtree(
            tree: Mapping[int, Node], node_no: int, leaves: list[Node]
        ) -> tuple | int:
            node = tree.get(node_no) or Node(0, node_no, is_leaf=True)
            if node.is_leaf:
                leaves.append(node)
                return len(leaves) - 1
            slot = slots.setdefault(node.feature, len(slots))
            children = (
                build_subtree(tree, child, leaves)
                for child in (2 * node_no, 2 * node_no + 1)
            )
            return slot, node.split_at, node.missing_left, *children

        roots, leaves_by_tree = [], []
        for tree in trees:
            leaves_by_tree.append([])
            roots.append(
                (
                    build_subtree(tree, 1, leaves_by_tree[-1]),
                    np.min_scalar_type(len(leaves_by_tree[-1])).type,
                )
            )

        def walk(features: Sequence[pa.Array]) -> Iterator[np.ndarray]:
            columns = [feature.to_numpy(zero_copy_only=False) for feature in features]

            def find_leaf_indices(node: tuple | int, index_dtype: type) -> np.ndarray:
                if isinstance(node, int):
                    return index_dtype(node)
                slot, split_at, missing_left, left, right = node
                left = find_leaf_indices(left, index_dtype)
                right = find_leaf_indices(right, index_dtype)
                # Missing values are NaN and fail both comparisons. Selecting with XOR avoids the branching in np.where.
                if missing_left:
                    return left ^ (
                        (left ^ right) * (columns[slot] > split_at).view(np.uint8)
                    )
                return right ^ (
                    (left ^ right) * (columns[slot] <= split_at).view(np.uint8)
                )

            return (
                np.broadcast_to(find_leaf_indices(*root), len(columns[0]))
                for root in roots
            )

        return cls(list(slots), leaves_by_tree, walk)

    def inputs(self, feature_exprs: Mapping[str, str]) -> list[Column]:
        """Return the input columns for `walk` (always at least one). Features without an expression are NULL."""
        expressions = [
            feature_exprs.get(feature, "NULL") for feature in self.features
        ] or ["NULL"]
        return [
            F.expr(f"double({expr}) AS _input_{i}")
            for i, expr in enumerate(expressions)
        ]


def _compute_margin(
    trees: Iterable[Mapping[int, Node]], feature_exprs: Mapping[str, str]
) -> Column:
    """Sum each record's leaf values across the trees with a vectorized Arrow UDF.

    As nested CASE expressions, thousands of splits take seconds to plan and exceed whole-stage codegen limits.
    """
    traverser = BatchTreeTraverser.of(trees)
    walk = traverser.walk
    leaf_values = [
        np.array([leaf.leaf_value for leaf in leaves]) for leaves in traverser.leaves
    ]

    @arrow_udf("double")
    def sum_leaf_values(*features: pa.Array) -> pa.Array:
        return pa.array(
            sum(map(np.take, leaf_values, walk(features)), np.zeros(len(features[0])))
        )

    return sum_leaf_values(*traverser.inputs(feature_exprs))
