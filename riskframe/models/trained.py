"""A fitted model bundled with the preprocessing needed to score raw feature rows."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode_outer

from riskframe.functions.decisions import decision
from riskframe.functions.sql import idents
from riskframe.models.boosting import MAX_BINNED_DEPTH, BoostedNodes
from riskframe.models.ensemble import (
    INPUTS_SCHEMA,
    Node,
    TreeEnsemble,
    collect_model_table,
)
from riskframe.models.forest import StoredForest, get_max_concurrent_trees
from riskframe.models.inputs import ModelInputs, TrainingData
from riskframe.models.learners import (
    FAMILIES,
    PROBABILITY_COL,
    FEATURES_COL,
    BoostedTrees,
    Learner,
    RandomForest,
)
from riskframe.operators.columns import require_columns, with_columns
from riskframe.sources.folders import Folder
from riskframe.sources.tables import create_small_dataframe

_METADATA_FILE = "model.json"
_TREES_DIR = "trees"

NodeTable = StoredForest | BoostedNodes


@dataclass(frozen=True)
class TrainedModel:
    learner: Learner
    inputs: ModelInputs
    trees: GBTClassificationModel | RandomForestClassificationModel | NodeTable
    n_fit_rows: int
    n_fit_partitions: int

    @classmethod
    def fit(cls, data: TrainingData, learner: Learner) -> Self:
        can_bin = data.values is not None
        if isinstance(learner, RandomForest) and (
            can_bin or learner.n_trees > get_max_concurrent_trees(data, learner)
        ):
            trees = StoredForest.fit(data, learner)
        elif can_bin and learner.depth <= MAX_BINNED_DEPTH:
            trees = BoostedNodes.fit(data, learner)
        else:
            trees = data.fit(learner)
        return cls(learner, data.inputs, trees, data.n_rows, data.n_partitions)

    def score(self, df: DataFrame, output_col: str = "p1") -> DataFrame:
        """Add the probability of default. Rows with missing values, infinities or unseen levels are preserved."""
        require_columns(df, self.inputs.columns)
        trees = self.trees
        if isinstance(trees, NodeTable):
            return df.select(
                "*", explode_outer(array(trees.probability())).alias(output_col)
            )
        output_params = {
            trees.probabilityCol: PROBABILITY_COL,
            trees.rawPredictionCol: "",
            trees.predictionCol: "",
        }
        scored_df = trees.transform(self.inputs.with_vector(df), output_params)
        # The generator blocks predicate pushdown on the score, which would double planning time with each derived input.
        p1 = explode_outer(F.slice(vector_to_array(scored_df[PROBABILITY_COL]), 2, 1))
        return scored_df.select(*idents(df.columns), p1.alias(output_col))

    def decide(self, df: DataFrame) -> DataFrame:
        """Add `p1`, `p0` and `decision`, using the model's configured threshold."""
        return with_columns(
            self.score(df),
            {"p0": "1 - p1", "decision": decision("p1", self.learner.threshold)},
        )

    def first_trees(self, n_trees: int) -> Self:
        """Return the model truncated to its first `n_trees` trees. Boosted trees only."""
        if n_trees >= self.learner.n_trees:
            return self
        learner = replace(self.learner, n_trees=n_trees)
        if isinstance(self.trees, BoostedNodes):
            return replace(self, learner=learner, trees=self.trees.first(n_trees))
        # The constructor that takes trees and weights is public in Scala but not exposed in Python.
        java_class = getattr(
            SparkSession.active()._jvm,
            "org.apache.spark.ml.classification.GBTClassificationModel",
        )
        java_model = self.trees._java_obj
        truncated = java_class(
            java_model.uid(),
            java_model.trees()[:n_trees],
            java_model.treeWeights()[:n_trees],
        )
        trees = GBTClassificationModel(truncated).setFeaturesCol(FEATURES_COL)
        return replace(self, learner=learner, trees=trees)

    def importances(self) -> dict[str, float]:
        """Return each input column's share of total split gain, summing over the indicators of a string column."""
        importances = Counter(dict.fromkeys(self.inputs.columns, 0.0))
        sources = self.inputs.sources
        is_node_table = isinstance(self.trees, NodeTable)
        slot_importances = (
            self.trees.importances()
            if is_node_table
            else self.trees.featureImportances.toArray().tolist()
        )
        for slot, importance in zip(self.inputs.slots, slot_importances):
            importances[sources[slot.feature]] += importance
        return dict(importances)

    def log_losses(self, df: DataFrame, label: str) -> list[float]:
        """Compute the mean log loss after each boosting iteration in a single scan. Boosted trees only."""
        if isinstance(self.trees, BoostedNodes):
            return self.trees.log_losses(df, label)
        # Spark's loss is twice the negative log-likelihood.
        return [
            loss / 2
            for loss in self.trees.evaluateEachIteration(
                self.inputs.labelled_vectors(df, label)
            )
        ]

    def save(self, folder: Folder) -> None:
        self.trees.save(folder.locate(_TREES_DIR))
        metadata = {
            "family": self.learner.family,
            "learner": asdict(self.learner),
            "inputs": asdict(self.inputs),
            "is_node_table": isinstance(self.trees, NodeTable),
            "feature_order": list(self.inputs.sources),
            "fit": {
                "n_fit_rows": self.n_fit_rows,
                "n_fit_partitions": self.n_fit_partitions,
            },
        }
        folder.write_json(_METADATA_FILE, metadata)

    @classmethod
    def load(cls, folder: Folder) -> Self:
        metadata = folder.read_json(_METADATA_FILE)
        learner, inputs = _parse_metadata(metadata)
        if metadata.get("is_node_table"):
            from_table = (
                BoostedNodes.from_table
                if isinstance(learner, BoostedTrees)
                else StoredForest
            )
            trees = from_table(folder.read_table(_TREES_DIR), inputs)
        else:
            trees = (
                learner.fitted_type.read()
                .session(folder.spark)
                .load(folder.locate(_TREES_DIR))
            )
        return cls(learner, inputs, trees, **metadata["fit"])


def _parse_metadata(metadata: dict) -> tuple[Learner, ModelInputs]:
    return FAMILIES[metadata["family"]](**metadata["learner"]), ModelInputs.from_dict(
        metadata["inputs"]
    )


def train(df: DataFrame, key: str, label: str, learner: Learner) -> TrainedModel:
    """Fit the preprocessing and the model on the labelled rows of `df`."""
    return TrainedModel.fit(TrainingData.for_learner(df, key, label, learner), learner)


def export_boosted_trees(folder: Folder) -> TreeEnsemble:
    """Convert a saved boosted model to the deployment format, with splits on numeric columns and 0/1 indicators.

    Missing values follow the node's learned default direction, or else the branch of their fill value, so both formats
    produce the same scores.
    """
    metadata = folder.read_json(_METADATA_FILE)
    learner, inputs = _parse_metadata(metadata)
    if not isinstance(learner, BoostedTrees):
        raise ValueError(
            f"Only boosted trees can be exported as a table of nodes, not a {learner.family}."
        )
    if metadata.get("is_node_table"):
        return BoostedNodes.from_table(folder.read_table(_TREES_DIR), inputs).ensemble
    columns = [
        "treeID",
        "id",
        "prediction",
        "leftChild",
        "rightChild",
        "featureIndex",
        "leftCategoriesOrThreshold",
    ]
    nodes_df = folder.read_table(f"{_TREES_DIR}/data").select(
        "treeID", "nodeData.*", "nodeData.split.*"
    )
    saved_nodes = {
        row[:2]: row[2:]
        for row in collect_model_table(nodes_df, columns, "The saved model")
    }

    def iter_nodes(tree: int, saved_id: int, node_no: int) -> Iterator[Node]:
        prediction, left, right, slot_index, thresholds = saved_nodes[tree, saved_id]
        if left < 0:
            # Spark gives its first tree full weight, and its margin is half the log-odds.
            weight = 2 * (learner.learning_rate if tree else 1)
            yield Node(tree + 1, node_no, is_leaf=True, leaf_value=weight * prediction)
            return
        feature, split_at, missing_left, mirrored = inputs.slots[slot_index].split(
            thresholds[0]
        )
        yield Node(tree + 1, node_no, False, feature, split_at, missing_left)
        yield from iter_nodes(tree, right if mirrored else left, 2 * node_no)
        yield from iter_nodes(tree, left if mirrored else right, 2 * node_no + 1)

    return TreeEnsemble.of(
        node
        for tree in {tree for tree, _ in saved_nodes}
        for node in iter_nodes(tree, 0, 1)
    )


def deploy(model: TrainedModel, run_folder: Folder) -> TreeEnsemble:
    """Save a boosted model, export its `model_inputs` and `model_nodes` tables, and return the reloaded ensemble."""
    model.save(run_folder.child("model"))
    inputs = [
        (feature, position)
        for position, feature in enumerate(model.inputs.sources, start=1)
    ]
    run_folder.write_table(
        "model_inputs.parquet",
        create_small_dataframe(run_folder.spark, inputs, INPUTS_SCHEMA),
    )
    nodes_df = export_boosted_trees(run_folder.child("model")).to_table(
        run_folder.spark
    )
    return TreeEnsemble.from_table(
        run_folder.write_table("model_nodes.parquet", nodes_df)
    )
