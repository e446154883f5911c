"""Hyperparameters for the two model families, each including the decision threshold above which it rejects."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)

from riskframe.functions.decisions import DEFAULT_THRESHOLD
from riskframe.operators.split import DEFAULT_SEED

FEATURES_COL = "_features"
LABEL_COL = "_class"
PROBABILITY_COL = "_probabilities"

_COLUMN_PARAMS = {"featuresCol": FEATURES_COL, "labelCol": LABEL_COL}
_SPARK_MAX_DEPTH = 30
_DEFAULT_LEAVES = 31


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees, with about 31 leaves per tree by default.

    Spark grows trees level by level, so either `max_depth` or `n_leaves` sets their size. A depth greater than an
    explicit `n_leaves` requires raises `ValueError`. See `RandomForest` for `max_fit_rows`.

    With `learn_gaps`, each node learns a default direction for missing values. Otherwise they are mean-imputed.
    """

    n_trees: int = 100
    max_depth: int | None = None
    n_leaves: int | None = None
    min_leaf_rows: int = 50
    threshold: float = DEFAULT_THRESHOLD
    learning_rate: float = 0.1
    seed: int = DEFAULT_SEED
    max_fit_rows: int | None = None
    learn_gaps: bool = True

    family = "boosted_trees"
    fitted_type = GBTClassificationModel
    tries_every_split = True

    def __post_init__(self):
        if self.n_leaves and self.depth > math.ceil(math.log2(self.n_leaves)):
            raise ValueError(
                f"Trees of depth {self.depth} cannot be held to {self.n_leaves} leaves; give only one."
            )

    @property
    def depth(self) -> int:
        return _resolve_max_depth(
            self.max_depth, math.ceil(math.log2(self.n_leaves or _DEFAULT_LEAVES))
        )

    def estimator(self) -> GBTClassifier:
        return GBTClassifier(
            maxIter=self.n_trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            stepSize=self.learning_rate,
            seed=self.seed,
            **_COLUMN_PARAMS,
        )


@dataclass(frozen=True)
class RandomForest:
    """A random forest that defaults to Spark's maximum depth of 30.

    At that depth, model size grows with the training set, and the model is sent to every scoring task. Training is
    therefore limited to `max_fit_rows` labelled rows, sampled by key hash; None means no limit. See `BoostedTrees` for
    `learn_gaps`.
    """

    n_trees: int = 100
    max_depth: int | None = None
    min_split_rows: int = 2
    min_leaf_rows: int = 1
    threshold: float = DEFAULT_THRESHOLD
    seed: int = DEFAULT_SEED
    max_fit_rows: int | None = 300_000
    learn_gaps: bool = False

    family = "random_forest"
    tries_every_split = False
    fitted_type = RandomForestClassificationModel

    @property
    def depth(self) -> int:
        return _resolve_max_depth(self.max_depth, _SPARK_MAX_DEPTH)

    @property
    def least_leaf(self) -> int:
        """The effective minimum leaf size. Spark has no minimum split size, so each leaf must hold half of it."""
        return max(self.min_leaf_rows, math.ceil(self.min_split_rows / 2))

    def most_nodes(self, n_rows: int) -> int:
        """Estimate the maximum node count of a tree. Its bootstrap sample covers somewhat more than half of the rows."""
        return min(2 ** (self.depth + 1), math.ceil(n_rows / self.least_leaf))

    def estimator(self) -> RandomForestClassifier:
        return RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.least_leaf,
            featureSubsetStrategy="sqrt",
            # Avoid resending the partially built trees to all tasks at every level.
            cacheNodeIds=True,
            seed=self.seed,
            **_COLUMN_PARAMS,
        )


Learner = BoostedTrees | RandomForest
FAMILIES = {learner.family: learner for learner in (BoostedTrees, RandomForest)}


def _resolve_max_depth(max_depth: int | None, default: int) -> int:
    """Return `max_depth`, or `default` if it is None or negative."""
    return default if max_depth is None or max_depth < 0 else max_depth
