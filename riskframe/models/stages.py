"""Spark ML stages for preprocessing, tree models and the decision threshold.

They can be fitted, saved and loaded in any `Pipeline`, and tuned by any tuner. Estimators use all incoming columns
except `not_inputs`, so an upstream stage can change the inputs of a downstream one. Fitted models transform only the
columns they were fitted on and pass all others through.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, fields, replace
from typing import Any, ClassVar, Self

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from riskframe.functions.decisions import DEFAULT_THRESHOLD, decision
from riskframe.models.inputs import TrainingData, get_preparation_options
from riskframe.models.learners import FAMILIES, BoostedTrees, Learner
from riskframe.models.trained import TrainedModel, train
from riskframe.operators.columns import (
    select_columns,
    columns_except,
    string_columns,
    with_columns,
    replace_nan_with_null,
    replace_sentinel_with_null,
)
from riskframe.operators.encode import CategoryCodes, Vocabulary
from riskframe.operators.prune import DEFAULT_MAX_MISSING, Pruning
from riskframe.session import parallel_map
from riskframe.sources.folders import Folder


def _make_param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage that takes params as keyword arguments. Fitted state is also held in params, so it is saved as JSON."""

    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, **values: Any):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**values)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)


class _InputEstimator(_Stage, Estimator):
    not_inputs = _make_param(
        "not_inputs",
        "columns that only pass through, such as the key, the label and a fold number",
    )


class PlaceholderNullifier(_Stage, Transformer):
    """Replaces NaN with NULL in all columns, and sentinel values with NULL in the configured columns."""

    placeholders = _make_param(
        "placeholders", "by column, the number that stands for a missing value"
    )
    defaults = {"placeholders": {}}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cleaned_df = replace_nan_with_null(dataset)
        for column, sentinel in self["placeholders"].items():
            cleaned_df = replace_sentinel_with_null(
                cleaned_df, {column} & set(dataset.columns), sentinel
            )
        return cleaned_df


class ColumnPruner(_InputEstimator):
    """Identifies input columns whose missing fraction in the labelled rows exceeds `max_missing`."""

    label = _make_param("label", "the outcome column")
    max_missing = _make_param(
        "max_missing", "the largest share of missing values that a kept input may have"
    )
    defaults = {"not_inputs": [], "max_missing": DEFAULT_MAX_MISSING}

    def _fit(self, dataset: DataFrame) -> "ColumnPrunerModel":
        sparse_cols = Pruning.fit(
            dataset, self["label"], self["max_missing"], markers=()
        ).sparse_columns
        inputs = columns_except(dataset, [self["label"], *self["not_inputs"]])
        kept, dropped = (
            [name for name in inputs if (name in sparse_cols) == is_sparse]
            for is_sparse in (False, True)
        )
        return ColumnPrunerModel(kept=kept, dropped=dropped)


class ColumnPrunerModel(_Stage, Model):
    """Drops the sparse input columns if present. All rows are preserved."""

    kept = _make_param("kept", "the inputs that stay")
    dropped = _make_param("dropped", "the inputs that go")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return select_columns(dataset, columns_except(dataset, self["dropped"]))


class OrdinalEncoder(_Stage, Estimator):
    """Assigns ordinal codes to the levels of the given string columns by first appearance. Skips pruned columns."""

    coded_columns = _make_param("coded_columns", "the columns to replace by codes")
    order_by = _make_param(
        "order_by", "the columns that order the rows, the coarsest first"
    )

    def _fit(self, dataset: DataFrame) -> "LevelCoderModel":
        present_cols = [
            name for name in self["coded_columns"] if name in dataset.columns
        ]
        return LevelCoderModel(
            levels=CategoryCodes.fit(dataset, present_cols, self["order_by"]).levels
        )


class LevelCoderModel(_Stage, Model):
    levels = _make_param("levels", "by column, its levels in the order of their codes")

    @property
    def codes(self) -> CategoryCodes:
        return CategoryCodes(self["levels"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.codes.encode(dataset)


class IndicatorEncoder(_InputEstimator):
    """Fits a one-hot encoding of every string input column, with one 0/1 column per level."""

    null_indicator = _make_param("null_indicator", "whether NULL gets an indicator too")
    defaults = {"not_inputs": [], "null_indicator": False}

    def _fit(self, dataset: DataFrame) -> "IndicatorEncoderModel":
        vocabulary = Vocabulary.fit(
            dataset, string_columns(dataset, self["not_inputs"]), self["null_indicator"]
        )
        return IndicatorEncoderModel(fitted=asdict(vocabulary))


class IndicatorEncoderModel(_Stage, Model):
    fitted = _make_param("fitted", "the fields of the vocabulary")

    @property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(**self["fitted"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.vocabulary.encode(dataset)


class TreeClassifier(_InputEstimator):
    """Fits boosted trees or a random forest on all numeric and string inputs, handling missing and infinite values.

    Unset hyperparameters use the defaults of the selected model family.
    """

    key = _make_param("key", "the column that identifies a row")
    label = _make_param("label", "the outcome column")
    family = _make_param("family", " or ".join(FAMILIES))
    n_trees = _make_param("n_trees", "the number of trees")
    max_depth = _make_param("max_depth", "the depth of a tree")
    n_leaves = _make_param("n_leaves", "about how many leaves a boosted tree has")
    min_leaf_rows = _make_param("min_leaf_rows", "the fewest training rows in a leaf")
    min_split_rows = _make_param(
        "min_split_rows", "the fewest training rows in a node that a forest splits"
    )
    learning_rate = _make_param(
        "learning_rate", "the weight of each further boosted tree"
    )
    learn_gaps = _make_param(
        "learn_gaps", "whether nodes learn which side a missing value takes"
    )
    max_fit_rows = _make_param("max_fit_rows", "the most labelled rows to learn from")
    seed = _make_param("seed", "the seed of all sampling")
    defaults = {"not_inputs": [], "family": BoostedTrees.family}

    @property
    def learner(self) -> Learner:
        param_names = {
            field.name for family in FAMILIES.values() for field in fields(family)
        }
        overrides = {
            name: self[name]
            for name in param_names
            if self.hasParam(name) and self.isSet(name)
        }
        return FAMILIES[self["family"]](**overrides)

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, "TreeClassifierModel"]]:
        """Fit all candidates, reusing prepared data and truncating larger boosted models to obtain smaller ones."""
        candidates = [self.copy(params) for params in paramMaps]
        max_trees = max(stage.learner.n_trees for stage in candidates)

        def get_data_key(stage: Self) -> tuple:
            return (
                stage._columns(dataset),
                stage["key"],
                stage["label"],
                *get_preparation_options(stage.learner),
            )

        def get_fit_key(stage: Self) -> tuple[tuple, Learner]:
            is_boosted = isinstance(stage.learner, BoostedTrees)
            return get_data_key(stage), (
                replace(stage.learner, n_trees=max_trees)
                if is_boosted
                else stage.learner
            )

        def prepare(columns: Sequence[str], *args: Any) -> TrainingData:
            return TrainingData.prepare(select_columns(dataset, columns), *args)

        data = {
            key: prepare(*key) for key in dict.fromkeys(map(get_data_key, candidates))
        }
        fit_keys = list(dict.fromkeys(map(get_fit_key, candidates)))
        models = parallel_map(
            dataset.sparkSession,
            lambda key: TrainedModel.fit(data[key[0]], key[1]),
            fit_keys,
        )
        truncated = (
            models[fit_keys.index(get_fit_key(stage))].first_trees(
                stage.learner.n_trees
            )
            for stage in candidates
        )
        return iter(list(enumerate(map(TreeClassifierModel, truncated))))

    def _fit(self, dataset: DataFrame) -> "TreeClassifierModel":
        train_df = select_columns(dataset, self._columns(dataset))
        return TreeClassifierModel(
            train(train_df, self["key"], self["label"], self.learner)
        )

    def _columns(self, dataset: DataFrame) -> tuple[str, ...]:
        return tuple(
            columns_except(
                dataset, set(self["not_inputs"]) - {self["key"], self["label"]}
            )
        )


class TreeClassifierModel(_Stage, Model):
    """Adds `p1`, the probability of default."""

    def __init__(self, trained: TrainedModel | None = None):
        super().__init__()
        self.trained = trained

    def write(self) -> DefaultParamsWriter:
        return _TreesWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TreesReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.trained.score(dataset)


class _TreesWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.trained.save(Folder(self.sparkSession, path))


class _TreesReader(DefaultParamsReader):
    def load(self, path: str) -> TreeClassifierModel:
        stage = super().load(path)
        stage.trained = TrainedModel.load(Folder(self.sparkSession, path))
        return stage


class ThresholdDecision(_Stage, Transformer):
    """Adds `p0` and `decision`, which is 1 (reject) if `p1` is strictly above the threshold."""

    threshold = _make_param(
        "threshold", "the highest probability of default that is accepted"
    )
    defaults = {"threshold": DEFAULT_THRESHOLD}

    @property
    def decision(self) -> str:
        return decision("p1", self["threshold"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_columns(dataset, {"p0": "1 - p1", "decision": self.decision})
