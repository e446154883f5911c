"""Tests for training random forests in batches of trees, using synthetic data and a low node limit."""

import math
from unittest.mock import patch

import numpy as np
import pytest
from riskframe.models.inputs import TrainingData
from riskframe.models.learners import RandomForest
from riskframe.models.trained import TrainedModel
from riskframe.session import MAX_GROWING_NODES
from riskframe.sources.folders import Folder


@pytest.fixture
def groups():
    """Record each Spark ML model fitted during a test, along with its training row count."""
    fitted_models, original_fit = [], TrainingData.fit

    def fit_and_record(data, learner):
        trees = original_fit(data, learner)
        fitted_models.append((trees, data.vectors.count()))
        return trees

    with patch.object(TrainingData, "fit", fit_and_record):
        yield fitted_models


def test_reloaded_forest_matches_weighted_average_of_tree_batches(
    spark, settings, groups, tmp_path
):
    columns = [
        "if(id % 11 = 0, NULL, id % 17 / 17) AS risk",
        "array('a', 'b`', NULL)[int(id % 3)] AS kind",
    ]
    df = spark.range(300).selectExpr(
        "id", "int(id % 17 + id % 3 * 4 + id % 5 > 16) AS y", *columns
    )
    test_df = df.union(
        spark.createDataFrame(
            [(-1, None, math.inf, "unseen"), (-2, None, math.nan, None)], df.schema
        )
    )
    settings({MAX_GROWING_NODES.setting: 8 * 2**5})
    model = TrainedModel.fit(
        TrainingData.prepare(df, "id", "y"), RandomForest(n_trees=9, max_depth=4)
    )
    model.save(Folder(spark, str(tmp_path)))
    loaded_model = TrainedModel.load(Folder(spark, str(tmp_path)))

    def collect_scores(scorer):
        return [row.p1 for row in sorted(scorer.score(test_df).collect())]

    batch_sizes = [trees.getNumTrees for trees, _ in groups]
    assert sorted(batch_sizes) == [1, 2, 2, 2, 2]
    batch_models = [
        TrainedModel(model.learner, model.inputs, trees, 300, 1) for trees, _ in groups
    ]
    batch_scores = list(map(collect_scores, batch_models))
    assert len(set(map(tuple, batch_scores))) == 5
    assert collect_scores(loaded_model) == pytest.approx(
        np.average(batch_scores, 0, batch_sizes), abs=1e-12
    )
    expected = np.average(
        [batch_model.importances()["kind"] for batch_model in batch_models],
        0,
        batch_sizes,
    )
    assert loaded_model.importances() == pytest.approx(
        {"kind": expected, "risk": 1 - expected}
    )
