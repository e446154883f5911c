"""Test executor-side random forest training on synthetic data. A low row limit forces the binned code path."""

import math
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from riskframe.models import branches
from riskframe.models.binned import Bins, RowBlock
from riskframe.models.inputs import MAX_VECTOR_ROWS, TrainingData
from riskframe.models.learners import RandomForest
from riskframe.models.trained import TrainedModel, train
from riskframe.sources.folders import Folder
from tests.helpers import assert_rows

FOREST = RandomForest(n_trees=9)


@pytest.fixture
def rows(spark, settings):
    settings({MAX_VECTOR_ROWS.setting: 1})
    feature_exprs = [
        "if(id % 17 = 16, NULL, id % 17 / 17) AS risk",
        "array('a', 'b`', NULL)[int(id % 3)] AS kind",
    ]
    label_expr = "int(id % 17 + id % 3 * 4 + id % 5 > 16) AS y"
    return spark.range(1500, numPartitions=2).selectExpr(
        "id", label_expr, "id % 5 AS debts", *feature_exprs
    )


def test_driver_does_not_train_trees_or_collect_node_table(spark, rows, tmp_path):
    with patch.object(
        TrainingData, "fit", side_effect=AssertionError("grown on the driver")
    ):
        train(rows, "id", "y", FOREST).save(Folder(spark, str(tmp_path)))
    scoring_df = rows.union(
        spark.createDataFrame([(-1, None, None, math.inf, "unseen")], rows.schema)
    )
    with patch.object(
        DataFrame, "toArrow", side_effect=AssertionError("fetched at once")
    ):
        predictions = (
            TrainedModel.load(Folder(spark, str(tmp_path))).score(scoring_df).collect()
        )
    assert len(predictions) == 1501 and all(0 <= row.p1 <= 1 for row in predictions)
    assert sum((row.p1 > 0.5) == row.y for row in predictions) > 1400


def test_local_and_distributed_splits_produce_same_trees(rows):
    local_nodes_df = train(rows, "id", "y", FOREST).trees.nodes
    with patch.object(branches, "_ROWS_WORTH_COUNTING", 0):
        distributed_nodes_df = train(rows.repartition(3), "id", "y", FOREST).trees.nodes
    assert local_nodes_df.count() > 20 * FOREST.n_trees
    assert_rows(distributed_nodes_df, local_nodes_df.collect())


def test_respects_max_depth_and_min_leaf_rows(rows):
    assert (
        train(rows, "id", "y", RandomForest(9, max_depth=3))
        .trees.nodes.filter("node_no >= 15")
        .count()
        == 0
    )
    roots = train(
        rows, "id", "y", RandomForest(9, min_leaf_rows=1000)
    ).trees.nodes.collect()
    positive_rate = rows.filter("y = 1").count() / 1500
    assert [root.value for root in roots] == pytest.approx(
        [positive_rate] * 9, abs=0.05
    )


def test_bootstrap_count_equals_number_of_thresholds_below_hash():
    thresholds = branches._POISSON_THRESHOLDS
    assert branches._draw_bootstrap_counts(thresholds).tolist() == list(range(12))
    assert branches._draw_bootstrap_counts(thresholds + np.uint64(1)).tolist() == list(
        range(1, 13)
    )


def test_level_histograms_skip_finished_branches():
    row_ids = np.arange(800)
    block = RowBlock(
        (row_ids % 8).astype(np.uint8)[None],
        (row_ids % 3 == 0).astype(np.int8),
        row_ids.astype(np.uint64),
    )
    bins = Bins(
        np.array([0]),
        (np.arange(256) % 8).astype(np.uint8)[None],
        np.arange(8.0)[None],
        [8],
    )
    rules = branches._GrowthRules(bins, depth=5, least_leaf=1, seed=0)
    upper_tree = branches._UpperTree(
        {1: (0, 3), 2: (0, 1), 3: (0, 5), 4: (0, 0)}, large=[7]
    )
    with patch.object(
        branches, "rows_by_leaf", wraps=branches.rows_by_leaf
    ) as rows_by_leaf_spy:
        counts = rules.count_large(block, 0, upper_tree)
    assert sorted(rows_by_leaf_spy.call_args.args[3]) == [1, 3]
    weights = branches._POISSON_THRESHOLDS.searchsorted(
        branches._splitmix64(block.hashes ^ rules.salt(0))
    )
    expected = np.bincount(8 * block.labels + row_ids % 8, weights * (row_ids % 8 > 5))
    assert counts.ravel().tolist() == expected.tolist()
