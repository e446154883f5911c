"""Tests for model training on synthetic data with a known signal and on inputs that need preprocessing."""

import math
import random
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark import SparkContext

from riskframe.models.inputs import ModelInputs, TrainingData
from riskframe.models.learners import FEATURES_COL, BoostedTrees, RandomForest
from riskframe.models.trained import TrainedModel, export_boosted_trees, train
from riskframe.operators.metrics import outcomes
from riskframe.operators.ranking import compute_classification_metrics
from riskframe.session import parallel_map
from riskframe.sources.folders import Folder
from tests.helpers import assert_rows

SCHEMA = (
    "id bigint, y int, `risk.score` double, kind string, noise bigint, blank double"
)
BOOSTED = BoostedTrees(n_trees=5, n_leaves=8, min_leaf_rows=10, threshold=0.3)
FOREST = RandomForest(n_trees=20, max_depth=5, threshold=0.3)
parametrize_learners = pytest.mark.parametrize(
    "learner", [BOOSTED, FOREST], ids=lambda learner: learner.family
)


def make_synthetic_dataset(spark, seed):
    rng = random.Random(seed)
    rows = []
    for key in range(1200):
        risk = rng.random()
        kind = rng.choice(["risky", "Risky", "safe`", None])
        defaulted = rng.random() < 0.7 * risk**3 + 0.3 * (kind == "risky")
        observed_risk = rng.choice([risk] * 30 + [None, math.nan])
        rows.append(
            (
                key,
                int(defaulted) if key % 50 else None,
                observed_risk,
                kind,
                rng.randrange(99),
                None,
            )
        )
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def rows(spark):
    return make_synthetic_dataset(spark, 1)


@pytest.fixture(scope="module")
def data(rows):
    return TrainingData.prepare(rows, "id", "y")


def scores(model, df):
    return model.score(df).select("id", "p1")


def test_hyperparameters_are_passed_to_estimators(spark):
    depths = [
        BoostedTrees(**params).estimator().getMaxDepth()
        for params in ({}, {"max_depth": 3}, {"n_leaves": 100})
    ]
    assert depths == [5, 3, 7]
    assert BoostedTrees(max_depth=8).estimator().getMaxDepth() == 8
    with pytest.raises(ValueError, match="depth 8 cannot be held to 31 leaves"):
        BoostedTrees(max_depth=8, n_leaves=31)
    forest = RandomForest(n_trees=7, min_split_rows=9).estimator()
    assert (
        forest.getNumTrees(),
        forest.getMaxDepth(),
        forest.getMinInstancesPerNode(),
    ) == (7, 30, 5)


@pytest.mark.parametrize("numbers", [[], ["amount"]], ids=["text_only", "mixed"])
def test_sparse_vector_stores_only_the_active_indicator(spark, numbers):
    train_df = spark.range(2000).selectExpr(
        "2.5D AS amount", "format_string('%04d', id) AS `shop.name`"
    )
    inputs = ModelInputs.fit(train_df.select(*numbers, "`shop.name`"), ())
    new_data = [(1, None, "0007"), (2, None, None), (3, None, "unseen")]
    new_data = spark.createDataFrame(
        new_data, "id long, amount double, `shop.name` string"
    )
    encoded_df = inputs.with_vector(new_data)
    assert encoded_df.columns == [*new_data.columns, FEATURES_COL]
    offset = len(numbers)
    imputed = dict(enumerate([2.5] * len(numbers)))
    vectors = [row[FEATURES_COL] for row in encoded_df.orderBy("id").collect()]
    assert [len(vector) for vector in vectors] == [offset + 2001] * 3
    sparse_entries = [dict(zip(vector.indices, vector.values)) for vector in vectors]
    assert sparse_entries == [
        imputed | {offset + 7: 1},
        imputed | {offset + 2000: 1},
        imputed,
    ]


@parametrize_learners
def test_model_learns_synthetic_signal(spark, data, learner):
    model = TrainedModel.fit(data, learner)
    assert (
        compute_classification_metrics(
            outcomes(model.score(make_synthetic_dataset(spark, 2)), "p1", "y")
        )
        .first()
        .auc
        > 0.78
    )
    importances = model.importances()
    assert sorted(importances, key=importances.get) == [
        "blank",
        "noise",
        "kind",
        "risk.score",
    ]
    assert sum(importances.values()) == pytest.approx(1)


@parametrize_learners
def test_reloaded_model_predictions_match_on_edge_cases(spark, data, learner, tmp_path):
    cases = [
        (1, None, None, None, None, None),
        (2, 0, math.inf, "unseen", -5, 1.0),
        (3, 1, 0.99, "risky", 0, math.nan),
    ]
    cases = spark.createDataFrame(cases, SCHEMA)
    model = TrainedModel.fit(data, learner)
    folder = Folder(spark, str(tmp_path))
    model.save(folder)
    predictions_df = (
        TrainedModel.load(folder).decide(cases).select("id", "p0", "p1", "decision")
    )
    assert_rows(
        predictions_df,
        [
            (key, 1 - p1, p1, int(p1 > 0.3))
            for key, p1 in scores(model, cases).collect()
        ],
    )


def test_model_is_independent_of_input_partitioning(rows, data):
    repartitioned_model = train(rows.repartition(5, "noise"), "id", "y", FOREST)
    assert_rows(
        scores(repartitioned_model, rows),
        scores(TrainedModel.fit(data, FOREST), rows).collect(),
    )


def test_model_is_independent_of_core_count_and_concurrent_fits(
    spark, settings, tmp_path
):
    columns = (f"xxhash64(id, {index}) % 100 AS x{index}" for index in range(30))
    df = (
        spark.range(20_000)
        .selectExpr("id", *columns)
        .selectExpr("*", "int(x0 + x1 + id % 90 > 100) AS y")
    )

    def fit_model(n_cores, n_fits):
        settings({"spark.sql.shuffle.partitions": str(n_cores)})
        with patch.object(SparkContext, "defaultParallelism", n_cores):
            return parallel_map(
                spark,
                lambda _: train(df.repartition(n_cores), "id", "y", FOREST),
                range(n_fits),
            )[-1]

    serial_model = fit_model(1, 1)
    concurrent_model = fit_model(13, 3)
    assert_rows(scores(serial_model, df), scores(concurrent_model, df).collect())
    serial_model.save(Folder(spark, str(tmp_path)))
    assert TrainedModel.load(Folder(spark, str(tmp_path))).n_fit_partitions == 3


def test_max_fit_rows_limits_training_but_not_scoring(rows):
    assert TrainingData.prepare(rows, "id", "y", max_rows=300).vectors.count() == 300
    model = train(rows, "id", "y", replace(FOREST, max_fit_rows=300))
    assert (
        model.n_fit_rows,
        model.inputs.n_rows,
        scores(model, rows).dropna().count(),
    ) == (300, 1176, 1200)


@parametrize_learners
def test_single_class_training_produces_valid_probabilities(rows, learner):
    model = train(rows.filter("y = 0"), "id", "y", learner)
    assert all(0 <= row.p1 < 0.2 for row in scores(model, rows).collect())


def test_training_requires_labels(rows):
    with pytest.raises(ValueError, match="Nothing to learn from"):
        train(rows.filter("y IS NULL"), "id", "y", BOOSTED)


def test_truncated_model_scores_and_loss_match_fit_with_fewer_trees(rows, data):
    model, two_tree_model = (
        TrainedModel.fit(data, replace(BOOSTED, n_trees=n)) for n in (5, 2)
    )
    assert_rows(
        scores(model.first_trees(2), rows), scores(two_tree_model, rows).collect()
    )
    labelled_df = rows.filter("y IS NOT NULL")
    losses = [
        -math.log(row.p1 if row.y else 1 - row.p1)
        for row in two_tree_model.score(labelled_df).collect()
    ]
    assert model.log_losses(labelled_df, "y")[1] == pytest.approx(
        sum(losses) / len(losses)
    )


def test_exported_tree_scores_match_trained_model(spark, rows, data, tmp_path):
    model = TrainedModel.fit(data, BOOSTED)
    folder = Folder(spark, str(tmp_path))
    model.save(folder)
    encoded_df = model.inputs.vocabulary.encode(rows)
    assert_rows(
        scores(export_boosted_trees(folder), encoded_df), scores(model, rows).collect()
    )
