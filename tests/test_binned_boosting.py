"""Compare binned gradient boosting with Spark ML on synthetic data. A low row limit forces the binned code path."""

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark import SparkContext

from riskframe.models import boosting, inputs
from riskframe.models.inputs import MAX_VECTOR_ROWS, TrainingData
from riskframe.models.learners import BoostedTrees
from riskframe.models.trained import TrainedModel, deploy, train
from riskframe.sources.folders import Folder
from tests.helpers import assert_rows

BOOSTED = BoostedTrees(n_trees=4, max_depth=3)


@pytest.fixture(scope="module")
def rows(spark):
    feature_exprs = [
        "CASE id % 40 WHEN 0 THEN NULL WHEN 1 THEN double('inf') ELSE xxhash64(id, 1) % 1000 / 1000 END AS risk",
        "if(id % 3 = 0, double('nan'), xxhash64(id, 2) % 90) AS debt",
        "array('a', 'b`', NULL, 'c', 'd')[int(id % 5)] AS kind",
        *(f"int(xxhash64(id, {i}) % 3 = 0) AS flag{i}" for i in range(3, 19)),
    ]
    signal = "nvl(least(risk, 1), 0.8) + nanvl(debt, -70) / 90 + int(kind <=> 'c') + flag4 + xxhash64(id) % 200 / 100"
    return (
        spark.range(14_000, numPartitions=2)
        .selectExpr("id", *feature_exprs)
        .selectExpr("*", f"int({signal} > 1) AS y")
    )


@pytest.fixture(scope="module")
def from_vectors(rows):
    return train(rows, "id", "y", BOOSTED)


@pytest.fixture
def only_bins(from_vectors, settings):
    settings({MAX_VECTOR_ROWS.setting: 1})
    with patch.object(
        TrainingData, "fit", side_effect=AssertionError("fitted from vectors")
    ):
        yield


def scores(model, df):
    return model.score(df).select("id", "p1")


def test_binned_model_matches_spark_ml(spark, rows, from_vectors, only_bins, tmp_path):
    with (
        patch.object(inputs, "_MIN_ROWS_TO_PAIR", 0),
        patch.object(boosting, "_TREES_PER_CHECKPOINT", 2),
    ):
        train(rows, "id", "y", BOOSTED).save(Folder(spark, str(tmp_path)))
    model = TrainedModel.load(Folder(spark, str(tmp_path)))
    assert_rows(scores(model, rows), scores(from_vectors, rows).collect())
    assert_rows(
        scores(model.first_trees(2), rows),
        scores(from_vectors.first_trees(2), rows).collect(),
    )
    assert model.importances() == pytest.approx(from_vectors.importances())


def test_packs_eight_indicator_columns_per_byte(rows, only_bins):
    data = TrainingData.for_learner(
        rows.drop("risk", "debt", "kind"), "id", "y", BOOSTED
    )
    assert data.binned(BOOSTED.seed).bins.codes_per_byte == [256, 256]


def test_deployed_trees_route_missing_values_like_spark_ml_model(
    spark, rows, from_vectors, only_bins, tmp_path
):
    with patch.object(boosting, "_MAX_COLLECTED_BYTES", 0):
        model = train(rows, "id", "y", BOOSTED)
    deployed_model = deploy(model, Folder(spark, str(tmp_path)))
    assert_rows(
        scores(deployed_model, model.inputs.vocabulary.encode(rows)),
        scores(from_vectors, rows).collect(),
    )


def test_per_iteration_log_losses_match_spark_ml(rows, from_vectors, only_bins):
    losses = train(rows, "id", "y", BOOSTED).log_losses(rows, "y")
    assert losses == pytest.approx(from_vectors.log_losses(rows, "y"), abs=1e-9)


def test_reading_partitions_in_small_blocks_preserves_predictions(
    rows, from_vectors, only_bins, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    data = TrainingData.for_learner(rows, "id", "y", BOOSTED)
    shapes = (
        data.binned(BOOSTED.seed)
        .blocks(2, 1000)
        .map(lambda block: block.codes.shape)
        .collect()
    )
    assert sum(n_rows for _, n_rows in shapes) == 14_000
    assert all(n_bytes * (n_rows - 100) < 1000 for n_bytes, n_rows in shapes)
    with patch.object(boosting, "_BYTES_PER_BLOCK", 1000):
        model = TrainedModel.fit(data, BOOSTED)
    assert_rows(scores(model, rows), scores(from_vectors, rows).collect())


@pytest.mark.parametrize(("n_cores", "n_partitions"), [(2, 4), (3, 3), (8, 5)])
def test_partition_count_avoids_partial_final_task_wave(
    rows, from_vectors, only_bins, n_cores, n_partitions
):
    data = TrainingData.for_learner(rows, "id", "y", BOOSTED)
    binned = data.binned(BOOSTED.seed)
    with (
        patch.object(SparkContext, "defaultParallelism", n_cores),
        patch.object(boosting, "_MAX_BYTES_PER_PARTITION", 1),
        patch.object(inputs.BinnedRows, "blocks", wraps=binned.blocks) as blocks_spy,
    ):
        model = TrainedModel.fit(replace(data, n_partitions=5), BOOSTED)
    assert blocks_spy.call_args.args[0] == n_partitions
    assert_rows(scores(model, rows), scores(from_vectors, rows).collect())
