"""Tests for large-scale training optimizations, using small synthetic tables."""

import time
from unittest.mock import Mock, patch

import pytest

from riskframe.models import inputs
from riskframe.models.inputs import ModelInputs, TrainingData
from riskframe.models.learners import FEATURES_COL, BoostedTrees, RandomForest
from riskframe.models.trained import TrainedModel, deploy, train
from riskframe.session import parallel_map
from riskframe.sources.folders import Folder
from tests.helpers import assert_rows, get_executed_plan

BOOSTED = BoostedTrees(n_trees=2, max_depth=3, min_leaf_rows=5)


@pytest.fixture(scope="module")
def rows(spark):
    nullable = (
        f"if(id % 40 = {i}, NULL, id % {n}) AS {name}"
        for name, i, n in zip("abc", [0, 0, 1], [97, 89, 83])
    )
    label = "int(id % 40 = 0 OR id % 7 IN (2, 5) AND id % 11 > 0 OR id % 97 > 90) AS y"
    return spark.range(1000, numPartitions=2).selectExpr(
        "id", label, *nullable, "string(id % 7) AS kind"
    )


def scores(model, df):
    return model.score(df).select("id", "p1")


def test_columns_with_same_null_pattern_share_missing_indicator(rows):
    narrow, wide = (
        TrainingData.prepare(rows, "id", "y", learn_gaps=True, narrow=flag)
        for flag in (True, False)
    )
    assert [
        slot.feature for slot in narrow.inputs.number_slots if slot.fill is None
    ] == ["a", "c"]
    assert len(wide.inputs.slots) == len(narrow.inputs.slots) + 1
    narrow_scores, wide_scores = (
        scores(TrainedModel.fit(data, BOOSTED), rows) for data in (narrow, wide)
    )
    assert_rows(narrow_scores, wide_scores.collect())


@pytest.mark.parametrize("share_of_cache, at_once", [(0.4, 2), (3, 1)])
def test_cache_capacity_limits_concurrent_fits(spark, rows, share_of_cache, at_once):
    capacity = (
        inputs.CACHED_CELLS_PER_CORE.of(spark) * spark.sparkContext.defaultParallelism
    )
    data = TrainingData(Mock(slots=[None]), rows, int(share_of_cache * capacity), 1)
    active = []
    active_counts = []

    def fake_fit(vectors):
        active.append(vectors)
        time.sleep(0.5)
        active_counts.append(len(active))
        active.pop()

    parallel_map(spark, data.fit, [Mock(estimator=lambda: Mock(fit=fake_fit))] * 4)
    assert (len(active_counts), max(active_counts)) == (4, at_once)


def test_fit_partition_count_stays_low_to_limit_histogram_shuffle(spark, settings):
    assert [
        inputs.choose_fit_partitions(spark, n)
        for n in (1, 600_000, 10**8, 10**9, 6 * 10**9)
    ] == [1, 3, 12, 12, 48]
    settings({inputs.FIT_PARTITIONS.setting: 64})
    assert inputs.choose_fit_partitions(spark, 10**9) == 64


def test_low_cardinality_encoding_builds_same_vector_without_per_column_udfs(rows):
    model_inputs = ModelInputs.fit(
        rows.filter("kind <> '3'"), ("id", "y"), learn_gaps=True
    )
    direct = model_inputs.with_vector(rows)
    with patch.object(inputs, "_MAX_DENSE_INDICATORS", 0):
        assembled = model_inputs.with_vector(rows)
    actual, expected = (
        {row.id: list(row[FEATURES_COL].toArray()) for row in df.collect()}
        for df in (direct, assembled)
    )
    assert actual == expected
    assert (
        get_executed_plan(direct).count("UDF")
        <= 1
        < get_executed_plan(assembled).count("UDF")
    )


def test_paired_levels_produce_same_trees_with_fewer_vector_slots(
    spark, rows, tmp_path
):
    unpaired = train(rows, "id", "y", BOOSTED)
    with patch.object(inputs, "_MIN_ROWS_TO_PAIR", 0):
        paired = train(rows, "id", "y", BOOSTED)
        assert not TrainingData.for_learner(
            rows, "id", "y", RandomForest()
        ).inputs.paired_levels
    assert len(paired.inputs.slots) == len(unpaired.inputs.slots) - 4
    expected = scores(unpaired, rows).collect()
    deployed = deploy(paired, Folder(spark, str(tmp_path)))
    assert {"kind_2", "kind_5"} <= {node.feature for node in deployed.trees[1].values()}
    assert_rows(
        scores(TrainedModel.load(Folder(spark, f"{tmp_path}/model")), rows), expected
    )
    assert_rows(scores(deployed, paired.inputs.vocabulary.encode(rows)), expected)
    assert paired.importances() == pytest.approx(unpaired.importances())
