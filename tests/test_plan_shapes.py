"""Tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest

from riskframe.jobs import evaluation, ingestion, scoring
from riskframe.operators.aggregate import row_count_expr, summarize
from riskframe.operators.columns import sanitize_names
from riskframe.operators.joins import broadcast_if_small, join_lookup
from riskframe.session import checkpoint, repartition_small_input
from tests.helpers import assert_rows, get_executed_plan


def test_skew_join_applies_between_aggregations_on_join_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    joined_df = join_lookup(df, summarize(df, "key", row_count_expr()), ["key"])
    aggregated_df = summarize(
        joined_df, "key", {"total": "sum(count)", "top": "max(payload)"}
    )
    assert "SortMergeJoin(skew=true)" in get_executed_plan(aggregated_df)
    assert aggregated_df.selectExpr("sum(total)").first()[0] == 30_000**2 + 60_000


@pytest.mark.parametrize(
    "max_bytes, join", [(10**6, "BroadcastHashJoin"), (10**3, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, max_bytes, join):
    lookup_df = broadcast_if_small(
        spark.range(100).selectExpr("id", "repeat('x', 100) AS text"), max_bytes
    )
    assert join in get_executed_plan(join_lookup(spark.range(10), lookup_df, ["id"]))


@pytest.mark.parametrize(
    "job", [evaluation.roc_curve, evaluation.roc_auc, evaluation.evaluation_by_segment]
)
def test_exact_curves_avoid_single_partition_shuffle(spark, tiny_data, job):
    assert "SinglePartition" not in get_executed_plan(job(spark, tiny_data))


@pytest.mark.parametrize("job", [evaluation.roc_curve, evaluation.roc_auc])
def test_range_partitioned_results_are_stable_after_shuffle_output_loss(
    spark, small_data, many_partitions, job
):
    result_df = job(spark, small_data)
    expected = result_df.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows(result_df, expected)


def test_metrics_read_only_label_and_score(spark, tiny_data):
    plan = get_executed_plan(evaluation.threshold_sweep(spark, tiny_data))
    assert "ReadSchema: struct<target:int,ext_risk_2:double>" in plan


def test_per_file_row_limit_is_applied_before_shuffle(spark, tiny_data):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(ingestion.csv_head_rows(spark, tiny_data)),
    )


def test_requests_are_parsed_and_scored_once(spark, tiny_data):
    plan = get_executed_plan(
        scoring.score_requests_by_name(spark, tiny_data).filter("status = 'ok'")
    )
    assert (plan.count("from_json"), plan.count("ArrowEvalPython")) == (1, 1)


def test_only_small_input_is_repartitioned_to_default_parallelism(
    spark, tmp_path, split_every
):
    spark.range(100_000, numPartitions=1).selectExpr(
        "xxhash64(id) AS hash"
    ).write.parquet(str(tmp_path / "one_file"))
    df = spark.read.parquet(str(tmp_path / "one_file"))
    assert (
        repartition_small_input(df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    split_every(5_000)
    assert repartition_small_input(df) is df
