"""Tests for the artifacts that jobs write in addition to the DataFrame they return."""

import pandas as pd
import pytest

from riskframe.jobs import encoding, evaluation, features, preparation
from riskframe.plans.schema import read_loan_tables
from riskframe.sources.folders import Folder, get_published_folder
from tests.helpers import assert_rows, collect_by_key, get_bytes_read, get_executed_plan


def test_evaluation_writes_roc_points(spark, small_data, tmp_path):
    evaluation.evaluation_report(spark, small_data, str(tmp_path))
    labelled_pdf = pd.read_parquet(f"{small_data}/application_train.parquet").dropna(
        subset=["target", "ext_risk_2"]
    )
    rejection_rates = (
        (labelled_pdf.ext_risk_2 > 0.5).groupby(labelled_pdf.target).mean()
    )
    roc_df = (
        get_published_folder(spark, tmp_path)
        .read_table("roc_points")
        .select("fpr", "tpr")
    )
    assert_rows(
        roc_df, [(0.0, 0.0), (rejection_rates[0], rejection_rates[1]), (1.0, 1.0)]
    )


def test_higher_loan_default_cost_lowers_best_threshold(spark, small_data):
    def get_best_thresholds(cost_lost):
        best = (
            evaluation.threshold_sweep(spark, small_data, cost_lost=cost_lost)
            .where("is_best")
            .first()
        )
        folds = evaluation.cross_validated_threshold(
            spark, small_data, cost_lost=cost_lost
        ).collect()
        return [row.threshold_pct for row in [best, *folds]]

    assert max(get_best_thresholds(-40)) < min(get_best_thresholds(-2))


def test_open_applications_are_encoded_with_saved_vocabulary(
    spark, tiny_data, tmp_path
):
    indicator_rows = (
        encoding.one_hot_saved_vocabulary(spark, tiny_data, str(tmp_path))
        .dropna()
        .collect()
    )
    encoded_df = get_published_folder(spark, tmp_path).read_table("encoded")
    indicators = set(encoded_df.columns) - set(
        pd.read_parquet(f"{tiny_data}/application_test.parquet").columns
    )
    rows = encoded_df.collect()
    active_indicators = [
        (row.sk_id_curr, name.partition("~")[0])
        for row in rows
        for name in indicators
        if row[name]
    ]
    assert sorted(active_indicators) == sorted(
        (row.sk_id_curr, row.indicator) for row in indicator_rows
    )


def test_imputation_writes_medians_and_feature_order(spark, tiny_data, tmp_path):
    imputed_df = preparation.fill_model_inputs(spark, tiny_data, str(tmp_path))
    run = get_published_folder(spark, tmp_path)
    medians = run.read_json("medians.json")["medians"]
    labelled_pdf = pd.read_parquet(f"{tiny_data}/application_train.parquet").dropna(
        subset="target"
    )
    assert (
        run.read_json("feature_names.json") == list(medians) == imputed_df.columns[3:-1]
    )
    assert medians["amt_annuity"] == labelled_pdf.amt_annuity.quantile(0.5, "lower")


def test_pruning_writes_report(spark, tiny_data, tmp_path):
    retained = preparation.prune_missing(spark, tiny_data, str(tmp_path)).collect()
    report = collect_by_key(
        get_published_folder(spark, tmp_path).read_table("pruning_report"), "step"
    )
    missing_rates = (
        pd.read_parquet(f"{tiny_data}/application_train.parquet")
        .dropna(subset="target")
        .isna()
        .mean()
    )
    assert report["sparse_columns"].removed_names == list(
        missing_rates.index[missing_rates > 0.6]
    )
    assert (report["sparse_rows"].rows_left, report["sparse_rows"].columns_left) == (
        len(retained),
        retained[0].n_columns,
    )


def test_feature_table_supports_column_pruning_and_predicate_pushdown(
    spark, tiny_data, tmp_path
):
    features_df = features.write_feature_table(
        read_loan_tables(spark, tiny_data), Folder(spark, str(tmp_path))
    )
    plan = get_executed_plan(features_df.where("target = 1").select("pos_count"))
    assert (
        "ReadSchema: struct<target:int,pos_count:bigint>" in plan
        and "EqualTo(target,1)" in plan
    )


def test_partitioned_write_scans_source_once(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    source_df = folder.write_table(
        "source", spark.range(300_000).selectExpr("id", "rand(1) AS x")
    )
    df = source_df.selectExpr("*", "if(id % 5 = 0, 'test', 'train') AS split")
    bytes_before = get_bytes_read(spark)
    written_df = folder.write_partitioned("sets", df, "split", ["train", "test"])
    assert get_bytes_read(spark) - bytes_before < 1.5 * folder.child("source").size()
    assert written_df.exceptAll(df).isEmpty() and written_df.count() == 300_000
    assert folder.read_table("sets/split=test").count() == 60_000
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize("n_rows", [0, 3])
def test_empty_partition_is_readable(spark, tmp_path, n_rows):
    folder = Folder(spark, str(tmp_path))
    df = spark.range(n_rows).selectExpr("id", "'train' AS split")
    assert (
        folder.write_partitioned("sets", df, "split", ["train", "test"]).count()
        == n_rows
    )
    train = folder.read_table("sets/split=train")
    test = folder.read_table("sets/split=test")
    assert (train.count(), test.count()) == (
        n_rows,
        0,
    ) and train.dtypes == test.dtypes == [("id", "bigint")]


def test_long_format_stats_have_no_cardinality_limit(spark, tmp_path):
    columns = (
        "id AS sk_id_prev",
        "id % 2 AS sk_id_curr",
        "string(id) AS name_contract_status",
    )
    statements_df = spark.range(10_001).selectExpr(*columns)
    statements_df.write.parquet(f"{tmp_path}/credit_card_balance.parquet")
    totals_df = features.card_indicator_stats(spark, str(tmp_path)).selectExpr(
        "count(1)", "sum(indicator_sum)"
    )
    assert_rows(totals_df, [(2 * 10_002, 10_001)])
