"""Tests for the Spark ML scoring pipeline (preprocessing, tree model and threshold), using synthetic applications."""

import math
import random
from unittest.mock import patch

import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from riskframe.jobs.scorers import apply_saved_scorer, tune_preparation_with_model
from riskframe.models.pipelines import tune_pipeline
from riskframe.models.trained import TrainedModel
from riskframe.plans.applications import LABEL_ENCODED_COLUMNS
from riskframe.plans.schema import APPLICANT_ID, MISSING_DATE_SENTINEL, TARGET
from riskframe.plans.scorer import build_scoring_pipeline
from riskframe.sources.folders import get_published_folder
from tests.helpers import assert_rows, collect_by_key

SCHEMA = "sk_id_curr long, target int, sparse_risk double, days_employed long, code_gender string, `job.kind` string"
SMALL_MODEL_PARAMS = {"n_trees": 2, "max_depth": 2, "min_leaf_rows": 5}


@pytest.fixture(scope="module")
def rows(spark):
    """Return applications where nearly all predictive signal is in a column with 70% missing values."""
    rng, records = random.Random(3), []
    for key in range(900):
        risk = rng.random() if rng.random() < 0.3 else rng.choice([None, math.nan])
        defaulted = (risk or 0) > 0.6 or rng.random() < 0.02
        days_employed = rng.choice([MISSING_DATE_SENTINEL] * 9 + [-key])
        records.append(
            (
                key,
                int(defaulted),
                risk,
                days_employed,
                "MF"[key % 2],
                rng.choice(["a", "A", None]),
            )
        )
    return spark.createDataFrame(records, SCHEMA)


@pytest.mark.parametrize("family", ["boosted_trees", "random_forest"])
def test_reloaded_pipeline_scores_raw_rows(spark, rows, tmp_path, family):
    pipeline = build_scoring_pipeline()
    model = pipeline.fit(
        rows,
        pipeline.with_settings(
            SMALL_MODEL_PARAMS
            | {"max_missing": 0.8, "threshold": 0.25, "family": family}
        ),
    )
    model.save(str(tmp_path / "scorer"))
    raw = [
        (1, 0.9, "F", "A"),
        (2, math.nan, "unseen", "unseen"),
        (3, -math.inf, None, None),
    ]
    raw = spark.createDataFrame(
        raw,
        "sk_id_curr long, sparse_risk double, code_gender string, `job.kind` string",
    )
    scored_df = PipelineModel.load(str(tmp_path / "scorer")).transform(raw)
    assert_rows(scored_df, model.transform(raw).collect())
    encoded_df = scored_df.select(
        scored_df.columns[0], "code_gender", "`job.kind_A`", "`job.kind_a~2`"
    )
    assert_rows(encoded_df, [(1, 1, 1, 0), (2, -1, 0, 0), (3, -1, 0, 0)])
    assert all(
        row.decision == (row.p1 > 0.25) and row.p0 == 1 - row.p1
        for row in scored_df.collect()
    )


def test_tuning_with_shared_fits_matches_independent_fits(rows):
    pipeline = build_scoring_pipeline()
    grid = {
        "max_missing": [0.5, 0.8],
        "n_trees": [1, 3],
        "max_depth": [2],
        "threshold": [0.13, 0.5],
    }
    with patch.object(TrainedModel, "fit", wraps=TrainedModel.fit) as fit_spy:
        tuning = tune_pipeline(pipeline, grid, rows, APPLICANT_ID, TARGET, n_folds=2)
    assert fit_spy.call_count == 2 * 2 + 1
    scores = collect_by_key(tuning.scores, "candidate_no", "fold")
    for candidate, fold in [(2, 0), (4, 1)]:
        model = pipeline.fit(
            rows.where(f"sk_id_curr % 2 <> {fold}"),
            pipeline.with_settings(tuning.candidates[candidate]),
        )
        accepted_df = model.transform(rows.where(f"sk_id_curr % 2 = {fold}")).where(
            "decision = 0"
        )
        labels = [row.target for row in accepted_df.collect()]
        assert (scores[candidate, fold].tn, scores[candidate, fold].fn) == (
            labels.count(0),
            labels.count(1),
        )
    best = max(
        range(8),
        key=lambda candidate: scores[candidate, 0].profit_score
        + scores[candidate, 1].profit_score,
    )
    assert {key for key, row in scores.items() if row.is_best} == {(best, 0), (best, 1)}
    assert tuning.best.stages[-1]["threshold"] == tuning.candidates[best]["threshold"]
    assert tuning.best.stages[-2].trained.n_fit_rows == 900


def test_rejects_unknown_parameter():
    with pytest.raises(ValueError, match="No stage has a parameter named n_tress"):
        build_scoring_pipeline().with_settings({"n_tress": 3})


def test_tuning_job_reports_preprocessing_stats_and_saves_best_model(
    spark, tiny_data, tmp_path
):
    grid = {
        "column_pcts": [10, 80],
        "n_trees": [1],
        "threshold_pcts": [7],
        "max_depth": [2],
    }
    report = tune_preparation_with_model(
        spark, tiny_data, str(tmp_path), n_folds=2, **grid
    ).collect()
    labelled = (
        pd.read_parquet(f"{tiny_data}/application_train.parquet")
        .dropna(subset=TARGET)
        .replace(MISSING_DATE_SENTINEL, None)
    )
    assert len(report) == 4
    for row in report:
        in_fold = labelled[APPLICANT_ID] % 2 == row.fold
        train = labelled[~in_fold].drop(columns=[APPLICANT_ID, TARGET])
        pruned = train.loc[:, 100 * train.isna().sum() <= row.column_pct * len(train)]
        string_cols = [
            name for name in pruned if isinstance(pruned[name].dropna().iloc[0], str)
        ]
        is_unseen = pd.DataFrame(
            {
                name: labelled[name].notna() & ~labelled[name].isin(pruned[name])
                for name in string_cols
            }
        )
        n_indicators = sum(
            pruned[name].nunique()
            for name in string_cols
            if name not in LABEL_ENCODED_COLUMNS
        )
        assert (row.n_kept, row.n_indicators, row.n_unseen) == (
            pruned.shape[1],
            n_indicators,
            is_unseen.any(axis=1).sum(),
        )
        assert (row.threshold_pct, row.max_depth, row.n_negative + row.n_positive) == (
            7,
            2,
            in_fold.sum(),
        )
    saved_scores = (
        get_published_folder(spark, tmp_path)
        .read_table("open_scores")
        .dropna()
        .collect()
    )
    assert len(saved_scores) == len(
        pd.read_parquet(f"{tiny_data}/application_test.parquet")
    )
    assert_rows(apply_saved_scorer(spark, tiny_data, str(tmp_path)), saved_scores)
