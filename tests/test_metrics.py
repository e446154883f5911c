import math
import random

import pytest

from riskframe.operators import metrics, ranking
from riskframe.operators.metrics import Payoff
from tests.helpers import assert_rows, collect_by_key

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def judged(spark):
    repaid_rows = [(0, score) for score in (0.1, 0.1, 0.2, 0.2, 0.3, 0.5, 0.7)]
    invalid_rows = [(None, 0.9), (2, 0.9), (1, None), (1, math.nan)]
    rows = [*repaid_rows, (1, 0.4), (1, 0.7), (1, 0.9), *invalid_rows]
    return metrics.outcomes(spark.createDataFrame(rows, "y int, p double"), "p", "y")


def test_profit_uses_custom_payoff(judged):
    profit_df = metrics.with_profit(
        metrics.confusion_matrix(judged), Payoff(cost_lost=-3, gain_win=2.5)
    )
    assert_rows(
        profit_df.select("gain", "profit_score", "share_of_best"),
        [(12.0, 4.0, 12 / 17.5)],
    )


def test_classification_report(judged):
    report_df = metrics.classification_report(metrics.confusion_matrix(judged))
    expected = [
        ("0", 6 / 7, 6 / 7, 6 / 7, 7, 6, 1),
        ("1", 2 / 3, 2 / 3, 2 / 3, 3, 1, 2),
        ("accuracy", None, None, 0.8, 10, None, None),
        ("macro avg", 16 / 21, 16 / 21, 16 / 21, 10, None, None),
        ("weighted avg", 0.8, 0.8, 0.8, 10, None, None),
    ]
    assert_rows(report_df, expected)


def test_ratios_are_zero_and_auc_is_null_without_positives(judged):
    repaid_df = judged.filter("positives = 0")
    report = collect_by_key(
        metrics.classification_report(metrics.confusion_matrix(repaid_df, 1)), "label"
    )
    assert tuple(report["1"]) == ("1", 0, 0, 0, 0, 0, 0)
    metrics_df = metrics.with_profit(ranking.compute_classification_metrics(repaid_df))
    assert_rows(
        metrics_df.select("auc", "decision_auc", "profit_score"), [(None, None, None)]
    )


@pytest.mark.parametrize("threshold", [0.0, 0.5, 1.0])
def test_decision_roc_matches_roc_of_thresholded_scores(judged, threshold):
    decisions_df = judged.withColumn("score", (judged.score > threshold).cast("double"))
    roc_df = metrics.compute_decision_roc(metrics.confusion_matrix(judged, threshold))
    assert_rows(roc_df, ranking.roc_points(decisions_df).collect())


def test_score_auc_and_decision_auc(judged):
    assert_rows(
        ranking.compute_classification_metrics(judged).select("auc", "decision_auc"),
        [(18.5 / 21, 16 / 21)],
    )


def test_pair_counts_do_not_overflow(spark):
    counts = [(0.1, 3 * 10**12, 10**12), (0.9, 10**12, 3 * 10**12)]
    outcomes_df = spark.createDataFrame(
        counts, "score double, negatives bigint, positives bigint"
    )
    assert ranking.compute_classification_metrics(
        outcomes_df
    ).first().auc == pytest.approx(0.75)
