import math
import random
from bisect import bisect_left, bisect_right
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from riskframe.jobs.audits import approx_distinct_counts, approx_feature_quantiles
from riskframe.jobs.evaluation import approx_roc_curve
from riskframe.operators import quantiles
from riskframe.operators.correlation import pairwise_correlations
from riskframe.operators.ordered import top_n_per_group, with_running_totals
from riskframe.plans.schema import LOAN_TABLES
from tests.helpers import assert_rows, collect_by_key

pytestmark = pytest.mark.usefixtures("many_partitions")
parametrize_datasets = pytest.mark.parametrize(
    "data", ["large_data", "awkward_data", "empty_data"]
)


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(2)
    group_sizes = {
        "heavy": 900,
        None: 300,
        "single": 1,
        **{f"small {index}": 5 for index in range(20)},
    }
    amounts = {
        group: [rng.randrange(9) for _ in range(size)]
        for group, size in group_sizes.items()
    }
    expected = [
        (group, -position, amount, running_total, sum(values))
        for group, values in amounts.items()
        for position, (amount, running_total) in enumerate(
            zip(values, accumulate(values))
        )
    ]
    df = spark.createDataFrame(
        [row[:3] for row in expected], "group string, rank int, amount int"
    ).repartition(5)
    assert_rows(
        with_running_totals(df, ["group"], desc("rank"), {"so_far": "amount"}), expected
    )


@pytest.mark.parametrize("n", [3, 1500])
def test_top_n_per_group(spark, n):
    df = spark.range(4002, numPartitions=5).selectExpr("id < 2 AS rare", "id")
    expected = [(True, 0, 1), (True, 1, 2)] + [
        (False, rank + 1, rank) for rank in range(1, n + 1)
    ]
    assert_rows(top_n_per_group(df, n, ["id"], per=["rare"]), expected)


@pytest.mark.parametrize("bracket", [(0.49, 0.51), (0.1, 0.2), (0.8, 0.9)])
def test_medians_are_exact_even_outside_sketch_bounds(spark, monkeypatch, bracket):
    monkeypatch.setattr(quantiles, "_MEDIAN_BRACKET", bracket)
    rng = np.random.default_rng(3)
    n = 20_000
    pdf = pd.DataFrame(
        {
            "skewed": rng.lognormal(10, 3, n),
            "mostly zero": rng.normal(size=n) * (rng.random(n) < 0.1),
            "two.values": np.arange(n) % 2.0,
            "gappy": np.where(
                np.arange(n) < 3, np.arange(n), rng.choice([np.nan, np.inf], n)
            ),
        }
    )
    finite_values = {
        name: np.sort(values[np.isfinite(values)]) for name, values in pdf.items()
    }
    expected = {
        name: values[(len(values) - 1) // 2] for name, values in finite_values.items()
    }
    assert (
        quantiles.compute_lower_medians(spark.createDataFrame(pdf), list(pdf))
        == expected
    )


def assert_near_quantile(value, probability, sorted_values):
    n = len(sorted_values)
    assert bisect_left(sorted_values, value) < bisect_right(sorted_values, value)
    assert bisect_left(sorted_values, value) <= (probability + 0.002) * n + 1
    assert bisect_right(sorted_values, value) >= (probability - 0.002) * n - 1


@parametrize_datasets
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    cuts = collect_by_key(
        approx_feature_quantiles(spark, data_dir), "table_name", "column_name", "cut_no"
    )
    for name in ("application_train", "installments_payments"):
        pdf = pd.read_parquet(f"{data_dir}/{name}.parquet").select_dtypes("number")
        for column in set(pdf) - {"sk_id_curr", "sk_id_prev", "target"}:
            values = sorted(
                x
                for x in pdf[column]
                if math.isfinite(x) and (column, x) != ("days_employed", 365243)
            )
            column_cuts = [
                cuts.pop((name, column, cut_no)) for cut_no in range(1, 32) if values
            ]
            assert [row.cut_value for row in column_cuts] == sorted(
                row.cut_value for row in column_cuts
            )
            for row in column_cuts:
                assert row.n_values == len(values)
                assert_near_quantile(row.cut_value, row.cut_no / 32, values)
    assert not cuts


@parametrize_datasets
def test_approx_distinct_counts_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts = collect_by_key(
        approx_distinct_counts(spark, data_dir), "table_name", "column_name"
    )
    for name in LOAN_TABLES:
        for column, values in pd.read_parquet(f"{data_dir}/{name}.parquet").items():
            row = counts.pop((name, column))
            assert row.n_values == values.count()
            assert abs(row.n_distinct - values.nunique()) <= max(
                2, 0.05 * values.nunique()
            )
            assert (row.n_distinct == 0) == (row.n_values == 0)
    assert not counts


@parametrize_datasets
def test_approx_roc_curve_is_exact_at_its_thresholds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    pdf = pd.read_parquet(f"{data_dir}/application_train.parquet").query(
        "target in (0, 1) and ext_risk_2.notna()"
    )
    curve = sorted(approx_roc_curve(spark, data_dir).collect())
    assert [point.accept_pct for point in curve] == (
        list(range(1, 100)) if len(pdf) else []
    )
    assert [point.threshold for point in curve] == sorted(
        point.threshold for point in curve
    )
    for point in curve:
        assert_near_quantile(
            point.threshold, point.accept_pct / 100, sorted(pdf.ext_risk_2)
        )
        fp_mask, tp_mask = (
            pdf.ext_risk_2[pdf.target == label] > point.threshold for label in (0, 1)
        )
        expected = [
            len(pdf),
            fp_mask.mean(),
            tp_mask.mean(),
            (~fp_mask).sum() - 10 * (~tp_mask).sum(),
        ]
        assert [point.n_rows, point.fpr, point.tpr, point.gain] == pytest.approx(
            expected
        )


def test_correlations_use_pairwise_complete_rows(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = np.random.default_rng(4)
    n = 1000
    base = rng.normal(size=n)
    pdf = pd.DataFrame(
        {
            "base": base,
            "far_from_zero": 1e9 + base + rng.normal(size=n),
            "rarely_given": np.where(base > 1, rng.normal(size=n), np.nan),
            "constant_where_that_is_given": np.where(base > 1, 0.1, base),
            "given_once": np.where(np.arange(n) == 0, 1.0, np.inf),
        }
    )
    actual = collect_by_key(
        pairwise_correlations(spark.createDataFrame(pdf), list(pdf)),
        "column_a",
        "column_b",
    )
    for pair in combinations(sorted(pdf), 2):
        complete_pdf = pdf[list(pair)].replace(np.inf, np.nan).dropna()
        expected = (
            np.corrcoef(complete_pdf.to_numpy().T)[0, 1]
            if complete_pdf.nunique().min() > 1
            else None
        )
        assert (actual[pair].n_rows, actual[pair].correlation) == (
            len(complete_pdf),
            pytest.approx(expected, abs=1e-7),
        )
