from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from riskframe.jobs.preparation import drop_redundant_features
from riskframe.operators import redundancy
from riskframe.operators.redundancy import evaluate_feature_redundancy


def brute_force_feature_selection(pdf, threshold):
    """Yield the expected redundancy result for each feature, computing each pairwise correlation separately."""
    columns = {name: pdf[name].to_numpy(float) for name in pdf}
    n_values = {
        name: int(np.isfinite(values).sum()) for name, values in columns.items()
    }

    def has_variance(values):
        return len(values) > 1 and values.min() < values.max()

    def correlation(a, b):
        mask = np.isfinite(a) & np.isfinite(b)
        return (
            float(np.corrcoef(a[mask], b[mask])[0, 1])
            if has_variance(a[mask]) and has_variance(b[mask])
            else 0
        )

    selected = []
    for rank, name in enumerate(
        sorted(columns, key=lambda name: (-n_values[name], name)), start=1
    ):
        values = columns[name]
        match = next(
            (
                (other, r)
                for other in selected
                if abs(r := correlation(columns[other], values)) > threshold
            ),
            None,
        )
        status = (
            "constant"
            if not has_variance(values[np.isfinite(values)])
            else "redundant" if match else "kept"
        )
        selected += [name] * (status == "kept")
        yield name, n_values[name], rank, status, *(match or (None, None))


@pytest.mark.parametrize("limit", [0.95, 0.3])
def test_redundancy_matches_brute_force_on_edge_cases(spark, limit):
    base, other, noise = np.random.default_rng(0).normal(size=(3, 3000))
    is_tail = np.arange(3000) >= 2900
    pdf = pd.DataFrame(
        {
            "base": base,
            "mirror.image": -3 * base + noise / 10,
            "loose": base + noise,
            "with_infinities": np.where(other > 1, np.inf, base),
            # In the last 100 rows, the variance of these columns is zero or barely above rounding error.
            "far_off_when_late": np.where(is_tail, 1e6 + other / 100, other),
            "flat_when_late": np.where(is_tail, 0.1, noise),
            "only_late": np.where(is_tail, other, np.nan),
            "only_one": np.where(np.arange(3000) == 7, 1.0, np.nan),
            "constant": np.where(is_tail, -np.inf, 0.3),
            "blank": np.nan,
        }
    )
    results = evaluate_feature_redundancy(
        spark.createDataFrame(pdf), {name: name for name in pdf}, limit
    )
    expected = list(brute_force_feature_selection(pdf, limit))
    assert [result[:5] for result in results.values()] == [row[:5] for row in expected]
    assert [result.correlation for result in results.values()] == pytest.approx(
        [row[5] for row in expected]
    )
    assert results["only_late"].kept_feature == "far_off_when_late"


def test_rescans_only_candidate_pair_columns(spark):
    noise_exprs = (
        f"if(id % 9 = {n % 2}, NULL, xxhash64(id, {n}) % 100) AS other{n}"
        for n in range(6)
    )
    df = spark.range(500).selectExpr(
        "id AS a", *noise_exprs, "if(id % 9 = 0, NULL, -2 * id) AS b"
    )
    with patch.object(redundancy, "_packed", wraps=redundancy._packed) as packed_spy:
        assert redundancy.find_correlated_pairs(df, df.columns, 0.95) == {
            ("a", "b"): pytest.approx(-1)
        }
    assert [call.args[1] for call in packed_spy.call_args_list] == [["a", "b"]]
    assert redundancy.find_correlated_pairs(df, df.columns[:-1], 0.95) == {}


def test_empty_input_marks_all_features_constant(spark):
    results = evaluate_feature_redundancy(
        spark.createDataFrame([], "a int, b double"), {"a": "z", "b": "y"}, 0.9
    )
    assert list(results.values()) == [
        ("y", 0, 1, "constant", None, None),
        ("z", 0, 2, "constant", None, None),
    ]
