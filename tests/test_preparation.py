import math
import random

import pytest

from riskframe.jobs.preparation import train_test_split
from riskframe.operators import split
from riskframe.operators.impute import MedianImputer
from riskframe.operators.split import HoldoutSplit
from riskframe.sources.folders import get_published_folder
from riskframe.sources.tables import read_table
from tests.helpers import assert_rows


@pytest.fixture
def sparse(spark):
    rows = [
        (1, 0, 1, 1, 1, 0, 1.0, 0, 0),
        (2, 1, 1, 1, 1, 0, math.nan, 0, 0),
        (3, 0, 1, 1, None, 1, None, 0, 0),
        (4, 0, 1, None, None, None, None, 0, 0),
        (5, 1, None, None, None, None, None, 0, 0),
        (6, None, 1, 1, None, 0, None, 0, 0),
    ]
    return spark.createDataFrame(
        rows,
        "id int, y int, a int, b int, c int, e_nan int, z double, p_nan_mean int, q_XDA_mean int",
    )


def held_out(df, *args, **options):
    return {
        row.id
        for row in HoldoutSplit.fit(df, "id", *args, **options)
        .sets(df)["test"]
        .collect()
    }


@pytest.mark.parametrize(
    "n_rows, test_size, expected",
    [(0, 0.2, 0), (1, 0.2, 1), (35, 0.2, 7), (36, 0.2, 8), (100, 0.07, 7)]
    + [(50, 0, 0), (50, 50, 50), (50_000, 777, 777)],
)
def test_split_sizes_are_exact(spark, n_rows, test_size, expected):
    splits = HoldoutSplit.fit(spark.range(n_rows), "id", test_size).sets(
        spark.range(n_rows)
    )
    assert (splits["test"].count(), splits["train"].count()) == (
        expected,
        n_rows - expected,
    )


def test_split_is_independent_of_pass_count(spark, monkeypatch):
    expected_ids = held_out(spark.range(3000))
    monkeypatch.setattr(split, "_BITS_PER_PASS", 3)
    assert held_out(spark.range(3000)) == expected_ids


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(2000).selectExpr("string(id) AS id")
    assert held_out(df) == held_out(df.repartition(5).sortWithinPartitions("id"))
    assert len(held_out(df) & held_out(df, seed=1)) < 150


@pytest.mark.parametrize("test_size", [1.0, -0.1, 11, -1])
def test_split_rejects_invalid_test_size(spark, test_size):
    with pytest.raises(ValueError, match="test_size"):
        HoldoutSplit.fit(spark.range(10), "id", test_size)


def test_split_job_ignores_id_order_and_label(spark, large_data, tmp_path):
    rows = sorted(train_test_split(spark, large_data, str(tmp_path)).collect())
    labelled_df = read_table(spark, large_data, "application_train").filter(
        "target IS NOT NULL"
    )
    assert sum(row.split == "test" for row in rows) == math.ceil(
        labelled_df.count() / 5
    )
    id_quartiles = [
        rows[i * len(rows) // 4 : (i + 1) * len(rows) // 4] for i in range(4)
    ]
    for group in id_quartiles + [
        [row for row in rows if row.target == label] for label in (0, 1)
    ]:
        test_fraction = sum(row.split == "test" for row in group) / len(group)
        assert abs(test_fraction - 0.2) < 4 * math.sqrt(0.16 / len(group))
    train, test = map(
        get_published_folder(spark, str(tmp_path)).read_table,
        ["sets/split=train", "sets/split=test"],
    )
    assert (
        len(rows)
        == labelled_df.count()
        == train.unionByName(test).intersect(labelled_df).count()
    )


def test_imputer_uses_training_medians_only(spark):
    train_rows = [(4.0, None), (1.0, None), (math.inf, None), (2.0, None), (3.0, None)]
    imputer = MedianImputer.fit(
        spark.createDataFrame(train_rows, "x double, empty int"), ["x", "empty"]
    )
    assert imputer.medians == {"x": 2.0, "empty": 0.0}
    test_df = spark.createDataFrame(
        [(9.0, 5), (math.nan, None), (-math.inf, 1)], "x double, empty int"
    )
    assert_rows(imputer.apply(test_df), [(9.0, 5.0, 0), (2.0, 0.0, 2), (2.0, 1.0, 1)])
