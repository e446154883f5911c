import math
import random
import statistics as python_statistics

import pytest

from riskframe.jobs.any_table import aggregate_spec
from riskframe.operators.aggregate import (
    FIVE_STATISTICS,
    aggregate,
    indicator_statistic_exprs,
    statistic_exprs,
    summarize,
)
from riskframe.operators.columns import filter_level, has_level
from riskframe.operators.encode import Vocabulary
from riskframe.operators.joins import join_summaries
from tests.helpers import assert_rows, get_executed_plan

INF, NAN = math.inf, math.nan
ALL_STATISTICS = {"x": ["min", "max", "mean", "sum", "var", "size", "nunique"]}


@pytest.fixture(scope="module")
def history(spark):
    rng = random.Random(1)
    values = [None, NAN, 0.1, 0.1, 3.0, -7.5, 1e9, *[2.0] * 4, INF, -INF]
    rows = [
        (
            rng.choice([None, *range(150)]),
            rng.choice(["a", "b", None]),
            rng.choice(values),
        )
        for _ in range(500)
    ]
    return spark.createDataFrame(rows, "key int, kind string, x double")


def test_handles_missing_and_infinite_values(spark):
    groups = {
        1: [1.0, 3.0, 3.0, None, NAN],
        2: [None, NAN],
        3: [5.0],
        4: [INF, 1.0],
        5: [INF, -INF],
        None: [1.0],
    }
    df = spark.createDataFrame(
        [(key, x) for key, values in groups.items() for x in values],
        "key int, x double",
    )
    summary_df = summarize(df, "key", statistic_exprs(ALL_STATISTICS, "p"))
    assert summary_df.columns == [
        "key",
        *(f"p_x_{name}" for name in ALL_STATISTICS["x"]),
    ]
    expected = [
        (1, 1.0, 3.0, 7 / 3, 7.0, 4 / 3, 5, 2),
        (2, None, None, None, 0.0, None, 2, 0),
        (3, 5.0, 5.0, 5.0, 5.0, None, 1, 1),
        (4, 1.0, INF, INF, INF, None, 2, 2),
        (5, -INF, INF, None, None, None, 2, 2),
    ]
    assert_rows(summary_df, expected)


def test_variance_of_equal_values_is_exactly_zero(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "id % 9 AS key", "123456.789D * (id % 9 + 0.1) AS x"
    )
    assert {
        row.x_var
        for row in summarize(df, "key", statistic_exprs({"x": ["var"]})).collect()
    } == {0.0}


def test_integer_sum_does_not_overflow(spark):
    df = spark.createDataFrame([(1, 2**62)] * 4, "key int, x bigint")
    assert_rows(summarize(df, "key", statistic_exprs({"x": ["sum"]})), [(1, 2.0**64)])


@pytest.mark.parametrize("level", ["a", "never occurs"])
def test_conditional_aggregation_matches_filter_group_and_join(history, level):
    overall_exprs = statistic_exprs(ALL_STATISTICS, "all")
    fused_df = summarize(
        history,
        "key",
        overall_exprs
        | statistic_exprs(ALL_STATISTICS, "part", where=has_level("kind", level)),
    )
    segment_df = summarize(
        filter_level(history, "kind", level),
        "key",
        statistic_exprs(ALL_STATISTICS, "part"),
    )
    joined_df = join_summaries(
        summarize(history, "key", overall_exprs), [segment_df], "key"
    )
    assert fused_df.dtypes == joined_df.dtypes
    assert_rows(fused_df, joined_df.collect())


def test_indicator_statistics_match_aggregated_one_hot_columns(history):
    vocabulary = Vocabulary.fit(history)
    spec = {indicator.name(): FIVE_STATISTICS for indicator in vocabulary.indicators}
    actual_df = summarize(
        history, "key", indicator_statistic_exprs(vocabulary, names=FIVE_STATISTICS)
    )
    expected_df = summarize(vocabulary.encode(history), "key", statistic_exprs(spec))
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows(actual_df, expected_df.collect())


def test_join_summaries_rejects_duplicate_columns(history):
    summary_df = summarize(history, "key", statistic_exprs({"x": ["max"]}))
    with pytest.raises(ValueError, match="x_max"):
        join_summaries(summary_df, [summary_df], "key")


def test_distinct_counts_avoid_expand_operator(spark, tmp_path):
    data = [
        (1, 2.0, "a"),
        (1, 2.0, "b"),
        (1, 5.0, None),
        (2, float("nan"), None),
        (None, 1.0, "a"),
    ]
    data = spark.createDataFrame(data, "key long, amount double, kind string")
    data.write.parquet(f"{tmp_path}/rows.parquet")
    spec = {"amount": ["nunique", "mean", "var", "size"], "kind": ["nunique"]}
    summary_df = aggregate_spec(spark, str(tmp_path), "rows", "key", spec)
    assert summary_df.dtypes == summarize(data, "key", statistic_exprs(spec)).dtypes
    assert_rows(summary_df, [(1, 2, 3.0, 3.0, 3, 2), (2, 0, None, None, 1, 0)])
    assert "Expand" not in get_executed_plan(summary_df)
