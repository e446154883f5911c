import json
import math
from dataclasses import asdict

import pandas as pd
import pytest

from riskframe.functions.names import clean_names, is_marker
from riskframe.jobs.any_table import aggregate_spec, one_hot
from riskframe.jobs.encoding import category_vocabulary
from riskframe.operators import columns
from riskframe.operators.encode import CategoryCodes, TooManyLevelsError, Vocabulary
from riskframe.sources.folders import get_published_folder
from riskframe.sources.tables import read_table
from tests.helpers import assert_rows


@pytest.fixture
def people(spark):
    rows = [
        (1, "b", 1.0, 0.0),
        (2, "a", math.nan, 1.0),
        (3, None, 9.0, 1.0),
        (4, "b", None, 0.0),
    ]
    return spark.createDataFrame(rows, "id int, kind string, size double, label double")


def test_drop_columns_raises_on_unknown_column(people):
    assert columns.drop_columns(people, ["size"]).columns == ["id", "kind", "label"]
    with pytest.raises(columns.MissingColumnsError, match="sise"):
        columns.drop_columns(people, ["sise"])


@pytest.mark.parametrize("level, ids", [("b", [1, 4]), ("B", []), (None, [3])])
def test_filter_level(people, level, ids):
    assert_rows(
        columns.filter_level(people, "kind", level).select("id"),
        [[row_id] for row_id in ids],
    )


def test_selects_key_and_integer_label_before_features(people):
    selected_df = columns.select_features_and_label(people, "id", "label")
    assert selected_df.dtypes == [
        ("id", "int"),
        ("label", "int"),
        ("kind", "string"),
        ("size", "double"),
    ]


def test_sentinel_and_nan_become_null(people):
    assert_rows(
        columns.replace_sentinel_with_null(people, ["size"], 9).select("size"),
        [[1.0], [None], [None], [None]],
    )


def test_union_keeps_duplicates_and_fills_missing_columns_with_null(spark):
    first_df = spark.createDataFrame([(1, "a"), (1, "a")], "id int, kind string")
    second_df = spark.createDataFrame([(0.5, 2)], "size double, id int")
    expected = [
        ("upper", 1, "a", None),
        ("upper", 1, "a", None),
        ("lower", 2, None, 0.5),
    ]
    assert_rows(
        columns.union_with_source({"upper": first_df, "lower": second_df}, "side"),
        expected,
    )


def test_sanitize_names(spark):
    assert columns.sanitize_names(
        spark.sql("SELECT 1 AS `a.b`, 2 AS `A B`")
    ).columns == ["a_b", "A_B_2"]


def test_indicators_are_appended_after_passthrough_columns(people):
    encoded_df = Vocabulary.fit(people).encode(people).drop("size", "label")
    assert encoded_df.columns == ["id", "kind_a", "kind_b", "kind_nan"]
    assert_rows(encoded_df, [(1, 0, 1, 0), (2, 1, 0, 0), (3, 0, 0, 1), (4, 0, 1, 0)])


def test_null_encodes_as_all_zeros_without_null_indicator(people):
    encoded_df = Vocabulary.fit(people, null_indicator=False).encode(
        people.where("id = 3")
    )
    assert_rows(encoded_df.drop("size", "label"), [(3, 0, 0)])


def test_deserialized_vocabulary_encodes_new_data_with_same_schema(spark, people):
    vocabulary = Vocabulary(**json.loads(json.dumps(asdict(Vocabulary.fit(people)))))
    new_df = spark.createDataFrame([(9, "unseen", 1.0, 0.0)], people.schema)
    assert (
        vocabulary.encode(new_df).schema == Vocabulary.fit(people).encode(people).schema
    )
    assert_rows(vocabulary.encode(new_df), [(9, 1.0, 0.0, 0, 0, 0)])


def test_colliding_levels_get_distinct_column_names(spark, tmp_path):
    levels = ["Web", "web", "nan", None, "size", "a.`b`", "${env:HOME}"]
    df = spark.createDataFrame(
        [(level, 5) for level in levels], "kind string, kind_size int"
    )
    vocabulary = Vocabulary.fit(df)
    vocabulary.encode(df).write.parquet(str(tmp_path / "encoded"))
    stored_df = spark.read.parquet(str(tmp_path / "encoded"))
    names = ["size", "$ {env:HOME}", "Web", "a.`b`", "nan~2", "size~2", "web~2", "nan"]
    assert stored_df.columns == [f"kind_{name}" for name in names]
    assert [sum(column) for column in zip(*stored_df.collect())] == [35] + [1] * 7
    marker_levels = [
        indicator.level
        for indicator in vocabulary.indicators
        if is_marker(indicator.name("pos", "mean"))
    ]
    assert marker_levels == ["nan", None]
    assert not any(is_marker(name) for name in stored_df.columns)


def test_high_cardinality_column_raises_instead_of_truncating(spark):
    df = spark.range(50).selectExpr("string(id % 2) AS kind", "string(id) AS serial")
    with pytest.raises(TooManyLevelsError, match="50 of them in serial"):
        Vocabulary.fit(df, max_levels=20)


def test_codes_follow_first_appearance_regardless_of_partitioning(spark):
    rows = [
        (1, 1, "z"),
        (0, 5, "m"),
        (0, 3, None),
        (0, 4, "f"),
        (1, 0, "m"),
        (0, 9, "f"),
    ]
    df = spark.createDataFrame(rows, "file int, line int, sex string").repartition(4)
    codes = CategoryCodes.fit(df, ["sex"], order_by=["file", "line"])
    assert codes.levels == {"sex": ["f", "m", "z"]}
    new_df = spark.createDataFrame([("z",), (None,), ("unseen",), ("f",)], "sex string")
    assert [row.sex for row in codes.encode(new_df).collect()] == [2, -1, -1, 0]


def test_one_hot_matches_pandas_get_dummies(spark, small_data):
    pdf = pd.read_parquet(f"{small_data}/bureau.parquet")
    expected = pd.get_dummies(pdf, dummy_na=True, dtype=int)
    encoded_df = one_hot(spark, small_data)
    assert encoded_df.columns == clean_names(list(expected))
    indices = [0, *range(pdf.select_dtypes("number").shape[1], expected.shape[1])]
    assert_rows(
        encoded_df.select(*(encoded_df[i] for i in indices)),
        expected.iloc[:, indices].to_numpy().tolist(),
    )


def test_vocabulary_round_trips_through_stored_table(spark, awkward_data, tmp_path):
    category_vocabulary(spark, awkward_data, str(tmp_path))
    stored_df = (
        get_published_folder(spark, tmp_path)
        .read_table("vocabulary")
        .where("table_name = 'bureau'")
    )
    assert (
        Vocabulary.from_table(stored_df).levels
        == Vocabulary.fit(read_table(spark, awkward_data, "bureau")).levels
    )


def test_aggregate_spec_filters_by_category(spark, people, tmp_path):
    people.write.parquet(str(tmp_path / "people.parquet"))
    summary_df = aggregate_spec(
        spark,
        str(tmp_path),
        "people",
        "label",
        {"size": ["sum", "size"]},
        "b",
        ["kind", "b"],
    )
    assert [row.asDict() for row in summary_df.collect()] == [
        {"label": 0, "b_size_sum": 1, "b_size_size": 2}
    ]


@pytest.mark.parametrize("n_plain", [0, 26, 27, 3000])
def test_category_codes_are_consistent_across_cardinalities(spark, n_plain):
    levels = [
        "",
        "é",
        "e\u0301",
        "it's",
        "A ",
        "a",
        *(f"level {number}" for number in range(n_plain)),
    ]
    rows = [*enumerate(levels), (-1, None), (-1, "unseen"), (-1, "A")]
    encoded_df = CategoryCodes({"a.b": levels}).encode(
        spark.createDataFrame(rows, "expected int, `a.b` string")
    )
    assert encoded_df.dtypes == [("expected", "int"), ("a.b", "int")]
    assert_rows(encoded_df, [(code, code) for code, _ in rows])
