"""Compare the full feature table and the training set against a brute-force reference implementation."""

import math
import re

import numpy as np
import pandas as pd
import pytest

from riskframe.jobs import common_sql, features_sql
from riskframe.jobs.features import application_features, assemble_feature_table
from riskframe.jobs.preparation import build_training_set
from riskframe.operators.columns import MissingColumnsError
from riskframe.plans.schema import read_loan_tables
from riskframe.sources.folders import get_published_folder
from tests.helpers import assert_rows, connect_duckdb

KEY = "sk_id_curr"


def indicators(pdf, columns, with_null=True):
    """Yield a (name, one-hot column) pair for each level. Names are not necessarily unique."""
    for column in columns:
        for level in sorted(pdf[column].dropna().unique()):
            yield f"{column}_{level}", (pdf[column] == level).astype(float)
        if with_null:
            yield f"{column}_nan", pdf[column].isna().astype(float)


def brute_force_features(data_dir):
    with connect_duckdb(data_dir) as connection:
        tables = {
            name: connection.sql(f"FROM {name}").df() for name in common_sql.LOAN_TABLES
        }
        raw, encoded, *summaries = (
            connection.sql(sql).df()
            for sql in (
                f"FROM {common_sql.APPLICATIONS} ORDER BY origin, {KEY}",
                f"FROM ({features_sql.APPLICATION_FEATURES}) ORDER BY origin, {KEY}",
                features_sql.BUREAU_FEATURES,
                features_sql.PREVIOUS_FEATURES,
                features_sql.POS_CASH_FEATURES,
                features_sql.INSTALLMENT_FEATURES,
                features_sql.CREDIT_CARD_FEATURES,
            )
        )
    columns = [encoded[name] for name in encoded if not name.startswith("n_")]
    columns += [
        raw[name]
        for name in common_sql.APPLICATION_NUMERIC_COLUMNS
        if name not in encoded
    ]
    columns += [
        values.rename(name)
        for name, values in indicators(
            raw, common_sql.OTHER_CATEGORICAL_COLUMNS, with_null=False
        )
    ]

    per_applicant = [
        item for summary in summaries for item in summary.set_index(KEY).items()
    ]
    for prefix, name, categorical_columns, agg_funcs, with_null in [
        ("buro", "bureau", common_sql.BUREAU_CATEGORICAL_COLUMNS, ["mean"], True),
        (
            "prev",
            "previous_application",
            common_sql.PREVIOUS_CATEGORICAL_COLUMNS,
            ["mean"],
            False,
        ),
        ("pos", "pos_cash_balance", ["name_contract_status"], ["mean"], False),
        (
            "cc",
            "credit_card_balance",
            ["name_contract_status"],
            ["min", "max", "mean", "sum", "var"],
            False,
        ),
    ]:
        for label, values in indicators(tables[name], categorical_columns, with_null):
            per_applicant += [
                (f"{prefix}_{label}_{f}", values.groupby(tables[name][KEY]).agg(f))
                for f in agg_funcs
            ]
    credits = tables["bureau"]
    balances = tables["bureau_balance"]
    for label, values in indicators(balances, ["status"]):
        per_credit = credits.sk_id_bureau.map(
            values.groupby(balances.sk_id_bureau).mean()
        )
        per_applicant.append(
            (f"buro_{label}_mean_mean", per_credit.groupby(credits[KEY]).mean())
        )
    return pd.concat(
        columns + [raw[KEY].map(values).rename(name) for name, values in per_applicant],
        axis=1,
    )


@pytest.fixture(scope="module", params=["small_data", "awkward_data"])
def case(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, brute_force_features(data_dir)


def test_feature_table_matches_reference(spark, case, tmp_path):
    data_dir, expected = case
    assemble_feature_table(spark, data_dir, str(tmp_path))
    actual = (
        get_published_folder(spark, str(tmp_path))
        .read_table("features")
        .orderBy("origin", KEY)
        .toArrow()
        .to_pandas()
    )
    names = [re.sub(r"~\d+", "", name).replace("$ {", "${") for name in actual.columns]
    assert sorted(names) == sorted(expected.columns)
    assert list(actual.origin) == list(expected.origin)
    for name, (actual_name, values) in zip(names[1:], list(actual.items())[1:]):
        candidates = expected[[name]].astype(float).to_numpy().T
        assert any(
            np.allclose(values, col, rtol=1e-9, atol=1e-9, equal_nan=True)
            for col in candidates
        ), actual_name


def test_training_set_matches_reference(spark, case, tmp_path):
    data_dir, features = case
    no_markers = features.drop(columns="origin").loc[
        :, lambda pdf: ~pdf.columns.str.contains("_nan_|_XDA_")
    ]
    labelled = no_markers[no_markers.target.notna()]
    dense = labelled.loc[:, (labelled.isna().mean() <= 0.6).to_numpy()]
    pruned = dense[dense.isna().mean(axis=1) <= 0.6]

    result_df = build_training_set(spark, data_dir, str(tmp_path))
    expected = zip(
        pruned[KEY],
        pruned.target,
        [pruned.shape[1]] * len(pruned),
        pruned.isna().sum(axis=1),
    )
    assert_rows(result_df.drop("split"), [map(int, row) for row in expected])

    run_folder = get_published_folder(spark, str(tmp_path))
    train_df = run_folder.read_table("sets/split=train")
    test_df = run_folder.read_table("sets/split=test")
    names = run_folder.read_json("feature_names.json")
    assert train_df.columns == test_df.columns == [KEY, "target", *names]
    assert all(re.fullmatch(r"[^\W_]+(_[^\W_]+)*", name) for name in names)
    assert test_df.count() == math.ceil(len(pruned) / 5)
    assert_rows(
        result_df.where("split = 'test'").select(KEY), test_df.select(KEY).collect()
    )
    report_df = (
        run_folder.read_table("pruning_report")
        .orderBy("step_no")
        .select("rows_left", "columns_left")
    )
    assert [tuple(row) for row in report_df.collect()] == [
        pdf.shape for pdf in (no_markers, labelled, dense, pruned)
    ]


def test_input_row_counts_are_reported(spark, tiny_data, tmp_path):
    application_features(spark, tiny_data, str(tmp_path))
    tables = read_loan_tables(spark, tiny_data, "application_train", "application_test")
    assert_rows(
        get_published_folder(spark, str(tmp_path)).read_table("row_counts"),
        [[df.count() for df in tables.values()]],
    )
