"""Tests for reading the first N rows of an input without a full scan."""

import numpy as np
import pandas as pd
import pytest

from riskframe.jobs import features, features_sql
from riskframe.plans.schema import LOAN_TABLES
from riskframe.sources.tables import read_table
from tests.helpers import assert_matches_sql, assert_rows, get_bytes_read


def test_row_limit_skips_remaining_parquet_splits(spark, tmp_path, split_every):
    split_every(200_000)
    values = np.random.default_rng(0).random((200_000, 6))
    path = tmp_path / "large.parquet"
    pd.DataFrame(values, columns=list("abcdef")).to_parquet(path, row_group_size=4_000)
    bytes_before = get_bytes_read(spark)
    assert_rows(
        read_table(spark, str(tmp_path), "large", 5_000), values[:5_000].tolist()
    )
    assert get_bytes_read(spark) - bytes_before < path.stat().st_size / 2


@pytest.mark.parametrize("num_rows", [0, 100, 150, 10_000])
def test_row_limit_reads_files_in_path_order(spark, tmp_path, num_rows):
    partitions = {"a": range(300, 200, -1), "b": [], "c": range(5_000), "d": [-1]}
    for name, values in partitions.items():
        (tmp_path / f"table.parquet/part={name}").mkdir(parents=True)
        pd.DataFrame({"n": list(values)}, dtype="int64").to_parquet(
            tmp_path / f"table.parquet/part={name}/0.parquet"
        )
    expected = [
        (value, name) for name, values in partitions.items() for value in values
    ]
    assert_rows(
        read_table(spark, str(tmp_path), "table", num_rows), expected[:num_rows]
    )


@pytest.mark.parametrize(
    "job, sql",
    [
        (features.application_features, features_sql.APPLICATION_FEATURES),
        (features.bureau_features, features_sql.BUREAU_FEATURES),
        (features.previous_features, features_sql.PREVIOUS_FEATURES),
        (features.pos_cash_features, features_sql.POS_CASH_FEATURES),
        (features.installment_features, features_sql.INSTALLMENT_FEATURES),
        (features.credit_card_features, features_sql.CREDIT_CARD_FEATURES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_feature_job_with_row_limit_matches_sql_on_first_rows(
    spark, tiny_data, tmp_path, job, sql
):
    for name in LOAN_TABLES:
        head_pdf = pd.read_parquet(
            f"{tiny_data}/{name}.parquet", dtype_backend="pyarrow"
        ).head(25)
        head_pdf.to_parquet(tmp_path / f"{name}.parquet", index=False)
    assert_matches_sql(job(spark, tiny_data, num_rows=25), sql, tmp_path)
