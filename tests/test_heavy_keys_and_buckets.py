"""Tests for table layouts and joins that handle skewed keys separately."""

import pandas as pd
import pytest
from riskframe.plans.schema import LOAN_TABLES
from riskframe.sources.bucketed import INPUT_BYTES_PER_BUCKET, BucketLayout
from riskframe.sources.folders import Folder


@pytest.fixture
def no_broadcasts(settings, many_partitions):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def make_keyed_df(spark, key_expr):
    return spark.range(90_000, numPartitions=8).selectExpr("id", f"{key_expr} AS key")


def test_bucket_count_scales_with_input_size(spark, settings, tmp_path):
    folder = Folder(spark, str(tmp_path))
    df = folder.write_table(
        "input", spark.range(20_000, numPartitions=1).selectExpr("xxhash64(id) AS key")
    )
    (parquet_file,) = (tmp_path / "input").glob("*.parquet")
    settings({INPUT_BYTES_PER_BUCKET.setting: parquet_file.stat().st_size // 20})
    layout = BucketLayout.write(folder, {"hashes": df}, "key")
    assert (layout.n_buckets, layout.read(folder)["bucketed"]["hashes"].count()) == (
        20,
        20_000,
    )
