import math

import pytest

from riskframe.jobs.encoding import code_next_load
from riskframe.session import MAX_LEVELS
from riskframe.sources.code_table import CodeTable
from riskframe.sources.folders import Folder
from tests.helpers import Stop, assert_rows, get_executed_plan, stop_at_commit


def test_high_cardinality_codes_are_stable_across_loads(
    spark, tmp_path, many_partitions
):
    n_levels = 10 * MAX_LEVELS.default

    def make_load(start, stop):
        """Build a load where level n first appears at id n. Names are hashed so they do not sort in that order."""
        return spark.range(start, stop).selectExpr(
            "id", f"md5(string(id % {n_levels + 5})) AS shop"
        )

    CodeTable(Folder(spark, str(tmp_path))).extend(
        "first", make_load(0, n_levels), ["shop"], "id"
    )
    codes = CodeTable(Folder(spark, str(tmp_path)))
    codes.extend("second", make_load(n_levels, n_levels + 500), ["shop"], "id")
    encoded_df = codes.encode(
        make_load(0, 2 * n_levels), ["shop"], max_broadcast_bytes=10_000
    )
    mismatched_df = encoded_df.filter(f"NOT shop_code <=> id % {n_levels + 5}")
    assert "Broadcast" not in get_executed_plan(mismatched_df)
    assert (mismatched_df.count(), encoded_df.count(), codes.table.read().count()) == (
        0,
        2 * n_levels,
        n_levels + 5,
    )


def test_incremental_encoding_is_idempotent_across_failures_and_reruns(spark, tmp_path):
    loads = {
        "first": [
            (3, "b", 1.5, "x"),
            (1, "a ", math.nan, "y"),
            (2, None, 0.5, None),
            (4, "", 0.5, "x"),
        ],
        "empty": [],
        "second": [
            (0, "B", 1.5, "z"),
            (5, "b", None, "z"),
            (6, "tie 2", 9.0, "z"),
            (6, "tie 1", 9.0, "z"),
        ],
    }

    def encode_load(load_id):
        paths = {"data_dir": str(tmp_path / load_id), "output": str(tmp_path / "store")}
        return code_next_load(
            spark,
            load_id=load_id,
            table="t",
            columns=["a.kind", "rate"],
            order_by="id",
            **paths,
        )

    for load_id, rows in loads.items():
        rows = spark.createDataFrame(
            rows, "id long, `a.kind` string, rate double, level string"
        )
        rows.write.parquet(str(tmp_path / load_id / "t.parquet"))
        with stop_at_commit(1), pytest.raises(Stop):
            encode_load(load_id)
        encode_load(load_id)
    codes = [(1, 1), (0, -1), (-1, 0), (2, 0), (3, 1), (1, -1), (5, 2), (4, 2)]
    expected = [
        (key, kind, level, *pair)
        for (key, kind, _, level), pair in zip(loads["first"] + loads["second"], codes)
    ]
    assert_rows(encode_load("first").drop("rate"), expected)
