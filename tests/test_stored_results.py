import random
import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from riskframe.plans.deliveries import OpenApplicationsTable
from riskframe.session import get_shared_folder
from riskframe.sources.folders import Folder, publish, get_published_folder
from riskframe.sources.tables import read_table
from tests.helpers import Stop, collect_by_key


def test_publish_replaces_results_only_on_success(spark, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError, match="No complete version"):
        get_published_folder(spark, output_dir)
    with publish(spark, output_dir) as run:
        run.write_table("rows", spark.range(1))
    with pytest.raises(Stop), publish(spark, output_dir) as run:
        run.write_table("rows", spark.range(2))
        raise Stop
    assert get_published_folder(spark, output_dir).read_table("rows").count() == 1
    with publish(spark, output_dir) as run:
        run.write_table("rows", spark.range(3))
        run.write_json("note.json", {"é": [1.5, None]})
    assert get_published_folder(spark, output_dir).read_table("rows").count() == 3
    assert get_published_folder(spark, output_dir).read_json("note.json") == {
        "é": [1.5, None]
    }


def make_fake_session(master, **settings):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context), checkpoint_dirs


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    cluster_session, checkpoint_dirs = make_fake_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_shared_folder(cluster_session)] == checkpoint_dirs == ["hdfs:///shared"]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn")[0])
    local_session, checkpoint_dirs = make_fake_session("local[2]")
    assert [get_shared_folder(local_session)] == checkpoint_dirs


def list_session_checkpoints(spark):
    """Return only this session's RDD checkpoint paths. Other sessions may write to the same shared folder."""
    get_shared_folder(spark)
    return set(
        Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob("rdd-*")
    )


def test_delivery_upsert_preserves_unrelated_columns_and_newer_records(
    spark, tiny_data, tmp_path
):
    applications = read_table(spark, tiny_data, "application_test")
    before = applications.filter(
        "region_rating IS NOT NULL AND code_gender IS NOT NULL"
    ).first()
    store = OpenApplicationsTable(Folder(spark, str(tmp_path)))
    store.start_from(applications)
    for file_name, credit in [("b.csv", 2), ("a.csv", 1)]:
        lines = [
            (file_name, 1, "SK_ID_CURR,AMT_CREDIT"),
            (file_name, 2, f"{before.sk_id_curr},{credit}"),
        ]
        store.apply(
            file_name,
            spark.createDataFrame(
                lines, "file_name string, line_no bigint, line_text string"
            ),
        )
    after = collect_by_key(store.table.read(), "sk_id_curr")[before.sk_id_curr]
    assert (after.amt_credit, after.code_gender, after.region_rating) == (
        2,
        None,
        before.region_rating,
    )
