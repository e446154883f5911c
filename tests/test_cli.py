import pytest

from riskframe import cli
from riskframe.operators.encode import TooManyLevelsError
from riskframe.session import configure_shuffle_partitions
from riskframe.sources.folders import get_published_folder


def test_cli_writes_result_when_job_has_no_output_of_its_own(
    spark, tiny_data, tmp_path, capsys
):
    cli.main(
        [
            "profit_score",
            tiny_data,
            "--set=score=ext_risk_3",
            "--set=cost_lost=-3",
            "--output",
            str(tmp_path),
        ]
    )
    row = get_published_folder(spark, tmp_path).read_table("result").first()
    assert row.gain == row.tn - 3 * row.fn
    assert "share_of_best" in capsys.readouterr().out


def test_job_writes_to_output_path(spark, tiny_data, tmp_path):
    cli.main(
        [
            "train_test_split",
            tiny_data,
            "--output",
            str(tmp_path),
            "--show",
            "0",
            "--set",
            "test_size=7",
        ]
    )
    assert (
        get_published_folder(spark, tmp_path).read_table("sets/split=test").count() == 7
    )


@pytest.mark.parametrize(
    "arguments", ["no_such_job in", "roc_auc in --set colour=red", "roc_auc in --set x"]
)
def test_invalid_arguments_exit_before_spark_starts(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments.split())


def test_max_levels_option_is_applied_to_job(spark, tiny_data, settings):
    settings({"spark.riskframe.maxLevels": "10000"})
    with pytest.raises(TooManyLevelsError, match="More than 3 category levels"):
        cli.main(["pos_cash_features", tiny_data, "--max-levels", "3"])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark):
    session = spark.newSession()
    configure_shuffle_partitions(session, 2**40)
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
    session.conf.unset("spark.sql.shuffle.partitions")
    configure_shuffle_partitions(session, 2**40)
    assert session.conf.get("spark.sql.shuffle.partitions") == "32768"
