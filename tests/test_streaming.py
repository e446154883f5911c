"""Tests that streaming jobs match a full batch computation when input arrives incrementally across restarts."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from riskframe.jobs import streams, streams_sql
from tests.awkward_tables import ALL_TABLES
from tests.helpers import assert_matches_sql, copy_tables, stop_at_commit

STATEFUL_STREAMS = {
    streams.stream_installment_features: (
        "installments_payments",
        streams_sql.PAYMENT_FEATURES,
    ),
    streams.stream_pos_status_shares: ("pos_cash_balance", streams_sql.STATUS_SHARES),
    streams.stream_latest_score: ("scoring_requests", streams_sql.LATEST_SCORES),
    streams.stream_request_health: (
        "scoring_requests",
        streams_sql.HOURLY_REQUEST_COUNTS,
    ),
    streams.stream_requests_with_history: (
        "scoring_requests",
        streams_sql.REQUESTS_WITH_HISTORY,
    ),
}


class FileArrivalSimulator:
    """Copy the input tables, withholding one table's files so they can be added one at a time."""

    def __init__(self, source_dir, table, base_dir):
        self.path = str(base_dir / "input")
        self.output = str(base_dir / "output")
        copy_tables(source_dir, self.path, set(ALL_TABLES) - {table})
        self._table = base_dir / "input" / f"{table}.parquet"
        self._table.mkdir()
        self._waiting = sorted(Path(source_dir, f"{table}.parquet").iterdir())

    def receive(self):
        shutil.copy(self._waiting.pop(), self._table)


@pytest.mark.parametrize("job", STATEFUL_STREAMS, ids=lambda job: job.__name__)
def test_processes_records_exactly_once_across_restarts(
    spark, awkward_data, tmp_path, job
):
    table, sql = STATEFUL_STREAMS[job]
    simulator = FileArrivalSimulator(awkward_data, table, tmp_path)
    assert job(spark, simulator.path, simulator.output).count() == 0
    simulator.receive()
    job(spark, simulator.path, simulator.output)
    simulator.receive()
    for after_commit in (False, True):
        with stop_at_commit(0, after_commit), pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            job(spark, simulator.path, simulator.output)
    simulator.receive()
    job(spark, simulator.path, simulator.output)
    assert_matches_sql(job(spark, simulator.path, simulator.output), sql, awkward_data)


def test_stream_scoring_is_idempotent_on_batch_replay(spark, awkward_data, tmp_path):
    simulator = FileArrivalSimulator(awkward_data, "scoring_requests", tmp_path)
    assert (
        streams.score_requests_stream(spark, simulator.path, simulator.output).count()
        == 0
    )
    for batch_id in range(3):
        simulator.receive()
        responses_df = streams.score_requests_stream(
            spark, simulator.path, simulator.output
        )
        # Delete the commit log entry to simulate a failure right after the batch was written.
        for file_name in (str(batch_id), f".{batch_id}.crc"):
            Path(simulator.output, "checkpoint", "commits", file_name).unlink()
    assert_matches_sql(responses_df, streams_sql.RESPONSES_PER_REQUEST, awkward_data)
