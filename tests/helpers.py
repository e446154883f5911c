"""Test helpers for order-insensitive result comparison with float tolerance, and for simulating mid-job failures."""

import math
import shutil
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb

from riskframe.sources.folders import Folder


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(df, expected):
    """Assert that `df` has exactly the expected rows, in any order. NaN never compares equal, so a leaked NaN fails."""
    actual = sorted((tuple(row) for row in df.collect()), key=_sort_key)
    expected = sorted((tuple(row) for row in expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        diffs = {
            name: (a, b)
            for name, a, b in zip(df.columns, row, expected_row, strict=True)
            if not _values_match(a, b)
        }
        assert not diffs, f"(actual, expected) in row {row[:4]}: {diffs}"


def collect_by_key(df, *keys):
    """Collect the rows into a dict indexed by the key columns, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def copy_tables(source_dir, target_dir, names):
    """Copy the named tables into a new writable directory, even if the source is read-only."""
    for name in names:
        table_path = Path(source_dir, f"{name}.parquet")
        for file in table_path.iterdir() if table_path.is_dir() else [table_path]:
            target_file = Path(target_dir, file.relative_to(source_dir))
            target_file.parent.mkdir(parents=True, exist_ok=True)
            shutil.copyfile(file, target_file)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def assert_matches_sql(df, sql, data_dir):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_rows(df, expected.fetchall())


def get_executed_plan(df):
    """Execute `df` and return its final physical plan, including changes made by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_bytes_read(spark):
    """Return the total number of bytes this local session has read from files."""
    statistics = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileSystem"
    ).getAllStatistics()
    return sum(fs_stats.getBytesRead() for fs_stats in statistics)


class Stop(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_at_commit(commits_allowed, after=False):
    """Raise `Stop` once a version is fully written, just before (or `after`) its commit marker is created."""
    original_touch = Folder.touch
    commit_counter = count()

    def touch_or_raise(folder, name):
        if name.startswith("_COMPLETE") and next(commit_counter) == commits_allowed:
            if after:
                original_touch(folder, name)
            raise Stop
        return original_touch(folder, name)

    with patch.object(Folder, "touch", touch_or_raise):
        yield
