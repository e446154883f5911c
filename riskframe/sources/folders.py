"""Versioned output folders on any file system that Spark supports.

Nothing is overwritten or deleted. Each run writes a new numbered version and commits it with a completion marker:

    <output>/v000001/features/part-....parquet
    <output>/v000001/_COMPLETE

Readers use the latest committed version, so a rerun replaces all of a job's tables atomically, and a run that fails
partway leaves the previous version current.
"""

import json
import logging
import shutil
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass
from itertools import accumulate
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from riskframe.session import configured, parallel_map, resolve_output_path

log = logging.getLogger(__name__)

_CLAIMED = "_CLAIMED"
_COMPLETE = "_COMPLETE"
_COPY_BUFFER_BYTES = 2**20

# Hundreds of column dictionaries do not fit in the CPU cache. Plain encoding with zstd is as compact and writes faster.
_WIDE_TABLE_COLUMNS = 125
_WIDE_TABLE_OPTIONS = {"parquet.enable.dictionary": "false", "compression": "zstd"}

# A task sorts its rows by partition unless the concurrent writer limit exceeds the number of partitions.
_MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class Folder:
    """A folder of Parquet tables and small JSON documents."""

    spark: SparkSession
    path: str

    def locate(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, self.locate(name))

    def write_table(
        self, name: str, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Write a table and read it back, so that downstream steps do not recompute it."""
        build_table_writer(df).options(**options or {}).parquet(self.locate(name))
        return self.spark.read.schema(df.schema).parquet(self.locate(name))

    def write_partitioned(
        self, name: str, df: DataFrame, partition_column: str, values: Sequence[str]
    ) -> DataFrame:
        """Like `write_table`, but partitioned by `partition_column` without a sort or shuffle.

        `values` must be a short list of partition values that need no path escaping. Empty partitions are written too,
        so that each can be read as a standalone table.
        """
        with configured(self.spark, _MAX_WRITERS_CONFIG_KEY, len(values) + 1):
            build_table_writer(df).partitionBy(partition_column).parquet(
                self.locate(name)
            )
        for partition_path in (
            f"{name}/{partition_column}={value}" for value in values
        ):
            if not self.glob(partition_path):
                self.write_table(partition_path, df.drop(partition_column).limit(0))
        return self.spark.read.schema(df.schema).parquet(self.locate(name))

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently with `write_table`."""
        return dict(
            zip(
                tables,
                parallel_map(
                    self.spark,
                    lambda name: self.write_table(name, tables[name]),
                    tables,
                ),
            )
        )

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.locate(name))

    def write_json(self, name: str, document: Any) -> None:
        fs, path = self._resolve(name)
        with closing(fs.create(path, False)) as stream:
            stream.write(json.dumps(document, ensure_ascii=False, indent=1).encode())

    def read_json(self, name: str) -> Any:
        fs, path = self._resolve(name)
        with closing(fs.open(path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_joined(self, name: str, files: Sequence[str]) -> None:
        """Concatenate `files` into one file, copying raw bytes through a small buffer.

        On a mounted file system, one task per file copies it to its offset. Other file systems require a single stream.
        """
        copy_bytes = getattr(self.spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        target_fs, target_path = self._resolve(name)
        sources = [_resolve(self.spark, file) for file in files]
        if all(
            fs.getUri().getScheme() == "file"
            for fs, _ in [(target_fs, target_path), *sources]
        ):
            target_fs.mkdirs(target_path.getParent())
            part_files = [
                (_get_mounted_path(fs, path), fs.getFileStatus(path).getLen())
                for fs, path in sources
            ]
            _concat_files_on_executors(
                self.spark, part_files, _get_mounted_path(target_fs, target_path)
            )
            return
        with closing(target_fs.create(target_path, False)) as output_stream:
            for source_fs, source_path in sources:
                with closing(source_fs.open(source_path)) as input_stream:
                    copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES)

    def touch(self, name: str) -> bool:
        """Create an empty file. Return False if it already exists."""
        fs, path = self._resolve(name)
        return fs.createNewFile(path)

    def glob(self, pattern: str) -> list[list[str]]:
        """Return the matching paths, each as a list of components relative to this folder."""
        fs, path = self._resolve(pattern)
        depth = pattern.count("/") + 1
        return [
            status.getPath().toString().split("/")[-depth:]
            for status in fs.globStatus(path) or []
        ]

    def uri(self) -> str:
        """Return the fully qualified URI. The catalog would resolve a relative path against its warehouse directory."""
        fs, path = _resolve(self.spark, self.path)
        return fs.makeQualified(path).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder, or 0 if it does not exist."""
        fs, path = _resolve(self.spark, self.path)
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def _resolve(self, name: str):
        return _resolve(self.spark, self.locate(name))


def build_table_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with Parquet options tuned for the number of columns in `df`."""
    return (
        df.write.options(**_WIDE_TABLE_OPTIONS)
        if len(df.columns) > _WIDE_TABLE_COLUMNS
        else df.write
    )


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_mounted_path(fs, path) -> str:
    return fs.makeQualified(path).toUri().getPath()


def _concat_files_on_executors(
    spark: SparkSession, part_files: Sequence[tuple[str, int]], target_path: str
) -> None:
    """Concatenate `part_files`, given as (path, size) pairs. Tasks write at fixed offsets, so retries are idempotent."""
    *offsets, n_bytes = accumulate((size for _, size in part_files), initial=0)
    with open(target_path, "xb") as target_file:
        target_file.truncate(n_bytes)

    def copy_part(part_with_offset: tuple[tuple[str, int], int]) -> None:
        (source_path, _), offset = part_with_offset
        with open(source_path, "rb") as input_stream, open(
            target_path, "r+b"
        ) as output_stream:
            output_stream.seek(offset)
            shutil.copyfileobj(input_stream, output_stream, _COPY_BUFFER_BYTES)

    spark.sparkContext.parallelize(
        zip(part_files, offsets), max(len(part_files), 1)
    ).foreach(copy_part)


class VersionHistory:
    """A location's committed versions, oldest first: those found at construction plus those added by this instance."""

    def __init__(self, root: Folder):
        self.root = root
        markers = sorted(
            root.glob(f"v[0-9]*/{_COMPLETE}*"), key=lambda parts: int(parts[0][1:])
        )
        self.folders = [root.child(version) for version, _ in markers]
        self.by_label = {
            unquote(marker.partition(".")[2]): root.child(version)
            for version, marker in markers
        }

    @staticmethod
    def number_of(version: Folder) -> int:
        return int(version.path.rpartition("/v")[2])

    def numbered(self, version_number: int) -> Folder:
        return self.root.child(f"v{version_number:06d}")

    def has(self, label: str) -> bool:
        return label in self.by_label

    def latest(self) -> Folder:
        if not self.folders:
            raise FileNotFoundError(f"No complete version in {self.root.path}.")
        return self.folders[-1]

    @contextmanager
    def add(self, label: str = "") -> Iterator[Folder]:
        """Yield a new version folder and commit it only if the block exits without an error."""
        version_number = self.number_of(self.folders[-1]) + 1 if self.folders else 1
        while not (folder := self.numbered(version_number)).touch(_CLAIMED):
            version_number += 1
        yield folder
        folder.touch(f"{_COMPLETE}.{quote(label, safe='')}" if label else _COMPLETE)
        self.folders.append(folder)
        self.by_label[label] = folder
        log.info("Completed %s", folder.path)


def resolve_output_folder(spark: SparkSession, output_path: str | None) -> Folder:
    """Return the folder at `output_path`, defaulting to a new folder under the session's shared folder."""
    return Folder(spark, str(resolve_output_path(spark, output_path)))


def publish(
    spark: SparkSession, output_path: str | None
) -> AbstractContextManager[Folder]:
    """Return a context manager that yields the output folder for a job run and commits it on success."""
    return VersionHistory(resolve_output_folder(spark, output_path)).add()


def get_published_folder(spark: SparkSession, output_path: str) -> Folder:
    """Return the folder of the last successful run that wrote to `output_path`."""
    return VersionHistory(Folder(spark, str(output_path))).latest()
