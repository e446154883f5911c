"""Scan only a prefix of an input, so that the cost of a trial run is independent of the input size."""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql import literal
from riskframe.session import checkpoint
from riskframe.sources.folders import Folder

Scan = Callable[[Sequence[str]], DataFrame]

# A deliberately low estimate: few tables have smaller rows, so the first attempt rarely reads too much.
_BYTES_PER_ROW = 16
_GROWTH_FACTOR = 4


class ScanPrefix(NamedTuple):
    rows: DataFrame
    is_everything: bool


def list_sorted_input_files(df: DataFrame) -> list[str]:
    """Return the input files of `df`, sorted by `_metadata.file_path`."""
    return [unquote(file) for file in sorted(df.inputFiles())]


def iter_scan_prefixes(
    spark: SparkSession, scan: Scan, files: Sequence[str], n_rows: int
) -> Iterator[ScanPrefix]:
    """Yield growing prefixes of `files`, for a caller that needs about `n_rows` rows and stops once it has them.

    Each prefix covers zero or more whole files plus the leading splits of the next. Prefixes grow exponentially, so
    the total I/O across attempts is a small multiple of the last attempt's, and later splits are never opened.
    """
    if n_rows < 0:
        raise ValueError(f"The number of rows cannot be {n_rows}.")
    target_bytes = max(n_rows, 1) * _BYTES_PER_ROW
    file_index = 0
    preceding_bytes = 0
    prev_end = None
    while file_index < len(files):
        file_size = Folder(spark, files[file_index]).size()
        if preceding_bytes + file_size < target_bytes:
            file_index = file_index + 1
            preceding_bytes = preceding_bytes + file_size
            continue
        head_df, fraction = _take_leading_splits(
            scan([files[file_index]]), (target_bytes - preceding_bytes) / file_size
        )
        if file_index + fraction == len(files):
            break
        if file_index + fraction != prev_end:
            prev_end = file_index + fraction
            parts = [scan(files[:file_index]), head_df] if file_index else [head_df]
            yield ScanPrefix(reduce(DataFrame.union, parts), is_everything=False)
        target_bytes *= _GROWTH_FACTOR
    yield ScanPrefix(scan(files), is_everything=True)


def _take_leading_splits(
    file_df: DataFrame, fraction: float
) -> tuple[DataFrame, float]:
    """Return at least the first `fraction` of a single-file scan's splits, along with the actual fraction taken.

    The DataFrame API cannot prune splits: a filter on `_metadata.file_block_start` is evaluated row by row.
    """
    spark = file_df.sparkSession
    rdd = file_df._jdf.rdd()
    n_splits = rdd.getNumPartitions()
    n_leading = math.ceil(fraction * n_splits)
    partition_filter = spark._jvm.PythonUtils.toSeq(list(range(n_leading))).toSet()
    pruned_rdd = getattr(spark._jvm, "org.apache.spark.rdd.PartitionPruningRDD").create(
        rdd, partition_filter
    )
    return (
        DataFrame(
            spark._jsparkSession.createDataFrame(pruned_rdd, file_df._jdf.schema()),
            spark,
        ),
        n_leading / n_splits,
    )


def read_parquet_head(spark: SparkSession, path: str, n_rows: int) -> DataFrame:
    """Read the first `n_rows` rows of a Parquet file, or of a directory of Parquet files in file name order."""
    table_df = spark.read.parquet(path)
    options = {"basePath": path} if Folder(spark, path).glob("*") else {}

    def scan(files: Sequence[str]) -> DataFrame:
        df = spark.read.schema(table_df.schema).options(**options).parquet(*files)
        indexed_df = df.selectExpr(
            "*", "_metadata.file_path AS _file", "_metadata.row_index AS _place"
        )
        return indexed_df.filter(f"_place < {int(n_rows)}")

    for prefix_df, _ in iter_scan_prefixes(
        spark, scan, list_sorted_input_files(table_df), n_rows
    ):
        prefix_df = checkpoint(prefix_df)
        n_remaining = n_rows
        for file, n_file_rows in sorted(prefix_df.groupBy("_file").count().collect()):
            if n_file_rows >= n_remaining:
                head_filter = f"_file < {literal(file)} OR _file = {literal(file)} AND _place < {n_remaining}"
                return prefix_df.filter(head_filter).drop("_file", "_place")
            n_remaining -= n_file_rows
        if not n_remaining:
            break
    return prefix_df.drop("_file", "_place")
