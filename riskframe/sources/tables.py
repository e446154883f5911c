"""Readers for input tables, each stored as `<name>.parquet`: either a single file or a directory of files."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.session import parallel_map
from riskframe.sources.splits import read_parquet_head

MAX_FILES_PER_BATCH = 1000


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, num_rows: int | None = None
) -> DataFrame:
    """Read a full table or, for a trial run, its first `num_rows` rows in file order."""
    path = table_path(data_dir, name)
    return (
        spark.read.parquet(path)
        if num_rows is None
        else read_parquet_head(spark, path, num_rows)
    )


def read_tables(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    num_rows: int | None = None,
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by name, listing their files in parallel."""
    return dict(
        zip(
            names,
            parallel_map(
                spark, lambda name: read_table(spark, data_dir, name, num_rows), names
            ),
        )
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream, including files that arrive later."""
    # The file source requires a directory or a glob. This glob matches only the table, even if it is a single file.
    pattern = table_path(data_dir, name).removesuffix(".parquet") + ".{parquet}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(pattern)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from fitted values, such as a model's nodes. Uses Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
