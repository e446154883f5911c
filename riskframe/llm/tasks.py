"""Utilities for running NumPy kernels on size-bounded batches inside Spark tasks."""

import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import riskframe
from riskframe.functions.sql import ident
from riskframe.operators.joins import join_lookup
from riskframe.session import configured, repartition_small_input

# A kernel's temporary arrays are tens of times larger than its input text.
SLICE_BYTES = 2**20

# Parquet options for rows of packed binary values. A reader may load an entire row group at once.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(4 * 2**20),
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Pickle kernels by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(riskframe)


class _PickleByValue:
    """Wrapper that serialises a value and its code with cloudpickle, since broadcasts use plain pickle."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a size-bounded model. Each Python worker loads it once and reuses it and its caches across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files after each action instead of at garbage collection."""
    return configured(spark, _SHUFFLE_CLEANUP_CONF, "true")


def text_or_empty(col_name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing NULL with the empty string."""
    return coalesce(make_valid_utf8(col(ident(col_name)).cast("string")), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once however often it is referenced, even inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over contiguous slices of whole texts. A slice may exceed `max_bytes` by less than its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def with_arrow_columns(
    df: DataFrame,
    kernel: Callable[..., Sequence],
    inputs: Sequence[Column],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Compute the columns in `schema` with `kernel` and add them to `df`, replacing any with the same names.

    `kernel` takes one Arrow array per input, the first being text, and returns one array or list per new column.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))
    broadcast_kernel = share(df.sparkSession, kernel)

    @arrow_udf(result_type)
    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_text_slices(batch.field(0), slice_bytes):
                results = broadcast_kernel.value(*batch[row_slice].flatten())
                columns = [
                    pa.array(result, field.type)
                    for result, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    result_col = f"_result_{uuid.uuid4().hex}"
    # Marked non-deterministic only to stop Spark from re-evaluating the kernel for a filter on its result.
    result_df = repartition_small_input(df).withColumn(
        result_col, run_kernel.asNondeterministic()(input_struct)
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def distribute_probes(
    entries: DataFrame, probes: DataFrame, load: Column, max_load: int
) -> DataFrame:
    """Union the `entries` of a sharded index with its `probes`, salted so that each (`shard`, `copy`) fits in a task.

    Both inputs have `shard` and `id`, and `is_probe` flags the probe rows. A shard whose total probe `load` exceeds
    `max_load` is replicated, and its probes are hash-partitioned over the replicas. Shards without probes are dropped.
    """
    replica_counts = probes.groupBy("shard").agg(
        ceil(F.sum(load) / max_load).alias("n_copies")
    )
    entries, probes = (
        join_lookup(df, replica_counts, ["shard"], "inner") for df in (entries, probes)
    )
    entries = entries.withColumn(
        "copy", explode(sequence(lit(0).cast("long"), col("n_copies") - 1))
    )
    probes = probes.withColumns(
        {"copy": pmod(xxhash64("id"), "n_copies"), "is_probe": lit(True)}
    )
    return (
        entries.withColumn("is_probe", lit(False))
        .unionByName(probes, allowMissingColumns=True)
        .drop("n_copies")
    )
