"""Helpers for Spark session setup, shared storage and running independent actions concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"
MAX_PARALLEL_ACTIONS = 12

_SHUFFLE_PARTITIONS_CONFIG_KEY = "spark.sql.shuffle.partitions"
# In memory, the feature table is about ten times the size of its compressed source tables.
_INPUT_BYTES_PER_PARTITION = 32 * 2**20
_MAX_SHUFFLE_PARTITIONS = 200_000
_SMALL_INPUT_BYTES_PER_CORE = 8 * 2**20

Item = TypeVar("Item")
Result = TypeVar("Result")


class ConfigurableLimit(NamedTuple):
    """A size limit above which a job fails rather than risk running out of memory. Overridable via Spark config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, None) or self.default)


# Category levels become columns, and the model is shipped to every task.
MAX_LEVELS = ConfigurableLimit("spark.riskframe.maxLevels", 10_000)
MAX_MODEL_ROWS = ConfigurableLimit("spark.riskframe.maxModelRows", 1_000_000)
# During training, Spark ML holds the nodes of all trees on one machine.
MAX_GROWING_NODES = ConfigurableLimit("spark.riskframe.maxGrowingNodes", 3_000_000)


def build_session(
    master: str | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this library's defaults. If `master` is omitted, spark-submit supplies it."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        # The feature table alone generates more classes than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName("riskframe").config(
        map=defaults | dict(config_overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the number of shuffle partitions with the input size, unless it is already configured.

    Overestimating is cheap because adaptive query execution coalesces small partitions.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS_CONFIG_KEY, None) is None:
        n_partitions = min(
            input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_SHUFFLE_PARTITIONS
        )
        spark.conf.set(
            _SHUFFLE_PARTITIONS_CONFIG_KEY,
            max(n_partitions, spark.sparkContext.defaultParallelism),
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, falling back to the default parallelism."""
    return int(
        spark.conf.get(_SHUFFLE_PARTITIONS_CONFIG_KEY, None)
        or spark.sparkContext.defaultParallelism
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="riskframe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_path(spark: SparkSession, output_path: str | None) -> str:
    """Return `output_path`, defaulting to a unique path in the shared folder."""
    return (
        output_path
        or f"{get_shared_folder(spark).rstrip('/')}/riskframe-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` within a `with` block. No files are left behind, and lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def configured(spark: SparkSession, setting: str, value: str | int) -> Iterator[None]:
    """Override a session setting within a `with` block and restore it on exit."""
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads from a splittable file."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the sources of `df`. Spark reports a very large value for a source of unknown size."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a few small files across all cores. The shuffle only pays off before expensive per-row work.

    Input larger than 8 MB per core, or that already has a split for every core, is returned unchanged.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(df.inputFiles()) < n_cores:
        return df
    is_small = source_bytes(df) < n_cores * min(
        _SMALL_INPUT_BYTES_PER_CORE, get_max_split_bytes(spark) // 2
    )
    return df.repartition(n_cores) if is_small else df


def parallel_map(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_PARALLEL_ACTIONS,
) -> list[Result]:
    """Apply `action` to `items` concurrently so their Spark jobs share the cluster. Return results in input order."""

    def submit(pool: ThreadPoolExecutor, item: Item):
        # Wrap per item: each thread needs its own copy of the caller's job group and local properties.
        return pool.submit(inheritable_thread_target(spark)(action), item)

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [submit(pool, item) for item in items]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently and return their results in order."""
    return parallel_map(spark, lambda action: action(), actions)
