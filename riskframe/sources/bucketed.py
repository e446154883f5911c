"""Tables bucketed identically on one key, so that aggregations and joins on that key need no shuffle.

A single task reads each bucket, so rows with a key that is skewed in any table are stored separately, unbucketed, for
all tables. Each key therefore belongs to exactly one of two table sets, and per-key plans run on each independently.

    <folder>/buckets.json
    <folder>/<table>/bucketed/part-....parquet
    <folder>/<table>/heavy/part-....parquet
"""

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass
from itertools import chain
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql import ident
from riskframe.operators.skew import heavy_keys, is_among
from riskframe.session import (
    ConfigurableLimit,
    parallel_map,
    get_shuffle_partitions,
    source_bytes,
)
from riskframe.sources.folders import Folder

_LAYOUT_FILE = "buckets.json"
_UNKNOWN_SIZE = 2**63 - 1
_SPARK_MAX_BUCKETS = 100_000
# A task holds the aggregates for a whole bucket, which in memory are tens of times the size of the compressed input.
INPUT_BYTES_PER_BUCKET = ConfigurableLimit(
    "spark.riskframe.inputBytesPerBucket", 8 * 2**20
)


@dataclass(frozen=True)
class BucketLayout:
    """Bucketing metadata for a set of tables.

    Spark only reads bucket specs from its catalog, so each table is registered as `catalog_prefix` plus its name.
    """

    key: str
    n_buckets: int
    tables: list[str]
    n_heavy_keys: int
    catalog_prefix: str

    @classmethod
    def write(
        cls,
        folder: Folder,
        tables: Mapping[str, DataFrame],
        key: str,
        n_buckets: int | None = None,
    ) -> Self:
        """Write `tables` with one sorted file per bucket. By default the bucket count scales with the input size."""
        spark = folder.spark
        n_buckets = n_buckets or _compute_num_buckets(spark, tables.values())
        skewed_keys = set(
            chain(
                *parallel_map(
                    spark, lambda df: heavy_keys(df, key, n_buckets), tables.values()
                )
            )
        )
        layout = cls(
            key,
            n_buckets,
            list(tables),
            len(skewed_keys),
            f"riskframe_{uuid.uuid4().hex}_",
        )

        def write_table(name: str) -> None:
            folder.write_table(
                f"{name}/heavy", tables[name].filter(is_among(key, skewed_keys))
            )
            non_skewed_df = (
                tables[name]
                .filter(f"NOT {is_among(key, skewed_keys)}")
                .repartition(n_buckets, ident(key))
            )
            writer = (
                non_skewed_df.write.bucketBy(n_buckets, key)
                .sortBy(key)
                .option("path", _bucketed_table_uri(folder, name))
            )
            writer.saveAsTable(layout.catalog_prefix + name, format="parquet")

        parallel_map(spark, write_table, tables)
        folder.write_json(_LAYOUT_FILE, asdict(layout))
        return layout

    @classmethod
    def load(cls, folder: Folder) -> Self:
        return cls(**folder.read_json(_LAYOUT_FILE))

    def read(self, folder: Folder) -> dict[str, dict[str, DataFrame]]:
        """Return the `bucketed` table set, plus the `heavy` set if any key is skewed. Works from any session."""
        skewed_tables = {
            name: folder.read_table(f"{name}/heavy") for name in self.tables
        }
        quoted_key, bucketed_tables = ident(self.key), {}
        for name in self.tables:
            folder.spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {self.catalog_prefix}{name} ({skewed_tables[name].schema.toDDL()}) USING parquet
                    CLUSTERED BY ({quoted_key}) SORTED BY ({quoted_key}) INTO {self.n_buckets} BUCKETS LOCATION :location""",
                {"location": _bucketed_table_uri(folder, name)},
            )
            bucketed_tables[name] = folder.spark.table(self.catalog_prefix + name)
        return (
            {"bucketed": bucketed_tables, "heavy": skewed_tables}
            if self.n_heavy_keys
            else {"bucketed": bucketed_tables}
        )


def _compute_num_buckets(spark: SparkSession, tables: Iterable[DataFrame]) -> int:
    """Allocate one bucket per shuffle partition or per `INPUT_BYTES_PER_BUCKET` of known input, whichever is more."""
    n_bytes = sum(size for size in map(source_bytes, tables) if size < _UNKNOWN_SIZE)
    return min(
        max(get_shuffle_partitions(spark), n_bytes // INPUT_BYTES_PER_BUCKET.of(spark)),
        _SPARK_MAX_BUCKETS,
    )


def _bucketed_table_uri(folder: Folder, name: str) -> str:
    return folder.child(f"{name}/bucketed").uri()
