"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

Cells are concatenated and split into equal-sized shards, so a large cell spans several shards. Each query is routed
only to the shards of the cells it probes. The number of cells to probe depends on the data, so it is calibrated: a
sample of rows is searched by brute force, and the probe count is set to reach the target recall on that sample.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    collect_list,
    isnotnull,
    lit,
    xxhash64,
)

from riskframe.functions.sql import ident
from riskframe.llm.arrays import from_lists, lengths_to_offsets, concat_ranges
from riskframe.llm.multi_index import Quantiser, Reranker
from riskframe.llm.sampling import bounded_sample
from riskframe.llm.tasks import share, distribute_probes
from riskframe.operators.ordered import top_n_per_group
from riskframe.session import checkpoint, get_shuffle_partitions
from riskframe.sources.tables import create_small_dataframe

MAX_VECTOR_LENGTHS = 64

_RESULT_SCHEMA = "query_id long, id long, cell long, score double"


@dataclass(frozen=True)
class IndexSettings:
    """All rows are indexed; centroid fitting samples `max_fit_rows` and probe calibration `max_calibration_rows`.

    With `exact`, the index has a single cell, so every query is compared with every row, shard by shard.
    """

    target_recall: float = 0.98
    rows_per_cell: int = 32
    max_centroids: int = 1024
    max_fit_rows: int = 32_768
    max_calibration_rows: int = 256
    rows_per_shard: int = 4096
    exact: bool = False


@dataclass(frozen=True)
class _IndexLayout:
    """Mapping from non-empty cells to the shards that store their rows."""

    quantiser: Quantiser
    offsets: np.ndarray
    rows_per_shard: int

    def shards(self, cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        starts = self.offsets[cells]
        return (
            starts + hashes % (self.offsets[cells + 1] - starts)
        ) // self.rows_per_shard

    def traverse(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (cell, size) for each non-empty cell, nearest first."""
        offsets = memoryview(self.offsets)
        return (
            (cell, size)
            for cell in self.quantiser.traverse(query)
            if (size := offsets[cell + 1] - offsets[cell])
        )

    def visits(
        self, query: np.ndarray, n_cells: int, min_rows: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Return the cells to probe, grouped by shard: the nearest `n_cells`, or more if needed to cover `min_rows`."""
        cells = []
        for cell, size in self.traverse(query):
            cells.append(cell)
            min_rows -= size
            if len(cells) >= n_cells and min_rows <= 0:
                break
        cells = np.sort(cells)
        first_shards = self.offsets[cells] // self.rows_per_shard
        last_shards = (self.offsets[cells + 1] - 1) // self.rows_per_shard
        shards, starts = np.unique(
            concat_ranges(first_shards, last_shards - first_shards + 1),
            return_index=True,
        )
        return zip(
            shards.tolist(),
            np.split(np.repeat(cells, last_shards - first_shards + 1), starts[1:]),
        )


def nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: IndexSettings = IndexSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours, as `query_id`, `rank`, integer id and cosine `score`.

    The row with the query's own id is excluded; if at most `k` rows remain, all are returned. Ties go to the smaller
    id. Corpus rows and queries are dropped if their id is NULL, or if their vector is NULL, all zeros, or has a NULL or
    non-finite component. Cosine similarity requires equal dimensions, so a separate index is built per vector length;
    querying more than `MAX_VECTOR_LENGTHS` lengths raises an error. Ids are deduplicated, keeping the minimum vector.
    Other columns are ignored, and empty input returns no rows.
    """
    corpus, queries = (
        checkpoint(_select_valid_vectors(df, id_col, vector_col))
        for df in (corpus, queries)
    )
    length = F.size("vector").alias("length")
    length_counts = (
        corpus.groupBy(length).count().join(queries.select(length).distinct(), "length")
    )
    if (
        len(lengths := length_counts.limit(MAX_VECTOR_LENGTHS + 1).collect())
        > MAX_VECTOR_LENGTHS
    ):
        raise ValueError(
            f"Column {vector_col} holds vectors of more than {MAX_VECTOR_LENGTHS} different lengths."
        )
    hits = create_small_dataframe(corpus.sparkSession, [], _RESULT_SCHEMA)
    for dim, n_rows in lengths:
        dim_corpus, dim_queries = (
            df.filter(F.size("vector") == dim) for df in (corpus, queries)
        )
        entries, layout = _build_index(dim_corpus, n_rows, settings)
        hits = hits.union(
            _search(
                entries,
                dim_queries,
                layout,
                _calibrate_n_probes(entries, layout, k, settings),
                k,
            )
        )
    return _top_k(hits, k).select("query_id", "rank", col("id").alias(id_col), "score")


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        col(ident(id_col)).cast("long").alias("id"),
        col(ident(vector_col)).alias("vector"),
    )
    # NaN sorts above infinity, and `array_contains` returns NULL if there is no match and the array contains a NULL.
    min_value = array_min("vector").cast("double")
    max_value = array_max("vector").cast("double")
    is_valid = (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value != 0) | (max_value != 0))
        & ~array_contains("vector", math.inf)
    )
    return (
        df.filter(isnotnull("id") & is_valid)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _build_index(
    corpus: DataFrame, n_rows: int, settings: IndexSettings
) -> tuple[DataFrame, _IndexLayout]:
    sample = bounded_sample(
        corpus, ["id"], settings.max_fit_rows, 8 * F.size("vector")
    ).toArrow()
    n_centroids = min(
        math.isqrt(n_rows // settings.rows_per_cell) + 1, settings.max_centroids
    )
    quantiser = Quantiser.fit(_to_matrix(sample), 1 if settings.exact else n_centroids)

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column("cell", pa.array(quantiser.cells(_to_matrix(batch))))
            for batch in batches
        )

    entries = checkpoint(
        corpus.mapInArrow(quantise, _extend_schema(corpus, "cell long"))
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(quantiser.n_cells, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return entries, _IndexLayout(
        quantiser, lengths_to_offsets(cell_sizes), settings.rows_per_shard
    )


def _calibrate_n_probes(
    entries: DataFrame, layout: _IndexLayout, k: int, settings: IndexSettings
) -> int:
    """Return the number of cells to probe to reach `target_recall` on a sample's true neighbours."""
    # Hash the id twice to draw a different sample from the one used to fit the centroids.
    sample = bounded_sample(
        entries, ["id", "id"], settings.max_calibration_rows, 8 * F.size("vector")
    ).toArrow()
    vectors_by_id = dict(zip(sample["id"].to_pylist(), _to_matrix(sample)))

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _rerank(
                batch,
                ((*query, np.arange(len(batch))) for query in vectors_by_id.items()),
                k,
            )

    ground_truth = (
        _top_k(entries.mapInArrow(brute_force_search, _RESULT_SCHEMA), k)
        .groupBy("query_id")
        .agg(collect_list("cell"))
    )
    probe_counts = []
    for query_id, remaining_cells in ground_truth.collect():
        traversal = enumerate(layout.traverse(vectors_by_id[query_id]), 1)
        while remaining_cells:
            n_probes, (probed_cell, _) = next(traversal)
            probe_counts += [n_probes] * remaining_cells.count(probed_cell)
            remaining_cells = [cell for cell in remaining_cells if cell != probed_cell]
    return (
        int(np.quantile(probe_counts, settings.target_recall, method="higher"))
        if probe_counts
        else 1
    )


def _search(
    entries: DataFrame, queries: DataFrame, layout: _IndexLayout, n_cells: int, k: int
) -> DataFrame:
    shared_layout = share(entries.sparkSession, layout)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = shared_layout.value.shards(
                batch["cell"].to_numpy(), batch["hash"].to_numpy()
            )
            yield batch.drop_columns("hash").append_column("shard", pa.array(shards))

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, query in enumerate(_to_matrix(batch)):
                shards, cells = zip(*shared_layout.value.visits(query, n_cells, k + 1))
                probes = batch.take([row_index] * len(shards)).append_column(
                    "shard", pa.array(shards)
                )
                yield probes.append_column(
                    "cells", pa.array(cells).cast(pa.list_(pa.int32()))
                )

    def search_shard(table: pa.Table) -> pa.Table:
        probes = table.filter(table["is_probe"])
        shard_entries = table.filter(table["cell"].is_valid()).sort_by("cell")
        cells = shard_entries["cell"].to_numpy()

        def get_candidate_rows(probed_cells: pa.ListScalar) -> np.ndarray:
            starts, stops = (
                np.searchsorted(cells, probed_cells.values.to_numpy(), side)
                for side in ("left", "right")
            )
            return concat_ranges(starts, stops - starts)

        query_candidates = zip(
            probes["id"].to_pylist(),
            _to_matrix(probes),
            map(get_candidate_rows, probes["cells"]),
        )
        return pa.table(_rerank(shard_entries, query_candidates, k))

    sharded_entries = entries.withColumn("hash", xxhash64("id")).mapInArrow(
        assign_shards, _extend_schema(entries, "shard long")
    )
    # Queries are small but compute-heavy, so Spark would otherwise coalesce them into too few partitions.
    queries = queries.repartition(get_shuffle_partitions(entries.sparkSession), "id")
    probes = checkpoint(
        queries.mapInArrow(
            route_queries, _extend_schema(queries, "shard long, cells array<int>")
        )
    )
    entries_and_probes = distribute_probes(
        sharded_entries, probes, lit(1), layout.rows_per_shard
    )
    return entries_and_probes.groupBy("shard", "copy").applyInArrow(
        search_shard, _RESULT_SCHEMA
    )


def _rerank(
    entries: pa.Table | pa.RecordBatch, query_candidates: Iterable[tuple], k: int
) -> pa.RecordBatch:
    """Return the `k` nearest candidates for each (query id, vector, candidate row indices) tuple."""
    reranker = Reranker(entries["id"].to_numpy(), _to_matrix(entries))
    query_ids, top_hits = zip(
        *(
            (query_id, reranker.best(query_id, query, rows, k))
            for query_id, query, rows in query_candidates
        )
    )
    rows, scores = map(np.concatenate, zip(*top_hits))
    query_ids = np.repeat(query_ids, [len(hits) for hits, _ in top_hits])
    return pa.record_batch(
        {
            "query_id": query_ids,
            "id": reranker.ids[rows],
            "cell": entries["cell"].to_numpy()[rows],
            "score": scores,
        }
    )


def _top_k(hits: DataFrame, k: int) -> DataFrame:
    ranked = top_n_per_group(
        hits.withColumn("distance", -col("score")), k, ["distance", "id"], ["query_id"]
    )
    return ranked.withColumnRenamed("row_no", "rank")


def _to_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return from_lists(table["vector"])[0].reshape(len(table), -1)


def _extend_schema(df: DataFrame, columns: str) -> str:
    return ", ".join(
        [*(f"{name} {data_type}" for name, data_type in df.dtypes), columns]
    )
