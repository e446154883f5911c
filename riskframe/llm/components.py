"""Connected components, using the alternating large-star and small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from riskframe.operators.joins import join_lookup
from riskframe.session import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `id` in the two-column edge list `links` with its `component`, the smallest id connected to it.

    The smallest id of each component gets no row. Each step is a per-node minimum and a lookup join, so the edges of a
    high-degree node are never collected in one task. The number of steps is logarithmic in the number of nodes.
    """
    id_cols = links.columns
    edges = links.select(
        greatest(*id_cols).alias("id"), least(*id_cols).alias("smaller")
    ).filter("id != smaller")
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)).distinct())
    return edges.toDF("id", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("id", "smaller")
    return join_lookup(edges, min_neighbours, ["smaller"]).select(
        "id", coalesce("least", "smaller").alias("smaller")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    source_id = when(col("smaller") == col("least"), col("id")).otherwise(
        col("smaller")
    )
    return join_lookup(edges, _min_neighbours(edges), ["id"]).select(
        source_id.alias("id"), col("least").alias("smaller")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("smaller").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, id, true, smaller, false) AS (node, is_larger)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_larger) AND count(*) > 1 AS open"))
        .filter("open")
        .count()
        == 0
    )
