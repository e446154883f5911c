"""Candidate generation for set similarity joins on templated text, where even a set's rarest shingles are frequent.

A passage is a group of shingles that occur in exactly the same sets, so two sets share all of it or none of it. A path
is the sequence of passages two sets share, rarest first. As in prefix filtering, the similarity threshold limits how
many shingles a set can skip, so its candidate paths can be enumerated. Paths start with one passage, and skewed paths
are extended while that reduces work. Paths that remain skewed are compared block by block, so no match is missed.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from riskframe.llm.arrays import from_binaries, to_lists
from riskframe.llm.tasks import with_arrow_columns
from riskframe.operators.joins import broadcast_if_small, join_lookup
from riskframe.session import checkpoint

# Extend a path only if at most this fraction of its probes remains, which keeps the number of iterations logarithmic.
_MAX_REMAINING_FRACTION = 0.75
_SET_COLUMNS = ["id", "size", "load", "component"]


def shards_by_path(
    sets: DataFrame, threshold_pct: int, shard_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return entries (id, shard) and probes (id, load, shard) for `sets` (id, size, load, component, shared).

    For any two sets in different components that meet `threshold_pct` similarity, one probes a shard holding the other.
    """
    walks = checkpoint(_find_terminal_walks(sets, threshold_pct, shard_bytes))
    n_shards = (walks.agg(F.sum("load")).first()[0] or 0) // shard_bytes + 1
    shard = pmod(shiftright("path", 1) + col("block"), lit(n_shards)).alias("shard")
    entries = walks.withColumn("block", pmod(xxhash64("id", "path"), "n_blocks"))
    probes = entries.withColumn(
        "block", explode(sequence("block", col("n_blocks") - 1))
    )
    return (
        entries.select("id", shard).distinct(),
        probes.select("id", "load", shard).distinct(),
    )


def _find_terminal_walks(
    sets: DataFrame, threshold_pct: int, shard_bytes: int
) -> DataFrame:
    """Return one row per walk, i.e. (set, path) pair, whose path is not worth extending further."""
    steps = checkpoint(_build_steps(sets))
    initial_walks = sets.selectExpr(
        *_SET_COLUMNS, "0L AS path", "0L AS n_probes", "0L AS matched", "0L AS reached"
    )
    walks, terminal_walks = (
        checkpoint(
            _filter_candidate_walks(
                _extend_walks(initial_walks, steps, threshold_pct),
                threshold_pct,
                shard_bytes,
            )
        ),
        [],
    )
    while not (skewed_walks := walks.filter("n_blocks > 1")).isEmpty():
        extended = _extend_walks(skewed_walks, steps, threshold_pct)
        # Count the extended walks before shuffling them, since a path's fan-out may exceed its probe count.
        candidate_parents = checkpoint(
            extended.groupBy("parent", "parent_probes")
            .count()
            .filter("count < parent_probes")
        )
        extended = join_lookup(
            extended, candidate_parents.select("parent"), ["parent"], "left_semi"
        )
        extended = checkpoint(
            _filter_candidate_walks(extended, threshold_pct, shard_bytes)
        )
        remaining_probes = candidate_parents.join(
            extended.groupBy("parent").agg(F.sum("n_blocks").alias("n_left")),
            "parent",
            "left",
        )
        parents = remaining_probes.filter(
            f"coalesce(n_left, 0) <= {_MAX_REMAINING_FRACTION} * parent_probes"
        ).select("parent")
        parents = checkpoint(parents)
        terminal_walks.append(
            join_lookup(walks, parents.toDF("path"), ["path"], "left_anti")
        )
        walks = join_lookup(extended, parents, ["parent"], "left_semi")
    return reduce(
        DataFrame.union,
        (
            df.select("id", "load", "path", "n_blocks")
            for df in [*terminal_walks, walks]
        ),
    )


def _build_steps(sets: DataFrame) -> DataFrame:
    """Return each set's passages with `weight` (shingle count) and `start` (number of rarer shingles in the set).

    Each set also gets a repeatable zero-weight sentinel step that lets a path terminate.
    """
    set_shingles = with_arrow_columns(
        sets.select("id", "size", "shared"),
        _unpack_hashes,
        [col("shared")],
        "shingles array<long>",
    )
    set_shingles = set_shingles.select(
        "id", "size", explode("shingles").alias("shingle")
    )
    shingle_stats = set_shingles.groupBy("shingle").agg(
        count("*").alias("n_holders"), bit_xor(xxhash64("id")).alias("passage")
    )
    passages = shingle_stats.filter("n_holders > 1").groupBy("n_holders", "passage")
    passages = passages.agg(
        F.min("shingle").alias("shingle"), count("*").alias("weight")
    )
    steps = join_lookup(
        set_shingles, broadcast_if_small(passages), ["shingle"], "inner"
    )
    frequency_window = Window.partitionBy("id").orderBy(
        desc("n_holders"), desc("passage")
    )
    start = col("size") - F.sum("weight").over(frequency_window)
    sentinel_steps = sets.selectExpr(
        "id", "0L AS passage", "0L AS weight", "size AS start"
    )
    return steps.select("id", "passage", "weight", start.alias("start")).union(
        sentinel_steps
    )


def _unpack_hashes(shared: pa.Array) -> list[pa.Array]:
    return [to_lists(*from_binaries(shared, np.int64))]


def _extend_walks(walks: DataFrame, steps: DataFrame, threshold_pct: int) -> DataFrame:
    """Return all one-passage extensions of `walks` that skip no more shingles than the similarity threshold allows."""
    extensions = walks.join(steps, "id").filter(
        f"start >= reached AND 100 * (size - start + matched) >= {threshold_pct} * size"
    )
    return extensions.selectExpr(
        *_SET_COLUMNS,
        "path AS parent",
        "n_probes AS parent_probes",
        "xxhash64(path, passage) AS path",
        "matched + weight AS matched",
        "start + weight AS reached",
    )


def _filter_candidate_walks(
    walks: DataFrame, threshold_pct: int, shard_bytes: int
) -> DataFrame:
    """Keep walks that could match a set of compatible size in another component, and add their path's block count."""
    walks = walks.withColumn(
        "max_partner",
        expr(
            f"(size - reached + matched) * {100 + threshold_pct} DIV {threshold_pct} - size"
        ),
    )
    path_stats = walks.groupBy("path").agg(
        expr(
            "min(component) < max(component) AND max(max_partner - size) >= 0 AS can_link"
        ),
        expr("min(size) AS least_size"),
        expr("max(max_partner) AS greatest_partner"),
        expr(f"ceil(sum(load) / {shard_bytes}) AS n_blocks"),
        expr(f"ceil(sum(load) / {shard_bytes}) * count(*) AS n_probes"),
    )
    candidates = join_lookup(walks, path_stats.filter("can_link"), ["path"], "inner")
    candidates = candidates.filter(
        "least_size <= max_partner AND size <= greatest_partner"
    )
    return candidates.select(
        *_SET_COLUMNS, "parent", "path", "matched", "reached", "n_blocks", "n_probes"
    )
