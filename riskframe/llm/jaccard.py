"""An exact Jaccard self-join on word shingles, indexed by count-vector R-trees.

1. Identical texts are deduplicated by digest alone.
2. Documents that share too few shingles with the rest of the corpus are pruned.
3. The rest are partitioned into size-bounded shards that co-locate similar documents. Each shard is one R-tree.
4. A document probes only shards with a candidate that shares one of its prefix shingles and passes the size filter.

Connected components do not need every link. Each document first probes its own shard and one shard per prefix shingle,
which connects even a huge group of near-duplicates in linear time. In a second pass, only documents outside a prefix
shingle's largest component probe all of its shards. This covers at least one side of every similar pair that is still
disconnected. Where that needs too many probes per document, as in templated text, `passage_paths` is used instead.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    posexplode,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.functions.sql import ident, idents
from riskframe.llm.arrays import from_binaries
from riskframe.llm.components import connected_components
from riskframe.llm.count_tree import TokenSets, all_links, spanning_links
from riskframe.llm.passage_paths import shards_by_path
from riskframe.llm.shingles import build_shingle_profiles
from riskframe.llm.tasks import eager_shuffle_cleanup, distribute_probes, text_or_empty
from riskframe.operators.joins import broadcast_if_small, join_lookup
from riskframe.session import checkpoint, get_shuffle_partitions
from riskframe.sources.folders import resolve_output_folder

# Per-row task overhead in bytes, excluding text or shingles. A search traverses a tree for every row, however short.
_ROW_BYTES = 512
_SEARCHED_ROW_BYTES = 4096
_MIN_SHARD_BYTES = 2**18
_MAX_BROADCAST_DIGESTS = 1_000_000
_MAX_PROBES_PER_INDEXED_SET = 4
_LINK_SCHEMA = "id long, other_id long"


@dataclass(frozen=True)
class JoinSettings:
    """Documents match if their `width`-word shingle sets are at least `percent` similar. Byte sizes only tune performance."""

    width: int = 5
    percent: int = 80
    chunk_text_bytes: int = 4 * 2**20
    shard_bytes: int = 4 * 2**20

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100.")


class SimilarPairs(NamedTuple):
    """`pairs` (left_id, right_id, similarity) between representatives, and each document's `representative_id`."""

    pairs: DataFrame
    members: DataFrame


def near_duplicate_groups(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` (its connected component's minimum id) and `component_size`.

    Texts without words, including NULL and empty ones, have no shingles and match nothing, not even each other.
    Texts are compared in full, and the `percent` threshold is inclusive. Every row counts as a document, even if the
    row or its id is a duplicate. NULL ids sort last when choosing the minimum. Other columns are ignored, and empty
    input returns no rows.
    """
    members = _ShingleIndex(docs, settings, id_col, text_col).grouped_members()
    return members.select(
        col("doc_id").alias(id_col),
        col("size").alias("n_shingles"),
        coalesce("keeper.doc_id", "doc_id").alias("component_id"),
        coalesce("n_members", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per `near_duplicate_groups` component, the one with the smallest id, preserving all columns."""
    members = _ShingleIndex(docs, settings, id_col, text_col).grouped_members()
    duplicate_lookup = broadcast_if_small(
        members.where("n_members > 1").select("digest", "keeper").distinct()
    )
    rows = docs.select(
        struct(*idents(docs.columns)).alias("row"),
        col(ident(id_col)).alias("doc_id"),
        _digest(text_or_empty(text_col)).alias("digest"),
    )
    rows = join_lookup(rows, duplicate_lookup, ["digest"])
    representatives = rows.where(
        "digest = keeper.digest AND doc_id <=> keeper.doc_id"
    ).dropDuplicates(["digest"])
    return (
        rows.where("keeper IS NULL")
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def similar_pairs(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarPairs:
    """Return each similar pair of distinct texts once. Edge cases are handled as in `near_duplicate_groups`.

    A text is represented by its smallest id. The output is quadratic in the size of a near-duplicate group.
    """
    index = _ShingleIndex(docs, settings, id_col, text_col)
    links = index.search(
        checkpoint(index.probes_of(index.postings)),
        all_links,
        f"{_LINK_SCHEMA}, similarity double",
    )
    id_lookup = index.members.groupBy("id").agg(F.min("doc_id").alias("name"))
    links = join_lookup(
        join_lookup(links, id_lookup, ["id"]),
        id_lookup.toDF("other_id", "other_name"),
        ["other_id"],
    )
    pair_cols = "name", "other_name"
    return SimilarPairs(
        links.select(
            least(*pair_cols).alias("left_id"),
            greatest(*pair_cols).alias("right_id"),
            "similarity",
        ),
        join_lookup(index.members, id_lookup, ["id"])
        .select("doc_id", "name")
        .toDF(id_col, "representative_id"),
    )


class _ShingleIndex:
    """The persisted shingle sets of a corpus. `id` identifies a distinct text; `doc_id` is the caller's document id."""

    def __init__(
        self, docs: DataFrame, settings: JoinSettings, id_col: str, text_col: str
    ):
        self.settings = settings
        folder = resolve_output_folder(docs.sparkSession, None)
        texts = docs.select(
            col(ident(id_col)).alias("doc_id"), text_or_empty(text_col).alias("text")
        )
        texts = texts.withColumn("digest", _digest(col("text")))
        doc_digests = folder.write_table(
            "rows",
            texts.select("doc_id", "digest", octet_length("text").alias("n_bytes")),
        )
        with eager_shuffle_cleanup(docs.sparkSession):
            profiles = folder.write_table(
                "profiles", self._profiles(texts.select("digest", "text"), doc_digests)
            )
        self.members = join_lookup(
            doc_digests, profiles.select("digest", "id", "size"), ["digest"]
        )
        self.sets = profiles.where("n_shared > 0").withColumn(
            "load", 8 * col("n_shared") + _SEARCHED_ROW_BYTES
        )
        n_bytes = self.sets.agg(F.sum("load")).first()[0] or 0
        # Shrink shards, down to a minimum size, if there would otherwise be too few for full parallelism.
        bytes_per_partition = n_bytes // get_shuffle_partitions(docs.sparkSession)
        self.shard_bytes = min(
            settings.shard_bytes, max(bytes_per_partition, _MIN_SHARD_BYTES)
        )
        self.postings = folder.write_table(
            "postings", self._postings(n_bytes // self.shard_bytes + 1)
        )

    def grouped_members(self) -> DataFrame:
        """Return all members, with `n_members` and the representative `keeper` (doc_id, digest) for duplicate groups."""
        percent = self.settings.percent
        initial_shards = explode(array("shard", "anchor_shard")).alias("shard")
        initial_probes = checkpoint(
            self.postings.select("id", "load", initial_shards).distinct()
        )
        components = connected_components(
            self.search(initial_probes, spanning_links, _LINK_SCHEMA)
        )

        # Checkpoint first: Spark cannot split a skewed shingle key when two joins on it share a shuffle.
        unresolved = checkpoint(self._undecided(components))
        extra_links = []
        extra_probes = checkpoint(
            self.probes_of(unresolved.where("NOT is_crowded")).subtract(initial_probes)
        )
        if not extra_probes.isEmpty():
            extra_links.append(
                self.search(extra_probes, spanning_links, _LINK_SCHEMA, components)
            )
        if not (
            high_fanout_ids := unresolved.where("is_crowded").select("id")
        ).isEmpty():
            sets = join_lookup(
                self.sets,
                _with_component(high_fanout_ids.distinct(), components),
                ["id"],
                "inner",
            )
            entries, probes = shards_by_path(
                checkpoint(sets.drop("digest", "prefix")), percent, self.shard_bytes
            )
            extra_links.append(
                self.search(
                    checkpoint(probes),
                    spanning_links,
                    _LINK_SCHEMA,
                    components,
                    entries,
                )
            )
        if extra_links:
            components = connected_components(
                reduce(DataFrame.union, extra_links, components)
            )

        members = _with_component(self.members, components)
        nulls_last = struct(isnull("doc_id"), "doc_id", "digest")
        representatives = members.where("size > 0").groupBy("component")
        representatives = representatives.agg(
            F.min(nulls_last).alias("keeper"), count("*").alias("n_members")
        ).where("n_members > 1")
        return join_lookup(members, representatives, ["component"])

    def probes_of(self, postings: DataFrame) -> DataFrame:
        """Return probes for every shard that shares a shingle with `postings` and passes the size filter."""
        shard_bounds = self.postings.groupBy("shingle", "shard").agg(*_size_bounds())
        probes = join_lookup(
            postings.drop("shard"), shard_bounds, ["shingle"], "inner"
        ).where(_size_filter())
        return probes.select("id", "load", "shard").distinct()

    def search(
        self,
        probes: DataFrame,
        find_links: Callable[[TokenSets, TokenSets, int], Iterator[tuple]],
        schema: str,
        components: DataFrame | None = None,
        entries: DataFrame | None = None,
    ) -> DataFrame:
        """Run each probe against its shard's R-tree, built from `entries` (by default, this index's postings).

        If `components` is given, sets are identified by their component id.
        """
        percent = self.settings.percent
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def search_shard(table: pa.Table) -> pa.Table:
            indexed_sets, probe_sets = (
                _to_token_sets(table.filter(table[flag]))
                for flag in ("is_held", "is_probe")
            )
            links = pa.array(
                list(find_links(indexed_sets, probe_sets, percent)),
                pa.struct(arrow_schema),
            )
            return pa.Table.from_struct_array(links)

        # Assign work by id and join the shingle sets last, to minimise shuffled data.
        entries = (
            self.postings.select("id", "shard").distinct()
            if entries is None
            else entries
        )
        assignments = distribute_probes(
            entries, probes, col("load"), 2 * self.shard_bytes
        )
        role_flags = bool_or("is_probe").alias("is_probe"), bool_or(
            ~col("is_probe")
        ).alias("is_held")
        assignments = assignments.groupBy("shard", "copy", "id").agg(*role_flags)
        assignments = (
            assignments.withColumn("component", col("id"))
            if components is None
            else _with_component(assignments, components)
        )
        assignments = join_lookup(
            assignments, self.sets.select("id", "size", "shared"), ["id"], "inner"
        )
        return assignments.groupBy("shard", "copy").applyInArrow(search_shard, schema)

    def _profiles(self, texts: DataFrame, doc_digests: DataFrame) -> DataFrame:
        digest_stats = doc_digests.groupBy("digest").agg(
            count("*").alias("n_rows"), F.max("n_bytes").alias("n_bytes")
        )
        n_bytes, n_duplicated = digest_stats.agg(
            F.sum(col("n_bytes") + _ROW_BYTES), count_if(col("n_rows") > 1)
        ).first()
        if n_duplicated <= _MAX_BROADCAST_DIGESTS:
            # Broadcast the duplicated digests so that unique texts avoid a shuffle.
            duplicated = broadcast(digest_stats.where("n_rows > 1").select("digest"))
            texts = texts.join(duplicated, "digest", "anti").union(
                texts.join(duplicated, "digest", "semi").distinct()
            )
        else:
            texts = texts.distinct()
        n_chunks = (n_bytes or 0) // self.settings.chunk_text_bytes + 1
        return build_shingle_profiles(
            texts, self.settings.width, self.settings.percent, n_chunks
        )

    def _postings(self, n_shards: int) -> DataFrame:
        """Build one posting per set and prefix shingle that can produce a match, with the shingle's anchor shard."""
        percent = self.settings.percent
        shard_bytes = self.shard_bytes
        # Shard by minimum hash, which similar sets usually share. Skewed keys are salted across several shards.
        sets = self.sets.withColumn("smallest", substring("shared", 1, 8)).drop(
            "shared"
        )
        salt_counts = sets.groupBy("smallest").agg(
            ceil(F.sum("load") / shard_bytes).alias("n_salts")
        )
        salt_counts = salt_counts.where("n_salts > 1")
        salt = coalesce(pmod(xxhash64("id"), "n_salts"), lit(0))
        shard = pmod(shiftright(xxhash64("smallest"), 1) + salt, lit(n_shards))
        postings = join_lookup(sets, salt_counts, ["smallest"]).select(
            "id",
            "size",
            "n_shared",
            "load",
            shard.alias("shard"),
            posexplode("prefix").alias("rank", "shingle"),
        )
        # Positional filter: if this is the rarest shingle two sets share, only it and later shingles can overlap.
        max_match_size = expr(
            f"(n_shared - rank) * {100 + percent} DIV {percent} - size"
        )
        postings = postings.withColumn("max_partner", max_match_size).drop(
            "n_shared", "rank"
        )
        # In any size-compatible pair, at least one set has non-negative slack. The set with the most is the anchor.
        size_slack = col("max_partner") - col("size")
        anchor = max_by("shard", size_slack + col("shard") / n_shards).alias(
            "anchor_shard"
        )
        can_link = (count("*") > 1) & (F.max(size_slack) >= 0)
        shingle_stats = postings.groupBy("shingle").agg(
            can_link.alias("can_link"), anchor, *_size_bounds()
        )
        candidates = join_lookup(
            postings, shingle_stats.where("can_link"), ["shingle"], "inner"
        ).where(_size_filter())
        return candidates.select(*postings.columns, "anchor_shard")

    def _undecided(self, components: DataFrame) -> DataFrame:
        """Return each shingle's postings outside its largest component, or all if probe fan-out is high (`is_crowded`)."""
        postings = _with_component(self.postings, components)
        component_counts = postings.groupBy("shingle", "component").count()
        largest_component = F.max(struct("count", "component")).alias("main")
        unresolved = (
            component_counts.groupBy("shingle")
            .agg(largest_component, F.sum("count").alias("n"))
            .where("n > main.count")
        )
        unresolved = unresolved.join(
            self.postings.groupBy("shingle").agg(
                count_distinct("shard").alias("n_shards")
            ),
            "shingle",
        )
        unresolved = unresolved.withColumn(
            "is_crowded",
            expr(f"(n - main.count) * n_shards > {_MAX_PROBES_PER_INDEXED_SET} * n"),
        )
        postings = join_lookup(postings, unresolved, ["shingle"], "inner").where(
            "is_crowded OR component != main.component"
        )
        return postings.select(*self.postings.columns, "is_crowded")


def _digest(text: Column) -> Column:
    return substring(unhex(sha2(text, 256)), 1, 16)


def _size_bounds() -> list[Column]:
    return [
        F.min("size").alias("least_size"),
        F.max("max_partner").alias("greatest_partner"),
    ]


def _size_filter() -> Column:
    return (col("least_size") <= col("max_partner")) & (
        col("size") <= col("greatest_partner")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return join_lookup(df, components, ["id"]).withColumn(
        "component", coalesce("component", "id")
    )


def _to_token_sets(table: pa.Table) -> TokenSets:
    return TokenSets(
        table["component"].to_numpy(),
        table["size"].to_numpy(),
        *from_binaries(table["shared"], np.int64),
    )
