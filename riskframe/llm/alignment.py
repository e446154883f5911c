"""Token alignment between two tokenizers over a corpus, for cross-tokenizer distillation.

`align` splits each text into groups: the shortest sequences of A tokens and B tokens that cover the same bytes. Within
a group, an A token is linked to every B token it overlaps. `link_counts` aggregates these links into a translation
table between the two vocabularies, and `describe_alignments` measures how common each text's links are.
"""

from collections.abc import Iterator
from functools import cached_property, partial, reduce
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from riskframe.functions.sql import ident
from riskframe.llm.arrays import (
    distinct_per_row,
    from_binaries,
    lengths_to_offsets,
    row_sums,
    to_binaries,
    to_lists,
)
from riskframe.llm.fragments import (
    FRAGMENT_SCHEMA,
    ONLY_A,
    ONLY_B,
    SIZE_TYPE,
    Fragment,
    end_marks,
    fragments_between,
)
from riskframe.llm.tasks import (
    LARGE_ROW_WRITE_OPTIONS,
    with_arrow_columns,
    share,
    text_or_empty,
    iter_text_slices,
)
from riskframe.llm.tokenizer_pair import TokenizerPair, find_word_starts
from riskframe.operators.joins import join_lookup
from riskframe.session import checkpoint, get_shuffle_partitions
from riskframe.sources.folders import Folder

CHUNK_BYTES = 2**15
FAN_IN = 8
MAX_BROADCAST_PAIRS = 2_000_000

_SLICE_BYTES = 2**19
_PACKED_COLUMNS = ("a_ids", "b_ids", "group_sizes")
_ALIGNMENT_SCHEMA = ", ".join(f"{name} binary" for name in _PACKED_COLUMNS)
_CHUNK_SCHEMA = "place long, text string, start long, stop long"


def align(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    folder: Folder,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Write the `alignments` table with each row's id, `n_a`, `n_b`, `n_groups`, packed token ids and group sizes.

    Each text is prefixed with a space before tokenization. Texts that are NULL, empty, or fail to round-trip exactly
    through either tokenizer have no tokens. Texts longer than `chunk_bytes` are split into byte ranges, aligned in
    separate tasks and merged `fan_in` fragments at a time; neither setting affects the result. Every input row produces
    one output row, including duplicates and NULL ids. Other columns are ignored, and empty input yields an empty table.
    """
    if chunk_bytes < 1 or fan_in < 2:
        raise ValueError("chunk_bytes must be at least 1, and fan_in at least 2.")
    texts_df = docs.select(
        col(ident(id_col)).alias("id"), text_or_empty(text_col).alias("text")
    )
    texts_df = texts_df.withColumn(
        "text", when(col("text") == "", "").otherwise(concat(lit(" "), "text"))
    )
    is_long = octet_length("text") > chunk_bytes
    align_fn = partial(_align_full_texts, tokenizers)
    short_df = with_arrow_columns(
        texts_df.where(~is_long),
        align_fn,
        [col("text")],
        _ALIGNMENT_SCHEMA,
        _SLICE_BYTES,
    )
    long_df = _align_in_chunks(
        texts_df.where(is_long), tokenizers, folder, chunk_bytes, fan_in
    )
    count_exprs = [
        f"length({side}_ids) DIV {tokenizers.id_type.itemsize} AS n_{side}"
        for side in "ab"
    ]
    count_exprs.append(f"length(group_sizes) DIV {2 * SIZE_TYPE.itemsize} AS n_groups")
    aligned_df = (
        short_df.drop("text")
        .union(long_df)
        .selectExpr(f"id AS {ident(id_col)}", *count_exprs, *_PACKED_COLUMNS)
    )
    return folder.write_table("alignments", aligned_df, LARGE_ROW_WRITE_OPTIONS)


def with_groups(alignments: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Add a `groups` column with the alignment as a string, e.g. `a1,a2|b1;a3|b2,b3` (empty if there are no tokens)."""
    return with_arrow_columns(
        alignments,
        _AlignmentFormatter(tokenizers).spell,
        list(map(col, _PACKED_COLUMNS)),
        "groups string",
        _SLICE_BYTES,
    )


def link_counts(alignments: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return the document frequency, `n_docs`, of each linked (`a_id`, `b_id`) pair.

    `is_best` flags the most frequent pair for each `a_id`, including ties. A pair is counted once per row, and
    duplicate rows count separately. Counts are pre-aggregated within each task, so the shuffle is bounded by the
    vocabulary sizes regardless of pair frequency.
    """
    shared_decoder = share(alignments.sparkSession, _LinkDecoder(tokenizers))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["a_ids"], _SLICE_BYTES)
        ):
            pairs, n_docs = np.unique(
                distinct_per_row(*shared_decoder.value.pairs(*rows.columns))[0],
                return_counts=True,
            )
            yield pa.record_batch({"pair": pairs.astype(np.int64), "n_docs": n_docs})

    counts = alignments.select(*_PACKED_COLUMNS).mapInArrow(
        count_pairs, "pair long, n_docs long"
    )
    counts = counts.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
    counts = counts.selectExpr(
        f"pair DIV {tokenizers.n_b} AS a_id",
        f"pair % {tokenizers.n_b} AS b_id",
        "n_docs",
    )
    return counts.withColumn(
        "is_best", col("n_docs") == F.max("n_docs").over(Window.partitionBy("a_id"))
    )


def describe_alignments(
    alignments: DataFrame,
    counts: DataFrame,
    tokenizers: TokenizerPair,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Replace the packed columns with `n_links`, `n_best` (links flagged `is_best`), `count_sum` and `groups_sha256`.

    The digest is computed from the `with_groups` string and is empty if there are no tokens. `counts` is the
    materialized output of `link_counts`; missing pairs count as 0. Up to `max_broadcast_pairs` of the most frequent
    pairs are broadcast. The rest are looked up with a join, so the limit does not affect the result.
    """
    counts = counts.selectExpr(
        f"a_id * {tokenizers.n_b} + b_id AS pair", "n_docs", "is_best"
    )
    lookup = _LinkCountLookup(
        tokenizers, _most_frequent_pairs(counts, max_broadcast_pairs).toArrow()
    )
    schema = "n_links long, n_best long, count_sum long, groups_sha256 string, _rare_pairs array<long>"
    stats_df = with_arrow_columns(
        alignments,
        lookup.measure,
        list(map(col, _PACKED_COLUMNS)),
        schema,
        _SLICE_BYTES,
    ).drop(*_PACKED_COLUMNS)
    stats_df = checkpoint(stats_df.withColumn("_row", monotonically_increasing_id()))
    rare_df = join_lookup(
        stats_df.select("_row", explode("_rare_pairs").alias("pair")),
        counts,
        ["pair"],
        "inner",
    )
    rare_totals = struct(
        count_if("is_best").alias("n_best"), F.sum("n_docs").alias("count_sum")
    )
    joined_df = stats_df.join(
        rare_df.groupBy("_row").agg(rare_totals.alias("_rare")), "_row", "left"
    )
    total_cols = {
        name: col(name) + coalesce(col("_rare")[name], lit(0))
        for name in ("n_best", "count_sum")
    }
    return joined_df.withColumns(total_cols).drop("_row", "_rare", "_rare_pairs")


def _iter_fragments(
    tokenizers: TokenizerPair, texts: pa.Array, starts, stops
) -> Iterator[Fragment]:
    """Yield the alignment fragment for the given byte range of each text."""
    (a_ids, a_offsets), (b_ids, _) = tokenizers.encode(texts)
    token_ends = [
        np.cumsum(lengths[ids])
        for lengths, ids in zip(tokenizers.lengths, (a_ids, b_ids))
    ]
    text_offsets = np.append(0, token_ends[0])[a_offsets]
    is_lossless = np.diff(text_offsets) == pc.binary_length(texts).to_numpy()
    ranges = (
        text_offsets[:-1] + np.asarray(positions) for positions in (starts, stops)
    )
    fragments = fragments_between((a_ids, b_ids), token_ends, *ranges)
    return (
        fragment if lossless else Fragment(is_broken=True)
        for fragment, lossless in zip(fragments, is_lossless)
    )


def _fragment_columns(tokenizers: TokenizerPair, *ranges: pa.Array) -> list[tuple]:
    return list(zip(*_iter_fragments(tokenizers, *ranges)))


def _align_full_texts(
    tokenizers: TokenizerPair, texts: pa.Array
) -> list[tuple[bytes, ...]]:
    fragments = _iter_fragments(tokenizers, texts, 0, pc.binary_length(texts))
    return list(
        zip(*(fragment.closed(tokenizers.id_type.itemsize) for fragment in fragments))
    )


def _align_in_chunks(
    texts_df: DataFrame,
    tokenizers: TokenizerPair,
    folder: Folder,
    chunk_bytes: int,
    fan_in: int,
) -> DataFrame:
    """Align long texts by tree reduction. A text's chunk count determines its starting level, `height`."""
    key_schema = f"id {texts_df.dtypes[0][1]}, row long"
    id_bytes = tokenizers.id_type.itemsize
    indexed_df = texts_df.select(
        "id", monotonically_increasing_id().alias("row"), "text"
    )
    chunk_fn = partial(_chunk_texts, chunk_bytes=chunk_bytes, fan_in=fan_in)
    # Materialize the chunks so that row ids stay stable across task retries.
    chunks_df = folder.write_table(
        "chunks",
        indexed_df.mapInArrow(chunk_fn, f"{key_schema}, {_CHUNK_SCHEMA}, height long"),
        LARGE_ROW_WRITE_OPTIONS,
    )

    def build_leaves(height: int) -> DataFrame:
        leaves_df = chunks_df.where(col("height") == height).repartition(
            get_shuffle_partitions(texts_df.sparkSession), "row", "place"
        )
        input_cols = [col("text"), col("start"), col("stop")]
        fragments_df = with_arrow_columns(
            leaves_df,
            partial(_fragment_columns, tokenizers),
            input_cols,
            FRAGMENT_SCHEMA,
            _SLICE_BYTES,
        )
        return fragments_df.select("id", "row", "place", *Fragment._fields)

    def merge_fragments(siblings: pa.Table) -> Fragment:
        fragments = (
            Fragment(**record)
            for record in siblings.sort_by("place").select(Fragment._fields).to_pylist()
        )
        return reduce(lambda left, right: left.then(right, id_bytes), fragments)

    def build_inner_node(siblings: pa.Table) -> pa.Table:
        return _build_group_row(
            siblings,
            {"place": siblings["place"][0].as_py() // fan_in}
            | merge_fragments(siblings)._asdict(),
        )

    def build_root(siblings: pa.Table) -> pa.Table:
        return _build_group_row(
            siblings,
            dict(zip(_PACKED_COLUMNS, merge_fragments(siblings).closed(id_bytes))),
        )

    max_height = chunks_df.agg(F.max("height")).first()[0] or 1
    level_df = build_leaves(max_height)
    for height in range(max_height - 1, 0, -1):
        by_parent = level_df.withColumn("parent", expr(f"place DIV {fan_in}")).groupBy(
            "row", "parent"
        )
        level_df = by_parent.applyInArrow(
            build_inner_node, f"{key_schema}, place long, {FRAGMENT_SCHEMA}"
        ).union(build_leaves(height))
    return (
        level_df.groupBy("row")
        .applyInArrow(build_root, f"{key_schema}, {_ALIGNMENT_SCHEMA}")
        .drop("row")
    )


def _build_group_row(siblings: pa.Table, values: dict) -> pa.Table:
    return pa.table(
        {name: siblings[name][:1] for name in ("id", "row")}
        | {name: [values[name]] for name in values}
    )


def _chunk_texts(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int, fan_in: int
) -> Iterator[pa.RecordBatch]:
    """Split texts at multiples of `chunk_bytes`, even mid-character. Each chunk includes every word it overlaps."""
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        data, _ = from_binaries(row["text"])
        word_bounds = np.concatenate([[0], find_word_starts(data), [len(data)]])
        splits = np.arange(0, len(data), chunk_bytes)
        # A word is tokenized again for every range that overlaps it, so split each word at most once, however long.
        splits = np.append(
            splits[
                np.unique(
                    np.searchsorted(word_bounds, splits, "right"), return_index=True
                )[1]
            ],
            len(data),
        )
        starts, stops = (
            word_bounds[np.searchsorted(word_bounds, splits[:-1], "right") - 1],
            word_bounds[np.searchsorted(word_bounds, splits[1:])],
        )
        height = next(
            height for height in range(1, 64) if fan_in**height >= len(starts)
        )
        columns = {
            "place": np.arange(len(starts)),
            "text": pa.array(
                [data[start:stop].tobytes() for start, stop in zip(starts, stops)],
                pa.string(),
            ),
            "start": splits[:-1] - starts,
            "stop": splits[1:] - starts,
            "height": np.full(len(starts), height),
        }
        yield pa.record_batch(
            {name: pa.repeat(row[name][0], len(starts)) for name in ("id", "row")}
            | columns
        )


def _most_frequent_pairs(counts: DataFrame, max_pairs: int) -> DataFrame:
    """Return at most `max_pairs` of the most frequent pairs, using a power-of-two threshold on `n_docs`."""
    log2_bucket = floor(log2("n_docs"))
    n_pairs = 0
    for exponent, bucket_size in sorted(
        counts.groupBy(log2_bucket).count().collect(), reverse=True
    ):
        n_pairs += bucket_size
        if n_pairs > max_pairs:
            return counts.where(log2_bucket > exponent)
    return counts


class _LinkDecoder:
    """Decodes links from packed alignments. Each id pair is encoded as the integer `a_id * n_b + b_id`."""

    def __init__(self, tokenizers: TokenizerPair):
        self.lengths = tokenizers.lengths
        self.id_type = tokenizers.id_type
        self.n_b = tokenizers.n_b
        self.pair_type = np.min_scalar_type(tokenizers.n_a * tokenizers.n_b)

    def pairs(
        self, a_ids: pa.Array, b_ids: pa.Array, group_sizes: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each link's encoded pair, as values and row offsets. A link ends where either of its tokens ends."""
        (a_ids, a_offsets), (b_ids, b_offsets) = (
            from_binaries(ids, self.id_type) for ids in (a_ids, b_ids)
        )
        end_flags = end_marks(
            [
                np.cumsum(lengths[ids])
                for lengths, ids in zip(self.lengths, (a_ids, b_ids))
            ]
        )
        end_flags = end_flags[end_flags > 0]
        a_linked = np.repeat(
            a_ids, np.diff(np.flatnonzero(end_flags != ONLY_B), prepend=-1)
        )
        b_linked = np.repeat(
            b_ids, np.diff(np.flatnonzero(end_flags != ONLY_A), prepend=-1)
        )
        group_offsets = from_binaries(group_sizes, SIZE_TYPE)[1] // 2
        return (
            a_linked.astype(self.pair_type) * self.n_b + b_linked,
            a_offsets + b_offsets - group_offsets,
        )


class _LinkCountLookup(_LinkDecoder):
    def __init__(self, tokenizers: TokenizerPair, counts: pa.Table):
        super().__init__(tokenizers)
        self.speller = _AlignmentFormatter(tokenizers)
        self.known = counts["pair"].to_numpy().astype(self.pair_type)
        # Append a default entry for lookup misses, which resolve to index -1.
        self.n_docs, self.is_best = (
            np.append(counts[name].to_numpy(), False) for name in ("n_docs", "is_best")
        )

    def measure(self, *packed: pa.Array) -> list:
        pairs, offsets = self.pairs(*packed)
        indices = self._index.get_indexer(pairs)
        misses = np.flatnonzero(indices < 0)
        sums = (
            row_sums(values[indices], offsets, np.int64)
            for values in (self.is_best, self.n_docs)
        )
        formatted = (groups.as_buffer() for groups in self.speller.spell(*packed)[0])
        digests = [
            sha256(groups).hexdigest() if groups.size else "" for groups in formatted
        ]
        return [
            np.diff(offsets),
            *sums,
            digests,
            to_lists(pairs[misses].astype(int), np.searchsorted(misses, offsets)),
        ]

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.known)


class _AlignmentFormatter:
    _SEPARATORS = ",|;"

    def __init__(self, tokenizers: TokenizerPair):
        self.id_type = tokenizers.id_type
        self.n_ids = max(tokenizers.n_a, tokenizers.n_b)

    def spell(
        self, a_ids: pa.Array, b_ids: pa.Array, group_sizes: pa.Array
    ) -> list[pa.Array]:
        (a_ids, a_offsets), (b_ids, b_offsets) = (
            from_binaries(ids, self.id_type) for ids in (a_ids, b_ids)
        )
        sizes, _ = from_binaries(group_sizes, SIZE_TYPE)
        is_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        last_positions = lengths_to_offsets(sizes)[1:] - 1
        lookup_indices = np.empty(len(is_b), np.int32)
        lookup_indices[~is_b], lookup_indices[is_b] = a_ids, b_ids
        lookup_indices[last_positions[::2]] += self.n_ids
        lookup_indices[last_positions[1::2]] += 2 * self.n_ids
        data, offsets = from_binaries(self._words.take(lookup_indices))
        return [
            pc.binary_slice(
                to_binaries(data, offsets[a_offsets + b_offsets]), 0, -1
            ).view(pa.string())
        ]

    @cached_property
    def _words(self) -> pa.Array:
        """Lookup table of every token id suffixed with each separator, ordered by separator and then by id."""
        return pa.array(
            [
                f"{token_id}{separator}"
                for separator in self._SEPARATORS
                for token_id in range(self.n_ids)
            ]
        )
