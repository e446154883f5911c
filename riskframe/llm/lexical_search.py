"""Exact BM25 search over a persisted inverted index with blocked posting lists and per-block summaries.

The index is a table with one row per (shard, term). A shard holds a few megabytes of consecutive documents, which
avoids shuffling text and keeps posting lists short even for frequent terms. A search joins the query terms to that
table, sums their document frequencies, and ranks within each shard. A few pilot shards are searched first: their k-th
best score is a lower bound on the final one, which the remaining shards use to skip blocks and prune results.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    lit,
    ln,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from riskframe.functions.sql import ident
from riskframe.llm.arrays import (
    from_binaries,
    lengths_to_offsets,
    row_indices,
    to_binaries,
    to_lists,
)
from riskframe.llm.posting_blocks import (
    POSTING_LISTS_SCHEMA,
    MAX_IMPACT,
    MAX_SHARD_DOCS,
    BlockedPostingLists,
    build_blocked_lists,
)
from riskframe.llm.tasks import (
    LARGE_ROW_WRITE_OPTIONS,
    with_arrow_columns,
    text_or_empty,
    iter_text_slices,
)
from riskframe.operators.joins import broadcast_if_small, join_lookup
from riskframe.operators.ordered import top_n_per_group
from riskframe.session import checkpoint, repartition_small_input
from riskframe.sources.folders import Folder

MAX_BATCH_TERMS = 50_000

# Terms are runs of ASCII letters, digits and non-ASCII characters.
_IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# Sentinel term for the row that stores a shard's document ids. The tokeniser never produces it.
_DIRECTORY_TERM = ""
_METADATA_FILE = "index.json"


@dataclass(frozen=True)
class IndexOptions:
    """BM25 parameters (k1 in tenths, b in percent) and size settings that do not affect results."""

    k1_tenths: int = 20
    b_percent: int = 50
    shard_text_bytes: int = 4 * 2**20
    block_docs: int = 16
    summary_width: int = 128

    def __post_init__(self):
        if (
            self.k1_tenths < 0
            or not 0 <= self.b_percent <= 100
            or min(self.block_docs, self.summary_width) < 1
        ):
            raise ValueError(
                "k1_tenths cannot be negative, b_percent is from 0 to 100, and sizes are at least 1."
            )


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise `texts`, lower-casing only ASCII letters, and return the terms as values and offsets."""
    data, text_offsets = from_binaries(
        pc.binary_join_element_wise(pc.ascii_lower(texts.cast(pa.string())), "", " ")
    )
    in_term = _IS_TERM_BYTE[data]
    starts, ends = np.flatnonzero(np.diff(in_term, prepend=False)).reshape(-1, 2).T
    terms = to_binaries(data[in_term], lengths_to_offsets(ends - starts)).view(
        pa.string()
    )
    return terms, np.searchsorted(starts, text_offsets)


@dataclass(frozen=True)
class _CorpusStats:
    """Corpus totals: documents with at least one term, term occurrences, and text size in bytes."""

    n_docs: int
    n_terms: int
    n_bytes: int


@dataclass(frozen=True)
class LexicalIndex:
    lists: DataFrame
    corpus: _CorpusStats
    options: IndexOptions
    id_col: str

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: Folder,
        options: IndexOptions = IndexOptions(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> Self:
        """Index all terms in `docs` and write the index to `folder`, using two scans and no shuffle.

        Text without terms, including NULL or empty text, never matches and is excluded from the document count. Texts
        are never truncated. Rows are not deduplicated, and ids may be duplicated or NULL.
        Other columns are ignored, and empty input produces an empty index.
        """
        inputs = docs.select(
            col(ident(id_col)).alias("id"), text_or_empty(text_col).alias("text")
        )
        doc_lengths = with_arrow_columns(
            inputs,
            lambda texts: [np.diff(split_terms(texts)[1])],
            [col("text")],
            "n_terms long",
        )
        totals = doc_lengths.agg(
            count_if(col("n_terms") > 0), F.sum("n_terms"), F.sum(octet_length("text"))
        ).first()
        corpus = _CorpusStats(*(total or 0 for total in totals))
        schema = f"term string, {POSTING_LISTS_SCHEMA}, ids array<{inputs.dtypes[0][1]}>, shard long"
        posting_lists = repartition_small_input(inputs).mapInArrow(
            partial(_index_partition, corpus=corpus, options=options), schema
        )
        posting_lists = folder.write_table(
            "lists", posting_lists, LARGE_ROW_WRITE_OPTIONS
        )
        folder.write_json(
            _METADATA_FILE,
            {"corpus": asdict(corpus), "options": asdict(options), "id_col": id_col},
        )
        return cls(posting_lists, corpus, options, id_col)

    @classmethod
    def open(cls, folder: Folder) -> Self:
        metadata = folder.read_json(_METADATA_FILE)
        corpus = _CorpusStats(**metadata["corpus"])
        options = IndexOptions(**metadata["options"])
        return cls(folder.read_table("lists"), corpus, options, metadata["id_col"])

    def search(
        self,
        queries: DataFrame,
        k: int = 50,
        id_col: str = "query_id",
        text_col: str = "text",
        max_batch_terms: int = MAX_BATCH_TERMS,
    ) -> DataFrame:
        """Return each query's top `k` documents with a positive score, as `query_id`, `rank`, document id and `score`.

        The score is the sum of weight (in thousandths) times impact (in millionths) over the query's distinct terms.
        Ties are broken by ascending id, NULLs first. Rows with the same id, including NULL, are merged into one query.
        Queries are never truncated, and those without terms return no rows. Other columns are ignored, and
        empty input returns no rows. Queries run against the shards in batches of about `max_batch_terms` terms.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}.")
        query_terms = queries.select(
            col(ident(id_col)).alias("query_id"), text_or_empty(text_col).alias("text")
        )
        query_terms = with_arrow_columns(
            query_terms,
            lambda texts: [to_lists(*split_terms(texts))],
            [col("text")],
            "terms array<string>",
        )
        query_terms = query_terms.select(
            "query_id", explode(array_append("terms", _DIRECTORY_TERM)).alias("term")
        )
        query_terms = checkpoint(self._with_weights(checkpoint(query_terms.distinct())))
        query_terms = query_terms.withColumn(
            "batch",
            pmod(xxhash64("query_id"), lit(query_terms.count() // max_batch_terms + 1)),
        )

        n_shards = self.corpus.n_bytes // self.options.shard_text_bytes
        is_pilot = pmod(xxhash64("shard"), lit(math.isqrt(n_shards) + 1)) == 0
        pilot_hits = self._search_shards(
            self.lists.filter(is_pilot), query_terms.withColumn("floor", lit(1)), k
        )
        pilot_hits = checkpoint(_top_k(pilot_hits, k))
        min_scores = pilot_hits.filter(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        query_terms = join_lookup(
            query_terms, min_scores, ["query_id"], match_nulls=True
        ).fillna({"floor": 1})
        top_hits = _top_k(
            pilot_hits.drop("rank").union(
                self._search_shards(self.lists.filter(~is_pilot), query_terms, k)
            ),
            k,
        )
        return top_hits.select(
            "query_id", "rank", col("id").alias(self.id_col), "score"
        )

    def _with_weights(self, query_terms: DataFrame) -> DataFrame:
        """Add each term's inverse document frequency as `weight`, dropping terms that are not in the corpus."""
        terms = broadcast_if_small(query_terms.select("term").distinct())
        doc_frequencies = join_lookup(
            self.lists.select("term", "n_docs"), terms, ["term"], "left_semi"
        )
        idf_ratio = lit(2 * self.corpus.n_docs + 2) / (2 * F.sum("n_docs") + 1)
        weights = doc_frequencies.groupBy("term").agg(
            floor(1000 * ln(idf_ratio)).alias("weight")
        )
        return join_lookup(query_terms, weights, ["term"], "inner")

    def _search_shards(
        self, posting_lists: DataFrame, query_terms: DataFrame, k: int
    ) -> DataFrame:
        """Search each shard. Only queried posting lists are shuffled, once per batch, along with their queries."""
        term_queries = collect_list(
            struct("query_id", col("floor").cast("long"))
        ).alias("askers")
        batch_terms = broadcast_if_small(
            query_terms.groupBy("batch", "term", "weight").agg(term_queries)
        )
        query_id_type = dict(query_terms.dtypes)["query_id"]
        doc_id_type = posting_lists.schema["ids"].dataType.elementType.simpleString()
        block_docs = self.options.block_docs
        matched_lists = join_lookup(posting_lists, batch_terms, ["term"], "inner")
        return matched_lists.groupBy("shard", "batch").applyInArrow(
            lambda table: _search_shard(table, block_docs, k),
            f"query_id {query_id_type}, id {doc_id_type}, score long",
        )


def _top_k(hits: DataFrame, k: int) -> DataFrame:
    ranked = top_n_per_group(
        hits.withColumn("shortfall", -col("score")),
        k,
        ["shortfall", "id"],
        ["query_id"],
    )
    return ranked.select("query_id", "id", "score", col("row_no").alias("rank"))


def _index_partition(
    batches: Iterator[pa.RecordBatch], corpus: _CorpusStats, options: IndexOptions
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(offset, MAX_SHARD_DOCS)
        for batch in batches
        for offset in range(0, len(batch), MAX_SHARD_DOCS)
    )
    shards = (
        chunk[text_slice]
        for chunk in chunks
        for text_slice in iter_text_slices(chunk["text"], options.shard_text_bytes)
    )
    for shard_id, docs in enumerate(
        shards, start=TaskContext.get().partitionId() << 32
    ):
        # Sort by id so that a document's position within its shard can be used to break ties.
        docs = docs.take(pc.sort_indices(docs["id"], null_placement="at_start"))
        if posting_lists := build_posting_lists(
            docs["text"], corpus.n_docs, corpus.n_terms, options
        ):
            directory = pa.table(
                {
                    "term": [_DIRECTORY_TERM],
                    "ids": pa.ListArray.from_arrays([0, len(docs)], docs["id"]),
                }
            )
            table = pa.concat_tables(
                [posting_lists, directory], promote_options="default"
            )
            yield from table.append_column(
                "shard", pa.repeat(shard_id, len(table))
            ).to_batches()


def build_posting_lists(
    texts: pa.Array, n_docs: int, n_terms: int, options: IndexOptions
) -> pa.Table | None:
    """Build blocked posting lists using corpus totals `n_docs` and `n_terms`. Return None if `texts` has no terms."""
    terms, offsets = split_terms(texts)
    if not len(terms):
        return None
    terms = terms.dictionary_encode()
    postings = terms.indices.to_numpy() * np.int64(len(texts)) + row_indices(offsets)
    postings, frequencies = np.unique(postings, return_counts=True)
    term_indices, doc_indices = np.divmod(postings, len(texts))
    b = options.b_percent
    length_norms = np.array(
        [
            100 - b + b * length * n_docs // n_terms
            for length in np.diff(offsets).tolist()
        ]
    )
    impacts = (
        1000
        * MAX_IMPACT
        * frequencies
        // (1000 * frequencies + options.k1_tenths * length_norms[doc_indices])
    )
    posting_lists = build_blocked_lists(
        doc_indices,
        impacts,
        lengths_to_offsets(np.bincount(term_indices)),
        options.block_docs,
        options.summary_width,
    )
    return pa.table({"term": terms.dictionary} | posting_lists)


def _search_shard(table: pa.Table, block_docs: int, k: int) -> pa.Table:
    is_directory = pc.equal(table["term"], _DIRECTORY_TERM)
    directory = table.filter(is_directory)
    posting_lists = table.filter(pc.invert(is_directory)).sort_by("rank")
    # Every query includes the sentinel term, so the directory row lists all queries in the batch.
    doc_ids, (query_ids, min_scores) = (
        directory["ids"][0].values,
        directory["askers"][0].values.flatten(),
    )
    term_queries = posting_lists["askers"].combine_chunks()
    query_indices = pc.index_in(term_queries.flatten().field(0), query_ids).to_numpy()
    query_terms = pc.list_parent_indices(term_queries).to_numpy()[
        np.argsort(query_indices, kind="stable")
    ]
    query_terms = np.split(
        query_terms,
        np.cumsum(np.bincount(query_indices, minlength=len(query_ids)))[:-1],
    )

    shard = BlockedPostingLists(posting_lists, block_docs)
    weights = posting_lists["weight"].to_numpy()
    doc_indices, scores = zip(
        *(
            shard.best(terms, weights[terms], k, min_score)
            for terms, min_score in zip(query_terms, min_scores.to_pylist())
        )
    )
    hit_query_ids = query_ids.take(
        np.repeat(np.arange(len(query_ids)), [len(hits) for hits in doc_indices])
    )
    return pa.table(
        {
            "query_id": hit_query_ids,
            "id": doc_ids.take(np.concatenate(doc_indices)),
            "score": np.concatenate(scores),
        }
    )
