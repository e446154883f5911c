import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from riskframe.llm.jobs import benchmark_search
from riskframe.llm.lexical_search import IndexOptions, LexicalIndex, build_posting_lists
from riskframe.llm.lexical_search_sql import TOP_DOCUMENTS_PER_ITEM
from riskframe.llm.posting_blocks import BlockedPostingLists
from riskframe.sources.folders import Folder
from tests.helpers import assert_matches_sql, assert_rows
from tests.llm.samples import EDGE_CASE_ROWS, corpus, random_text


def term_counts(text):
    return Counter(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_bm25_scores(texts, query, k1_tenths=20, b=50):
    docs = [term_counts(text) for text in texts]
    n_docs = sum(map(bool, docs))
    n_terms = sum(doc.total() for doc in docs)
    scores = [0] * len(docs)
    norms = [100 - b + b * doc.total() * n_docs // n_terms for doc in docs]
    for term in term_counts(query):
        postings = [doc_index for doc_index, doc in enumerate(docs) if term in doc]
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * len(postings) + 1)))
        for doc_index in postings:
            tf = docs[doc_index][term]
            scores[doc_index] += idf * (
                10**9 * tf // (1000 * tf + k1_tenths * norms[doc_index])
            )
    return scores


def brute_force_top_k(rows, queries, k, **bm25_params):
    for query_id, query in queries:
        scored = zip(
            reference_bm25_scores([text for _, text in rows], query, **bm25_params),
            (doc_id for doc_id, _ in rows),
        )
        top_k = sorted(
            scored, key=lambda pair: (-pair[0], pair[1] is not None, pair[1])
        )[:k]
        yield from (
            (query_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(top_k, 1)
            if score
        )


def make_topic_texts(rng, n_texts):
    """Generate texts where text n uses the vocabulary of topic n % 8 plus stop words shared by all topics."""
    topics = [
        [f"t{topic}w{word}" for word in range(12)] + ["the", "of"] * 6
        for topic in range(8)
    ]
    return [
        " ".join(rng.choices(topics[n % 8], k=rng.randint(20, 40)))
        for n in range(n_texts)
    ]


def opened(texts, query, options):
    posting_lists = build_posting_lists(
        pa.array(texts), len(texts), sum(len(text.split()) for text in texts), options
    )
    posting_lists = posting_lists.filter(
        pc.is_in(posting_lists["term"], pa.array(query.split()))
    ).sort_by("rank")
    weights = np.floor(
        1000
        * np.log((2 * len(texts) + 2) / (2 * posting_lists["n_docs"].to_numpy() + 1))
    ).astype(int)
    return (
        BlockedPostingLists(posting_lists, options.block_docs),
        np.arange(len(posting_lists)),
        weights,
    )


@pytest.mark.parametrize("block_docs, width", [(1, 1), (3, 5), (8, 128), (500, 16)])
def test_block_skipping_returns_exact_top_k(block_docs, width):
    rng = random.Random(width)
    texts = [
        random_text(rng, rng.randint(1, 40), syllables=("ka", "lo", "mi"))
        for _ in range(200)
    ] * 2
    for _ in range(25):
        query, k = random_text(
            rng, rng.randint(1, 12), syllables=("ka", "lo", "mi")
        ), rng.randint(1, 9)
        shard, terms, weights = opened(
            texts, query, IndexOptions(block_docs=block_docs, summary_width=width)
        )
        scores = np.array(reference_bm25_scores(texts, query))
        expected = [
            doc for doc in np.argsort(-scores, kind="stable")[:k] if scores[doc]
        ]
        assert [list(values) for values in shard.best(terms, weights, k, 1)] == [
            expected,
            list(scores[expected]),
        ]


def test_blocks_cluster_similar_documents_and_most_are_skipped():
    shard, terms, weights = opened(
        make_topic_texts(random.Random(0), 2000),
        "the of t3w1 t3w2 t5w1",
        IndexOptions(),
    )
    most_frequent_term_blocks = np.split(shard.members, shard.block_starts[1:])[
        : shard.n_blocks[0]
    ]
    assert np.mean([len(set(block % 8)) for block in most_frequent_term_blocks]) < 1.5
    shard.best(terms, weights, 5, 1)
    assert shard.n_blocks_read < 0.15 * shard.n_blocks.sum()


def test_sharded_batched_search_matches_brute_force(spark, tmp_path, many_partitions):
    rng = random.Random(1)
    texts = make_topic_texts(rng, 400) + ["the t1w1 copied many times"] * 200
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    queries = [*enumerate(make_topic_texts(rng, 12)), (-1, "Copied"), (-2, "t2w2")]
    folder = Folder(spark, str(tmp_path))
    LexicalIndex.build(
        corpus(spark, rows),
        folder,
        IndexOptions(k1_tenths=12, b_percent=75, shard_text_bytes=3000),
    )
    queries_df = spark.createDataFrame(queries, "query_id int, text string")
    result = LexicalIndex.open(folder).search(queries_df, k=7, max_batch_terms=60)
    assert_rows(result, brute_force_top_k(rows, queries, 7, k1_tenths=12, b=75))


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    long_text = random_text(random.Random(2), 200_000)
    rows = [*EDGE_CASE_ROWS, (6, f"{long_text} NEEDLE"), (7, "?!")]
    docs = corpus(spark, rows, "id", "term", "score", "shard", "n_terms")
    index = LexicalIndex.build(docs, Folder(spark, str(tmp_path / "odd")))
    queries = [
        (1, None),
        (2, ""),
        (3, "unknown"),
        (4, "twice"),
        (None, "ID 日本語 ünïcödé"),
        (5, "needle"),
        (6, long_text),
    ]
    queries_df = corpus(
        spark, [*queries, (4, "twice"), (5, "at")], "terms", "floor", "rank"
    )
    queries[5] = (5, "needle at")
    assert_rows(
        index.search(queries_df, 3, "doc_id"), brute_force_top_k(rows, queries, 3)
    )
    assert index.search(queries_df.limit(0), 3, "doc_id").count() == 0
    assert (
        LexicalIndex.build(docs.limit(0), Folder(spark, str(tmp_path / "none")))
        .search(queries_df, 3, "doc_id")
        .isEmpty()
    )


def test_benchmark_search_matches_reference_sql(spark, small_data):
    assert_matches_sql(
        benchmark_search(spark, small_data), TOP_DOCUMENTS_PER_ITEM, small_data
    )
