"""Test the corpus jobs on sample tables against reference libraries, brute-force results and held-out labels."""

import re
import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

from riskframe.cli import discover_jobs
from riskframe.llm import jobs
from riskframe.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from riskframe.llm.vocabularies import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)
from riskframe.session import parallel_map
from tests.helpers import assert_rows, collect_by_key
from tests.llm.samples import EDGE_CASE_ROWS
from tests.llm.test_decontamination import plain
from tests.llm.test_jaccard import (
    brute_force_links,
    shingles,
    label_connected_components,
)
from tests.llm.test_neighbours import cosine_similarities
from tests.llm.test_secrets import plain_spans
from tests.llm.test_token_store import reference_token_ids


@pytest.fixture(scope="module")
def docs(small_data):
    return (
        pd.read_parquet(f"{small_data}/documents.parquet")
        .sort_values("doc_id")
        .fillna({"text": ""})
    )


def in_kind_order(text):
    return sorted(
        find_pattern_spans(text),
        key=lambda span: (span.start, PATTERN_KINDS.index(span.kind)),
    )


@pytest.mark.parametrize(
    "job, find", [(jobs.secret_scan, plain_spans), (jobs.pii_scan, in_kind_order)]
)
def test_scan_reports_match_reference_spans(spark, small_data, docs, job, find):
    report = job(spark, small_data)
    rows_by_id = collect_by_key(report, "doc_id")
    assert len(rows_by_id) == len(docs)
    for doc_id, text in zip(docs.doc_id, docs.text):
        row, spans = rows_by_id[doc_id], [
            f"{kind}:{start}:{end}" for start, end, kind in find(text)
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
        assert not row.spans or spans or re.search("[0-9]{4}", text)
        assert all(
            row[column] == sum(span.startswith(column[2:]) for span in spans)
            for column in report.columns[1:-2]
        )


def test_language_id_accuracy(spark, large_data):
    predictions = jobs.language_id(spark, large_data).toPandas()
    docs = predictions.merge(
        pd.read_parquet(f"{large_data}/documents.parquet"), how="right"
    )
    pages = predictions.merge(
        pd.read_parquet(f"{large_data}/pages.parquet"), how="right"
    )
    assert len(predictions) == len(docs) + len(pages)
    assert (docs.language == docs.lang).mean() > 0.99
    declared = pages.html.str.extract('lang="(..)"')[0]
    assert (pages.language == declared).mean() >= max(
        0.99, (pages.text_language == declared).mean()
    )


def test_benchmark_leaks_match_substring_search(spark, small_data, docs):
    items = pd.read_parquet(f"{small_data}/benchmark.parquet")
    texts = dict(zip(docs.doc_id, map(plain, docs.text)))
    items = zip(items.item_id, map(plain, items.text))
    expected = [
        (doc_id, item_id, 0)
        for item_id, item in items
        for doc_id in texts
        if item in texts[doc_id]
    ]
    assert_rows(
        jobs.benchmark_leaks(spark, small_data).select("doc_id", "item_id", "distance"),
        expected,
    )


def test_toxicity_scores_have_high_auc_without_label_leakage(
    spark, small_data, docs, tmp_path
):
    labels = pd.read_parquet(f"{small_data}/labels.parquet")
    scores = jobs.toxicity_scores(spark, small_data).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert list(scores.predicted) == list(scores.score >= 0.5)
    held_out = scores[scores.held_out].merge(labels)
    clean_scores, toxic_scores = (
        held_out.score[held_out.toxic == label].to_numpy() for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.9

    labels.loc[labels.doc_id.isin(held_out.doc_id), "toxic"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    docs[["doc_id", "text"]].to_parquet(tmp_path / "documents.parquet")
    assert_rows(
        jobs.toxicity_scores(spark, str(tmp_path)), scores.itertuples(index=False)
    )


def test_token_files_and_counts_match_reference_tokenizer(
    spark, small_data, docs, tmp_path
):
    token_ids = reference_token_ids(WORD_TOKENIZER, docs.text)
    sizes = [len(ids) + 1 for ids in token_ids]
    checksums = [zlib.crc32(np.array([*ids, 2], "<u4").tobytes()) for ids in token_ids]
    token_index = jobs.token_files(spark, small_data, str(tmp_path))
    assert_rows(
        token_index, zip(docs.doc_id, accumulate([0, *sizes]), sizes, checksums)
    )
    counts = [
        (doc_id, len(text.encode()), size - 1, size > 2049)
        for doc_id, text, size in zip(docs.doc_id, docs.text, sizes)
    ]
    assert_rows(jobs.token_counts(spark, small_data).drop("chars_within_limit"), counts)


def test_jaccard_groups_match_brute_force(spark, small_data, docs):
    labels = label_connected_components(len(docs), brute_force_links(docs.text, 80))
    expected = zip(
        docs.doc_id,
        (len(shingles(text)) for text in docs.text),
        docs.doc_id.iloc[labels],
    )
    assert_rows(jobs.jaccard_groups(spark, small_data).drop("component_size"), expected)


def test_embedding_neighbours_recall(spark, large_data):
    embeddings = pd.read_parquet(f"{large_data}/embeddings.parquet")
    exact_scores = pd.DataFrame(
        cosine_similarities(np.stack(embeddings.embedding).astype(float)),
        embeddings.vec_id,
        embeddings.vec_id,
    )
    expected = {
        (query_id, vec_id)
        for query_id in embeddings.vec_id[embeddings.vec_id % 50 == 0]
        for vec_id in exact_scores[query_id].nlargest(5).index
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in jobs.embedding_neighbours(spark, large_data).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_piece_ids_round_trip_with_dropout(spark, small_data, docs):
    processor = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL))
    )
    rows = jobs.piece_ids(spark, small_data).orderBy("doc_id").collect()
    assert processor.decode([row.piece_ids for row in rows if row.lossless]) == list(
        docs.text
    )
    assert sum(row.n_pieces for row in rows) > sum(
        map(len, processor.encode(list(docs.text)))
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_all_jobs_handle_edge_case_rows_and_empty_input(spark, tmp_path, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tables = {
        "documents": [
            "*",
            "if(doc_id = 4, 'en', NULL) AS lang",
            "string(NULL) AS source",
            "-1L AS n_chars",
        ],
        "pages": ["doc_id AS page_id", "text AS url", "text AS html"],
        "benchmark": ["doc_id AS item_id", "text"],
        "labels": ["doc_id", "int(doc_id % 3) AS toxic"],
        "embeddings": [
            "50 * doc_id AS vec_id",
            "array(float(length(text)), 1F) AS embedding",
        ],
    }
    for name, columns in tables.items():
        docs.selectExpr(*columns).write.parquet(str(tmp_path / f"{name}.parquet"))
    jobs_by_name = discover_jobs([jobs])
    row_counts = parallel_map(
        spark,
        lambda job: len(job(spark, str(tmp_path)).collect()),
        jobs_by_name.values(),
    )
    row_count_overrides = {
        "language_id": 16,
        "benchmark_leaks": 5,
        "embedding_neighbours": 12,
        "benchmark_search": 7,
    }
    assert dict(zip(jobs_by_name, row_counts)) == {
        name: row_count_overrides.get(name, 8) if rows else 0 for name in jobs_by_name
    }


def test_cli_discovers_all_jobs():
    assert len(discover_jobs([jobs])) == 13
