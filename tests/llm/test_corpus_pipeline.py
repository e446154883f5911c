"""Tests for the corpus pipeline. All documents, including their PII and credentials, are synthetic."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from riskframe.llm.secrets import find_secrets
from riskframe.llm.vocabularies import PIECE_MODEL, resolve_tokenizer_path
from riskframe.sources.folders import get_published_folder
from tests.llm.samples import random_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CREDENTIAL = "api_key = made-up-1234"


def write_tables(spark, data_dir, doc_rows, benchmark_rows):
    docs = spark.createDataFrame(doc_rows, DOCUMENT_SCHEMA)
    names = (
        "key",
        "row",
        "language",
        "digest",
        "leaks",
        "pii",
        "secrets",
        "piece_ids",
        "a.b",
    )
    conflicting_columns = (f"'extra' AS `{name}`" for name in names)
    docs.selectExpr("*", *conflicting_columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_item = random_text(rng, 30)
    clean_texts = {doc_id: random_text(rng, 120) for doc_id in range(20)}
    texts = {
        **clean_texts,
        20: None,
        21: "",
        22: "совсем другой язык, которого никто не учил",
        30: clean_texts[0],
        31: f"{clean_texts[1]} {random_text(rng, 3)}",
        40: f"{random_text(rng, 50)} {benchmark_item.upper()[:-4]} {random_text(rng, 50)}",
        50: f"{random_text(rng, 50)} jane@example.com",
        51: f"{random_text(rng, 50)} {CREDENTIAL} and so on",
        60: random_text(rng, 100_000),
        None: random_text(rng, 50),
    }
    rows = [
        (
            doc_id,
            text,
            "en" if doc_id in clean_texts else None,
            rng.choice([None, "web"]),
            None,
        )
        for doc_id, text in texts.items()
    ]
    rows += [
        rows[2],
        (None, f"{benchmark_item} {random_text(rng, 50)}", None, None, None),
    ]
    docs = write_tables(spark, data_dir, rows, [(1, benchmark_item), (2, None)])
    result = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return docs, texts, result, get_published_folder(spark, f"{data_dir}/out")


def test_each_stage_drops_expected_documents_and_preserves_schema(finished):
    docs, _, _, stages = finished
    remaining_ids = [row.doc_id for row in docs.collect()]
    dropped_by_stage = {
        "language_id": [20, 21, 22],
        "near_duplicates": [2, 30, 31],
        "decontamination": [40, None],
        "pii": [],
    }
    for stage, dropped_ids in dropped_by_stage.items():
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        stage_df = stages.read_table(stage)
        assert stage_df.dtypes == docs.dtypes
        assert sorted((row.doc_id for row in stage_df.collect()), key=str) == sorted(
            remaining_ids, key=str
        )


def test_output_decodes_to_redacted_texts(finished):
    _, texts, result, stages = finished
    sp_model = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL))
    )
    expected = {
        doc_id: texts[doc_id].replace("jane@example.com", "<EMAIL>")
        for doc_id in [*range(20), 50, 60, None]
    }
    expected[51] = texts[51].replace(CREDENTIAL, "<SECRET>")
    assert {
        row.doc_id: sp_model.decode(row.piece_ids)
        for row in result.collect()
        if row.lossless
    } == expected
    assert all(
        row.n_chars == len(expected[row.doc_id])
        for row in stages.read_table("pii").collect()
    )


def test_redacts_all_credentials_in_sample_corpus(spark, small_data):
    docs = spark.read.parquet(f"{small_data}/documents.parquet")
    redacted_df = corpus_pipeline.redact_personal_data(spark, docs, small_data)
    n_before, n_after = (
        find_secrets(df).filter("size(secrets) > 0").count()
        for df in (docs, redacted_df)
    )
    assert n_before > 0 == n_after


def test_language_filter_keeps_all_documents_when_none_are_labeled(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some text", None, None, None)], DOCUMENT_SCHEMA)
    assert corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).count() == 1


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
