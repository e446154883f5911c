"""Convert raw documents to training-ready token IDs: filter, deduplicate, decontaminate, redact and tokenize.

Each stage consumes the previous stage's output. All but the last preserve the input schema, including extra columns.
Every stage processes the full text without truncation and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, xxhash64

from riskframe.functions.sql import idents
from riskframe.llm.decontamination import find_leaks
from riskframe.llm.jaccard import drop_near_duplicates
from riskframe.llm.language import UNDETERMINED, TrigramModel, identify_languages
from riskframe.llm.pieces import PieceModel, encode_pieces
from riskframe.llm.pii import redact_pii
from riskframe.llm.secrets import secret_spans
from riskframe.llm.vocabularies import PIECE_MODEL, resolve_tokenizer_path
from riskframe.operators.joins import broadcast_if_small, join_lookup
from riskframe.sources.folders import publish
from riskframe.sources.tables import read_table

MIN_LANGUAGE_CONFIDENCE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that match a language labelled in `lang` with at least `MIN_LANGUAGE_CONFIDENCE`.

    Texts without letters are dropped, including NULL and empty texts. A NULL `lang` or `source` does not exclude a
    document. If `lang` provides no training examples, all documents are returned.
    """
    keyed_df = _with_row_key(docs)
    model = TrigramModel.fit(docs)
    if not model.languages:
        return docs
    input_df = keyed_df.select("key", "row.text", "row.source")
    lang_df = identify_languages(input_df, model, ["key"], address_col="source")
    rejected_df = lang_df.filter(
        (col("language") == UNDETERMINED)
        | (col("confidence") < MIN_LANGUAGE_CONFIDENCE)
    )
    return _drop_rejected(keyed_df, rejected_df)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping the smallest `doc_id` in each group.

    Texts without words, including NULL and empty texts, are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. NULL and empty texts are kept."""
    keyed_df = _with_row_key(docs)
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _drop_rejected(
        keyed_df,
        find_leaks(keyed_df.select("key", "row.text"), benchmark_df, id_col="key"),
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with placeholders and update `n_chars`. NULL and empty texts are unchanged."""
    return redact_pii(docs, secrets=secret_spans()).withColumn(
        "n_chars", length("text").cast("long")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into `piece_ids` and flag lossless round trips. NULL and empty texts produce no tokens."""
    encoded_df = encode_pieces(docs, PieceModel(resolve_tokenizer_path(PIECE_MODEL)))
    return encoded_df.select(
        "doc_id",
        "piece_ids",
        size("piece_ids").cast("long").alias("n_pieces"),
        "lossless",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on `documents`, materializing each stage's output as a table named after the stage."""
    docs = read_table(spark, sf_dir, "documents")
    with publish(spark, output) as folder:
        for name, stage in STAGES:
            docs = folder.write_table(name, stage(spark, docs, sf_dir))
    return docs


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Wrap each document in a `row` struct and add a join `key` that handles NULL or duplicate `doc_id` values."""
    key = struct("doc_id", xxhash64("text", "source").alias("content"))
    return docs.select(key.alias("key"), struct(*idents(docs.columns)).alias("row"))


def _drop_rejected(df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return join_lookup(
        df, broadcast_if_small(rejected_df.select("key").distinct()), ["key"], "anti"
    ).select("row.*")
