"""Jobs that each run one corpus operator over the full tables in an input folder."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from riskframe.llm.alignment import align, describe_alignments, link_counts
from riskframe.llm.decontamination import find_leaks
from riskframe.llm.fingerprints import ScaledSketch, to_hex, with_fingerprints
from riskframe.llm.jaccard import JoinSettings, near_duplicate_groups
from riskframe.llm.language import (
    TrigramModel,
    identify_languages,
    extract_text_and_language,
)
from riskframe.llm.lexical_search import IndexOptions, LexicalIndex
from riskframe.llm.neighbours import IndexSettings, nearest_neighbours
from riskframe.llm.pieces import PieceModel, encode_pieces
from riskframe.llm.pii import find_pii
from riskframe.llm.pii_patterns import PATTERN_KINDS as PII_PATTERN_KINDS
from riskframe.llm.prefix_counts import with_token_budget
from riskframe.llm.secrets import PATTERN_KINDS as SECRET_PATTERN_KINDS
from riskframe.llm.secrets import find_secrets
from riskframe.llm.tasks import text_or_empty
from riskframe.llm.token_store import TokenStore
from riskframe.llm.tokenizer_pair import TokenizerPair
from riskframe.llm.toxicity import fit_toxicity, score_toxicity
from riskframe.llm.vocabularies import (
    BYTE_TOKENIZER,
    PIECE_MODEL,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)
from riskframe.sources.folders import publish
from riskframe.sources.tables import read_table


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, using pattern matching and a randomness test for key-like tokens."""
    findings = find_secrets(read_table(spark, data_dir, "documents"))
    return findings.select(
        "doc_id", *_span_report(col("secrets"), SECRET_PATTERN_KINDS)
    )


def language_id(
    spark: SparkSession, data_dir: str, max_fit_rows: int = 5_000
) -> DataFrame:
    """Identify the language of every document and web page from its text, declared language and URL.

    The text model is fitted on the `lang` labels of at most `max_fit_rows` documents. Each row has either `doc_id` or
    `page_id`, depending on its source table; the other is NULL.
    """
    docs = read_table(spark, data_dir, "documents")
    pages = extract_text_and_language(read_table(spark, data_dir, "pages"))
    texts = docs.select("doc_id", "text", col("source").alias("url")).unionByName(
        pages.select("page_id", "text", "url", "declared"), allowMissingColumns=True
    )
    model = TrigramModel.fit(docs, max_rows=max_fit_rows)
    return identify_languages(
        texts, model, ["doc_id", "page_id"], address_col="url", declared_col="declared"
    )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, error_percent: int = 10, **limits: int
) -> DataFrame:
    """Find documents that contain an exact or fuzzy match of a benchmark item, with the match positions.

    `limits` are passed to `find_leaks`: min_edited_chars, min_item_chars, max_block_chars and blocks_per_scan.
    """
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_leaks(docs, benchmark, error_percent, **limits)


def pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for PII, using pattern matching and the span model."""
    findings = find_pii(read_table(spark, data_dir, "documents"))
    return findings.select("doc_id", *_span_report(col("pii"), PII_PATTERN_KINDS))


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = 5,
    threshold: float = 0.5,
    **fit_bounds: int,
) -> DataFrame:
    """Score every document for toxicity. One of `n_folds` folds is held out from training for evaluation.

    `fit_bounds` are passed to `fit_toxicity`: max_rows and max_text_bytes.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % n_folds == 0
    scored = score_toxicity(
        docs, fit_toxicity(docs, labels.filter(~held_out), **fit_bounds)
    )
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str = WORD_TOKENIZER,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus as packed token ids, then read it back to return each document's offset, length and checksum."""
    with publish(spark, output) as run:
        store = TokenStore(run)
        store.write(
            read_table(spark, data_dir, "documents"),
            resolve_tokenizer_path(tokenizer),
            end_id,
        )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def jaccard_groups(
    spark: SparkSession, data_dir: str, width: int = 5, percent: int = 80
) -> DataFrame:
    """Group near-duplicate documents into connected components by the Jaccard similarity of their word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), JoinSettings(width, percent)
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 50, k: int = 5, **index
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is a multiple of `query_every`.

    `index` takes the fields of `IndexSettings`: target_recall, exact, max_fit_rows and so on.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings,
        embeddings.filter(col("vec_id") % query_every == 0),
        k,
        IndexSettings(**index),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = WORD_TOKENIZER,
    limit: int = 2048,
) -> DataFrame:
    """Count each document's tokens, and the characters that fit in a context window of `limit` tokens."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "n_bytes", octet_length(text_or_empty("text"))
    )
    return with_token_budget(docs, resolve_tokenizer_path(tokenizer), limit).select(
        "doc_id",
        col("n_bytes").cast("long"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
        col("chars_within_budget").alias("chars_within_limit"),
    )


def piece_ids(
    spark: SparkSession,
    data_dir: str,
    model: str = PIECE_MODEL,
    dropout: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Encode each document as SentencePiece ids with BPE-dropout, and check that they round-trip to its text."""
    encoded = encode_pieces(
        read_table(spark, data_dir, "documents"),
        PieceModel(resolve_tokenizer_path(model)),
        dropout,
        seed,
    )
    return encoded.select(
        "doc_id",
        "piece_ids",
        size("piece_ids").cast("long").alias("n_pieces"),
        "lossless",
    )


def benchmark_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 50,
    k1_tenths: int = 20,
    b_percent: int = 50,
) -> DataFrame:
    """Write a search index of the documents, and return the top `k` by BM25 for each benchmark item."""
    with publish(spark, output) as run:
        index = LexicalIndex.build(
            read_table(spark, data_dir, "documents"),
            run,
            IndexOptions(k1_tenths, b_percent),
        )
    return index.search(
        read_table(spark, data_dir, "benchmark"), k, "item_id"
    ).withColumnRenamed("query_id", "item_id")


def token_alignment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str = BYTE_TOKENIZER,
    model: str = PIECE_MODEL,
) -> DataFrame:
    """Align two tokenizations of each document, and report how typical its token links are of the corpus.

    Writes `alignments` and the vocabulary-level `link_counts`. A text without tokens has an empty digest.
    """
    tokenizers = TokenizerPair(
        resolve_tokenizer_path(tokenizer), resolve_tokenizer_path(model)
    )
    with publish(spark, output) as run:
        alignments = align(read_table(spark, data_dir, "documents"), tokenizers, run)
        counts = run.write_table("link_counts", link_counts(alignments, tokenizers))
    return describe_alignments(alignments, counts, tokenizers)


def document_fingerprints(
    spark: SparkSession, data_dir: str, width: int = 5, scale: int = 8
) -> DataFrame:
    """Fingerprint each document by sampling one in `scale` of its word shingles, for containment estimates."""
    docs = with_fingerprints(
        read_table(spark, data_dir, "documents"), ScaledSketch(width, scale)
    )
    return docs.select("doc_id", to_hex(col("fingerprint")).alias("fingerprint"))


def _span_report(spans: Column, pattern_kinds: Sequence[str]) -> list[Column]:
    """Build report columns: counts and a digest of the pattern matches, which are model-independent, and all spans."""

    def format_spans(items: Column) -> Column:
        return array_join(
            transform(
                items, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter(spans, lambda span: span.by_pattern)
    digest = sha2(format_spans(pattern_spans), 256)
    return [
        *map(count_matches, pattern_kinds),
        digest.alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
