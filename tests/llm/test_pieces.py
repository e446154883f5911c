import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from riskframe.llm import pieces
from riskframe.llm.arrays import mix64_scalar
from riskframe.llm.pieces import PieceModel, decode_pieces, encode_pieces
from riskframe.llm.vocabularies import PIECE_MODEL, resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_ROWS, corpus, numbered, random_text


@pytest.fixture(scope="module")
def model():
    return PieceModel(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(resolve_tokenizer_path(PIECE_MODEL)))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    fragments = [
        *"aeinst   \n\r\t.-=1é日",
        "the",
        "ing",
        "tion",
        "<s>",
        "\N{MUSICAL SYMBOL G CLEF}",
        "\x00",
        "ﬁ",
    ]
    samples = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    return [
        *samples,
        "a" * 1000,
        " " * 700,
        "=" * 300,
        random_text(rng, 300).replace(" ", ""),
    ]


def encoded(model, texts, dropout, first_key=0):
    keys = pa.array(range(first_key, first_key + 10**6 * len(texts), 10**6))
    return model.encode(pa.array(texts), keys, dropout).to_pylist()


def test_ids_match_sentencepiece_without_dropout(model, library, texts):
    assert encoded(model, texts, 0) == library.encode(texts)


def reference_bpe_dropout(processor, text, key, dropout):
    """Encode text with naive BPE-dropout over the SentencePiece vocabulary, rescanning adjacent pairs after each merge."""
    space_marker = "\N{LOWER ONE EIGHTH BLOCK}"
    piece_to_id = processor.piece_to_id
    symbols = list(enumerate(f" {text}".replace(" ", space_marker)))

    def iter_merge_candidates():
        for index, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            random_value = (
                mix64_scalar(
                    (key + offset)
                    ^ (piece_to_id(left) * processor.vocab_size() + piece_to_id(right))
                    << 28
                )
                / 2**64
            )
            if (
                piece_to_id(left + right) != processor.unk_id()
                and random_value >= dropout
            ):
                yield -processor.get_score(piece_to_id(left + right)), index

    while best_merge := min(iter_merge_candidates(), default=None):
        (offset, left), (_, right) = symbols[best_merge[1] : best_merge[1] + 2]
        symbols[best_merge[1] : best_merge[1] + 2] = [(offset, left + right)]
    return [piece_to_id(piece) for _, piece in symbols]


@pytest.mark.parametrize("dropout", [0.1, 0.5])
def test_dropout_matches_reference_implementation(model, library, dropout):
    rng = random.Random(7)
    texts = [random_text(rng, rng.randint(1, 12)) for _ in range(60)] + [
        "a" * 300,
        "  two  spaces ",
    ]
    expected = [
        reference_bpe_dropout(library, text, 10**6 * index, dropout)
        for index, text in enumerate(texts)
    ]
    assert encoded(model, texts, dropout) == expected != library.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_every_segmentation_decodes_losslessly(model, library, texts, dropout):
    texts = [*texts, "\N{LOWER ONE EIGHTH BLOCK}a \N{LOWER ONE EIGHTH BLOCK}"]
    ids = encoded(model, texts, dropout)
    assert (
        library.decode(ids)
        == model.decode(pa.array(ids)).cast(pa.string()).to_pylist()
        == texts
    )


def test_each_merge_is_skipped_at_the_dropout_rate(model):
    # " a" has two symbols and one possible merge.
    (ids,) = encoded(model, [" ".join("a" * 20_000)], 0.1)
    assert len(ids) == pytest.approx(22_000, abs=150)
    assert len(set(map(tuple, encoded(model, ["internationalization"] * 50, 0.1)))) > 10


def test_heap_and_lock_step_encoders_skip_same_merges(model, texts, monkeypatch):
    expected = encoded(model, texts, 0.3)
    monkeypatch.setattr(pieces, "_LOCK_STEP_LENGTHS", (2,))
    assert encoded(model, texts, 0.3) == expected


def test_ids_depend_on_seed_and_document_but_not_on_partitioning(spark, model):
    docs = numbered(spark, [random_text(random.Random(2), 50)] * 20)

    def collect_piece_ids(df, seed):
        return [
            row.piece_ids
            for row in encode_pieces(df, model, seed=seed).orderBy("doc_id").collect()
        ]

    baseline_ids = collect_piece_ids(docs, 1)
    assert (
        baseline_ids
        == collect_piece_ids(docs.repartition(3), 1)
        != collect_piece_ids(docs, 2)
    )
    assert len(set(map(tuple, baseline_ids))) == 20


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs = corpus(
        spark,
        [*EDGE_CASE_ROWS, (6, random_text(random.Random(3), 100_000))],
        "piece_ids",
        "lossless",
    )
    result = encode_pieces(docs, model)
    rows = result.withColumn(
        "decoded", decode_pieces(col("piece_ids"), model)
    ).collect()
    assert result.columns == docs.columns and len(rows) == len(EDGE_CASE_ROWS) + 1
    assert all(row.lossless and row.decoded == (row.text or "") for row in rows)
    assert (
        rows[0].piece_ids == rows[1].piece_ids == []
        and rows[3].piece_ids == rows[4].piece_ids
    )
    assert encode_pieces(docs.limit(0), model).count() == 0
    with pytest.raises(ValueError, match="dropout"):
        encode_pieces(docs, model, dropout=2)


def test_decode_skips_invalid_ids_and_replaces_invalid_utf8(spark, model, library):
    cases = [
        None,
        [],
        [1, *library.encode("hi"), None, -5, 10**6, 2],
        [library.piece_to_id("<0xFF>")],
    ]
    ids_df = spark.createDataFrame([[case] for case in cases], "ids array<int>")
    decoded = [
        text for (text,) in ids_df.select(decode_pieces(col("ids"), model)).collect()
    ]
    assert decoded == ["", "", "hi", "\N{REPLACEMENT CHARACTER}"]
