import random
import time
import unicodedata

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence
from tokenizers import Tokenizer

from riskframe.llm.prefix_counts import (
    PrefixCounter,
    chars_within_budget,
    tokens_in_prefix,
    total_tokens,
    truncate,
    with_prefix_counts,
    with_token_budget,
)
from riskframe.llm.vocabularies import WORD_TOKENIZER, resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_ROWS, corpus, numbered, random_text


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_TOKENIZER)))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def test_prefix_counts_match_tokenizer(count):
    rng = random.Random(1)
    marks = [
        "\N{COMBINING ACUTE ACCENT}",
        "\N{COMBINING DOT BELOW}",
        "\N{COMBINING LONG SOLIDUS OVERLAY}",
    ]
    jamo = [
        "\N{HANGUL CHOSEONG KIYEOK}",
        "\N{HANGUL JUNGSEONG A}",
        "\N{HANGUL JONGSEONG KIYEOK}",
    ]
    fragments = [
        *"ae''slrvT  \n\x1c\x85İΣß1½!<=日😀",
        *marks,
        *jamo,
        "'re",
        "the",
        "ing",
        "<|endoftext|>",
        "<|startof",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(600)]
    texts += [
        "".join(chr(rng.randrange(0xD000)) for _ in range(20)) for _ in range(200)
    ]
    texts += [
        random_text(rng, 100),
        random_text(rng, 60).replace(" ", ""),
        "a" * 200,
        "!" * 200,
        "ha" * 100,
    ]
    (prefix_counts,) = PrefixCounter(resolve_tokenizer_path(WORD_TOKENIZER)).count(
        pa.array(texts)
    )
    for text, counts in zip(texts, prefix_counts.to_pylist(), strict=True):
        assert counts == [count(text[:stop]) for stop in range(len(text) + 1)], text


def test_prefix_counts_match_tokenizer_for_combining_sequences(count):
    rng = random.Random(3)
    marks = [
        char
        for char in map(chr, range(0x2000))
        if unicodedata.combining(unicodedata.normalize("NFD", char)[0])
    ]
    # Combining marks that compose with letters, decompose into two marks, or merge into longer vocabulary tokens.
    special_marks = "\u0301\u0308\u0313\u0323\u0338\u0344\u0345\u0f73\u0e38\u0e48\u0e49\u094d\u093c\u064e\u0651"
    sequences = [
        rng.choice(["", "a", "ǖ", "α", "İ", "'", "it's", "=", "7", "ก", "क", "가"])
        + "".join(
            rng.choices(
                rng.sample(special_marks, 4) + rng.sample(marks, n % 4),
                k=rng.randint(5, 40),
            )
        )
        for n in range(300)
    ]
    texts = [a + b for a, b in zip(sequences, sequences[1:])] + [
        f"{sequences[0]}{suffix}" for suffix in special_marks
    ]
    (prefix_counts,) = PrefixCounter(resolve_tokenizer_path(WORD_TOKENIZER)).count(
        pa.array(texts)
    )
    for text, counts in zip(texts, prefix_counts.to_pylist(), strict=True):
        assert counts == [count(text[:stop]) for stop in range(len(text) + 1)], ascii(
            text
        )


def test_counts_long_combining_sequences_within_time_limit(count):
    random_marks = "".join(
        map(chr, random.Random(4).choices(range(0x300, 0x33E), k=30_000))
    )
    texts = ["e" + "\u0301\u0323" * 50_000, f"e{random_marks}"]
    start = time.process_time()
    (prefix_counts,) = PrefixCounter(resolve_tokenizer_path(WORD_TOKENIZER)).count(
        pa.array(texts)
    )
    assert time.process_time() - start < 30
    for text, counts in zip(texts, prefix_counts.to_pylist()):
        assert [counts[stop] for stop in (999, 20_000, -1)] == [
            count(text[:stop]) for stop in (999, 20_000, None)
        ]


def test_with_token_budget_matches_stored_prefix_counts(spark):
    docs = corpus(
        spark, [*EDGE_CASE_ROWS, (6, random_text(random.Random(5), 99))], "n_tokens"
    )
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    result_df = with_prefix_counts(with_token_budget(docs, path, 3), path)
    counts = col("prefix_counts")
    rows = result_df.select(
        "n_tokens",
        "chars_within_budget",
        total_tokens(counts),
        chars_within_budget(counts, 3),
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and all(
        row[:2] == row[2:] for row in rows
    )


def test_truncate_and_tokens_in_prefix_match_tokenizer(spark, count):
    text = "Internationalization isn't straightforward, unfortunately."
    docs = with_prefix_counts(
        numbered(spark, [text]), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    counts, n = col("prefix_counts"), col("n")
    result_df = docs.withColumn("n", explode(sequence(lit(-1), lit(70))))
    result_df = result_df.select(
        n, truncate(col("text"), counts, n), tokens_in_prefix(counts, n)
    )
    for limit, truncated, n_tokens in result_df.collect():
        prefixes_within_budget = [
            text[:stop] for stop in range(len(text) + 1) if count(text[:stop]) <= limit
        ]
        assert (truncated, n_tokens) == (
            max(prefixes_within_budget, default=None),
            count(text[: max(limit, 0)]),
        )


def test_handles_edge_case_rows_and_empty_input(spark, count):
    long_text = random_text(random.Random(2), 100_000)
    docs = corpus(
        spark,
        [*EDGE_CASE_ROWS, (6, long_text), (7, long_text[:50_000].replace(" ", ""))],
        "prefix_counts",
    )
    result_df = with_prefix_counts(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    rows = result_df.select(
        "text", F.size("prefix_counts"), total_tokens(col("prefix_counts"))
    ).collect()
    assert result_df.columns == docs.columns and len(rows) == len(EDGE_CASE_ROWS) + 2
    assert all(
        (size, n_tokens) == (len(text or "") + 1, count(text or ""))
        for text, size, n_tokens in rows
    )
    assert (
        with_prefix_counts(
            docs.limit(0), resolve_tokenizer_path(WORD_TOKENIZER)
        ).count()
        == 0
    )


def test_rejects_non_word_level_tokenizer():
    with pytest.raises(ValueError, match="not a word-level"):
        PrefixCounter(resolve_tokenizer_path("byte_bpe_50k.json"))
