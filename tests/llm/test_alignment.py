import random
from collections import Counter
from functools import cache, reduce
from hashlib import sha256
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskframe.llm.alignment import align, describe_alignments, link_counts, with_groups
from riskframe.llm.fragments import Fragment, fragments_between
from riskframe.llm.jobs import token_alignment
from riskframe.llm.tokenizer_pair import TokenizerPair
from riskframe.llm.vocabularies import (
    BYTE_TOKENIZER,
    PIECE_MODEL,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)
from riskframe.sources.folders import Folder
from tests.helpers import assert_rows
from tests.llm.samples import EDGE_CASE_ROWS, corpus, random_text

TEXT_FRAGMENTS = [
    *"   \n\t\r'.-7éß日𝒳\x00\x1f\x85\xa0\u2003\u3000«",
    "s",
    "the",
    "tokenization",
    "<s>",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair(
        resolve_tokenizer_path(BYTE_TOKENIZER), resolve_tokenizer_path(PIECE_MODEL)
    )


@cache
def libraries():
    byte_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_TOKENIZER)))
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL))
    )


def reference_tokens(text):
    """Return (token ID, byte length) pairs for tokenizers A and B, encoding the whole text in one call each."""
    byte_tokenizer, sp_model = libraries()
    if not text or "▁" in text:
        return [], []
    encoding = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = sp_model.encode(text)
    b_tokens = [
        (
            b_id,
            (
                1
                if sp_model.is_byte(b_id)
                else len(sp_model.id_to_piece(b_id).replace("▁", " ").encode())
            ),
        )
        for b_id in b_ids
    ]
    return list(zip(encoding.ids, map(len, encoding.tokens))), b_tokens


def reference_alignment(text):
    """Compute token counts, groups and links from the pair of tokens that covers each byte."""
    a_tokens, b_tokens = reference_tokens(text)
    byte_to_token = (
        [index for index, (_, length) in enumerate(side) for _ in range(length)]
        for side in (a_tokens, b_tokens)
    )
    links = [link for link, _ in groupby(zip(*byte_to_token, strict=True))]
    groups = []
    for i, j in links:
        if not groups or i not in groups[-1][0] and j not in groups[-1][1]:
            groups.append(({}, {}))
        groups[-1][0][i], groups[-1][1][j] = str(a_tokens[i][0]), str(b_tokens[j][0])
    serialized = ";".join(
        "|".join(",".join(side.values()) for side in group) for group in groups
    )
    return (
        len(a_tokens),
        len(b_tokens),
        len(groups),
        serialized,
        [(a_tokens[i][0], b_tokens[j][0]) for i, j in links],
    )


def brute_force_alignment_stats(rows):
    alignments = [reference_alignment(text) for _, text in rows]
    counts = Counter(link for *_, links in alignments for link in set(links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, _), (*stats, links) in zip(rows, alignments):
        n_best = sum(counts[link] == max_counts[link[0]] for link in links)
        yield doc_id, *stats, len(links), n_best, sum(counts[link] for link in links)


def measured(docs, pair, path, max_broadcast_pairs=10**6, **align_options):
    folder = Folder(docs.sparkSession, str(path))
    alignments = align(docs, pair, folder, **align_options)
    counts = folder.write_table("counts", link_counts(alignments, pair))
    return describe_alignments(
        with_groups(alignments, pair), counts, pair, max_broadcast_pairs
    ).drop("groups_sha256")


offsets = st.sets(st.integers(1, 29)).map(
    lambda boundaries: np.array([*sorted(boundaries), 30])
)


@given(offsets, offsets, offsets, st.randoms())
def test_fragment_merge_is_associative_for_any_split(a_ends, b_ends, split_points, rng):
    def make_fragments(chunk_ends):
        ids = [np.arange(len(ends), dtype=np.uint16) for ends in (a_ends, b_ends)]
        return list(
            fragments_between(
                ids,
                (a_ends, b_ends),
                np.array([0, *chunk_ends[:-1]]),
                np.array(chunk_ends),
            )
        )

    (whole,), parts, broken = (
        make_fragments([30]),
        make_fragments(split_points),
        Fragment(is_broken=True),
    )
    parts.insert(rng.randint(0, len(parts)), Fragment())
    assert (
        reduce(lambda left, right: left.then(right, 2), [*parts, broken, *parts])
        == broken
    )
    while len(parts) > 1:
        i = rng.randrange(len(parts) - 1)
        parts[i : i + 2] = [parts[i].then(parts[i + 1], 2)]
    assert parts == [whole]


def test_per_word_encoding_matches_whole_text_encoding():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(3000)
    ]
    pair = TokenizerPair(
        resolve_tokenizer_path(BYTE_TOKENIZER), resolve_tokenizer_path(PIECE_MODEL)
    )
    for side, (ids, starts) in enumerate(
        pair.encode(pa.array([f" {text}" for text in texts]))
    ):
        for text, token_ids in zip(texts, np.split(ids, starts[1:-1]), strict=True):
            assert token_ids.tolist() == [
                token_id for token_id, _ in reference_tokens(text)[side]
            ], repr(text)


def test_small_chunk_size_and_broadcast_limit_do_not_affect_results(
    spark, pair, tmp_path, many_partitions
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=n_parts)) for n_parts in range(0, 90, 2)
    ]
    rows = [
        *enumerate([*texts, "x" * 300 + " y", f"{texts[-1]}▁{texts[-2]}"]),
        (44, texts[-1]),
    ]
    stats_df = measured(
        corpus(spark, rows),
        pair,
        tmp_path,
        max_broadcast_pairs=20,
        chunk_bytes=7,
        fan_in=3,
    )
    assert_rows(stats_df, brute_force_alignment_stats(rows))
    assert (
        spark.read.parquet(str(tmp_path / "chunks")).agg({"height": "max"}).first()[0]
        >= 3
    )


def test_handles_edge_case_rows_and_empty_table(spark, pair, tmp_path):
    long_text = random_text(random.Random(2), 60_000)
    rows = [
        *EDGE_CASE_ROWS,
        (6, "a ▁ that B reads as a space"),
        (None, long_text),
        (None, long_text),
    ]
    docs = corpus(spark, rows, "id", "row", "a_ids", "n_a", "groups")
    assert_rows(
        measured(docs, pair, tmp_path / "odd"), brute_force_alignment_stats(rows)
    )
    assert measured(docs.limit(0), pair, tmp_path / "empty").count() == 0


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="must be byte-level"):
        TokenizerPair(
            resolve_tokenizer_path(WORD_TOKENIZER), resolve_tokenizer_path(PIECE_MODEL)
        )


def test_token_alignment_job_matches_brute_force(spark, tiny_data):
    docs = pd.read_parquet(f"{tiny_data}/documents.parquet")
    expected = [
        (*row[:4], *row[5:], row[4] and sha256(row[4].encode()).hexdigest())
        for row in brute_force_alignment_stats(list(zip(docs.doc_id, docs.text)))
    ]
    assert_rows(token_alignment(spark, tiny_data), expected)
