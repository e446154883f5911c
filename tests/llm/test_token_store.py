import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskframe.llm.patched_blocks import BLOCK, decode_blocks, encode_blocks
from riskframe.llm.token_store import TokenStore
from riskframe.llm.vocabularies import (
    WORD_TOKENIZER,
    TextEncoder,
    resolve_tokenizer_path,
)
from riskframe.sources.folders import Folder
from tests.helpers import get_executed_plan
from tests.llm.samples import EDGE_CASE_ROWS, corpus, random_text

END = 2


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@given(
    st.lists(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
        min_size=1,
        max_size=300,
    ),
    st.sampled_from([1, 50, 90, 100]),
)
def test_blocks_round_trip(values, percentile):
    data, block_offsets = encode_blocks(np.array(values * 3), percentile)
    assert decode_blocks(data, block_offsets)[: 3 * len(values)].tolist() == values * 3
    assert (
        decode_blocks(data, block_offsets[-1:])[0]
        == (values * 3)[BLOCK * (len(block_offsets) - 1)]
    )


def test_outlier_is_patched_without_increasing_block_bit_width():
    values = np.tile([1000, 1001, 1002, 1003], 32)
    values[4] = 1000 + (0x1234 << 2)
    data, _ = encode_blocks(values)
    assert data.tobytes() == (1000).to_bytes(4, "little") + bytes(
        [2, 1, 2, *[0b11100100] * 32, 4, 0x34, 0x12]
    )


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(1)
    fragments = [
        *"ab'sΣİ17!  \n\x1c\x85",
        "\N{COMBINING ACUTE ACCENT}",
        "\N{EN QUAD}",
        "<|endoftext|>",
        "<|",
        "the",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1000)]
    encoder = TextEncoder(resolve_tokenizer_path(WORD_TOKENIZER))
    ids, offsets = encoder.encode(pa.array(texts))
    assert encoder.by_words
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(WORD_TOKENIZER, texts)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_documents_and_windows_round_trip_in_order(
    spark, tmp_path, many_partitions, name
):
    rng = random.Random(2)
    rows = [
        *EDGE_CASE_ROWS,
        (6, random_text(rng, 60_000)),
        *((n, random_text(rng, 40)) for n in rng.sample(range(9, 999), 200)),
    ]
    store = TokenStore(Folder(spark, str(tmp_path)))
    store.write(
        corpus(spark, rows, "id", "part"),
        resolve_tokenizer_path(name),
        END,
        segment_text_bytes=2000,
    )

    stored_rows = store.documents().orderBy("start").collect()
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    expected = [
        (row[0], [*ids, END])
        for row, ids in zip(rows, reference_token_ids(name, [text for _, text in rows]))
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(row[0] for row in rows if row[0]),
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(len(ids) for _, ids in actual)
    )

    all_ids = [token_id for _, ids in actual for token_id in ids]
    for start, stop in [(130, 131), (len(all_ids) - 9000, len(all_ids) + 5), (7, 7)]:
        assert [
            token_id
            for row in sorted(store.window(start, stop).collect())
            for token_id in row.ids
        ] == all_ids[start:stop]


def test_window_pushes_down_range_filters_to_block_scan(
    spark, tmp_path, many_partitions, settings
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    store = TokenStore(Folder(spark, str(tmp_path)))
    docs = corpus(spark, [(doc_id, "one two three") for doc_id in range(400)])
    store.write(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), END, segment_text_bytes=100
    )
    (scan,) = (
        line
        for line in get_executed_plan(store.window(900, 910)).splitlines()
        if "blocks:binary" in line
    )
    pushed_filters = scan.partition("PushedFilters")[2]
    assert all(
        predicate in pushed_filters
        for predicate in (
            "EqualTo(part,",
            "GreaterThanOrEqual(offset,",
            "LessThanOrEqual(offset,",
        )
    )
    assert sum(len(row.ids) for row in store.window(150, 1450).collect()) == 1300
    assert store.window(1600, 1700).count() == 0


def test_empty_input_writes_empty_store(spark, tmp_path):
    store = TokenStore(Folder(spark, str(tmp_path)))
    store.write(corpus(spark, []), resolve_tokenizer_path(WORD_TOKENIZER), END)
    assert store.documents().count() == 0
