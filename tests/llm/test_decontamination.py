import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskframe.llm.decontamination import ItemIndex, find_leaks
from riskframe.llm.edit_distance import find_best_match_span
from tests.helpers import assert_rows, get_executed_plan
from tests.llm.samples import EDGE_CASE_ROWS, corpus, numbered, random_text

BENCHMARK_ITEM = "Which planet is the fourth from the sun, and why is it red?"


def reference_edit_distance(pattern, text):
    """Return the minimum edit distance from `pattern` to any substring of `text`, by row-wise dynamic programming."""
    row = np.zeros(len(text) + 1, int)
    col_indices = np.arange(len(text) + 1)
    chars = np.array(list(text), "U1")
    for i, char in enumerate(pattern, 1):
        row = np.concatenate([[i], np.minimum(row[1:] + 1, row[:-1] + (chars != char))])
        row = np.minimum.accumulate(row - col_indices) + col_indices
    return row.min()


def plain(text):
    return " ".join(re.findall(r"\w+", text.lower()))


def apply_random_edits(text, n_edits, rng):
    chars = list(text)
    for _ in range(n_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x", "ж"])
    return "".join(chars)


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


@given(st.text("ab", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    distance, start, end = find_best_match_span(pattern, text)
    assert (
        distance
        == reference_edit_distance(pattern, text)
        == reference_edit_distance(pattern, text[start:end])
    )


@pytest.mark.parametrize("percent", [0, 1, 10, 25])
def test_index_search_has_no_false_negatives_or_positives(percent):
    rng = random.Random(percent)
    items = [random_text(rng, n_words) for n_words in (4, 6, 12, 25, 40)] + ["ab " * 20]
    texts = [
        f"{random_text(rng, rng.randrange(5))} {apply_random_edits(item, rng.randint(0, len(item) * percent // 40), rng)}"
        for item in items * 12
    ]
    # An item split across two adjacent texts must not match either of them.
    texts += [items[3][:70], items[3][70:]]
    expected = [
        {
            (item_index, distance)
            for item_index, item in enumerate(map(plain, items))
            if (distance := reference_edit_distance(item, plain(text)))
            <= len(item) * percent // 100
        }
        for text in texts
    ]
    (leaks_per_text,) = ItemIndex(items, percent, 1).search(pa.array(texts))
    assert [{leak[:2] for leak in leaks} for leaks in leaks_per_text] == expected
    assert any(expected) and not all(expected)


def test_match_offsets_refer_to_original_text(spark):
    variant = "WHICH planet is the 4th from the sun --\nand why is it red"
    text = f"𝒳 İ...   {variant}?! More."
    assert_rows(
        find_leaks(numbered(spark, [text]), benchmark(spark, [(7, BENCHMARK_ITEM)])),
        [(0, 7, 4, 57, 9, 9 + len(variant))],
    )


def test_short_items_require_exact_whole_word_match(spark, caplog):
    items = benchmark(spark, [(1, "Who wrote Emma?"), (2, "谁写了红楼梦？"), (3, "?!")])
    texts = [
        "Quiz: WHO wrote Emma",
        "who wrote emmanuel",
        "who wrote emmy",
        "请问谁写了红楼梦呢",
        "so who wrote",
        "Emma?!",
    ]
    docs = numbered(spark, texts)
    assert_rows(
        find_leaks(docs, items).select("doc_id", "item_id", "start", "end"),
        [(0, 1, 6, 20), (3, 2, 2, 8)],
    )
    assert_rows(
        find_leaks(docs, items, min_item_chars=10).select("doc_id", "item_id"), [(0, 1)]
    )
    assert "too short to be searched for: [2]" in caplog.text


def test_splitting_benchmark_into_blocks_finds_same_leaks(spark):
    rng = random.Random(5)
    items = [random_text(rng, 20) for _ in range(6)]
    docs = numbered(
        spark, [f"{random_text(rng, 9)} {item} {items[0]}" for item in items]
    )
    items = benchmark(spark, list(enumerate(items)))
    single_scan_df, multi_scan_df = (
        find_leaks(docs, items, max_block_chars=300, blocks_per_scan=n) for n in (8, 2)
    )
    for leaks_df in (single_scan_df, multi_scan_df):
        assert_rows(
            leaks_df.select("doc_id", "item_id"),
            {(doc_id, item_id) for doc_id in range(6) for item_id in (0, doc_id)},
        )
    assert get_executed_plan(single_scan_df).count("ArrowEvalPython") == 1


def test_preserves_item_ids_when_item_is_longer_than_several_blocks(spark):
    rng = random.Random(7)
    items = [random_text(rng, n_words) for n_words in (10, 150, 10)]
    leaks_df = find_leaks(
        numbered(spark, items),
        benchmark(spark, list(enumerate(items))),
        max_block_chars=300,
    )
    assert_rows(leaks_df.select("doc_id", "item_id"), [(0, 0), (1, 1), (2, 2)])


def test_handles_edge_case_rows_and_empty_tables(spark):
    long_text = random_text(random.Random(6), 200_000)
    rows = [
        *EDGE_CASE_ROWS,
        (None, BENCHMARK_ITEM),
        (8, BENCHMARK_ITEM),
        (8, BENCHMARK_ITEM),
        (9, f"{long_text} {BENCHMARK_ITEM}"),
        (10, f"{BENCHMARK_ITEM} " * 2000),
    ]
    docs = corpus(spark, rows, "leaks", "item_id", "id")
    items = benchmark(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "said twice"),
            (None, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
        ],
    )
    leaks_df = find_leaks(docs, items).select("doc_id", "item_id", "start")
    full_item_matches = [
        (None, None, 0),
        (8, None, 0),
        (8, None, 0),
        (9, None, len(long_text) + 1),
        (10, None, 0),
    ]
    assert_rows(leaks_df, [*full_item_matches, (4, 3, 0), (4, 3, 0)])
    assert (
        find_leaks(docs.limit(0), items).count()
        == find_leaks(docs, items.limit(0)).count()
        == 0
    )
    with pytest.raises(ValueError, match="error_percent"):
        find_leaks(docs, items, error_percent=50)
