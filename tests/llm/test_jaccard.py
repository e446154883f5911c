import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import count_exchange, jaccard
from riskframe.llm.components import connected_components
from riskframe.llm.count_tree import CountTree, TokenSets, spanning_links
from riskframe.llm.jaccard import (
    JoinSettings,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from riskframe.llm.passage_paths import shards_by_path
from riskframe.llm.shingles import build_shingle_profiles, compute_shingle_sets
from tests.helpers import assert_rows
from tests.llm.samples import EDGE_CASE_ROWS, corpus, numbered, random_text, words

# Small enough that a few hundred texts span many chunks and shards, and that skewed shards are replicated.
MULTI_SHARD_OPTIONS = {"chunk_text_bytes": 20_000, "shard_bytes": 5_000}


def shingles(text):
    tokens = re.findall(rb"[^ \t-\r]+", text.encode().lower())
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force_links(texts, percent):
    for (a, left), (b, right) in combinations(enumerate(map(shingles, texts)), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            yield a, b, len(left & right) / len(left | right)


def label_connected_components(n_nodes, edges):
    labels = np.arange(n_nodes)
    for a, b, *_ in edges:
        labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    return labels.tolist()


@pytest.fixture(scope="module")
def texts():
    """Return edit chains, a large cluster near the threshold, texts sharing a passage, duplicates and unrelated texts."""
    rng, samples = random.Random(1), []
    for length in [3, 8, 30, 60, 60, 120, 400]:
        current = words(rng, length)
        for _ in range(12):
            samples.append(" ".join(current))
            position = rng.randrange(len(current) + 1)
            current[position : position + rng.randint(0, 1)] = words(
                rng, rng.randint(0, 2)
            )
    base = words(rng, 80)
    passage = random_text(rng, 60)
    for _ in range(120):
        edit_positions = rng.sample(range(80), rng.randint(0, 2))
        samples.append(
            " ".join(
                f"x{rng.randrange(3)}" if n in edit_positions else word
                for n, word in enumerate(base)
            )
        )
    samples += [f"{passage} {random_text(rng, rng.randint(3, 16))}" for _ in range(50)]
    samples += [random_text(rng, 40) for _ in range(30)] + [
        samples[30].upper().replace(" ", "\t\n"),
        "É",
        "é",
    ]
    return rng.sample(samples, len(samples))


@pytest.mark.parametrize("percent", [80, 50])
def test_groups_match_brute_force(spark, texts, percent):
    labels = label_connected_components(len(texts), brute_force_links(texts, percent))
    expected = [
        (n, len(shingles(text)), labels[n], labels.count(labels[n]))
        for n, text in enumerate(texts)
    ]
    assert_rows(
        near_duplicate_groups(
            numbered(spark, texts), JoinSettings(percent=percent, **MULTI_SHARD_OPTIONS)
        ),
        expected,
    )


def test_relayed_and_direct_count_exchange_give_same_profiles(
    spark, texts, monkeypatch
):
    distinct_docs = numbered(spark, ["", *set(texts)]).selectExpr(
        "unhex(md5(text)) AS digest", "text"
    )
    direct_profiles = build_shingle_profiles(distinct_docs, 5, 80, 14).collect()
    monkeypatch.setattr(count_exchange, "_MAX_DIRECT_CHUNKS", 1)
    assert_rows(build_shingle_profiles(distinct_docs, 5, 80, 14), direct_profiles)
    assert any(row.prefix for row in direct_profiles) and not all(
        row.prefix for row in direct_profiles
    )


def test_shared_passage_groups_only_texts_with_little_unique_content(spark):
    rng = random.Random(6)
    passages = [random_text(rng, 104) for _ in range(12)]
    texts = [
        f"{passage} {random_text(rng, n_words)}"
        for passage in passages
        for n_words in (11, 13, 15, 20)
    ]
    texts += [texts[0].rsplit(" ", 2)[0]]
    result = near_duplicate_groups(
        numbered(spark, texts), JoinSettings(shard_bytes=300)
    )
    expected = label_connected_components(len(texts), brute_force_links(texts, 80))
    assert_rows(result.select("doc_id", "component_id"), enumerate(expected))


def test_pairs_match_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(jaccard, "_MAX_BROADCAST_DIGESTS", 0)
    pairs, members = similar_pairs(
        numbered(spark, texts), JoinSettings(**MULTI_SHARD_OPTIONS)
    )
    canonical_ids = [texts.index(text) for text in texts]
    assert_rows(members, enumerate(canonical_ids))
    assert_rows(
        pairs,
        [
            edge
            for edge in brute_force_links(texts, 80)
            if set(edge[:2]) <= set(canonical_ids)
        ],
    )


def make_templated_texts(n_texts, n_paragraphs, paragraphs_per_text):
    rng = random.Random(7)
    paragraphs = [random_text(rng, rng.randint(25, 45)) for _ in range(n_paragraphs)]
    return list(
        dict.fromkeys(
            " ".join(rng.sample(paragraphs, paragraphs_per_text))
            for _ in range(n_texts)
        )
    )


def find_probed_pairs(spark, texts, percent, sets_per_shard):
    """Return the candidate pairs, where one text probes a shard containing the other, and the probe count."""
    rows = [
        (row, size, 1, row, tokens.tobytes())
        for row, size, tokens in make_token_sets(texts).each()
    ]
    token_sets = spark.createDataFrame(
        rows, "id long, size long, load long, component long, shared binary"
    )
    entries, probes = (
        df.collect() for df in shards_by_path(token_sets, percent, sets_per_shard)
    )
    ids_by_shard = defaultdict(list)
    for entry in entries:
        ids_by_shard[entry.shard].append(entry.id)
    return {
        tuple(sorted((probe.id, candidate_id)))
        for probe in probes
        for candidate_id in ids_by_shard[probe.shard]
    }, len(probes)


def test_groups_of_templated_texts_match_brute_force(spark, monkeypatch):
    texts = make_templated_texts(300, 11, 5)
    calls = []
    monkeypatch.setattr(
        jaccard,
        "shards_by_path",
        lambda *args: calls.append(args) or shards_by_path(*args),
    )
    result = near_duplicate_groups(
        numbered(spark, texts), JoinSettings(shard_bytes=20_000)
    )
    expected = label_connected_components(len(texts), brute_force_links(texts, 80))
    assert_rows(result.select("doc_id", "component_id"), enumerate(expected))
    assert calls and 20 < len(set(expected)) < len(texts) - 20


@pytest.mark.parametrize("percent", [80, 55])
def test_path_sharding_covers_all_similar_pairs(spark, texts, percent):
    texts = texts + make_templated_texts(200, 9, 4)
    candidate_pairs, _ = find_probed_pairs(spark, texts, percent, 4)
    assert {edge[:2] for edge in brute_force_links(texts, percent)} <= candidate_pairs


def test_probe_count_scales_near_linearly_on_templated_texts(spark):
    n_probes = [
        find_probed_pairs(spark, make_templated_texts(n_texts, 30, 6), 80, 64)[1]
        for n_texts in (1500, 6000)
    ]
    assert n_probes[1] < 5 * n_probes[0]


def make_token_sets(texts):
    tokens, offsets = compute_shingle_sets(pa.array(texts), 5)
    return TokenSets(np.arange(len(texts)), np.diff(offsets), tokens, offsets)


def test_count_tree_prunes_most_pairs_without_false_negatives(texts):
    rng = random.Random(2)
    texts = texts + [random_text(rng, rng.randint(50, 150)) for _ in range(300)]
    token_sets = make_token_sets(texts)
    tree = CountTree(token_sets)
    candidate_pairs = {
        (row, candidate)
        for row, size, tokens in token_sets.each()
        for candidate in tree.candidates(tokens, size, 80)
    }
    expected_pairs = {edge[:2] for edge in brute_force_links(texts, 80)}
    assert len(tree.levels) == 3
    assert (
        expected_pairs <= candidate_pairs
        and len(candidate_pairs) < 0.1 * len(texts) ** 2
    )


def test_near_duplicate_group_needs_about_one_comparison_per_member(monkeypatch):
    base = random_text(random.Random(3), 200)
    comparison_counts = []
    original_overlaps = CountTree.overlaps
    monkeypatch.setattr(
        CountTree,
        "overlaps",
        lambda *args: comparison_counts.append(len(args[2]))
        or original_overlaps(*args),
    )
    token_sets = make_token_sets([f"{base} ending{i}" for i in range(500)])
    assert sorted(spanning_links(token_sets, token_sets, 80)) == [
        (i, 0) for i in range(1, 500)
    ]
    assert sum(comparison_counts) == 499


def test_connected_components_on_path_and_star_graphs(spark):
    rng = random.Random(4)
    path_nodes = rng.sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (300, 300),
        (202, 201),
        (201, 202),
    ]
    expected = [
        (node, label)
        for node, label in enumerate(label_connected_components(301, edges))
        if node != label
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(5), 100_000)
    nine_words = "a b c d e f g h i"
    rows = [
        *EDGE_CASE_ROWS,
        (6, long_text),
        (7, f"{long_text} more"),
        (8, nine_words),
        (9, nine_words[:-2]),
        (None, nine_words.upper()),
    ]
    docs = corpus(spark, rows, "digest", "id", "row", "component_id")
    groups = near_duplicate_groups(docs).drop("n_shingles")
    singletons = [(n, n, 1) for n in (1, 2, 3, 4, None, 5)]
    assert_rows(
        groups,
        [
            *singletons,
            (4, 4, 2),
            (4, 4, 2),
            (6, 6, 2),
            (7, 6, 2),
            (8, 8, 3),
            (9, 8, 3),
            (None, 8, 3),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        {*EDGE_CASE_ROWS, (6, long_text), (8, nine_words)}
    )


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert near_duplicate_groups(corpus(spark, [])).count() == 0
    with pytest.raises(ValueError, match="percent"):
        JoinSettings(percent=0)
