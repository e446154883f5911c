import random

import pytest
from pyspark.sql.functions import col, size

from riskframe.llm.fingerprints import (
    ScaledSketch,
    estimate_containment,
    from_hex,
    merge_fingerprints,
    estimate_jaccard,
    to_hex,
    with_fingerprints,
)
from riskframe.llm.jobs import document_fingerprints
from tests.helpers import assert_rows, collect_by_key, get_executed_plan
from tests.llm.samples import EDGE_CASE_ROWS, corpus, numbered, random_text

SKETCH = ScaledSketch()
EVERYTHING = ScaledSketch(scale=1)


def shingles(text):
    words = text.lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def compute_similarities(spark, pairs, sketch):
    texts = spark.createDataFrame(pairs, "part string, whole string")
    hashed = texts.select(
        sketch.of(col("part")).alias("part"), sketch.of(col("whole")).alias("whole")
    )
    return hashed.select(
        sketch.containment(hashed.part, hashed.whole),
        estimate_jaccard(hashed.part, hashed.whole),
    ).collect()


def exact(part, whole):
    part, whole = shingles(part), shingles(whole)
    return len(part & whole) / len(part), len(part & whole) / len(part | whole)


def test_scale_one_gives_exact_containment_and_jaccard(spark):
    rng = random.Random(0)
    pairs = [
        [" ".join(rng.choices("aAb", k=rng.randint(1, 30))) for _ in "ab"]
        for _ in range(200)
    ]
    assert [tuple(row) for row in compute_similarities(spark, pairs, EVERYTHING)] == [
        exact(*pair) for pair in pairs
    ]


def test_containment_detects_excerpt_of_long_text(spark):
    rng = random.Random(1)
    book = random_text(rng, 200_000)
    excerpt = " ".join(book.split()[150_000:151_000])
    parts = [excerpt, f"{excerpt} {random_text(rng, 1000)}", random_text(rng, 1000)]
    containments, jaccard_scores = zip(
        *compute_similarities(spark, [(part, book) for part in parts], SKETCH)
    )
    assert containments == pytest.approx([1, 0.5, 0], abs=0.08) and containments[0] == 1
    assert max(jaccard_scores) < 0.01


def test_fingerprint_keeps_hashes_below_threshold_or_falls_back_to_minimum(spark):
    rng = random.Random(2)
    texts = spark.createDataFrame(
        [(random_text(rng, n), random_text(rng, n % 9)) for n in range(60)],
        "a string, b string",
    )
    a = SKETCH.of(col("a"))
    b = SKETCH.of(col("b"))
    all_a = EVERYTHING.of(col("a"))
    all_b = EVERYTHING.of(col("b"))

    def reference_fingerprint(hashes):
        return (
            sorted({value for value in hashes if value < 2**60}) or sorted(hashes)[:1]
        )

    for row in texts.select(
        all_a, all_b, a, from_hex(to_hex(a)), SKETCH.thinned(all_a), SKETCH.merged(a, b)
    ).collect():
        assert row[2] == row[3] == row[4] == reference_fingerprint(row[0])
        assert row[5] == reference_fingerprint(row[0] + row[1])


def test_estimates_containment_of_each_group_in_reference_corpus(spark):
    rng = random.Random(3)
    old_texts, new_texts = (
        [random_text(rng, 200) for _ in range(40)] for _ in range(2)
    )
    crawl = corpus(
        spark,
        [(1, text) for text in old_texts[:5] * 30]
        + [(None, text) for text in old_texts[:10] + new_texts[:30]],
        "hash",
    )
    group_fingerprints = merge_fingerprints(with_fingerprints(crawl), ["doc_id"])
    estimates = collect_by_key(
        estimate_containment(
            group_fingerprints,
            merge_fingerprints(with_fingerprints(numbered(spark, old_texts))),
        ),
        "doc_id",
    )
    assert (estimates[1].containment, estimates[None].containment) == (
        1,
        pytest.approx(0.25, abs=0.05),
    )
    assert estimates[None].n_hashes == pytest.approx(40 * 196 / 8, rel=0.1)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = corpus(spark, EDGE_CASE_ROWS[:-1], "fingerprint", "words")
    result = with_fingerprints(docs)
    assert result.columns == docs.columns
    assert_rows(
        result.select("doc_id", size("fingerprint")),
        [(1, 0), (2, 0), (3, 0), *[(4, 1)] * 3, (None, 1)],
    )
    pairs = [("", " "), ("", "one"), ("one", "two"), ("Said  twice", "said\ntwice")]
    assert [row[1] for row in compute_similarities(spark, pairs, SKETCH)] == [
        1,
        0,
        0,
        1,
    ]
    assert with_fingerprints(docs.limit(0)).count() == 0


def test_job_plan_has_no_python_operators(spark, tiny_data):
    assert not any(
        keyword in get_executed_plan(document_fingerprints(spark, tiny_data))
        for keyword in ("Python", "Arrow", "RDD")
    )
