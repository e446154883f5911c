import math

import numpy as np
import pytest

from riskframe.llm import neighbours
from riskframe.llm.multi_index import Quantiser
from riskframe.llm.neighbours import IndexSettings, nearest_neighbours
from tests.helpers import assert_rows


def table(spark, rows):
    vectors_df = spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    )
    return vectors_df.selectExpr("*", "0 AS id", "0 AS cell")


def cosine_similarities(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = unit_vectors @ unit_vectors.T
    np.fill_diagonal(scores, -np.inf)
    return scores


def test_traverse_yields_all_cells_in_distance_order():
    rng = np.random.default_rng(1)
    quantiser = Quantiser.fit(rng.normal(size=(500, 8)), 7)
    query = rng.normal(size=8)
    centroids = [
        np.concatenate([first, second])
        for first in quantiser.halves[0]
        for second in quantiser.halves[1]
    ]
    expected = np.argsort(
        np.linalg.norm(centroids - query / np.linalg.norm(query), axis=1)
    ).tolist()
    assert list(quantiser.traverse(query)) == expected
    assert quantiser.cells(query[None]) == expected[:1]


@pytest.mark.parametrize(
    "spread, most_cells", [(100, 100), (0.1, 10)], ids=["uniform", "clustered"]
)
def test_recall_against_brute_force(spark, monkeypatch, spread, most_cells):
    probe_counts = []
    original_search = neighbours._search
    monkeypatch.setattr(
        neighbours,
        "_search",
        lambda *args: probe_counts.append(args[3]) or original_search(*args),
    )
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(60, 15))[
        rng.integers(60, size=3000)
    ] + spread * rng.normal(size=(3000, 15))
    vectors_df = table(spark, enumerate(vectors.tolist()))
    result = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        5,
        IndexSettings(rows_per_shard=200),
    ).collect()
    exact_scores = cosine_similarities(vectors)
    assert sorted(row[:2] for row in result) == [
        (query_id, rank) for query_id in range(0, 3000, 10) for rank in range(1, 6)
    ]
    assert [row.score for row in result] == pytest.approx(
        [exact_scores[row.query_id, row.vec_id] for row in result], abs=1e-14
    )
    assert (
        np.mean(
            [
                (
                    exact_scores[row.query_id] > exact_scores[row.query_id, row.vec_id]
                ).sum()
                < 5
                for row in result
            ]
        )
        >= 0.95
    )
    assert probe_counts[0] < most_cells


def test_exact_search_matches_brute_force_with_mixed_dimensions(spark):
    rng = np.random.default_rng(4)
    rows = []
    expected = []
    for first_id, shape in [(0, (400, 12)), (1000, (3, 5))]:
        vectors = rng.normal(size=shape)
        rows += enumerate(vectors.tolist(), first_id)
        for query_id, scores in enumerate(cosine_similarities(vectors), first_id):
            nearest = np.argsort(-scores)[: min(4, len(scores) - 1)].tolist()
            expected += [
                (query_id, rank, first_id + index, float(scores[index]))
                for rank, index in enumerate(nearest, 1)
            ]
    rows = table(spark, rows)
    assert_rows(
        nearest_neighbours(rows, rows, 4, IndexSettings(rows_per_shard=90, exact=True)),
        expected,
    )


def test_handles_skew_from_duplicate_vectors(spark):
    vectors = np.random.default_rng(3).normal(size=(900, 8))
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()))
    result = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 3 = 0"),
        k=2,
        settings=IndexSettings(rows_per_shard=50),
    )
    lowest_duplicate_ids = {
        query_id: [vec_id for vec_id in (0, 3, 6) if vec_id != query_id]
        for query_id in range(0, 900, 3)
    }
    expected = [
        (query_id, rank, vec_ids[rank - 1], 1.0)
        for query_id, vec_ids in lowest_duplicate_ids.items()
        for rank in (1, 2)
    ]
    assert_rows(result, expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    unusable_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    usable_rows = [
        (1, [1e300, 0.0]),
        (2, [1e-300, 1e-300]),
        (2, [1e-300, 1e-300]),
        (3, [-2.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = table(spark, [*usable_rows, *enumerate(unusable_vectors, 10)])
    result = nearest_neighbours(vectors_df, vectors_df.filter("NOT vec_id <=> 2"))
    assert_rows(
        result,
        [(1, 1, 2, 0.5**0.5), (1, 2, 3, -1.0), (3, 1, 2, -(0.5**0.5)), (3, 2, 1, -1.0)],
    )
    for corpus_df, queries_df in [
        (vectors_df.limit(0), vectors_df),
        (vectors_df, vectors_df.limit(0)),
        (vectors_df.limit(1), vectors_df.limit(1)),
    ]:
        empty_result = nearest_neighbours(corpus_df, queries_df)
        assert (empty_result.count(), empty_result.dtypes) == (0, result.dtypes)
