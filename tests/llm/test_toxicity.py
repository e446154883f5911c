"""The insults and groups in this module are synthetic test data."""

import copy
import random
import re
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm.factorization import (
    FactorizationMachine,
    TrainingSettings,
    _feature_associations,
)
from riskframe.llm.toxicity import fit_toxicity, hash_terms, score_toxicity
from tests.llm.samples import EDGE_CASE_ROWS, corpus, numbered, random_text

INSULTS = ["vile", "nasty", "rotten", "foul"]
GROUPS = ["gnomes", "elves", "trolls", "giants"]


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def test_learns_pairwise_interactions_that_linear_model_cannot(spark):
    rng = random.Random(1)
    pairs = [rng.sample(INSULTS + GROUPS, 2) for _ in range(2000)]
    y_true = [int((first in INSULTS) != (second in INSULTS)) for first, second in pairs]
    docs = numbered(
        spark,
        [
            " ".join([*pair, *(f"w{rng.randrange(50)}" for _ in range(8))])
            for pair in pairs
        ],
    )

    def compute_holdout_accuracy(training):
        model = fit_toxicity(
            docs, labels(spark, enumerate(y_true[:1500])), training=training
        )
        predictions = score_toxicity(docs.filter("doc_id >= 1500"), model).collect()
        return np.mean(
            [(row.score >= 0.5) == y_true[row.doc_id] for row in predictions]
        )

    assert compute_holdout_accuracy(TrainingSettings()) > 0.97
    assert compute_holdout_accuracy(TrainingSettings(n_factors=0)) < 0.8


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(2)
    model = FactorizationMachine(
        np.arange(9), 0.3, rng.normal(size=9), rng.normal(size=(9, 3))
    )
    features, x = [1, 4, 5, 8], (1 + 4 / 50) ** -0.25
    pairwise_sum = sum(
        model.factors[a] @ model.factors[b] for a, b in combinations(features, 2)
    )
    log_odds = np.array(
        [0.3, 0.3 + x * model.weights[features].sum() + x * x * pairwise_sum]
    )
    assert model.probabilities(
        np.array(features), np.array([0, 0, 4])
    ) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_hash_bucket_overlap_matches_word_and_stem_overlap():
    def extract_terms(text):
        words = [f"{word} " for word in re.findall(r"[^\W_]+", text.lower())]
        return {word[:length] for word in words for length in (None, 4, 6)}

    rng = random.Random(5)
    texts = [
        *(
            random_text(rng, n).title().replace(" ", rng.choice(" ,_\n"))
            for n in range(12)
        ),
        "Ünï 日本語",
        "ünï!",
    ]
    values, offsets = hash_terms(pa.array(texts))
    buckets = [set(bucket_ids) for bucket_ids in np.split(values, offsets[1:-1])]
    assert [len(a & b) for a in buckets for b in buckets] == [
        len(extract_terms(a) & extract_terms(b)) for a in texts for b in texts
    ]


def test_training_step_matches_numerical_log_loss_gradient():
    rng = np.random.default_rng(6)
    model = FactorizationMachine(
        np.arange(6), 0.3, rng.normal(size=6), rng.normal(size=(6, 2))
    )
    features = np.array([1, 2, 3, 2, 4, 5])
    offsets = np.array([0, 3, 6])
    y_true = np.array([1, 0])

    def log_loss(candidate_model):
        return -np.log(
            np.abs(1 - y_true - candidate_model.probabilities(features, offsets))
        ).mean()

    updated = copy.deepcopy(model)
    one_step_settings = TrainingSettings(
        n_steps=1, weight_step=1, factor_step=1, factor_decay=0
    )
    updated._descend(
        features,
        offsets,
        y_true,
        one_step_settings,
        Mock(integers=lambda n_rows, size: np.arange(n_rows)),
    )
    weight_steps = _feature_associations(features, np.repeat(y_true == 1, 3)) ** 2
    factor_step = (1 + 3 / 50) ** -2
    cases = [
        ("weights", 1, weight_steps[1]),
        ("factors", (2, 0), factor_step),
        ("factors", (5, 1), factor_step),
    ]
    for name, index, step_size in cases:
        perturbed = copy.deepcopy(model)
        getattr(perturbed, name)[index] += 1e-6
        gradient = (log_loss(perturbed) - log_loss(model)) / 1e-6
        assert getattr(model, name)[index] - getattr(updated, name)[
            index
        ] == pytest.approx(step_size * gradient, rel=1e-4)


def test_fit_uses_nearly_all_rows_of_large_sample():
    row_ids = np.arange(60_000)
    one_hot_features = row_ids, np.arange(len(row_ids) + 1)
    model = FactorizationMachine.fit(
        *one_hot_features,
        row_ids % 2,
        len(row_ids),
        TrainingSettings(min_rows_per_feature=1),
    )
    assert np.count_nonzero(model.weights) > 0.99 * len(row_ids)


def test_fit_with_max_rows_is_independent_of_partitioning(spark):
    rng = random.Random(3)
    docs = numbered(
        spark,
        [
            f"{random_text(rng, 20)} {'VILE!' * (doc_id % 4 == 0)}"
            for doc_id in range(600)
        ],
    )
    labels_df = labels(spark, ((doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)))
    model_a, model_b = (
        fit_toxicity(docs.repartition(n), labels_df.repartition(n), max_rows=150)
        for n in (2, 5)
    )
    assert np.array_equal(model_a.weights, model_b.weights)
    assert all(
        (row.score >= 0.5) == (row.doc_id % 4 == 0)
        for row in score_toxicity(docs, model_a).collect()
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = corpus(
        spark,
        [*EDGE_CASE_ROWS, (6, random_text(random.Random(4), 200_000))],
        "score",
        "id",
        "terms",
    )
    edge_case_labels_df = labels(
        spark, [(1, 0), (2, None), (3, 7), (4, 1), (4, 0), (None, 1), (5, 0), (99, 1)]
    )
    scored_df = score_toxicity(docs, fit_toxicity(docs, edge_case_labels_df))
    scores = [row.score for row in scored_df.collect()]
    assert scored_df.columns == docs.columns and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] == scores[2] < 0.5 < scores[3] == scores[4]
    untrained = fit_toxicity(docs, edge_case_labels_df.limit(0))
    assert [
        row.score for row in score_toxicity(docs, untrained).collect()
    ] == pytest.approx([1 / 3] * len(scores))
    assert (
        score_toxicity(
            docs.limit(0), fit_toxicity(docs.limit(0), edge_case_labels_df)
        ).count()
        == 0
    )
