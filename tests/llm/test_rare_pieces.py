import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm.decontamination import ItemIndex
from riskframe.llm.rare_pieces import RarityModel
from riskframe.llm.words import fold
from tests.llm.samples import random_text

COMMON_PHRASES = ["which of the", "as well as the", "in order to", "is one of the"]


def test_best_cuts_minimize_total_match_probability():
    model = RarityModel(fold([random_text(random.Random(1), 500)]).points)
    uniform_cuts = np.arange(0, 800, 40)[:, None] + [0, 10, 20, 30, 40]
    for cuts, best_cuts in zip(uniform_cuts, model.best_cuts(uniform_cuts)):
        candidates = cuts + np.array(
            [(0, *shifts, 0) for shifts in product(range(-4, 5), repeat=3)]
        )
        candidates = candidates[np.diff(candidates).min(axis=1) >= 8]
        min_probability = (
            model.chances(candidates[:, :-1], candidates[:, 1:]).sum(axis=1).min()
        )
        assert best_cuts.tolist() in candidates.tolist()
        assert model.chances(best_cuts[:-1], best_cuts[1:]).sum() == pytest.approx(
            min_probability, rel=1e-9, abs=0
        )


def test_best_cuts_reduce_common_phrase_hits_without_changing_matches(monkeypatch):
    rng = random.Random(2)
    texts = [
        " ".join(
            f"{rng.choice(COMMON_PHRASES)} {random_text(rng, 5)}" for _ in range(4)
        )
        for _ in range(500)
    ]
    items, docs = texts[:200], texts[190:]
    optimized_index = ItemIndex(items, 10, 16)
    monkeypatch.setattr(RarityModel, "best_cuts", lambda _, cuts: cuts)
    uniform_index = ItemIndex(items, 10, 16)

    def count_hits(index):
        return sum(
            len(positions) for positions, _ in index.finder.hits(fold(docs).points)
        )

    (matches,) = optimized_index.search(pa.array(docs))
    assert [matches] == uniform_index.search(pa.array(docs)) and sum(
        map(len, matches)
    ) == 10
    assert count_hits(optimized_index) < count_hits(uniform_index) / 2
