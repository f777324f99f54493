"""The path of languages through a text, against trying every path."""

from __future__ import annotations

import itertools

import numpy as np

from deedflow.llm.language import best_path


def worth(scores, path, penalty):
    return sum(scores[k, i] for i, k in enumerate(path)) - penalty * sum(a != b for a, b in zip(path, path[1:]))


def test_best_path_equals_an_exhaustive_search():
    rng = np.random.default_rng(9)
    cases = [np.array([[0.0, -20.0], [-20.0, 0.0], [-9.0, -9.0]])]
    cases += [-rng.integers(0, 25, (3, int(rng.integers(1, 6)))).astype(float) for _ in range(3000)]
    for scores in cases:
        best = max(worth(scores, p, 12) for p in itertools.product(range(3), repeat=scores.shape[1]))
        assert worth(scores, best_path(scores, 12).tolist(), 12) == best
