"""A tree of one split against the log-rank score test in NumPy; planted features rank first in a forest."""

from __future__ import annotations

import numpy as np
import pytest

from riskframe.operators import forest
from riskframe.operators.forest import survival_forest_importance


def best_split(x, t, d):
    hazard = np.array([sum(d[t == s].sum() / (t >= s).sum() for s in np.unique(t) if s <= own) for own in t])
    a, n = d - hazard, len(t)
    gains = []
    for cut in np.unique(x)[:-1]:
        left = x <= cut
        m = left.sum()
        gains.append((a[left].sum() - m * a.mean()) ** 2 / (m * (n - m) / (n * (n - 1)) * ((a - a.mean()) ** 2).sum()))
    return max(gains)


def test_one_split_matches_the_score_test(spark, monkeypatch):
    monkeypatch.setattr(forest, "_bootstrap", lambda keys, tree, seed: np.ones(len(keys)))
    rng = np.random.default_rng(5)
    x, t, d = rng.integers(0, 8, 90), rng.integers(1, 12, 90), rng.integers(0, 2, 90)
    df = spark.createDataFrame([(i, float(t[i]), int(d[i]), float(x[i])) for i in range(90)], "row_id long, time double, status int, x double")
    got = survival_forest_importance(df, ["x"], trees=1, depth=1, min_rows=1).collect()
    assert got[0]["importance"] == pytest.approx(best_split(x, t, d), rel=1e-9)


def test_planted_features_rank_first(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(600, 12))
    t = np.exp(-x[:, 2] - x[:, 7] + 0.3 * rng.normal(size=600))
    rows = [(i, float(t[i]), int(i % 4 > 0), *[None if i % 50 == j else float(v) for j, v in enumerate(x[i])]) for i in range(600)]
    names = [f"v{j}" for j in range(12)]
    df = spark.createDataFrame(rows, "row_id long, time double, status int, " + ", ".join(f"{n} double" for n in names))
    got = {r["feature"]: r["importance"] for r in survival_forest_importance(df, names).collect()}
    assert set(got) == set(names) and min(got.values()) >= 0
    assert set(sorted(got, key=got.get)[-2:]) == {"v2", "v7"}
