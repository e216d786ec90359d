"""Forest imputation keeps what is known, stays in range, recovers planted structure and can be stopped."""

import tempfile

import numpy as np
import pytest

from riskframe.operators import forest_impute
from riskframe.operators.forest_impute import ForestImputer

SCHEMA = "id bigint, a double, b double, n int, word string, y int, empty double"


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(8)
    out = []
    for i in range(600):
        a = float(rng.normal())
        full = [a, 3 * a + float(rng.normal()) / 10, int(round(a * 4)), "low" if a < 0 else "high"]
        out.append((i, *[v if rng.random() > gap else None for v, gap in zip(full, (0, 0.3, 0.1, 0.2))], i % 2, None))
    return spark.createDataFrame(out, SCHEMA)


def imputer(**more):
    return ForestImputer(["b", "n", "word", "empty"], ["a"], trees=10, depth=6, **more)


def test_fills_follow_the_other_columns(rows):
    model = imputer().fit(rows, tempfile.mkdtemp(prefix="impute-") + "/run")
    was, now = ({r.id: r for r in t.collect()} for t in (rows, model.table))
    assert model.table.schema == rows.schema and len(now) == 600 and model.n_sweeps >= 1
    low, high = (f(r.b for r in was.values() if r.b is not None) for f in (min, max))
    errors, hits = [], []
    for i, old in was.items():
        new = now[i]
        assert all(x is None or x == y for x, y in zip(old, new)) and new.empty is None
        assert low <= new.b <= high and new.word in ("low", "high")
        if old.b is None:
            errors.append((abs(new.b - 3 * old.a), abs(3 * old.a)))
        if old.word is None:
            hits.append(new.word == ("low" if old.a < 0 else "high"))
    by_forest, by_mean = np.mean(errors, axis=0)
    assert by_forest < by_mean / 3 and np.mean(hits) > 0.9
    other = model.transform(rows.where("id < 50").replace("high", "never seen", "word")).collect()
    assert all(r.b is not None and r.n is not None and r.word for r in other) and len(other) == 50


def test_stopped_run_goes_on_from_its_last_sweep(rows, monkeypatch):
    folder = tempfile.mkdtemp(prefix="impute-") + "/run"
    whole = imputer(most_sweeps=3).fit(rows, tempfile.mkdtemp(prefix="impute-") + "/run")
    imputer(most_sweeps=1).fit(rows, folder)
    made = []
    learner = forest_impute.RandomForestRegressor
    monkeypatch.setattr(forest_impute, "RandomForestRegressor", lambda **p: made.append(p["seed"]) or learner(**p))
    again = imputer(most_sweeps=3).fit(rows, folder)
    assert made and 2 not in made  # seed 2 is that of the first sweep
    assert again.n_sweeps == whole.n_sweeps
    assert again.table.exceptAll(whole.table).count() == 0


def test_no_gaps_and_no_rows(rows):
    full = rows.na.drop(subset=["b", "n", "word"])
    model = imputer().fit(full, tempfile.mkdtemp(prefix="impute-") + "/run")
    assert model.n_sweeps == 0 and model.table.exceptAll(full).count() == 0
    assert imputer().fit(rows.limit(0), tempfile.mkdtemp(prefix="impute-") + "/run").table.count() == 0
