"""The distributed boosting engine against small NumPy versions of the same definitions."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import blocks
from riskframe.operators.boosting import BoostSpec, fit_boosting, fit_likelihood_boost


def make_rows(n=120, seed=3):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n)
    x3 = rng.normal(size=n)
    t = np.ceil(np.exp(3 - 1.0 * x1 + 0.5 * x2) * rng.exponential(size=n))
    c = np.ceil(rng.uniform(1, 60, size=n))
    time = np.minimum(t, c)
    status = (t <= c).astype(int)
    return x1, x2, x3, time, status


def numpy_cox_boost(X, time, status, mstop, nu):
    n, p = X.shape
    beta = np.zeros(p)
    intercept = 0.0
    for _ in range(mstop):
        f = intercept + X @ beta
        e = np.exp(f)
        h0 = np.zeros(n)
        for i in range(n):
            s = 0.0
            for tt in np.unique(time[(status == 1) & (time <= time[i])]):
                d = ((time == tt) & (status == 1)).sum()
                s += d / e[time >= tt].sum()
            h0[i] = s
        u = status - e * h0
        best, best_gain, fit = -1, -np.inf, None
        for j in range(p):
            xc = X[:, j] - X[:, j].mean()
            b = (xc @ (u - u.mean())) / (xc @ xc)
            gain = b * b * (xc @ xc)
            if gain > best_gain * (1 + 1e-10):
                best, best_gain, fit = j, gain, (u.mean() - b * X[:, j].mean(), b)
        beta[best] += nu * fit[1]
        intercept += nu * fit[0]
    return intercept, beta


@pytest.fixture(scope="module")
def design(spark):
    x1, x2, x3, time, status = make_rows()
    rows = [(float(a), float(b), float(c), float(t), int(s)) for a, b, c, t, s in zip(x1, x2, x3, time, status)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, x3 double, time double, status int")
    return df.withColumn("cell", F.lit("only")), np.column_stack([x1, x2, x3]), time, status


def test_cox_boosting_matches_numpy(design):
    df, X, time, status = design
    model = fit_boosting(df, ["x1", "x2", "x3"], BoostSpec(family="cox", mstop=8, nu=0.1))
    intercept, beta = numpy_cox_boost(X, time, status, 8, 0.1)
    got = model.cells["only"]
    assert np.allclose(got.beta, beta, atol=1e-8)
    assert got.intercept == pytest.approx(intercept, abs=1e-8)


def test_cox_boosting_recovers_signal(design):
    df, *_ = design
    model = fit_boosting(df, ["x1", "x2", "x3"], BoostSpec(family="cox", mstop=60, nu=0.1))
    b = model.cells["only"].beta
    assert b[0] > 0.3 and b[1] < -0.1 and abs(b[2]) < abs(b[0])


def test_cells_do_not_mix(design, spark):
    df, *_ = design
    both = df.unionByName(df.withColumn("cell", F.lit("copy")))
    model = fit_boosting(both, ["x1", "x2", "x3"], BoostSpec(family="cox", mstop=5, nu=0.1))
    assert np.allclose(model.cells["only"].beta, model.cells["copy"].beta)


def test_snapshots_equal_shorter_runs(design):
    df, *_ = design
    long = fit_boosting(df, ["x1", "x2", "x3"], BoostSpec(family="cox", mstop=6), snapshot_steps=[3])
    short = fit_boosting(df, ["x1", "x2", "x3"], BoostSpec(family="cox", mstop=3))
    assert np.allclose(long.snapshots[("only", 3)].beta, short.cells["only"].beta)


def aft_loglik(family, z, d, sigma):
    """Censored log-likelihood straight from the densities and tails."""
    density = {
        "weibull": lambda: z - np.exp(z), "loglogistic": lambda: z - 2 * np.log1p(np.exp(z)),
        "lognormal": lambda: -0.5 * z * z - 0.5 * math.log(2 * math.pi),
    }[family]()
    tail = {
        "weibull": lambda: -np.exp(z), "loglogistic": lambda: -np.log1p(np.exp(z)),
        "lognormal": lambda: np.log([0.5 * math.erfc(v / math.sqrt(2)) for v in z]),
    }[family]()
    return float(np.sum(d * (density - math.log(sigma)) + (1 - d) * tail))


def maximise(f, low, high):
    """Golden-section search of a function with one peak."""
    ratio = (math.sqrt(5) - 1) / 2
    for _ in range(80):
        a, b = high - ratio * (high - low), low + ratio * (high - low)
        low, high = (a, high) if f(a) < f(b) else (low, b)
    return (low + high) / 2


def numpy_aft_boost(family, X, time, status, mstop, nu):
    t, beta = np.log(time), np.zeros(X.shape[1])
    best_sigma = lambda f: math.exp(maximise(lambda s: aft_loglik(family, (t - f) / math.exp(s), status, math.exp(s)), -4, 3))
    intercept = maximise(lambda m: aft_loglik(family, (t - m) / best_sigma(m), status, best_sigma(m)), t.min(), t.max() + 3)
    sigma = best_sigma(intercept)
    for _ in range(mstop):
        f = intercept + X @ beta
        slope = lambda h: np.array([aft_loglik(family, np.array([(ti - fi - h) / sigma]), np.array([di]), sigma) for ti, fi, di in zip(t, f, status)])
        u = (slope(1e-5) - slope(-1e-5)) / 2e-5
        centred = X - X.mean(axis=0)
        b = centred.T @ u / (centred**2).sum(axis=0)
        j = int(np.argmax(b**2 * (centred**2).sum(axis=0)))
        beta[j] += nu * b[j]
        intercept += nu * (u.mean() - b[j] * X[:, j].mean())
        sigma = best_sigma(intercept + X @ beta)
    return intercept, beta, sigma


@pytest.mark.parametrize("family", ["weibull", "loglogistic", "lognormal"])
def test_aft_boosting_matches_numpy(design, family):
    df, X, time, status = design
    model = fit_boosting(df, ["x1", "x2", "x3"], BoostSpec(family=family, mstop=12, nu=0.3), snapshot_steps=[3])
    for steps, got in ((3, model.snapshots["only", 3]), (12, model.cells["only"])):
        intercept, beta, sigma = numpy_aft_boost(family, X, time, status, steps, 0.3)
        assert np.allclose(got.beta, beta, atol=1e-4) and got.sigma == pytest.approx(sigma, abs=1e-4)
        assert got.intercept == pytest.approx(intercept, abs=1e-4)


def test_times_may_span_blocks(design, monkeypatch):
    """Many small blocks, with ties across their borders, give what one block gives."""
    df, *_ = design
    tied = df.withColumn("time", F.ceil(F.col("time") / 8).cast("double"))
    fits = []
    for size in (blocks.BLOCK_BYTES, 500):
        monkeypatch.setattr(blocks, "BLOCK_BYTES", size)
        linear = fit_boosting(tied, ["x1", "x2", "x3"], BoostSpec(mstop=4)).cells["only"]
        stumps = fit_boosting(tied, ["x1", "x2", "x3"], BoostSpec(learner="btree", mstop=4, bins=6)).cells["only"]
        newton = fit_likelihood_boost(tied, ["x1", "x2", "x3"], stepno=4).cells["only"]
        fits.append(np.concatenate([linear.beta, [linear.intercept], stumps.tables.ravel(), newton.beta]))
    assert np.allclose(*fits, atol=1e-9) and np.abs(fits[0]).max() > 0.01


def test_blocks_stay_small_however_many(design, spark, monkeypatch):
    df, *_ = design
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 4800 // (4 * spark.sparkContext.defaultParallelism))
    sizes = blocks.fit_on_blocks(df, ["x1", "x2", "x3"], "cell", "time", "status", lambda data: [n for _, n in data.each(lambda _, b: len(b.time))])
    assert sum(sizes) == df.count() and len(sizes) > 2 * spark.sparkContext.defaultParallelism


def test_a_fit_of_a_million_rows_takes_its_steps_beside_them(spark):
    rows = spark.range(0, 1_300_000, 1, 8).select(F.lit("only").alias("cell"), (F.col("id") % 997 + 1.0).alias("time"), F.lit(1).alias("status"),
                                                  *[F.sin(F.col("id") * k).alias(f"x{k}") for k in (1, 2, 3)])
    (found,) = blocks.fit_on_blocks(rows, ["x1", "x2", "x3"], "cell", "time", "status", lambda data: ({data.cells[0]: (os.getpid(), data.size[0])},))
    assert found["only"][0] != os.getpid() and found["only"][1] == 1_300_000


def test_blocks_carry_only_the_fits_that_share_their_rows(design, monkeypatch):
    """Two datasets with two folds each: no row is held for fits of the other dataset, and fits equal those of small data."""
    df, *_ = design
    name = F.when(F.col("x3") > 0, "a").otherwise("b")
    rows = df.withColumn("cell", F.when(F.col("x2") > 0.5, F.array(F.concat(name, F.lit("1")))).otherwise(F.array(F.concat(name, F.lit("1")), F.concat(name, F.lit("2")))))
    apart = fit_boosting(rows, ["x1", "x2"], BoostSpec(mstop=4)).cells
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 800)
    widths = blocks.fit_on_blocks(rows, ["x1", "x2"], "cell", "time", "status", lambda data: [n for _, n in data.each(lambda _, b: b.member.shape[1])])
    assert len(widths) > 2 and set(widths) == {2}
    together = fit_boosting(rows, ["x1", "x2"], BoostSpec(mstop=4)).cells
    assert sorted(together) == sorted(apart) == ["a1", "a2", "b1", "b2"]
    assert all(np.allclose(together[c].beta, apart[c].beta, atol=1e-9) for c in apart)


def test_held_out_values_do_not_reach_a_fit(design):
    """Gaps are filled from a cell's own rows: changing the others changes nothing."""
    df, *_ = design
    rows = df.withColumn("x1", F.when(F.col("x2") > 0.8, None).otherwise(F.col("x1"))).withColumn("held", F.col("x3") > 0.5)
    cells = F.when(F.col("held"), F.array(F.lit("all"))).otherwise(F.array(F.lit("all"), F.lit("train")))
    changed = rows.withColumn("x1", F.when(F.col("held"), F.lit(50.0)).otherwise(F.col("x1")))
    one, two = (fit_boosting(r.withColumn("cell", cells), ["x1", "x2"], BoostSpec(mstop=5)).cells for r in (rows, changed))
    assert np.allclose(one["train"].beta, two["train"].beta) and np.allclose(one["train"].fill, two["train"].fill)
    assert not np.allclose(one["all"].fill, two["all"].fill)


def test_likelihood_boost_selects_signal(design):
    df, *_ = design
    model = fit_likelihood_boost(df, ["x1", "x2", "x3"], stepno=30)
    m = model.cells["only"]
    assert m.n_selected.sum() == 30
    assert m.beta[0] > 0 and abs(m.beta[0]) > abs(m.beta[2])


def test_stumps_rank_risk(design, spark):
    from riskframe.operators.metrics import concordance

    df, *_ = design
    model = fit_boosting(df, ["x1", "x2", "x3"], BoostSpec(family="cox", learner="btree", mstop=30, bins=8))
    scored = model.risk(df)
    c = concordance(scored.withColumn("g", F.lit(1)), ["g"], risk="risk").first()["cindex"]
    assert c > 0.6


def test_stumps_take_missing_values_as_the_mean(design):
    df, *_ = design
    gaps = df.withColumn("x1", F.when(F.col("x2") < 0.8, F.col("x1")))
    mean = gaps.agg(F.avg("x1")).first()[0]
    spec = BoostSpec(learner="btree", mstop=4, bins=6)
    model = fit_boosting(gaps, ["x1", "x2"], spec)
    assert model.cells["only"].fill[0] == pytest.approx(mean) and np.abs(model.cells["only"].tables).max() > 0
    risks = [{r.risk for r in model.risk(d).where("x2 >= 0.8 and x2 < 0.9").collect()} for d in (gaps, gaps.na.fill(mean, ["x1"]))]
    assert risks[0] == risks[1]


def numpy_concordance_boost(X, time, status, steps, nu=0.1):
    """The definition over all pairs of rows."""
    time, n = np.ceil(time), len(time)
    censoring = np.array([np.prod([1 - ((time == s) & (status == 0)).sum() / (time >= s).sum() for s in np.unique(time[time <= t])]) for t in time])
    pair = (time[:, None] < time) * (status / np.where(status == 1, censoring, 1) ** 2)[:, None]
    pair *= n / pair.sum()
    f = np.zeros(n)
    for _ in range(steps):
        r = np.floor(f / 0.01 + 0.5) * 0.01
        s = 1 / (1 + np.exp(-(r[:, None] - r) / 0.1))
        each = pair * s * (1 - s) / 0.1
        u = each.sum(axis=1) - each.sum(axis=0)
        fits = [np.polyval(np.polyfit(x, u, 1), x) for x in X.T]
        f += nu * min(fits, key=lambda fit: ((u - fit) ** 2).sum())
    return f


@pytest.mark.parametrize("block_bytes", [8 << 20, 1500])
def test_concordance_boosting_matches_all_pairs(design, monkeypatch, block_bytes):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)
    df, X, time, status = design
    rows = df.withColumn("time", F.col("time") - 0.25)
    model = fit_boosting(rows, ["x1", "x2", "x3"], BoostSpec(family="concordance", mstop=12))
    m = model.cells["only"]
    assert np.allclose(m.intercept + X @ m.beta, numpy_concordance_boost(X, time, status, 12), atol=1e-8)
    moved = fit_boosting(rows.withColumn("x1", F.col("x1") + 7), ["x1", "x2", "x3"], BoostSpec(family="concordance", mstop=12)).cells["only"]
    assert np.allclose(moved.beta, m.beta, atol=1e-8)


@pytest.mark.parametrize("spec", [BoostSpec(), BoostSpec("concordance"), BoostSpec("weibull"), BoostSpec(learner="btree")])
def test_no_rows_give_a_model_without_cells(design, spec):
    df = design[0].limit(0)
    model = fit_boosting(df, ["x1", "x2"], spec)
    assert model.cells == {} and model.risk(df).count() == 0
    assert fit_likelihood_boost(df, ["x1"]).cells == {}
