"""Log-rank comparison and calibration: values by hand, laws and SQL."""

from __future__ import annotations

import numpy as np
import pytest

from riskframe.operators.logrank import level_logrank, level_times
from riskframe.operators.payments import status_moves, vintages
from riskframe.plans.comparisons import SUBMISSION_CALIBRATION_SQL, submission_calibration_job

from conftest import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_calibration_equals_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = {tuple(r)[:4]: tuple(r)[4:] for r in submission_calibration_job(spark, folder).collect()}
    want = {r[:4]: r[4:] for r in duck(folder).execute(SUBMISSION_CALIBRATION_SQL).fetchall()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-9, abs=1e-12)


def test_logrank_equals_direct_sums_with_ties(spark):
    rng = np.random.default_rng(5)
    rows = [("s", float(t), int(e), lv, "all") for t, e, lv in zip(rng.integers(1, 9, 80), rng.integers(0, 2, 80), rng.choice(["a", " B", "c", None], 80))]
    df = spark.createDataFrame(rows, "study string, time double, status int, arm string, one string")
    got = {(r.feature, r.level): r for r in level_logrank(level_times(df, ["study"], ["arm", "one"]), ["study"]).collect()}
    used = [(t, e, lv.strip().lower()) for _, t, e, lv, _ in rows if lv is not None]
    for level in "abc":
        expected = variance = 0.0
        for at in {t for t, e, _ in used if e}:
            n, n1 = sum(t >= at for t, _, _ in used), sum(t >= at and lv == level for t, _, lv in used)
            d = sum(t == at and e for t, e, _ in used)
            expected += d * n1 / n
            variance += d * (n1 / n) * (1 - n1 / n) * (n - d) / (n - 1) if n > 1 else 0
        observed = sum(e for _, e, lv in used if lv == level)
        r = got["arm", level]
        assert (r.observed, r.expected) == (observed, pytest.approx(expected))
        assert r.chi2 == pytest.approx((observed - expected) ** 2 / variance)
    assert got["one", "all"].chi2 is None and got["one", "all"].n_rows == 80


def test_moves_take_the_worst_status_and_skip_gaps(spark):
    rows = [(1, -5, "0", 0), (1, -5, "2", 1), (1, -4, "C", 0), (1, -2, "X", 0), (1, -1, "X", 0), (1, -1, "X", 0)]
    history = spark.createDataFrame(rows, "ID long, MONTHS_BALANCE int, status string, overdue int")
    assert {tuple(r) for r in status_moves(history).collect()} == {("2", "C", 1, 1.0), ("X", "X", 1, 1.0)}
    assert status_moves(history.limit(0)).count() == 0


def test_accounts_stay_in_their_vintage(spark):
    rows = [(1, -3, "0", 0), (1, -2, "3", 1), (2, -3, "C", 0), (2, -3, "C", 0), (3, 0, "5", 1)]
    history = spark.createDataFrame(rows, "ID long, MONTHS_BALANCE int, status string, overdue int")
    got = {(r.opened, r.age): (r.n_accounts, r.n_bad, r.bad_rate) for r in vintages(history).collect()}
    assert got == {(-3, 0): (2, 0, 0.0), (-3, 1): (2, 1, 0.5), (-3, 2): (2, 1, 0.5), (-3, 3): (2, 1, 0.5), (0, 0): (1, 1, 1.0)}
