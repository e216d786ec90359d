"""Small hand-checked example: eight subjects with ties, censoring and a last event."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskframe.operators.curves import censoring_curve, km_table
from riskframe.operators.encode import information_value, woe_table
from riskframe.operators.metrics import brier_at_horizon, concordance

ROWS = [
    (1, 1.0, 1, 0.9, 0.2),
    (2, 2.0, 1, 0.6, 0.3),
    (3, 2.0, 0, 0.7, 0.5),
    (4, 3.0, 1, 0.6, 0.4),
    (5, 4.0, 0, 0.2, 0.8),
    (6, 5.0, 1, 0.6, 0.6),
    (7, 5.0, 1, 0.3, 0.7),
    (8, 8.0, 1, 0.1, 0.9),
]


@pytest.fixture(scope="module")
def subjects(spark):
    df = spark.createDataFrame(ROWS, "row_id long, time double, status int, risk double, s3 double")
    return df.withColumn("grp", F.lit("a")).withColumn("horizon", F.lit(3.0))


def test_kaplan_meier(subjects):
    got = {r["time"]: r for r in km_table(subjects, ["grp"]).collect()}
    expect = {1: (8, 1, 0, 0.875), 2: (7, 1, 1, 0.75), 3: (5, 1, 0, 0.6), 4: (4, 0, 1, 0.6), 5: (3, 2, 0, 0.2), 8: (1, 1, 0, 0.0)}
    for t, (n_risk, n_event, n_censor, surv) in expect.items():
        r = got[float(t)]
        assert (r["n_risk"], r["n_event"], r["n_censor"]) == (n_risk, n_event, n_censor)
        assert r["surv"] == pytest.approx(surv, abs=1e-9)


def test_censoring_curve(subjects):
    g = {r["time"]: r["g"] for r in censoring_curve(subjects, ["grp"]).collect()}
    assert g[2.0] == pytest.approx(0.857143, abs=1e-6)
    assert g[4.0] == pytest.approx(0.642857, abs=1e-6)


def test_concordance(subjects):
    r = concordance(subjects, ["grp"], risk="risk").first()
    assert (r["comparable"], r["concordant"], r["tied"]) == (19, 15, 3)
    assert r["cindex"] == pytest.approx(0.868421, abs=1e-6)


def test_concordance_negated_risk(subjects):
    r = concordance(subjects.withColumn("risk", -F.col("risk")), ["grp"], risk="risk").first()
    assert r["cindex"] == pytest.approx(1 - 0.868421 - 3 / 19, abs=1e-6) or r["concordant"] == 19 - 15 - 3


def test_brier_at_horizon(subjects):
    r = brier_at_horizon(subjects, ["grp"], surv="s3").first()
    assert r["brier"] == pytest.approx(0.085208, abs=1e-6)
    left = brier_at_horizon(subjects, ["grp"], surv="s3", left_limit=True).first()
    assert left["brier"] == pytest.approx(0.083333, abs=1e-6)


def test_brier_without_censoring_is_mse(spark):
    # With no censoring every weight is 1 and the score is the mean squared error of the indicator.
    df = spark.createDataFrame(
        [(1.0, 1, 0.3), (2.0, 1, 0.6), (5.0, 1, 0.9), (6.0, 1, 0.2)], "time double, status int, s double"
    ).withColumn("grp", F.lit("x")).withColumn("h", F.lit(3.0))
    r = brier_at_horizon(df, ["grp"], horizon="h", surv="s").first()
    assert r["brier"] == pytest.approx((0.3**2 + 0.6**2 + 0.1**2 + 0.8**2) / 4)


def test_woe_example(spark):
    levels = [("a", 0)] * 6 + [("a", 1)] + [("b", 0)] * 2 + [("b", 1)] * 3 + [("c", 0)] * 2
    df = spark.createDataFrame(levels, "f string, y int")
    got = {r["level"]: r for r in woe_table(df, ["f"], "y").collect()}
    assert got["a"]["woe"] == pytest.approx(0.875469, abs=1e-6)
    assert got["a"]["iv"] == pytest.approx(0.306414, abs=1e-6)
    assert got["b"]["woe"] == pytest.approx(-1.321756, abs=1e-6)
    assert got["c"]["woe"] == 0.0 and got["c"]["iv"] == 0.0
    iv = information_value(woe_table(df, ["f"], "y")).first()["iv"]
    assert iv == pytest.approx(1.033380, abs=1e-6)


def test_woe_single_class_gives_null(spark):
    df = spark.createDataFrame([("a", 0), ("b", 0), (None, 0)], "f string, y int")
    rows = woe_table(df, ["f"], "y").collect()
    assert len(rows) == 3 and all(r["woe"] is None and r["iv"] is None for r in rows)
