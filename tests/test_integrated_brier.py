"""Integrated Brier scores on supplied times and for shared curves, against sums by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators.metrics import integrated_brier


def test_supplied_times_and_shared_curves(spark):
    times = np.arange(1.0, 81.0)
    surv = {float(t): float(np.exp(-t / 40)) for t in times}
    rows = spark.createDataFrame([("a", i, float(t), 1) for i, t in enumerate(times)], "cell string, row_id int, time double, status int")
    shared = spark.createDataFrame([("a", t, s) for t, s in surv.items()], "cell string, t double, surv double")

    def by_hand(at):
        score = [np.mean(((times > t) - surv[t]) ** 2) for t in at]
        return np.trapezoid(score, at) / (at[-1] - at[0])

    few = [1.0, 20.0, 50.0, 80.0]
    grid = spark.createDataFrame([("a", t) for t in few], "cell string, t double")
    sparse = rows.select("cell", "row_id").join(shared.where(F.col("t").isin(few)), "cell")
    assert integrated_brier(rows, sparse, ["cell"], grid=grid).first()["ibs"] == pytest.approx(by_hand(few))
    assert integrated_brier(rows, shared, ["cell"]).first()["ibs"] == pytest.approx(by_hand(list(times)))
    # With censored rows, a shared curve scores like a copy of it for every row.
    censored = rows.withColumn("status", (F.col("row_id") % 3 > 0).cast("int"))
    copies = rows.select("cell", "row_id").join(shared, "cell")
    one, each = (integrated_brier(censored, c, ["cell"]).first() for c in (shared, copies))
    assert one["ibs"] == pytest.approx(each["ibs"]) and one["n_grid"] == each["n_grid"] == 80
