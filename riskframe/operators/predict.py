"""Applying fitted survival models to new rows.

A linear model is a small coefficient table; it is brought to the driver
(it has one row per feature) and applied as one projection.  Survival
curves come from a Breslow baseline table by a step lookup at the requested
times, or in closed form for the AFT families.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.boosting import AFT_FAMILIES, aft_survival
from riskframe.operators.curves import step_lookup

MAX_COEFFICIENTS = 100000


def linear_predictor(df: DataFrame, coefficients: DataFrame, kind: str = "cox") -> DataFrame:
    """Add ``lp`` = intercept + sum(coef * value) and ``risk`` (lp for Cox, -lp for AFT).

    ``coefficients`` has columns feature, coef; rows named 'intercept' and
    'sigma' are the intercept and the AFT scale.  A NULL feature value gives
    a NULL ``lp``.
    """
    rows = coefficients.select("feature", "coef").limit(MAX_COEFFICIENTS + 1).collect()
    if len(rows) > MAX_COEFFICIENTS:
        raise ValueError("coefficient table too large to inline")
    coefs = {r["feature"]: r["coef"] for r in rows}
    lp: Column = F.lit(float(coefs.get("intercept", 0.0) or 0.0))
    for name, value in coefs.items():
        if name in ("intercept", "sigma"):
            continue
        lp = lp + F.lit(float(value)) * F.col(name).cast("double")
    sign = -1.0 if kind in ("aft", *AFT_FAMILIES) else 1.0
    return df.select("*", lp.alias("lp")).withColumn("risk", F.lit(sign) * F.col("lp"))


def cox_survival(rows: DataFrame, baseline: DataFrame, times: list[float], id_col: str = "row_id") -> DataFrame:
    """S(t) = exp(-H0(t) * exp(lp)) at each requested time; H0 read at the greatest baseline time <= t.

    ``baseline`` has columns time, H0.  The requested times form a tiny
    broadcast table, so each row is expanded only by their number.
    """
    spark = rows.sparkSession
    pts = spark.createDataFrame([(float(t),) for t in times], "t double")
    h = step_lookup(baseline, pts, [], "time", ["H0"], "t", default=0.0)
    return rows.select(id_col, "lp").crossJoin(F.broadcast(h)).select(
        id_col, "t", F.exp(-F.col("H0") * F.exp(F.col("lp"))).alias("surv")
    )


def aft_survival_at(rows: DataFrame, family: str, sigma: float, times: list[float], id_col: str = "row_id") -> DataFrame:
    """Closed-form survival of an AFT model at each requested time."""
    spark = rows.sparkSession
    pts = F.broadcast(spark.createDataFrame([(float(t),) for t in times], "t double"))
    z = (F.log(F.col("t")) - F.col("lp")) / F.lit(sigma)
    return rows.select(id_col, "lp").crossJoin(pts).select(id_col, "t", aft_survival(family, z).alias("surv"))


def weibull_surv(lp: Column, sigma: float, horizon: float) -> Column:
    return F.exp(-F.exp((F.lit(math.log(horizon)) - lp) / F.lit(sigma)))
