"""Kaplan-Meier curves, censoring weights and step-function lookups.

Curves are computed from counts per (group, distinct time), so subject rows
are reduced by a partial aggregate before any shuffle.  Numbers at risk are
suffix sums and the survival product is a running sum of logarithms with an
explicit zero flag (``ln 0`` is NULL in Spark), both through
``running_sum``, which splits large groups across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.running import running_sum


def valid_survival_rows(df: DataFrame, time: str = "time", status: str = "status", min_time: float | None = 0.0,
                        strict: bool = False) -> DataFrame:
    """Rows with a usable time and a status of 0 or 1."""
    t = F.col(time)
    cond = t.isNotNull() & ~F.isnan(t) & F.col(status).isin(0, 1)
    if min_time is not None:
        cond = cond & ((t > min_time) if strict else (t >= min_time))
    return df.where(cond)


def km_table(
    df: DataFrame,
    by: list[str],
    time: str = "time",
    status: str = "status",
    buckets: int | None = None,
) -> DataFrame:
    """Kaplan-Meier curve per group: one row per group and distinct time.

    Columns: ``by``, time, n_risk, n_event, n_censor, surv.  Rows censored at
    a time are still at risk at that time.  ``df`` must hold valid rows only.
    """
    counts = df.groupBy(*by, F.col(time).alias("time")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(status).cast("long")).alias("n_event")
    )
    counts = counts.withColumn("n_censor", F.col("_n") - F.col("n_event"))
    at_risk = running_sum(counts, by, "time", {"n_risk": "_n"}, descending=True, buckets=buckets)
    factor = F.lit(1.0) - F.col("n_event") / F.col("n_risk")
    steps = at_risk.select(
        "*",
        F.when(factor <= 0, F.lit(1)).otherwise(F.lit(0)).alias("_zero"),
        F.when(factor > 0, F.log(factor)).otherwise(F.lit(0.0)).alias("_log"),
    )
    cum = running_sum(steps, by, "time", {"_zeros": "_zero", "_logsum": "_log"}, buckets=buckets)
    surv = F.when(F.col("_zeros") > 0, F.lit(0.0)).otherwise(F.exp(F.col("_logsum")))
    return cum.select(
        *by,
        "time",
        F.col("n_risk").cast("long").alias("n_risk"),
        F.col("n_event").cast("long").alias("n_event"),
        F.col("n_censor").cast("long").alias("n_censor"),
        surv.alias("surv"),
    )


def censoring_curve(
    df: DataFrame, by: list[str], time: str = "time", status: str = "status", floor: float = 0.001
) -> DataFrame:
    """Kaplan-Meier of censoring (status flipped): ``by``, time, g, g_left, both floored.

    ``g`` is the right-continuous value at the time, ``g_left`` the value just
    before it.
    """
    flipped = df.select(*by, F.col(time).alias("time"), (F.lit(1) - F.col(status)).alias("_c"))
    km = km_table(flipped, by, "time", "_c")
    w = Window.partitionBy(*by).orderBy("time")
    return km.select(
        *by,
        "time",
        F.greatest(F.col("surv"), F.lit(floor)).alias("g"),
        F.greatest(F.coalesce(F.lag("surv").over(w), F.lit(1.0)), F.lit(floor)).alias("g_left"),
    )


def step_lookup(
    curve: DataFrame,
    points: DataFrame,
    by: list[str],
    curve_x: str,
    values: list[str],
    point: str,
    default: Column | float = 1.0,
) -> DataFrame:
    """Value of a right-continuous step curve at each point: the row with the greatest x <= point.

    Curve and points are merged in order of x, and each point takes the last
    curve row before it; no pairs are formed.  Points before the first x get
    ``default``.
    """
    known = F.struct(*values)
    c = curve.select(*by, F.col(curve_x).cast("double").alias("_x"), F.lit(0).alias("_ask"), known.alias("_v"))
    p = points.select(*by, F.col(point).cast("double").alias("_x"), F.lit(1).alias("_ask"), F.lit(None).cast(c.schema["_v"].dataType).alias("_v"))
    before = Window.partitionBy(*by).orderBy("_x", "_ask").rowsBetween(Window.unboundedPreceding, 0)
    merged = c.union(p.distinct()).withColumn("_v", F.last("_v", ignorenulls=True).over(before)).where("_ask = 1")
    dflt = default if isinstance(default, Column) else F.lit(default)
    return merged.select(*by, F.col("_x").alias(point), *[F.coalesce(F.col("_v")[v], dflt).alias(v) for v in values])


def linear_quantile(df: DataFrame, by: list[str], value: str, p: float = 0.5, name: str = "q") -> DataFrame:
    """Exact linear-interpolated quantile (position 1 + p*(n-1)) per group."""
    return df.groupBy(*by).agg(
        F.count(F.col(value)).alias("n_events"), F.percentile(F.col(value), F.lit(p)).alias(name)
    )
