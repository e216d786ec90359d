"""Log-rank comparison of every level of many features with the rest of its group.

Levels and event times are never crossed.  What a level expects is a sum over
its own rows: each row adds the hazard accumulated up to its time.  The
variance needs the squared number at risk, which likewise changes only at the
level's own times.  So three running sums per feature, and one per level,
replace a table of levels by times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.running import running_sum


def level_times(rows: DataFrame, by: list[str], features: list[str], time: str = "time", status: str = "status") -> DataFrame:
    """Rows and events per level and time: ``by``, feature, level, time, rows, events.

    Levels are compared as text, without surrounding blanks and in lower case; rows without a level are left out.
    """
    levels = F.array(*[F.struct(F.lit(f).alias("feature"), F.lower(F.trim(F.col(f).cast("string"))).alias("level")) for f in features])
    long = rows.select(*by, F.col(time).alias("time"), F.col(status).alias("_event"), F.inline(levels))
    return long.where(F.col("level").isNotNull()).groupBy(*by, "feature", "level", "time").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("_event").cast("long")).alias("events")
    )


def level_logrank(times: DataFrame, by: list[str]) -> DataFrame:
    """Observed and expected events per level, and the log-rank statistic, from ``level_times``.

    ``chi2`` is null where the variance is zero, as for a level that holds
    all rows.  Output: ``by``, feature, level, n_rows, observed, expected, chi2.
    """
    feature = [*by, "feature"]
    totals = times.groupBy(*feature, "time").agg(F.sum("rows").alias("rows"), F.sum("events").alias("d"))
    at_risk = running_sum(totals, feature, "time", {"n": "rows"}, descending=True)
    n, d = F.col("n").cast("double"), F.col("d").cast("double")
    spread = F.when(F.col("n") > 1, d * (n - d) / (n - 1)).otherwise(F.lit(0.0))
    steps = at_risk.select(*feature, "time", "n", "d", (d / n).alias("_h"), (spread / n).alias("_a"), (spread / n / n).alias("_b"))
    # A level varies if it and the rest are both at risk at the first time that can tell them apart.
    telling = F.when((F.col("d") > 0) & (F.col("n") > F.col("d")), F.col("time"))
    first = steps.groupBy(*feature).agg(F.min(telling).alias("_first"), F.min_by("n", telling).alias("_n_first"))
    sums = running_sum(steps, feature, "time", {"hazard": "_h", "linear": "_a", "square": "_b"})
    own = running_sum(times, [*feature, "level"], "time", {"left": "rows"}, descending=True)
    own = own.join(sums.select(*feature, "time", "hazard", "linear", "square"), [*feature, "time"]).join(first, feature)
    left, rows = F.col("left").cast("double"), F.col("rows").cast("double")
    result = own.groupBy(*feature, "level").agg(
        F.sum("rows").alias("n_rows"),
        F.sum("events").alias("observed"),
        F.sum(rows * F.col("hazard")).alias("expected"),
        # left^2 - (left - rows)^2 is what the squared number at risk loses at this time.
        F.sum(rows * F.col("linear") - rows * (2 * left - rows) * F.col("square")).alias("_v"),
        F.sum(F.when(F.col("time") >= F.col("_first"), F.col("rows"))).alias("_at_first"),
        F.first("_n_first").alias("_n_first"),
    )
    varies = (F.col("_at_first") > 0) & (F.col("_at_first") < F.col("_n_first"))
    chi2 = F.when(varies, F.try_divide(F.pow(F.col("observed") - F.col("expected"), F.lit(2)), F.col("_v")))
    return result.select(*feature, "level", "n_rows", "observed", "expected", chi2.alias("chi2"))
