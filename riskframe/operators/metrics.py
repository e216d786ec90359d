"""Model scores: concordance, Brier scores, AUC, ROC curves and error rates.

None of these forms all pairs of rows.  Concordance counts pairs by ranges of
time and risk, AUC by running sums over scores; Brier scores join each row to a censoring curve that has one row per distinct
time.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.curves import censoring_curve, step_lookup
from riskframe.operators.ranking import COUNTS, ranked_pairs
from riskframe.operators.running import running_sum

# ---------------------------------------------------------------------------
# Harrell's concordance


def concordance(
    df: DataFrame,
    by: list[str],
    time: str = "time",
    status: str = "status",
    risk: str = "risk",
    buckets: int | None = None,
) -> DataFrame:
    """Harrell's C per group, exact, without forming pairs.

    An event is comparable with all rows that end later, or are censored at its
    time; the pair is concordant if the event has the greater risk.  ``buckets``
    sets how many ranges of time and risk the rows are cut into.

    Rows with a NULL (or NaN) time, status or risk, or a status other than 0
    and 1, are ignored.  Output: ``by``, comparable, concordant, tied, cindex.
    """
    t, s, r = F.col(time), F.col(status), F.col(risk)
    rows = df.where(
        t.isNotNull() & ~F.isnan(t) & s.isin(0, 1) & r.isNotNull() & ~F.isnan(r)
    ).select(*by, t.cast("double").alias("t"), s.cast("int").alias("s"), r.cast("double").alias("r"))
    groups_out = rows.select(*by).distinct()
    named = reduce(and_, [F.col(c).isNotNull() for c in by], F.lit(True))
    return _concordance_output(groups_out, ranked_pairs(rows.where(named), by, buckets), by)


def _concordance_output(groups: DataFrame, counts: DataFrame, by: list[str]) -> DataFrame:
    out = groups.join(counts, on=by, how="left").select(*by, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNTS])
    cindex = F.try_divide(F.col("concordant") + F.lit(0.5) * F.col("tied"), F.col("comparable").cast("double"))
    return out.select("*", F.when(F.col("comparable") > 0, cindex).alias("cindex"))


# ---------------------------------------------------------------------------
# Brier scores


def brier_at_horizon(
    df: DataFrame,
    by: list[str],
    horizon: str = "horizon",
    surv: str = "surv",
    time: str = "time",
    status: str = "status",
    left_limit: bool = False,
    floor: float = 0.001,
    censoring_rows: DataFrame | None = None,
    censoring_by: list[str] | None = None,
) -> DataFrame:
    """Censoring-weighted Brier score at each group's horizon.

    ``df`` holds one row per scored subject: ``by``, time, status, the
    predicted survival at the horizon and the horizon itself (constant in a
    group).  ``G`` is Kaplan-Meier of the censoring, fitted on
    ``censoring_rows`` (default: the scored rows) per ``censoring_by`` (a
    subset of ``by``, default ``by``), floored at ``floor``.
    Output: ``by``, horizon, n_rows, brier.
    """
    base = df.select(*by, F.col(time).alias("_t"), F.col(status).alias("_s"), F.col(surv).alias("_pred"), F.col(horizon).alias("_h"))
    cby = censoring_by if censoring_by is not None else by
    cens_src = (censoring_rows if censoring_rows is not None else df).select(
        *cby, F.col(time).alias("time"), F.col(status).alias("status")
    )
    g = censoring_curve(cens_src, cby, floor=floor)
    horizons = base.select(*cby, "_h").distinct()
    g_h = step_lookup(g, horizons, cby, "time", ["g"], "_h", default=1.0).withColumnRenamed("g", "_g_h")
    g_col = "g_left" if left_limit else "g"
    if censoring_rows is None:
        # Scored times are exactly the curve's times: an equi-join reads G there.
        g_at = g.select(*cby, F.col("time").alias("_t"), F.col(g_col).alias("_g_t"))
    else:
        g_at = step_lookup(g, base.select(*cby, "_t"), cby, "time", [g_col], "_t", default=1.0)
        g_at = g_at.withColumnRenamed(g_col, "_g_t")
    rows = base.join(g_at, on=[*cby, "_t"], how="left").join(g_h, on=[*cby, "_h"], how="left")
    contrib = (
        F.when((F.col("_s") == 1) & (F.col("_t") <= F.col("_h")), F.col("_pred") * F.col("_pred") / F.col("_g_t"))
        .when(F.col("_t") > F.col("_h"), (1 - F.col("_pred")) * (1 - F.col("_pred")) / F.col("_g_h"))
        .otherwise(F.lit(0.0))
    )
    return rows.groupBy(*by).agg(
        F.first("_h").alias("horizon"), F.count(F.lit(1)).alias("n_rows"), F.avg(contrib).alias("brier")
    )


def integrated_brier(
    rows: DataFrame,
    curves: DataFrame,
    by: list[str],
    id_col: str = "row_id",
    time: str = "time",
    status: str = "status",
    floor: float = 0.001,
    grid: DataFrame | None = None,
) -> DataFrame:
    """Brier score integrated over the group's distinct times, or the times ``t`` of ``grid``, divided by the span.

    ``rows``: ``by``, id, time, status (one per subject).  ``curves``: ``by``,
    id, t, surv: each subject's predicted step curve, read at any time as the
    value at the greatest knot <= that time (1 before the first).  Curves without
    an id are shared by all rows of their group; then sums per time are enough.

    Rather than evaluating every subject at every grid time, each subject's
    curve is cut into pieces of constant prediction, and each piece adds a
    constant over a range of grid times.  Range additions become +/- events
    at the range ends; a running sum over event positions, merged with the
    grid, gives every grid time's total.  Work is linear in rows x knots.
    """
    r = rows.select(*by, F.col(id_col).alias("_id"), F.col(time).alias("_t"), F.col(status).alias("_s"))
    g = censoring_curve(r.select(*by, F.col("_t").alias("time"), F.col("_s").alias("status")), by, floor=floor)
    n_rows = r.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    g_row = g.select(*by, F.col("time").alias("_t"), F.col("g").alias("_gt"))
    r = r.join(g_row, on=[*by, "_t"], how="left")
    if grid is None:
        grid = g.select(*by, F.col("time").alias("pos"), F.col("g").alias("_gg"))
    else:
        grid = step_lookup(g.select(*by, "time", "g"), grid.select(*by, "t").distinct(), by, "time", ["g"], "t", default=1.0)
        grid = grid.select(*by, F.col("t").alias("pos"), F.col("g").alias("_gg"))
    if id_col in curves.columns:
        ev = _curve_events(r, curves, by, id_col)
    else:
        ev = r.groupBy(*by, F.col("_t").alias("pos")).agg(F.sum(F.when(F.col("_s") == 1, 1 / F.col("_gt")).otherwise(0.0)).alias("da"),
                                                          F.sum(F.lit(-1.0)).alias("db"))
    merged = ev.join(grid, on=[*by, "pos"], how="full_outer").select(
        *by, "pos", F.coalesce("da", F.lit(0.0)).alias("da"), F.coalesce("db", F.lit(0.0)).alias("db"), "_gg"
    )
    cum = running_sum(merged, by, "pos", {"_cum_a": "da", "_cum_b": "db"})
    at_grid = cum.where(F.col("_gg").isNotNull()).join(n_rows, on=by)
    if id_col not in curves.columns:
        shared = curves.select(*by, F.col("t").alias("_a"), F.col("surv").alias("_v"))
        at_grid = at_grid.join(step_lookup(shared, at_grid, by, "_a", ["_v"], "pos", default=1.0), on=[*by, "pos"]).withColumns({
            "_cum_a": F.col("_v") * F.col("_v") * F.col("_cum_a"),
            "_cum_b": (1 - F.col("_v")) * (1 - F.col("_v")) * (F.col("_n") + F.col("_cum_b")),
        })
    at_grid = at_grid.select(*by, "pos", ((F.col("_cum_a") + F.col("_cum_b") / F.col("_gg")) / F.col("_n")).alias("_bs"))
    wg = Window.partitionBy(*by).orderBy("pos")
    trap = at_grid.select(
        *by,
        "pos",
        "_bs",
        ((F.col("_bs") + F.lag("_bs").over(wg)) / 2 * (F.col("pos") - F.lag("pos").over(wg))).alias("_area"),
    )
    return trap.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_grid"),
        F.sum("_area").alias("_area"),
        F.min("pos").alias("_lo"),
        F.max("pos").alias("_hi"),
        F.max_by("_bs", "pos").alias("_last"),
    ).select(
        *by,
        "n_grid",
        F.when(F.col("n_grid") == 1, F.col("_last"))
        .otherwise(F.col("_area") / (F.col("_hi") - F.col("_lo")))
        .alias("ibs"),
    )


def _curve_events(r: DataFrame, curves: DataFrame, by: list[str], id_col: str) -> DataFrame:
    """Where the pieces of all subjects' curves begin and end to add to the score, summed per position."""
    c = curves.select(*by, F.col(id_col).alias("_id"), F.col("t").alias("_a"), F.col("surv").alias("_v"))
    w = Window.partitionBy(*by, "_id").orderBy("_a")
    pieces = c.select(*by, "_id", "_a", F.lead("_a").over(w).alias("_b"), "_v")
    first_knot = c.groupBy(*by, "_id").agg(F.min("_a").alias("_b"))
    lead_in = first_knot.select(*by, "_id", F.lit(float("-inf")).alias("_a"), "_b", F.lit(1.0).alias("_v"))
    pieces = pieces.unionByName(lead_in)
    # Subjects with no curve predict 1 everywhere.
    no_curve = r.join(first_knot.select(*by, "_id"), on=[*by, "_id"], how="left_anti").select(
        *by, "_id", F.lit(float("-inf")).alias("_a"), F.lit(None).cast("double").alias("_b"), F.lit(1.0).alias("_v")
    )
    pieces = pieces.unionByName(no_curve).join(r, on=[*by, "_id"], how="inner")

    inf = F.lit(float("inf"))
    b_end = F.coalesce(F.col("_b"), inf)
    # Events with time <= g: value S^2 / G(time) over g in [max(a, time), b).
    a_lo = F.greatest(F.col("_a"), F.col("_t"))
    a_val = F.col("_v") * F.col("_v") / F.col("_gt")
    a_ok = (F.col("_s") == 1) & (a_lo < b_end)
    # Subjects still at risk past g: (1 - S)^2 over g in [a, min(b, time)), divided by G(g) later.
    b_hi = F.least(b_end, F.col("_t"))
    b_val = (1 - F.col("_v")) * (1 - F.col("_v"))
    b_ok = F.col("_a") < b_hi
    ev = pieces.select(
        *by,
        F.explode(
            F.array(
                F.struct(a_lo.alias("pos"), F.when(a_ok, a_val).otherwise(0.0).alias("da"), F.lit(0.0).alias("db")),
                F.struct(b_end.alias("pos"), F.when(a_ok, -a_val).otherwise(0.0).alias("da"), F.lit(0.0).alias("db")),
                F.struct(F.col("_a").alias("pos"), F.lit(0.0).alias("da"), F.when(b_ok, b_val).otherwise(0.0).alias("db")),
                F.struct(b_hi.alias("pos"), F.lit(0.0).alias("da"), F.when(b_ok, -b_val).otherwise(0.0).alias("db")),
            )
        ).alias("e"),
    ).select(*by, "e.*")
    ev = ev.where(((F.col("da") != 0) | (F.col("db") != 0)) & (F.col("pos") < inf))
    return ev.groupBy(*by, "pos").agg(F.sum("da").alias("da"), F.sum("db").alias("db"))


# ---------------------------------------------------------------------------
# Classification scores


def _score_counts(df: DataFrame, by: list[str], label: str, score: str) -> DataFrame:
    s = F.col(score)
    return (
        df.where(F.col(label).isNotNull() & s.isNotNull() & ~F.isnan(s))
        .groupBy(*by, s.cast("double").alias("_score"))
        .agg(
            F.sum((F.col(label) == 1).cast("long")).alias("_pos"),
            F.sum((F.col(label) == 0).cast("long")).alias("_neg"),
        )
    )


def auc(df: DataFrame, by: list[str], label: str = "y", score: str = "score", buckets: int | None = None) -> DataFrame:
    """Area under the ROC curve per group; ties count half; NULL if a class is absent."""
    counts = _score_counts(df, by, label, score)
    cum = running_sum(counts, by, "_score", {"_cn": "_neg"}, buckets=buckets)
    agg = cum.groupBy(*by).agg(
        F.sum("_pos").alias("n_pos"),
        F.sum("_neg").alias("n_neg"),
        F.sum(F.col("_pos") * (F.col("_cn") - F.col("_neg") + F.lit(0.5) * F.col("_neg"))).alias("_num"),
    )
    return agg.select(
        *by,
        "n_pos",
        "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_num") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
    )


def roc_curve(df: DataFrame, by: list[str], label: str = "y", score: str = "score", buckets: int | None = None) -> DataFrame:
    """ROC points per group at every distinct score, plus a first point at +infinity."""
    counts = _score_counts(df, by, label, score)
    cum = running_sum(counts, by, "_score", {"_cp": "_pos", "_cn": "_neg"}, descending=True, buckets=buckets)
    totals = counts.groupBy(*by).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    points = cum.join(totals, on=by).select(
        *by,
        F.col("_score").alias("threshold"),
        F.try_divide(F.col("_cn").cast("double"), F.col("_N").cast("double")).alias("fpr"),
        F.try_divide(F.col("_cp").cast("double"), F.col("_P").cast("double")).alias("tpr"),
    )
    start = totals.select(
        *by,
        F.lit(float("inf")).alias("threshold"),
        F.when(F.col("_N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("_P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return start.unionByName(points)


def classification_error(df: DataFrame, by: list[str], label: str = "y", prediction: str = "prediction") -> DataFrame:
    """Share of rows whose predicted class differs from the label, per group."""
    rows = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col(label) != F.col(prediction)).cast("long")).alias("errors"),
    ).select(*by, "n", "errors", (F.col("errors") / F.col("n")).alias("ce"))
