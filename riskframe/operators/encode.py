"""Categorical and supervised encodings for the credit table.

Fitting and applying are separate: an encoder's ``fit`` reads only training
rows and returns a model holding model-sized state (level lists, bin edges,
weights of evidence); ``transform`` is a single projection.  The encoders
subclass ``pyspark.ml`` Estimator and Model so they chain in a ``Pipeline``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.names import legal_names
from riskframe.operators.profile import string_columns

# ---------------------------------------------------------------------------
# Weight of evidence and information value


def _woe_columns(all_: Column, bad: Column, tot_good: Column, tot_bad: Column) -> list[Column]:
    good = all_ - bad
    good_dis = F.try_divide(good.cast("double"), tot_good.cast("double"))
    bad_dis = F.try_divide(bad.cast("double"), tot_bad.cast("double"))
    one_class = (tot_good == 0) | (tot_bad == 0)
    woe = (
        F.when(one_class, F.lit(None).cast("double"))
        .when((good == 0) | (bad == 0), F.lit(0.0))
        .otherwise(F.log(good_dis / bad_dis))
    )
    iv = F.when(one_class, F.lit(None).cast("double")).otherwise(woe * (good_dis - bad_dis))
    return [good_dis.alias("good_dis"), bad_dis.alias("bad_dis"), woe.alias("woe"), iv.alias("iv")]


def woe_table(df: DataFrame, features: list[str] | None = None, label: str = "y") -> DataFrame:
    """Weight of evidence and information value of every level of every feature, in one scan.

    Good is ``label = 0`` and bad ``label = 1``; NULL is its own level.  A
    level with a zero count gets woe 0 (no smoothing); a table with a single
    class gets NULL woe and iv.
    """
    feats = features or [c for c in string_columns(df) if c != label]
    long_form = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("level")) for f in feats])
        ).alias("p"),
        F.col(label).cast("long").alias("_y"),
    ).select("p.*", "_y")
    counts = long_form.groupBy("feature", "level").agg(
        F.count(F.lit(1)).alias("all"), F.sum("_y").alias("bad")
    )
    w = Window.partitionBy("feature")
    counts = counts.select(
        "feature",
        "level",
        "all",
        (F.col("all") - F.col("bad")).alias("good"),
        "bad",
        F.sum("all").over(w).alias("_rows"),
        F.sum("bad").over(w).alias("_tot_bad"),
    ).withColumn("_tot_good", F.col("_rows") - F.col("_tot_bad"))
    return counts.select(
        "feature",
        "level",
        "all",
        "good",
        "bad",
        (F.col("all") / F.col("_rows")).alias("share"),
        (F.col("bad") / F.col("all")).alias("bad_rate"),
        *_woe_columns(F.col("all"), F.col("bad"), F.col("_tot_good"), F.col("_tot_bad")),
    )


def information_value(woe: DataFrame) -> DataFrame:
    """Total information value per feature from a ``woe_table`` result."""
    return woe.groupBy("feature").agg(F.sum("iv").alias("iv"))


# ---------------------------------------------------------------------------
# Two-level text columns to 1 / 2


class BinaryEncoderModel(Model):
    def __init__(self, levels: dict[str, tuple[str, str]], dropped: list[str]):
        super().__init__()
        self.levels = levels
        self.dropped = dropped

    def _transform(self, df: DataFrame) -> DataFrame:
        out = []
        for c in df.columns:
            if c in self.levels:
                lo, hi = self.levels[c]
                out.append(
                    F.when(F.col(c) == lo, F.lit(1)).when(F.col(c) == hi, F.lit(2)).cast("int").alias(c)
                )
            elif c not in self.dropped:
                out.append(F.col(c))
        return df.select(*out)


class BinaryEncoder(Estimator):
    """Encode text columns with exactly two levels as 1 (first in byte order) and 2.

    Text columns with any other number of levels are dropped and reported.
    Fitting needs two light aggregates (least and greatest level, then a check
    that nothing lies between them) and never collects the values.
    """

    def __init__(self, columns: list[str] | None = None):
        super().__init__()
        self.columns = columns

    def _fit(self, df: DataFrame) -> BinaryEncoderModel:
        cols = self.columns if self.columns is not None else string_columns(df)
        if not cols:
            return BinaryEncoderModel({}, [])
        ends = df.agg(*[F.struct(F.min(c), F.max(c)).alias(c) for c in cols]).first()
        candidates = {c: (ends[c][0], ends[c][1]) for c in cols if ends[c][0] is not None and ends[c][0] != ends[c][1]}
        levels: dict[str, tuple[str, str]] = {}
        if candidates:
            between = df.agg(
                *[
                    F.count(F.when(F.col(c).isNotNull() & (F.col(c) != lo) & (F.col(c) != hi), 1)).alias(c)
                    for c, (lo, hi) in candidates.items()
                ]
            ).first()
            levels = {c: candidates[c] for c in candidates if between[c] == 0}
        dropped = [c for c in cols if c not in levels]
        return BinaryEncoderModel(levels, dropped)


# ---------------------------------------------------------------------------
# Many-to-one level recoding


def recode_levels(df: DataFrame, mapping: list[tuple[str, str, str]]) -> DataFrame:
    """Replace levels found in ``mapping`` (column, old, new); others pass unchanged.

    Lookup compares the trimmed, lower-cased value with the trimmed,
    lower-cased old level.  The mapping is a small configuration table and is
    inlined as a map literal per column.
    """
    per_col: dict[str, dict[str, str]] = {}
    for column, old, new in mapping:
        per_col.setdefault(column, {})[old.strip().lower()] = new
    out = []
    for c in df.columns:
        if c in per_col:
            m = F.create_map(*[x for kv in per_col[c].items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
            out.append(F.coalesce(F.element_at(m, F.lower(F.trim(F.col(c)))), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


# ---------------------------------------------------------------------------
# One-hot indicators


class OneHotModel(Model):
    def __init__(self, levels: dict[str, list[str]]):
        super().__init__()
        self.levels = levels

    def indicator_names(self, column: str) -> list[str]:
        return legal_names([f"{column}_{lvl}" for lvl in self.levels[column]])

    def _transform(self, df: DataFrame) -> DataFrame:
        out = []
        for c in df.columns:
            if c not in self.levels:
                out.append(F.col(c))
                continue
            for lvl, name in zip(self.levels[c], self.indicator_names(c)):
                out.append(
                    F.when(F.col(c).isNull(), F.lit(None).cast("int"))
                    .otherwise((F.col(c) == F.lit(lvl)).cast("int"))
                    .alias(name)
                )
        return df.select(*out)


class OneHotEncoder(Estimator):
    """Fit the sorted level set of each column; expand into 0/1 columns ``column_level``.

    Unseen levels give all zeros and NULL gives NULL in every indicator.  The
    level lists are model state, so their length is checked against
    ``max_levels`` before they are brought to the driver.
    """

    def __init__(self, columns: list[str], max_levels: int = 1000):
        super().__init__()
        self.columns = columns
        self.max_levels = max_levels

    def _fit(self, df: DataFrame) -> OneHotModel:
        long_form = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in self.columns])).alias("p")
        ).select("p.*").where(F.col("level").isNotNull()).distinct()
        counts = {r["column"]: r["n"] for r in long_form.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
        too_many = {c: n for c, n in counts.items() if n > self.max_levels}
        if too_many:
            raise ValueError(f"too many levels to one-hot encode: {too_many}")
        levels: dict[str, list[str]] = {c: [] for c in self.columns}
        for r in long_form.orderBy("column", "level").collect():
            levels[r["column"]].append(r["level"])
        return OneHotModel(levels)


# ---------------------------------------------------------------------------
# ChiMerge supervised bins and their application

CHI2_CRITICAL_P10_DF1 = 2.705543454095404  # chi-square quantile at 0.9 with one degree of freedom


def _chi2(a: tuple[int, int], b: tuple[int, int]) -> float:
    """Pearson chi-square of two adjacent bins' (good, bad) counts."""
    n = a[0] + a[1] + b[0] + b[1]
    if n == 0:
        return 0.0
    col = (a[0] + b[0], a[1] + b[1])
    stat = 0.0
    for row in (a, b):
        r = row[0] + row[1]
        for j in range(2):
            e = r * col[j] / n
            if e > 0:
                stat += (row[j] - e) ** 2 / e
    return stat


def chimerge_histogram(
    hist: pd.DataFrame, max_bins: int = 8, min_share: float = 0.05, critical: float = CHI2_CRITICAL_P10_DF1
) -> pd.DataFrame:
    """Merge one feature's ordered histogram (lo, hi, good, bad) into ChiMerge bins.

    Repeatedly merges the adjacent pair with the least chi-square while there
    are more than ``max_bins`` bins, some bin holds less than ``min_share`` of
    the rows, or some neighbours do not differ at the critical value.
    """
    bins = [
        [r.lo, r.hi, int(r.good), int(r.bad)]
        for r in hist.sort_values("order").itertuples(index=False)
    ]
    total = sum(b[2] + b[3] for b in bins)
    while len(bins) > 1:
        stats = [_chi2((bins[i][2], bins[i][3]), (bins[i + 1][2], bins[i + 1][3])) for i in range(len(bins) - 1)]
        small = any((b[2] + b[3]) < min_share * total for b in bins)
        if len(bins) <= max_bins and not small and min(stats) >= critical:
            break
        i = min(range(len(stats)), key=lambda k: (stats[k], k))
        a, b = bins[i], bins[i + 1]
        bins[i : i + 2] = [[a[0], b[1], a[2] + b[2], a[3] + b[3]]]
    return pd.DataFrame(
        {
            "bin": list(range(1, len(bins) + 1)),
            "lo": [b[0] for b in bins],
            "hi": [b[1] for b in bins],
            "count": [b[2] + b[3] for b in bins],
            "bad": [b[3] for b in bins],
        }
    )


def chimerge_bins(
    df: DataFrame,
    features: list[str],
    label: str = "y",
    start_bins: int = 50,
    max_bins: int = 8,
    min_share: float = 0.05,
    accuracy: int = 10000,
) -> DataFrame:
    """Supervised bins per numeric feature with count, bad count and woe.

    Distributed part: approximate quantile cut points for every feature in
    one aggregate, then class counts per (feature, initial bin) in one scan.
    The merge runs per feature on its bounded histogram (at most
    ``start_bins`` rows) inside ``applyInPandas``.  NULL values form bin 0
    with NULL ``lo`` and ``hi``; bins 1.. cover the line, ``lo`` inclusive,
    ``hi`` exclusive, NULL at the open ends.
    """
    spark = df.sparkSession
    probs = [i / start_bins for i in range(1, start_bins)]
    long_form = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])
        ).alias("p"),
        F.col(label).cast("long").alias("_y"),
    ).select("p.*", "_y")
    cuts = long_form.where(F.col("x").isNotNull()).groupBy("feature").agg(
        F.array_distinct(F.percentile_approx("x", probs, accuracy)).alias("cuts")
    )
    cuts = cuts.select("feature", F.array_sort("cuts").alias("cuts"))
    binned = long_form.join(F.broadcast(cuts), on="feature", how="left").select(
        "feature",
        "_y",
        F.when(F.col("x").isNull(), F.lit(-1))
        .otherwise(F.size(F.filter("cuts", lambda c: c <= F.col("x"))))
        .alias("order"),
    )
    # The cut points join again once rows are counted: carried through the counts, they would be sorted with every row.
    hist = binned.groupBy("feature", "order").agg(F.sum(1 - F.col("_y")).alias("good"), F.sum("_y").alias("bad"))
    hist = hist.join(F.broadcast(cuts), on="feature", how="left").select(
        "feature",
        "order",
        "good",
        "bad",
        F.when(F.col("order") <= 0, F.lit(None).cast("double")).otherwise(F.element_at("cuts", F.col("order"))).alias("lo"),
        F.when((F.col("order") < 0) | (F.col("order") >= F.size("cuts")), F.lit(None).cast("double"))
        .otherwise(F.element_at("cuts", F.col("order") + 1))
        .alias("hi"),
    )

    out_schema = "feature string, bin int, lo double, hi double, count bigint, bad bigint"

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        feature = pdf["feature"].iloc[0]
        nulls = pdf[pdf["order"] < 0]
        ranged = pdf[pdf["order"] >= 0]
        parts = []
        if len(nulls):
            parts.append(
                pd.DataFrame(
                    {"bin": [0], "lo": [None], "hi": [None], "count": [int(nulls.good.sum() + nulls.bad.sum())], "bad": [int(nulls.bad.sum())]}
                )
            )
        if len(ranged):
            merged = chimerge_histogram(ranged, max_bins=max_bins, min_share=min_share)
            # The least value may be a cut itself; the lowest bin is open below all the same.
            merged.loc[merged["bin"] == merged["bin"].min(), "lo"] = None
            parts.append(merged)
        res = pd.concat(parts, ignore_index=True)
        res.insert(0, "feature", feature)
        res["lo"] = res["lo"].astype("float64")
        res["hi"] = res["hi"].astype("float64")
        return res[["feature", "bin", "lo", "hi", "count", "bad"]]

    merged = hist.groupBy("feature").applyInPandas(merge, schema=out_schema)
    w = Window.partitionBy("feature")
    merged = merged.select(
        "*",
        F.sum("count").over(w).alias("_rows"),
        F.sum("bad").over(w).alias("_tot_bad"),
    ).withColumn("_tot_good", F.col("_rows") - F.col("_tot_bad"))
    woe_cols = _woe_columns(F.col("count"), F.col("bad"), F.col("_tot_good"), F.col("_tot_bad"))
    return merged.select("feature", "bin", "lo", "hi", "count", "bad", woe_cols[2])


class WoeBinsModel(Model):
    """Replace each binned feature by the woe of its bin, as column ``<feature>_woe``."""

    def __init__(self, bins: list[dict]):
        super().__init__()
        self.bins: dict[str, list[dict]] = {}
        for b in bins:
            self.bins.setdefault(b["feature"], []).append(b)

    @classmethod
    def from_table(cls, bins: DataFrame, max_rows: int = 100000) -> "WoeBinsModel":
        rows = bins.limit(max_rows + 1).collect()
        if len(rows) > max_rows:
            raise ValueError("bin table too large to inline; apply it with a range join instead")
        return cls([r.asDict() for r in rows])

    def _expr(self, feature: str) -> Column:
        x = F.col(feature).cast("double")
        null_bin = [b for b in self.bins[feature] if b["bin"] == 0]
        expr = F.when(x.isNull(), F.lit(null_bin[0]["woe"] if null_bin else None).cast("double"))
        for b in sorted((b for b in self.bins[feature] if b["bin"] != 0), key=lambda b: b["bin"]):
            cond = F.lit(True)
            if b["lo"] is not None:
                cond = cond & (x >= F.lit(b["lo"]))
            if b["hi"] is not None:
                cond = cond & (x < F.lit(b["hi"]))
            expr = expr.when(cond, F.lit(b["woe"]).cast("double"))
        return expr

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[self._expr(c).alias(f"{c}_woe") if c in self.bins else F.col(c) for c in df.columns]
        )


def woe_apply(df: DataFrame, bins: DataFrame) -> DataFrame:
    """Apply a ``chimerge_bins`` table to ``df``."""
    return WoeBinsModel.from_table(bins).transform(df)


class WoeBinner(Estimator):
    """ChiMerge bins fitted on training rows, applied as ``<feature>_woe`` columns."""

    def __init__(self, features: list[str], label: str = "y", **kwargs):
        super().__init__()
        self.features = features
        self.label = label
        self.kwargs = kwargs

    def _fit(self, df: DataFrame) -> WoeBinsModel:
        return WoeBinsModel.from_table(chimerge_bins(df, self.features, self.label, **self.kwargs))


__all__ = [
    "BinaryEncoder",
    "BinaryEncoderModel",
    "OneHotEncoder",
    "OneHotModel",
    "WoeBinner",
    "WoeBinsModel",
    "chimerge_bins",
    "chimerge_histogram",
    "information_value",
    "recode_levels",
    "woe_apply",
    "woe_table",
]


# ---------------------------------------------------------------------------
# Level guard


def level_guard(df: DataFrame, columns: list[str], fold: str, threshold: int = 400) -> DataFrame:
    """Per text column and fold: levels in the whole table, dropped flag, levels seen only in that fold.

    One scan emits distinct (column, level, fold) triples; a level counts as
    unseen for a fold when no other fold holds it.  NULL is not a level.
    """
    triples = (
        df.select(
            F.col(fold).alias("fold"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in columns])).alias("p"),
        )
        .select("p.column", "p.level", "fold")
        .where(F.col("level").isNotNull())
        .distinct()
    )
    per_level = triples.groupBy("column", "level").agg(
        F.count(F.lit(1)).alias("_nf"), F.min("fold").alias("_only")
    )
    n_levels = per_level.groupBy("column").agg(F.count(F.lit(1)).alias("n_levels"))
    unseen = per_level.where(F.col("_nf") == 1).groupBy("column", F.col("_only").alias("fold")).agg(
        F.count(F.lit(1)).alias("n_unseen")
    )
    folds = df.select(F.col(fold).alias("fold")).distinct()
    grid = n_levels.crossJoin(F.broadcast(folds))
    return grid.join(unseen, on=["column", "fold"], how="left").select(
        "column",
        F.col("fold").cast("int").alias("fold"),
        "n_levels",
        (F.col("n_levels") > threshold).alias("dropped"),
        F.coalesce("n_unseen", F.lit(0)).cast("long").alias("n_unseen"),
    )
