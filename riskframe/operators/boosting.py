"""Boosted survival models fitted as distributed aggregates.

Component-wise gradient boosting (Buehlmann and Hothorn 2007) with linear
(``bols``) or one-split (``btree``) base learners, for the Cox, Weibull,
log-logistic and log-normal families and for the smoothed concordance (Mayr and
Schmid 2014), and likelihood-based offset boosting of a Cox model (Binder and
Schumacher 2008).

Many fits advance together: every row carries a ``cell`` key (a dataset, a
cross-validation fold, a tuning configuration ...), or several.  Rows are
sorted by time once and kept as numeric blocks; a boosting step is one or two
passes over them for all cells at once.  Beside its block a task holds only
model-sized state per cell: coefficients, one additive table per feature for
stumps, the AFT scale.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.normal import normal_upper_tail
from riskframe.operators.blocks import SortedBlocks, fit_on_blocks

FAMILIES = ("cox", "concordance", "weibull", "loglogistic", "lognormal")
AFT_FAMILIES = ("weibull", "loglogistic", "lognormal")


# ---------------------------------------------------------------------------
# Family expressions


def aft_survival(family: str, z: Column) -> Column:
    if family == "weibull":
        return F.exp(-F.exp(z))
    if family == "loglogistic":
        return F.lit(1.0) / (F.lit(1.0) + F.exp(F.least(z, F.lit(700.0))))
    if family == "lognormal":
        return normal_upper_tail(z)
    raise ValueError(family)


# ---------------------------------------------------------------------------
# Model state


@dataclass
class CellModel:
    """State of one fitted cell."""

    intercept: float
    beta: np.ndarray  # linear coefficients (bols); zeros for btree
    tables: np.ndarray | None = None  # btree: (p, bins) additive values
    sigma: float = 1.0
    n_selected: np.ndarray | None = None
    steps: int = 0
    fill: np.ndarray | None = None  # values that stand in for missing features

    def copy(self) -> "CellModel":
        return CellModel(
            self.intercept,
            self.beta.copy(),
            None if self.tables is None else self.tables.copy(),
            self.sigma,
            None if self.n_selected is None else self.n_selected.copy(),
            self.steps,
            self.fill,
        )

    def additive(self, features: list[np.ndarray], cuts: list[list[float]] | None) -> np.ndarray:
        """Predictor of rows given as one array per feature, NaN where missing; added up feature by feature, so equal rows get equal values."""
        total = np.full(len(features[0]) if features else 0, float(self.intercept))
        for j, x in enumerate(features):
            weights = self.beta[j : j + 1] if self.tables is None else self.tables[j]
            if weights.any():
                x = np.where(np.isnan(x), 0.0 if self.fill is None else self.fill[j], x)
                # A value's bin is the number of cut points up to it.
                total += weights[0] * x if self.tables is None else weights[np.searchsorted(cuts[j], x, side="right")]
        return total


@dataclass
class BoostedSurvival:
    """Fitted cells of one boosting run; predicts with ``predict``."""

    family: str
    learner: str
    features: list[str]
    cells: dict[str, CellModel]
    snapshots: dict[tuple[str, int], CellModel] = field(default_factory=dict)
    cuts: list[list[float]] | None = None
    scale: dict[str, tuple[np.ndarray, np.ndarray]] | None = None  # per cell mean, sd (likelihood boosting)

    # -- tables ----------------------------------------------------------
    def coefficient_rows(self, snapshot_step: int | None = None) -> list[tuple]:
        out = []
        for cell, m in self.cells.items():
            mm = self.snapshots.get((cell, snapshot_step), m) if snapshot_step is not None else m
            out.append((cell, "intercept", float(mm.intercept)))
            if self.family in AFT_FAMILIES:
                out.append((cell, "sigma", float(mm.sigma)))
            for j, name in enumerate(self.features):
                out.append((cell, name, float(mm.beta[j])))
        return out

    def coefficients(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.coefficient_rows(), "cell string, feature string, coef double")

    # -- prediction ------------------------------------------------------
    def predict(self, df: DataFrame, cell_col: str = "cell", snapshot_step: int | None = None,
                out: str = "f") -> DataFrame:
        """Add the additive predictor ``f`` for each row, using its cell's model."""
        models = {c: [self._at_step(c, snapshot_step)] for c in self.cells}
        return self._scored(df, cell_col, models).withColumn(out, F.element_at("_f_all", 1)).drop("_f_all")

    def risk_of_fits(self, df: DataFrame, key: str, fits: dict[str, list[tuple[str, int]]], out: str = "risks") -> DataFrame:
        """Add the array ``out`` of risks by several fits, (cell, step count) each, that ``fits`` lists for the row's ``key``."""
        scored = self._scored(df, key, {k: [self._at_step(c, step) for c, step in own] for k, own in fits.items()})
        return scored.withColumn(out, F.transform("_f_all", lambda f: F.lit(self._sign) * f)).drop("_f_all")

    def _at_step(self, cell: str, step: int | None) -> CellModel:
        found = self.cells[cell] if step is None else self.snapshots.get((cell, step), self.cells[cell])
        return found if self.scale is None else _on_raw_features(found, *self.scale[cell])

    @property
    def _sign(self) -> float:
        return -1.0 if self.family in AFT_FAMILIES else 1.0

    def _scored(self, df: DataFrame, key: str, models: dict[str, list[CellModel]]) -> DataFrame:
        """Rows whose ``key`` has models, with the array ``_f_all`` of their predictors."""
        cuts = self.cuts

        @F.pandas_udf("array<double>")
        def score(own: pd.Series, *features: pd.Series) -> pd.Series:
            out = np.empty(len(own), dtype=object)
            for name, at in own.groupby(own).indices.items():
                x = [v.to_numpy(float)[at] for v in features]
                found = np.column_stack([m.additive(x, cuts) for m in models[name]])
                for i, row in zip(at, found):
                    out[i] = row
            return pd.Series(out)

        known = df.where(F.col(key).isin(list(models)))
        return known.withColumn("_f_all", score(key, *[F.col(c).cast("double") for c in self.features]))

    def risk(self, df: DataFrame, cell_col: str = "cell", snapshot_step: int | None = None) -> DataFrame:
        """Add ``risk`` (higher means earlier event): f for Cox, -f for AFT families."""
        pred = self.predict(df, cell_col, snapshot_step, out="_f")
        return pred.withColumn("risk", F.lit(self._sign) * F.col("_f")).drop("_f")


def _on_raw_features(m: CellModel, mean: np.ndarray, sd: np.ndarray) -> CellModel:
    """The same model with coefficients of raw instead of standardised features."""
    return CellModel(m.intercept - float(mean / sd @ m.beta), m.beta / sd, fill=m.fill)


def feature_cuts(df: DataFrame, features: list[str], bins: int = 32, accuracy: int = 10000) -> list[list[float]]:
    """Approximate quantile cut points per feature, one aggregate over the design."""
    probs = [i / bins for i in range(1, bins)]
    row = df.agg(*[F.percentile_approx(F.col(c), probs, accuracy).alias(f"_q{j}") for j, c in enumerate(features)]).first()
    out = []
    for j in range(len(features)):
        vals = sorted({float(v) for v in (row[f"_q{j}"] or [])})
        # The least value opens bin 0, so it is not a cut.
        out.append(vals[1:] if len(vals) > 1 else [])
    return out


# ---------------------------------------------------------------------------
# Fitting


@dataclass
class BoostSpec:
    family: str = "cox"
    learner: str = "bols"  # or "btree"
    mstop: int = 100
    nu: float = 0.1
    bins: int = 32


def _per_cell(value, cells: list[str], default):
    if isinstance(value, dict):
        return {c: value.get(c, default) for c in cells}
    return {c: (default if value is None else value) for c in cells}


def fit_boosting(
    design: DataFrame,
    features: list[str],
    spec: BoostSpec,
    cell_col: str = "cell",
    time: str = "time",
    status: str = "status",
    mstop: dict[str, int] | int | None = None,
    nu: dict[str, float] | float | None = None,
    snapshot_steps: list[int] | None = None,
) -> BoostedSurvival:
    """Fit component-wise gradient boosting for every cell of ``design``.

    ``design`` holds valid rows (time > 0 for AFT families, status 0/1) and
    numeric ``features``.  ``cell_col`` is a string, or an array of strings for
    rows that train several fits.  A missing value takes the mean of its
    feature over the cell's own rows.  ``mstop`` and ``nu`` may differ per cell;
    with ``snapshot_steps`` the state after those step counts is kept, so one
    run scores every step count of a tuning grid.  A design without rows gives a
    model without cells.
    """
    if spec.family not in FAMILIES:
        raise ValueError(f"unknown family {spec.family!r}")
    p = len(features)
    cuts = feature_cuts(design, features, spec.bins) if spec.learner == "btree" else None

    def fit(data: SortedBlocks):
        cells = data.cells
        stops = _per_cell(mstop, cells, spec.mstop)
        rates = _per_cell(nu, cells, spec.nu)
        models = {
            c: CellModel(0.0, np.zeros(p), np.zeros((p, spec.bins)) if cuts is not None else None, 1.0, fill=data.mean[i].copy())
            for i, c in enumerate(cells)
        }
        if spec.family in AFT_FAMILIES:
            _fit_constant_aft(data, models, spec.family)
        snaps: dict[tuple[str, int], CellModel] = {}
        wanted = set(snapshot_steps or [])
        for step in range(1, max(stops.values(), default=0) + 1):
            active = [i for i, c in enumerate(cells) if stops[c] >= step]
            grads = data.gradient(models, spec.family, spec.bins)
            for i in active:
                m, rate = models[cells[i]], rates[cells[i]]
                if cuts is not None:
                    j, split, left, right = best_stump(grads[i])
                    if j < 0:
                        continue
                    m.tables[j, : split + 1] += rate * left
                    m.tables[j, split + 1 :] += rate * right
                else:
                    n, mean, sxx = data.size[i], data.mean[i], data.square[i]
                    g, ubar = grads[i][:p], grads[i][p] / n
                    sxu = g - n * mean * ubar
                    with np.errstate(divide="ignore", invalid="ignore"):
                        gain = np.where(sxx > 1e-12, sxu**2 / sxx, -np.inf)
                    best = round_gain_argmax(gain)
                    if best < 0:
                        continue
                    b = sxu[best] / sxx[best]
                    m.beta[best] += rate * b
                    m.intercept += rate * (ubar - b * mean[best])
                m.steps = step
            if spec.family in AFT_FAMILIES:
                _maximise_sigma(data, models, spec.family, active)
            if step in wanted:
                snaps.update({(cells[i], step): models[cells[i]].copy() for i in active})
        return models, snaps

    models, snaps = fit_on_blocks(design, features, cell_col, time, status, fit, cuts) or ({}, {})
    return BoostedSurvival(spec.family, spec.learner, features, models, snaps, cuts)


def _fit_constant_aft(data: SortedBlocks, models: dict[str, CellModel], family: str) -> None:
    """Intercept and scale that maximise the likelihood of a constant model, by Newton steps for all cells at once."""
    for c, (mean, spread) in zip(data.cells, data.log_time()):
        models[c].intercept, models[c].sigma = mean, max(spread, 1e-3)
    for _ in range(100):
        moved = 0.0
        for c, (_, gm, gs, mm, ms, ss) in zip(data.cells, data.aft_moments(models, family)):
            m = models[c]
            # In units of sigma for the intercept and of its logarithm for the scale.
            grad, hess = np.array([gm, gs]), np.array([[mm, ms], [ms, ss]])
            if np.all(np.linalg.eigvalsh(hess) < 0):
                step = -np.linalg.solve(hess, grad)
            else:
                step = 0.1 * grad / max(1.0, np.abs(grad).max())
            step = np.clip(step, -1.0, 1.0)
            m.intercept += step[0] * m.sigma
            m.sigma *= math.exp(step[1])
            moved = max(moved, float(np.abs(step).max()))
        if moved < 1e-9:
            break


def _maximise_sigma(data: SortedBlocks, models: dict[str, CellModel], family: str, active: list[int]) -> None:
    """The scale that maximises the likelihood given the predictor, by Newton steps on its logarithm."""
    for _ in range(50):
        moments, moved = data.aft_moments(models, family), 0.0
        for i in active:
            _, _, slope, _, _, bend = moments[i]
            step = -slope / bend if bend < 0 else math.copysign(0.5, slope)
            step = min(1.0, max(-1.0, step))
            models[data.cells[i]].sigma *= math.exp(step)
            moved = max(moved, abs(step))
        if moved < 1e-7:
            break


def round_gain_argmax(gain: np.ndarray) -> int:
    """Index of the largest gain; gains equal to 10 significant digits go to the earlier column."""
    if not np.isfinite(gain).any():
        return -1
    g = np.where(np.isfinite(gain), gain, -np.inf)
    top = g.max()
    tol = abs(top) * 1e-10
    return int(np.flatnonzero(g >= top - tol)[0])


def best_stump(arr: np.ndarray) -> tuple[int, int, float, float]:
    """Best single split over (feature, bin) sums of u; returns (feature, last left bin, left, right)."""
    below = arr.cumsum(axis=1)
    total = below[:, -1:]
    left, right = below[:, :-1], (total - below)[:, :-1]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[..., 0] ** 2 / left[..., 1] + right[..., 0] ** 2 / right[..., 1]
    best = round_gain_argmax(np.where((left[..., 1] > 0) & (right[..., 1] > 0), gain, -np.inf).ravel())
    if best < 0:
        return -1, -1, 0.0, 0.0
    j, b = divmod(best, gain.shape[1])
    return j, b, left[j, b, 0] / left[j, b, 1], right[j, b, 0] / right[j, b, 1]


# ---------------------------------------------------------------------------
# Likelihood-based boosting of a Cox model


def fit_likelihood_boost(
    design: DataFrame,
    features: list[str],
    stepno: int | dict[str, int] = 100,
    penalty: float | dict[str, float] | None = None,
    stepsize_factor: float = 1.0,
    cell_col: str = "cell",
    time: str = "time",
    status: str = "status",
    snapshot_steps: list[int] | None = None,
) -> BoostedSurvival:
    """Offset boosting with one penalised Newton step on the best standardised feature per step.

    A missing value takes its feature's mean over the cell's rows.  ``cell_col``
    is a string, or an array of strings for rows that train several fits.
    """
    p = len(features)

    def fit(data: SortedBlocks):
        cells = data.cells
        steps_per = _per_cell(stepno, cells, 100)
        strength = _per_cell(penalty, cells, None)
        lam = np.stack([np.full(p, 9.0 * data.events[i] if strength[c] is None else float(strength[c])) for i, c in enumerate(cells)])
        spread = np.sqrt(np.maximum(data.square, 0) / data.size[:, None])
        spread = np.where(spread > 1e-12, spread, 1.0)
        scale = {c: (data.mean[i], spread[i]) for i, c in enumerate(cells)}
        # Coefficients of standardised features, and the same model on the raw ones.
        standard = {c: CellModel(0.0, np.zeros(p), None, 1.0, np.zeros(p, dtype=int), fill=data.mean[i].copy()) for i, c in enumerate(cells)}
        snaps: dict[tuple[str, int], CellModel] = {}
        wanted = set(snapshot_steps or [])
        for step in range(1, max(steps_per.values(), default=0) + 1):
            raw = {}
            for c, m in standard.items():
                raw[c] = _on_raw_features(m, *scale[c])
            slope, info = data.newton(raw)
            for i, c in enumerate(cells):
                if steps_per[c] < step:
                    continue
                sd = scale[c][1]
                U = slope[i] / sd
                I = info[i] / sd**2
                denom = I + lam[i]
                with np.errstate(divide="ignore", invalid="ignore"):
                    crit = np.where(denom > 0, U**2 / denom, -np.inf)
                best = round_gain_argmax(crit)
                if best < 0:
                    continue
                m = standard[c]
                m.beta[best] += U[best] / denom[best]
                m.n_selected[best] += 1
                m.steps = step
                if stepsize_factor != 1.0:
                    lam[i][best] = max(0.0, (I[best] + lam[i][best]) / stepsize_factor - I[best])
                if step in wanted:
                    snaps[(c, step)] = m.copy()
        return standard, snaps, scale

    standard, snaps, scale = fit_on_blocks(design, features, cell_col, time, status, fit) or ({}, {}, {})
    return BoostedSurvival("cox", "bols", features, standard, snaps, None, scale)


# ---------------------------------------------------------------------------
# Survival curves from fitted models


def breslow_baseline(model: BoostedSurvival, design: DataFrame, cell_col: str = "cell", time: str = "time",
                     status: str = "status") -> DataFrame:
    """Cumulative baseline hazard H0 per (cell, distinct time) of a Cox model."""
    own = design.select(cell_col, time, status, *model.features)
    if own.schema[cell_col].dataType.typeName() == "array":
        own = own.withColumn(cell_col, F.explode(cell_col))
    rows = model.predict(own, cell_col, out="_f")
    t = rows.groupBy(F.col(cell_col).alias("cell"), F.col(time).alias("time")).agg(
        F.sum(F.col(status).cast("double")).alias("_d"), F.sum(F.exp("_f")).alias("_a0")
    )
    w = Window.partitionBy("cell").orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, 0)
    t = t.withColumn("_s0", F.sum("_a0").over(w))
    wa = Window.partitionBy("cell").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    return t.select("cell", "time", F.sum(F.col("_d") / F.col("_s0")).over(wa).alias("H0"))
