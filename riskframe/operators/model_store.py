"""Boosted survival models with all that new rows need, stored as tables and reloaded in another session."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.boosting import (
    AFT_FAMILIES,
    BoostedSurvival,
    BoostSpec,
    CellModel,
    aft_survival,
    breslow_baseline,
    fit_boosting,
    fit_likelihood_boost,
)
from riskframe.operators.features import SurvivalFeatures, SurvivalFeaturesModel

CELLS = (
    "cell string, intercept double, sigma double, steps int, beta array<double>, fill array<double>, n_selected array<bigint>, "
    "tables array<array<double>>, mean array<double>, spread array<double>"
)
BASELINE = "cell string, time double, H0 double"


def _numbers(values: np.ndarray | None) -> list | None:
    return None if values is None else values.tolist()


def _array(values: list | None) -> np.ndarray | None:
    return None if values is None else np.array(values)


@dataclass
class SurvivalModel:
    """Feature encoder, boosted fits (one per cell, such as a dataset) and, for Cox models, baseline hazards."""

    encoder: SurvivalFeaturesModel
    boosted: BoostedSurvival
    baseline: DataFrame | None

    @classmethod
    def fit(cls, train: DataFrame, numeric: list[str], factors: list[str], cell: str, spec: BoostSpec | None = None,
            time: str = "time", status: str = "status") -> SurvivalModel:
        """Fit each cell of ``train`` on its own rows, by likelihood boosting of a Cox model if no ``spec`` is given."""
        encoding = "codes" if spec and spec.learner == "btree" else "onehot"
        encoder = SurvivalFeatures(numeric, factors, factor_encoding=encoding).fit(train)
        design = encoder.apply(train.withColumn("_cell", F.col(cell)), ["_cell", time, status])
        fit = fit_boosting(design, encoder.feature_names, spec, "_cell", time, status) if spec else fit_likelihood_boost(
            design, encoder.feature_names, cell_col="_cell", time=time, status=status)
        return cls(encoder, fit, breslow_baseline(fit, design, "_cell", time, status) if fit.family == "cox" else None)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model below ``path``, a new folder: one folder per cell, the baseline hazards and what all cells share."""
        b, e = self.boosted, self.encoder
        scale = b.scale or {}
        rows = [
            (c, float(m.intercept), float(m.sigma), m.steps, m.beta.tolist(), _numbers(m.fill), _numbers(m.n_selected), _numbers(m.tables),
             *(map(_numbers, scale[c]) if c in scale else (None, None)))
            for c, m in b.cells.items()
        ]
        shared = {"family": b.family, "learner": b.learner, "features": b.features, "cuts": b.cuts,
                  "numeric": e.numeric, "factors": e.factors, "encoding": e.factor_encoding}
        spark.createDataFrame(rows, CELLS).withColumn("of", F.col("cell")).write.partitionBy("of").parquet(f"{path}/cells")
        if self.baseline is not None:
            self.baseline.select("cell", F.col("time").cast("double"), "H0").write.parquet(f"{path}/baseline")
        spark.createDataFrame([(json.dumps(shared),)], "shared string").coalesce(1).write.parquet(f"{path}/shared")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SurvivalModel:
        shared = json.loads(spark.read.parquet(f"{path}/shared").first()["shared"])
        cells, scale = {}, {}
        for r in spark.read.schema(CELLS).parquet(f"{path}/cells").collect():
            cells[r["cell"]] = CellModel(r["intercept"], _array(r["beta"]), _array(r["tables"]), r["sigma"], _array(r["n_selected"]), r["steps"], _array(r["fill"]))
            if r["mean"] is not None:
                scale[r["cell"]] = _array(r["mean"]), _array(r["spread"])
        boosted = BoostedSurvival(shared["family"], shared["learner"], shared["features"], cells, cuts=shared["cuts"], scale=scale or None)
        encoder = SurvivalFeaturesModel(shared["numeric"], shared["factors"], [], shared["encoding"])
        baseline = spark.read.schema(BASELINE).parquet(f"{path}/baseline") if boosted.family == "cox" else None
        return cls(encoder, boosted, baseline)

    def risk(self, rows: DataFrame, cell: str, keep: list[str]) -> DataFrame:
        """``keep`` and ``risk`` (higher: earlier event) for rows of the fitted cells.

        Missing features take their mean in the fit; levels that the fit never saw count as none of its levels.
        """
        return self.boosted.risk(self._design(rows, cell, keep), "_cell").select(*keep, "risk")

    def _design(self, rows: DataFrame, cell: str, keep: list[str]) -> DataFrame:
        return self.encoder.apply(rows.withColumn("_cell", F.col(cell)), ["_cell", *keep])

    def survival(self, rows: DataFrame, cell: str, keep: list[str], times: list[float]) -> DataFrame:
        """``keep``, ``t`` and ``surv``, the probability of surviving past ``t``, for each row and time."""
        family = self.boosted.family
        if family == "concordance":
            raise ValueError("a concordance model ranks rows and has no survival curve")
        f = self.boosted.predict(self._design(rows, cell, keep), "_cell", out="_f")
        if family in AFT_FAMILIES:
            spark = rows.sparkSession
            scales = spark.createDataFrame([(c, float(m.sigma)) for c, m in self.boosted.cells.items()], "_cell string, _sigma double")
            points = f.join(F.broadcast(scales), "_cell").withColumn("t", F.explode(F.array(*[F.lit(float(t)) for t in times])))
            return points.select(*keep, "t", aft_survival(family, (F.log("t") - F.col("_f")) / F.col("_sigma")).alias("surv"))
        # One row per cell: the hazard that has built up by each requested time.
        built_up = [F.struct(F.lit(float(t)).alias("t"), F.coalesce(F.max(F.when(F.col("time") <= t, F.col("H0"))), F.lit(0.0)).alias("h")) for t in times]
        hazards = F.broadcast(self.baseline.groupBy(F.col("cell").alias("_cell")).agg(F.array(*built_up).alias("_at")))
        points = f.join(hazards, "_cell").select(*keep, "_f", F.inline("_at"))
        return points.select(*keep, "t", F.when(F.col("h") > 0, F.exp(-F.col("h") * F.exp("_f"))).otherwise(1.0).alias("surv"))
