"""Cross-validation, benchmarks and per-dataset fits of survival learners.

Every (task, fold) is one cell of the boosting engine.  A row is held once,
with the names of the folds it trains, and all folds of all tasks advance
together.  Missing values are filled within each cell, from its training rows.  Independent learners
run as concurrent Spark jobs.  Test rows are scored by their own fold's cell.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.boosting import AFT_FAMILIES, BoostSpec, fit_boosting
from riskframe.operators.curve_scores import SharedCurve, breslow_curves, integrated_brier_of_models, kaplan_meier_curves
from riskframe.operators.curves import valid_survival_rows
from riskframe.operators.features import SurvivalFeatures
from riskframe.operators.metrics import concordance
from riskframe.operators.model_store import SurvivalModel
from riskframe.operators.sampling import kfold_assign
from riskframe.operators.tuning import score_summary
from riskframe.plans.models import COHORT_FACTORS, COHORT_NUMERIC, PREDICTION_TIMES, WIDE_FEATURES
from riskframe.session import new_job_dir
from riskframe.sources.tables import read_table

CV_SEED = 20210314
LEARNER_SPECS = {
    "boost_cox": BoostSpec(family="cox"),
    "boost_weibull": BoostSpec(family="weibull"),
    "boost_lognormal": BoostSpec(family="lognormal"),
    "boost_loglogistic": BoostSpec(family="loglogistic"),
    "boost_trees": BoostSpec(family="cox", learner="btree"),
}
ICU_NUMERIC = ["V1", "V3", "V4", "V5", "V6", "V8", "V9"]
ICU_FACTORS = ["V7", "V10"]


@dataclass
class Task:
    """Valid rows of one or more datasets with their feature roles."""

    rows: DataFrame  # row_id, task, time, status, raw features
    numeric: list[str]
    factors: list[str]


def cohort_task(spark: SparkSession, folder: str) -> Task:
    rows = valid_survival_rows(read_table(spark, folder, "cohort_rows"), min_time=0.0, strict=True)
    rows = rows.select("row_id", F.col("dataset").alias("task"), "split", "time", "status",
                       *COHORT_NUMERIC, *[F.upper(F.trim(c)).alias(c) if c == "v7" else F.col(c) for c in COHORT_FACTORS])
    return Task(rows, COHORT_NUMERIC, COHORT_FACTORS)


def icu_task(spark: SparkSession, folder: str) -> Task:
    """The ICU table as task d7: the over-400-level ward code dropped, incomplete rows removed."""
    icu = valid_survival_rows(read_table(spark, folder, "icu_stays"), min_time=0.0, strict=True).drop("V2")
    icu = icu.na.drop().withColumn("V10", F.initcap(F.lower(F.trim("V10"))))
    return Task(icu.select("row_id", F.lit("d7").alias("task"), "time", "status", *ICU_NUMERIC, *ICU_FACTORS),
                ICU_NUMERIC, ICU_FACTORS)


def wide_task(spark: SparkSession, folder: str) -> Task:
    wide = valid_survival_rows(read_table(spark, folder, "expression_wide"), min_time=0.0, strict=True)
    return Task(wide.select("row_id", F.lit("d2").alias("task"), "time", "status", *WIDE_FEATURES), WIDE_FEATURES, [])


# ---------------------------------------------------------------------------
# Cross-validation


def _fold_rows(task: Task, k: int, seed: int, out: str) -> DataFrame:
    """The task's rows with their test fold, written once; every learner reads the same folds."""
    kfold_assign(task.rows, ["task"], k, seed).write.parquet(out)
    return task.rows.sparkSession.read.parquet(out)


def _cells(learner: str, fold: F.Column) -> F.Column:
    return F.concat_ws("|", F.lit(learner), "task", fold.cast("string"))


def _fit_folds(task: Task, rows: DataFrame, k: int, learner: str, curves: bool) -> tuple[DataFrame, dict[str, SharedCurve]]:
    """Test rows of all folds with ``f`` and ``risk``, each from the fit on the other folds, and what the fits' curves share."""
    others = F.filter(F.sequence(F.lit(1), F.lit(k)), lambda fold: fold != F.col("fold"))
    train = rows.withColumn("cell", F.transform(others, lambda fold: _cells(learner, fold)))
    test = rows.withColumn("cell", _cells(learner, F.col("fold")))
    keep = ["row_id", "cell", "time", "status"]
    if learner == "kaplan_meier":
        found = kaplan_meier_curves(train.select(F.explode("cell").alias("cell"), "time", "status")) if curves else {}
        return test.select(*keep, F.lit(0.0).alias("f"), F.lit(0.0).alias("risk")), found
    spec = LEARNER_SPECS[learner]
    features = SurvivalFeatures(task.numeric, task.factors, factor_encoding="codes" if spec.learner == "btree" else "onehot").fit(rows)
    design = features.apply(train, keep)
    model = fit_boosting(design, features.feature_names, spec)
    scored = model.predict(features.apply(test, keep), out="f")
    found = {}
    if curves and spec.family == "cox":
        found = breslow_curves(model.predict(design.withColumn("cell", F.explode("cell")), out="f"))
    elif curves:
        found = {cell: SharedCurve(spec.family, sigma=m.sigma) for cell, m in model.cells.items()}
    sign = -1.0 if spec.family in AFT_FAMILIES else 1.0
    return scored.select(*keep, "f", (F.lit(sign) * F.col("f")).alias("risk")), found


def score_folds(spark: SparkSession, tasks: list[Task], k: int, learners: list[str], measures: tuple[str, ...], out: str,
                seed: int = CV_SEED) -> DataFrame:
    """One row per task, learner, fold and measure ('cindex', 'ibs').

    All learners' predictions go to one table below ``out``, which is then
    scored once per measure.  Fits run side by side, as they are independent.
    """
    with ThreadPoolExecutor(max_workers=len(learners) + len(tasks)) as pool:
        rows = list(pool.map(lambda i: _fold_rows(tasks[i], k, seed, f"{out}/folds/{i}"), range(len(tasks))))

        def run(job: tuple[int, str]) -> dict[str, SharedCurve]:
            i, learner = job
            scored, curves = _fit_folds(tasks[i], rows[i], k, learner, "ibs" in measures)
            scored.write.parquet(f"{out}/predictions/part={i}-{learner}")
            return curves

        curves = {cell: c for found in pool.map(run, [(i, x) for i in range(len(tasks)) for x in learners]) for cell, c in found.items()}
    scored = spark.read.parquet(f"{out}/predictions")
    parts = []
    if "cindex" in measures:
        parts.append(concordance(scored, ["cell"], risk="risk").select("cell", F.lit("cindex").alias("measure"), F.col("cindex").alias("score")))
    if "ibs" in measures:
        parts.append(integrated_brier_of_models(scored, curves).select("cell", F.lit("ibs").alias("measure"), F.col("ibs").alias("score")))
    names = F.split("cell", r"\|")
    return reduce(DataFrame.unionByName, parts).select(
        names[1].alias("task"), names[0].alias("learner"), names[2].cast("int").alias("fold"), "measure", "score"
    )


# ---------------------------------------------------------------------------
# Jobs


def cross_validate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Three-fold concordance of Kaplan-Meier and Cox boosting on every dataset of the collection and the ICU table."""
    tasks = [cohort_task(spark, folder), icu_task(spark, folder)]
    return score_folds(spark, tasks, 3, ["kaplan_meier", "boost_cox"], ("cindex",), new_job_dir(spark, "cross_validate"))


BENCHMARK_LEARNERS = ["kaplan_meier", "boost_cox", "boost_weibull", "boost_lognormal", "boost_loglogistic"]


def benchmark_collection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Concordance and integrated Brier per fold of five learners on all eight datasets; writes scores and summary."""
    tasks = [cohort_task(spark, folder), icu_task(spark, folder), wide_task(spark, folder)]
    out = new_job_dir(spark, "benchmark_collection")
    scores = score_folds(spark, tasks, 3, BENCHMARK_LEARNERS, ("cindex", "ibs"), out).withColumnRenamed("task", "dataset")
    scores.write.mode("errorifexists").parquet(f"{out}/scores")
    written = spark.read.parquet(f"{out}/scores")
    score_summary(written, ["dataset", "learner", "measure"]).write.mode("errorifexists").parquet(f"{out}/summary")
    return written.select("dataset", "learner", "fold", "measure", "score")


def score_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, spread and quartiles of the benchmark's fold scores per dataset, learner and measure."""
    scores = benchmark_collection_job(spark, folder)
    return score_summary(scores, ["dataset", "learner", "measure"]).select(
        "dataset", "learner", "measure", "n_folds", "n_null", "mean", "min", "q1", "median", "q3", "max"
    )


FIT_PREDICT_LEARNERS = ["boost_cox", "boost_trees", "cox_likelihood_boost"]


def fit_predict_collection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, three boosted learners fitted on training rows and stored; the stored models' risk for each
    valid test row, written by learner and dataset."""
    task = cohort_task(spark, folder)
    train, test = task.rows.where("split = 'train'"), task.rows.where("split = 'test'")
    out = new_job_dir(spark, "fit_predict_collection")

    def run(learner: str):
        path = f"{out}/models/{learner}"
        SurvivalModel.fit(train, task.numeric, task.factors, "task", LEARNER_SPECS.get(learner)).save(spark, path)
        scored = SurvivalModel.load(spark, path).risk(test, "task", ["task", "row_id"])
        return scored.select(F.lit(learner).alias("learner"), F.col("task").alias("dataset"), "row_id", "risk")

    with ThreadPoolExecutor(max_workers=3) as pool:
        parts = list(pool.map(run, FIT_PREDICT_LEARNERS))
    preds = parts[0].unionByName(parts[1]).unionByName(parts[2])
    preds.write.mode("errorifexists").partitionBy("learner", "dataset").parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions").select("learner", "dataset", "row_id", "risk")


def challenge_entry_job(spark: SparkSession, folder: str) -> DataFrame:
    """Survival curves for every test row of the collection, from stored Cox models, written as one file.

    One model per dataset is fitted on valid training rows.  Test rows are
    predicted whatever their time and status, by the reloaded models alone.
    """
    out = new_job_dir(spark, "challenge_entry")
    task = cohort_task(spark, folder)
    train = task.rows.where("split = 'train'")
    SurvivalModel.fit(train, task.numeric, task.factors, "task", LEARNER_SPECS["boost_cox"]).save(spark, f"{out}/models")
    test = read_table(spark, folder, "cohort_rows").where("split = 'test'").withColumn("v7", F.upper(F.trim("v7")))
    curves = SurvivalModel.load(spark, f"{out}/models").survival(test, "dataset", ["dataset", "row_id"], PREDICTION_TIMES)
    curves.coalesce(1).write.parquet(f"{out}/entry")
    return spark.read.parquet(f"{out}/entry")
