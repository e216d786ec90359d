"""Survival model jobs: boosted fits per dataset, likelihood boosting, AFT and predictions.

Each dataset of the collection is one *cell* of the boosting engine, so a
job that fits every dataset advances all of them in the same Spark pass per
step.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.boosting import BoostSpec, breslow_baseline, fit_boosting, fit_likelihood_boost
from riskframe.operators.curves import valid_survival_rows
from riskframe.operators.features import SurvivalFeatures
from riskframe.operators.forest import survival_forest_importance
from riskframe.operators.metrics import concordance
from riskframe.operators.predict import cox_survival, linear_predictor, weibull_surv
from riskframe.session import new_job_dir
from riskframe.sources.tables import read_table

COHORT_NUMERIC = ["v1", "v2", "v3", "v4", "v5", "v6", "v10"]
COHORT_FACTORS = ["v7", "v8", "v9"]
WIDE_FEATURES = [f"V{i}" for i in range(1, 101)]
FLAGSHIP_DATASET = "d1"
PREDICTION_TIMES = [7.0, 30.0, 60.0, 120.0, 240.0]
RATS_HORIZON = 60.0


def valid_cohort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the collection with time > 0 and status 0 or 1; the group text of v7 is normalised."""
    rows = valid_survival_rows(read_table(spark, folder, "cohort_rows"), min_time=0.0, strict=True)
    return rows.withColumn("v7", F.upper(F.trim("v7")))


def dataset_cell(spark: SparkSession, folder: str, dataset: str, split: str | None = None) -> DataFrame:
    """Valid rows of one dataset, or of one of its splits, as a single boosting cell."""
    rows = valid_cohort_rows(spark, folder).where(F.col("dataset") == dataset)
    if split:
        rows = rows.where(F.col("split") == split)
    return rows.withColumn("cell", F.col("dataset"))


def coefficient_table(model, cell: str, spark: SparkSession, constants: bool = False) -> DataFrame:
    """Coefficient per feature; with ``constants`` also the intercept and, for AFT families, sigma."""
    rows = [(f, c) for (cl, f, c) in model.coefficient_rows() if cl == cell]
    if not constants:
        rows = [(f, c) for f, c in rows if f not in ("intercept", "sigma")]
    return spark.createDataFrame(rows, "feature string, coef double")


# ---------------------------------------------------------------------------
# Gradient boosting with linear base learners


def boost_linear_job(spark: SparkSession, folder: str, family: str) -> DataFrame:
    design = dataset_cell(spark, folder, FLAGSHIP_DATASET)
    model = fit_boosting(design, COHORT_NUMERIC, BoostSpec(family=family, learner="bols", mstop=100, nu=0.1))
    return coefficient_table(model, FLAGSHIP_DATASET, spark, constants=family != "cox")


def boost_cox_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cox gradient boosting (100 steps, nu 0.1) on all valid rows of d1: coefficient per feature."""
    return boost_linear_job(spark, folder, "cox")


def boost_weibull_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weibull AFT gradient boosting on all valid rows of d1: coefficients, intercept and scale."""
    return boost_linear_job(spark, folder, "weibull")


def boost_loglogistic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log-logistic AFT gradient boosting on all valid rows of d1."""
    return boost_linear_job(spark, folder, "loglogistic")


def boost_lognormal_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log-normal AFT gradient boosting on all valid rows of d1."""
    return boost_linear_job(spark, folder, "lognormal")


# ---------------------------------------------------------------------------
# Concordance boosting


def _concordance_risk(rows: DataFrame) -> DataFrame:
    model = fit_boosting(rows, COHORT_NUMERIC, BoostSpec(family="concordance"))
    return model.risk(rows).select("dataset", "row_id", "risk")


def boost_cindex_job(spark: SparkSession, folder: str) -> DataFrame:
    """Boosting of the censoring-weighted concordance (100 steps, nu 0.1) on all valid rows of d1: a ranking score per row."""
    return _concordance_risk(dataset_cell(spark, folder, FLAGSHIP_DATASET)).select("row_id", "risk")


def concordance_boost_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    """Concordance boosting of every dataset at once, one model each: a ranking score for every valid row."""
    return _concordance_risk(valid_cohort_rows(spark, folder).withColumn("cell", F.col("dataset")))


# ---------------------------------------------------------------------------
# Stumps, per dataset


def cohort_features(train: DataFrame, factor_encoding: str = "onehot") -> tuple[object, list[str]]:
    feats = SurvivalFeatures(
        COHORT_NUMERIC, COHORT_FACTORS, keep=["row_id", "dataset", "split", "time", "status"],
        factor_encoding=factor_encoding,
    ).fit(train)
    return feats, feats.feature_names


def boost_trees_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cox boosting with stumps, one fit per dataset on its training rows; risk for every valid row."""
    rows = valid_cohort_rows(spark, folder)
    train = rows.where(F.col("split") == "train")
    feats, names = cohort_features(train, factor_encoding="codes")
    design = feats.transform(train).withColumn("cell", F.col("dataset"))
    model = fit_boosting(design, names, BoostSpec(family="cox", learner="btree", mstop=100, nu=0.1))
    scored = model.risk(feats.transform(rows).withColumn("cell", F.col("dataset")))
    return scored.select("row_id", "risk")


# ---------------------------------------------------------------------------
# Likelihood boosting on the wide table


def wide_rows(spark: SparkSession, folder: str) -> DataFrame:
    return valid_survival_rows(read_table(spark, folder, "expression_wide"), min_time=0.0, strict=True)


def cox_likelihood_boost_job(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood boosting (100 steps, penalty 9 x events) on the wide table: coefficient and selections."""
    rows = wide_rows(spark, folder)
    feats = SurvivalFeatures(WIDE_FEATURES, keep=["row_id", "time", "status"]).fit(rows)
    design = feats.transform(rows).withColumn("cell", F.lit("expression_wide"))
    model = fit_likelihood_boost(design, feats.feature_names, stepno=100)
    m = model.cells["expression_wide"]
    out = [(f, float(m.beta[j]), int(m.n_selected[j])) for j, f in enumerate(model.features)]
    return spark.createDataFrame(out, "feature string, coef double, n_selected int")


# ---------------------------------------------------------------------------
# Prediction


def _fit_flagship_cox(spark: SparkSession, folder: str):
    train = dataset_cell(spark, folder, FLAGSHIP_DATASET, "train")
    model = fit_boosting(train, COHORT_NUMERIC, BoostSpec(family="cox"))
    return train, model


def predict_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the d1 Cox boosting coefficients to every d1 row: lp and risk (NULL when a feature is NULL)."""
    _, model = _fit_flagship_cox(spark, folder)
    coefs = coefficient_table(model, FLAGSHIP_DATASET, spark)
    rows = read_table(spark, folder, "cohort_rows").where(F.col("dataset") == FLAGSHIP_DATASET)
    return linear_predictor(rows, coefs, "cox").select("row_id", "lp", "risk")


def predict_survival_job(spark: SparkSession, folder: str) -> DataFrame:
    """Survival of d1 test rows at 7, 30, 60, 120 and 240 days from the d1 Cox boosting fit and its Breslow baseline."""
    train, model = _fit_flagship_cox(spark, folder)
    baseline = breslow_baseline(model, train).select("time", "H0")
    test = dataset_cell(spark, folder, FLAGSHIP_DATASET, "test")
    scored = model.predict(test, out="lp")
    return cox_survival(scored, baseline, PREDICTION_TIMES)


def aft_parametric_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weibull AFT by maximum likelihood on the rat trial: lp, risk and survival at 60 days."""
    rats = read_table(spark, folder, "rats_trial").where(F.col("time") > 0)
    data = rats.withColumn("male", (F.col("sex") == "m").cast("double")).withColumn("rxd", F.col("rx").cast("double"))
    data = VectorAssembler(inputCols=["rxd", "male"], outputCol="features").transform(data)
    data = data.withColumn("label", F.col("time")).withColumn("censor", F.col("status").cast("double"))
    model = AFTSurvivalRegression(censorCol="censor", maxIter=200, tol=1e-9).fit(data)
    coefs = spark.createDataFrame(
        [("intercept", float(model.intercept)), ("rxd", float(model.coefficients[0])), ("male", float(model.coefficients[1]))],
        "feature string, coef double",
    )
    scored = linear_predictor(data, coefs, "aft")
    return scored.select(
        "litter", "rx", "sex", "lp", "risk", weibull_surv(F.col("lp"), float(model.scale), RATS_HORIZON).alias("surv_h")
    )


def heldout_concordance(scored: DataFrame, by: list[str]) -> DataFrame:
    return concordance(scored, by, risk="risk")


def write_model_tables(spark: SparkSession, model, name: str) -> str:
    path = new_job_dir(spark, name)
    model.coefficients(spark).write.mode("errorifexists").parquet(f"{path}/coefficients")
    return path


def importance_filter_job(spark: SparkSession, folder: str, keep_share: float = 0.2) -> DataFrame:
    """Rank the wide table's measurements by the log-rank score statistic and keep those at or above the
    importance of the top ``keep_share`` of features; writes the filtered table, returns the feature table."""
    from riskframe.operators.importance import importance_filter, logrank_importance

    wide = read_table(spark, folder, "expression_wide")
    imp = logrank_importance(wide, WIDE_FEATURES)
    threshold = imp.approxQuantile("importance", [1.0 - keep_share], 0.0)[0] if keep_share < 1 else 0.0
    filtered, table = importance_filter(wide, imp, threshold)
    filtered.write.mode("errorifexists").parquet(new_job_dir(spark, "importance_filter"))
    return table


def feature_filter_refit_job(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Rank the wide table's measurements by a survival forest's importance, keep the ``top`` strongest
    (ties to the lower feature number) and refit Cox boosting on them; writes the importance table and
    the refitted coefficients, returns the importance table."""
    from pyspark.sql import Window

    wide = wide_rows(spark, folder)
    imp = survival_forest_importance(wide, WIDE_FEATURES)
    number = F.regexp_extract("feature", r"(\d+)$", 1).cast("int")
    # One row per feature: the ranking window runs over a table of len(WIDE_FEATURES) rows.
    order = Window.orderBy(F.col("importance").desc_nulls_last(), number.asc())
    table = imp.select("feature", F.coalesce("importance", F.lit(0.0)).alias("importance"),
                       (F.row_number().over(order) <= top).alias("kept"))
    out = new_job_dir(spark, "feature_filter_refit")
    table.write.mode("errorifexists").parquet(f"{out}/importance")
    table = spark.read.parquet(f"{out}/importance")
    kept = [r["feature"] for r in table.where("kept").collect()]
    kept = [f for f in WIDE_FEATURES if f in set(kept)]
    design = wide.select(F.lit("d2").alias("cell"), "time", "status", *[F.col(f).cast("double") for f in kept])
    model = fit_boosting(design, kept, BoostSpec(family="cox"))
    model.coefficients(spark).write.mode("errorifexists").parquet(f"{out}/model")
    return table.select("feature", "importance", "kept")


def survival_forest_importance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of each of the wide table's measurements in a random survival forest of 50 trees."""
    return survival_forest_importance(wide_rows(spark, folder), WIDE_FEATURES)
