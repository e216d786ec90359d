"""Intensive-care stays: gaps filled by forests, then a tuned survival model for held-out stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.curves import valid_survival_rows
from riskframe.operators.forest_impute import ForestImputer
from riskframe.operators.sampling import holdout_split
from riskframe.plans.evaluate import ICU_FACTORS, ICU_NUMERIC, Task
from riskframe.plans.tune import boost_grid, cross_scores, keyed_dir, refit
from riskframe.sources.tables import read_table

GAPPED = ["V3", "V4", "V6", "V7", "V10"]
COMPLETE = ["V1", "V5", "V8", "V9"]
#: The ward code has over 400 levels, most of them with a handful of stays.
DROPPED = "V2"
SPLIT_SEED = 20210316


def impute_forest_job(spark: SparkSession, folder: str) -> DataFrame:
    """All gaps of the intensive-care table filled by iterative forests; time, status and the ward code aren't used."""
    stays = read_table(spark, folder, "icu_stays").drop(DROPPED)
    model = ForestImputer(GAPPED, COMPLETE).fit(stays, keyed_dir(spark, "impute_forest", f"{folder}/icu_stays.parquet", GAPPED))
    return model.table.select("row_id", *GAPPED)


def impute_then_tune_icu_job(spark: SparkSession, folder: str, folds: int = 3) -> DataFrame:
    """Risk of held-out stays by Weibull boosting, whose step count is tuned on imputed training stays.

    The imputer, the step count and the model come from the 80% of stays that
    train.  Written beside the result: the dropped factor, the imputed training
    table and the score of every step count.
    """
    out = keyed_dir(spark, "impute_then_tune_icu", folder, SPLIT_SEED, folds)
    stays = read_table(spark, folder, "icu_stays")
    stays.agg(F.lit(DROPPED).alias("factor"), F.count_distinct(DROPPED).alias("levels")).write.mode("overwrite").parquet(f"{out}/dropped")
    stays = stays.drop(DROPPED).withColumn("V10", F.initcap(F.trim("V10"))).withColumn("task", F.lit("d7"))
    parts = holdout_split(stays, ["task"], 0.8, SPLIT_SEED)
    train = valid_survival_rows(parts.where("part = 'train'").drop("part"), min_time=0.0, strict=True)
    imputer = ForestImputer(GAPPED, COMPLETE).fit(train, f"{out}/imputed")
    imputer.table.write.mode("overwrite").parquet(f"{out}/train")
    train = spark.read.parquet(f"{out}/train")
    task = Task(train, ICU_NUMERIC, ICU_FACTORS)
    grid = boost_grid(spark, folder, "boost_weibull")
    steps = sorted({g["mstop"] for g in grid})
    archive = cross_scores(task, train, [{"mstop": m, "nu": 0.1} for m in steps], folds, SPLIT_SEED, "weibull")
    archive.write.mode("overwrite").parquet(f"{out}/archive")
    best = spark.read.parquet(f"{out}/archive").orderBy(F.desc_nulls_last("score"), "mstop").first()
    features, model = refit(task, train, best["mstop"], best["nu"], "weibull")
    held_out = imputer.transform(parts.where("part = 'test'").drop("part"))
    return model.risk(features.apply(held_out.withColumn("cell", F.lit("all")), ["row_id", "cell"])).select("row_id", "risk")
