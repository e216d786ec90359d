"""Model-based filling of missing occupation: laws that hold for any fit."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskframe.plans.credit import impute_polyreg_job


def test_fill_keeps_present_values_and_rows(spark, data_dir):
    folder = f"{data_dir}/odd"
    src = spark.read.parquet(f"{folder}/applications.parquet")
    got = impute_polyreg_job(spark, folder)
    assert got.count() == src.count()
    assert got.where(F.col("OCCUPATION_TYPE").isNull()).count() == 0
    seen = {r[0] for r in src.select("OCCUPATION_TYPE").distinct().collect() if r[0] is not None}
    assert {r[0] for r in got.select("OCCUPATION_TYPE").distinct().collect()} <= seen
    kept = src.where(F.col("OCCUPATION_TYPE").isNotNull()).select("ID", "OCCUPATION_TYPE")
    assert got.where(~F.col("imputed")).drop("imputed").exceptAll(kept).count() == 0
    assert got.where(F.col("imputed")).count() == src.where(F.col("OCCUPATION_TYPE").isNull()).count()


def test_fill_is_repeatable(spark, data_dir):
    folder = f"{data_dir}/odd"
    a = impute_polyreg_job(spark, folder)
    b = impute_polyreg_job(spark, folder)
    assert a.exceptAll(b).count() == 0
