"""Splits, folds, grids and rebalancing: sizes, determinism and layout independence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from riskframe.operators.sampling import holdout_split, kfold_assign


def test_holdout_sizes_and_layout(spark):
    df = spark.range(1, 1001).select(F.col("id").alias("row_id"), (F.col("id") % 3).cast("string").alias("g"))
    a = holdout_split(df, ["g"], 0.8, 5)
    b = holdout_split(df.repartition(7), ["g"], 0.8, 5)
    counts = {r["g"]: r["n"] for r in a.where(F.col("part") == "train").groupBy("g").agg(F.count("*").alias("n")).collect()}
    sizes = {r["g"]: r["n"] for r in df.groupBy("g").agg(F.count("*").alias("n")).collect()}
    assert all(counts[g] == int(0.8 * sizes[g]) for g in sizes)
    assert sorted(a.collect()) == sorted(b.collect())


def test_folds_partition_rows(spark):
    df = spark.range(0, 101).select(F.col("id").alias("row_id"), F.lit("x").alias("g"))
    folds = kfold_assign(df, ["g"], 4, 9)
    sizes = [r["n"] for r in folds.groupBy("fold").agg(F.count("*").alias("n")).collect()]
    assert sorted(sizes) == [25, 25, 25, 26]
    assert folds.count() == 101
