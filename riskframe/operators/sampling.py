"""Seeded holdout splits and k-fold assignment.

Both rank rows by a hash of (seed, row key) inside each group, so the
assignment depends only on the seed and the keys: the same on every run,
layout and partition count.  Ranks come from ``seeded_rank``, which needs no
single-task window over a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.running import seeded_rank


def holdout_split(df: DataFrame, by: list[str], ratio: float = 0.8, seed: int = 7, key: str = "row_id",
                  part: str = "part", tie: list[str] | None = None) -> DataFrame:
    """Add ``part``: exactly floor(ratio * n) rows per group are 'train', the rest 'test'."""
    ranked = seeded_rank(df, by, seed, key, tie=tie)
    n_train = F.floor(F.col("_n") * F.lit(ratio))
    return ranked.withColumn(part, F.when(F.col("_rank") < n_train, "train").otherwise("test")).drop("_rank", "_n")


def kfold_assign(df: DataFrame, by: list[str], k: int = 3, seed: int = 11, key: str = "row_id",
                 fold: str = "fold", tie: list[str] | None = None) -> DataFrame:
    """Add ``fold`` in 1..k; within a group fold sizes differ by at most one."""
    if k < 2:
        raise ValueError("k must be at least 2")
    ranked = seeded_rank(df, by, seed, key, tie=tie)
    return ranked.withColumn(fold, (F.col("_rank") % k + 1).cast("int")).drop("_rank", "_n")


def holdout_split_sql(table_sql: str, group: str, ratio: float, seed: int, key: str = "row_id") -> str:
    """DuckDB text of the same split, for cross-engine checks."""
    from riskframe.functions.random import seeded_uniform_sql

    u = seeded_uniform_sql(seed, key)
    return f"""
SELECT {key}, {group},
  CASE WHEN row_number() OVER (PARTITION BY {group} ORDER BY {u}, {key}) - 1
            < floor(count(*) OVER (PARTITION BY {group}) * {ratio}) THEN 'train' ELSE 'test' END AS part
FROM ({table_sql}) s"""


def kfold_assign_sql(table_sql: str, group: str, k: int, seed: int, key: str = "row_id") -> str:
    from riskframe.functions.random import seeded_uniform_sql

    u = seeded_uniform_sql(seed, key)
    return f"""
SELECT {key}, CAST((row_number() OVER (PARTITION BY {group} ORDER BY {u}, {key}) - 1) % {k} + 1 AS INTEGER) AS fold
FROM ({table_sql}) s"""
