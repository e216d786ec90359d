"""The study collection: one stacked table in, one folder per dataset out.

Each dataset keeps only the feature columns it uses (a feature that is NULL
on every row of a dataset is left out of that dataset's folder).  Reading
the folders back aligns columns by name, so the union equals the stacked
input restricted to the kept datasets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROLE_COLUMNS = ("row_id", "dataset", "split", "time", "status")


def used_columns(df: DataFrame, dataset_col: str = "dataset") -> dict[str, list[str]]:
    """Per dataset, the columns with at least one non-NULL value (one aggregate)."""
    features = [c for c in df.columns if c not in ROLE_COLUMNS]
    counts = df.groupBy(dataset_col).agg(*[F.count(F.col(c)).alias(c) for c in features]).collect()
    return {
        r[dataset_col]: [c for c in df.columns if c in ROLE_COLUMNS or r[c] > 0]
        for r in counts
    }


def split_collection(df: DataFrame, out_dir: str, keep: list[str] | None = None, drop: list[str] | None = None,
                     dataset_col: str = "dataset") -> dict[str, str]:
    """Write each kept dataset to ``<out_dir>/<dataset>`` with only its used columns."""
    rows = df
    if keep is not None:
        rows = rows.where(F.col(dataset_col).isin(keep))
    if drop:
        rows = rows.where(~F.col(dataset_col).isin(drop))
    paths = {}
    for name, cols in sorted(used_columns(rows, dataset_col).items()):
        path = f"{out_dir}/{name}"
        rows.where(F.col(dataset_col) == name).select(*cols).write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def read_dataset(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/{name}")


def scan_collection(spark: SparkSession, out_dir: str, columns: list[str]) -> DataFrame:
    """Union of all dataset folders, columns aligned by name in the given order."""
    frame = spark.read.option("mergeSchema", "true").parquet(f"{out_dir}/*")
    return frame.select(*[F.col(c) if c in frame.columns else F.lit(None).alias(c) for c in columns])
