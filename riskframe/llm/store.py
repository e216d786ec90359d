"""Tables that cut a plan in two: written once to the shared folder, then read like any input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import new_job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the session's shared folder and read back; survives lost executors."""
    path = new_job_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
