"""Table profiles: shape, gaps, levels and class balance.

Each profile is one scan: wide tables are unpivoted into (column, value)
pairs rather than computed with one aggregate expression per column, so a
thousand-column table stays a single narrow aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.prepare import is_missing

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: type, rows, NULL-or-NaN count, distinct non-missing values, numeric range."""
    fields = df.schema.fields
    long_form = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("pos"),
                        is_missing(f.name, f.dataType).alias("missing"),
                        F.when(~is_missing(f.name, f.dataType), F.col(f.name).cast("string")).alias("text"),
                        (
                            F.when(~is_missing(f.name, f.dataType), F.col(f.name).cast("double"))
                            if isinstance(f.dataType, NUMERIC)
                            else F.lit(None).cast("double")
                        ).alias("num"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        ).alias("c")
    ).select("c.*")
    # Distinct values are counted on a typed text rendering; doubles render
    # uniquely, so equal text means equal value.
    per_value = long_form.groupBy("pos", "text").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("missing"), 1)).alias("n_missing"),
        F.min("num").alias("mn"),
        F.max("num").alias("mx"),
    )
    per_col = per_value.groupBy("pos").agg(
        F.sum("n").alias("n_rows"),
        F.sum("n_missing").alias("n_null"),
        F.count("text").alias("n_distinct"),
        F.min("mn").alias("min_value"),
        F.max("mx").alias("max_value"),
    )
    meta = df.sparkSession.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "pos int, column string, type string",
    )
    return (
        meta.join(per_col, on="pos", how="left")
        .select(
            "column",
            "type",
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce("n_null", F.lit(0)).cast("long").alias("n_null"),
            F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
            "min_value",
            "max_value",
            "pos",
        )
        .orderBy("pos")
        .drop("pos")
    )


def missing_pattern(df: DataFrame) -> DataFrame:
    """Rows per pattern of missing columns; pattern = sorted names of NULL or NaN columns."""
    flags = [F.when(is_missing(f.name, f.dataType), F.lit(f.name)) for f in df.schema.fields]
    pattern = F.array_sort(F.array_compact(F.array(*flags)))
    return (
        df.select(pattern.alias("pattern"))
        .groupBy("pattern")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("pattern", F.size("pattern").alias("n_missing"), "n_rows")
    )


def level_counts(df: DataFrame, columns: list[str] | None = None, trim: bool = True) -> DataFrame:
    """Rows per (column, level) of text columns; NULL is its own level."""
    cols = columns or string_columns(df)
    if not cols:
        schema = "column string, level string, n_rows bigint, n_levels bigint"
        return df.sparkSession.createDataFrame([], schema)
    value = (lambda c: F.trim(F.col(c))) if trim else (lambda c: F.col(c))
    long_form = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), value(c).alias("level")) for c in cols])).alias("p")
    ).select("p.*")
    counts = long_form.groupBy("column", "level").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn("n_levels", F.count(F.lit(1)).over(Window.partitionBy("column")))


def class_balance(df: DataFrame, label: str = "y", digits: int = 3) -> DataFrame:
    """Rows and share per label value, share rounded half to even."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(
        F.col(label), F.col("n"), F.bround(F.col("n") / total, digits).alias("share")
    )
