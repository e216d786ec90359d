"""Explicit schemas of the input tables and a typed Parquet reader.

Every job reads its inputs with a declared schema instead of inference, so a
changed upstream type fails at the scan rather than deep inside a model fit.
Parquet scans keep column pruning and filter pushdown: callers select and
filter the returned frame and Catalyst pushes both into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


APPLICATIONS = _schema(
    ("ID", _L),
    ("CODE_GENDER", _S),
    ("FLAG_OWN_CAR", _S),
    ("FLAG_OWN_REALTY", _S),
    ("CNT_CHILDREN", _I),
    ("AMT_INCOME_TOTAL", _D),
    ("NAME_INCOME_TYPE", _S),
    ("NAME_EDUCATION_TYPE", _S),
    ("NAME_FAMILY_STATUS", _S),
    ("NAME_HOUSING_TYPE", _S),
    ("DAYS_BIRTH", _I),
    ("DAYS_EMPLOYED", _I),
    ("FLAG_MOBIL", _I),
    ("FLAG_WORK_PHONE", _I),
    ("FLAG_PHONE", _I),
    ("FLAG_EMAIL", _I),
    ("OCCUPATION_TYPE", _S),
    ("CNT_FAM_MEMBERS", _D),
)

CREDIT_MONTHS = _schema(("ID", _L), ("MONTHS_BALANCE", _I), ("STATUS", _S))

COHORT_ROWS = _schema(
    ("row_id", _L),
    ("dataset", _S),
    ("split", _S),
    ("time", _D),
    ("status", _I),
    ("v1", _D),
    ("v2", _D),
    ("v3", _D),
    ("v4", _D),
    ("v5", _D),
    ("v6", _D),
    ("v7", _S),
    ("v8", _S),
    ("v9", _S),
    ("v10", _I),
)

ICU_STAYS = _schema(
    ("row_id", _L),
    ("time", _D),
    ("status", _I),
    ("V1", _D),
    ("V2", _S),
    ("V3", _D),
    ("V4", _D),
    ("V5", _I),
    ("V6", _D),
    ("V7", _S),
    ("V8", _I),
    ("V9", _D),
    ("V10", _S),
)

EXPRESSION_WIDE = _schema(
    ("row_id", _L), ("time", _D), ("status", _I), *[(f"V{i}", _D) for i in range(1, 101)]
)

RATS_TRIAL = _schema(("litter", _I), ("rx", _I), ("sex", _S), ("time", _D), ("status", _I))

SUBMISSIONS = _schema(
    ("submission", _S),
    ("dataset", _S),
    ("row_id", _L),
    ("t", _D),
    ("surv", _D),
    ("submitted_at", T.TimestampType()),
)

PARAM_RANGES = _schema(
    ("learner", _S),
    ("param", _S),
    ("kind", _S),
    ("lo", _D),
    ("hi", _D),
    ("levels", T.ArrayType(_S)),
)

EMBEDDINGS = _schema(("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", _I))

SCHEMAS: dict[str, T.StructType] = {
    "applications": APPLICATIONS,
    "credit_months": CREDIT_MONTHS,
    "cohort_rows": COHORT_ROWS,
    "icu_stays": ICU_STAYS,
    "expression_wide": EXPRESSION_WIDE,
    "rats_trial": RATS_TRIAL,
    "submissions": SUBMISSIONS,
    "param_ranges": PARAM_RANGES,
    "embeddings": EMBEDDINGS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
