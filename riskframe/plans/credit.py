"""Credit workload: clean history, labelled applicant table, profiles and encodings.

Each public ``*_job`` function takes a SparkSession and the folder holding the
input Parquet tables and returns a DataFrame; jobs that persist results
write them below the session's output folder (see ``riskframe.session``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.encode import (
    BinaryEncoder,
    OneHotEncoder,
    chimerge_bins,
    information_value,
    recode_levels,
    woe_apply,
    woe_table,
)
from riskframe.operators.prepare import (
    OLDEST_MONTH,
    VALID_STATUS_CODES,
    drop_incomplete,
    entity_label,
    flag_overdue,
    normalised_status,
)
from riskframe.operators.profile import class_balance, level_counts, missing_pattern, table_profile
from riskframe.session import new_job_dir
from riskframe.sources.tables import read_table

# Occupation levels merged into three groups, plus two rare levels folded into
# their neighbours: (column, old level, new level).
OCCUPATION_GROUPS = {
    "office": ["Clerks", "Analysts", "Managers", "Teachers", "Translators", "Technicians"],
    "manual": ["Drivers", "Couriers", "Porters", "Welders", "Mechanics", "Guards"],
    "service": ["Cooks", "Nurses", "Sales staff", "Bakers", "Waiters", "Cleaners"],
}
LEVEL_MERGES: list[tuple[str, str, str]] = [
    *[("OCCUPATION_TYPE", old, new) for new, olds in OCCUPATION_GROUPS.items() for old in olds],
    ("NAME_INCOME_TYPE", "In training", "Salaried"),
    ("NAME_EDUCATION_TYPE", "Doctorate", "Tertiary"),
]

NUMERIC_APPLICANT_FEATURES = ["AMT_INCOME_TOTAL", "DAYS_BIRTH", "DAYS_EMPLOYED", "CNT_CHILDREN", "CNT_FAM_MEMBERS"]

LABEL_COLUMNS = [
    "ID",
    "CODE_GENDER",
    "FLAG_OWN_CAR",
    "FLAG_OWN_REALTY",
    "CNT_CHILDREN",
    "AMT_INCOME_TOTAL",
    "NAME_INCOME_TYPE",
    "NAME_EDUCATION_TYPE",
    "NAME_FAMILY_STATUS",
    "NAME_HOUSING_TYPE",
    "DAYS_BIRTH",
    "DAYS_EMPLOYED",
    "FLAG_WORK_PHONE",
    "FLAG_PHONE",
    "FLAG_EMAIL",
    "OCCUPATION_TYPE",
    "CNT_FAM_MEMBERS",
]

# ---------------------------------------------------------------------------
# Clean monthly history


@dataclass
class HistoryLoad:
    table: DataFrame
    quarantine: DataFrame
    counts: dict[str, int]
    path: str


def checked_history(raw: DataFrame) -> DataFrame:
    """Raw history with its normalised code and, for rows that cannot be used, the reason."""
    status = normalised_status(F.col("STATUS"))
    reason = (
        F.when(F.col("STATUS").isNull() | F.col("ID").isNull() | F.col("MONTHS_BALANCE").isNull(), F.lit("null"))
        .when(~status.isin(*VALID_STATUS_CODES), F.lit("unknown code"))
        .when((F.col("MONTHS_BALANCE") < OLDEST_MONTH) | (F.col("MONTHS_BALANCE") > 0), F.lit("month out of range"))
    )
    # Spark resolves names ignoring case, so the normalised code needs its own name until the end.
    return raw.select("ID", "MONTHS_BALANCE", "STATUS", status.alias("_code"), reason.alias("reason"))


def usable_history(raw: DataFrame) -> DataFrame:
    """Usable rows of the raw history, repeats included: ID, MONTHS_BALANCE, status, overdue."""
    usable = checked_history(raw).where(F.col("reason").isNull())
    return usable.select("ID", "MONTHS_BALANCE", F.col("_code").alias("status"), flag_overdue(F.col("_code")).alias("overdue"))


def clean_history(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw history into usable rows (deduplicated) and quarantined rows with a reason."""
    quarantine = checked_history(raw).where(F.col("reason").isNotNull()).select("ID", "MONTHS_BALANCE", "STATUS", "reason")
    return usable_history(raw).distinct(), quarantine


def load_credit_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> HistoryLoad:
    """Read the history with its schema, write the clean table and the quarantine, report counts."""
    raw = read_table(spark, folder, "credit_months")
    usable, quarantine = clean_history(raw)
    out = out_dir or new_job_dir(spark, "credit_history")
    usable.write.mode("errorifexists").parquet(f"{out}/history")
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    table = spark.read.parquet(f"{out}/history")
    quarantined = spark.read.parquet(f"{out}/quarantine")
    read_n = raw.count()
    q_n = quarantined.count()
    kept = table.count()
    counts = {
        "read": read_n,
        "kept": kept,
        "quarantined": q_n,
        "duplicate": read_n - q_n - kept,
    }
    return HistoryLoad(table=table, quarantine=quarantined, counts=counts, path=out)


def credit_history_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean monthly history: ID, MONTHS_BALANCE, status, overdue."""
    return load_credit_history(spark, folder).table


# ---------------------------------------------------------------------------
# Labelled applicant table


def label_applicants(applications: DataFrame, history: DataFrame) -> DataFrame:
    """Join distinct application forms to per-ID opening month and bad-payer label.

    The history is reduced to one row per ID before the join; applicants
    without history drop out, history without an application is ignored.
    """
    forms = applications.select(*LABEL_COLUMNS).distinct()
    labels = entity_label(history)
    return forms.join(labels, on="ID", how="inner").select(*LABEL_COLUMNS, "opentime", "y")


def credit_label_table(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled table from the raw inputs (not persisted)."""
    return label_applicants(read_table(spark, folder, "applications"), read_table(spark, folder, "credit_months"))


def credit_label_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the labelled credit table; return it as written."""
    out = new_job_dir(spark, "credit_label_table")
    credit_label_table(spark, folder).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


CREDIT_LABEL_TABLE_SQL = f"""
SELECT {", ".join("a." + c for c in LABEL_COLUMNS)}, h.opentime, h.y
FROM (SELECT DISTINCT {", ".join(LABEL_COLUMNS)} FROM applications) a
JOIN (SELECT ID, min(MONTHS_BALANCE) AS opentime,
             max(CASE WHEN trim(STATUS) IN ('2', '3', '4', '5') THEN 1 ELSE 0 END) AS y
      FROM credit_months GROUP BY ID) h ON a.ID = h.ID
"""

CREDIT_HISTORY_LOAD_SQL = """
SELECT DISTINCT ID, MONTHS_BALANCE, upper(trim(STATUS)) AS status,
       CASE WHEN upper(trim(STATUS)) IN ('2', '3', '4', '5') THEN 1 ELSE 0 END AS overdue
FROM credit_months
WHERE STATUS IS NOT NULL
  AND upper(trim(STATUS)) IN ('C', 'X', '0', '1', '2', '3', '4', '5')
  AND MONTHS_BALANCE BETWEEN -60 AND 0
"""

# ---------------------------------------------------------------------------
# Profiles


def class_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of applicants per label value."""
    return class_balance(credit_label_table(spark, folder), "y")


CLASS_BALANCE_SQL = f"""
WITH t AS ({CREDIT_LABEL_TABLE_SQL})
SELECT y, count(*) AS n, round_even(count(*) / sum(count(*)) OVER (), 3) AS share FROM t GROUP BY y
"""


def table_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Column profiles of the application forms and the intensive-care table."""
    return table_profile(read_table(spark, folder, "applications")).unionByName(
        table_profile(read_table(spark, folder, "icu_stays"))
    )


def level_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Level counts of the text columns of the application forms and the intensive-care table."""
    return level_counts(read_table(spark, folder, "applications")).unionByName(
        level_counts(read_table(spark, folder, "icu_stays"))
    )


def missing_pattern_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-value patterns of the intensive-care table."""
    return missing_pattern(read_table(spark, folder, "icu_stays"))


def drop_incomplete_job(spark: SparkSession, folder: str) -> DataFrame:
    """Complete rows of the intensive-care table."""
    return drop_incomplete(read_table(spark, folder, "icu_stays"))


# ---------------------------------------------------------------------------
# Encodings


def woe_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of evidence of every level of every text feature of the labelled table."""
    return woe_table(credit_label_table(spark, folder), label="y")


def information_value_job(spark: SparkSession, folder: str) -> DataFrame:
    """Information value per text feature, before and after merging levels."""
    labelled = credit_label_table(spark, folder)
    raw = information_value(woe_table(labelled, label="y")).withColumn("version", F.lit("raw"))
    merged = information_value(woe_table(recode_levels(labelled, LEVEL_MERGES), label="y")).withColumn(
        "version", F.lit("merged")
    )
    return raw.unionByName(merged).select("feature", "version", "iv")


def binary_encode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Application forms with two-level text columns as 1/2 and other text columns dropped."""
    apps = read_table(spark, folder, "applications")
    model = BinaryEncoder().fit(apps)
    return model.transform(apps)


def recode_levels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Application forms with occupation merged into three groups and rare levels merged."""
    return recode_levels(read_table(spark, folder, "applications"), LEVEL_MERGES)


def one_hot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Intensive-care table with admission type and diagnosis group as indicator columns."""
    icu = read_table(spark, folder, "icu_stays")
    return OneHotEncoder(["V7", "V10"]).fit(icu).transform(icu)


def chimerge_bins_job(spark: SparkSession, folder: str) -> DataFrame:
    """Supervised bins of the numeric applicant features against the bad-payer label."""
    return chimerge_bins(credit_label_table(spark, folder), NUMERIC_APPLICANT_FEATURES, label="y")


def woe_apply_job(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled table with numeric features replaced by the woe of their ChiMerge bin."""
    labelled = credit_label_table(spark, folder).cache()
    bins = chimerge_bins(labelled, NUMERIC_APPLICANT_FEATURES, label="y")
    return woe_apply(labelled, bins)


# ---------------------------------------------------------------------------
# Scores of a single-feature ranking of applicants
#
# Income alone is the simplest bad-payer score (lower income, more overdue
# months); its AUC, ROC curve and error rate per gender are the yardstick the
# model comparisons have to beat.

INCOME_CUT_QUANTILE = 0.2


def income_scores(spark: SparkSession, folder: str) -> DataFrame:
    labelled = credit_label_table(spark, folder)
    return labelled.select(
        F.col("CODE_GENDER").alias("group"), "y", (-F.col("AMT_INCOME_TOTAL")).alias("score"), "AMT_INCOME_TOTAL"
    )


def auc_job(spark: SparkSession, folder: str) -> DataFrame:
    """AUC of negative income as a bad-payer score, per gender."""
    from riskframe.operators.metrics import auc

    return auc(income_scores(spark, folder), ["group"], "y", "score")


def roc_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points of negative income as a bad-payer score, per gender."""
    from riskframe.operators.metrics import roc_curve

    return roc_curve(income_scores(spark, folder), ["group"], "y", "score")


def classification_error_job(spark: SparkSession, folder: str) -> DataFrame:
    """Error rate per gender of calling the lowest-income fifth of applicants bad payers."""
    from riskframe.operators.metrics import classification_error

    scores = income_scores(spark, folder)
    cut = scores.agg(F.percentile("AMT_INCOME_TOTAL", F.lit(INCOME_CUT_QUANTILE)).alias("cut"))
    pred = scores.crossJoin(F.broadcast(cut)).withColumn(
        "prediction", (F.col("AMT_INCOME_TOTAL") < F.col("cut")).cast("int")
    )
    return classification_error(pred, ["group"], "y", "prediction")


_LABELLED = f"({CREDIT_LABEL_TABLE_SQL})"
AUC_SQL = f"""
WITH t AS (SELECT CODE_GENDER AS "group", y, -AMT_INCOME_TOTAL AS score FROM {_LABELLED} l),
p AS (SELECT a."group", count(*) FILTER (WHERE a.score > b.score) + 0.5 * count(*) FILTER (WHERE a.score = b.score) AS num
      FROM t a JOIN t b ON a."group" = b."group" WHERE a.y = 1 AND b.y = 0 GROUP BY a."group"),
n AS (SELECT "group", count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y = 0) AS n_neg FROM t GROUP BY "group")
SELECT n."group", n_pos, n_neg, CASE WHEN n_pos > 0 AND n_neg > 0 THEN coalesce(num, 0) / (n_pos * n_neg) END AS auc
FROM n LEFT JOIN p ON n."group" = p."group"
"""

ROC_CURVE_SQL = f"""
WITH t AS (SELECT CODE_GENDER AS "group", y, -AMT_INCOME_TOTAL AS score FROM {_LABELLED} l),
tot AS (SELECT "group", count(*) FILTER (WHERE y = 1) AS P, count(*) FILTER (WHERE y = 0) AS N FROM t GROUP BY "group"),
s AS (SELECT DISTINCT "group", score FROM t)
SELECT "group", CAST('inf' AS DOUBLE) AS threshold, CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr FROM tot
UNION ALL
SELECT s."group", s.score,
  CASE WHEN N > 0 THEN (SELECT count(*) FROM t WHERE t."group" = s."group" AND t.y = 0 AND t.score >= s.score) / N END,
  CASE WHEN P > 0 THEN (SELECT count(*) FROM t WHERE t."group" = s."group" AND t.y = 1 AND t.score >= s.score) / P END
FROM s JOIN tot ON s."group" = tot."group"
"""

CLASSIFICATION_ERROR_SQL = f"""
WITH t AS (SELECT CODE_GENDER AS "group", y, AMT_INCOME_TOTAL FROM {_LABELLED} l),
c AS (SELECT quantile_cont(AMT_INCOME_TOTAL, {INCOME_CUT_QUANTILE}) AS cut FROM t)
SELECT "group", count(*) AS n, sum(CASE WHEN y <> CAST(AMT_INCOME_TOTAL < cut AS INTEGER) THEN 1 ELSE 0 END) AS errors,
       sum(CASE WHEN y <> CAST(AMT_INCOME_TOTAL < cut AS INTEGER) THEN 1 ELSE 0 END) / count(*) AS ce
FROM t, c GROUP BY "group"
"""

# ---------------------------------------------------------------------------
# Oversampling the bad payers

OVERSAMPLE_RATIO = 2.5
OVERSAMPLE_SEED = 3107
OVERSAMPLE_TIE = ["AMT_INCOME_TOTAL", "DAYS_BIRTH", "DAYS_EMPLOYED", "CNT_CHILDREN"]


def oversample_job(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled table with bad payers copied to 2.5 times their count."""
    from riskframe.operators.balance import oversample

    labelled = credit_label_table(spark, folder)
    return oversample(labelled, "y", OVERSAMPLE_RATIO, OVERSAMPLE_SEED, "ID", tie=OVERSAMPLE_TIE)


def _oversample_sql() -> str:
    from riskframe.functions.random import seeded_uniform_sql

    u = seeded_uniform_sql(OVERSAMPLE_SEED, "ID")
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in OVERSAMPLE_TIE)
    cols = ", ".join([*LABEL_COLUMNS, "opentime", "y"])
    return f"""
WITH t AS {_LABELLED},
m AS (SELECT CASE WHEN count(*) FILTER (WHERE y = 1) <= count(*) FILTER (WHERE y = 0) THEN 1 ELSE 0 END AS minority,
             least(count(*) FILTER (WHERE y = 1), count(*) FILTER (WHERE y = 0)) AS n_min FROM t),
r AS (SELECT t.*, row_number() OVER (ORDER BY {u}, ID, {order}) - 1 AS rk FROM t, m WHERE t.y = m.minority),
k AS (SELECT floor({OVERSAMPLE_RATIO}) AS whole, round_even({OVERSAMPLE_RATIO} * n_min, 0) - floor({OVERSAMPLE_RATIO}) * n_min AS extra FROM m)
SELECT {cols} FROM t, m WHERE t.y <> m.minority
UNION ALL
SELECT {cols} FROM r, k, range(CAST(k.whole + CASE WHEN r.rk < k.extra THEN 1 ELSE 0 END AS BIGINT)) g
"""


OVERSAMPLE_SQL = _oversample_sql()


def impute_polyreg_job(spark: SparkSession, folder: str, seed: int = 20210314) -> DataFrame:
    """Fill missing occupation by seeded draws from a multinomial model of the other application columns."""
    from riskframe.operators.impute import impute_multinomial

    apps = read_table(spark, folder, "applications")
    filled = impute_multinomial(apps, "OCCUPATION_TYPE", "ID", seed)
    return filled.select("ID", "OCCUPATION_TYPE", "imputed")
