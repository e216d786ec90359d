"""Comparisons on survival data: levels with the rest of their study, and forecasts with what came true."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.curves import km_table, valid_survival_rows
from riskframe.operators.logrank import level_logrank, level_times
from riskframe.plans.survival import UPLOAD_DEADLINE, team_name, valid_cohort
from riskframe.session import new_job_dir
from riskframe.sources.tables import read_table

COHORT_LEVELS = ["v7", "v8", "v9", "v10"]
TRIAL_LEVELS = ["rx", "sex"]


def level_logrank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log-rank comparison of every treatment, site and other level with the rest of its dataset."""
    trial = valid_survival_rows(read_table(spark, folder, "rats_trial"), min_time=0.0, strict=True)
    trial = trial.withColumn("dataset", F.lit("rats_trial"))
    times = level_times(valid_cohort(spark, folder), ["dataset"], COHORT_LEVELS).unionByName(level_times(trial, ["dataset"], TRIAL_LEVELS))
    out = new_job_dir(spark, "level_logrank")
    times.write.parquet(out)
    return level_logrank(spark.read.schema(times.schema).parquet(out), ["dataset"])


def _level_rows(table: str, dataset: str, features: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT {dataset} AS dataset, '{f}' AS feature, lower(trim(CAST({f} AS VARCHAR))) AS level, time, status FROM {table}"
        f" WHERE time > 0 AND status IN (0, 1) AND {f} IS NOT NULL"
        for f in features
    )


LEVEL_LOGRANK_SQL = f"""
WITH r AS ({_level_rows("cohort_rows", "dataset", COHORT_LEVELS)} UNION ALL {_level_rows("rats_trial", "'rats_trial'", TRIAL_LEVELS)}),
t AS (SELECT DISTINCT dataset, feature, time FROM r WHERE status = 1),
n AS (SELECT t.dataset, t.feature, t.time, count(*) AS n, count(*) FILTER (WHERE r.time = t.time AND status = 1) AS d
      FROM t JOIN r ON r.dataset = t.dataset AND r.feature = t.feature AND r.time >= t.time GROUP BY ALL),
l AS (SELECT dataset, feature, level, count(*) AS n_rows, sum(status) AS observed FROM r GROUP BY ALL),
x AS (SELECT l.dataset, l.feature, l.level, n.time, n, d, count(r.time) AS n1
      FROM l JOIN n ON n.dataset = l.dataset AND n.feature = l.feature
      LEFT JOIN r ON r.dataset = l.dataset AND r.feature = l.feature AND r.level = l.level AND r.time >= n.time GROUP BY ALL),
s AS (SELECT dataset, feature, level, sum(d * n1 / n) AS expected,
             sum(CASE WHEN n > 1 THEN d * (n1 / n) * ((n - n1) / n) * (n - d) / (n - 1) ELSE 0 END) AS v FROM x GROUP BY ALL)
SELECT l.dataset, l.feature, l.level, n_rows, CAST(observed AS BIGINT) AS observed, coalesce(expected, 0) AS expected,
       CASE WHEN v > 0 THEN (observed - expected) ** 2 / v END AS chi2
FROM l LEFT JOIN s USING (dataset, feature, level)
"""


def submission_calibration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted against observed survival per team, dataset, time and tenth of predicted survival.

    A team's last upload for a row and time counts.  Observed survival is the
    Kaplan-Meier curve of the rows that fall into the same tenth.
    """
    uploads = read_table(spark, folder, "submissions").withColumn("team", team_name(F.col("submission")))
    on_time = F.col("submitted_at") < F.to_timestamp(F.lit(UPLOAD_DEADLINE))
    last = uploads.where(on_time & F.col("surv").between(0, 1)).groupBy("team", "dataset", "row_id", "t").agg(
        F.max(F.struct("submitted_at", "surv"))["surv"].alias("surv")
    )
    tests = valid_cohort(spark, folder).where("split = 'test'").select("dataset", "row_id", "time", "status")
    band = F.least(F.floor(F.col("surv") * 10) + 1, F.lit(10)).cast("int")
    # surv * 10 can round up to the next whole number; the bounds themselves decide.
    band = F.when(F.col("surv") < (band - 1) / 10, band - 1).when((band < 10) & (F.col("surv") >= band / 10), band + 1).otherwise(band)
    rows = last.join(tests, ["dataset", "row_id"]).withColumn("band", band)
    out = new_job_dir(spark, "submission_calibration")
    rows.write.parquet(out)
    rows = spark.read.schema(rows.schema).parquet(out)
    key = ["team", "dataset", "t", "band"]
    # The curve falls, so its value at t is the least up to t.
    observed = km_table(rows, key).where(F.col("time") <= F.col("t")).groupBy(*key).agg(F.min("surv").alias("observed"))
    predicted = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"), F.avg("surv").alias("predicted"))
    return predicted.join(observed, key, "left").select(*key, "n_rows", "predicted", F.coalesce("observed", F.lit(1.0)).alias("observed"))


SUBMISSION_CALIBRATION_SQL = """
WITH u AS (SELECT lower(trim(submission)) AS team, s.dataset, s.row_id, t, surv, time, status,
             row_number() OVER (PARTITION BY lower(trim(submission)), s.dataset, s.row_id, t ORDER BY submitted_at DESC, surv DESC) AS place
           FROM submissions s JOIN cohort_rows c ON c.dataset = s.dataset AND c.row_id = s.row_id
           WHERE split = 'test' AND time > 0 AND status IN (0, 1) AND surv BETWEEN 0 AND 1
             AND submitted_at < TIMESTAMPTZ '2021-01-21 00:00:00+00'),
r AS (SELECT *, CAST(1 + len(list_filter(range(1, 10), lambda b: surv >= b / 10)) AS INTEGER) AS band FROM u WHERE place = 1),
e AS (SELECT DISTINCT team, dataset, t, band, time FROM r WHERE time <= t),
k AS (SELECT e.team, e.dataset, e.t, e.band, e.time, 1 - count(*) FILTER (WHERE r.time = e.time AND status = 1) / count(*) AS keep
      FROM e JOIN r ON r.team = e.team AND r.dataset = e.dataset AND r.t = e.t AND r.band = e.band AND r.time >= e.time GROUP BY ALL),
o AS (SELECT team, dataset, t, band, product(keep) AS observed FROM k GROUP BY ALL)
SELECT team, dataset, t, band, count(*) AS n_rows, avg(surv) AS predicted, coalesce(any_value(observed), 1) AS observed
FROM r LEFT JOIN o USING (team, dataset, t, band) GROUP BY ALL
"""
