"""Survival workload: curves, horizons, splits, metrics and submission scoring.

The study collection arrives stacked in one table (``cohort_rows``) with a
``dataset`` column; the intensive-care table joins it as dataset ``d7`` and
the wide table as ``d2`` where a job spans the whole collection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.random import seeded_uniform_sql
from riskframe.operators.curves import km_table, linear_quantile, step_lookup, valid_survival_rows
from riskframe.operators.metrics import brier_at_horizon, concordance, integrated_brier
from riskframe.operators.prepare import SurvivalTask
from riskframe.operators.sampling import holdout_split, kfold_assign
from riskframe.session import new_job_dir
from riskframe.sources.tables import read_table
from riskframe.sources.text import COMMA, write_delimited

UPLOAD_DEADLINE = "2021-01-21 00:00:00Z"  # uploads at or after this UTC instant are late
HOLDOUT_SEED = 20210107
FOLD_SEED = 20210121
QUANTILE_PROBS = [0.1, 0.25, 0.5, 0.75, 0.9]


def collection(spark: SparkSession, folder: str) -> DataFrame:
    """row_id, dataset, time, status over cohort_rows plus icu_stays (d7) and expression_wide (d2)."""
    cohort = read_table(spark, folder, "cohort_rows").select("row_id", "dataset", "time", "status")
    icu = read_table(spark, folder, "icu_stays").select("row_id", F.lit("d7").alias("dataset"), "time", "status")
    wide = read_table(spark, folder, "expression_wide").select(
        "row_id", F.lit("d2").alias("dataset"), "time", "status"
    )
    return cohort.unionByName(icu).unionByName(wide)


# ---------------------------------------------------------------------------
# Curves


def kaplan_meier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Kaplan-Meier per dataset of the collection, per arm of the rat trial and for the ICU table."""
    cohort = read_table(spark, folder, "cohort_rows").select(F.col("dataset").alias("group"), "time", "status")
    rats = read_table(spark, folder, "rats_trial").select(
        F.concat(F.lit("rats_trial/rx="), F.col("rx").cast("string")).alias("group"), "time", "status"
    )
    icu = read_table(spark, folder, "icu_stays").select(F.lit("icu_stays").alias("group"), "time", "status")
    rows = valid_survival_rows(cohort.unionByName(rats).unionByName(icu), min_time=0.0)
    return km_table(rows, ["group"])


KM_SQL_TEMPLATE = """
WITH r AS ({rows}),
c AS (SELECT "group", time, count(*) AS n, sum(status) AS n_event FROM r GROUP BY "group", time),
k AS (SELECT "group", time, n_event, n - n_event AS n_censor,
             sum(n) OVER (PARTITION BY "group" ORDER BY time DESC) AS n_risk FROM c)
SELECT "group", time, CAST(n_risk AS BIGINT) AS n_risk, CAST(n_event AS BIGINT) AS n_event,
       CAST(n_censor AS BIGINT) AS n_censor,
       CASE WHEN sum(CASE WHEN n_event = n_risk THEN 1 ELSE 0 END) OVER w > 0 THEN 0.0
            ELSE exp(sum(CASE WHEN n_event < n_risk THEN ln(1 - n_event / n_risk) ELSE 0 END) OVER w) END AS surv
FROM k WINDOW w AS (PARTITION BY "group" ORDER BY time)
"""

KAPLAN_MEIER_SQL = KM_SQL_TEMPLATE.format(
    rows="""
SELECT dataset AS "group", time, status FROM cohort_rows WHERE time >= 0 AND status IN (0, 1)
UNION ALL
SELECT 'rats_trial/rx=' || CAST(rx AS VARCHAR), time, status FROM rats_trial WHERE time >= 0 AND status IN (0, 1)
UNION ALL
SELECT 'icu_stays', time, status FROM icu_stays WHERE time >= 0 AND status IN (0, 1)"""
)


@dataclass
class KaplanMeierModel:
    """Feature-free survival model: one Kaplan-Meier curve per group."""

    curves: DataFrame
    by: list[str]

    @classmethod
    def fit(cls, rows: DataFrame, by: list[str]) -> "KaplanMeierModel":
        return cls(km_table(valid_survival_rows(rows, min_time=0.0), by), by)

    def save(self, path: str) -> None:
        self.curves.write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, by: list[str]) -> "KaplanMeierModel":
        return cls(spark.read.parquet(path), by)

    def predict_at(self, points: DataFrame, t: str = "t") -> DataFrame:
        """Survival at each (group, t) of ``points``; 1 before the first time."""
        return step_lookup(self.curves, points, self.by, "time", ["surv"], t, default=1.0)


def baseline_km_fit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one Kaplan-Meier curve per dataset on training rows; store and reload it."""
    train = read_table(spark, folder, "cohort_rows").where(F.col("split") == "train")
    model = KaplanMeierModel.fit(train.select("dataset", "time", "status"), ["dataset"])
    path = new_job_dir(spark, "baseline_km") + "/curves"
    model.save(path)
    return KaplanMeierModel.load(spark, path, ["dataset"]).curves.select(
        "dataset", "time", "n_risk", "n_event", "n_censor", "surv"
    )


BASELINE_KM_FIT_SQL = KM_SQL_TEMPLATE.format(
    rows="SELECT dataset AS \"group\", time, status FROM cohort_rows "
    "WHERE split = 'train' AND time >= 0 AND status IN (0, 1)"
).replace('"group"', "dataset")

# ---------------------------------------------------------------------------
# Horizons


def training_events(spark: SparkSession, folder: str) -> DataFrame:
    cohort = read_table(spark, folder, "cohort_rows")
    return cohort.where(
        (F.col("split") == "train") & (F.col("status") == 1) & F.col("time").isNotNull() & (F.col("time") > 0)
    )


def event_time_quantile_job(spark: SparkSession, folder: str, p: float = 0.5) -> DataFrame:
    """Linear-interpolated quantile of event times of each dataset's training rows."""
    return linear_quantile(training_events(spark, folder), ["dataset"], "time", p)


EVENT_TIME_QUANTILE_SQL = """
SELECT dataset, count(time) AS n_events, quantile_cont(time, 0.5) AS q
FROM cohort_rows WHERE split = 'train' AND status = 1 AND time > 0 GROUP BY dataset
"""


def event_time_quantile_approx_job(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """One-pass approximate event-time quantiles per dataset (rank error below n/accuracy)."""
    cohort = training_events(spark, folder).select("dataset", "time")
    icu = read_table(spark, folder, "icu_stays").where((F.col("status") == 1) & (F.col("time") > 0))
    rows = cohort.unionByName(icu.select(F.lit("d7").alias("dataset"), "time"))
    q = rows.groupBy("dataset").agg(F.percentile_approx("time", QUANTILE_PROBS, accuracy).alias("_q"))
    return q.select(
        "dataset",
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILE_PROBS]).alias("p"), F.col("_q").alias("q"))).alias("z"),
    ).select("dataset", F.col("z.p").alias("p"), F.col("z.q").alias("q"))


# ---------------------------------------------------------------------------
# Splits


def holdout_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 80/20 split per dataset of the collection and the ICU table."""
    cohort = read_table(spark, folder, "cohort_rows").select("row_id", "dataset")
    icu = read_table(spark, folder, "icu_stays").select("row_id", F.lit("d7").alias("dataset"))
    return holdout_split(cohort.unionByName(icu), ["dataset"], 0.8, HOLDOUT_SEED).select("row_id", "dataset", "part")


_U_HOLD = seeded_uniform_sql(HOLDOUT_SEED, "row_id")
HOLDOUT_SPLIT_SQL = f"""
WITH s AS (SELECT row_id, dataset FROM cohort_rows UNION ALL SELECT row_id, 'd7' FROM icu_stays)
SELECT row_id, dataset,
  CASE WHEN row_number() OVER (PARTITION BY dataset ORDER BY {_U_HOLD}, row_id) - 1
            < floor(count(*) OVER (PARTITION BY dataset) * 0.8) THEN 'train' ELSE 'test' END AS part
FROM s
"""


def kfold_assign_job(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Seeded three-fold assignment per dataset of the whole collection."""
    return kfold_assign(collection(spark, folder).select("row_id", "dataset"), ["dataset"], k, FOLD_SEED).select(
        "row_id", "fold"
    )


_U_FOLD = seeded_uniform_sql(FOLD_SEED, "row_id")
KFOLD_ASSIGN_SQL = f"""
WITH s AS (SELECT row_id, dataset FROM cohort_rows UNION ALL SELECT row_id, 'd7' FROM icu_stays
           UNION ALL SELECT row_id, 'd2' FROM expression_wide)
SELECT row_id, CAST((row_number() OVER (PARTITION BY dataset ORDER BY {_U_FOLD}, row_id) - 1) % 3 + 1 AS INTEGER) AS fold
FROM s
"""

# ---------------------------------------------------------------------------
# Tasks


def bind_task_job(spark: SparkSession, folder: str) -> DataFrame:
    """Survival task summary per dataset of the collection and for the ICU and wide tables."""
    out = []
    cohort = read_table(spark, folder, "cohort_rows")
    task = SurvivalTask.bind("cohort_rows", cohort)
    s = task.summary(["dataset"]).withColumnRenamed("dataset", "task")
    out.append(s.select("*", F.lit(len(task.features)).alias("n_features"), F.array(*[F.lit(f) for f in task.features]).alias("feature_names")))
    for name in ("icu_stays", "expression_wide"):
        t = SurvivalTask.bind(name, read_table(spark, folder, name))
        s = t.summary().select(F.lit(name).alias("task"), "*")
        out.append(s.select("*", F.lit(len(t.features)).alias("n_features"), F.array(*[F.lit(f) for f in t.features]).alias("feature_names")))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res.select("task", "n_rows", "n_time_null", "n_time_nonpos", "n_status_bad", "n_events", "n_features", "feature_names")


def _bind_task_sql(table: str, task_expr: str, group: str | None, features: list[str]) -> str:
    valid = "time IS NOT NULL AND NOT isnan(time) AND time > 0 AND status IN (0, 1)"
    feats = ", ".join(f"'{f}'" for f in features)
    return f"""SELECT {task_expr} AS task, count(*) AS n_rows,
  count(*) FILTER (WHERE time IS NULL OR isnan(time)) AS n_time_null,
  count(*) FILTER (WHERE time <= 0) AS n_time_nonpos,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN (0, 1)) AS n_status_bad,
  count(*) FILTER (WHERE {valid} AND status = 1) AS n_events,
  CAST({len(features)} AS INTEGER) AS n_features, [{feats}] AS feature_names
FROM {table}{f" GROUP BY {group}" if group else ""}"""


BIND_TASK_SQL = " UNION ALL ".join(
    [
        _bind_task_sql("cohort_rows", "dataset", "dataset", [f"v{i}" for i in range(1, 11)]),
        _bind_task_sql("icu_stays", "'icu_stays'", None, [f"V{i}" for i in range(1, 11)]),
        _bind_task_sql("expression_wide", "'expression_wide'", None, [f"V{i}" for i in range(1, 101)]),
    ]
)

# ---------------------------------------------------------------------------
# Metrics on the collection


def valid_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return valid_survival_rows(read_table(spark, folder, "cohort_rows"), min_time=0.0, strict=True)


def concordance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Harrell's C of feature v1 as a risk score, per dataset, over valid rows."""
    rows = valid_cohort(spark, folder).withColumnRenamed("dataset", "group")
    return concordance(rows, ["group"], risk="v1")


CONCORDANCE_SQL = """
WITH r AS (SELECT dataset AS "group", time, status, v1 AS risk FROM cohort_rows
           WHERE time > 0 AND status IN (0, 1) AND v1 IS NOT NULL AND NOT isnan(v1)),
p AS (SELECT i."group",
        count(*) AS comparable,
        count(*) FILTER (WHERE i.risk > j.risk) AS concordant,
        count(*) FILTER (WHERE i.risk = j.risk) AS tied
      FROM r i JOIN r j ON i."group" = j."group"
      WHERE i.status = 1 AND (i.time < j.time OR (i.time = j.time AND j.status = 0))
      GROUP BY i."group"),
g AS (SELECT DISTINCT "group" FROM r)
SELECT g."group", coalesce(comparable, 0) AS comparable, coalesce(concordant, 0) AS concordant,
       coalesce(tied, 0) AS tied,
       CASE WHEN coalesce(comparable, 0) > 0 THEN (concordant + 0.5 * tied) / comparable END AS cindex
FROM g LEFT JOIN p ON g."group" = p."group"
"""


# ---------------------------------------------------------------------------
# Submissions


@dataclass
class SubmissionInputs:
    uploads: DataFrame  # cleaned, on-time, deduplicated uploads on valid test rows
    late_counts: DataFrame  # team, n_late
    test_rows: DataFrame  # dataset, row_id, time, status of valid test rows
    horizons: DataFrame  # dataset, horizon


def team_name(col) -> F.Column:
    return F.lower(F.trim(col))


def submission_inputs(spark: SparkSession, folder: str, uploads: DataFrame | None = None) -> SubmissionInputs:
    raw = uploads if uploads is not None else read_table(spark, folder, "submissions")
    raw = raw.withColumn("team", team_name(F.col("submission")))
    late = F.col("submitted_at") >= F.to_timestamp(F.lit(UPLOAD_DEADLINE))
    late_counts = raw.groupBy("team").agg(F.count(F.when(late, 1)).alias("n_late"))
    cohort = read_table(spark, folder, "cohort_rows")
    valid = valid_survival_rows(cohort, min_time=0.0, strict=True)
    test_rows = valid.where(F.col("split") == "test").select("dataset", "row_id", "time", "status")
    horizons = linear_quantile(
        valid.where((F.col("split") == "train") & (F.col("status") == 1)), ["dataset"], "time", 0.5, "horizon"
    ).select("dataset", "horizon")
    kept = (
        raw.where(~late & F.col("surv").isNotNull() & (F.col("surv") >= 0) & (F.col("surv") <= 1))
        .select("team", "dataset", "row_id", "t", "surv")
        .distinct()
        .join(test_rows.select("dataset", "row_id"), on=["dataset", "row_id"], how="left_semi")
    )
    return SubmissionInputs(kept, late_counts, test_rows, horizons)


def score_uploads(inputs: SubmissionInputs) -> DataFrame:
    """Brier score per team and dataset at the dataset's median training event time."""
    up = inputs.uploads.join(inputs.horizons, on="dataset")
    covered = up.select("team", "dataset", "row_id").distinct()
    at_h = (
        up.where(F.col("t") <= F.col("horizon"))
        .groupBy("team", "dataset", "row_id")
        .agg(F.max_by("surv", "t").alias("S"))
    )
    scored = (
        covered.join(at_h, on=["team", "dataset", "row_id"], how="left")
        .withColumn("S", F.coalesce("S", F.lit(1.0)))
        .join(inputs.test_rows, on=["dataset", "row_id"])
        .join(inputs.horizons, on="dataset")
    )
    # G comes from all valid test rows of the dataset, not only the covered ones.
    res = brier_at_horizon(
        scored, ["team", "dataset"], horizon="horizon", surv="S",
        censoring_rows=inputs.test_rows, censoring_by=["dataset"],
    )
    return res.select("team", "dataset", "horizon", "n_rows", "brier")


def score_submissions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every team's uploads on every dataset and export one CSV per team."""
    inputs = submission_inputs(spark, folder)
    scores = score_uploads(inputs)
    out = new_job_dir(spark, "score_submissions")
    scores.write.mode("errorifexists").parquet(f"{out}/scores")
    inputs.late_counts.write.mode("errorifexists").parquet(f"{out}/late_uploads")
    written = spark.read.parquet(f"{out}/scores")
    write_delimited(written.repartition("team"), f"{out}/csv", COMMA, partition_by=["team"])
    return written


SCORE_SUBMISSIONS_SQL = """
WITH valid AS (SELECT * FROM cohort_rows WHERE time > 0 AND status IN (0, 1)),
test AS (SELECT dataset, row_id, time, status FROM valid WHERE split = 'test'),
hz AS (SELECT dataset, quantile_cont(time, 0.5) AS horizon FROM valid
       WHERE split = 'train' AND status = 1 GROUP BY dataset),
up AS (SELECT DISTINCT lower(trim(submission)) AS team, s.dataset, s.row_id, t, surv
       FROM submissions s SEMI JOIN test ON s.dataset = test.dataset AND s.row_id = test.row_id
       WHERE submitted_at < TIMESTAMPTZ '2021-01-21 00:00:00+00' AND surv IS NOT NULL AND surv BETWEEN 0 AND 1),
cov AS (SELECT DISTINCT team, dataset, row_id FROM up),
s_at AS (SELECT up.team, up.dataset, up.row_id, arg_max(surv, t) AS S FROM up JOIN hz USING (dataset)
         WHERE t <= horizon GROUP BY ALL),
cc AS (SELECT dataset, time, count(*) AS n, sum(1 - status) AS d FROM test GROUP BY ALL),
ck AS (SELECT dataset, time, d, sum(n) OVER (PARTITION BY dataset ORDER BY time DESC) AS r FROM cc),
g AS (SELECT dataset, time, greatest(0.001, CASE WHEN sum(CASE WHEN d = r THEN 1 ELSE 0 END) OVER w > 0 THEN 0.0
        ELSE exp(sum(CASE WHEN d < r THEN ln(1 - d / r) ELSE 0 END) OVER w) END) AS g
      FROM ck WINDOW w AS (PARTITION BY dataset ORDER BY time)),
gh AS (SELECT hz.dataset, coalesce((SELECT arg_max(g.g, g.time) FROM g WHERE g.dataset = hz.dataset AND g.time <= hz.horizon), 1.0) AS gh
       FROM hz),
rows AS (SELECT cov.team, cov.dataset, test.time, test.status, coalesce(s_at.S, 1.0) AS S, hz.horizon, g.g AS gt, gh.gh
         FROM cov JOIN test USING (dataset, row_id) JOIN hz USING (dataset) JOIN gh USING (dataset)
         LEFT JOIN s_at USING (team, dataset, row_id) LEFT JOIN g ON g.dataset = cov.dataset AND g.time = test.time)
SELECT team, dataset, any_value(horizon) AS horizon, count(*) AS n_rows,
       avg(CASE WHEN status = 1 AND time <= horizon THEN S * S / gt
                WHEN time > horizon THEN (1 - S) * (1 - S) / gh ELSE 0 END) AS brier
FROM rows GROUP BY team, dataset
"""


def brier_at_horizon_job(spark: SparkSession, folder: str) -> DataFrame:
    """Brier score of each team's curves per dataset at the median training event time;
    censoring weights from the team's covered rows."""
    inputs = submission_inputs(spark, folder)
    up = inputs.uploads.join(inputs.horizons, on="dataset")
    covered = up.select("team", "dataset", "row_id").distinct()
    at_h = up.where(F.col("t") <= F.col("horizon")).groupBy("team", "dataset", "row_id").agg(F.max_by("surv", "t").alias("S"))
    rows = (
        covered.join(at_h, on=["team", "dataset", "row_id"], how="left")
        .withColumn("S", F.coalesce("S", F.lit(1.0)))
        .join(inputs.test_rows, on=["dataset", "row_id"])
        .join(inputs.horizons, on="dataset")
        .withColumn("group", F.concat_ws("/", "team", "dataset"))
    )
    return brier_at_horizon(rows, ["group"], horizon="horizon", surv="S").select("group", "horizon", "n_rows", "brier")


def integrated_brier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Integrated Brier score of each team's curves per dataset over the covered rows' times."""
    inputs = submission_inputs(spark, folder)
    up = inputs.uploads.withColumn("group", F.concat_ws("/", "team", "dataset"))
    rows = (
        up.select("group", "team", "dataset", "row_id").distinct()
        .join(inputs.test_rows, on=["dataset", "row_id"])
        .select("group", "row_id", "time", "status")
    )
    curves = up.select("group", "row_id", "t", "surv")
    return integrated_brier(rows, curves, ["group"])


# ---------------------------------------------------------------------------
# Search space, collection scan and level guard

GRID_RESOLUTION = 5


def search_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every learner's tuning grid at resolution 5."""
    from riskframe.operators.tuning import search_grid

    return search_grid(read_table(spark, folder, "param_ranges"), GRID_RESOLUTION)


def collection_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split the stacked collection into one folder per dataset, without features empty in that dataset."""
    from riskframe.sources.collection import scan_collection, split_collection

    out = new_job_dir(spark, "collection")
    split_collection(read_table(spark, folder, "cohort_rows"), out)
    return scan_collection(spark, out, read_table(spark, folder, "cohort_rows").columns)


LEVEL_THRESHOLD = 400


def level_guard_job(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Levels per text column of the ICU table, whether it is dropped, and per fold the levels unseen elsewhere."""
    from riskframe.operators.encode import level_guard

    icu = read_table(spark, folder, "icu_stays").withColumn("dataset", F.lit("d7"))
    folds = kfold_assign(icu, ["dataset"], k, FOLD_SEED)
    return level_guard(folds, ["V2", "V7", "V10"], "fold", LEVEL_THRESHOLD)


LEVEL_GUARD_SQL = f"""
WITH f AS (SELECT *, CAST((row_number() OVER (ORDER BY {_U_FOLD}, row_id) - 1) % 3 + 1 AS INTEGER) AS fold FROM icu_stays),
l AS (SELECT 'V2' AS "column", V2 AS level, fold FROM f UNION ALL SELECT 'V7', V7, fold FROM f
      UNION ALL SELECT 'V10', V10, fold FROM f),
lv AS (SELECT "column", level, count(DISTINCT fold) AS nf, min(fold) AS f1 FROM l WHERE level IS NOT NULL GROUP BY ALL),
nl AS (SELECT "column", count(*) AS n_levels FROM lv GROUP BY ALL),
folds AS (SELECT DISTINCT fold FROM f)
SELECT nl."column", folds.fold, nl.n_levels, nl.n_levels > {LEVEL_THRESHOLD} AS dropped,
  (SELECT count(*) FROM lv WHERE lv."column" = nl."column" AND lv.nf = 1 AND lv.f1 = folds.fold) AS n_unseen
FROM nl, folds
"""
