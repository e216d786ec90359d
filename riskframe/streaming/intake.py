"""Challenge uploads taken in as they arrive.

Each batch writes its own partition of three tables: ``checked`` holds every
row under its verdict (late, invalid, unknown or valid), ``accepted`` each
valid row the first time it comes, ``counts`` the batch's rows per team and
dataset.  A batch looks only at partitions before its own and writes over what
a stopped attempt of it left, so no row is counted twice.  Copies of a row
share the day of their upload, so earlier rows are searched on those days only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.plans.survival import UPLOAD_DEADLINE, team_name, valid_cohort
from riskframe.session import new_job_dir
from riskframe.sources.tables import SUBMISSIONS, table_path

UPLOAD = ["team", "dataset", "row_id", "t", "surv", "submitted_at"]
_FIELDS = "team string, dataset string, row_id long, t double, surv double, submitted_at timestamp"
CHECKED = f"{_FIELDS}, batch long, verdict string"
ACCEPTED = f"{_FIELDS}, batch long, day date"
COUNTS = "team string, dataset string, n_late long, n_invalid long, n_unknown long, n_valid long, batch long"


@dataclass
class UploadIntake:
    """Uploads checked against ``tests`` (dataset, row_id: the rows to be forecast), with tables below ``folder``."""

    tests: DataFrame
    folder: str
    deadline: str = UPLOAD_DEADLINE

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.tests.sparkSession.read.schema(schema).option("basePath", f"{self.folder}/{name}").parquet(f"{self.folder}/{name}")

    def take(self, uploads: DataFrame, batch: int) -> None:
        """Check and store one batch; taking the same batch again changes nothing."""
        known = self.tests.select("dataset", "row_id").distinct().withColumn("_known", F.lit(True))
        late = F.col("submitted_at") >= F.to_timestamp(F.lit(self.deadline))
        verdict = (
            F.when(late, "late").when(F.col("surv").isNull() | ~F.col("surv").between(0, 1), "invalid")
            .when(F.col("_known").isNull(), "unknown").otherwise("valid")
        )
        rows = uploads.withColumn("team", team_name(F.col("submission"))).join(known, ["dataset", "row_id"], "left")
        checked = rows.select(*UPLOAD, verdict.alias("verdict"))
        checked.write.mode("overwrite").partitionBy("verdict").parquet(f"{self.folder}/checked/batch={batch}")
        checked = self._table("checked", CHECKED).where(F.col("batch") == batch)
        valid = checked.where("verdict = 'valid'").select(*UPLOAD).distinct().withColumn("day", F.to_date("submitted_at"))
        if batch:
            before = self._table("accepted", ACCEPTED).where(F.col("batch") < batch)
            valid = valid.join(before, [*UPLOAD, "day"], "left_anti")
        valid.write.mode("overwrite").partitionBy("day").parquet(f"{self.folder}/accepted/batch={batch}")
        counts = [F.count_if(F.col("verdict") == v).alias(f"n_{v}") for v in ("late", "invalid", "unknown", "valid")]
        checked.groupBy("team", "dataset").agg(*counts).write.mode("overwrite").parquet(f"{self.folder}/counts/batch={batch}")

    def run(self, uploads: DataFrame) -> None:
        """Take in all that has arrived since the last run on the same folder."""
        writer = uploads.writeStream.foreachBatch(self.take).option("checkpointLocation", f"{self.folder}/checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()

    def standing(self) -> DataFrame:
        """Per team and dataset: rows late, invalid, unknown, accepted and repeated, and test rows still open."""
        names = ["n_late", "n_invalid", "n_unknown", "n_valid"]
        taken = self._table("counts", COUNTS).groupBy("team", "dataset").agg(*[F.sum(n).alias(n) for n in names])
        rows = self._table("accepted", ACCEPTED).groupBy("team", "dataset", "row_id").agg(F.count(F.lit(1)).alias("n"))
        accepted = rows.groupBy("team", "dataset").agg(F.sum("n").alias("n_accepted"), F.count(F.lit(1)).alias("_covered"))
        wanted = self.tests.select("dataset", "row_id").distinct().groupBy("dataset").agg(F.count(F.lit(1)).alias("_wanted"))
        all_of = taken.join(accepted, ["team", "dataset"], "left").join(wanted, "dataset", "left").na.fill(0)
        return all_of.select(
            "team", "dataset", *names[:3], "n_accepted", (F.col("n_valid") - F.col("n_accepted")).alias("n_repeated"),
            (F.col("_wanted") - F.col("_covered")).alias("n_open"),
        )


def upload_intake_job(spark: SparkSession, folder: str) -> DataFrame:
    """Take in the challenge uploads as a stream and give each team's standing per dataset."""
    tests = valid_cohort(spark, folder).where("split = 'test'").select("dataset", "row_id")
    intake = UploadIntake(tests, new_job_dir(spark, "upload_intake"))
    # A stream takes a folder or a pattern; as a pattern, the table may also be a single file.
    path = table_path(folder, "submissions").removesuffix("parquet") + "[p]arquet"
    intake.run(spark.readStream.schema(SUBMISSIONS).parquet(path))
    return intake.standing()


UPLOAD_INTAKE_SQL = """
WITH v AS (SELECT DISTINCT dataset, row_id FROM cohort_rows WHERE split = 'test' AND time > 0 AND status IN (0, 1)),
u AS (SELECT lower(trim(submission)) AS team, s.dataset, s.row_id, t, surv, submitted_at,
        CASE WHEN submitted_at >= TIMESTAMPTZ '2021-01-21 00:00:00+00' THEN 'late'
             WHEN surv IS NULL OR NOT surv BETWEEN 0 AND 1 THEN 'invalid'
             WHEN v.row_id IS NULL THEN 'unknown' ELSE 'valid' END AS verdict
      FROM submissions s LEFT JOIN v ON v.dataset = s.dataset AND v.row_id = s.row_id),
a AS (SELECT team, dataset, count(*) AS n, count(DISTINCT row_id) AS covered
      FROM (SELECT DISTINCT * FROM u WHERE verdict = 'valid') GROUP BY ALL),
w AS (SELECT dataset, count(*) AS wanted FROM v GROUP BY dataset)
SELECT u.team, u.dataset, count(*) FILTER (WHERE verdict = 'late') AS n_late, count(*) FILTER (WHERE verdict = 'invalid') AS n_invalid,
       count(*) FILTER (WHERE verdict = 'unknown') AS n_unknown, coalesce(any_value(a.n), 0) AS n_accepted,
       count(*) FILTER (WHERE verdict = 'valid') - coalesce(any_value(a.n), 0) AS n_repeated,
       coalesce(any_value(wanted), 0) - coalesce(any_value(covered), 0) AS n_open
FROM u LEFT JOIN a USING (team, dataset) LEFT JOIN w USING (dataset) GROUP BY ALL
"""
