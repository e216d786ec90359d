"""Streaming intake of uploads: SQL over all rows, other batch sizes and a restart."""

from __future__ import annotations

import pytest

from riskframe.plans.survival import valid_cohort
from riskframe.sources.tables import SUBMISSIONS, read_table
from riskframe.streaming.intake import UPLOAD_INTAKE_SQL, UploadIntake, upload_intake_job

from conftest import duck, normalise


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_standing_equals_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = upload_intake_job(spark, folder)
    assert normalise(got.collect()) == normalise(duck(folder).execute(UPLOAD_INTAKE_SQL).fetchall())


def test_small_batches_and_a_restart_change_nothing(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    uploads = read_table(spark, folder, "submissions")
    arriving = str(tmp_path / "arriving")
    tests = valid_cohort(spark, folder).where("split = 'test'").select("dataset", "row_id")
    for part in (0, 1):  # The second half arrives after the first run has ended; copies fall into both.
        uploads.where(f"pmod(hash(surv, submission, row_id, rand(3)), 2) = {part}").repartition(2).write.mode("append").parquet(arriving)
        intake = UploadIntake(tests, str(tmp_path / "intake"))
        intake.run(spark.readStream.schema(SUBMISSIONS).option("maxFilesPerTrigger", 1).parquet(arriving))
    want = normalise(duck(folder).execute(UPLOAD_INTAKE_SQL).fetchall())
    assert normalise(intake.standing().collect()) == want
    last = spark.read.parquet(arriving).where("false")
    intake.take(last, 9)
    assert normalise(intake.standing().collect()) == want
