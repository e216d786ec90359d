"""Reloaded models predict what the fitted ones did, and entries beat the feature-free curves."""

import datetime
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators.boosting import BoostSpec
from riskframe.operators.model_store import SurvivalModel
from riskframe.plans.evaluate import challenge_entry_job
from riskframe.plans.survival import KaplanMeierModel, score_uploads, submission_inputs

SPECS = {
    "cox": BoostSpec(mstop=5), "trees": BoostSpec(learner="btree", mstop=5), "weibull": BoostSpec("weibull", mstop=5),
    "lognormal": BoostSpec("lognormal", mstop=5), "concordance": BoostSpec("concordance", mstop=5), "likelihood": None,
}


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(12)
    x = rng.normal(size=200)
    time = np.ceil(np.exp(3 - x) * rng.exponential(size=200))
    data = [(i, ("one", "1")[i % 2], float(v) if i % 9 else None, "abc"[i % 3] if i % 7 else None, float(t), int(i % 4 > 0)) for i, (v, t) in enumerate(zip(x, time))]
    return spark.createDataFrame(data, "row_id bigint, dataset string, x double, kind string, time double, status int")


@pytest.mark.parametrize("name", SPECS)
def test_reloaded_model_predicts_the_same(spark, rows, name):
    fitted = SurvivalModel.fit(rows, ["x"], ["kind"], "dataset", SPECS[name])
    path = tempfile.mkdtemp(prefix="model-") + "/saved"
    fitted.save(spark, path)
    loaded = SurvivalModel.load(spark, path)
    new = rows.drop("time", "status").replace("a", "never seen", "kind")

    def predictions(model):
        out = {r.row_id: r.risk for r in model.risk(new, "dataset", ["row_id"]).collect()}
        if name != "concordance":
            out |= {(r.row_id, r.t): r.surv for r in model.survival(new, "dataset", ["row_id"], [5.0, 40.0]).collect()}
        return out

    a, b = predictions(fitted), predictions(loaded)
    assert a == pytest.approx(b, abs=1e-12) and len(set(a.values())) > 10
    assert len(a) == 200 * (1 if name == "concordance" else 3) and None not in a.values()


def test_entry_beats_the_baseline(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    cohort = spark.read.parquet(f"{folder}/cohort_rows.parquet")
    entry = challenge_entry_job(spark, folder).cache()
    per_row = entry.groupBy("row_id").agg(F.collect_list(F.struct("t", "surv")).alias("curve")).collect()
    assert len(per_row) == cohort.where("split = 'test'").count()
    for r in per_row:
        curve = [p.surv for p in sorted(r.curve)]
        assert len(curve) == 5 and all(0 <= s <= 1 for s in curve) and curve == sorted(curve, reverse=True)
    baseline = KaplanMeierModel.fit(cohort.where("split = 'train' and time > 0"), ["dataset"]).predict_at(entry.select("dataset", "t").distinct())
    uploads = entry.withColumn("submission", F.lit("model")).unionByName(
        entry.drop("surv").join(baseline, ["dataset", "t"]).withColumn("submission", F.lit("baseline"))
    ).withColumn("submitted_at", F.lit(datetime.datetime(2021, 1, 10)))
    scores = score_uploads(submission_inputs(spark, folder, uploads))
    mean = {r.team: r.score for r in scores.groupBy("team").agg((F.sum(F.col("brier") * F.col("n_rows")) / F.sum("n_rows")).alias("score")).collect()}
    assert mean["model"] < mean["baseline"]
