"""Tuning: grid search by cross-validation, nested cross-validation, archives and winners.

Boosted survival models are tuned without one fit per configuration: every
(fold, step length) pair is a cell of one boosting run, the run goes to the
largest step count of the grid, and the model state is kept at every step
count of the grid, so one pass scores the whole grid.  A row is held once, with
the names of the cells it trains.

Classifier tuning (class rebalancing inside nested cross-validation) fits
one MLlib model per cell; cells run as concurrent Spark jobs.

Archives are written per outer fold into a folder keyed by the job's inputs,
so a stopped run resumes from the outer folds already written.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.balance import oversample
from riskframe.operators.boosting import BoostSpec, fit_boosting
from riskframe.operators.classify import CreditEncoder, fit_classifier, predict_prob
from riskframe.operators.metrics import auc, concordance
from riskframe.operators.sampling import kfold_assign
from riskframe.operators.tuning import archive_mean, best_config, search_grid
from riskframe.plans.credit import credit_label_table
from riskframe.operators.features import SurvivalFeatures
from riskframe.plans.evaluate import Task, cohort_task, icu_task
from riskframe.session import new_job_dir, output_root, path_exists
from riskframe.sources.tables import read_table

OUTER_SEED = 20210314
INNER_SEED = 20210315
# Applicants can be filed twice under one ID; these never-NULL columns order such rows.
ROW_TIE = ["AMT_INCOME_TOTAL", "DAYS_BIRTH", "DAYS_EMPLOYED", "CNT_CHILDREN"]


def keyed_dir(spark: SparkSession, job: str, folder: str, *parts) -> str:
    """A folder fixed by the job, its settings and the files of ``folder``, so a rerun finds what an earlier run wrote."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    files = []
    while found.hasNext():
        f = found.next()
        files.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    key = hashlib.sha1("|".join([*sorted(files), *map(str, parts)]).encode()).hexdigest()[:16]
    return f"{output_root(spark)}/{job}/{key}"


def boost_grid(spark: SparkSession, folder: str, learner: str = "boost_cox", resolution: int = 5) -> list[dict]:
    """Configurations of a boosting learner: config_id, mstop, nu (a table of resolution^2 rows)."""
    ranges = read_table(spark, folder, "param_ranges").where(F.col("learner") == learner)
    grid = search_grid(ranges, resolution).where(F.col("param").isin("mstop", "nu"))
    wide = grid.groupBy("config_id").pivot("param", ["mstop", "nu"]).agg(F.first("value"))
    return [
        {"config_id": r["config_id"], "mstop": int(float(r["mstop"])), "nu": float(r["nu"])}
        for r in wide.orderBy("config_id").collect()
    ]


def grid_scores(design: DataFrame, test: DataFrame, features: list[str], grid: list[dict], family: str = "cox",
                prefix_cols: list[str] | None = None) -> DataFrame:
    """Concordance of every configuration on every prefix (fold) at once.

    ``design`` has an array ``prefix`` of the folds a row trains, ``test`` the
    fold it tests.  Cells are prefix x step length; the run keeps the state
    at each step count of the grid.  Output: prefix, mstop, nu, cindex.
    """
    spark = design.sparkSession
    nus = sorted({g["nu"] for g in grid})
    stops = sorted({g["mstop"] for g in grid})
    nu_idx = F.array(*[F.lit(i) for i in range(len(nus))])
    per_nu = F.transform("prefix", lambda f: F.transform(nu_idx, lambda i: F.concat_ws("#", f, i.cast("string"))))
    train = design.withColumn("cell", F.flatten(per_nu))
    cells = [r[0] for r in train.select(F.explode("cell")).distinct().collect()]
    rates = {c: nus[int(c.rsplit("#", 1)[1])] for c in cells}
    model = fit_boosting(train, features, BoostSpec(family=family), mstop=max(stops), nu=rates,
                         snapshot_steps=stops)
    tried = [(i, s) for i in range(len(nus)) for s in stops]
    fits = {p: [(f"{p}#{i}", s) for i, s in tried] for p in {c.rsplit("#", 1)[0] for c in cells}}
    scored = model.risk_of_fits(test, "prefix", fits).select("prefix", "time", "status", F.posexplode("risks").alias("tried", "risk"))
    out = new_job_dir(spark, "grid_scores")
    scored.write.parquet(out)
    c = concordance(spark.read.schema(scored.schema).parquet(out), ["prefix", "tried"], risk="risk")
    settings = spark.createDataFrame([(k, s, nus[i]) for k, (i, s) in enumerate(tried)], "tried int, mstop int, nu double")
    return c.join(F.broadcast(settings), "tried").select("prefix", "mstop", "nu", "cindex")


def cross_scores(task: Task, rows: DataFrame, grid: list[dict], k: int, seed: int, family: str = "cox") -> DataFrame:
    """Mean concordance of every configuration over k folds of ``rows``: mstop, nu, score."""
    folded = kfold_assign(rows, ["task"], k, seed)
    others = F.filter(F.sequence(F.lit(1), F.lit(k)), lambda f: f != F.col("fold"))
    feats = SurvivalFeatures(task.numeric, task.factors, keep=["prefix", "time", "status"]).fit(rows)
    train = feats.transform(folded.withColumn("prefix", F.transform(others, lambda f: f.cast("string"))))
    test = feats.transform(folded.withColumn("prefix", F.col("fold").cast("string")))
    return grid_scores(train, test, feats.feature_names, grid, family).groupBy("mstop", "nu").agg(F.avg("cindex").alias("score"))


def refit(task: Task, train: DataFrame, mstop: int, nu: float, family: str = "cox"):
    """Boosting of one configuration on all of ``train``: the encoder and the model, whose cell is ``all``."""
    feats = SurvivalFeatures(task.numeric, task.factors, keep=["cell", "time", "status"]).fit(train)
    design = feats.transform(train.withColumn("cell", F.lit("all")))
    return feats, fit_boosting(design, feats.feature_names, BoostSpec(family=family), mstop=mstop, nu=nu)


def d1_task(spark: SparkSession, folder: str) -> Task:
    task = cohort_task(spark, folder)
    return Task(task.rows.where(F.col("task") == "d1"), task.numeric, task.factors)


def nested_boost_tuning(spark: SparkSession, folder: str, task: Task, out: str, k_outer: int = 3, k_inner: int = 3,
                        resolution: int = 5) -> DataFrame:
    """Archive of nested tuning of Cox boosting: outer_fold, mstop, nu, inner_score, selected, outer_score.

    Outer folds run side by side on their own training rows, and each is written
    to ``out`` as it ends.  Folds already there are read back, not refitted.
    """
    grid = boost_grid(spark, folder, "boost_cox", resolution)
    rows = kfold_assign(task.rows, ["task"], k_outer, OUTER_SEED).withColumnRenamed("fold", "outer").persist()

    def tune(fold: int) -> None:
        train, test = rows.where(F.col("outer") != fold).drop("outer"), rows.where(F.col("outer") == fold)
        scores = cross_scores(task, train, grid, k_inner, INNER_SEED).collect()
        best = min((r for r in scores if r["score"] is not None), key=lambda r: (-r["score"], r["mstop"], r["nu"]))
        feats, model = refit(task, train, best["mstop"], best["nu"])
        held_out = model.risk(feats.transform(test.withColumn("cell", F.lit("all"))))
        outer = concordance(held_out, ["cell"], risk="risk").first()["cindex"]
        archive = [(int(r["mstop"]), float(r["nu"]), r["score"], r == best, outer if r == best else None) for r in scores]
        table = spark.createDataFrame(archive, "mstop int, nu double, inner_score double, selected boolean, outer_score double")
        table.coalesce(1).write.mode("overwrite").parquet(f"{out}/outer_fold={fold}")

    todo = [o for o in range(1, k_outer + 1) if not path_exists(spark, f"{out}/outer_fold={o}/_SUCCESS")]
    with ThreadPoolExecutor(max_workers=k_outer) as pool:
        list(pool.map(tune, todo))
    rows.unpersist()
    archive = spark.read.parquet(out)
    return archive.select(F.col("outer_fold").cast("int"), "mstop", "nu", "inner_score", "selected", "outer_score")


def nested_tune_boosting_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nested tuning of the step count and step length of Cox boosting on dataset d1, resumable per outer fold."""
    out = keyed_dir(spark, "nested_tune_boosting", folder, "d1", OUTER_SEED, INNER_SEED, 3, 3, 5)
    return nested_boost_tuning(spark, folder, d1_task(spark, folder), out)


def best_config_job(spark: SparkSession, folder: str) -> DataFrame:
    """Winning configuration per outer fold of the nested Cox boosting archive (concordance is maximised)."""
    archive = nested_tune_boosting_job(spark, folder)
    grid = spark.createDataFrame(boost_grid(spark, folder, "boost_cox", 5)).select(
        F.col("config_id").cast("int"), F.col("mstop").cast("int"), "nu"
    )
    keyed = archive.join(grid, on=["mstop", "nu"]).select("outer_fold", "config_id", F.col("inner_score").alias("score"))
    return best_config(keyed, maximise=True)


def nested_cv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nested cross-validation of Cox boosting on the intensive-care stays (d7): per outer fold the inner
    winner's config_id and inner score, and its concordance on the outer test fold after refitting."""
    out = keyed_dir(spark, "nested_cv", folder, "d7", OUTER_SEED, INNER_SEED, 3, 3, 5)
    archive = nested_boost_tuning(spark, folder, icu_task(spark, folder), out)
    grid = spark.createDataFrame(boost_grid(spark, folder, "boost_cox", 5)).select(
        F.col("config_id").cast("int"), F.col("mstop").cast("int"), "nu"
    )
    return archive.where("selected").join(grid, on=["mstop", "nu"]).select(
        "outer_fold", "config_id", "inner_score", "outer_score"
    )


def grid_tune_job(spark: SparkSession, folder: str, k: int = 3, resolution: int = 5) -> DataFrame:
    """Three-fold grid search of Cox boosting on d1; the winner is refitted on all rows and stored."""
    task = d1_task(spark, folder)
    grid = boost_grid(spark, folder, "boost_cox", resolution)
    scores = cross_scores(task, task.rows, grid, k, OUTER_SEED)
    ids = spark.createDataFrame(grid).select(F.col("config_id").cast("int"), F.col("mstop").cast("int"), "nu")
    # One row per configuration; the scores behind it are worked out once.
    archive = ids.join(scores, on=["mstop", "nu"], how="left")
    archive = spark.createDataFrame(archive.collect(), archive.schema)
    win = best_config(archive.withColumn("_one", F.lit(1)), maximise=True, fold="_one").first()
    out = keyed_dir(spark, "grid_tune", folder, "d1", OUTER_SEED, k, resolution)
    result = archive.select("config_id", "score", (F.col("config_id") == F.lit(win["config_id"])).alias("selected"))
    result.write.mode("overwrite").parquet(f"{out}/archive")
    chosen = next(g for g in grid if g["config_id"] == win["config_id"])
    _, model = refit(task, task.rows, chosen["mstop"], chosen["nu"])
    model.coefficients(spark).write.mode("overwrite").parquet(f"{out}/model")
    return spark.read.parquet(f"{out}/archive").select("config_id", "score", "selected")


# ---------------------------------------------------------------------------
# Classifier tuning with class rebalancing


def rebalance_archive(spark: SparkSession, folder: str, learner: str = "logistic", k_outer: int = 3,
                      k_inner: int = 3, resolution: int = 5, threads: int = 4) -> DataFrame:
    """Nested CV of oversampling ratio x classifier on the credit table: outer_fold, ratio, score (mean inner AUC)."""
    ranges = read_table(spark, folder, "param_ranges").where(F.col("learner") == "oversample")
    ratios = sorted({float(r["value"]) for r in search_grid(ranges, resolution).collect()})
    labelled = credit_label_table(spark, folder).withColumn("_g", F.lit("all"))
    out = new_job_dir(spark, "rebalance_folds")

    def written(df: DataFrame, name: str) -> DataFrame:
        """Every fit reads its rows many times, so they are written once."""
        df.write.parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    rows = written(kfold_assign(labelled, ["_g"], k_outer, OUTER_SEED, key="ID", tie=ROW_TIE).withColumnRenamed("fold", "outer"), "outer")
    cells = []
    for o in range(1, k_outer + 1):
        part = rows.where(F.col("outer") != o).withColumn("_g", F.lit(str(o)))
        inner = kfold_assign(part, ["_g"], k_inner, INNER_SEED, key="ID", tie=ROW_TIE).withColumnRenamed("fold", "inner")
        inner = written(inner, f"inner_{o}")
        for i in range(1, k_inner + 1):
            cells.append((o, i, inner))

    def run(cell):
        o, i, inner = cell
        train = inner.where(F.col("inner") != i).drop("_g", "outer", "inner")
        test = inner.where(F.col("inner") == i).drop("_g", "outer", "inner")
        enc = CreditEncoder("onehot").fit(train)
        train, test = written(enc.transform(train), f"train_{o}_{i}"), written(enc.transform(test), f"test_{o}_{i}")
        scores = []
        for ratio in ratios:
            # Only training rows are rebalanced; the scored fold keeps its own class shares.
            balanced = oversample(train, "y", ratio, OUTER_SEED, key="ID", tie=ROW_TIE)
            model = fit_classifier(learner, balanced, enc.features, seed=OUTER_SEED)
            scored = predict_prob(model, test, ["ID", "y"])
            a = auc(scored.withColumn("_c", F.lit(1)), ["_c"], label="y", score="prob").first()["auc"]
            scores.append((o, i, ratio, a))
        return scores

    with ThreadPoolExecutor(max_workers=threads) as pool:
        results = [r for part in pool.map(run, cells) for r in part]
    table = spark.createDataFrame(results, "outer_fold int, inner_fold int, ratio double, auc double")
    return table.groupBy("outer_fold", "ratio").agg(F.avg("auc").alias("score"))


def archive_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean inner AUC per oversampling ratio across the outer folds of a nested tuning of logistic regression."""
    out = keyed_dir(spark, "rebalance_archive", folder, "logistic", OUTER_SEED, INNER_SEED)
    if not path_exists(spark, f"{out}/_SUCCESS"):
        rebalance_archive(spark, folder).write.mode("overwrite").parquet(out)
    archive = spark.read.parquet(out)
    return archive_mean(archive, ["ratio"], maximise=True)
