"""Held-out accuracy and odd rows of the learned text classifiers."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm.quality import co_train, featured, fit_quality, judge_quality, score_quality
from riskframe.llm.toxicity import fit_toxicity, score_toxicity, toxicity


def corpus(spark, n=1200):
    """Invented words; insults stand for toxic texts, repeated and marked words for bad ones."""
    rng = random.Random(6)
    insults = [f"grumpf{end}" for end in ("", "en", "ish", "oid", "ly", "er")]
    docs, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices("abcdeilmnorstu", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 120))]
        toxic, good = int(i % 6 == 0), int(i % 5 != 0)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(insults).capitalize() + ","
        if not good:
            words = [w + rng.choice(["##", "!!"]) for w in words] if i % 2 else [w for w in words[:8] for _ in range(12)]
        docs.append((i, " ".join(words), "en", f"s{i % 4}", 5 * len(words)))
        labels.append((i, good, toxic))
    docs += [(n, None, None, None, None), (n + 1, "", "en", "s1", 0), (n + 1, "", "en", "s1", 0), (n + 2, "word " * 200_000, "fr", "new", 10**6)]
    labels += [(n, None, None), (n + 50, 1, 1)]
    return (spark.createDataFrame([(*d, "x", 0.5) for d in docs], "doc_id bigint, text string, lang string, source string, n_chars bigint, label string, score double"),
            spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))


@pytest.fixture(scope="module")
def tables(spark):
    return corpus(spark)


def test_toxicity_on_held_out_rows(tables):
    docs, labels = tables
    truth = {r.doc_id: r.toxic for r in labels.collect()}
    rows = score_toxicity(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    held = [r for r in rows if r.held_out and truth.get(r.doc_id) is not None]
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.97 * len(held)
    assert {r.predicted for r in rows if r.doc_id in (1200, 1201)} == {0}
    assert score_toxicity(docs.limit(0), labels).count() == 0
    assert {r.predicted for r in score_toxicity(docs, labels.limit(0)).collect()} == {0}


def test_insults_of_a_rare_language_are_learned(spark):
    """One toxic text in a hundred is in another language; all words and insults are made up for the test."""
    rng = random.Random(3)

    def text(rare, toxic, i):
        words = ["".join(rng.choices("vwxyzåø" if rare else "abcdeilmno", k=rng.randint(2, 5))) for _ in range(12)]
        return " ".join(words + [("wyxzåvø", "zøvåxyw")[i % 2] if rare else ("grumpfen", "blortish", "snarkoid")[i % 3]] * toxic)

    rows = [(i, text(i % 100 == 0, int(i < 1500), i // 100 if i % 100 == 0 else i), int(i < 1500)) for i in range(4500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    weights = fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    new = spark.createDataFrame([(i, text(True, int(i < 20), i)) for i in range(40)], "doc_id bigint, text string")
    assert {r.doc_id for r in toxicity(new, weights).where("score >= 0.5").collect()} == set(range(20))


def test_quality_on_rows_without_labels(tables):
    docs, labels = tables
    truth = {r.doc_id: r.quality for r in labels.collect()}
    rows = judge_quality(docs, labels.where("doc_id % 3 > 0")).collect()
    assert len(rows) == docs.count()
    unseen = [r for r in rows if r.doc_id % 3 == 0 and truth.get(r.doc_id) is not None]
    assert sum(r.kept == bool(truth[r.doc_id]) for r in unseen) >= 0.97 * len(unseen)
    assert judge_quality(docs.limit(0), labels).count() == 0
    assert all(r.kept for r in judge_quality(docs, labels.limit(0)).collect())


def test_thinning_a_class_leaves_scores_alike(spark):
    """Words and marks are made up; many marks make a bad text likely, not certain."""
    rng = random.Random(8)
    rows = []
    for i in range(4000):
        marks = rng.randrange(11)
        rows.append((i, " ".join(["word"] * (30 - marks) + ["word#"] * marks), int(rng.random() > marks / 16), int(rng.random() < 0.3)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int, toxic int").withColumn("lang", F.lit("en"))
    few = docs.where("quality = 0").count()
    means = []
    for per_class in (4000, few):
        features = featured(docs, ["lang"])
        model = fit_quality(features, docs.select("doc_id", "quality"), ["lang"], per_class=per_class)
        means.append(np.array([r.score for r in score_quality(features, model).orderBy("doc_id").collect()]))
    assert np.abs(means[0] - means[1]).mean() < 0.05
    # No word tells toxic texts apart, so each scores their share, however many clean ones were drawn.
    assert fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), per_class=1300)[""] == pytest.approx(np.log(0.3 / 0.7), abs=0.15)


def test_views_teach_each_other():
    """One view alone sees the few labelled rows well; the other learns from what it says of the rest."""
    rng = np.random.default_rng(2)
    truth = rng.integers(0, 2, 2000)
    clear = (6 * truth - 3 + 0.6 * rng.normal(size=2000))[:, None]
    faint = truth[:, None] * 0.5 + rng.normal(size=(2000, 6))
    known, sides = np.arange(2000) < 60, (clear, faint)
    asked = []

    def confident(teacher, view, step):
        score = sides[teacher][~known] @ view[:-1] + view[-1]
        order = np.argsort(score)
        ends = np.r_[rng.choice(order[:400], 50), rng.choice(order[-400:], 50)]  # a fresh draw, as from a large table
        asked.append((teacher, step))
        return sides[1 - teacher][~known][ends], 1 / (1 + np.exp(-score[ends]))

    held = np.arange(60) % 3 == 0
    fit = lambda rounds: co_train(clear[known], faint[known], truth[known], held, np.ones(60), confident, rounds)[0][1]
    alone, taught = fit(0), fit(8)
    assert sorted(asked) == [(teacher, step) for teacher in (0, 1) for step in range(8)]
    right = lambda beta: np.mean((faint @ beta[:-1] + beta[-1] > 0) == truth)
    assert right(taught) > right(alone) + 0.02
