"""A quality classifier by co-training: one view of a page's text, one of its metadata.

Each view is a logistic regression.  In every round each view names the
documents it is most confident of, among all that have no label, and the other
view learns from them.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import log1p, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.random import seeded_uniform
from riskframe.llm.linear import fit_logistic, predict, sigmoid
from riskframe.llm.sampling import labelled_sample
from riskframe.llm.store import stored, table

MARKS = "!?#*$%&|<>{}=_/\\@~^+"
#: Hash slots for the levels of the metadata's text columns, and for words.
SLOTS, WORD_SLOTS = 64, 128


def text_view(text: str | None) -> list[float]:
    """Shape and words of a whole text, as shares that do not grow with it.

    Lengths, repetition, capitals, digits and marks; then the words, hashed.
    """
    text = text or ""
    words, lines = text.split(), text.split("\n")
    n, chars = max(1, len(words)), max(1, len(text))
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    marks = [text.count(c) / n for c in MARKS]
    used = [0] * WORD_SLOTS
    for word, times in Counter(words).items():
        used[zlib.crc32(word.lower().encode("utf-8", "replace")) % WORD_SLOTS] += times
    return [
        log1p(len(words)), sum(map(len, words)) / n / 10, len(set(words)) / n**0.8, repeats / n,
        sum(map(str.isupper, words)) / n, sum(text.count(c) for c in "0123456789") / chars,
        len(set(lines)) / len(lines), log1p(chars / len(lines)), sum(text.count(c) for c in ".,;:") / n,
        *(min(1.0, m) for m in marks), min(1.0, sum(marks)), *(sqrt(times / n) for times in used),
    ]


def metadata_view(columns: list[pd.Series]) -> np.ndarray:
    """One hashed indicator per level of a text column; magnitude and missingness of a number."""
    out = []
    for series in columns:
        if pd.api.types.is_numeric_dtype(series):
            value = series.to_numpy(float, na_value=np.nan)
            size = np.log1p(np.abs(np.nan_to_num(value, posinf=0, neginf=0)))
            out += [np.isnan(value)[:, None].astype(float), size[:, None] / 10, size[:, None] ** 2 / 100]
        else:
            hashed = np.zeros((len(series), SLOTS))
            slots = [zlib.crc32(f"{series.name}={v}".encode("utf-8", "replace")) % SLOTS for v in series]
            hashed[np.arange(len(series)), slots] = 1
            out.append(hashed)
    return np.hstack(out)


@dataclass
class CoTrained:
    """Both views' coefficients, and those that weigh their log odds against each other."""

    metadata: list[str]
    views: tuple[np.ndarray, np.ndarray]
    combined: np.ndarray

    def log_odds(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        return predict(_opinions(self.views, text, page), self.combined)


def _opinions(views: tuple[np.ndarray, np.ndarray], text: np.ndarray, page: np.ndarray) -> np.ndarray:
    return np.clip(np.stack([predict(text, views[0]), predict(page, views[1])], axis=1), -8, 8)


def co_train(text: np.ndarray, page: np.ndarray, label: np.ndarray, held: np.ndarray, weight: np.ndarray,
             confident: Callable[[int, np.ndarray, int], tuple[np.ndarray, np.ndarray]], rounds: int = 3):
    """Coefficients of both views and of their combination.

    ``confident(teacher, coefficients, round)`` gives documents without a label
    of which that view is most confident: the other view's features of them, and
    the teacher's chances, which become their labels.  They count by half, and
    by how much better than the mere share of good documents the teacher
    predicts the rows marked ``held``, so a view that knows nothing teaches
    nothing.  On the same rows a logistic regression calibrates the two views
    and weighs them.  Labelled rows count by ``weight``, whose mean is 1.
    """
    sides, known = (text, page), ~held
    lessons = [[(side[known], label[known].astype(float), weight[known])] for side in sides]
    fit = lambda i: fit_logistic(*(np.concatenate(part) for part in zip(*lessons[i])))
    views = [fit(0), fit(1)]
    for step in range(rounds):
        found = [confident(i, views[i], step) for i in (0, 1)]
        for i, (features, chance) in enumerate(found):
            trust = _skill(sigmoid(predict(sides[i][held], views[i])), label[held], weight[held])
            lessons[1 - i].append((features, chance, np.full(len(chance), 0.5 * trust)))
        views = [fit(0), fit(1)]
    combined = fit_logistic(_opinions(tuple(views), text[held], page[held]), label[held].astype(float), weight[held], ridge=0.1)
    return tuple(views), combined


def _skill(chance: np.ndarray, label: np.ndarray, weight: np.ndarray) -> float:
    """Share of the uncertainty about the labels that the chances remove, from 0 to 1."""
    loss = lambda p: -np.average(np.log(np.clip(np.where(label == 1, p, 1 - p), 1e-9, 1)), weights=weight)
    return float(np.clip(1 - loss(chance) / max(1e-9, loss(np.average(label, weights=weight))), 0, 1))


def featured(docs: DataFrame, metadata: list[str]) -> DataFrame:
    """``doc_id``, the text view of every document and its ``metadata``, written once for all passes over them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=[np.array(text_view(t), np.float32) for t in batch["text"]])

    kept = docs.select("doc_id", "text", *metadata)
    schema = ", ".join(f"`{f.name}` {'array<float>' if f.name == 'text' else f.dataType.simpleString()}" for f in kept.schema)
    return stored(kept.mapInPandas(run, schema), "features")


def _views(batch: pd.DataFrame, metadata: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.stack(batch["text"]).astype(float), metadata_view([batch[c] for c in metadata])


def fit_quality(features: DataFrame, labels: DataFrame, metadata: list[str], per_class: int = 6000, share: float = 0.05, lessons: int = 1500) -> CoTrained:
    """Co-train on ``featured`` documents, of which at most about ``per_class`` labelled ones of each class.

    In each round a view's most confident documents are the ``share`` at the
    two ends of its scores over all others, taken in the classes' proportion;
    a fresh draw of up to ``lessons`` of them is learned from.  Without good or
    without bad labels the model accepts every document.
    """
    known = labelled_sample(features, labels, "quality", per_class)
    rows = known.toPandas().sort_values(["doc_id", "label"], kind="stable")
    label, weight = rows["label"].to_numpy(int), rows["weight"].to_numpy(float)
    held = np.array([zlib.crc32(f"held:{i}".encode()) % 3 == 0 for i in rows["doc_id"]], dtype=bool)
    if any(not ((label == value) & side).any() for value in (0, 1) for side in (held, ~held)):
        widths = len(text_view("")), metadata_view([pd.Series([], name=c, dtype=_numpy_kind(features, c)) for c in metadata]).shape[1]
        return CoTrained(metadata, (np.zeros(widths[0] + 1), np.zeros(widths[1] + 1)), np.array([0.0, 0.0, 10.0]))
    good = float(np.average(label[~held], weights=weight[~held]))
    sampled = features.sparkSession.createDataFrame([(int(i),) for i in set(rows["doc_id"])], "doc_id bigint")
    others = features.join(F.broadcast(sampled), "doc_id", "left_anti").select(*features.columns)

    def confident(teacher: int, view: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        def chances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    yield batch.assign(chance=sigmoid(predict(_views(batch, metadata)[teacher], view)))

        scored = others.mapInPandas(chances, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others.schema) + ", chance double")
        ends = scored.agg(F.percentile_approx("chance", [share * (1 - good), 1 - share * good])).first()[0]
        if ends is None:
            return (rows_of_none[1 - teacher], np.empty(0))
        sure = scored.where((F.col("chance") <= ends[0]) | (F.col("chance") >= ends[1]))
        drawn = sure.orderBy(seeded_uniform(f"lessons {teacher} {step}", "doc_id"), "doc_id").limit(lessons).toPandas()
        return _views(drawn, metadata)[1 - teacher], drawn["chance"].to_numpy(float)

    text, page = _views(rows, metadata)
    rows_of_none = text[:0], page[:0]
    views, combined = co_train(text, page, label, held, weight, confident)
    return CoTrained(metadata, views, combined)


def _numpy_kind(docs: DataFrame, column: str) -> str:
    return "object" if docs.schema[column].dataType.simpleString() == "string" else "float"


def score_quality(features: DataFrame, model: CoTrained) -> DataFrame:
    """``doc_id``, ``score`` (chance of good quality) and ``kept`` (at least one half) of every ``featured`` document."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                chance = sigmoid(model.log_odds(*_views(batch, model.metadata)))
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": chance, "kept": chance >= 0.5})

    return features.mapInPandas(score, "doc_id bigint, score double, kept boolean")


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labelled documents, then score all; the metadata are source, language and stated length.

    Nulls in any column are a level of their own.  Repeated rows are scored
    alike, and an empty table gives an empty result.
    """
    metadata = ["source", "lang", "n_chars"]
    features = featured(docs, metadata)
    return score_quality(features, fit_quality(features, labels, metadata))


def judge_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents."""
    return judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
