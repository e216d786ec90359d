"""Toxicity scores by weak supervision: voters, a generative label model and a linear classifier."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.linear import fit_logistic, sigmoid
from riskframe.llm.sampling import labelled_sample
from riskframe.llm.store import stored, table

WORDS = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)
#: Toxic documents that must hold a pattern, whatever the size of the sample.
FEWEST = 3


def patterns(text: str | None) -> set[str]:
    """What a voter can look for: whole words (``=word``) and word beginnings (``word-``), in lower case."""
    words = set(WORDS.findall((text or "").lower()))
    return {f"={w}" for w in words} | {f"{w[:n]}-" for w in words for n in STEMS if len(w) > n}


@dataclass
class LabelModel:
    """How often each voter fires on either class, and how much of its vote is its own."""

    prior: float
    fires: np.ndarray
    share: np.ndarray

    def posterior(self, votes: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Chance of toxicity; a silent voter abstains, and ``known`` is the log odds of the given label."""
        clean, toxic = self.fires
        return sigmoid(np.log(self.prior / (1 - self.prior)) + known + votes @ (np.log(toxic / clean) * self.share))


def fit_label_model(votes: np.ndarray, label: np.ndarray, trust: float = 0.95, steps: int = 30, weight: np.ndarray | None = None) -> tuple[LabelModel, np.ndarray]:
    """Estimate voters' accuracies and correlations by expectation and maximisation; also the posterior labels.

    The given 0/1 ``label`` is one more voter, right at the rate ``trust``, so
    that the classes keep their meaning.  The last column of ``votes`` should
    fire where no other does: silence of all speaks for a clean text.  Votes
    that still agree within a class say the same thing twice, so a voter's
    share is one over the sum of its correlations within the classes.  Rows count
    by ``weight``, whose mean is 1.
    """
    weight = np.ones(len(label)) if weight is None else weight
    known = np.where(label == 1, 1, -1) * np.log(trust / (1 - trust))
    belief = sigmoid(known)
    for _ in range(steps):
        weights = np.stack([1 - belief, belief]) * weight
        fires = np.clip((weights @ votes + 0.05) / (weights.sum(axis=1, keepdims=True) + 1), 1e-4, 1 - 1e-4)
        around = votes - np.where(belief[:, None] > 0.5, fires[1], fires[0])
        spread = np.sqrt(weight @ around**2 / weight.sum()) + 1e-9
        correlation = (around.T * weight @ around) / weight.sum() / np.outer(spread, spread)
        share = 1 / np.maximum(1, np.where(correlation > 0.1, correlation, 0).sum(axis=0))
        model = LabelModel(float(np.clip(np.average(belief, weights=weight), 0.01, 0.99)), fires, share)
        new = model.posterior(votes, known)
        done = np.abs(new - belief).max() < 1e-4
        belief = new
        if done:
            break
    return model, belief


def mine_voters(sample: DataFrame, most: int, sure: float = 2.0, each: int = 8) -> list[str]:
    """Patterns that are far more common in toxic than in clean documents of the sample.

    A pattern needs no share of all toxic documents, or insults of a rare
    language would be lost; it needs odds that are doubled even at the lower
    confidence bound, ``sure`` standard errors down.  Of these, every toxic
    document names its ``each`` clearest (one word and its beginnings are up to
    four).  All first choices go before all second ones, up to ``most``, so no
    language crowds out another.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                (toxic if label else clean).update(patterns(text))
        yield pd.DataFrame([(p, toxic[p], clean[p]) for p in toxic.keys() | clean.keys()], columns=["pattern", "toxic", "clean"])

    sizes = sample.agg(F.coalesce(F.sum("label"), F.lit(0)).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")).first()
    counts = sample.select("text", "label").mapInPandas(count, "pattern string, toxic bigint, clean bigint")
    total = counts.groupBy("pattern").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") >= FEWEST)
    odds = (F.col("toxic") + 0.5) / (sizes["toxic"] + 1) / ((F.col("clean") + 0.5) / (sizes["clean"] + 1))
    # Wilson's lower bound of the share of toxic documents among those with the pattern.
    n, z2 = F.col("toxic") + F.col("clean"), sure * sure
    low = (F.col("toxic") + z2 / 2 - sure * F.sqrt(F.col("toxic") * F.col("clean") / n + z2 / 4)) / (n + z2)
    clear = total.where((odds > 8) & (low * (sizes["clean"] + 1) > 2 * (1 - low) * (sizes["toxic"] + 1)))
    gain = {r["pattern"]: r["gain"] for r in clear.select("pattern", (F.col("toxic") * F.log(odds)).alias("gain")).collect()}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[str, int] = {}
        for batch in batches:
            for text in batch["text"]:
                for i, p in enumerate(sorted(patterns(text) & gain.keys(), key=lambda p: (-gain[p], p))):
                    best[p] = min(i, best.get(p, i))
        yield pd.DataFrame(list(best.items()), columns=["pattern", "place"])

    places = sample.where("label = 1").select("text").mapInPandas(place, "pattern string, place int").groupBy("pattern").agg(F.min("place").alias("place"))
    found = places.where(F.col("place") < each).collect()
    return [r["pattern"] for r in sorted(found, key=lambda r: (r["place"], -gain[r["pattern"]], r["pattern"]))][:most]


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 4000, most_voters: int = 600) -> dict[str, float]:
    """Weights of a linear classifier over patterns; the intercept has the key ``""``.

    Lexicon voters (whole words) and pattern voters (word beginnings) are mined
    from a labelled sample of at most about ``per_class`` documents of each
    class.  The label model turns their votes into posterior labels, and the
    classifier learns from those.  Without toxic or without clean labels, every
    score is the share of toxic labels (0 when there are none).
    """
    sample = stored(labelled_sample(docs.select("doc_id", "text"), labels, "toxic", per_class).select("text", "label", "weight"), "toxicity")
    voters = mine_voters(sample, most_voters)
    place = {p: i for i, p in enumerate(voters)}

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted(place[p] for p in patterns(t) & place.keys()) for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "weight": batch["weight"], "votes": found})

    rows = sample.mapInPandas(vote, "label int, weight double, votes array<int>").toPandas()
    known, weight = rows["label"].to_numpy(float), rows["weight"].to_numpy(float)
    if not voters or known.min() == known.max():
        share = float(np.clip(np.average(known, weights=weight) if len(known) else 0.0, 1e-6, 1 - 1e-6))
        return {"": float(np.log(share / (1 - share)))}
    votes = np.zeros((len(rows), len(voters)))
    for i, found in enumerate(rows["votes"]):
        votes[i, np.asarray(found, dtype=int)] = 1
    silence = votes.sum(axis=1, keepdims=True) == 0
    _, posterior = fit_label_model(np.hstack([votes, silence]), known, weight=weight)
    beta = fit_logistic(votes, posterior, weight, ridge=0.05)
    return dict(zip([*voters, ""], map(float, beta)))


def toxicity(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; null and empty texts get the intercept's score."""
    words = {p[1:]: w for p, w in weights.items() if p.startswith("=")}
    stems = {n: {p[:-1]: w for p, w in weights.items() if p.endswith("-") and len(p) == n + 1} for n in STEMS}

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            odds = []
            for text in batch["text"]:
                seen = set(WORDS.findall((text or "").lower()))
                total = weights[""] + sum(words[w] for w in seen & words.keys())
                for n, known in stems.items():
                    total += sum(known[s] for s in {w[:n] for w in seen if len(w) > n} & known.keys())
                odds.append(total)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": sigmoid(np.array(odds, dtype=float))})

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInPandas(score, "doc_id bigint, score double")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents, learning only from labels outside the held-out fifth of ids.

    ``held_out`` marks the ids whose CRC-32 (as text) is divisible by five.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    weights = fit_toxicity(docs, labels.where(~held_out))
    return toxicity(docs, weights).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))
