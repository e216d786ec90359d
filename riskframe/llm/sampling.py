"""Bounded, repeatable samples of labelled documents for fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.random import seeded_uniform


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, seed: str = "sample") -> DataFrame:
    """Rows of ``docs`` with a known 0/1 ``label``, at most about ``per_class`` of each class.

    The sample keeps each label with one probability per class, drawn from a
    hash of its id, so its size does not grow with the corpus.  The few ids are
    broadcast; no text is shuffled.  Columns ``label`` and ``weight`` are added to
    those of ``docs``.  The weight is the inverse of the class's probability, scaled
    to a mean of 1: weighted fits see the classes in their true proportion.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label in (0, 1) and doc_id is not null").distinct()
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    rates = {value: min(1.0, per_class / size) for value, size in sizes.items()}
    scale = sum(rates[value] * size for value, size in sizes.items()) / max(1, sum(sizes.values()))
    rate, weight = F.lit(0.0), F.lit(0.0)
    for value in sizes:
        rate = F.when(F.col("label") == value, rates[value]).otherwise(rate)
        weight = F.when(F.col("label") == value, scale / rates[value]).otherwise(weight)
    chosen = known.where(seeded_uniform(seed, "doc_id") < rate).withColumn("weight", weight)
    return docs.drop("label", "weight").join(F.broadcast(chosen), "doc_id")
