"""A corpus from raw documents to packed token sequences, in stages that can be run one by one.

Each stage takes ``(spark, docs, folder)`` and returns the rows it keeps, with
the columns of ``documents``; the last returns the packed pieces.  ``folder``
holds the side tables ``labels`` and ``benchmark``.  Each row is judged by
itself, also where several share a ``doc_id`` or have none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.decontamination import find_leaks
from riskframe.llm.packing import pack_documents
from riskframe.llm.quality import judge_quality
from riskframe.llm.rules import quality_rules
from riskframe.llm.simhash import near_duplicates
from riskframe.llm.store import stored, table


#: Shorter benchmark items are common phrases: a document that holds one is no leak.
LEAK_CHARS = 25


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the co-trained classifier accepts."""
    return _without(docs, lambda rows: judge_quality(rows, table(spark, folder, "labels")).where("not kept"))


def within_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _without(docs, lambda rows: quality_rules(rows, table(spark, folder, "labels")).where("not kept"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    return _without(docs, lambda rows: near_duplicates(rows).where("doc_id != component_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item of ``LEAK_CHARS`` or more."""
    return _without(docs, lambda rows: find_leaks(rows, table(spark, folder, "benchmark")).where(F.col("end") - F.col("start") >= LEAK_CHARS))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents, placed in sequences of 1,024."""
    return pack_documents(docs)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row``: the ``doc_id``, or a number above all ids where several rows share it or it is null."""
    repeated = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("shared"), F.lit(True).alias("again"))
    if repeated.isEmpty():
        return docs.withColumn("row", F.col("doc_id"))
    marked = docs.join(repeated, F.col("doc_id").eqNullSafe(F.col("shared")), "left")
    row = F.when(F.col("again"), F.lit(1 << 62) + F.monotonically_increasing_id()).otherwise(F.col("doc_id"))
    return stored(marked.select(*docs.columns, row.alias("row")), "numbered")


def _without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` but for the rows that ``rejected`` names by their ``doc_id``, which is a row's own number there.

    The rejected numbers are written first, so that Spark knows their size when it picks the join.
    """
    rows = _numbered(docs)
    named = rejected(rows.withColumn("doc_id", F.col("row")).drop("row")).select(F.col("doc_id").alias("row")).distinct()
    return rows.join(stored(named, "rejected"), "row", "left_anti").select(*docs.columns)


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", within_rules),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each on what the one before has written."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
