"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.store import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node can reach.

    ``edges`` has two columns of one orderable type.  Returns ``node`` and
    ``component`` for every node that has an edge to another node; an empty
    input gives an empty result, and repeated or reversed edges and self-loops
    change nothing.

    Every pass links the larger neighbours of each node to its smallest
    neighbour, then the smaller ones, until only stars around the smallest
    nodes remain.  A pass is two aggregates with map-side minima and two joins;
    edges never meet in one task, and the number of passes grows with the
    logarithm of the longest chain.
    """
    a, b = edges.columns
    links = stored(_tidy(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))), "links")
    seen = _state(links)
    while seen[0]:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        larger = larger.distinct()
        floor = larger.groupBy("high").agg(F.min("low").alias("floor"))
        pairs = F.array(F.struct(F.col("high"), F.col("floor").alias("low")), F.struct(F.col("low").alias("high"), F.col("floor").alias("low")))
        links = stored(_tidy(larger.join(floor, "high").select(F.inline(pairs))), "links")
        state = _state(links)
        if state == seen:
            break
        seen = state
    stars = links.toDF("node", "component")
    return stars.union(stars.select("component", "component").distinct())


def _tidy(links: DataFrame) -> DataFrame:
    return links.where("high != low").distinct()


def _state(links: DataFrame) -> tuple:
    """Count and order-free hash of the edges, to see when a pass changes nothing."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
