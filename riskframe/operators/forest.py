"""Random survival forest grown level by level, for the importance of features.

For a node, the log-rank comparison of two children has as its numerator the
sum over one child of ``status - H(time)``, where H is the node's cumulative
hazard.  So a level takes two passes: events and rows at risk per node and
time, then sums of these scores per node, candidate feature and bin.  Both are
tables of a size set by the forest's shape, whatever the number of rows; no
node's rows are brought together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Feature values and times are compared at this many quantiles.
BINS = 32
TIMES = 128
#: Chances of 0, 1, 2, ... copies of a row in a bootstrap sample.
COPIES = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(8)])


def _bootstrap(keys: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often each row is in a tree's sample; depends on the row's key alone, so a task can be repeated."""
    mixed = keys ^ np.uint64((seed * 1_000_003 + tree * 7_919 + 1) & 0xFFFFFFFF)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(COPIES, (mixed >> np.uint64(11)) / 2.0**53, side="right").astype(float)


def _nodes(bins: np.ndarray, splits: list[dict]) -> np.ndarray:
    """The node of each row at the current level of one tree, -1 once its branch has ended."""
    at = np.zeros(len(bins), dtype=int)
    for level in splits:
        after = np.full(len(bins), -1)
        for node, (feature, cut) in level.items():
            inside = at == node
            after[inside] = 2 * node + (bins[inside, feature] > cut)
        at = after
    return at


def survival_forest_importance(df: DataFrame, features: list[str], key: str = "row_id", time: str = "time", status: str = "status",
                               trees: int = 50, depth: int = 3, min_rows: int = 10, seed: int = 1) -> DataFrame:
    """Per feature the sum of the log-rank statistics of all splits that use it; 0 for unused features.

    Each node tries about the square root of the number of features.  The
    statistic is that of the log-rank score test.  Missing values form the
    lowest bin.  Rows need a time and a status of 0 or 1.
    """
    spark, p = df.sparkSession, len(features)
    rows = df.select(F.xxhash64(key).alias("key"), F.col(time).cast("double").alias("time"), F.col(status).cast("double").alias("status"),
                     F.array(*[F.col(f).cast("double") for f in features]).alias("x"))
    shares = {n: [i / n for i in range(1, n)] for n in (BINS, TIMES)}
    found = df.agg(F.percentile_approx(F.col(time).cast("double"), shares[TIMES]).alias("time"),
                   *[F.percentile_approx(F.col(f).cast("double"), shares[BINS]).alias(f"x{i}") for i, f in enumerate(features)]).first()
    times, cuts = np.unique(found[0] or []), [np.unique(c or []) for c in found[1:]]

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                x = np.array([np.asarray(v, dtype=float) for v in b["x"]]).reshape(len(b), p)
                binned = np.stack([np.where(np.isnan(v), 0, 1 + np.searchsorted(c, v)) for v, c in zip(x.T, cuts)], axis=1)
                at = np.searchsorted(times, b["time"].to_numpy())
                yield pd.DataFrame({"key": [b["key"].to_numpy("int64").tobytes()], "time": [at.astype("int64").tobytes()],
                                    "status": [b["status"].to_numpy(float).tobytes()], "x": [binned.astype("uint8").tobytes()]})

    blocks = rows.mapInPandas(build, "key binary, time binary, status binary, x binary").persist(StorageLevel.MEMORY_AND_DISK)
    rng, importance = np.random.default_rng(seed), np.zeros(p)
    splits: list[list[dict]] = [[] for _ in range(trees)]

    def total(sums: Callable, shape: tuple[int, ...]) -> np.ndarray:
        """``sums`` of (tree, node, copies, time, status, bins) over all blocks, for every tree."""
        def add(found: Iterator) -> Iterator[np.ndarray]:
            out = np.zeros((trees, *shape))
            for b in found:
                keys, at, died = np.frombuffer(b["key"], np.uint64), np.frombuffer(b["time"], np.int64), np.frombuffer(b["status"])
                bins = np.frombuffer(b["x"], np.uint8).reshape(-1, p)
                for tree in range(trees):
                    node = _nodes(bins, splits[tree])
                    live = node >= 0
                    out[tree] += sums(tree, node[live], _bootstrap(keys, tree, seed)[live], at[live], died[live], bins[live])
            yield out

        return blocks.rdd.mapPartitions(add).treeReduce(np.add)

    for level in range(depth):
        nodes, steps, tried = 2**level, len(times) + 1, max(1, round(math.sqrt(p)))

        def by_time(_tree, node, copies, at, died, _bins):
            flat = node * steps + at
            return np.stack([np.bincount(flat, w, nodes * steps).reshape(nodes, steps) for w in (copies, copies * died)])

        counts = total(by_time, (2, nodes, steps))
        at_risk = counts[:, 0, :, ::-1].cumsum(axis=2)[:, :, ::-1]
        hazard = np.divide(counts[:, 1], at_risk, out=np.zeros_like(at_risk), where=at_risk > 0).cumsum(axis=2)
        candidates = np.array([[rng.choice(p, tried, replace=False) for _ in range(nodes)] for _ in range(trees)])

        def by_bin(tree, node, copies, at, died, bins):
            score = died - hazard[tree, node, at]
            out = np.zeros((3, nodes, tried, BINS + 1))
            for j in range(tried):
                flat = node * (BINS + 1) + bins[np.arange(len(node)), candidates[tree, node, j]]
                for i, w in enumerate((copies, copies * score, copies * score**2)):
                    out[i, :, j] = np.bincount(flat, w, nodes * (BINS + 1)).reshape(nodes, BINS + 1)
            return out

        n, score, square = np.moveaxis(total(by_bin, (3, nodes, tried, BINS + 1)), 1, 0)
        left, size = n.cumsum(axis=3), n.sum(axis=3, keepdims=True)
        mean = np.divide(score.sum(axis=3, keepdims=True), size, out=np.zeros_like(size), where=size > 0)
        spread = square.sum(axis=3, keepdims=True) - size * mean**2
        variance = left * (size - left) * spread / np.maximum(size * (size - 1), 1)
        allowed = (left >= min_rows) & (size - left >= min_rows) & (variance > 1e-12)
        gain = np.divide((score.cumsum(axis=3) - left * mean) ** 2, variance, out=np.zeros_like(left), where=allowed)
        for tree in range(trees):
            chosen = {}
            for node in range(nodes):
                j, cut = np.unravel_index(gain[tree, node].argmax(), gain.shape[2:])
                if gain[tree, node, j, cut] > 0:
                    feature = int(candidates[tree, node, j])
                    chosen[node] = (feature, int(cut))
                    importance[feature] += gain[tree, node, j, cut]
            splits[tree].append(chosen)
    blocks.unpersist()
    return spark.createDataFrame([(f, float(v)) for f, v in zip(features, importance)], "feature string, importance double")
