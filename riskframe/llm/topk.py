"""Exact search for the vectors with the highest inner product, pruned by MaxScore.

Each component is a term.  Candidates lie in shards, where every term has a
posting list: the vectors in which the component is not zero, with its values.
Within a shard, a term can add at most a known amount to a query's score.  A
query reads whole postings only of its *essential* terms, those with the
highest bounds, down to where the bounds of the rest no longer reach the query's
current k-th best score.  The rest is looked up only for vectors that are still
competitive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.store import stored, table
from riskframe.llm.vectors import whole_vectors

SHARD_ROWS, QUERY_ROWS = 4096, 256
#: Query groups whose best candidates a task keeps between shards, to prune the next ones.
KEPT_GROUPS = 500
SHARD = "ids binary, terms binary, ends binary, rows binary, weights binary"
QUERIES = "queries binary, query_ends binary, query_weights binary"
NONE = np.empty(0, np.int64)


def _packed(columns: list[np.ndarray], schema: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], [c.split()[0] for c in schema.split(", ")])


def _slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, lengths and joined components of at most ``rows`` vectors at a time."""
    for batch in batches:
        for part in (batch.slice(i, rows) for i in range(0, len(batch), rows)):
            x = part.column("x")
            yield part.column("vec_id").to_numpy(), np.diff(x.offsets.to_numpy()), x.flatten().to_numpy()


def shards(vectors: DataFrame) -> DataFrame:
    """Posting lists of up to ``SHARD_ROWS`` vectors a row: each term's rows and weights, terms one after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, lengths, weights in _slices(batches, SHARD_ROWS):
            rows = np.repeat(np.arange(len(ids)), lengths)
            terms = np.arange(len(weights)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            order = np.argsort(terms, kind="stable")
            order = order[weights[order] != 0]
            names, counts = np.unique(terms[order], return_counts=True)
            yield _packed([ids, names, np.cumsum(counts), rows[order].astype(np.int32), weights[order]], SHARD)

    return vectors.mapInArrow(run, SHARD)


def query_groups(vectors: DataFrame) -> DataFrame:
    """Up to ``QUERY_ROWS`` queries a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, lengths, weights in _slices(batches, QUERY_ROWS):
            yield _packed([ids, np.cumsum(lengths), weights], QUERIES)

    return vectors.mapInArrow(run, QUERIES)


class Shard:
    """A shard's posting lists, with the least and largest weight of each."""

    def __init__(self, ids: bytes, terms: bytes, ends: bytes, rows: bytes, weights: bytes):
        self.ids, terms, ends, weights = (np.frombuffer(b, np.int64) for b in (ids, terms, ends, weights))
        rows = np.frombuffer(rows, np.int32)
        self.postings = {
            t: (rows[i:j], weights[i:j], int(weights[i:j].min()), int(weights[i:j].max()))
            for t, i, j in zip(terms.tolist(), [0, *ends.tolist()], ends.tolist())
        }

    def search(self, query: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows with a score of at least ``least``, and their scores; others may be left out, and only they."""
        terms = []
        for term in np.flatnonzero(query).tolist():
            if posting := self.postings.get(term):
                rows, weights, low, high = posting
                weight = int(query[term])
                bound = max(weight * low, weight * high)
                # A vector outside the list gets nothing, which is more than a negative amount.
                terms.append((bound if len(rows) == len(self.ids) else max(bound, 0), weight, rows, weights))
        terms.sort(key=lambda t: -t[0])
        rest = sum(t[0] for t in terms)
        scores, at = np.zeros(len(self.ids), np.int64), 0
        while at < len(terms) and rest >= least:
            bound, weight, rows, weights = terms[at]
            if len(rows) == len(scores):
                scores += weight * weights
            else:
                scores[rows] += weight * weights
            rest, at = rest - bound, at + 1
        open_ = np.flatnonzero(scores + rest >= least)
        scores = scores[open_]
        for bound, weight, rows, weights in terms[at:]:
            if not len(open_):
                break
            place = np.minimum(np.searchsorted(rows, open_), len(rows) - 1)
            scores = scores + np.where(rows[place] == open_, weight * weights[place], 0)
            rest -= bound
            competitive = scores + rest >= least
            open_, scores = open_[competitive], scores[competitive]
        return open_, scores


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query, itself excluded; ties to the smaller id.

    Both inputs have ``vec_id`` and ``x``, an array of whole numbers; missing
    last components count as zero.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``.  A query without any candidate has no rows.

    Groups of queries meet every shard; a task keeps the best of the groups it
    has seen as a bar for the next shards, and gives ``k`` rows for each query.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, list[tuple[np.ndarray, np.ndarray]]] = {}
        last, shard = None, None
        for batch in batches:
            for i in range(len(batch)):
                parts = [column[i].as_py() for column in batch.columns]
                if parts[0] != last:
                    last, shard = parts[0], Shard(*parts[:5])
                ids, ends, weights = (np.frombuffer(b, np.int64) for b in parts[5:])
                found = best.pop(parts[5], None) or [(NONE, NONE)] * len(ids)
                for q, (start, end) in enumerate(zip([0, *ends.tolist()], ends.tolist())):
                    known, scores = found[q]
                    rows, more = shard.search(weights[start:end], scores[-1] if len(scores) == k else -np.inf)
                    other = shard.ids[rows] != ids[q]
                    known, scores = np.concatenate([known, shard.ids[rows[other]]]), np.concatenate([scores, more[other]])
                    order = np.lexsort([known, -scores])[:k]
                    found[q] = known[order], scores[order]
                best[parts[5]] = found
                if len(best) > KEPT_GROUPS:
                    group = next(iter(best))
                    yield _hits(group, best.pop(group))
        for group, found in best.items():
            yield _hits(group, found)

    pairs = stored(shards(candidates), "shards").crossJoin(stored(query_groups(queries), "queries"))
    hits = pairs.mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _hits(group: bytes, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    queries = np.repeat(np.frombuffer(group, np.int64), [len(ids) for ids, _ in found])
    columns = [queries, *(np.concatenate(side) for side in zip(*found))]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def search_embeddings(rows: DataFrame, k: int = 5, every: int = 50, scale: int = 256) -> DataFrame:
    """``top_k`` among all embeddings, for those whose ``vec_id`` is divisible by ``every``.

    Components become ``floor(scale * component)``.  Rows without a ``vec_id``
    or with an unusable vector (``whole_vectors``) take no part.  Of rows that
    repeat a ``vec_id``, the one with the least vector counts.
    """
    vectors = whole_vectors(rows, scale).where(F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("x").alias("x"))
    vectors = stored(vectors, "vectors")
    return top_k(vectors.where(F.col("vec_id") % every == 0), vectors, k)


def search_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth one."""
    return search_embeddings(table(spark, folder, "embeddings"))
