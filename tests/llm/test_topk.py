import numpy as np
import pytest

from riskframe.llm import topk
from riskframe.llm.topk import search_embeddings, top_k


def brute_force(vectors, queries, k):
    """Every query against every vector, without an index."""
    out = []
    for q in queries:
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:k]
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    return sorted(out)


def frame(spark, vectors):
    return spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id bigint, x array<bigint>")


@pytest.mark.parametrize("filled", [0.02, 0.3, 1.0])
def test_equals_all_pairs(spark, monkeypatch, filled):
    monkeypatch.setattr(topk, "SHARD_ROWS", 100)
    monkeypatch.setattr(topk, "QUERY_ROWS", 7)
    rng = np.random.default_rng(4)
    vectors = {i: rng.integers(-9, 10, 30) * (rng.random(30) < filled) for i in range(900)}
    vectors |= {i: vectors[0] for i in range(900, 1100)}  # many copies, so many ties
    rows = frame(spark, vectors).repartition(3)
    got = top_k(rows.where("vec_id % 20 = 0"), rows, 5).collect()
    assert sorted(map(tuple, got)) == brute_force(vectors, range(0, 1100, 20), 5)


def test_search_prunes_only_what_scores_too_little():
    rng = np.random.default_rng(6)
    x = (rng.normal(0, 30, (500, 64)) * np.linspace(3, 0.1, 64)).astype(np.int64)
    ids = np.arange(500)
    rows, terms = np.nonzero(x)
    order = np.lexsort([rows, terms])
    counts = np.bincount(terms, minlength=64)
    shard = topk.Shard(*(a.tobytes() for a in (ids, np.arange(64), np.cumsum(counts), rows[order].astype(np.int32), x[rows, terms][order])))
    scores = x @ x[3]
    least = np.sort(scores)[-5]
    found, got = shard.search(x[3], least)
    assert (found == np.flatnonzero(scores >= least)).all() and (got == scores[found]).all()


def test_embeddings_with_odd_rows(spark):
    rows = [(0, [1.0, 0.0], "x"), (1, [0.5, -0.001], "x"), (1, [0.5, -0.001], "x"), (2, [0.5], "x"), (3, None, "x"), (50, [None, 1.0], "x"), (100, [float("nan"), 1.0], "x"), (None, [1.0, 1.0], "x"), (4, [], "x"), (5, [-1.0, 0.0], "x")]
    docs = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, score string")
    got = sorted(map(tuple, search_embeddings(docs).collect()))
    assert got == [(0, 1, 1, 256 * 128), (0, 2, 2, 256 * 128), (0, 3, 4, 0), (0, 4, 5, -(256**2))]
    assert search_embeddings(docs.limit(0)).count() == 0
    assert search_embeddings(docs.limit(1)).count() == 0
