import numpy as np
import pytest

from riskframe.llm.whitening import eigenvalues_below, intervals, strongest, whiten


@pytest.mark.parametrize("values", [np.arange(1.0, 41), np.r_[np.full(20, 3.0), np.full(15, 1.0), 50, 50 + 1e-9, 0, 0, 0], np.r_[np.ones(39), 2], np.r_[5.0, np.zeros(39)], np.geomspace(1e-8, 1e4, 40)])
def test_eigenpairs_equal_a_dense_solver(values):
    turn = np.linalg.qr(np.random.default_rng(5).standard_normal((40, 40)))[0]
    v = turn * values @ turn.T
    v = (v + v.T) / 2
    got, vectors = strongest(v, 32)
    assert np.allclose(got, np.sort(values)[::-1][:32], rtol=0, atol=1e-12 * values.max())
    assert np.abs(vectors.T @ vectors - np.eye(32)).max() < 1e-13
    assert np.abs(v @ vectors - vectors * got).max() < 1e-12 * values.max()


def test_inertia_counts():
    v = np.diag([1.0, 2, 3, 4])
    assert [eigenvalues_below(v, s) for s in (0.5, 2.5, 9)] == [0, 2, 4]
    assert eigenvalues_below(v, 3.0) is None
    assert sum(n for _, _, n in intervals(v, 4, most=1)) == 4


def brute_force(vectors):
    """NumPy alone: exact distances by Python's whole numbers, components by a dense solver."""
    x = np.floor(64 * np.array(vectors, dtype=float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    deviation = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    centred = (n * x - sums) / n
    values, turn = np.linalg.eigh(centred.T @ centred / n)
    return deviation, centred @ turn[:, ::-1] / np.sqrt(values[::-1]), values[::-1] / values.sum()


def test_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 40)) * np.linspace(1, 3, 40)).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "y"), (901, [None] * 40, "y"), (902, [float("nan")] * 40, "y"), (903, [float("inf")] * 40, "y")]
    got = whiten(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, x string").repartition(7)).collect()
    deviation, whitened, explained = brute_force(vectors)
    assert len(got) == 300 * 32
    sign = {r.component: np.sign(r.whitened * whitened[0, r.component - 1]) for r in got if r.vec_id == 0}
    for r in got:
        assert r.n == 300 and r.deviation == deviation[r.vec_id]
        assert abs(sign[r.component] * r.whitened - whitened[r.vec_id, r.component - 1]) < 1e-8
        assert abs(r.explained / explained[r.component - 1] - 1) < 1e-9 and r.identity_error < 1e-10


def test_few_equal_short_and_no_vectors(spark):
    def run(vectors):
        return whiten(spark.createDataFrame([*enumerate(vectors)], "vec_id bigint, embedding array<float>")).collect()

    assert run([]) == [] and run([None, [float("nan")]]) == [] and run([[]]) == []
    assert [(r.component, r.deviation, r.whitened, r.explained, r.identity_error) for r in run([[1.0, 2.0]])] == [(1, 0, None, None, None), (2, 0, None, None, None)]
    two = sorted(run([[1.0, 0.0], [0.0], [1.0, 0.0]]))
    assert [r.whitened is None for r in two] == [False, True] * 3 and two[0].identity_error < 1e-12
    assert abs(two[0].whitened) == pytest.approx(0.5**0.5) and two[0].explained == pytest.approx(1)
