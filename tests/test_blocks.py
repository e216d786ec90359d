"""Sums that a block carries from step to step, compared with sums from scratch."""

import numpy as np

from riskframe.operators.blocks import Block


def test_predictor_follows_single_changes_of_coefficients():
    draw = np.random.default_rng(5)
    x = np.column_stack([draw.normal(size=(30, 3)), draw.integers(0, 2, (30, 3))])
    empty = np.zeros(x.shape, bool)
    empty[::4, 1] = empty[::5, 4] = True
    small = np.arange(6) > 2
    known = np.where(empty, 0.0, x)
    gaps = np.array([1, 4])
    block = Block(np.arange(30.0), np.ones(30), known[:, :3], known[:, 3:].astype(np.uint8), small, gaps, empty[:, gaps].astype(np.uint8),
                  np.arange(2), np.ones((30, 2), np.uint8), None)
    fill, beta = draw.normal(size=(2, 6)), np.zeros((2, 6))
    for step in range(12):
        beta = beta.copy()
        beta[0, step % 6] += 0.3
        beta[1, (step * 5 + 1) % 6] -= 0.2
        expected = np.column_stack([np.where(empty, fill[c], x) @ beta[c] for c in range(2)])
        before = None if block.last is None else block.last[1].copy()
        kept = None if block.last is None else block.last[1]
        assert np.allclose(block.weighted(beta, fill), expected, rtol=0, atol=1e-12)
        assert before is None or (before == kept).all()
    assert block.weighted(beta, fill) is block.last[1]
