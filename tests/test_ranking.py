"""Pairs counted by ranges of time and risk, compared with counting every pair."""

import random

import pytest

from riskframe.operators.metrics import concordance


@pytest.mark.parametrize("ranges", [1, 2, 7])
@pytest.mark.parametrize("days,scores", [(1000, 1000), (6, 9), (1, 3), (40, 1)])
def test_counts_equal_those_of_all_pairs(spark, ranges, days, scores):
    draw = random.Random(days + scores)
    rows = [(draw.choice("ab"), float(draw.randrange(days)), int(draw.random() < 0.6), draw.randrange(scores) / 7) for _ in range(160)]
    got = concordance(spark.createDataFrame(rows, "g string, time double, status int, risk double"), ["g"], buckets=ranges).collect()
    for r in got:
        own = [row[1:] for row in rows if row[0] == r.g]
        pairs = [(a, b) for a in own for b in own if a[1] == 1 and (a[0] < b[0] or a[0] == b[0] and b[1] == 0)]
        assert r.comparable == len(pairs)
        assert r.concordant == sum(a[2] > b[2] for a, b in pairs)
        assert r.tied == sum(a[2] == b[2] for a, b in pairs)
