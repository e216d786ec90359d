"""Supervised bins of numbers."""

from riskframe.operators.encode import chimerge_bins


def test_rows_are_counted_into_bins_without_being_sorted(spark):
    rows = spark.createDataFrame([(float(i % 40) if i % 9 else None, None, int(i % 40 < 15)) for i in range(400)], "x double, empty double, y int")
    bins = chimerge_bins(rows, ["x", "empty"])
    assert "SortAggregate" not in bins._jdf.queryExecution().toString()
    found = {(r.feature, r.bin): (r.lo, r.hi, r["count"], r.bad) for r in bins.collect()}
    inside = [i % 40 for i in range(400) if i % 9]
    low = sum(v < 15 for v in inside)
    assert found["x", 0][:3] == (None, None, 400 - len(inside)) and found["empty", 0] == (None, None, 400, 150)
    assert sum(n for (f, b), (_, _, n, _) in found.items() if f == "x" and b) == len(inside)
    assert sum(bad for (f, b), (_, _, _, bad) in found.items() if f == "x" and b) == low
    assert {hi for (f, b), (_, hi, _, _) in found.items() if f == "x"} >= {None, 15.0}
