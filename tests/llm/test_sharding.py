from collections import Counter

import pytest

from riskframe.llm.sharding import fill_table, place


def test_slots_are_shared_evenly_and_stay_put():
    names = [f"s{i}" for i in range(20)]
    before = fill_table(names, 5003)
    counts = Counter(before)
    assert set(counts) == set(names) and max(counts.values()) - min(counts.values()) <= 1
    after = fill_table(names[:7] + names[8:], 5003)
    moved = sum(a != b for a, b in zip(before, after) if a != "s7")
    assert "s7" not in after and moved < 0.1 * 5003


@pytest.mark.parametrize("names, slots", [([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b", "c"], 2)])
def test_bad_tables_are_refused(names, slots):
    with pytest.raises(ValueError):
        fill_table(names, slots)


def test_rows_are_placed_by_key_alone(spark):
    rows = [(i % 900, i, "old") for i in range(4000)] + [(None, 1, "old"), (None, 2, "old")]
    df = spark.createDataFrame(rows, "id bigint, n int, shard string")
    placed = place(df, "id", ["a", "b", "c"], 101).collect()
    assert sorted((r.id is None, r.id, r.n) for r in placed if r.id is not None) == sorted((False, i, n) for i, n, _ in rows if i is not None)
    assert len(placed) == len(rows)
    assert len({(r.id, r.slot, r.shard) for r in placed}) == 901
    owner = fill_table(["a", "b", "c"], 101)
    assert all(owner[r.slot] == r.shard for r in placed)
    assert place(df.limit(0), "id", ["a"], 101).count() == 0
