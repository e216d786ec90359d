import random

import pytest

from riskframe.llm import decontamination
from riskframe.llm.decontamination import find_leaks, myers, normalised


def slow_distance(pattern, text):
    """Least distance of the pattern to any substring, by the full table."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != t)))
        row = new
    return min(row), row.index(min(row))


def test_myers_equals_the_full_table():
    rng = random.Random(2)
    for _ in range(300):
        pattern = "".join(rng.choices("abc ", k=rng.randint(1, 90)))
        text = "".join(rng.choices("abc ", k=rng.randint(0, 120)))
        if rng.random() < 0.6:
            cut = list(pattern)
            for _ in range(rng.randint(0, 4)):
                cut[rng.randrange(len(cut))] = rng.choice(["", "a", "zz"])
            text = text[:30] + "".join(cut) + text[30:]
        assert myers(pattern, text) == slow_distance(pattern, text)


def edited(rng, text, edits):
    chars = list(text)
    for at in rng.sample(range(len(chars)), edits):
        chars[at] = rng.choice(["", "q", chars[at] + "z"])
    return "".join(chars)


@pytest.mark.parametrize("block_chars", [20_000_000, 900])
def test_leaks_equal_brute_force(spark, monkeypatch, block_chars):
    # Benchmark items and leaking documents made up for the test.
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("aeioulmnrst", k=rng.randint(1, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    items = [(i, prose(rng.randint(12, 50)).capitalize() + ".") for i in range(12)] + [(90, "short one"), (91, None), (92, "")]
    texts = {0: None, 1: "", 2: prose(400)}
    for i in range(3, 60):
        leak = edited(rng, items[i % 12][1], rng.choice([0, 0, 2, 4, 9, 16]))
        leak = leak.upper().replace(" ", ",\n  ") if i % 5 == 0 else leak
        texts[i] = f"{prose(rng.randint(0, 80))} {leak} {prose(rng.randint(0, 80))}"
    texts[60] = " ".join(t for _, t in items[:4]) + " " + items[0][1]
    texts |= {61: "Short, one", 62: "a short one ends", 63: "short ones", 64: "ashort one", 65: "short on e", 66: "shorts one, then a short one"}
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id bigint, text string, item_id int, start string")
    want = {}
    for i, text in texts.items():
        for n, item in items:
            pattern = normalised(item)
            if 0 < len(pattern) < 25 and f" {pattern} " in f" {normalised(text)} ":
                want[i, n] = 0
            if len(pattern) >= 25 and (d := slow_distance(pattern, normalised(text))[0]) <= int(0.05 * len(pattern)):
                want[i, n] = d
    rows = find_leaks(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id): r.distance for r in rows} == want and len(rows) == len(want) > 30
    for r in rows:
        pattern, span = normalised(dict(items)[r.item_id]), normalised(texts[r.doc_id][r.start:r.end])
        assert slow_distance(pattern, span)[0] == r.distance and abs(len(span) - len(pattern)) <= 12
    assert {i for i, n in want if n == 90} == {61, 62, 66}
    assert find_leaks(docs.limit(0), spark.createDataFrame(items, "item_id bigint, text string")).count() == 0
    assert find_leaks(docs, spark.createDataFrame([], "item_id bigint, text string")).count() == 0
