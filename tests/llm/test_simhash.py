import itertools
import random

import pytest
import xxhash

from riskframe.llm.components import connected_components
from riskframe.llm.simhash import fingerprint, links, near_duplicates


def slow_fingerprint(text):
    """The definition, bit by bit."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def closure(nodes, pairs):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_fingerprint_follows_its_definition(spark):
    texts = [None, "", " \n\t", "One", "a b c", "a b c d", "A b \x1cC ÉÈ d e", "x " * 500, "the cat sat on the mat " * 3 + "É"]
    assert [fingerprint(t) for t in texts] == [slow_fingerprint(t) for t in texts]
    ours = spark.createDataFrame([("a b c d",)], "t string").selectExpr("xxhash64(t) h").first().h
    assert ours % 2**64 == fingerprint("a b c d")


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_links_equal_all_close_pairs(spark, distance):
    rng = random.Random(distance)
    values = {0, -1, -(2**63)}
    for _ in range(60):
        v = rng.getrandbits(64)
        for _ in range(4):
            values.add(v - 2**64 if v >> 63 else v)
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                v ^= 1 << bit
    close = {(a, b) for a, b in itertools.combinations(sorted(values), 2) if ((a ^ b) % 2**64).bit_count() <= distance}
    found = [tuple(r) for r in links(spark.createDataFrame([(v,) for v in values], "v bigint"), distance).collect()]
    assert len(found) == len(set(found)) and set(found) == close


def test_components_reach_the_smallest_node(spark):
    rng = random.Random(5)
    pairs = [(i, i + 1) for i in range(40, 70)] + [(7, 7), (100, 90), (90, 100)] + [(200, 201 + i) for i in range(50)]
    pairs += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    want = closure({n for p in pairs for n in p}, pairs)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "x bigint, y bigint")).collect()}
    assert got == {n: c for n, c in want.items() if n in {m for p in pairs if p[0] != p[1] for m in p}}
    assert connected_components(spark.createDataFrame([], "x bigint, y bigint")).count() == 0


def test_near_duplicates_on_odd_rows(spark):
    # Texts made up for the test: copies, near copies, nulls, blanks and clashing column names.
    rng = random.Random(1)
    base = " ".join(f"word{rng.randrange(900)}" for _ in range(900))
    rows = [(9, base), (4, base.upper()), (12, base + " tail"), (5, None), (3, ""), (8, " \n"), (20, "alone here"), (21, "alone here")]
    docs = spark.createDataFrame([(i, t, i, "x", "y") for i, t in rows], "doc_id bigint, text string, value bigint, id string, component_id string")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = {i: slow_fingerprint(t) for i, t in rows}
    pairs = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    want = closure(prints, pairs)
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.fingerprint == f"{prints[i]:016x}" for i, r in got.items())
    assert want[9] == 4 and want[8] == 3
    assert near_duplicates(docs.limit(0)).count() == 0
