import math
import random
from collections import Counter

import pytest

from riskframe.llm.urls import GRAM, PAD, RULES, SMOOTHING, filter_urls, gram_weights


def slow_parts(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut]), rest[cut:]
    return host, path[: min((path.index(c) for c in "?#" if c in path), default=len(path))]


def slow_rule(host, path):
    fits = [(len(r), r, v) for v, r in RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return max(fits)[1:] if fits else (None, None)


def test_hosts_rules_and_odd_urls(spark):
    # Urls made up for the test.
    urls = [None, "", "no scheme", "http://", "http://ORG", "HTTP://a.ORG/x?y", "http://Éx.example.org/es/1#z", "https://example.org/en/12",
            "https://notexample.org/en/12", "x://a.com/fr/", "x://com/de/?u=http://a.org/", "x://a.com?/fr/", "x://org#/a", "x://a.net/a\nb?c", "x://b.org/://c",
            "http://a.org/" + "long" * 5000]
    pages = spark.createDataFrame([(i, u, 0, "h") for i, u in enumerate(urls * 2)], "page_id bigint, url string, score int, host string")
    rows = filter_urls(pages, RULES).collect()
    assert len(rows) == len(urls) * 2
    for r in rows:
        host, path = slow_parts(urls[r.page_id % len(urls)])
        rule, verdict = slow_rule(host, path)
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or "allow")
    assert filter_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in filter_urls(pages, []).collect()} == {"allow"}


def test_weights_equal_the_recursion(spark):
    rng = random.Random(3)
    good, bad = Counter(), Counter()
    for side, letters in ((good, "abc"), (bad, "bcd")):
        for _ in range(40):
            text = PAD * (GRAM - 1) + "".join(rng.choices(letters, k=8))
            side.update(text[i:i + GRAM] for i in range(8))

    def chance(side, gram):
        if not gram:
            return 1 / 256
        n = sum(c for g, c in side.items() if g.endswith(gram))
        # Contexts are counted where they precede a character.
        total = sum(c for g, c in side.items() if g[GRAM - len(gram):-1] == gram[:-1])
        return (n + SMOOTHING * chance(side, gram[1:])) / (total + SMOOTHING)

    every = sorted(good | bad)
    seen = spark.createDataFrame([(g, good[g], bad[g]) for g in every], "gram string, good bigint, bad bigint")
    got = {r.gram: r.weight for r in gram_weights(seen).collect()}
    assert set(got) == set(every)
    for g in every[::7]:
        assert got[g] == pytest.approx(math.log(chance(good, g) / chance(bad, g)))


def test_model_tells_held_out_urls_apart(spark):
    # Urls made up for the test: allowed and blocked ones use different words, and so do those without a rule.
    rng = random.Random(8)
    words = {"good": ["garden", "library", "museum"], "bad": ["casino", "poker", "pills"]}
    link = lambda kind, top: f"http://{rng.choice(words[kind])}{rng.randrange(99)}.{top}/{rng.choice(words[kind])}/{rng.randrange(999)}"
    rows = [link("good", "ok") for _ in range(600)] + [link("bad", "no") for _ in range(600)]
    rows += [link("good", "net") for _ in range(200)] + [link("bad", "net") for _ in range(200)]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id bigint, url string")
    got = {r.page_id: r.verdict for r in filter_urls(pages, [("allow", "ok/"), ("block", "no/")]).collect()}
    assert sum(got[i] == "allow" for i in range(1200, 1400)) > 190
    assert sum(got[i] == "block" for i in range(1400, 1600)) > 190
