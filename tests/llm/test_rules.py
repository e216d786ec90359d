import random
import re
from math import comb

import pytest
from pyspark.sql import functions as F

from riskframe.llm.rules import binomial_tail, quality_rules, text_counts

SPACE = r"[\x20\x09-\x0D]"


def slow_counts(text):
    """The definitions, word by word."""
    text = text or ""
    words = [w for w in re.split(SPACE + "+", text) if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(inside)


def test_counts_follow_their_definitions(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "a", "a b", "a b c", "a a a a", "a b c a b c", "x y z\nx y z\n\nx y z \n", "\x0bé👩‍👧 #|<>\xa0b\x1cc  d"]
    texts += ["".join(rng.choice(["a", "b", "c", "#", " ", " ", "\n", "\t"]) for _ in range(rng.randint(1, 400))) for _ in range(80)]
    texts.append("one two three four " * 3000 + "end")
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, n_words int")
    got = {r.doc_id: tuple(r)[1:6] for r in text_counts(docs).collect()}
    for i, text in enumerate(texts[:-1]):
        assert got[i] == slow_counts(text), repr(text)
    assert got[len(texts) - 1] == (12001, 3000 * 15 + 3, 0, 0, 12000)
    assert text_counts(docs.limit(0)).count() == 0


def test_binomial_tail_is_exact():
    for n, p in ((1, 0.5), (40, 0.1), (200, 0.02)):
        for k in range(0, n + 1, max(1, n // 20)):
            assert binomial_tail(k, n, p) == pytest.approx(sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)), rel=1e-7)


def test_cutoffs_spare_good_documents(spark):
    # Prose and symbol-ridden junk made up for the test.
    rng = random.Random(9)
    prose = lambda: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(1, 9))) for _ in range(60))
    rows = []
    for i in range(3000):
        junk = i % 10 == 0
        text = prose()
        rows.append((i, text.replace(" ", "## ") if junk else text, "en" if i % 3 else "fr", 0 if junk else 1))
    rows += [(9000, prose().replace(" ", "## "), "xx", None), (9001, None, None, None), (9002, prose(), None, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, quality int")
    out = {r.doc_id: r for r in quality_rules(df, df.select("doc_id", "quality"), risk=0.04).collect()}
    assert len(out) == len(rows)
    english = [r for r in rows if r[2] == "en"]
    assert not any(out[i].kept for i, _, _, q in english if q == 0)
    assert sum(not out[i].kept for i, _, _, q in english if q == 1) <= 0.04 * len(english)
    assert out[9000].kept and out[9002].kept and out[9001].base_failed and not out[9001].kept
    none = quality_rules(df.limit(50), df.limit(0).select("doc_id", "quality"))
    assert none.where(F.col("kept") == F.col("base_failed")).count() == 0
    assert quality_rules(df.limit(0), df.select("doc_id", "quality")).count() == 0
