"""The corpus pipeline on a small corpus with rows that share an id; all texts are made up for the test."""

import random

import pytest

import corpus_pipeline
from riskframe.llm.store import stored


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(4)
    prose = lambda n=150: " ".join("".join(rng.choices("abcdeilmnorstu", k=rng.randint(2, 9))) for _ in range(n))
    item = prose(20)
    rows, labels = [], []
    for i in range(600):
        bad = i % 5 == 0
        rows.append((i, "#### $$$$ " * 80 + prose(20) if bad else prose(), "en", f"s{i % 3}", 900))
        labels.append((i, int(not bad), 0))
    same = prose()
    rows += [(1000, same, "en", "s1", 900)] * 2 + [(1001, same, "en", "s1", 900)]
    rows += [(1002, "#### $$$$ " * 80, "en", "s1", 900), (1002, prose(), "en", "s1", 900), (None, prose(), None, None, None)]
    rows += [(1003, f"{prose()} {item} {prose()}", "en", "s1", 900), (1004, None, "en", "s1", 0)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "en")], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_judge_each_row_by_itself(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    after = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stored(stage(spark, docs, corpus), "kept")
        assert docs.columns == columns, name
        after.append([(r.doc_id, r.text) for r in docs.collect()])
    quality, rules, distinct, clean = after
    ids = lambda rows: [i for i, _ in rows]
    # Of two texts under one id, only the bad one goes.
    assert [t[:4] != "####" for i, t in quality if i == 1002] == [True] and ids(quality).count(1000) == 2 and ids(quality).count(None) == 1
    assert len([i for i in ids(rules) if i is not None and i < 600]) >= 470 and not any(i is not None and i < 600 and i % 5 == 0 for i in ids(rules))
    # One row of the group of three copies stays, though two of them share their id.
    assert len([i for i in ids(distinct) if i in (1000, 1001)]) == 1
    assert 1003 in ids(distinct) and 1003 not in ids(clean) and len(clean) == len(distinct) - 1


def test_packed_result_holds_all_tokens_kept(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    assert pieces and all(0 <= r.offset and r.offset + r.length <= 1024 for r in pieces)
    by_doc = {}
    for r in pieces:
        by_doc.setdefault((r.doc_id, r.doc_tokens), []).append(r.length)
    assert all(sum(lengths) % tokens == 0 for (_, tokens), lengths in by_doc.items())
