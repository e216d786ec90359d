import os
import random
import zlib
from array import array

import pytest
from tokenizers import Tokenizer

from riskframe.llm.packing import combinations, pack, pack_documents, plan, token_pieces
from riskframe.llm.vocabulary import encoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


@pytest.mark.parametrize("special", [True, False])
def test_ids_equal_the_tokenizer_library(spark, data_dir, special):
    encode = encoder(open(FILE, encoding="utf-8").read(), special)
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = not special
    texts = [r.text or "" for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").limit(250).collect()]
    texts += ["", " ", "a  b\n\n c <|endoftext|> \x1c \x85\xa0 it's 12 3½ 日本語 👩‍👩‍👧 ", "x" * 3000]  # made up for the test
    for text in texts:
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("histogram", [{}, {1: 1}, {1024: 7}, {700: 90}, {3: 5000, 1000: 2, 512: 3}, None])
def test_plan_uses_every_piece_once(histogram):
    rng = random.Random(3)
    if histogram is None:
        histogram = {}
        for _ in range(60_000):
            n = rng.choice([rng.randint(1, 1023), rng.randint(1, 1023), min(1023, int(rng.expovariate(1 / 200)) + 1), 321])
            histogram[n] = histogram.get(n, 0) + 1
    left, slots = dict(histogram), 0
    for pattern, times in plan(histogram):
        assert sum(pattern) <= 1024 and times > 0
        slots += 1024 * times
        for length in pattern:
            left[length] -= times
    assert not any(left.values())
    if len(histogram) > 1000:
        assert slots <= 1.01 * sum(k * n for k, n in histogram.items())


def test_combinations_fill_the_window():
    assert all(sum(c) == 64 and min(c) > 0 for c in combinations(64, 8))


def check_packing(rows, texts, tokenizer, window):
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert set(by_doc) == set(texts)
    for doc_id, pieces in by_doc.items():
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        pieces.sort(key=lambda r: r.start)
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:i]) for i in range(len(pieces))]
        assert sum(p.length for p in pieces) == len(ids) == pieces[0].doc_tokens
        for p in pieces:
            assert p.ids_crc32 == zlib.crc32(array("I", ids[p.start:p.start + p.length]).tobytes())
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda r: r.offset):
            assert p.offset == at
            at += p.length
        assert at <= window
    return len(by_sequence)


def test_packed_documents_hold_every_id_once(spark, data_dir, tokenizer):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = pack_documents(docs, FILE).collect()
    sequences = check_packing(rows, texts, tokenizer, 1024)
    assert sequences * 1024 < 1.03 * sum(r.length for r in rows)


def test_small_windows_and_odd_rows(spark, tokenizer):
    texts = {i: "same words here" for i in range(60)} | {60: None, 61: "", 62: "long text " * 500, 63: "a <|endoftext|> b<|endoftext|>"}
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in texts.items()], "doc_id bigint, text string, length string, offset int")
    check_packing(pack_documents(docs, FILE, 16).collect(), texts, tokenizer, 16)
    assert pack_documents(docs.limit(0), FILE).count() == 0
    same = docs.limit(1).union(docs.limit(1)).union(spark.createDataFrame([(None, "no id", "", 0)], docs.schema))
    packed = pack(token_pieces(same, FILE, 16), 16).collect()
    assert len(packed) == 3 and {len(r.ids) // 4 for r in packed} == {r.length for r in packed}
