import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskframe.llm.alignment import align_documents, lanes, merge

FOLDER = os.environ["TOKENIZER_DIR"]
tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
tokenizer.encode_special_tokens = True
model = SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")


def tokens_of(text):
    """Each tokenizer's (id, first byte, last byte) over a space and the text, by the libraries alone."""
    if not text:
        return [], []
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    a = [(i, bytes(byte_of[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()) for i, p in ((i, model.id_to_piece(i)) for i in model.encode(text))]
    if any(b"".join(t for _, t in side) != b" " + text.encode() for side in (a, b)):
        return [], []
    out = []
    for side in (a, b):
        at, spans = 0, []
        for i, token in side:
            spans.append((i, at, at + len(token)))
            at += len(token)
        out.append(spans)
    return out


def brute_force(texts):
    docs = {}
    for doc_id, text in texts.items():
        a, b = tokens_of(text)
        links = [(i, j) for i, s, e in a for j, u, v in b if s < v and u < e]
        cuts = sorted({e for _, _, e in a} & {v for _, _, v in b})
        groups = [(",".join(str(i) for i, _, e in a if lo < e <= hi), ",".join(str(j) for j, _, v in b if lo < v <= hi)) for lo, hi in zip([0, *cuts], cuts)]
        docs[doc_id] = a, b, links, groups
    counts = Counter(link for _, _, links, _ in docs.values() for link in links)
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    return {
        doc_id: (
            len(a), len(b), len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
            hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest() if groups else "",
        )
        for doc_id, (a, b, links, groups) in docs.items()
    }


@pytest.mark.parametrize("most_frequent", [1, 30, 200_000])
def test_equals_all_pairs(spark, data_dir, most_frequent):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").limit(40).collect() if len(r.text or "") < 3000}
    texts |= {-1: None, -2: "", -3: " ", -4: "a  b\n\n c <|endoftext|></s> \x1c\x85\xa0it's 12 3½ 日本語 👩‍👩‍👧 ", -5: "under ▁ score", -6: "x" * 300, -7: "same words", -8: "same words"}  # made up for the test
    docs = spark.createDataFrame([(t, i, "x", 7) for i, t in texts.items()], "text string, doc_id bigint, links string, row int")
    got = {r.doc_id: tuple(r[1:]) for r in align_documents(docs, most_frequent=most_frequent).collect()}
    assert got == brute_force(texts)
    assert got[-5] == (0, 0, 0, 0, 0, 0, "")


def test_repeated_and_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (1, "three"), (None, "one two")], "doc_id bigint, text string")
    rows = align_documents(docs).collect()
    assert sorted((r.doc_id or 0, r.count_sum) for r in rows)[0] == (0, 6) and len(rows) == 4
    assert align_documents(docs.limit(0)).count() == 0


def test_lanes_change_nothing():
    rng = np.random.default_rng(1)
    ends_a, ends_b = (np.union1d(rng.choice(30_000, 9000, replace=False) + 1, [30_000]) for _ in range(2))
    whole, parts = np.array([0]), lanes(ends_a, ends_b, np.array([0]))
    assert len(parts) > 5
    for one, other in zip(merge(ends_a, ends_b, whole), merge(ends_a, ends_b, parts)):
        assert (one == other).all()
