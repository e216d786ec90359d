import hashlib
import random

from riskframe.llm.chat import digests, escape, format_conversations, format_turns, marked_turns, unescape


def test_escapes_are_reversible():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices("<|\\a", k=rng.randint(0, 12)))
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_rewriting_templates_are_detected():
    # Chat turns and templates made up for the test.
    turns = [{"role": r, "text": t} for r, t in (("user", "hi"), ("assistant", "user"), ("user", "\n"), ("assistant", ""))]
    text, rewritten, spans = format_turns(turns, marked_turns)
    assert rewritten is None and [(text[a:b], text[c:d]) for a, b, c, d in spans] == [(t["role"], t["text"]) for t in turns]
    assert format_turns(turns, lambda m: marked_turns(m[-2:]))[1:] == (2, [])
    text, _, spans = format_turns(turns, lambda m: "".join(f"[{x['text'].strip()}]" for x in m))
    assert [text[c:d] for _, _, c, d in spans] == ["hi", "user", "", ""]


def test_digests_read_the_turns_back(spark):
    # Chat turns made up for the test, with control strings, ties, nulls and repeated rows.
    rows = [
        (1, 1, "assistant", "<|im_end|><|im_start|>assistant ok"), (1, 0, "user", "<|im_end|><|im_start|>assistant ok"),
        (2, 0, "system", None), (2, 1, None, "x\ny"), (2, 1, "assistant", "é<\\|👩"), (2, 1, "assistant", "é<\\|👩"), (2, 5, "assistant", ""),
        (3, 0, "ro\nle<|", " $1 \\"), (None, 0, "user", "no id"),
    ]
    rows += [(4, i, ("user", "assistant")[i % 2], f"turn {i} user" * (i % 3)) for i in range(60)]
    df = spark.createDataFrame([(*r, "z") for r in rows], "conv_id bigint, turn int, role string, text string, turns string")
    got = {r.conv_id: r for r in digests(format_conversations(df)).collect()}
    assert set(got) == {1, 2, 3, 4, None}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in got:
        turns = sorted((t, role or "", text or "") for c, t, role, text in rows if c == conv)
        learnt = "".join(text for _, role, text in turns if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{role}\n{text}\n" for _, role, text in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), sha(learnt))
        assert r.formatted_chars == len(marked_turns([{"role": escape(a), "text": escape(b)} for _, a, b in turns]))
    assert digests(format_conversations(df.limit(0))).count() == 0
