"""Passages of benchmark items inside documents, found by pigeonhole pieces and verified by edit distance."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.store import stored, table

WORDS = re.compile(r"[^\W_]+")
LEAKS = "doc_id bigint, item_id bigint, distance int, start int, end int"
#: Characters of benchmark text searched for in one pass over the documents; more items take more passes.
BLOCK_CHARS = 20_000_000


def normalised(text: str | None) -> str:
    """Letters and digits in lower case, anything between them as one blank."""
    return " ".join(WORDS.findall(text or "")).lower()


def myers(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any substring of ``text``, and where the first such substring ends.

    Bit-parallel: one big integer holds a whole column of the distance table,
    whatever the pattern's length.
    """
    size = len(pattern)
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, score = full, 0, size
    best, end = size, 0
    for at, c in enumerate(text, 1):
        match = masks.get(c, 0)
        vertical = match | down
        horizontal = (((match & up) + up) ^ up) | match
        plus = down | ~(horizontal | up) & full
        minus = up & horizontal
        score += bool(plus & last) - bool(minus & last)
        plus, minus = plus << 1 & full, minus << 1 & full
        up = minus | ~(vertical | plus) & full
        down = plus & vertical
        if score < best:
            best, end = score, at
    return best, end


class Searcher:
    """Looks for items within an edit budget of ``error_rate`` times their length; those under ``min_chars`` as whole words, without edits."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, min_chars: int):
        self.min_chars = min_chars
        self.items = [(item_id, text, int(len(text) * error_rate) if len(text) >= min_chars else 0) for item_id, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                places.setdefault(text[a:b], []).append((n, a))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item id, distance, start, end) of the best match of each item that occurs in a normalised text."""
        best: dict[int, tuple[int, int, int]] = {}
        looked: dict[int, int] = {}
        for last, (size, where) in self.automaton.iter(text):
            for n, offset in where:
                _, item, budget = self.items[n]
                start = last + 1 - size - offset
                if len(item) < self.min_chars:
                    if f" {text[max(0, start - 1):last + 2]} ".find(f" {item} ") >= 0:
                        best.setdefault(n, (0, start, last + 1))
                    continue
                # The region last looked at also covers matches that start up to a budget later.
                if 0 <= start - looked.get(n, start + 1) <= budget or best.get(n, (1,))[0] == 0:
                    continue
                looked[n] = start
                low = max(0, start - budget)
                distance, end = myers(item, text[low:max(0, start + len(item) + 2 * budget)])
                if distance <= budget and distance < best.get(n, (budget + 1,))[0]:
                    back = text[max(0, low + end - len(item) - budget):low + end]
                    best[n] = distance, low + end - myers(item[::-1], back[::-1])[1], low + end
        return [(self.items[n][0], *found) for n, found in sorted(best.items())]


def original_span(text: str, start: int, end: int) -> tuple[int, int]:
    """Span of the words of ``text`` that a span of its normalised form touches."""
    words = list(WORDS.finditer(text))
    begins = list(accumulate((len(w[0].lower()) + 1 for w in words), initial=0))
    return words[bisect_right(begins, start) - 1].start(), words[bisect_right(begins, max(start, end - 1)) - 1].end()


def find_leaks(docs: DataFrame, items: DataFrame, error_rate: float = 0.05, min_chars: int = 25) -> DataFrame:
    """Every (document, benchmark item) pair in which the document holds the whole item, but for few edits.

    An item of n normalised characters may differ by ``error_rate * n`` edits.
    Cut into one piece more than that, at least one piece must occur unchanged:
    one scan of a text finds all pieces of all items, and only the surroundings
    of a hit are compared, by Myers' bit-parallel distance.

    Columns: ``doc_id``, ``item_id``, ``distance`` and ``start``/``end``, the
    span in the text of the item's best match.  Items of under ``min_chars``
    characters must occur as whole words and without edits; whether such a short
    match is a leak is for the caller to decide.  Null and empty texts hold
    nothing, and items without a word are in no text.  Repeated rows give repeated
    results.

    Items go to the tasks in blocks of bounded size, with one pass over the
    documents for each block.
    """
    items = items.select(F.col("item_id").cast("bigint"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        wanted = [(r.item_id, text) for r in rows if (text := normalised(r.text))]
        hits = _scan(texts, sorted(wanted, key=str), error_rate, min_chars)
        found.append(hits if blocks == 1 else stored(hits, "leaks"))
    return reduce(DataFrame.union, found)


def _scan(texts: DataFrame, items: list[tuple[int, str]], error_rate: float, min_chars: int) -> DataFrame:
    wanted = texts.sparkSession.sparkContext.broadcast(items)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        searcher = Searcher(wanted.value, error_rate, min_chars) if wanted.value else None
        for batch in batches:
            rows = [
                (doc_id, item_id, distance, *original_span(text, start, end))
                for doc_id, text in zip(batch["doc_id"].array, batch["text"]) if text and searcher
                for item_id, distance, start, end in searcher.find(normalised(text))
            ]
            frame = pd.DataFrame(rows, columns=["doc_id", "item_id", "distance", "start", "end"])
            yield frame.astype({"doc_id": "Int64", "item_id": "Int64"})

    return texts.mapInPandas(scan, LEAKS)


def find_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
