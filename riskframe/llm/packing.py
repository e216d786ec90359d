"""Packing of tokenised documents into fixed windows by non-negative least squares."""

from __future__ import annotations

import os
from array import array
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.store import stored, table
from riskframe.llm.vocabulary import encoder

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
#: Ranks are counted within (length, bucket) cells of about this many pieces, so that no common length fills one task.
CELL_ROWS = 500
#: Pieces handed to Spark at a time: they are in memory four times over on the way, as rows, frame and Arrow on both sides.
FRAME_ROWS = 1_000


def token_pieces(docs: DataFrame, tokenizer_file: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Documents as token pieces of at most ``window`` ids: full windows, then the rest.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit).
    ``end_id`` closes each document, so a null or empty text is one piece of
    one id.  The string of a special token inside a text becomes that token's id.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary.value, special=True)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                ids = array("I", encode(text or ""))
                ids.append(end_id)
                total, data = len(ids), ids.tobytes()
                rows += [(doc_id, at, min(window, total - at), total, data[4 * at:4 * (at + window)]) for at in range(0, total, window)]
                if len(rows) >= FRAME_ROWS:
                    yield _frame(rows)
                    rows = []
            yield _frame(rows)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInPandas(cut, PIECES)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"])
    return frame.assign(doc_id=frame["doc_id"].astype("Int64"))


def combinations(window: int, stride: int) -> list[tuple[int, ...]]:
    """Ways to fill a window exactly with one, two or three lengths, one of three being a multiple of ``stride``."""
    pairs = [(window - b, b) for b in range(1, window // 2 + 1)]
    triples = {tuple(sorted((a, b, window - a - b), reverse=True)) for a in range(stride, window - 1, stride) for b in range(1, (window - a) // 2 + 1)}
    return [(window,), *pairs, *sorted(triples)]


def repeat_counts(columns: list[tuple[int, ...]], histogram: dict[int, int], sweeps: int = 25) -> list[float]:
    """Non-negative least squares: how often to use each combination so that together they match the histogram.

    Coordinate descent: each combination in turn takes the count that leaves
    the least squared residual, held at zero or above.
    """
    residual = {length: float(histogram.get(length, 0)) for column in columns for length in column}
    uses = [(j, sorted((length, column.count(length)) for length in set(column))) for j, column in enumerate(columns)]
    uses = [(j, use, sum(n * n for _, n in use)) for j, use in uses if all(histogram.get(length) for length, _ in use)]
    counts = [0.0] * len(columns)
    for _ in range(sweeps):
        for j, use, square in uses:
            step = max(-counts[j], sum(n * residual[length] for length, n in use) / square)
            if step:
                counts[j] += step
                for length, n in use:
                    residual[length] -= n * step
    return counts


def plan(histogram: dict[int, int], window: int = 1024, stride: int = 32) -> list[tuple[tuple[int, ...], int]]:
    """(lengths of one sequence, number of such sequences) covering every piece of the histogram exactly once.

    Least-squares counts are rounded down to what is left of each length.  The
    residual is packed greedily: the largest length left, then the largest that
    still fits, repeated as often as the lengths last.  Each greedy pattern uses
    up a length, so the plan's size depends on the window alone, not the data.
    """
    left = {length: n for length, n in histogram.items() if n}
    out = []
    columns = combinations(window, stride)
    counts = repeat_counts(columns, left)

    def take(pattern: tuple[int, ...], most: int) -> None:
        times = min([most, *(left.get(length, 0) // pattern.count(length) for length in set(pattern))])
        if times > 0:
            out.append((pattern, times))
            for length in pattern:
                left[length] -= times

    for j in sorted(range(len(columns)), key=lambda j: -counts[j]):
        if counts[j] >= 1:
            take(columns[j], int(counts[j]))
    lengths = sorted(length for length, n in left.items() if n)
    while lengths:
        pattern, gap, used = [], window, {}
        at = len(lengths)
        while gap and (at := bisect_right(lengths, gap, hi=at)):
            length = lengths[at - 1]
            fits = min(gap // length, left[length])
            pattern += [length] * fits
            gap -= fits * length
            at -= 1
        take(tuple(pattern), 1 << 62)
        lengths = [length for length in lengths if left[length]]
    return out


def pack(pieces: DataFrame, window: int = 1024, stride: int = 32) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` needs ``doc_id``, ``start`` and ``length`` (1 to ``window``);
    other columns are carried along.  Sequences are gapless from offset 0 and
    hold at most ``window`` ids.  An empty input gives an empty result.

    Only the histogram of lengths, at most ``window`` numbers, reaches the
    driver.  Its plan says which ranks of a length go into which sequences;
    pieces are ranked within small (length, hash bucket) cells whose offsets
    come from the cells' counts.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs, sequence = [], 0
    used = dict.fromkeys(histogram, 0)
    for pattern, times in plan(histogram, window, stride):
        offset = 0
        for length in sorted(set(pattern), reverse=True):
            each = pattern.count(length)
            runs.append((length, used[length], used[length] + each * times, each, sequence, offset))
            used[length] += each * times
            offset += each * length
        sequence += times
    buckets = max(1, max(histogram.values(), default=0) // CELL_ROWS)
    cells = pieces.withColumn("__bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    sizes = cells.groupBy("length", "__bucket").count()
    before = Window.partitionBy("length").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "__bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    inside = Window.partitionBy("length", "__bucket").orderBy("doc_id", "start")
    ranked = cells.withColumn("__in_cell", F.row_number().over(inside) - 1).join(sizes, ["length", "__bucket"])
    ranked = ranked.withColumn("__rank", F.col("__before") + F.col("__in_cell"))
    # One row for each length of each pattern: bounded by the window, whatever the corpus.
    slots = F.broadcast(spark.createDataFrame(runs, "__length bigint, __from bigint, __to bigint, __each bigint, __sequence bigint, __offset bigint"))
    inside_run = (F.col("length") == F.col("__length")) & (F.col("__rank") >= F.col("__from")) & (F.col("__rank") < F.col("__to"))
    nth = F.col("__rank") - F.col("__from")
    return ranked.join(slots, inside_run).select(
        *pieces.columns,
        (F.col("__sequence") + F.floor(nth / F.col("__each"))).cast("bigint").alias("sequence_id"),
        (F.col("__offset") + nth % F.col("__each") * F.col("length")).cast("bigint").alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, window: int = 1024) -> DataFrame:
    """Every piece of every document with its place and the checksum of its ids.

    ``tokenizer_file`` defaults to the byte-level vocabulary in the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(docs, file, window).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces, "pieces"), window).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(table(spark, folder, "documents"))
