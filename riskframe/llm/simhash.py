"""Near-duplicate detection by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.llm.store import stored, table

BITS = 64
#: Shingles hashed at a time, which bounds the memory that one very long text takes.
BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = 4) -> int:
    """Unsigned 64-bit SimHash of a whole text; 0 without words (null and empty texts too).

    Words are runs of characters other than ASCII white space, with A-Z lower
    case.  A shingle is ``words`` of them joined by a blank (a shorter text is
    one shingle), repeats included.  A bit is set where more than half of the
    shingles' XXH64 values (seed 42) have it.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(islice(tokens, i, None) for i in range(words)))) if len(tokens) > words else iter([b" ".join(tokens)])
    hashes = map(partial(xxhash.xxh64_intdigest, seed=42), shingles)
    ones, total = np.zeros(BITS, np.int64), 0
    while len(block := np.fromiter(islice(hashes, BLOCK), dtype=">u8")):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(block)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(texts: Column, words: int = 4) -> Column:
    """SimHash of a text column as a (signed) bigint."""

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.array([fingerprint(t, words) for t in batch], dtype=np.uint64).view(np.int64))

    of.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(of, "bigint")(texts)


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """(first bit, width up to 32) of the fewest segments of which one differs by at most one bit."""
    count = max(2, max_distance // 2 + 1)
    cuts = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _mask(start: int, width: int) -> int:
    """The bits of a segment as a signed 64-bit number."""
    mask = ((1 << width) - 1) << start
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def links(values: DataFrame, max_distance: int = 4) -> DataFrame:
    """Every pair ``a < b`` of distinct fingerprints that differ in at most ``max_distance`` bits, once.

    ``values`` has one bigint column of distinct fingerprints.  Each segment of
    a fingerprint is indexed under its variants with one bit masked: two
    segments that differ by at most one bit share a variant.  An equality join
    on the variants finds the candidates.  Its condition checks the distance,
    and that this variant is the first one the pair shares, so neither false
    candidates nor repeats leave the join.
    """
    value, segments = F.col(values.columns[0]), _segments(max_distance)
    variants = [
        F.shiftrightunsigned(value, start).bitwiseAND(((1 << width) - 1) & ~(1 << bit)).bitwiseOR(F.lit((start + bit) << 32))
        for start, width in segments for bit in range(width)
    ]
    index = values.select(value.alias("value"), F.explode(F.array(*variants)).alias("variant"))
    differ, masked = F.expr("a.value ^ b.value"), F.expr("CAST(a.variant >> 32 AS INT)")
    first, earlier = F.lit(False), F.lit(True)
    for start, width in segments:
        inside = differ.bitwiseAND(F.lit(_mask(start, width)))
        shares = F.when(inside == 0, masked == start).otherwise(inside == F.call_function("shiftleft", F.lit(1).cast("bigint"), masked))
        first = first | (masked.between(start, start + width - 1) & earlier & shares)
        earlier = earlier & (F.bit_count(inside) > 1)
    near = (F.col("a.value") < F.col("b.value")) & (F.bit_count(differ) <= max_distance) & first
    # The index is far larger than Spark estimates from the fingerprints, so it must not be broadcast.
    return index.alias("a").hint("merge").join(index.alias("b"), (F.col("a.variant") == F.col("b.variant")) & near).select(
        F.col("a.value").alias("a"), F.col("b.value").alias("b")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id in the group.  Null and empty texts
    share the fingerprint 0 and so form a group.  Rows with a repeated id keep
    their own fingerprints; a null id is never a ``component_id`` unless its
    group has no other.  Other columns of ``docs`` are not looked at.

    Copies collapse to one fingerprint before anything is joined, so a text that
    makes up a third of the corpus costs no more there than a single document.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), words).alias("value")), "fingerprints")
    values = stored(prints.groupBy("value").agg(F.min("id").alias("first")), "fingerprints")
    groups = connected_components(links(values.select("value"), max_distance))
    rooted = values.join(groups, values.value == groups.node, "left").select("value", "first", F.coalesce("component", "value").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(lowest, "root").select("value", "component_id")
    return prints.join(named, "value").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("value")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four differing bits."""
    return near_duplicates(table(spark, folder, "documents"))
