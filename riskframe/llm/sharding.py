"""Placement of rows on shards by a permutation-filled lookup table."""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.store import table

#: A prime, about 250 times the default number of shards, so that shards differ by well under a percent.
SLOTS = 65_537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[str]:
    """Give every slot a shard: in turns, each claims the first free slot in its own order of preference.

    A shard's order is a walk through all slots from a start and with a stride
    taken from a hash of its name; ``slots`` must be prime for the walk to
    reach all of them.  Shards get equal numbers of slots, but for one, and
    taking a shard away moves few slots besides its own.
    """
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need distinct names, and at least one")
    if slots < len(shards) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime of at least the number of shards")
    walks = []
    for name in shards:
        digest = blake2b(name.encode(), digest_size=16).digest()
        walks.append([int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:], "big") % (slots - 1) + 1])
    owner: list[str | None] = [None] * slots
    left = slots
    while left:
        for name, walk in zip(shards, walks):
            while owner[walk[0]] is not None:
                walk[0] = (walk[0] + walk[1]) % slots
            owner[walk[0]] = name
            left -= 1
            if not left:
                break
    return owner


def place(rows: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard``, from a hash of ``key``; equal keys share a shard, and so do null keys.

    The table has ``slots`` rows whatever the size of the data, so it is
    broadcast and nothing is shuffled.  Columns named ``slot`` or ``shard``
    are replaced.
    """
    owner = rows.sparkSession.createDataFrame(list(enumerate(fill_table(shards, slots))), "slot bigint, shard string")
    slotted = rows.drop("shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)))
    return slotted.join(F.broadcast(owner), "slot").select(*[c for c in slotted.columns if c != "slot"], "slot", "shard")


def shard_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document, out of 256."""
    return place(table(spark, folder, "documents").select("doc_id"), "doc_id", [f"shard-{i:03d}" for i in range(256)])
