"""How a book of accounts pays over time: moves between statuses and losses by age.

Both work on monthly rows (ID, MONTHS_BALANCE, status, overdue).  Months are
first reduced to one row per account and month, or one per account, by an
aggregate that also shrinks a very long history before it is shuffled;
repeated rows therefore change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# From the best standing to the worst; the worst of several in one month counts.
STATUS_ORDER = ["X", "C", "0", "1", "2", "3", "4", "5"]


def status_moves(history: DataFrame) -> DataFrame:
    """Moves of accounts from one month's status to the next month's, with each move's share of its start.

    A month without a status breaks the chain: gaps aren't bridged.  Output:
    from_status, to_status, n, share.
    """
    place = F.array_position(F.array(*map(F.lit, STATUS_ORDER)), F.col("status"))
    months = history.groupBy("ID", "MONTHS_BALANCE").agg(F.max(place).cast("int").alias("place"))
    account = Window.partitionBy("ID").orderBy("MONTHS_BALANCE")
    following = months.select(
        "place", F.lead("place").over(account).alias("next"), (F.lead("MONTHS_BALANCE").over(account) - F.col("MONTHS_BALANCE")).alias("gap")
    )
    moves = following.where("gap = 1").groupBy("place", "next").agg(F.count(F.lit(1)).alias("n"))
    names = F.array(*map(F.lit, STATUS_ORDER))
    return moves.select(
        F.element_at(names, F.col("place")).alias("from_status"),
        F.element_at(names, F.col("next")).alias("to_status"),
        "n",
        (F.col("n") / F.sum("n").over(Window.partitionBy("place"))).alias("share"),
    )


def vintages(history: DataFrame) -> DataFrame:
    """Share of accounts that were ever overdue, by opening month and months since then.

    An account opens in its first month and stays in both counts after its
    last, so every opening month has a row for each age up to the present.
    Output: opened, age, n_accounts, n_bad, bad_rate.
    """
    accounts = history.groupBy("ID").agg(
        F.min("MONTHS_BALANCE").alias("opened"), F.min(F.when(F.col("overdue") == 1, F.col("MONTHS_BALANCE"))).alias("turned")
    )
    # At most one row per pair of months is left before ages are spread out.
    groups = accounts.groupBy("opened", "turned").agg(F.count(F.lit(1)).alias("n"))
    ages = groups.select("*", F.explode(F.sequence(F.lit(0), -F.col("opened"))).alias("age"))
    bad = F.coalesce(F.col("turned") <= F.col("opened") + F.col("age"), F.lit(False))
    counts = ages.groupBy("opened", "age").agg(F.sum("n").alias("n_accounts"), F.sum(F.when(bad, F.col("n")).otherwise(0)).alias("n_bad"))
    return counts.select("*", (F.col("n_bad") / F.col("n_accounts")).alias("bad_rate"))
