"""Running sums and seeded ranks that do not funnel a whole group into one task.

A window ``PARTITION BY g ORDER BY x`` runs each group in a single task; when
one group holds a third of all rows that task becomes the job.  The helpers
here split every group into buckets along the ordering key (ranges between
approximate quantiles of the key), compute bucket totals (a small table:
groups x buckets), turn those into offsets with a window over the small
table, and finish with a window per (group, bucket).
Equal keys always share a bucket, so running sums that include ties stay
exact.

``seeded_rank`` orders rows by a hash-derived uniform; because the key is
uniform on (0, 1) its buckets need no quantile pass at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.random import seeded_uniform

BUCKETS_CONF = "riskframe.running.buckets"
DEFAULT_BUCKETS = 16


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets is not None:
        return max(1, int(buckets))
    return int(df.sparkSession.conf.get(BUCKETS_CONF, str(DEFAULT_BUCKETS)))


def running_sum(
    df: DataFrame,
    by: list[str],
    order: str,
    sums: dict[str, str],
    descending: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Add, per group ``by``, inclusive running sums ordered by ``order``.

    ``sums`` maps output column -> input column.  Rows with equal ``order``
    get the same value (the sum over all rows with key <= theirs, or >= with
    ``descending``).  ``order`` must not be NULL.
    """
    nb = _buckets(df, buckets)
    key = F.col(order)
    if nb <= 1:
        w = Window.partitionBy(*by).orderBy(key.desc() if descending else key.asc())
        w = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return df.select("*", *[F.sum(c).over(w).alias(o) for o, c in sums.items()])

    probs = [i / nb for i in range(1, nb)]
    # One set of cut points for all groups: a single aggregate with a bounded
    # buffer, and at most nb - 1 doubles on the driver.  Buckets are ranges of
    # the key, so running sums stay exact inside every group.
    cut_values = df.agg(F.percentile_approx(key, probs, 1000).alias("_cuts")).first()[0] or []
    cut_values = sorted({float(c) for c in cut_values if c is not None})
    # Bucket = number of cut points below the key, as a plain sum (at most nb - 1 terms).
    bucket = F.lit(0)
    for c in cut_values:
        bucket = bucket + F.when(key.cast("double") > F.lit(c), 1).otherwise(0)
    if descending:
        bucket = F.lit(nb) - bucket
    with_bucket = df.withColumn("_bucket", bucket)

    totals = with_bucket.groupBy(*by, "_bucket").agg(
        *[F.sum(c).alias(f"_tot_{o}") for o, c in sums.items()]
    )
    wb = (
        Window.partitionBy(*by)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = totals.select(
        *by,
        "_bucket",
        *[(F.sum(f"_tot_{o}").over(wb) - F.col(f"_tot_{o}")).alias(f"_off_{o}") for o in sums],
    )
    inner = Window.partitionBy(*by, "_bucket").orderBy(key.desc() if descending else key.asc())
    inner = inner.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    joined = with_bucket.join(offsets, on=[*by, "_bucket"], how="left")
    return joined.select(
        *df.columns,
        *[(F.sum(c).over(inner) + F.col(f"_off_{o}")).alias(o) for o, c in sums.items()],
    )


def seeded_rank(
    df: DataFrame,
    by: list[str],
    seed: int | str,
    key: str = "row_id",
    buckets: int | None = None,
    tie: list[str] | None = None,
) -> DataFrame:
    """Add ``_rank`` (0-based position in seeded order) and ``_n`` (group size).

    The order is by ``seeded_uniform(seed, key)``, ties by ``key`` and then by
    the ``tie`` columns (ascending, NULL first); it depends only on the seed
    and the row values, never on partitioning.
    """
    nb = _buckets(df, buckets) * 4
    ranked = df.withColumn("_u", seeded_uniform(seed, key))
    ranked = ranked.withColumn("_bucket", F.floor(F.col("_u") * nb).cast("int"))
    counts = ranked.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    wb = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    offsets = counts.select(
        *[F.col(c).alias(f"_k_{i}") for i, c in enumerate(by)],
        F.col("_bucket").alias("_kb"),
        (F.sum("_cnt").over(wb) - F.col("_cnt")).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(*by)).alias("_n"),
    )
    # Null-safe keys so a NULL group still finds its offsets.
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{i}")) for i, c in enumerate(by)]
    cond.append(F.col("_bucket") == F.col("_kb"))
    joined = ranked.join(offsets, on=cond, how="inner")
    inner = Window.partitionBy(*by, "_bucket").orderBy("_u", key, *[F.col(c).asc_nulls_first() for c in (tie or [])])
    return joined.select(
        *df.columns,
        (F.row_number().over(inner) - 1 + F.col("_off")).cast("long").alias("_rank"),
        F.col("_n"),
    )
