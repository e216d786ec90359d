"""Repeatable randomness that does not depend on partitioning.

``rand()`` depends on the partition a row lands in, so every draw here is a
hash of a seed and a stable row key instead.  The expression is also easy to
state in other SQL engines, which lets tests reproduce splits exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def seeded_uniform(seed: int | str, key: Column | str) -> Column:
    """Uniform draw in (0, 1) from the first 32 bits of md5('<seed>:<key>')."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))
    top32 = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (top32 + F.lit(0.5)) / F.lit(TWO_POW_32)


def seeded_uniform_sql(seed: int | str, key_sql: str) -> str:
    """The same draw as DuckDB SQL text, for cross-engine checks."""
    return (
        f"((CAST(CAST('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8) AS BIGINT)"
        f" AS DOUBLE) + 0.5) / 4294967296)"
    )
