"""Embedding vectors as whole numbers, so that sums and products over them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scaled components from here on count as not finite; products with row counts stay within 64 bits below it.
LARGEST = 2.0**31


def whole_vectors(rows: DataFrame, scale: int, shift: int = 0) -> DataFrame:
    """``vec_id`` and ``x``: ``floor(scale * component) + shift`` for each component of ``embedding``.

    Rows without a vector, or whose vector holds a null, NaN or infinite
    component, are left out.
    """
    usable = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) * scale < LARGEST))
    return (
        rows.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("v"))
        .where(F.col("v").isNotNull() & usable)
        .select("vec_id", F.transform("v", lambda c: F.floor(c * scale) + shift).alias("x"))
    )


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Lists of ``width`` numbers each, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
