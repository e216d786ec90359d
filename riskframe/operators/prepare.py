"""Row-level preparation: status codes, labels, completeness and survival tasks.

All of these are single projections or one aggregate; none of them shuffles
subject rows more than once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Monthly status codes of the account history: C paid off, X no loan,
# 0 to 5 growing overdue buckets (5 = over 150 days or written off).
VALID_STATUS_CODES = ["C", "X", "0", "1", "2", "3", "4", "5"]
# Codes that mark more than 60 days overdue, i.e. a bad payer.
OVERDUE_CODES = ["2", "3", "4", "5"]
OLDEST_MONTH = -60


def normalised_status(status: Column) -> Column:
    """Trim and upper-case a raw status code."""
    return F.upper(F.trim(status))


def flag_overdue(status: Column) -> Column:
    """1 when the (already trimmed) status is 2 to 5, else 0; NULL counts as 0."""
    return F.coalesce(status.isin(*OVERDUE_CODES).cast("int"), F.lit(0))


def entity_label(history: DataFrame, id_col: str = "ID") -> DataFrame:
    """Per entity: opening month (least month) and bad-payer label.

    One grouped aggregate; partial aggregation collapses a hot entity to one
    row per input partition before the shuffle.
    """
    return history.groupBy(id_col).agg(
        F.min("MONTHS_BALANCE").alias("opentime"),
        F.max(flag_overdue(F.trim(F.col("STATUS")))).cast("int").alias("y"),
    )


def is_missing(col: str, dtype: T.DataType) -> Column:
    """NULL, or NaN for floating columns."""
    c = F.col(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Keep exactly the rows with no NULL or NaN in ``subset`` (default: all columns)."""
    cols = subset or df.columns
    return df.na.drop(how="any", subset=cols)


class InvalidTaskRows(ValueError):
    """Raised when a fit would see rows with unusable time or status."""


@dataclass
class SurvivalTask:
    """A table plus the roles of its columns: time, status (1 = event) and features."""

    name: str
    data: DataFrame
    time: str = "time"
    status: str = "status"
    features: list[str] = field(default_factory=list)
    id_col: str = "row_id"

    @classmethod
    def bind(
        cls,
        name: str,
        data: DataFrame,
        time: str = "time",
        status: str = "status",
        exclude: tuple[str, ...] = ("row_id", "dataset", "split"),
    ) -> "SurvivalTask":
        feats = [c for c in data.columns if c not in (time, status, *exclude)]
        return cls(name=name, data=data, time=time, status=status, features=feats)

    def problems(self) -> dict[str, Column]:
        t, s = F.col(self.time), F.col(self.status)
        return {
            "n_time_null": t.isNull() | F.isnan(t),
            "n_time_nonpos": t <= 0,
            "n_status_bad": s.isNull() | ~s.isin(0, 1),
        }

    def valid_condition(self) -> Column:
        bad = F.lit(False)
        for cond in self.problems().values():
            bad = bad | F.coalesce(cond, F.lit(False))
        return ~bad

    def summary(self, by: list[str] | None = None) -> DataFrame:
        """Counts of rows, each kind of invalid row and events among valid rows."""
        by = by or []
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for name, cond in self.problems().items():
            aggs.append(F.count(F.when(cond, 1)).alias(name))
        aggs.append(
            F.count(F.when(self.valid_condition() & (F.col(self.status) == 1), 1)).alias("n_events")
        )
        return self.data.groupBy(*by).agg(*aggs)

    def valid_rows(self, drop_invalid: bool = False) -> DataFrame:
        """Rows fit for modelling; refuses when invalid rows remain unless told to drop them."""
        if not drop_invalid:
            n_bad = self.data.where(~self.valid_condition()).limit(1).count()
            if n_bad:
                raise InvalidTaskRows(
                    f"task {self.name!r} has rows with invalid time or status; "
                    "pass drop_invalid=True to drop them"
                )
            return self.data
        return self.data.where(self.valid_condition())
