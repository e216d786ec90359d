"""Survival rows sorted by time and held as numeric blocks, with the sums that boosting steps need.

Fits that share rows, such as the folds of one dataset, form a family.  A block
holds rows of one family within a range of times: their features (one copy of
each row) and which of the family's fits each row trains.  All fits advance
together as matrix products.  Risk sets reach across blocks: a first pass gives
each block's sums of exp(f), those of later blocks are added up, and a second
pass uses the totals.  Rows of one time may span blocks, so a block also reports
the sums at its last time, and the events at its first.

Blocks have a bounded size; a task goes through several.  Where the rows of every
fit are few enough for one task's memory, each fit takes all its steps in a task of
its own.  Else blocks are spread over the cluster and may spill to disk, and a step
collects model-sized sums per block.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.normal import normal_tail
from riskframe.operators import pairs

#: Size of a fit's rows up to which one task holds them all; no block is larger either.
BLOCK_BYTES = 512 << 20
#: Size that a block aims at, however many there are.
PIECE_BYTES = 48 << 20


@dataclass
class Block:
    time: np.ndarray
    status: np.ndarray
    wide: np.ndarray  # rows x features; 0 where missing
    small: np.ndarray  # rows x features that hold only whole numbers up to 255, such as indicators, in a byte each
    is_small: np.ndarray
    gaps: np.ndarray  # features with missing values here
    missing: np.ndarray  # rows x gaps, 1 where missing
    own: np.ndarray  # the family's fits, as places among all cells
    trains: np.ndarray  # rows x own, 1 where the row trains the cell
    bins: np.ndarray | None  # features x rows, from 1; 0 for missing values

    def __post_init__(self):
        self.first = np.flatnonzero(np.concatenate([[True], self.time[1:] != self.time[:-1]]))
        self.ties = np.diff(self.first, append=len(self.time))
        # The last coefficients asked for with their sums, for a block that takes many steps.
        self.last: tuple[np.ndarray, np.ndarray] | None = None

    @property
    def member(self) -> np.ndarray:
        return self.trains.astype(float)

    @property
    def events(self) -> np.ndarray:
        return self.trains * self.status[:, None]

    def column(self, j: int) -> np.ndarray:
        at = np.count_nonzero(self.is_small[:j])
        return self.small[:, at].astype(float) if self.is_small[j] else self.wide[:, j - at]

    def weighted(self, beta: np.ndarray, fill: np.ndarray) -> np.ndarray:
        """Rows x cells: sums of features times their coefficients; ``fill`` stands in for missing values.

        A step changes one coefficient of a fit, so only what changed is added to the sums before.
        """
        changed = None if self.last is None else np.flatnonzero((beta != self.last[0]).any(axis=0))
        if changed is None or len(changed) > 2 * len(beta) or len(changed) > 8:
            f = self.wide @ beta[:, ~self.is_small].T + self.small.astype(float) @ beta[:, self.is_small].T
            f += self.missing @ (beta * fill)[:, self.gaps].T
        else:
            f = self.last[1].copy() if len(changed) else self.last[1]
            for j in changed:
                more = beta[:, j] - self.last[0][:, j]
                f += self.column(j)[:, None] * more
                if j in self.gaps:
                    f += self.missing[:, np.searchsorted(self.gaps, j), None] * (more * fill[:, j])
        self.last = beta, f
        return f

    def centred(self, j: int, mean: float) -> np.ndarray:
        """A feature about its mean, 0 where missing."""
        x = self.column(j) - mean
        if j in self.gaps:
            x *= 1 - self.missing[:, np.searchsorted(self.gaps, j)]
        return x

    def per_time(self, values: np.ndarray) -> np.ndarray:
        """Sums of the rows of each distinct time."""
        return np.add.reduceat(values, self.first, axis=0)

    def products(self, u: np.ndarray) -> np.ndarray:
        """Cells x (features, then 1): sums of feature times u, without filled values."""
        out = np.empty((u.shape[1], len(self.is_small) + 1))
        small = np.zeros((u.shape[1], self.small.shape[1]))
        for at in range(0, len(u), 8192):
            small += u[at:at + 8192].T @ self.small[at:at + 8192].astype(float)
        out[:, :-1][:, ~self.is_small], out[:, :-1][:, self.is_small] = u.T @ self.wide, small
        out[:, -1] = u.sum(axis=0)
        return out

    def lost(self, u: np.ndarray) -> np.ndarray:
        """Cells x features: sums of u where a feature is missing."""
        out = np.zeros((u.shape[1], len(self.is_small)))
        out[:, self.gaps] = u.T @ self.missing
        return out

    def histogram(self, u: np.ndarray, bins: int) -> np.ndarray:
        """Cells x features x (missing, then bins): sums of u."""
        columns = np.ascontiguousarray(u.T)
        return np.stack([[np.bincount(at, v, bins + 1) for v in columns] for at in self.bins], axis=1)


@dataclass
class Predictor:
    """All cells' models as matrices; gives the additive predictor of a block for the block's own cells."""

    intercept: np.ndarray
    sigma: np.ndarray
    beta: np.ndarray
    fill: np.ndarray
    tables: np.ndarray | None

    def __call__(self, block: Block) -> np.ndarray:
        own = block.own
        if self.tables is not None:
            parts = (self.tables[own, j].T[at] for j, at in enumerate(block.bins))
            return sum(parts, np.zeros((len(block.time), len(own)))) + self.intercept[own]
        return block.weighted(self.beta[own], self.fill[own]) + self.intercept[own]


def normal_hazard(z: np.ndarray) -> np.ndarray:
    """Hazard of the standard normal, density over upper tail."""
    tail = normal_tail(z)
    far = z > 25
    return np.where(far, z + 1 / np.where(far, z, 1), np.exp(-0.5 * np.minimum(z * z, 1400)) / math.sqrt(2 * math.pi) / np.maximum(tail, 1e-300))


def aft_slopes(family: str, z: np.ndarray, d: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivative in z of the censored log-likelihood, the scale's own term left out."""
    if family == "weibull":
        e = np.exp(np.minimum(z, 700))
        return d - e, -e
    if family == "loglogistic":
        s = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
        return d - (1 + d) * s, -(1 + d) * s * (1 - s)
    h = normal_hazard(z)
    return -d * z - (1 - d) * h, -d - (1 - d) * h * (h - z)


def families(groups: list[tuple[str, ...]]) -> list[list[str]]:
    """Cells that share rows, directly or through others, given the sets of cells that rows train."""
    found: list[set[str]] = []
    for group in groups:
        joined = [f for f in found if not f.isdisjoint(group)]
        found = [f for f in found if f.isdisjoint(group)] + [set(group).union(*joined)]
    return sorted(sorted(f) for f in found)


def fit_on_blocks(design: DataFrame, features: list[str], cell_col: str, time: str, status: str, fit: Callable[[SortedBlocks], object],
                  cuts: list[list[float]] | None = None):
    """What ``fit`` returns for the sorted blocks of ``design``: tables by cell.

    Where one task can hold the rows of each cell, ``fit`` runs beside them, cell by
    cell in tasks of their own.  Else it runs on the driver, with one or more jobs
    a step.  ``None`` if no row trains any cell.
    """
    many = design.schema[cell_col].dataType.typeName() == "array"
    member = F.col(cell_col) if many else F.array(F.col(cell_col))
    rows = design.select(member.alias("cells"), F.col(time).cast("double").alias("time"), F.col(status).cast("double").alias("status"),
                         F.array(*[F.col(f).cast("double") for f in features]).alias("x")).where(F.size("cells") > 0)
    p, piece = len(features), min(PIECE_BYTES, BLOCK_BYTES)
    # Features that hold only whole numbers up to 255 take a byte each.
    wide = [F.max(~F.col("x")[i].between(0, 255) | (F.col("x")[i] != F.floor(F.col("x")[i]))).alias(f"wide{i}") for i in range(p)]
    counted = rows.groupBy("cells").agg(F.count(F.lit(1)).alias("n"), *wide).collect()
    if not counted:
        return None
    groups, size = {tuple(g["cells"]): g["n"] for g in counted}, Counter()
    small = np.array([not any(g[f"wide{i}"] for g in counted) for i in range(p)])
    row_bytes = 40 + sum(np.where(small, 1, 8))
    for g, n in groups.items():
        size.update(dict.fromkeys(g, n * row_bytes))

    def pack(x: np.ndarray) -> tuple[np.ndarray, ...]:
        """Features as a block keeps them, column by column: wide, small, where missing, and the stumps' bins."""
        empty = np.isnan(x)
        bins = np.zeros((p, 0), np.uint8)
        if cuts is not None:
            bins = np.stack([np.where(empty[:, j], 0, np.searchsorted(cuts[j], x[:, j], side="right") + 1) for j in range(p)])
            bins = bins.astype(np.min_scalar_type(max(map(len, cuts)) + 1))
        x = np.where(empty, 0.0, x)
        return np.asfortranarray(x[:, ~small]), np.asfortranarray(x[:, small].astype(np.uint8)), np.asfortranarray(empty), bins

    def block(time: np.ndarray, status: np.ndarray, packed: tuple[np.ndarray, ...], own: np.ndarray, trains: np.ndarray) -> Block:
        wide, narrow, empty, bins = packed
        gaps = np.flatnonzero(empty.any(axis=0))
        return Block(time, status, wide, narrow, small, gaps, empty[:, gaps].astype(np.uint8), own, trains, None if cuts is None else bins)

    if max(size.values()) <= BLOCK_BYTES:
        return _fit_apart(rows, sorted(size), fit, pack, block, cuts)
    found = families(list(groups))
    cells = [c for family in found for c in family]
    home = {c: i for i, family in enumerate(found) for c in family}
    total = sum(n * (p + 2 * len(found[home[g[0]]])) for g, n in groups.items()) * 8
    cores = design.sparkSession.sparkContext.defaultParallelism
    parts = max(math.ceil(total / piece), min(2 * cores, math.ceil(total / (8 << 20))))
    place = {c: i for i, c in enumerate(cells)}
    own = [np.array([place[c] for c in family]) for family in found]
    trains = np.array([[c in g for c in cells] for g in groups], np.uint8)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[b[name].to_numpy(zero_copy_only=False) for name in ("family", "group", "time", "status")] + [
            b["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, p)] for b in batches if len(b)]
        if not columns:
            return
        family, group, time, status, x = (np.concatenate(c) for c in zip(*columns))
        for one in np.unique(family):
            at = np.flatnonzero(family == one)
            at = at[np.argsort(time[at], kind="stable")]
            yield pa.RecordBatch.from_pylist([{"family": one, **{k: v[at].tobytes() for k, v in (("group", group), ("time", time), ("status", status), ("x", x))}}], schema)

    schema = pa.schema([("family", pa.int32()), *[(k, pa.binary()) for k in ("group", "time", "status", "x")]])

    def load(row) -> Block:
        columns = own[row["family"]]
        return block(np.frombuffer(row["time"]), np.frombuffer(row["status"]), pack(np.frombuffer(row["x"]).reshape(-1, p)), columns,
                     trains[np.frombuffer(row["group"], np.int32)][:, columns])

    number = F.create_map(*[v for i, g in enumerate(groups) for v in (F.array(*map(F.lit, g)), F.lit(i))])
    rows = rows.withColumn("group", number[F.col("cells")]).withColumn("family", F.array(*[F.lit(home[g[0]]) for g in groups])[F.col("group")])
    packed = rows.select("family", "group", "time", "status", "x").repartitionByRange(parts, "family", "time", F.xxhash64("x")).mapInArrow(
        build, "family int, group binary, time binary, status binary, x binary")
    # Range partitioning samples the rows, so the numeric blocks are kept rather than built twice.
    blocks = packed.rdd.mapPartitionsWithIndex(lambda at, found: (((at, i), load(row)) for i, row in enumerate(found)))
    blocks = blocks.coalesce(2 * design.sparkSession.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit(SortedBlocks(blocks, cells, cuts))
    finally:
        blocks.unpersist()


def _fit_apart(rows: DataFrame, cells: list[str], fit: Callable[[SortedBlocks], object], pack: Callable, block: Callable[..., Block],
               cuts: list[list[float]] | None):
    """``fit`` of each cell in a task of its own, which packs the cell's rows as they arrive and holds them as one block."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cell = [], None
        for b in batches:
            if len(b):
                cell = cells[b["cell"][0].as_py()]
                x = b["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(b), -1)
                held.append((*(b[c].to_numpy(zero_copy_only=False) for c in ("time", "status")), *pack(x)))
        if held:
            time, status, *packed, bins = (np.concatenate(c, axis=-1 if i == 5 else 0) for i, c in enumerate(zip(*held)))
            held.clear()
            one = block(time, status, (*packed, bins), np.arange(1), np.ones((len(time), 1), np.uint8))
            yield pa.RecordBatch.from_pylist([{"fit": pickle.dumps(fit(SortedBlocks([((0, 0), one)], [cell], cuts)))}])

    number = F.create_map(*[v for i, c in enumerate(cells) for v in (F.lit(c), F.lit(i))])
    placed = rows.withColumn("cell", F.explode("cells")).select(number[F.col("cell")].alias("cell"), "time", "status", "x")
    placed = placed.repartitionById(len(cells), F.col("cell")).sortWithinPartitions("time", F.xxhash64("x"))
    fits = [pickle.loads(r["fit"]) for r in placed.mapInArrow(train, "fit binary").collect()]
    return tuple({c: v for table in tables for c, v in table.items()} for tables in zip(*fits))


class SortedBlocks:
    """Numbered blocks in order of family and time, as a list or spread over the cluster, and sums over them for every cell."""

    def __init__(self, blocks: list[tuple[tuple[int, int], Block]] | RDD, cells: list[str], cuts: list[list[float]] | None):
        self.blocks, self.cells, self.cuts = blocks, cells, cuts
        self._measure()

    def each(self, sums: Callable[[tuple[int, int], Block], object]) -> list:
        """``sums`` of every block, in order of family and time."""
        if isinstance(self.blocks, list):
            return [(i, sums(i, b)) for i, b in self.blocks]
        return sorted(self.blocks.map(lambda found: (found[0], sums(*found))).collect(), key=lambda found: found[0])

    def total(self, sums: Callable[[tuple[int, int], Block], np.ndarray]) -> np.ndarray:
        """``sums`` of each block's own cells added up over all blocks."""
        return self._spread([part for _, part in self.each(sums)]).sum(axis=0)

    def _spread(self, parts: list[np.ndarray]) -> np.ndarray:
        """Blocks x all cells, from what each block says of its own cells."""
        out = np.zeros((len(parts), len(self.cells), *parts[0].shape[1:]))
        for i, part in enumerate(parts):
            out[i, self.own[i]] = part
        return out

    def _measure(self) -> None:
        """Sizes, means and sums of squares per cell, and where blocks share a time."""
        def sums(_: tuple[int, int], b: Block):
            member, events = b.member, b.events
            return b.own, b.time[0], b.time[-1], events[:b.ties[0]].sum(axis=0), np.hstack([
                b.products(member), b.lost(member), np.stack([np.square(b.column(j)) @ member for j in range(len(b.is_small))], axis=1),
                events.sum(axis=0)[:, None]])

        found = self.each(sums)
        self.order = {index: at for at, (index, _) in enumerate(found)}
        self.own, first, last, at_first, parts = zip(*(s for _, s in found))
        all_sums, at_first = self._spread(parts).sum(axis=0), self._spread(at_first)
        p = (all_sums.shape[1] - 2) // 3
        total, gaps, squares, events = np.split(all_sums, [p + 1, 2 * p + 1, 3 * p + 1], axis=1)
        self.size = total[:, -1]
        seen = self.size[:, None] - gaps
        self.mean = np.divide(total[:, :-1], seen, out=np.zeros_like(gaps), where=seen > 0)
        self.square = squares - seen * self.mean**2
        self.events = events[:, 0]
        # Whether a block goes on with the time that ended the one before, and whether it has one time only.
        self.joined = [p > 0 and self.own[p - 1][0] == self.own[p][0] and last[p - 1] == first[p] for p in range(len(found))]
        self.single = [a == b for a, b in zip(first, last)]
        self.events_after = np.zeros((len(found), len(self.cells)))
        for p in range(len(found) - 2, -1, -1):
            if self.joined[p + 1]:
                self.events_after[p] = at_first[p + 1] + self.single[p + 1] * self.events_after[p + 1]

    def predictor(self, models: dict) -> Predictor:
        own = [models[c] for c in self.cells]
        fill = np.stack([m.fill for m in own])
        tables = None
        if self.cuts is not None:
            at = np.arange(fill.shape[1])
            # A missing value falls into the bin of the value that fills it.
            tables = np.stack([np.hstack([m.tables[at, self._bin(m.fill)][:, None], m.tables]) for m in own])
        return Predictor(np.array([m.intercept for m in own]), np.array([m.sigma for m in own]), np.stack([m.beta for m in own]), fill, tables)

    def _bin(self, values: np.ndarray) -> np.ndarray:
        return np.array([np.searchsorted(c, v, side="right") for c, v in zip(self.cuts, values)])

    def gradient(self, models: dict, family: str, bins: int) -> np.ndarray:
        """Per cell the sums of the negative gradient u times each feature, then of u.

        With stumps: per cell, feature and bin the sum of u and the number of rows.
        """
        state, stumps = self.predictor(models), self.cuts is not None

        def collect(b: Block, u: np.ndarray):
            if stumps:
                return b.histogram(u, bins)
            return b.products(u) + np.pad(b.lost(u) * state.fill[b.own], ((0, 0), (0, 1))) if len(b.gaps) else b.products(u)

        if family == "cox":
            total = self._cox(state, collect)
        elif family == "concordance":
            total = self._concordance(state, collect)
        else:
            def sums(_: tuple[int, int], b: Block):
                sigma = state.sigma[b.own]
                z = (np.log(b.time)[:, None] - state(b)) / sigma
                return collect(b, -aft_slopes(family, z, b.status[:, None])[0] / sigma * b.trains)

            total = self.total(sums)
        if not stumps:
            return total
        if not hasattr(self, "counts"):
            self.counts = self._filled(self.total(lambda _, b: b.histogram(b.member, bins)))
        return np.stack([self._filled(total), self.counts], axis=-1)

    def _filled(self, histogram: np.ndarray) -> np.ndarray:
        """The histogram with the missing values moved to the bins of their cell's means."""
        out = histogram[:, :, 1:].copy()
        for i in range(len(out)):
            out[i, np.arange(out.shape[1]), self._bin(self.mean[i])] += histogram[i, :, 0]
        return out

    def _offsets(self, masses: Callable[[tuple[int, int], Block], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Sums over later blocks, and over rows of earlier blocks that share a block's first time.

        ``masses``: a block's sums per own cell over all its rows, and over those of its last time.
        """
        if len(self.order) == 1:
            return (np.zeros((1, len(self.cells), 1)),) * 2
        totals, at_last = (self._spread(part) for part in zip(*(s for _, s in self.each(masses))))
        later = np.cumsum(totals[::-1], axis=0)[::-1] - totals
        tied = np.zeros_like(at_last)
        for p in range(1, len(tied)):
            if self.joined[p]:
                tied[p] = at_last[p - 1] + self.single[p - 1] * tied[p - 1]
        return later, tied

    def _cox(self, state: Predictor, collect: Callable) -> np.ndarray:
        order, after = self.order, self.events_after

        def mass(b: Block) -> np.ndarray:
            return np.exp(state(b)) * b.trains

        def masses(_: tuple[int, int], b: Block):
            e = mass(b)
            return e.sum(axis=0)[:, None], e[b.first[-1]:].sum(axis=0)[:, None]

        later, tied = self._offsets(masses)

        def sums(index: tuple[int, int], b: Block):
            """The hazard that the block adds, its gradient without that of earlier blocks, and what a unit of theirs takes off."""
            at, e, events = order[index], mass(b), b.events
            risk = np.cumsum(b.per_time(e)[::-1], axis=0)[::-1] + later[at, b.own, 0]
            risk[0] += tied[at, b.own, 0]
            ended = b.per_time(events)
            share = np.divide(ended, risk, out=np.zeros_like(risk), where=ended > 0)
            hazard = np.cumsum(share, axis=0)
            added, more = hazard[-1].copy(), after[at, b.own]
            hazard[-1] += np.divide(more, risk[-1], out=np.zeros_like(more), where=more > 0)
            return added, collect(b, events - e * np.repeat(hazard, b.ties, axis=0)), collect(b, e) if len(order) > 1 else None

        found = [s for _, s in self.each(sums)]
        added, gradient = self._spread([s[0] for s in found]), self._spread([s[1] for s in found])
        if len(found) == 1:
            return gradient[0]
        before = np.cumsum(added, axis=0) - added
        return gradient.sum(axis=0) - np.einsum("bc,bc...->c...", before, self._spread([s[2] for s in found]))

    def _concordance(self, state: Predictor, collect: Callable) -> np.ndarray:
        def occupied(_: tuple[int, int], b: Block):
            f, own = state(b), b.trains > 0
            return {cell: pairs.counts(b.time[own[:, c]], b.status[own[:, c]], f[own[:, c], c]) for c, cell in enumerate(b.own)}

        # Blocks are sorted by time, so together they hold hardly more places than the grid.
        found = [part for _, part in self.each(occupied)]
        slopes = [pairs.slopes([part[c] for part in found if c in part]) for c in range(len(self.cells))]

        def sums(_: tuple[int, int], b: Block):
            f, u = state(b), np.zeros(b.trains.shape)
            for c, cell in enumerate(b.own):
                (place, slope), own = slopes[cell], np.flatnonzero(b.trains[:, c])
                u[own, c] = slope[b.status[own].astype(int), np.searchsorted(place, pairs.places(b.time[own], f[own, c]))]
            return collect(b, u)

        return self.total(sums)

    def newton(self, models: dict) -> tuple[np.ndarray, np.ndarray]:
        """Per cell and feature the first derivative of a Cox model's log-likelihood, and the second with its sign changed.

        The latter is the feature's variance within the risk set, summed over events.
        """
        state, mean, order = self.predictor(models), self.mean, self.order
        p = mean.shape[1]

        def collect(b: Block, u: np.ndarray) -> np.ndarray:
            """Own cells x (u times features, u times their squares) x features."""
            out = np.empty((len(b.own), 2, p))
            for c, cell in enumerate(b.own):
                own = np.ascontiguousarray(u[:, c])
                for j in range(p):
                    x = b.centred(j, mean[cell, j])
                    weighted = own * x
                    out[c, :, j] = weighted.sum(), weighted @ x
            return out

        # Squares averaged over the risk sets of all events are those of the events less what the gradient leaves.
        if not hasattr(self, "event_squares"):
            self.event_squares = self.total(lambda _, b: collect(b, b.events)[:, 1])
        slope, squares = self._cox(state, collect).transpose(1, 0, 2)

        def masses(_: tuple[int, int], b: Block):
            e, last = np.exp(state(b)) * b.trains, b.first[-1]
            out = np.empty((2, len(b.own), p + 1))
            for c, cell in enumerate(b.own):
                for j in range(p + 1):
                    weighted = e[:, c] * b.centred(j, mean[cell, j]) if j < p else e[:, c]
                    out[:, c, j] = weighted.sum(), weighted[last:].sum()
            return out[0], out[1]

        later, tied = self._offsets(masses)

        def averages(index: tuple[int, int], b: Block) -> np.ndarray:
            """Squared averages of the features over the risk set, summed over events."""
            at, e, ended = order[index], np.exp(state(b)) * b.trains, b.per_time(b.events)
            out = np.empty((len(b.own), p))
            for c, cell in enumerate(b.own):
                before, joined = np.broadcast_to(later[at, cell], p + 1), np.broadcast_to(tied[at, cell], p + 1)
                own, seen = np.ascontiguousarray(e[:, c]), ended[:, c] > 0

                def at_risk(j: int, values: np.ndarray) -> np.ndarray:
                    """Sums over the risk sets of the times with events."""
                    found = np.cumsum(b.per_time(values)[::-1])[::-1] + before[j]
                    found[0] += joined[j]
                    return found[seen]

                weight = at_risk(p, own)
                for j in range(p):
                    out[c, j] = ended[seen, c] @ np.square(at_risk(j, own * b.centred(j, mean[cell, j])) / weight)
            return out

        return slope, self.event_squares - squares - self.total(averages)

    def log_time(self) -> list[tuple[float, float]]:
        """Mean and spread of the logarithm of time, per cell."""
        def sums(_: tuple[int, int], b: Block):
            t = np.log(b.time)
            return np.stack([t @ b.trains, (t * t) @ b.trains], axis=1)

        one, two = self.total(sums).T / self.size
        return list(zip(one, np.sqrt(np.maximum(two - one**2, 0))))

    def aft_moments(self, models: dict, family: str) -> np.ndarray:
        """Per cell: rows, and derivatives of the log-likelihood in f / sigma and in log sigma.

        Columns: rows, first in f / sigma, first in log sigma, then second, mixed and second.
        """
        state = self.predictor(models)

        def sums(_: tuple[int, int], b: Block):
            z, d = (np.log(b.time)[:, None] - state(b)) / state.sigma[b.own], b.status[:, None]
            one, two = aft_slopes(family, z, d)
            parts = np.stack([np.ones_like(z), -one, -z * one - d, two, z * two + one, z * z * two + z * one])
            return (parts * b.trains).sum(axis=1).T

        return self.total(sums)
