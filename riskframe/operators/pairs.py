"""Concordance over all pairs of rows, from counts per time and score instead of the pairs themselves.

The smoothed concordance adds up, over pairs with ``time_i < time_j``, a weight
times ``sigmoid((f_i - f_j) / WIDTH)``.  The weight belongs to the earlier row:
events count by the inverse square of the censoring curve, censored rows not at
all, and all pairs' weights add up to the number of rows.  With times in whole
days and scores in steps of ``STEP``, a table of rows per day and score is
enough: running sums over days select the later or earlier rows, and a product
with the sigmoid's slope joins every two scores.  The table's size follows from
the range of days and scores, not from the number of rows.
"""

from __future__ import annotations

import numpy as np

WIDTH = 0.1
STEP = 0.01
#: A day and a score as one whole number; scores lie within this many steps of zero.
SCORES = 1 << 24


def places(time: np.ndarray, f: np.ndarray) -> np.ndarray:
    """Each row's place on the grid: its time rounded up to whole days and its score to the nearest step."""
    score = np.clip(np.floor(f / STEP + 0.5), -SCORES // 2, SCORES // 2 - 1)
    return np.ceil(time).astype(np.int64) * SCORES + score.astype(np.int64) + SCORES // 2


def counts(time: np.ndarray, status: np.ndarray, f: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occupied places, rising, with their rows and events."""
    place, at = np.unique(places(time, f), return_inverse=True)
    return place, np.bincount(at, minlength=len(place)), np.bincount(at, status, len(place))


def event_weights(rows: np.ndarray, events: np.ndarray) -> np.ndarray:
    """An event's weight per day, given the rows and events of each day in order of time."""
    at_risk = np.cumsum(rows[::-1])[::-1]
    uncensored = np.cumprod(1 - (rows - events) / at_risk)
    weight = np.divide(1, uncensored**2, out=np.zeros_like(uncensored), where=uncensored > 1e-12)
    pairs = (events * weight * (at_risk - rows)).sum()
    return weight * rows.sum() / pairs if pairs > 0 else np.zeros_like(weight)


def slopes(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Occupied places, and the derivative of the concordance by the score of a censored row and of an event there.

    ``found`` holds the ``counts`` of any parts of the rows.
    """
    place, at = np.unique(np.concatenate([part[0] for part in found]), return_inverse=True)
    rows, events = (np.bincount(at, np.concatenate([part[i] for part in found]), len(place)) for i in (1, 2))
    days, day = np.unique(place // SCORES, return_inverse=True)
    scores, score = np.unique(place % SCORES, return_inverse=True)
    weight = event_weights(np.bincount(day, rows), np.bincount(day, events))
    sigmoid = 1 / (1 + np.exp(np.clip((scores[:, None] - scores) * STEP / WIDTH, -700, 700)))
    bend = sigmoid * (1 - sigmoid) / WIDTH

    def near(values: np.ndarray) -> np.ndarray:
        grid = np.zeros((len(days), len(scores)))
        grid[day, score] = values
        return grid @ bend

    later, earlier = near(rows), near(events * weight[day])
    later = np.cumsum(later[::-1], axis=0)[::-1] - later
    earlier = np.cumsum(earlier, axis=0) - earlier
    pushed_down = -earlier[day, score]
    return place, np.stack([pushed_down, pushed_down + weight[day] * later[day, score]])
