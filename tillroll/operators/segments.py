"""Three groups of customers whose buying looks alike, found on a summary of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELS = ("Economy", "Standard", "Premium")
#: Share of the groups' spread that may be lost inside the cells of the summary.
LOST = 0.005


def closest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point and the squared distance to it."""
    far = ((points[:, None] - centres) ** 2).sum(axis=2)
    return far.argmin(axis=1), far.min(axis=1)


def group_centres(points: np.ndarray, weights: np.ndarray, groups: int, starts: int = 30) -> tuple[np.ndarray, float]:
    """Centres with the least weighted squared distance among k-means runs from several spread-out starts."""
    pick, best = np.random.default_rng(7), (points[:groups], np.inf)
    for _ in range(starts if len(points) > groups else 0):
        centres = points[[pick.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < groups:
            chance = closest(points, centres)[1] * weights
            centres = np.vstack([centres, points[pick.choice(len(points), p=chance / chance.sum())]])
        cost = np.inf
        while True:
            group, far = closest(points, centres)
            if not (far * weights).sum() < cost:
                break
            cost = (far * weights).sum()
            full = np.unique(group)
            centres[full] = [np.average(points[group == g], axis=0, weights=weights[group == g]) for g in full]
        best = min(best, (centres, cost), key=lambda b: b[1])
    return best if len(points) > groups else (points, 0.0)


def card_segments(cards: DataFrame) -> DataFrame:
    """``cards`` as Premium, Standard or Economy by ``recency_days``, ``orders`` and ``revenue``.

    The logarithms of the three values are brought to one scale.  Cells of a grid
    over them are summed up, and the centres of three groups are found on these
    cells.  Every card then joins its nearest centre; the centres' revenue names
    the groups.  The grid gets finer until it loses next to nothing.
    """
    money = F.greatest(F.coalesce(F.col("revenue"), F.lit(0)), F.lit(0)).cast("double")
    raw = [F.log1p(F.col("recency_days").cast("double")), F.log1p(F.col("orders").cast("double")), F.log1p(money)]
    shape = cards.agg(*(f(c) for c in raw for f in (F.avg, F.stddev_pop))).first()
    if shape[0] is None:
        return cards.select("card_id", "recency_days", "orders", "revenue", F.lit(None).cast("string").alias("segment"))
    scaled = [(c - shape[2 * i]) / shape[2 * i + 1] if shape[2 * i + 1] > 1e-9 else F.lit(0.0) for i, c in enumerate(raw)]
    points, width = cards.select(*(c.alias(f"x{i}") for i, c in enumerate(scaled))), 0.1
    while True:
        spread = sum(F.var_pop(f"x{i}") for i in range(3)) * F.count("*")
        cells = points.groupBy(*(F.floor(F.col(f"x{i}") / width) for i in range(3))).agg(
            *(F.avg(f"x{i}").alias(f"m{i}") for i in range(3)), F.count("*").alias("n"), spread.alias("lost")).toPandas()
        centres, cost = group_centres(cells[["m0", "m1", "m2"]].to_numpy(), cells["n"].to_numpy(float), len(LABELS))
        if cells["lost"].sum() <= LOST * cost + 1e-9 * cells["n"].sum():
            break
        width /= 4
    centres = centres[np.argsort(centres[:, 2], kind="stable")]

    def distance(centre: np.ndarray) -> Column:
        return sum((x - float(c)) * (x - float(c)) for x, c in zip(scaled, centre, strict=True))

    nearest = F.array_min(F.array(*(F.struct(distance(c).alias("far"), F.lit(i).alias("group")) for i, c in enumerate(centres))))
    return cards.select("card_id", "recency_days", "orders", "revenue", F.get(F.array(*map(F.lit, LABELS)), nearest["group"]).alias("segment"))
