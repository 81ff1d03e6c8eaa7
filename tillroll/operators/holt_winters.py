"""Additive Holt-Winters per series, fitted in parallel with ``applyInPandas``.

Each series (one branch's daily revenue, at most one row per day) is one
group; the recurrences are sequential in time, so they run in NumPy inside
the group, vectorised over a grid of smoothing parameters.  Spark shuffles the
series rows by key and runs the groups on the executors.

Model (additive trend and season, undamped, period ``m``):

- level  ``l_t = α (y_t − s_{t−m}) + (1 − α)(l_{t−1} + b_{t−1})``
- trend  ``b_t = β (l_t − l_{t−1}) + (1 − β) b_{t−1}``
- season ``s_t = γ (y_t − l_{t−1} − b_{t−1}) + (1 − γ) s_{t−m}``
- forecast ``ŷ_{t+h} = l_t + h b_t + s_{t+h−m(⌊(h−1)/m⌋+1)}``

It starts from the first two seasons (level: first season's mean; trend:
difference of the two seasons' means over ``m``; season: first season minus
its mean) and picks ``(α, β, γ)`` on a fixed grid by the smallest one-step
squared error on the training prefix.  The training prefix has
``floor(0.8 (n − 6))`` rows, the rest of the raw series is the test span.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD = 7
GRID = np.round(np.arange(0.1, 1.0, 0.1), 1)
# Wider and finer near 0, where calm series have their best parameters.
FORECAST_GRID = np.array([0.01, 0.05, 0.1, 0.3, 0.6, 0.9])
RESULT_SCHEMA = (
    "train_rows int, test_rows int, alpha double, beta double, gamma double, test_mae double, test_r2 double, "
    "status string"
)


def _fit(y: np.ndarray, m: int, grid: np.ndarray = GRID) -> tuple[np.ndarray, tuple[float, float, float], np.ndarray, float]:
    """Best parameters on ``y``: final level and trend, the parameters, the season and the squared error."""
    a, b, g = (x.ravel() for x in np.meshgrid(grid, grid, grid, indexing="ij"))
    level = np.full(a.shape, y[:m].mean())
    trend = np.full(a.shape, (y[m:2 * m].mean() - y[:m].mean()) / m)
    season = np.tile(y[:m] - y[:m].mean(), (a.size, 1))
    sse = np.zeros(a.shape)
    for t in range(m, len(y)):
        s_old = season[:, t % m]
        pred = level + trend + s_old
        sse += (y[t] - pred) ** 2
        new_level = a * (y[t] - s_old) + (1 - a) * (level + trend)
        new_trend = b * (new_level - level) + (1 - b) * trend
        season[:, t % m] = g * (y[t] - level - trend) + (1 - g) * s_old
        level, trend = new_level, new_trend
    best = int(np.argmin(sse))
    return np.array([level[best], trend[best]]), (float(a[best]), float(b[best]), float(g[best])), season[best], float(sse[best])


def _r2(y: np.ndarray, p: np.ndarray) -> float | None:
    if len(y) < 2:
        return None
    sse = float(((y - p) ** 2).sum())
    sst = float(((y - y.mean()) ** 2).sum())
    if sst == 0:
        return 1.0 if sse == 0 else 0.0
    return 1 - sse / sst


def fit_series(pdf: pd.DataFrame, by: Sequence[str], m: int = PERIOD) -> pd.DataFrame:
    """Fit one series (a pandas frame of ``date, revenue``) and score its test span."""
    pdf = pdf.sort_values("date")
    y = pdf["revenue"].to_numpy(dtype=float)
    n = len(y)
    n_train = max((4 * (n - 6)) // 5, 0)
    key = {c: pdf[c].iloc[0] for c in by}
    out = dict(key, train_rows=n_train, test_rows=n - n_train, alpha=None, beta=None, gamma=None,
               test_mae=None, test_r2=None, status="ok")
    if n_train < 2 * m:
        out["status"] = "too_short"
    else:
        (level, trend), (a, b, g), season, _ = _fit(y[:n_train], m)
        h = np.arange(1, n - n_train + 1)
        pos = (n_train - 1 + h) % m
        pred = level + h * trend + season[pos]
        actual = y[n_train:]
        out.update(alpha=a, beta=b, gamma=g)
        if len(actual):
            out["test_mae"] = float(np.abs(actual - pred).mean())
            out["test_r2"] = _r2(actual, pred)
    return pd.DataFrame([out])


def holt_winters(series: DataFrame, by: Sequence[str], m: int = PERIOD) -> DataFrame:
    """One row per series: split sizes, chosen parameters, test MAE and R², status."""
    by = list(by)
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in series.schema.fields if f.name in by)
    rows = series.select(*by, "date", "revenue")
    return rows.groupBy(*by).applyInPandas(lambda pdf: fit_series(pdf, by, m), f"{key_schema}, {RESULT_SCHEMA}")


def forecast_series(pdf: pd.DataFrame, by: Sequence[str], horizon: int, m: int = PERIOD) -> pd.DataFrame:
    """The days after one series' last date, from a fit on all its rows; none for under two seasons."""
    pdf = pdf.sort_values("date")
    y = pdf["revenue"].to_numpy(dtype=float)
    n = len(y)
    columns = [*by, "date", "predicted", "alpha", "beta", "gamma", "rmse"]
    if n < 2 * m:
        return pd.DataFrame(columns=columns)
    (level, trend), (a, b, g), season, sse = _fit(y, m, FORECAST_GRID)
    h = np.arange(1, horizon + 1)
    days = [pdf["date"].iloc[-1] + dt.timedelta(days=int(k)) for k in h]
    return pd.DataFrame({**{c: pdf[c].iloc[0] for c in by}, "date": days, "predicted": level + h * trend + season[(n - 1 + h) % m],
                         "alpha": a, "beta": b, "gamma": g, "rmse": float(np.sqrt(sse / (n - m)))}, columns=columns)


def holt_winters_forecast(series: DataFrame, by: Sequence[str], horizon: int = 7) -> DataFrame:
    """Revenue of the next ``horizon`` days per series, floored at 0 and in cents, with the fitted parameters."""
    by = list(by)
    keys = ", ".join(f"{c} {series.schema[c].dataType.simpleString()}" for c in by)
    found = series.select(*by, "date", "revenue").groupBy(*by).applyInPandas(
        lambda pdf: forecast_series(pdf, by, horizon),
        f"{keys}, date date, predicted double, alpha double, beta double, gamma double, rmse double")
    return found.select(*by, "date", F.round(F.greatest("predicted", F.lit(0.0)), 2).alias("predicted_revenue"),
                        "alpha", "beta", "gamma", "rmse")
