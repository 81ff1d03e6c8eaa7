"""Grouped linear least squares and ridge regression, one small model per series.

Spark does the heavy part: one aggregate per series (or one running window
per fold) sums the weighted moments ``Σw, Σw·x, Σw·y, Σw·x·xᵀ, Σw·x·y``.  A
vectorised pandas UDF then solves each series' small system (at most 6×6) on
the executors; no rows and no model pass through the driver.

The fit minimises ``Σ wᵢ (yᵢ − b − xᵢ·β)² + α‖β‖²`` with a free, unpenalised
intercept.  With weighted means and centred moments ``β = (Sxx + αI)⁻¹ Sxy``
and ``b = ȳ − x̄·β``.  For ``α = 0`` a rank-deficient system (a constant
feature in a short series) takes the minimum-norm solution, from the
pseudo-inverse of the centred moments.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Variances and scaled eigenvalues below this fraction of the largest possible
# count as zero; far above rounding noise, far below real variation.
RANK_TOLERANCE = 1e-12


def moment_columns(features: Sequence[str], target: str, weight: str | None = None) -> list[Column]:
    """Expressions of the moments, in the layout ``solve_moments`` expects.

    Layout: ``Σw, Σw·x_j (k), Σw·y, Σw·x_j·x_l (j ≤ l), Σw·x_j·y (k), Σw·y²``.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    x = [F.col(f).cast("double") for f in features]
    y = F.col(target).cast("double")
    terms = [w] + [w * xi for xi in x] + [w * y]
    terms += [w * x[j] * x[l] for j in range(len(x)) for l in range(j, len(x))]
    terms += [w * xi * y for xi in x] + [w * y * y]
    return terms


def grouped_moments(rows: DataFrame, by: Sequence[str], features: Sequence[str], target: str,
                    weight: str | None = None) -> DataFrame:
    """``*by, n, moments``: one aggregate (one shuffle of partial sums) per series."""
    sums = [F.sum(t) for t in moment_columns(features, target, weight)]
    return rows.groupBy(*by).agg(F.count("*").alias("n"), F.array(*sums).alias("moments"))


def running_moments(rows: DataFrame, by: Sequence[str], order: str, features: Sequence[str], target: str,
                    weight: str | None = None) -> DataFrame:
    """Rows with ``n`` and ``moments`` of all earlier rows of their series (walk-forward folds)."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.sum(t).over(w) for t in moment_columns(features, target, weight)]
    return rows.withColumns({"n": F.count("*").over(w), "moments": F.array(*sums)})


def _minimum_norm(cxx: np.ndarray, cxy: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """The shortest solution of ``cxx @ beta = cxy``.

    Features may differ by many orders of magnitude, so rank is judged on
    features scaled to unit variance.  ``squares`` are their uncentred sums of
    squares, against which the variance of a constant feature is rounding noise.
    """
    beta = np.zeros(len(cxy))
    varies = np.diag(cxx) > RANK_TOLERANCE * squares
    if not varies.any():
        return beta
    scale = 1 / np.sqrt(np.diag(cxx)[varies])
    vals, vecs = np.linalg.eigh(cxx[np.ix_(varies, varies)] * np.outer(scale, scale))
    keep = vals > RANK_TOLERANCE * vals.max()
    found = scale * (vecs[:, keep] @ ((vecs[:, keep].T @ (scale * cxy[varies])) / vals[keep]))
    if not keep.all():
        free, _ = np.linalg.qr(scale[:, None] * vecs[:, ~keep])
        found = found - free @ (free.T @ found)
    beta[varies] = found
    return beta


def _solve_one(m: np.ndarray, k: int, alpha: float) -> np.ndarray:
    sw = m[0]
    sx = m[1:1 + k]
    sy = m[1 + k]
    tri = m[2 + k:2 + k + k * (k + 1) // 2]
    sxy = m[2 + k + k * (k + 1) // 2:2 + 2 * k + k * (k + 1) // 2]
    sxx = np.zeros((k, k))
    iu = np.triu_indices(k)
    sxx[iu] = tri
    sxx = sxx + np.triu(sxx, 1).T
    xbar, ybar = sx / sw, sy / sw
    cxx = sxx - np.outer(sx, sx) / sw
    cxy = sxy - sx * sy / sw
    if alpha > 0:
        beta = np.linalg.solve(cxx + alpha * np.eye(k), cxy)
    else:
        beta = _minimum_norm(cxx, cxy, np.diag(sxx))
    return np.concatenate([[ybar - xbar @ beta], beta])


def _solver(k: int, alpha: float):
    @F.pandas_udf("array<double>")
    def solve(moments: pd.Series) -> pd.Series:
        out = []
        for m in moments:
            if m is None:
                out.append(None)
                continue
            arr = np.asarray(m, dtype=float)
            if arr[0] <= 0 or not np.all(np.isfinite(arr)):
                out.append(None)
                continue
            out.append(_solve_one(arr, k, alpha).tolist())
        return pd.Series(out)

    return solve


def solve_moments(moments: Column | str, k: int, alpha: float = 0.0) -> Column:
    """``[b, β₁ … β_k]`` of each row's moments (NULL when there are no rows)."""
    m = F.col(moments) if isinstance(moments, str) else moments
    return _solver(k, float(alpha))(m)


def predict(coef: Column | str, features: Sequence[str]) -> Column:
    """``b + x·β`` with ``coef = [b, β…]``."""
    c = F.col(coef) if isinstance(coef, str) else coef
    expr = c.getItem(0)
    for j, f in enumerate(features, start=1):
        expr = expr + c.getItem(j) * F.col(f).cast("double")
    return expr


def fit_grouped(rows: DataFrame, by: Sequence[str], features: Sequence[str], target: str,
                weight: str | None = None, alpha: float = 0.0) -> DataFrame:
    """``*by, n, coef``: one fitted model per series."""
    mom = grouped_moments(rows, by, features, target, weight)
    return mom.select(*by, F.col("n").cast("int").alias("n"), solve_moments("moments", len(features), alpha).alias("coef"))


def regression_metrics(scored: DataFrame, by: Sequence[str], actual: str = "actual", predicted: str = "predicted"
                       ) -> DataFrame:
    """Unweighted MAE, RMSE, MAPE (zero actuals left out) and R² per group.

    R² is ``1 − SSE/SST`` around the scored rows' own mean; with ``SST = 0``
    it is 1 for an exact fit and 0 otherwise, and it is NULL below two rows.
    """
    err = F.col(actual) - F.col(predicted)
    g = scored.groupBy(*by).agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (100 * F.avg(F.when(F.col(actual) != 0, F.abs(err / F.col(actual))))).alias("mape"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(actual) * F.count("*")).alias("_sst"),
    )
    r2 = (
        F.when(F.col("rows") < 2, F.lit(None).cast("double"))
        .when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, 1.0).otherwise(0.0))
        .otherwise(1 - F.col("_sse") / F.col("_sst"))
    )
    return g.select(*by, "rows", "mae", "rmse", "mape", r2.alias("r2"))
