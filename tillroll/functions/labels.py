"""Business labels: price category, payment type, revenue segment, churn tier.

Each label is a ``when`` chain.  A NULL input falls through to the last branch,
exactly like the SQL ``CASE`` it replaces: a NULL price is Premium, a NULL or
unknown payment is Cash, a missing mean rating is low risk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price category cut-offs: below the first is Budget, below the second Medium.
PRICE_CUTS = (30, 70)
# Payment methods counted as digital; every other method is Cash.
DIGITAL_METHODS = ("Ewallet", "Credit card")
# Revenue segment cut-offs: above the first Premium, above the second Standard.
SEGMENT_CUTS = (80000, 60000)
# Churn tiers by mean customer rating: (upper bound, level, score, advice).
# The last tier has no bound and also takes a missing rating.
CHURN_TIERS = (
    (6.0, "Высокий", 80, "Срочно: программа лояльности"),
    (7.0, "Средний", 50, "Рекомендация: скидочные купоны"),
    (None, "Низкий", 20, "Стандартное обслуживание"),
)
# Half-width of the forecast band, as a fraction of the prediction.
FORECAST_BAND = 0.15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_category(price: Column | str, cuts: Sequence[float] = PRICE_CUTS) -> Column:
    """'Budget' below ``cuts[0]``, 'Medium' below ``cuts[1]``, else 'Premium'."""
    p = _col(price)
    return F.when(p < cuts[0], "Budget").when(p < cuts[1], "Medium").otherwise("Premium")


def payment_type(method: Column | str, digital: Sequence[str] = DIGITAL_METHODS) -> Column:
    """'Digital' for the listed methods (exact text), 'Cash' for all others."""
    return F.when(_col(method).isin(*digital), "Digital").otherwise("Cash")


def revenue_segment(revenue: Column | str, cuts: Sequence[float] = SEGMENT_CUTS) -> Column:
    """'Premium' above ``cuts[0]``, 'Standard' above ``cuts[1]``, else 'Economy'."""
    r = _col(revenue)
    return F.when(r > cuts[0], "Premium").when(r > cuts[1], "Standard").otherwise("Economy")


def churn_tier(avg_rating: Column | str, tiers=CHURN_TIERS) -> Column:
    """Struct ``(risk_level, risk_score, recommendation)`` for a mean rating."""
    r = _col(avg_rating)

    def tier(level, score, advice):
        return F.struct(
            F.lit(level).alias("risk_level"),
            F.lit(score).cast("int").alias("risk_score"),
            F.lit(advice).alias("recommendation"),
        )

    *bounded, last = tiers
    expr = None
    for bound, level, score, advice in bounded:
        expr = (F if expr is None else expr).when(r < bound, tier(level, score, advice))
    _, level, score, advice = last
    return expr.otherwise(tier(level, score, advice))


def segment_label(customer_type: Column | str, gender: Column | str) -> Column:
    """``type_gender``; NULL when either part is NULL (``concat``, not ``concat_ws``)."""
    return F.concat(_col(customer_type), F.lit("_"), _col(gender))


def forecast_bounds(pred: Column | str, band: float = FORECAST_BAND, clamp: bool = True,
                    clamp_upper: bool = False, digits: int | None = 2) -> tuple[Column, Column, Column]:
    """Point, lower and upper value of a forecast with a fixed ±``band``.

    The band is taken from the unrounded prediction.  With ``clamp`` the point
    and lower values are floored at 0 while the upper one is not (unless
    ``clamp_upper``), so a negative prediction can give an upper bound below the
    lower one.  ``greatest`` skips NULLs, so a missing prediction is kept NULL
    explicitly.  Rounding is half away from zero; ``digits=None`` leaves values
    unrounded.
    """
    p = _col(pred)

    def floor0(c: Column) -> Column:
        return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(c, F.lit(0.0)))

    point, lower, upper = p, p * (1 - band), p * (1 + band)
    if clamp:
        point, lower = floor0(point), floor0(lower)
    if clamp_upper:
        upper = floor0(upper)
    if digits is not None:
        point, lower, upper = (F.round(c, digits) for c in (point, lower, upper))
    return point, lower, upper
