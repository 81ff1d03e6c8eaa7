"""Replay of the daily forecast over a series' history, and forecast bands taken from its errors.

Every row of a series is a cutoff at which the forecast could have been made.
Window functions give each cutoff what was known then: the volatility so far,
the smoothing it selects, and the last smoothed rows.  All cutoffs are then
fitted at once, as if each were a series of its own.

A series has at most one row per day and a cutoff keeps at most 30 of them, so
these rows stay far fewer than the sales lines behind them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.labels import FORECAST_BAND
from tillroll.operators import models as M
from tillroll.operators import series as S

BASELINE_ROWS = 7
#: Share of days that a band should hold, in tenths.
COVERED_TENTHS = 9


def smoothed_as_of(series: DataFrame, by: Sequence[str], recent: int = S.RECENT_ROWS) -> DataFrame:
    """``*by, cutoff, date, revenue_smoothed, window_rows``: the last smoothed rows known at each cutoff."""
    order = Window.partitionBy(*by).orderBy("date")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    mean = F.avg("revenue").over(so_far)
    volatility = F.when(mean != 0, F.try_divide(F.stddev_samp("revenue").over(so_far), mean))
    lengths = sorted({S.DEFAULT_WINDOW, *(rows for _, rows in S.VOLATILITY_WINDOWS)})
    centred = {k: order.rowsBetween(*S.centred_frame(k)) for k in lengths}
    smoothed = series.withColumns({"window_rows": S.window_for(volatility)} | {
        f"_{k}": F.when(F.count("*").over(frame) == k, F.struct("date", F.avg("revenue").over(frame).alias("revenue_smoothed")))
        for k, frame in centred.items()})
    # A centred mean is known once its last row is; incomplete ones are NULL and not collected.
    chosen = F.coalesce(*[
        F.when(F.col("window_rows") == k, F.collect_list(f"_{k}").over(order.rowsBetween(1 - recent - after, -after)))
        for k, after in ((k, S.centred_frame(k)[1]) for k in lengths)])
    known = smoothed.select(*by, F.col("date").alias("cutoff"), "window_rows", chosen.alias("rows"))
    return known.select(*by, "cutoff", "window_rows", F.inline("rows"))


def backtest(series: DataFrame, by: Sequence[str], horizon: int = M.HORIZON) -> DataFrame:
    """``*by, cutoff, date, actual, predicted_revenue, baseline`` for every day of a series after every cutoff.

    Each prediction is what the week-ahead forecast gives on rows up to the
    cutoff.  The baseline is the mean of the last seven of them.
    """
    each = [*by, "cutoff"]
    models = M.ridge_models(S.ridge_features(smoothed_as_of(series, by), each), each)
    forecast = M.adaptive_forecast(models, each, horizon, after="cutoff").select(*each, "date", "predicted_revenue")
    last = Window.partitionBy(*by).orderBy("date").rowsBetween(1 - BASELINE_ROWS, 0)
    baseline = series.select(*by, F.col("date").alias("cutoff"), F.avg("revenue").over(last).alias("baseline"))
    actual = series.select(*by, "date", F.col("revenue").cast("decimal(28,2)").alias("actual"))
    return forecast.join(actual, [*by, "date"]).join(baseline, each).select(*each, "date", "actual", "predicted_revenue", "baseline")


def width(errors: F.Column) -> F.Column:
    """The band's half width: the error that nine in ten stay within, one more counted; NULL for too few errors."""
    k = F.ceil(COVERED_TENTHS * (F.size(errors) + 1) / F.lit(10)).cast("int")
    return F.get(F.array_sort(errors), k - 1)


def calibrated_bands(forecast: DataFrame, replayed: DataFrame, by: Sequence[str]) -> DataFrame:
    """``forecast`` (``*by, date, horizon, predicted_revenue``) with a band from the errors of earlier forecasts.

    Errors of one series and horizon are compared.  ``coverage`` is how often
    the band would have held, each time made from the errors known by then;
    ``fixed_coverage`` is the same for the fixed band.
    """
    peer = [*by, "horizon"]
    predicted = F.col("predicted_revenue").cast("decimal(28,2)")
    errors = replayed.select(*by, F.datediff("date", "cutoff").alias("horizon"), "cutoff", "date", F.abs(F.col("actual") - predicted).alias("error"),
                             F.col("actual").between(*(predicted * F.lit(round(1 + b, 2)).cast("decimal(4,2)") for b in (-FORECAST_BAND, FORECAST_BAND))).alias("fixed"))
    before = Window.partitionBy(*peer).orderBy("cutoff").rowsBetween(Window.unboundedPreceding, -1)
    earlier = errors.withColumn("earlier", F.collect_list(F.struct("date", "error")).over(before))
    known = F.transform(F.filter("earlier", lambda e: e["date"] <= F.col("cutoff")), lambda e: e["error"])
    held = earlier.withColumn("held", F.col("error") <= width(known))
    share = lambda c: F.avg(F.col(c).cast("int"))
    bands = held.groupBy(*peer).agg(F.collect_list("error").alias("errors"), share("held").alias("coverage"), share("fixed").alias("fixed_coverage"))
    found = forecast.join(bands.withColumn("w", width(F.col("errors")).cast("double")), peer, "left")
    return found.select(
        *by, "date", F.col("horizon").cast("int"), "predicted_revenue",
        F.round(F.when(F.col("w").isNotNull(), F.greatest(F.col("predicted_revenue") - F.col("w"), F.lit(0.0))), 2).alias("lower_bound"),
        F.round(F.col("predicted_revenue") + F.col("w"), 2).alias("upper_bound"), "coverage", "fixed_coverage")
