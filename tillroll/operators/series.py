"""Daily revenue series: positional windows, smoothing, features and splits.

A series is one row per key (``by``, such as ``branch_code``) and day with a
revenue.  Days without sales are absent, and every window counts rows, not
days.  All windows are partitioned by the series key, so each series is one
small group (at most one row per calendar day of the span); with an empty
``by`` (the whole chain as one series) the window holds the chain's days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.calendar import calendar_features, weekday_name

# Volatility cut-offs and the centred window length each selects.
VOLATILITY_WINDOWS = ((0.25, 14), (0.15, 7))
DEFAULT_WINDOW = 3
RECENT_ROWS = 30
TRAIN_FRACTION = 0.8


def _w(by: Sequence[str], date: str = "date"):
    return Window.partitionBy(*by).orderBy(date) if by else Window.orderBy(date)


def _whole(by: Sequence[str]):
    return Window.partitionBy(*by) if by else Window.partitionBy()


def revenue_series(daily: DataFrame, by: Sequence[str] = ("branch_code",), date: str = "full_date",
                   revenue: str = "revenue") -> DataFrame:
    """``*by, date, revenue`` (double): the days with a non-null revenue."""
    return daily.where(F.col(revenue).isNotNull()).select(
        *by, F.col(date).alias("date"), F.col(revenue).cast("double").alias("revenue")
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no missing value (after a lag or a smoothing window)."""
    return df.dropna()


def with_position(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``i`` (0-based row in date order) and ``n`` (rows of the series)."""
    return series.withColumns({
        "i": (F.row_number().over(_w(by)) - 1).cast("int"),
        "n": F.count("*").over(_whole(by)).cast("int"),
    })


def series_profile(series: DataFrame, by: Sequence[str]) -> DataFrame:
    return series.groupBy(*by).agg(
        F.count("*").alias("days"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.avg("revenue").alias("mean_revenue"),
    )


def window_for(volatility: Column) -> Column:
    """14 if volatility > 0.25, 7 if > 0.15, otherwise (NULL included) 3."""
    expr = None
    for cut, rows in VOLATILITY_WINDOWS:
        expr = (F if expr is None else expr).when(volatility > cut, rows)
    return expr.otherwise(DEFAULT_WINDOW).cast("int")


def volatility_window(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sample std / mean of revenue and the smoothing window it selects."""
    stats = series.groupBy(*by).agg(F.stddev_samp("revenue").alias("_sd"), F.avg("revenue").alias("_mean"))
    vol = F.when(F.col("_mean") == 0, F.lit(None).cast("double")).otherwise(F.try_divide("_sd", "_mean"))
    return stats.select(*by, vol.alias("volatility")).withColumn("window_rows", window_for(F.col("volatility")))


def trailing_mean(series: DataFrame, by: Sequence[str], k: int = 7) -> DataFrame:
    """Mean revenue of the last ``k`` rows (all if fewer) and how many rows that was."""
    return last_rows(series, by, k).groupBy(*by).agg(
        F.avg("revenue").alias("trailing_mean"), F.count("*").cast("int").alias("rows_used")
    )


def last_rows(df: DataFrame, by: Sequence[str], k: int, date: str = "date") -> DataFrame:
    """The last ``k`` rows of each series by date (``WindowGroupLimit`` applies)."""
    desc = Window.partitionBy(*by).orderBy(F.col(date).desc()) if by else Window.orderBy(F.col(date).desc())
    return df.withColumn("_j", F.row_number().over(desc)).where(F.col("_j") <= k).drop("_j")


def lag_features(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Revenue with weekday, month and the previous row's revenue; first row dropped."""
    feats = calendar_features("date")
    lagged = series.withColumn("revenue_lag_1", F.lag("revenue").over(_w(by)))
    # Series revenues are never NULL, so only the first row of a series lacks a lag.
    return lagged.where(F.col("revenue_lag_1").isNotNull()).select(
        *by, "date", "revenue", feats["day_of_week"].alias("day_of_week"), feats["month"].alias("month"),
        "revenue_lag_1",
    )


def centred_frame(k: int) -> tuple[int, int]:
    """Row offsets of a centred window of ``k`` rows: even windows lean back."""
    return -(k // 2), (k - 1) // 2


def centered_mean(series: DataFrame, by: Sequence[str], k: int = 7) -> DataFrame:
    """Mean revenue over a centred window of ``k`` rows; incomplete windows dropped."""
    lo, hi = centred_frame(k)
    frame = _w(by).rowsBetween(lo, hi)
    smoothed = series.withColumns({"revenue_smoothed": F.avg("revenue").over(frame), "_c": F.count("*").over(frame)})
    return smoothed.where(F.col("_c") == k).select(*by, "date", "revenue", "revenue_smoothed")


def adaptive_smooth(series: DataFrame, by: Sequence[str], windows: DataFrame | None = None) -> DataFrame:
    """Centred mean whose length per series comes from its volatility (14, 7 or 3).

    Frame bounds must be constants, so the three candidate frames are computed
    over one window and each row keeps the one its series selected.
    """
    windows = windows if windows is not None else volatility_window(series, by)
    keyed = series.join(windows.select(*by, "window_rows"), list(by))
    cols = {}
    for k in sorted({DEFAULT_WINDOW, *(rows for _, rows in VOLATILITY_WINDOWS)}):
        lo, hi = centred_frame(k)
        frame = _w(by).rowsBetween(lo, hi)
        cols[f"_m{k}"] = F.avg("revenue").over(frame)
        cols[f"_c{k}"] = F.count("*").over(frame)
    framed = keyed.withColumns(cols)
    mean = count = None
    for k in sorted({DEFAULT_WINDOW, *(rows for _, rows in VOLATILITY_WINDOWS)}):
        cond = F.col("window_rows") == k
        mean = (F if mean is None else mean).when(cond, F.col(f"_m{k}"))
        count = (F if count is None else count).when(cond, F.col(f"_c{k}"))
    return framed.where(count == F.col("window_rows")).select(
        *by, "date", "revenue", "window_rows", mean.alias("revenue_smoothed")
    )


def train_rows(n: Column, fraction: float = TRAIN_FRACTION) -> Column:
    """``floor(fraction * n)``, computed exactly for fractions such as 0.8."""
    num, den = _fraction(fraction)
    return F.floor(n * num / den).cast("int")


def _fraction(x: float) -> tuple[int, int]:
    from fractions import Fraction

    f = Fraction(x).limit_denominator(1000)
    return f.numerator, f.denominator


def chronological_split(series: DataFrame, by: Sequence[str], fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Row position and ``train``/``test``: the first ``floor(0.8n)`` rows train."""
    pos = with_position(series, by)
    return pos.select(
        *by, "date", "revenue", F.col("i").alias("row_index"),
        F.when(F.col("i") < train_rows(F.col("n"), fraction), "train").otherwise("test").alias("split"),
    )


def ridge_features(smoothed: DataFrame, by: Sequence[str], recent: int = RECENT_ROWS,
                   fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Last ``recent`` smoothed rows with trend, calendar features, weights and split.

    ``trend`` is numbered only after the cut.  Weights rise as
    ``exp(-0.5 + 0.5 t/(m-1))`` and are scaled to sum to 1 over all ``m``
    rows; the training rows keep those weights unscaled.
    """
    kept = last_rows(smoothed, by, recent)
    pos = with_position(kept.select(*by, "date", "revenue_smoothed", "window_rows"), by)
    raw = F.when(F.col("n") == 1, F.lit(1.0)).otherwise(F.exp(-0.5 + 0.5 * F.col("i") / (F.col("n") - 1)))
    feats = calendar_features("date")
    out = pos.withColumn("_raw", raw).withColumn("weight", F.col("_raw") / F.sum("_raw").over(_whole(by)))
    return out.select(
        *by, "date", "revenue_smoothed",
        F.col("i").alias("trend"), (F.col("i") * F.col("i")).cast("int").alias("trend2"),
        *[feats[c].alias(c) for c in ("day_of_week", "is_weekend", "month", "week_of_month")],
        "weight",
        F.when(F.col("i") < train_rows(F.col("n"), fraction), "train").otherwise("test").alias("split"),
        "window_rows", F.col("n").alias("m"),
    )


def random_split(rows: DataFrame, by: Sequence[str], test: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly ``ceil(test * n)`` test rows per series, chosen by a seeded hash.

    The choice depends only on the seed and each row's key and date, so reruns
    and repartitioning give the same split.
    """
    num, den = _fraction(test)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in by], F.col("date"))
    order = Window.partitionBy(*by).orderBy(h, "date") if by else Window.orderBy(h, "date")
    ranked = rows.withColumns({"_r": F.row_number().over(order), "_n": F.count("*").over(_whole(by))})
    n_test = F.ceil(F.col("_n") * num / den)
    return ranked.withColumn("split", F.when(F.col("_r") <= n_test, "test").otherwise("train")).drop("_r", "_n")


def future_dates(series: DataFrame, by: Sequence[str], horizon: int = 7, start: int = 1,
                 date: str = "date") -> DataFrame:
    """``horizon`` calendar days after each series' last date, with English weekday names."""
    last = series.groupBy(*by).agg(F.max(date).alias("_last"))
    steps = last.select(*by, "_last", F.explode(F.sequence(F.lit(start), F.lit(start + horizon - 1))).alias("horizon"))
    day = F.date_add("_last", F.col("horizon"))
    return steps.select(*by, F.col("horizon").cast("int"), day.alias("date"), weekday_name(day).alias("weekday"))


def closures(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Runs of calendar days without sales inside each series: first and last closed day, length.

    Each row compares its date with the previous row of the same series; a
    gap of more than one day is a closure.  The window holds one series.
    """
    prev = F.lag("date").over(_w(by))
    gaps = series.select(*by, "date", prev.alias("_prev")).where(F.datediff("date", "_prev") > 1)
    return gaps.select(
        *by, F.date_add("_prev", 1).alias("first_closed"), F.date_sub("date", 1).alias("last_closed"),
        (F.datediff("date", "_prev") - 1).cast("int").alias("days"),
    )
