"""Compare revenue models on the same weeks: each is fitted on all earlier rows and forecasts the week's days.

Every week of a series, with the rows before it, is treated as a series of its
own, so the models of this package fit all weeks at once.  These rows grow with
the series and the weeks in it, not with the sales lines behind them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.calendar import weekday_index
from tillroll.operators import forest as RF
from tillroll.operators import holt_winters as HW
from tillroll.operators import models as M
from tillroll.operators import series as S
from tillroll.operators.linear import fit_grouped, predict
from tillroll.sources.storage import cut_lineage

MODELS = ("baseline", "lag_regression", "smoothed_trend", "ridge", "holt_winters", "forest")
#: Earlier rows that a week needs.
LEAST_ROWS = 28


def weeks_with_history(series: DataFrame, by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of the compared weeks (``week`` is their Monday), and for each such week all earlier rows of its series."""
    order = Window.partitionBy(*by).orderBy("date")
    placed = series.withColumns({"week": F.date_sub("date", weekday_index("date")), "_i": F.row_number().over(order) - 1})
    first = placed.groupBy(*by, "week").agg(F.min("_i").alias("_before")).where(F.col("_before") >= LEAST_ROWS).drop("_before")
    earlier = series.join(first, list(by)).where(F.col("date") < F.col("week"))
    return placed.drop("_i").join(first, [*by, "week"]), earlier.select(*by, "week", "date", "revenue")


def learned_forecasts(pdf: pd.DataFrame, by: Sequence[str]) -> pd.DataFrame:
    """Holt-Winters and forest forecasts of one week's seven days."""
    pdf = pdf.sort_values("date")
    monday, revenue = pdf["week"].iloc[0], pdf["revenue"].to_numpy(float)
    days = [monday + dt.timedelta(i) for i in range(7)]
    smooth = HW.forecast_series(pdf, by, (days[-1] - pdf["date"].iloc[-1]).days).set_index("date")["predicted"]
    features = lambda day, lag: [day.weekday(), day.month, lag]
    rows = np.array([features(d, y) for d, y in zip(pdf["date"].iloc[1:], revenue[:-1], strict=True)], float)
    grown, _ = RF.fit_forest(rows, revenue[1:], trees=50, max_depth=5, min_leaf=5, seed=42)
    lag, trees = revenue[-1], []
    for day in days:
        lag = max(0.0, float(RF.predict_forest(grown, np.array([features(day, lag)], float))[0]))
        trees.append(lag)
    key = {c: pdf[c].iloc[0] for c in (*by, "week")}
    return pd.DataFrame({**key, "date": days, "holt_winters": [max(0.0, float(smooth[d])) for d in days], "forest": trees})


def weekly_forecasts(earlier: DataFrame, by: Sequence[str]) -> DataFrame:
    """``*by, week, date`` and one column per model, unrounded and never negative."""
    each = [*by, "week"]
    eve = F.date_sub("week", 1)
    start = S.last_rows(earlier, each, 1).select(*each, eve.alias("date"), "revenue")
    coef = lambda i: F.col("coef")[i]
    lag = fit_grouped(S.lag_features(earlier, each), each, M.LAG_FEATURES, "revenue").select(
        *each, coef(0).alias("intercept"), coef(1).alias("coef_day_of_week"), coef(2).alias("coef_month"), coef(3).alias("coef_lag_1"))
    lag = M.recursive_forecast(lag, start, each).select(*each, "date", F.col("forecast").alias("lag_regression"))

    smoothed = S.with_position(S.centered_mean(earlier, each), each).withColumns(
        {"trend": F.col("i"), "day_of_week": weekday_index("date"), "month": F.month("date")})
    ends = smoothed.groupBy(*each).agg(F.max("i").alias("_t"), F.max("date").alias("_last"))
    day = F.explode(F.sequence("week", F.date_add("week", 6)))
    days = fit_grouped(smoothed, each, M.TREND_FEATURES, "revenue_smoothed").join(ends, each).select("*", day.alias("date")).withColumns(
        {"trend": F.col("_t") + F.datediff("date", "_last"), "day_of_week": weekday_index("date"), "month": F.month("date")})
    trend = days.select(*each, "date", F.greatest(predict("coef", M.TREND_FEATURES), F.lit(0.0)).alias("smoothed_trend"))

    ridge = M.ridge_models(S.ridge_features(S.adaptive_smooth(earlier, each), each), each).withColumn("eve", eve)
    ridge = M.adaptive_forecast(ridge, each, after="eve", digits=None).select(*each, "date", F.col("predicted_revenue").alias("ridge"))

    baseline = S.trailing_mean(earlier, each).select(*each, F.greatest("trailing_mean", F.lit(0.0)).alias("baseline"))
    keys = ", ".join(f"{c} {earlier.schema[c].dataType.simpleString()}" for c in each)
    # Few rows, but much work each: a fixed number of partitions keeps them from being merged into one task.
    spread = earlier.repartition(int(earlier.sparkSession.conf.get("spark.sql.shuffle.partitions")), *each)
    learned = spread.groupBy(*each).applyInPandas(lambda pdf: learned_forecasts(pdf, by), f"{keys}, date date, holt_winters double, forest double")
    return reduce(lambda a, b: a.join(b, [*each, "date"], "left"), (lag, trend, ridge), learned).join(baseline, each)


def compare_weekly(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per series: the days compared, each model's mean absolute error on them, and the model with the lowest."""
    # The daily rows are few; stored once, the sales lines behind them aren't read again for each model.
    weeks, earlier = weeks_with_history(cut_lineage(series), by)
    scored = weeks.join(weekly_forecasts(earlier, by), [*by, "week", "date"])
    errors = scored.groupBy(*by).agg(F.count("*").alias("days"), *[F.avg(F.abs(F.col("revenue") - F.col(m))).alias(f"{m}_mae") for m in MODELS])
    # The first column wins ties.
    ranked = F.array(*[F.struct(F.col(f"{m}_mae").alias("mae"), F.lit(i).alias("place"), F.lit(m).alias("model")) for i, m in enumerate(MODELS)])
    return errors.withColumn("best_model", F.array_min(F.filter(ranked, lambda r: r["mae"].isNotNull()))["model"])
