"""Per-series revenue models: baselines, linear fits, the scheduled ridge forecast.

Every model is fitted for all series at once: rows are grouped by the series
key, the moments are aggregated by Spark and each small system is solved on
the executors (see ``linear``).  Forecasts are generated as rows with
``sequence``/``explode`` and scored with plain expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.calendar import calendar_features, weekday_index, weekday_name
from tillroll.functions.labels import FORECAST_BAND, forecast_bounds
from tillroll.operators import series as S
from tillroll.operators.linear import (
    fit_grouped,
    moment_columns,
    predict,
    regression_metrics,
    running_moments,
    solve_moments,
)

LAG_FEATURES = ("day_of_week", "month", "revenue_lag_1")
TREND_FEATURES = ("trend", "day_of_week", "month")
RIDGE_FEATURES = ("trend", "trend2", "day_of_week", "is_weekend", "month", "week_of_month")
RIDGE_ALPHA = 1.0
HORIZON = 7
# Ramp factors of the simple forecast: 0.9 + 0.03·h for h = 0 … 6.
RAMP_START, RAMP_STEP = 0.9, 0.03


def _join(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on the series key; a single series carries a constant key column."""
    if not by:
        raise ValueError("series operators need a key column; use a constant key for a single series")
    return left.join(right, list(by), how)


def _coef_columns(features: Sequence[str], prefix: str = "coef_") -> list:
    return [F.col("coef").getItem(0).alias("intercept")] + [
        F.col("coef").getItem(j).alias(f"{prefix}{f}") for j, f in enumerate(features, start=1)
    ]


def mean_baseline(series: DataFrame, by: Sequence[str], k: int = 7) -> DataFrame:
    """Predict the mean of the last ``k`` rows for every row; score all rows."""
    base = S.trailing_mean(series, by, k).select(*by, F.col("trailing_mean").alias("baseline"))
    scored = _join(series, base, by).select(*by, F.col("revenue").alias("actual"), F.col("baseline").alias("predicted"))
    metrics = regression_metrics(scored, by)
    return _join(metrics, base, by).select(*by, F.col("rows").cast("bigint"), "baseline", "mae", "r2")


def ramp_forecast(lagged: DataFrame, by: Sequence[str], horizon: int = HORIZON, digits: int | None = 2) -> DataFrame:
    """Last-week mean times a rising ramp, with a ±15% band; never floored."""
    base = S.last_rows(lagged, by, 7).groupBy(*by).agg(F.avg("revenue").alias("_a"), F.max("date").alias("_last"))
    steps = base.select(*by, "_a", "_last", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("_h"))
    p = F.col("_a") * (F.lit(RAMP_START) + F.lit(RAMP_STEP) * F.col("_h"))
    point, lower, upper = forecast_bounds(p, FORECAST_BAND, clamp=False, digits=digits)
    day = F.date_add("_last", F.col("_h") + 1)
    return steps.select(
        *by, day.alias("date"), weekday_name(day).alias("weekday"),
        point.alias("predicted_revenue"), lower.alias("lower_bound"), upper.alias("upper_bound"),
    )


def _split_positions(rows: DataFrame, by: Sequence[str], fraction: float = S.TRAIN_FRACTION) -> DataFrame:
    pos = S.with_position(rows, by)
    return pos.withColumn("split", F.when(F.col("i") < S.train_rows(F.col("n"), fraction), "train").otherwise("test"))


def _fit_and_score(rows: DataFrame, by: Sequence[str], features: Sequence[str], target: str,
                   weight: str | None = None, alpha: float = 0.0, min_train: int = 2) -> tuple[DataFrame, DataFrame]:
    """Fit on ``split = 'train'`` rows; return the models and every row scored."""
    models = fit_grouped(rows.where(F.col("split") == "train"), by, features, target, weight, alpha)
    models = models.where((F.col("n") >= min_train) & F.col("coef").isNotNull())
    scored = _join(rows, models.select(*by, "coef"), by).withColumn("predicted", predict("coef", features))
    return models, scored


def _metrics_by_split(scored: DataFrame, by: Sequence[str], target: str) -> DataFrame:
    return regression_metrics(scored.withColumn("actual", F.col(target)), [*by, "split"])


def _pivot_metrics(metrics: DataFrame, by: Sequence[str], names: Sequence[str], splits=("train", "test")) -> DataFrame:
    aggs = [
        F.max(F.when(F.col("split") == s, F.col(m))).alias(f"{s}_{m}")
        for s in splits for m in names
    ]
    aggs += [F.max(F.when(F.col("split") == s, F.col("rows"))).alias(f"_{s}_rows") for s in splits]
    return metrics.groupBy(*by).agg(*aggs)


def lag_regression(lagged: DataFrame, by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """OLS of revenue on weekday, month and the previous revenue; chronological holdout.

    Returns the per-series model table and the scored rows.
    """
    rows = _split_positions(lagged, by)
    models, scored = _fit_and_score(rows, by, LAG_FEATURES, "revenue")
    metrics = _pivot_metrics(_metrics_by_split(scored, by, "revenue"), by, ("mae", "r2"))
    counts = rows.groupBy(*by).agg(
        F.count_if(F.col("split") == "train").cast("int").alias("train_rows"),
        F.count_if(F.col("split") == "test").cast("int").alias("test_rows"),
    )
    table = _join(_join(models, counts, by), metrics, by, "left").select(
        *by,
        F.col("coef").getItem(0).alias("intercept"),
        F.col("coef").getItem(1).alias("coef_day_of_week"),
        F.col("coef").getItem(2).alias("coef_month"),
        F.col("coef").getItem(3).alias("coef_lag_1"),
        "train_rows", "test_rows", "test_mae", "test_r2",
    )
    return table, scored


def recursive_forecast(model: DataFrame, lagged: DataFrame, by: Sequence[str], horizon: int = HORIZON) -> DataFrame:
    """Run the lag regression forward, feeding each floored prediction back as the lag.

    The recursion over the horizon is one ``aggregate`` over ``sequence(1, h)``
    per series: an array grows by one forecast per step.
    """
    last = S.last_rows(lagged, by, 1).select(*by, F.col("date").alias("_last"), F.col("revenue").alias("_y0"))
    base = _join(model, last, by)
    step = F.expr(
        f"""aggregate(sequence(1, {horizon}), cast(array() as array<double>), (acc, h) ->
              concat(acc, array(greatest(
                intercept + coef_day_of_week * weekday(date_add(_last, h)) + coef_month * month(date_add(_last, h))
                + coef_lag_1 * IF(size(acc) = 0, _y0, acc[size(acc) - 1]),
                0D))))"""
    )
    exploded = base.select(*by, "_last", F.posexplode(step).alias("_p", "forecast"))
    day = F.date_add("_last", F.col("_p") + 1)
    return exploded.select(
        *by, (F.col("_p") + 1).cast("int").alias("horizon"), day.alias("date"), weekday_name(day).alias("weekday"),
        "forecast",
    )


def smoothed_trend_regression(series: DataFrame, by: Sequence[str], k: int = 7) -> DataFrame:
    """OLS of the centred ``k``-row mean on trend, weekday and month; chronological holdout."""
    smooth = S.centered_mean(series, by, k)
    rows = _split_positions(smooth, by).withColumns({
        "trend": F.col("i"), "day_of_week": weekday_index("date"), "month": F.month("date"),
    })
    models, scored = _fit_and_score(rows, by, TREND_FEATURES, "revenue_smoothed")
    metrics = _pivot_metrics(_metrics_by_split(scored, by, "revenue_smoothed"), by, ("mae", "r2"))
    counts = rows.groupBy(*by).agg(
        F.count_if(F.col("split") == "train").cast("int").alias("train_rows"),
        F.count_if(F.col("split") == "test").cast("int").alias("test_rows"),
    )
    mean_rev = series.groupBy(*by).agg(F.avg("revenue").alias("_mean"))
    t = _join(_join(_join(models, counts, by), metrics, by, "left"), mean_rev, by, "left")
    return t.select(
        *by, *_coef_columns(TREND_FEATURES), "train_rows", "test_rows", "test_mae", "test_r2",
        F.try_divide(100 * F.col("test_mae"), F.col("_mean")).alias("relative_error"),
    )


def adaptive_ridge(features: DataFrame, by: Sequence[str], alpha: float = RIDGE_ALPHA) -> tuple[DataFrame, DataFrame]:
    """Recency-weighted ridge on the six ridge features; unweighted train and test metrics."""
    models, scored = _fit_and_score(features, by, RIDGE_FEATURES, "revenue_smoothed", "weight", alpha)
    metrics = _pivot_metrics(_metrics_by_split(scored, by, "revenue_smoothed"), by, ("r2", "mae", "rmse", "mape"))
    info = features.groupBy(*by).agg(
        F.max("window_rows").alias("window_rows"), F.max("m").alias("m"), F.max("date").alias("last_date"),
        F.count_if(F.col("split") == "train").cast("int").alias("train_rows"),
        F.count_if(F.col("split") == "test").cast("int").alias("test_rows"),
    )
    table = _join(_join(models, info, by), metrics, by, "left")
    return table, scored


def ridge_models(features: DataFrame, by: Sequence[str], alpha: float = RIDGE_ALPHA) -> DataFrame:
    """``*by, coef, last_date, m`` of each ridge fit alone, from one aggregate; two training rows are needed."""
    train = F.col("split") == "train"
    sums = [F.sum(F.when(train, t)) for t in moment_columns(RIDGE_FEATURES, "revenue_smoothed", "weight")]
    moments = features.groupBy(*by).agg(F.count_if(train).alias("n"), F.array(*sums).alias("moments"),
                                        F.max("date").alias("last_date"), F.max("m").alias("m"))
    coef = solve_moments("moments", len(RIDGE_FEATURES), alpha)
    return moments.where(F.col("n") >= 2).select(*by, coef.alias("coef"), "last_date", "m").where(F.col("coef").isNotNull())


def adaptive_ridge_report(table: DataFrame, by: Sequence[str]) -> DataFrame:
    return table.select(*by, F.col("window_rows").cast("int"), *_coef_columns(RIDGE_FEATURES), "train_rows",
                        "test_rows", "train_r2", "train_mae", "test_r2", "test_mae", "test_rmse", "test_mape")


def adaptive_forecast(table: DataFrame, by: Sequence[str], horizon: int = HORIZON, after: str = "last_date",
                      digits: int | None = 2) -> DataFrame:
    """Extend each ridge model's trend to the ``horizon`` days that follow the date in column ``after``.

    The trend counts calendar days from the last smoothed date, so a later
    start continues the same line.
    """
    steps = table.select(*by, "coef", "last_date", "m", F.col(after).alias("_after"),
                         F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
    day = F.date_add("_after", F.col("_h"))
    feats = calendar_features(day)
    t = F.col("m") - 1 + F.datediff(day, "last_date")
    x = steps.select(*by, "coef", day.alias("date"), t.alias("trend"), (t * t).alias("trend2"),
                     *[feats[c].alias(c) for c in ("day_of_week", "is_weekend", "month", "week_of_month")])
    p = predict("coef", RIDGE_FEATURES)
    point, lower, upper = forecast_bounds(p, FORECAST_BAND, clamp=True, digits=digits)
    return x.select(*by, "date", weekday_name("date").alias("weekday"), point.alias("predicted_revenue"),
                    lower.alias("lower_bound"), upper.alias("upper_bound"))


def walk_forward_cv(features: DataFrame, by: Sequence[str], min_train: int = 7, alpha: float = RIDGE_ALPHA
                    ) -> DataFrame:
    """For each row ``i >= min_train``: fit unweighted ridge on rows ``0..i-1``, predict row ``i``.

    Running sums over the preceding rows give every fold's moments in one
    window pass; each fold's system is then solved like any other model.
    """
    run = running_moments(features, by, "trend", RIDGE_FEATURES, "revenue_smoothed")
    folds = run.where(F.col("trend") >= min_train).withColumn("coef", solve_moments("moments", len(RIDGE_FEATURES), alpha))
    pred = predict("coef", RIDGE_FEATURES)
    return folds.select(
        *by, F.col("trend").cast("int").alias("fold"), "date", F.col("revenue_smoothed").alias("actual"),
        pred.alias("predicted"), F.abs(F.col("revenue_smoothed") - pred).alias("abs_error"),
    )


def cv_stability(cv: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fold count, mean absolute error and ``100 − 100·σ/MAE`` (population σ)."""
    g = cv.groupBy(*by).agg(F.count("*").cast("int").alias("folds"), F.avg("abs_error").alias("cv_mae"),
                            F.stddev_pop("abs_error").alias("_sd"))
    return g.select(*by, "folds", "cv_mae", F.when(F.col("cv_mae") == 0, F.lit(None).cast("double"))
                    .otherwise(100 - 100 * F.col("_sd") / F.col("cv_mae")).alias("stability"))


def coefficient_importance(table: DataFrame, by: Sequence[str]) -> DataFrame:
    """Each ridge coefficient's share (%) of the summed absolute coefficients, ranked."""
    names = F.array(*[F.lit(f) for f in RIDGE_FEATURES])
    coefs = F.slice(F.col("coef"), 2, len(RIDGE_FEATURES))
    rows = table.select(*by, F.arrays_zip(names.alias("feature"), coefs.alias("c")).alias("_z")).select(
        *by, F.inline("_z")
    )
    whole = Window.partitionBy(*by) if by else Window.partitionBy()
    total = F.sum(F.abs("c")).over(whole)
    shared = rows.withColumn("share", F.when(total == 0, F.lit(None).cast("double")).otherwise(100 * F.abs("c") / total))
    order = (Window.partitionBy(*by) if by else Window).orderBy(F.col("share").desc_nulls_last(), "feature")
    return shared.select(*by, "feature", "share", F.row_number().over(order).cast("int").alias("rank"))


def forecast_summary(ridge: DataFrame, cv: DataFrame, forecast: DataFrame, by: Sequence[str]) -> DataFrame:
    """Six figures per modelled series: train/test R², test MAE and MAPE, CV MAE, week total."""
    week = forecast.groupBy(*by).agg(F.sum("predicted_revenue").alias("week_total"))
    base = _join(_join(ridge.select(*by, "train_r2", "test_r2", "test_mae", "test_mape"),
                       cv.select(*by, "cv_mae"), by, "left"), week, by, "left")
    names = ("train_r2", "test_r2", "test_mae", "test_mape", "cv_mae", "week_total")
    return base.select(*by, F.inline(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names
    ])))
