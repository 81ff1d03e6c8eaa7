"""Queries of the per-branch revenue series, models and forecasts.

Every query starts from the star schema's daily revenue per branch; the
series key is ``branch_code``.  Checking SQL, where the result can be stated
in SQL, is the constant ``<NAME>_SQL`` beside the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import aggregates as agg
from tillroll.operators import models as M
from tillroll.operators import series as S
from tillroll.plans.sql_fragments import SERIES_CTES, with_ctes
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.storage import cut_lineage

BY = ("branch_code",)


def branch_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's daily revenue series from the star schema.

    The series (one row per branch and day) is small next to the feed and
    feeds several windows, fits and joins, so it is materialised once to the
    reliable checkpoint directory and every model reads that copy.
    """
    w = Warehouse.from_tables(spark, tables_dir)
    return cut_lineage(S.revenue_series(agg.daily_branch_revenue(w.fact_sales, w.dim_branch), BY))


def series_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.series_profile(branch_series(spark, tables_dir), BY)


SERIES_PROFILE_SQL = with_ctes(SERIES_CTES, """
SELECT branch_code, count(*) AS days, min(date) AS first_date, max(date) AS last_date, avg(revenue) AS mean_revenue
FROM series GROUP BY branch_code""")


def volatility_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.volatility_window(branch_series(spark, tables_dir), BY)


VOLATILITY_SQL = """
volatility AS (
  SELECT branch_code, CASE WHEN avg(revenue) = 0 THEN NULL ELSE stddev_samp(revenue) / avg(revenue) END AS volatility
  FROM series GROUP BY branch_code
),
windows AS (
  SELECT branch_code, volatility,
         CAST(CASE WHEN volatility > 0.25 THEN 14 WHEN volatility > 0.15 THEN 7 ELSE 3 END AS INTEGER) AS window_rows
  FROM volatility
)"""
VOLATILITY_WINDOW_SQL = with_ctes(SERIES_CTES + "," + VOLATILITY_SQL, "SELECT * FROM windows")


def trailing_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.trailing_mean(branch_series(spark, tables_dir), BY)


TRAILING_MEAN_SQL = with_ctes(SERIES_CTES, """
SELECT branch_code, avg(revenue) AS trailing_mean, CAST(count(*) AS INTEGER) AS rows_used
FROM series WHERE i >= n - 7 GROUP BY branch_code""")


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.lag_features(branch_series(spark, tables_dir), BY)


LAGGED_SQL = """
lagged AS (
  SELECT branch_code, date, revenue, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
         CAST(month(date) AS INTEGER) AS month, lag(revenue) OVER (PARTITION BY branch_code ORDER BY date) AS revenue_lag_1,
         i - 1 AS li, n - 1 AS ln
  FROM series
)"""
LAG_FEATURES_SQL = with_ctes(SERIES_CTES + "," + LAGGED_SQL, """
SELECT branch_code, date, revenue, day_of_week, month, revenue_lag_1 FROM lagged WHERE li >= 0""")


def centered_mean(spark: SparkSession, tables_dir: str, k: int = 7) -> DataFrame:
    return S.centered_mean(branch_series(spark, tables_dir), BY, k)


CENTERED_MEAN_SQL = with_ctes(SERIES_CTES, """
SELECT branch_code, date, revenue, revenue_smoothed FROM (
  SELECT branch_code, date, revenue,
         avg(revenue) OVER (PARTITION BY branch_code ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS revenue_smoothed,
         count(*) OVER (PARTITION BY branch_code ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS c
  FROM series) WHERE c = 7""")


def adaptive_smooth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.adaptive_smooth(branch_series(spark, tables_dir), BY)


SMOOTH_SQL = """
smooth AS (
  SELECT branch_code, date, revenue, window_rows, revenue_smoothed FROM (
    SELECT s.branch_code, s.date, s.revenue, w.window_rows,
      CASE w.window_rows
        WHEN 14 THEN avg(s.revenue) OVER (PARTITION BY s.branch_code ORDER BY s.date ROWS BETWEEN 7 PRECEDING AND 6 FOLLOWING)
        WHEN 7 THEN avg(s.revenue) OVER (PARTITION BY s.branch_code ORDER BY s.date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
        ELSE avg(s.revenue) OVER (PARTITION BY s.branch_code ORDER BY s.date ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) END
        AS revenue_smoothed,
      CASE w.window_rows
        WHEN 14 THEN count(*) OVER (PARTITION BY s.branch_code ORDER BY s.date ROWS BETWEEN 7 PRECEDING AND 6 FOLLOWING)
        WHEN 7 THEN count(*) OVER (PARTITION BY s.branch_code ORDER BY s.date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
        ELSE count(*) OVER (PARTITION BY s.branch_code ORDER BY s.date ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) END AS c
    FROM series s JOIN windows w USING (branch_code)) WHERE c = window_rows
)"""
ADAPTIVE_SMOOTH_SQL = with_ctes(SERIES_CTES + "," + VOLATILITY_SQL + "," + SMOOTH_SQL, "SELECT * FROM smooth")


def _ridge_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.ridge_features(S.adaptive_smooth(branch_series(spark, tables_dir), BY), BY)


RIDGE_FEATURE_COLUMNS = (
    "branch_code", "date", "revenue_smoothed", "trend", "trend2", "day_of_week", "is_weekend", "month",
    "week_of_month", "weight", "split",
)


def ridge_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ridge_features(spark, tables_dir).select(*RIDGE_FEATURE_COLUMNS)


RIDGE_SQL = """
recent AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY branch_code ORDER BY date DESC) AS j FROM smooth) WHERE j <= 30
),
ridge AS (
  SELECT branch_code, date, revenue_smoothed, t AS trend, t * t AS trend2, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
         CASE WHEN isodow(date) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend, CAST(month(date) AS INTEGER) AS month,
         CAST((day(date) - 1) // 7 + 1 AS INTEGER) AS week_of_month,
         raw / sum(raw) OVER (PARTITION BY branch_code) AS weight,
         CASE WHEN t < (m * 4) // 5 THEN 'train' ELSE 'test' END AS split
  FROM (SELECT *, CASE WHEN m = 1 THEN 1.0 ELSE exp(-0.5 + 0.5 * t / (m - 1)) END AS raw FROM (
          SELECT *, CAST(row_number() OVER (PARTITION BY branch_code ORDER BY date) - 1 AS INTEGER) AS t,
                 count(*) OVER (PARTITION BY branch_code) AS m FROM recent))
)"""
RIDGE_FEATURES_SQL = with_ctes(SERIES_CTES + "," + VOLATILITY_SQL + "," + SMOOTH_SQL + "," + RIDGE_SQL,
                               "SELECT * FROM ridge")


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.chronological_split(branch_series(spark, tables_dir), BY)


CHRONOLOGICAL_SPLIT_SQL = with_ctes(SERIES_CTES, """
SELECT branch_code, date, revenue, CAST(i AS INTEGER) AS row_index,
       CASE WHEN i < (n * 4) // 5 THEN 'train' ELSE 'test' END AS split FROM series""")


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    lagged = S.lag_features(branch_series(spark, tables_dir), BY)
    return S.random_split(lagged, BY).select(*BY, "date", "split")


def future_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.future_dates(branch_series(spark, tables_dir), BY)


FUTURE_DATES_SQL = with_ctes(SERIES_CTES, """
SELECT branch_code, CAST(h AS INTEGER) AS horizon, CAST(last + h * INTERVAL 1 DAY AS DATE) AS date,
       strftime(CAST(last + h * INTERVAL 1 DAY AS DATE), '%A') AS weekday
FROM (SELECT branch_code, max(date) AS last FROM series GROUP BY branch_code), range(1, 8) r(h)""")


def mean_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.mean_baseline(branch_series(spark, tables_dir), BY)


MEAN_BASELINE_SQL = with_ctes(SERIES_CTES, """
SELECT s.branch_code, count(*) AS rows, max(b.baseline) AS baseline, avg(abs(s.revenue - b.baseline)) AS mae,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN var_pop(s.revenue) = 0 THEN CASE WHEN sum((s.revenue - b.baseline) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((s.revenue - b.baseline) ^ 2) / (var_pop(s.revenue) * count(*)) END AS r2
FROM series s JOIN (SELECT branch_code, avg(revenue) AS baseline FROM series WHERE i >= n - 7 GROUP BY branch_code) b
  USING (branch_code)
GROUP BY s.branch_code""")


def ramp_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.ramp_forecast(S.lag_features(branch_series(spark, tables_dir), BY), BY)


RAMP_FORECAST_SQL = with_ctes(SERIES_CTES + "," + LAGGED_SQL, """
SELECT branch_code, CAST(last + (h + 1) * INTERVAL 1 DAY AS DATE) AS date,
       strftime(CAST(last + (h + 1) * INTERVAL 1 DAY AS DATE), '%A') AS weekday,
       round(a * (0.9 + 0.03 * h), 2) AS predicted_revenue, round(0.85 * a * (0.9 + 0.03 * h), 2) AS lower_bound,
       round(1.15 * a * (0.9 + 0.03 * h), 2) AS upper_bound
FROM (SELECT branch_code, avg(revenue) AS a, max(date) AS last FROM lagged WHERE li >= 0 AND li >= ln - 7
      GROUP BY branch_code), range(0, 7) r(h)""")


def lag_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    lagged = S.lag_features(branch_series(spark, tables_dir), BY)
    return M.lag_regression(lagged, BY)[0]


def recursive_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    lagged = S.lag_features(branch_series(spark, tables_dir), BY)
    return M.recursive_forecast(M.lag_regression(lagged, BY)[0], lagged, BY)


def smoothed_trend_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.smoothed_trend_regression(branch_series(spark, tables_dir), BY)


def _adaptive_ridge(spark: SparkSession, tables_dir: str):
    return M.adaptive_ridge(_ridge_features(spark, tables_dir), BY)


def adaptive_ridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.adaptive_ridge_report(_adaptive_ridge(spark, tables_dir)[0], BY)


def ridge_forecast(series: DataFrame, by=BY) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Features, fitted ridge table and seven-day forecast of the scheduled model.

    Series with fewer than two training rows get no forecast.
    """
    feats = S.ridge_features(S.adaptive_smooth(series, by), by)
    table, _ = M.adaptive_ridge(feats, by)
    return feats, table, M.adaptive_forecast(table, by)


def scheduled_forecast_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled seven-day forecast per branch, without writing it."""
    return ridge_forecast(branch_series(spark, tables_dir))[2]


def walk_forward_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.walk_forward_cv(_ridge_features(spark, tables_dir), BY)


def cv_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.cv_stability(M.walk_forward_cv(_ridge_features(spark, tables_dir), BY), BY)


def coefficient_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.coefficient_importance(_adaptive_ridge(spark, tables_dir)[0], BY)


def forecast_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats, table, forecast = ridge_forecast(branch_series(spark, tables_dir))
    ridge = M.adaptive_ridge_report(table, BY)
    cv = M.cv_stability(M.walk_forward_cv(feats, BY), BY)
    return M.forecast_summary(ridge, cv, forecast, BY)


def branch_closures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch, every run of calendar days without sales between its first and last sale day."""
    return S.closures(branch_series(spark, tables_dir), BY)


BRANCH_CLOSURES_SQL = with_ctes(SERIES_CTES, """
SELECT branch_code, CAST(prev + INTERVAL 1 DAY AS DATE) AS first_closed, CAST(date - INTERVAL 1 DAY AS DATE) AS last_closed,
       CAST(date - prev - 1 AS INTEGER) AS days
FROM (SELECT branch_code, date, lag(date) OVER (PARTITION BY branch_code ORDER BY date) AS prev FROM series)
WHERE date - prev > 1""")
