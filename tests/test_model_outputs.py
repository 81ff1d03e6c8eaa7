"""Model tables and published forecasts against values computed plainly in NumPy."""

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_series_models import BY, START, series_df
from tillroll.operators import models as M
from tillroll.operators import series as S
from tillroll.operators.holt_winters import FORECAST_GRID, holt_winters_forecast
from tillroll.plans import forecast_queries, series_queries
from tillroll.plans.model_queries import _rank_importances, model_comparison
from tillroll.plans.warehouse import FEED_TABLE, table_path
from tillroll.sources.feed import read_feed

DAYS = 60


@pytest.fixture(scope="module")
def revenue():
    return np.random.default_rng(4).normal(2000, 500, DAYS).round(2)


@pytest.fixture(scope="module")
def series(spark, revenue):
    return series_df(spark, revenue).cache()


def least_squares(x, y):
    """Intercept and coefficients of least norm, from centred features."""
    beta = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=None)[0]
    return np.array([y.mean() - x.mean(0) @ beta, *beta])


def day(i):
    return START + dt.timedelta(days=int(i))


def test_lag_regression_and_its_forecast(series, revenue):
    lagged = S.lag_features(series, BY)
    first = DAYS - lagged.count()
    at = np.arange(first, DAYS)
    x = np.array([[day(i).weekday(), day(i).month, revenue[i - 1]] for i in at], float)
    y = revenue[first:]
    n = 4 * len(y) // 5
    coef = least_squares(x[:n], y[:n])
    table = M.lag_regression(lagged, BY)[0]
    row = table.first()
    assert np.allclose([row.intercept, row.coef_day_of_week, row.coef_month, row.coef_lag_1], coef, rtol=1e-6)
    missed = y[n:] - coef[0] - x[n:] @ coef[1:]
    assert (row.train_rows, row.test_rows) == (n, len(y) - n) and row.test_mae == pytest.approx(np.abs(missed).mean())
    expected, last = [], revenue[-1]
    for h in range(7):
        d = day(DAYS + h)
        last = max(coef[0] + coef[1:] @ [d.weekday(), d.month, last], 0)
        expected.append(last)
    got = M.recursive_forecast(table, lagged, BY).orderBy("horizon").collect()
    assert np.allclose([r.forecast for r in got], expected) and got[0].date == day(DAYS)


def test_smoothed_trend_regression(series, revenue):
    smooth = np.convolve(revenue, np.ones(7) / 7, "valid")
    x = np.array([[i, day(i + 3).weekday(), day(i + 3).month] for i in range(len(smooth))], float)
    n = 4 * len(smooth) // 5
    coef = least_squares(x[:n], smooth[:n])
    row = M.smoothed_trend_regression(series, BY).first()
    error = np.abs(smooth[n:] - coef[0] - x[n:] @ coef[1:]).mean()
    assert np.allclose([row.intercept, row.coef_trend, row.coef_day_of_week, row.coef_month], coef)
    assert row.test_mae == pytest.approx(error) and row.relative_error == pytest.approx(100 * error / revenue.mean())


def test_walk_forward_folds_and_stability(spark, revenue):
    y = revenue[:20]
    smooth = series_df(spark, y).withColumns({"revenue_smoothed": F.col("revenue"), "window_rows": F.lit(3)})
    x = np.array([[i, i * i, day(i).weekday(), day(i).weekday() >= 5, day(i).month, (day(i).day - 1) // 7 + 1] for i in range(20)], float)
    errors = []
    for i in range(7, 20):
        a, b = x[:i] - x[:i].mean(0), y[:i] - y[:i].mean()
        beta = np.linalg.solve(a.T @ a + np.eye(6), a.T @ b)
        errors.append(abs(y[i] - y[:i].mean() - (x[i] - x[:i].mean(0)) @ beta))
    cv = M.walk_forward_cv(S.ridge_features(smooth, BY), BY)
    assert np.allclose([r.abs_error for r in cv.orderBy("fold").collect()], errors)
    row = M.cv_stability(cv, BY).first()
    assert row.folds == 13 and row.cv_mae == pytest.approx(np.mean(errors))
    assert row.stability == pytest.approx(100 - 100 * np.std(errors) / np.mean(errors))


def test_importances_are_shares_in_order(spark):
    table = spark.createDataFrame([("k", [9.0, 1.0, -4.0, 0.0, 3.0, 2.0, 0.0])], "key string, coef array<double>")
    rows = M.coefficient_importance(table, BY).orderBy("rank").collect()
    assert [r.share for r in rows] == [40.0, 30.0, 20.0, 10.0, 0.0, 0.0]
    assert [r.feature for r in rows] == ["trend2", "is_weekend", "month", "trend", "day_of_week", "week_of_month"]
    forest = spark.createDataFrame([("k", "b", 0.2), ("k", "a", 0.2), ("k", "c", 0.6)], "key string, feature string, importance double")
    assert [r.feature for r in _rank_importances(forest, BY).orderBy("rank").collect()] == ["c", "a", "b"]


def test_comparison_repeats_each_models_own_scores(series):
    rows = {r.model: r for r in model_comparison(series, BY).collect()}
    assert set(rows) == {"mean_baseline", "lag_regression", "holt_winters", "smoothed_trend", "random_forest"}
    assert rows["mean_baseline"].mae == pytest.approx(M.mean_baseline(series, BY).first().mae)
    assert rows["smoothed_trend"].mae == pytest.approx(M.smoothed_trend_regression(series, BY).first().test_mae)


def test_holt_winters_forecast_against_a_plain_loop(series, revenue):
    def run(alpha, beta, gamma):
        level = revenue[:7].mean()
        trend, season, errors = (revenue[7:14].mean() - level) / 7, list(revenue[:7] - level), []
        for t in range(7, DAYS):
            y, s, before = revenue[t], season[t - 7], level + trend
            errors.append(y - before - s)
            season.append(gamma * (y - before) + (1 - gamma) * s)
            new = alpha * (y - s) + (1 - alpha) * before
            level, trend = new, beta * (new - level) + (1 - beta) * trend
        return np.sqrt(np.mean(np.square(errors))), [level + h * trend + season[DAYS + h - 8] for h in range(1, 8)]

    best = min(run(*p)[0] for p in itertools.product(FORECAST_GRID, repeat=3))
    rows = holt_winters_forecast(series, BY).orderBy("date").collect()
    rmse, expected = run(rows[0].alpha, rows[0].beta, rows[0].gamma)
    assert rows[0].rmse == pytest.approx(rmse) == pytest.approx(best)
    assert [r.date for r in rows] == [day(DAYS + h) for h in range(7)]
    assert np.allclose([r.predicted_revenue for r in rows], np.maximum(expected, 0), atol=0.0051)
    assert holt_winters_forecast(series.limit(13), BY).count() == 0


def test_week_ahead_continues_the_scheduled_forecast(series):
    scheduled = {r.date: r for r in series_queries.ridge_forecast(series, BY)[2].collect()}
    ahead = {r.date: r for r in forecast_queries.week_ahead(series, BY).collect()}
    assert sorted(ahead) == [day(DAYS + h) for h in range(7)]
    shared = scheduled.keys() & ahead.keys()
    assert shared and all(scheduled[d] == ahead[d] for d in shared)


def test_all_zero_revenue_is_forecast_as_zero(spark):
    rows = series_queries.ridge_forecast(series_df(spark, [0] * 20), BY)[2].collect()
    assert len(rows) == 7 and all(r.predicted_revenue == 0 for r in rows)


def test_chain_of_one_branch_equals_that_branch(spark, small_tables, tmp_path):
    feed = read_feed(spark, table_path(small_tables, FEED_TABLE))
    branch = feed.groupBy("branch_code").count().orderBy(F.desc("count")).first().branch_code
    feed.where(F.col("branch_code") == branch).write.parquet(table_path(str(tmp_path), FEED_TABLE))
    chain = forecast_queries.chain_forecast(spark, str(tmp_path), str(tmp_path / "csv"))
    alone = series_queries.scheduled_forecast_frame(spark, str(tmp_path)).drop("branch_code")
    assert sorted(chain.collect()) == sorted(alone.collect()) and chain.count() == 7
    assert spark.read.option("header", True).csv(str(tmp_path / "csv")).count() == 7


def test_stored_run_is_added_once(spark, small_tables, tmp_path):
    feed, path = read_feed(spark, table_path(small_tables, FEED_TABLE)), str(tmp_path / "log")
    first = forecast_queries.append_forecast_run(spark, feed, path).collect()
    again = forecast_queries.append_forecast_run(spark, feed, path).collect()
    assert first and sorted(first) == sorted(again)
    assert len({r.forecast_id for r in first}) == len(first)
