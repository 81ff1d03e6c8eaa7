"""Series windows and models on series built here, against brute-force NumPy."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import models as M
from tillroll.operators import series as S
from tillroll.operators.forest import fit_forest, predict_forest
from tillroll.operators.holt_winters import holt_winters
from tillroll.operators.linear import fit_grouped, regression_metrics

BY = ("key",)
START = dt.date(2019, 1, 1)


def series_df(spark, values, key="k", gaps=()):
    rows, day = [], START
    for v in values:
        while day in gaps:
            day += dt.timedelta(days=1)
        rows.append((key, day, float(v)))
        day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "key string, date date, revenue double")


@pytest.mark.parametrize("values,window", [((90, 100, 110), 3), ((80, 100, 120), 7), ((70, 100, 130), 14)])
def test_volatility_selects_window(spark, values, window):
    assert S.volatility_window(series_df(spark, values), BY).first().window_rows == window


def test_single_row_has_no_volatility(spark):
    row = S.volatility_window(series_df(spark, [5]), BY).first()
    assert row.volatility is None and row.window_rows == 3


def test_even_window_leans_back(spark):
    rows = S.centered_mean(series_df(spark, range(1, 15)), BY, 14).collect()
    assert len(rows) == 1 and rows[0].date == START + dt.timedelta(days=7) and rows[0].revenue_smoothed == 7.5


def test_windows_count_rows_not_days(spark):
    gaps = {START + dt.timedelta(days=2)}
    df = series_df(spark, [1, 2, 3, 4], gaps=gaps)
    lag = {r.date: r.revenue_lag_1 for r in S.lag_features(df, BY).collect()}
    assert lag[START + dt.timedelta(days=3)] == 2.0
    assert S.trailing_mean(df, BY, 3).first().trailing_mean == 3.0


def test_ramp_forecast_of_a_constant(spark):
    lagged = S.lag_features(series_df(spark, [100] * 10), BY)
    got = [r.predicted_revenue for r in M.ramp_forecast(lagged, BY).orderBy("date").collect()]
    assert got == [90.0, 93.0, 96.0, 99.0, 102.0, 105.0, 108.0]


def test_r2_rule_for_constant_target(spark):
    scored = spark.createDataFrame([("exact", 5.0, 5.0), ("exact", 5.0, 5.0), ("off", 5.0, 4.0), ("off", 5.0, 6.0),
                                    ("one", 5.0, 1.0)], "key string, actual double, predicted double")
    got = {r.key: r.r2 for r in regression_metrics(scored, BY).collect()}
    assert got == {"exact": 1.0, "off": 0.0, "one": None}


def test_walk_forward_fold_counts(spark):
    rng = np.random.default_rng(1)
    for m, folds in ((30, 23), (7, 0)):
        smooth = series_df(spark, rng.normal(100, 10, m)).withColumns(
            {"revenue_smoothed": F.col("revenue"), "window_rows": F.lit(3)})
        feats = S.ridge_features(smooth, BY)
        assert M.walk_forward_cv(feats, BY).count() == folds


def test_ols_matches_numpy_and_takes_minimum_norm_when_singular(spark):
    rng = np.random.default_rng(7)
    x1 = rng.normal(size=40)
    y = 3 + 2 * x1 + rng.normal(scale=0.1, size=40)
    rows = [("k", float(a), 4.0, float(b)) for a, b in zip(x1, y)]
    df = spark.createDataFrame(rows, "key string, x1 double, x2 double, y double")
    coef = fit_grouped(df, BY, ["x1", "x2"], "y").first().coef
    X = np.column_stack([x1, np.full(40, 4.0)])
    Xc = X - X.mean(0)
    beta = np.linalg.lstsq(Xc, y - y.mean(), rcond=None)[0]
    assert np.allclose(coef[1:], beta, atol=1e-8)
    assert np.isclose(coef[0], y.mean() - X.mean(0) @ beta)
    assert coef[2] == pytest.approx(0.0, abs=1e-9)


def test_weighted_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(24, 2))
    y = X @ [1.5, -2.0] + 10 + rng.normal(size=24)
    w = rng.uniform(0.01, 0.05, 24)
    df = spark.createDataFrame([("k", *map(float, X[i]), float(y[i]), float(w[i])) for i in range(24)],
                               "key string, a double, b double, y double, w double")
    coef = fit_grouped(df, BY, ["a", "b"], "y", weight="w", alpha=1.0).first().coef
    xm, ym = (w[:, None] * X).sum(0) / w.sum(), (w * y).sum() / w.sum()
    Xc = X - xm
    beta = np.linalg.solve(Xc.T @ (w[:, None] * Xc) + np.eye(2), Xc.T @ (w * (y - ym)))
    assert np.allclose(coef, [ym - xm @ beta, *beta], atol=1e-9)


def test_random_split_exact_and_stable(spark):
    lagged = S.lag_features(series_df(spark, range(51)), BY)
    a = {r.date: r.split for r in S.random_split(lagged, BY).collect()}
    b = {r.date: r.split for r in S.random_split(lagged.repartition(5), BY).collect()}
    assert a == b and sum(v == "test" for v in a.values()) == 10


def test_keyed_run_equals_separate_runs(spark):
    rng = np.random.default_rng(5)
    a, b = rng.normal(1000, 300, 60), rng.normal(500, 50, 60)
    both = series_df(spark, a, "a").unionByName(series_df(spark, b, "b"))
    joint = {r.key: r.mae for r in M.mean_baseline(both, BY).collect()}
    alone = M.mean_baseline(series_df(spark, a, "a"), BY).first().mae
    assert joint["a"] == pytest.approx(alone)


def test_holt_winters_scores_and_flags_short_series(spark):
    t = np.arange(120)
    y = 100 + 0.5 * t + 10 * np.sin(2 * np.pi * t / 7)
    df = series_df(spark, y, "long").unionByName(series_df(spark, y[:10], "short"))
    got = {r.key: r for r in holt_winters(df, BY).collect()}
    assert got["long"].status == "ok" and got["long"].test_rows == 120 - (4 * 114) // 5
    assert got["long"].test_r2 > 0.9
    assert got["short"].status == "too_short" and got["short"].test_mae is None


def test_forest_predictions_stay_within_train_range():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 3))
    y = np.where(x[:, 0] > 0, 10.0, 0.0) + rng.normal(scale=0.1, size=200)
    trees, imp = fit_forest(x, y, trees=20, max_depth=5, min_leaf=5, seed=42)
    pred = predict_forest(trees, x)
    assert y.min() <= pred.min() and pred.max() <= y.max()
    assert imp.sum() == pytest.approx(1.0) and imp.argmax() == 0


def test_ridge_per_branch_equals_single_runs(spark):
    rng = np.random.default_rng(11)
    a = series_df(spark, rng.normal(2000, 600, 90), "a")
    b = series_df(spark, rng.normal(800, 50, 90), "b")

    def fit(df):
        feats = S.ridge_features(S.adaptive_smooth(df, BY), BY)
        return {r.key: r.coef for r in M.adaptive_ridge(feats, BY)[0].collect()}

    joint = fit(a.unionByName(b))
    assert np.allclose(joint["a"], fit(a)["a"]) and np.allclose(joint["b"], fit(b)["b"])
