"""Weekly model comparison against plain loops over the weeks."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators.rolling import MODELS, compare_weekly
from tillroll.plans.forecast_queries import week_ahead

BY = ("branch_code",)
START = dt.date(2019, 1, 1)  # a Tuesday


def made(gaps: bool) -> dict[dt.date, float]:
    pick = random.Random(7 + gaps)
    days = [START + dt.timedelta(i) for i in range(58)]
    return {d: round(900 + 40 * d.weekday() + 300 * pick.random(), 2) for d in days if not gaps or pick.random() < 0.8}


def linear(x, y, x_new):
    """Least squares with the smallest coefficients, around the means."""
    x, y = np.array(x, float), np.array(y, float)
    beta = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=1e-10)[0]
    return float(y.mean() + (np.array(x_new, float) - x.mean(0)) @ beta)


def errors(rows: dict[dt.date, float]) -> dict[str, list[float]]:
    found = {m: [] for m in MODELS[:3]}
    for monday in sorted({d - dt.timedelta(d.weekday()) for d in rows}):
        past = [(d, y) for d, y in rows.items() if d < monday]
        if len(past) < 28:
            continue
        lagged = [((d.weekday(), d.month, past[i][1]), y) for i, (d, y) in enumerate(past[1:])]
        smooth = [(past[i][0], np.mean([y for _, y in past[i - 3:i + 4]])) for i in range(3, len(past) - 3)]
        lag = past[-1][1]
        for day in (monday + dt.timedelta(i) for i in range(7)):
            lag = max(0, linear(*zip(*lagged, strict=True), (day.weekday(), day.month, lag)))
            trend = linear([(i, d.weekday(), d.month) for i, (d, _) in enumerate(smooth)], [y for _, y in smooth],
                           (len(smooth) - 1 + (day - smooth[-1][0]).days, day.weekday(), day.month))
            if day in rows:
                for model, value in zip(found, (np.mean([y for _, y in past[-7:]]), lag, max(0, trend)), strict=True):
                    found[model].append(abs(rows[day] - value))
    return found


def test_models_are_compared_on_the_same_weeks(spark):
    branches = {"daily": made(False), "gaps": made(True), "short": dict(list(made(False).items())[:27])}
    series = spark.createDataFrame([(b, d, y) for b, rows in branches.items() for d, y in rows.items()], "branch_code string, date date, revenue double").cache()
    got = {r.branch_code: r for r in compare_weekly(series, BY).collect()}
    assert got.keys() == {"daily", "gaps"}
    for branch, row in got.items():
        for model, own in errors(branches[branch]).items():
            assert row[f"{model}_mae"] == pytest.approx(np.mean(own)) and row.days == len(own)
        assert row.best_model == min(MODELS, key=lambda m: row[f"{m}_mae"])
        assert max(row[f"{m}_mae"] for m in MODELS) < 1000
    # Where sales end on a Sunday, the ridge forecast is the published one, unrounded.
    rows, ridge = branches["daily"], []
    for monday in sorted({d - dt.timedelta(d.weekday()) for d in rows if (d - START).days - d.weekday() >= 28}):
        for r in week_ahead(series.where((F.col("branch_code") == "daily") & (F.col("date") < F.lit(monday)))).collect():
            ridge += [abs(rows[r.date] - r.predicted_revenue)] if r.date in rows else []
    assert got["daily"].ridge_mae == pytest.approx(np.mean(ridge), abs=0.01)


def test_series_is_computed_once_for_all_models(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(day):
        read.add(1)
        return float(day)

    days = spark.range(40).select(F.lit("B1").alias("branch_code"), F.date_add(F.lit(dt.date(2019, 1, 7)), F.col("id").cast("int")).alias("date"),
                                  F.udf(seen, "double")("id").alias("revenue"))
    compare_weekly(days, ["branch_code"])
    assert read.value == 40
