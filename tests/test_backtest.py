"""The replayed forecast against the forecast itself on data that end earlier, and its bands against a plain loop."""

import datetime as dt
import decimal
import math
import random

import pytest
from pyspark.sql import functions as F

from tillroll.operators import backtest as BT
from tillroll.plans.forecast_queries import week_ahead

BY = ("branch_code",)
START = dt.date(2019, 1, 1)


@pytest.fixture(scope="module")
def series(spark):
    """A calm branch, a volatile one with closed days, a short one, and one without any revenue."""
    pick = random.Random(4)
    rows = [("calm", START + dt.timedelta(i), round(1000 + 2 * i + pick.random() * 20, 2)) for i in range(70)]
    rows += [("wild", START + dt.timedelta(i), round(pick.random() ** 3 * 5000, 2)) for i in range(75) if i % 11 and not 30 < i < 36]
    rows += [("turning", START + dt.timedelta(i), round(1000 + pick.random() * (50 if i < 30 else 2000), 2)) for i in range(60)]
    rows += [("short", START + dt.timedelta(i), 10.0 + i) for i in range(4)] + [("zero", START + dt.timedelta(i), 0.0) for i in range(12)]
    return spark.createDataFrame(rows, "branch_code string, date date, revenue double").cache()


@pytest.fixture(scope="module")
def replayed(series):
    return BT.backtest(series, BY).cache()


def test_each_cutoff_equals_the_forecast_made_on_that_day(series, replayed):
    values = {(r.branch_code, r.date): r.revenue for r in series.collect()}
    got = {}
    for r in replayed.collect():
        got.setdefault(r.cutoff, {})[r.branch_code, r.date] = r
    for day in (3, 9, 16, 31, 47, 58, 68):
        cutoff = START + dt.timedelta(day)
        forecast = week_ahead(series.where(F.col("date") <= F.lit(cutoff))).collect()
        open_then = {b for b, d in values if d == cutoff}
        want = {(r.branch_code, r.date): r.predicted_revenue for r in forecast if r.branch_code in open_then and (r.branch_code, r.date) in values}
        assert got.get(cutoff, {}).keys() == want.keys() and (want or day < 4)
        for key, row in got.get(cutoff, {}).items():
            assert row.predicted_revenue == pytest.approx(want[key], abs=0.011)
            past = [v for (b, d), v in sorted(values.items()) if b == key[0] and d <= cutoff][-7:]
            assert row.baseline == pytest.approx(sum(past) / len(past)) and float(row.actual) == values[key]


def half_width(errors):
    k = -(-9 * (len(errors) + 1) // 10)
    return sorted(errors)[k - 1] if k <= len(errors) else None


def test_bands_equal_a_plain_loop(series, replayed):
    last = {r.branch_code: r.last for r in series.groupBy("branch_code").agg(F.max("date").alias("last")).collect()}
    ahead = week_ahead(series).join(series.groupBy("branch_code").agg(F.max("date").alias("last")), "branch_code").withColumn(
        "horizon", F.datediff("date", "last"))
    cents = lambda x: decimal.Decimal(str(x)).quantize(decimal.Decimal("0.01"))
    peers = {}
    for r in replayed.collect():
        peers.setdefault((r.branch_code, (r.date - r.cutoff).days), []).append((r.cutoff, r.date, abs(r.actual - cents(r.predicted_revenue)), r))
    rows = BT.calibrated_bands(ahead, replayed, BY).collect()
    assert len(rows) == week_ahead(series).count() and any(r.coverage is not None for r in rows)
    for row in rows:
        own = peers.get((row.branch_code, (row.date - last[row.branch_code]).days), [])
        w = half_width([e for _, _, e, _ in own])
        bounds = (None, None) if w is None else (max(row.predicted_revenue - float(w), 0), row.predicted_revenue + float(w))
        assert [row.lower_bound, row.upper_bound] == [b if b is None else pytest.approx(b, abs=0.006) for b in bounds]
        held = [(e, half_width([x for _, d, x, _ in own if d <= cutoff])) for cutoff, _, e, _ in own]
        held = [e <= w for e, w in held if w is not None]
        assert row.coverage == (pytest.approx(sum(held) / len(held)) if held else None)
        fixed = [85 * cents(r.predicted_revenue) <= 100 * r.actual <= 115 * cents(r.predicted_revenue) for *_, r in own]
        assert row.fixed_coverage == (pytest.approx(sum(fixed) / len(fixed)) if fixed else None)
        assert not math.isnan(row.predicted_revenue)
