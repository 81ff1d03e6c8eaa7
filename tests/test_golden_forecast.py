"""The scheduled ridge forecast on a published 89-day example series.

The series runs from 2019-01-01 to 2019-03-30; the expected rows are the
forecast that was published with it (window 14, last 30 smoothed days, 24
training rows, forecast starting inside the history on 2019-03-25).
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.plans.series_queries import ridge_forecast

# Daily revenue of the example series, one value per day from 2019-01-01.
REVENUE = (
    4745.19, 1945.50, 2078.12, 1623.68, 3536.69, 3614.22, 2834.24, 5293.78, 3021.36, 3560.95, 2114.97, 5184.75,
    2451.21, 3966.62, 5944.29, 4289.09, 3142.78, 2780.47, 4914.73, 3655.45, 2392.12, 1704.78, 5994.20, 5402.05,
    4700.39, 4457.52, 4635.89, 4999.72, 3516.57, 2558.27, 5232.51, 2444.54, 4140.97, 5467.95, 2439.51, 3031.13,
    2905.43, 7228.22, 5084.67, 3271.90, 3141.03, 4542.15, 2998.99, 934.25, 2454.10, 6830.79, 2503.78, 5299.59,
    1496.03, 4228.13, 2706.42, 1393.75, 2442.32, 2339.58, 2722.47, 4807.23, 2408.16, 5859.46, 2097.03, 2634.37,
    6560.31, 4853.19, 3894.46, 6230.90, 3092.61, 1438.26, 3125.41, 7474.05, 3163.25, 2961.25, 3677.54, 2063.63,
    7214.63, 2942.42, 3154.48, 1976.29, 1292.85, 5740.41, 5458.21, 1877.52, 3179.15, 4095.04, 3477.48, 2272.97,
    1962.52, 2902.81, 2229.42, 4023.25, 4487.06,
)
# Expected forecast: date, weekday, prediction, lower and upper bound.
EXPECTED = (
    ("2019-03-25", "Monday", 2747.96, 2335.76, 3160.15),
    ("2019-03-26", "Tuesday", 2637.61, 2241.96, 3033.25),
    ("2019-03-27", "Wednesday", 2520.61, 2142.52, 2898.70),
    ("2019-03-28", "Thursday", 2396.97, 2037.42, 2756.52),
    ("2019-03-29", "Friday", 2237.33, 1901.73, 2572.93),
    ("2019-03-30", "Saturday", 2102.54, 1787.16, 2417.92),
    ("2019-03-31", "Sunday", 1958.97, 1665.12, 2252.82),
)


def test_published_forecast_is_reproduced(spark):
    rows = [("chain", dt.date(2019, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(REVENUE)]
    series = spark.createDataFrame(rows, "series string, date date, revenue double")
    feats, table, forecast = ridge_forecast(series, ("series",))
    model = table.first()
    assert (model.window_rows, model.train_rows, model.test_rows) == (14, 24, 6)
    got = [(r.date.isoformat(), r.weekday, r.predicted_revenue, r.lower_bound, r.upper_bound)
           for r in forecast.orderBy("date").collect()]
    for g, e in zip(got, EXPECTED, strict=True):
        assert g[:2] == e[:2]
        assert g[2:] == pytest.approx(e[2:], abs=0.01)
    assert sum(r[2] for r in got) == pytest.approx(16601.99, abs=0.01)
    assert feats.agg(F.sum(F.when(F.col("split") == "train", F.col("weight")))).first()[0] == pytest.approx(0.757, abs=0.001)
