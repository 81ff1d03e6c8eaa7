"""Edge cases of the column functions: parsing, labels, calendar, bounds."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions import (
    calendar_features,
    churn_tier,
    forecast_bounds,
    format_metric,
    parse_sale_date,
    parse_sale_time,
    payment_type,
    price_category,
    revenue_segment,
    segment_label,
)


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_date_parsing_is_strict(spark):
    values = ["3/7/2019", "12/31/2019", "02/03/2019", "2019-01-01", "2/30/2019", "2019-02-29", "07.03.2019",
              "n/a", "", None, " 3/7/2019", "3/7/2019\n", "2019-1-01", "0/0/0"]
    got = [r[0] for r in one_col(spark, values, "string").select(parse_sale_date("v")).collect()]
    assert got[:4] == [dt.date(2019, 3, 7), dt.date(2019, 12, 31), dt.date(2019, 2, 3), dt.date(2019, 1, 1)]
    assert got[4:] == [None] * 10


def test_time_parsing_pads_the_hour(spark):
    values = ["9:05", "09:05", "23:59", "0:00", "24:00", "25:10", "9:75", "noon", "12-30", "", None, " 9:05"]
    got = [r[0] for r in one_col(spark, values, "string").select(parse_sale_time("v")).collect()]
    assert got == ["09:05:00", "09:05:00", "23:59:00", "00:00:00"] + [None] * 8


def test_price_category_cuts_and_null(spark):
    df = one_col(spark, [Decimal(v) if v else None for v in ("29.99", "30", "69.99", "70", None)], "decimal(18,2)")
    assert [r[0] for r in df.select(price_category("v")).collect()] == ["Budget", "Medium", "Medium", "Premium", "Premium"]


def test_payment_type_is_exact(spark):
    df = one_col(spark, ["Ewallet", "Credit card", "Cash", "ewallet", None], "string")
    assert [r[0] for r in df.select(payment_type("v")).collect()] == ["Digital", "Digital", "Cash", "Cash", "Cash"]


def test_revenue_segment_ties_take_lower_label(spark):
    df = one_col(spark, [Decimal(v) for v in ("60000", "60000.01", "80000", "80000.01")], "decimal(28,2)")
    assert [r[0] for r in df.select(revenue_segment("v")).collect()] == ["Economy", "Standard", "Standard", "Premium"]


def test_churn_tier_scores(spark):
    df = one_col(spark, [5.99, 6.0, 6.99, 7.0, None], "double")
    rows = df.select(churn_tier("v").alias("t")).select("t.*").collect()
    assert [r.risk_score for r in rows] == [80, 50, 50, 20, 20]
    assert rows[0].risk_level == "Высокий" and rows[-1].recommendation == "Стандартное обслуживание"


def test_segment_label_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Walk-in", "Female"), ("Walk-in", None)], "t string, g string")
    assert [r[0] for r in df.select(segment_label("t", "g")).collect()] == ["Walk-in_Female", None]


def test_calendar_features(spark):
    df = one_col(spark, [dt.date(2019, 3, 25), dt.date(2019, 3, 31)], "date")
    rows = df.select(*[c.alias(n) for n, c in calendar_features("v").items()]).collect()
    assert (rows[0].day_of_week, rows[0].is_weekend, rows[0].week_of_month) == (0, 0, 4)
    assert (rows[1].day_of_week, rows[1].is_weekend, rows[1].week_of_month) == (6, 1, 5)


def test_forecast_bounds_floor_point_and_lower_only(spark):
    df = one_col(spark, [-100.0, 1000.0, None], "double")
    rows = df.select(*forecast_bounds(F.col("v"))).collect()
    assert tuple(rows[0]) == (0.0, 0.0, -115.0)
    assert tuple(rows[1]) == (1000.0, 850.0, 1150.0)
    assert tuple(rows[2]) == (None, None, None)


@pytest.mark.parametrize("style,value,expected", [
    ("money", 1234.565, "$1,234.57"), ("int", 28144.0, "28144"), ("fixed2", 6.993, "6.99"),
    ("fixed3", 0.46355, "0.464"), ("percent1", 12.34, "12.3%"),
])
def test_format_metric(spark, style, value, expected):
    assert one_col(spark, [value], "double").select(format_metric("v", style)).first()[0] == expected
