"""Calendar expressions: integer date keys and model features of a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """Integer ``yyyymmdd`` key of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday_index(d: Column | str) -> Column:
    """Day of the week with Monday 0 and Sunday 6 (``weekday``, not ``dayofweek``)."""
    return F.weekday(_col(d)).cast("int")


def weekday_name(d: Column | str) -> Column:
    """English weekday name, such as 'Monday'."""
    return F.date_format(_col(d), "EEEE")


def week_of_month(d: Column | str) -> Column:
    """``(day of month - 1) div 7 + 1``: days 1-7 are week 1, days 29-31 week 5."""
    return (F.floor((F.dayofmonth(_col(d)) - 1) / 7) + 1).cast("int")


def calendar_features(d: Column | str) -> dict[str, Column]:
    """Weekday (Monday 0), weekend flag, month and week of month of a date."""
    dow = weekday_index(d)
    return {
        "day_of_week": dow,
        "is_weekend": F.when(dow >= 5, 1).otherwise(0).cast("int"),
        "month": F.month(_col(d)).cast("int"),
        "week_of_month": week_of_month(d),
    }
