"""Sales files as they come: other column orders, quotes, blanks and line breaks in cells, missing columns.

All sales lines here are made up for the tests.
"""

import csv
import datetime as dt
import os

import pytest

from tillroll.operators.aggregates import with_calendar_date
from tillroll.plans import jobs
from tillroll.plans.forecast_store_queries import export_forecast_log
from tillroll.sources.feed import CSV_HEADER_NAMES, FeedSchemaError, read_sales_csv

NAMES = [h for h, _ in CSV_HEADER_NAMES]
LINE = dict(zip(NAMES, ["INV-1", "A", "Yangon", "Member", "Female", "Food", "10.00", "1", "0.50", "10.50", "1/5/2019", "13:08", "Cash",
                        "10.00", "0.50", "7.0"], strict=True))


def write(path, lines, names=NAMES, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        out = csv.DictWriter(file, names, extrasaction="ignore", lineterminator=end)
        out.writeheader()
        out.writerows(lines)


def test_files_with_their_own_column_order_quotes_and_line_breaks(spark, tmp_path):
    cities = ["Yangon", 'the "old" town', "  padded ", "two\nlines", "a, b \\ c", "", '"', "é\r\nü"]
    lines = [LINE | {"Invoice ID": f"INV-{i}", "City": c} for i, c in enumerate(cities)]
    write(tmp_path / "a.csv", lines)
    write(tmp_path / "b.csv", [line | {"Invoice ID": f"B{line['Invoice ID']}"} for line in lines], ["Note", *reversed(NAMES), "Note"], "\r\n")
    plain = [LINE | {"Invoice ID": f"C{i}", "Rating": ""} for i in range(3)]
    write(tmp_path / "c d.csv", plain, ["Rating", *NAMES[:-1]])
    got = {r.invoice_id: r for r in read_sales_csv(spark, str(tmp_path)).collect()}
    for prefix in ("", "B"):
        for i, city in enumerate(cities):
            row, kept = got[f"{prefix}INV-{i}"], city.replace("\r\n", "\n") if prefix else city
            assert (row.city, row.line_no, str(row.total), row.time_text) == (kept or None, i + 1, "10.50", "13:08")
    assert [(got[f"C{i}"].line_no, got[f"C{i}"].rating) for i in range(3)] == [(1, None), (2, None), (3, None)]
    assert len(got) == 19


def test_refresh_checks_every_header_before_it_writes(spark, tmp_path):
    drops, root = tmp_path / "drops", str(tmp_path / "warehouse")
    drops.mkdir()
    write(drops / "1.csv", [LINE, LINE | {"Invoice ID": "INV-2", "Date": "2/30/2019"}, LINE | {"City": "later"}])
    counts = {r.table_name: r.row_count for r in jobs.refresh_from_csv(spark, str(drops), root).collect()}
    assert (counts["source"], counts["mart.detailed_sales"]) == (3, 1)
    (run,) = os.listdir(f"{root}/tillroll-runs")
    bad = spark.read.parquet(f"{root}/tillroll-runs/{run}/quarantine").collect()
    assert [(r.invoice_id, r.reason) for r in bad] == [("INV-2", "bad_date")]
    write(drops / "2.csv", [LINE | {"Invoice ID": "INV-3"}], NAMES[:-1])
    with pytest.raises(FeedSchemaError, match="Rating"):
        jobs.refresh_from_csv(spark, str(drops), root)
    assert os.listdir(f"{root}/tillroll-runs") == [run]
    assert [r.city for r in jobs.current_warehouse(spark, root).mart.collect()] == ["Yangon"]


def test_day_of_a_key_before_the_year_1000(spark):
    keys = spark.createDataFrame([(190307,), (20190307,)], "date_key int")
    assert {r.full_date for r in with_calendar_date(keys, None).collect()} == {dt.date(19, 3, 7), dt.date(2019, 3, 7)}


def test_exported_forecasts_keep_quotes_and_line_breaks(spark, tmp_path):
    models = ['a "b", c', "two\nlines", " padded", None]
    rows = [(i, "B1", m, dt.date(2019, 1, 1), 1.5, None, 2.5) for i, m in enumerate(models)]
    spark.createDataFrame(rows, "forecast_id long, branch_code string, model string, forecast_date date, predicted_revenue double, "
                                "lower_bound double, upper_bound double").write.parquet(str(tmp_path / "log"))
    back = export_forecast_log(spark, str(tmp_path / "log"), str(tmp_path / "out"))
    assert sorted(tuple(r) for r in back.collect()) == rows
