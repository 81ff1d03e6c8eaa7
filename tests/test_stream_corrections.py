"""Corrected invoices in a stream that stops and goes on.

All sales lines here are made up for the test.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.test_daily_refresh import feed
from tillroll.sources.feed import conform_feed
from tillroll.streaming.corrections import corrected_revenue, start_corrected_revenue


def arrived(day: int, **line) -> dict:
    return {"received_at": dt.datetime(2019, 4, day), "source_file": f"drops/{day}/a.csv"} | line


def test_newer_lines_take_back_old_amounts(spark, tmp_path):
    drops, table, saved = (str(tmp_path / n) for n in ("drops", "table", "saved"))

    def run(*lines) -> dict:
        feed(spark, *lines).withColumns({c: F.col(c).cast("decimal(18,2)") for c in ("unit_price", "tax_5pct", "total", "cogs", "gross_income")}).withColumn(
            "rating", F.col("rating").cast("decimal(3,1)")).coalesce(1).write.mode("append").parquet(drops)
        start_corrected_revenue(spark, drops, table, saved).awaitTermination()
        return {(r.branch_code, r.invoice_date.day): (None if r.revenue is None else str(r.revenue), r.invoices) for r in corrected_revenue(spark, table).collect()}

    first = run(arrived(2), arrived(2, invoice_id="I2", total="5.25"), arrived(2, invoice_id="I3", branch_code="B2"), arrived(2, invoice_id=None))
    assert first == {("B1", 7): ("15.75", 2), ("B2", 7): ("10.50", 1)}
    # One amount is corrected to none, one invoice moves to another day, and an older line comes late.
    second = run(arrived(4, total=None), arrived(3, total="99.00"), arrived(4, invoice_id="I3", branch_code="B2", date_text="3/8/2019"),
                 arrived(1, invoice_id="I2", total="1.00"))
    assert second == {("B1", 7): ("5.25", 2), ("B2", 8): ("10.50", 1)}
    assert run(arrived(5, invoice_id="I2", total=None)) == {("B1", 7): (None, 2), ("B2", 8): ("10.50", 1)}
    assert len([d for d in os.listdir(table) if d.startswith("batch=")]) == 3


def test_invoices_that_do_not_come_again_need_no_memory(spark, tmp_path):
    """The state is a table of plain columns beside the checkpoint, not one kept by the tasks."""
    drops, table, saved = (str(tmp_path / n) for n in ("drops", "table", "saved"))
    conform_feed(feed(spark, arrived(2), arrived(3, total="7.00"), arrived(2, invoice_id="I2"))).coalesce(1).write.parquet(drops)
    query = start_corrected_revenue(spark, drops, table, saved)
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"]
    state = spark.read.parquet(f"{saved}/counted_lines")
    assert {(r.invoice_id, r.cents) for r in state.collect()} == {("I1", 700), ("I2", 1050)}
