"""Sales lines added in parts give the same warehouse as a full refresh, and only changed days are listed.

All sales lines here are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillroll.plans import jobs
from tillroll.plans.daily_refresh import add_lines
from tillroll.sources.feed import FEED_COLUMNS, read_feed

LINE = {"invoice_id": "I1", "branch_code": "B1", "city": "Old Town", "customer_type": "Loyalty", "gender": "Female", "product_line": "Food",
        "unit_price": "10.00", "quantity": 1, "tax_5pct": "0.50", "total": "10.50", "date_text": "3/7/2019", "time_text": "9:05",
        "payment": "Cash", "cogs": "10.00", "gross_income": "0.50", "rating": "7.0", "source_file": "drops/5/a.csv", "line_no": 1,
        "received_at": dt.datetime(2019, 3, 8)}


def feed(spark, *changes):
    rows = [tuple((LINE | {"line_no": i} | c)[name] for name, _ in FEED_COLUMNS) for i, c in enumerate(changes, 1)]
    texts = ", ".join(f"{n} {t if t in ('int', 'bigint', 'timestamp_ntz') else 'string'}" for n, t in FEED_COLUMNS)
    return spark.createDataFrame(rows, texts)


def contents(wh) -> dict[str, list[tuple]]:
    """Every table with texts in place of generated keys."""
    sales = (wh.fact_sales.join(wh.dim_branch.select("branch_key", "branch_code", "city"), "branch_key").join(wh.dim_customer, "customer_key")
             .join(wh.dim_product.select("product_key", "product_line_name", "price_category"), "product_key")
             .join(wh.dim_payment.select("payment_key", "payment_method"), "payment_key"))
    invoices = (wh.fact_invoice.join(wh.nds_dim_branch, "branch_id", "left").join(wh.nds_dim_gender, "gender_id", "left")
                .join(wh.nds_dim_payment, "payment_id", "left").join(wh.nds_dim_customer_type, "customer_type_id", "left")
                .join(wh.nds_dim_product_line.select("product_line_id", "product_line_name"), "product_line_id", "left"))
    tables = {"sales": sales, "invoices": invoices, "mart": wh.mart, "days": wh.dim_date, "customers": wh.dim_customer,
              "products": wh.dim_product, "branches": wh.dim_branch, "payments": wh.dim_payment}
    keyless = {n: t.drop(*[c for c in t.columns if c.endswith(("_id", "_key")) and c not in ("invoice_id", "date_key")]) for n, t in tables.items()}
    return {n: sorted(map(str, t.select(*sorted(t.columns)).collect())) for n, t in keyless.items()}


def test_corrections_moves_and_new_members(spark, tmp_path):
    root = str(tmp_path / "parts")
    start = feed(spark, {}, {"invoice_id": "I2", "date_text": "2019-03-08"}, {"invoice_id": "I3", "branch_code": "B2", "date_text": "3/9/2019"},
                 {"invoice_id": "I4", "total": None, "gender": None, "date_text": "3/10/2019"})
    assert {r.invoice_date.day: (r.invoices_before, r.invoices_after) for r in add_lines(spark, start, root).collect()} == {
        7: (0, 1), 8: (0, 1), 9: (0, 1), 10: (0, 1)}
    early = {"source_file": "drops/4/a.csv"}
    batches = [
        # A later line changes nothing, though its payment is a new member.
        (feed(spark, {"payment": "Gift", "source_file": "drops/6/a.csv"}), {}),
        # An earlier line moves the only invoice of its day, and another copies a loaded one.
        (feed(spark, {"invoice_id": "I2", "date_text": "3/11/2019", **early}, {"line_no": 1}), {8: (1, 0), 11: (0, 1)}),
        # An earlier city of a branch shows on all its days; a day with an incomplete invoice only isn't in the mart.
        (feed(spark, {"invoice_id": "I9", "date_text": "3/12/2019", "city": "New Town", "source_file": "drops/3/a.csv"}),
         {7: (1, 1), 11: (1, 1), 12: (0, 1)}),
        (feed(spark, {"date_text": "2/30/2019"}), {}),
    ]
    every = start
    for batch, want in batches:
        got = add_lines(spark, batch, root).collect()
        assert {r.invoice_date.day: (r.invoices_before, r.invoices_after) for r in got} == want
        every = every.unionAll(batch)
    assert add_lines(spark, every, root).collect() == []
    jobs.build_warehouse(spark, every, str(tmp_path / "whole"))
    assert contents(jobs.current_warehouse(spark, root)) == contents(jobs.current_warehouse(spark, str(tmp_path / "whole")))


def test_given_feed_in_two_parts(spark, tmp_path, small_tables):
    every = read_feed(spark, os.path.join(small_tables, "invoice_feed.parquet"))
    late = F.col("received_at") >= F.lit(dt.datetime(2019, 12, 15)).cast("timestamp_ntz")
    root = str(tmp_path / "parts")
    add_lines(spark, every.where(~late), root)
    before = {r.invoice_date: r.revenue for r in jobs.current_warehouse(spark, root).fact_invoice.groupBy("invoice_date").agg(F.sum("total_amount").alias("revenue")).collect()}
    changed = add_lines(spark, every.where(late), root).collect()
    assert changed and all(r.revenue_before == before.get(r.invoice_date) for r in changed)
    jobs.build_warehouse(spark, every, str(tmp_path / "whole"))
    assert contents(jobs.current_warehouse(spark, root)) == contents(jobs.current_warehouse(spark, str(tmp_path / "whole")))


def test_no_valid_line_starts_no_warehouse(spark, tmp_path):
    with pytest.raises(jobs.EmptyFeedError):
        add_lines(spark, feed(spark, {"time_text": "noon"}), str(tmp_path / "none"))
    assert not os.path.exists(tmp_path / "none")
