"""Warehouse semantics on small rows built here: first row wins, keys, lookups, layers."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators.dedupe import first_per_key
from tillroll.operators.keys import assign_surrogate_keys
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.feed import FEED_COLUMNS
from tillroll.sources.tables import insert_if_absent

RECEIVED = dt.datetime(2019, 3, 7, 23, 0)


def dec(v):
    return None if v is None else Decimal(v)


def line(invoice_id, line_no, file="drops/2019-03-07/b1.csv", branch="B1", city="Town", ctype="Walk-in",
         gender="Female", product="Kitchenware", price="80.00", qty=1, total="84.00", date="3/7/2019", time="9:05",
         payment="Cash", rating="7.0"):
    return (invoice_id, branch, city, ctype, gender, product, dec(price), qty, dec("4.00"), dec(total), date, time,
            payment, dec("80.00"), dec("4.00"), dec(rating), file, line_no, RECEIVED)


def feed_of(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in FEED_COLUMNS))


def test_first_price_wins_and_mart_keeps_invoice_price(spark):
    rows = [line("I1", 1, price="80.00"), line("I2", 2, price="10.00"),
            line("I3", 1, file="drops/2019-03-06/b1.csv", product="Toys", price=None)]
    w = Warehouse(feed_of(spark, rows))
    prices = {r.product_line_name: r.unit_price for r in w.dim_product.collect()}
    assert prices == {"Kitchenware": Decimal("80.00"), "Toys": None}
    cats = {r.product_line_name: r.price_category for r in w.dim_product.collect()}
    assert cats["Toys"] == "Premium"
    assert sorted(r.unit_price for r in w.mart.where(F.col("product_line_name") == "Kitchenware").collect()) == \
        [Decimal("10.00"), Decimal("80.00")]


def test_branch_city_is_first_typed_and_keys_follow_first_seen_order(spark):
    rows = [line("I1", 2, branch="B2", city="Later"), line("I2", 1, branch="B2", city="First"),
            line("I3", 3, branch="B1", city="Other"), line("I4", 4, branch="B1", city="Other2")]
    w = Warehouse(feed_of(spark, rows))
    got = {r.branch_code: (r.branch_key, r.city) for r in w.dim_branch.collect()}
    assert got == {"B2": (1, "First"), "B1": (2, "Other")}
    mart_city = {r.invoice_id: r.city for r in w.mart.collect()}
    assert mart_city["I1"] == "First"


def test_invalid_lines_do_not_load_and_null_texts_give_null_ids(spark):
    rows = [line("I1", 1), line("I1", 2, qty=5), line(None, 3), line("I2", 4, date="2/30/2019"),
            line("I3", 5, time="25:10"), line("I4", 6, payment=None), line("I5", 7, date="2019-03-08", time="23:59")]
    w = Warehouse(feed_of(spark, rows))
    facts = {r.invoice_id: r for r in w.fact_invoice.collect()}
    assert sorted(facts) == ["I1", "I4", "I5"]
    assert facts["I1"].quantity == 1
    assert facts["I4"].payment_id is None
    assert sorted(r.invoice_id for r in w.fact_sales.collect()) == ["I1", "I5"]
    assert w.mart.count() == 2


def test_customer_dimension_is_the_full_product(spark):
    rows = [line("I1", 1, ctype="A", gender="F"), line("I2", 2, ctype="B", gender="M"), line("I3", 3, ctype="A", gender="M")]
    w = Warehouse(feed_of(spark, rows))
    pairs = sorted((r.customer_type_name, r.gender_name, r.customer_segment) for r in w.dim_customer.collect())
    assert pairs == [("A", "F", "A_F"), ("A", "M", "A_M"), ("B", "F", "B_F"), ("B", "M", "B_M")]
    assert sorted(r.customer_key for r in w.dim_customer.collect()) == [1, 2, 3, 4]


def test_dim_date_covers_gaps(spark):
    rows = [line("I1", 1, date="2019-03-01"), line("I2", 2, date="3/4/2019")]
    days = [r.full_date for r in Warehouse(feed_of(spark, rows)).dim_date.orderBy("full_date").collect()]
    assert days == [dt.date(2019, 3, d) for d in (1, 2, 3, 4)]


def test_layers_agree_on_revenue(spark, small_tables):
    w = Warehouse.from_tables(spark, small_tables)
    mart = w.mart.agg(F.sum("total_amount")).first()[0]
    star = w.fact_sales.agg(F.sum("total_amount")).first()[0]
    assert mart == star
    assert w.fact_sales.count() == w.mart.count() <= w.fact_invoice.count()


def test_first_per_key_respects_order(spark):
    df = spark.createDataFrame([(1, "b", 2), (1, "a", 1), (2, "c", 5)], "k int, v string, o int")
    assert sorted(tuple(r) for r in first_per_key(df, ["k"], ["o"]).collect()) == [(1, "a", 1), (2, "c", 5)]


def test_surrogate_keys_are_dense_per_group_and_survive_repartitioning(spark):
    rows = [(g, i) for g in ("x", "y") for i in range(57)]
    df = spark.createDataFrame(rows, "g string, o int").repartition(7)
    keyed = assign_surrogate_keys(df, "key", ["o"], group=["g"], num_partitions=5).collect()
    for g in ("x", "y"):
        got = sorted((r.o, r.key) for r in keyed if r.g == g)
        assert got == [(i, i + 1) for i in range(57)]


def test_insert_if_absent_keeps_stored_rows(spark):
    target = spark.createDataFrame([(1, "stored")], "k int, v string")
    batch = spark.createDataFrame([(1, "new", 1), (2, "first", 1), (2, "second", 2)], "k int, v string, o int")
    added = insert_if_absent(target, batch, ["k"], ["o"]).collect()
    assert [(r.k, r.v) for r in added] == [(2, "first")]


def test_repartitioning_the_feed_changes_nothing(spark, small_tables):
    import os

    from tillroll.sources.feed import read_feed

    feed = read_feed(spark, os.path.join(small_tables, "invoice_feed.parquet"))
    a = Warehouse(feed)
    b = Warehouse(feed.repartition(7, "branch_code"))
    cols = ["invoice_id", "invoice_date", "branch_id", "payment_id", "product_line_id", "total_amount"]
    assert sorted(a.fact_invoice.select(*cols).collect()) == sorted(b.fact_invoice.select(*cols).collect())
    assert sorted(a.dim_product.collect()) == sorted(b.dim_product.collect())
