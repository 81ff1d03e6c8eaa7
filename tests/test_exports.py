"""Sinks: CSV round trips, byte-order marks, skipped exports, versioned refresh."""

import glob
import os

from tillroll.plans import jobs
from tillroll.plans.forecast_store_queries import export_forecast_log
from tillroll.sources.csv_export import export_csv, export_csv_bom, read_csv_extract
from tillroll.sources.feed import read_feed


def test_bom_csv_round_trip_keeps_cyrillic(spark, tmp_path):
    df = spark.createDataFrame([("Высокий", 80), ("Низкий", 20)], "risk_level string, risk_score int")
    out = str(tmp_path / "churn")
    assert export_csv_bom(df, out) == 2
    for part in glob.glob(os.path.join(out, "part-*.csv")):
        if os.path.getsize(part):
            with open(part, "rb") as fh:
                assert fh.read(3) == b"\xef\xbb\xbf"
    back = read_csv_extract(spark, out, "risk_level string, risk_score int")
    assert sorted(tuple(r) for r in back.collect()) == [("Высокий", 80), ("Низкий", 20)]


def test_plain_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    out = str(tmp_path / "plain")
    assert export_csv(df, out, order_by=["k"], single_file=True) == 2
    assert len(glob.glob(os.path.join(out, "part-*.csv"))) == 1


def test_missing_forecast_table_is_skipped(spark, tmp_path):
    got = export_forecast_log(spark, str(tmp_path / "absent"), str(tmp_path / "out"))
    assert got.count() == 0 and not os.path.exists(tmp_path / "out")


def test_refresh_is_rerunnable_and_validates_first(spark, tmp_path, small_tables):
    feed = read_feed(spark, os.path.join(small_tables, "invoice_feed.parquet"))
    root = str(tmp_path / "wh")
    first = {r.table_name: r.row_count for r in jobs.build_warehouse(spark, feed, root).collect()}
    second = {r.table_name: r.row_count for r in jobs.build_warehouse(spark, feed, root).collect()}
    assert first == second and first["source"] == feed.count()
    assert first["dds.fact_sales"] == first["mart.detailed_sales"]
    empty = feed.limit(0)
    try:
        jobs.build_warehouse(spark, empty, root)
        raised = False
    except jobs.EmptyFeedError:
        raised = True
    assert raised
    current = jobs.current_warehouse(spark, root)
    assert current.fact_sales.count() == first["dds.fact_sales"]


def test_incremental_load_adds_nothing_twice(spark, tmp_path, small_tables):
    store = str(tmp_path / "store")
    spark.read.parquet(os.path.join(small_tables, "invoice_store.parquet")).write.parquet(store)
    before = spark.read.parquet(store).count()
    feed = read_feed(spark, os.path.join(small_tables, "invoice_feed.parquet"))
    added = jobs.append_new_invoices(spark, feed, store)
    again = jobs.append_new_invoices(spark, feed, store)
    after = spark.read.parquet(store)
    assert added > 0 and again == 0
    assert after.count() == before + added == after.select("invoice_id").distinct().count()


def test_sales_csv_binds_columns_by_header_name(spark, tmp_path):
    from tillroll.sources.feed import read_sales_csv

    # Made-up sales lines for the test, with the columns in an unusual order.
    header = ("Rating,Invoice ID,Branch,City,Customer type,Gender,Product line,Unit price,Quantity,Tax 5%,Total,"
              "Date,Time,Payment,cogs,gross income,Extra")
    lines = [header,
             "7.5,INV-1,A,Yangon,Member,Female,Health and beauty,74.69,7,26.14,548.97,1/5/2019,13:08,Ewallet,522.83,26.14,x",
             "9.6,INV-2,C,Naypyitaw,Normal,Female,Electronic accessories,15.28,5,3.82,80.22,3/8/2019,10:29,Cash,76.40,3.82,y"]
    path = tmp_path / "sales.csv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    df = read_sales_csv(spark, str(path))
    rows = {r.invoice_id: r for r in df.collect()}
    assert rows["INV-1"].city == "Yangon" and float(rows["INV-1"].rating) == 7.5 and rows["INV-2"].quantity == 5
    assert sorted(r.line_no for r in rows.values()) == [1, 2]
    assert "Extra" not in df.columns


def test_sales_csv_line_numbers_across_file_splits(spark, tmp_path):
    from tillroll.sources.feed import read_sales_csv

    header = ("Invoice ID,Branch,City,Customer type,Gender,Product line,Unit price,Quantity,Tax 5%,Total,"
              "Date,Time,Payment,cogs,gross income,Rating")
    # Made-up sales lines for the test; the invoice id carries the line number.
    body = [f"INV-{i},A,Yangon,Member,Female,Food,10.00,1,0.50,10.50,1/5/2019,13:08,Cash,10.00,0.50,7.0"
            for i in range(1, 801)]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("\n".join([header, *body]) + "\n", encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = read_sales_csv(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 2
        rows = df.select("invoice_id", "source_file", "line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == 1600
    assert all(int(r.invoice_id.split("-")[1]) == r.line_no for r in rows)


def test_stored_layers_equal_their_sql(spark, tmp_path, small_tables):
    from tests.oracle import compare
    from tillroll.plans import warehouse_queries as WQ

    feed = read_feed(spark, os.path.join(small_tables, "invoice_feed.parquet"))
    jobs.build_warehouse(spark, feed, str(tmp_path / "wh"))
    wh = jobs.current_warehouse(spark, str(tmp_path / "wh"))
    for df, sql in ((wh.fact_invoice, WQ.FACT_INVOICE_SQL), (wh.fact_sales, WQ.FACT_SALES_SQL),
                    (wh.mart, WQ.MART_DETAILED_SALES_SQL), (wh.dim_date, WQ.DIM_DATE_SQL)):
        ok, msg = compare(df, sql, small_tables)
        assert ok, msg
