"""Invoices that are resent without end, in the history of versions.

All rows here are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.plans.invoice_queries import CONTENT, changes, thin_resent


def states(spark, rows):
    """Invoice states of one id each day; only the quantity tells contents apart."""
    df = spark.createDataFrame(rows, "invoice_id string, valid_from timestamp_ntz, line_no bigint, quantity int")
    return df.select("*", F.lit(True).alias("from_feed"), F.lit("a.csv").alias("source_file"), *[F.lit("x").alias(c) for c in CONTENT if c != "quantity"])


def test_only_ids_resent_without_end_are_thinned(spark):
    at = dt.datetime(2019, 3, 7)
    rows = [("often", at + dt.timedelta(hours=6 * i), i, i // 3) for i in range(12)] + [("twice", at, 1, 1), ("twice", at, 2, 1)]
    all_states = states(spark, rows)
    assert thin_resent(all_states) is all_states
    thinned = thin_resent(all_states, many=5)
    kept = {r[0]: r[1] for r in thinned.groupBy("invoice_id").count().collect()}
    assert kept["twice"] == 2 and kept["often"] < 12
    result = lambda df: sorted((r.invoice_id, r.line_no) for r in changes(df, "invoice_id").collect())
    assert result(thinned) == result(all_states)
