"""Ids whose lines disagree, found without comparing all other lines.

All rows here are made up for the test.
"""

from tests.test_daily_refresh import feed
from tillroll.plans import warehouse_queries
from tillroll.sources.feed import conform_feed


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_contents_are_compared_for_repeated_ids_only(spark, tmp_path):
    conform_feed(feed(spark, {}, {"total": "11.00"}, {"invoice_id": "I2"})).write.parquet(str(tmp_path / "invoice_feed.parquet"))
    found = warehouse_queries.conflicting_invoice_rows(spark, str(tmp_path))
    assert "LeftSemi" in plan(found)
    assert [(r.invoice_id, r.lines, r.versions) for r in found.collect()] == [("I1", 2, 2)]
