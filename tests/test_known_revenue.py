"""Revenue as it was known on each arrival day."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators.arrivals import revenue_as_known


def test_late_first_line_takes_the_old_amount_back(spark):
    """The lines are made up for this test: file, day of arrival in May, invoice, sale day, total, payment."""
    lines = [("b", 2, "i1", 1, "10.00", "Cash"), ("b", 2, "i1", 1, "10.00", "Cash"), ("c", 3, "i1", 1, "99.00", "Cash"),
             ("a", 5, "i1", 4, None, "Cash"), ("d", 6, "i2", 4, "7.00", "Cash"), ("d", 6, "i3", 4, "8.00", None)]
    rows = spark.createDataFrame(lines, "source_file string, arrival int, invoice_id string, day int, amount string, payment string")
    may = lambda c: F.make_date(F.lit(2019), F.lit(5), c)
    valid = rows.select("source_file", F.lit(1).cast("long").alias("line_no"), may("arrival").cast("timestamp").alias("received_at"), "invoice_id",
                        may("day").alias("invoice_date"), F.col("amount").cast("decimal(18,2)").alias("total"), "payment",
                        *(F.lit("x").alias(c) for c in ("branch_code", "customer_type", "gender", "product_line")))
    found = sorted((r.full_date, r.known_from, r.revenue, r.invoices) for r in revenue_as_known(valid).collect())
    assert found == [(date(2019, 5, 1), date(2019, 5, 2), Decimal("10.00"), 1), (date(2019, 5, 1), date(2019, 5, 5), None, 0),
                     (date(2019, 5, 4), date(2019, 5, 5), None, 1), (date(2019, 5, 4), date(2019, 5, 6), Decimal("7.00"), 2)]
    assert revenue_as_known(valid.limit(0)).count() == 0
