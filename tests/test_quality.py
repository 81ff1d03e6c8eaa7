"""The quality checks both pass and fail on rows built here."""

from decimal import Decimal

from tillroll.operators import quality


def invoices(spark, rows):
    return spark.createDataFrame(rows, "invoice_id string, total decimal(18,2), rating decimal(3,1), quantity int")


def test_duplicates_count_ids_not_lines(spark):
    lines = spark.createDataFrame([("A",), ("A",), ("A",), ("B",), (None,), (None,)], "invoice_id string")
    row = quality.dq_duplicate_invoices(lines).first()
    assert (row.error_count, row.status, row.severity, row.table_name) == (1, "FAILED", "HIGH", "nds.fact_invoice")


def test_null_values(spark):
    df = invoices(spark, [(None, None, Decimal("5.0"), 1), ("B", Decimal("1.00"), Decimal("5.0"), 1)])
    row = quality.dq_null_values(df).first()
    assert (row.error_count, row.status, row.severity) == (1, "FAILED", "HIGH")


def test_rating_range_is_inclusive_and_null_passes(spark):
    ratings = ["-0.1", "0", "10", "10.1", None]
    df = invoices(spark, [(f"I{i}", Decimal("1.00"), None if r is None else Decimal(r), 1) for i, r in enumerate(ratings)])
    row = quality.dq_rating_range(df).first()
    assert (row.error_count, row.status, row.severity) == (2, "FAILED", "MEDIUM")


def test_quantity_positive(spark):
    df = invoices(spark, [(f"I{i}", Decimal("1.00"), Decimal("5.0"), q) for i, q in enumerate([-1, 0, 1, None])])
    row = quality.dq_quantity_positive(df).first()
    assert (row.error_count, row.status, row.severity) == (2, "FAILED", "HIGH")


def test_report_on_empty_input_passes_everything(spark):
    lines = spark.createDataFrame([], "invoice_id string")
    rows = quality.dq_report(lines, invoices(spark, [])).collect()
    assert sorted(r.check_name for r in rows) == ["duplicate_invoices", "null_values", "quantity_positive", "rating_range"]
    assert all((r.status, r.error_count, r.severity) == ("PASSED", 0, "LOW") for r in rows)
