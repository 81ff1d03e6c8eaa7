"""Data-quality checks of the feed and the loaded invoices.

Checks only report: each gives ``check_name, status, error_count, severity,
table_name``; a pass is always LOW and a failure never stops a job.  The three
checks of the loaded invoices share one aggregate (one scan), and the
duplicate check counts ids that occur on more than one raw line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.dedupe import first_per_key

CHECKED_TABLE = "nds.fact_invoice"
# Check name and the severity it reports when it fails.
CHECKS = (
    ("duplicate_invoices", "HIGH"),
    ("null_values", "HIGH"),
    ("rating_range", "MEDIUM"),
    ("quantity_positive", "HIGH"),
)
RATING_RANGE = (0, 10)


def _report(counts: DataFrame) -> DataFrame:
    """Turn ``check_name, error_count`` rows into the check report layout."""
    severity = None
    for name, sev in CHECKS:
        severity = (F if severity is None else severity).when(F.col("check_name") == name, sev)
    failed = F.col("error_count") > 0
    return counts.select(
        "check_name",
        F.when(failed, "FAILED").otherwise("PASSED").alias("status"),
        F.col("error_count").cast("bigint").alias("error_count"),
        F.when(failed, severity).otherwise("LOW").alias("severity"),
        F.lit(CHECKED_TABLE).alias("table_name"),
    )


def duplicate_invoice_count(lines: DataFrame, key: str = "invoice_id") -> DataFrame:
    """``check_name, error_count``: non-null keys on two or more lines."""
    per_key = lines.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
    return per_key.agg(F.count_if(F.col("n") > 1).alias("error_count")).select(
        F.lit("duplicate_invoices").alias("check_name"), F.coalesce("error_count", F.lit(0)).alias("error_count")
    )


def invoice_value_counts(invoices: DataFrame, key: str = "invoice_id", total: str = "total",
                         rating: str = "rating", quantity: str = "quantity", lo=RATING_RANGE[0],
                         hi=RATING_RANGE[1]) -> DataFrame:
    """``check_name, error_count`` of the null, rating and quantity checks, in one scan.

    A NULL rating or quantity passes: ``count_if`` counts only true conditions.
    """
    counts = invoices.agg(
        F.count_if(F.col(key).isNull() | F.col(total).isNull()).alias("null_values"),
        F.count_if((F.col(rating) < lo) | (F.col(rating) > hi)).alias("rating_range"),
        F.count_if(F.col(quantity) <= 0).alias("quantity_positive"),
    )
    return counts.unpivot([], ["null_values", "rating_range", "quantity_positive"], "check_name", "error_count")


def dq_duplicate_invoices(lines: DataFrame, key: str = "invoice_id") -> DataFrame:
    return _report(duplicate_invoice_count(lines, key))


def dq_null_values(invoices: DataFrame, key: str = "invoice_id", total: str = "total") -> DataFrame:
    return _report(invoice_value_counts(invoices, key, total).where(F.col("check_name") == "null_values"))


def dq_rating_range(invoices: DataFrame, column: str = "rating", lo=RATING_RANGE[0], hi=RATING_RANGE[1]) -> DataFrame:
    return _report(invoice_value_counts(invoices, rating=column, lo=lo, hi=hi).where(F.col("check_name") == "rating_range"))


def dq_quantity_positive(invoices: DataFrame, column: str = "quantity") -> DataFrame:
    return _report(invoice_value_counts(invoices, quantity=column).where(F.col("check_name") == "quantity_positive"))


def dq_report(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """All four checks: duplicates on the raw lines, the others on the loaded invoices."""
    return _report(duplicate_invoice_count(lines).unionByName(invoice_value_counts(invoices)))


def dq_by_source_file(lines: DataFrame, parsed_reason: str = "reason") -> DataFrame:
    """Per drop file: lines, invalid lines, missing totals, bad values, already-seen ids.

    A line's id is already seen when a line earlier in source order (any
    file) has the same id.  Per id only the first position in source order is
    not a repeat, so the repeats of a file are its lines minus the ids' first
    positions that fall in it: two aggregates, no window over an id.
    """
    per_file = lines.groupBy("source_file").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col(parsed_reason).isNotNull()).alias("invalid_lines"),
        F.count_if(F.col("total").isNull()).alias("null_total"),
        F.count_if((F.col("rating") < RATING_RANGE[0]) | (F.col("rating") > RATING_RANGE[1])).alias("bad_rating"),
        F.count_if(F.col("quantity") <= 0).alias("bad_quantity"),
        F.count_if(F.col("invoice_id").isNotNull()).alias("_with_id"),
    )
    positions = lines.where(F.col("invoice_id").isNotNull()).select("invoice_id", "source_file", "line_no")
    firsts = (
        first_per_key(positions, ["invoice_id"], ["source_file", "line_no"])
        .groupBy("source_file")
        .agg(F.count("*").alias("_first_ids"))
    )
    return per_file.join(firsts, "source_file", "left").select(
        "source_file", "lines", "invalid_lines", "null_total", "bad_rating", "bad_quantity",
        (F.col("_with_id") - F.coalesce(F.col("_first_ids"), F.lit(0))).cast("bigint").alias("repeated_ids"),
    )
