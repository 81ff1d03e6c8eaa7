"""Quality-check queries and the logged quality run."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.operators import quality
from tillroll.plans.sql_fragments import FEED_CTES, with_ctes
from tillroll.plans.warehouse import FEED_TABLE, Warehouse, table_path
from tillroll.sources.feed import read_feed
from tillroll.sources.storage import new_run_dir

LOG_COLUMNS = ("log_id", "check_name", "check_date", "status", "error_count", "error_message", "severity", "table_name")


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    w = Warehouse.from_tables(spark, tables_dir)
    return w.feed, w.loaded


def dq_duplicate_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_duplicate_invoices(read_feed(spark, table_path(tables_dir, FEED_TABLE)))


def dq_null_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_null_values(_inputs(spark, tables_dir)[1])


def dq_rating_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_rating_range(_inputs(spark, tables_dir)[1])


def dq_quantity_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_quantity_positive(_inputs(spark, tables_dir)[1])


def _check_sql(name: str, severity: str, count_sql: str) -> str:
    return with_ctes(FEED_CTES, f"""
SELECT '{name}' AS check_name, CASE WHEN n > 0 THEN 'FAILED' ELSE 'PASSED' END AS status, CAST(n AS BIGINT) AS error_count,
       CASE WHEN n > 0 THEN '{severity}' ELSE 'LOW' END AS severity, 'nds.fact_invoice' AS table_name
FROM ({count_sql}) c(n)""")


DUPLICATE_COUNT_SQL = (
    "SELECT count(*) FROM (SELECT invoice_id FROM invoice_feed WHERE invoice_id IS NOT NULL "
    "GROUP BY invoice_id HAVING count(*) > 1)"
)
NULL_COUNT_SQL = "SELECT count(*) FROM loaded WHERE invoice_id IS NULL OR total IS NULL"
RATING_COUNT_SQL = "SELECT count(*) FROM loaded WHERE rating < 0 OR rating > 10"
QUANTITY_COUNT_SQL = "SELECT count(*) FROM loaded WHERE quantity <= 0"

DQ_DUPLICATE_INVOICES_SQL = _check_sql("duplicate_invoices", "HIGH", DUPLICATE_COUNT_SQL)
DQ_NULL_VALUES_SQL = _check_sql("null_values", "HIGH", NULL_COUNT_SQL)
DQ_RATING_RANGE_SQL = _check_sql("rating_range", "MEDIUM", RATING_COUNT_SQL)
DQ_QUANTITY_POSITIVE_SQL = _check_sql("quantity_positive", "HIGH", QUANTITY_COUNT_SQL)

RUN_QUALITY_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({q})" for q in
    (DQ_DUPLICATE_INVOICES_SQL, DQ_NULL_VALUES_SQL, DQ_RATING_RANGE_SQL, DQ_QUANTITY_POSITIVE_SQL)
)


def quality_log_rows(report: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """The log layout: numbered rows, one timestamp per run, no error message."""
    order = F.when(F.col("check_name") == "duplicate_invoices", 1).when(F.col("check_name") == "null_values", 2) \
        .when(F.col("check_name") == "rating_range", 3).otherwise(4)
    # Four rows: the window over the whole report is bounded by the number of checks.
    numbered = report.withColumn("log_id", F.row_number().over(Window.orderBy(order)).cast("int"))
    return numbered.select(
        "log_id", "check_name", F.lit(run_ts).cast("timestamp_ntz").alias("check_date"), "status", "error_count",
        F.lit(None).cast("string").alias("error_message"), "severity", "table_name",
    )


def write_quality_log(report: DataFrame, log_path: str, run_ts: _dt.datetime | None = None,
                      mode: str = "overwrite") -> DataFrame:
    """Write the check report to the quality log (replaced, or appended with ``mode='append'``)."""
    run_ts = run_ts or _dt.datetime.now()
    rows = quality_log_rows(report, run_ts)
    rows.write.mode(mode).parquet(log_path)
    return rows


def run_quality_checks(spark: SparkSession, tables_dir: str, log_path: str | None = None,
                       mode: str = "overwrite") -> DataFrame:
    """Run the four checks, log them, and return the report; failures are not fatal."""
    feed, loaded = _inputs(spark, tables_dir)
    report = quality.dq_report(feed, loaded)
    log_path = log_path or f"{new_run_dir(spark, 'run_quality_checks')}/meta/dq_log"
    run_ts = _dt.datetime.now().replace(microsecond=0)
    write_quality_log(report, log_path, run_ts=run_ts, mode=mode)
    logged = spark.read.parquet(log_path).where(F.col("check_date") == F.lit(run_ts).cast("timestamp_ntz"))
    return logged.select("check_name", "status", "error_count", "severity", "table_name")
