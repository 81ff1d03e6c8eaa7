"""Queries of the load: feed validation, dimensions, facts, mart and their checks.

Each query takes a Spark session and the folder of the input tables and
returns a DataFrame.  Its checking SQL (DuckDB, over the same tables) is the
constant ``<NAME>_SQL`` beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar_features as calendar_columns
from tillroll.functions.calendar import weekday_name
from tillroll.operators import aggregates as agg
from tillroll.operators import quality
from tillroll.operators.facts import NDS_FACT_COLUMNS
from tillroll.plans.sql_fragments import FEED_CTES, WAREHOUSE_CTES, with_ctes
from tillroll.plans.warehouse import FEED_TABLE, Warehouse, table_path
from tillroll.sources.feed import VALID_COLUMNS, read_feed, split_feed, with_parsed
from tillroll.sources.storage import new_run_dir


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, table_path(tables_dir, FEED_TABLE))


def load_feed_to(spark: SparkSession, feed: DataFrame, out_dir: str) -> dict[str, int]:
    """Write the typed valid lines and the quarantine below ``out_dir``; return their counts."""
    valid, held = split_feed(feed)
    valid.write.mode("overwrite").parquet(f"{out_dir}/valid_lines")
    held.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return {
        "valid_lines": spark.read.parquet(f"{out_dir}/valid_lines").count(),
        "quarantine": spark.read.parquet(f"{out_dir}/quarantine").count(),
    }


def load_sales_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed valid feed lines, written with their quarantine to a fresh run folder."""
    out_dir = out_dir or new_run_dir(spark, "load_sales_feed")
    load_feed_to(spark, _feed(spark, tables_dir), out_dir)
    return spark.read.parquet(f"{out_dir}/valid_lines").select(*VALID_COLUMNS)


LOAD_SALES_FEED_SQL = with_ctes(FEED_CTES, f"SELECT {', '.join(VALID_COLUMNS)} FROM valid")


def invalid_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines per reason: line count and number of files."""
    held = with_parsed(_feed(spark, tables_dir)).where(F.col("reason").isNotNull())
    return held.groupBy("reason").agg(
        F.count("*").alias("lines"), F.count_distinct("source_file").alias("files")
    )


INVALID_ROW_REPORT_SQL = with_ctes(FEED_CTES, """
SELECT reason, count(*) AS lines, count(DISTINCT source_file) AS files FROM (
  SELECT source_file, CASE WHEN invoice_id IS NULL THEN 'null_invoice_id'
                           WHEN invoice_date IS NULL THEN 'bad_date'
                           WHEN invoice_time IS NULL THEN 'bad_time' END AS reason
  FROM lines) WHERE reason IS NOT NULL GROUP BY reason""")


# Columns that make up a line's content: everything but its position and arrival.
# Dates and times count as they were written, so 3/7/2019 and 2019-03-07 are two contents.
CONTENT_COLUMNS = tuple({"invoice_date": "date_text", "invoice_time": "time_text"}.get(c, c)
                        for c in VALID_COLUMNS if c not in ("source_file", "line_no", "received_at"))


def conflicting_invoice_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice ids whose valid lines disagree in content, with their number of versions.

    Only ids with several lines can disagree, and a count by id finds them, so
    tasks don't sort the contents of all other lines.  The lines left are
    collapsed to distinct (id, content) versions with their line count and
    first and last position, a map-side combinable aggregate; a second
    aggregate over these few rows per id counts the versions.
    """
    valid = with_parsed(_feed(spark, tables_dir)).where(F.col("reason").isNull())
    repeated = valid.groupBy("invoice_id").count().where(F.col("count") > 1).select("invoice_id")
    versions = valid.join(repeated.hint("shuffle_hash"), "invoice_id", "left_semi").groupBy(*CONTENT_COLUMNS).agg(
        F.count("*").alias("_lines"),
        F.min(F.struct("source_file", "line_no")).alias("_first"),
        F.max(F.struct("source_file", "line_no")).alias("_last"),
    )
    per_id = versions.groupBy("invoice_id").agg(
        F.sum("_lines").alias("lines"),
        F.count("*").alias("versions"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    return per_id.where(F.col("versions") >= 2).select(
        "invoice_id",
        F.col("lines").cast("bigint"),
        F.col("versions").cast("bigint"),
        F.col("_first.source_file").alias("first_file"),
        F.col("_last.source_file").alias("last_file"),
    )


CONFLICTING_INVOICE_ROWS_SQL = with_ctes(FEED_CTES, f"""
SELECT invoice_id, count(*) AS lines,
       count(DISTINCT ({', '.join(c for c in CONTENT_COLUMNS)})) AS versions,
       arg_min(source_file, (source_file, line_no)) AS first_file,
       arg_max(source_file, (source_file, line_no)) AS last_file
FROM valid GROUP BY invoice_id
HAVING count(DISTINCT ({', '.join(c for c in CONTENT_COLUMNS)})) >= 2""")


def dim_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse.from_tables(spark, tables_dir).dim_branch.select("branch_key", "branch_code", "city")


DIM_BRANCH_SQL = with_ctes(WAREHOUSE_CTES, "SELECT branch_id AS branch_key, branch_code, city FROM d_branch")


def dim_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse.from_tables(spark, tables_dir).dim_payment.select("payment_key", "payment_method", "payment_type")


DIM_PAYMENT_SQL = with_ctes(WAREHOUSE_CTES, """
SELECT payment_id AS payment_key, payment_method,
       CASE WHEN payment_method IN ('Ewallet', 'Credit card') THEN 'Digital' ELSE 'Cash' END AS payment_type
FROM d_payment""")


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse.from_tables(spark, tables_dir).dim_product.select(
        "product_key", "product_line_name", "unit_price", "price_category"
    )


DIM_PRODUCT_SQL = with_ctes(WAREHOUSE_CTES, """
SELECT product_line_id AS product_key, product_line_name, unit_price,
       CASE WHEN unit_price < 30 THEN 'Budget' WHEN unit_price < 70 THEN 'Medium' ELSE 'Premium' END AS price_category
FROM d_product""")


def dim_customer_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse.from_tables(spark, tables_dir).nds_dim_customer_type


DIM_CUSTOMER_TYPE_SQL = with_ctes(WAREHOUSE_CTES, "SELECT customer_type_id, type_name FROM d_ctype")


def dim_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse.from_tables(spark, tables_dir).nds_dim_gender


DIM_GENDER_SQL = with_ctes(WAREHOUSE_CTES, "SELECT gender_id, gender_name FROM d_gender")


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse.from_tables(spark, tables_dir).dim_customer.select(
        "customer_key", "customer_type_name", "gender_name", "customer_segment"
    )


DIM_CUSTOMER_SQL = with_ctes(
    WAREHOUSE_CTES, "SELECT customer_key, customer_type_name, gender_name, customer_segment FROM d_customer"
)


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse.from_tables(spark, tables_dir).dim_date


DIM_DATE_SQL = with_ctes(WAREHOUSE_CTES, "SELECT date_key, full_date FROM d_date")


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model calendar features and weekday name of every day of the date dimension."""
    cal = Warehouse.from_tables(spark, tables_dir).dim_date
    return cal.select(
        "full_date", "date_key", *[c.alias(n) for n, c in calendar_columns("full_date").items()],
        weekday_name("full_date").alias("weekday_name"),
    )


CALENDAR_FEATURES_SQL = with_ctes(WAREHOUSE_CTES, """
SELECT full_date, date_key, CAST(isodow(full_date) - 1 AS INTEGER) AS day_of_week,
       CASE WHEN isodow(full_date) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend,
       CAST(month(full_date) AS INTEGER) AS month, CAST((day(full_date) - 1) // 7 + 1 AS INTEGER) AS week_of_month,
       strftime(full_date, '%A') AS weekday_name
FROM d_date""")


def fact_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse.from_tables(spark, tables_dir).fact_invoice


FACT_INVOICE_SQL = with_ctes(WAREHOUSE_CTES, f"SELECT {', '.join(NDS_FACT_COLUMNS)} FROM fact")


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse.from_tables(spark, tables_dir).fact_sales


FACT_SALES_SQL = with_ctes(WAREHOUSE_CTES, "SELECT * FROM sales")


def mart_detailed_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse.from_tables(spark, tables_dir).mart


MART_DETAILED_SALES_SQL = with_ctes(WAREHOUSE_CTES, "SELECT * FROM mart")


def layer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse.from_tables(spark, tables_dir)
    return agg.layer_reconciliation(w.valid, w.resolved)


LAYER_RECONCILIATION_SQL = with_ctes(WAREHOUSE_CTES, """
SELECT 'source' AS layer, count(*) AS row_count, CAST(sum(total) AS DECIMAL(28,2)) AS revenue FROM valid
UNION ALL SELECT 'nds', count(*), CAST(sum(total_amount) AS DECIMAL(28,2)) FROM fact
UNION ALL SELECT 'dds', count(*), CAST(sum(total_amount) AS DECIMAL(28,2)) FROM sales
UNION ALL SELECT 'mart', count(*), CAST(sum(total_amount) AS DECIMAL(28,2)) FROM mart""")


def dq_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_by_source_file(with_parsed(_feed(spark, tables_dir)))


DQ_BY_SOURCE_FILE_SQL = with_ctes(FEED_CTES, """
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE invoice_id IS NULL OR invoice_date IS NULL OR invoice_time IS NULL) AS invalid_lines,
       count(*) FILTER (WHERE total IS NULL) AS null_total,
       count(*) FILTER (WHERE rating < 0 OR rating > 10) AS bad_rating,
       count(*) FILTER (WHERE quantity <= 0) AS bad_quantity,
       count(*) FILTER (WHERE rn > 1) AS repeated_ids
FROM (SELECT *, CASE WHEN invoice_id IS NOT NULL
                     THEN row_number() OVER (PARTITION BY invoice_id ORDER BY source_file, line_no) END AS rn
      FROM lines)
GROUP BY source_file""")



def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines per branch and arrival delay in days, with the share of the branch's lines."""
    from tillroll.operators.arrivals import late_arrival_profile as profile

    return profile(Warehouse.from_tables(spark, tables_dir).valid)


LATE_ARRIVAL_PROFILE_SQL = with_ctes(FEED_CTES, """
SELECT branch_code, delay_days, lines, lines / sum(lines) OVER (PARTITION BY branch_code) AS share
FROM (SELECT branch_code, CAST(datediff('day', invoice_date, CAST(received_at AS DATE)) AS INTEGER) AS delay_days,
             count(*) AS lines
      FROM valid GROUP BY 1, 2)""")


def store_feed_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored invoices that the feed's first valid line for the same id contradicts."""
    from tillroll.operators.arrivals import store_feed_conflicts as conflicts
    from tillroll.plans.warehouse import STORE_TABLE

    store = spark.read.parquet(table_path(tables_dir, STORE_TABLE))
    return conflicts(store, Warehouse.from_tables(spark, tables_dir).valid)


def _differs(c: str) -> str:
    return f"CASE WHEN s.{c} IS NOT DISTINCT FROM f.{c} THEN NULL ELSE '{c}' END"


_COMPARED = ("branch_code", "customer_type", "gender", "product_line", "payment", "unit_price", "quantity",
             "total", "rating", "invoice_date", "invoice_time")
STORE_FEED_CONFLICTS_SQL = with_ctes(FEED_CTES, f"""
SELECT invoice_id, branch_code, array_to_string(d, ',') AS differing_columns, CAST(len(d) AS INTEGER) AS differences,
       stored_total, feed_total
FROM (SELECT s.invoice_id, s.branch_code, list_filter([{', '.join(_differs(c) for c in _COMPARED)}], lambda x: x IS NOT NULL) AS d,
             s.total AS stored_total, f.total AS feed_total
      FROM invoice_store s JOIN loaded f ON s.invoice_id = f.invoice_id)
WHERE len(d) > 0""")
