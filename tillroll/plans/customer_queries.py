"""Loyalty-card customers: signals of churn per card, and retention by month of first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.operators import segments
from tillroll.plans.sql_fragments import FEED_CTES, with_ctes
from tillroll.plans.warehouse import Warehouse, table_path
from tillroll.sources.storage import cut_lineage

CARD_TABLE = "card_scans"


def invoices_with_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loaded invoice once, with the card of its last scan that has one, or null."""
    scans = spark.read.parquet(table_path(tables_dir, CARD_TABLE)).where("invoice_id IS NOT NULL AND card_id IS NOT NULL")
    cards = scans.groupBy("invoice_id").agg(F.max_by("card_id", "scan_id").alias("card_id"))
    invoices = Warehouse.from_tables(spark, tables_dir).loaded.select("invoice_id", "invoice_date", "total")
    return invoices.join(cards, "invoice_id", "left")


def customer_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How recently, how often and for how much each card bought, and how overdue its next purchase is."""
    # Sales without a card form the null group, which only serves to date the latest sale.
    cards = cut_lineage(invoices_with_card(spark, tables_dir).groupBy("card_id").agg(
        F.count("*").alias("orders"), F.sum("total").cast("decimal(28,2)").alias("revenue"),
        F.min("invoice_date").alias("first_date"), F.max("invoice_date").alias("last_date")))
    latest = F.lit(cards.agg(F.max("last_date")).first()[0]).cast("date")
    gap = F.datediff("last_date", "first_date") / F.nullif(F.col("orders") - 1, F.lit(0))
    return (cards.where("card_id IS NOT NULL")
            .withColumns({"recency_days": F.datediff(latest, "last_date"), "avg_gap_days": gap})
            .withColumn("overdue", F.try_divide("recency_days", "avg_gap_days")))


CARD_CTES = FEED_CTES + """,
cards AS (
  SELECT invoice_id, arg_max(card_id, scan_id) AS card_id FROM card_scans
  WHERE invoice_id IS NOT NULL AND card_id IS NOT NULL GROUP BY invoice_id
),
purchases AS (SELECT card_id, invoice_date, total FROM loaded JOIN cards USING (invoice_id))"""
CUSTOMER_CHURN_SQL = with_ctes(CARD_CTES, """
SELECT *, recency_days / nullif(avg_gap_days, 0) AS overdue
FROM (SELECT card_id, count(*) AS orders, CAST(sum(total) AS DECIMAL(28,2)) AS revenue, min(invoice_date) AS first_date,
             max(invoice_date) AS last_date,
             CAST((SELECT max(invoice_date) FROM loaded) - max(invoice_date) AS INTEGER) AS recency_days,
             (max(invoice_date) - min(invoice_date)) / nullif(count(*) - 1, 0) AS avg_gap_days
      FROM purchases GROUP BY card_id)""")


def card_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loyalty cards as Premium, Standard or Economy customers by how recently, how often and for how much they buy."""
    return segments.card_segments(cut_lineage(customer_churn(spark, tables_dir)))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first purchase and later month: the cards that bought again, and their revenue."""
    bought = invoices_with_card(spark, tables_dir).where("card_id IS NOT NULL")
    monthly = bought.groupBy("card_id", F.trunc("invoice_date", "month").alias("month")).agg(F.sum("total").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("card_id"))
    # One row per pair of months from here on.
    active = cut_lineage(monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count("*").alias("customers"), F.sum("revenue").alias("revenue")))
    latest = F.lit(active.agg(F.max("month")).first()[0]).cast("date")
    grid = active.where("cohort_month = month").select(
        "cohort_month", F.explode(F.sequence("cohort_month", latest, F.expr("INTERVAL 1 MONTH"))).alias("month"),
        F.col("customers").alias("cohort_size"))
    customers = F.coalesce("customers", F.lit(0))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", "cohort_size", customers.alias("customers"), (customers / F.col("cohort_size")).alias("retention"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"))


COHORT_RETENTION_SQL = with_ctes(CARD_CTES + """,
dated AS (
  SELECT card_id, date_trunc('month', invoice_date) AS month, total,
         date_trunc('month', min(invoice_date) OVER (PARTITION BY card_id)) AS cohort_month
  FROM purchases
),
sizes AS (SELECT cohort_month, count(DISTINCT card_id) AS cohort_size FROM dated GROUP BY cohort_month),
grid AS (
  SELECT cohort_month, cohort_size,
         unnest(generate_series(cohort_month, (SELECT max(month) FROM dated), INTERVAL 1 MONTH)) AS month
  FROM sizes
)""", """
SELECT CAST(g.cohort_month AS DATE) AS cohort_month, CAST(g.month AS DATE) AS month, cohort_size,
       count(DISTINCT card_id) AS customers, count(DISTINCT card_id) / cohort_size AS retention,
       CAST(coalesce(sum(total), 0) AS DECIMAL(28,2)) AS revenue
FROM grid g LEFT JOIN dated d ON g.cohort_month = d.cohort_month AND g.month = d.month
GROUP BY g.cohort_month, g.month, cohort_size""")
