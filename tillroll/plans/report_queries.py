"""Queries of the reporting layer: daily revenue, dashboard rollups, extracts.

Each query takes a Spark session and the folder of the input tables and
returns a DataFrame; its checking SQL is the constant ``<NAME>_SQL``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.labels import SEGMENT_CUTS
from tillroll.operators import aggregates as agg
from tillroll.operators import arrivals
from tillroll.plans.sql_fragments import FEED_CTES, SERIES_CTES, WAREHOUSE_CTES, with_ctes
from tillroll.plans.warehouse import Warehouse


def _wh(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse.from_tables(spark, tables_dir)


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = _wh(spark, tables_dir)
    return agg.daily_revenue(w.fact_sales)


DAILY_REVENUE_SQL = with_ctes(WAREHOUSE_CTES, """
SELECT d.full_date, CAST(sum(s.total_amount) AS DECIMAL(28,2)) AS revenue
FROM sales s JOIN d_date d ON s.date_key = d.date_key GROUP BY d.full_date""")


def daily_branch_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = _wh(spark, tables_dir)
    return agg.daily_branch_revenue(w.fact_sales, w.dim_branch)


DAILY_BRANCH_REVENUE_SQL = with_ctes(SERIES_CTES, "SELECT branch_code, full_date, revenue, invoices FROM daily_branch")


def revenue_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known of each branch's sale day on each arrival day, so that old reports can be reproduced."""
    return arrivals.revenue_as_known(_wh(spark, tables_dir).valid)


REVENUE_AS_KNOWN_SQL = with_ctes(FEED_CTES + """,
days AS (SELECT DISTINCT CAST(received_at AS DATE) AS k FROM valid),
first_lines AS (
  SELECT k, invoice_id, arg_min(v, (source_file, line_no)) AS v FROM days JOIN valid v ON CAST(v.received_at AS DATE) <= k GROUP BY k, invoice_id
),
totals AS (
  SELECT k, v.branch_code AS branch_code, v.invoice_date AS full_date, sum(v.total) AS revenue, count(*) AS invoices
  FROM first_lines
  WHERE v.customer_type IS NOT NULL AND v.gender IS NOT NULL AND v.product_line IS NOT NULL AND v.payment IS NOT NULL
  GROUP BY ALL
),
filled AS (
  SELECT k, branch_code, full_date, revenue, coalesce(invoices, 0) AS invoices
  FROM (SELECT branch_code, full_date, min(k) AS first_k FROM totals GROUP BY ALL) p JOIN days ON k >= first_k
  LEFT JOIN totals USING (k, branch_code, full_date)
)""", """
SELECT branch_code, full_date, k AS known_from, CAST(revenue AS DECIMAL(28,2)) AS revenue, invoices FROM filled
WINDOW w AS (PARTITION BY branch_code, full_date ORDER BY k)
QUALIFY row_number() OVER w = 1 OR revenue IS DISTINCT FROM lag(revenue) OVER w OR invoices <> lag(invoices) OVER w""")


def daily_revenue_from_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.daily_revenue_from_mart(_wh(spark, tables_dir).mart)


DAILY_REVENUE_FROM_MART_SQL = with_ctes(WAREHOUSE_CTES, """
SELECT invoice_date, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS revenue FROM mart GROUP BY invoice_date""")


def customer_segments(spark: SparkSession, tables_dir: str, cuts=SEGMENT_CUTS) -> DataFrame:
    return agg.customer_segments(_wh(spark, tables_dir).mart, cuts)


CUSTOMER_SEGMENTS_SQL = with_ctes(WAREHOUSE_CTES, """
SELECT customer_type, gender, revenue, rating,
       CASE WHEN revenue > 80000 THEN 'Premium' WHEN revenue > 60000 THEN 'Standard' ELSE 'Economy' END AS segment
FROM (SELECT customer_type, gender, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS revenue,
             avg(CAST(rating AS DOUBLE)) AS rating
      FROM mart GROUP BY customer_type, gender)""")


def churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.churn_risk(_wh(spark, tables_dir).mart)


CHURN_RISK_SQL = with_ctes(WAREHOUSE_CTES, """
SELECT customer_type, avg_rating, total_orders, avg_basket,
       CASE WHEN avg_rating < 6.0 THEN 'Высокий' WHEN avg_rating < 7.0 THEN 'Средний' ELSE 'Низкий' END AS risk_level,
       CASE WHEN avg_rating < 6.0 THEN 80 WHEN avg_rating < 7.0 THEN 50 ELSE 20 END AS risk_score,
       CASE WHEN avg_rating < 6.0 THEN 'Срочно: программа лояльности'
            WHEN avg_rating < 7.0 THEN 'Рекомендация: скидочные купоны'
            ELSE 'Стандартное обслуживание' END AS recommendation
FROM (SELECT customer_type, avg(CAST(rating AS DOUBLE)) AS avg_rating, count(*) AS total_orders,
             avg(CAST(total_amount AS DOUBLE)) AS avg_basket
      FROM mart GROUP BY customer_type)""")


def price_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = _wh(spark, tables_dir)
    return agg.price_category_revenue(w.fact_sales, w.dim_product)


PRICE_CATEGORY_REVENUE_SQL = with_ctes(WAREHOUSE_CTES, """
SELECT CASE WHEN p.unit_price < 30 THEN 'Budget' WHEN p.unit_price < 70 THEN 'Medium' ELSE 'Premium' END AS price_category,
       count(*) AS invoices, CAST(sum(s.quantity) AS BIGINT) AS quantity, CAST(sum(s.total_amount) AS DECIMAL(28,2)) AS revenue
FROM sales s JOIN d_product p ON s.product_key = p.product_line_id GROUP BY 1""")


def payment_type_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = _wh(spark, tables_dir)
    return agg.payment_type_revenue(w.fact_sales, w.dim_payment)


PAYMENT_TYPE_REVENUE_SQL = with_ctes(WAREHOUSE_CTES, """
SELECT CASE WHEN p.payment_method IN ('Ewallet', 'Credit card') THEN 'Digital' ELSE 'Cash' END AS payment_type,
       p.payment_method, count(*) AS invoices, CAST(sum(s.total_amount) AS DECIMAL(28,2)) AS revenue
FROM sales s JOIN d_payment p ON s.payment_key = p.payment_id GROUP BY p.payment_method""")


def revenue_by_city_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.revenue_by_city_month(_wh(spark, tables_dir).mart)


REVENUE_BY_CITY_MONTH_SQL = with_ctes(WAREHOUSE_CTES, """
SELECT city, CAST(date_trunc('month', invoice_date) AS DATE) AS month, count(*) AS invoices,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue, avg(CAST(rating AS DOUBLE)) AS avg_rating
FROM mart GROUP BY 1, 2""")


def hourly_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.hourly_sales_profile(_wh(spark, tables_dir).mart)


HOURLY_SALES_PROFILE_SQL = with_ctes(WAREHOUSE_CTES, """
SELECT CAST(substr(invoice_time, 1, 2) AS INTEGER) AS hour, count(*) AS invoices,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue, avg(CAST(total_amount AS DOUBLE)) AS avg_basket
FROM mart GROUP BY 1""")


def product_line_mix_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.product_line_mix_by_city(_wh(spark, tables_dir).mart)


PRODUCT_LINE_MIX_BY_CITY_SQL = with_ctes(WAREHOUSE_CTES, """
SELECT city, product_line_name, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY city) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY city) AS DOUBLE) END AS share
FROM (SELECT city, product_line_name, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS revenue
      FROM mart GROUP BY 1, 2)""")


def detail_extract(spark: SparkSession, tables_dir: str, limit: int = 10000) -> DataFrame:
    return agg.detail_extract(_wh(spark, tables_dir).mart, limit)


DETAIL_EXTRACT_SQL = with_ctes(WAREHOUSE_CTES, "SELECT * FROM mart ORDER BY invoice_id LIMIT 10000")


def product_price_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.product_price_list(_wh(spark, tables_dir).dim_product)


PRODUCT_PRICE_LIST_SQL = with_ctes(WAREHOUSE_CTES, """
SELECT CAST(row_number() OVER (ORDER BY unit_price DESC NULLS FIRST, product_line_name) AS INTEGER) AS position,
       product_line_name, unit_price,
       CASE WHEN unit_price < 30 THEN 'Budget' WHEN unit_price < 70 THEN 'Medium' ELSE 'Premium' END AS price_category
FROM d_product""")


def branch_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.branch_list(_wh(spark, tables_dir).dim_branch)


BRANCH_LIST_SQL = with_ctes(WAREHOUSE_CTES, "SELECT branch_code, city FROM d_branch")
