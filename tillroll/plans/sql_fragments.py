"""Shared SQL (DuckDB dialect) that states the warehouse semantics declaratively.

These common table expressions restate, in plain SQL over the input tables
``invoice_feed``, ``invoice_store`` and ``forecast_log``, what the Spark plans
compute: valid lines, loaded invoices, dimensions with keys in first-seen
order, the facts and the mart.  The checking SQL of each query is built from
them and used by the tests to check the Spark results.
"""

# Valid lines and loaded invoices (first valid line per invoice in source order).
FEED_CTES = r"""
lines AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_text, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(date_text, '%m/%d/%Y') AS DATE)
         WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE)
    END AS invoice_date,
    CASE WHEN regexp_full_match(time_text, '([01]?\d|2[0-3]):[0-5]\d')
         THEN lpad(split_part(time_text, ':', 1), 2, '0') || ':' || split_part(time_text, ':', 2) || ':00'
    END AS invoice_time
  FROM invoice_feed
),
valid AS (
  SELECT * FROM lines WHERE invoice_id IS NOT NULL AND invoice_date IS NOT NULL AND invoice_time IS NOT NULL
),
loaded AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY source_file, line_no) = 1
)"""

# Dimensions numbered from 1 in first-seen order, the facts and the mart.
WAREHOUSE_CTES = FEED_CTES + r""",
d_branch AS (
  SELECT row_number() OVER (ORDER BY source_file, line_no) AS branch_id, branch_code, city
  FROM (SELECT branch_code, city, source_file, line_no FROM valid WHERE branch_code IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY branch_code ORDER BY source_file, line_no) = 1)
),
d_payment AS (
  SELECT row_number() OVER (ORDER BY source_file, line_no) AS payment_id, payment AS payment_method
  FROM (SELECT payment, source_file, line_no FROM valid WHERE payment IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY payment ORDER BY source_file, line_no) = 1)
),
d_product AS (
  SELECT row_number() OVER (ORDER BY source_file, line_no) AS product_line_id, product_line AS product_line_name, unit_price
  FROM (SELECT product_line, unit_price, source_file, line_no FROM valid WHERE product_line IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY product_line ORDER BY source_file, line_no) = 1)
),
d_ctype AS (
  SELECT row_number() OVER (ORDER BY source_file, line_no) AS customer_type_id, customer_type AS type_name
  FROM (SELECT customer_type, source_file, line_no FROM valid WHERE customer_type IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_type ORDER BY source_file, line_no) = 1)
),
d_gender AS (
  SELECT row_number() OVER (ORDER BY source_file, line_no) AS gender_id, gender AS gender_name
  FROM (SELECT gender, source_file, line_no FROM valid WHERE gender IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY gender ORDER BY source_file, line_no) = 1)
),
d_customer AS (
  SELECT row_number() OVER (ORDER BY t.customer_type_id, g.gender_id) AS customer_key,
         t.customer_type_id, t.type_name AS customer_type_name, g.gender_id, g.gender_name,
         t.type_name || '_' || g.gender_name AS customer_segment
  FROM d_ctype t CROSS JOIN d_gender g
),
fact AS (
  SELECT l.invoice_id, l.invoice_date, l.invoice_time, b.branch_id, b.city AS branch_city, ct.customer_type_id,
         g.gender_id, p.payment_id, pl.product_line_id, l.quantity, l.unit_price, l.total AS total_amount,
         l.tax_5pct AS tax_amount, l.cogs, l.gross_income, l.rating, l.customer_type, l.gender, l.payment,
         l.product_line
  FROM loaded l
  LEFT JOIN d_branch b ON l.branch_code = b.branch_code
  LEFT JOIN d_payment p ON l.payment = p.payment_method
  LEFT JOIN d_product pl ON l.product_line = pl.product_line_name
  LEFT JOIN d_ctype ct ON l.customer_type = ct.type_name
  LEFT JOIN d_gender g ON l.gender = g.gender_name
),
described AS (
  SELECT * FROM fact
  WHERE branch_id IS NOT NULL AND customer_type_id IS NOT NULL AND gender_id IS NOT NULL
    AND payment_id IS NOT NULL AND product_line_id IS NOT NULL
),
sales AS (
  SELECT f.invoice_id,
         CAST(year(f.invoice_date) * 10000 + month(f.invoice_date) * 100 + day(f.invoice_date) AS INTEGER) AS date_key,
         f.branch_id AS branch_key, f.product_line_id AS product_key, c.customer_key, f.payment_id AS payment_key,
         f.quantity, f.unit_price, f.total_amount, f.tax_amount, f.gross_income, f.rating
  FROM described f JOIN d_customer c ON f.customer_type_id = c.customer_type_id AND f.gender_id = c.gender_id
),
mart AS (
  SELECT invoice_id, invoice_date, invoice_time, branch_city AS city, product_line AS product_line_name,
         customer_type, gender, payment AS payment_method, quantity, unit_price, total_amount, gross_income, rating
  FROM described
),
d_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date
  FROM (SELECT unnest(generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY)) AS d FROM loaded)
  WHERE d IS NOT NULL
)"""

# Daily revenue per branch from the star schema, and the per-branch series
# (rows with a revenue, numbered in date order).
SERIES_CTES = WAREHOUSE_CTES + r""",
daily_branch AS (
  SELECT b.branch_code, d.full_date, CAST(sum(s.total_amount) AS DECIMAL(28,2)) AS revenue, count(*) AS invoices
  FROM sales s JOIN d_branch b ON s.branch_key = b.branch_id JOIN d_date d ON s.date_key = d.date_key
  GROUP BY b.branch_code, d.full_date
),
series AS (
  SELECT branch_code, full_date AS date, CAST(revenue AS DOUBLE) AS revenue,
         row_number() OVER (PARTITION BY branch_code ORDER BY full_date) - 1 AS i,
         count(*) OVER (PARTITION BY branch_code) AS n
  FROM daily_branch WHERE revenue IS NOT NULL
)"""


def with_ctes(ctes: str, select: str) -> str:
    """A complete statement: ``WITH <ctes> <select>``."""
    return f"WITH {ctes.strip()}\n{select.strip()}"
