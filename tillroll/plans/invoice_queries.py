"""Invoices under review: amounts that contradict each other, versions over time, and one spelling per label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.operators.lookup import sized_broadcast
from tillroll.plans.sql_fragments import FEED_CTES, WAREHOUSE_CTES, with_ctes
from tillroll.plans.warehouse import STORE_TABLE, Warehouse, table_path
from tillroll.sources.storage import cut_lineage, new_run_dir

GAPS_SQL = """
  CAST(total_amount - (cogs + tax_amount) AS DECIMAL(28,2)) AS total_gap,
  CAST(cogs - unit_price * CAST(quantity AS DECIMAL(10,0)) AS DECIMAL(28,2)) AS cogs_gap,
  CAST(tax_amount - CAST(0.05 AS DECIMAL(3,2)) * cogs AS DECIMAL(28,4)) AS tax_gap"""
CONTRADICTION_SQL = "total_gap <> 0 OR cogs_gap <> 0 OR abs(tax_gap) > 0.005"
AMOUNTS_SQL = "invoice_id, total AS total_amount, tax_5pct AS tax_amount, cogs, unit_price, quantity"


def invoice_amount_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded invoices whose total, cost and tax do not fit together, with each gap; unknown gaps list nothing."""
    amounts = Warehouse.from_tables(spark, tables_dir).loaded.selectExpr(*AMOUNTS_SQL.split(", "))
    gaps = [g.strip() for g in GAPS_SQL.split(",\n")]
    return amounts.selectExpr("*", *gaps).where(CONTRADICTION_SQL)


INVOICE_AMOUNT_AUDIT_SQL = with_ctes(FEED_CTES, f"""
SELECT * FROM (SELECT *, {GAPS_SQL} FROM (SELECT {AMOUNTS_SQL} FROM loaded)) WHERE {CONTRADICTION_SQL}""")

CONTENT = (
    "branch_code", "city", "customer_type", "gender", "product_line", "unit_price", "quantity", "tax_5pct", "total",
    "invoice_date", "invoice_time", "payment", "cogs", "gross_income", "rating",
)
STATE_ORDER = ("valid_from", "from_feed", "source_file", "line_no")
#: States of one invoice that a task sorts without trouble.
MANY_STATES = 10_000


def changes(states: DataFrame, *keys: str) -> DataFrame:
    """The states that differ from the one before them with the same keys, first ones included."""
    order = Window.partitionBy(*keys).orderBy(*STATE_ORDER)
    content = F.struct(*CONTENT)
    return (states.withColumns({"_first": F.row_number().over(order) == 1, "_same": content.eqNullSafe(F.lag(content).over(order))})
            .where("_first OR NOT _same").drop("_first", "_same"))


def thin_resent(states: DataFrame, many: int = MANY_STATES) -> DataFrame:
    """The states, without most repeats of ids that have more than ``many`` of them.

    An id that is resent without end is thinned day by day, so no task sorts all
    its lines.  A dropped state equals the one before it, so comparing the rest
    again gives the same changes.  All other rows stay where they are.
    """
    resent = cut_lineage(states.groupBy("invoice_id").count().where(F.col("count") > many).select("invoice_id"))
    if resent.isEmpty():
        return states
    ids = sized_broadcast(resent)
    days = states.join(ids, "invoice_id", "left_semi").withColumn("_day", F.to_date("valid_from"))
    return states.join(ids, "invoice_id", "left_anti").unionByName(changes(days, "invoice_id", "_day").drop("_day"))


def invoice_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice's versions: the stored row and the feed's lines in time order, one row per change."""
    store = spark.read.parquet(table_path(tables_dir, STORE_TABLE)).select(
        "invoice_id", *CONTENT, F.col("loaded_at").cast("timestamp_ntz").alias("valid_from"), F.lit(False).alias("from_feed"),
        F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("bigint").alias("line_no"))
    lines = Warehouse.from_tables(spark, tables_dir).valid.select(
        "invoice_id", *CONTENT, F.col("received_at").cast("timestamp_ntz").alias("valid_from"), F.lit(True).alias("from_feed"),
        "source_file", "line_no")
    order = Window.partitionBy("invoice_id").orderBy(*STATE_ORDER)
    return changes(thin_resent(store.unionByName(lines)), "invoice_id").withColumns({
        "version": F.row_number().over(order), "valid_to": F.lead("valid_from").over(order),
        "is_current": F.lead("from_feed").over(order).isNull(),
    }).select("invoice_id", "version", *CONTENT, "valid_from", "valid_to", "is_current")


INVOICE_HISTORY_SQL = with_ctes(FEED_CTES + f""",
states AS (
  SELECT invoice_id, {", ".join(CONTENT)}, loaded_at AS valid_from, 0 AS from_feed, '' AS source_file, 0 AS line_no FROM invoice_store
  UNION ALL
  SELECT invoice_id, {", ".join(CONTENT)}, received_at, 1, source_file, line_no FROM valid
),
compared AS (
  SELECT *, row_number() OVER w AS i, {", ".join(f"lag({c}) OVER w AS old_{c}" for c in CONTENT)}
  FROM states WINDOW w AS (PARTITION BY invoice_id ORDER BY valid_from, from_feed, source_file, line_no)
)""", f"""
SELECT invoice_id, CAST(row_number() OVER w AS INTEGER) AS version, {", ".join(CONTENT)}, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(i) OVER w IS NULL AS is_current
FROM compared WHERE i = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM old_{c}" for c in CONTENT)}
WINDOW w AS (PARTITION BY invoice_id ORDER BY i)""")

LABELS = ("city", "product_line_name", "customer_type", "gender", "payment_method")


def conform_labels(mart: DataFrame, labels=LABELS) -> DataFrame:
    """``mart`` with the most frequent spelling of every label that differs only in case and outer blanks.

    Of equally frequent spellings the smallest in binary order is used.
    """
    texts = mart.select(F.explode(F.array(*(F.struct(F.lit(c).alias("label"), F.col(c).alias("text")) for c in labels))).alias("t"))
    counts = texts.select("t.*").where("text IS NOT NULL").groupBy("label", F.trim("text").alias("spelling")).count()
    chosen = counts.groupBy("label", F.lower("spelling").alias("folded")).agg(
        F.min_by("spelling", F.struct(-F.col("count"), "spelling")).alias("chosen"))
    out = mart
    for c in labels:
        one = chosen.where(F.col("label") == c).select(F.col("folded").alias("_folded"), F.col("chosen").alias("_chosen"))
        out = out.join(one, F.lower(F.trim(out[c])) == F.col("_folded"), "left").withColumn(c, F.col("_chosen")).drop("_folded", "_chosen")
    return out.select(*mart.columns)


def conformed_mart(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The detail mart with one spelling per label, written as a table and read back."""
    run = new_run_dir(spark, "conformed_mart")
    # The mart is read once for the spellings and once to replace them.
    Warehouse.from_tables(spark, tables_dir).mart.write.parquet(f"{run}/mart")
    out_path = out_path or f"{run}/conformed"
    conform_labels(spark.read.parquet(f"{run}/mart")).write.parquet(out_path)
    return spark.read.parquet(out_path)


def _chosen_sql(label: str) -> str:
    return f"""c_{label} AS (
  SELECT lower(s) AS folded, s AS chosen FROM (SELECT trim({label}, ' ') AS s, count(*) AS n FROM mart WHERE {label} IS NOT NULL GROUP BY 1)
  QUALIFY row_number() OVER (PARTITION BY lower(s) ORDER BY n DESC, s) = 1
)"""


CONFORMED_MART_SQL = with_ctes(WAREHOUSE_CTES + "," + ",".join(map(_chosen_sql, LABELS)), f"""
SELECT mart.* REPLACE ({", ".join(f"c_{c}.chosen AS {c}" for c in LABELS)})
FROM mart {" ".join(f"LEFT JOIN c_{c} ON lower(trim(mart.{c}, ' ')) = c_{c}.folded" for c in LABELS)}""")
