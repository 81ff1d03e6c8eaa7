"""Queries of the stored forecasts: current rows, accuracy, CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import aggregates as agg
from tillroll.plans.sql_fragments import SERIES_CTES, with_ctes
from tillroll.plans.warehouse import FORECAST_TABLE, Warehouse, table_path
from tillroll.sources.csv_export import export_csv, read_csv_extract
from tillroll.sources.storage import new_run_dir, path_exists

FORECAST_KEY = ("branch_code", "model", "run_date", "forecast_date")
LATEST_COLUMNS = (*FORECAST_KEY, "forecast_id", "predicted_revenue", "lower_bound", "upper_bound", "created_at")
EXPORT_SCHEMA = (
    "forecast_id bigint, branch_code string, model string, date date, predicted_revenue double, "
    "lower_bound double, upper_bound double"
)


def read_forecast_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, FORECAST_TABLE))


def latest_forecasts(log: DataFrame) -> DataFrame:
    """Per branch, model, run day and forecast day: the row written last (then larger id)."""
    rest = [c for c in LATEST_COLUMNS if c not in FORECAST_KEY]
    latest = log.groupBy(*FORECAST_KEY).agg(
        F.max_by(F.struct(*rest), F.struct("created_at", "forecast_id")).alias("_r")
    )
    return latest.select(*FORECAST_KEY, *[F.col(f"_r.{c}").alias(c) for c in rest])


def latest_stored_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_forecasts(read_forecast_log(spark, tables_dir))


LATEST_SQL = """
latest AS (
  SELECT branch_code, model, run_date, forecast_date, forecast_id, predicted_revenue, lower_bound, upper_bound, created_at
  FROM forecast_log
  QUALIFY row_number() OVER (PARTITION BY branch_code, model, run_date, forecast_date
                             ORDER BY created_at DESC, forecast_id DESC) = 1
)"""
LATEST_STORED_FORECAST_SQL = with_ctes(LATEST_SQL, "SELECT * FROM latest")


def accuracy(latest: DataFrame, daily_branch: DataFrame) -> DataFrame:
    """Stored forecasts scored against actual daily branch revenue, per branch and model."""
    actual = daily_branch.where(F.col("revenue").isNotNull()).select(
        "branch_code", F.col("full_date").alias("forecast_date"), F.col("revenue").cast("double").alias("actual")
    )
    pairs = latest.where(F.col("predicted_revenue").isNotNull()).join(actual, ["branch_code", "forecast_date"])
    err = F.col("actual") - F.col("predicted_revenue")
    return pairs.groupBy("branch_code", "model").agg(
        F.count("*").alias("forecasts"),
        F.avg(F.abs(err)).alias("mae"),
        (100 * F.avg(F.when(F.col("actual") != 0, F.abs(err) / F.abs(F.col("actual"))))).alias("mape"),
        F.avg(F.col("predicted_revenue") - F.col("actual")).alias("bias"),
        F.count_if((F.col("lower_bound") <= F.col("actual")) & (F.col("actual") <= F.col("upper_bound"))).alias("band_hits"),
    )


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse.from_tables(spark, tables_dir)
    daily = agg.daily_branch_revenue(w.fact_sales, w.dim_branch)
    return accuracy(latest_forecasts(read_forecast_log(spark, tables_dir)), daily)


FORECAST_ACCURACY_SQL = with_ctes(SERIES_CTES + "," + LATEST_SQL, """
SELECT l.branch_code, l.model, count(*) AS forecasts, avg(abs(a.revenue - l.predicted_revenue)) AS mae,
       100 * avg(CASE WHEN a.revenue <> 0 THEN abs(a.revenue - l.predicted_revenue) / abs(a.revenue) END) AS mape,
       avg(l.predicted_revenue - a.revenue) AS bias,
       count(*) FILTER (WHERE l.lower_bound <= a.revenue AND a.revenue <= l.upper_bound) AS band_hits
FROM latest l JOIN series a ON l.branch_code = a.branch_code AND l.forecast_date = a.date
WHERE l.predicted_revenue IS NOT NULL
GROUP BY l.branch_code, l.model""")


def stored_forecast_rows(log: DataFrame) -> DataFrame:
    return log.select("forecast_id", "branch_code", "model", F.col("forecast_date").alias("date"),
                      "predicted_revenue", "lower_bound", "upper_bound")


def export_forecast_log(spark: SparkSession, log_path: str, out_path: str) -> DataFrame:
    """Export every stored forecast row as a header CSV; skip quietly if the table is absent.

    Returns the exported rows read back from the CSV (no rows when skipped).
    """
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], EXPORT_SCHEMA)
    export_csv(stored_forecast_rows(spark.read.parquet(log_path)), out_path)
    return read_csv_extract(spark, out_path, EXPORT_SCHEMA)


def export_stored_forecast(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    out_path = out_path or f"{new_run_dir(spark, 'export_stored_forecast')}/forecast.csv"
    return export_forecast_log(spark, table_path(tables_dir, FORECAST_TABLE), out_path)


EXPORT_STORED_FORECAST_SQL = """
SELECT forecast_id, branch_code, model, forecast_date AS date, predicted_revenue, lower_bound, upper_bound
FROM forecast_log"""
