"""Entry points of the writing jobs for a folder of input tables.

Each function runs its job into a fresh folder below the session's shared
root (see ``sources.storage``) and returns the job's result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import jobs
from tillroll.plans.series_queries import branch_series, ridge_forecast
from tillroll.plans.warehouse import FEED_TABLE, FORECAST_TABLE, Warehouse, table_path
from tillroll.sources.csv_export import export_csv
from tillroll.sources.feed import read_feed
from tillroll.sources.storage import new_run_dir


def refresh_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Full refresh of every warehouse layer; row count per table written."""
    root = root or new_run_dir(spark, "build_warehouse")
    return jobs.build_warehouse(spark, read_feed(spark, table_path(tables_dir, FEED_TABLE)), f"{root}/warehouse")


def forecast_to_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The scheduled ridge forecast per branch, written as a table and a header CSV."""
    out_dir = out_dir or new_run_dir(spark, "scheduled_forecast")
    forecast = ridge_forecast(branch_series(spark, tables_dir))[2]
    forecast.write.mode("overwrite").parquet(f"{out_dir}/ml/sales_forecast")
    stored = spark.read.parquet(f"{out_dir}/ml/sales_forecast")
    export_csv(stored, f"{out_dir}/exports/forecast", order_by=["branch_code", "date"])
    return stored


def write_extracts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the warehouse, then write the five BI extracts; row count per extract."""
    out_dir = out_dir or new_run_dir(spark, "export_extracts")
    jobs.build_warehouse(spark, read_feed(spark, table_path(tables_dir, FEED_TABLE)), f"{out_dir}/warehouse")
    wh = jobs.current_warehouse(spark, f"{out_dir}/warehouse")
    return jobs.export_extracts(spark, wh, f"{out_dir}/extracts", table_path(tables_dir, FORECAST_TABLE))


def write_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The seven analyst reports of the chain, from the mart; row count per report."""
    out_dir = out_dir or new_run_dir(spark, "export_reports")
    return jobs.export_reports(spark, Warehouse.from_tables(spark, tables_dir).mart, f"{out_dir}/reports")


def nightly(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The nightly sequence: refresh, checks, forecast, extracts; one row per step."""
    root = root or new_run_dir(spark, "nightly_refresh")
    return jobs.nightly_refresh(spark, table_path(tables_dir, FEED_TABLE), table_path(tables_dir, FORECAST_TABLE), root)
