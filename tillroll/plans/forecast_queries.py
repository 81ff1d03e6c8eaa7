"""Forecasts for publishing: the chain, the week after the last sale, Holt-Winters, and runs kept in the log."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import aggregates as agg
from tillroll.operators import backtest as BT
from tillroll.operators import holt_winters as HW
from tillroll.operators import models as M
from tillroll.operators import series as S
from tillroll.plans.forecast_store_queries import FORECAST_KEY
from tillroll.plans.series_queries import BY, branch_series, ridge_forecast
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.csv_export import export_csv
from tillroll.sources.storage import cut_lineage, new_run_dir, path_exists

RIDGE_MODEL = "adaptive_ridge"
LOG_SCHEMA = (
    "forecast_id bigint, branch_code string, model string, run_date date, forecast_date date, weekday string, "
    "predicted_revenue double, lower_bound double, upper_bound double, created_at timestamp_ntz"
)


def chain_forecast(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Seven-day forecast of the whole chain, fitted on its own daily revenue and exported as CSV."""
    daily = agg.daily_revenue(Warehouse.from_tables(spark, tables_dir).fact_sales).withColumn("series", F.lit("chain"))
    series = cut_lineage(S.revenue_series(daily, ["series"]))
    forecast = cut_lineage(ridge_forecast(series, ["series"])[2].drop("series"))
    export_csv(forecast, out_path or f"{new_run_dir(spark, 'chain_forecast')}/forecast", order_by=["date"])
    return forecast


def week_ahead(series: DataFrame, by=BY) -> DataFrame:
    """The scheduled model's forecast of the seven days after each series' last row.

    Smoothing with centred windows ends some rows before the series does; the
    trend runs on over the days in between.
    """
    table = ridge_forecast(series, by)[1]
    last = series.groupBy(*by).agg(F.max("date").alias("last_sale"))
    return M.adaptive_forecast(table.join(last, list(by)), by, after="last_sale")


def week_ahead_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return week_ahead(branch_series(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The week-ahead forecast replayed at every sale day of each branch, beside the actual revenue and a naive baseline."""
    return BT.backtest(branch_series(spark, tables_dir), BY)


def calibrated_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The week-ahead forecast with a 90% band from its own past errors, and how often bands held."""
    series = branch_series(spark, tables_dir)
    last = series.groupBy(*BY).agg(F.max("date").alias("last"))
    ahead = week_ahead(series).join(last, list(BY)).withColumn("horizon", F.datediff("date", "last"))
    return BT.calibrated_bands(ahead, cut_lineage(BT.backtest(series, BY)), BY)


def holt_winters_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return HW.holt_winters_forecast(branch_series(spark, tables_dir), BY)


def append_forecast_run(spark: SparkSession, feed: DataFrame, log_path: str, started: _dt.datetime | None = None) -> DataFrame:
    """Forecast every branch from ``feed`` and add the rows to the log at ``log_path``; returns the log.

    The run's date is the latest sale day.  Rows that the log already has for
    the same branch, model, run day and forecast day are left as stored, so a
    rerun, or a restart after a stop part way through, adds nothing twice.  A
    missing log is started.
    """
    started = started or _dt.datetime.now().replace(microsecond=0)
    w = Warehouse(feed)
    daily = cut_lineage(agg.daily_branch_revenue(w.fact_sales, w.dim_branch))
    run_date = daily.agg(F.max("full_date")).first()[0]
    log = spark.read.parquet(log_path) if path_exists(spark, log_path) else spark.createDataFrame([], LOG_SCHEMA)
    run = ridge_forecast(S.revenue_series(daily, BY))[2].withColumnRenamed("date", "forecast_date").withColumns(
        {"model": F.lit(RIDGE_MODEL), "run_date": F.lit(run_date).cast("date"),
         "created_at": F.lit(started).cast("timestamp_ntz")})
    # Kept once before the append, which changes the log that the new rows are compared with.
    fresh = cut_lineage(run.join(log.select(*FORECAST_KEY), list(FORECAST_KEY), "left_anti"))
    last_id = log.agg(F.max("forecast_id")).first()[0] or 0
    numbered = fresh.withColumn("forecast_id", F.monotonically_increasing_id() + F.lit(last_id + 1))
    columns = [c.split()[0] for c in LOG_SCHEMA.split(", ")]
    numbered.select(*columns).write.mode("append").parquet(log_path)
    return spark.read.schema(LOG_SCHEMA).parquet(log_path)
