"""Queries that compare models per branch and summarise the chain.

Holt-Winters and the forests run per series through ``applyInPandas``; the
comparison stacks every model's scores with ``unionByName``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.formatting import format_metric
from tillroll.operators import aggregates as agg
from tillroll.operators import forest as RF
from tillroll.operators import models as M
from tillroll.operators import series as S
from tillroll.operators.holt_winters import holt_winters as fit_holt_winters
from tillroll.operators.linear import regression_metrics
from tillroll.operators.rolling import compare_weekly
from tillroll.plans.series_queries import BY, branch_series
from tillroll.plans.warehouse import Warehouse

CHAIN = ("series",)


def chain_series(mart: DataFrame) -> DataFrame:
    """The whole chain's daily revenue from the mart as one series (constant key ``series``)."""
    daily = agg.daily_revenue_from_mart(mart).withColumn("series", F.lit("chain"))
    return S.revenue_series(daily, CHAIN, date="invoice_date")


def _chronological(lagged: DataFrame, by) -> DataFrame:
    return S.chronological_split(lagged, by).select(*by, "date", "split").join(lagged, [*by, "date"])


def holt_winters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_holt_winters(branch_series(spark, tables_dir), BY)


def forest_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    lagged = S.lag_features(branch_series(spark, tables_dir), BY)
    return RF.forest_predictions(_chronological(lagged, BY), BY, min_leaf=5)


def _rank_importances(imp: DataFrame, by) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.col("importance").desc(), "feature")
    return imp.withColumn("rank", F.row_number().over(order).cast("int"))


def forest_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    lagged = S.lag_features(branch_series(spark, tables_dir), BY)
    return _rank_importances(RF.forest_importances(_chronological(lagged, BY), BY, min_leaf=5), BY)


def model_comparison(series: DataFrame, by) -> DataFrame:
    """R² and MAE of five models per series, with each model's target and scored rows."""
    lagged = S.lag_features(series, by)
    base = M.mean_baseline(series, by).select(*by, F.lit("mean_baseline").alias("model"),
                                              F.lit("revenue, all rows").alias("target"),
                                              F.col("rows").cast("int").alias("scored_rows"), "r2", "mae")
    lag = M.lag_regression(lagged, by)[0].select(*by, F.lit("lag_regression").alias("model"),
                                                 F.lit("revenue, test rows").alias("target"),
                                                 F.col("test_rows").alias("scored_rows"),
                                                 F.col("test_r2").alias("r2"), F.col("test_mae").alias("mae"))
    hw = fit_holt_winters(series, by).select(*by, F.lit("holt_winters").alias("model"),
                                             F.lit("revenue, test span").alias("target"),
                                             F.col("test_rows").alias("scored_rows"),
                                             F.col("test_r2").alias("r2"), F.col("test_mae").alias("mae"))
    trend = M.smoothed_trend_regression(series, by).select(*by, F.lit("smoothed_trend").alias("model"),
                                                            F.lit("7-row centred mean, test rows").alias("target"),
                                                            F.col("test_rows").alias("scored_rows"),
                                                            F.col("test_r2").alias("r2"), F.col("test_mae").alias("mae"))
    preds = RF.forest_predictions(_chronological(lagged, by), by, min_leaf=5)
    forest = regression_metrics(preds.withColumnRenamed("revenue", "actual"), by).select(
        *by, F.lit("random_forest").alias("model"), F.lit("revenue, test rows").alias("target"),
        F.col("rows").cast("int").alias("scored_rows"), "r2", "mae")
    return base.unionByName(lag).unionByName(hw).unionByName(trend).unionByName(forest)


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_comparison(branch_series(spark, tables_dir), BY)


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lowest-MAE model per branch, its MAE and MAE as a % of mean daily revenue."""
    series = branch_series(spark, tables_dir)
    cmp = model_comparison(series, BY).where(F.col("mae").isNotNull())
    best = cmp.groupBy(*BY).agg(F.min(F.struct("mae", "model")).alias("_b"))
    mean_rev = series.groupBy(*BY).agg(F.avg("revenue").alias("_mean"))
    return best.join(mean_rev, list(BY)).select(
        *BY, F.col("_b.model").alias("model"), F.col("_b.mae").alias("mae"),
        F.try_divide(100 * F.col("_b.mae"), F.col("_mean")).alias("relative_error"),
    )


def rolling_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The models per branch on the same weeks and days, each fitted only on what came before."""
    return compare_weekly(branch_series(spark, tables_dir), BY)


def chain_forest_r2(lagged: DataFrame) -> DataFrame:
    """Test R² of a forest on the chain's lag features with a seeded random split (leaf size 1)."""
    split = S.random_split(lagged, CHAIN)
    preds = RF.forest_predictions(split, CHAIN, min_leaf=1)
    return regression_metrics(preds.withColumnRenamed("revenue", "actual"), CHAIN).select("r2")


KPI_STYLES = (
    ("Total Revenue", "money"),
    ("Total Transactions", "int"),
    ("Average Rating", "fixed2"),
    ("ML Model R²", "fixed3"),
    ("Forecast Next Week", "money"),
)


def kpi_frame(mart: DataFrame, chain: DataFrame | None = None) -> DataFrame:
    """Five headline figures of the chain with display strings."""
    lagged = S.lag_features(chain if chain is not None else chain_series(mart), CHAIN)
    totals = mart.agg(
        F.sum("total_amount").cast("double").alias("Total Revenue"),
        F.count("*").cast("double").alias("Total Transactions"),
        F.avg(F.col("rating").cast("double")).alias("Average Rating"),
    ).withColumn("series", F.lit("chain"))
    r2 = chain_forest_r2(lagged).select(F.col("r2").alias("ML Model R²")).withColumn("series", F.lit("chain"))
    week = M.ramp_forecast(lagged, CHAIN).groupBy(*CHAIN).agg(F.sum("predicted_revenue").alias("Forecast Next Week"))
    wide = totals.join(r2, "series", "left").join(week, "series", "left")
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(f"`{name}`").cast("double").alias("value"),
                 format_metric(F.col(f"`{name}`"), style).alias("display"))
        for name, style in KPI_STYLES
    ])))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_frame(Warehouse.from_tables(spark, tables_dir).mart)
