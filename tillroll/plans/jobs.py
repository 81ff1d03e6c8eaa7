"""End-to-end jobs: full warehouse refresh, scheduled forecast, extracts, reports,
incremental invoice load and the nightly sequence.

Jobs write; queries only read.  Every job takes explicit paths.  A refresh
builds all tables of a new warehouse version and switches to it only after
everything is written, so a bad input never leaves half-overwritten tables.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import aggregates as agg
from tillroll.operators import dimensions as dims
from tillroll.operators import facts
from tillroll.operators import forest as RF
from tillroll.operators import quality
from tillroll.operators import series as S
from tillroll.operators.dedupe import first_per_key
from tillroll.operators.lookup import MAX_BROADCAST_ROWS, sized_broadcast
from tillroll.plans import model_queries as MQ
from tillroll.plans.forecast_store_queries import export_forecast_log
from tillroll.plans.quality_queries import write_quality_log
from tillroll.plans.series_queries import BY, ridge_forecast
from tillroll.plans.warehouse import StoredWarehouse, Warehouse
from tillroll.sources.csv_export import export_csv, export_csv_bom
from tillroll.sources.feed import SOURCE_ORDER, conform_feed, quarantine, read_feed, read_sales_csv, valid_lines
from tillroll.sources.storage import cut_lineage, new_run_dir, path_exists
from tillroll.sources.tables import TableStore, WarehouseVersions

# ---------------------------------------------------------------------------
# Full refresh


class EmptyFeedError(ValueError):
    """The feed has no valid line; nothing is written."""


def build_warehouse(spark: SparkSession, feed: DataFrame, root: str,
                    max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Rebuild the NDS, DDS and mart from ``feed`` as a new version below ``root``.

    Returns ``table_name, row_count`` for every table written plus ``source``
    (all input lines).  The input is validated (schema, at least one valid
    line) before anything is written; the new version is published last.
    """
    feed = conform_feed(feed)
    w = Warehouse(feed, max_broadcast_rows)
    if w.valid.limit(1).count() == 0:
        raise EmptyFeedError("the feed has no valid line; the warehouse is left unchanged")
    versions = WarehouseVersions(spark, root)
    version, store = versions.new_version()
    counts: dict[str, int] = {}

    for name in ("nds.dim_branch", "nds.dim_payment", "nds.dim_product_line", "nds.dim_customer_type", "nds.dim_gender"):
        counts[name] = store.overwrite(w.tables()[name], name)
    counts["nds.fact_invoice"] = store.overwrite(w.fact_invoice, "nds.fact_invoice", ["invoice_date"])

    nds = StoredWarehouse(store)
    counts["dds.dim_branch"] = store.overwrite(dims.dds_dim_branch(nds.nds_dim_branch), "dds.dim_branch")
    counts["dds.dim_product"] = store.overwrite(dims.dds_dim_product(nds.nds_dim_product_line), "dds.dim_product")
    counts["dds.dim_customer"] = store.overwrite(
        dims.dds_dim_customer(nds.nds_dim_customer_type, nds.nds_dim_gender), "dds.dim_customer")
    counts["dds.dim_payment"] = store.overwrite(dims.dds_dim_payment(nds.nds_dim_payment), "dds.dim_payment")
    counts["dds.dim_date"] = store.overwrite(dims.dds_dim_date(nds.fact_invoice), "dds.dim_date")

    def lookup(df: DataFrame, name: str) -> DataFrame:
        return sized_broadcast(df, max_broadcast_rows, rows=counts[name])

    # With all lookups broadcast, the stored fact's days stay together, and its rows needn't travel again.
    together = all(n <= max_broadcast_rows for name, n in counts.items() if ".dim_" in name)
    counts["dds.fact_sales"] = store.overwrite(
        facts.dds_fact_sales(nds.fact_invoice, lookup(nds.dim_customer, "dds.dim_customer")), "dds.fact_sales",
        ["date_key"], together)
    counts["mart.detailed_sales"] = store.overwrite(
        facts.mart_from_nds(
            nds.fact_invoice, lookup(nds.nds_dim_branch, "nds.dim_branch"),
            lookup(nds.nds_dim_payment, "nds.dim_payment"), lookup(nds.nds_dim_product_line, "nds.dim_product_line"),
            lookup(nds.nds_dim_customer_type, "nds.dim_customer_type"), lookup(nds.nds_dim_gender, "nds.dim_gender"),
        ),
        "mart.detailed_sales",
        ["invoice_date"],
        together,
    )
    versions.publish(version)
    rows = [("source", feed.count())] + list(counts.items())
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def refresh_from_csv(spark: SparkSession, csv_path: str, root: str,
                     max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Rebuild the warehouse below ``root`` from a folder of header CSVs; returns the row counts of ``build_warehouse``.

    Every header is checked before anything is written.  The lines are parsed
    once into ``landing``, and the invalid ones are kept with their reason in
    ``quarantine``, both below the folder of this run.
    """
    lines = read_sales_csv(spark, csv_path)
    run = new_run_dir(spark, "csv-refresh", root)
    lines.write.parquet(f"{run}/landing")
    landed = read_feed(spark, f"{run}/landing")
    quarantine(landed).write.parquet(f"{run}/quarantine")
    return build_warehouse(spark, landed, root, max_broadcast_rows)


def current_warehouse(spark: SparkSession, root: str) -> StoredWarehouse:
    store = WarehouseVersions(spark, root).current()
    if store is None:
        raise FileNotFoundError(f"no published warehouse below {root}")
    return StoredWarehouse(store)


# ---------------------------------------------------------------------------
# Quality, forecast


def run_quality(spark: SparkSession, feed: DataFrame, log_path: str, mode: str = "overwrite") -> DataFrame:
    """Run and log the four checks; returns the report.  Failures never raise."""
    w = Warehouse(feed)
    report = quality.dq_report(w.feed, w.loaded)
    return write_quality_log(report, log_path, mode=mode)


def scheduled_forecast(spark: SparkSession, wh: StoredWarehouse, table_path: str, csv_path: str) -> DataFrame:
    """Fit the ridge model per branch, write the forecast table and its CSV export."""
    daily = agg.daily_branch_revenue(wh.fact_sales, wh.dim_branch, wh.dim_date)
    forecast = ridge_forecast(S.revenue_series(daily, BY))[2]
    forecast.write.mode("overwrite").parquet(table_path)
    stored = spark.read.parquet(table_path)
    export_csv(stored, csv_path, order_by=["branch_code", "date"])
    return stored


# ---------------------------------------------------------------------------
# Exports


def export_extracts(spark: SparkSession, wh: StoredWarehouse, out_dir: str, forecast_log_path: str | None) -> DataFrame:
    """Detail, daily, product, branch and (if present) stored-forecast CSV extracts."""
    counts = {
        "detail": export_csv(agg.detail_extract(wh.mart), f"{out_dir}/detail", order_by=["invoice_id"]),
        "daily": export_csv(agg.daily_revenue(wh.fact_sales, wh.dim_date), f"{out_dir}/daily",
                            order_by=["full_date"], single_file=True),
        "products": export_csv(agg.product_price_list(wh.dim_product), f"{out_dir}/products",
                               order_by=["position"], single_file=True),
        "branches": export_csv(agg.branch_list(wh.dim_branch), f"{out_dir}/branches", order_by=["branch_code"]),
    }
    if forecast_log_path and path_exists(spark, forecast_log_path):
        counts["forecast"] = export_forecast_log(spark, forecast_log_path, f"{out_dir}/forecast").count()
    return spark.createDataFrame(list(counts.items()), "extract string, row_count bigint")


def export_reports(spark: SparkSession, mart: DataFrame, out_dir: str) -> DataFrame:
    """Analyst reports from the mart, the chain as one series, as CSVs with a byte-order mark.

    Seven reports read the mart and the chain's daily series, so both are
    materialised once (reliable checkpoint) instead of being recomputed per report.
    """
    mart = cut_lineage(mart)
    chain = cut_lineage(MQ.chain_series(mart))
    lagged = S.lag_features(chain, MQ.CHAIN)
    chrono = S.chronological_split(lagged, MQ.CHAIN).select(*MQ.CHAIN, "date", "split").join(lagged, [*MQ.CHAIN, "date"])
    reports = {
        "detail": mart,
        "forecast": MQ.M.ramp_forecast(lagged, MQ.CHAIN).drop(*MQ.CHAIN),
        "importance": MQ._rank_importances(RF.forest_importances(chrono, MQ.CHAIN, min_leaf=5), MQ.CHAIN)
        .drop(*MQ.CHAIN),
        "segments": agg.customer_segments(mart),
        "churn": agg.churn_risk(mart),
        "kpi": MQ.kpi_frame(mart, chain),
        "comparison": MQ.model_comparison(chain, MQ.CHAIN).drop(*MQ.CHAIN),
    }
    counts = [(name, export_csv_bom(df, f"{out_dir}/{name}")) for name, df in reports.items()]
    return spark.createDataFrame(counts, "report string, row_count bigint")


# ---------------------------------------------------------------------------
# Incremental load

STORE_COLUMNS = (
    "invoice_id", "branch_code", "city", "customer_type", "gender", "product_line", "unit_price", "quantity",
    "tax_5pct", "total", "invoice_date", "invoice_time", "payment", "cogs", "gross_income", "rating", "loaded_at",
)


def new_invoices(feed: DataFrame, store: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """The first valid line of every invoice id absent from ``store``, in the store's layout."""
    # Repeats go first, so a hot id is one row per task before anything is joined.
    first = first_per_key(valid_lines(feed).drop("received_at"), ["invoice_id"], SOURCE_ORDER)
    fresh = first.join(store.select("invoice_id"), "invoice_id", "left_anti")
    return fresh.select(*[F.lit(run_ts).cast("timestamp_ntz").alias(c) if c == "loaded_at" else F.col(c)
                          for c in STORE_COLUMNS])


def append_new_invoices(spark: SparkSession, feed: DataFrame, store_path: str,
                        run_ts: _dt.datetime | None = None) -> int:
    """Append the feed's new invoices to the store at ``store_path``; returns rows added.

    Stored rows always win.  The ids to add are computed against the store as
    it is now, so a rerun, or a restart after a stop part way through, adds no
    invoice twice.
    """
    run_ts = run_ts or _dt.datetime.now().replace(microsecond=0)
    store = spark.read.parquet(store_path)
    added = new_invoices(conform_feed(feed), store.select(*STORE_COLUMNS), run_ts)
    # Materialise the rows to add before writing: the store is read to compute them.
    staged = f"{store_path.rstrip('/')}_staging/{run_ts.strftime('%Y%m%dT%H%M%S')}"
    added.write.mode("overwrite").parquet(staged)
    rows = spark.read.parquet(staged)
    rows.write.mode("append").parquet(store_path)
    return rows.count()


# ---------------------------------------------------------------------------
# Nightly sequence


def with_retry(step: Callable[[], object], retries: int = 1) -> tuple[object, int]:
    """Run ``step``; on an exception retry it up to ``retries`` more times."""
    attempt = 0
    while True:
        attempt += 1
        try:
            return step(), attempt
        except Exception:
            if attempt > retries:
                raise


def nightly_refresh(spark: SparkSession, feed_path: str, forecast_log_path: str | None, root: str,
                    retries: int = 1) -> DataFrame:
    """Rebuild the warehouse, run the checks, forecast and export, in order, each with retries.

    Returns one row per step: step, attempts, seconds and rows produced.
    """
    results = []

    def run(name: str, fn: Callable[[], DataFrame]):
        t0 = time.time()
        out, attempts = with_retry(fn, retries)
        results.append((name, "succeeded", attempts, round(time.time() - t0, 3), out.count()))
        return out

    feed = read_feed(spark, feed_path)
    run("build_warehouse", lambda: build_warehouse(spark, feed, f"{root}/warehouse"))
    run("run_quality_checks", lambda: run_quality(spark, feed, f"{root}/meta/dq_log"))
    wh = current_warehouse(spark, f"{root}/warehouse")
    run("scheduled_forecast", lambda: scheduled_forecast(spark, wh, f"{root}/ml/sales_forecast",
                                                         f"{root}/exports/forecast_csv"))
    run("export_extracts", lambda: export_extracts(spark, wh, f"{root}/exports/extracts", forecast_log_path))
    return spark.createDataFrame(results, "step string, status string, attempts int, seconds double, rows bigint")

