"""Revenue rollups of the star schema and the detail mart.

Every rollup aggregates the fact first and joins the (small) dimension to the
aggregate afterwards, so the fact is never shuffled for a join; the partial
aggregation before each shuffle makes hot keys (a flagship branch, a single
busy day) cheap.  SQL sums skip NULLs and stay NULL for a group without any
amount; rollups that follow pandas semantics count a missing amount as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.labels import CHURN_TIERS, SEGMENT_CUTS, churn_tier, revenue_segment
from tillroll.operators.keys import assign_surrogate_keys

MONEY = "decimal(28,2)"


def money_sum(column: str) -> F.Column:
    """SQL sum: NULLs skipped, NULL when the group has no amount."""
    return F.sum(column).cast(MONEY)


def money_sum_zero(column: str) -> F.Column:
    """pandas-style sum: a missing amount counts as 0."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(MONEY)


def mean_double(column: str) -> F.Column:
    return F.avg(F.col(column).cast("double"))


def with_calendar_date(per_key: DataFrame, dim_date: DataFrame | None) -> DataFrame:
    """Turn ``date_key`` into ``full_date``: by the calendar, or from the key itself.

    The calendar spans every day from the first to the last sale, so joining
    it only maps keys to dates.  Without a stored calendar the date is read
    from the ``yyyymmdd`` key, which spares a second pass over the invoices.
    """
    if dim_date is not None:
        return per_key.join(dim_date, "date_key")
    parts = [F.floor(F.col("date_key") / 10000), F.floor(F.col("date_key") / 100) % 100, F.col("date_key") % 100]
    return per_key.withColumn("full_date", F.make_date(*(p.cast("int") for p in parts)))


def daily_revenue(fact_sales: DataFrame, dim_date: DataFrame | None = None) -> DataFrame:
    """``full_date, revenue`` for every day with at least one star fact row."""
    per_key = fact_sales.groupBy("date_key").agg(money_sum("total_amount").alias("revenue"))
    return with_calendar_date(per_key, dim_date).select("full_date", "revenue")


def daily_branch_revenue(fact_sales: DataFrame, dim_branch: DataFrame, dim_date: DataFrame | None = None) -> DataFrame:
    """``branch_code, full_date, revenue, invoices`` per branch and day with sales."""
    per_key = fact_sales.groupBy("branch_key", "date_key").agg(
        money_sum("total_amount").alias("revenue"), F.count("*").alias("invoices")
    )
    named = per_key.join(dim_branch.select("branch_key", "branch_code"), "branch_key")
    return with_calendar_date(named, dim_date).select("branch_code", "full_date", "revenue", "invoices")


def daily_revenue_from_mart(mart: DataFrame) -> DataFrame:
    """``invoice_date, revenue`` from the mart, a missing total counting as 0."""
    return mart.groupBy("invoice_date").agg(money_sum_zero("total_amount").alias("revenue"))


def customer_segments(mart: DataFrame, cuts=SEGMENT_CUTS) -> DataFrame:
    """Revenue and mean rating per customer type and gender, with a revenue segment."""
    grouped = mart.groupBy("customer_type", "gender").agg(
        money_sum_zero("total_amount").alias("revenue"), mean_double("rating").alias("rating")
    )
    return grouped.withColumn("segment", revenue_segment("revenue", cuts))


def churn_risk(mart: DataFrame, tiers=CHURN_TIERS) -> DataFrame:
    """Mean rating, order count and mean basket per customer type, with a churn tier."""
    grouped = mart.groupBy("customer_type").agg(
        mean_double("rating").alias("avg_rating"),
        F.count("*").alias("total_orders"),
        mean_double("total_amount").alias("avg_basket"),
    )
    return grouped.select("*", churn_tier("avg_rating", tiers).alias("tier")).select(
        "customer_type", "avg_rating", "total_orders", "avg_basket", "tier.*"
    )


def price_category_revenue(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Invoices, units and revenue per price category of the product dimension."""
    per_product = fact_sales.groupBy("product_key").agg(
        F.count("*").alias("invoices"), F.sum("quantity").alias("quantity"), F.sum("total_amount").alias("revenue")
    )
    joined = per_product.join(dim_product.select("product_key", "price_category"), "product_key")
    return joined.groupBy("price_category").agg(
        F.sum("invoices").cast("bigint").alias("invoices"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        money_sum("revenue").alias("revenue"),
    )


def payment_type_revenue(fact_sales: DataFrame, dim_payment: DataFrame) -> DataFrame:
    """Invoices and revenue per payment method, with its Digital/Cash type."""
    per_key = fact_sales.groupBy("payment_key").agg(
        F.count("*").alias("invoices"), money_sum("total_amount").alias("revenue")
    )
    return per_key.join(dim_payment, "payment_key").select("payment_type", "payment_method", "invoices", "revenue")


def revenue_by_city_month(mart: DataFrame) -> DataFrame:
    """Invoices, revenue and mean rating per city and calendar month."""
    return mart.groupBy("city", F.trunc("invoice_date", "month").alias("month")).agg(
        F.count("*").alias("invoices"), money_sum("total_amount").alias("revenue"), mean_double("rating").alias("avg_rating")
    )


def hourly_sales_profile(mart: DataFrame) -> DataFrame:
    """Invoices, revenue and mean basket per hour of the sale time."""
    hour = F.substring("invoice_time", 1, 2).cast("int").alias("hour")
    return mart.groupBy(hour).agg(
        F.count("*").alias("invoices"), money_sum("total_amount").alias("revenue"),
        mean_double("total_amount").alias("avg_basket"),
    )


def product_line_mix_by_city(mart: DataFrame) -> DataFrame:
    """Each product line's revenue and its share of the city's revenue.

    The city totals are a second, tiny aggregate of the first one, joined back
    on the city; no window has to hold a whole city in one task.
    """
    lines = mart.groupBy("city", "product_line_name").agg(money_sum_zero("total_amount").alias("revenue"))
    cities = lines.groupBy(F.col("city").alias("_city")).agg(F.sum("revenue").alias("_city_revenue"))
    # A branch whose first line had no city gives a NULL city: join null-safely.
    return lines.join(cities, lines["city"].eqNullSafe(cities["_city"])).select(
        "city",
        "product_line_name",
        "revenue",
        F.when(F.col("_city_revenue") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("revenue").cast("double") / F.col("_city_revenue").cast("double"))
        .alias("share"),
    )


def product_price_list(dim_product: DataFrame) -> DataFrame:
    """Product lines by descending dimension price (NULL first), with a 1-based position."""
    ranked = assign_surrogate_keys(
        dim_product.select("product_line_name", "unit_price", "price_category"),
        "position",
        [F.col("unit_price").desc_nulls_first(), F.col("product_line_name").asc()],
    )
    return ranked.select(F.col("position").cast("int"), "product_line_name", "unit_price", "price_category")


def branch_list(dim_branch: DataFrame) -> DataFrame:
    return dim_branch.select("branch_code", "city")


def detail_extract(mart: DataFrame, limit: int = 10000) -> DataFrame:
    """The ``limit`` mart rows with the smallest invoice ids (a top-k, not a sample)."""
    return mart.orderBy("invoice_id").limit(limit)


def layer_reconciliation(valid: DataFrame, resolved: DataFrame) -> DataFrame:
    """Row counts and revenue of the source, normalised, star and mart layers.

    The three fact layers come from one aggregate over the resolved invoices:
    the star fact and the mart hold exactly the fully described invoices.
    """
    described = None
    for c in ("branch_id", "customer_type_id", "gender_id", "payment_id", "product_line_id"):
        described = F.col(c).isNotNull() if described is None else described & F.col(c).isNotNull()
    layers = resolved.agg(
        F.count("*").alias("nds_rows"),
        F.sum("total").alias("nds_revenue"),
        F.count_if(described).alias("dds_rows"),
        F.sum(F.when(described, F.col("total"))).alias("dds_revenue"),
    )
    source = valid.agg(F.count("*").alias("rows"), F.sum("total").alias("revenue"))
    stacked = layers.select(
        F.inline(
            F.array(
                F.struct(F.lit("nds").alias("layer"), F.col("nds_rows").alias("row_count"), F.col("nds_revenue").alias("revenue")),
                F.struct(F.lit("dds").alias("layer"), F.col("dds_rows").alias("row_count"), F.col("dds_revenue").alias("revenue")),
                F.struct(F.lit("mart").alias("layer"), F.col("dds_rows").alias("row_count"), F.col("dds_revenue").alias("revenue")),
            )
        )
    )
    src = source.select(F.lit("source").alias("layer"), F.col("rows").alias("row_count"), F.col("revenue"))
    return src.unionByName(stacked).select("layer", F.col("row_count").cast("bigint"), F.col("revenue").cast(MONEY))
