"""Dimension members of the warehouse, taken from the valid feed lines.

All five dimensions come from one scan: every valid line is
expanded into its five members (branch, payment, product line, customer type,
gender).  A hash aggregate keeps, per member and source file, the first line,
so that the expanded lines are never sorted.  One first-row-per-key step then
keeps, per member, the attributes of its first line in source order.  Members are
compared exactly: case and blank variants are separate members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import date_key
from tillroll.functions.labels import payment_type, price_category, segment_label
from tillroll.operators.dedupe import first_per_key
from tillroll.operators.keys import assign_surrogate_keys

_NO_LINE = -(1 << 63)  # Stands for a missing line number, which comes first.

# Dimensions built from the feed: name, member column, and whether the first
# line's city (branches) or unit price (product lines) is kept.
DIMENSIONS = (
    ("branch", "branch_code"),
    ("payment", "payment"),
    ("product_line", "product_line"),
    ("customer_type", "customer_type"),
    ("gender", "gender"),
)


def dimension_members(valid: DataFrame) -> DataFrame:
    """``(dimension, member, city, unit_price, first_file, first_line)`` per member."""
    null_text = F.lit(None).cast("string")
    null_price = F.lit(None).cast("decimal(18,2)")
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("dimension"),
                F.col(column).alias("member"),
                (F.col("city") if name == "branch" else null_text).alias("city"),
                (F.col("unit_price") if name == "product_line" else null_price).alias("unit_price"),
            )
            for name, column in DIMENSIONS
        ]
    )
    exploded = valid.select(F.inline(entries), "source_file", "line_no").where(F.col("member").isNotNull())
    in_file = exploded.withColumn("line_no", F.coalesce("line_no", F.lit(_NO_LINE))) \
        .groupBy("dimension", "member", "city", "source_file") \
        .agg(F.min_by("unit_price", "line_no").alias("unit_price"), F.min("line_no").alias("line_no")) \
        .withColumn("line_no", F.nullif("line_no", F.lit(_NO_LINE)))
    first = first_per_key(in_file, ["dimension", "member"], ["source_file", "line_no"])
    return first.select(
        "dimension", "member", "city", "unit_price",
        F.col("source_file").alias("first_file"), F.col("line_no").alias("first_line"),
    )


def keyed_members(members: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Members numbered 1, 2, ... per dimension in first-seen order (``member_key``)."""
    return assign_surrogate_keys(members, "member_key", ["first_file", "first_line"], group=["dimension"],
                                 num_partitions=num_partitions)


def _members_of(keyed: DataFrame, dimension: str) -> DataFrame:
    return keyed.where(F.col("dimension") == dimension)


def nds_dim_branch(keyed: DataFrame) -> DataFrame:
    """``branch_id, branch_code, city``: the city of the branch's first valid line."""
    return _members_of(keyed, "branch").select(
        F.col("member_key").alias("branch_id"), F.col("member").alias("branch_code"), "city"
    )


def nds_dim_payment(keyed: DataFrame) -> DataFrame:
    return _members_of(keyed, "payment").select(
        F.col("member_key").alias("payment_id"), F.col("member").alias("payment_method")
    )


def nds_dim_product_line(keyed: DataFrame) -> DataFrame:
    """``product_line_id, product_line_name, unit_price``: the price of the first sale."""
    return _members_of(keyed, "product_line").select(
        F.col("member_key").alias("product_line_id"), F.col("member").alias("product_line_name"), "unit_price"
    )


def nds_dim_customer_type(keyed: DataFrame) -> DataFrame:
    return _members_of(keyed, "customer_type").select(
        F.col("member_key").alias("customer_type_id"), F.col("member").alias("type_name")
    )


def nds_dim_gender(keyed: DataFrame) -> DataFrame:
    return _members_of(keyed, "gender").select(
        F.col("member_key").alias("gender_id"), F.col("member").alias("gender_name")
    )


# Star dimensions.  Their keys reuse the normalised ids, which are already
# distinct integers per member, so the star fact needs no re-keying joins.

def dds_dim_branch(nds_branch: DataFrame) -> DataFrame:
    return nds_branch.select(F.col("branch_id").alias("branch_key"), "branch_id", "branch_code", "city")


def dds_dim_product(nds_product: DataFrame) -> DataFrame:
    return nds_product.select(
        F.col("product_line_id").alias("product_key"),
        "product_line_id",
        "product_line_name",
        "unit_price",
        price_category("unit_price").alias("price_category"),
    )


def dds_dim_payment(nds_payment: DataFrame) -> DataFrame:
    return nds_payment.select(
        F.col("payment_id").alias("payment_key"),
        "payment_id",
        "payment_method",
        payment_type("payment_method").alias("payment_type"),
    )


def customer_pairs(types: DataFrame, genders: DataFrame) -> DataFrame:
    """Every customer type with every gender, sold together or not.

    This dimension is by definition the full product of the two (small)
    member lists, so it is built as their Cartesian product; its size is the
    product of the two dimension sizes, never of the fact.
    """
    return types.crossJoin(F.broadcast(genders)).select(
        "customer_type_id",
        F.col("type_name").alias("customer_type_name"),
        "gender_id",
        "gender_name",
        segment_label("type_name", "gender_name").alias("customer_segment"),
    )


def dds_dim_customer(types: DataFrame, genders: DataFrame) -> DataFrame:
    """``customer_pairs`` with generated keys."""
    return assign_surrogate_keys(customer_pairs(types, genders), "customer_key", ["customer_type_id", "gender_id"])


def dds_dim_date(invoice_dates: DataFrame, column: str = "invoice_date") -> DataFrame:
    """Every day from the first to the last date of ``invoice_dates``, gaps included."""
    span = invoice_dates.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).where(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    return days.select(date_key("full_date").alias("date_key"), "full_date")
