"""Invoice facts: the normalised fact, the star fact and the flat detail mart.

The loaded invoices are the first valid line per invoice id in source order;
only lines whose id may repeat are shuffled for it.  Their five member texts are then
looked up in the dimensions (broadcast when small), which gives the ids of
the normalised fact and, in the same pass, the branch city of the mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import date_key
from tillroll.operators.dedupe import first_where_repeated
from tillroll.sources.feed import SOURCE_ORDER

NDS_FACT_COLUMNS = (
    "invoice_id", "invoice_date", "invoice_time", "branch_id", "customer_type_id", "gender_id", "payment_id",
    "product_line_id", "quantity", "unit_price", "total_amount", "tax_amount", "cogs", "gross_income", "rating",
)
DDS_FACT_COLUMNS = (
    "invoice_id", "date_key", "branch_key", "product_key", "customer_key", "payment_key", "quantity", "unit_price",
    "total_amount", "tax_amount", "gross_income", "rating",
)
MART_COLUMNS = (
    "invoice_id", "invoice_date", "invoice_time", "city", "product_line_name", "customer_type", "gender",
    "payment_method", "quantity", "unit_price", "total_amount", "gross_income", "rating",
)
MEMBER_IDS = ("branch_id", "customer_type_id", "gender_id", "payment_id", "product_line_id")


def loaded_invoices(valid: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Per invoice id, its first valid line in source order (``source_file``, ``line_no``).

    ``ids`` are the ids of all lines, if they can be read without parsing the lines.
    """
    return first_where_repeated(valid, "invoice_id", SOURCE_ORDER, ids)


def resolve_members(loaded: DataFrame, branch: DataFrame, payment: DataFrame, product: DataFrame,
                    customer_type: DataFrame, gender: DataFrame) -> DataFrame:
    """Loaded invoices with the id of each member and the branch's dimension city.

    Each lookup is a left join on the exact text, so a NULL text gives a NULL
    id.  Pass the lookup tables already wrapped by ``sized_broadcast``.
    """
    return (
        loaded.join(branch.select("branch_code", "branch_id", F.col("city").alias("branch_city")), "branch_code", "left")
        .join(payment.select(F.col("payment_method").alias("payment"), "payment_id"), "payment", "left")
        .join(product.select(F.col("product_line_name").alias("product_line"), "product_line_id"), "product_line", "left")
        .join(customer_type.select(F.col("type_name").alias("customer_type"), "customer_type_id"), "customer_type", "left")
        .join(gender.select(F.col("gender_name").alias("gender"), "gender_id"), "gender", "left")
    )


def nds_fact_invoice(resolved: DataFrame) -> DataFrame:
    """One row per loaded invoice with its member ids; values copied, never recomputed."""
    return resolved.select(
        *[
            F.col({"total_amount": "total", "tax_amount": "tax_5pct"}.get(c, c)).alias(c)
            for c in NDS_FACT_COLUMNS
        ]
    )


def fully_described(df: DataFrame) -> DataFrame:
    """Rows whose five member ids are all present."""
    cond = None
    for c in MEMBER_IDS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def dds_fact_sales(fact_invoice: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Star fact: invoices with all five members, keyed to the star dimensions.

    Star keys of branches, products and payments equal the normalised ids;
    the customer key is looked up by its (type, gender) pair.
    """
    described = fully_described(fact_invoice)
    keyed = described.join(
        dim_customer.select("customer_type_id", "gender_id", "customer_key"), ["customer_type_id", "gender_id"], "inner"
    )
    return keyed.select(
        "invoice_id",
        date_key("invoice_date").alias("date_key"),
        F.col("branch_id").alias("branch_key"),
        F.col("product_line_id").alias("product_key"),
        "customer_key",
        F.col("payment_id").alias("payment_key"),
        "quantity", "unit_price", "total_amount", "tax_amount", "gross_income", "rating",
    )


def mart_detailed_sales(resolved: DataFrame) -> DataFrame:
    """Flat mart: fully described invoices with names in place of ids.

    The city is the branch dimension's (first typed) city; the other names are
    the invoice's own texts, and the unit price is the invoice's own price.
    """
    return fully_described(resolved).select(
        "invoice_id", "invoice_date", "invoice_time",
        F.col("branch_city").alias("city"),
        F.col("product_line").alias("product_line_name"),
        "customer_type", "gender",
        F.col("payment").alias("payment_method"),
        "quantity", "unit_price",
        F.col("total").alias("total_amount"),
        "gross_income", "rating",
    )


def mart_from_nds(fact_invoice: DataFrame, branch: DataFrame, payment: DataFrame, product: DataFrame,
                  customer_type: DataFrame, gender: DataFrame) -> DataFrame:
    """The detail mart built from stored normalised tables: five inner joins on the ids.

    Names come back from the dimensions; every id of a fully described
    invoice exists there, so the rows equal ``mart_detailed_sales``.  Pass the
    dimensions wrapped by ``sized_broadcast``.
    """
    joined = (
        fact_invoice.join(branch.select("branch_id", "city"), "branch_id")
        .join(product.select("product_line_id", "product_line_name"), "product_line_id")
        .join(customer_type.select("customer_type_id", F.col("type_name").alias("customer_type")), "customer_type_id")
        .join(gender.select("gender_id", F.col("gender_name").alias("gender")), "gender_id")
        .join(payment.select("payment_id", "payment_method"), "payment_id")
    )
    return joined.select(*MART_COLUMNS)
