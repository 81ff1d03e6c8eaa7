"""Lazy wiring of every warehouse layer from one feed DataFrame.

``Warehouse`` holds the plan of the normalised layer (NDS), the star schema
(DDS) and the detail mart as DataFrames.  Nothing runs until a layer is used,
except the dimension members: they are small, so they are materialised once to
the reliable checkpoint directory (keys must be identical wherever a
dimension is used, and the row counts decide which lookups are broadcast).
The same class reads a stored warehouse back (``Warehouse.stored``), so
queries run equally on a fresh in-memory build or on written tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import dimensions as dims
from tillroll.operators import facts
from tillroll.operators.lookup import MAX_BROADCAST_ROWS, sized_broadcast
from tillroll.sources.feed import conform_feed, read_feed, valid_lines
from tillroll.sources.tables import TableStore

FEED_TABLE = "invoice_feed"
# Column order of the stored fact tables, which are written partitioned by day.
FACT_LAYOUTS = {
    "nds.fact_invoice": facts.NDS_FACT_COLUMNS,
    "dds.fact_sales": facts.DDS_FACT_COLUMNS,
    "mart.detailed_sales": facts.MART_COLUMNS,
}
STORE_TABLE = "invoice_store"
FORECAST_TABLE = "forecast_log"
MEMBERS_PER_TASK = 500_000


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named input table (a Parquet folder or file) in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


class Warehouse:
    """Every warehouse layer, computed from a raw feed."""

    def __init__(self, feed: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS):
        self.feed = conform_feed(feed)
        self.spark = feed.sparkSession
        self.max_broadcast_rows = max_broadcast_rows

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, **kw) -> Warehouse:
        return cls(read_feed(spark, table_path(tables_dir, FEED_TABLE)), **kw)

    # -- source -----------------------------------------------------------

    @cached_property
    def valid(self) -> DataFrame:
        return valid_lines(self.feed)

    # -- dimensions -------------------------------------------------------

    @cached_property
    def members(self) -> DataFrame:
        """Keyed dimension members, kept in memory: one row per distinct member.

        The first-seen aggregate is cached before numbering, so the range
        sampling and the counts of the numbering read it instead of the feed.
        A lost cached block is recomputed to the same keys, because the keys
        are ranks in a unique order.
        """
        first_seen = dims.dimension_members(self.valid).cache()
        # About half a million members per numbering task, never more tasks than shuffle partitions.
        n = first_seen.count()
        parts = max(1, min(int(self.spark.conf.get("spark.sql.shuffle.partitions")), -(-n // MEMBERS_PER_TASK)))
        return dims.keyed_members(first_seen, parts).cache()

    @cached_property
    def member_counts(self) -> dict[str, int]:
        rows = self.members.groupBy("dimension").count().collect()
        return {r["dimension"]: r["count"] for r in rows}

    def _lookup(self, df: DataFrame, dimension: str) -> DataFrame:
        return sized_broadcast(df, self.max_broadcast_rows, rows=self.member_counts.get(dimension, 0))

    @cached_property
    def nds_dim_branch(self) -> DataFrame:
        return dims.nds_dim_branch(self.members)

    @cached_property
    def nds_dim_payment(self) -> DataFrame:
        return dims.nds_dim_payment(self.members)

    @cached_property
    def nds_dim_product_line(self) -> DataFrame:
        return dims.nds_dim_product_line(self.members)

    @cached_property
    def nds_dim_customer_type(self) -> DataFrame:
        return dims.nds_dim_customer_type(self.members)

    @cached_property
    def nds_dim_gender(self) -> DataFrame:
        return dims.nds_dim_gender(self.members)

    @cached_property
    def dim_branch(self) -> DataFrame:
        return dims.dds_dim_branch(self.nds_dim_branch)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dims.dds_dim_product(self.nds_dim_product_line)

    @cached_property
    def dim_payment(self) -> DataFrame:
        return dims.dds_dim_payment(self.nds_dim_payment)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dims.dds_dim_customer(self.nds_dim_customer_type, self.nds_dim_gender).cache()

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dds_dim_date(self.fact_invoice)

    # -- facts ------------------------------------------------------------

    @cached_property
    def loaded(self) -> DataFrame:
        # received_at is not carried by any fact; dropping it narrows the shuffle.
        return facts.loaded_invoices(self.valid.drop("received_at"), self.feed.select("invoice_id"))

    @cached_property
    def resolved(self) -> DataFrame:
        return facts.resolve_members(
            self.loaded,
            self._lookup(self.nds_dim_branch, "branch"),
            self._lookup(self.nds_dim_payment, "payment"),
            self._lookup(self.nds_dim_product_line, "product_line"),
            self._lookup(self.nds_dim_customer_type, "customer_type"),
            self._lookup(self.nds_dim_gender, "gender"),
        )

    @cached_property
    def fact_invoice(self) -> DataFrame:
        return facts.nds_fact_invoice(self.resolved)

    @cached_property
    def fact_sales(self) -> DataFrame:
        pairs = self.member_counts.get("customer_type", 0) * self.member_counts.get("gender", 0)
        return facts.dds_fact_sales(self.fact_invoice, sized_broadcast(self.dim_customer, self.max_broadcast_rows, pairs))

    @cached_property
    def mart(self) -> DataFrame:
        return facts.mart_detailed_sales(self.resolved)

    # -- written tables ---------------------------------------------------

    def tables(self) -> dict[str, DataFrame]:
        """Every table of a full refresh, by its layer-qualified name, in write order."""
        return {
            "nds.dim_branch": self.nds_dim_branch,
            "nds.dim_payment": self.nds_dim_payment,
            "nds.dim_product_line": self.nds_dim_product_line,
            "nds.dim_customer_type": self.nds_dim_customer_type,
            "nds.dim_gender": self.nds_dim_gender,
            "nds.fact_invoice": self.fact_invoice,
            "dds.dim_branch": self.dim_branch,
            "dds.dim_product": self.dim_product,
            "dds.dim_customer": self.dim_customer,
            "dds.dim_payment": self.dim_payment,
            "dds.dim_date": self.dim_date,
            "dds.fact_sales": self.fact_sales,
            "mart.detailed_sales": self.mart,
        }


class StoredWarehouse:
    """The layers of a written warehouse, read back from a ``TableStore``."""

    def __init__(self, store: TableStore, max_broadcast_rows: int = MAX_BROADCAST_ROWS):
        self.store = store
        self.spark = store.spark
        self.max_broadcast_rows = max_broadcast_rows

    def __getattr__(self, name: str) -> DataFrame:
        mapping = {
            "nds_dim_branch": "nds.dim_branch", "nds_dim_payment": "nds.dim_payment",
            "nds_dim_product_line": "nds.dim_product_line", "nds_dim_customer_type": "nds.dim_customer_type",
            "nds_dim_gender": "nds.dim_gender", "fact_invoice": "nds.fact_invoice", "dim_branch": "dds.dim_branch",
            "dim_product": "dds.dim_product", "dim_customer": "dds.dim_customer", "dim_payment": "dds.dim_payment",
            "dim_date": "dds.dim_date", "fact_sales": "dds.fact_sales", "mart": "mart.detailed_sales",
        }
        if name not in mapping:
            raise AttributeError(name)
        df = self.store.read(mapping[name])
        # Partitioned tables come back with the partition column last; restore the layout.
        layout = FACT_LAYOUTS.get(mapping[name])
        return df.select(*layout) if layout else df


def revenue_total(df: DataFrame, column: str = "total_amount") -> F.Column:
    """Sum of the non-null amounts as ``decimal(28,2)``; NULL when none."""
    return F.sum(column).cast("decimal(28,2)")
