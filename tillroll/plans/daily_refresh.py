"""Add newly arrived sales lines to a warehouse by replacing only the sale days that they change.

Beside the warehouse tables, each version keeps ``lines.loaded`` (the line
that each invoice was loaded from) and ``lines.members`` (where each dimension
member was first seen).  They tell whether a new line comes before the one
that counts so far.  A first load is the same job on an empty warehouse.

A run writes the changed days and the dimensions into a new version and
publishes it last.  A stopped run leaves the warehouse as it was, and lines
added twice change nothing.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import dimensions as dims
from tillroll.operators.aggregates import money_sum
from tillroll.operators.dedupe import first_per_key
from tillroll.operators.keys import assign_surrogate_keys
from tillroll.operators.lookup import MAX_BROADCAST_ROWS, sized_broadcast
from tillroll.plans.jobs import EmptyFeedError
from tillroll.plans.warehouse import MEMBERS_PER_TASK, Warehouse
from tillroll.sources.feed import SOURCE_ORDER, conform_feed, valid_lines
from tillroll.sources.storage import cut_lineage
from tillroll.sources.tables import PARTITIONS, DailyStore, WarehouseVersions

MEMBER = ("dimension", "member")
#: What the facts and the mart take from an invoice's line.
FACT_VALUES = ("invoice_id", "invoice_time", "branch_code", "customer_type", "gender", "payment", "product_line", "quantity",
               "unit_price", "total", "tax_5pct", "cogs", "gross_income", "rating")
DESCRIBED = ("branch_code", "customer_type", "gender", "payment", "product_line")
DAY_SCHEMA = "invoice_date date, invoices_before bigint, invoices_after bigint, revenue_before decimal(28,2), revenue_after decimal(28,2)"


class ChangedDays(Warehouse):
    """The facts and the mart of some days, from their loaded lines and keyed dimensions."""

    def __init__(self, loaded: DataFrame, members: DataFrame, dim_customer: DataFrame | None, max_broadcast_rows: int):
        self.spark, self.max_broadcast_rows = loaded.sparkSession, max_broadcast_rows
        self.loaded, self.members = loaded, members
        pairs = dims.customer_pairs(self.nds_dim_customer_type, self.nds_dim_gender)
        self.dim_customer = keep_keys(pairs, dim_customer, "customer_key", ("customer_type_id", "gender_id"))


def keep_keys(rows: DataFrame, before: DataFrame | None, key: str, order: tuple[str, ...], group: tuple[str, ...] = (),
              same: tuple[str, ...] | None = None) -> DataFrame:
    """``rows`` with the keys they had ``before``, and new ones above these for the rest.

    ``same`` are the columns that tell a row apart (``order`` by default).
    """
    same = list(same or order)
    new = cut_lineage(rows if before is None else rows.join(before, same, "left_anti"))
    numbered = assign_surrogate_keys(new, key, order, group, num_partitions=max(1, -(-new.count() // MEMBERS_PER_TASK)))
    if before is None:
        return cut_lineage(numbered)
    # One number per group; there are five dimensions at most.
    highest = {tuple(r)[:-1]: r[-1] for r in before.groupBy(*group).agg(F.max(key)).collect()}
    above = F.lit(0).cast("long")
    for values, most in highest.items():
        above = F.when(reduce(lambda a, b: a & b, [F.col(c) == v for c, v in zip(group, values, strict=True)], F.lit(True)), most or 0).otherwise(above)
    old = rows.join(before.select(*same, key), same).select(key, *rows.columns)
    return cut_lineage(old.unionByName(numbered.withColumn(key, F.col(key) + above)))


def day_figures(loaded: DataFrame, members: DataFrame, side: str) -> DataFrame:
    """Per sale day: invoices, revenue, and a checksum of all values in the facts and the mart."""
    city = dims.nds_dim_branch(members).select("branch_code", F.col("city").alias("_city"))
    described = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in DESCRIBED])
    named = loaded.join(sized_broadcast(city), "branch_code", "left").withColumn("_city", F.when(described, F.col("_city")))
    # The hash skips missing values, so their places are hashed too.
    values = [F.col(c) for c in (*FACT_VALUES, "_city")]
    missing = F.concat(*[c.isNull().cast("string") for c in values])
    return named.groupBy("invoice_date").agg(
        F.count("*").alias(f"invoices_{side}"), money_sum("total").alias(f"revenue_{side}"),
        F.sum(F.xxhash64(*values, missing).cast("decimal(38,0)")).alias(f"_{side}"))


def add_lines(spark: SparkSession, lines: DataFrame, root: str, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add feed lines to the warehouse below ``root``; returns the sale days whose rows changed.

    Afterwards every table equals that of a full refresh over all lines added
    so far, up to generated keys: per invoice the first valid line in source
    order counts, whichever run brought it.  Returns ``invoice_date,
    invoices_before, invoices_after, revenue_before, revenue_after``.
    """
    valid = valid_lines(conform_feed(lines)).drop("received_at")
    versions = WarehouseVersions(spark, root)
    before = versions.current()
    if before is not None and not isinstance(before, DailyStore):
        raise ValueError(f"the warehouse below {root} was not built by adding lines; start in another folder")
    first = cut_lineage(first_per_key(valid, ["invoice_id"], SOURCE_ORDER))
    if first.isEmpty():
        if before is None:
            raise EmptyFeedError("no valid line to start a warehouse from")
        return spark.createDataFrame([], DAY_SCHEMA)
    seen = dims.dimension_members(valid)
    days: set[_dt.date] = set()
    kept_lines = old_members = None

    if before is None:
        changes = first
    else:
        # The batch is small beside what is stored: only its invoice ids travel, and the stored lines are read in four columns.
        old = before.read("lines.loaded", ["invoice_id", "invoice_date", *SOURCE_ORDER]).join(sized_broadcast(first.select("invoice_id")), "invoice_id", "left_semi")
        old = old.select("invoice_id", F.col("invoice_date").alias("_day"), F.struct(*SOURCE_ORDER).alias("_place"))
        earlier = F.col("_place").isNull() | (F.struct(*SOURCE_ORDER) < F.col("_place"))
        changes = cut_lineage(first.join(old, "invoice_id", "left").where(earlier))
        days |= {r[0] for r in changes.where("_day IS NOT NULL").select("_day").distinct().collect()}
        old_members = before.read("lines.members")
        seen = first_per_key(old_members.drop("member_key").unionByName(seen), MEMBER, ["first_file", "first_line"])
    days |= {r[0] for r in changes.select("invoice_date").distinct().collect()}
    members = keep_keys(seen, old_members, "member_key", ("first_file", "first_line"), ("dimension",), same=MEMBER)

    if before is not None:
        # The mart shows a branch's first city, so an earlier line with another one touches all days of the branch.
        cities = dims.nds_dim_branch(old_members).select("branch_code", F.col("city").alias("_old"))
        moved = dims.nds_dim_branch(members).join(cities, "branch_code").where(~F.col("city").eqNullSafe(F.col("_old")))
        named = before.read("lines.loaded", ["branch_code", "invoice_date"]).join(sized_broadcast(moved.select("branch_code")), "branch_code", "left_semi")
        days |= {r[0] for r in named.select("invoice_date").distinct().collect()}
        stored = before.read("lines.loaded", days=days)
        kept_lines = stored.join(sized_broadcast(changes.select("invoice_id")), "invoice_id", "left_anti")

    version, store = versions.new_version()
    written = changes.select(*first.columns)
    if days:
        store.overwrite(written if kept_lines is None else written.unionByName(kept_lines), "lines.loaded", ["invoice_date"])
        written = store.read("lines.loaded").select(*first.columns)
    store.overwrite(members, "lines.members")
    w = ChangedDays(written, members, before and before.read("dds.dim_customer"), max_broadcast_rows)
    # With all lookups broadcast, the days of the loaded lines stay together in the facts and the mart.
    together = max(members.count(), w.dim_customer.count()) <= max_broadcast_rows
    for name, table in w.tables().items():
        if name in PARTITIONS and days:
            store.overwrite(table, name, [PARTITIONS[name]], together)
        elif name not in PARTITIONS and name != "dds.dim_date":
            store.overwrite(table, name)

    left = {r[0] for r in written.select("invoice_date").distinct().collect()}
    held = {d: v for v, own in before.versions.items() for d in own if d not in days} if before else {}
    held |= dict.fromkeys(left, version)
    spans = spark.createDataFrame(sorted(held.items()), "invoice_date date, version string")
    store.overwrite(dims.dds_dim_date(spans), "dds.dim_date")
    store.overwrite(spans.coalesce(1), DailyStore.DAYS_TABLE)
    versions.publish(version)

    after = day_figures(written, members, "after")
    if before is None:
        was = spark.createDataFrame([], "invoice_date date, invoices_before bigint, revenue_before decimal(28,2), _before decimal(38,0)")
    else:
        was = day_figures(before.read("lines.loaded", days=days), old_members, "before")
    both = was.join(after, "invoice_date", "full").where(~F.col("_before").eqNullSafe(F.col("_after")))
    return both.select("invoice_date", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("invoices_before", "invoices_after")],
                       "revenue_before", "revenue_after")
