"""How late lines arrive, what was known when, and where stored invoices disagree with the feed.

The first and last are plain aggregates and joins: the arrival profile groups valid lines by
branch and delay (partial aggregation makes a busy branch cheap), and the
store comparison joins the stored invoices to the first valid feed line of
the same id, one shuffle on the invoice id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.operators.dedupe import first_per_key
from tillroll.sources.feed import SOURCE_ORDER

# Values compared between a stored invoice and the feed's first valid line for it.
COMPARED_COLUMNS = ("branch_code", "customer_type", "gender", "product_line", "payment", "unit_price", "quantity",
                    "total", "rating", "invoice_date", "invoice_time")


def late_arrival_profile(valid: DataFrame) -> DataFrame:
    """Per branch and whole days between sale date and arrival: lines and their share of the branch."""
    delay = F.datediff(F.to_date("received_at"), F.col("invoice_date")).alias("delay_days")
    counts = valid.groupBy("branch_code", delay).agg(F.count("*").alias("lines"))
    branch_total = F.sum("lines").over(Window.partitionBy("branch_code"))
    return counts.select("branch_code", F.col("delay_days").cast("int"), "lines",
                         (F.col("lines") / branch_total).alias("share"))


def store_feed_conflicts(store: DataFrame, valid: DataFrame) -> DataFrame:
    """Stored invoices whose first valid feed line differs, with the differing column names.

    Values compare null-safely, so a NULL on both sides is equal.
    """
    first = first_per_key(valid, ["invoice_id"], SOURCE_ORDER)
    s = store.select("invoice_id", *[F.col(c).alias(f"s_{c}") for c in COMPARED_COLUMNS])
    f = first.select("invoice_id", *[F.col(c).alias(f"f_{c}") for c in COMPARED_COLUMNS])
    pairs = s.join(f, "invoice_id")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"f_{c}")), F.lit(c)) for c in COMPARED_COLUMNS
    ]))
    out = pairs.select("invoice_id", F.col("s_branch_code").alias("branch_code"), differing.alias("_d"),
                       F.col("s_total").alias("stored_total"), F.col("f_total").alias("feed_total"))
    return out.where(F.size("_d") > 0).select(
        "invoice_id", "branch_code", F.array_join("_d", ",").alias("differing_columns"),
        F.size("_d").cast("int").alias("differences"), "stored_total", "feed_total",
    )


MEMBERS = ("branch_code", "customer_type", "gender", "product_line", "payment")


def revenue_as_known(valid: DataFrame) -> DataFrame:
    """Every value that a branch's revenue of a sale day has had, with the arrival day from which it was known.

    An invoice counts by its first line in source order among those that had
    arrived.  A line that arrives later but comes before it takes the old amount
    back.  Only invoices with all five dimension members count.
    """
    line = F.struct(*SOURCE_ORDER, "branch_code", F.col("invoice_date").alias("full_date"), "total",
                    F.forall(F.array(*MEMBERS), lambda m: m.isNotNull()).alias("counts"))
    # One line per invoice and arrival day, so that an id resent without end stays small.
    daily = valid.groupBy("invoice_id", F.to_date("received_at").alias("known_from")).agg(F.min_by(line, F.struct(*SOURCE_ORDER)).alias("line"))
    arrivals = Window.partitionBy("invoice_id").orderBy("known_from")
    earlier = F.min("line").over(arrivals.rowsBetween(Window.unboundedPreceding, -1))
    place = lambda c: F.struct(*(c[k] for k in SOURCE_ORDER))
    taken = daily.withColumn("old", earlier).where(F.col("old").isNull() | (place(F.col("line")) < place(F.col("old"))))
    moves = taken.select("known_from", F.explode(F.array(
        F.struct("line", F.lit(1).alias("sign")), F.struct(F.col("old").alias("line"), F.lit(-1).alias("sign")))).alias("m"))
    changes = (moves.where("m.line.counts").select("known_from", "m.line.branch_code", "m.line.full_date", "m.line.total", "m.sign")
               .groupBy("branch_code", "full_date", "known_from")
               .agg(F.sum("sign").alias("invoices"), F.sum(F.col("total") * F.col("sign")).alias("revenue"),
                    F.sum(F.when(F.col("total").isNotNull(), F.col("sign"))).alias("amounts")))
    known = Window.partitionBy("branch_code", "full_date").orderBy("known_from")
    so_far = changes.withColumns({c: F.sum(c).over(known) for c in ("invoices", "revenue", "amounts")})
    values = so_far.select("branch_code", "full_date", "known_from",
                           F.when(F.col("amounts") > 0, F.col("revenue")).cast("decimal(28,2)").alias("revenue"), "invoices")
    now = F.struct("revenue", "invoices")
    return values.withColumn("_before", F.lag(now).over(known)).where(~now.eqNullSafe(F.col("_before"))).drop("_before")
