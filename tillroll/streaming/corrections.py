"""Daily revenue per branch from a stream of sales lines, kept right when invoices are corrected.

An invoice counts with its newest line.  A newer line takes back what the
invoice added before and adds its own amount, on its own branch and day.
Repeated and older lines change nothing, so the order of arrival doesn't
matter, and no line is ever too late.

The state lies beside the stream's checkpoint as a Parquet table: each
micro-batch stores its newest line per invoice, so it needs no memory for
invoices that don't come again.  The batch's changes, summed per branch and
day, go to a folder of their own.  A batch that is repeated after a stop
replaces both.  The current revenue is the sum over all batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.dedupe import first_per_key
from tillroll.operators.lookup import sized_broadcast
from tillroll.sources.feed import valid_lines
from tillroll.streaming.ingest import STREAM_ORDER, ids_in_both, read_drop_stream

SUMS = ("cents", "amounts", "invoices")


def newest_lines(lines: DataFrame) -> DataFrame:
    """Per invoice its newest line: the last by arrival, then file, then line number."""
    return first_per_key(lines, ["invoice_id"], [F.col(c).desc() for c in STREAM_ORDER])


def counted_lines(feed: DataFrame) -> DataFrame:
    """The newest valid line per invoice, with its amount in cents."""
    cents = (F.col("total") * 100).cast("long").alias("cents")
    return newest_lines(valid_lines(feed).select("invoice_id", *STREAM_ORDER, "branch_code", "invoice_date", cents))


def signed(lines: DataFrame, sign: int) -> DataFrame:
    """What the lines add to their branch and day, or take back from it."""
    return lines.select("branch_code", "invoice_date", (F.coalesce("cents", F.lit(0)) * sign).alias("cents"),
                        F.when(F.col("cents").isNull(), 0).otherwise(sign).alias("amounts"), F.lit(sign).alias("invoices"))


def write_changes(table: str, state: str):
    """``foreachBatch`` function storing the batch's lines in ``state`` and its changes per branch and day in ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        counted_lines(batch).write.mode("overwrite").parquet(f"{state}/batch={batch_id}")
        lines = batch.sparkSession.read.parquet(state)
        new, old = lines.where(F.col("batch") == batch_id), lines.where(F.col("batch") < batch_id)
        again = ids_in_both(old, new).persist()
        try:
            # Every new line adds its amount.  Only for invoices seen before, that is set right:
            # the line that counted and the new one are taken back, and the newer of both is added.
            known = sized_broadcast(again)
            old, both = old.join(known, "invoice_id", "left_semi"), lines.where(F.col("batch") <= batch_id).join(known, "invoice_id", "left_semi")
            parts = [signed(new, 1), signed(newest_lines(old), -1), signed(both.where(F.col("batch") == batch_id), -1), signed(newest_lines(both), 1)]
            changes = reduce(DataFrame.unionByName, parts).groupBy("branch_code", "invoice_date").agg(*[F.sum(c).alias(c) for c in SUMS])
            changes.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        finally:
            again.unpersist()

    return write


def start_corrected_revenue(spark: SparkSession, source_dir: str, table: str, checkpoint_dir: str,
                            files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops after the files present, and a later start goes on from there."""
    stream = read_drop_stream(spark, source_dir, files_per_batch)
    writer = stream.writeStream.foreachBatch(write_changes(table, f"{checkpoint_dir}/counted_lines")).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def corrected_revenue(spark: SparkSession, table: str) -> DataFrame:
    """``branch_code, invoice_date, revenue, invoices`` as of the last finished batch; days left without invoices are gone."""
    total = spark.read.parquet(table).groupBy("branch_code", "invoice_date").agg(*[F.sum(c).alias(c) for c in SUMS])
    revenue = F.when(F.col("amounts") > 0, (F.col("cents").cast("decimal(30,0)") / 100).cast("decimal(28,2)"))
    return total.where(F.col("invoices") > 0).select("branch_code", "invoice_date", revenue.alias("revenue"), "invoices")
