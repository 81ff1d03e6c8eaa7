"""Stream the feed into an invoice table, each invoice once, from its first valid line.

The source is a folder that receives drop files (Parquet files of feed
lines).  Every micro-batch keeps, per invoice id, its first valid line in
stream order (``received_at``, ``source_file``, ``line_no``) and appends it
only if the id is not in the invoice table yet; of the table, only the id
column is read.  Only lines whose id may have come before, in the batch or in
the table, are shuffled.  Progress lives in the checkpoint folder; because a
replayed batch is again checked against the table, a stop and restart neither
loses nor repeats an invoice.

A second stream keeps daily revenue per branch current from the invoice
table: a stateful aggregation whose state is checkpointed.  No watermark is
used, so a late invoice always updates its own sale day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import _parse_datatype_string

from tillroll.operators.dedupe import first_per_key, repeated_keys, split_by_repeats
from tillroll.sources.feed import FEED_COLUMNS, conform_feed, valid_lines
from tillroll.sources.storage import path_exists

STREAM_ORDER = ("received_at", "source_file", "line_no")
INVOICE_COLUMNS = (
    "invoice_id", "branch_code", "city", "customer_type", "gender", "product_line", "unit_price", "quantity",
    "tax_5pct", "total", "invoice_date", "invoice_time", "payment", "cogs", "gross_income", "rating", "source_file",
    "received_at",
)


def feed_schema():
    """The feed's struct type (parsed by the JVM, so only once a session exists)."""
    return _parse_datatype_string(", ".join(f"{c} {t}" for c, t in FEED_COLUMNS))


def read_drop_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The drop folder as a stream, oldest files first."""
    reader = spark.readStream.schema(feed_schema())
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform_feed(reader.parquet(source_dir))


def first_lines(batch: DataFrame) -> DataFrame:
    """Per invoice id of a batch, its first valid line in stream order."""
    valid = valid_lines(batch)
    first = first_per_key(valid, ["invoice_id"], STREAM_ORDER)
    return first.select(*INVOICE_COLUMNS)


def ids_in_both(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The invoice ids of a batch (``new``, one row each) that are stored too, each once."""
    # The batch's ids are hashed, so the stored ones needn't be sorted.
    ids = new.select("invoice_id").hint("shuffle_hash")
    return stored.select("invoice_id").join(ids, "invoice_id", "left_semi").distinct()


def append_batch(table_path: str):
    """``foreachBatch`` function appending the batch's new invoices to ``table_path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ids, stored = batch.select("invoice_id"), None
        if path_exists(spark, table_path):
            # The schema is given, because a first batch that died may have left no file.
            stored = spark.read.schema("invoice_id string").parquet(table_path)
            ids = ids.unionByName(stored)
        repeated = repeated_keys(ids).persist()
        try:
            once, again = split_by_repeats(batch, "invoice_id", repeated)
            again = first_lines(again)
            if stored is not None:
                again = again.join(split_by_repeats(stored, "invoice_id", repeated)[1], "invoice_id", "left_anti")
            new = valid_lines(once).select(*INVOICE_COLUMNS).unionByName(again)
            new.write.mode("append").parquet(table_path)
        finally:
            repeated.unpersist()

    return write


def start_invoice_ingest(spark: SparkSession, source_dir: str, table_path: str, checkpoint_dir: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops after the files present."""
    stream = read_drop_stream(spark, source_dir, files_per_batch)
    writer = stream.writeStream.foreachBatch(append_batch(table_path)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


REVENUE_SCHEMA = "branch_code string, invoice_date date, revenue decimal(28,2), invoices bigint"


def write_revenue_batch(table_path: str):
    """``foreachBatch`` function appending the updated (branch, day) rows with their batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(table_path)

    return write


def start_branch_revenue(spark: SparkSession, invoice_table: str, revenue_table: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Stateful daily revenue per branch from the invoice table, updates appended per batch."""
    invoices = spark.readStream.schema(spark.read.parquet(invoice_table).schema).parquet(invoice_table)
    agg = invoices.groupBy("branch_code", "invoice_date").agg(
        F.sum("total").cast("decimal(28,2)").alias("revenue"), F.count("*").alias("invoices")
    )
    writer = (agg.writeStream.outputMode("update").foreachBatch(write_revenue_batch(revenue_table))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_branch_revenue(spark: SparkSession, revenue_table: str) -> DataFrame:
    """The latest value of every (branch, day) among the appended updates."""
    updates = spark.read.parquet(revenue_table)
    latest = updates.groupBy("branch_code", "invoice_date").agg(
        F.max_by(F.struct("revenue", "invoices"), "batch_id").alias("_v")
    )
    return latest.select("branch_code", "invoice_date", "_v.revenue", "_v.invoices")
