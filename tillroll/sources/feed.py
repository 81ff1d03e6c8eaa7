"""The raw sales feed: one line of a branch's daily drop file per row.

Columns are selected and cast by name, never by position, so extra or
reordered columns in a drop do not shift values.  Validation parses the sale
date and time strictly and sends every line that fails to a quarantine that
keeps the whole line and the first reason it failed.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.parsing import invalid_reason, parse_sale_date, parse_sale_time
from tillroll.sources.csv_export import FORMAT
from tillroll.sources.storage import first_lines

# Columns of a feed line and their types, in the order the feed declares them.
FEED_COLUMNS = (
    ("invoice_id", "string"),
    ("branch_code", "string"),
    ("city", "string"),
    ("customer_type", "string"),
    ("gender", "string"),
    ("product_line", "string"),
    ("unit_price", "decimal(18,2)"),
    ("quantity", "int"),
    ("tax_5pct", "decimal(18,2)"),
    ("total", "decimal(18,2)"),
    ("date_text", "string"),
    ("time_text", "string"),
    ("payment", "string"),
    ("cogs", "decimal(18,2)"),
    ("gross_income", "decimal(18,2)"),
    ("rating", "decimal(3,1)"),
    ("source_file", "string"),
    ("line_no", "bigint"),
    ("received_at", "timestamp_ntz"),
)

# Header names of the classic retail sales CSV and the feed column each maps to.
CSV_HEADER_NAMES = (
    ("Invoice ID", "invoice_id"),
    ("Branch", "branch_code"),
    ("City", "city"),
    ("Customer type", "customer_type"),
    ("Gender", "gender"),
    ("Product line", "product_line"),
    ("Unit price", "unit_price"),
    ("Quantity", "quantity"),
    ("Tax 5%", "tax_5pct"),
    ("Total", "total"),
    ("Date", "date_text"),
    ("Time", "time_text"),
    ("Payment", "payment"),
    ("cogs", "cogs"),
    ("gross income", "gross_income"),
    ("Rating", "rating"),
)

# Source order of lines: the file name sorts by arrival date, then the line number.
SOURCE_ORDER = ("source_file", "line_no")

# Columns of a valid, typed line: the feed columns with the date and time texts
# replaced by the parsed values, in the position of the texts.
VALID_COLUMNS = tuple(
    name
    for c, _ in FEED_COLUMNS
    for name in ({"date_text": ("invoice_date",), "time_text": ("invoice_time",)}.get(c, (c,)))
)


class FeedSchemaError(ValueError):
    """The feed lacks a required column."""


def conform_feed(df: DataFrame) -> DataFrame:
    """Select the feed columns by name and cast them to the declared types."""
    missing = [c for c, _ in FEED_COLUMNS if c not in df.columns]
    if missing:
        raise FeedSchemaError(f"feed is missing columns: {', '.join(missing)}")
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in FEED_COLUMNS])


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet feed and conform it to the feed schema."""
    return conform_feed(spark.read.parquet(path))


def csv_layouts(spark: SparkSession, path: str) -> dict[tuple[tuple[str, ...], bool], list[str]]:
    """The CSV files below ``path`` by their header and whether a cell holds a line break.

    A line with an odd number of quotes begins or ends such a cell.  Only the
    list of files and their headers reach the driver.  Raises
    ``FeedSchemaError`` if a file lacks a column.
    """
    lines = spark.read.text(path)
    files = lines.inputFiles()
    odd = F.length(F.regexp_replace("value", '[^"]+', "")) % 2 == 1
    # The same file may be written file:/a and file:///a, so only its path counts.
    broken = {urlsplit(r[0]).path for r in lines.where(F.contains("value", F.lit('"')) & odd).select("_metadata.file_path").distinct().collect()}
    layouts: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for file, line in zip(files, first_lines(spark, files), strict=True):
        header = tuple(next(csv.reader([line]), []))
        missing = [h for h, _ in CSV_HEADER_NAMES if h not in header]
        if missing:
            raise FeedSchemaError(f"{file} is missing columns: {', '.join(missing)}")
        layouts.setdefault((header, urlsplit(file).path in broken), []).append(unquote(file))
    return layouts


def read_sales_csv(spark: SparkSession, path: str, source_file: str | None = None) -> DataFrame:
    """Read header CSVs of sales lines, binding columns by each file's own header names.

    Files with the same header are read together.  Cells may hold doubled
    quotes, outer blanks and line breaks, all kept; an empty cell is NULL.
    Only where the file's own lines end with CR LF, a CR LF in a cell becomes LF.
    ``source_file`` is the file path (or the given name), ``received_at`` the
    file's modification time, and ``line_no`` the record's position among the
    file's data records, from 1.

    A file with line breaks in its cells is read by one task.  Any other is
    split, and a very large one is numbered by many tasks: each split counts
    its rows, and the counts of earlier splits give its offset.
    """
    parts = [_read_layout(spark, files, header, broken, source_file) for (header, broken), files in csv_layouts(spark, path).items()]
    if not parts:
        raise FeedSchemaError(f"no CSV file below {path}")
    return conform_feed(reduce(DataFrame.unionByName, parts))


def _read_layout(spark: SparkSession, files: list[str], header: tuple[str, ...], broken: bool, source_file: str | None) -> DataFrame:
    """The lines of files that share one header."""
    # Cells are bound by position within one layout, so odd or repeated names of other columns do no harm.
    cells = ", ".join(f"_{i} string" for i in range(len(header)))
    raw = spark.read.schema(cells).options(**FORMAT, multiLine=broken).csv(files)
    pid = F.spark_partition_id()
    meta = raw.select(
        *[F.nullif(F.col(f"_{header.index(h)}"), F.lit("")).alias(c) for h, c in CSV_HEADER_NAMES],
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        pid.alias("_pid"),
        # monotonically_increasing_id is (partition << 33) + position within the partition.
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("_pos"),
    )
    splits = meta.groupBy("_path", "_block", "_pid").agg(F.count("*").alias("_n"), F.min("_pos").alias("_start"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file split: small by construction, so it is broadcast.
    offsets = splits.select("_path", "_block", "_pid", "_start",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return meta.join(F.broadcast(offsets), ["_path", "_block", "_pid"]).select(
        "*",
        (F.lit(source_file) if source_file else F.col("_path")).alias("source_file"),
        (F.col("_offset") + F.col("_pos") - F.col("_start") + 1).cast("bigint").alias("line_no"),
    )


def with_parsed(feed: DataFrame) -> DataFrame:
    """Add the parsed ``invoice_date``, ``invoice_time`` and the invalidity ``reason``."""
    parsed = feed.withColumns(
        {"invoice_date": parse_sale_date("date_text"), "invoice_time": parse_sale_time("time_text")}
    )
    return parsed.withColumn("reason", invalid_reason("invoice_id", "invoice_date", "invoice_time"))


def valid_lines(feed: DataFrame) -> DataFrame:
    """Typed valid lines, repeats included, in the ``VALID_COLUMNS`` layout."""
    return with_parsed(feed).where(F.col("reason").isNull()).select(*VALID_COLUMNS)


def quarantine(feed: DataFrame) -> DataFrame:
    """Invalid lines, whole and unchanged, with the first reason each failed."""
    return with_parsed(feed).where(F.col("reason").isNotNull()).select(*[c for c, _ in FEED_COLUMNS], "reason")


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)`` lines; together they hold every input line once."""
    return valid_lines(feed), quarantine(feed)
