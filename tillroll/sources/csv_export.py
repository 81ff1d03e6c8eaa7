"""CSV extracts for BI tools.

Each extract is a folder of CSV part files with a header line, UTF-8 encoded.
The byte-order-mark variant puts U+FEFF before the first header name, so every
part file starts with the bytes ``EF BB BF`` and spreadsheet tools detect
UTF-8 for Cyrillic or accented text; Spark's own writer has no such option.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

BOM = "\ufeff"
# Text keeps its outer blanks, and quotes inside it are doubled, as spreadsheet tools expect.
FORMAT = {"header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_csv(df: DataFrame, path: str, order_by: Sequence[str] | None = None, single_file: bool = False) -> int:
    """Write ``df`` as a header CSV folder; returns the data rows written.

    ``order_by`` sorts the rows (a total order across part files, part 0
    first).  ``single_file`` merges the parts into one file and is meant for
    small reports only, since it writes through a single task.
    """
    out = df.orderBy(*order_by) if order_by else df
    if single_file:
        out = out.coalesce(1)
    written = Observation()
    out.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**FORMAT).csv(path)
    return written.get["rows"]


def export_csv_bom(df: DataFrame, path: str, order_by: Sequence[str] | None = None, single_file: bool = False) -> int:
    """``export_csv`` with a UTF-8 byte-order mark at the start of every part file."""
    first, *rest = df.columns
    marked = df.withColumnRenamed(first, BOM + first)
    return export_csv(marked, path, order_by=[BOM + first if c == first else c for c in order_by] if order_by else None,
                      single_file=single_file)


def read_csv_extract(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read an extract back; a leading byte-order mark is removed from the first name."""
    df = spark.read.options(**FORMAT, multiLine=True).csv(path)
    first = df.columns[0]
    if first.startswith(BOM):
        df = df.withColumnRenamed(first, first[len(BOM):])
    if schema:
        from pyspark.sql.types import _parse_datatype_string

        st = _parse_datatype_string(schema)
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in st.fields])
    return df
