"""Joins of a large fact to small lookup tables, broadcast only behind a size check.

A broadcast copies the lookup table to every executor, so it is only safe for
a table of known, bounded size.  ``sized_broadcast`` counts the rows of a
(materialised) lookup table and hints a broadcast only under the limit; above
it the join is left to the planner, which shuffles both sides and, with
adaptive execution, splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table broadcast to executors, in rows.  Dimension rows are a
# few dozen bytes, so this stays far below executor memory.
MAX_BROADCAST_ROWS = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    Pass ``rows`` when the count is already known, to save a job.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df
