"""Generated integer keys for dimension members, without a single-task window.

``row_number()`` over a window with no partition would number every member in
one task.  Instead the members are range-partitioned and sorted by the
numbering order, numbered inside each partition, and shifted by the row counts
of the partitions before them.  The counts table has one row per partition and
group, so it is small by construction and safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.sources.storage import cut_lineage


def assign_surrogate_keys(df: DataFrame, key: str, order: Sequence[str], group: Sequence[str] = (),
                          num_partitions: int | None = None) -> DataFrame:
    """Add ``key``: 1, 2, 3 ... in ``order``, restarting at 1 for every ``group``.

    ``order`` must be unique within a group so the numbering is deterministic.
    """
    group, order = list(group), list(order)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = group + order
    local = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(
            "*",
            F.spark_partition_id().alias("_pid"),
            # monotonically_increasing_id is (partition << 33) + position in partition.
            (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("_pos"),
        )
    )
    if n > 1:
        # The range borders are sampled anew whenever the plan runs, so the
        # positions and their counts must come from one stored run of it.
        local = cut_lineage(local)
    spans = local.groupBy("_pid", *group).agg(F.count("*").alias("_n"), F.min("_pos").alias("_start"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select("_pid", *group, "_start", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    keyed = local.join(F.broadcast(offsets), ["_pid", *group])
    return keyed.select(
        (F.col("_offset") + F.col("_pos") - F.col("_start") + 1).cast("bigint").alias(key),
        *df.columns,
    )
