"""Keep the first row per key in an explicit order.

``dropDuplicates`` keeps an arbitrary row, so it cannot express "the first
line in source order wins".  A ``row_number() = 1`` filter over the key does,
and Spark plans it with a partial ``WindowGroupLimit`` before the shuffle:
each map task already keeps only its first row per key, so a key repeated many
times (even one holding a large share of all rows) sends one row per task
through the shuffle, the same map-side reduction a partial aggregate gives.
The sort-based limit is whole-stage code generated, unlike an aggregate over
a struct of all columns.

Where few keys repeat, ``first_where_repeated`` leaves most rows where they
are.  One pass over the hashed keys finds those that occur more than once, and
only rows whose key may be one of them are sorted and shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows of 64 bits in the table of repeated keys: its size is bounded, however many keys repeat.
REPEAT_WORDS = 1 << 20
_BIT = "shiftleft(1L, CAST(shiftrightunsigned({}, 58) AS INT))"


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``key``: the row that is first by ``order`` (ascending).

    Rows that tie on ``order`` must be identical copies; which copy is kept
    is then irrelevant.  Columns and their order are preserved.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_first_rank", F.row_number().over(w)).where(F.col("_first_rank") == 1).drop("_first_rank")


def repeated_keys(keys: DataFrame) -> DataFrame:
    """The keys (one column) that occur more than once, as bits ``_bits`` of the words ``_word``.

    Other keys may share a bit with a repeated one; no repeated key is missing.
    """
    hashed = keys.select(F.xxhash64(keys.columns[0]).alias("_hash"))
    repeated = hashed.groupBy("_hash").agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    return repeated.groupBy(F.pmod("_hash", F.lit(REPEAT_WORDS)).alias("_word")).agg(F.bit_or(F.expr(_BIT.format("_hash"))).alias("_bits"))


def split_by_repeats(df: DataFrame, key: str, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(once, again)``: rows whose key is surely not in ``repeated_keys``, and all others."""
    hashed = df.withColumn("_hash", F.xxhash64(key)).withColumn("_word", F.pmod("_hash", F.lit(REPEAT_WORDS)))
    marked = hashed.join(F.broadcast(repeated), "_word", "left")
    again = F.coalesce(F.col("_bits").bitwiseAND(F.expr(_BIT.format("_hash"))) != 0, F.lit(False))
    return marked.where(~again).select(*df.columns), marked.where(again).select(*df.columns)


def first_where_repeated(df: DataFrame, key: str, order: Sequence[str | Column], keys: DataFrame | None = None) -> DataFrame:
    """The rows of ``first_per_key`` for a key that seldom repeats.

    ``keys`` may hold more keys than ``df`` does, if they are cheaper to read.
    """
    once, again = split_by_repeats(df, key, repeated_keys(df.select(key) if keys is None else keys))
    return once.unionByName(first_per_key(again, [key], order))
