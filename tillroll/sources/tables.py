"""Warehouse tables stored as Parquet folders, one folder per layer.

A table name such as ``nds.dim_branch`` lives at ``<root>/nds/dim_branch``.
Writes are whole-table: a full refresh overwrites, an insert appends only rows
whose key is absent.  ``WarehouseVersions`` builds each refresh under a new
folder and switches a small pointer table only after every table is written,
so readers never see half a refresh and no path is overwritten while read.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.dedupe import first_per_key
from tillroll.sources.storage import path_exists


# Tables laid out in one folder per sale day, and the column that names it.
PARTITIONS = {"nds.fact_invoice": "invoice_date", "dds.fact_sales": "date_key", "mart.detailed_sales": "invoice_date",
              "lines.loaded": "invoice_date"}


class TableStore:
    """Parquet tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Scan a table, whole or by column (the columns prune the Parquet scan)."""
        df = self.spark.read.parquet(self.path(name))
        return df.select(*columns) if columns else df

    def overwrite(self, df: DataFrame, name: str, partition_by: Sequence[str] = (), together: bool = False) -> int:
        """Full refresh: replace the table's rows; returns the rows written.

        With ``partition_by`` the table is laid out in one folder per value, so
        filters on that column prune whole folders.  The rows are rebalanced
        on the partition columns first: few files per folder, and adaptive
        execution splits a value holding an outsized share of the rows.  Pass
        ``together`` for rows read from a table with the same layout and not
        shuffled since: they are written as they lie.
        """
        if partition_by and not together:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name).count()

    def create_as(self, df: DataFrame, name: str) -> int:
        """Drop and recreate the table from a query; its schema may change."""
        return self.overwrite(df, name)

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self.path(name))

    def insert_if_absent(self, rows: DataFrame, name: str, key: Sequence[str], order: Sequence[str]) -> DataFrame:
        """Append the first row (by ``order``) of every key not yet stored.

        Stored rows always win, as with ``INSERT ... ON CONFLICT DO NOTHING``.
        Returns the rows that were appended.
        """
        new = first_per_key(rows, list(key), list(order)).select(*rows.columns)
        if self.exists(name):
            new = new.join(self.read(name, list(key)), list(key), "left_anti")
        self.append(new, name)
        return new


def insert_if_absent(target: DataFrame, rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows to append so that every key of ``rows`` absent from ``target`` is added once.

    Per key the first row in ``order`` wins; keys already in ``target`` are
    left alone.  Pure DataFrame form of ``TableStore.insert_if_absent``.
    """
    first = first_per_key(rows, list(key), list(order)).select(*rows.columns)
    return first.join(target.select(*key), list(key), "left_anti")


class DailyStore(TableStore):
    """A warehouse version that wrote only the sale days it changed.

    ``DAYS_TABLE`` names the version that holds each day.  Tables in
    ``partitions`` are read as the union of those versions, each filtered to
    its own days, so unchanged days are neither copied nor read twice.
    """

    DAYS_TABLE = "lines.days"

    def __init__(self, spark: SparkSession, root: str, partitions: Mapping[str, str]):
        super().__init__(spark, root)
        self.partitions = partitions
        held: dict[str, list[_dt.date]] = {}
        for day, version in super().read(self.DAYS_TABLE).collect():
            held.setdefault(version, []).append(day)
        self.versions = held

    def read(self, name: str, columns: Sequence[str] | None = None, days: Collection[_dt.date] | None = None) -> DataFrame:
        if name not in self.partitions:
            return super().read(name, columns)
        column = self.partitions[name]
        parts = []
        for version, held in sorted(self.versions.items()):
            own = [d for d in held if days is None or d in days]
            if own or not parts:  # a version without wanted days still gives the columns
                values = own if column == "invoice_date" else [d.year * 10000 + d.month * 100 + d.day for d in own]
                table = TableStore(self.spark, f"{self.root.rsplit('/', 1)[0]}/{version}").read(name)
                parts.append(table.where(F.col(column).isin(values)) if own else table.limit(0))
        found = reduce(DataFrame.unionByName, parts)
        return found.select(*columns) if columns else found


class WarehouseVersions:
    """Versioned refreshes of a set of tables below ``root``.

    Each refresh writes into ``<root>/versions/<id>`` and then points
    ``<root>/_current`` at it; readers resolve the pointer first.
    """

    def __init__(self, spark: SparkSession, root: str, partitions: Mapping[str, str] = PARTITIONS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partitions = partitions

    def new_version(self) -> tuple[str, TableStore]:
        stamp = _dt.datetime.now(_dt.UTC).strftime("%Y%m%dT%H%M%S")
        version = f"{stamp}-{uuid.uuid4().hex[:8]}"
        return version, TableStore(self.spark, f"{self.root}/versions/{version}")

    def publish(self, version: str) -> None:
        pointer = self.spark.createDataFrame([(version,)], "version string")
        pointer.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/_current")

    def current(self) -> TableStore | None:
        if not path_exists(self.spark, f"{self.root}/_current"):
            return None
        version = self.spark.read.parquet(f"{self.root}/_current").agg(F.max("version")).first()[0]
        store = TableStore(self.spark, f"{self.root}/versions/{version}")
        return DailyStore(self.spark, store.root, self.partitions) if store.exists(DailyStore.DAYS_TABLE) else store
