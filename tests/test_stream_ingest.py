"""The invoice ingest stream against the same dedupe done in one batch.

The feed with nulls, repeated rows and repeated keys is split into drop files
by arrival time; the stream, reading one file per micro-batch, must store each
invoice once, from its first valid line.  A file delivered a second time must
add nothing.
"""

from __future__ import annotations

import glob
import os
import shutil

from tillroll.plans.warehouse import FEED_TABLE, table_path
from tillroll.sources.feed import read_feed
from tillroll.streaming.ingest import INVOICE_COLUMNS, first_lines, start_invoice_ingest


def _stage(spark, feed, drop_dir, files):
    feed.repartitionByRange(files, "received_at").write.mode("overwrite").parquet(drop_dir)
    parts = sorted(glob.glob(os.path.join(drop_dir, "part-*.parquet")))
    for i, path in enumerate(parts):
        os.utime(path, (1_600_000_000 + 60 * i,) * 2)
    return parts


def _rows(df):
    return sorted(tuple(r) for r in df.select(*INVOICE_COLUMNS).collect())


def test_stream_stores_first_valid_line_once(spark, tmp_path, odd_tables):
    feed = read_feed(spark, table_path(odd_tables, FEED_TABLE))
    drops = str(tmp_path / "drops")
    parts = _stage(spark, feed, drops, 4)
    table, ckpt = str(tmp_path / "invoices"), str(tmp_path / "ckpt")

    start_invoice_ingest(spark, drops, table, ckpt, files_per_batch=1).awaitTermination()
    expected = _rows(first_lines(feed))
    assert _rows(spark.read.parquet(table)) == expected

    # The first file arrives again under a new name, after the others.
    again = os.path.join(drops, "part-redelivered.parquet")
    shutil.copyfile(parts[0], again)
    os.utime(again, (1_600_000_000 + 60 * len(parts),) * 2)
    start_invoice_ingest(spark, drops, table, ckpt, files_per_batch=1).awaitTermination()
    assert _rows(spark.read.parquet(table)) == expected
