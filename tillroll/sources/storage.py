"""Where jobs write: shared folders taken from the Spark session.

On a cluster every executor must see the same folder, so nothing is written
to a machine-local temporary directory.  Job output defaults to a fresh folder
below the checkpoint directory the cluster names in ``spark.checkpoint.dir``,
or below ``spark.sql.warehouse.dir`` when no checkpoint directory is set.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint directory, or None when it is unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        return None


def shared_root(spark: SparkSession) -> str:
    """A folder that every executor of the session can read and write."""
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh, never reused folder for one run of ``job``."""
    stamp = _dt.datetime.now(_dt.UTC).strftime("%Y%m%dT%H%M%S")
    return f"{(root or shared_root(spark)).rstrip('/')}/tillroll-runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, naming one below the warehouse only if unset."""
    current = checkpoint_dir(spark)
    if current:
        return current
    path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tillroll-checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint directory and cut its lineage.

    A reliable checkpoint survives the loss of executors, unlike a local one.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Cache first: writing the checkpoint otherwise recomputes the plan.
    cached = df.cache()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def first_lines(spark: SparkSession, uris: list[str], most_bytes: int = 1 << 16) -> list[str]:
    """The first line of each file, without a byte-order mark; only its first bytes are read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def first_line(uri: str) -> str:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        stream = path.getFileSystem(conf).open(path)
        try:
            start = bytes(stream.readNBytes(most_bytes))
        finally:
            stream.close()
        return start.decode("utf-8-sig", errors="ignore").replace("\r", "\n").split("\n", 1)[0]

    with ThreadPoolExecutor(16) as pool:
        return list(pool.map(first_line, uris))
