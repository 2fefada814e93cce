"""Session helpers: the clock, the shared work folder and recommended settings."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Settings the jobs are tuned for; pass them to ``SparkSession.builder.config``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.compression.codec": "snappy",
    # List partition folders with a bounded number of tasks: the default launches one
    # task per folder, which costs more than reading a daily-partitioned table. (The
    # table readers and writers also apply this for their own calls.)
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Keep several writer tasks when a small table is written into many partitions;
    # large inputs are unaffected, their partitions are far above this size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16KB",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime-settable recommended settings to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. Only a local session without that
    setting gets a fresh private folder, which is then also registered as its checkpoint
    directory; a cluster session without it is an error, because executors must share
    the folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="martworks-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the checkpoint root for the tables of one job run."""
    return f"{checkpoint_root(spark)}/martworks/{label}-{uuid.uuid4().hex[:12]}"


def instant(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Parse a run time such as ``2027-01-01`` or ``2027-01-01 06:30:00``."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def ts_lit(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal; wall-clock time with no zone attached."""
    return F.lit(instant(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: str | dt.datetime | dt.date) -> Column:
    """A ``date`` literal."""
    return F.lit(instant(value).date().isoformat()).cast("date")
