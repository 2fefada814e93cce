"""A type-2 history whose closed versions are written once and never again.

Open versions lie in a table that each merge replaces. Closed versions lie in one folder
per merge and stay as written, so a merge reads and writes only open versions and those it
closes, however long the history is. The open table's version number says how many merges
count: what a merge that stopped halfway left behind is ignored and then overwritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from martworks.operators import history as H
from martworks.sources.writers import conform, read_back, table_version, write_table


def _closed(target: str, merge: int) -> str:
    return f"{target}/closed/merge={merge}"


def _put(versions: DataFrame, target: str, merge: int) -> None:
    """Write closed versions first; they count once the open ones are complete."""
    is_open = F.col("valid_to").isNull()
    versions.where(~is_open).write.mode("overwrite").parquet(_closed(target, merge))
    write_table(versions.where(is_open), f"{target}/open")


def store_history(history: DataFrame, target: str) -> None:
    """Store a whole history in the new folder ``target``."""
    _put(history, target, 0)


def read_history(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """All versions: the open ones and those that complete merges closed."""
    merges = table_version(spark, f"{target}/open")
    closed = spark.read.schema(StructType([*schema.fields, StructField("merge", IntegerType())])).parquet(f"{target}/closed")
    return read_back(spark, f"{target}/open", schema).unionByName(closed.where(F.col("merge") <= merges).select(*schema.fieldNames()))


def merge_into_history(
    spark: SparkSession, target: str, changes: DataFrame, key: str, date_column: str, schema: StructType,
    run_ts: str | dt.datetime, lookback_days: int | None = 30,
) -> DataFrame:
    """Merge a change log by the timestamp rule; returns the whole history.

    The batch is the log's newest row per key among changes dated within the lookback.
    Applying the same changes again closes and opens nothing.
    """
    batch = H.snapshot_batch(changes, key, date_column, run_ts, lookback_days=lookback_days)
    merged = H.scd2_timestamp(read_back(spark, f"{target}/open", schema), batch, key, run_ts)
    _put(conform(merged, schema), target, table_version(spark, f"{target}/open") + 1)
    return read_history(spark, target, schema)
