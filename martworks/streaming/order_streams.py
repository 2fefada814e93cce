"""Structured Streaming versions of the loads.

Arriving files are read with the declared schema, so no date has to be set by hand:
the checkpoint records which files were processed, and a restarted query resumes after
them. Each function starts a query and returns it; ``trigger_once=True`` processes what
has arrived and stops (``availableNow``), the unattended way to run a nightly load.

* ``start_order_load``      - append each arrival to a date-partitioned table; the file
  sink's commit log makes every row land exactly once across restarts.
* ``start_order_upsert``    - keep the newest arrived row per order; each micro-batch is
  merged into the table by ``foreachBatch``, rewriting only the id ranges it touches.
* ``start_daily_revenue``   - running per-date counts and revenue with no watermark, so
  late rows still count; the aggregate state lives in the checkpoint.
* ``start_customer_history`` - apply each arriving batch of customer changes to a type-2
  history with the timestamp rule.

Every micro-batch handler is idempotent, because ``foreachBatch`` may deliver a batch
again after a failure.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from martworks.operators import history as H
from martworks.operators.latest import latest_per_key
from martworks.sources.schemas import CUSTOMER_ROWS, CUSTOMER_VERSIONS, ORDER_ROWS
from martworks.sources.writers import expire_versions, read_back, read_table, replace_partitions, staged_replace, write_table

UPSERT_BLOCK = 100_000
#: Versions of a table that each micro-batch replaces; readers of the last ones can finish.
KEPT_VERSIONS = 3


def file_stream(spark: SparkSession, landing: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving under ``landing`` (a path or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def start(writer, trigger_once: bool) -> StreamingQuery:
    """Start a query that stops when it has processed what is there, or one that keeps running."""
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_order_load(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    partition_by: Sequence[str] = ("order_date",),
    trigger_once: bool = True,
) -> StreamingQuery:
    """Append arriving order rows to a table partitioned by order date."""
    stream = file_stream(spark, landing, ORDER_ROWS)
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(*partition_by)
        .outputMode("append")
    )
    return start(writer.option("path", target), trigger_once)


def read_order_load(spark: SparkSession, target: str) -> DataFrame:
    """The streamed order table; only files the sink committed are read."""
    return spark.read.schema(ORDER_ROWS).parquet(target).select(*ORDER_ROWS.fieldNames())


def upsert_newest(spark: SparkSession, batch: DataFrame, target: str, staging_root: str, block: int = UPSERT_BLOCK) -> None:
    """Merge one batch into the newest-row-per-order table at ``target``.

    A batch row replaces the stored row of its order unless it arrived earlier; ties
    on ``loaded_at`` keep the batch row. The table is partitioned by blocks of
    consecutive order ids, and only the blocks the batch touches are rewritten
    (staged first, then swapped in by dynamic partition overwrite). Applying the same
    batch twice leaves the table unchanged.
    """
    schema = StructType(ORDER_ROWS.fields)
    newest = latest_per_key(batch.select(*schema.fieldNames()), "order_id", ["loaded_at"])
    incoming = newest.withColumn("order_block", F.floor(F.col("order_id") / block)).withColumn("_prio", F.lit(1))
    try:
        stored = read_table(spark, target)
        has_table = True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        has_table = False
    if has_table:
        # One number per block of ids; as a filter on the partitions it keeps the others unread.
        blocks = [r[0] for r in incoming.select("order_block").distinct().collect()]
        current = stored.where(F.col("order_block").isin(blocks)).withColumn("_prio", F.lit(0))
        merged_in = incoming.unionByName(current.select(*incoming.columns))
    else:
        merged_in = incoming
    winner = F.max(F.struct("loaded_at", "_prio", *[c for c in schema.fieldNames() if c not in ("order_id", "loaded_at")]))
    merged = merged_in.groupBy("order_block", "order_id").agg(winner.alias("_w")).select(
        "order_block", "order_id", *[F.col(f"_w.{c}").alias(c) for c in schema.fieldNames() if c != "order_id"]
    )
    staging = f"{staging_root.rstrip('/')}/upsert-staging"
    write_table(merged, staging, ["order_block"])
    staged = read_table(spark, staging)
    if has_table:
        replace_partitions(staged, target, ["order_block"])
    else:
        write_table(staged, target, ["order_block"])


def start_order_upsert(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    staging_root: str,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Keep the newest arrived row per order up to date as order files arrive."""
    stream = file_stream(spark, landing, ORDER_ROWS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_newest(batch.sparkSession, batch, target, f"{staging_root}/batch-{batch_id}")

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return start(writer, trigger_once)


def read_order_upsert(spark: SparkSession, target: str) -> DataFrame:
    return read_table(spark, target).select(*ORDER_ROWS.fieldNames())


def start_daily_revenue(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Running order count and revenue per order date, late rows included.

    No watermark: every date's state is kept so a row arriving years late still
    updates its date. Each trigger replaces the result table with the complete
    aggregate (complete output mode), so a redelivered batch rewrites the same rows.
    """
    stream = file_stream(spark, landing, ORDER_ROWS)
    totals = stream.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_rows"), F.sum("amount").cast("decimal(20,2)").alias("revenue")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, target)
        expire_versions(batch.sparkSession, target, KEPT_VERSIONS)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return start(writer, trigger_once)


def read_daily_revenue(spark: SparkSession, target: str) -> DataFrame:
    return read_table(spark, target).select("order_date", "order_rows", "revenue")


def start_customer_history(
    spark: SparkSession,
    landing: str,
    history_path: str,
    checkpoint: str,
    run_ts: str | dt.datetime,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Apply each arriving batch of customer rows to the type-2 history at
    ``history_path`` (which must exist), stamping new versions with ``run_ts``.
    Timestamps already applied change nothing, so a redelivered batch is harmless."""
    stream = file_stream(spark, landing, CUSTOMER_ROWS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        history = read_back(session, history_path, CUSTOMER_VERSIONS)
        changes = H.snapshot_batch(batch, "customer_id", "signup_date", run_ts)
        merged = H.scd2_timestamp(history, changes, "customer_id", run_ts)
        staged_replace(session, merged, history_path, CUSTOMER_VERSIONS)
        expire_versions(session, history_path, KEPT_VERSIONS)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return start(writer, trigger_once)
