"""Order streams that clean what arrives, and totals that follow each order's newest state.

* ``start_order_intake``  - repair spellings, drop repeated deliveries, and keep bad and
  late rows apart.
* ``start_current_kpis``  - daily totals in which every order counts once. A changed order
  takes its old state back out of the totals and puts its new one in.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from martworks.operators.quality import Rule, failed_rules
from martworks.plans import marts
from martworks.plans.load_jobs import ACCEPTED_VALUES, conform_values
from martworks.sources.schemas import ORDER_ROWS
from martworks.streaming.order_streams import file_stream, start

#: Keeps the rows that were seen on disk, so they may outgrow an executor's memory.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def destination(rows: DataFrame, rules: Sequence[Rule], late_days: int = 7) -> Column:
    """Where a row belongs: ``quarantine`` if it fails a rule, ``late`` if it arrived more
    than ``late_days`` days after its order date, else ``orders``."""
    late = F.datediff(F.to_date("loaded_at"), "order_date") > late_days
    return F.when(F.size(failed_rules(rows, list(rules))) > 0, "quarantine").when(late, "late").otherwise("orders")


def start_order_intake(
    spark: SparkSession, landing: str, target: str, checkpoint: str, rules: Sequence[Rule], trigger_once: bool = True
) -> StreamingQuery:
    """Write each distinct repaired row once, to the table of its destination.

    The tables are the partitions ``destination=...`` of ``target``. Rows that were seen
    stay in the stream's state for good, so a file that is delivered again under another
    name adds nothing, however late.
    """
    repaired = conform_values(file_stream(spark, landing, ORDER_ROWS), ACCEPTED_VALUES).drop("repaired")
    once = repaired.dropDuplicates()
    writer = once.withColumn("destination", destination(once, rules)).writeStream.format("parquet").partitionBy("destination")
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        return start(writer.option("checkpointLocation", checkpoint).option("path", target), trigger_once)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_order_intake(spark: SparkSession, target: str) -> DataFrame:
    """The rows of all three tables with their ``destination``; only committed files are read."""
    schema = StructType([*ORDER_ROWS.fields, StructField("destination", StringType())])
    return spark.read.schema(schema).parquet(target)


GROUP = ("order_date", "country", "customer_segment")
COUNTS = ("total_orders", "amounts", "completed_orders", "pending_orders", "high_value_orders", "medium_value_orders", "low_value_orders")


def _totals(details: DataFrame, sign: int) -> DataFrame:
    """What orders add to the totals of their group, or take from them."""
    tier, status = F.col("order_value_tier"), F.col("order_status")
    counted = {
        "total_orders": F.lit(True), "amounts": F.col("amount").isNotNull(),
        "completed_orders": status == marts.COMPLETED, "pending_orders": status == marts.PENDING,
        "high_value_orders": tier == marts.HIGH_VALUE, "medium_value_orders": tier == marts.MEDIUM_VALUE, "low_value_orders": tier == marts.LOW_VALUE,
    }
    revenue = F.coalesce(F.sum("amount"), F.lit(0)) * sign
    return details.groupBy(*GROUP).agg(
        *[(F.count_if(condition) * sign).alias(name) for name, condition in counted.items()], revenue.cast("decimal(20,2)").alias("total_revenue")
    )


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in COUNTS], F.sum("total_revenue").cast("decimal(20,2)").alias("total_revenue"))


def count_changes(batch: DataFrame, earlier: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The newest state of each order in a batch, and how it changes the totals.

    ``earlier`` holds order rows that were counted before; only orders of the batch matter.
    """
    new = marts.latest_orders(batch)
    old = marts.latest_orders(earlier.join(new.select("order_id"), "order_id", "left_semi"))
    now = marts.latest_orders(old.unionByName(new))
    changes = _totals(marts.order_details(customers, old), -1).unionByName(_totals(marts.order_details(customers, now), 1))
    return now, _summed(changes).where(reduce(add, [F.abs(c) for c in (*COUNTS, "total_revenue")]) > 0)


def start_current_kpis(
    spark: SparkSession, landing: str, customers: DataFrame, target: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Keep daily totals under ``target`` correct while order rows arrive.

    Each micro-batch adds one folder of order states and one of changes. It reads only what
    batches before it left, so a batch that is delivered again writes the same folders.
    """
    nothing = spark.createDataFrame([], ORDER_ROWS)
    for name, empty in (("states", nothing), ("changes", _summed(_totals(marts.order_details(customers, nothing), 1)))):
        empty.write.mode("overwrite").parquet(f"{target}/{name}/batch=-1")

    def count(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        earlier = session.read.parquet(f"{target}/states").where(F.col("batch") < number).drop("batch")
        states, changes = count_changes(batch, earlier, customers)
        states.write.mode("overwrite").parquet(f"{target}/states/batch={number}")
        changes.write.mode("overwrite").parquet(f"{target}/changes/batch={number}")

    stream = file_stream(spark, landing, ORDER_ROWS)
    return start(stream.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint), trigger_once)


def read_current_kpis(spark: SparkSession, target: str) -> DataFrame:
    """The totals of every date, country and segment that has an order now."""
    totals = _summed(spark.read.parquet(f"{target}/changes")).where("total_orders > 0")
    revenue = F.when(F.col("amounts") > 0, F.col("total_revenue")).alias("total_revenue")
    return totals.select(*GROUP, "total_orders", revenue, *COUNTS[2:])
