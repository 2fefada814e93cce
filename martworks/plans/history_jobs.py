"""Jobs that build, merge and analyse the type-2 histories of customers and orders.

Snapshot runs reduce the change log to the newest row per key as the run saw it (only
rows that had arrived before the run), then merge it into the stored history. Each
run's history is written to its own folder before the next run reads it, so lineage
stays short and a lost executor never replays earlier runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martworks.functions.columns import midnight
from martworks.operators import history as H
from martworks.operators.layout import tasks_for
from martworks.operators.quality import Rule
from martworks.plans.context import RUN_TS, Warehouse, check_and_record, new_run_dir, store
from martworks.plans.stored_history import merge_into_history, store_history
from martworks.session import instant
from martworks.sources import readers
from martworks.sources.schemas import CUSTOMER_VERSIONS, ORDER_VERSIONS
from martworks.sources.writers import read_back, staged_replace, write_table

#: Runs of the replayed snapshots: one at the start of 2025, 2026 and 2027.
REPLAY_RUNS = ("2025-01-01 00:00:00", "2026-01-01 00:00:00", "2027-01-01 00:00:00")

#: Declared checks of the customer history.
CUSTOMER_HISTORY_CHECKS = [
    Rule(1, 1, "customer_history", "customer_id", "not_null", severity="warn"),
    Rule(2, 2, "customer_history", "valid_from", "not_null", severity="warn"),
    Rule(3, 3, "customer_history", "version_updated_at", "not_null", severity="warn"),
    Rule(4, 4, "customer_history", "customer_segment", "accepted_values", allowed=("Premium", "Standard"), severity="warn"),
]

#: Declared checks of the order history.
ORDER_HISTORY_CHECKS = [
    Rule(1, 1, "order_history", "order_id", "not_null", severity="warn"),
    Rule(2, 2, "order_history", "customer_id", "not_null", severity="warn"),
    Rule(3, 3, "order_history", "order_date", "not_null", severity="warn"),
    Rule(4, 4, "order_history", "amount", "not_null", severity="warn"),
    Rule(5, 5, "order_history", "valid_from", "not_null", severity="warn"),
    Rule(6, 6, "order_history", "version_updated_at", "not_null", severity="warn"),
    Rule(7, 7, "order_history", "amount", "between", min_value="0", max_value="10000", severity="warn"),
    Rule(8, 8, "order_history", "order_status", "accepted_values", allowed=("Completed", "Pending"), severity="warn"),
]


def empty_history(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def replay_snapshots(
    spark: SparkSession,
    rows: DataFrame,
    key: str,
    change_date: str,
    schema,
    run_dir: str,
    runs: Sequence[str] = REPLAY_RUNS,
    check_cols: Sequence[str] | None = None,
    lookback_days: int | None = None,
) -> DataFrame:
    """Replay snapshot runs over a change log, oldest run first.

    Each run sees the rows loaded before it, keeps the newest per key and merges
    them with the timestamp rule, or with the check rule when ``check_cols`` is
    given. Every run's history is stored before the next one starts.
    """
    history = empty_history(spark, schema)
    for i, run in enumerate(runs):
        batch = H.snapshot_batch(rows, key, change_date, run, lookback_days=lookback_days, arrived_before=run)
        if check_cols is None:
            merged = H.scd2_timestamp(history, batch, key, run)
        else:
            merged = H.scd2_check(history, batch.drop("updated_at"), key, check_cols, run)
        target = f"{run_dir}/history_run_{i + 1}"
        write_table(merged.select(*schema.fieldNames()), target)
        history = read_back(spark, target, schema)
    return history


def customer_history(spark: SparkSession, source_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """First snapshot of the customer history: one open version per customer."""
    w = Warehouse(spark, source_dir, run_ts)
    run = new_run_dir(spark, "customer_history")
    batch = H.snapshot_batch(w.customer_rows, "customer_id", "signup_date", run_ts)
    first = H.scd2_timestamp(empty_history(spark, CUSTOMER_VERSIONS), batch, "customer_id", run_ts)
    table = store(spark, first.select(*CUSTOMER_VERSIONS.fieldNames()), f"{run}/customer_history", schema=CUSTOMER_VERSIONS)
    check_and_record(spark, table, "customer_history", CUSTOMER_HISTORY_CHECKS, f"{run}/customer_history_checks")
    return table


def first_order_history(order_rows: DataFrame, run_ts: str | dt.datetime) -> DataFrame:
    """The order history after its first snapshot run."""
    batch = H.snapshot_batch(order_rows, "order_id", "order_date", run_ts)
    first = H.scd2_timestamp(empty_history(order_rows.sparkSession, ORDER_VERSIONS), batch, "order_id", run_ts)
    return first.select(*ORDER_VERSIONS.fieldNames())


def merge_changes(
    spark: SparkSession,
    history_path: str,
    changes: DataFrame,
    key: str,
    date_column: str,
    schema: StructType,
    run_ts: str | dt.datetime,
    lookback_days: int | None = 30,
) -> DataFrame:
    """Merge a change log into the stored history at ``history_path``.

    The batch is the log's newest row per key among changes dated within the lookback;
    the merged history becomes the table's next version. Applying the same changes
    again leaves the history unchanged.
    """
    history = read_back(spark, history_path, schema)
    batch = H.snapshot_batch(changes, key, date_column, run_ts, lookback_days=lookback_days)
    return staged_replace(spark, H.scd2_timestamp(history, batch, key, run_ts), history_path, schema)


def merge_customer_changes(
    spark: SparkSession,
    history_path: str,
    changes: DataFrame,
    run_ts: str | dt.datetime,
    lookback_days: int | None = 30,
) -> DataFrame:
    """Merge a customer change log into the stored customer history."""
    return merge_changes(spark, history_path, changes, "customer_id", "signup_date", CUSTOMER_VERSIONS, run_ts, lookback_days)


def merged_customer_history(spark: SparkSession, source_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """The stored customer history after the recent changes are merged in."""
    w = Warehouse(spark, source_dir, run_ts)
    run = new_run_dir(spark, "customer_history_merge")
    target = f"{run}/customer_history"
    store_history(w.customer_versions, target)
    return merge_into_history(spark, target, w.customer_rows, "customer_id", "signup_date", CUSTOMER_VERSIONS, run_ts)


def customer_history_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the last thirty days of customer changes to the stored history."""
    return merged_customer_history(spark, source_dir)


def customer_history_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer history built by replaying three yearly snapshot runs."""
    run = new_run_dir(spark, "customer_history_replay")
    rows = readers.customer_rows(spark, source_dir)
    return replay_snapshots(spark, rows, "customer_id", "signup_date", CUSTOMER_VERSIONS, run)


def order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order history built by replaying three snapshot runs, stored and checked."""
    run = new_run_dir(spark, "order_history")
    rows = readers.order_rows(spark, source_dir)
    table = replay_snapshots(spark, rows, "order_id", "order_date", ORDER_VERSIONS, run)
    check_and_record(spark, table, "order_history", ORDER_HISTORY_CHECKS, f"{run}/order_history_checks")
    return table


def order_history_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order history where a change of status or amount opens a new version."""
    run = new_run_dir(spark, "order_history_check")
    rows = readers.order_rows(spark, source_dir)
    return replay_snapshots(
        spark, rows, "order_id", "order_date", ORDER_VERSIONS, run, check_cols=("order_status", "amount")
    )


def order_history_merge(
    spark: SparkSession, source_dir: str, first_run: str = "2026-12-01 00:00:00", run_ts: str = RUN_TS
) -> DataFrame:
    """The order history after a first snapshot and a merge of the last thirty days of changes."""
    target = f"{new_run_dir(spark, 'order_history_merge')}/order_history"
    earlier = Warehouse(spark, source_dir, first_run, arrived_before=first_run).order_rows
    store_history(first_order_history(earlier, first_run), target)
    rows = readers.order_rows(spark, source_dir)
    return merge_into_history(spark, target, rows, "order_id", "order_date", ORDER_VERSIONS, run_ts)


def analyse_versions(spark: SparkSession, history: DataFrame, run_ts: str, job: str) -> DataFrame:
    """Store the version analysis as a table and read it back in key order."""
    analysis = H.version_analysis(history, run_ts)
    table = store(spark, analysis, f"{new_run_dir(spark, job)}/version_analysis")
    return table.orderBy("customer_id", "version_number")


def version_analysis(spark: SparkSession, source_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """Duration, number and segment path of each stored customer version."""
    return analyse_versions(spark, readers.customer_versions(spark, source_dir), run_ts, "version_analysis")


def version_analysis_after_merge(spark: SparkSession, source_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """Version analysis of the history after the recent changes are merged in."""
    history = merged_customer_history(spark, source_dir, run_ts)
    return analyse_versions(spark, history, run_ts, "version_analysis_after_merge")


def current_customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The open version of every customer."""
    return H.current_versions(readers.customer_versions(spark, source_dir))


def customers_as_of(spark: SparkSession, source_dir: str, ts: str = "2022-01-01 00:00:00") -> DataFrame:
    """Customers as they were at ``ts``."""
    return H.versions_as_of(readers.customer_versions(spark, source_dir), ts)


def customer_audit_trail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored version, labelled CURRENT or HISTORICAL."""
    return H.audit_trail(readers.customer_versions(spark, source_dir))


def most_changed_customers(spark: SparkSession, source_dir: str, k: int = 20, run_ts: str = RUN_TS) -> DataFrame:
    """The ``k`` customers with the most versions, by their current version."""
    analysis = H.version_analysis(readers.customer_versions(spark, source_dir), run_ts)
    return H.most_changed(analysis, k).select(
        "customer_id", "name", "country", "customer_segment", "total_versions",
        "first_seen", "last_changed", "historical_versions",
    )


def segment_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often customers move between segments from one version to the next."""
    return H.segment_transitions(readers.customer_versions(spark, source_dir))


def customers_changed_between(
    spark: SparkSession, source_dir: str, start: str = "2021-01-01 00:00:00", end: str = "2023-01-01 00:00:00"
) -> DataFrame:
    """Customer changes recorded within ``[start, end)``, with old and new values."""
    return H.changes_between(readers.customer_versions(spark, source_dir), start, end)


def history_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: open versions, bad intervals, overlaps and gaps."""
    return H.integrity_check(readers.customer_versions(spark, source_dir))


def orders_with_customer_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each latest order with the customer version valid at midnight of its date."""
    w = Warehouse(spark, source_dir)
    orders = w.latest_orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    joined = H.attach_version_as_of(
        orders, w.customer_versions, "customer_id", midnight("order_date"), ["customer_segment", "country"]
    )
    return joined.select(
        "order_id",
        "order_date",
        "customer_id",
        "amount",
        F.col("_v_customer_segment").alias("customer_segment"),
        F.col("_v_country").alias("country"),
        F.col("_v_from").alias("version_valid_from"),
    )


def revenue_by_segment_as_of_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order count and revenue per year by the segment customers had when ordering."""
    return (
        orders_with_customer_as_of(spark, source_dir)
        .groupBy(F.year("order_date").alias("order_year"), "customer_segment")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"))
    )


def order_status_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sequence of statuses each order went through in the change log."""
    return H.status_paths(readers.order_rows(spark, source_dir))


def segment_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each segment's share of a month's revenue, by the segment customers had when ordering."""
    month = [F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")]
    groups = orders_with_customer_as_of(spark, source_dir).groupBy(*month, "customer_segment").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(20,2)").alias("revenue")
    )
    total = F.sum("revenue").over(Window.partitionBy("order_year", "order_month")).cast("double")
    return groups.withColumn("revenue_share", F.try_divide(F.col("revenue").cast("double"), total))


def order_status_durations(spark: SparkSession, source_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """Days that each order spent in each status, and whether it has that status now.

    A status lasts from its row's order date to that of the order's next row, the last
    one to the run date. Time before the first known date doesn't count. A repeated row
    follows its copy after no days, so repeats need not be removed first.
    """
    rows = readers.order_rows(spark, source_dir).select("order_id", "order_date", "loaded_at", "order_status")
    following = Window.partitionBy("order_id").orderBy("order_date", "loaded_at", "order_status")
    periods = rows.repartition(tasks_for(rows), "order_id").select(
        "order_id",
        "order_status",
        F.datediff(F.lead("order_date", 1, instant(run_ts).date()).over(following), "order_date").alias("days"),
        F.lead(F.lit(True)).over(following).isNull().alias("is_last"),
    )
    return periods.groupBy("order_id", "order_status").agg(
        F.sum("days").alias("days"), F.max("is_last").alias("is_current")
    )
