"""Incremental maintenance of the fact table, the KPI summary and the customer summary.

An incremental fact run rebuilds details and lifetime totals, keeps only orders inside
the lookback window and appends them to the date-partitioned fact table; its windows
restart within the run unless the continuing form carries earlier totals forward. The
KPI summary is refreshed by replacing only the date partitions a batch touches, and the
customer summary by recomputing only the customers a batch touches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.filters import filter_lookback, filter_since
from martworks.operators.latest import latest_per_key
from martworks.plans import marts
from martworks.plans.context import BATCH_CUTOFF, RUN_TS, Warehouse, new_run_dir, store
from martworks.session import instant, ts_lit
from martworks.sources import readers
from martworks.sources.writers import (
    append_rows,
    clear_partitions,
    read_back,
    read_table,
    replace_partitions,
    staged_replace,
    write_table,
)

FACTS_PARTITIONS = ["order_date"]


def month_starts(first: str, last: str) -> list[str]:
    start, end = instant(first), instant(last)
    out, cur = [], start
    while cur <= end:
        out.append(cur.isoformat(sep=" "))
        cur = dt.datetime(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
    return out


def incremental_facts(w: Warehouse, lookback_days: int = 7, base: DataFrame | None = None) -> DataFrame:
    """One incremental run's rows: orders dated from the run date minus the lookback
    on, with lifetime totals over all of the run's orders."""
    predicate = filter_lookback("order_date", w.today, lookback_days)
    return w.facts_from(w.order_details, predicate=predicate, base=base)


def _read_facts(spark: SparkSession, target: str, schema) -> DataFrame:
    return read_back(spark, target, schema)


def table_exists(spark: SparkSession, target: str) -> bool:
    try:
        read_table(spark, target)
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def incremental_append(
    spark: SparkSession,
    build: Callable[[Column | None], DataFrame],
    target: str,
    predicate: Column,
    partition_by: list[str] | None = None,
    grouped: bool = False,
) -> DataFrame:
    """Load an incremental table: the first run (no table yet) stores ``build(None)``,
    the full build; later runs append ``build(predicate)`` by column name, with no key
    check. ``build`` applies the predicate where it belongs, for facts before the
    windows. ``grouped``: rows of a full build already lie together by partition.
    Returns the rows this run wrote (lazily)."""
    if not table_exists(spark, target):
        rows = build(None)
        write_table(rows, target, partition_by, grouped=grouped)
        return rows
    rows = build(predicate)
    append_rows(rows, target, read_back(spark, target, rows.schema).schema, partition_by)
    return rows


def _fact_run(
    spark: SparkSession,
    source_dir: str,
    run_ts: str,
    target: str,
    arrived_before: str | None = None,
    lookback_days: int = 7,
    start_date: str | dt.date | None = None,
) -> DataFrame:
    """Load facts into ``target``: orders from ``start_date`` on, or by default within the lookback."""
    w = Warehouse(spark, source_dir, run_ts, arrived_before=arrived_before)
    recent = filter_lookback("order_date", w.today, lookback_days)
    predicate = recent if start_date is None else filter_since("order_date", start_date)
    return incremental_append(
        spark, lambda p: w.facts_from(w.order_details, predicate=p), target, predicate, FACTS_PARTITIONS, grouped=True
    )


def _first_run(spark: SparkSession, source_dir: str, run_ts: str, target: str) -> DataFrame:
    """The first run: a full build from the rows that had arrived, creating the table."""
    return _fact_run(spark, source_dir, run_ts, target, arrived_before=run_ts)


def order_facts_incremental(
    spark: SparkSession,
    source_dir: str,
    first_run: str = BATCH_CUTOFF,
    second_run: str = RUN_TS,
    start_date: str | dt.date | None = None,
    target: str | None = None,
) -> DataFrame:
    """A full build, then one incremental run that appends the seven-day lookback, or
    all orders dated from ``start_date`` on. ``target`` is the table to load."""
    target = target or f"{new_run_dir(spark, 'order_facts_incremental')}/order_facts"
    first = _first_run(spark, source_dir, first_run, target)
    _fact_run(spark, source_dir, second_run, target, start_date=start_date)
    return _read_facts(spark, target, first.schema)


def order_facts_backfill(spark: SparkSession, source_dir: str, start_date: str | dt.date = BATCH_CUTOFF[:10]) -> DataFrame:
    """The fact table after a first run and a later one that loads all orders from
    ``start_date`` on, as after missed runs. Orders that were already loaded repeat."""
    return order_facts_incremental(spark, source_dir, start_date=start_date)


#: Columns in which a loaded fact must agree with the order's newest state.
RECONCILED = ["order_date", "customer_id", "amount", "product_category", "order_status"]


def reconcile_facts(loaded: DataFrame, current: DataFrame) -> DataFrame:
    """Orders that ``loaded`` misses, shouldn't have, repeats or holds in an old state.

    ``current`` has one row per order. One row comes back for each order in dispute,
    with its first issue, the number of loaded rows and both revenues.
    """
    money = "decimal(20,2)"
    per_order = loaded.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("loaded_rows"),
        F.sum("amount").cast(money).alias("loaded_revenue"),
        F.max(F.struct(*RECONCILED)).alias("loaded_state"),
    )
    current = current.select("order_id", F.col("amount").cast(money).alias("full_revenue"), F.struct(*RECONCILED).alias("state"))
    issue = (
        F.when(F.col("loaded_rows").isNull(), "missing")
        .when(F.col("state").isNull(), "unexpected")
        .when(F.col("loaded_rows") > 1, "repeated")
        .when(~F.col("state").eqNullSafe(F.col("loaded_state")), "stale")
    )
    return per_order.join(current, "order_id", "full_outer").withColumn("issue", issue).where("issue is not null").select(
        "order_id",
        "issue",
        F.coalesce("loaded_rows", F.lit(0)).cast("long").alias("loaded_rows"),
        *[F.coalesce(c, F.lit(0)).cast(money).alias(c) for c in ("loaded_revenue", "full_revenue")],
    )


def order_facts_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the backfilled fact table disagrees with a full build. The compared columns
    of a full build are those of the order details, so its windows needn't run."""
    return reconcile_facts(order_facts_backfill(spark, source_dir), Warehouse(spark, source_dir).order_details)


def continuation_base(facts: DataFrame) -> DataFrame:
    """Per customer: rows already numbered and the running total of the last one."""
    return facts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("base_count"),
        F.max_by("customer_running_total", "order_sequence").alias("base_total"),
    )


def order_facts_continuous(
    spark: SparkSession, source_dir: str, first_run: str = BATCH_CUTOFF, second_run: str = RUN_TS
) -> DataFrame:
    """Like ``order_facts_incremental``, but the appended rows continue each
    customer's order sequence and running total from the stored rows."""
    target = f"{new_run_dir(spark, 'order_facts_continuous')}/order_facts"
    first = _first_run(spark, source_dir, first_run, target)
    stored = read_back(spark, target, first.schema)
    rows = incremental_facts(Warehouse(spark, source_dir, second_run), base=continuation_base(stored))
    append_rows(rows, target, first.schema, FACTS_PARTITIONS)
    return _read_facts(spark, target, first.schema)


def order_facts_batch_replay(
    spark: SparkSession, source_dir: str, first_run: str = "2026-01-01", last_run: str = "2027-01-01"
) -> DataFrame:
    """Monthly runs from ``first_run`` to ``last_run``: a full build, then appends of
    each month's lookback window, each run seeing only rows that had arrived."""
    runs = month_starts(first_run, last_run)
    target = f"{new_run_dir(spark, 'order_facts_batch_replay')}/order_facts"
    first = _first_run(spark, source_dir, runs[0], target)
    for run in runs[1:]:
        _fact_run(spark, source_dir, run, target, arrived_before=run)
    return _read_facts(spark, target, first.schema)


def store_kpi_summary(spark: SparkSession, kpis: DataFrame, target: str) -> DataFrame:
    """Store daily KPIs as a summary table partitioned by order date."""
    return store(spark, kpis, target, ["order_date"])


def kpi_summary_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily KPIs stored as a pre-aggregated summary over six dimensions."""
    target = f"{new_run_dir(spark, 'kpi_summary')}/daily_kpis"
    return store_kpi_summary(spark, Warehouse(spark, source_dir).daily_kpis, target)


def refresh_summary_dates(
    spark: SparkSession,
    target: str,
    fresh: DataFrame,
    changed_dates: DataFrame,
) -> DataFrame:
    """Replace the stored summary's partitions of ``changed_dates`` with ``fresh``.

    Only those partitions are rewritten (dynamic partition overwrite). A changed
    date for which ``fresh`` has no rows is emptied. Other dates keep their rows.
    """
    schema = read_back(spark, target, fresh.schema).schema
    changed = changed_dates.select("order_date").where(F.col("order_date").isNotNull()).distinct()
    # Stored, as the rows are computed once but written and asked for their dates.
    new_rows = store(spark, fresh.join(changed, "order_date", "left_semi"), f"{new_run_dir(spark, 'fresh-summary')}/rows")
    replace_partitions(new_rows.select(*schema.fieldNames()), target, ["order_date"])
    emptied = changed.join(new_rows.select("order_date").distinct(), "order_date", "left_anti")
    # One value per emptied partition: bounded by the number of dates, never by rows.
    clear_partitions(spark, target, "order_date", [r[0] for r in emptied.collect()], schema)
    return read_back(spark, target, schema)


def refresh_kpi_summary(
    spark: SparkSession, source_dir: str, first_run: str = BATCH_CUTOFF, second_run: str = RUN_TS
) -> DataFrame:
    """Refresh the stored KPI summary for the dates a new batch touches."""
    target = f"{new_run_dir(spark, 'refresh_kpi_summary')}/daily_kpis"
    store_kpi_summary(spark, Warehouse(spark, source_dir, first_run, arrived_before=first_run).daily_kpis, target)
    changed = readers.order_rows(spark, source_dir).where(F.col("loaded_at") >= ts_lit(first_run))
    fresh = Warehouse(spark, source_dir, second_run).daily_kpis
    return refresh_summary_dates(spark, target, fresh, changed)


def _reaggregate(spark: SparkSession, source_dir: str, dims: list[str]) -> DataFrame:
    summary = kpi_summary_table(spark, source_dir)
    out = marts.reaggregate_kpis(summary, dims)
    return out.select(
        *dims,
        *[F.col(m).cast("decimal(20,2)" if "revenue" in m else "bigint").alias(m) for m in marts.ADDITIVE_KPIS],
    )


def kpis_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly additive KPIs by country, answered from the stored daily summary."""
    return _reaggregate(spark, source_dir, ["order_year", "order_month", "country"])


def kpis_by_country_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time additive KPIs by country, segment and tier, from the stored summary."""
    return _reaggregate(spark, source_dir, ["country", "customer_segment", "customer_tier"])


def affected_customers(order_rows: DataFrame, customer_batch: DataFrame, order_batch: DataFrame) -> DataFrame:
    """Customers whose summary a batch may change: those with new customer rows, and
    every customer any row of a re-sent order has ever pointed to."""
    touched_orders = order_batch.select("order_id").distinct()
    via_orders = order_rows.join(touched_orders, "order_id", "left_semi").select("customer_id")
    return (
        customer_batch.select("customer_id")
        .unionByName(via_orders)
        .where(F.col("customer_id").isNotNull())
        .distinct()
    )


def summaries_for(customer_rows: DataFrame, order_rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer summaries of the given customers only, from the full change logs.

    Only orders that ever belonged to one of them are reduced to their latest row,
    so the work follows the batch, not the table.
    """
    own_customers = customer_rows.join(customers, "customer_id", "left_semi")
    own_orders = order_rows.join(
        order_rows.join(customers, "customer_id", "left_semi").select("order_id").distinct(), "order_id", "left_semi"
    )
    latest = latest_per_key(own_orders, "order_id", ["order_date", "loaded_at"]).join(customers, "customer_id", "left_semi")
    details = marts.order_details(marts.latest_customers(own_customers), latest)
    return marts.customer_summary(details)


def customer_summary_incremental(spark: SparkSession, source_dir: str, cutoff: str = BATCH_CUTOFF) -> DataFrame:
    """Keep the stored customer summary current by recomputing touched customers."""
    run = new_run_dir(spark, "customer_summary_incremental")
    target = f"{run}/customer_summary"
    earlier = Warehouse(spark, source_dir, cutoff, arrived_before=cutoff)
    stored = store(spark, earlier.customer_summary, target)
    customer_rows = readers.customer_rows(spark, source_dir)
    order_rows = readers.order_rows(spark, source_dir)
    since = ts_lit(cutoff)
    touched = affected_customers(
        order_rows, customer_rows.where(F.col("loaded_at") >= since), order_rows.where(F.col("loaded_at") >= since)
    )
    recomputed = summaries_for(customer_rows, order_rows, touched)
    merged = stored.join(touched, "customer_id", "left_anti").unionByName(recomputed)
    return staged_replace(spark, merged, target, stored.schema)


def tier_changes(spark: SparkSession, source_dir: str, cutoff: str = BATCH_CUTOFF) -> DataFrame:
    """Customers whose tier differs between the summary before a batch and after."""
    before = Warehouse(spark, source_dir, cutoff, arrived_before=cutoff).customer_summary.select(
        "customer_id", F.col("customer_tier").alias("old_tier"), F.col("total_revenue").alias("old_revenue")
    )
    after = Warehouse(spark, source_dir).customer_summary.select(
        "customer_id", F.col("customer_tier").alias("new_tier"), F.col("total_revenue").alias("new_revenue")
    )
    both = before.join(after, "customer_id", "full_outer")
    return both.where(~F.col("old_tier").eqNullSafe(F.col("new_tier"))).select(
        "customer_id", "old_tier", "new_tier", "old_revenue", "new_revenue"
    )
