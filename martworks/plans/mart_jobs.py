"""Jobs that build and store the marts.

``customer_orders``, ``customer_summary`` and ``order_facts`` are stored tables that
each run replaces; ``order_details`` and ``daily_kpis`` are published as views. The
``*_placeholders`` jobs reproduce the literal model in which six order attributes are
constants; ``customer_orders_all_rows`` is the literal join over the raw change logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martworks.operators.quality import Rule
from martworks.plans import marts
from martworks.plans.context import Warehouse, check_and_record, new_run_dir, store
from martworks.plans.incremental_jobs import FACTS_PARTITIONS, order_facts_incremental
from martworks.sources import readers
from martworks.sources.writers import publish_view, staged_replace

#: Declared tests of the normalized join: its key is never NULL, and a fixed row
#: count that the demo data was meant to give (it fails on real data, as recorded).
CUSTOMER_ORDERS_CHECKS = [
    Rule(1, 1, "customer_orders", "customer_id", "not_null", severity="error", error_if=">0"),
    Rule(2, 2, "customer_orders", None, "row_count_equals", min_value="4", max_value="4", severity="error", error_if=">0"),
]


def customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest customers with their latest orders, stored; then its declared checks."""
    w = Warehouse(spark, source_dir)
    run = new_run_dir(spark, "customer_orders")
    table = store(spark, w.customer_orders, f"{run}/customer_orders")
    check_and_record(spark, table, "customer_orders", CUSTOMER_ORDERS_CHECKS, f"{run}/customer_orders_checks")
    return table


def customer_orders_all_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The literal join over the raw change logs: repeated keys multiply rows."""
    return marts.customer_orders(readers.customer_rows(spark, source_dir), readers.order_rows(spark, source_dir))


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest customers that no latest order refers to."""
    w = Warehouse(spark, source_dir)
    return marts.customers_without_orders(w.latest_customers, w.latest_orders)


def order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders enriched with customer attributes, tier, date parts, tenure and flag;
    published as a view, not stored."""
    return publish_view(Warehouse(spark, source_dir).order_details, "order_details")


def order_details_placeholders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The literal order details with constant attributes dated the run date."""
    return Warehouse(spark, source_dir).order_details_for(placeholders=True)


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime metrics and tier per customer, stored as a table."""
    w = Warehouse(spark, source_dir)
    return store(spark, w.customer_summary, f"{new_run_dir(spark, 'customer_summary')}/customer_summary")


def customer_summary_placeholders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The literal customer summary over the placeholder order details."""
    w = Warehouse(spark, source_dir)
    return marts.customer_summary(w.order_details_for(placeholders=True))


def store_facts(spark: SparkSession, w: Warehouse, target: str) -> DataFrame:
    """Build the order facts once and store them partitioned by order date."""
    return store(spark, w.order_facts, target, ["order_date"], grouped=True)


def order_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build of the order facts, stored partitioned by order date."""
    w = Warehouse(spark, source_dir)
    return store_facts(spark, w, f"{new_run_dir(spark, 'order_facts')}/order_facts")


def full_refresh_order_facts(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild the fact table at ``target`` from scratch, replacing every partition.

    Whatever earlier incremental runs appended is discarded. Without a target, the job
    refreshes a table that two incremental runs have filled. Readers see the old
    contents until the new ones are complete.
    """
    if target is None:
        target = f"{new_run_dir(spark, 'order_facts')}/order_facts"
        order_facts_incremental(spark, source_dir, target=target)
    facts = Warehouse(spark, source_dir).order_facts
    return staged_replace(spark, facts, target, facts.schema, FACTS_PARTITIONS, grouped=True)


def daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily KPIs by country, segment and tier: stored once as a pre-aggregated
    summary, and published as a view over it, so readers never recompute the facts."""
    w = Warehouse(spark, source_dir)
    summary = store(spark, w.daily_kpis, f"{new_run_dir(spark, 'daily_kpis')}/daily_kpis")
    return publish_view(summary, "daily_kpis")


def placeholder_facts(w: Warehouse) -> DataFrame:
    return w.facts_from(w.order_details_for(placeholders=True), by_date=False)


def daily_kpis_placeholders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The literal daily KPIs over facts built from the placeholder models."""
    return marts.daily_kpis(placeholder_facts(Warehouse(spark, source_dir)))
