"""Jobs that evaluate the declared quality rules on input and built tables.

Rules come from the ``check_rules`` table. Built tables are produced on first use by
the same jobs that store them, so a report that names no built table never builds one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.operators import quality as Q
from martworks.plans import history_jobs, mart_jobs, marts
from martworks.plans.context import RUN_TS, Warehouse, new_run_dir, store
from martworks.sources.writers import write_table

INPUT_TABLES = ("customer_rows", "order_rows", "customer_versions")
BUILT_TABLES = (
    "customer_orders", "order_details", "customer_summary", "order_facts", "daily_kpis",
    "customer_history", "order_history", "version_analysis",
)


def table_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame | Callable[[], DataFrame]]:
    """Input tables as they are, and builders of every checked warehouse table.

    Tables that others are built from are stored once and shared.
    """
    w = Warehouse(spark, source_dir)
    facts = cache(lambda: mart_jobs.order_facts(spark, source_dir))
    details = cache(lambda: mart_jobs.order_details(spark, source_dir))
    history = cache(lambda: history_jobs.customer_history_merge(spark, source_dir))
    return {
        "customer_rows": w.customer_rows,
        "order_rows": w.order_rows,
        "customer_versions": w.customer_versions,
        "customer_orders": lambda: mart_jobs.customer_orders(spark, source_dir),
        "order_details": details,
        "customer_summary": lambda: marts.customer_summary(details()),
        "order_facts": facts,
        "daily_kpis": lambda: marts.daily_kpis(facts()),
        "customer_history": history,
        "order_history": lambda: history_jobs.order_history(spark, source_dir),
        "version_analysis": lambda: history_jobs.analyse_versions(spark, history(), RUN_TS, "version_analysis"),
    }


def _report(spark: SparkSession, source_dir: str, tables=None, tag: str | None = None) -> DataFrame:
    rules = Q.load_rules(Warehouse(spark, source_dir).check_rules, tables=tables, tag=tag)
    return Q.quality_report(spark, table_sources(spark, source_dir), rules)


def quality_report_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Graded checks of the input tables; failing checks do not stop the job."""
    return _report(spark, source_dir, tables=INPUT_TABLES)


def quality_report_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse tables, then grade every check declared on them."""
    return _report(spark, source_dir, tables=BUILT_TABLES)


def quality_report_critical(spark: SparkSession, source_dir: str) -> DataFrame:
    """Only the checks tagged ``critical``, on input and built tables."""
    return _report(spark, source_dir, tag="critical")


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """All checks in run order; after the first error the rest are skipped."""
    rules = Q.load_rules(Warehouse(spark, source_dir).check_rules)
    return Q.quality_gate(spark, table_sources(spark, source_dir), rules)


def quarantine_bad_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split order rows into a clean and a quarantine table by the row-level rules
    declared on ``order_rows``; returns the quarantined rows with their rule ids."""
    w = Warehouse(spark, source_dir)
    rules = [r for r in Q.load_rules(w.check_rules, tables=["order_rows"]) if r.check_type in Q.ROW_LEVEL_CHECKS]
    clean, bad = Q.split_by_rules(w.order_rows, rules)
    root = new_run_dir(spark, "quarantine")
    write_table(clean, f"{root}/clean_orders")
    return store(spark, bad, f"{root}/quarantined_orders")
