"""Physical plans: filters reach the scan, partitions are pruned, and no job uses a
Cartesian product, a nested-loop join or a Python UDF."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from martworks.functions.filters import filter_date_range
from martworks.plans import history_jobs, incremental_jobs, mart_jobs, marts, source_jobs
from martworks.plans.context import new_run_dir
from martworks.sources import readers
from martworks.sources.schemas import ORDER_ROWS
from martworks.sources.writers import read_back, write_table

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_date_range_filter_pushed_to_scan(spark, sf001):
    plan = plan_text(source_jobs.orders_in_date_range(spark, sf001))
    assert "PushedFilters" in plan
    assert "GreaterThanOrEqual(order_date,2026-01-01)" in plan
    assert "LessThan(order_date,2026-04-01)" in plan


def test_projection_pruned_at_scan(spark, sf001):
    df = readers.order_rows(spark, sf001).select("order_id", "amount")
    plan = plan_text(df)
    assert "ReadSchema: struct<order_id:bigint,amount:decimal(10,2)>" in plan


def test_partition_pruning_on_stored_table(spark, sf001):
    target = f"{new_run_dir(spark, 'plan_test')}/orders"
    write_table(readers.order_rows(spark, sf001), target, ["order_date"])
    df = read_back(spark, target, ORDER_ROWS).where(filter_date_range("order_date", "2026-01-01", "2026-01-08"))
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(order_date" in plan
    assert df.select("order_date").distinct().count() <= 7


@pytest.mark.parametrize(
    "job",
    [
        mart_jobs.customer_orders_all_rows,
        mart_jobs.customers_without_orders,
        history_jobs.orders_with_customer_as_of,
        history_jobs.segment_transitions,
        history_jobs.customers_changed_between,
        history_jobs.order_status_paths,
        incremental_jobs.tier_changes,
        source_jobs.orphan_orders,
    ],
)
def test_no_cartesian_or_python(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_facts_have_no_cartesian_or_python(spark, sf001):
    from martworks.plans.context import Warehouse

    w = Warehouse(spark, sf001)
    plan = plan_text(w.daily_kpis)
    for word in FORBIDDEN:
        assert word not in plan, word


def test_latest_row_reduction_is_one_partial_aggregation(spark, sf001):
    plan = plan_text(marts.latest_orders(readers.order_rows(spark, sf001)))
    assert "partial_max" in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, flags=re.M)) == 1


def test_kpis_grouping_keeps_date_parts(spark, sf001):
    df = mart_jobs.daily_kpis(spark, sf001)
    assert df.where(F.col("order_year") != F.year("order_date")).count() == 0
