"""The mart jobs against their reference SQL, on clean and on dirty inputs."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martworks.functions.columns import rounded_mean
from martworks.operators import sequence
from martworks.operators.sequence import sequence_and_running_total

from martworks.plans import mart_jobs, mart_sql
from tests.conftest import assert_same_rows, duck

MART_COLUMNS = {
    "customer_orders": ["customer_id", "name", "country", "order_id", "amount"],
    "order_details": [
        "customer_id", "customer_name", "email", "country", "customer_segment", "order_id", "order_date",
        "amount", "product_category", "order_status", "order_value_tier", "order_year", "order_month",
        "order_day", "days_since_signup", "is_completed",
    ],
}


@pytest.mark.parametrize("name", sorted(mart_sql.QUERIES))
def test_mart_matches_reference_sql(spark, data_dir, name):
    job = getattr(mart_jobs, name)
    df = job(spark, data_dir)
    assert_same_rows(df, duck(mart_sql.QUERIES[name], data_dir), MART_COLUMNS.get(name))


def test_summary_types(spark, sf001):
    df = mart_jobs.customer_summary(spark, sf001)
    types = dict(df.dtypes)
    assert types["total_revenue"] == "decimal(20,2)"
    assert types["avg_order_value"] == "decimal(14,6)"
    assert types["distinct_categories"] == "bigint"


def test_facts_types(spark, sf001):
    df = mart_jobs.daily_kpis(spark, sf001)
    types = dict(df.dtypes)
    assert types["avg_customer_lifetime_value"] == "decimal(24,2)"
    assert types["revenue_per_customer"] == "decimal(24,2)"
    assert types["order_year"] == "int"


@pytest.mark.parametrize("large", [sequence.KEY_ROWS, 100])
def test_one_customer_with_most_rows(spark, monkeypatch, large):
    """The numbering is right for a customer that holds nearly all rows, in chunks of any size."""
    monkeypatch.setattr(sequence, "KEY_ROWS", large)
    rows = [(7 if i % 10 else i // 10, f"2026-01-{i % 3 + 1:02d}", i, Decimal(i % 5)) for i in range(600)]
    rows += [(None, "2026-01-01", 900, Decimal(2)), (7, None, 901, None)]
    df = spark.createDataFrame(rows, "customer_id long, order_date string, order_id long, amount decimal(10,2)")
    df = df.withColumn("order_date", F.col("order_date").cast("date"))
    want, seen = [], {}
    for customer, date, order, amount in sorted(rows, key=lambda r: (r[1] is None, r[1] or "", r[2])):
        n, total = seen.get(customer, (0, None))
        total = total if amount is None else (total or 0) + amount
        seen[customer] = n + 1, total
        want.append((customer, order, n + 1, total))
    for block in (16, 1 << 16):
        got = sequence_and_running_total(df, "customer_id", "order_date", "order_id", "amount", block_size=block)
        assert_same_rows(got.select("customer_id", "order_id", "order_sequence", "running_total"), want)


def test_numbering_moves_no_totals_beside_the_rows(spark):
    """Most customers have one order a day, so totals of each day would be as many as the rows."""
    rows = [(i % 50, f"2026-01-{1 + i // 50:02d}", i, 1) for i in range(500)]
    df = spark.createDataFrame(rows, "customer_id long, order_date string, order_id long, amount long")
    got = sequence_and_running_total(df, "customer_id", "order_date", "order_id", "amount", totals=("n", "total"))
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "Union" not in plan
    assert got.where("order_sequence = running_total and n = 10 and total = 10").count() == 500


def test_rows_that_are_not_numbered_stay_out_of_the_windows(spark):
    """An incremental run orders only its own rows, and its totals still cover all of them."""
    rows = [(1, "2026-01-01", 1, 5), (1, "2026-01-03", 2, 7), (None, "2026-01-03", 3, 1), (None, None, 4, 2), (2, "2026-01-01", 5, 9)]
    df = spark.createDataFrame(rows, "customer_id long, order_date string, order_id long, amount long")
    for block in (1, 1 << 16):
        recent = F.col("order_date") >= "2026-01-02"
        got = sequence_and_running_total(df, "customer_id", "order_date", "order_id", "amount", keep=recent, totals=("n", "total"), block_size=block)
        got = got.select("order_id", "order_sequence", "running_total", "n", "total")
        assert_same_rows(got, [(2, 1, Decimal(7), 2, 12), (3, 1, Decimal(1), 2, 3)])
        plan = got._jdf.queryExecution().optimizedPlan().toString()
        assert "Filter" not in plan[: plan.index("Window")]


def test_mean_is_rounded_once(spark):
    """50 cents over 10,001 rows are 0.0049995 each: 0.00, not 0.005 and then 0.01."""
    df = spark.range(10_001).select(F.when(F.col("id") < 50, 1).otherwise(0).cast("decimal(20,2)").alias("x"))
    assert df.agg(rounded_mean("x")).first()[0] == Decimal("0.00")
    halves = spark.createDataFrame([("a", "0.01"), ("a", "0.00"), ("b", "-0.01"), ("b", "0.00"), ("c", None)], "k string, x string")
    got = dict(halves.groupBy("k").agg(rounded_mean(F.col("x").cast("decimal(20,2)"))).collect())
    assert got == {"a": Decimal("0.01"), "b": Decimal("-0.01"), "c": None}


def test_kpi_types(spark, sf001):
    types = dict(mart_jobs.daily_kpis(spark, sf001).dtypes)
    for name in ("total_revenue", "high_value_revenue", "medium_value_revenue", "low_value_revenue"):
        assert types[name] == "decimal(20,2)", name
    assert types["avg_order_value"] == "decimal(14,6)"


def test_numbering_deals_rows_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(sequence, "tasks_for", lambda rows: 7)
    df = spark.range(50).selectExpr("id as order_id", "id % 9 as customer_id", "date'2024-01-01' as order_date", "1 as amount")
    got = sequence_and_running_total(df, "customer_id", "order_date", "order_id", "amount", by_date=False)
    assert got.rdd.getNumPartitions() == 7
    assert got.where("order_sequence = running_total").count() == 50
