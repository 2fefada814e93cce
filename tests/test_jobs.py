"""Source, incremental and load jobs against their reference SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martworks.plans import incremental_jobs, incremental_sql, mart_jobs, source_jobs, source_sql
from martworks.session import work_dir
from martworks.sources.schemas import ORDER_ROWS
from martworks.sources.writers import append_rows, read_back
from tests.conftest import as_bag, assert_same_rows, duck

SOURCE = sorted(source_sql.QUERIES)
INCREMENTAL = sorted(k for k in incremental_sql.QUERIES if hasattr(incremental_jobs, k))


@pytest.mark.parametrize("name", SOURCE)
def test_source_job(spark, data_dir, name):
    assert_same_rows(getattr(source_jobs, name)(spark, data_dir), duck(source_sql.QUERIES[name], data_dir))


@pytest.mark.parametrize("name", INCREMENTAL)
def test_incremental_job(spark, data_dir, name):
    df = getattr(incremental_jobs, name)(spark, data_dir)
    assert_same_rows(df, duck(incremental_sql.QUERIES[name], data_dir))


@pytest.mark.parametrize("name", sorted(source_sql.ESTIMATED))
def test_estimates_within_bounds(spark, data_dir, name):
    got = {tuple(r[:-1]): r[-1] for r in getattr(source_jobs, name)(spark, data_dir).collect()}
    exact = {tuple(r[:-1]): r[-1] for r in duck(source_sql.ESTIMATED[name], data_dir)}
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v if v else abs(got[k]) for k, v in exact.items()]
    assert all(e <= 0.25 for e in errors)
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)
    assert all(got[k] == 0 for k, v in exact.items() if v == 0)


def bag(df):
    return as_bag(tuple(r) for r in df.collect())


def order_log(spark, *rows):
    """Rows of (order_id, order_date, amount), made up for these tests."""
    full = [(i, 1, dt.date.fromisoformat(d), Decimal(a), "Books", "Completed", dt.datetime(2026, 1, 9)) for i, d, a in rows]
    return spark.createDataFrame(full, ORDER_ROWS)


def test_full_refresh_leaves_nothing_of_the_old_table(spark, odd):
    """The old table holds a date and an order that the inputs don't have."""
    target = f"{work_dir(spark, 'refresh')}/facts"
    fresh = bag(mart_jobs.order_facts(spark, odd))
    facts = mart_jobs.full_refresh_order_facts(spark, odd, target)
    stale = facts.limit(5).withColumn("order_date", F.lit("1999-01-01").cast("date")).withColumn("order_id", F.lit(-1).cast("long"))
    append_rows(stale, target, facts.schema, ["order_date"])
    assert read_back(spark, target, facts.schema).where("order_id = -1").count() == 5
    assert bag(mart_jobs.full_refresh_order_facts(spark, odd, target)) == fresh
