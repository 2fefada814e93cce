"""Sketches, check trends, table versions and file layout."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from glob import glob
from statistics import median

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from martworks.plans import quality_jobs, upkeep_jobs, upkeep_sql
from martworks.plans.context import Warehouse
from martworks.session import work_dir
from martworks.sources.schemas import ORDER_ROWS
from martworks.sources.writers import table_path, write_table
from tests.conftest import as_bag, assert_same_rows, duck


@pytest.mark.parametrize("name", sorted(upkeep_sql.QUERIES))
def test_upkeep_job(spark, data_dir, name):
    assert_same_rows(getattr(upkeep_jobs, name)(spark, data_dir), duck(upkeep_sql.QUERIES[name], data_dir))


def test_periods_from_sketches(spark, data_dir):
    exact = defaultdict(list)
    for day, country, customer, amount in Warehouse(spark, data_dir).order_details.select("order_date", "country", "customer_id", "amount").collect():
        periods = [("all", None)]
        if day:
            periods += [("month", day.replace(day=1)), ("quarter", dt.date(day.year, (day.month - 1) // 3 * 3 + 1, 1)), ("year", dt.date(day.year, 1, 1))]
        for period in periods:
            exact[(*period, country)].append((customer, amount))
    got = {tuple(r[:3]): r for r in upkeep_jobs.unique_customers_by_period(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for key, rows in exact.items():
        amounts, r = [a for _, a in rows if a is not None], got[key]
        assert r.total_orders == len(rows)
        assert abs(r.unique_customers_estimate - len({c for c, _ in rows})) <= 0.1 * len({c for c, _ in rows})
        found = r.median_order_value_estimate
        assert (found is None) == (not amounts)
        if amounts:
            assert max(sum(a < found for a in amounts), sum(a > found for a in amounts)) <= 0.55 * len(amounts), median(amounts)


def test_trend_ends_at_the_report(spark, data_dir):
    trend = upkeep_jobs.quality_trend(spark, data_dir).collect()
    last = {}
    for r in sorted(trend, key=lambda r: (r.rule_id, r.load_month)):
        assert r.failures_to_date == r.new_failures + (last[r.rule_id].failures_to_date if r.rule_id in last else 0)
        last[r.rule_id] = r
    report = {r.rule_id: r for r in quality_jobs.quality_report_sources(spark, data_dir).collect()}
    assert last and all((r.failures_to_date, r.status) == (report[i].failures, report[i].status) for i, r in last.items())


def test_lookups_skip_most_files(spark):
    rng = random.Random(1)
    rows = [(i, 7 if rng.random() < 0.3 else rng.randint(1, 5000), dt.date(2020, 1, 1) + dt.timedelta(rng.randint(0, 2000))) for i in range(40_000)]
    schema = "order_id long, customer_id long, order_date date"
    df, target = spark.createDataFrame(rows + [(None, None, None)], schema), f"{work_dir(spark, 'layout')}/t"
    write_table(df.repartition(50), target)
    again = upkeep_jobs.compact_table(spark, target, df.schema, "customer_id", "order_date")
    assert as_bag(again.collect()) == as_bag(df.collect())
    ranges = defaultdict(list)
    for file in glob(f"{table_path(spark, target).removeprefix('file:')}/*.parquet"):
        group = pq.ParquetFile(file).metadata.row_group(0)
        for i, name in ((1, "customer_id"), (2, "order_date")):
            ranges[name].append((group.column(i).statistics.min, group.column(i).statistics.max))
    assert len(ranges["order_date"]) == 16, "the fifty small files are gone"
    for name, value in (("customer_id", 3000), ("order_date", dt.date(2023, 5, 5))):
        assert sum(low <= value <= high for low, high in ranges[name]) <= 7, name


def test_compaction_keeps_every_row(spark, odd):
    compacted = upkeep_jobs.compact_order_table(spark, odd)
    assert compacted.columns == ORDER_ROWS.fieldNames()
    assert Counter(map(str, duck("SELECT count(*), count(DISTINCT order_id), sum(amount) FROM order_rows", odd))) == Counter(
        [str(tuple(compacted.agg(F.count("*"), F.count_distinct("order_id"), F.sum("amount")).first()))]
    )
