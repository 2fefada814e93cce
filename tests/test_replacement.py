"""Stored tables that are replaced while in use, and histories with several open versions."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from glob import glob

import pytest
from pyspark.sql import functions as F

from martworks.operators.history import attach_version_as_of, scd2_timestamp
from martworks.plans.incremental_jobs import continuation_base, incremental_append
from martworks.plans.marts import with_order_sequence
from martworks.plans.history_jobs import merge_customer_changes
from martworks.plans.stored_history import merge_into_history, read_history, store_history
from martworks.session import work_dir
from martworks.sources import readers
from martworks.sources.schemas import CUSTOMER_VERSIONS
from martworks.sources.writers import expire_versions, read_back, read_table, staged_replace, table_path, version_times, write_table

from .conftest import as_bag

RUN = "2027-01-01"


def bag(df):
    return as_bag(tuple(r) for r in df.collect())


def test_interrupted_replacement_keeps_the_history(spark, sf001):
    target, whole = (f"{work_dir(spark, 'replacement')}/history" for _ in range(2))
    changes = readers.customer_rows(spark, sf001)
    for path in (target, whole):
        write_table(readers.customer_versions(spark, sf001), path)
    before = bag(read_back(spark, target, CUSTOMER_VERSIONS))
    broken = read_back(spark, target, CUSTOMER_VERSIONS).selectExpr(
        *[c for c in CUSTOMER_VERSIONS.fieldNames() if c != "name"], "CAST(raise_error('stopped') AS STRING) AS name"
    )
    with pytest.raises(Exception, match="stopped"):
        staged_replace(spark, broken, target, CUSTOMER_VERSIONS)
    assert bag(read_back(spark, target, CUSTOMER_VERSIONS)) == before
    expected = bag(merge_customer_changes(spark, whole, changes, RUN))
    assert expected != before
    assert bag(merge_customer_changes(spark, target, changes, RUN)) == expected
    assert bag(merge_customer_changes(spark, target, changes, RUN)) == expected, "a replay changes nothing"


def test_several_open_versions_leave_one(spark):
    """Customer 1 has two open versions and a copy of the newer one; made up for this test."""

    def day(n):
        return dt.datetime(2026, 1, n)

    def version(customer, start, end=None):
        return (customer, "n", "e", "c", start.date(), "s", start, day(20), start, end, start)

    history = spark.createDataFrame(
        [version(1, day(1), day(2)), version(1, day(2)), version(1, day(5)), version(1, day(5)), version(2, day(3))], CUSTOMER_VERSIONS
    )
    batch = spark.createDataFrame(
        [(1, "n", "e", "c", day(9).date(), "t", day(9))],
        "customer_id long, name string, email string, country string, signup_date date, customer_segment string, updated_at timestamp_ntz",
    )
    got = scd2_timestamp(history, batch, "customer_id", RUN).select("customer_id", "valid_from", "valid_to").collect()
    assert sorted(map(tuple, got), key=str) == [
        (1, day(1), day(2)), (1, day(2), day(5)), (1, day(5), day(9)), (1, day(9), None), (2, day(3), None),
    ]


def test_interrupted_overwrite_keeps_the_table(spark):
    target = f"{work_dir(spark, 'overwrite')}/t"
    write_table(spark.range(100), target)
    with pytest.raises(Exception, match="stopped"):
        write_table(spark.range(100).selectExpr("CAST(raise_error('stopped') AS LONG) AS id"), target)
    assert read_table(spark, target).count() == 100
    write_table(spark.range(7), target)
    assert read_table(spark, target).count() == 7


def test_incremental_load_after_a_refresh_into_a_new_place(spark):
    target = f"{work_dir(spark, 'refreshed')}/t"
    full = spark.range(100)
    staged_replace(spark, full, target, full.schema)
    incremental_append(spark, lambda kept: spark.range(200) if kept is None else spark.range(200).where(kept), target, F.col("id") >= 197)
    assert read_table(spark, target).count() == 103


def test_versions_are_read_by_time_until_they_expire(spark):
    target = f"{work_dir(spark, 'versions')}/t"
    days = [f"2026-0{n}-01" for n in range(1, 6)]
    for n, day in enumerate(days):
        write_table(spark.range(n + 1), target, at=day)
    assert [spark.read.parquet(table_path(spark, target, t)).count() for t in ("2026-01-01", "2026-03-20", "2027-01-01")] == [1, 3, 5]
    assert expire_versions(spark, target, 2) == []
    assert [t.month for t in version_times(spark, target)] == [4, 5] and read_table(spark, target).count() == 5
    with pytest.raises(LookupError):
        table_path(spark, target, "2026-02-01")
    foreign = f"{work_dir(spark, 'foreign')}/t"
    for n in (1, 2):
        spark.range(n).write.parquet(f"{foreign}_versions/{n:012d}")
    assert len(expire_versions(spark, foreign, 1)) == 1, "versions of other processes are reported, not deleted"
    assert spark.read.parquet(f"{foreign}_versions/000000000001").count() == 1


def test_an_order_gets_one_version(spark):
    """Made-up versions: nested, overlapping, both open, copied, and with a gap."""
    t = lambda n: dt.datetime(2026, 1, n)
    versions = [
        (1, "a", t(1), None), (1, "b", t(3), t(5)), (1, "c", t(4), t(6)), (1, "d", t(8), None), (1, "d", t(8), None),
        (2, "x", t(2), t(3)), (2, "y", t(5), t(7)), (3, "z", t(4), t(4)),
    ]
    history = spark.createDataFrame(versions, "k long, name string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    facts = spark.createDataFrame([(k, t(n)) for k in (1, 2, 3, None) for n in range(1, 10)], "k long, at timestamp_ntz")
    got = attach_version_as_of(facts, history, "k", F.col("at"), ["name"]).collect()
    def newest(key, at):
        valid = [(start, name) for k, name, start, end in versions if k == key and start <= at and (end is None or end > at)]
        return max(valid, default=(None, None))
    assert sorted(map(str, ((r.k, r["at"], r._v_from, r._v_name) for r in got))) == sorted(
        str((k, t(n), *newest(k, t(n)))) for k in (1, 2, 3, None) for n in range(1, 10)
    )


def test_continued_totals_are_null_until_there_is_an_amount(spark):
    """Two customers, made up: one never has an amount, the other has one only in the later load."""
    schema = "customer_id long, order_date date, order_id long, amount decimal(10,2)"
    day = dt.date(2026, 1, 1)
    first = with_order_sequence(spark.createDataFrame([(1, day, 1, None), (2, day, 2, None)], schema))
    later = spark.createDataFrame([(1, day, 3, None), (2, day, 4, Decimal(5)), (2, day, 5, None)], schema)
    got = with_order_sequence(later, continuation_base(first)).select("order_id", "order_sequence", "customer_running_total").collect()
    assert sorted((a, b, None if c is None else int(c)) for a, b, c in got) == [(3, 2, None), (4, 2, 5), (5, 3, 5)]


def test_merges_leave_closed_versions_alone(spark, odd):
    target, whole = (f"{work_dir(spark, 'split')}/history" for _ in range(2))
    history, changes = readers.customer_versions(spark, odd), readers.customer_rows(spark, odd)
    store_history(history, target)
    write_table(history, whole)

    def files() -> dict[str, float]:
        return {f: os.stat(f).st_mtime_ns for f in glob(f"{target.removeprefix('file:')}/closed/*/*.parquet")}

    merge = lambda: merge_into_history(spark, target, changes, "customer_id", "signup_date", CUSTOMER_VERSIONS, RUN)
    before = files()
    expected = bag(merge_customer_changes(spark, whole, changes, RUN))
    assert bag(merge()) == expected and expected != bag(history)
    assert before.items() <= files().items(), "closed files are as they were"
    assert bag(merge()) == expected, "a replay changes nothing"
    # What a merge that stopped before replacing the open versions left behind doesn't count.
    history.where("valid_to IS NOT NULL").write.parquet(f"{target}/closed/merge=3")
    assert bag(read_history(spark, target, CUSTOMER_VERSIONS)) == expected
    assert bag(merge()) == expected
