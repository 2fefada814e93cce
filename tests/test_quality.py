"""Quality checks against a brute-force evaluation of each rule in plain Python."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pytest
from pyspark.sql import functions as F
from martworks.plans import quality_jobs
from martworks.plans.context import Warehouse
from martworks.sources import readers


def _rows(source_dir: str, table: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    rel = con.execute(f"SELECT * FROM read_parquet('{source_dir}/{table}.parquet')")
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _typed(value: str, sample):
    if isinstance(sample, dt.date):
        return dt.date.fromisoformat(value)
    if isinstance(sample, decimal.Decimal):
        return decimal.Decimal(value)
    return int(value)


def _text(v) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


DUCK_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DATE": "date", "BOOLEAN": "boolean"}


def test_gate_skips_after_first_error(spark, sf001):
    report = sorted(quality_jobs.quality_gate(spark, sf001).collect(), key=lambda r: (r["run_order"], r["rule_id"]))
    errors = [r["run_order"] for r in report if r["status"] == "error"]
    assert errors, "the declared rules include failing errors"
    first = min(errors)
    for r in report:
        if r["run_order"] > first:
            assert r["status"] == "skipped" and r["failures"] is None
        else:
            assert r["status"] != "skipped"


def test_marts_and_critical_reports_agree(spark, odd):
    """Both grade the same tables, so rules in both reports have the same result."""
    built = {r.rule_id: r for r in quality_jobs.quality_report_marts(spark, odd).collect()}
    inputs = {r.rule_id: r for r in quality_jobs.quality_report_sources(spark, odd).collect()}
    declared = [r for r in readers.check_rules(spark, odd).collect()]
    assert built.keys() == {r.rule_id for r in declared if r.table_name in quality_jobs.BUILT_TABLES}
    critical = quality_jobs.quality_report_critical(spark, odd).collect()
    assert {r.rule_id for r in critical} == {r.rule_id for r in declared if "critical" in r.tags}
    assert all(r == (built | inputs)[r.rule_id] for r in critical)
    summary = Warehouse(spark, odd).customer_summary
    for rule in (r for r in declared if r.table_name == "customer_summary" and r.check_type == "not_null" and r.column_name):
        assert built[rule.rule_id].failures == summary.where(F.col(rule.column_name).isNull()).count()
