"""Shared context for the jobs: inputs, the model chain, the clock and storage.

A ``Warehouse`` reads the four inputs from one folder and exposes the models as lazy
DataFrames, so a job that needs several models plans them over the same scans. The
optional ``arrived_before`` instant shows the inputs as they were at an earlier run:
only rows whose ``loaded_at`` is earlier are visible.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martworks.operators.quality import Rule, quality_report
from martworks.plans import marts
from martworks.session import instant, ts_lit, work_dir
from martworks.sources import readers
from martworks.sources.writers import read_back, write_table

#: Default run time of the jobs and the instant that splits earlier from newer rows.
RUN_TS = "2027-01-01 00:00:00"
BATCH_CUTOFF = "2026-07-01 00:00:00"


class Warehouse:
    """Inputs and models of one run."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        run_ts: str | dt.datetime = RUN_TS,
        arrived_before: str | dt.datetime | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.run_ts = instant(run_ts)
        self.arrived_before = instant(arrived_before) if arrived_before is not None else None

    def _visible(self, df: DataFrame) -> DataFrame:
        if self.arrived_before is None:
            return df
        return df.where(F.col("loaded_at") < ts_lit(self.arrived_before))

    @property
    def today(self) -> dt.date:
        return self.run_ts.date()

    @cached_property
    def customer_rows(self) -> DataFrame:
        return self._visible(readers.customer_rows(self.spark, self.source_dir))

    @cached_property
    def order_rows(self) -> DataFrame:
        return self._visible(readers.order_rows(self.spark, self.source_dir))

    @cached_property
    def customer_versions(self) -> DataFrame:
        return readers.customer_versions(self.spark, self.source_dir)

    @cached_property
    def check_rules(self) -> DataFrame:
        return readers.check_rules(self.spark, self.source_dir)

    @cached_property
    def latest_customers(self) -> DataFrame:
        return marts.latest_customers(self.customer_rows)

    @cached_property
    def latest_orders(self) -> DataFrame:
        return marts.latest_orders(self.order_rows)

    @cached_property
    def customer_orders(self) -> DataFrame:
        return marts.customer_orders(self.latest_customers, self.latest_orders)

    def order_details_for(self, placeholders: bool = False) -> DataFrame:
        return marts.order_details(
            self.latest_customers, self.latest_orders, placeholders=placeholders, today=self.today
        )

    @cached_property
    def order_details(self) -> DataFrame:
        return self.order_details_for(False)

    @cached_property
    def customer_summary(self) -> DataFrame:
        return marts.customer_summary(self.order_details)

    def facts_from(self, details: DataFrame, predicate=None, base: DataFrame | None = None, by_date: bool = True) -> DataFrame:
        """Order facts over ``details``. The numbering reads the details twice (row counts
        and rows), so they are first stored in the shared work folder and read back:
        computed once, and a lost executor never recomputes the reductions behind them. Only
        columns that the facts keep are stored."""
        details = details.select(*[c for c in details.columns if c in marts.ORDER_FACTS_COLUMNS])
        stored = f"{work_dir(self.spark, 'order_details')}/order_details"
        write_table(details, stored)
        details = read_back(self.spark, stored, details.schema)
        return marts.order_facts(details, self.run_ts, predicate=predicate, base=base, by_date=by_date)

    @cached_property
    def order_facts(self) -> DataFrame:
        return self.facts_from(self.order_details)

    @cached_property
    def daily_kpis(self) -> DataFrame:
        return marts.daily_kpis(self.facts_from(self.order_details, by_date=False))


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for the tables one job run writes."""
    return work_dir(spark, job)


def store(
    spark: SparkSession,
    df: DataFrame,
    target: str,
    partition_by: list[str] | None = None,
    schema: StructType | None = None,
    grouped: bool = False,
) -> DataFrame:
    """Write ``df`` as a table (replacing earlier contents) and return it read back
    with its schema and column order."""
    schema = schema or df.schema
    write_table(df, target, partition_by, grouped=grouped)
    return read_back(spark, target, schema)


def check_and_record(spark: SparkSession, table: DataFrame, table_name: str, rules: list[Rule], target: str) -> DataFrame:
    """Evaluate a model's declared checks on its stored table and store the report.

    Failing checks are recorded, not raised, so the job goes on.
    """
    report = quality_report(spark, {table_name: table}, rules)
    write_table(report.coalesce(1), target)
    return read_back(spark, target, report.schema)
