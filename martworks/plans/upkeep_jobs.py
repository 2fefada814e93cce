"""Jobs that keep stored tables small, readable at earlier times and quick to ask.

* ``unique_customers_by_period`` - distinct customers and median order value of any period
  from sketches stored for each day and country.
* ``quality_trend``              - check results per month that later runs only add to.
* ``customer_summary_versions``  - a table's earlier versions by time, and their removal.
* ``compact_order_table``        - many small files rewritten for lookups by customer or date.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.operators import quality as Q
from martworks.operators.layout import along_curve
from martworks.plans.context import BATCH_CUTOFF, Warehouse, new_run_dir, store
from martworks.plans.incremental_jobs import month_starts
from martworks.session import ts_lit
from martworks.sources import readers
from martworks.sources.schemas import ORDER_ROWS
from martworks.sources.writers import append_rows, expire_versions, read_back, read_table, table_path, version_times, write_table


def daily_sketches(details: DataFrame) -> DataFrame:
    """Per order date and country: the number of orders, and sketches of customers and amounts.

    The sketches can be merged, so any coarser period follows from these rows alone.
    """
    return details.groupBy("order_date", "country").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.theta_sketch_agg("customer_id").alias("customers"),
        F.count("amount").alias("amounts"),
        F.kll_sketch_agg_double(F.col("amount").cast("double")).alias("amount_sketch"),
    )


def merge_sketches(daily: DataFrame) -> DataFrame:
    """Orders, unique customers and median order value of each month, quarter, year and overall, by country.

    Days without a date only count overall. The median is one of the amounts.
    """
    starts = [F.struct(F.lit(p).alias("period"), F.trunc("order_date", p).alias("period_start")) for p in ("month", "quarter", "year")]
    overall = F.struct(F.lit("all").alias("period"), F.lit(None).cast("date").alias("period_start"))
    periods = F.when(F.col("order_date").isNull(), F.array(overall)).otherwise(F.array(overall, *starts))
    merged = daily.select(F.explode(periods).alias("p"), "*").groupBy("p.period", "p.period_start", "country").agg(
        F.sum("total_orders").alias("total_orders"),
        F.theta_sketch_estimate(F.theta_union_agg("customers")).cast("double").alias("unique_customers_estimate"),
        F.sum("amounts").alias("amounts"),
        F.kll_merge_agg_double("amount_sketch").alias("amount_sketch"),
    )
    median = F.when(F.col("amounts") > 0, F.kll_sketch_get_quantile_double("amount_sketch", F.lit(0.5))).cast("decimal(10,2)")
    return merged.withColumn("median_order_value_estimate", median).drop("amounts", "amount_sketch")


def unique_customers_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers and median order value of every period, from the stored daily sketches."""
    target = f"{new_run_dir(spark, 'daily_sketches')}/daily_sketches"
    return merge_sketches(store(spark, daily_sketches(Warehouse(spark, source_dir).order_details), target))


TREND_RESULTS = "rule_id long, load_month date, rows_loaded long, new_failures long"
SEEN_VALUES = "rule_id long, value string, n long"


def check_new_rows(rows: DataFrame, rules: list[Q.Rule], seen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What newly loaded rows add to the failures of each rule, and the values they hold.

    ``seen(rule_id, value, n)`` counts the values of all earlier rows for the ``unique``
    rules: a value fails once, when its second row arrives. Results of several loads add
    up, as do the counts of values.
    """
    rows = rows.withColumn("_month", F.trunc("loaded_at", "month"))
    failed = {r.rule_id: F.count_if(Q.row_failure(r, rows)) if r.check_type != "unique" else F.lit(0).cast("long") for r in rules}
    found = rows.groupBy("_month").agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.array(*[F.struct(F.lit(i).cast("long").alias("rule_id"), n.alias("new_failures")) for i, n in failed.items()]).alias("rules"),
    )
    results = [found.select("_month", "rows_loaded", F.inline("rules")).select("rule_id", F.col("_month").alias("load_month"), "rows_loaded", "new_failures")]
    values = []
    for rule in (r for r in rules if r.check_type == "unique"):
        value = F.col(rule.column_name).cast("string").alias("value")
        values.append(rows.select(F.lit(rule.rule_id).cast("long").alias("rule_id"), value, "_month").where("value is not null"))
    if not values:
        return results[0], seen.limit(0)
    new = reduce(DataFrame.union, values).groupBy("rule_id", "value", "_month").agg(F.count(F.lit(1)).alias("n"))
    known = seen.groupBy("rule_id", "value").agg(F.sum("n").alias("before"))
    upto = F.sum("n").over(Window.partitionBy("rule_id", "value").orderBy("_month"))
    counted = new.join(known, ["rule_id", "value"], "left").withColumn("upto", upto + F.coalesce("before", F.lit(0)))
    repeated = counted.where("upto > 1 and upto - n <= 1").groupBy("rule_id", F.col("_month").alias("load_month")).agg(
        F.lit(0).cast("long").alias("rows_loaded"), F.count(F.lit(1)).alias("new_failures")
    )
    return results[0].unionByName(repeated), new.groupBy("rule_id", "value").agg(F.sum("n").alias("n"))


def record_checks(spark: SparkSession, root: str, tables: dict[str, DataFrame], rules: list[Q.Rule]) -> DataFrame:
    """Check newly loaded rows of each table and add the results to those under ``root``.

    Returns all results so far. Earlier rows aren't read again.
    """
    for name in ("results", "values"):
        schema = TREND_RESULTS if name == "results" else SEEN_VALUES
        append_rows(spark.createDataFrame([], schema), f"{root}/{name}", spark.createDataFrame([], schema).schema)
    for name, rows in tables.items():
        own = [r for r in rules if r.table_name == name]
        if own:
            results, values = check_new_rows(rows, own, read_table(spark, f"{root}/values"))
            # Both are stored before either is added, so they see the same earlier values.
            results, values = (store(spark, df, f"{new_run_dir(spark, 'checked-rows')}/{name}") for df in (results, values))
            append_rows(values, f"{root}/values", values.schema)
            append_rows(results, f"{root}/results", results.schema)
    return read_table(spark, f"{root}/results")


def trend(spark: SparkSession, results: DataFrame, rules: list[Q.Rule]) -> DataFrame:
    """Failures to date of each rule at the end of each month with new rows, graded."""
    monthly = results.groupBy("rule_id", "load_month").agg(F.sum("rows_loaded").alias("rows_loaded"), F.sum("new_failures").alias("new_failures"))
    failures = F.sum("new_failures").over(Window.partitionBy("rule_id").orderBy("load_month"))
    graded = Q.grade(monthly.withColumn("failures", failures).join(Q.rule_frame(spark, rules), "rule_id"))
    return graded.select(
        "rule_id", "load_month", "table_name", "column_name", "check_type", "rows_loaded", "new_failures",
        F.col("failures").alias("failures_to_date"), "status",
    )


def quality_trend(spark: SparkSession, source_dir: str, second_run: str = BATCH_CUTOFF) -> DataFrame:
    """Check failures month by month, from one run over the earlier rows and one over the later ones."""
    w = Warehouse(spark, source_dir)
    tables = {"customer_rows": w.customer_rows, "order_rows": w.order_rows}
    rules = [r for r in Q.load_rules(w.check_rules, tables=list(tables)) if r.column_name and r.check_type in (*Q.ROW_LEVEL_CHECKS, "unique")]
    root, later = new_run_dir(spark, "quality_trend"), F.col("loaded_at") >= ts_lit(second_run)
    for loaded in (~later, later):
        results = record_checks(spark, root, {name: rows.where(loaded) for name, rows in tables.items()}, rules)
    return trend(spark, results, rules)


def customer_summary_versions(
    spark: SparkSession, source_dir: str, first_run: str = "2026-01-01", last_run: str = "2027-01-01", keep: int = 4
) -> DataFrame:
    """The customer summaries that monthly runs left and retention kept, with the time of their run."""
    target = f"{new_run_dir(spark, 'customer_summary_versions')}/customer_summary"
    for run in month_starts(first_run, last_run):
        write_table(Warehouse(spark, source_dir, run, arrived_before=run).customer_summary, target, at=run)
    expire_versions(spark, target, keep)
    versions = [
        spark.read.parquet(table_path(spark, target, at)).select(ts_lit(at).alias("version_time"), "*") for at in version_times(spark, target)
    ]
    return reduce(DataFrame.union, versions)


def compact_table(spark: SparkSession, target: str, schema, first: str, second: str) -> DataFrame:
    """Rewrite a table's files along a curve over two columns and remove the replaced ones.

    Readers see the old files until the new ones are complete. The rows don't change.
    """
    write_table(along_curve(read_back(spark, target, schema), first, second), target)
    expire_versions(spark, target, keep=1)
    return read_back(spark, target, schema)


def compact_order_table(spark: SparkSession, source_dir: str, cutoff: str = BATCH_CUTOFF) -> DataFrame:
    """The order table after a first load and daily appends, rewritten for lookups by customer and by date."""
    target = f"{new_run_dir(spark, 'compact_orders')}/orders"
    rows = readers.order_rows(spark, source_dir)
    write_table(rows.where(F.col("loaded_at") < ts_lit(cutoff)), target)
    later = rows.where(F.col("loaded_at") >= ts_lit(cutoff)).withColumn("_day", F.to_date("loaded_at"))
    days = later.agg(F.count_distinct("_day")).first()[0]
    append_rows(later.repartitionByRange(max(days, 1), "_day"), target, ORDER_ROWS)
    return compact_table(spark, target, ORDER_ROWS, "customer_id", "order_date")
