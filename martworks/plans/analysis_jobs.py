"""Analyses of the warehouse's own behaviour and of customer activity.

* ``late_row_impact`` - per order date, the rows and revenue that arrived after the
  incremental lookback and so never reached an incremental fact load.
* ``customer_cohort_retention`` - per first-order month, how many customers ordered
  again in each later month.
* ``monthly_revenue_restatement`` - each month's orders and revenue as known when the
  month closed, and as known now.
* ``customer_golden_records`` - the newest known value of each customer attribute.
* ``order_status_by_day`` - orders standing in each status at the end of each day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.functions.columns import midnight
from martworks.operators.latest import latest_per_key
from martworks.plans import marts
from martworks.plans.context import Warehouse
from martworks.sources import readers


def late_row_impact(spark: SparkSession, source_dir: str, lookback_days: int = 7) -> DataFrame:
    """Per order date: all rows, rows that arrived more than ``lookback_days`` days
    after the date, their revenue, and their share of the date's rows."""
    rows = readers.order_rows(spark, source_dir).where(F.col("order_date").isNotNull())
    late = F.datediff(F.to_date("loaded_at"), F.col("order_date")) > lookback_days
    return (
        rows.groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.count_if(late).alias("late_rows"),
            F.sum(F.when(late, F.col("amount"))).cast("decimal(20,2)").alias("late_revenue"),
        )
        .withColumn("late_share", (F.col("late_rows") / F.col("order_rows")).cast("double"))
    )


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by first-order month (cohort) and months since it, over the order
    details: ``customers`` ordered in that month, ``cohort_customers`` is the cohort's
    size. Month 0 is the first-order month itself.

    One order of each customer and month is enough, so the others are dropped before
    customers are looked up, and a customer with very many orders is one row a month.
    """
    w = Warehouse(spark, source_dir)
    month = F.trunc("order_date", "month")
    orders = w.latest_orders.where("order_date is not null").withColumn("month", month).dropDuplicates(["customer_id", "month"])
    active = marts.order_details(w.latest_customers, orders.drop("month")).select("customer_id", month.alias("month"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    offset = F.months_between("month", "cohort_month").cast("int").alias("months_since_first")
    counts = active.withColumn("cohort_month", first).groupBy("cohort_month", offset).agg(F.count(F.lit(1)).alias("customers"))
    # Every customer of a cohort ordered in its month 0. There is one row per cohort and month here.
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since_first", "customers", size.alias("cohort_customers"))


def details_at_close(customer_rows: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Orders in the month they were dated in when that month closed.

    Every month has another closing time, so all are found in one pass: the newest row
    of an order in a month, among those that arrived before its close, counts unless a
    row with a date after the month had arrived by then too. The customer must have
    been known by then.
    """
    rows = order_rows.where(F.col("order_date").isNotNull())
    rows = rows.withColumn("close", midnight(F.add_months(F.trunc("order_date", "month"), 1)))
    newest = latest_per_key(rows.where("loaded_at < close"), ["order_id", "close"], ["order_date", "loaded_at"])
    # Only rows that arrived before their own month began can count for an earlier close.
    ahead = rows.where(F.col("loaded_at") < midnight(F.trunc("order_date", "month"))).select(
        "order_id", midnight("order_date").alias("later"), F.col("loaded_at").alias("known_at")
    )
    moved = (newest["order_id"] == ahead["order_id"]) & (ahead["later"] >= newest["close"]) & (ahead["known_at"] < newest["close"])
    customers = customer_rows.groupBy("customer_id").agg(F.min("loaded_at").alias("first_known"))
    return newest.join(ahead, moved, "left_anti").join(customers, "customer_id").where("first_known < close")


def monthly_revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue of each month at its close and now, and the change in revenue."""
    w = Warehouse(spark, source_dir)

    def monthly(orders: DataFrame, suffix: str) -> DataFrame:
        month = [F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")]
        return orders.where(F.col("order_date").isNotNull()).groupBy(*month).agg(
            F.count(F.lit(1)).alias(f"orders_{suffix}"), F.sum("amount").alias(f"revenue_{suffix}")
        )

    both = monthly(details_at_close(w.customer_rows, w.order_rows), "at_close").join(
        monthly(w.order_details, "now"), ["order_year", "order_month"], "full_outer"
    )
    known = both.select(
        "order_year",
        "order_month",
        *[
            F.coalesce(f"{measure}_{suffix}", F.lit(0)).cast(kind).alias(f"{measure}_{suffix}")
            for suffix in ("at_close", "now")
            for measure, kind in (("orders", "long"), ("revenue", "decimal(20,2)"))
        ],
    )
    change = (F.col("revenue_now") - F.col("revenue_at_close")).cast("decimal(20,2)")
    return known.withColumn("revenue_change", change)


def _clean(name: str) -> Column:
    """Text without white space at its ends and with single spaces inside; empty text is NULL."""
    return F.nullif(F.trim(F.regexp_replace(name, r"[ \t\r\n]+", " ")), F.lit(""))


def best_known(columns: Sequence[str], newest: Sequence[str]) -> list[Column]:
    """For each column an aggregate that takes its newest non-NULL value."""
    return [F.max(F.when(F.col(c).isNotNull(), F.struct(*newest, c)))[c].alias(c) for c in columns]


def customer_golden_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per customer with the newest known value of each attribute.

    Countries that differ only in case take the spelling that most rows use.
    """
    names = ("name", "email", "country", "customer_segment")
    rows = Warehouse(spark, source_dir).customer_rows.withColumns({c: _clean(c) for c in names})
    rows = rows.withColumn("folded", F.translate("country", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    spellings = rows.where("folded is not null").groupBy("folded", "country").agg((-F.count(F.lit(1))).alias("rank"))
    common = spellings.groupBy("folded").agg(F.min(F.struct("rank", "country"))["country"].alias("country"))
    rows = rows.drop("country").join(common, "folded", "left")
    return rows.groupBy("customer_id").agg(
        *best_known(names, ("signup_date", "loaded_at")),
        F.min("signup_date").alias("signup_date"),
        F.max("signup_date").alias("last_changed"),
    )


def order_status_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders standing in each status at the end of each day, and their value.

    Each order's state of a day counts from that day on and stops counting on the day of
    its next state. Summed over time, these changes give the standing of every day, so no
    order is repeated for the days on which nothing happens to it.
    """
    rows = Warehouse(spark, source_dir).order_rows.where("order_date is not null")
    state = F.max(F.struct("loaded_at", "order_status", "amount")).alias("state")
    days = rows.groupBy("order_id", "order_date").agg(state).select("order_id", "order_date", "state.order_status", "state.amount")
    until = F.lead("order_date").over(Window.partitionBy("order_id").orderBy("order_date"))
    moves = F.explode(F.array(F.struct("order_date", F.lit(1).alias("sign")), F.struct(F.col("until").alias("order_date"), F.lit(-1).alias("sign"))))
    moved = days.withColumn("until", until).select(moves.alias("m"), "order_status", "amount").where("m.order_date is not null")
    sign = F.col("m.sign")
    changes = moved.groupBy("m.order_date", "order_status").agg(
        F.sum(sign).alias("orders"),
        F.sum(F.when(F.col("amount").isNotNull(), sign)).alias("amounts"),
        F.sum(sign * F.col("amount")).cast("decimal(20,2)").alias("order_value"),
    )
    # From here on there is a row per date and status.
    in_time = Window.partitionBy("order_status").orderBy("order_date")
    standing = changes.select(
        "order_status", F.col("order_date").alias("since"), F.lead("order_date").over(in_time).alias("until"),
        *[F.coalesce(F.sum(c).over(in_time), F.lit(0)).alias(c) for c in ("orders", "amounts", "order_value")],
    )
    dates = rows.select("order_date").distinct()
    last = F.lit(dates.agg(F.max("order_date")).first()[0]).cast("date")
    held = standing.where("orders > 0").select(
        F.explode(F.sequence("since", F.coalesce(F.date_sub("until", 1), last))).alias("order_date"), "order_status", "orders",
        F.when(F.col("amounts") > 0, F.col("order_value")).cast("decimal(20,2)").alias("order_value"),
    )
    return held.join(dates, "order_date", "left_semi")
