"""The warehouse models, as functions from DataFrames to DataFrames.

Dependency order::

    customer_rows ─► latest_customers ─┬─► customer_orders
    order_rows ────► latest_orders ────┴─► order_details ─► customer_summary
                                              └───────────────┴─► order_facts ─► daily_kpis

Every model is lazy; Spark plans a chain of them as one query, so filters and column
pruning reach the Parquet scans. Thresholds and the run time are arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.functions.columns import (
    COMPLETED,
    HIGH_VALUE,
    LOW_VALUE,
    MEDIUM_VALUE,
    PENDING,
    condition_flag,
    customer_tier,
    date_parts,
    days_since,
    order_value_tier,
    placeholder_columns,
    rounded_mean,
    safe_ratio,
)
from martworks.operators.joins import dimension_left_join, without_match
from martworks.operators.latest import latest_per_key
from martworks.operators.sequence import sequence_and_running_total
from martworks.session import ts_lit

ORDER_DETAILS_COLUMNS = [
    "customer_id", "customer_name", "email", "country", "customer_segment",
    "order_id", "order_date", "amount", "product_category", "order_status",
    "order_value_tier", "order_year", "order_month", "order_day",
    "days_since_signup", "is_completed",
]

CUSTOMER_SUMMARY_COLUMNS = [
    "customer_id", "customer_name", "country", "customer_segment",
    "total_orders", "total_revenue", "avg_order_value", "max_order_value", "min_order_value",
    "first_order_date", "last_order_date", "completed_orders", "pending_orders",
    "high_value_orders", "medium_value_orders", "low_value_orders",
    "distinct_categories", "customer_tier",
]

ORDER_FACTS_COLUMNS = [
    "order_id", "order_date", "customer_id", "customer_name", "country", "customer_segment",
    "amount", "product_category", "order_status", "order_value_tier",
    "customer_total_orders", "customer_total_revenue", "customer_tier",
    "order_sequence", "customer_running_total", "last_updated_at", "is_first_order",
]

KPI_DIMENSIONS = ["order_date", "order_year", "order_month", "country", "customer_segment", "customer_tier"]

KPI_MEASURES = [
    "unique_customers", "total_orders", "total_revenue", "avg_order_value",
    "completed_orders", "pending_orders", "high_value_revenue", "medium_value_revenue",
    "low_value_revenue", "first_time_orders", "distinct_categories",
    "avg_customer_lifetime_value", "revenue_per_customer",
]

#: Measures that add up across groups; the others (distinct counts, means, ratios) do not.
ADDITIVE_KPIS = [
    "total_orders", "total_revenue", "completed_orders", "pending_orders",
    "high_value_revenue", "medium_value_revenue", "low_value_revenue", "first_time_orders",
]


def latest_customers(customer_rows: DataFrame) -> DataFrame:
    """Newest row per customer: greatest signup_date (NULL oldest), then loaded_at."""
    return latest_per_key(customer_rows, "customer_id", ["signup_date", "loaded_at"])


def latest_orders(order_rows: DataFrame) -> DataFrame:
    """Newest row per order: greatest order_date (NULL oldest), then loaded_at."""
    return latest_per_key(order_rows, "order_id", ["order_date", "loaded_at"])


def customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers joined to their orders; a customer without orders appears once.

    Orders with a NULL or unknown customer drop out. Bag semantics: pass reduced
    inputs for one row per pair, raw change logs for the literal multiplying join.
    """
    return dimension_left_join(
        customers.select("customer_id", "name", "country"),
        orders.select("customer_id", "order_id", "amount"),
        "customer_id",
        ["customer_id", "name", "country", "order_id", "amount"],
    )


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers whose id no order carries."""
    return without_match(customers, orders, "customer_id").select(
        "customer_id", "name", "country", "customer_segment", "signup_date"
    )


def order_details(
    customers: DataFrame,
    orders: DataFrame,
    high: float = 200,
    medium: float = 100,
    placeholders: bool = False,
    today: str | dt.date | None = None,
) -> DataFrame:
    """Orders with customer attributes, value tier, date parts, tenure and a
    completion flag; one row per order with a known customer.

    ``placeholders=True`` reproduces the literal model in which email, segment, order
    date, signup date, category and status are constants (dated ``today``).
    """
    joined = orders.join(
        customers.select(
            "customer_id",
            F.col("name").alias("customer_name"),
            "email",
            "country",
            "customer_segment",
            "signup_date",
        ),
        "customer_id",
        "inner",
    )
    if placeholders:
        if today is None:
            raise ValueError("placeholders need the run date as today")
        joined = placeholder_columns(joined, today)
    return joined.select(
        "customer_id", "customer_name", "email", "country", "customer_segment",
        "order_id", "order_date", "amount", "product_category", "order_status",
        order_value_tier("amount", high, medium).alias("order_value_tier"),
        *[c.alias(n) for n, c in date_parts("order_date", "order").items()],
        days_since("order_date", "signup_date").alias("days_since_signup"),
        condition_flag(F.col("order_status") == F.lit(COMPLETED), as_int=True).alias("is_completed"),
    )


def customer_summary(details: DataFrame, vip: float = 500, regular: float = 200) -> DataFrame:
    """Lifetime order metrics and tier per customer with at least one order.

    One aggregation with map-side partial aggregation, so a customer with a huge
    number of orders costs no more than any other group. ``pending_orders`` counts
    orders that are not completed, whatever their status.
    """
    agg = details.groupBy("customer_id", "customer_name", "country", "customer_segment").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("amount").alias("total_revenue"),
        F.avg("amount").alias("avg_order_value"),
        F.max("amount").alias("max_order_value"),
        F.min("amount").alias("min_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_if(F.col("is_completed") == 1).alias("completed_orders"),
        F.count_if(F.col("is_completed") == 0).alias("pending_orders"),
        F.count_if(F.col("order_value_tier") == HIGH_VALUE).alias("high_value_orders"),
        F.count_if(F.col("order_value_tier") == MEDIUM_VALUE).alias("medium_value_orders"),
        F.count_if(F.col("order_value_tier") == LOW_VALUE).alias("low_value_orders"),
        F.count_distinct("product_category").alias("distinct_categories"),
    )
    return agg.withColumn("customer_tier", customer_tier("total_revenue", vip, regular)).select(
        *CUSTOMER_SUMMARY_COLUMNS
    )


def attach_customer_totals(details: DataFrame, summary: DataFrame) -> DataFrame:
    """Each order with its customer's lifetime totals and tier (left join)."""
    return details.join(
        summary.select(
            "customer_id",
            F.col("total_orders").alias("customer_total_orders"),
            F.col("total_revenue").alias("customer_total_revenue"),
            "customer_tier",
        ),
        "customer_id",
        "left",
    )


def with_order_sequence(
    facts: DataFrame,
    base: DataFrame | None = None,
    keep=None,
    totals: tuple[str, str] | None = None,
    by_date: bool = True,
) -> DataFrame:
    """Add order_sequence, customer_running_total and is_first_order per customer.

    Orders are numbered by order_date ascending (NULL last), ties by order_id. ``keep``
    numbers only the rows it selects; ``base`` continues earlier numbering;
    ``totals`` also returns each customer's order count and revenue over all rows.
    """
    out = sequence_and_running_total(
        facts,
        key="customer_id",
        date_col="order_date",
        id_col="order_id",
        value_col="amount",
        sequence_name="order_sequence",
        total_name="customer_running_total",
        keep=keep,
        base=base,
        totals=totals,
        by_date=by_date,
    )
    return out.withColumn("is_first_order", condition_flag(F.col("order_sequence") == 1))


def order_facts(
    details: DataFrame,
    run_ts: str | dt.datetime,
    summary: DataFrame | None = None,
    predicate=None,
    base: DataFrame | None = None,
    vip: float = 500,
    regular: float = 200,
    by_date: bool = True,
) -> DataFrame:
    """Order facts with lifetime totals, per-customer sequence and running total.

    Without ``summary`` the lifetime totals and tier come from the same window or
    chunk pass as the running totals, so the details are read once; with it, they
    are joined from the given customer summary.

    ``predicate`` is the incremental filter. It applies before the windows, so the
    sequence restarts within the kept rows unless ``base`` carries earlier totals,
    while lifetime totals still cover every order. Facts of a full build lie together by
    date for storing them so, unless ``by_date`` is false.
    """
    if summary is None:
        facts = with_order_sequence(
            details,
            base,
            keep=predicate,
            totals=("customer_total_orders", "customer_total_revenue"),
            by_date=by_date,
        )
        facts = facts.withColumn(
            "customer_total_revenue", F.col("customer_total_revenue").cast("decimal(20,2)")
        ).withColumn("customer_tier", customer_tier("customer_total_revenue", vip, regular))
    else:
        facts = attach_customer_totals(details, summary)
        facts = with_order_sequence(facts, base, keep=predicate, by_date=by_date)
    return facts.withColumn("last_updated_at", ts_lit(run_ts)).select(*ORDER_FACTS_COLUMNS)


def daily_kpis(facts: DataFrame) -> DataFrame:
    """Thirteen KPIs per day, country, customer segment and customer tier.

    One aggregation. The two exact distinct counts are planned by Spark as one
    ``Expand`` feeding a two-phase aggregation; partial aggregation on (group,
    customer) and (group, category) shrinks the expanded rows before the shuffle.
    Measured faster than counting categories with a per-group set, which forces the
    object aggregate into its sort-based fallback on many groups.
    """
    amount = F.col("amount")
    tier = F.col("order_value_tier")
    grouped = facts.groupBy(
        "order_date",
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        "country",
        "customer_segment",
        "customer_tier",
    ).agg(
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count("order_id").alias("total_orders"),
        F.sum(amount).alias("total_revenue"),
        F.avg(amount).alias("avg_order_value"),
        F.count_if(F.col("order_status") == COMPLETED).alias("completed_orders"),
        F.count_if(F.col("order_status") == PENDING).alias("pending_orders"),
        F.sum(F.when(tier == HIGH_VALUE, amount).otherwise(F.lit(0))).cast("decimal(20,2)").alias("high_value_revenue"),
        F.sum(F.when(tier == MEDIUM_VALUE, amount).otherwise(F.lit(0))).cast("decimal(20,2)").alias("medium_value_revenue"),
        F.sum(F.when(tier == LOW_VALUE, amount).otherwise(F.lit(0))).cast("decimal(20,2)").alias("low_value_revenue"),
        F.count_if(F.col("is_first_order")).alias("first_time_orders"),
        F.count_distinct("product_category").alias("distinct_categories"),
        rounded_mean("customer_running_total").cast("decimal(24,2)").alias("avg_customer_lifetime_value"),
    )
    return grouped.withColumn(
        "revenue_per_customer",
        safe_ratio(F.col("total_revenue"), F.col("unique_customers")).cast("decimal(24,2)"),
    ).select(*KPI_DIMENSIONS, *KPI_MEASURES)


def reaggregate_kpis(summary: DataFrame, dimensions: list[str], measures: list[str] | None = None) -> DataFrame:
    """Answer a coarser KPI query from the stored daily summary.

    Only additive measures can be re-summed; asking for a distinct count, a mean or
    a ratio raises instead of returning a wrong number.
    """
    measures = list(ADDITIVE_KPIS if measures is None else measures)
    bad = [m for m in measures if m not in ADDITIVE_KPIS]
    if bad:
        raise ValueError(f"measures that cannot be summed across groups: {bad}")
    return summary.groupBy(*dimensions).agg(*[F.sum(m).alias(m) for m in measures])


def preview(df: DataFrame, n: int = 10, order_by: list | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` a repeatable top-n (no full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
