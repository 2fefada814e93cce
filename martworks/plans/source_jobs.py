"""Jobs over the raw inputs: counts, date-filtered reads, previews and change-log scans.

Every job takes the Spark session and the folder holding the inputs, and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.filters import (
    filter_date_range,
    filter_keys,
    filter_lookback,
    filter_since,
    filter_trailing_days,
)
from martworks.operators.joins import without_match
from martworks.operators.latest import exact_duplicates
from martworks.plans import marts
from martworks.plans.context import Warehouse
from martworks.sources import readers

INPUT_TABLES = ["customer_rows", "order_rows", "customer_versions", "check_rules"]


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each input table, repeated rows included."""
    parts = [
        readers.read_table(spark, source_dir, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in INPUT_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orders_in_date_range(spark: SparkSession, source_dir: str, start: str = "2026-01-01", end: str = "2026-04-01") -> DataFrame:
    """Order rows with ``start <= order_date < end``."""
    return readers.order_rows(spark, source_dir).where(filter_date_range("order_date", start, end))


def orders_since(spark: SparkSession, source_dir: str, start: str = "2026-10-01") -> DataFrame:
    """Order rows on or after ``start``."""
    return readers.order_rows(spark, source_dir).where(filter_since("order_date", start))


def orders_trailing_days(spark: SparkSession, source_dir: str, today: str = "2026-12-15", days: int = 7) -> DataFrame:
    """Order rows of the ``days + 1`` dates ending with ``today``."""
    return readers.order_rows(spark, source_dir).where(filter_trailing_days("order_date", today, days))


def orders_lookback(spark: SparkSession, source_dir: str, today: str = "2026-12-15", days: int = 7) -> DataFrame:
    """Order rows from ``today - days`` on, later dates included."""
    return readers.order_rows(spark, source_dir).where(filter_lookback("order_date", today, days))


def orders_for_customers(
    spark: SparkSession, source_dir: str, customer_ids: tuple[int, ...] = (1, 7, 42, 999999999999)
) -> DataFrame:
    """All order rows of the listed customers."""
    return readers.order_rows(spark, source_dir).where(filter_keys("customer_id", customer_ids))


def recent_orders_preview(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most recent order rows in a repeatable order (a top-n, not a sort)."""
    order = [F.col("order_date").desc_nulls_last(), F.col("order_id").desc(), F.col("loaded_at").desc()]
    return marts.preview(readers.order_rows(spark, source_dir), n, order)


def duplicate_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of identical order rows that arrived more than once, with their size."""
    return exact_duplicates(readers.order_rows(spark, source_dir), "copies")


def late_arriving_orders(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Order rows that arrived more than ``days`` days after their order date."""
    rows = readers.order_rows(spark, source_dir)
    late = F.datediff(F.to_date("loaded_at"), F.col("order_date"))
    return rows.withColumn("days_late", late).where(F.col("days_late") > days)


def orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest orders whose customer is NULL or appears nowhere in the customer log."""
    w = Warehouse(spark, source_dir)
    orphans = without_match(w.latest_orders, w.customer_rows, "customer_id")
    return orphans.select(
        "order_id",
        "customer_id",
        "order_date",
        "amount",
        F.when(F.col("customer_id").isNull(), F.lit("null_customer")).otherwise(F.lit("unknown_customer")).alias("reason"),
    )


def latest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest row of each customer, values unchanged."""
    return marts.latest_customers(readers.customer_rows(spark, source_dir))


def latest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest row of each order, values unchanged."""
    return marts.latest_orders(readers.order_rows(spark, source_dir))


def partition_profile(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of a partition column (NULL is one value), in value order."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count")).orderBy(F.col(column).asc_nulls_first())


def partition_profile_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows per order date."""
    return partition_profile(readers.order_rows(spark, source_dir), "order_date")


def partition_profile_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows per exact country value."""
    return partition_profile(readers.customer_rows(spark, source_dir), "country")


def approx_daily_unique_customers(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per order date (HyperLogLog++ sketches,
    merged across tasks, so no customer list is ever gathered)."""
    return (
        readers.order_rows(spark, source_dir)
        .groupBy("order_date")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("unique_customers_estimate"))
    )


def approx_monthly_unique_customers_by_country(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per order month and country over the order details."""
    details = Warehouse(spark, source_dir).order_details
    return details.groupBy("order_year", "order_month", "country").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("unique_customers_estimate")
    )
