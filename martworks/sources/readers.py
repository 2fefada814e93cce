"""Readers for the raw inputs, always with the declared schema (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martworks.sources.schemas import SOURCE_SCHEMAS


def source_path(source_dir: str, name: str) -> str:
    """Location of one input table: ``<source_dir>/<name>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Scan a Parquet input with a fixed schema; filters and projections push down."""
    return spark.read.schema(schema).parquet(location)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one of the declared inputs (customer_rows, order_rows, ...) from a folder."""
    return read_source(spark, source_path(source_dir, name), SOURCE_SCHEMAS[name])


def customer_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "customer_rows")


def order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "order_rows")


def customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "customer_versions")


def check_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "check_rules")
