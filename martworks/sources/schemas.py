"""Declared schemas of the raw inputs and of the built history tables."""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMER_ROWS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

ORDER_ROWS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("product_category", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

#: Columns every type-2 history table adds to the tracked attributes.
VERSION_COLUMNS = ["updated_at", "snapshot_timestamp", "valid_from", "valid_to", "version_updated_at"]

CUSTOMER_VERSIONS = T.StructType(
    [f for f in CUSTOMER_ROWS.fields if f.name != "loaded_at"]
    + [T.StructField(c, T.TimestampNTZType()) for c in VERSION_COLUMNS]
)

ORDER_VERSIONS = T.StructType(
    [f for f in ORDER_ROWS.fields if f.name != "loaded_at"]
    + [T.StructField(c, T.TimestampNTZType()) for c in VERSION_COLUMNS]
)

CHECK_RULES = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("run_order", T.IntegerType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_type", T.StringType()),
        T.StructField("allowed", T.ArrayType(T.StringType())),
        T.StructField("min_value", T.StringType()),
        T.StructField("max_value", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("error_if", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)

SOURCE_SCHEMAS = {
    "customer_rows": CUSTOMER_ROWS,
    "order_rows": ORDER_ROWS,
    "customer_versions": CUSTOMER_VERSIONS,
    "check_rules": CHECK_RULES,
}
