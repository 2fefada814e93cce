"""Inputs and outputs: declared schemas, readers and the table load strategies."""

from martworks.sources.readers import (
    check_rules,
    customer_rows,
    customer_versions,
    order_rows,
    read_source,
    read_table,
    source_path,
)
from martworks.sources.schemas import (
    CHECK_RULES,
    CUSTOMER_ROWS,
    CUSTOMER_VERSIONS,
    ORDER_ROWS,
    ORDER_VERSIONS,
)
from martworks.sources.writers import (
    append_evolving,
    append_rows,
    clear_partitions,
    conform,
    create_partitioned_table,
    publish_view,
    read_back,
    replace_partitions,
    staged_replace,
    table_path,
    write_table,
)

__all__ = [
    "CHECK_RULES",
    "CUSTOMER_ROWS",
    "CUSTOMER_VERSIONS",
    "ORDER_ROWS",
    "ORDER_VERSIONS",
    "append_evolving",
    "append_rows",
    "check_rules",
    "clear_partitions",
    "conform",
    "create_partitioned_table",
    "customer_rows",
    "customer_versions",
    "order_rows",
    "publish_view",
    "read_back",
    "read_source",
    "read_table",
    "replace_partitions",
    "source_path",
    "staged_replace",
    "table_path",
    "write_table",
]
