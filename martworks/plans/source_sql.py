"""Reference SQL of the source jobs, for DuckDB over the raw input tables."""

from __future__ import annotations

from martworks.plans.mart_sql import BASE, details_cte

SOURCE_ROW_COUNTS = """SELECT 'customer_rows' AS table_name, count(*) AS row_count FROM customer_rows
UNION ALL SELECT 'order_rows', count(*) FROM order_rows
UNION ALL SELECT 'customer_versions', count(*) FROM customer_versions
UNION ALL SELECT 'check_rules', count(*) FROM check_rules"""

ORDERS_IN_DATE_RANGE = "SELECT * FROM order_rows WHERE order_date >= DATE '2026-01-01' AND order_date < DATE '2026-04-01'"

ORDERS_SINCE = "SELECT * FROM order_rows WHERE order_date >= DATE '2026-10-01'"

ORDERS_TRAILING_DAYS = "SELECT * FROM order_rows WHERE order_date >= DATE '2026-12-08' AND order_date < DATE '2026-12-16'"

ORDERS_LOOKBACK = "SELECT * FROM order_rows WHERE order_date >= DATE '2026-12-08'"

ORDERS_FOR_CUSTOMERS = "SELECT * FROM order_rows WHERE customer_id IN (1, 7, 42, 999999999999)"

RECENT_ORDERS_PREVIEW = """SELECT * FROM order_rows
ORDER BY order_date DESC NULLS LAST, order_id DESC, loaded_at DESC LIMIT 10"""

DUPLICATE_ORDER_ROWS = """SELECT order_id, customer_id, order_date, amount, product_category, order_status, loaded_at,
  count(*) AS copies FROM order_rows GROUP BY ALL HAVING count(*) > 1"""

LATE_ARRIVING_ORDERS = """SELECT *, CAST(CAST(loaded_at AS DATE) - order_date AS INTEGER) AS days_late
FROM order_rows WHERE CAST(loaded_at AS DATE) - order_date > 7"""

ORPHAN_ORDERS = f"""{BASE}
SELECT order_id, customer_id, order_date, amount,
  CASE WHEN customer_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM latest_orders o
WHERE customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customer_rows c WHERE c.customer_id = o.customer_id)"""

LATEST_CUSTOMERS = f"{BASE}\nSELECT * FROM latest_customers"

LATEST_ORDERS = f"{BASE}\nSELECT * FROM latest_orders"

PARTITION_PROFILE_ORDERS = "SELECT order_date, count(*) AS row_count FROM order_rows GROUP BY order_date"

PARTITION_PROFILE_CUSTOMERS = "SELECT country, count(*) AS row_count FROM customer_rows GROUP BY country"

#: Exact distinct counts the approximate jobs estimate.
EXACT_DAILY_UNIQUE_CUSTOMERS = """SELECT order_date, CAST(count(DISTINCT customer_id) AS DOUBLE) AS unique_customers_estimate
FROM order_rows GROUP BY order_date"""

EXACT_MONTHLY_UNIQUE_CUSTOMERS_BY_COUNTRY = f"""{BASE},
{details_cte()}
SELECT order_year, order_month, country, CAST(count(DISTINCT customer_id) AS DOUBLE) AS unique_customers_estimate
FROM order_details GROUP BY ALL"""

#: Query name -> reference SQL (exact results).
QUERIES = {
    "source_row_counts": SOURCE_ROW_COUNTS,
    "orders_in_date_range": ORDERS_IN_DATE_RANGE,
    "orders_since": ORDERS_SINCE,
    "orders_trailing_days": ORDERS_TRAILING_DAYS,
    "orders_lookback": ORDERS_LOOKBACK,
    "orders_for_customers": ORDERS_FOR_CUSTOMERS,
    "recent_orders_preview": RECENT_ORDERS_PREVIEW,
    "duplicate_order_rows": DUPLICATE_ORDER_ROWS,
    "late_arriving_orders": LATE_ARRIVING_ORDERS,
    "orphan_orders": ORPHAN_ORDERS,
    "latest_customers": LATEST_CUSTOMERS,
    "latest_orders": LATEST_ORDERS,
    "partition_profile_orders": PARTITION_PROFILE_ORDERS,
    "partition_profile_customers": PARTITION_PROFILE_CUSTOMERS,
}

#: Query name -> SQL of the exact values an approximate query estimates.
ESTIMATED = {
    "approx_daily_unique_customers": EXACT_DAILY_UNIQUE_CUSTOMERS,
    "approx_monthly_unique_customers_by_country": EXACT_MONTHLY_UNIQUE_CUSTOMERS_BY_COUNTRY,
}
