"""Reference SQL of the mart jobs, for DuckDB over the raw input tables.

Each constant is one self-contained query returning what the job of the same name
returns; the tests run both and compare. Means and ratios are computed in integer
cents so DuckDB's double arithmetic cannot move a half-cent rounding.
"""

from __future__ import annotations


def half_up(total: str, count: str, scale: int) -> str:
    """SQL for ``total / count`` rounded half away from zero to ``scale`` places,
    where ``total`` is a 2-decimal amount; NULL when ``count`` is 0."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    factor = 10 ** (scale - 2) if scale >= 2 else 1
    unit = "0." + "0" * (scale - 1) + "1" if scale > 0 else "1"
    return (
        f"CAST(CAST(sign({cents}) * ((abs({cents}) * {factor} * 2 + ({count})) // NULLIF(2 * ({count}), 0)) AS DECIMAL(38,0))"
        f" * CAST({unit} AS DECIMAL(18,{scale})) AS DECIMAL(38,{scale}))"
    )


LATEST_CUSTOMERS_CTE = """latest_customers AS (
  SELECT customer_id, name, email, country, signup_date, customer_segment, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY signup_date DESC NULLS LAST,
      loaded_at DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST,
      country DESC NULLS LAST, customer_segment DESC NULLS LAST) AS rn
    FROM customer_rows) WHERE rn = 1)"""

LATEST_ORDERS_CTE = """latest_orders AS (
  SELECT order_id, customer_id, order_date, amount, product_category, order_status, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_date DESC NULLS LAST,
      loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, amount DESC NULLS LAST,
      product_category DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
    FROM order_rows) WHERE rn = 1)"""


def details_cte(placeholders: bool = False, today: str = "2027-01-01") -> str:
    if placeholders:
        email, seg, odate, sdate, cat, status = (
            "''", "'Standard'", f"DATE '{today}'", f"DATE '{today}'", "'General'", "'Completed'"
        )
    else:
        email, seg, odate, sdate, cat, status = (
            "c.email", "c.customer_segment", "o.order_date", "c.signup_date", "o.product_category", "o.order_status"
        )
    return f"""order_details AS (
  SELECT o.customer_id, c.name AS customer_name, {email} AS email, c.country,
    {seg} AS customer_segment, o.order_id, {odate} AS order_date, o.amount,
    {cat} AS product_category, {status} AS order_status,
    CASE WHEN o.amount >= 200 THEN 'High Value' WHEN o.amount >= 100 THEN 'Medium Value' ELSE 'Low Value' END AS order_value_tier,
    CAST(year({odate}) AS INTEGER) AS order_year, CAST(month({odate}) AS INTEGER) AS order_month,
    CAST(day({odate}) AS INTEGER) AS order_day,
    CAST({odate} - {sdate} AS INTEGER) AS days_since_signup,
    CASE WHEN {status} = 'Completed' THEN 1 ELSE 0 END AS is_completed
  FROM latest_orders o JOIN latest_customers c ON o.customer_id = c.customer_id)"""


SUMMARY_CTE = f"""customer_summary AS (
  SELECT customer_id, customer_name, country, customer_segment,
    count(order_id) AS total_orders, sum(amount) AS total_revenue,
    {half_up('sum(amount)', 'count(amount)', 6)} AS avg_order_value,
    max(amount) AS max_order_value, min(amount) AS min_order_value,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    count(*) FILTER (WHERE is_completed = 1) AS completed_orders,
    count(*) FILTER (WHERE is_completed = 0) AS pending_orders,
    count(*) FILTER (WHERE order_value_tier = 'High Value') AS high_value_orders,
    count(*) FILTER (WHERE order_value_tier = 'Medium Value') AS medium_value_orders,
    count(*) FILTER (WHERE order_value_tier = 'Low Value') AS low_value_orders,
    count(DISTINCT product_category) AS distinct_categories,
    CASE WHEN sum(amount) >= 500 THEN 'VIP' WHEN sum(amount) >= 200 THEN 'Regular' ELSE 'New' END AS customer_tier
  FROM order_details GROUP BY customer_id, customer_name, country, customer_segment)"""


def facts_cte(run_ts: str = "2027-01-01 00:00:00") -> str:
    return f"""order_facts AS (
  SELECT d.order_id, d.order_date, d.customer_id, d.customer_name, d.country, d.customer_segment,
    d.amount, d.product_category, d.order_status, d.order_value_tier,
    s.total_orders AS customer_total_orders, s.total_revenue AS customer_total_revenue, s.customer_tier,
    row_number() OVER (PARTITION BY d.customer_id ORDER BY d.order_date ASC NULLS LAST, d.order_id) AS order_sequence,
    sum(d.amount) OVER (PARTITION BY d.customer_id ORDER BY d.order_date ASC NULLS LAST, d.order_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS customer_running_total,
    TIMESTAMP '{run_ts}' AS last_updated_at
  FROM order_details d LEFT JOIN customer_summary s ON d.customer_id = s.customer_id)"""


FACTS_SELECT = """SELECT order_id, order_date, customer_id, customer_name, country, customer_segment, amount,
  product_category, order_status, order_value_tier, customer_total_orders, customer_total_revenue,
  customer_tier, order_sequence, customer_running_total, last_updated_at,
  order_sequence = 1 AS is_first_order FROM order_facts"""

KPIS_SELECT = f"""SELECT order_date, CAST(year(order_date) AS INTEGER) AS order_year,
  CAST(month(order_date) AS INTEGER) AS order_month, country, customer_segment, customer_tier,
  count(DISTINCT customer_id) AS unique_customers, count(order_id) AS total_orders,
  sum(amount) AS total_revenue, {half_up('sum(amount)', 'count(amount)', 6)} AS avg_order_value,
  count(*) FILTER (WHERE order_status = 'Completed') AS completed_orders,
  count(*) FILTER (WHERE order_status = 'Pending') AS pending_orders,
  sum(CASE WHEN order_value_tier = 'High Value' THEN amount ELSE 0 END) AS high_value_revenue,
  sum(CASE WHEN order_value_tier = 'Medium Value' THEN amount ELSE 0 END) AS medium_value_revenue,
  sum(CASE WHEN order_value_tier = 'Low Value' THEN amount ELSE 0 END) AS low_value_revenue,
  count(*) FILTER (WHERE order_sequence = 1) AS first_time_orders,
  count(DISTINCT product_category) AS distinct_categories,
  {half_up('sum(customer_running_total)', 'count(customer_running_total)', 2)} AS avg_customer_lifetime_value,
  {half_up('sum(amount)', 'count(DISTINCT customer_id)', 2)} AS revenue_per_customer
FROM order_facts GROUP BY ALL"""

BASE = f"WITH {LATEST_CUSTOMERS_CTE},\n{LATEST_ORDERS_CTE}"

CUSTOMER_ORDERS = f"""{BASE}
SELECT c.customer_id, c.name, c.country, o.order_id, o.amount
FROM latest_customers c LEFT JOIN latest_orders o ON c.customer_id = o.customer_id"""

CUSTOMER_ORDERS_ALL_ROWS = """SELECT c.customer_id, c.name, c.country, o.order_id, o.amount
FROM customer_rows c LEFT JOIN order_rows o ON c.customer_id = o.customer_id"""

CUSTOMERS_WITHOUT_ORDERS = f"""{BASE}
SELECT customer_id, name, country, customer_segment, signup_date FROM latest_customers c
WHERE NOT EXISTS (SELECT 1 FROM latest_orders o WHERE o.customer_id = c.customer_id)"""

ORDER_DETAILS = f"{BASE},\n{details_cte()}\nSELECT * FROM order_details"

ORDER_DETAILS_PLACEHOLDERS = f"{BASE},\n{details_cte(True)}\nSELECT * FROM order_details"

CUSTOMER_SUMMARY = f"{BASE},\n{details_cte()},\n{SUMMARY_CTE}\nSELECT * FROM customer_summary"

CUSTOMER_SUMMARY_PLACEHOLDERS = f"{BASE},\n{details_cte(True)},\n{SUMMARY_CTE}\nSELECT * FROM customer_summary"

ORDER_FACTS = f"{BASE},\n{details_cte()},\n{SUMMARY_CTE},\n{facts_cte()}\n{FACTS_SELECT}"

FULL_REFRESH_ORDER_FACTS = ORDER_FACTS

DAILY_KPIS = f"{BASE},\n{details_cte()},\n{SUMMARY_CTE},\n{facts_cte()}\n{KPIS_SELECT}"

DAILY_KPIS_PLACEHOLDERS = f"{BASE},\n{details_cte(True)},\n{SUMMARY_CTE},\n{facts_cte()}\n{KPIS_SELECT}"

#: Query name -> reference SQL.
QUERIES = {
    "customer_orders": CUSTOMER_ORDERS,
    "customer_orders_all_rows": CUSTOMER_ORDERS_ALL_ROWS,
    "customers_without_orders": CUSTOMERS_WITHOUT_ORDERS,
    "order_details": ORDER_DETAILS,
    "order_details_placeholders": ORDER_DETAILS_PLACEHOLDERS,
    "customer_summary": CUSTOMER_SUMMARY,
    "customer_summary_placeholders": CUSTOMER_SUMMARY_PLACEHOLDERS,
    "order_facts": ORDER_FACTS,
    "full_refresh_order_facts": FULL_REFRESH_ORDER_FACTS,
    "daily_kpis": DAILY_KPIS,
    "daily_kpis_placeholders": DAILY_KPIS_PLACEHOLDERS,
}
