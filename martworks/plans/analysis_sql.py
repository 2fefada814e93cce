"""Reference SQL of the analysis jobs, for DuckDB over the raw input tables."""

from __future__ import annotations

from martworks.plans.mart_sql import BASE, details_cte

LATE_ROW_IMPACT = """SELECT order_date, count(*) AS order_rows,
  count(*) FILTER (WHERE CAST(loaded_at AS DATE) - order_date > 7) AS late_rows,
  sum(amount) FILTER (WHERE CAST(loaded_at AS DATE) - order_date > 7) AS late_revenue,
  count(*) FILTER (WHERE CAST(loaded_at AS DATE) - order_date > 7) / count(*) AS late_share
FROM order_rows WHERE order_date IS NOT NULL GROUP BY order_date"""

CUSTOMER_COHORT_RETENTION = f"""{BASE},
{details_cte()},
active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM order_details WHERE order_date IS NOT NULL),
first AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM first GROUP BY cohort_month)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_since_first,
  count(*) AS customers, s.cohort_customers
FROM active a JOIN first f ON f.customer_id = a.customer_id JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY ALL"""

MONTHLY_REVENUE_RESTATEMENT = f"""{BASE},
{details_cte()},
closes AS (SELECT month, month + INTERVAL 1 MONTH AS close FROM (
  SELECT DISTINCT date_trunc('month', order_date) AS month FROM order_rows WHERE order_date IS NOT NULL)),
known AS (SELECT month, close, o.*, row_number() OVER (PARTITION BY close, order_id ORDER BY order_date DESC NULLS LAST,
    loaded_at DESC, customer_id DESC NULLS LAST, amount DESC NULLS LAST) AS n
  FROM closes JOIN order_rows o ON o.loaded_at < close),
at_close AS (SELECT month, count(*) AS orders, coalesce(sum(amount), 0) AS revenue FROM known k
  WHERE n = 1 AND date_trunc('month', order_date) = month
    AND EXISTS (SELECT 1 FROM customer_rows c WHERE c.customer_id = k.customer_id AND c.loaded_at < k.close)
  GROUP BY month),
now AS (SELECT date_trunc('month', order_date) AS month, count(*) AS orders, coalesce(sum(amount), 0) AS revenue
  FROM order_details WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT CAST(year(month) AS INTEGER) AS order_year, CAST(month(month) AS INTEGER) AS order_month,
  coalesce(a.orders, 0) AS orders_at_close, coalesce(a.revenue, 0) AS revenue_at_close,
  coalesce(n.orders, 0) AS orders_now, coalesce(n.revenue, 0) AS revenue_now,
  coalesce(n.revenue, 0) - coalesce(a.revenue, 0) AS revenue_change
FROM at_close a FULL JOIN now n USING (month)"""

CUSTOMER_GOLDEN_RECORDS = r"""WITH c AS (
  SELECT customer_id, signup_date, loaded_at, {cleaned} FROM customer_rows),
s AS (SELECT translate(country, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded, country, count(*) AS n
  FROM c WHERE country IS NOT NULL GROUP BY ALL),
best AS (SELECT folded, country AS spelled FROM s QUALIFY row_number() OVER (PARTITION BY folded ORDER BY n DESC, country) = 1),
r AS (SELECT c.* REPLACE (spelled AS country) FROM c
  LEFT JOIN best ON folded = translate(country, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
SELECT customer_id, {newest}, min(signup_date), max(signup_date) FROM r GROUP BY customer_id""".format(
    cleaned=", ".join(
        rf"nullif(trim(regexp_replace({c}, '[ \t\r\n]+', ' ', 'g')), '') AS {c}" for c in ("name", "email", "country", "customer_segment")
    ),
    newest=", ".join(
        f"first({c} ORDER BY signup_date DESC NULLS LAST, loaded_at DESC, {c} DESC) FILTER ({c} IS NOT NULL)"
        for c in ("name", "email", "country", "customer_segment")
    ),
)

ORDER_STATUS_BY_DAY = """WITH s AS (
  SELECT order_id, order_date, order_status, amount FROM order_rows WHERE order_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, order_date
    ORDER BY loaded_at DESC, order_status DESC NULLS LAST, amount DESC NULLS LAST) = 1),
p AS (SELECT *, lead(order_date) OVER (PARTITION BY order_id ORDER BY order_date) AS until FROM s),
d AS (SELECT DISTINCT order_date FROM s)
SELECT d.order_date, order_status, count(*), sum(amount)
FROM d JOIN p ON p.order_date <= d.order_date AND (until IS NULL OR until > d.order_date) GROUP BY ALL"""

#: Query name -> reference SQL.
QUERIES = {
    "late_row_impact": LATE_ROW_IMPACT,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION,
    "monthly_revenue_restatement": MONTHLY_REVENUE_RESTATEMENT,
    "customer_golden_records": CUSTOMER_GOLDEN_RECORDS,
    "order_status_by_day": ORDER_STATUS_BY_DAY,
}
