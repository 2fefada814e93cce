"""Reference SQL of the incremental and load jobs, for DuckDB over the raw inputs.

Each run of a replayed load is one block of CTEs over the rows that had arrived
before it; the stored table after the runs is the union of what each run appended.
"""

from __future__ import annotations

import datetime as dt

from martworks.plans.mart_sql import FACTS_SELECT, KPIS_SELECT, SUMMARY_CTE, details_cte, half_up

CUTOFF = "2026-07-01 00:00:00"
RUN = "2027-01-01 00:00:00"


def _latest(table: str, key: str, date_col: str, rest: list[str], where: str) -> str:
    order = ", ".join([f"{date_col} DESC NULLS LAST", "loaded_at DESC NULLS LAST"] + [f"{c} DESC NULLS LAST" for c in rest])
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn "
        f"FROM {table} WHERE {where}) WHERE rn = 1"
    )


def latest_ctes(prefix: str, arrived_before: str | None) -> str:
    where = f"loaded_at < TIMESTAMP '{arrived_before}'" if arrived_before else "true"
    lc = _latest("customer_rows", "customer_id", "signup_date", ["name", "email", "country", "customer_segment"], where)
    lo = _latest("order_rows", "order_id", "order_date", ["customer_id", "amount", "product_category", "order_status"], where)
    return f"{prefix}latest_customers AS ({lc}),\n{prefix}latest_orders AS ({lo})"


def scoped(sql: str, prefix: str) -> str:
    for name in ("latest_customers", "latest_orders", "order_details", "customer_summary", "order_facts"):
        sql = sql.replace(f"{name} ", f"{prefix}{name} ").replace(f"{name})", f"{prefix}{name})")
        sql = sql.replace(f"FROM {name}", f"FROM {prefix}{name}").replace(f"JOIN {name}", f"JOIN {prefix}{name}")
    return sql


def facts_ctes(prefix: str, arrived_before: str | None, run_ts: str, lookback_from: str | None = None) -> str:
    """CTEs ``<prefix>order_facts`` of one fact run: a full build, or with
    ``lookback_from`` only orders dated from it on, numbered within the kept rows."""
    keep = f"WHERE d.order_date >= DATE '{lookback_from}'" if lookback_from else ""
    facts = f"""order_facts AS (
  SELECT d.order_id, d.order_date, d.customer_id, d.customer_name, d.country, d.customer_segment,
    d.amount, d.product_category, d.order_status, d.order_value_tier,
    s.total_orders AS customer_total_orders, s.total_revenue AS customer_total_revenue, s.customer_tier,
    row_number() OVER (PARTITION BY d.customer_id ORDER BY d.order_date ASC NULLS LAST, d.order_id) AS order_sequence,
    sum(d.amount) OVER (PARTITION BY d.customer_id ORDER BY d.order_date ASC NULLS LAST, d.order_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS customer_running_total,
    TIMESTAMP '{run_ts}' AS last_updated_at
  FROM order_details d LEFT JOIN customer_summary s ON d.customer_id = s.customer_id {keep})"""
    body = ",\n".join([details_cte(), SUMMARY_CTE, facts])
    return latest_ctes(prefix, arrived_before) + ",\n" + scoped(body, prefix)


def facts_select(prefix: str) -> str:
    return FACTS_SELECT.replace("FROM order_facts", f"FROM {prefix}order_facts")


ORDER_FACTS_INCREMENTAL = (
    "WITH "
    + facts_ctes("a_", CUTOFF, CUTOFF)
    + ",\n"
    + facts_ctes("b_", None, RUN, "2026-12-25")
    + f"\n{facts_select('a_')}\nUNION ALL\n{facts_select('b_')}"
)

ORDER_FACTS_CONTINUOUS = (
    "WITH "
    + facts_ctes("a_", CUTOFF, CUTOFF)
    + ",\n"
    + facts_ctes("b_", None, RUN, "2026-12-25")
    + """,
base AS (
  SELECT customer_id, count(*) AS base_count,
    list(customer_running_total ORDER BY order_sequence DESC)[1] AS base_total
  FROM a_order_facts GROUP BY customer_id)
"""
    + facts_select("a_")
    + """
UNION ALL
SELECT order_id, order_date, f.customer_id, customer_name, country, customer_segment, amount,
  product_category, order_status, order_value_tier, customer_total_orders, customer_total_revenue,
  customer_tier, coalesce(base_count, 0) + order_sequence AS order_sequence,
  coalesce(base_total + sum(amount) OVER earlier, base_total, sum(amount) OVER earlier) AS customer_running_total,
  last_updated_at, coalesce(base_count, 0) + order_sequence = 1 AS is_first_order
FROM b_order_facts f LEFT JOIN base b ON b.customer_id = f.customer_id
WINDOW earlier AS (PARTITION BY f.customer_id ORDER BY order_date ASC NULLS LAST, order_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
)


def _month_runs() -> list[str]:
    runs = []
    for m in range(13):
        y, mo = 2026 + (m // 12), m % 12 + 1
        runs.append(f"{y:04d}-{mo:02d}-01 00:00:00")
    return runs


def _batch_replay() -> str:
    runs = _month_runs()
    ctes, selects = [], []
    for i, r in enumerate(runs):
        prefix = f"r{i}_"
        lookback = None if i == 0 else (dt.datetime.fromisoformat(r) - dt.timedelta(days=7)).date().isoformat()
        ctes.append(facts_ctes(prefix, r, r, lookback))
        selects.append(facts_select(prefix))
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(selects)


ORDER_FACTS_BATCH_REPLAY = _batch_replay()


def kpis_sql(prefix: str) -> str:
    return KPIS_SELECT.replace("FROM order_facts", f"FROM {prefix}order_facts")


KPI_SUMMARY_TABLE = "WITH " + facts_ctes("", None, RUN) + "\n" + kpis_sql("")

REFRESH_KPI_SUMMARY = (
    "WITH "
    + facts_ctes("a_", CUTOFF, CUTOFF)
    + ",\n"
    + facts_ctes("b_", None, RUN)
    + f""",
stored AS ({kpis_sql('a_')}),
fresh AS ({kpis_sql('b_')}),
changed AS (SELECT DISTINCT order_date FROM order_rows
  WHERE loaded_at >= TIMESTAMP '{CUTOFF}' AND order_date IS NOT NULL)
SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM changed c WHERE c.order_date = s.order_date)
UNION ALL
SELECT * FROM fresh f WHERE EXISTS (SELECT 1 FROM changed c WHERE c.order_date = f.order_date)"""
)

_ADDITIVE = """sum(total_orders) AS total_orders, sum(total_revenue) AS total_revenue,
  sum(completed_orders) AS completed_orders, sum(pending_orders) AS pending_orders,
  sum(high_value_revenue) AS high_value_revenue, sum(medium_value_revenue) AS medium_value_revenue,
  sum(low_value_revenue) AS low_value_revenue, sum(first_time_orders) AS first_time_orders"""

KPIS_BY_MONTH = (
    "WITH " + facts_ctes("", None, RUN) + f",\nk AS ({kpis_sql('')})\n"
    f"SELECT order_year, order_month, country, {_ADDITIVE} FROM k GROUP BY order_year, order_month, country"
)

KPIS_BY_COUNTRY_SEGMENT = (
    "WITH " + facts_ctes("", None, RUN) + f",\nk AS ({kpis_sql('')})\n"
    f"SELECT country, customer_segment, customer_tier, {_ADDITIVE} FROM k GROUP BY country, customer_segment, customer_tier"
)

CUSTOMER_SUMMARY_INCREMENTAL = "WITH " + facts_ctes("", None, RUN) + "\nSELECT * FROM customer_summary"

TIER_CHANGES = (
    "WITH "
    + facts_ctes("a_", CUTOFF, CUTOFF)
    + ",\n"
    + facts_ctes("b_", None, RUN)
    + """
SELECT coalesce(a.customer_id, b.customer_id) AS customer_id, a.customer_tier AS old_tier,
  b.customer_tier AS new_tier, a.total_revenue AS old_revenue, b.total_revenue AS new_revenue
FROM a_customer_summary a FULL OUTER JOIN b_customer_summary b ON a.customer_id = b.customer_id
WHERE a.customer_tier IS DISTINCT FROM b.customer_tier"""
)

LOAD_CUSTOMER_TABLE = "SELECT * FROM customer_rows"

LOAD_ORDER_TABLE = "SELECT * FROM order_rows"

APPEND_ORDER_BATCH = "SELECT * FROM order_rows"

INCREMENTAL_MERGE_ORDERS = (
    "WITH "
    + latest_ctes("a_", CUTOFF)
    + ",\n"
    + f"""b_latest_orders AS ({_latest('order_rows', 'order_id', 'order_date',
        ['customer_id', 'amount', 'product_category', 'order_status'], f"loaded_at >= TIMESTAMP '{CUTOFF}'")})
SELECT * FROM a_latest_orders a WHERE NOT EXISTS (SELECT 1 FROM b_latest_orders b WHERE b.order_id = a.order_id)
UNION ALL SELECT * FROM b_latest_orders"""
)

REPLACE_ORDER_PARTITIONS = f"""WITH batch AS (SELECT * FROM order_rows WHERE loaded_at >= TIMESTAMP '{CUTOFF}')
SELECT * FROM order_rows o WHERE loaded_at < TIMESTAMP '{CUTOFF}'
  AND NOT EXISTS (SELECT 1 FROM batch b WHERE b.order_date IS NOT DISTINCT FROM o.order_date)
UNION ALL SELECT * FROM batch"""

APPEND_EVOLVING_ORDERS = f"""SELECT order_id, customer_id, order_date, CAST(amount AS DECIMAL(12,2)) AS amount,
  product_category, order_status,
  CASE WHEN loaded_at >= TIMESTAMP '{CUTOFF}' THEN loaded_at END AS loaded_at
FROM order_rows"""

BACKFILL_CTES = "WITH " + facts_ctes("a_", CUTOFF, CUTOFF) + ",\n" + facts_ctes("b_", None, RUN, CUTOFF[:10])

ORDER_FACTS_BACKFILL = f"{BACKFILL_CTES}\n{facts_select('a_')}\nUNION ALL\n{facts_select('b_')}"

ORDER_FACTS_RECONCILIATION = f"""{BACKFILL_CTES},
loaded AS (SELECT * FROM a_order_facts UNION ALL SELECT * FROM b_order_facts),
counts AS (SELECT order_id, count(*) AS loaded_rows, coalesce(sum(amount), 0) AS loaded_revenue FROM loaded GROUP BY order_id),
issues AS (SELECT order_id, CASE WHEN c.order_id IS NULL THEN 'missing' WHEN d.order_id IS NULL THEN 'unexpected'
    WHEN loaded_rows > 1 THEN 'repeated'
    WHEN NOT EXISTS (SELECT 1 FROM loaded l WHERE l.order_id = d.order_id AND l.order_date IS NOT DISTINCT FROM d.order_date
      AND l.customer_id = d.customer_id AND l.amount IS NOT DISTINCT FROM d.amount
      AND l.product_category IS NOT DISTINCT FROM d.product_category AND l.order_status IS NOT DISTINCT FROM d.order_status)
    THEN 'stale' END AS issue,
    coalesce(loaded_rows, 0) AS loaded_rows, coalesce(loaded_revenue, 0) AS loaded_revenue, coalesce(d.amount, 0) AS full_revenue
  FROM counts c FULL JOIN b_order_details d USING (order_id))
SELECT * FROM issues WHERE issue IS NOT NULL"""

CONFORM_ORDER_VALUES = """WITH spelled AS (SELECT *, trim(regexp_replace(replace(lower(order_status), '&amp;', '&'), '\\s+', ' ', 'g')) AS s,
  trim(regexp_replace(replace(lower(product_category), '&amp;', '&'), '\\s+', ' ', 'g')) AS c FROM order_rows),
fixed AS (SELECT *, CASE s WHEN 'completed' THEN 'Completed' WHEN 'pending' THEN 'Pending' WHEN 'shipped' THEN 'Shipped'
    WHEN 'delivered' THEN 'Delivered' WHEN 'returned' THEN 'Returned' ELSE order_status END AS new_status,
  CASE c WHEN 'electronics' THEN 'Electronics' WHEN 'books' THEN 'Books' WHEN 'clothing' THEN 'Clothing'
    WHEN 'home & garden' THEN 'Home & Garden' ELSE product_category END AS new_category FROM spelled)
SELECT order_id, customer_id, order_date, amount, new_category AS product_category, new_status AS order_status, loaded_at,
  new_status IS DISTINCT FROM order_status OR new_category IS DISTINCT FROM product_category AS repaired
FROM fixed"""

#: Query name -> reference SQL.
QUERIES = {
    "order_facts_incremental": ORDER_FACTS_INCREMENTAL,
    "order_facts_continuous": ORDER_FACTS_CONTINUOUS,
    "order_facts_batch_replay": ORDER_FACTS_BATCH_REPLAY,
    "kpi_summary_table": KPI_SUMMARY_TABLE,
    "refresh_kpi_summary": REFRESH_KPI_SUMMARY,
    "kpis_by_month": KPIS_BY_MONTH,
    "kpis_by_country_segment": KPIS_BY_COUNTRY_SEGMENT,
    "customer_summary_incremental": CUSTOMER_SUMMARY_INCREMENTAL,
    "tier_changes": TIER_CHANGES,
    "order_facts_backfill": ORDER_FACTS_BACKFILL,
    "order_facts_reconciliation": ORDER_FACTS_RECONCILIATION,
}

__all__ = ["QUERIES", "half_up"]
