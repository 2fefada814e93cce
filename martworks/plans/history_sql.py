"""Reference SQL of the history jobs, for DuckDB over the raw input tables.

The replayed snapshots are written out in closed form: runs see growing sets of rows,
so for each key the newest row as of each run, and whether each run opened a version,
can be computed side by side instead of run by run.
"""

from __future__ import annotations

from martworks.plans.mart_sql import LATEST_CUSTOMERS_CTE, LATEST_ORDERS_CTE

RUNS = ("2025-01-01 00:00:00", "2026-01-01 00:00:00", "2027-01-01 00:00:00")

CUSTOMER_ATTRS = ["customer_id", "name", "email", "country", "signup_date", "customer_segment"]
ORDER_ATTRS = ["order_id", "customer_id", "order_date", "amount", "product_category", "order_status"]
VERSION_COLS = "updated_at, snapshot_timestamp, valid_from, valid_to, version_updated_at"


def _latest_as_of(table: str, key: str, date_col: str, attrs: list[str], run: str, name: str) -> str:
    rest = [c for c in attrs if c not in (key, date_col)]
    order = ", ".join([f"{date_col} DESC NULLS LAST", "loaded_at DESC NULLS LAST"] + [f"{c} DESC NULLS LAST" for c in rest])
    cols = ", ".join(attrs)
    return f"""{name} AS (
  SELECT {cols}, CAST({date_col} AS TIMESTAMP) AS u FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn
    FROM {table} WHERE loaded_at < TIMESTAMP '{run}') WHERE rn = 1)"""


def replay_sql(table: str, key: str, date_col: str, attrs: list[str], check_cols: list[str] | None = None) -> str:
    """Three snapshot runs over a change log, by the timestamp rule or, with
    ``check_cols``, by the check rule."""
    ctes = [_latest_as_of(table, key, date_col, attrs, r, f"r{i + 1}") for i, r in enumerate(RUNS)]
    keys = f"keys AS (SELECT {key} FROM r1 UNION SELECT {key} FROM r2 UNION SELECT {key} FROM r3)"
    sel = [f"k.{key}"]
    for i in (1, 2, 3):
        sel.append(f"r{i}.{key} IS NOT NULL AS p{i}")
        sel.append(f"r{i}.u AS u{i}")
        sel += [f"r{i}.{c} AS {c}_{i}" for c in attrs]
    joined = (
        f"j AS (SELECT {', '.join(sel)} FROM keys k "
        + " ".join(f"LEFT JOIN r{i} ON r{i}.{key} = k.{key}" for i in (1, 2, 3))
        + ")"
    )
    if check_cols is None:
        # open_from after run 1 is u1; a later run opens when its time is strictly later.
        flags = f"""f AS (SELECT *,
    p2 AND (NOT p1 OR coalesce(u2 > u1, false)) AS o2 FROM j),
  g AS (SELECT *, CASE WHEN o2 THEN u2 ELSE u1 END AS open2, (p1 OR o2) AS has2 FROM f),
  h AS (SELECT *, p3 AND (NOT has2 OR coalesce(u3 > open2, false)) AS o3 FROM g)"""
        stamp = {1: "u1", 2: "u2", 3: "u3"}
    else:
        def differs(i: int, src: str) -> str:
            return " OR ".join(f"{c}_{i} IS DISTINCT FROM {src.format(c=c)}" for c in check_cols)

        open2 = ", ".join(f"CASE WHEN o2 THEN {c}_2 ELSE {c}_1 END AS {c}_open2" for c in check_cols)
        flags = f"""f AS (SELECT *, p2 AND (NOT p1 OR {differs(2, '{c}_1')}) AS o2 FROM j),
  g AS (SELECT *, {open2}, (p1 OR o2) AS has2 FROM f),
  h AS (SELECT *, p3 AND (NOT has2 OR {differs(3, '{c}_open2')}) AS o3 FROM g)"""
        stamp = {i: f"TIMESTAMP '{RUNS[i - 1]}'" for i in (1, 2, 3)}

    def version(i: int, cond: str, valid_to: str) -> str:
        cols = ", ".join(f"{c}_{i} AS {c}" for c in attrs)
        s = stamp[i]
        return (
            f"SELECT {cols}, {s} AS updated_at, TIMESTAMP '{RUNS[i - 1]}' AS snapshot_timestamp, "
            f"{s} AS valid_from, {valid_to} AS valid_to, {s} AS version_updated_at FROM h WHERE {cond}"
        )

    null_ts = "CAST(NULL AS TIMESTAMP)"
    v1 = version(1, "p1", f"CASE WHEN o2 THEN {stamp[2]} WHEN o3 THEN {stamp[3]} ELSE {null_ts} END")
    v2 = version(2, "o2", f"CASE WHEN o3 THEN {stamp[3]} ELSE {null_ts} END")
    v3 = version(3, "o3", null_ts)
    return "WITH " + ",\n".join(ctes + [keys, joined, flags]) + f"\n{v1}\nUNION ALL\n{v2}\nUNION ALL\n{v3}"


CUSTOMER_HISTORY = f"""WITH {LATEST_CUSTOMERS_CTE}
SELECT customer_id, name, email, country, signup_date, customer_segment,
  CAST(signup_date AS TIMESTAMP) AS updated_at, TIMESTAMP '2027-01-01 00:00:00' AS snapshot_timestamp,
  CAST(signup_date AS TIMESTAMP) AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to,
  CAST(signup_date AS TIMESTAMP) AS version_updated_at
FROM latest_customers"""

MERGED_HISTORY_CTE = """batch AS (
  SELECT customer_id, name, email, country, signup_date, customer_segment,
    CAST(signup_date AS TIMESTAMP) AS updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY signup_date DESC NULLS LAST,
      loaded_at DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST,
      country DESC NULLS LAST, customer_segment DESC NULLS LAST) AS rn
    FROM customer_rows WHERE signup_date >= DATE '2026-12-02') WHERE rn = 1),
open_versions AS (SELECT customer_id, max(valid_from) AS valid_from FROM customer_versions
  WHERE valid_to IS NULL GROUP BY customer_id),
changed AS (
  SELECT b.*, o.customer_id IS NOT NULL AS has_open FROM batch b
  LEFT JOIN open_versions o ON o.customer_id = b.customer_id
  WHERE o.customer_id IS NULL OR coalesce(b.updated_at > o.valid_from, false)),
merged AS (
  SELECT v.customer_id, v.name, v.email, v.country, v.signup_date, v.customer_segment, v.updated_at,
    v.snapshot_timestamp, v.valid_from,
    CASE WHEN v.valid_to IS NULL AND v.close_at IS NOT NULL THEN coalesce(v.newer, v.close_at) ELSE v.valid_to END
      AS valid_to,
    v.version_updated_at
  FROM (
    SELECT h.*, c.updated_at AS close_at,
      lag(h.valid_from) OVER (PARTITION BY h.customer_id, h.valid_to IS NULL ORDER BY h.valid_from DESC) AS newer
    FROM customer_versions h
    LEFT JOIN (SELECT customer_id, updated_at FROM changed WHERE has_open) c ON c.customer_id = h.customer_id) v
  WHERE NOT coalesce(v.valid_to IS NULL AND v.close_at IS NOT NULL AND v.newer = v.valid_from, false)
  UNION ALL
  SELECT customer_id, name, email, country, signup_date, customer_segment, updated_at,
    TIMESTAMP '2027-01-01 00:00:00', updated_at, CAST(NULL AS TIMESTAMP), updated_at FROM changed)"""

CUSTOMER_HISTORY_MERGE = f"WITH {MERGED_HISTORY_CTE}\nSELECT * FROM merged"


def analysis_sql(source: str) -> str:
    return f"""paths AS (
  SELECT customer_id, string_agg(customer_segment, ' -> ' ORDER BY valid_from) AS historical_versions
  FROM {source} GROUP BY customer_id)
SELECT h.customer_id, h.name, h.country, h.customer_segment, h.valid_from, h.valid_to,
  date_sub('day', h.valid_from, coalesce(h.valid_to, TIMESTAMP '2027-01-01 00:00:00')) AS days_valid,
  h.valid_to IS NULL AS is_current_version,
  row_number() OVER (PARTITION BY h.customer_id ORDER BY h.valid_from) AS version_number,
  count(*) OVER (PARTITION BY h.customer_id) AS total_versions,
  min(h.valid_from) OVER (PARTITION BY h.customer_id) AS first_seen,
  max(h.valid_from) OVER (PARTITION BY h.customer_id) AS last_changed,
  p.historical_versions
FROM {source} h JOIN paths p ON p.customer_id = h.customer_id"""


VERSION_ANALYSIS = "WITH " + analysis_sql("customer_versions")

VERSION_ANALYSIS_AFTER_MERGE = f"WITH {MERGED_HISTORY_CTE},\n" + analysis_sql("merged")

CURRENT_CUSTOMER_VERSIONS = "SELECT * FROM customer_versions WHERE valid_to IS NULL"

CUSTOMERS_AS_OF = """SELECT * FROM customer_versions
WHERE valid_from <= TIMESTAMP '2022-01-01 00:00:00'
  AND (valid_to > TIMESTAMP '2022-01-01 00:00:00' OR valid_to IS NULL)"""

CUSTOMER_AUDIT_TRAIL = """SELECT *, CASE WHEN valid_to IS NULL THEN 'CURRENT' ELSE 'HISTORICAL' END AS version_state
FROM customer_versions"""

MOST_CHANGED_CUSTOMERS = f"""WITH a AS ({analysis_sql('customer_versions').replace('paths AS', 'WITH paths AS', 1)})
SELECT customer_id, name, country, customer_segment, total_versions, first_seen, last_changed, historical_versions
FROM a WHERE is_current_version ORDER BY total_versions DESC, customer_id LIMIT 20"""

SEGMENT_TRANSITIONS = """WITH p AS (
  SELECT customer_id, customer_segment AS to_segment,
    lag(customer_segment) OVER (PARTITION BY customer_id ORDER BY valid_from) AS from_segment,
    row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) AS n
  FROM customer_versions)
SELECT from_segment, to_segment, count(*) AS transitions, count(DISTINCT customer_id) AS customers
FROM p WHERE n > 1 GROUP BY from_segment, to_segment"""

CUSTOMERS_CHANGED_BETWEEN = """WITH p AS (
  SELECT customer_id, valid_from, customer_segment, country,
    lag(customer_segment) OVER w AS previous_segment, lag(country) OVER w AS previous_country,
    row_number() OVER w AS n
  FROM customer_versions WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
SELECT customer_id, valid_from AS changed_at, previous_segment, customer_segment AS new_segment,
  previous_country, country AS new_country
FROM p WHERE n > 1 AND valid_from >= TIMESTAMP '2021-01-01 00:00:00' AND valid_from < TIMESTAMP '2023-01-01 00:00:00'"""

HISTORY_INTEGRITY_CHECK = """WITH p AS (
  SELECT customer_id, valid_from, valid_to,
    lead(valid_from) OVER w AS next_from, lead(1) OVER w AS has_next
  FROM customer_versions WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
SELECT customer_id, count(*) AS versions,
  count(*) FILTER (WHERE valid_to IS NULL) AS open_versions,
  count(*) FILTER (WHERE valid_to IS NOT NULL AND valid_to <= valid_from) AS bad_intervals,
  count(*) FILTER (WHERE has_next IS NOT NULL AND (valid_to IS NULL OR valid_to > next_from)) AS overlaps,
  count(*) FILTER (WHERE has_next IS NOT NULL AND valid_to IS NOT NULL AND valid_to < next_from) AS gaps
FROM p GROUP BY customer_id"""

AS_OF_CTE = f"""{LATEST_ORDERS_CTE},
as_of AS (
  SELECT o.order_id, o.order_date, o.customer_id, o.amount, v.customer_segment, v.country,
    v.valid_from AS version_valid_from
  FROM latest_orders o LEFT JOIN customer_versions v
    ON v.customer_id = o.customer_id AND v.valid_from <= CAST(o.order_date AS TIMESTAMP)
   AND (v.valid_to IS NULL OR v.valid_to > CAST(o.order_date AS TIMESTAMP))
  WHERE o.order_date IS NOT NULL AND o.customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY v.valid_from DESC NULLS LAST) = 1)"""

ORDERS_WITH_CUSTOMER_AS_OF = f"WITH {AS_OF_CTE}\nSELECT * FROM as_of"

REVENUE_BY_SEGMENT_AS_OF_ORDER = f"""WITH {AS_OF_CTE}
SELECT CAST(year(order_date) AS INTEGER) AS order_year, customer_segment, count(*) AS orders,
  sum(amount) AS revenue
FROM as_of GROUP BY ALL"""

ORDER_STATUS_PATHS = """WITH d AS (SELECT DISTINCT * FROM order_rows),
o AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_date ASC NULLS FIRST,
        loaded_at ASC NULLS FIRST, order_status ASC NULLS FIRST, customer_id ASC NULLS FIRST,
        amount ASC NULLS FIRST, product_category ASC NULLS FIRST) AS n FROM d)
SELECT order_id, count(*) AS row_versions,
  string_agg(order_status, ' -> ' ORDER BY n) AS status_path,
  list(order_status ORDER BY n)[1] AS first_status, list(order_status ORDER BY n)[-1] AS last_status
FROM o GROUP BY order_id"""

CUSTOMER_HISTORY_REPLAY = replay_sql("customer_rows", "customer_id", "signup_date", CUSTOMER_ATTRS)

ORDER_HISTORY = replay_sql("order_rows", "order_id", "order_date", ORDER_ATTRS)

ORDER_HISTORY_CHECK = replay_sql("order_rows", "order_id", "order_date", ORDER_ATTRS, ["order_status", "amount"])

ORDER_HISTORY_MERGE = """WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY part, order_id ORDER BY order_date DESC NULLS LAST, loaded_at DESC,
    customer_id DESC NULLS LAST, amount DESC NULLS LAST, product_category DESC NULLS LAST, order_status DESC NULLS LAST) AS n
  FROM (SELECT 'first' AS part, * FROM order_rows WHERE loaded_at < TIMESTAMP '2026-12-01'
    UNION ALL SELECT 'batch', * FROM order_rows WHERE order_date >= DATE '2026-12-02')),
a AS (SELECT * FROM ranked WHERE part = 'first' AND n = 1),
b AS (SELECT b.* FROM ranked b LEFT JOIN a ON a.order_id = b.order_id
  WHERE b.part = 'batch' AND b.n = 1 AND (a.order_id IS NULL OR b.order_date > a.order_date))
SELECT a.order_id, a.customer_id, a.order_date, a.amount, a.product_category, a.order_status,
  CAST(a.order_date AS TIMESTAMP), TIMESTAMP '2026-12-01', CAST(a.order_date AS TIMESTAMP),
  CAST(b.order_date AS TIMESTAMP), CAST(a.order_date AS TIMESTAMP)
FROM a LEFT JOIN b ON a.order_id = b.order_id
UNION ALL
SELECT order_id, customer_id, order_date, amount, product_category, order_status,
  CAST(order_date AS TIMESTAMP), TIMESTAMP '2027-01-01', CAST(order_date AS TIMESTAMP), NULL, CAST(order_date AS TIMESTAMP)
FROM b"""

SEGMENT_REVENUE_SHARE = f"""WITH {AS_OF_CTE},
months AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
  customer_segment, count(*) AS orders, sum(amount) AS revenue FROM as_of GROUP BY ALL)
SELECT *, CAST(revenue AS DOUBLE) / NULLIF(CAST(sum(revenue) OVER (PARTITION BY order_year, order_month) AS DOUBLE), 0)
FROM months"""

ORDER_STATUS_DURATIONS = """WITH o AS (
  SELECT *, lead(order_date, 1, DATE '2027-01-01') OVER w - order_date AS lasted, lead(1) OVER w IS NULL AS is_last
  FROM (SELECT DISTINCT * FROM order_rows)
  WINDOW w AS (PARTITION BY order_id ORDER BY order_date NULLS FIRST, loaded_at, order_status NULLS FIRST))
SELECT order_id, order_status, sum(lasted) AS days, bool_or(is_last) AS is_current FROM o GROUP BY ALL"""

#: Query name -> reference SQL.
QUERIES = {
    "customer_history": CUSTOMER_HISTORY,
    "customer_history_merge": CUSTOMER_HISTORY_MERGE,
    "customer_history_replay": CUSTOMER_HISTORY_REPLAY,
    "order_history": ORDER_HISTORY,
    "order_history_check": ORDER_HISTORY_CHECK,
    "version_analysis": VERSION_ANALYSIS,
    "version_analysis_after_merge": VERSION_ANALYSIS_AFTER_MERGE,
    "current_customer_versions": CURRENT_CUSTOMER_VERSIONS,
    "customers_as_of": CUSTOMERS_AS_OF,
    "customer_audit_trail": CUSTOMER_AUDIT_TRAIL,
    "most_changed_customers": MOST_CHANGED_CUSTOMERS,
    "segment_transitions": SEGMENT_TRANSITIONS,
    "customers_changed_between": CUSTOMERS_CHANGED_BETWEEN,
    "history_integrity_check": HISTORY_INTEGRITY_CHECK,
    "orders_with_customer_as_of": ORDERS_WITH_CUSTOMER_AS_OF,
    "revenue_by_segment_as_of_order": REVENUE_BY_SEGMENT_AS_OF_ORDER,
    "order_status_paths": ORDER_STATUS_PATHS,
    "order_history_merge": ORDER_HISTORY_MERGE,
    "segment_revenue_share": SEGMENT_REVENUE_SHARE,
    "order_status_durations": ORDER_STATUS_DURATIONS,
}
