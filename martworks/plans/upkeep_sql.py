"""Reference SQL of the upkeep jobs whose result is exact, for DuckDB over the raw inputs."""

from __future__ import annotations

from martworks.plans.incremental_sql import latest_ctes, scoped
from martworks.plans.mart_sql import SUMMARY_CTE, details_cte


def _summary_at(run: str) -> str:
    prefix = f"r{run.replace('-', '')}_"
    body = scoped(f"{details_cte()},\n{SUMMARY_CTE}", prefix)
    return f"SELECT * FROM (WITH {latest_ctes(prefix, run)},\n{body}\nSELECT TIMESTAMP '{run}', * FROM {prefix}customer_summary)"


CUSTOMER_SUMMARY_VERSIONS = "\nUNION ALL\n".join(map(_summary_at, ("2026-10-01", "2026-11-01", "2026-12-01", "2027-01-01")))

COMPACT_ORDER_TABLE = "SELECT * FROM order_rows"

#: Query name -> reference SQL.
QUERIES = {"customer_summary_versions": CUSTOMER_SUMMARY_VERSIONS, "compact_order_table": COMPACT_ORDER_TABLE}
