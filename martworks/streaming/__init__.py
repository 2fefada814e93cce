"""Structured Streaming loads: arriving files to tables, with checkpointed progress."""

from martworks.streaming.order_intake import read_current_kpis, read_order_intake, start_current_kpis, start_order_intake
from martworks.streaming.order_streams import (
    file_stream,
    read_daily_revenue,
    read_order_load,
    read_order_upsert,
    start_customer_history,
    start_daily_revenue,
    start_order_load,
    start_order_upsert,
    upsert_newest,
)

__all__ = [
    "file_stream",
    "read_current_kpis",
    "read_daily_revenue",
    "read_order_intake",
    "read_order_load",
    "read_order_upsert",
    "start_current_kpis",
    "start_customer_history",
    "start_daily_revenue",
    "start_order_intake",
    "start_order_load",
    "start_order_upsert",
    "upsert_newest",
]
