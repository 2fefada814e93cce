"""A shop's first two weeks with results worked out by hand.

The customers and orders are made up for this test. The third batch changes six of each.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martworks.operators import history as H
from martworks.plans import marts
from martworks.plans.incremental_jobs import continuation_base
from martworks.sources.schemas import CUSTOMER_ROWS, CUSTOMER_VERSIONS, ORDER_ROWS, ORDER_VERSIONS

RUN = "2026-01-14"
CATEGORIES = {"E": "Electronics", "B": "Books", "C": "Clothing", "H": "Home & Garden"}
CUSTOMERS = [
    [
        "1 USA 2023-01-15 Premium", "2 UK 2023-02-20 Standard", "3 Spain 2023-03-10 Premium", "4 China 2023-04-05 Standard",
        "5 Germany 2023-05-12 Premium", "6 UAE 2023-06-18 Standard", "7 Canada 2023-07-22 Premium", "8 Korea 2023-08-30 Standard",
        "9 Russia 2023-09-14 Premium", "10 Brazil 2023-10-25 Standard",
    ],
    [],
    [
        "1 USA 2026-01-14 Regular", "2 Canada 2026-01-14 Premium", "4 UK 2026-01-14 Premium", "5 Australia 2026-01-14 Regular",
        "8 Canada 2026-01-14 Premium", "10 Germany 2026-01-14 VIP",
    ],
]
ORDERS = [
    {
        "2026-01-01": "1001/1/150.00/E 1002/2/75.50/B 1003/3/220.00/C 1004/4/99.99/E",
        "2026-01-02": "1005/5/450.00/E 1006/1/125.00/H 1007/6/89.99/B 1008/7/310.00/C",
        "2026-01-03": "1009/8/199.99/E 1010/2/55.00/B 1011/9/175.50/C 1012/3/420.00/E",
        "2026-01-04": "1013/10/88.00/H 1014/4/145.00/E 1015/5/210.00/C 1016/6/95.50/B",
        "2026-01-05": "1017/7/330.00/E 1018/8/125.00/C 1019/1/67.99/B 1020/9/275.00/H",
    },
    {"2024-01-06": "1021/10/189.99/E 1022/2/45.00/B/Pending 1023/3/155.00/C 1024/4/399.99/E/Pending"},
    {"2026-01-14": "1022/2/45.00/B 1024/4/399.99/E/Shipped 1005/5/275.00/H 1001/1/150.00/E/Delivered 1008/8/95.00/B 1015/5/180.00/E/Returned"},
]


def tables(spark, batches: int, second: str = "2024-01-06"):
    """Both change logs after some batches; ``second`` dates the orders of the second one."""
    customers, orders = [], []
    for n in range(batches):
        loaded = dt.datetime(2026, 1, 5 + n)
        for row in CUSTOMERS[n]:
            key, country, signup, segment = row.split()
            customers.append((int(key), f"n{key}", f"e{key}-{n}", country, dt.date.fromisoformat(signup), segment, loaded))
        for day, entries in ORDERS[n].items():
            for entry in entries.split():
                order, customer, amount, category, *status = entry.split("/")
                date = dt.date.fromisoformat(second if n == 1 else day)
                orders.append((int(order), int(customer), date, Decimal(amount), CATEGORIES[category], (status or ["Completed"])[0], loaded))
    return spark.createDataFrame(customers, CUSTOMER_ROWS), spark.createDataFrame(orders, ORDER_ROWS)


def details(spark, batches: int, **dates):
    customers, orders = tables(spark, batches, **dates)
    return marts.order_details(marts.latest_customers(customers), marts.latest_orders(orders))


def test_customer_summary(spark):
    got = marts.customer_summary(details(spark, 1)).select(
        "customer_id", "total_orders", "total_revenue", F.col("avg_order_value").cast("double"),
        "high_value_orders", "medium_value_orders", "low_value_orders", "distinct_categories", "customer_tier",
    )
    assert sorted((r[0], r[1], float(r[2]), *r[3:]) for r in got.collect()) == [
        (1, 3, 342.99, 114.33, 0, 2, 1, 3, "Regular"), (2, 2, 130.5, 65.25, 0, 0, 2, 1, "New"), (3, 2, 640.0, 320.0, 2, 0, 0, 2, "VIP"),
        (4, 2, 244.99, 122.495, 0, 1, 1, 1, "Regular"), (5, 2, 660.0, 330.0, 2, 0, 0, 2, "VIP"), (6, 2, 185.49, 92.745, 0, 0, 2, 1, "New"),
        (7, 2, 640.0, 320.0, 2, 0, 0, 2, "VIP"), (8, 2, 324.99, 162.495, 0, 2, 0, 2, "Regular"), (9, 2, 450.5, 225.25, 1, 1, 0, 2, "Regular"),
        (10, 1, 88.0, 88.0, 0, 0, 1, 1, "New"),
    ]


def test_facts_and_kpis(spark):
    facts = marts.order_facts(details(spark, 1), RUN)
    first = facts.where("customer_id = 1").orderBy("order_sequence").collect()
    assert [float(r.customer_running_total) for r in first] == [150.0, 275.0, 342.99]
    kpis = marts.daily_kpis(facts)
    assert kpis.count() == 20
    by_day = kpis.groupBy("order_date").agg(F.sum("total_revenue").alias("revenue")).orderBy("order_date").collect()
    assert [float(r.revenue) for r in by_day] == [545.49, 974.99, 850.49, 538.5, 797.99]


def test_incremental_facts(spark):
    """Loaded from the sixth on, the new orders start again at 1 or continue what was stored."""
    both, recent = details(spark, 2, second="2026-01-06"), F.col("order_date") >= "2026-01-06"
    assert [r.order_sequence for r in marts.order_facts(both, RUN, predicate=recent).collect()] == [1] * 4
    base = continuation_base(marts.order_facts(details(spark, 1), RUN))
    continued = marts.order_facts(both, RUN, predicate=recent, base=base).orderBy("order_id").collect()
    assert [(r.order_sequence, float(r.customer_running_total)) for r in continued] == [(2, 277.99), (3, 175.5), (3, 795.0), (3, 644.98)]
    late = marts.order_facts(details(spark, 2), RUN, predicate=F.col("order_date") >= "2024-01-06")
    assert late.count() == 24, "orders dated two years back let every order through"


def test_newest_rows_count_once(spark):
    newest = details(spark, 3)
    assert (newest.count(), marts.customer_summary(newest).count()) == (24, 10)


@pytest.mark.parametrize(
    "lookback,customers,orders",
    [(None, [(10, 0), (10, 0), (16, 6)], [(20, 0), (24, 0), (30, 6)]), (30, [(0, 0), (0, 0), (6, 0)], [(20, 0), (20, 0), (26, 4)])],
)
def test_histories(spark, lookback, customers, orders):
    for key, date, schema, side, expected in (
        ("customer_id", "signup_date", CUSTOMER_VERSIONS, 0, customers), ("order_id", "order_date", ORDER_VERSIONS, 1, orders)
    ):
        history = spark.createDataFrame([], schema)
        for batches, sizes in enumerate(expected, 1):
            batch = H.snapshot_batch(tables(spark, batches)[side], key, date, RUN, lookback_days=lookback)
            history = H.scd2_timestamp(history, batch, key, RUN)
            assert (history.count(), history.where("valid_to is not null").count()) == sizes, (key, batches)
        if lookback is None and side == 0:
            first = H.version_analysis(history, RUN).where("version_number = 1 and total_versions = 2").orderBy("customer_id").collect()
            assert [(r.customer_id, r.historical_versions, r.days_valid) for r in first] == [
                (1, "Premium -> Regular", 1095), (2, "Standard -> Premium", 1059), (4, "Standard -> Premium", 1015),
                (5, "Premium -> Regular", 978), (8, "Standard -> Premium", 868), (10, "Standard -> VIP", 812),
            ]
