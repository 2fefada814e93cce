"""The history jobs against their reference SQL, on clean and on dirty inputs."""

from __future__ import annotations

import pytest

from martworks.operators.layout import tasks_for
from martworks.plans import history_jobs, history_sql
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("name", sorted(history_sql.QUERIES))
def test_history_matches_reference_sql(spark, data_dir, name):
    df = getattr(history_jobs, name)(spark, data_dir)
    assert_same_rows(df, duck(history_sql.QUERIES[name], data_dir))


def test_status_durations_move_order_rows_once(spark, sf001):
    plan = history_jobs.order_status_durations(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_tasks_follow_the_number_of_rows(spark):
    assert tasks_for(spark.range(1000), task_rows=10) == 100
    assert tasks_for(spark.range(10), task_rows=10) == spark.sparkContext.defaultParallelism
