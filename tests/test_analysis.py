"""The analysis jobs against their reference SQL."""

from __future__ import annotations

import pytest

from martworks.plans import analysis_jobs, analysis_sql
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("name", sorted(analysis_sql.QUERIES))
def test_analysis_matches_reference_sql(spark, data_dir, name):
    df = getattr(analysis_jobs, name)(spark, data_dir)
    assert_same_rows(df, duck(analysis_sql.QUERIES[name], data_dir))


def test_cohort_month_zero_is_whole_cohort(spark, sf001):
    df = analysis_jobs.customer_cohort_retention(spark, sf001).where("months_since_first = 0")
    assert df.where("customers != cohort_customers").count() == 0


def test_cohorts_look_up_customers_once_per_month(spark, sf001):
    plan = analysis_jobs.customer_cohort_retention(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
    # Orders are reduced to one a month before the join.
    assert "Aggregate [customer_id" in plan[plan.index("Join ") :].splitlines()[1]
