"""Physical plan checks: no Python UDFs, window filters reach the scan, order rows never meet an
unpartitioned window."""

import os
import re

import pytest

from kiranalytics.plans import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


HELPERS = {"feed_keys", "validated_feeds"}
ALL = [n for n in dir(jobs) if not n.startswith("_") and n not in HELPERS and callable(getattr(jobs, n))
       and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__]


@pytest.mark.parametrize("name", ALL)
def test_no_python_udfs(spark, base, name):
    text = plan(getattr(jobs, name)(spark, base))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", text)


@pytest.mark.parametrize("name", ["customer_spend", "window_info", "top_spenders_table", "orders_since_cutoff"])
def test_window_filter_pushed_to_scan(spark, base, name):
    df = getattr(jobs, name)(spark, base)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_date_time" in text


@pytest.mark.parametrize("name", ["customer_trajectory", "customer_order_gaps", "trajectory_summary", "customer_spend", "churn_risk",
                                  "repeat_customers", "enrich_orders"])
def test_no_unpartitioned_window_over_orders(spark, base, name):
    """Windows over order or customer rows always carry a partition key."""
    text = plan(getattr(jobs, name)(spark, base))
    for line in text.splitlines():
        if "Window [" in line:
            assert re.search(r"\) AS [^,\]]+\], \[[^\]]+\]", line), line
