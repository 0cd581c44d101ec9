"""Cohorts, products bought together, merged accounts, and the corrected calculation rules, on small made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from kiranalytics.operators import cohorts, regions, reports, validate


def orders(spark, rows):
    return spark.createDataFrame(
        [(m, dt.datetime.fromisoformat(t), Decimal(a)) for m, t, a in rows],
        "mobile_number string, order_date_time timestamp_ntz, total_amount decimal(18,2)",
    )


def test_cohort_retention_counts_calendar_months(spark):
    rows = [("1", "2025-01-31", "10"), ("1", "2025-02-01", "5"), ("1", "2025-02-03", "5"), ("2", "2025-01-02", "7")]
    got = {(r.cohort_month, r.months_since): r for r in cohorts.cohort_retention(orders(spark, rows)).collect()}
    assert set(got) == {("2025-01", 0), ("2025-01", 1)}
    later = got["2025-01", 1]
    assert (later.customers, later.orders, later.revenue, later.retention_pct) == (1, 2, Decimal("10.00"), 50.0)


def test_product_affinity_uses_the_latest_delivery(spark):
    lines = spark.createDataFrame(
        [("o1", dt.date(2025, 1, 1), "A"), ("o1", dt.date(2025, 1, 1), "B"), ("o1", dt.date(2025, 1, 2), "B"),
         ("o1", dt.date(2025, 1, 2), "C"), ("o2", dt.date(2025, 1, 1), "B"), ("o2", dt.date(2025, 1, 1), "B")],
        "order_id string, delivery_date date, sku_id string",
    )
    assert [tuple(r) for r in cohorts.product_affinity(lines).collect()] == [("B", "C", 1, 2, 1, 1.0)]


def test_accounts_are_merged_along_chains(spark):
    accounts = spark.createDataFrame(
        [("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("d", None), ("a", "1")], "customer_id string, mobile_number string"
    )
    got = cohorts.consolidate_customers(accounts, orders(spark, [("2", "2025-01-01", "3"), ("9", "2025-01-01", "4")])).collect()
    assert sorted(tuple(r) for r in got) == [
        ("a", ["a", "b", "c"], ["1", "2"], 1, Decimal("3.00")), ("d", ["d"], [], 0, Decimal("0.00")),
    ]


def test_equal_amounts_have_no_spread(spark):
    rows = orders(spark, [("1", "2025-01-01", "98765.43")] * 3).selectExpr("*", "1 as sku_count", "'o' as order_id")
    customers = spark.createDataFrame([("c", "n", "1", "North")], "customer_id string, customer_name string, mobile_number string, region string")
    assert regions.regional_revenue(rows, customers).first()["revenue_std"] == 0.0


def test_unit_price_is_checked_before_rounding(spark):
    row = (dt.date(2025, 1, 1), "f", 1, "ORD-1", "9876543210", "2025-01-01", "SKU-1", "1", "9.996")
    kinds = "delivery_date date, source_file string, line_no int, order_id string, mobile_number string, order_date_time string, " \
        "sku_id string, sku_count string, total_amount string"
    errors = validate.validate_orders(spark.createDataFrame([row], kinds)).first()["errors"]
    assert [e["field"] for e in errors] == ["unit_price"]


def test_a_count_on_a_bin_edge_belongs_to_the_upper_bin(spark):
    counts = [2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 20]
    bins = reports.order_count_histogram(spark.createDataFrame([(c,) for c in counts], "order_count long")).orderBy("bin").collect()
    for b in bins[:-1]:
        assert b.customers == sum(b.lower <= c < b.upper for c in counts)
