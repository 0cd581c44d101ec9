"""Laws of the region, report and quality results on the sample tables and small hand-built rows."""

import datetime as dt
import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from kiranalytics.operators import quality as Q
from kiranalytics.operators import regions as G
from kiranalytics.operators import reports as C
from kiranalytics.operators import trends as M
from kiranalytics.plans import jobs
from kiranalytics.sources.tables import CUSTOMER_MASTER, ORDER_HISTORY

T0 = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_shares_sum_to_100(spark, base):
    rows = jobs.regional_revenue(spark, base).collect()
    for col in ("revenue_share_pct", "order_share_pct", "customer_share_pct"):
        assert sum(r[col] for r in rows) == pytest.approx(100.0)
    seg = jobs.segment_stats(spark, base).collect()
    assert sum(r.customer_share_pct for r in seg) == pytest.approx(100.0)
    mix = jobs.cohort_region_mix(spark, base).collect()
    for cohort in ("repeat", "top10"):
        assert sum(r.share_pct for r in mix if r.cohort == cohort) == pytest.approx(100.0)


def test_histogram_counts_sum_to_repeat_customers(spark, base):
    hist = jobs.order_count_histogram(spark, base).orderBy("bin").collect()
    repeat = jobs.repeat_customers(spark, base).count()
    assert sum(r.customers for r in hist) == repeat
    assert len(hist) >= 3 and hist[-1].bin == len(hist)
    for a, b in zip(hist, hist[1:]):
        assert a.upper == pytest.approx(b.lower)


def test_trajectory_law_last_running_total_is_total_spend(spark, base):
    traj = jobs.customer_trajectory(spark, base)
    last = traj.groupBy("mobile_number").agg(F.max_by("cumulative_spending", "seq").alias("c"))
    spend = jobs.trajectory_summary(spark, base).select("mobile_number", F.col("total_spent").alias("c"))
    assert last.exceptAll(spend).count() == 0


def regional(spark, revenues):
    # Made-up customers and orders for the test: one order per region with the given revenue.
    cust = spark.createDataFrame(
        [(f"CUST-{i}", "N", f"90000000{i:02d}", r, T0, T0) for i, (r, _) in enumerate(revenues)], CUSTOMER_MASTER)
    orders = spark.createDataFrame(
        [(f"ORD-{i}", f"90000000{i:02d}", T0, "SKU-1001", 1, Decimal(v), T0, T0) for i, (_, v) in enumerate(revenues)],
        ORDER_HISTORY)
    return G.regional_revenue(orders, cust)


def test_concentration_measures(spark):
    r = regional(spark, [("North", "100"), ("South", "100"), ("East", "100")])
    assert G.revenue_gini(r).first().gini == pytest.approx(0.0, abs=1e-12)
    assert G.revenue_diversity(r).first().diversity == pytest.approx(1.0)
    one = regional(spark, [("North", "100")])
    assert G.revenue_gini(one).first().gini == 0.0 and G.revenue_diversity(one).first().diversity == 0.0
    assert G.regional_spread(one).first().region_revenue_std is None
    skew = regional(spark, [("North", "10"), ("South", "30")])
    xs = [10.0, 30.0]
    want = 2 * sum((i + 1) * x for i, x in enumerate(xs)) / (2 * sum(xs)) - 3 / 2
    assert G.revenue_gini(skew).first().gini == pytest.approx(want)
    s = [x / 40 for x in xs]
    assert G.revenue_diversity(skew).first().diversity == pytest.approx(-sum(p * math.log(p) for p in s) / math.log(2))
    assert {r.metric for r in G.compare_regions(skew, "North", "South").collect()} == {"revenue", "orders", "customers"}
    assert G.compare_regions(skew, "North", "West").count() == 0


def test_growth_over_gaps_and_zero_base(spark):
    # Made-up orders in January, March (a gap in February) and April.
    orders = spark.createDataFrame([
        ("O1", "9000000001", dt.datetime(2025, 1, 5), "SKU-1001", 1, Decimal("100"), T0, T0),
        ("O2", "9000000001", dt.datetime(2025, 3, 5), "SKU-1001", 1, Decimal("150"), T0, T0),
        ("O3", "9000000002", dt.datetime(2025, 3, 6), "SKU-1001", 1, Decimal("50"), T0, T0),
        ("O4", "9000000002", dt.datetime(2025, 4, 6), "SKU-1001", 1, Decimal("100"), T0, T0),
    ], ORDER_HISTORY)
    m = {r.period: r for r in M.monthly_trends(orders).collect()}
    assert m["2025-01"].revenue_growth_pct == 0.0 and m["2025-01"].revenue_std == 0.0
    assert m["2025-03"].revenue_growth_pct == pytest.approx(100.0)
    assert m["2025-03"].order_growth_pct == pytest.approx(100.0)
    assert m["2025-04"].revenue_growth_pct == pytest.approx(-50.0)
    g = {r.metric: r for r in M.growth_metrics(M.monthly_trends(orders)).collect()}
    assert g["revenue"].avg_growth_pct == pytest.approx(25.0)
    assert g["revenue"].overall_growth_pct == pytest.approx(0.0)
    assert g["revenue"].trend == "increasing" and g["revenue"].months == 3
    one_month = orders.filter(F.col("order_id") == "O1")
    assert M.growth_metrics(M.monthly_trends(one_month)).count() == 0


def test_quality_score_and_recommendations(spark, base):
    report = jobs.quality_report(spark, base)
    r = report.first()
    score = Q.quality_score(report).first()
    want = 100 - (10 if r.duplicate_mobiles else 0) - (5 if r.missing_names else 0) \
        - (10 if r.duplicate_order_ids else 0) - (5 if r.zero_amounts else 0) \
        - (10 if r.negative_amounts else 0) - (15 if r.data_integrity_score < 95 else 0)
    assert score.quality_score == want
    recs = jobs.quality_recommendations(spark, base).orderBy("position").collect()
    assert [x.position for x in recs] == list(range(1, len(recs) + 1))
    issues = jobs.consistency_issues(spark, base).collect()
    by = {x.check_name: x for x in issues}
    assert by["all"].issue_count == sum(x.issue_count for x in issues if x.check_name != "all")
    assert by["all"].passed == all(x.passed for x in issues if x.check_name != "all")


def test_late_order_report(spark):
    from kiranalytics.operators import validate as V
    from kiranalytics.sources.tables import ORDER_ROWS

    d = dt.date(2025, 12, 10)
    # Made-up order lines for the test: on time, two days late, a month late and a year ahead.
    rows = spark.createDataFrame([
        (d, "o.xml", 1, "ORD-1", "9000000001", "2025-12-09T10:00:00", "SKU-1001", "1", "100"),
        (d, "o.xml", 2, "ORD-2", "9000000001", "2025-12-08T23:59:59", "SKU-1001", "1", "100"),
        (d, "o.xml", 3, "ORD-3", "9000000001", "2025-11-10T10:00:00", "SKU-1001", "1", "100"),
        (d, "o.xml", 4, "ORD-4", "9000000001", "2026-12-09T10:00:00", "SKU-1001", "1", "100"),
        (d, "o.xml", 5, "ORD-5", "bad", "2025-12-09T10:00:00", "SKU-1001", "1", "100"),
    ], ORDER_ROWS)
    r = Q.late_order_report(V.clean_orders(rows)).first()
    assert (r.order_lines, r.late_lines, r.future_lines, r.max_lateness_days) == (4, 2, 1, 30)
    assert r.late_share_pct == pytest.approx(50.0) and r.future_share_pct == pytest.approx(25.0)
