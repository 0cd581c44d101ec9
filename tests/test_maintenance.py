"""Upsert, retention and running-total laws on small hand-built tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kiranalytics.operators import maintenance as W
from kiranalytics.operators import value as T
from kiranalytics.sources.tables import CUSTOMER_MASTER, ORDER_HISTORY

T0 = dt.datetime(2025, 1, 1)
AS_OF = dt.datetime(2026, 2, 1)
D1, D2 = dt.date(2025, 12, 2), dt.date(2025, 12, 3)
BATCH = "delivery_date date, source_file string, line_no int, customer_id string, customer_name string, " \
        "mobile_number string, region string"
OBATCH = "delivery_date date, source_file string, line_no int, order_id string, mobile_number string, " \
         "order_date_time timestamp_ntz, sku_id string, sku_count int, total_amount decimal(18,2)"


def stored(spark):
    # Made-up stored customers and orders for the test.
    cust = spark.createDataFrame([
        ("CUST-1", "Asha Rao", "9000000001", "North", T0, T0),
        ("CUST-2", "Bo Lee", "9000000002", "South", T0, T0),
        ("CUST-3", "Cy Das", "9000000003", "East", T0, T0),
    ], CUSTOMER_MASTER)
    orders = spark.createDataFrame([
        ("ORD-1", "9000000001", dt.datetime(2025, 3, 1, 10), "SKU-1001", 1, Decimal("100.00"), T0, T0),
        ("ORD-2", "9000000002", dt.datetime(2025, 4, 1, 10), "SKU-2001", 2, Decimal("200.00"), T0, T0),
    ], ORDER_HISTORY)
    return cust, orders


def batch(spark):
    return spark.createDataFrame([
        (D1, "a.csv", 2, "CUST-1", "Asha R", "9000000001", "West"),      # name/region change: applied
        (D1, "a.csv", 3, "CUST-9", "New One", "9000000002", "North"),    # mobile owned by CUST-2
        (D1, "a.csv", 4, "CUST-2", "Bo Lee", "9000000022", "South"),     # mobile change, old mobile has orders
        (D1, "a.csv", 5, "CUST-3", "Cy Das", "9000000033", "East"),      # mobile change, no orders: applied
        (D1, "a.csv", 6, "CUST-7", "Sev En", "9000000077", "East"),      # new, earliest for its mobile
        (D2, "b.csv", 2, "CUST-8", "Ei Ght", "9000000077", "East"),      # new, same mobile, later: refused
        (D2, "b.csv", 3, "CUST-6", "Six A", "9000000066", "East"),
        (D2, "b.csv", 4, "CUST-6", "Six B", "9000000066", "West"),       # later row for the same id wins
    ], BATCH)


def test_upsert_customers_conflicts_and_laws(spark):
    cust, orders = stored(spark)
    table, quarantine = W.upsert_customers(cust, batch(spark), orders, AS_OF)
    got = {r.customer_id: r for r in table.collect()}
    assert set(got) == {"CUST-1", "CUST-2", "CUST-3", "CUST-6", "CUST-7"}
    assert (got["CUST-1"].customer_name, got["CUST-1"].region, got["CUST-1"].created_at) == ("Asha R", "West", T0)
    assert got["CUST-1"].updated_at == AS_OF
    assert got["CUST-2"].mobile_number == "9000000002" and got["CUST-2"].updated_at == T0
    assert got["CUST-3"].mobile_number == "9000000033"
    assert got["CUST-6"].customer_name == "Six B" and got["CUST-6"].created_at == AS_OF
    reasons = {r.customer_id: r.reason for r in quarantine.collect()}
    assert reasons == {"CUST-9": "mobile_owned", "CUST-2": "orders_on_old_mobile", "CUST-8": "mobile_taken"}
    mobiles = [r.mobile_number for r in table.collect()]
    assert len(mobiles) == len(set(mobiles))
    again, _ = W.upsert_customers(table, batch(spark), orders, AS_OF + dt.timedelta(days=1))
    strip = ["customer_id", "customer_name", "mobile_number", "region", "created_at"]
    assert sorted(map(tuple, again.select(*strip).collect())) == sorted(map(tuple, table.select(*strip).collect()))


def test_upsert_orders_last_line_wins_and_unknown_customers(spark):
    cust, orders = stored(spark)
    lines = spark.createDataFrame([
        (D1, "o.xml", 1, "ORD-2", "9000000002", dt.datetime(2025, 12, 1, 9), "SKU-2001", 1, Decimal("50.00")),
        (D2, "p.xml", 1, "ORD-2", "9000000002", dt.datetime(2025, 12, 2, 9), "SKU-2002", 3, Decimal("75.00")),
        (D1, "o.xml", 2, "ORD-5", "9000000099", dt.datetime(2025, 12, 1, 9), "SKU-3001", 1, Decimal("10.00")),
        (D1, "o.xml", 3, "ORD-6", "9000000003", dt.datetime(2025, 12, 1, 9), "SKU-4001", 1, Decimal("20.00")),
    ], OBATCH)
    table, quarantine = W.upsert_orders(orders, lines, cust, AS_OF)
    got = {r.order_id: r for r in table.collect()}
    assert set(got) == {"ORD-1", "ORD-2", "ORD-6"}
    assert (got["ORD-2"].sku_id, got["ORD-2"].total_amount, got["ORD-2"].created_at) == ("SKU-2002", Decimal("75.00"), T0)
    assert got["ORD-6"].created_at == AS_OF
    assert [r.order_id for r in quarantine.collect()] == ["ORD-5"]


def test_retention_keeps_the_cutoff_row(spark):
    _, orders = stored(spark)
    edge = spark.createDataFrame([
        ("ORD-9", "9000000001", dt.datetime(2025, 1, 1), "SKU-1001", 1, Decimal("1.00"), T0, T0),
        ("ORD-8", "9000000001", dt.datetime(2024, 12, 31, 23, 59, 59), "SKU-1001", 1, Decimal("1.00"), T0, T0),
    ], ORDER_HISTORY)
    kept, removed = W.apply_retention(orders.unionByName(edge), dt.datetime(2026, 1, 1), 365)
    assert {r.order_id for r in kept.collect()} == {"ORD-1", "ORD-2", "ORD-9"}
    assert [r.order_id for r in removed.collect()] == ["ORD-8"]


def test_trajectory_matches_brute_force_with_a_hot_mobile(spark):
    rows = []
    for i in range(600):
        mobile = "9999999999" if i % 3 else f"90000000{i % 7:02d}"
        ts = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=37 * (i % 200))  # repeated times tie on order_id
        rows.append((f"ORD-{i:04d}", mobile, ts, "SKU-1001", 1, Decimal(i % 50 + 1), T0, T0))
    orders = spark.createDataFrame(rows, ORDER_HISTORY)
    got = {(r.mobile_number, r.seq): (r.order_id, r.cumulative_spending, r.days_since_first_order)
           for r in T.customer_trajectory(orders).collect()}
    want = {}
    by_mobile = {}
    for r in rows:
        by_mobile.setdefault(r[1], []).append(r)
    for m, rs in by_mobile.items():
        rs.sort(key=lambda r: (r[2], r[0]))
        total = Decimal(0)
        for k, r in enumerate(rs, start=1):
            total += r[5]
            want[(m, k)] = (r[0], total, (r[2] - rs[0][2]) // dt.timedelta(days=1))
    assert got == want
    last = T.customer_trajectory(orders).groupBy("mobile_number").agg(F.max("cumulative_spending").alias("c"))
    totals = orders.groupBy("mobile_number").agg(F.sum("total_amount").alias("c"))
    assert last.exceptAll(totals.select("mobile_number", F.col("c").cast("decimal(28,2)").alias("c"))).count() == 0


def test_order_gaps_match_brute_force_across_chunks(spark):
    rows = []
    for i in range(400):
        mobile = "9999999999" if i % 4 else f"90000000{i % 5:02d}"
        ts = dt.datetime(2025, 1, 1) + dt.timedelta(seconds=41 * (i % 150) + 7 * i)  # several per minute
        rows.append((f"ORD-{i:04d}", mobile, ts, "SKU-1001", 1, Decimal(1), T0, T0))
    orders = spark.createDataFrame(rows, ORDER_HISTORY)
    got = {r.mobile_number: r for r in T.customer_order_gaps(orders).collect()}
    by_mobile = {}
    for r in rows:
        by_mobile.setdefault(r[1], []).append(r[2])
    for m, ts in by_mobile.items():
        ts.sort()
        gaps = [(b - a) / dt.timedelta(days=1) for a, b in zip(ts, ts[1:])]
        r = got[m]
        assert r.orders == len(ts)
        assert r.max_gap_days == pytest.approx(max(gaps))
        assert r.mean_gap_days == pytest.approx((ts[-1] - ts[0]) / dt.timedelta(days=1) / (len(ts) - 1))


def test_kpi_snapshot_appends_once(spark, sf001):
    from kiranalytics.operators import regions as G
    from kiranalytics.operators import trends as M
    from kiranalytics.sources.tables import Tables

    t = Tables(spark, sf001)
    as_of = dt.datetime(2026, 1, 1)
    rows = [
        W.kpi_rows("monthly_trends", M.monthly_trends_table(t.order_history), "total_revenue", ["year", "month"], as_of),
        W.kpi_rows("regional_revenue", G.regional_revenue_table(t.order_history, t.customer_master),
                   "total_revenue", ["region"], as_of),
    ]
    first = W.kpi_snapshot(t.kpi_summary, rows, as_of).collect()
    top = t.kpi_summary.agg(F.max("id")).first()[0]
    assert sorted(r.id for r in first) == [top + 1, top + 2]
    assert all(len(r.result_json) <= W.RESULT_JSON_LIMIT for r in first)
    stored = t.kpi_summary.unionByName(spark.createDataFrame(first, t.kpi_summary.schema))
    assert W.kpi_snapshot(stored, rows, as_of).count() == 0


def test_upsert_orders_twice_changes_only_updated_at(spark):
    cust, orders = stored(spark)
    lines = spark.createDataFrame([
        (D1, "o.xml", 1, "ORD-2", "9000000002", dt.datetime(2025, 12, 1, 9), "SKU-2001", 1, Decimal("50.00")),
        (D1, "o.xml", 2, "ORD-7", "9000000001", dt.datetime(2025, 12, 1, 9), "SKU-2001", 1, Decimal("60.00")),
    ], OBATCH)
    once, _ = W.upsert_orders(orders, lines, cust, AS_OF)
    twice, _ = W.upsert_orders(once, lines, cust, AS_OF + dt.timedelta(days=1))
    keep = [c for c in once.columns if c != "updated_at"]
    assert sorted(map(tuple, once.select(*keep).collect())) == sorted(map(tuple, twice.select(*keep).collect()))
