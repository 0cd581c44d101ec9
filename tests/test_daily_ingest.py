"""The streaming daily load equals per-delivery upserts, and a restart applies nothing twice."""

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import plain_upsert
from kiranalytics.operators import maintenance as W
from kiranalytics.operators import validate as V
from kiranalytics.plans import loads, runs
from kiranalytics.plans.loads import load_deliveries
from kiranalytics.sources.store import Store
from kiranalytics.sources.tables import CUSTOMER_MASTER, CUSTOMER_ROWS, ORDER_HISTORY, ORDER_ROWS, read_table
from kiranalytics.streaming.daily_ingest import run_daily_ingest

T0 = dt.datetime(2025, 1, 1)
AS_OF = dt.datetime(2026, 2, 1)
D1, D2, D3 = dt.date(2025, 12, 2), dt.date(2025, 12, 3), dt.date(2025, 12, 4)


def build(spark, folder):
    # Made-up stored tables and raw deliveries for the test.
    spark.createDataFrame([
        ("CUST-1", "Asha Rao", "9000000001", "North", T0, T0),
        ("CUST-2", "Bo Lee", "9000000002", "South", T0, T0),
    ], CUSTOMER_MASTER).write.parquet(os.path.join(folder, "customer_master.parquet"))
    spark.createDataFrame([
        ("ORD-1", "9000000001", dt.datetime(2025, 3, 1), "SKU-1001", 1, Decimal("100.00"), T0, T0),
    ], ORDER_HISTORY).write.parquet(os.path.join(folder, "order_history.parquet"))
    spark.createDataFrame([
        (D1, "c1.csv", 2, "CUST-3", "cy das", "9000000003", "East"),
        (D2, "c2.csv", 2, "CUST-3", "Cy Das", "9000000033", "East"),   # mobile change after D1's order
        (D2, "c2.csv", 3, "CUST-4", "Di Ng", "9000000044", "West"),
        (D3, "c3.csv", 2, "CUST-5", "E", "9000000055", "West"),       # name too short: rejected
    ], CUSTOMER_ROWS).write.parquet(os.path.join(folder, "customer_rows.parquet"))
    spark.createDataFrame([
        (D1, "o1.xml", 1, "ORD-2", "9000000003", "2025-12-01T10:00:00", "SKU-2001", "1", "500"),
        (D1, "o1.xml", 2, "ORD-3", "9000000044", "2025-12-01T11:00:00", "SKU-2001", "1", "600"),  # unknown on D1
        (D2, "o2.xml", 1, "ORD-3", "9000000044", "2025-12-02T11:00:00", "SKU-2001", "2", "700"),  # known on D2
        (D3, "o3.xml", 1, "ORD-1", "9000000001", "2025-12-03T09:00:00", "SKU-3001", "1", "80"),   # late correction
        (D3, "o3.xml", 2, "ORD-9", "9000000099", "2025-12-03T09:00:00", "SKU-3001", "1", "80"),   # unknown
    ], ORDER_ROWS).write.parquet(os.path.join(folder, "order_rows.parquet"))


def sequential(spark, folder):
    c = spark.read.parquet(os.path.join(folder, "customer_master.parquet"))
    o = spark.read.parquet(os.path.join(folder, "order_history.parquet"))
    cr = spark.read.parquet(os.path.join(folder, "customer_rows.parquet"))
    orr = spark.read.parquet(os.path.join(folder, "order_rows.parquet"))
    for day in (D1, D2, D3):
        c, _ = W.upsert_customers(c, V.clean_customers(cr.filter(cr.delivery_date == day)), o, AS_OF)
        c = spark.createDataFrame(c.collect(), c.schema)
        o, _ = W.upsert_orders(o, V.clean_orders(orr.filter(orr.delivery_date == day)), c, AS_OF)
        o = spark.createDataFrame(o.collect(), o.schema)
    return c, o


def rows(df, key):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=lambda r: str(r))


def test_stream_equals_sequential_upserts_and_replays_nothing(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    build(spark, folder)
    store, checkpoint = Store(spark, os.path.join(folder, "store"), folder), os.path.join(folder, "checkpoint")
    run_daily_ingest(spark, folder, store, checkpoint, as_of=AS_OF, timeout=600)
    customers, orders = rows(store.customers(), "customer_id"), rows(store.orders(), "order_id")
    want_c, want_o = sequential(spark, folder)
    assert orders == rows(want_o, "order_id")
    assert customers == rows(want_c, "customer_id")
    got = {r.order_id: r for r in store.orders().collect()}
    assert set(got) == {"ORD-1", "ORD-2", "ORD-3"}
    assert got["ORD-1"].total_amount == Decimal("80.00") and got["ORD-1"].created_at == T0
    assert got["ORD-3"].sku_count == 2
    cust = {r.customer_id: r.mobile_number for r in store.customers().collect()}
    assert cust["CUST-3"] == "9000000003"  # refused: its old mobile already has ORD-2
    refused = {(str(r.delivery_date), r.source_file, r.code, r.reason) for r in store.read_all("quarantine").collect()}
    assert refused == {("2025-12-02", "o1.xml", "conflict", "unknown_customer"), ("2025-12-03", "c2.csv", "conflict", "orders_on_old_mobile"),
                       ("2025-12-04", "c3.csv", "invalid", "invalid customer_name"), ("2025-12-04", "o3.xml", "conflict", "unknown_customer")}
    for again in (checkpoint, checkpoint + "-lost"):  # a restart, and a replay of everything
        run_daily_ingest(spark, folder, store, again, as_of=AS_OF, timeout=600)
        assert (rows(store.customers(), "customer_id"), rows(store.orders(), "order_id")) == (customers, orders)


def test_the_job_returns_without_a_time_limit(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    build(spark, folder)
    assert {r.order_id for r in runs.daily_ingest(spark, folder).collect()} == {"ORD-1", "ORD-2", "ORD-3"}


def test_grouping_of_deliveries_changes_nothing(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    build(spark, folder)
    stores = [Store(spark, os.path.join(folder, name), folder) for name in ("at-once", "one-by-one")]
    customers, orders = read_table(spark, folder, "customer_rows"), read_table(spark, folder, "order_rows")
    load_deliveries(stores[0], customers, orders, AS_OF, each_delivery=True)
    on = {day: F.col("delivery_date") == F.lit(day) for day in (D1, D2, D3)}
    late = on[D1] & (F.col("line_no") > 1)  # the rest of an order file arrives later, with the next delivery
    for new_customers, new_orders in ((on[D1], on[D1] & ~late), (on[D2], on[D2] | late), (F.lit(True), on[D3] | late)):
        load_deliveries(stores[1], customers.where(new_customers), orders.where(new_orders), AS_OF, each_delivery=True)
    assert rows(stores[0].customers(), "customer_id") == rows(stores[1].customers(), "customer_id")
    assert rows(stores[0].orders(), "order_id") == rows(stores[1].orders(), "order_id")


def test_deliveries_judged_together_equal_one_after_the_other(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    made_up = random.Random(11)
    people = {f"CUST-{i:03d}": f"9000000{i:03d}" for i in range(40)}
    orders = {f"ORD-{i:03d}": made_up.choice(list(people.values())) for i in range(12)}
    spark.createDataFrame([(c, "Asha Rao", m, "North", T0, T0) for c, m in people.items()], CUSTOMER_MASTER).write.parquet(
        os.path.join(folder, "customer_master.parquet"))
    spark.createDataFrame([(o, m, T0, "SKU-1001", 1, Decimal(50), T0, T0) for o, m in orders.items()], ORDER_HISTORY).write.parquet(
        os.path.join(folder, "order_history.parquet"))
    customer_rows, order_rows = [], []
    for d in range(12):  # customers swap mobiles and orders move between them all the time
        day = D1 + dt.timedelta(days=d)
        moves = [(f"CUST-{made_up.randrange(50):03d}", f"9000000{made_up.randrange(60):03d}") for _ in range(12)]
        people = plain_upsert(people, moves, set(orders.values()))
        customer_rows += [(day, f"c{d}.csv", i, c, "Asha Rao", m, "North") for i, (c, m) in enumerate(moves)]
        for i in range(8):
            order, mobile = f"ORD-{made_up.randrange(20):03d}", f"9000000{made_up.randrange(60):03d}"
            order_rows.append((day, f"o{d}.xml", i, order, mobile, "2025-12-01", "SKU-2001", "1", "50"))
            if mobile in people.values():
                orders[order] = mobile
    store = Store(spark, os.path.join(folder, "store"), folder)
    load_deliveries(store, spark.createDataFrame(customer_rows, CUSTOMER_ROWS), spark.createDataFrame(order_rows, ORDER_ROWS), AS_OF, each_delivery=True)
    assert {r.customer_id: r.mobile_number for r in store.customers().collect()} == people
    assert {r.order_id: r.mobile_number for r in store.orders().collect()} == orders


def test_verdicts_need_only_orders_on_mobiles_given_up(spark):
    """Made-up orders: 1 moves off the mobile, 2 moves onto it, 3 and 4 are never on it."""
    orders = spark.createDataFrame([("1", "a"), ("3", "b")], "order_id string, mobile_number string")
    day = dt.date(2025, 1, 1)
    lines = spark.createDataFrame(
        [("1", "b", 1, day, "f", 1), ("2", "b", 1, day, "f", 2), ("2", "a", 2, day, "f", 3), ("3", "c", 1, day, "f", 4), ("4", "b", 1, day, "f", 5)],
        "order_id string, mobile_number string, day int, delivery_date date, source_file string, line_no int")
    stored, moved = loads._orders_on(spark.createDataFrame([("a",)], "mobile_number string"), orders, lines)
    assert [r.order_id for r in stored.collect()] == ["1"]
    assert sorted(r.line_no for r in moved.collect()) == [1, 2, 3]
