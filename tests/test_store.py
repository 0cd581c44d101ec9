"""The maintained tables: what a change writes, what a window reads, and the rules for claimed mobiles."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from helpers import plain_upsert
from kiranalytics.operators import maintenance as W
from kiranalytics.operators import trends as M
from kiranalytics.plans import jobs, runs
from kiranalytics.sources.store import ORDER_SUMS, ORDERS, Store
from kiranalytics.sources.tables import CUSTOMER_MASTER, KPI_SUMMARY, ORDER_HISTORY

T0, AS_OF = dt.datetime(2025, 1, 1), dt.datetime(2026, 2, 1)
BATCH = "delivery_date date, source_file string, line_no int, customer_id string, customer_name string, " \
        "mobile_number string, region string"


def order(number, time, amount=1):
    return (f"ORD-{number}", "9000000001", time, "SKU-1001", 1, Decimal(amount), T0, T0)


@pytest.fixture
def store(spark, tmp_path):
    # Made-up stored tables for the test: ten orders a month, one exactly at midnight of the first.
    times = [dt.datetime(2025, m, d) for m in range(1, 7) for d in range(1, 11)]
    spark.createDataFrame([order(i, t) for i, t in enumerate(times)], ORDER_HISTORY).write.parquet(str(tmp_path / "order_history.parquet"))
    people = [(f"CUST-{i}", "Asha Rao", f"900000000{i}", "North", T0, T0) for i in range(1, 5)]
    spark.createDataFrame(people, CUSTOMER_MASTER).write.parquet(str(tmp_path / "customer_master.parquet"))
    return Store(spark, str(tmp_path / "store"), str(tmp_path))


def test_a_change_writes_only_the_months_it_touches(spark, store):
    before = {p.month: p for p in store.parts(ORDERS)}
    moved = spark.createDataFrame([order(0, dt.datetime(2025, 3, 5), 7), order(99, dt.datetime(2025, 8, 1))], ORDER_HISTORY)
    replaced = store.orders().where("order_id = 'ORD-0'")
    want = W.replace_rows(store.orders(), moved, "order_id").collect()
    store.commit(**{ORDERS: store.change_orders(moved, replaced)})
    after = {p.month: p for p in store.parts(ORDERS)}
    assert {m for m in after if after[m] != before.get(m)} == {"2025-01", "2025-03", "2025-08"}
    assert sorted(store.orders().collect()) == sorted(want)
    assert (after["2025-01"].rows, after["2025-03"].rows) == (9, 11)


def test_a_window_reads_only_its_months(spark, store, tmp_path):
    store.commit(**{ORDERS: store.write_months(store.orders())})
    files = store.orders(since=dt.datetime(2025, 5, 4)).inputFiles()
    assert {f.split("order_month=")[1][:7] for f in files} == {"2025-05", "2025-06"}
    found = jobs.orders_since_cutoff(spark, str(tmp_path), dt.datetime(2025, 6, 3), 30, store_dir=store.root)
    assert found.count() == 17 and len(found.inputFiles()) == len(files)
    assert store.orders(since=dt.datetime(2026, 1, 1)).count() == 0


def test_retention_drops_months_and_writes_the_one_of_the_cutoff(spark, store):
    store.commit(**{ORDERS: store.write_months(store.orders())})
    before = {p.month: p.path for p in store.parts(ORDERS)}
    parts, removed = store.drop_orders_before(dt.datetime(2025, 3, 5))
    assert removed == 24 and {p.month for p in parts if before[p.month] != p.path} == {"2025-03"}
    store.commit(**{ORDERS: parts})
    assert store.orders().count() == 36 and store.orders().agg({"order_date_time": "min"}).first()[0] == dt.datetime(2025, 3, 5)
    assert store.drop_orders_before(dt.datetime(2025, 4, 1)) == ([p for p in store.parts(ORDERS) if p.month > "2025-03"], 6)


def test_a_table_that_retention_empties_stays_empty(spark, store, tmp_path):
    assert runs.apply_retention(spark, str(tmp_path), dt.datetime(2030, 1, 1), 30, store.root).count() == 0
    assert store.parts(ORDERS) == [] and store.sum_orders()[0].count() == 0
    store.commit(**{ORDERS: store.change_orders(spark.createDataFrame([order(1, T0)], ORDER_HISTORY), store.orders())})
    assert store.orders().count() == 1 and store.customers().count() == 4


def test_a_snapshot_sums_only_changed_months_and_equals_a_full_one(spark, store, tmp_path):
    base = str(tmp_path)
    old = [(1, "top_spenders", T0, None, 1, 1.0, None, T0)]
    spark.createDataFrame(old, KPI_SUMMARY).write.parquet(f"{base}/kpi_summary.parquet")
    runs.kpi_snapshot(spark, base, dt.datetime(2025, 7, 1), store.root)
    before = {p.month: p.path for p in store.parts(ORDER_SUMS)}
    changes = [order(0, dt.datetime(2025, 3, 5), 7), order(99, dt.datetime(2025, 8, 1)), order(100, None)]
    changes = spark.createDataFrame(changes, ORDER_HISTORY)
    store.commit(**{ORDERS: store.change_orders(changes, store.orders().where("order_id = 'ORD-0'"))})
    runs.kpi_snapshot(spark, base, dt.datetime(2025, 7, 2), store.root)
    after = {p.month: p.path for p in store.parts(ORDER_SUMS)}
    assert {m for m in after if after[m] != before.get(m)} == {"2025-01", "2025-03", "2025-08", "undated"}

    whole = M.monthly_trends_table(store.orders())
    assert sorted(map(str, M.monthly_trends_of(store.sum_orders()[0]).collect())) == sorted(map(str, whole.collect()))
    # The same tables without kept sums give the same rows.
    store.orders().write.parquet(f"{base}/whole/order_history.parquet")
    store.customers().write.parquet(f"{base}/whole/customer_master.parquet")
    spark.createDataFrame(old, KPI_SUMMARY).write.parquet(f"{base}/whole/kpi_summary.parquet")
    fresh = runs.kpi_snapshot(spark, f"{base}/whole", dt.datetime(2025, 7, 2), f"{base}/other")
    kept = store.read_all("kpi_summary").where("calculation_date = timestamp_ntz'2025-07-02'")
    assert kept.count() == 4 and sorted(map(str, kept.drop("id").collect())) == sorted(map(str, fresh.drop("id").collect()))


def test_layers_replace_rows_until_the_table_is_written_whole(spark, store, monkeypatch):
    monkeypatch.setattr("kiranalytics.sources.store.MOST_LAYERS", 3)
    for i in range(5):
        row = ("CUST-2", f"Name {i}", "9000000002", "East", T0, AS_OF)
        store.commit(customer_master=store.change_customers(spark.createDataFrame([row], CUSTOMER_MASTER)))
        assert len(store.parts("customer_master")) <= 3
    got = {r.customer_id: r.customer_name for r in store.customers().collect()}
    assert got == {"CUST-1": "Asha Rao", "CUST-2": "Name 4", "CUST-3": "Asha Rao", "CUST-4": "Asha Rao"}


def test_claims_follow_the_rules_through_chains_and_circles(spark):
    made_up = random.Random(4)
    stored = {f"C{i:03d}": f"M{i:03d}" for i in range(120)}
    batch = [(f"C{i:03d}", f"M{i + 1:03d}") for i in range(40)]           # each waits for the next, and C040 doesn't move
    batch += [(f"C{i:03d}", f"M{i + 1:03d}") for i in range(50, 75)] + [("C075", "M900")]  # the last one goes to a free mobile
    batch += [("C080", "M081"), ("C081", "M082"), ("C082", "M080")]       # a circle
    batch += [(f"C{made_up.randrange(85, 130):03d}", f"M{made_up.randrange(85, 130):03d}") for _ in range(60)]
    ordered = {"M090", "M095", "M110"}
    people = spark.createDataFrame([(c, "Asha Rao", m, "North", T0, T0) for c, m in stored.items()], CUSTOMER_MASTER)
    lines = spark.createDataFrame([(dt.date(2025, 12, 2), "a.csv", i, c, "Asha Rao", m, "North") for i, (c, m) in enumerate(batch)], BATCH)
    orders = spark.createDataFrame([(m,) for m in ordered], "mobile_number string")
    changes, refused = W.customer_changes(people, lines, orders, AS_OF)
    got = {r.customer_id: r.mobile_number for r in W.replace_rows(people, changes, "customer_id").collect()}
    want = plain_upsert(stored, batch, ordered)
    assert got == want and want["C050"] == "M051" and want["C000"] == "M000" and want["C080"] == "M080"
    assert {r.customer_id for r in refused.collect()} == {c for c, m in dict(batch).items() if want.get(c) != m}
    again, _ = W.customer_changes(W.replace_rows(people, changes, "customer_id"), lines, orders, AS_OF)
    assert {r.customer_id: r.mobile_number for r in again.collect()}.items() <= want.items()


def test_nightly_run_starts_from_the_last_one_and_appends_nothing_twice(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    first = runs.nightly_run(spark, base, out_dir=str(tmp_path / "run")).collect()
    store = Store(spark, str(tmp_path / "run"), base)
    keep = ["customer_id", "customer_name", "mobile_number", "region", "created_at"]
    customers = sorted(map(tuple, store.customers().select(*keep).collect()))
    assert {r.kpi_name for r in first} == {"repeat_customers", "monthly_trends", "regional_revenue", "top_spenders"}
    assert {r.code for r in store.read_all("quarantine").select("code").distinct().collect()} == {"missing", "invalid", "conflict"}
    assert runs.nightly_run(spark, base, out_dir=store.root).count() == 0
    assert sorted(map(tuple, store.customers().select(*keep).collect())) == customers
    mobiles = store.customers().select("mobile_number")
    assert mobiles.distinct().count() == mobiles.count()
    assert store.orders().join(mobiles, "mobile_number", "left_anti").count() == 0


def test_end_to_end_runs_write_all_rows_of_each_kpi(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    for name, run in (("files", runs.files_to_kpis), ("tables", runs.tables_to_kpis)):
        report = {r.result: r for r in run(spark, base, out_dir=str(tmp_path / name)).collect()}
        assert all(r.succeeded for r in report.values())
        months = spark.read.parquet(str(tmp_path / name / "monthly_trends"))
        repeat = spark.read.parquet(str(tmp_path / name / "repeat_customers"))
        assert months.count() == report["monthly_trends"].rows > 1
        assert repeat.count() == report["repeat_customers"].rows > 1
    assert months.agg({"order_count": "sum"}).first()[0] == Store(spark, str(tmp_path / "none"), base).orders().count()
