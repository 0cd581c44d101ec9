"""Joins by mobile: the same rows as plain joins, and even work when one mobile has half of all orders."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kiranalytics.operators import relations as J
from kiranalytics.operators.common import hot_mobiles, join_by_mobile

AS_OF = dt.datetime(2026, 1, 1)
LINES = "delivery_date date, source_file string, line_no int, order_id string, mobile_number string"


def orders(spark, n):
    """Orders of which every second one is on the counter's number, made up for the test."""
    mobile = F.when(F.col("id") % 2 == 0, F.lit("9999999999")).otherwise(F.concat(F.lit("9"), F.lpad((F.col("id") % 997).cast("string"), 9, "0")))
    return spark.range(n).select(F.concat(F.lit("ORD-"), "id").alias("order_id"), mobile.alias("mobile_number"))


def test_a_frequent_mobile_is_spread_evenly(spark):
    rows = orders(spark, 40_000)
    assert [tuple(r) for r in hot_mobiles(rows, 2_000).collect()] == [("9999999999", 10)]
    lookup = rows.select("mobile_number").distinct().withColumn("known", F.lit(True))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_by_mobile(rows, lookup, ["order_id"], rows_per_task=2_000)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 40_000 and joined.where("known").count() == 40_000
        assert max(sizes) < 14_000  # a plain join has at least 20,000 in one of eight tasks
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])


def test_join_by_mobile_equals_a_plain_join(spark):
    rows = spark.createDataFrame([(i, m) for i, m in enumerate(["a"] * 9 + ["b", "c", None, None])], "n int, mobile_number string")
    lookup = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), ("d", 5)], "mobile_number string, v int")
    want = sorted(map(str, rows.join(lookup, "mobile_number", "left").collect()))
    assert sorted(map(str, join_by_mobile(rows, lookup, ["n"], rows_per_task=2).collect())) == want
    assert join_by_mobile(rows.limit(0), lookup, ["n"]).count() == 0
    assert join_by_mobile(rows, lookup.limit(0), ["n"]).count() == 13


def test_key_checks(spark):
    day = dt.date(2025, 12, 2)
    lines = spark.createDataFrame([
        (day, "a.xml", 1, "ORD-1", "9000000001"), (day, "a.xml", 2, "ORD-1", "9000000001"), (day, "a.xml", 3, "ORD-2", "9000000002"),
        (day, "a.xml", 4, "ORD-3", "9000000003"), (day, "b.xml", 1, "ORD-4", "9000000003"), (day, "b.xml", 1, "ORD-4", "9000000003"),
    ], LINES)
    people = spark.createDataFrame([("CUST-1", "9000000001"), ("CUST-1", "9000000004"), ("CUST-2", "9000000004")], "customer_id string, mobile_number string")
    known = J.known_mobiles(people)
    checked = J.foreign_key_check(lines, known).collect()
    assert sorted((r.source_file, r.line_no, r.accepted) for r in checked) == [
        ("a.xml", 1, True), ("a.xml", 2, True), ("a.xml", 3, False), ("a.xml", 4, False), ("b.xml", 1, False), ("b.xml", 1, False)]
    assert sorted(map(tuple, J.orphan_mobiles(lines, known).collect())) == [("9000000002", 1, 1), ("9000000003", 3, 2)]
    assert tuple(J.key_integrity(lines, known).first()) == (2, 1, 1, 25.0)
    assert sorted(map(tuple, J.duplicate_keys(people, lines).collect())) == [
        ("customer_id", "CUST-1", 2, 1), ("mobile_number", "9000000004", 2, 1), ("order_id", "ORD-1", 2, 1), ("order_id", "ORD-4", 2, 1)]


def test_enriched_orders_keep_those_without_a_customer(spark):
    time = dt.datetime(2025, 12, 31, 1)
    stored = spark.createDataFrame(
        [("ORD-1", "9000000001", time, "SKU-1001", 1, Decimal("10.00")), ("ORD-2", "9000000002", time, "SKU-9001", 1, Decimal("10.00"))],
        "order_id string, mobile_number string, order_date_time timestamp_ntz, sku_id string, sku_count int, total_amount decimal(18,2)")
    people = spark.createDataFrame([("CUST-1", "Asha Rao", "9000000001", "North")], "customer_id string, customer_name string, mobile_number string, region string")
    got = {r.order_id: (r.customer_id, r.region, r.days_since_order, r.sku_category) for r in J.enrich_orders(stored, people, AS_OF).collect()}
    assert got == {"ORD-1": ("CUST-1", "North", 0, "Electronics"), "ORD-2": (None, None, 0, None)}
