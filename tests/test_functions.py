"""Scalar rules on small hand-built rows, including boundaries and odd text."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kiranalytics.functions import scalars as S


def one(spark, col, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(col(F.col("v")).alias("x")).first()["x"]


@pytest.mark.parametrize("raw,want", [
    ("98765-43210", "9876543210"),
    ("+91 98765 43210", "9876543210"),
    ("5876543210", None),
    ("09876543210", None),
    ("9109876543210", "09876543210"),
    ("919876543210", "9876543210"),
    (" 9876543210 ", "9876543210"),
    ("98765", None),
    ("", None),
    (None, None),
])
def test_normalize_mobile(spark, raw, want):
    assert one(spark, S.normalize_mobile, raw) == want


@pytest.mark.parametrize("raw,want", [
    ("2025-07-01T13:22:27", dt.datetime(2025, 7, 1, 13, 22, 27)),
    ("2025-07-01 13:22:27", dt.datetime(2025, 7, 1, 13, 22, 27)),
    ("2025-07-01", dt.datetime(2025, 7, 1)),
    ("01-07-2025 13:22:27", dt.datetime(2025, 7, 1, 13, 22, 27)),
    ("01/07/2025 13:22:27", dt.datetime(2025, 7, 1, 13, 22, 27)),
    ("2025-07-01T13:22:27.5", dt.datetime(2025, 7, 1, 13, 22, 27, 500000)),
    ("2025-07-01T13:22:27.000123", dt.datetime(2025, 7, 1, 13, 22, 27, 123)),
    ("2025-1-2", dt.datetime(2025, 1, 2)),
    ("02/01/2025 03:04:05", dt.datetime(2025, 1, 2, 3, 4, 5)),
    ("  2025-12-1 8:30:15  ", dt.datetime(2025, 12, 1, 8, 30, 15)),
    ("2025-02-30", None),
    ("02/01/2025", None),
    ("2025-07-01T13:22:27Z", None),
    ("2025-07-01T13:22:27+05:30", None),
    ("2025-07-01 24:00:00", None),
    ("2025-07-01 23:59:60", None),
    ("junk", None),
    ("", None),
    (None, None),
])
def test_parse_order_time(spark, raw, want):
    assert one(spark, S.parse_order_time, raw) == want


def test_parse_order_time_staged_matches_expression(spark):
    texts = ["2025-07-01T13:22:27", "01/07/2025 13:22:27", "2025-02-30", None, "2024-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    staged = S.with_parsed_time(df, "t", "p").collect()
    direct = df.select("t", S.parse_order_time("t").alias("p")).collect()
    assert [r.p for r in staged] == [r.p for r in direct]


@pytest.mark.parametrize("raw,want", [
    ("₹1,200.50", 1200.5),
    ("Rs. 1,200", 0.12),
    ("1e3", 13.0),
    ("1.2.3", 0.0),
    ("abc", 0.0),
    ("--", 0.0),
    ("-7522", -7522.0),
    (" 2.9 ", 2.9),
    ("", 0.0),
    (None, 0.0),
])
def test_parse_number(spark, raw, want):
    assert one(spark, lambda c: S.parse_number(c, 0.0), raw) == pytest.approx(want)


def test_parse_decimal_keeps_exact_digits(spark):
    assert one(spark, S.parse_decimal, "₹13,982.38") == Decimal("13982.38")


@pytest.mark.parametrize("raw,want", [
    ("mary-jane  o'NEIL", "Mary-jane O'neil"),
    ("  asha   RAO ", "Asha Rao"),
    ("zoë", "Zoë"),
    ("a\tb\nc", "A B C"),
    ("R", None),
    (" x ", None),
])
def test_clean_name(spark, raw, want):
    assert one(spark, S.clean_name, raw) == want


def test_clean_name_is_idempotent(spark):
    names = ["mary-jane  o'NEIL", "ÉLODIE  du pont", "x  y"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    once = df.select(S.clean_name("n").alias("c"))
    twice = once.select(S.clean_name("c").alias("c"))
    assert [r.c for r in once.collect()] == [r.c for r in twice.collect()]


@pytest.mark.parametrize("raw,want", [
    ("9876543210", "98******10"),
    ("abcd", "abcd"),
    ("abc", "***"),
    ("", ""),
    (None, ""),
])
def test_mask_value(spark, raw, want):
    assert one(spark, S.mask_value, raw) == want


@pytest.mark.parametrize("raw,want", [
    ("SKU-1001", "Electronics"), ("SKU-2001", "Clothing"), ("SKU-3001", "Books"), ("SKU-4001", "Home"),
    ("SKU-5001", None), ("SKU-X", None), ("ITEM-1001", None),
])
def test_sku_category(spark, raw, want):
    assert one(spark, S.sku_category, raw) == want


@pytest.mark.parametrize("hours,want", [(23, 0), (24, 1), (-5, -1), (47, 1), (-24, -1), (-25, -2)])
def test_elapsed_days_floors_whole_days(spark, hours, want):
    a = dt.datetime(2025, 10, 1, 12, 0, 0)
    b = a + dt.timedelta(hours=hours)
    df = spark.createDataFrame([(a.isoformat(" "), b.isoformat(" "))], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    assert df.select(S.elapsed_days("b", "a").alias("d")).first()["d"] == want
