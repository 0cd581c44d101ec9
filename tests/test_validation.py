"""Feed validation rules and the quarantine law on small hand-built records."""

from decimal import Decimal

from pyspark.sql import functions as F

from kiranalytics.operators import validate as V
from kiranalytics.sources.tables import CUSTOMER_ROWS, ORDER_ROWS

import datetime as dt

D = dt.date(2025, 12, 2)


def customers(spark, rows):
    return spark.createDataFrame([(D, "c.csv", i + 2, *r) for i, r in enumerate(rows)], CUSTOMER_ROWS)


def orders(spark, rows):
    return spark.createDataFrame([(D, "o.xml", i + 1, *r) for i, r in enumerate(rows)], ORDER_ROWS)


def test_customer_rules_and_two_errors(spark):
    # Made-up customer records for the test.
    df = customers(spark, [
        (" CUST-1 ", "  asha   RAO ", "+91 98765 43210", " North "),
        ("cust-2", "Bo", "9876543211", "North"),
        ("CUST-3", "R", "9876543212", "north"),
        ("CUST-4", "Zoë Q", None, "Central"),
        ("CUST-5", "Ann Lee", "5876543210", "Unknown"),
    ])
    clean = V.clean_customers(df).collect()
    assert [(r.customer_id, r.customer_name, r.mobile_number, r.region) for r in clean] == [
        ("CUST-1", "Asha Rao", "9876543210", "North")]
    errs = {(r.line_no, r.field, r.code) for r in V.rejected_records(df, orders(spark, [])).collect()}
    assert errs == {
        (3, "customer_id", "invalid"),
        (4, "customer_name", "invalid"), (4, "region", "invalid"),
        (5, "mobile_number", "missing"),
        (6, "mobile_number", "invalid"), (6, "region", "invalid"),
    }


def test_order_rules_price_bounds_and_counts(spark):
    # Made-up order lines for the test.
    base = ("9876543210", "2025-12-01T10:00:00", "SKU-1001")
    df = orders(spark, [
        ("ORD-1", *base, "1", "10"),           # unit price exactly 10: kept
        ("ORD-2", *base, "1", "100000"),       # exactly 100000: kept
        ("ORD-3", *base, "1", "9.99"),         # below the bound
        ("ORD-4", *base, "2.9", "₹1,200.50"),  # count truncates to 2
        ("ORD-5", *base, "0.5", "100"),        # count truncates to 0
        ("ORD-6", *base, "two", "100"),
        ("ORD-7", *base, "1", "-5"),
        ("ORD-8", *base, "0", "0"),
        ("ord-9", "5876543210", "2025-02-30", "ITEM-1", "", None),
    ])
    clean = {r.order_id: r for r in V.clean_orders(df).collect()}
    assert set(clean) == {"ORD-1", "ORD-2", "ORD-4"}
    assert clean["ORD-4"].sku_count == 2
    assert clean["ORD-4"].total_amount == Decimal("1200.50")
    assert clean["ORD-4"].unit_price == 600.25
    errs = {(r.line_no, r.field, r.code) for r in V.rejected_records(customers(spark, []), df).collect()}
    assert (3, "unit_price", "invalid") in errs
    assert (5, "sku_count", "invalid") in errs and (5, "unit_price", "invalid") not in errs
    assert (6, "sku_count", "invalid") in errs
    assert (7, "total_amount", "invalid") in errs
    assert {(8, "sku_count", "invalid"), (8, "total_amount", "invalid")} <= errs
    assert {(9, f, c) for f, c in [("order_id", "invalid"), ("mobile_number", "invalid"),
                                   ("order_date_time", "invalid"), ("sku_id", "invalid"),
                                   ("sku_count", "missing"), ("total_amount", "missing")]} <= errs


def test_clean_plus_rejected_rows_equal_input(spark, odd):
    from kiranalytics.sources.tables import Tables

    t = Tables(spark, odd)
    for rows, validate in ((t.customer_rows, V.validate_customers), (t.order_rows, V.validate_orders)):
        v = validate(rows)
        clean = V.passing(v).count()
        rejected = V.rejects_of(v, "x").select("source_file", "line_no", "delivery_date").distinct().count()
        distinct_bad = v.filter(F.size("errors") > 0).select("source_file", "line_no", "delivery_date").distinct().count()
        assert rejected == distinct_bad
        assert clean + v.filter(F.size("errors") > 0).count() == rows.count()


def test_redaction_by_column_name(spark):
    # Made-up contact and credential values for the test.
    df = spark.createDataFrame([("9876543210", "s3cr3t", "abc", "x")], "mobile_number string, api_token string, phone string, region string")
    r = V.redact_columns(df).first()
    assert (r.mobile_number, r.api_token, r.phone, r.region) == ("98******10", "[MASKED]", "***", "x")
