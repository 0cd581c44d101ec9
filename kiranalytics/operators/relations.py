"""Joins and key checks between customers and orders, and order selections.

Orders link to customers only by mobile. Key sets (distinct mobiles) are
built with partial aggregation before any join, so joins and set
differences work on one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiranalytics.config import ts
from kiranalytics.functions import scalars as S
from kiranalytics.operators.common import cutoff_lit, join_by_mobile, ts_lit
from kiranalytics.sources.tables import ORDER_COLUMNS


def enrich_orders(orders: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Every order with its customer's id, name and region, age in days, SKU category, month and year.

    A left join on mobile: orders without a customer keep null customer
    columns, and a mobile shared by several customers repeats the order once
    per customer. The orders of a frequent mobile are spread over several tasks.
    """
    cust = customers.select("mobile_number", "customer_id", "customer_name", "region")
    j = join_by_mobile(orders.select(*ORDER_COLUMNS), cust, ["order_id"])
    return j.select(
        "order_id",
        "mobile_number",
        "order_date_time",
        "sku_id",
        "sku_count",
        "total_amount",
        "customer_id",
        "customer_name",
        "region",
        S.elapsed_days(ts_lit(as_of), F.col("order_date_time")).alias("days_since_order"),
        S.sku_category("sku_id").alias("sku_category"),
        S.month_period("order_date_time").alias("order_month"),
        F.year("order_date_time").alias("order_year"),
    )


def known_mobiles(customer_master: DataFrame, clean_customer_rows: DataFrame | None = None) -> DataFrame:
    """Distinct mobiles of the stored customers plus those of cleaned feed customers."""
    m = customer_master.select("mobile_number")
    if clean_customer_rows is not None:
        m = m.unionByName(clean_customer_rows.select("mobile_number"))
    return m.filter(F.col("mobile_number").isNotNull()).distinct()


def foreign_key_check(clean_orders: DataFrame, known: DataFrame) -> DataFrame:
    """Every cleaned order line with ``accepted`` = its mobile belongs to a known customer.

    ``known`` holds each mobile once, so no line is lost or doubled.
    """
    flag = known.select("mobile_number", F.lit(True).alias("known"))
    lines = clean_orders.select("delivery_date", "source_file", "line_no", "order_id", "mobile_number")
    return join_by_mobile(lines, flag, ["source_file", "line_no"]).select(
        "delivery_date",
        "source_file",
        "line_no",
        "order_id",
        "mobile_number",
        F.coalesce("known", F.lit(False)).alias("accepted"),
    )


def orphan_mobiles(clean_orders: DataFrame, known: DataFrame) -> DataFrame:
    """Distinct order mobiles with no known customer, with their line and order counts.

    Lines are counted per mobile before the join, which then has one row per mobile.
    """
    per_order = clean_orders.groupBy("mobile_number", "order_id").agg(F.count(F.lit(1)).alias("lines"))
    per_mobile = per_order.groupBy("mobile_number").agg(
        F.sum("lines").cast("bigint").alias("order_lines"), F.count(F.lit(1)).alias("orders")
    )
    return per_mobile.join(known, "mobile_number", "left_anti")


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored customers whose mobile is on no stored order (exact text match)."""
    order_mobiles = orders.select("mobile_number").distinct()
    return customers.join(order_mobiles, "mobile_number", "left_anti").select(
        "customer_id", "mobile_number", "customer_name", "region"
    )


def key_integrity(clean_orders: DataFrame, known: DataFrame) -> DataFrame:
    """Orphan and idle mobile counts and the intersection-over-union score of the two key sets.

    One full outer join of the two distinct key sets replaces separate
    intersect, except and union passes.
    """
    o = clean_orders.select("mobile_number").filter(F.col("mobile_number").isNotNull()).distinct()
    o = o.withColumn("in_o", F.lit(True))
    c = known.withColumn("in_c", F.lit(True))
    both = o.join(c, "mobile_number", "full_outer")
    agg = both.agg(
        F.count_if(F.col("in_o").isNotNull() & F.col("in_c").isNull()).alias("orders_without_customers"),
        F.count_if(F.col("in_c").isNotNull() & F.col("in_o").isNull()).alias("customers_without_orders"),
        F.count_if(F.col("in_o").isNotNull() & F.col("in_c").isNotNull()).alias("common_mobiles"),
        F.count(F.lit(1)).alias("union_size"),
    )
    return agg.select(
        "orders_without_customers",
        "customers_without_orders",
        "common_mobiles",
        F.when(F.col("union_size") > 0, F.lit(100.0) * F.col("common_mobiles") / F.col("union_size"))
        .otherwise(F.lit(0.0))
        .alias("data_integrity_score"),
    )


def duplicate_keys(clean_customers: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Key values occurring more than once: customer ids and mobiles, and order ids."""

    def dup(df, key, check):
        return (
            df.groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(check).alias("check_name"), "key_value", "occurrences",
                    (F.col("occurrences") - 1).alias("surplus"))
        )

    return (
        dup(clean_customers, "customer_id", "customer_id")
        .unionByName(dup(clean_customers, "mobile_number", "mobile_number"))
        .unionByName(dup(clean_orders, "order_id", "order_id"))
    )


def orders_in_calendar_window(orders: DataFrame, as_of, days_back: int = 30) -> DataFrame:
    """Orders from midnight ``days_back`` days before ``as_of``'s date through the end of that date."""
    day = dt.datetime.combine(ts(as_of).date(), dt.time())
    start = ts_lit(day - dt.timedelta(days=days_back))
    end = ts_lit(day + dt.timedelta(days=1))
    t = F.col("order_date_time")
    return orders.filter((t >= start) & (t < end)).select(*ORDER_COLUMNS)


def orders_since_cutoff(orders: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Orders at or after ``as_of`` minus exactly ``days`` x 24 hours, with no upper bound."""
    return orders.filter(F.col("order_date_time") >= cutoff_lit(as_of, days)).select(*ORDER_COLUMNS)


def order_calendar(orders: DataFrame) -> DataFrame:
    """Calendar fields and unit price of every order; the stored local time gives the date."""
    t = F.col("order_date_time")
    return orders.select(
        "order_id",
        F.to_date(t).alias("order_date"),
        S.month_period(t).alias("order_month"),
        F.year(t).alias("order_year"),
        F.month(t).alias("order_month_num"),
        S.month_name(t).alias("month_name"),
        F.quarter(t).alias("quarter"),
        S.safe_ratio("total_amount", "sku_count").alias("unit_price"),
    )



# The same results in DuckDB SQL (tables registered as views under their names), used by the tests.
ENRICH_ORDERS_SQL = """
SELECT o.order_id, o.mobile_number, o.order_date_time, o.sku_id, o.sku_count, o.total_amount,
       c.customer_id, c.customer_name, c.region,
       floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(o.order_date_time)) / 86400000000.0)::BIGINT
         AS days_since_order,
       CASE WHEN o.sku_id LIKE 'SKU-1%' THEN 'Electronics' WHEN o.sku_id LIKE 'SKU-2%' THEN 'Clothing'
            WHEN o.sku_id LIKE 'SKU-3%' THEN 'Books' WHEN o.sku_id LIKE 'SKU-4%' THEN 'Home' END AS sku_category,
       strftime(o.order_date_time, '%Y-%m') AS order_month, year(o.order_date_time)::INT AS order_year
FROM order_history o LEFT JOIN customer_master c ON o.mobile_number = c.mobile_number
"""

ORDERS_IN_CALENDAR_WINDOW_SQL = """
SELECT order_id, mobile_number, order_date_time, sku_id, sku_count, total_amount FROM order_history
WHERE order_date_time >= TIMESTAMP '2025-11-20 00:00:00' AND order_date_time < TIMESTAMP '2025-12-21 00:00:00'
"""

ORDERS_SINCE_CUTOFF_SQL = """
SELECT order_id, mobile_number, order_date_time, sku_id, sku_count, total_amount FROM order_history
WHERE order_date_time >= TIMESTAMP '2025-11-20 15:45:00'
"""

ORDER_CALENDAR_SQL = """
SELECT order_id, order_date_time::DATE AS order_date, strftime(order_date_time, '%Y-%m') AS order_month,
       year(order_date_time)::INT AS order_year, month(order_date_time)::INT AS order_month_num,
       monthname(order_date_time) AS month_name, quarter(order_date_time)::INT AS quarter,
       CASE WHEN sku_count <> 0 THEN total_amount::DOUBLE / sku_count END AS unit_price
FROM order_history
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, mobile_number, customer_name, region FROM customer_master c
WHERE NOT EXISTS (SELECT 1 FROM order_history o WHERE o.mobile_number = c.mobile_number)
"""
