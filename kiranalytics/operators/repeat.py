"""Repeat-customer KPIs: customers with more than one order.

File path: orders grouped by mobile and left-joined to customers.
Table path: customers inner-joined to their orders. Both aggregate orders per
mobile before joining, so the join sees one row per mobile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiranalytics.operators.common import customer_by_mobile, money_sum, safe_avg_cols


def mobile_order_totals(orders: DataFrame) -> DataFrame:
    """Per mobile: order rows and their summed amount."""
    return orders.groupBy("mobile_number").agg(
        F.count(F.lit(1)).alias("order_count"), money_sum(F.sum("total_amount")).alias("total_spent")
    )


def repeat_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Mobiles with more than one order row, with count, spend and customer details.

    Customer columns are null for a mobile no customer has. Rows are not
    sorted; rank them with :func:`kiranalytics.operators.reports.top_repeat_spenders`.
    """
    totals = mobile_order_totals(orders).filter(F.col("order_count") > 1)
    return totals.join(customer_by_mobile(customers), "mobile_number", "left").select(
        "mobile_number",
        "customer_id",
        "customer_name",
        "region",
        "order_count",
        "total_spent",
        (F.col("total_spent").cast("double") / F.col("order_count")).alias("avg_order_value"),
    )


def repeat_summary(repeat: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: repeat count, share of all customers (2 places), their orders and revenue."""
    total_customers = customers.select(F.count(F.lit(1))).scalar()
    agg = repeat.agg(
        F.count(F.lit(1)).alias("total_repeat_customers"),
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("repeat_customer_orders"),
        money_sum(F.coalesce(F.sum("total_spent"), F.lit(0))).alias("repeat_customer_revenue"),
    )
    rate = F.when(
        total_customers > 0, F.bround(F.lit(100.0) * F.col("total_repeat_customers") / total_customers, 2)
    ).otherwise(F.lit(0.0))
    return agg.select(
        "total_repeat_customers",
        total_customers.cast("bigint").alias("total_customers"),
        rate.alias("repeat_customer_rate"),
        "repeat_customer_orders",
        "repeat_customer_revenue",
    )


def repeat_by_region(repeat: DataFrame) -> DataFrame:
    """Per region: repeat customers, orders, revenue and the plain mean of their averages."""
    return (
        repeat.filter(F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("repeat_customers"),
            F.sum("order_count").cast("bigint").alias("total_orders"),
            money_sum(F.sum("total_spent")).alias("total_revenue"),
            F.avg("avg_order_value").alias("avg_order_value"),
        )
    )


def repeat_customers_table(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Stored customers with more than one joined order (inner join on mobile)."""
    return repeat_customers_of(mobile_order_totals(orders), customers)


def repeat_customers_of(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """:func:`repeat_customers_table` from the orders and spend per mobile."""
    return (
        customers.select("customer_id", "customer_name", "mobile_number", "region")
        .join(totals, "mobile_number", "inner")
        .filter(F.col("order_count") > 1)
        .select("customer_id", "customer_name", "mobile_number", "region", "order_count", "total_spent")
    )


def repeat_summary_table(repeat_table: DataFrame) -> DataFrame:
    """One row: count, orders, revenue and per-customer averages of the table-path repeaters."""
    agg = repeat_table.agg(
        F.count(F.lit(1)).alias("total_repeat_customers"),
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("total_orders"),
        money_sum(F.coalesce(F.sum("total_spent"), F.lit(0))).alias("total_revenue"),
    )
    return agg.select(
        "total_repeat_customers",
        "total_orders",
        "total_revenue",
        *safe_avg_cols("total_repeat_customers", [("total_orders", "avg_orders_per_customer"),
                                                  ("total_revenue", "avg_revenue_per_customer")]),
    )


# The same results in DuckDB SQL (tables registered as views under their names), used
# by the tests to check the DataFrame results.
CUSTOMER_LOOKUP_SQL = """
SELECT mobile_number, min(customer_id) AS customer_id,
       arg_min(customer_name, customer_id) AS customer_name, arg_min(region, customer_id) AS region
FROM customer_master GROUP BY mobile_number
"""

REPEAT_CUSTOMERS_SQL = f"""
WITH cm AS ({CUSTOMER_LOOKUP_SQL}),
t AS (SELECT mobile_number, count(*) AS order_count, sum(total_amount) AS total_spent
      FROM order_history GROUP BY mobile_number HAVING count(*) > 1)
SELECT t.mobile_number, cm.customer_id, cm.customer_name, cm.region, t.order_count, t.total_spent,
       t.total_spent::DOUBLE / t.order_count AS avg_order_value
FROM t LEFT JOIN cm USING (mobile_number)
"""

REPEAT_SUMMARY_SQL = f"""
WITH rc AS ({REPEAT_CUSTOMERS_SQL}), n AS (SELECT count(*) AS c FROM customer_master)
SELECT count(*) AS total_repeat_customers, any_value(n.c) AS total_customers,
       CASE WHEN any_value(n.c) > 0 THEN round_even(100.0 * count(*) / any_value(n.c), 2) ELSE 0 END
         AS repeat_customer_rate,
       coalesce(sum(order_count), 0) AS repeat_customer_orders,
       coalesce(sum(total_spent), 0) AS repeat_customer_revenue
FROM n LEFT JOIN rc ON true
"""

REPEAT_BY_REGION_SQL = f"""
WITH rc AS ({REPEAT_CUSTOMERS_SQL})
SELECT region, count(*) AS repeat_customers, sum(order_count) AS total_orders,
       sum(total_spent) AS total_revenue, avg(avg_order_value) AS avg_order_value
FROM rc WHERE region IS NOT NULL GROUP BY region
"""

REPEAT_CUSTOMERS_TABLE_SQL = """
SELECT c.customer_id, c.customer_name, c.mobile_number, c.region,
       count(*) AS order_count, sum(o.total_amount) AS total_spent
FROM customer_master c JOIN order_history o ON c.mobile_number = o.mobile_number
GROUP BY c.customer_id, c.customer_name, c.mobile_number, c.region
HAVING count(*) > 1
"""

REPEAT_SUMMARY_TABLE_SQL = f"""
WITH r AS ({REPEAT_CUSTOMERS_TABLE_SQL})
SELECT count(*) AS total_repeat_customers, coalesce(sum(order_count), 0) AS total_orders,
       coalesce(sum(total_spent), 0) AS total_revenue,
       CASE WHEN count(*) > 0 THEN sum(order_count)::DOUBLE / count(*) ELSE 0 END AS avg_orders_per_customer,
       CASE WHEN count(*) > 0 THEN sum(total_spent)::DOUBLE / count(*) ELSE 0 END AS avg_revenue_per_customer
FROM r
"""
