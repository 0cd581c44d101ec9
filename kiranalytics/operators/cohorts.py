"""Cohort retention, products bought together, merged customer accounts and a revenue forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiranalytics.operators.common import customer_by_mobile, money_sum
from kiranalytics.operators.components import connected_components


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of the first order and months since then: customers who ordered, orders, revenue and retention.

    Orders are summed up per mobile and month first, so a mobile with very many
    orders is one small row per month from there on.
    """
    month = F.trunc(F.col("order_date_time").cast("date"), "month")
    monthly = orders.groupBy("mobile_number", month.alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue")
    )
    first = F.min("month").over(Window.partitionBy("mobile_number"))
    since = F.months_between("month", "cohort").cast("int")
    cohorts = (
        monthly.withColumn("cohort", first).groupBy("cohort", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), money_sum(F.sum("revenue")).alias("revenue"))
    )
    everyone = F.first("customers").over(Window.partitionBy("cohort").orderBy("months_since"))
    return cohorts.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since", "customers", "orders", "revenue",
        (100.0 * F.col("customers") / everyone).alias("retention_pct"),
    )


def product_affinity(lines: DataFrame) -> DataFrame:
    """Pairs of products bought in one order: how many orders hold both, each, and the lift over chance.

    Of an order delivered several times, only the lines of the latest delivery count.
    """
    latest = lines.groupBy("order_id", "delivery_date").agg(F.collect_set("sku_id").alias("skus"))
    baskets = latest.groupBy("order_id").agg(F.max_by(F.array_sort("skus"), "delivery_date").alias("skus"))
    each = baskets.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    later = F.transform("skus", lambda a: F.transform(F.filter("skus", lambda b: b > a), lambda b: F.struct(a.alias("sku_a"), b.alias("sku_b"))))
    pairs = baskets.select(F.explode(F.flatten(later)).alias("p")).groupBy("p.sku_a", "p.sku_b").agg(F.count(F.lit(1)).alias("orders_together"))
    a = each.select(F.col("sku").alias("sku_a"), F.col("n").alias("orders_a"))
    b = each.select(F.col("sku").alias("sku_b"), F.col("n").alias("orders_b"))
    everything = baskets.agg(F.count(F.lit(1))).scalar()
    return pairs.join(a, "sku_a").join(b, "sku_b").select(
        "sku_a", "sku_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * everything / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )


def consolidate_customers(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """One customer for all ids that share mobiles, directly or through others, with the orders on those mobiles.

    ``accounts`` ties ``customer_id`` to ``mobile_number`` (null ties nothing).
    """
    ties = accounts.where("customer_id is not null").select(
        F.concat(F.lit("c"), "customer_id").alias("id"), F.concat(F.lit("m"), "mobile_number").alias("mobile")
    ).distinct()
    groups = connected_components(ties.select("id", "mobile"))
    nodes = ties.select(F.explode(F.array_compact(F.array("id", "mobile"))).alias("node")).distinct()
    placed = nodes.join(groups, "node", "left").select(
        F.coalesce("component", "node").alias("component"),
        F.when(F.col("node").startswith("c"), F.substring("node", 2, 1 << 30)).alias("customer_id"),
        F.when(F.col("node").startswith("m"), F.substring("node", 2, 1 << 30)).alias("mobile_number"),
    )
    spent = orders.groupBy("mobile_number").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("spent"))
    return (
        placed.join(spent, "mobile_number", "left").groupBy("component")
        .agg(
            F.array_sort(F.collect_set("customer_id")).alias("customer_ids"),
            F.array_sort(F.collect_set("mobile_number")).alias("mobile_numbers"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
            money_sum(F.coalesce(F.sum("spent"), F.lit(0))).alias("total_spent"),
        )
        .select(F.get("customer_ids", F.lit(0)).alias("customer_id"), "customer_ids", "mobile_numbers", "orders", "total_spent")
    )


def revenue_forecast(orders: DataFrame, customers: DataFrame, as_of, months: int = 3) -> DataFrame:
    """Revenue of each region for the coming months: its straight trend over whole months before ``as_of``.

    ``fit_r2`` tells how much of the past months' variation the line explains. No
    forecast is below zero, and a region with one month keeps that month's revenue.
    """
    start = F.trunc(F.lit(as_of).cast("timestamp_ntz").cast("date"), "month")
    month = F.trunc(F.col("order_date_time").cast("date"), "month")
    per_mobile = orders.where(month < start).groupBy("mobile_number", month.alias("month")).agg(F.sum("total_amount").alias("revenue"))
    history = per_mobile.join(customer_by_mobile(customers), "mobile_number").groupBy("region", "month").agg(
        F.sum("revenue").cast("double").alias("revenue")
    )
    x = F.months_between("month", start)
    lines = history.groupBy("region").agg(
        F.coalesce(F.regr_slope("revenue", x), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("revenue", x), F.avg("revenue")).alias("base"),
        F.regr_r2("revenue", x).alias("fit_r2"), F.count(F.lit(1)).alias("months_of_history"),
    )
    return lines.select("*", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead")).select(
        "region", F.date_format(F.add_months(start, F.col("ahead")), "yyyy-MM").alias("month"),
        F.greatest(F.lit(0.0), F.col("base") + F.col("slope") * F.col("ahead")).cast("decimal(28,2)").alias("revenue"),
        "fit_r2", "months_of_history",
    )
