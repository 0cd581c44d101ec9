"""Regional revenue KPIs.

Orders are rolled up per mobile first and only then joined to the customer
lookup (one row per mobile), so the join never carries order rows and a hot
mobile costs one row. Region results have at most a handful of rows, so
shares and ranks over them use windows without a partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiranalytics import config
from kiranalytics.functions import scalars as S
from kiranalytics.operators.common import (
    merged_moments,
    mobile_rollup,
    money_sum,
    std_or_zero,
    with_region,
)
from kiranalytics.operators.repeat import mobile_order_totals


def _share(c: str) -> F.Column:
    total = F.sum(F.col(c)).over(Window.partitionBy())
    return F.when(total > 0, F.lit(100.0) * F.col(c).cast("double") / total.cast("double")).otherwise(F.lit(0.0))


def regional_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer region ('Unknown' for unmatched mobiles): order statistics and shares."""
    per_mobile = with_region(mobile_rollup(orders), customers)
    r = per_mobile.groupBy("region").agg(
        *merged_moments(),
        F.min("min_amount").alias("min_order_value"),
        F.max("max_amount").alias("max_order_value"),
        F.count(F.lit(1)).alias("unique_customers"),
        F.sum("items").cast("bigint").alias("total_items_sold"),
    )
    base = r.select(
        "region",
        F.col("n").alias("total_orders"),
        money_sum("s1").alias("total_revenue"),
        (F.col("s1").cast("double") / F.col("n")).alias("avg_order_value"),
        std_or_zero().alias("revenue_std"),
        "min_order_value",
        "max_order_value",
        "unique_customers",
        "total_items_sold",
    )
    return base.select(
        "*",
        _share("total_revenue").alias("revenue_share_pct"),
        _share("total_orders").alias("order_share_pct"),
        _share("unique_customers").alias("customer_share_pct"),
        S.safe_ratio("total_revenue", "unique_customers").alias("revenue_per_customer"),
    )


TOP_REGION_METRICS = (
    ("revenue", "total_revenue", "revenue_share_pct"),
    ("orders", "total_orders", "order_share_pct"),
    ("customers", "unique_customers", "customer_share_pct"),
    ("avg_order_value", "avg_order_value", "total_orders"),
)


def top_regions(regional: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` regions per metric with a supporting figure; ties to higher revenue, then name."""
    parts = ", ".join(
        f"'{m}', cast({v} as double), cast({d} as double)" for m, v, d in TOP_REGION_METRICS
    )
    long = regional.select(
        "region",
        "total_revenue",
        F.expr(f"stack({len(TOP_REGION_METRICS)}, {parts}) as (metric, value, detail)"),
    )
    w = Window.partitionBy("metric").orderBy(F.desc("value"), F.desc("total_revenue"), F.asc("region"))
    return (
        long.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("metric", "rank", "region", "value", "detail")
    )


def revenue_gini(regional: DataFrame) -> DataFrame:
    """Gini coefficient of regional revenue (0 for one region or no revenue)."""
    x = F.col("total_revenue").cast("double")
    ranked = regional.select(x.alias("x"), F.row_number().over(Window.orderBy(x)).alias("i"))
    agg = ranked.agg(
        F.count(F.lit(1)).alias("regions"), F.sum(F.col("i") * F.col("x")).alias("ix"), F.sum("x").alias("sx")
    )
    n = F.col("regions").cast("double")
    gini = F.when(
        (F.col("regions") > 1) & (F.col("sx") > 0), 2 * F.col("ix") / (n * F.col("sx")) - (n + 1) / n
    ).otherwise(F.lit(0.0))
    return agg.select("regions", gini.alias("gini"))


def revenue_diversity(regional: DataFrame) -> DataFrame:
    """Normalized entropy of regional revenue shares; 1 means evenly spread."""
    total = F.sum(F.col("total_revenue").cast("double")).over(Window.partitionBy())
    shares = regional.select((F.col("total_revenue").cast("double") / total).alias("s"), total.alias("t"))
    agg = shares.agg(
        F.count(F.lit(1)).alias("regions"),
        F.sum(F.when(F.col("s") > 0, -F.col("s") * F.log(F.col("s")))).alias("h"),
        F.max("t").alias("t"),
    )
    d = F.when((F.col("regions") > 1) & (F.col("t") > 0), F.coalesce("h", F.lit(0.0)) / F.log(F.col("regions")))
    return agg.select("regions", d.otherwise(F.lit(0.0)).alias("diversity"))


def regional_spread(regional: DataFrame) -> DataFrame:
    """Top-to-bottom revenue ratio, per-region means, and extremes and spread of regional revenue."""
    rev = F.col("total_revenue")
    agg = regional.agg(
        F.count(F.lit(1)).alias("regions"),
        F.max(rev).alias("max_region_revenue"),
        F.min(rev).alias("min_region_revenue"),
        F.avg(rev.cast("double")).alias("avg_revenue_per_region"),
        F.avg("unique_customers").alias("avg_customers_per_region"),
        F.avg("total_orders").alias("avg_orders_per_region"),
        F.stddev_samp(rev.cast("double")).alias("region_revenue_std"),
    )
    return agg.filter(F.col("regions") > 0).select(
        F.when(F.col("min_region_revenue") > 0,
               F.col("max_region_revenue").cast("double") / F.col("min_region_revenue").cast("double"))
        .alias("revenue_gap_ratio"),
        "avg_revenue_per_region",
        "avg_customers_per_region",
        "avg_orders_per_region",
        money_sum("max_region_revenue").alias("max_region_revenue"),
        money_sum("min_region_revenue").alias("min_region_revenue"),
        "region_revenue_std",
    )


def region_peak_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per region, the month name with the most revenue pooled across years (ties alphabetical)."""
    m = orders.select("mobile_number", S.month_name("order_date_time").alias("month_name"), "total_amount")
    per = m.groupBy("mobile_number", "month_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s1")
    )
    by_region = with_region(per, customers).groupBy("region", "month_name").agg(
        F.sum("n").alias("orders"), F.sum("s1").alias("revenue")
    )
    w = Window.partitionBy("region").orderBy(F.desc("revenue"), F.asc("month_name"))
    return (
        by_region.withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") == 1)
        .select(
            "region",
            F.col("month_name").alias("peak_month"),
            money_sum("revenue").alias("peak_revenue"),
            F.col("orders").cast("bigint").alias("peak_orders"),
        )
    )


COMPARE_METRICS = (("revenue", "total_revenue"), ("orders", "total_orders"), ("customers", "unique_customers"))


def compare_regions(regional: DataFrame, region1: str = "North", region2: str = "South") -> DataFrame:
    """Side-by-side revenue, orders and customers of two regions; empty if either is absent."""
    parts = ", ".join(f"'{m}', cast({c} as double)" for m, c in COMPARE_METRICS)
    long = regional.filter(F.col("region").isin(region1, region2)).select(
        "region", F.expr(f"stack({len(COMPARE_METRICS)}, {parts}) as (metric, value)")
    )
    agg = long.groupBy("metric").agg(
        F.max(F.when(F.col("region") == region1, F.col("value"))).alias("value1"),
        F.max(F.when(F.col("region") == region2, F.col("value"))).alias("value2"),
    )
    diff = F.col("value1") - F.col("value2")
    return agg.filter(F.col("value1").isNotNull() & F.col("value2").isNotNull()).select(
        "metric",
        "value1",
        "value2",
        diff.alias("difference"),
        F.when((F.col("metric") == "revenue") & (F.col("value2") != 0), F.lit(100.0) * diff / F.col("value2"))
        .alias("difference_pct"),
    )


def regional_revenue_table(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join of customers and their orders; per region customers, orders, revenue, share."""
    return regional_revenue_of(mobile_order_totals(orders), customers)


def regional_revenue_of(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """:func:`regional_revenue_table` from the orders and spend per mobile."""
    joined = customers.select("customer_id", "mobile_number", "region").join(totals, "mobile_number", "inner")
    r = joined.groupBy("region").agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("order_count").cast("bigint").alias("order_count"),
        money_sum(F.sum("total_spent")).alias("total_revenue"),
    )
    return r.select(
        "region",
        "customer_count",
        "order_count",
        "total_revenue",
        (F.col("total_revenue").cast("double") / F.col("order_count")).alias("avg_order_value"),
        _share("total_revenue").alias("revenue_percentage"),
    )


def regional_summary_table(regional_table: DataFrame) -> DataFrame:
    """One row: region count, totals, mean revenue, and top and bottom region (ties by name)."""
    rev = F.col("total_revenue")
    agg = regional_table.agg(
        F.count(F.lit(1)).alias("total_regions"),
        money_sum(F.sum(rev)).alias("total_revenue"),
        F.sum("customer_count").cast("bigint").alias("total_customers"),
        F.sum("order_count").cast("bigint").alias("total_orders"),
        F.avg(rev.cast("double")).alias("avg_revenue_per_region"),
        F.min_by(F.struct("region", "total_revenue"), F.struct(-rev, F.col("region"))).alias("top"),
        F.min_by(F.struct("region", "total_revenue"), F.struct(rev, F.col("region"))).alias("bottom"),
    )
    return agg.filter(F.col("total_regions") > 0).select(
        "total_regions",
        "total_revenue",
        "total_customers",
        "total_orders",
        "avg_revenue_per_region",
        F.col("top.region").alias("top_region"),
        money_sum("top.total_revenue").alias("top_region_revenue"),
        F.col("bottom.region").alias("bottom_region"),
        money_sum("bottom.total_revenue").alias("bottom_region_revenue"),
    )



# The same results in DuckDB SQL (tables registered as views under their names), used by the tests.
REGIONAL_REVENUE_SQL = """
WITH cm AS (SELECT mobile_number, arg_min(region, customer_id) AS region FROM customer_master GROUP BY 1),
o AS (SELECT o.*, coalesce(cm.region, 'Unknown') AS region
      FROM order_history o LEFT JOIN cm USING (mobile_number)),
r AS (SELECT region, count(*) AS total_orders, sum(total_amount) AS total_revenue,
             avg(total_amount::DOUBLE) AS avg_order_value,
             CASE WHEN count(*) = 1 THEN 0 ELSE stddev_samp(total_amount::DOUBLE) END AS revenue_std,
             min(total_amount) AS min_order_value, max(total_amount) AS max_order_value,
             count(DISTINCT mobile_number) AS unique_customers, sum(sku_count) AS total_items_sold
      FROM o GROUP BY region)
SELECT *,
  CASE WHEN sum(total_revenue) OVER () > 0
       THEN 100.0 * total_revenue::DOUBLE / sum(total_revenue) OVER () ELSE 0 END AS revenue_share_pct,
  CASE WHEN sum(total_orders) OVER () > 0
       THEN 100.0 * total_orders / sum(total_orders) OVER () ELSE 0 END AS order_share_pct,
  CASE WHEN sum(unique_customers) OVER () > 0
       THEN 100.0 * unique_customers / sum(unique_customers) OVER () ELSE 0 END AS customer_share_pct,
  total_revenue::DOUBLE / unique_customers AS revenue_per_customer
FROM r
"""

REGION_PEAK_MONTH_SQL = """
WITH cm AS (SELECT mobile_number, arg_min(region, customer_id) AS region FROM customer_master GROUP BY 1),
g AS (SELECT coalesce(cm.region, 'Unknown') AS region, monthname(o.order_date_time) AS peak_month,
             sum(o.total_amount) AS peak_revenue, count(*) AS peak_orders
      FROM order_history o LEFT JOIN cm USING (mobile_number) GROUP BY 1, 2)
SELECT region, peak_month, peak_revenue, peak_orders FROM g
QUALIFY row_number() OVER (PARTITION BY region ORDER BY peak_revenue DESC, peak_month) = 1
"""

REGIONAL_REVENUE_TABLE_SQL = """
WITH r AS (SELECT c.region, count(DISTINCT c.customer_id) AS customer_count, count(*) AS order_count,
                  sum(o.total_amount) AS total_revenue, avg(o.total_amount::DOUBLE) AS avg_order_value
           FROM customer_master c JOIN order_history o ON c.mobile_number = o.mobile_number GROUP BY 1)
SELECT *, CASE WHEN sum(total_revenue) OVER () > 0
               THEN 100.0 * total_revenue::DOUBLE / sum(total_revenue) OVER () ELSE 0 END AS revenue_percentage
FROM r
"""

TOP_REGIONS_SQL = f"""
WITH r AS ({REGIONAL_REVENUE_SQL}),
l AS (SELECT region, total_revenue, 'revenue' AS metric, total_revenue::DOUBLE AS value, revenue_share_pct AS detail FROM r
      UNION ALL SELECT region, total_revenue, 'orders', total_orders::DOUBLE, order_share_pct FROM r
      UNION ALL SELECT region, total_revenue, 'customers', unique_customers::DOUBLE, customer_share_pct FROM r
      UNION ALL SELECT region, total_revenue, 'avg_order_value', avg_order_value, total_orders::DOUBLE FROM r)
SELECT metric, rank::INT AS rank, region, value, detail
FROM (SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value DESC, total_revenue DESC, region) AS rank FROM l)
WHERE rank <= 3
"""

REVENUE_GINI_SQL = f"""
WITH r AS ({REGIONAL_REVENUE_SQL}),
x AS (SELECT total_revenue::DOUBLE AS x, row_number() OVER (ORDER BY total_revenue) AS i FROM r)
SELECT count(*) AS regions,
       CASE WHEN count(*) > 1 AND sum(x) > 0 THEN 2 * sum(i * x) / (count(*) * sum(x)) - (count(*) + 1.0) / count(*)
            ELSE 0 END AS gini
FROM x
"""

REVENUE_DIVERSITY_SQL = f"""
WITH r AS ({REGIONAL_REVENUE_SQL}),
t AS (SELECT sum(total_revenue::DOUBLE) AS t, count(*) AS n FROM r)
SELECT any_value(n) AS regions,
       CASE WHEN any_value(n) > 1 AND any_value(t) > 0
            THEN -sum(CASE WHEN s > 0 THEN s * ln(s) END) / ln(any_value(n)) ELSE 0 END AS diversity
FROM (SELECT total_revenue::DOUBLE / t AS s, t, n FROM r, t)
"""

REGIONAL_SPREAD_SQL = f"""
WITH r AS ({REGIONAL_REVENUE_SQL})
SELECT CASE WHEN min(total_revenue) > 0 THEN max(total_revenue)::DOUBLE / min(total_revenue)::DOUBLE END
         AS revenue_gap_ratio,
       avg(total_revenue::DOUBLE) AS avg_revenue_per_region, avg(unique_customers) AS avg_customers_per_region,
       avg(total_orders) AS avg_orders_per_region, max(total_revenue) AS max_region_revenue,
       min(total_revenue) AS min_region_revenue, stddev_samp(total_revenue::DOUBLE) AS region_revenue_std
FROM r HAVING count(*) > 0
"""

COMPARE_REGIONS_SQL = f"""
WITH r AS ({REGIONAL_REVENUE_SQL}),
a AS (SELECT * FROM r WHERE region = 'North'), b AS (SELECT * FROM r WHERE region = 'South')
SELECT 'revenue' AS metric, a.total_revenue::DOUBLE AS value1, b.total_revenue::DOUBLE AS value2,
       a.total_revenue::DOUBLE - b.total_revenue::DOUBLE AS difference,
       CASE WHEN b.total_revenue <> 0
            THEN 100.0 * (a.total_revenue::DOUBLE - b.total_revenue::DOUBLE) / b.total_revenue::DOUBLE END
         AS difference_pct
FROM a, b
UNION ALL SELECT 'orders', a.total_orders::DOUBLE, b.total_orders::DOUBLE,
                 a.total_orders::DOUBLE - b.total_orders::DOUBLE, NULL FROM a, b
UNION ALL SELECT 'customers', a.unique_customers::DOUBLE, b.unique_customers::DOUBLE,
                 a.unique_customers::DOUBLE - b.unique_customers::DOUBLE, NULL FROM a, b
"""

REGIONAL_SUMMARY_TABLE_SQL = f"""
WITH r AS ({REGIONAL_REVENUE_TABLE_SQL})
SELECT count(*) AS total_regions, sum(total_revenue) AS total_revenue, sum(customer_count) AS total_customers,
       sum(order_count) AS total_orders, avg(total_revenue::DOUBLE) AS avg_revenue_per_region,
       arg_min(region, (-total_revenue, region)) AS top_region, max(total_revenue) AS top_region_revenue,
       arg_min(region, (total_revenue, region)) AS bottom_region, min(total_revenue) AS bottom_region_revenue
FROM r HAVING count(*) > 0
"""
