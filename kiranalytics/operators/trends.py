"""Time trends: monthly and quarterly order statistics and growth.

Orders are first rolled up per (period, mobile) with mergeable moments, so the
distinct-customer count and the amount spread need no single-task distinct
buffer, and the one hot mobile is pre-aggregated map-side. Growth compares a
month with the nearest earlier month present. Windows without a partition run
only over the month rows, which number a few per year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiranalytics.functions import scalars as S
from kiranalytics.operators.common import merged_moments, moments, money_sum, month_sums, std_or_zero


def _period_rollup(orders: DataFrame, *keys) -> DataFrame:
    """Per period keys: rows, revenue sum, sum of squares and distinct mobiles."""
    per_mobile = orders.groupBy(*keys, "mobile_number").agg(*moments())
    return per_mobile.groupBy(*keys).agg(*merged_moments(), F.count(F.lit(1)).alias("customers"))


def monthly_trends(orders: DataFrame) -> DataFrame:
    """Per month with orders: counts, revenue, mean and spread, customers and growth."""
    months = orders.select(
        S.month_period("order_date_time").alias("period"),
        F.year("order_date_time").alias("year"),
        F.month("order_date_time").alias("month"),
        "mobile_number",
        "total_amount",
    )
    r = _period_rollup(months, "period", "year", "month")
    w = Window.orderBy("period")
    prev_rev = F.lag("total_revenue").over(w)
    prev_ord = F.lag("total_orders").over(w)
    base = r.select(
        "period",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("n").alias("total_orders"),
        money_sum("s1").alias("total_revenue"),
        (F.col("s1").cast("double") / F.col("n")).alias("avg_order_value"),
        std_or_zero().alias("revenue_std"),
        F.col("customers").alias("unique_customers"),
    )
    return base.select(
        "*",
        F.when(prev_rev.isNull(), F.lit(0.0)).otherwise(S.pct_change("total_revenue", prev_rev)).alias(
            "revenue_growth_pct"
        ),
        F.when(prev_ord.isNull(), F.lit(0.0)).otherwise(S.pct_change("total_orders", prev_ord)).alias(
            "order_growth_pct"
        ),
    )


def trend_summary(monthly: DataFrame) -> DataFrame:
    """One row over the monthly rows: totals, means, and peak and low months (ties to the earliest)."""

    def pick(metric, highest):
        order_key = F.struct((-F.col(metric)) if highest else F.col(metric), F.col("period"))
        return F.min_by(F.struct("period", "total_revenue", "total_orders"), order_key)

    agg = monthly.agg(
        F.count(F.lit(1)).alias("total_months"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        money_sum(F.sum("total_revenue")).alias("total_revenue"),
        F.avg("total_orders").alias("avg_monthly_orders"),
        F.avg(F.col("total_revenue").cast("double")).alias("avg_monthly_revenue"),
        pick("total_revenue", True).alias("pr"),
        pick("total_revenue", False).alias("lr"),
        pick("total_orders", True).alias("po"),
        pick("total_orders", False).alias("lo"),
    )
    return agg.filter(F.col("total_months") > 0).select(
        "total_months",
        "total_orders",
        "total_revenue",
        "avg_monthly_orders",
        "avg_monthly_revenue",
        F.col("pr.period").alias("peak_revenue_period"),
        money_sum("pr.total_revenue").alias("peak_revenue"),
        F.col("pr.total_orders").alias("peak_revenue_orders"),
        F.col("lr.period").alias("low_revenue_period"),
        money_sum("lr.total_revenue").alias("low_revenue"),
        F.col("lr.total_orders").alias("low_revenue_orders"),
        F.col("po.period").alias("peak_orders_period"),
        F.col("po.total_orders").alias("peak_orders"),
        money_sum("po.total_revenue").alias("peak_orders_revenue"),
        F.col("lo.period").alias("low_orders_period"),
        F.col("lo.total_orders").alias("low_orders"),
        money_sum("lo.total_revenue").alias("low_orders_revenue"),
    )


def growth_metrics(monthly: DataFrame) -> DataFrame:
    """Per metric (revenue, orders): mean and spread of growth after month one, overall growth, trend."""
    first_period = F.min("period").over(Window.partitionBy())
    rows = monthly.select(
        "period",
        (F.col("period") != first_period).alias("later"),
        F.expr(
            "stack(2, 'revenue', revenue_growth_pct, cast(total_revenue as double), "
            "'orders', order_growth_pct, cast(total_orders as double)) as (metric, growth, value)"
        ),
    )
    g = F.when(F.col("later"), F.col("growth"))
    agg = rows.groupBy("metric").agg(
        F.avg(g).alias("avg_growth_pct"),
        F.stddev_samp(g).alias("std"),
        F.min_by("value", "period").alias("first"),
        F.max_by("value", "period").alias("last"),
        F.min("period").alias("start_period"),
        F.max("period").alias("end_period"),
        F.count(F.lit(1)).alias("months"),
    )
    trend = (
        F.when(F.col("avg_growth_pct") > 0, "increasing")
        .when(F.col("avg_growth_pct") < 0, "decreasing")
        .otherwise("stable")
    )
    return agg.filter(F.col("months") >= 2).select(
        "metric",
        "avg_growth_pct",
        F.coalesce("std", F.lit(0.0)).alias("growth_volatility"),
        F.when(F.col("first") > 0, F.lit(100.0) * (F.col("last") / F.col("first") - 1))
        .otherwise(F.lit(0.0))
        .alias("overall_growth_pct"),
        trend.alias("trend"),
        "start_period",
        "end_period",
        "months",
    )


def quarterly_trends(orders: DataFrame) -> DataFrame:
    """Per quarter ('2025Q3') with orders: count, revenue, mean order and distinct customers."""
    q = orders.select(
        F.concat(F.year("order_date_time").cast("string"), F.lit("Q"), F.quarter("order_date_time").cast("string"))
        .alias("quarter"),
        "mobile_number",
        "total_amount",
    )
    r = _period_rollup(q, "quarter")
    return r.select(
        "quarter",
        F.col("n").alias("total_orders"),
        money_sum("s1").alias("total_revenue"),
        (F.col("s1").cast("double") / F.col("n")).alias("avg_order_value"),
        F.col("customers").alias("unique_customers"),
    )


def monthly_trends_table(orders: DataFrame) -> DataFrame:
    """Per (year, month): 'July 2025' label, orders, revenue, customers and average order."""
    return monthly_trends_of(month_sums(orders))


def monthly_trends_of(sums: DataFrame) -> DataFrame:
    """:func:`monthly_trends_table` from the orders and spend per month and mobile."""
    months = sums.groupBy("year", "month").agg(
        F.sum("order_count").cast("bigint").alias("order_count"),
        money_sum(F.sum("total_spent")).alias("total_revenue"),
        F.count(F.lit(1)).alias("unique_customers"),
    )
    return months.select(
        "year",
        "month",
        F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM yyyy").alias("month_name"),
        "order_count",
        "total_revenue",
        "unique_customers",
        (F.col("total_revenue").cast("double") / F.col("order_count")).alias("avg_order_value"),
    )


def latest_month_growth(monthly_table: DataFrame) -> DataFrame:
    """One row: totals and means over months, and the last month's growth over the one before."""
    w = Window.orderBy("year", "month")
    rows = monthly_table.select(
        "year",
        "month",
        "order_count",
        "total_revenue",
        F.lag("order_count").over(w).alias("prev_orders"),
        F.lag("total_revenue").over(w).alias("prev_revenue"),
    )
    key = F.struct("year", "month")
    agg = rows.agg(
        F.count(F.lit(1)).alias("total_months"),
        F.sum("order_count").cast("bigint").alias("total_orders"),
        money_sum(F.sum("total_revenue")).alias("total_revenue"),
        F.avg("order_count").alias("avg_monthly_orders"),
        F.avg(F.col("total_revenue").cast("double")).alias("avg_monthly_revenue"),
        F.max_by(F.struct("year", "month", "order_count", "total_revenue", "prev_orders", "prev_revenue"), key)
        .alias("last"),
    )

    def growth(cur, prev):
        return F.when(F.col("total_months") < 2, F.lit(0.0)).otherwise(F.bround(S.pct_change(cur, prev), 2))

    return agg.filter(F.col("total_months") > 0).select(
        "total_months",
        "total_orders",
        "total_revenue",
        "avg_monthly_orders",
        "avg_monthly_revenue",
        F.format_string("%04d-%02d", "last.year", "last.month").alias("latest_period"),
        growth(F.col("last.order_count"), F.col("last.prev_orders")).alias("latest_order_growth"),
        growth(F.col("last.total_revenue"), F.col("last.prev_revenue")).alias("latest_revenue_growth"),
    )


# The same results in DuckDB SQL (tables registered as views under their names), used by the tests.
MONTHLY_TRENDS_SQL = """
WITH m AS (
  SELECT strftime(order_date_time, '%Y-%m') AS period, year(order_date_time)::INT AS year,
         month(order_date_time)::INT AS month, count(*) AS total_orders, sum(total_amount) AS total_revenue,
         avg(total_amount::DOUBLE) AS avg_order_value,
         CASE WHEN count(*) = 1 THEN 0 ELSE stddev_samp(total_amount::DOUBLE) END AS revenue_std,
         count(DISTINCT mobile_number) AS unique_customers
  FROM order_history GROUP BY 1, 2, 3)
SELECT *,
  CASE WHEN lag(total_revenue) OVER w IS NULL THEN 0
       WHEN lag(total_revenue) OVER w = 0 THEN NULL
       ELSE 100.0 * (total_revenue::DOUBLE / lag(total_revenue) OVER w - 1) END AS revenue_growth_pct,
  CASE WHEN lag(total_orders) OVER w IS NULL THEN 0
       WHEN lag(total_orders) OVER w = 0 THEN NULL
       ELSE 100.0 * (total_orders::DOUBLE / lag(total_orders) OVER w - 1) END AS order_growth_pct
FROM m WINDOW w AS (ORDER BY period)
"""

QUARTERLY_TRENDS_SQL = """
SELECT year(order_date_time)::VARCHAR || 'Q' || quarter(order_date_time)::VARCHAR AS quarter,
       count(*) AS total_orders, sum(total_amount) AS total_revenue,
       avg(total_amount::DOUBLE) AS avg_order_value, count(DISTINCT mobile_number) AS unique_customers
FROM order_history GROUP BY 1
"""

MONTHLY_TRENDS_TABLE_SQL = """
SELECT year(order_date_time)::INT AS year, month(order_date_time)::INT AS month,
       monthname(min(order_date_time)) || ' ' || year(min(order_date_time))::VARCHAR AS month_name,
       count(*) AS order_count, sum(total_amount) AS total_revenue,
       count(DISTINCT mobile_number) AS unique_customers, avg(total_amount::DOUBLE) AS avg_order_value
FROM order_history GROUP BY 1, 2
"""


def sku_category_revenue(orders: DataFrame) -> DataFrame:
    """Per SKU category (null for SKUs outside the four categories) and month: orders, items,
    revenue and distinct customers.

    Distinct customers are counted through a (category, month, mobile) rollup,
    so the busiest mobile is pre-aggregated map-side like every other key.
    """
    o = orders.select(
        S.sku_category("sku_id").alias("sku_category"),
        S.month_period("order_date_time").alias("period"),
        "mobile_number",
        "sku_count",
        "total_amount",
    )
    per_mobile = o.groupBy("sku_category", "period", "mobile_number").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sku_count").alias("items"), F.sum("total_amount").alias("s1")
    )
    r = per_mobile.groupBy("sku_category", "period").agg(
        F.sum("n").alias("n"), F.sum("items").alias("items"), F.sum("s1").alias("s1"),
        F.count(F.lit(1)).alias("customers"),
    )
    return r.select(
        "sku_category",
        "period",
        F.col("n").cast("bigint").alias("total_orders"),
        F.col("items").cast("bigint").alias("total_items"),
        money_sum("s1").alias("total_revenue"),
        F.col("customers").alias("unique_customers"),
    )


SKU_CATEGORY_REVENUE_SQL = """
SELECT CASE WHEN sku_id LIKE 'SKU-1%' THEN 'Electronics' WHEN sku_id LIKE 'SKU-2%' THEN 'Clothing'
            WHEN sku_id LIKE 'SKU-3%' THEN 'Books' WHEN sku_id LIKE 'SKU-4%' THEN 'Home' END AS sku_category,
       strftime(order_date_time, '%Y-%m') AS period, count(*) AS total_orders, sum(sku_count) AS total_items,
       sum(total_amount) AS total_revenue, count(DISTINCT mobile_number) AS unique_customers
FROM order_history GROUP BY 1, 2
"""

TREND_SUMMARY_SQL = f"""
WITH m AS ({MONTHLY_TRENDS_SQL})
SELECT count(*) AS total_months, sum(total_orders) AS total_orders, sum(total_revenue) AS total_revenue,
       avg(total_orders) AS avg_monthly_orders, avg(total_revenue::DOUBLE) AS avg_monthly_revenue,
       arg_min(period, (-total_revenue, period)) AS peak_revenue_period, max(total_revenue) AS peak_revenue,
       arg_min(total_orders, (-total_revenue, period)) AS peak_revenue_orders,
       arg_min(period, (total_revenue, period)) AS low_revenue_period, min(total_revenue) AS low_revenue,
       arg_min(total_orders, (total_revenue, period)) AS low_revenue_orders,
       arg_min(period, (-total_orders, period)) AS peak_orders_period, max(total_orders) AS peak_orders,
       arg_min(total_revenue, (-total_orders, period)) AS peak_orders_revenue,
       arg_min(period, (total_orders, period)) AS low_orders_period, min(total_orders) AS low_orders,
       arg_min(total_revenue, (total_orders, period)) AS low_orders_revenue
FROM m HAVING count(*) > 0
"""

LATEST_MONTH_GROWTH_SQL = f"""
WITH m AS ({MONTHLY_TRENDS_TABLE_SQL}),
o AS (SELECT *, lag(order_count) OVER w AS po, lag(total_revenue) OVER w AS pr,
             row_number() OVER (ORDER BY year DESC, month DESC) AS rn
      FROM m WINDOW w AS (ORDER BY year, month))
SELECT count(*) AS total_months, sum(order_count) AS total_orders, sum(total_revenue) AS total_revenue,
       avg(order_count) AS avg_monthly_orders, avg(total_revenue::DOUBLE) AS avg_monthly_revenue,
       max(CASE WHEN rn = 1 THEN printf('%04d-%02d', year, month) END) AS latest_period,
       CASE WHEN count(*) < 2 THEN 0 ELSE max(CASE WHEN rn = 1 AND po <> 0
            THEN round_even(100.0 * (order_count::DOUBLE / po - 1), 2) END) END AS latest_order_growth,
       CASE WHEN count(*) < 2 THEN 0 ELSE max(CASE WHEN rn = 1 AND pr <> 0
            THEN round_even(100.0 * (total_revenue::DOUBLE / pr::DOUBLE - 1), 2) END) END AS latest_revenue_growth
FROM o HAVING count(*) > 0
"""

GROWTH_METRICS_SQL = f"""
WITH m AS ({MONTHLY_TRENDS_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY period) AS rn FROM m),
l AS (SELECT period, rn, 'revenue' AS metric, revenue_growth_pct AS g, total_revenue::DOUBLE AS v FROM r
      UNION ALL SELECT period, rn, 'orders', order_growth_pct, total_orders::DOUBLE FROM r)
SELECT metric, avg(g) FILTER (WHERE rn > 1) AS avg_growth_pct,
       coalesce(stddev_samp(g) FILTER (WHERE rn > 1), 0) AS growth_volatility,
       CASE WHEN arg_min(v, period) > 0 THEN 100.0 * (arg_max(v, period) / arg_min(v, period) - 1) ELSE 0 END
         AS overall_growth_pct,
       CASE WHEN avg(g) FILTER (WHERE rn > 1) > 0 THEN 'increasing'
            WHEN avg(g) FILTER (WHERE rn > 1) < 0 THEN 'decreasing' ELSE 'stable' END AS trend,
       min(period) AS start_period, max(period) AS end_period, count(*) AS months
FROM l GROUP BY metric HAVING count(*) >= 2
"""
