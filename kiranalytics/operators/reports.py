"""Report datasets: the tables behind the repeat-customer chart and the summary dashboard.

Drawing is left to whatever tool reads these tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiranalytics import config
from kiranalytics.operators.common import one_row
from kiranalytics.operators.regions import REGIONAL_REVENUE_SQL
from kiranalytics.operators.repeat import REPEAT_CUSTOMERS_SQL, REPEAT_SUMMARY_SQL
from kiranalytics.operators.trends import MONTHLY_TRENDS_SQL
from kiranalytics.operators.value import TOP_CUSTOMERS_SQL


def order_count_histogram(repeat: DataFrame) -> DataFrame:
    """Equal-width histogram of repeat customers' order counts, empty bins included.

    bins = max(3, distinct counts) over [min, max] (+-0.5 when constant); the
    last bin is closed. Bin bounds come from one global aggregate; the bins
    themselves are generated from it, so nothing is collected.
    """
    v = F.col("order_count").cast("double")
    stats = repeat.agg(
        F.struct(
            F.min(v).alias("lo"),
            F.max(v).alias("hi"),
            F.greatest(F.lit(3), F.count_distinct("order_count")).alias("bins"),
            F.count(F.lit(1)).alias("n"),
        )
    ).scalar()
    same = stats.getField("lo") == stats.getField("hi")
    lo = F.when(same, stats.getField("lo") - 0.5).otherwise(stats.getField("lo"))
    hi = F.when(same, stats.getField("hi") + 0.5).otherwise(stats.getField("hi"))
    bins = stats.getField("bins")
    width = (hi - lo) / bins
    idx = F.least(F.floor((v - lo) * bins / (hi - lo)) + 1, bins).cast("int")
    counts = repeat.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("customers"))
    spark = repeat.sparkSession
    all_bins = one_row(spark, stats.alias("s")).filter(F.col("s.n") > 0).select(
        F.explode(F.sequence(F.lit(1), bins)).alias("bin")
    )
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("bin") == bins, hi).otherwise(lo + F.col("bin") * width).alias("upper"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
    )


def top_repeat_spenders(repeat: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` repeat customers with the highest spend (ties to the lower mobile), ranked."""
    order = [F.desc("total_spent"), F.asc("mobile_number")]
    top = repeat.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "mobile_number",
        "customer_name",
        "region",
        "order_count",
        "total_spent",
    )


def spend_trendline(repeat: DataFrame) -> DataFrame:
    """Least-squares line of total spend on order count; null with under two distinct counts."""
    x = F.col("order_count").cast("double")
    y = F.col("total_spent").cast("double")
    agg = repeat.agg(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.count(F.lit(1)).alias("points"),
        F.min(x).alias("lo"),
        F.max(x).alias("hi"),
    )
    ok = F.col("hi") > F.col("lo")
    return agg.select(
        F.when(ok, F.col("slope")).alias("slope"), F.when(ok, F.col("intercept")).alias("intercept"), "points"
    )


def cohort_region_mix(repeat: DataFrame, top: DataFrame) -> DataFrame:
    """Region counts and shares of two cohorts: repeat customers and the 30-day top ten."""
    unknown = F.lit(config.UNKNOWN)
    rows = repeat.select(F.lit("repeat").alias("cohort"), F.coalesce("region", unknown).alias("region")).unionByName(
        top.select(F.lit("top10").alias("cohort"), F.coalesce("region", unknown).alias("region"))
    )
    counts = rows.groupBy("cohort", "region").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy("cohort"))
    return counts.select("cohort", "region", "customers", (F.lit(100.0) * F.col("customers") / total).alias("share_pct"))


def dashboard_metrics(summary: DataFrame, regional: DataFrame, monthly: DataFrame) -> DataFrame:
    """One row of headline figures for the summary dashboard."""
    spark = summary.sparkSession
    s = summary.select(F.struct("total_repeat_customers", "repeat_customer_revenue")).scalar()
    rev = F.col("total_revenue")
    r = regional.agg(
        F.struct(
            F.count(F.lit(1)).alias("regions"),
            F.min_by(F.struct("region", "total_revenue"), F.struct(-rev, F.col("region"))).alias("top"),
        )
    ).scalar()
    months = monthly.select(F.count(F.lit(1))).scalar()
    return one_row(
        spark,
        s.getField("total_repeat_customers").alias("repeat_customers"),
        s.getField("repeat_customer_revenue").alias("repeat_revenue"),
        r.getField("regions").alias("regions"),
        r.getField("top").getField("region").alias("top_region"),
        r.getField("top").getField("total_revenue").alias("top_region_revenue"),
        months.alias("months"),
    )


def executive_summary(customers: DataFrame, orders: DataFrame, summary: DataFrame, monthly: DataFrame,
                      growth: DataFrame, regional: DataFrame, segments: DataFrame,
                      thresholds: DataFrame) -> DataFrame:
    """One row: volumes, repeat count and rate, months and trend, regions and top region, VIP count and bar."""
    spark = customers.sparkSession
    o = orders.agg(F.struct(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s"))).scalar()
    s = summary.select(F.struct("total_repeat_customers", "repeat_customer_rate")).scalar()
    rev = F.col("total_revenue")
    r = regional.agg(
        F.struct(
            F.count(F.lit(1)).alias("regions"),
            F.min_by(F.col("region"), F.struct(-rev, F.col("region"))).alias("top"),
        )
    ).scalar()
    return one_row(
        spark,
        customers.select(F.count(F.lit(1))).scalar().alias("total_customers"),
        o.getField("n").alias("total_orders"),
        F.coalesce(o.getField("s"), F.lit(0)).cast("decimal(28,2)").alias("total_revenue"),
        s.getField("total_repeat_customers").alias("repeat_customers"),
        s.getField("repeat_customer_rate").alias("repeat_rate"),
        monthly.select(F.count(F.lit(1))).scalar().alias("months"),
        growth.select(F.max(F.when(F.col("metric") == "revenue", F.col("trend")))).scalar().alias("revenue_trend"),
        r.getField("regions").alias("regions"),
        r.getField("top").alias("top_region"),
        segments.select(F.count_if(F.col("segment") == "VIP")).scalar().alias("vip_customers"),
        thresholds.select(F.first("p80")).scalar().alias("vip_threshold"),
    )


# The same results in DuckDB SQL (tables registered as views under their names), used by the tests.
TOP_REPEAT_SPENDERS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_spent DESC, mobile_number)::INT AS rank, mobile_number, customer_name,
       region, order_count, total_spent
FROM ({REPEAT_CUSTOMERS_SQL}) QUALIFY rank <= 10
"""

SPEND_TRENDLINE_SQL = f"""
SELECT CASE WHEN max(order_count) > min(order_count)
            THEN regr_slope(total_spent::DOUBLE, order_count::DOUBLE) END AS slope,
       CASE WHEN max(order_count) > min(order_count)
            THEN regr_intercept(total_spent::DOUBLE, order_count::DOUBLE) END AS intercept,
       count(*) AS points
FROM ({REPEAT_CUSTOMERS_SQL})
"""

COHORT_REGION_MIX_SQL = f"""
WITH rep AS ({REPEAT_CUSTOMERS_SQL}), top AS ({TOP_CUSTOMERS_SQL}),
c AS (SELECT 'repeat' AS cohort, coalesce(region, 'Unknown') AS region FROM rep
      UNION ALL SELECT 'top10', coalesce(region, 'Unknown') FROM top)
SELECT cohort, region, count(*) AS customers,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS share_pct
FROM c GROUP BY cohort, region
"""

DASHBOARD_METRICS_SQL = f"""
WITH rs AS ({REPEAT_SUMMARY_SQL}), r AS ({REGIONAL_REVENUE_SQL}), m AS ({MONTHLY_TRENDS_SQL})
SELECT (SELECT total_repeat_customers FROM rs) AS repeat_customers,
       (SELECT repeat_customer_revenue FROM rs) AS repeat_revenue,
       (SELECT count(*) FROM r) AS regions,
       (SELECT arg_min(region, (-total_revenue, region)) FROM r) AS top_region,
       (SELECT max(total_revenue) FROM r) AS top_region_revenue,
       (SELECT count(*) FROM m) AS months
"""

ORDER_COUNT_HISTOGRAM_SQL = f"""
WITH rep AS ({REPEAT_CUSTOMERS_SQL}),
st AS (SELECT min(order_count)::DOUBLE AS lo0, max(order_count)::DOUBLE AS hi0,
              greatest(3, count(DISTINCT order_count)) AS bins, count(*) AS n FROM rep),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi, bins FROM st WHERE n > 0),
all_bins AS (SELECT unnest(range(1, bins + 1)) AS bin, lo, hi, bins FROM b),
counts AS (SELECT least(floor((order_count - lo) / ((hi - lo) / bins)) + 1, bins)::BIGINT AS bin, count(*) AS c
           FROM rep, b GROUP BY 1)
SELECT all_bins.bin::INT AS bin, lo + (all_bins.bin - 1) * ((hi - lo) / bins) AS lower,
       CASE WHEN all_bins.bin = bins THEN hi ELSE lo + all_bins.bin * ((hi - lo) / bins) END AS upper,
       coalesce(c, 0) AS customers
FROM all_bins LEFT JOIN counts ON all_bins.bin = counts.bin
"""
