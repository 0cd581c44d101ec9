"""Data quality, profiling and summary results.

Each result is one or a few rows built from global aggregates (partial
aggregation on every task, a tiny final merge). Small one-row pieces are
combined with scalar subqueries rather than joins. Exact medians use the
bracketed method of :mod:`kiranalytics.operators.quantiles`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiranalytics import config
from kiranalytics.functions import scalars as S
from kiranalytics.operators.common import money_sum, one_row, with_region
from kiranalytics.operators.quantiles import linear_percentiles
from kiranalytics.operators.validate import passing


def _count_map(df: DataFrame, key: str) -> F.Column:
    """``map<key, count>`` of a low-cardinality column, as a scalar subquery."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col(key).isNotNull())
    return counts.agg(
        F.coalesce(
            F.map_from_entries(F.sort_array(F.collect_list(F.struct(F.col(key), F.col("n"))))),
            F.create_map().cast("map<string,bigint>"),
        )
    ).scalar()


def customer_profile(validated_customers: DataFrame) -> DataFrame:
    """One-row profile of the cleaned customer feed (input: validated records with ``errors``)."""
    clean = passing(validated_customers)
    errors = validated_customers.select(F.sum(F.size("errors"))).scalar()
    mlen = F.length("mobile_number")
    agg = clean.agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count_distinct("customer_id").alias("ids"),
        F.count_distinct("mobile_number").alias("mobiles"),
        F.min(mlen).alias("min_mobile_length"),
        F.max(mlen).alias("max_mobile_length"),
        F.avg(mlen).alias("avg_mobile_length"),
    )
    return agg.select(
        "valid_rows",
        F.coalesce(errors, F.lit(0)).cast("bigint").alias("error_count"),
        _count_map(clean, "region").alias("region_counts"),
        (F.col("valid_rows") - F.col("ids")).alias("duplicate_ids"),
        (F.col("valid_rows") - F.col("mobiles")).alias("duplicate_mobiles"),
        F.col("min_mobile_length").cast("int").alias("min_mobile_length"),
        F.col("max_mobile_length").cast("int").alias("max_mobile_length"),
        "avg_mobile_length",
    )


def order_profile(validated_orders: DataFrame) -> DataFrame:
    """One-row profile of the cleaned order feed (input: validated records with ``errors``)."""
    clean = passing(validated_orders)
    errors = validated_orders.select(F.sum(F.size("errors"))).scalar()
    a = F.col("total_amount")
    q = F.col("sku_count")
    agg = clean.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("order_date_time").alias("first_order"),
        F.max("order_date_time").alias("last_order"),
        F.min(a).alias("amount_min"),
        F.max(a).alias("amount_max"),
        F.avg(a.cast("double")).alias("amount_mean"),
        money_sum(F.sum(a)).alias("amount_sum"),
        F.min(q).alias("items_min"),
        F.max(q).alias("items_max"),
        F.avg(q).alias("items_mean"),
        F.sum(q).cast("bigint").alias("items_sum"),
        F.count_distinct("sku_id").alias("distinct_skus"),
        F.count_distinct("mobile_number").alias("distinct_customers"),
        F.count_distinct("order_id").alias("distinct_orders"),
    )
    return agg.select(
        "total_rows",
        F.coalesce(errors, F.lit(0)).cast("bigint").alias("error_count"),
        "first_order",
        "last_order",
        S.elapsed_days("last_order", "first_order").alias("span_days"),
        "amount_min",
        "amount_max",
        "amount_mean",
        "amount_sum",
        "items_min",
        "items_max",
        "items_mean",
        "items_sum",
        "distinct_skus",
        "distinct_customers",
        S.safe_ratio("total_rows", "distinct_customers").alias("orders_per_customer"),
        (F.col("total_rows") - F.col("distinct_orders")).alias("duplicate_order_ids"),
    )


def consistency_issues(orphans: DataFrame, integrity: DataFrame, duplicates: DataFrame) -> DataFrame:
    """The five customer/order consistency checks with counts and pass flags, plus 'all'."""
    spark = orphans.sparkSession
    checks = [
        ("orphan_order_mobiles", orphans.select(F.count(F.lit(1))).scalar()),
        ("customers_without_orders", integrity.select(F.first("customers_without_orders")).scalar()),
    ] + [
        (f"duplicate_{name}", duplicates.select(F.count_if(F.col("check_name") == key)).scalar())
        for name, key in (("customer_ids", "customer_id"), ("customer_mobiles", "mobile_number"),
                          ("order_ids", "order_id"))
    ]
    rows = one_row(spark, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for n, c in checks])
    names = [n for n, _ in checks]
    stacked = rows.select(
        F.expr(f"stack({len(names)}, " + ", ".join(f"'{n}', `{n}`" for n in names) + ") as (check_name, issue_count)")
    ).unionByName(
        rows.select(F.lit("all").alias("check_name"), sum((F.col(n) for n in names), F.lit(0)).alias("issue_count"))
    )
    return stacked.select("check_name", "issue_count", (F.col("issue_count") == 0).alias("passed"))


def processing_summary(customer_prof: DataFrame, order_prof: DataFrame, issues: DataFrame,
                       clean_orders: DataFrame) -> DataFrame:
    """One row summarizing the cleaned feeds: both profiles, the checks and customer coverage.

    Coverage is 100 x distinct order mobiles / valid customer rows; it counts
    orphan mobiles too and so may exceed 100.
    """
    spark = customer_prof.sparkSession
    cp = customer_prof.select(F.struct("*")).scalar()
    op = order_prof.select(F.struct("*")).scalar()
    total_issues = issues.select(F.max(F.when(F.col("check_name") == "all", F.col("issue_count")))).scalar()
    mobiles = clean_orders.select(F.count_distinct("mobile_number")).scalar()
    valid = cp.getField("valid_rows")
    return one_row(
        spark,
        valid.alias("customer_rows"),
        cp.getField("error_count").alias("customer_errors"),
        cp.getField("duplicate_ids").alias("duplicate_customer_ids"),
        cp.getField("duplicate_mobiles").alias("duplicate_customer_mobiles"),
        cp.getField("region_counts").alias("customers_per_region"),
        op.getField("total_rows").alias("order_rows"),
        op.getField("error_count").alias("order_errors"),
        op.getField("first_order").alias("first_order"),
        op.getField("last_order").alias("last_order"),
        op.getField("span_days").alias("span_days"),
        op.getField("amount_sum").alias("total_revenue"),
        op.getField("items_sum").alias("total_items"),
        op.getField("distinct_skus").alias("distinct_skus"),
        op.getField("distinct_customers").alias("ordering_mobiles"),
        op.getField("duplicate_order_ids").alias("duplicate_order_ids"),
        total_issues.alias("consistency_issues"),
        (total_issues == 0).alias("consistent"),
        F.when(valid > 0, F.lit(100.0) * mobiles / valid).otherwise(F.lit(0.0)).alias("customer_coverage_pct"),
    )


def quality_report(clean_customers: DataFrame, clean_orders: DataFrame, integrity: DataFrame) -> DataFrame:
    """One-row quality report over the cleaned feeds, with an exact amount median."""
    spark = clean_customers.sparkSession
    name = F.col("customer_name")
    region = F.col("region")
    cust = clean_customers.agg(
        F.struct(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("mobile_number").alias("mobiles"),
            F.count_if(name.isNull() | (name == "")).alias("missing_names"),
            F.count_if(region.isNull() | (region == "")).alias("missing_regions"),
            F.count_distinct(region).alias("regions"),
        )
    ).scalar()
    a = F.col("total_amount")
    orders = clean_orders.agg(
        F.struct(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("order_id").alias("ids"),
            F.count_if(a.isNull()).alias("missing_amounts"),
            F.count_if(a == 0).alias("zero_amounts"),
            F.count_if(a < 0).alias("negative_amounts"),
            F.count_if(F.col("order_date_time").isNull()).alias("missing_dates"),
            F.min("order_date_time").alias("first_order"),
            F.max("order_date_time").alias("last_order"),
            F.min(a).alias("amount_min"),
            F.max(a).alias("amount_max"),
            F.avg(a.cast("double")).alias("amount_mean"),
        )
    ).scalar()
    median = linear_percentiles(clean_orders, "total_amount", [0.5]).select("q0").scalar()
    score = integrity.select(F.first("data_integrity_score")).scalar()
    return one_row(
        spark,
        cust.getField("rows").alias("customer_rows"),
        (cust.getField("rows") - cust.getField("mobiles")).alias("duplicate_mobiles"),
        cust.getField("missing_names").alias("missing_names"),
        cust.getField("missing_regions").alias("missing_regions"),
        cust.getField("regions").alias("region_count"),
        _count_map(clean_customers, "region").alias("region_counts"),
        orders.getField("rows").alias("order_rows"),
        (orders.getField("rows") - orders.getField("ids")).alias("duplicate_order_ids"),
        orders.getField("missing_amounts").alias("missing_amounts"),
        orders.getField("zero_amounts").alias("zero_amounts"),
        orders.getField("negative_amounts").alias("negative_amounts"),
        orders.getField("missing_dates").alias("missing_dates"),
        orders.getField("first_order").alias("first_order"),
        orders.getField("last_order").alias("last_order"),
        orders.getField("amount_min").alias("amount_min"),
        orders.getField("amount_max").alias("amount_max"),
        orders.getField("amount_mean").alias("amount_mean"),
        median.alias("amount_median"),
        score.alias("data_integrity_score"),
    )


def quality_score(report: DataFrame) -> DataFrame:
    """Score from 100 less fixed penalties, and a grade."""
    p = config.QUALITY_PENALTIES
    penalties = [
        F.when(F.col("duplicate_mobiles") > 0, p["duplicate_mobiles"]),
        F.when(F.col("missing_names") > 0, p["missing_names"]),
        F.when(F.col("duplicate_order_ids") > 0, p["duplicate_order_ids"]),
        F.when(F.col("zero_amounts") > 0, p["zero_amounts"]),
        F.when(F.col("negative_amounts") > 0, p["negative_amounts"]),
        F.when(F.col("data_integrity_score") < config.INTEGRITY_FLOOR, p["low_integrity"]),
    ]
    score = F.lit(100) - sum((F.coalesce(x, F.lit(0)) for x in penalties), F.lit(0))
    grade = F.lit(config.LOWEST_GRADE)
    for name, floor in reversed(config.GRADES):
        grade = F.when(F.col("quality_score") >= floor, F.lit(name)).otherwise(grade)
    return report.select(score.cast("int").alias("quality_score")).withColumn("grade", grade)


RECOMMENDATIONS = (
    ("duplicate_mobiles", "duplicate_mobiles > 0",
     "Several customer records share a mobile number; merge them or correct the numbers at the source."),
    ("duplicate_order_ids", "duplicate_order_ids > 0",
     "Order ids repeat across lines; check whether they are corrections or separate SKU lines of one order."),
    ("negative_amounts", "negative_amounts > 0",
     "Some orders carry negative amounts; route refunds through a separate feed."),
    ("orphan_orders", "orders_without_customers > 0",
     "Orders reference mobiles with no customer record; load the missing customers before their orders."),
    ("low_integrity", f"data_integrity_score < {config.INTEGRITY_FLOOR}",
     "Customer and order mobiles overlap poorly; review mobile number capture in both feeds."),
)


def quality_recommendations(report: DataFrame, integrity: DataFrame) -> DataFrame:
    """The advice items whose problem is present, numbered in a fixed order."""
    orphans = integrity.select(F.first("orders_without_customers")).scalar()
    r = report.withColumn("orders_without_customers", orphans)
    items = F.array_compact(
        F.array(*[F.when(F.expr(cond), F.struct(F.lit(issue).alias("issue"), F.lit(msg).alias("message")))
                  for issue, cond, msg in RECOMMENDATIONS])
    )
    return r.select(F.posexplode(items).alias("pos", "item")).select(
        (F.col("pos") + 1).cast("int").alias("position"), "item.issue", "item.message"
    )


def dataset_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per region and overall (region null): customers, orders, revenue, mean order and time range."""
    per_mobile = orders.groupBy("mobile_number").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_amount").alias("s1"),
        F.min("order_date_time").alias("a"),
        F.max("order_date_time").alias("b"),
    )
    by_region = with_region(per_mobile, customers).groupBy("region").agg(
        F.sum("n").alias("n"), F.sum("s1").alias("s1"), F.min("a").alias("a"), F.max("b").alias("b")
    )
    cust = customers.groupBy("region").agg(F.count(F.lit(1)).alias("customers"))
    regions = cust.join(by_region, "region", "full_outer")
    overall = by_region.agg(
        F.lit(None).cast("string").alias("region"),
        F.sum("n").alias("n"),
        F.sum("s1").alias("s1"),
        F.min("a").alias("a"),
        F.max("b").alias("b"),
    ).withColumn("customers", customers.select(F.count(F.lit(1))).scalar())
    both = regions.unionByName(overall)
    return both.select(
        "region",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("orders"),
        money_sum(F.coalesce("s1", F.lit(0))).alias("revenue"),
        S.safe_ratio("s1", "n").alias("avg_order_value"),
        F.col("a").alias("first_order"),
        F.col("b").alias("last_order"),
    )


def table_stats(customers: DataFrame, orders: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row: stored row counts, distinct customer regions and distinct ordering mobiles."""
    spark = customers.sparkSession
    c = customers.agg(F.struct(F.count(F.lit(1)).alias("n"), F.count_distinct("region").alias("r"))).scalar()
    o = orders.agg(
        F.struct(F.count(F.lit(1)).alias("n"), F.count_distinct("mobile_number").alias("m"))
    ).scalar()
    k = snapshots.select(F.count(F.lit(1))).scalar()
    return one_row(
        spark,
        c.getField("n").alias("customers"),
        o.getField("n").alias("orders"),
        k.alias("kpi_snapshots"),
        c.getField("r").alias("regions"),
        o.getField("m").alias("ordering_customers"),
    )


def customer_mix(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row: repeat customers (mobile with 2+ orders) and the rest, revenue and orders per customer."""
    spark = customers.sparkSession
    per_mobile = orders.groupBy("mobile_number").agg(F.count(F.lit(1)).alias("n"))
    repeat_mobiles = per_mobile.filter(F.col("n") > 1).select("mobile_number")
    repeat = customers.join(repeat_mobiles, "mobile_number", "left_semi").select(F.count(F.lit(1))).scalar()
    total = customers.select(F.count(F.lit(1))).scalar()
    o = orders.agg(F.struct(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s"))).scalar()
    return one_row(
        spark,
        total.alias("total_customers"),
        repeat.alias("repeat_customers"),
        (total - repeat).alias("other_customers"),
        S.safe_ratio(F.coalesce(o.getField("s"), F.lit(0)), total, 0.0).alias("revenue_per_customer"),
        S.safe_ratio(o.getField("n"), total, 0.0).alias("orders_per_customer"),
    )


# The same results in DuckDB SQL (tables registered as views under their names), used by the tests.
TABLE_STATS_SQL = """
SELECT (SELECT count(*) FROM customer_master) AS customers, (SELECT count(*) FROM order_history) AS orders,
       (SELECT count(*) FROM kpi_summary) AS kpi_snapshots,
       (SELECT count(DISTINCT region) FROM customer_master) AS regions,
       (SELECT count(DISTINCT mobile_number) FROM order_history) AS ordering_customers
"""

CUSTOMER_MIX_SQL = """
WITH r AS (SELECT mobile_number FROM order_history GROUP BY 1 HAVING count(*) > 1),
t AS (SELECT count(*) AS total_customers,
             count(*) FILTER (WHERE mobile_number IN (SELECT mobile_number FROM r)) AS repeat_customers
      FROM customer_master)
SELECT total_customers, repeat_customers, total_customers - repeat_customers AS other_customers,
       CASE WHEN total_customers > 0
            THEN coalesce((SELECT sum(total_amount) FROM order_history), 0)::DOUBLE / total_customers ELSE 0 END
         AS revenue_per_customer,
       CASE WHEN total_customers > 0 THEN (SELECT count(*) FROM order_history)::DOUBLE / total_customers ELSE 0 END
         AS orders_per_customer
FROM t
"""

DATASET_SUMMARY_SQL = """
WITH cm AS (SELECT mobile_number, arg_min(region, customer_id) AS region FROM customer_master GROUP BY 1),
o AS (SELECT o.*, coalesce(cm.region, 'Unknown') AS region FROM order_history o LEFT JOIN cm USING (mobile_number)),
g AS (SELECT region, count(*) AS orders, sum(total_amount) AS revenue, avg(total_amount::DOUBLE) AS avg_order_value,
             min(order_date_time) AS first_order, max(order_date_time) AS last_order FROM o GROUP BY region),
c AS (SELECT region, count(*) AS customers FROM customer_master GROUP BY region)
SELECT coalesce(c.region, g.region) AS region, coalesce(c.customers, 0) AS customers,
       coalesce(g.orders, 0) AS orders, coalesce(g.revenue, 0) AS revenue, g.avg_order_value,
       g.first_order, g.last_order
FROM c FULL OUTER JOIN g ON c.region = g.region
UNION ALL
SELECT NULL, (SELECT count(*) FROM customer_master), count(*), coalesce(sum(total_amount), 0),
       avg(total_amount::DOUBLE), min(order_date_time), max(order_date_time)
FROM order_history
"""


def late_order_report(clean_orders: DataFrame) -> DataFrame:
    """Per delivery: cleaned order lines, those dated more than a day before the delivery
    (late loads and corrections) and those dated after it, with shares and the largest lateness.

    Orders normally arrive the day after they are placed; this tracks how far
    the feed strays from that. One grouped pass with map-side partial
    aggregation.
    """
    day = F.to_date("order_date_time")
    lateness = F.datediff(F.col("delivery_date"), day)
    agg = clean_orders.groupBy("delivery_date").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.count_if(lateness > 1).alias("late_lines"),
        F.count_if(lateness < 0).alias("future_lines"),
        F.max(lateness).alias("max_lateness_days"),
    )
    return agg.select(
        "delivery_date",
        "order_lines",
        "late_lines",
        "future_lines",
        (F.lit(100.0) * F.col("late_lines") / F.col("order_lines")).alias("late_share_pct"),
        (F.lit(100.0) * F.col("future_lines") / F.col("order_lines")).alias("future_share_pct"),
        F.col("max_lateness_days").cast("int").alias("max_lateness_days"),
    )
