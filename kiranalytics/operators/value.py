"""Customer-value KPIs: 30-day spend, ranking, percentiles, segments, trajectory and churn.

All per-customer aggregates are two-level (per order id, then per mobile) and
partial-aggregated map-side. Percentiles use the exact bracketed method of
:mod:`kiranalytics.operators.quantiles`; rankings use ``orderBy().limit()``,
which Spark runs as a distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiranalytics import config
from kiranalytics.functions import scalars as S
from kiranalytics.operators.common import (
    customer_by_mobile,
    cutoff_lit,
    merged_moments,
    moments,
    money_sum,
    orders_since,
    std_or_zero,
    ts_lit,
)
from kiranalytics.operators.quantiles import linear_percentiles, values_at_positions


def customer_spend(orders: DataFrame, customers: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per mobile active since ``as_of`` - ``days``: spend, counts, spread, items, dates and rates."""
    recent = orders_since(orders, as_of, days)
    per_order = recent.groupBy("mobile_number", "order_id").agg(
        *moments(),
        F.sum("sku_count").alias("items"),
        F.min("order_date_time").alias("first_ts"),
        F.max("order_date_time").alias("last_ts"),
    )
    per_mobile = per_order.groupBy("mobile_number").agg(
        *merged_moments(),
        F.count(F.lit(1)).alias("unique_orders"),
        F.sum("items").cast("bigint").alias("total_items"),
        F.min("first_ts").alias("first_order_date"),
        F.max("last_ts").alias("last_order_date"),
    )
    lookup = customer_by_mobile(customers)
    j = per_mobile.join(lookup, "mobile_number", "left")
    days_active = S.elapsed_days("last_order_date", "first_order_date") + 1
    unknown = F.lit(config.UNKNOWN)
    return j.select(
        "mobile_number",
        F.coalesce("customer_id", unknown).alias("customer_id"),
        F.coalesce("customer_name", unknown).alias("customer_name"),
        F.coalesce("region", unknown).alias("region"),
        money_sum("s1").alias("total_spent"),
        (F.col("s1").cast("double") / F.col("n")).alias("avg_order_value"),
        F.col("n").cast("bigint").alias("total_orders"),
        "unique_orders",
        std_or_zero().alias("spending_std"),
        "total_items",
        "first_order_date",
        "last_order_date",
        days_active.alias("days_active"),
        (F.col("n") / days_active).alias("orders_per_day"),
        (F.col("s1").cast("double") / days_active).alias("spending_per_day"),
    )


def top_customers(spend: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` customers by spend (ties to the lower mobile), ranked 1..top_n."""
    top = spend.orderBy(F.desc("total_spent"), F.asc("mobile_number")).limit(top_n)
    w = Window.orderBy(F.desc("total_spent"), F.asc("mobile_number"))
    return top.select(
        F.row_number().over(w).alias("rank"),
        "mobile_number",
        "customer_id",
        "customer_name",
        "region",
        "total_spent",
        "total_orders",
        "avg_order_value",
        "days_active",
        "first_order_date",
        "last_order_date",
    )


SUMMARY_QUANTILES = (0.5, 0.75, 0.9, 0.95)


def spending_summary(spend: DataFrame) -> DataFrame:
    """One row over the per-customer spend: totals, means, top customer, spread and exact percentiles."""
    x = F.col("total_spent")
    agg = spend.agg(
        money_sum(F.sum(x)).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.min_by(F.struct("mobile_number", "total_spent"), F.struct(-x, F.col("mobile_number"))).alias("top"),
        F.min(x).alias("min_spending"),
        F.max(x).alias("max_spending"),
        F.stddev_samp(x.cast("double")).alias("spending_std"),
    )
    pct = linear_percentiles(spend, "total_spent", SUMMARY_QUANTILES)
    n = F.col("total_customers")
    return agg.filter(n > 0).join(pct, agg.total_customers == pct.n, "left").select(
        "total_revenue",
        "total_customers",
        "total_orders",
        (F.col("total_revenue").cast("double") / n).alias("avg_spending_per_customer"),
        (F.col("total_orders") / n).alias("avg_orders_per_customer"),
        F.col("top.mobile_number").alias("top_customer_mobile"),
        money_sum("top.total_spent").alias("top_customer_spending"),
        money_sum("min_spending").alias("min_spending"),
        money_sum("max_spending").alias("max_spending"),
        "spending_std",
        *[F.col(f"q{i}").alias(f"p{int(round(q * 100))}") for i, q in enumerate(SUMMARY_QUANTILES)],
    )


def top_decile_share(spend: DataFrame) -> DataFrame:
    """Share of revenue of the k = max(1, floor(n / 10)) largest spenders.

    The k-th largest value t is found exactly; the top sum is then
    sum(x > t) + (k - count(x > t)) * t, so no global ranking is needed.
    """
    at = values_at_positions(spend, "total_spent", [lambda n: n - max(1, n // 10)]).first()
    if at is None:
        return spend.sparkSession.createDataFrame([], "k bigint, top_revenue decimal(28,2), top_decile_share_pct double")
    t = F.lit(at["x"])
    x = F.col("total_spent")
    agg = spend.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("total"),
        F.sum(F.when(x > t, x)).alias("above"),
        F.count_if(x > t).alias("n_above"),
    )
    k = F.greatest(F.floor(F.col("n") / 10), F.lit(1)).cast("bigint")
    top = F.coalesce(F.col("above"), F.lit(0)) + (k - F.col("n_above")) * t
    return agg.filter(F.col("n") > 0).select(
        k.alias("k"),
        money_sum(top).alias("top_revenue"),
        F.when(F.col("total") > 0, F.lit(100.0) * top.cast("double") / F.col("total").cast("double"))
        .otherwise(F.lit(0.0))
        .alias("top_decile_share_pct"),
    )


def segment_thresholds(spend: DataFrame) -> DataFrame:
    """One row of exact spend percentiles p80, p60, p40, p20, rounded half-even to 4 places."""
    qs = [q for _, q in config.SEGMENTS]
    pct = linear_percentiles(spend, "total_spent", qs)
    return pct.select(
        *[F.bround(F.col(f"q{i}"), 4).cast("decimal(28,4)").alias(_threshold_name(q)) for i, q in enumerate(qs)]
    )


def _threshold_name(q: float) -> str:
    return f"p{int(round(q * 100))}"


def _threshold_values(thresholds: DataFrame) -> dict:
    """The one-row threshold table as ``decimal(28,4)`` literals (null when there is no row)."""
    row = thresholds.first()
    return {
        _threshold_name(q): F.lit(None if row is None else row[_threshold_name(q)]).cast("decimal(28,4)")
        for _, q in config.SEGMENTS
    }


def customer_segments(spend: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """Value segment of every active customer from the spend percentiles.

    The thresholds are one small row, read once and used as literals, so no
    join is needed. Equal spend always lands in the same segment.
    """
    th = _threshold_values(thresholds if thresholds is not None else segment_thresholds(spend))
    seg = F.lit(config.LOWEST_SEGMENT)
    for name, q in reversed(config.SEGMENTS):
        seg = F.when(F.col("total_spent") >= th[_threshold_name(q)], F.lit(name)).otherwise(seg)
    return spend.select(
        "mobile_number",
        "customer_id",
        "region",
        "total_spent",
        "total_orders",
        "avg_order_value",
        seg.alias("segment"),
    )


def segment_stats(segments: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per segment: threshold (null for the lowest), customers, revenue, means and shares."""
    th = _threshold_values(thresholds)
    agg = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        money_sum(F.sum("total_spent")).alias("total_revenue"),
        F.avg(F.col("total_spent").cast("double")).alias("avg_revenue"),
        F.avg("total_orders").alias("avg_orders"),
        F.avg("avg_order_value").alias("avg_order_value"),
    )
    thr = F.lit(None).cast("decimal(28,4)")
    for name, q in reversed(config.SEGMENTS):
        thr = F.when(F.col("segment") == name, th[_threshold_name(q)]).otherwise(thr)
    all_rows = Window.partitionBy()
    total_rev = F.sum("total_revenue").over(all_rows)
    return agg.select(
        "segment",
        thr.alias("threshold"),
        "customers",
        "total_revenue",
        "avg_revenue",
        "avg_orders",
        "avg_order_value",
        (F.lit(100.0) * F.col("customers") / F.sum("customers").over(all_rows)).alias("customer_share_pct"),
        F.when(total_rev > 0, F.lit(100.0) * F.col("total_revenue").cast("double") / total_rev.cast("double"))
        .otherwise(F.lit(0.0))
        .alias("revenue_share_pct"),
    )


def segment_by_region(segments: DataFrame) -> DataFrame:
    """Customers per (region, segment) pair."""
    return segments.groupBy("region", "segment").agg(F.count(F.lit(1)).alias("customers"))


def window_info(orders: DataFrame, as_of, days: int = 30) -> DataFrame:
    """One row describing the KPI window: length, cutoff, active customers, orders, first and last time."""
    recent = orders_since(orders, as_of, days)
    per_mobile = recent.groupBy("mobile_number").agg(
        F.count(F.lit(1)).alias("n"), F.min("order_date_time").alias("a"), F.max("order_date_time").alias("b")
    )
    agg = per_mobile.agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orders"),
        F.min("a").alias("first_order_time"),
        F.max("b").alias("last_order_time"),
    )
    return agg.select(
        F.lit(days).cast("int").alias("days"),
        cutoff_lit(as_of, days).alias("cutoff"),
        "active_customers",
        "orders",
        "first_order_time",
        "last_order_time",
    )


APPROX_QUANTILES = (0.2, 0.4, 0.5, 0.6, 0.75, 0.8, 0.9, 0.95, 0.99)


def approx_spending_quantiles(orders: DataFrame, accuracy: int = 20000, qs=APPROX_QUANTILES) -> DataFrame:
    """Approximate percentiles of per-mobile total spend over the full history.

    A mergeable quantile sketch with rank error at most n / ``accuracy``; only
    the sketch reaches the final task.
    """
    per_mobile = orders.groupBy("mobile_number").agg(money_sum(F.sum("total_amount")).alias("x"))
    agg = per_mobile.agg(
        F.count(F.lit(1)).alias("customers"), F.percentile_approx("x", list(qs), accuracy).alias("v")
    )
    return agg.filter(F.col("customers") > 0).select(
        F.posexplode(F.array(*[F.lit(float(q)) for q in qs])).alias("i", "q"), "v", "customers"
    ).select("q", money_sum(F.element_at("v", F.col("i") + 1)).alias("value"), "customers")


# Orders are chunked by minute for running totals: a chunk bounds the rows one
# task sorts even for a mobile holding a third of all orders (about half a
# million rows per minute at 100 TB), while that mobile's chunk totals stay
# near a million rows for its prefix sums.
_EPOCH = "2000-01-01 00:00:00"


def customer_trajectory(orders: DataFrame) -> DataFrame:
    """Every order with its per-mobile sequence, running spend and days since the first order.

    Running totals are computed in two levels: per (mobile, minute) chunk
    totals get prefix sums over the mobile's chunks, and rows are then ranked
    only within their chunk. A mobile with a huge order history is therefore
    spread over many tasks instead of one.
    """
    o = orders.select(
        "mobile_number",
        "order_id",
        "order_date_time",
        "total_amount",
        F.timestamp_diff("MINUTE", F.lit(_EPOCH).cast("timestamp_ntz"), F.col("order_date_time")).alias("chunk"),
    )
    chunks = o.groupBy("mobile_number", "chunk").agg(
        F.sum("total_amount").alias("c_sum"),
        F.count(F.lit(1)).alias("c_n"),
        F.min("order_date_time").alias("c_first"),
    )
    before = Window.partitionBy("mobile_number").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        "mobile_number",
        "chunk",
        F.coalesce(F.sum("c_sum").over(before), F.lit(0)).alias("prev_sum"),
        F.coalesce(F.sum("c_n").over(before), F.lit(0)).alias("prev_n"),
        F.min("c_first").over(Window.partitionBy("mobile_number")).alias("first_ts"),
    )
    within = Window.partitionBy("mobile_number", "chunk").orderBy("order_date_time", "order_id")
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = o.join(chunks, ["mobile_number", "chunk"])
    return j.select(
        "mobile_number",
        (F.col("prev_n") + F.row_number().over(within)).cast("int").alias("seq"),
        "order_id",
        "order_date_time",
        "total_amount",
        money_sum(F.col("prev_sum") + F.sum("total_amount").over(running)).alias("cumulative_spending"),
        S.elapsed_days("order_date_time", "first_ts").alias("days_since_first_order"),
    )


def customer_order_gaps(orders: DataFrame) -> DataFrame:
    """Per mobile: orders, first and last order, and the mean and longest gap in days between
    consecutive orders (null with a single order); a finer churn signal than recency alone.

    The mean gap is (last - first) / (orders - 1). The longest gap is the
    larger of the gaps inside each (mobile, minute) chunk and the gaps between
    neighbouring chunks, so no task orders a whole mobile's history.
    """
    days = F.lit(float(S.MICROS_PER_DAY))
    o = orders.select(
        "mobile_number",
        "order_id",
        "order_date_time",
        F.timestamp_diff("MINUTE", F.lit(_EPOCH).cast("timestamp_ntz"), F.col("order_date_time")).alias("chunk"),
    )
    within = Window.partitionBy("mobile_number", "chunk").orderBy("order_date_time", "order_id")
    gaps = o.withColumn(
        "gap", F.timestamp_diff("MICROSECOND", F.lag("order_date_time").over(within), F.col("order_date_time"))
    )
    chunks = gaps.groupBy("mobile_number", "chunk").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("order_date_time").alias("c_first"),
        F.max("order_date_time").alias("c_last"),
        F.max("gap").alias("c_gap"),
    )
    prev = Window.partitionBy("mobile_number").orderBy("chunk")
    chunks = chunks.withColumn(
        "b_gap", F.timestamp_diff("MICROSECOND", F.lag("c_last").over(prev), F.col("c_first"))
    )
    per = chunks.groupBy("mobile_number").agg(
        F.sum("n").cast("bigint").alias("orders"),
        F.min("c_first").alias("first_order"),
        F.max("c_last").alias("last_order"),
        F.greatest(F.max("c_gap"), F.max("b_gap")).alias("max_gap"),
    )
    span = F.timestamp_diff("MICROSECOND", F.col("first_order"), F.col("last_order"))
    return per.select(
        "mobile_number",
        "orders",
        "first_order",
        "last_order",
        F.when(F.col("orders") > 1, span / days / (F.col("orders") - 1)).alias("mean_gap_days"),
        F.when(F.col("orders") > 1, F.col("max_gap") / days).alias("max_gap_days"),
    )


def trajectory_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per mobile over the full history: orders, spend, mean, lifetime and spending trend."""
    key = F.struct("order_date_time", "order_id")
    per = orders.groupBy("mobile_number").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").alias("s1"),
        F.min("order_date_time").alias("first_ts"),
        F.max("order_date_time").alias("last_ts"),
        F.min_by("total_amount", key).alias("first_amount"),
        F.max_by("total_amount", key).alias("last_amount"),
    )
    j = per.join(customer_by_mobile(customers), "mobile_number", "left")
    unknown = F.lit(config.UNKNOWN)
    return j.select(
        "mobile_number",
        F.coalesce("customer_name", unknown).alias("customer_name"),
        F.coalesce("region", unknown).alias("region"),
        "total_orders",
        money_sum("s1").alias("total_spent"),
        (F.col("s1").cast("double") / F.col("total_orders")).alias("avg_order_value"),
        S.elapsed_days("last_ts", "first_ts").alias("customer_lifetime_days"),
        F.when((F.col("total_orders") > 1) & (F.col("last_amount") > F.col("first_amount")), "increasing")
        .otherwise("stable")
        .alias("spending_trend"),
    )


def churn_risk(orders: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Per ordering mobile: last order, whole days inactive at ``as_of`` and risk level."""
    last = orders.groupBy("mobile_number").agg(F.max("order_date_time").alias("last_order_date"))
    j = last.join(customer_by_mobile(customers), "mobile_number", "left")
    days = S.elapsed_days(ts_lit(as_of), F.col("last_order_date"))
    risk = (
        F.when(F.col("days_inactive") >= config.HIGH_RISK_DAYS, "High Risk")
        .when(F.col("days_inactive") >= config.MEDIUM_RISK_DAYS, "Medium Risk")
        .otherwise("Low Risk")
    )
    return j.select(
        "mobile_number", "customer_id", "customer_name", "region", "last_order_date", days.alias("days_inactive")
    ).withColumn("risk_level", risk)


def churn_summary(churn: DataFrame) -> DataFrame:
    """Per risk level: customers and mean days inactive."""
    return churn.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("customer_count"), F.avg("days_inactive").alias("avg_days_inactive")
    )


def top_spenders_table(orders: DataFrame, customers: DataFrame, as_of, n_days: int = 30, limit: int = 10) -> DataFrame:
    """Stored customers ranked by spend on recent orders (inner join), top ``limit`` with ranks."""
    recent = orders_since(orders, as_of, n_days)
    per_mobile = recent.groupBy("mobile_number").agg(
        F.count(F.lit(1)).alias("recent_order_count"),
        money_sum(F.sum("total_amount")).alias("recent_total_spent"),
        F.max("order_date_time").alias("last_order_date"),
    )
    j = customers.select("customer_id", "customer_name", "mobile_number", "region").join(
        per_mobile, "mobile_number", "inner"
    )
    order = [F.desc("recent_total_spent"), F.asc("customer_id")]
    top = j.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "customer_id",
        "customer_name",
        "mobile_number",
        "region",
        "recent_order_count",
        "recent_total_spent",
        "last_order_date",
        (F.col("recent_total_spent").cast("double") / F.col("recent_order_count")).alias("avg_order_value"),
    )


def top_spenders_summary_table(top: DataFrame) -> DataFrame:
    """Count, revenue, orders and mean spend of the top spenders, per region and overall (region null)."""
    agg = top.rollup("region").agg(
        F.count(F.lit(1)).alias("customers"),
        money_sum(F.sum("recent_total_spent")).alias("total_revenue"),
        F.sum("recent_order_count").cast("bigint").alias("total_orders"),
        F.grouping_id().alias("gid"),
    )
    return agg.filter((F.col("gid") == 1) | F.col("region").isNotNull()).select(
        "region",
        "customers",
        "total_revenue",
        "total_orders",
        (F.col("total_revenue").cast("double") / F.col("customers")).alias("avg_spending"),
    )


# The same results in DuckDB SQL (tables registered as views under their names) for the
# reporting defaults: as_of 2026-01-01 00:00:00, a 30-day window, top 10.
_DAYS = "floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0)::BIGINT"
_CUSTOMER_LOOKUP = """SELECT mobile_number, min(customer_id) AS customer_id,
       arg_min(customer_name, customer_id) AS customer_name, arg_min(region, customer_id) AS region
FROM customer_master GROUP BY mobile_number"""

CUSTOMER_SPEND_SQL = f"""
WITH cm AS ({_CUSTOMER_LOOKUP}),
s AS (SELECT mobile_number, sum(total_amount) AS total_spent, avg(total_amount::DOUBLE) AS avg_order_value,
             count(*) AS total_orders, count(DISTINCT order_id) AS unique_orders,
             CASE WHEN count(*) = 1 THEN 0 ELSE stddev_samp(total_amount::DOUBLE) END AS spending_std,
             sum(sku_count) AS total_items, min(order_date_time) AS first_order_date,
             max(order_date_time) AS last_order_date
      FROM order_history WHERE order_date_time >= TIMESTAMP '2025-12-02 00:00:00' GROUP BY mobile_number)
SELECT s.mobile_number, coalesce(cm.customer_id, 'Unknown') AS customer_id,
       coalesce(cm.customer_name, 'Unknown') AS customer_name, coalesce(cm.region, 'Unknown') AS region,
       total_spent, avg_order_value, total_orders, unique_orders, spending_std, total_items,
       first_order_date, last_order_date,
       {_DAYS.format(a="first_order_date", b="last_order_date")} + 1 AS days_active,
       total_orders / ({_DAYS.format(a="first_order_date", b="last_order_date")} + 1) AS orders_per_day,
       total_spent::DOUBLE / ({_DAYS.format(a="first_order_date", b="last_order_date")} + 1) AS spending_per_day
FROM s LEFT JOIN cm USING (mobile_number)
"""

TOP_CUSTOMERS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_spent DESC, mobile_number)::INT AS rank, mobile_number, customer_id,
       customer_name, region, total_spent, total_orders, avg_order_value, days_active, first_order_date,
       last_order_date
FROM ({CUSTOMER_SPEND_SQL}) QUALIFY rank <= 10
"""

SPENDING_SUMMARY_SQL = f"""
WITH s AS ({CUSTOMER_SPEND_SQL})
SELECT sum(total_spent) AS total_revenue, count(*) AS total_customers, sum(total_orders) AS total_orders,
       sum(total_spent)::DOUBLE / count(*) AS avg_spending_per_customer,
       sum(total_orders) / count(*) AS avg_orders_per_customer,
       arg_min(mobile_number, (-total_spent, mobile_number)) AS top_customer_mobile,
       max(total_spent) AS top_customer_spending, min(total_spent) AS min_spending,
       max(total_spent) AS max_spending, stddev_samp(total_spent::DOUBLE) AS spending_std,
       quantile_cont(total_spent::DOUBLE, 0.5) AS p50, quantile_cont(total_spent::DOUBLE, 0.75) AS p75,
       quantile_cont(total_spent::DOUBLE, 0.9) AS p90, quantile_cont(total_spent::DOUBLE, 0.95) AS p95
FROM s HAVING count(*) > 0
"""

TOP_DECILE_SHARE_SQL = f"""
WITH s AS ({CUSTOMER_SPEND_SQL}),
r AS (SELECT total_spent, row_number() OVER (ORDER BY total_spent DESC) AS rn, count(*) OVER () AS n FROM s)
SELECT greatest(1, n // 10)::BIGINT AS k, sum(total_spent) FILTER (WHERE rn <= greatest(1, n // 10)) AS top_revenue,
       CASE WHEN sum(total_spent) > 0
            THEN 100.0 * (sum(total_spent) FILTER (WHERE rn <= greatest(1, n // 10)))::DOUBLE / sum(total_spent)
            ELSE 0 END AS top_decile_share_pct
FROM r GROUP BY n
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH s AS ({CUSTOMER_SPEND_SQL}),
t AS (SELECT round_even(quantile_cont(total_spent::DOUBLE, 0.8), 4)::DECIMAL(28,4) AS p80,
             round_even(quantile_cont(total_spent::DOUBLE, 0.6), 4)::DECIMAL(28,4) AS p60,
             round_even(quantile_cont(total_spent::DOUBLE, 0.4), 4)::DECIMAL(28,4) AS p40,
             round_even(quantile_cont(total_spent::DOUBLE, 0.2), 4)::DECIMAL(28,4) AS p20 FROM s)
SELECT mobile_number, customer_id, region, total_spent, total_orders, avg_order_value,
       CASE WHEN total_spent >= p80 THEN 'VIP' WHEN total_spent >= p60 THEN 'High Value'
            WHEN total_spent >= p40 THEN 'Medium Value' WHEN total_spent >= p20 THEN 'Low Value'
            ELSE 'Minimal' END AS segment
FROM s, t
"""

WINDOW_INFO_SQL = """
SELECT 30 AS days, TIMESTAMP '2025-12-02 00:00:00' AS cutoff, count(DISTINCT mobile_number) AS active_customers,
       count(*) AS orders, min(order_date_time) AS first_order_time, max(order_date_time) AS last_order_time
FROM order_history WHERE order_date_time >= TIMESTAMP '2025-12-02 00:00:00'
"""

CHURN_RISK_SQL = f"""
WITH cm AS ({_CUSTOMER_LOOKUP}),
l AS (SELECT mobile_number, max(order_date_time) AS last_order_date FROM order_history GROUP BY 1),
d AS (SELECT l.mobile_number, cm.customer_id, cm.customer_name, cm.region, l.last_order_date,
             {_DAYS.format(a="l.last_order_date", b="TIMESTAMP '2026-01-01 00:00:00'")} AS days_inactive
      FROM l LEFT JOIN cm USING (mobile_number))
SELECT *, CASE WHEN days_inactive >= 45 THEN 'High Risk' WHEN days_inactive >= 30 THEN 'Medium Risk'
               ELSE 'Low Risk' END AS risk_level
FROM d
"""

CHURN_SUMMARY_SQL = f"""
SELECT risk_level, count(*) AS customer_count, avg(days_inactive) AS avg_days_inactive
FROM ({CHURN_RISK_SQL}) GROUP BY risk_level
"""

TOP_SPENDERS_TABLE_SQL = """
WITH j AS (SELECT c.customer_id, c.customer_name, c.mobile_number, c.region, count(*) AS recent_order_count,
                  sum(o.total_amount) AS recent_total_spent, max(o.order_date_time) AS last_order_date
           FROM customer_master c JOIN order_history o ON c.mobile_number = o.mobile_number
           WHERE o.order_date_time >= TIMESTAMP '2025-12-02 00:00:00'
           GROUP BY c.customer_id, c.customer_name, c.mobile_number, c.region)
SELECT row_number() OVER (ORDER BY recent_total_spent DESC, customer_id)::INT AS rank, customer_id,
       customer_name, mobile_number, region, recent_order_count, recent_total_spent, last_order_date,
       recent_total_spent::DOUBLE / recent_order_count AS avg_order_value
FROM j QUALIFY rank <= 10
"""

TRAJECTORY_SUMMARY_SQL = f"""
WITH cm AS ({_CUSTOMER_LOOKUP}),
p AS (SELECT mobile_number, count(*) AS total_orders, sum(total_amount) AS total_spent,
             avg(total_amount::DOUBLE) AS avg_order_value,
             {_DAYS.format(a="min(order_date_time)", b="max(order_date_time)")} AS customer_lifetime_days,
             arg_min(total_amount, (order_date_time, order_id)) AS first_amount,
             arg_max(total_amount, (order_date_time, order_id)) AS last_amount
      FROM order_history GROUP BY 1)
SELECT p.mobile_number, coalesce(cm.customer_name, 'Unknown') AS customer_name,
       coalesce(cm.region, 'Unknown') AS region, total_orders, total_spent, avg_order_value,
       customer_lifetime_days,
       CASE WHEN total_orders > 1 AND last_amount > first_amount THEN 'increasing' ELSE 'stable' END
         AS spending_trend
FROM p LEFT JOIN cm USING (mobile_number)
"""

CUSTOMER_TRAJECTORY_SQL = f"""
SELECT mobile_number,
       row_number() OVER (PARTITION BY mobile_number ORDER BY order_date_time, order_id)::INT AS seq,
       order_id, order_date_time, total_amount,
       sum(total_amount) OVER (PARTITION BY mobile_number ORDER BY order_date_time, order_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_spending,
       {_DAYS.format(a="min(order_date_time) OVER (PARTITION BY mobile_number)", b="order_date_time")}
         AS days_since_first_order
FROM order_history
"""

SEGMENT_BY_REGION_SQL = f"""
SELECT region, segment, count(*) AS customers FROM ({CUSTOMER_SEGMENTS_SQL}) GROUP BY region, segment
"""

TOP_SPENDERS_SUMMARY_TABLE_SQL = f"""
SELECT region, count(*) AS customers, sum(recent_total_spent) AS total_revenue,
       sum(recent_order_count) AS total_orders, sum(recent_total_spent)::DOUBLE / count(*) AS avg_spending
FROM ({TOP_SPENDERS_TABLE_SQL}) GROUP BY ROLLUP (region)
"""

SEGMENT_STATS_SQL = f"""
WITH s AS ({CUSTOMER_SPEND_SQL}),
t AS (SELECT round_even(quantile_cont(total_spent::DOUBLE, 0.8), 4)::DECIMAL(28,4) AS p80,
             round_even(quantile_cont(total_spent::DOUBLE, 0.6), 4)::DECIMAL(28,4) AS p60,
             round_even(quantile_cont(total_spent::DOUBLE, 0.4), 4)::DECIMAL(28,4) AS p40,
             round_even(quantile_cont(total_spent::DOUBLE, 0.2), 4)::DECIMAL(28,4) AS p20 FROM s),
g AS (SELECT seg.*, t.* FROM ({CUSTOMER_SEGMENTS_SQL}) seg, t)
SELECT segment,
       CASE segment WHEN 'VIP' THEN any_value(p80) WHEN 'High Value' THEN any_value(p60)
                    WHEN 'Medium Value' THEN any_value(p40) WHEN 'Low Value' THEN any_value(p20) END AS threshold,
       count(*) AS customers, sum(total_spent) AS total_revenue, avg(total_spent::DOUBLE) AS avg_revenue,
       avg(total_orders) AS avg_orders, avg(avg_order_value) AS avg_order_value,
       100.0 * count(*) / sum(count(*)) OVER () AS customer_share_pct,
       CASE WHEN sum(sum(total_spent)) OVER () > 0
            THEN 100.0 * sum(total_spent)::DOUBLE / (sum(sum(total_spent)) OVER ())::DOUBLE ELSE 0 END
         AS revenue_share_pct
FROM g GROUP BY segment
"""

CUSTOMER_ORDER_GAPS_SQL = """
WITH g AS (SELECT mobile_number, order_date_time,
                  epoch_us(order_date_time) - epoch_us(lag(order_date_time) OVER (
                      PARTITION BY mobile_number ORDER BY order_date_time, order_id)) AS gap
           FROM order_history)
SELECT mobile_number, count(*) AS orders, min(order_date_time) AS first_order, max(order_date_time) AS last_order,
       CASE WHEN count(*) > 1 THEN (epoch_us(max(order_date_time)) - epoch_us(min(order_date_time)))
                                   / 86400000000.0 / (count(*) - 1) END AS mean_gap_days,
       CASE WHEN count(*) > 1 THEN max(gap) / 86400000000.0 END AS max_gap_days
FROM g GROUP BY mobile_number
"""
