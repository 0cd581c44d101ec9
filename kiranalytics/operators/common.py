"""Shared building blocks: customer lookup by mobile and two-level order rollups.

Orders link to customers only through the normalized mobile number, and one
number (the walk-in counter) can carry a large share of all orders. The
helpers here therefore aggregate orders by a fine key first (partial
aggregation runs map-side), and join the much smaller per-mobile results to
customers, so a hot mobile never sends its order rows through one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiranalytics import config
from kiranalytics.functions import scalars as S


def one_row(spark, *cols) -> DataFrame:
    """One row of the given columns, typically scalar subqueries over other results."""
    return spark.range(1).select(*cols)


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    value = config.ts(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def cutoff_lit(as_of, days: int) -> Column:
    """``as_of`` minus exactly ``days`` x 24 hours, as a literal."""
    return ts_lit(config.ts(as_of) - dt.timedelta(days=days))


def customer_by_mobile(customers: DataFrame) -> DataFrame:
    """One customer per mobile (the lowest customer_id), so lookups never fan out."""
    best = F.min_by(F.struct("customer_id", "customer_name", "region"), F.col("customer_id"))
    return (
        customers.groupBy("mobile_number")
        .agg(best.alias("c"))
        .select("mobile_number", "c.customer_id", "c.customer_name", "c.region")
    )


def moments(amount: str = "total_amount") -> list:
    """Mergeable aggregates of an amount: row count, sum and sum of squares."""
    a = F.col(amount)
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(a).alias("s1"),
        F.sum(a * a).alias("s2"),
    ]


def merged_moments() -> list:
    """Combine rows produced by :func:`moments` at a coarser key."""
    return [F.sum("n").alias("n"), F.sum("s1").alias("s1"), F.sum("s2").alias("s2")]


def std_or_zero(n="n", s1="s1", s2="s2") -> Column:
    """Sample standard deviation, 0 for a single value."""
    return F.when(F.col(n) == 1, F.lit(0.0)).otherwise(S.std_from_moments(n, s1, s2))


def money_sum(c) -> Column:
    """Cast a sum of money to the result type used throughout: decimal(28,2)."""
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(28,2)")


def mobile_rollup(orders: DataFrame, *keys: str) -> DataFrame:
    """Per (keys, mobile): n, s1, s2, min and max amount, items, first and last time."""
    return orders.groupBy(*keys, "mobile_number").agg(
        *moments(),
        F.min("total_amount").alias("min_amount"),
        F.max("total_amount").alias("max_amount"),
        F.sum("sku_count").alias("items"),
        F.min("order_date_time").alias("first_ts"),
        F.max("order_date_time").alias("last_ts"),
    )


MONTH_SUMS = "year int, month int, mobile_number string, order_count bigint, total_spent decimal(28,2)"


def month_sums(orders: DataFrame) -> DataFrame:
    """Orders and spend per calendar month and mobile, from which the table-path KPIs can be put together."""
    time = F.col("order_date_time")
    return orders.groupBy(F.year(time).alias("year"), F.month(time).alias("month"), "mobile_number").agg(
        F.count(F.lit(1)).alias("order_count"), money_sum(F.sum("total_amount")).alias("total_spent"))


def with_region(per_mobile: DataFrame, customers: DataFrame, unknown: str | None = config.UNKNOWN) -> DataFrame:
    """Attach each mobile's customer region; unmatched mobiles get ``unknown``."""
    lookup = customer_by_mobile(customers).select("mobile_number", "region")
    out = per_mobile.join(lookup, "mobile_number", "left")
    if unknown is not None:
        out = out.withColumn("region", F.coalesce("region", F.lit(unknown)))
    return out


#: Rows of one mobile that a join leaves to one task, and how many mobiles it tests for more.
ROWS_PER_TASK, MOST_HOT = 1_000_000, 1_000


def hot_mobiles(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Mobiles on more than ``rows_per_task`` rows, with the number of ``pieces`` to deal their rows into.

    A sketch finds the most frequent mobiles in one pass, at most ``MOST_HOT`` of them. Its counts are
    estimates, which decide only how evenly a join spreads.
    """
    top = rows.where(F.col("mobile_number").isNotNull()).agg(F.expr(f"approx_top_k(mobile_number, {MOST_HOT})").alias("top"))
    return top.select(F.inline("top")).where(F.col("count") > rows_per_task).select(
        F.col("item").alias("mobile_number"), F.ceil(F.col("count") / rows_per_task).cast("int").alias("pieces"))


def join_by_mobile(rows: DataFrame, lookup: DataFrame, spread_by: list[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Left join of many ``rows`` with a ``lookup`` by mobile, in which no task gets all rows of a frequent mobile.

    The rows of a frequent mobile are dealt into pieces by their ``spread_by`` columns, and its lookup
    rows are repeated for every piece. Results are those of a plain left join.
    """
    hot = F.broadcast(hot_mobiles(rows, rows_per_task))  # at most MOST_HOT rows
    pieces = F.coalesce("pieces", F.lit(1))
    dealt = rows.join(hot, "mobile_number", "left").withColumn("piece", F.pmod(F.xxhash64(*spread_by), pieces).cast("int")).drop("pieces")
    repeated = lookup.join(hot, "mobile_number", "left").withColumn("piece", F.explode(F.sequence(F.lit(0), pieces - 1))).drop("pieces")
    return dealt.join(repeated, ["mobile_number", "piece"], "left").drop("piece")


def orders_since(orders: DataFrame, as_of, days: int) -> DataFrame:
    """Orders at or after ``as_of`` - ``days`` days, with no upper bound."""
    return orders.filter(F.col("order_date_time") >= cutoff_lit(as_of, days))


def safe_avg_cols(count_col: str, pairs) -> list:
    """For each (sum column, name): sum / count as double, 0 when the count is 0."""
    return [S.safe_ratio(F.col(s), F.col(count_col), 0.0).alias(name) for s, name in pairs]
