"""Named jobs: each reads the tables of one folder and returns a result DataFrame.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds one Parquet
folder per table (``order_history.parquet``, ``customer_master.parquet``,
...). Parameters that the business fixes (the KPI clock ``as_of``, window
lengths, top-N sizes) are keyword arguments with the defaults used for
reporting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kiranalytics.config import ts
from kiranalytics.operators import cohorts as H
from kiranalytics.operators import quality as Q
from kiranalytics.operators import regions as G
from kiranalytics.operators import relations as J
from kiranalytics.operators import repeat as R
from kiranalytics.operators import reports as C
from kiranalytics.operators import trends as M
from kiranalytics.operators import validate as V
from kiranalytics.operators import value as T
from kiranalytics.sources.storage import cut_lineage
from kiranalytics.sources.store import Store
from kiranalytics.sources.tables import Tables

KPI_AS_OF = "2026-01-01 00:00:00"
WINDOW_AS_OF = "2025-12-20 15:45:00"


# --- feed validation ---------------------------------------------------------

def clean_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.clean_customers(Tables(spark, base_dir).customer_rows)


def clean_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.clean_orders(Tables(spark, base_dir).order_rows)


def rejected_records(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return cut_lineage(V.rejected_records(t.customer_rows, t.order_rows), "quarantine")


def reject_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.reject_counts(rejected_records(spark, base_dir))


def redacted_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.redacted_rejects(rejected_records(spark, base_dir))


def normalize_mobiles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return V.normalize_mobiles(t.customer_rows, t.order_rows)


def parse_order_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.parse_order_times(Tables(spark, base_dir).order_rows)


def parse_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.parse_amounts(Tables(spark, base_dir).order_rows)


def clean_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.clean_names(Tables(spark, base_dir).customer_rows)


def conform_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.conform_orders(Tables(spark, base_dir).order_rows)


def mask_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.redact_columns(Tables(spark, base_dir).customer_master)


# --- joins and key checks ----------------------------------------------------

def enrich_orders(spark: SparkSession, base_dir: str, as_of=KPI_AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return J.enrich_orders(t.order_history, t.customer_master, as_of)


def validated_feeds(spark, base_dir):
    """Both raw feeds validated once (rows with their ``errors``), written to the checkpoint folder."""
    t = Tables(spark, base_dir)
    return (
        cut_lineage(V.validate_customers(t.customer_rows), "validated_customers"),
        cut_lineage(V.validate_orders(t.order_rows), "validated_orders"),
        t,
    )


def feed_keys(spark, base_dir):
    """Cleaned feed orders and customers, and the known mobiles.

    The cleaned feeds serve several results at once (checks, profiles,
    integrity), so they are validated once and read back from storage.
    """
    vc, vo, t = validated_feeds(spark, base_dir)
    customers = V.passing(vc)
    orders = V.passing(vo)
    return orders, customers, J.known_mobiles(t.customer_master, customers)


def foreign_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, _, known = feed_keys(spark, base_dir)
    return J.foreign_key_check(orders, known)


def orphan_mobiles(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, _, known = feed_keys(spark, base_dir)
    return J.orphan_mobiles(orders, known)


def customers_without_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return J.customers_without_orders(t.customer_master, t.order_history)


def key_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, _, known = feed_keys(spark, base_dir)
    return J.key_integrity(orders, known)


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, customers, _ = feed_keys(spark, base_dir)
    return J.duplicate_keys(customers, orders)


def orders_in_calendar_window(spark: SparkSession, base_dir: str, as_of=WINDOW_AS_OF, days_back=30) -> DataFrame:
    return J.orders_in_calendar_window(Tables(spark, base_dir).order_history, as_of, days_back)


def orders_since_cutoff(spark: SparkSession, base_dir: str, as_of=WINDOW_AS_OF, days=30, store_dir: str | None = None) -> DataFrame:
    """Stored orders of the window; of the tables maintained under ``store_dir``, only its months are read."""
    orders = Tables(spark, base_dir).order_history
    if store_dir:
        orders = Store(spark, store_dir, base_dir).orders(since=ts(as_of) - dt.timedelta(days=days))
    return J.orders_since_cutoff(orders, as_of, days)


def order_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.order_calendar(Tables(spark, base_dir).order_history)


# --- repeat customers --------------------------------------------------------

def _repeat(spark, base_dir):
    t = Tables(spark, base_dir)
    return R.repeat_customers(t.order_history, t.customer_master), t


def repeat_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _repeat(spark, base_dir)[0]


def repeat_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    rep, t = _repeat(spark, base_dir)
    return R.repeat_summary(rep, t.customer_master)


def repeat_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.repeat_by_region(_repeat(spark, base_dir)[0])


def repeat_customers_table(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.repeat_customers_table(t.order_history, t.customer_master)


def repeat_summary_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.repeat_summary_table(repeat_customers_table(spark, base_dir))


# --- trends ------------------------------------------------------------------

def monthly_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.monthly_trends(Tables(spark, base_dir).order_history)


def trend_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.trend_summary(monthly_trends(spark, base_dir))


def growth_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.growth_metrics(monthly_trends(spark, base_dir))


def quarterly_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.quarterly_trends(Tables(spark, base_dir).order_history)


def monthly_trends_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.monthly_trends_table(Tables(spark, base_dir).order_history)


def sku_category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.sku_category_revenue(Tables(spark, base_dir).order_history)


def latest_month_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.latest_month_growth(monthly_trends_table(spark, base_dir))


# --- regions -----------------------------------------------------------------

def regional_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return G.regional_revenue(t.order_history, t.customer_master)


def top_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.top_regions(regional_revenue(spark, base_dir))


def revenue_gini(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.revenue_gini(regional_revenue(spark, base_dir))


def revenue_diversity(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.revenue_diversity(regional_revenue(spark, base_dir))


def regional_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.regional_spread(regional_revenue(spark, base_dir))


def region_peak_month(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return G.region_peak_month(t.order_history, t.customer_master)


def compare_regions(spark: SparkSession, base_dir: str, region1="North", region2="South") -> DataFrame:
    return G.compare_regions(regional_revenue(spark, base_dir), region1, region2)


def regional_revenue_table(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return G.regional_revenue_table(t.order_history, t.customer_master)


def regional_summary_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.regional_summary_table(regional_revenue_table(spark, base_dir))


# --- customer value ----------------------------------------------------------

def customer_spend(spark: SparkSession, base_dir: str, as_of=KPI_AS_OF, days=30) -> DataFrame:
    t = Tables(spark, base_dir)
    return T.customer_spend(t.order_history, t.customer_master, as_of, days)


def _stored_spend(spark, base_dir, as_of, days) -> DataFrame:
    """Spend per customer, written once for results that read it several times."""
    return cut_lineage(customer_spend(spark, base_dir, as_of, days), "customer_spend")


def top_customers(spark: SparkSession, base_dir: str, as_of=KPI_AS_OF, days=30, top_n=10) -> DataFrame:
    return T.top_customers(customer_spend(spark, base_dir, as_of, days), top_n)


def spending_summary(spark: SparkSession, base_dir: str, as_of=KPI_AS_OF, days=30) -> DataFrame:
    return T.spending_summary(_stored_spend(spark, base_dir, as_of, days))


def top_decile_share(spark: SparkSession, base_dir: str, as_of=KPI_AS_OF, days=30) -> DataFrame:
    return T.top_decile_share(_stored_spend(spark, base_dir, as_of, days))


def customer_segments(spark: SparkSession, base_dir: str, as_of=KPI_AS_OF, days=30) -> DataFrame:
    return T.customer_segments(_stored_spend(spark, base_dir, as_of, days))


def segment_stats(spark: SparkSession, base_dir: str, as_of=KPI_AS_OF, days=30) -> DataFrame:
    spend = _stored_spend(spark, base_dir, as_of, days)
    th = T.segment_thresholds(spend)
    return T.segment_stats(T.customer_segments(spend, th), th)


def segment_by_region(spark: SparkSession, base_dir: str, as_of=KPI_AS_OF, days=30) -> DataFrame:
    return T.segment_by_region(customer_segments(spark, base_dir, as_of, days))


def window_info(spark: SparkSession, base_dir: str, as_of=KPI_AS_OF, days=30) -> DataFrame:
    return T.window_info(Tables(spark, base_dir).order_history, as_of, days)


def approx_spending_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.approx_spending_quantiles(Tables(spark, base_dir).order_history)


def customer_trajectory(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.customer_trajectory(Tables(spark, base_dir).order_history)


def customer_order_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.customer_order_gaps(Tables(spark, base_dir).order_history)


def trajectory_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return T.trajectory_summary(t.order_history, t.customer_master)


def churn_risk(spark: SparkSession, base_dir: str, as_of=KPI_AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return T.churn_risk(t.order_history, t.customer_master, as_of)


def churn_summary(spark: SparkSession, base_dir: str, as_of=KPI_AS_OF) -> DataFrame:
    return T.churn_summary(churn_risk(spark, base_dir, as_of))


def top_spenders_table(spark: SparkSession, base_dir: str, as_of=KPI_AS_OF, n_days=30, limit=10) -> DataFrame:
    t = Tables(spark, base_dir)
    return T.top_spenders_table(t.order_history, t.customer_master, as_of, n_days, limit)


def top_spenders_summary_table(spark: SparkSession, base_dir: str, as_of=KPI_AS_OF, n_days=30,
                               limit=10) -> DataFrame:
    return T.top_spenders_summary_table(top_spenders_table(spark, base_dir, as_of, n_days, limit))


# --- quality and summaries ---------------------------------------------------

def customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.customer_profile(V.validate_customers(Tables(spark, base_dir).customer_rows))


def order_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.order_profile(V.validate_orders(Tables(spark, base_dir).order_rows))


def _consistency(orders, customers, known):
    return Q.consistency_issues(
        J.orphan_mobiles(orders, known), J.key_integrity(orders, known), J.duplicate_keys(customers, orders)
    )


def consistency_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return _consistency(*feed_keys(spark, base_dir))


def processing_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    vc, vo, t = validated_feeds(spark, base_dir)
    customers, orders = V.passing(vc), V.passing(vo)
    known = J.known_mobiles(t.customer_master, customers)
    return Q.processing_summary(
        Q.customer_profile(vc), Q.order_profile(vo), _consistency(orders, customers, known), orders
    )


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, customers, known = feed_keys(spark, base_dir)
    return Q.quality_report(customers, orders, J.key_integrity(orders, known))


def quality_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.quality_score(quality_report(spark, base_dir))


def quality_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, customers, known = feed_keys(spark, base_dir)
    integrity = J.key_integrity(orders, known)
    return Q.quality_recommendations(Q.quality_report(customers, orders, integrity), integrity)


def late_order_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.late_order_report(V.clean_orders(Tables(spark, base_dir).order_rows))


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return Q.dataset_summary(t.customer_master, t.order_history)


def table_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return Q.table_stats(t.customer_master, t.order_history, t.kpi_summary)


def customer_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return Q.customer_mix(t.customer_master, t.order_history)


# --- report datasets ---------------------------------------------------------

def order_count_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.order_count_histogram(repeat_customers(spark, base_dir))


def top_repeat_spenders(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.top_repeat_spenders(repeat_customers(spark, base_dir))


def spend_trendline(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.spend_trendline(repeat_customers(spark, base_dir))


def cohort_region_mix(spark: SparkSession, base_dir: str, as_of=KPI_AS_OF) -> DataFrame:
    return C.cohort_region_mix(repeat_customers(spark, base_dir), top_customers(spark, base_dir, as_of))


def dashboard_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.dashboard_metrics(
        repeat_summary(spark, base_dir), regional_revenue(spark, base_dir), monthly_trends(spark, base_dir)
    )


def executive_summary(spark: SparkSession, base_dir: str, as_of=KPI_AS_OF, days=30) -> DataFrame:
    t = Tables(spark, base_dir)
    monthly = monthly_trends(spark, base_dir)
    spend = _stored_spend(spark, base_dir, as_of, days)
    th = T.segment_thresholds(spend)
    return C.executive_summary(
        t.customer_master,
        t.order_history,
        repeat_summary(spark, base_dir),
        monthly,
        M.growth_metrics(monthly),
        regional_revenue(spark, base_dir),
        T.customer_segments(spend, th),
        th,
    )


# --- cohorts and products ------------------------------------------------------

def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.cohort_retention(Tables(spark, base_dir).order_history)


def product_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.product_affinity(cut_lineage(clean_orders(spark, base_dir).select("order_id", "delivery_date", "sku_id"), "order-lines"))


def consolidate_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    t, tie = Tables(spark, base_dir), ["customer_id", "mobile_number"]
    accounts = t.customer_master.select(*tie).union(t.account_signups.select(*tie)).union(V.clean_customers(t.customer_rows).select(*tie))
    return H.consolidate_customers(cut_lineage(accounts.distinct(), "accounts"), t.order_history)


def revenue_forecast(spark: SparkSession, base_dir: str, as_of=KPI_AS_OF, months: int = 3) -> DataFrame:
    t = Tables(spark, base_dir)
    return H.revenue_forecast(t.order_history, t.customer_master, as_of, months)
