"""Each KPI job equals the same result computed by DuckDB SQL, on the sample tables and on the odd tables."""

import pytest

from helpers import assert_same_rows, duck
from kiranalytics.operators import quality, regions, relations, repeat, reports, trends, validate, value
from kiranalytics.plans import jobs

CASES = [
    (jobs.repeat_customers, repeat.REPEAT_CUSTOMERS_SQL, ["mobile_number"]),
    (jobs.repeat_summary, repeat.REPEAT_SUMMARY_SQL, None),
    (jobs.repeat_by_region, repeat.REPEAT_BY_REGION_SQL, ["region"]),
    (jobs.repeat_customers_table, repeat.REPEAT_CUSTOMERS_TABLE_SQL, ["customer_id"]),
    (jobs.repeat_summary_table, repeat.REPEAT_SUMMARY_TABLE_SQL, None),
    (jobs.monthly_trends, trends.MONTHLY_TRENDS_SQL, ["period"]),
    (jobs.quarterly_trends, trends.QUARTERLY_TRENDS_SQL, ["quarter"]),
    (jobs.monthly_trends_table, trends.MONTHLY_TRENDS_TABLE_SQL, ["year", "month"]),
    (jobs.sku_category_revenue, trends.SKU_CATEGORY_REVENUE_SQL, ["sku_category", "period"]),
    (jobs.regional_revenue, regions.REGIONAL_REVENUE_SQL, ["region"]),
    (jobs.region_peak_month, regions.REGION_PEAK_MONTH_SQL, ["region"]),
    (jobs.regional_revenue_table, regions.REGIONAL_REVENUE_TABLE_SQL, ["region"]),
    (jobs.customer_spend, value.CUSTOMER_SPEND_SQL, ["mobile_number"]),
    (jobs.top_customers, value.TOP_CUSTOMERS_SQL, ["rank"]),
    (jobs.spending_summary, value.SPENDING_SUMMARY_SQL, None),
    (jobs.top_decile_share, value.TOP_DECILE_SHARE_SQL, None),
    (jobs.customer_segments, value.CUSTOMER_SEGMENTS_SQL, ["mobile_number"]),
    (jobs.window_info, value.WINDOW_INFO_SQL, None),
    (jobs.churn_risk, value.CHURN_RISK_SQL, ["mobile_number"]),
    (jobs.churn_summary, value.CHURN_SUMMARY_SQL, ["risk_level"]),
    (jobs.top_spenders_table, value.TOP_SPENDERS_TABLE_SQL, ["rank"]),
    (jobs.trajectory_summary, value.TRAJECTORY_SUMMARY_SQL, ["mobile_number"]),
    (jobs.customer_trajectory, value.CUSTOMER_TRAJECTORY_SQL, ["mobile_number", "seq"]),
    (jobs.customer_order_gaps, value.CUSTOMER_ORDER_GAPS_SQL, ["mobile_number"]),
    (jobs.enrich_orders, relations.ENRICH_ORDERS_SQL, None),
    (jobs.orders_in_calendar_window, relations.ORDERS_IN_CALENDAR_WINDOW_SQL, ["order_id"]),
    (jobs.orders_since_cutoff, relations.ORDERS_SINCE_CUTOFF_SQL, ["order_id"]),
    (jobs.order_calendar, relations.ORDER_CALENDAR_SQL, ["order_id"]),
    (jobs.customers_without_orders, relations.CUSTOMERS_WITHOUT_ORDERS_SQL, ["customer_id"]),
    (jobs.table_stats, quality.TABLE_STATS_SQL, None),
    (jobs.customer_mix, quality.CUSTOMER_MIX_SQL, None),
    (jobs.dataset_summary, quality.DATASET_SUMMARY_SQL, ["region"]),
    (jobs.top_regions, regions.TOP_REGIONS_SQL, ["metric", "rank"]),
    (jobs.revenue_gini, regions.REVENUE_GINI_SQL, None),
    (jobs.revenue_diversity, regions.REVENUE_DIVERSITY_SQL, None),
    (jobs.regional_spread, regions.REGIONAL_SPREAD_SQL, None),
    (jobs.compare_regions, regions.COMPARE_REGIONS_SQL, ["metric"]),
    (jobs.regional_summary_table, regions.REGIONAL_SUMMARY_TABLE_SQL, None),
    (jobs.segment_by_region, value.SEGMENT_BY_REGION_SQL, ["region", "segment"]),
    (jobs.top_spenders_summary_table, value.TOP_SPENDERS_SUMMARY_TABLE_SQL, ["region"]),
    (jobs.top_repeat_spenders, reports.TOP_REPEAT_SPENDERS_SQL, ["rank"]),
    (jobs.spend_trendline, reports.SPEND_TRENDLINE_SQL, None),
    (jobs.mask_contacts, validate.MASK_CONTACTS_SQL, ["customer_id"]),
    (jobs.trend_summary, trends.TREND_SUMMARY_SQL, None),
    (jobs.latest_month_growth, trends.LATEST_MONTH_GROWTH_SQL, None),
    (jobs.growth_metrics, trends.GROWTH_METRICS_SQL, ["metric"]),
    (jobs.segment_stats, value.SEGMENT_STATS_SQL, ["segment"]),
    (jobs.cohort_region_mix, reports.COHORT_REGION_MIX_SQL, ["cohort", "region"]),
    (jobs.dashboard_metrics, reports.DASHBOARD_METRICS_SQL, None),
    (jobs.order_count_histogram, reports.ORDER_COUNT_HISTOGRAM_SQL, ["bin"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql, keys):
    import os

    base = os.path.join(data_root, folder)
    assert_same_rows(job(spark, base), duck(base), sql, keys)
