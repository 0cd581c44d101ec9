"""Exports and feed writers read back equal to what they wrote."""

import os

from kiranalytics.plans import jobs, runs
from kiranalytics.sources.tables import Tables


def test_enriched_csv_reads_back_equal(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    back = runs.export_cleaned(spark, base)
    want = jobs.enrich_orders(spark, base)
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_order_feed_round_trip(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    back = runs.write_feeds(spark, base)
    stored = jobs.orders_since_cutoff(spark, base, as_of="1900-01-31 00:00:00")
    assert back.count() == stored.count()
    assert back.exceptAll(stored).count() == 0


def test_results_made_from_others_do_not_read_the_orders_again(spark, data_root):
    results = runs.kpi_results(spark, os.path.join(data_root, "sf0.001"))
    for name in ("repeat_summary", "trend_summary", "revenue_gini", "segment_by_region", "churn_summary", "latest_month_growth",
                 "regional_summary_table", "repeat_summary_table", "top_spenders_summary_table"):
        assert not [path for path in results[name].inputFiles() if "order_history" in path], name


def test_relational_round_trip_is_exact(spark, data_root):
    from kiranalytics.sources.tables import Tables

    base = os.path.join(data_root, "sf0.001")
    back = runs.relational_roundtrip(spark, base)
    stored = Tables(spark, base).order_history
    assert back.schema.simpleString() == stored.schema.simpleString()
    assert back.count() == stored.count()
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0


def test_full_refresh_laws(spark, data_root):
    import tempfile

    from pyspark.sql import functions as F

    from kiranalytics.sources.store import Store

    base = os.path.join(data_root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "refresh")
    orders = runs.files_to_tables(spark, base, out_dir=out)
    customers = Store(spark, out, base).customers()
    assert orders.groupBy("order_id").count().filter(F.col("count") > 1).count() == 0
    assert customers.groupBy("mobile_number").count().filter(F.col("count") > 1).count() == 0
    assert orders.join(customers, "mobile_number", "left_anti").count() == 0
