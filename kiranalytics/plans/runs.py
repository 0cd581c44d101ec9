"""Jobs that write: exports, feed round trips, table loads, snapshots and the end-to-end runs.

Like :mod:`kiranalytics.plans.jobs`, each takes ``(spark, base_dir)`` and
returns a DataFrame. Outputs go to a fresh folder under the session's
checkpoint folder unless ``out_dir`` is given; results are read back from
what was written, so the returned rows are what a consumer would see.
"""

from __future__ import annotations

import datetime as dt
import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiranalytics.config import ts
from kiranalytics.operators import maintenance as W
from kiranalytics.operators import quality as Q
from kiranalytics.operators import regions as G
from kiranalytics.operators import relations as J
from kiranalytics.operators import repeat as R
from kiranalytics.operators import trends as M
from kiranalytics.operators import validate as V
from kiranalytics.operators import value as T
from kiranalytics.operators.common import money_sum
from kiranalytics.plans import jobs
from kiranalytics.plans.loads import QUARANTINE, conflicts, load_deliveries, rejects
from kiranalytics.sources import feeds, sinks
from kiranalytics.sources.storage import cut_lineage, scratch_path
from kiranalytics.sources.store import CUSTOMERS, KPIS, ORDERS, Part, Store
from kiranalytics.sources.tables import CUSTOMER_COLUMNS, ORDER_COLUMNS, Tables
from kiranalytics.streaming.daily_ingest import run_daily_ingest

log = logging.getLogger(__name__)

LOAD_AS_OF = "2026-02-01 00:00:00"


def _out(spark, out_dir, name):
    return out_dir or scratch_path(spark, name)


# --- feed files ----------------------------------------------------------------

def parse_customer_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered customer CSV files as raw records; files lacking a required column are logged."""
    ff = Tables(spark, base_dir).feed_files
    failed = feeds.customer_file_failures(ff).collect()
    for r in failed:
        log.warning("customer file %s (%s) lacks columns %s", r.file_name, r.file_id, r.missing_columns)
    return feeds.parse_customer_files(ff)


def parse_order_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered order XML files as raw records; failed files are logged with the reason."""
    ff = Tables(spark, base_dir).feed_files
    for r in feeds.order_file_failures(ff).collect():
        log.warning("order file %s (%s) failed: %s", r.file_name, r.file_id, r.reason)
    return feeds.parse_order_files(ff)


# --- relational round trip -----------------------------------------------------

def relational_roundtrip(spark: SparkSession, base_dir: str, url: str | None = None,
                         properties: dict | None = None) -> DataFrame:
    """Write customers, then orders, to relational tables and read the orders back in parallel.

    Without ``url`` an embedded Derby database in a fresh folder is used
    (in-process, no server). The customers table is read back and must equal
    the stored one.
    """
    t = Tables(spark, base_dir)
    if url is None:
        url = "jdbc:derby:" + scratch_path(spark, "derby") + ";create=true"
        properties = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver", **(properties or {})}
    customers = t.customer_master
    orders = t.order_history
    sinks.jdbc_write(customers, url, "customers", properties)
    sinks.jdbc_write(orders, url, "orders", properties)
    cust_back = sinks.jdbc_read(
        spark, url, "customers",
        "customer_id STRING, customer_name STRING, mobile_number STRING, region STRING, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ", properties=properties,
    )
    diff = customers.exceptAll(cust_back.select(*customers.columns)).count() + cust_back.select(
        *customers.columns).exceptAll(customers).count()
    if diff:
        raise RuntimeError(f"customers table read back with {diff} differing rows")
    bounds = orders.agg(F.min("order_date_time"), F.max("order_date_time")).first()
    predicates = None
    if bounds[0] is not None:
        predicates = sinks.time_range_predicates(
            "order_date_time", bounds[0], bounds[1], spark.sparkContext.defaultParallelism
        )
    back = sinks.jdbc_read(
        spark, url, "orders",
        "order_id STRING, mobile_number STRING, order_date_time TIMESTAMP_NTZ, sku_id STRING, sku_count INT, "
        "total_amount DECIMAL(18,2), created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ",
        predicates=predicates, properties=properties,
    )
    return back.select(*ORDER_COLUMNS, "created_at", "updated_at")


# --- exports -------------------------------------------------------------------

ENRICHED_SCHEMA = (
    "order_id STRING, mobile_number STRING, order_date_time TIMESTAMP_NTZ, sku_id STRING, sku_count INT, "
    "total_amount DECIMAL(18,2), customer_id STRING, customer_name STRING, region STRING, "
    "days_since_order BIGINT, sku_category STRING, order_month STRING, order_year INT"
)


def export_cleaned(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                   as_of=jobs.KPI_AS_OF) -> DataFrame:
    """Clean customers, clean orders and enriched orders as CSV, plus a summary as JSON.

    Returns the enriched-orders CSV read back with its types.
    """
    t = Tables(spark, base_dir)
    root = _out(spark, out_dir, "export_cleaned")
    sinks.write_csv(t.customer_master.select(*CUSTOMER_COLUMNS), posixpath.join(root, "customers"))
    sinks.write_csv(t.order_history.select(*ORDER_COLUMNS), posixpath.join(root, "orders"))
    enriched_path = posixpath.join(root, "enriched_orders")
    sinks.write_csv(J.enrich_orders(t.order_history, t.customer_master, as_of), enriched_path)
    summary = jobs.processing_summary(spark, base_dir)
    sinks.write_json(summary.coalesce(1), posixpath.join(root, "processing_summary"))
    return (
        spark.read.option("header", True).option("quote", '"').option("escape", '"')
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").schema(ENRICHED_SCHEMA).csv(enriched_path)
    )


def kpi_results(spark: SparkSession, base_dir: str, as_of=jobs.KPI_AS_OF) -> dict:
    """Every KPI result of the stored tables, by name.

    Results that others are made from are written once and read back.
    """
    t = Tables(spark, base_dir)
    o, c = t.order_history, t.customer_master
    totals = cut_lineage(R.mobile_order_totals(o), "order_totals")
    rep = cut_lineage(R.repeat_customers(o, c), "repeat_customers")
    monthly = cut_lineage(M.monthly_trends(o), "monthly_trends")
    regional = cut_lineage(G.regional_revenue(o, c), "regional_revenue")
    spend = cut_lineage(T.customer_spend(o, c, as_of), "customer_spend")
    th = T.segment_thresholds(spend)
    segments = cut_lineage(T.customer_segments(spend, th), "customer_segments")
    churn = cut_lineage(T.churn_risk(o, c, as_of), "churn_risk")
    rep_table = R.repeat_customers_of(totals, c)
    regional_table = G.regional_revenue_of(totals, c)
    monthly_table = cut_lineage(M.monthly_trends_table(o), "monthly_trends_table")
    top_sp = cut_lineage(T.top_spenders_table(o, c, as_of), "top_spenders_table")
    return {
        "repeat_customers": rep,
        "repeat_summary": R.repeat_summary(rep, c),
        "repeat_by_region": R.repeat_by_region(rep),
        "monthly_trends": monthly,
        "trend_summary": M.trend_summary(monthly),
        "growth_metrics": M.growth_metrics(monthly),
        "quarterly_trends": M.quarterly_trends(o),
        "regional_revenue": regional,
        "top_regions": G.top_regions(regional),
        "revenue_gini": G.revenue_gini(regional),
        "revenue_diversity": G.revenue_diversity(regional),
        "regional_spread": G.regional_spread(regional),
        "region_peak_month": G.region_peak_month(o, c),
        "customer_spend": spend,
        "top_customers": T.top_customers(spend),
        "spending_summary": T.spending_summary(spend),
        "top_decile_share": T.top_decile_share(spend),
        "customer_segments": segments,
        "segment_stats": T.segment_stats(segments, th),
        "window_info": T.window_info(o, as_of),
        "churn_risk": churn,
        "segment_by_region": T.segment_by_region(segments),
        "compare_regions": G.compare_regions(regional, "North", "South"),
        "customer_trajectory": T.customer_trajectory(o),
        "trajectory_summary": T.trajectory_summary(o, c),
        "latest_month_growth": M.latest_month_growth(monthly_table),
        "regional_summary_table": G.regional_summary_table(regional_table),
        "churn_summary": T.churn_summary(churn),
        "repeat_customers_table": rep_table,
        "repeat_summary_table": R.repeat_summary_table(rep_table),
        "monthly_trends_table": monthly_table,
        "regional_revenue_table": regional_table,
        "top_spenders_table": top_sp,
        "top_spenders_summary_table": T.top_spenders_summary_table(top_sp),
    }


SUMMARY_RESULTS = ("repeat_summary", "trend_summary", "regional_spread", "spending_summary", "top_decile_share",
                   "revenue_gini", "revenue_diversity", "window_info", "repeat_summary_table")


def _inventory(spark, paths: dict, fmt: str) -> DataFrame:
    rows = []
    for name, path in paths.items():
        reader = spark.read.option("header", True) if fmt == "csv" else spark.read
        n = (reader.csv(path) if fmt == "csv" else reader.json(path)).count()
        rows.append((name, path, n))
    return spark.createDataFrame(rows, "result string, path string, rows bigint")


def export_kpis_json(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     as_of=jobs.KPI_AS_OF) -> DataFrame:
    """Every KPI result as JSON (one folder per result) plus one combined summary document.

    The combined document nests the one-row summaries and the quality
    report of the raw feeds; per-customer results stay in their own files.
    Returns the combined document read back.
    """
    root = _out(spark, out_dir, "export_kpis_json")
    results = kpi_results(spark, base_dir, as_of)
    sinks.export_tables(results, posixpath.join(root, "kpis"), fmt="json")
    orders, customers, known = jobs.feed_keys(spark, base_dir)
    integrity = J.key_integrity(orders, known)
    report = Q.quality_report(customers, orders, integrity)
    parts = {name: results[name] for name in SUMMARY_RESULTS}
    parts["data_summary"] = Q.table_stats(*(getattr(Tables(spark, base_dir), n) for n in ("customer_master", "order_history", "kpi_summary")))
    parts["quality_report"] = report
    parts["quality_score"] = Q.quality_score(report)
    combined = spark.range(1).select(
        F.lit(dt.datetime.now().isoformat(timespec="seconds")).alias("generated_at"),
        *[df.select(F.struct("*")).limit(1).scalar().alias(name) for name, df in parts.items()],
    )
    path = posixpath.join(root, "combined")
    sinks.write_json(combined.coalesce(1), path)
    return spark.read.json(path)


def export_kpis_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    as_of=jobs.KPI_AS_OF) -> DataFrame:
    """Every KPI result as CSV, nested cells as JSON text; returns the written files and row counts."""
    root = _out(spark, out_dir, "export_kpis_csv")
    paths = sinks.export_tables(kpi_results(spark, base_dir, as_of), root, fmt="csv")
    return _inventory(spark, paths, "csv")


def write_feeds(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored tables written back in the feed formats and read back through validation.

    Raises when the customers CSV does not read back equal to the stored
    customers. Returns the validated orders read back from the XML.
    """
    t = Tables(spark, base_dir)
    root = _out(spark, out_dir, "write_feeds")
    cpath, opath = posixpath.join(root, "customers"), posixpath.join(root, "orders")
    sinks.write_customer_feed(t.customer_master, cpath)
    sinks.write_order_feed(t.order_history, opath)
    cust_back, orders_back = sinks.read_back_feeds(spark, cpath, opath)
    stored = t.customer_master.select(*CUSTOMER_COLUMNS)
    back = cust_back.select(*CUSTOMER_COLUMNS)
    diff = stored.exceptAll(back).count() + back.exceptAll(stored).count()
    if diff:
        raise RuntimeError(f"customers CSV read back with {diff} differing rows")
    clean = V.clean_orders(orders_back)
    return clean.select(*ORDER_COLUMNS)


# --- table maintenance -----------------------------------------------------------

def _store(spark, base_dir, out_dir, name) -> Store:
    """The maintained tables under ``out_dir``, as the last run left them, or new ones."""
    return Store(spark, _out(spark, out_dir, name), base_dir)


def upsert_customers(spark: SparkSession, base_dir: str, as_of=LOAD_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Cleaned customer feed rows upserted into the stored customers; conflicts quarantined.

    Only the changed customers are written, as a layer over the table. Returns the table after the load.
    """
    store = _store(spark, base_dir, out_dir, "upsert_customers")
    t = Tables(spark, base_dir)
    load_deliveries(store, t.customer_rows, t.order_rows.limit(0), as_of)
    return store.customers()


def upsert_orders(spark: SparkSession, base_dir: str, as_of=LOAD_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Cleaned order lines upserted into the stored orders after the customer upsert.

    Orders of unknown customers are quarantined. Only months that gain or lose an order
    are written. Returns the table after the load.
    """
    store = _store(spark, base_dir, out_dir, "upsert_orders")
    t = Tables(spark, base_dir)
    load_deliveries(store, t.customer_rows, t.order_rows, as_of)
    return store.orders()


def apply_retention(spark: SparkSession, base_dir: str, as_of=jobs.KPI_AS_OF, days_to_keep: int = 365,
                    out_dir: str | None = None) -> DataFrame:
    """Stored orders older than the retention period removed; the count removed is logged."""
    store = _store(spark, base_dir, out_dir, "apply_retention")
    parts, removed = store.drop_orders_before(ts(as_of) - dt.timedelta(days=days_to_keep))
    store.commit(**{ORDERS: parts})
    log.info("retention removes %d orders before %s minus %d days", removed, as_of, days_to_keep)
    return store.orders()


def kpi_snapshot(spark: SparkSession, base_dir: str, as_of=jobs.KPI_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Today's four table-path KPIs appended to the snapshot table; returns the rows appended.

    They are put together from sums per month and mobile, which are kept: a later snapshot
    reads only orders of months that changed since, and of the last 30 days.
    """
    store = _store(spark, base_dir, out_dir, "kpi_snapshot")
    sums, parts = store.sum_orders()
    totals = sums.groupBy("mobile_number").agg(
        F.sum("order_count").cast("bigint").alias("order_count"), money_sum(F.sum("total_spent")).alias("total_spent"))
    c, stored = store.customers(), store.read_all(KPIS)
    recent = store.orders(since=ts(as_of) - dt.timedelta(days=30))
    rows = [
        W.kpi_rows("repeat_customers", R.repeat_customers_of(totals, c), "total_spent",
                   [F.desc("order_count"), "customer_id"], as_of),
        W.kpi_rows("monthly_trends", M.monthly_trends_of(sums), "total_revenue", ["year", "month"], as_of),
        W.kpi_rows("regional_revenue", G.regional_revenue_of(totals, c), "total_revenue",
                   [F.desc("total_revenue"), "region"], as_of),
        W.kpi_rows("top_spenders", T.top_spenders_table(recent, c, as_of), "recent_total_spent", ["rank"], as_of),
    ]
    new = cut_lineage(W.kpi_snapshot(stored, rows, as_of), "kpi_snapshot_rows")
    store.commit(**parts, **{KPIS: store.append(KPIS, new)})
    return new


def files_to_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full refresh: stored tables replaced by the cleaned, key-checked raw feeds.

    Customers load first into an empty table, then orders checked against
    them. Rejected and conflicting rows are quarantined. The four
    table-path KPIs run on the new tables as a check. Returns the new orders.
    """
    t = Tables(spark, base_dir)
    load_time = dt.datetime.now().replace(microsecond=0)
    store = _store(spark, base_dir, out_dir, "files_to_tables")
    nobody, nothing = t.customer_master.limit(0), t.order_history.limit(0)
    vc = cut_lineage(V.validate_customers(t.customer_rows), "full_refresh_customers")
    vo = cut_lineage(V.validate_orders(t.order_rows), "full_refresh_orders")
    customers, taken = W.upsert_customers(nobody, V.passing(vc), nothing, load_time)
    path = store.write(CUSTOMERS, customers)
    customers = spark.read.parquet(path)
    orders, unknown = W.upsert_orders(nothing, V.passing(vo), customers, load_time)
    refused = rejects(vc, "customers").unionByName(rejects(vo, "orders")).unionByName(
        conflicts(taken, "customers")).unionByName(conflicts(unknown, "orders"))
    store.commit(**{CUSTOMERS: [Part(path)], ORDERS: store.write_months(orders), QUARANTINE: store.append(QUARANTINE, refused)})
    orders = store.orders()
    checks = {
        "repeat_customers": R.repeat_customers_table(orders, customers),
        "monthly_trends": M.monthly_trends_table(orders),
        "regional_revenue": G.regional_revenue_table(orders, customers),
        "top_spenders": T.top_spenders_table(orders, customers, load_time),
    }
    for name, df in checks.items():
        log.info("check after load: %s has %d rows", name, df.count())
    return orders


def daily_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Each delivery of the raw feeds streamed and upserted into the stored tables; returns the final orders."""
    store = _store(spark, base_dir, out_dir, "daily_ingest")
    run_daily_ingest(spark, base_dir, store, posixpath.join(store.root, "_checkpoint"), as_of)
    return store.orders()


# --- end-to-end runs ---------------------------------------------------------------

SHOWN_ROWS = 10


def _run_report(spark: SparkSession, root: str, results: dict) -> DataFrame:
    """Write every result whole and report on it: whether it succeeded, its rows, and the first of them as JSON.

    ``results`` has a function per name. One that fails is reported with its error,
    and the others still run.
    """
    rows = []
    for name, make in results.items():
        path = posixpath.join(root, name)
        try:
            make().write.mode("error").parquet(path)
            back = spark.read.parquet(path)
            shown = [r[0] for r in back.limit(SHOWN_ROWS).select(F.to_json(F.struct("*"))).collect()]
            rows.append((name, True, back.count(), f"[{','.join(shown)}]", None))
        except Exception as e:
            log.exception("%s failed", name)
            rows.append((name, False, None, None, str(e)[:500]))
    return spark.createDataFrame(rows, "result string, succeeded boolean, rows bigint, values string, error string")


def files_to_kpis(spark: SparkSession, base_dir: str, as_of=LOAD_AS_OF, out_dir: str | None = None) -> DataFrame:
    """File path end to end: raw feeds cleaned and key-checked, then the four KPI families.

    KPIs run over the cleaned feed customers and the order lines of known
    customers (the last row per customer id). Returns one row per result with its
    values, including the data summary.
    """
    vc, vo, _ = jobs.validated_feeds(spark, base_dir)
    customers = W.last_per_key(V.passing(vc), "customer_id", ["customer_name", "mobile_number", "region"]).drop("pos")
    known = J.known_mobiles(customers)
    orders = V.passing(vo).join(known, "mobile_number", "left_semi")
    return _run_report(spark, _out(spark, out_dir, "files_to_kpis"), {
        "repeat_customers": lambda: R.repeat_customers(orders, customers),
        "repeat_summary": lambda: R.repeat_summary(R.repeat_customers(orders, customers), customers),
        "monthly_trends": lambda: M.monthly_trends(orders),
        "trend_summary": lambda: M.trend_summary(M.monthly_trends(orders)),
        "regional_revenue": lambda: G.regional_revenue(orders, customers),
        "top_customers": lambda: T.top_customers(T.customer_spend(orders, customers, as_of)),
        "key_integrity": lambda: J.key_integrity(V.passing(vo), known),
        "data_summary": lambda: Q.dataset_summary(customers, orders),
    })


def tables_to_kpis(spark: SparkSession, base_dir: str, as_of=jobs.KPI_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Table path end to end: the four table-path KPI families and the database summary, with their values."""
    t = Tables(spark, base_dir)
    o, c = t.order_history, t.customer_master
    return _run_report(spark, _out(spark, out_dir, "tables_to_kpis"), {
        "repeat_customers": lambda: R.repeat_customers_table(o, c),
        "repeat_summary": lambda: R.repeat_summary_table(R.repeat_customers_table(o, c)),
        "monthly_trends": lambda: M.monthly_trends_table(o),
        "latest_month_growth": lambda: M.latest_month_growth(M.monthly_trends_table(o)),
        "regional_revenue": lambda: G.regional_revenue_table(o, c),
        "top_spenders": lambda: T.top_spenders_table(o, c, as_of),
        "database_summary": lambda: Q.table_stats(c, o, t.kpi_summary),
    })


def nightly_run(spark: SparkSession, base_dir: str, as_of=LOAD_AS_OF, days_to_keep: int = 365,
                out_dir: str | None = None) -> DataFrame:
    """The nightly jobs on the maintained tables: load customers and orders, apply retention, record the KPIs.

    Each job starts from the tables that the one before it published under
    ``out_dir``. Returns the appended KPI rows.
    """
    root = _out(spark, out_dir, "nightly_run")
    upsert_orders(spark, base_dir, as_of, root)
    apply_retention(spark, base_dir, as_of, days_to_keep, root)
    appended = kpi_snapshot(spark, base_dir, as_of, root)
    return appended.select("kpi_name", "calculation_date", "parameters", "result_count", "result_value")
