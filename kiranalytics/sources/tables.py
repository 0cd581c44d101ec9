"""Readers for the stored tables and the raw feed records.

Tables are Parquet folders named after the table. Reading selects columns by
name with a fixed schema, so scans prune columns and push filters down.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession

CUSTOMER_MASTER = "customer_id string, customer_name string, mobile_number string, region string, " \
    "created_at timestamp_ntz, updated_at timestamp_ntz"
ORDER_HISTORY = "order_id string, mobile_number string, order_date_time timestamp_ntz, sku_id string, " \
    "sku_count int, total_amount decimal(18,2), created_at timestamp_ntz, updated_at timestamp_ntz"
CUSTOMER_ROWS = "delivery_date date, source_file string, line_no int, customer_id string, " \
    "customer_name string, mobile_number string, region string"
ORDER_ROWS = "delivery_date date, source_file string, line_no int, order_id string, mobile_number string, " \
    "order_date_time string, sku_id string, sku_count string, total_amount string"
FEED_FILES = "file_id bigint, file_name string, feed string, delivery_date date, received_at timestamp_ntz, " \
    "content string"
KPI_SUMMARY = "id int, kpi_name string, calculation_date timestamp_ntz, parameters string, result_count int, " \
    "result_value double, result_json string, created_at timestamp_ntz"

SCHEMAS = {
    "customer_master": CUSTOMER_MASTER,
    "order_history": ORDER_HISTORY,
    "customer_rows": CUSTOMER_ROWS,
    "order_rows": ORDER_ROWS,
    "feed_files": FEED_FILES,
    "kpi_summary": KPI_SUMMARY,
}

ORDER_COLUMNS = ["order_id", "mobile_number", "order_date_time", "sku_id", "sku_count", "total_amount"]
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "mobile_number", "region"]


def table_path(base_dir: str, name: str) -> str:
    return posixpath.join(base_dir.rstrip("/"), f"{name}.parquet")


def read_typed(spark: SparkSession, name: str, *paths: str) -> DataFrame:
    """Rows of the table ``name`` at ``paths``, with its declared column types."""
    df = spark.read.parquet(*paths)
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    cols = [part.strip().split(" ", 1) for part in re.split(r",(?![^(]*\))", schema)]
    return df.selectExpr(*[f"cast(`{c}` as {t}) as `{c}`" for c, t in cols])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table from ``base_dir`` with its declared column types."""
    return read_typed(spark, name, table_path(base_dir, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
