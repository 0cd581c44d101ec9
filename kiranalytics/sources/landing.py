"""Read a landing folder: delivered customer CSV and order XML files, each judged on its own.

Every delivery has its own folder, so the same file may arrive twice:
``<folder>/feed=customers/file_id=17/customers_20251202.csv``. As in all folders that
Spark reads, names that start with a dot or an underscore are left out, so a file can be
written under such a name first and renamed when it is complete.

A file is read whole by one task; many small files share a task.
"""

from __future__ import annotations

import csv
import io
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiranalytics.sources.feeds import CUSTOMER_COLUMNS, ORDER_COLUMNS, order_file_records

_DELIVERY = r"/feed=([^/]+)/file_id=(\d+)/([^/]+)$"
_CUSTOMERS = "array<struct<line_no:int," + ",".join(f"{c}:string" for c in CUSTOMER_COLUMNS) + ">>"
_ORDERS = "array<struct<line_no:int," + ",".join(f"{c}:string" for c in ORDER_COLUMNS) + ">>"


def _delivery() -> list[Column]:
    """What the path of a file tells about it."""
    part = [F.regexp_extract("path", _DELIVERY, i) for i in (1, 2, 3)]
    return [part[1].cast("long").alias("file_id"), part[2].alias("file_name"), part[0].alias("feed")]


def read_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered file: ``file_id``, ``file_name``, ``feed`` and ``content``.

    Bytes that are not UTF-8 become replacement characters. Spark's scans pass over empty
    files, so those are added from the listing that the scan made.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    listed = spark.createDataFrame([(unquote(path),) for path in files.inputFiles()], "path string")
    texts = files.select(*_delivery(), F.make_valid_utf8(F.col("content").cast("string")).alias("content"))
    empty = listed.select(*_delivery(), F.lit("").alias("content")).join(files.where("length > 0").select(_delivery()[0]), "file_id", "left_anti")
    return texts.unionByName(empty)


def customer_csv_records(content: str) -> list[dict] | None:
    """Records of one customer file as texts, or None if its header lacks a required column.

    The header's delimiter is a comma or a semicolon. Quoted values may hold delimiters,
    doubled quotes and line breaks; ``line_no`` is the line on which a record starts. Rows
    whose fields are all blank are left out, and a short row has nulls at its end.
    """
    content = content.removeprefix("﻿")
    header = content.split("\n", 1)[0]
    csv.field_size_limit(max(len(content), 1))
    rows = csv.reader(io.StringIO(content, newline=""), delimiter=";" if ";" in header and "," not in header else ",")
    names = [name.strip() for name in next(rows, [])]
    if not set(CUSTOMER_COLUMNS) <= set(names):
        return None
    at = {c: names.index(c) for c in CUSTOMER_COLUMNS}
    records, line = [], rows.line_num + 1
    for row in rows:
        if any(field.strip() for field in row):
            records.append({"line_no": line} | {c: row[i] if i < len(row) else None for c, i in at.items()})
        line = rows.line_num + 1
    return records


def _customer_records(content: pd.Series) -> pd.Series:
    return content.map(customer_csv_records)


def parse_landing_files(files: DataFrame) -> DataFrame:
    """One row per file: ``file_id``, ``file_name``, ``feed``, ``reason``, ``customers`` and ``orders``.

    ``reason`` tells why a file can't be read: 'missing columns' for CSV; 'malformed', 'wrong
    root' or 'no orders' for XML. Otherwise it is null, and the file's records are in the
    array of its feed.
    """
    records = F.pandas_udf(_customer_records, _CUSTOMERS)
    customers = files.where("feed = 'customers'").select("file_id", "file_name", "feed", records("content").alias("customers"))
    customers = customers.withColumns({
        "reason": F.when(F.col("customers").isNull(), F.lit("missing columns")),
        "orders": F.lit(None).cast(_ORDERS),
    })
    orders = order_file_records(files).select(
        "file_id", "file_name", F.lit("orders").alias("feed"), F.lit(None).cast(_CUSTOMERS).alias("customers"),
        F.col("failure").alias("reason"), F.when(F.col("failure").isNull(), F.col("orders")).cast(_ORDERS).alias("orders"),
    )
    return customers.unionByName(orders)
