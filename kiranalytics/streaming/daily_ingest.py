"""Incremental daily load as a Structured Streaming query.

The raw customer and order records are read as file streams and unioned.
Each micro-batch is loaded delivery by delivery in ascending ``delivery_date``:
the delivery's customers first, then its orders, checked against the customers
known after that step. No watermark is used: late orders and corrections are
applied whenever they arrive.

Exactly-once effect: the stream's checkpoint records which input was
processed, and the store keeps the positions of all applied rows, in the same
commit as the tables that they changed. A replayed micro-batch or a delivery sent
again finds its rows there and changes nothing.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiranalytics.plans.loads import load_deliveries
from kiranalytics.sources.store import Store
from kiranalytics.sources.tables import SCHEMAS

RAW_COLUMNS = ["customer_id", "customer_name", "mobile_number", "region",
               "order_id", "order_date_time", "sku_id", "sku_count", "total_amount"]


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _stream(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """A file stream over one raw table, whether stored as a folder or as a single file."""
    path = posixpath.join(base_dir.rstrip("/"), f"{table}.parquet")
    reader = spark.readStream.schema(SCHEMAS[table])
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(base_dir)


def delivery_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both raw feeds as one stream of all-text records tagged with their feed."""
    cust = _stream(spark, base_dir, "customer_rows").withColumn("feed", F.lit("customers"))
    orders = _stream(spark, base_dir, "order_rows").withColumn("feed", F.lit("orders"))
    both = cust.unionByName(orders, allowMissingColumns=True)
    return both.select("feed", "delivery_date", "source_file", "line_no", *RAW_COLUMNS)


def run_daily_ingest(spark: SparkSession, base_dir: str, store: Store, checkpoint: str, as_of=None,
                     timeout: int | None = None) -> None:
    """Load every available delivery of the raw feeds in ``base_dir`` into the store.

    Runs with ``Trigger.AvailableNow`` so it processes what has arrived and
    stops; running it again resumes from the checkpoint. With a ``timeout`` in
    seconds, a load that takes longer is stopped and raises.
    """
    def load(batch: DataFrame, _: int) -> None:
        stamp = as_of or dt.datetime.now().replace(microsecond=0)
        load_deliveries(store, batch.where("feed = 'customers'"), batch.where("feed = 'orders'"), stamp, each_delivery=True)

    query = (
        delivery_stream(spark, base_dir).writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    ended = query.awaitTermination(timeout)
    if timeout is not None and not ended:
        query.stop()
        raise TimeoutError(f"the load did not end within {timeout} seconds; the next run goes on from its last commit")
    if query.exception() is not None:
        raise query.exception()
