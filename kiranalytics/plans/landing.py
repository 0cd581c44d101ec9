"""Load a landing folder of delivered files and report what became of each file."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiranalytics.operators import validate as V
from kiranalytics.sources.landing import parse_landing_files, read_landing_files
from kiranalytics.sources.storage import cut_lineage, scratch_path

FILE = ["file_id", "file_name"]


def _validated(files: DataFrame, feed: str, validate) -> DataFrame:
    """Validated records of one feed with the file they came from."""
    rows = files.select(F.struct(*FILE).alias("source_file"), F.inline(feed))
    return cut_lineage(validate(rows), f"landed-{feed}").select("source_file.*", "*").drop("source_file")


def load_landing_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Check, parse and clean every file of a landing folder, and store what it delivers.

    Returns one row per file. A file fails with the first ``reason`` that applies: its form
    can't be read (see :func:`parse_landing_files`), or 'no valid records'. ``records`` are
    those read, ``valid_records`` those that pass every rule of their feed, and ``errors``
    the failed rules. No file's row depends on another file.

    Written below ``out_dir``, which must not hold them yet (by default a fresh folder):
    the valid records as ``customers`` and ``orders``, the failed rules of the others as
    ``quarantine``, each with its file; all files' rows as ``files``, and those of the
    failed ones as ``failed_files``.
    """
    root = out_dir or scratch_path(spark, "load_landing_folder")
    files = cut_lineage(parse_landing_files(read_landing_files(spark, folder)), "landed-files")
    feeds = {
        "customers": _validated(files, "customers", V.validate_customers),
        "orders": _validated(files, "orders", V.validate_orders),
    }
    counts, rejects = [], []
    for feed, rows in feeds.items():
        rows.where(F.size("errors") == 0).drop("errors").write.parquet(posixpath.join(root, feed))
        rejects.append(rows.select(F.lit(feed).alias("feed"), *FILE, "line_no", F.inline("errors")))
        counts.append(rows.groupBy("file_id").agg(
            F.count_if(F.size("errors") == 0).alias("valid_records"), F.sum(F.size("errors")).alias("errors")
        ))
    rejects[0].unionByName(rejects[1]).write.parquet(posixpath.join(root, "quarantine"))

    counted = files.join(counts[0].unionByName(counts[1]), "file_id", "left").fillna(0, ["valid_records", "errors"])
    records = F.greatest(F.size(F.coalesce("customers", F.array())), F.size(F.coalesce("orders", F.array())))
    reason = F.coalesce("reason", F.when(F.col("valid_records") == 0, F.lit("no valid records")))
    report = counted.select(
        *FILE, "feed", F.when(reason.isNull(), F.lit("loaded")).otherwise(F.lit("failed")).alias("status"), reason.alias("reason"),
        records.cast("long").alias("records"), "valid_records", "errors",
    )
    report.write.parquet(posixpath.join(root, "files"))
    report = spark.read.parquet(posixpath.join(root, "files"))
    report.where("status = 'failed'").write.parquet(posixpath.join(root, "failed_files"))
    return report
