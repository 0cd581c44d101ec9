"""Maintained tables: what a run publishes, and where the next run starts.

A table consists of parts, each a folder that is written once and never changed. One
commit lists the parts of all tables in a single file, so readers see all changes of a
run or none, and what a failed run left behind is never read. A table that was not yet
published consists of the stored table it starts from.

- Customers are a base and change layers over it; a row in a later layer replaces the
  row with its key. After ``MOST_LAYERS`` layers the table is written as a whole.
- Orders are one part per calendar month with its first and last order time. A change
  writes only the months that gain or lose an order; a time window reads only its months.
- Order sums have a part per part of the orders, which names it as its source, so only
  months that changed are summed again.
- Other tables only grow, by one part per run.

One run at a time may write to a store.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from collections.abc import Iterable
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiranalytics.operators.common import MONTH_SUMS, month_sums, ts_lit
from kiranalytics.sources.sinks import path_exists
from kiranalytics.sources.tables import SCHEMAS, read_typed, table_path

MOST_LAYERS = 16

UNDATED = "undated"

CUSTOMERS, ORDERS, KPIS, ORDER_SUMS = "customer_master", "order_history", "kpi_summary", "order_sums"

_COMMIT = "number long, table string, place int, path string, month string, rows long, " \
    "first timestamp_ntz, last timestamp_ntz, source string"


@dataclass(frozen=True)
class Part:
    """A folder of rows. With a ``month``, only that month's rows in it count; ``source`` is the part it was summed from."""

    path: str | None
    month: str | None = None
    rows: int | None = None
    first: dt.datetime | None = None
    last: dt.datetime | None = None
    source: str | None = None

    @property
    def is_month_folder(self) -> bool:
        return self.month is not None and self.path.endswith(f"/order_month={self.month}")


def month_of(time: Column | str) -> Column:
    """The calendar month as ``yyyy-MM``, or ``undated`` for a null time."""
    return F.coalesce(F.date_format(time, "yyyy-MM"), F.lit(UNDATED))


def _in_months(months: Iterable[str]) -> Column:
    """Whether an order time lies in one of the months, as ranges that reach the scan."""
    ranges: list[list[dt.datetime]] = []
    for month in sorted(set(months) - {UNDATED}):
        start = dt.datetime.strptime(month, "%Y-%m")
        end = (start + dt.timedelta(days=32)).replace(day=1)
        if ranges and ranges[-1][1] == start:
            ranges[-1][1] = end
        else:
            ranges.append([start, end])
    time = F.col("order_date_time")
    tests = [(time >= ts_lit(a)) & (time < ts_lit(b)) for a, b in ranges]
    tests += [time.isNull()] if UNDATED in months else []
    return reduce(Column.__or__, tests, F.lit(False))


class Store:
    """The maintained tables under ``root``, which start from the stored tables in ``base_dir``."""

    def __init__(self, spark: SparkSession, root: str, base_dir: str):
        self.spark, self.root, self.base_dir = spark, root, base_dir
        self._log = posixpath.join(root, "_commits")

    # --- commits

    def _last_commit(self) -> tuple[int, dict[str, list[Part]]]:
        if not path_exists(self.spark, self._log):
            return 0, {}
        log = self.spark.read.schema(_COMMIT).parquet(self._log)
        number = log.agg(F.max("number")).first()[0]
        tables: dict[str, list[Part]] = {}
        for row in log.where(F.col("number") == number).orderBy("table", "place").collect():  # one row per part
            parts = tables.setdefault(row.table, [])
            if row.path is not None:
                parts.append(Part(row.path, row.month, row.rows, row["first"], row.last, row.source))
        return number, tables

    def parts(self, table: str) -> list[Part]:
        """The parts of a table as last published, or those of the stored table."""
        found = self._last_commit()[1].get(table)
        if found is not None:
            return found
        path = table_path(self.base_dir, table)
        if table == ORDERS:
            return self._months(read_typed(self.spark, ORDERS, path), lambda month: path)
        return [Part(path)] if table in SCHEMAS else []

    def commit(self, **tables: list[Part]) -> None:
        """Publish the given parts; tables that are not named keep theirs. A table without parts is listed as empty."""
        number, known = self._last_commit()
        rows = [(number + 1, table, i, *astuple(part)) for table, parts in (known | tables).items()
                for i, part in enumerate(parts or [Part(None)])]
        self.spark.createDataFrame(rows, _COMMIT).coalesce(1).write.mode("append").parquet(self._log)

    def write(self, table: str, rows: DataFrame, *partition_by: str) -> str:
        """Write rows to a folder of their own, which counts once it is committed."""
        path = posixpath.join(self.root, table, uuid.uuid4().hex[:12])
        rows.write.mode("error").partitionBy(*partition_by).parquet(path)
        return path

    # --- tables that only grow

    def append(self, table: str, rows: DataFrame) -> list[Part]:
        """The parts of a table with ``rows`` written behind them."""
        return [*self.parts(table), Part(self.write(table, rows))]

    def read_all(self, table: str) -> DataFrame | None:
        """All rows of a table that only grows; None if nothing was ever written to it."""
        parts = self.parts(table)
        if not parts:
            return None
        if table in SCHEMAS:
            return reduce(DataFrame.unionByName, (read_typed(self.spark, table, p.path) for p in parts))
        return self.spark.read.parquet(*(p.path for p in parts))

    # --- customers

    def customers(self) -> DataFrame:
        base, *layers = (read_typed(self.spark, CUSTOMERS, p.path) for p in self.parts(CUSTOMERS))
        if not layers:
            return base
        if len(layers) == 1:
            changes = layers[0]
        else:
            numbered = reduce(DataFrame.unionByName, (rows.withColumn("layer", F.lit(i)) for i, rows in enumerate(layers)))
            newest = numbered.groupBy("customer_id").agg(F.max_by(F.struct(*base.columns), "layer").alias("row"))
            changes = newest.select("row.*")
        return base.join(changes.select("customer_id"), "customer_id", "left_anti").unionByName(changes)

    def change_customers(self, changes: DataFrame) -> list[Part]:
        """The customers' parts with ``changes``, whole rows by ``customer_id``, laid over them."""
        parts = [*self.parts(CUSTOMERS), Part(self.write(CUSTOMERS, changes))]
        if len(parts) <= MOST_LAYERS:
            return parts
        rows = self.customers()
        changes = read_typed(self.spark, CUSTOMERS, parts[-1].path)
        whole = rows.join(changes.select("customer_id"), "customer_id", "left_anti").unionByName(changes)
        return [Part(self.write(CUSTOMERS, whole))]

    # --- orders

    def _months(self, rows: DataFrame, path_of) -> list[Part]:
        time = F.col("order_date_time")
        months = rows.groupBy(month_of(time).alias("month")).agg(
            F.count(F.lit(1)).alias("rows"), F.min(time).alias("first"), F.max(time).alias("last"))
        return [Part(path_of(r.month), r.month, r.rows, r["first"], r.last) for r in months.orderBy("month").collect()]

    def read_months(self, parts: list[Part]) -> DataFrame:
        """The orders of some month parts."""
        shared: dict[str, list[str]] = {}
        for part in parts:
            if not part.is_month_folder:
                shared.setdefault(part.path, []).append(part.month)
        frames = [read_typed(self.spark, ORDERS, path).where(_in_months(months)) for path, months in shared.items()]
        own = [part.path for part in parts if part.is_month_folder]
        frames += [read_typed(self.spark, ORDERS, *own)] if own else []
        return reduce(DataFrame.unionByName, frames) if frames else self.spark.createDataFrame([], SCHEMAS[ORDERS])

    def orders(self, since: dt.datetime | None = None) -> DataFrame:
        """The orders, or those at or after ``since``: months that ended before it are not read."""
        parts = self.parts(ORDERS)
        if since is None:
            return self.read_months(parts)
        recent = [p for p in parts if p.last is not None and p.last >= since]
        return self.read_months(recent).where(F.col("order_date_time") >= ts_lit(since))

    def write_months(self, rows: DataFrame) -> list[Part]:
        """Write orders as one folder per month, large months as several files."""
        dated = rows.withColumn("order_month", month_of("order_date_time")).hint("rebalance", "order_month")
        path = self.write(ORDERS, dated, "order_month")
        written = self.spark.read.schema(SCHEMAS[ORDERS]).parquet(path)
        return self._months(written, lambda month: f"{path}/order_month={month}")

    def change_orders(self, changes: DataFrame, replaced: DataFrame) -> list[Part]:
        """The orders' parts with ``changes``, whole rows by ``order_id``, in place of the ``replaced`` rows.

        Only months that gain or lose an order are written; ``changes`` and ``replaced`` are read more than once.
        """
        touched = changes.select("order_date_time").union(replaced.select("order_date_time"))
        months = {r[0] for r in touched.select(month_of("order_date_time")).distinct().collect()}
        parts = self.parts(ORDERS)
        kept = self.read_months([p for p in parts if p.month in months]).join(replaced.select("order_id"), "order_id", "left_anti")
        return [p for p in parts if p.month not in months] + (self.write_months(kept.unionByName(changes)) if months else [])

    def drop_orders_before(self, cutoff: dt.datetime) -> tuple[list[Part], int]:
        """The orders' parts without orders before ``cutoff`` or without a time, and how many orders that removes.

        Past months are dropped unread, and only the month of the cutoff is written anew.
        """
        parts = self.parts(ORDERS)
        kept = [p for p in parts if p.first is not None and p.first >= cutoff]
        split = [p for p in parts if p.first is not None and p.first < cutoff <= p.last]
        rest = self.read_months(split).where(F.col("order_date_time") >= ts_lit(cutoff))
        written = self.write_months(rest) if split else []
        return written + kept, sum(p.rows for p in parts) - sum(p.rows for p in written + kept)

    def sum_orders(self) -> tuple[DataFrame, dict[str, list[Part]]]:
        """Orders and spend per month and mobile, and the parts to commit so that the next call reads only changed months.

        The orders are committed along with their sums: from then on their parts don't change.
        """
        orders = self.parts(ORDERS)
        sources = {(p.path, p.month) for p in orders}
        sums = [p for p in self.parts(ORDER_SUMS) if (p.source, p.month) in sources]
        known = {(p.source, p.month) for p in sums}
        new = {p.month: p.path for p in orders if (p.path, p.month) not in known}
        if new:
            rows = month_sums(self.read_months([p for p in orders if p.month in new]))
            month = F.date_format(F.make_date("year", "month", F.lit(1)), "yyyy-MM")
            path = self.write(ORDER_SUMS, rows.withColumn("order_month", F.coalesce(month, F.lit(UNDATED))), "order_month")
            sums += [Part(f"{path}/order_month={month}", month, source=source) for month, source in new.items()]
        found = self.spark.read.schema(MONTH_SUMS).parquet(*(p.path for p in sums)) if sums else self.spark.createDataFrame([], MONTH_SUMS)
        return found, {ORDERS: orders, ORDER_SUMS: sums}
