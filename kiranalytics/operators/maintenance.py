"""Table maintenance: upserts of cleaned feed rows, retention, and KPI snapshots.

Upserts are set operations on keys: the last batch row per key (by delivery,
file and line) is found with a mergeable ``max`` aggregate, conflicts are
flagged with joins on keys, and the accepted rows are the changes to lay over
the stored table. Nothing is collected and no window runs over an unbounded
key group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiranalytics.operators.common import cutoff_lit, ts_lit
from kiranalytics.sources.storage import cut_lineage
from kiranalytics.sources.tables import CUSTOMER_COLUMNS, ORDER_COLUMNS


def _position() -> F.Column:
    """Where a feed row came from, in delivery order: (delivery_date, source_file, line_no)."""
    return F.struct("delivery_date", "source_file", "line_no")


CUSTOMER_TABLE_COLUMNS = CUSTOMER_COLUMNS + ["created_at", "updated_at"]
ORDER_TABLE_COLUMNS = ORDER_COLUMNS + ["created_at", "updated_at"]


def last_per_key(rows: DataFrame, keys: str | list, cols: list) -> DataFrame:
    """The last row per ``keys`` by (delivery_date, source_file, line_no), keeping ``cols`` and ``pos``."""
    keys = [keys] if isinstance(keys, str) else keys
    best = F.max(F.struct(_position().alias("pos"), *cols))
    return rows.groupBy(*keys).agg(best.alias("r")).select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols], "r.pos")


#: Days before and after all deliveries.
BEFORE_ALL, AFTER_ALL = -(1 << 31), (1 << 31) - 1


def always(rows: DataFrame) -> DataFrame:
    """State that holds before, during and after all deliveries."""
    return rows.select("*", F.lit(BEFORE_ALL).alias("since"), F.lit(AFTER_ALL).alias("until"))


def periods(states: DataFrame, key: str) -> DataFrame:
    """Add ``until`` to states with ``since``: the day on which the key's next state takes its place."""
    following = F.lead("since").over(Window.partitionBy(key).orderBy("since"))
    return states.withColumn("until", F.coalesce(following, F.lit(AFTER_ALL)))


def replace_rows(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Stored rows replaced wholesale by the changed rows with the same key; new keys appended."""
    return stored.join(changes.select(key), key, "left_anti").unionByName(changes)


def _waiting_that_apply(claims: DataFrame) -> DataFrame:
    """The claims that wait for another customer's mobile and get it.

    ``claims`` has ``claim`` and ``waits_for``, the claim by which its owner would give up the mobile, or null.
    Each step doubles how far every claim looks along its chain. A chain that ends in a claim
    that waits for nobody applies as a whole; one that ends in a customer who keeps their mobile
    doesn't, and neither does a circle.
    """
    links = claims.where("waits_for is not null").select("claim", F.col("waits_for").alias("end"))
    longest, reach = links.count(), 1
    while reach < longest:
        beyond = links.select(F.col("claim").alias("end"), F.col("end").alias("further"))
        links = cut_lineage(links.join(beyond, "end", "left").select("claim", F.coalesce("further", "end").alias("end")), "claims")
        reach *= 2
    return links.join(claims.where("waits_for is null").select(F.col("claim").alias("end")), "end", "left_semi").select("claim")


def judge_customers(rows: DataFrame, holdings: DataFrame, busy: DataFrame) -> DataFrame:
    """Add ``reason``, why a customer row is refused, or null if it applies.

    ``rows`` has one row per ``customer_id`` and ``day``. ``holdings`` says which customer had which mobile and
    ``busy`` which mobiles had orders, each from the end of the day ``since`` to the end of the day ``until``. A
    row that keeps its customer's mobile always applies; any other claims its mobile and is refused

    - ``orders_on_old_mobile`` if the customer's mobile has orders;
    - ``mobile_taken`` if an earlier claim of the day on the mobile was not refused for that reason;
    - ``mobile_owned`` if another customer keeps the mobile. A customer whose own claim applies gives it
      up, through chains of any length; claims that wait for each other in a circle are refused.
    """
    def in_force(day: str = "day") -> F.Column:
        return (F.col("since") < F.col(day)) & (F.col("until") >= F.col(day))

    own = holdings.select(F.col("customer_id").alias("holder"), F.col("mobile_number").alias("old_mobile"), "since", "until")
    rows = rows.join(own, (F.col("customer_id") == F.col("holder")) & in_force(), "left").drop("holder", "since", "until")
    rows = rows.withColumn("claims", F.col("old_mobile").isNull() | (F.col("old_mobile") != F.col("mobile_number")))
    used = busy.select(F.col("mobile_number").alias("used"), "since", "until")
    blocked = rows.where("claims and old_mobile is not null").join(used, (F.col("old_mobile") == F.col("used")) & in_force(), "left_semi")
    rows = rows.join(blocked.select("customer_id", "day", F.lit(True).alias("blocked")), ["customer_id", "day"], "left")
    place = F.struct("pos", "customer_id")
    firsts = rows.where("claims and blocked is null").groupBy("mobile_number", "day").agg(F.min(place).alias("first"))
    owned = holdings.select("mobile_number", F.col("customer_id").alias("owner"), "since", "until")
    owners = firsts.join(owned, "mobile_number").where(in_force()).groupBy("mobile_number", "day").agg(F.min("owner").alias("owner"))
    rows = rows.join(firsts.join(owners, ["mobile_number", "day"], "left"), ["mobile_number", "day"], "left")
    reason = F.when(F.col("blocked"), "orders_on_old_mobile").when(F.col("claims") & (F.col("first") != place), "mobile_taken")
    waits_for = F.when(F.col("claims") & F.col("owner").isNotNull(), F.struct("owner", "day"))
    rows = cut_lineage(rows.select(
        "day", *CUSTOMER_COLUMNS, "pos", "claims", F.struct("customer_id", "day").alias("claim"),
        reason.alias("reason"), waits_for.alias("waits_for")), "customer-claims")
    passed = _waiting_that_apply(rows.where("claims and reason is null")).withColumn("gets_it", F.lit(True))
    owned = F.when(F.col("waits_for").isNotNull() & F.col("gets_it").isNull(), "mobile_owned")
    return rows.join(passed, "claim", "left").select("day", *CUSTOMER_COLUMNS, "pos", F.coalesce("reason", owned).alias("reason"))


def refused_customers(judged: DataFrame) -> DataFrame:
    return judged.where("reason is not null").select("customer_id", "mobile_number", "pos.*", "reason")


def applied_customers(stored: DataFrame, judged: DataFrame, as_of) -> DataFrame:
    """The rows that the judged ones put into the customers table: the last that applies per id.

    They keep the stored created_at and get updated_at = as_of; new ids get both = as_of.
    """
    now = ts_lit(as_of)
    fields = F.struct("customer_name", "mobile_number", "region")
    last = judged.where("reason is null").groupBy("customer_id").agg(F.max_by(fields, "day").alias("row"))
    created = stored.select("customer_id", F.col("created_at").alias("old_created"))
    return last.join(created, "customer_id", "left").select(
        "customer_id", "row.*", F.coalesce("old_created", now).alias("created_at"), now.alias("updated_at"))


def customer_changes(stored: DataFrame, clean_rows: DataFrame, ordered: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """What one batch of cleaned customer rows changes in the stored customers, and the refused rows.

    The last row per id counts, and is judged as in :func:`judge_customers`; ``ordered`` has the mobiles with orders.
    """
    rows = last_per_key(clean_rows, "customer_id", ["customer_name", "mobile_number", "region"]).withColumn("day", F.lit(0))
    judged = judge_customers(rows, always(stored), always(ordered))
    return applied_customers(stored, judged, as_of), refused_customers(judged)


def upsert_customers(stored: DataFrame, clean_rows: DataFrame, stored_orders: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """The customers after :func:`customer_changes`, and the refused rows."""
    changes, refused = customer_changes(stored, clean_rows, stored_orders, as_of)
    return replace_rows(stored.select(*CUSTOMER_TABLE_COLUMNS), changes, "customer_id"), refused


def applied_orders(stored: DataFrame, known_lines: DataFrame, as_of) -> DataFrame:
    """The rows that order lines of known customers put into the orders table.

    Lines sharing an order_id collapse to the last; it replaces the stored values wholesale (even moving the
    order to another month), keeps created_at and sets updated_at.
    """
    now = ts_lit(as_of)
    batch = last_per_key(known_lines, "order_id", ["mobile_number", "order_date_time", "sku_id", "sku_count", "total_amount"])
    created = stored.select("order_id", F.col("created_at").alias("old_created"))
    return batch.join(created, "order_id", "left").select(
        *ORDER_COLUMNS, F.coalesce("old_created", now).alias("created_at"), now.alias("updated_at"))


def unknown_customer(lines: DataFrame) -> DataFrame:
    """Order lines whose mobile belongs to no customer, as refused rows."""
    return lines.select("order_id", "mobile_number", "delivery_date", "source_file", "line_no", F.lit("unknown_customer").alias("reason"))


def order_changes(stored: DataFrame, clean_rows: DataFrame, customers: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """What one batch of cleaned order lines changes in the stored orders, and the lines of unknown customers."""
    known = customers.select("mobile_number").distinct()
    changes = applied_orders(stored, clean_rows.join(known, "mobile_number", "left_semi"), as_of)
    return changes, unknown_customer(clean_rows.join(known, "mobile_number", "left_anti"))


def upsert_orders(stored: DataFrame, clean_rows: DataFrame, customers: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """The orders after :func:`order_changes`, and the refused lines."""
    changes, refused = order_changes(stored, clean_rows, customers, as_of)
    return replace_rows(stored.select(*ORDER_TABLE_COLUMNS), changes, "order_id"), refused


def apply_retention(orders: DataFrame, as_of, days_to_keep: int = 365):
    """Orders kept by retention (time >= as_of - days) and those removed; customers are untouched."""
    cutoff = cutoff_lit(as_of, days_to_keep)
    keep = F.col("order_date_time") >= cutoff
    return orders.filter(keep), orders.filter(~keep)


KPI_PARAMETERS = {
    "repeat_customers": '{"top_n": 10}',
    "monthly_trends": "{}",
    "regional_revenue": "{}",
    "top_spenders": '{"days": 30, "limit": 10}',
}

RESULT_JSON_LIMIT = 2000


def kpi_rows(name: str, result: DataFrame, value_col: str, order_cols: list, as_of, max_rows: int = 100):
    """One snapshot row for a KPI result: row count, summed value and a bounded JSON excerpt.

    The JSON holds whole rows in the result's order, as many as fit in the
    size limit; at most ``max_rows`` rows are ever gathered (each row's JSON
    is longer than 20 characters, so 100 rows always exceed the limit).
    """
    spark = result.sparkSession
    agg = result.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(value_col).cast("double")).alias("v"))
    head = result.orderBy(*order_cols).limit(max_rows).select(F.to_json(F.struct("*")).alias("j"))
    w = Window.orderBy(F.monotonically_increasing_id())
    sized = head.withColumn("k", F.row_number().over(w)).withColumn(
        "cum", F.sum(F.length("j") + 1).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    prefix = f'{{"kpi": "{name}", "rows": ['
    budget = RESULT_JSON_LIMIT - len(prefix) - 2
    excerpt = sized.filter(F.col("cum") <= budget).agg(
        F.concat(F.lit(prefix), F.coalesce(F.array_join(F.array_sort(F.collect_list(F.struct("k", "j"))).getField("j"), ","), F.lit("")), F.lit("]}")).alias("json")
    )
    return spark.range(1).select(
        F.lit(name).alias("kpi_name"),
        ts_lit(as_of).alias("calculation_date"),
        F.lit(KPI_PARAMETERS.get(name, "{}")).alias("parameters"),
        agg.select(F.col("n").cast("int")).scalar().alias("result_count"),
        agg.select("v").scalar().alias("result_value"),
        excerpt.select("json").scalar().alias("result_json"),
        ts_lit(as_of).alias("created_at"),
    )


def kpi_snapshot(existing: DataFrame, results: list, as_of) -> DataFrame:
    """New snapshot rows for ``results`` (list of one-row frames from :func:`kpi_rows`).

    Runs already recorded (same name, calculation date and parameters) are
    skipped; ids continue from the largest stored id.
    """
    rows = results[0]
    for r in results[1:]:
        rows = rows.unionByName(r)
    fresh = rows.join(
        existing.select("kpi_name", "calculation_date", "parameters"),
        (rows.kpi_name == existing.kpi_name)
        & (rows.calculation_date == existing.calculation_date)
        & rows.parameters.eqNullSafe(existing.parameters),
        "left_anti",
    )
    top = existing.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    w = Window.orderBy("kpi_name")
    return fresh.select(
        (top + F.row_number().over(w)).cast("int").alias("id"),
        "kpi_name",
        "calculation_date",
        "parameters",
        "result_count",
        "result_value",
        "result_json",
        "created_at",
    )
