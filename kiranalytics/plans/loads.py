"""Load deliveries of the raw feeds into the maintained customers and orders.

A load reads the stored tables once, keeps the rows that its deliveries can concern as
small tables, and applies the deliveries to those. Only what changed in the end is laid
over the stored tables, so the work and the written data follow the size of the load.

Deliveries depend on each other: a customer may only give up a mobile without orders, and an
order counts only if its mobile belongs to a customer by then. All deliveries are judged
together, given a guess of which customer rows apply, and the verdicts are the next guess. What is
judged of a day depends on earlier days only, so each repetition settles at least one more
day, and verdicts that repeat themselves are those of applying one delivery after the other. Few
customers change their mobile, so this takes a few repetitions, not one per delivery.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiranalytics.operators import maintenance as W
from kiranalytics.operators import validate as V
from kiranalytics.sources.storage import cut_lineage
from kiranalytics.sources.store import CUSTOMERS, ORDERS, Store

POSITION = V.POSITION

#: Refused rows with their reasons, and the positions of all rows that a daily load applied.
QUARANTINE, APPLIED = "quarantine", "applied"


def _new_rows(store: Store, feed: str, rows: DataFrame) -> DataFrame:
    """Rows of a feed that no earlier load applied."""
    applied = store.read_all(APPLIED)
    return rows if applied is None else rows.join(applied.where(F.col("feed") == feed).select(*POSITION), POSITION, "left_anti")


def conflicts(refused: DataFrame, feed: str) -> DataFrame:
    """Rows refused over their mobile as quarantine rows."""
    return refused.select(
        F.lit(feed).alias("feed"), *POSITION, F.lit("mobile_number").alias("field"), F.lit("conflict").alias("code"),
        F.col("mobile_number").alias("value"), "reason")


def rejects(validated: DataFrame, feed: str) -> DataFrame:
    """Every failed rule of a validated feed as quarantine rows."""
    return V.rejects_of(validated, feed).withColumn("reason", F.concat_ws(" ", "code", "field"))


def _concerned_customers(store: Store, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored customers whose id or mobile occurs in the load."""
    ids = customers.select("customer_id").distinct().withColumn("by_id", F.lit(True))
    mobiles = customers.select("mobile_number").union(orders.select("mobile_number")).distinct().withColumn("by_mobile", F.lit(True))
    found = store.customers().join(ids, "customer_id", "left").join(mobiles, "mobile_number", "left")
    return found.where("by_id or by_mobile").select(*W.CUSTOMER_TABLE_COLUMNS)


def _given_up(known: DataFrame, customers: DataFrame) -> DataFrame:
    """Mobiles that a customer of the load may give up: those of customers with more than one."""
    seen = known.select("customer_id", "mobile_number").union(customers.select("customer_id", "mobile_number"))
    movers = seen.groupBy("customer_id").agg(F.min("mobile_number").alias("a"), F.max("mobile_number").alias("b")).where("a <> b")
    return seen.join(movers, "customer_id", "left_semi").select("mobile_number").distinct()


def _mobiles_in_use(store: Store, given_up: DataFrame, orders: DataFrame) -> DataFrame:
    """The ``given_up`` mobiles that orders outside the load are on."""
    held = store.orders().select("order_id", "mobile_number").join(given_up, "mobile_number", "left_semi")
    return held.join(orders.select("order_id"), "order_id", "left_anti").select("mobile_number").distinct()


def _orders_on(mobiles: DataFrame, orders: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored orders and the order lines of all orders that were on one of the ``mobiles`` at any time."""
    orders, lines = orders.select("order_id", "mobile_number"), lines.select("order_id", "mobile_number", "day", *POSITION)
    seen = orders.union(lines.select("order_id", "mobile_number")).join(mobiles, "mobile_number", "left_semi")
    ids = cut_lineage(seen.select("order_id").distinct(), "load-moved")
    return tuple(cut_lineage(rows.join(ids, "order_id", "left_semi"), "load-moved") for rows in (orders, lines))


def _known(lines: DataFrame, holdings: DataFrame, how: str) -> DataFrame:
    """Order lines whose mobile belonged to a customer after the customers of their day (or, with an anti-join, the others)."""
    held = holdings.select(F.col("mobile_number").alias("held"), "since", "until")
    in_force = (F.col("since") <= F.col("day")) & (F.col("until") > F.col("day"))
    return lines.join(held, (F.col("mobile_number") == F.col("held")) & in_force, how)


def _holdings(customers: DataFrame, applied: DataFrame) -> DataFrame:
    """Which customer had which mobile, and when, if the ``applied`` rows apply."""
    columns = ["customer_id", "mobile_number"]
    states = customers.select(*columns, F.lit(W.BEFORE_ALL).alias("since")).union(applied.select(*columns, F.col("day").alias("since")))
    return cut_lineage(W.periods(states, "customer_id"), "load-holdings")


def _busy_mobiles(orders: DataFrame, lines: DataFrame, holdings: DataFrame) -> DataFrame:
    """Which mobiles had orders, and when: the orders as stored, and as the lines of known customers change them."""
    changed = _known(lines, holdings, "left_semi").groupBy("order_id", "day").agg(F.max_by("mobile_number", F.struct(*POSITION)).alias("mobile_number"))
    states = orders.select("order_id", "mobile_number", F.lit(W.BEFORE_ALL).alias("since")).union(
        changed.select("order_id", "mobile_number", F.col("day").alias("since")))
    return W.periods(states, "order_id").select("mobile_number", "since", "until").distinct()


def _judge(customers: DataFrame, orders: DataFrame, lines: DataFrame, in_use: DataFrame, rows: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """The judged customer rows of all deliveries, and the holdings of mobiles that follow.

    Only orders on mobiles that a customer may give up matter, so ``orders`` and ``lines`` need no others.
    """
    holdings, before = _holdings(customers, rows), None
    while True:
        busy = _busy_mobiles(orders, lines, holdings).union(W.always(in_use))
        judged = cut_lineage(W.judge_customers(rows, holdings, busy), "load-judged")
        applied = judged.where("reason is null")
        holdings = _holdings(customers, applied)
        now = applied.agg(F.count(F.lit(1)), F.sum(F.xxhash64("customer_id", "day").cast("decimal(38,0)"))).first()
        if now == before or days < 2:
            return judged, holdings
        before = now


def load_deliveries(store: Store, customer_rows: DataFrame, order_rows: DataFrame, as_of, each_delivery: bool = False) -> None:
    """Upsert raw customer rows, then raw order rows, and publish all changes in one commit.

    Rows that fail a rule, customers refused over their mobile and orders of unknown customers go to the
    quarantine with their reasons. A customer row that an earlier load refused stays refused.

    With ``each_delivery`` the result is that of applying the deliveries one by one in the order of their dates,
    and rows that an earlier load applied are skipped. Otherwise all rows count as one delivery.
    """
    if each_delivery:
        customer_rows, order_rows = _new_rows(store, "customers", customer_rows), _new_rows(store, "orders", order_rows)
    checked_customers = cut_lineage(V.validate_customers(customer_rows), "load-customers")
    checked_orders = cut_lineage(V.validate_orders(order_rows), "load-orders")
    day = F.coalesce(F.unix_date("delivery_date"), F.lit(0)) if each_delivery else F.lit(0)
    new_customers = V.passing(checked_customers).withColumn("day", day)
    new_orders = V.passing(checked_orders).withColumn("day", day)
    days = new_customers.select("day").union(new_orders.select("day")).distinct().count()

    customers = cut_lineage(_concerned_customers(store, new_customers, new_orders), "load-customers")
    ids = new_orders.select("order_id").distinct()
    orders = cut_lineage(store.orders().join(ids, "order_id", "left_semi").select(*W.ORDER_TABLE_COLUMNS), "load-orders")
    given_up = cut_lineage(_given_up(customers, new_customers), "load-mobiles")
    in_use = cut_lineage(_mobiles_in_use(store, given_up, new_orders), "load-mobiles")
    rows = W.last_per_key(new_customers, ["customer_id", "day"], ["customer_name", "mobile_number", "region"])
    log = store.read_all(QUARANTINE)
    if log is not None:
        refused_before = log.where("feed = 'customers' and code = 'conflict'").select(F.struct(*POSITION).alias("pos"))
        rows = rows.join(refused_before, "pos", "left_anti")
    judged, holdings = _judge(customers, *_orders_on(given_up, orders, new_orders), in_use, cut_lineage(rows, "load-rows"), days)

    changed_customers = W.applied_customers(customers, judged, as_of)
    changed_orders = cut_lineage(W.applied_orders(orders, _known(new_orders, holdings, "left_semi"), as_of), "load-orders")
    replaced = cut_lineage(orders.join(changed_orders.select("order_id"), "order_id", "left_semi"), "load-replaced")
    refused = [
        rejects(checked_customers, "customers"), rejects(checked_orders, "orders"), conflicts(W.refused_customers(judged), "customers"),
        conflicts(W.unknown_customer(_known(new_orders, holdings, "left_anti")), "orders"),
    ]
    parts = {
        CUSTOMERS: store.change_customers(changed_customers),
        ORDERS: store.change_orders(changed_orders, replaced),
        QUARANTINE: store.append(QUARANTINE, reduce(DataFrame.unionByName, refused)),
    }
    if each_delivery:
        customer_log, order_log = (
            rows.select(F.lit(feed).alias("feed"), *POSITION) for feed, rows in (("customers", checked_customers), ("orders", checked_orders)))
        parts[APPLIED] = store.append(APPLIED, customer_log.union(order_log))
    store.commit(**parts)
