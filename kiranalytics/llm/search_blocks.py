"""Nearest rows of a table for a set of queries, searched block by shard.

The items are dealt into shards and the queries into blocks, both of bounded
size. Each task searches one shard for one block and returns the nearest few of
every query, and these are merged. So no task holds more than a shard and a
block, and nothing is sent to all executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
BLOCK_ROWS = 2048

#: Gets query ids, query values, item ids and item values; returns query ids, item ids and scores.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of rows with an id and a vector of finite values that are not all zero.

    Of several vectors with one id the smallest counts, component by component.
    """
    rows = table.select(F.col(key).cast("long").alias("id"), F.transform(vector, lambda x: x.cast("double")).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as a matrix; shorter lists are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width), flat.dtype)
    out[np.repeat(np.arange(len(lengths)), lengths), np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    return out


def best_per_query(query: np.ndarray, item: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` smallest (score, item)."""
    order = np.lexsort((item, score, query))
    ordered = query[order]
    first = np.searchsorted(ordered, ordered, "left")
    return order[np.arange(len(order)) - first < k]


def nearest(
    queries: DataFrame, items: DataFrame, value: str, width: int, search: Search, k: int, order: Sequence[Column]
) -> DataFrame:
    """The first ``k`` results of each query by ``order``: query_id, rank (from 1), item_id and score.

    Both tables have ``id`` and the list column ``value`` of at most ``width`` entries.
    """
    n, q = items.count(), queries.count()
    shards, blocks = max(1, math.ceil(n / SHARD_ROWS)), max(1, math.ceil(q / BLOCK_ROWS))

    def deal(count: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = queries.select("id", value, deal(blocks, 1).alias("block"), every(shards).alias("shard"))
    right = items.select("id", value, deal(shards, 2).alias("shard"), every(blocks).alias("block"))

    def run(block: pa.Table, shard: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if block.num_rows and shard.num_rows:
            sides = [(t.column("id").to_numpy(), matrix(t.column(value), width)) for t in (block, shard)]
            found = search(*sides[0], *sides[1])
        return pa.table(dict(zip(("query_id", "item_id", "score"), (pa.array(x) for x in found))))

    found = (
        left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
        .applyInArrow(run, "query_id long, item_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "item_id", "score")
