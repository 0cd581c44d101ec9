"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments of 16 bits, and each segment has an index from its
value to the codes that hold it. A search looks up the query's segments, then
all values one bit away, then two, and so on. With m segments, every code at
most m * (r + 1) - 1 bits away agrees with the query in some segment to within r
bits. So a query is finished as soon as its k-th verified distance is within
that bound.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiranalytics.llm.search_blocks import best_per_query, nearest

SEGMENT_BITS = 16
#: Queries of a block that are looked up together.
TOGETHER = 128

_VALUES = np.arange(1 << SEGMENT_BITS, dtype=np.uint16)
_BY_WEIGHT = [_VALUES[np.bitwise_count(_VALUES) == r] for r in range(SEGMENT_BITS + 1)]


def sign_codes(vectors: DataFrame, width: int) -> DataFrame:
    """``id`` and ``code``: one bit per component, set where it is above zero, in segments of 16."""
    segments = [
        sum(
            (F.when(F.coalesce(F.get("vector", i), F.lit(0.0)) > 0, 1 << (i - s)).otherwise(0) for i in range(s, min(width, s + SEGMENT_BITS))),
            F.lit(0),
        )
        for s in range(0, width, SEGMENT_BITS)
    ]
    return vectors.select("id", F.array(*segments).alias("code"))


class SegmentIndex:
    """Codes of one shard, with an index per segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes.astype(np.uint16)
        self.order = [np.argsort(s, kind="stable") for s in self.codes.T]
        edges = np.arange((1 << SEGMENT_BITS) + 1)
        self.starts = [np.searchsorted(s[o], edges) for s, o in zip(self.codes.T, self.order)]

    def at_radius(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query numbers, code numbers and distances of all pairs first met at ``radius``."""
        found = []
        for j, (order, starts) in enumerate(zip(self.order, self.starts)):
            values = (queries[:, j, None] ^ _BY_WEIGHT[radius]).astype(np.int64)
            sizes = starts[values + 1] - starts[values]
            per_query, sizes, begins = sizes.sum(axis=1), sizes.ravel(), starts[values].ravel()
            at = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            query, code = np.repeat(np.arange(len(queries)), per_query), order[at]
            apart = np.bitwise_count(queries[query] ^ self.codes[code])
            fresh = (apart[:, :j] > radius).all(axis=1) & (apart[:, j:] >= radius).all(axis=1)
            found.append((query[fresh], code[fresh], apart[fresh].sum(axis=1, dtype=np.int64)))
        return tuple(np.concatenate(x) for x in zip(*found))


def search_codes(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, codes: np.ndarray, k: int):
    """The ``k`` nearest other codes of every query: query ids, ids and distances."""
    index, segments = SegmentIndex(codes), codes.shape[1]
    queries, done = queries.astype(np.uint16), []
    for a in range(0, len(queries), TOGETHER):
        active = np.arange(a, min(a + TOGETHER, len(queries)))
        best = [np.zeros(0, np.int64)] * 3
        for radius in range(SEGMENT_BITS + 1):
            query, code, distance = index.at_radius(queries[active], radius)
            query, item = active[query], ids[code]
            other = item != query_ids[query]
            best = [np.concatenate([b, x[other]]) for b, x in zip(best, (query, item, distance))]
            keep = best_per_query(*best, k)
            best = [b[keep] for b in best]
            covered = segments * (radius + 1) - 1
            within = np.bincount(best[0][best[2] <= covered], minlength=active[-1] + 1)[active]
            ended = np.isin(best[0], active[within >= k])
            done.append([b[ended] for b in best])
            best, active = [b[~ended] for b in best], active[within < k]
            if not len(active):
                break
        done.append(best)
    query, item, distance = (np.concatenate(x) for x in zip(*done))
    return query_ids[query], item, distance.astype(float)


def nearest_codes(codes: DataFrame, queries: DataFrame, width: int, k: int) -> DataFrame:
    """The ``k`` nearest codes of every query, ties to the smaller id: query_id, rank, vec_id and distance.

    ``codes`` and ``queries`` have ``id`` and ``code`` (see :func:`sign_codes`); a
    query's own id is left out. With fewer codes than ``k`` all are returned.
    """
    segments = -(-width // SEGMENT_BITS)

    def search(*sides):
        return search_codes(*sides, k)

    found = nearest(queries, codes, "code", max(1, segments), search, k, [F.asc("score"), F.asc("item_id")])
    return found.select("query_id", "rank", F.col("item_id").alias("vec_id"), F.col("score").cast("int").alias("distance"))
