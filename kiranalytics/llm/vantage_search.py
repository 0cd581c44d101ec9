"""Nearest vectors by inner product with vantage-point trees.

One added component brings all items to the same length, after which a larger
inner product is a smaller Euclidean distance. Each shard gets a tree: a node
splits its vectors at the median distance to a vantage point. By the triangle
inequality a side can be skipped if the query is further from it than from the
k-th vector found so far. ``relax`` multiplies that first distance: at 1 the
search is exact, and above 1 it skips more and may miss some.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiranalytics.llm.search_blocks import best_per_query, nearest

LEAF_ROWS = 256


class VantageTree:
    """Searches the vectors of one shard for many queries at once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, k: int, relax: float):
        """``longest``: no vector is longer than this."""
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        rest = np.maximum(longest**2 - (self.vectors**2).sum(axis=1), 0)
        self.level = np.hstack([self.vectors, np.sqrt(rest)[:, None]])
        self.longest, self.k, self.relax = longest, k, relax
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return np.sort(rows)
        point = self.level[rows[len(rows) // 2]]
        away = np.sqrt(((self.level[rows] - point) ** 2).sum(axis=1))
        radius = np.median(away)
        inner = away <= radius
        if inner.all():
            return np.sort(rows)
        return point, radius, self._build(rows[inner]), self._build(rows[~inner])

    def search(self, query_ids: np.ndarray, queries: np.ndarray):
        """Query ids, ids and inner products of each query's nearest others."""
        self.query_ids, self.queries = query_ids, queries
        self.lengths = (queries**2).sum(axis=1)
        self.scores = np.full((len(queries), self.k), -np.inf)
        self.rows = np.full((len(queries), self.k), len(self.ids))
        self._visit(self.root, np.arange(len(queries)))
        query, place = np.nonzero(self.rows < len(self.ids))
        return query_ids[query], self.ids[self.rows[query, place]], self.scores[query, place]

    def _reach(self, active: np.ndarray) -> np.ndarray:
        """Distance to the k-th vector found so far, a little widened for rounding."""
        squared = self.lengths[active] + self.longest**2 - 2 * self.scores[active, -1]
        return np.sqrt(np.maximum(squared, 0)) * (1 + 1e-9) + 1e-7

    def _visit(self, node, active: np.ndarray) -> None:
        if not len(active):
            return
        if isinstance(node, np.ndarray):
            self._compare(node, active)
            return
        point, radius, inner, outer = node
        squared = self.lengths[active] + (point**2).sum() - 2 * self.queries[active] @ point[:-1]
        away = np.sqrt(np.maximum(squared, 0))
        inside = away <= radius
        for side, first, second in ((inside, inner, outer), (~inside, outer, inner)):
            own, gap = active[side], np.abs(away[side] - radius)
            self._visit(first, own)
            self._visit(second, own[gap * self.relax <= self._reach(own)])

    def _compare(self, rows: np.ndarray, active: np.ndarray) -> None:
        # einsum adds up every pair in the same order, so equal vectors get equal scores.
        scores = np.einsum("ij,kj->ik", self.queries[active], self.vectors[rows])
        scores[self.query_ids[active][:, None] == self.ids[rows]] = -np.inf
        better = (scores >= self.scores[active, -1:]) & (scores > -np.inf)
        query, place = np.nonzero(better)
        old_query, old = np.nonzero(self.rows[active] < len(self.ids))
        query = np.concatenate([old_query, query])
        row = np.concatenate([self.rows[active][old_query, old], rows[place]])
        score = np.concatenate([self.scores[active][old_query, old], scores[better]])
        keep = best_per_query(query, row, -score, self.k)
        query, row, score = query[keep], row[keep], score[keep]
        column = np.arange(len(query)) - np.searchsorted(query, query, "left")
        self.scores[active[query], column], self.rows[active[query], column] = score, row


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, relax: float = 1.0) -> DataFrame:
    """The ``k`` vectors with the largest inner product, ties to the smaller id: query_id, rank, vec_id and score.

    Both tables have ``id`` and ``vector``. A query's own id is left out. With
    fewer vectors than ``k`` all are returned, and without any there is no row.
    Shorter vectors count as filled up with zeros.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    longest, width = vectors.select(F.max(length), F.max(F.size("vector"))).first()
    longest, width = (longest or 0.0) * (1 + 1e-12), max(width or 1, queries.select(F.max(F.size("vector"))).first()[0] or 1)

    def search(query_ids, block, ids, shard):
        return VantageTree(ids, shard, longest, k, relax).search(query_ids, block)

    found = nearest(queries, vectors, "vector", width, search, k, [F.desc("score"), F.asc("item_id")])
    return found.select("query_id", "rank", F.col("item_id").alias("vec_id"), "score")
