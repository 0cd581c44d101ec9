"""Add up one large vector per partition without gathering them all in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame


def tree_sum(partials: DataFrame, width: int) -> np.ndarray:
    """Sum of the float64 vectors in the first column (bytes), merged in a tree of tasks; zeros for no row."""
    def vector(row):
        return np.frombuffer(row[0], np.float64)

    return partials.rdd.map(vector).treeAggregate(np.zeros(width), np.add, np.add)
